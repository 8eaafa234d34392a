"""Tests for main text extraction. All pages and hosts are synthetic."""

import html
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, regexp_replace

from tagtide.llm import queries
from tagtide.llm.extraction import extract_main_text
from tagtide.llm.markup import parse_page
from tagtide.llm.templates import infer_templates
from tests.llm.support import collect_sorted_by_id, prose

SHARED_PASSAGE = "A passage that many articles quote in full."
COOKIE_NOTICE = (
    "We keep small files on your device, and you agree to that by reading on. " * 3
)
# The same page sections in layouts with descriptive, obscure or missing tag and class hints.
LAYOUTS = {
    "semantic": "<header><h1><a href=/>Site</a></h1></header><nav>{menu}</nav><main><article>"
    "<header><h1>{title}</h1></header>{top}<aside>{advert}</aside>{rest}<footer>{teaser}</footer>"
    "</article><section id=comments>{comments}</section></main><footer>{notice}</footer>",
    "named": "<div class='page has-sidebar'><div id=mainMenu>{menu}</div><div class=cookie-bar>"
    "{notice}</div><div id=post-{n}><h1>{title}</h1>{top}<span class=ad>{advert}</span>{rest}</div>"
    "<div class=sidebar><p>{teaser}</div><form><label>Your name</label><input></form></div>",
    "cryptic": "<div class=q1>{menu}</div><div class=q2>{notice}</div><div class=q3><div class=q4>"
    "<h1>{title}</h1>{top}<div class=q5><h4>Paid for</h4><p>{advert}</p></div>{rest}"
    "<p class=q6>Tell a friend</p></div><div class=q7>{comments}</div></div>"
    "<div class=q8><p>{teaser}</p></div>",
    "split": "<div class=k1>{menu}</div><div class=k2><div class=k3><h1>{title}</h1></div>"
    "<div class=k4>{top}</div><div class=k5>{advert}</div><div class=k4>{rest}</div>"
    "<div class=k6>{comments}</div></div><div class=k7>{notice}</div>",
    "bare": "<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{top}{rest}</div>"
    "<div>{comments}</div><div>{teaser}</div><div>{notice}</div>",
    "table": "<table><tr><td>{menu}<tr><td>{teaser}<td><h1>{title}</h1>{top}{rest}<td>{advert}"
    "<tr><td>{notice}</table>",
    "flat": "{menu}<div>{advert}</div><h1>{title}</h1>{top}{rest}<div class=z>{comments}</div>"
    "<p>{notice}</p>",
    "nested": "<div>{menu}</div><article><h1>{title}</h1><div class=w>{top}{rest}</div>"
    "<section><h3>What you say</h3>{comments}</section></article><div>{notice}</div>",
    "blog": "<div id=header><h1>Site</h1>{menu}</div><div class=post><div class=post-header>"
    "<h1>{title}</h1></div><div class=post-body>{top}{rest}</div></div><div>{notice}</div>",
    "form": "<form><div>{menu}</div><div class=story><h2>{title}</h2><div class=text>{top}{rest}"
    "</div></div><div class=footer>{notice}</div></form>",
}


def generate_page(layout, seed):
    """Return a page's HTML and its article text, which may be shorter than a comment or teaser."""
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return prose(rng.getrandbits(32), rng.randint(min_words, max_words))

    paragraphs = [random_text(5, 90) for _ in range(rng.randint(1, 8))] + [
        SHARED_PASSAGE
    ] * (seed % 3 > 0)
    split_index = rng.randint(1, len(paragraphs))
    links = "".join(
        f"<li><a href=/{i}>{random_text(1, 2)}</a>" for i in range(rng.randint(3, 6))
    )
    comment = "<div class=u><b>{}</b><p>{}</p></div>"
    sections = {
        "title": random_text(3, 8),
        "top": "".join(f"<p>{text}</p>" for text in paragraphs[:split_index]),
        "rest": "".join(f"<p>{text}" for text in paragraphs[split_index:]),
        "menu": f"<ul>{links}</ul>",
        "advert": random_text(5, 20),
        "teaser": random_text(10, 50),
        "comments": "".join(
            comment.format(random_text(1, 1), random_text(5, 90))
            for _ in range(seed % 5)
        ),
    }
    page = f"<html><body>{LAYOUTS[layout].format(n=seed, notice=COOKIE_NOTICE, **sections)}</body></html>"
    return page, " ".join(" ".join([sections["title"], *paragraphs]).split())


def create_pages_df(spark, rows):
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "page_id long, url string, html string")


def extract_texts(pages, templates=None):
    return [
        row.text
        for row in collect_sorted_by_id(extract_main_text(pages, templates), "page_id")
    ]


@pytest.fixture(scope="module")
def sites(spark):
    """Map each layout to the (extracted, expected) text pairs for 30 pages."""
    cases = [
        (layout, *generate_page(layout, n)) for layout in LAYOUTS for n in range(30)
    ]
    pages = create_pages_df(
        spark, [(f"https://{layout}.test/", page) for layout, page, _ in cases]
    )
    results = defaultdict(list)
    for (layout, _, expected), actual in zip(cases, extract_texts(pages), strict=True):
        results[layout].append((actual, expected))
    return results


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(sites, layout):
    for actual, expected in sites[layout]:
        assert actual == expected


def test_equivalence_classes_group_tokens_by_occurrence_vector_and_nest(spark):
    def build_page(n):
        extra = "<div class=b><h2>Offer</h2></div>" * (n % 2)
        return f"<div class=a><h1>Title {n}</h1>{f'<p>Text {n}</p>' * (1 + n % 3)}</div>{extra}"

    sources = [build_page(n) for n in range(12)]
    parsed_pages = [parse_page(source) for source in sources]
    counts = [
        Counter(item.token for item in [*p.elements, *p.blocks]) for p in parsed_pages
    ]
    tokens_by_vector = defaultdict(set)
    for token in set().union(*counts):
        tokens_by_vector[tuple(count[token] for count in counts)].add(token)
    frequent_classes = [
        tokens
        for vector, tokens in tokens_by_vector.items()
        if sum(map(bool, vector)) >= 3
    ]

    rows = infer_templates(
        create_pages_df(spark, [("http://a.test", s) for s in sources * 2])
    ).collect()
    classes = defaultdict(set)
    for row in rows:
        classes[row.class_id].add(row.token // 2 * 2)
    assert sorted(map(sorted, classes.values())) == sorted(
        map(sorted, frequent_classes)
    )
    rows_by_token = {row.token: row for row in rows}
    root, article, title, paragraph, _, offer, _ = (
        rows_by_token[e.token] for e in parsed_pages[1].elements
    )
    assert root.parent == -1
    assert (paragraph.parent, offer.parent) == (title.token + 1, article.token + 1)
    assert (article.support, offer.support, offer.share) == (12, 6, 0.5)
    assert article.is_slot and not paragraph.is_slot


def test_saved_template_applies_to_unseen_pages(spark, tmp_path):
    def build_site(seeds):
        return create_pages_df(
            spark, [("http://a.test", generate_page("cryptic", n)[0]) for n in seeds]
        )

    infer_templates(build_site(range(10))).write.parquet(str(tmp_path / "templates"))
    templates = spark.read.parquet(str(tmp_path / "templates"))
    unseen_seeds = range(100, 110)
    expected = [generate_page("cryptic", n)[1] for n in unseen_seeds]
    assert extract_texts(build_site(unseen_seeds), templates) == expected
    assert extract_texts(build_site(unseen_seeds), templates.limit(0)) != expected


def test_handles_edge_cases_and_hosts_with_duplicate_pages(spark):
    long_text = prose(1, 40_000)
    cases = [
        (None, None, ""),
        ("http://a.test/", "", ""),
        ("no host", "Plain\n text, 1 < 2", "Plain text, 1 < 2"),
        ("http://b.test/", "<nav><a href=/>Home</a></nav><footer>Bye</footer>", ""),
        (
            None,
            "<P>a&amp;lt;b&nbsp;&#x1F600;<br>c<i>d</i><!-- <p>e --><p>f</b",
            "a&lt;b 😀 cd f",
        ),
        (
            None,
            "<p title='a>b'>x<script>'</p>'</script>y<span hidden>z</span></p><style>p",
            "xy",
        ),
        (None, f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "�A"),
        (None, "<form><h1>All</h1><p>in one form</p></form>", "All in one form"),
        (
            None,
            "<article><p>a</p><table><tr><td>b<td>c</table><ol><li>d</ol></article>",
            "a b c d",
        ),
        (
            None,
            "<article><p>a<section><h2>Comments (1)</h2><p>b</section></article>",
            "a",
        ),
        ("http://c.test/", f"<article><p>{long_text}", " ".join(long_text.split())),
    ]
    duplicate_html = f"<div class=a><h1>Same</h1><p>{prose(2, 36)}</p></div><div class=b>Offer {{}}</div>"
    cases += [
        ("http://d.test/", duplicate_html.format(n // 2), f"Same {prose(2, 36)}")
        for n in range(40)
    ]
    pages = create_pages_df(spark, [case[:2] for case in cases])
    pages = pages.withColumns(dict.fromkeys(("text", "host", "tokens"), lit("mine")))
    actual = collect_sorted_by_id(extract_main_text(pages), "page_id")
    assert [row.text for row in actual] == [expected for *_, expected in cases]
    assert {(row.host, row.tokens) for row in actual} == {("mine", "mine")}
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "piece", "<|<a |<a b='|<!--|<div>|</div>|<li><b>|&#1".split("|")
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_recorded_articles_with_or_without_semantic_markup(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages = queries.read_table(spark, data_dir, "pages")
    articles = [
        re.split("</?article>", row.html)[1]
        for row in collect_sorted_by_id(pages, "page_id")
    ]
    expected = [
        " ".join(html.unescape(re.sub("<.*?>", " ", text)).split()) for text in articles
    ]
    actual = collect_sorted_by_id(queries.main_texts(spark, data_dir), "page_id")
    assert [(row.text, row.n_chars) for row in actual] == [
        (text, len(text)) for text in expected
    ]

    generic_html = regexp_replace(
        "html", r'<(/?)(?:article|nav|footer|div class="ad")>', "<$1div>"
    )
    assert extract_texts(pages.withColumn("html", generic_html)) == expected
