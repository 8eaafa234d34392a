import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tagtide.llm import queries
from tagtide.llm.url_filter import (
    RULES_SCHEMA,
    SPAM_WORDS,
    filter_urls,
    build_host_links,
    match_rules,
    propagate_trust,
)
from tests.llm.support import assert_no_python_udfs, collect_sorted_by_id

LINKS_SCHEMA = "source string, target string, weight long"
SEEDS_SCHEMA = "host string, trust double, distrust double"

LONG_PATH = "/de/" + "x" * 50_000
LONG_HOST = "a." * 50_000 + "example.net"
# All URLs in these tests are synthetic.
CASES = [
    (None, "", "", None),
    ("example.net/en/", "", "", None),
    (
        "HTTP://WWW.Example.NET/en/a?x=/de/#f",
        "www.example.net",
        "/en/a",
        "example.net/en/",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
    ("http://example.net?next=http://a.org/fr/", "example.net", "", None),
    ("http://a.internet/", "a.internet", "/", None),
    ("://org/fr/\nx", "org", "/fr/\nx", "org/fr/"),
    ("http://É.example.com" + LONG_PATH, "É.example.com", LONG_PATH, "example.com/de/"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None),
    (f"http://{LONG_HOST}/en/", LONG_HOST, "/en/", "example.net/en/"),
]


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def run_url_filter(pages_df, links):
    spark = pages_df.sparkSession
    rules_df = spark.createDataFrame(queries.URL_RULES, RULES_SCHEMA)
    return filter_urls(pages_df, rules_df, spark.createDataFrame(links, LINKS_SCHEMA))


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        *queries.URL_RULES,
        queries.URL_RULES[0],
        ("allow", "net", "/"),
        ("block", None, "/"),
    ]
    pages_df = make_pages_df(spark, [case[0] for case in CASES] * 2).withColumn(
        "domain", lit("mine")
    )
    rows = collect_sorted_by_id(
        match_rules(pages_df, spark.createDataFrame(rules, RULES_SCHEMA)), "page_id"
    )
    assert [(row.url, row.host, row.path, row.rule) for row in rows] == CASES * 2
    assert [row.verdict for row in rows[1:4]] == [None, "allow", "block"]
    assert {row.domain for row in rows} == {"mine"}


def test_build_host_links_counts_cross_host_links(spark):
    html = """<a href="/own"><A class=x HREF='https://B.test/p'><a href=//c.test>
        <a href="http://a.test/"><a data-href="http://d.test"><a href="https://B.test/q">"""
    rows = [("http://a.test/1", html), ("http://a.test/2", html), (None, html)]
    rows += [("http://e.test", None)]
    links_df = build_host_links(spark.createDataFrame(rows, "url string, html string"))
    assert sorted(map(tuple, links_df.collect())) == [
        ("a.test", "b.test", 2),
        ("a.test", "c.test", 2),
    ]


def test_scores_match_exact_pagerank_solution(spark):
    rng, n = random.Random(0), 12
    links = [(rng.randrange(n), rng.randrange(n), rng.randint(1, 3)) for _ in range(40)]
    weights = np.zeros((n, n))
    for source, target, weight in links:
        weights[source, target] += weight
    link_rows = [(str(a), str(b), weight) for a, b, weight in links] + [
        (None, "1", 1),
        ("1", "2", 0),
    ]
    seeds = [("0", 1.0, None), ("0", 0.5, 0.0), ("1", 0.0, 1.0), (None, 1.0, 1.0)]
    score_rows = propagate_trust(
        spark.createDataFrame(link_rows, LINKS_SCHEMA),
        spark.createDataFrame(seeds, SEEDS_SCHEMA),
        damping=0.5,
    ).collect()
    for score_col, adjacency, seed in (
        ("trust", weights, 0),
        ("distrust", weights.T, 1),
    ):
        transition = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n) - 0.5 * transition.T, 0.5 * np.eye(n)[seed]
        )
        scores = {int(row.host): row[score_col] for row in score_rows}
        assert [scores.get(host, 0) for host in range(n)] == pytest.approx(
            expected, abs=3e-3
        )


def test_blocks_hosts_linking_to_but_not_linked_from_blocked_host(spark):
    hosts = [
        "casino.test",
        "poker.test",
        "feeder.test",
        "victim.test",
        "vouched.test",
        "a.org/fr",
    ]
    links = [("feeder.test", "casino.test", 9), ("casino.test", "victim.test", 9)]
    links += [("vouched.test", "poker.test", 9), ("a.org", "vouched.test", 1)]
    pages_df = make_pages_df(spark, [f"http://{host}/" for host in hosts] + [None])
    verdicts_df = run_url_filter(pages_df, links)
    assert_no_python_udfs(verdicts_df)
    assert [row.verdict for row in collect_sorted_by_id(verdicts_df, "page_id")] == [
        "block"
    ] * 3 + ["allow"] * 4


def test_isolated_seeds_do_not_affect_other_verdicts(spark):
    hosts = ["seed.net", "a.test", "b.test", "c.test"]
    links = [
        ("a.test", "seed.net", 1),
        ("b.test", "a.test", 1),
        ("c.test", "a.test", 1),
    ]
    for n_isolated in (0, 3000):
        isolated_hosts = [f"other{i}.net" for i in range(n_isolated)]
        pages_df = make_pages_df(
            spark, [f"http://{host}/" for host in hosts + isolated_hosts]
        )
        verdicts_df = run_url_filter(pages_df, links)
        rows = collect_sorted_by_id(verdicts_df, "page_id")[: len(hosts)]
        assert [row.verdict for row in rows] == ["block", "block", "allow", "allow"]
        expected = [0.15, 0.15 * 0.85, 0.15 * 0.85**2 / 2, 0.15 * 0.85**2 / 2]
        assert [row.distrust for row in rows] == pytest.approx(expected, abs=1e-3)


def test_small_distrust_contributions_accumulate_at_hub(spark):
    blocked_hosts = ["one.net", "two.net"] + [f"other{i}.net" for i in range(5000)]
    links = []
    for i in range(4000):
        first_hop = f"near{i}.test"
        second_hop = f"far{i}.test"
        links += [
            (first_hop, blocked_hosts[i % 2], 1),
            (second_hop, first_hop, 1),
            ("hub.test", second_hop, 1),
        ]
    pages_df = make_pages_df(
        spark, [f"http://{host}/" for host in ["hub.test", *blocked_hosts]]
    )
    hub = collect_sorted_by_id(run_url_filter(pages_df, links), "page_id")[0]
    assert hub.verdict == "block"
    assert hub.distrust == pytest.approx(2 * 0.15 * 0.85**3, abs=1e-3)


def test_low_threshold_is_applied_to_converged_scores(spark):
    links = [
        ("a.test", "seed.test", 1),
        ("b.test", "a.test", 1),
        ("c.test", "a.test", 1),
    ]
    seeds = [("seed.test", 0.0, 1e-5), ("unlinked.test", 0.0, 1.0)]
    verdicts_df = filter_urls(
        make_pages_df(spark, ["http://a.test/", "http://b.test/"]),
        spark.createDataFrame([], RULES_SCHEMA),
        spark.createDataFrame(links, LINKS_SCHEMA),
        spark.createDataFrame(seeds, SEEDS_SCHEMA),
        min_distrust=1e-6,
    )
    assert [row.verdict for row in collect_sorted_by_id(verdicts_df, "page_id")] == [
        "block",
        "allow",
    ]


def test_empty_tables(spark):
    rules_df = spark.createDataFrame([], RULES_SCHEMA)
    links_df = spark.createDataFrame([], LINKS_SCHEMA)
    assert filter_urls(make_pages_df(spark, []), rules_df, links_df).collect() == []
    page_df = make_pages_df(spark, ["http://a.test/"]).withColumn("trust", lit("old"))
    assert filter_urls(page_df, rules_df, links_df).select(
        "verdict", "trust"
    ).first() == ("allow", 0.0)


def compute_reference_verdicts(pages):
    """Yield (host, path, rule, verdict) for each (url, html) pair using exact PageRank scores."""
    parsed_urls = [re.search("://([^/?#]*)([^?#]*)", url).groups() for url, _ in pages]
    rule_matches = []
    for host, path in parsed_urls:
        candidates = [
            (domain + prefix, verdict)
            for verdict, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        rule_matches.append(
            max(candidates, key=lambda rule: len(rule[0]), default=(None, None))
        )
    hosts = sorted({host for host, _ in parsed_urls})
    weights = np.zeros((len(hosts), len(hosts)))
    for (host, _), (_, html) in zip(parsed_urls, pages):
        for target in set(re.findall('href="http://([^/]*)', html)) - {host}:
            weights[hosts.index(host), hosts.index(target)] += 1

    def get_seed_score(host, verdict):
        if set(re.split("[^a-z]+", host)) & set(SPAM_WORDS):
            return float(verdict == "block")
        return np.mean(
            [
                match[1] == verdict
                for parts, match in zip(parsed_urls, rule_matches)
                if parts[0] == host
            ]
        )

    def solve_pagerank(adjacency, verdict):
        transition = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        seeds = [0.15 * get_seed_score(host, verdict) for host in hosts]
        return dict(
            zip(hosts, np.linalg.solve(np.eye(len(hosts)) - 0.85 * transition.T, seeds))
        )

    trust = solve_pagerank(weights, "allow")
    distrust = solve_pagerank(weights.T, "block")
    for (host, path), (rule, verdict) in zip(parsed_urls, rule_matches):
        is_blocked = get_seed_score(host, "block") == 1 or distrust[host] > max(
            0.1, 2 * trust[host]
        )
        yield host, path, rule, verdict or ("block" if is_blocked else "allow")


def test_verdicts_match_reference_for_recorded_pages_and_link_farm(
    spark, data_root, tmp_path
):
    recorded_pages = collect_sorted_by_id(
        queries.read_table(spark, str(data_root / "sf0.01"), "pages"), "page_id"
    )
    link_farm = {
        "casino.test": [],
        "www.casino.test": [],
        "feeder.test": ["casino.test"],
    }
    link_farm |= {
        "poker.test": ["victim.test"],
        "vouched.test": ["poker.test"],
        "victim.test": [],
    }
    link_farm |= {"a.org": ["vouched.test"], "shop.feeder.test": []}
    pages = [(row.url, row.html) for row in recorded_pages]
    for host, targets in link_farm.items():
        pages.append(
            (f"http://{host}/fr/", "".join(f'<a href="http://{t}/">' for t in targets))
        )
    page_rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(page_rows, "page_id long, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    actual = collect_sorted_by_id(queries.url_verdicts(spark, str(tmp_path)), "page_id")
    assert [row[1:5] for row in actual] == list(compute_reference_verdicts(pages))
    by_host = {row.host: row for row in actual}
    assert (by_host["feeder.test"].verdict, by_host["vouched.test"].verdict) == (
        "block",
        "allow",
    )
    assert (
        by_host["shop.feeder.test"].family_distrust
        > by_host["shop.feeder.test"].distrust
        == 0
    )
