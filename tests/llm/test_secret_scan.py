import hashlib
import random
import re

from pyspark.sql.functions import lit

from tagtide.llm import queries
from tagtide.llm.secret_scan import DETECTORS, SECRET, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_sorted_by_id,
    create_text_df,
    numbered,
)

# All credentials in these tests are synthetic.
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_SECRET = "Zm9vYmFy/MadeUp+0123456789abcdEFGH"
SECRET_NAME_PATTERN = "(?ai:password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
STRONG_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)


def plain_spans(text, group=1):
    spans = sorted(
        (match.start(group), order, kind, match.end(1))
        for order, (kind, pattern, min_length) in enumerate(STRONG_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in spans]


def test_strong_spans_match_reference(spark):
    parts = [
        "token",
        "API_KEY",
        "paſſwd",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "AKIA",
        "ABCD1234" * 2,
    ]
    parts += ["abcdef012345", "x", "Secret", "token=token: "]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[0],
        ("0123456789ab" * 2 + " ") * 5000,
        "f" * 200_000,
    ]
    findings_df = find_secrets(
        numbered(spark, texts).withColumn("digest", lit("other"))
    )
    assert_no_python_udfs(findings_df)
    strong_spans = [
        [f[:3] for f in row.findings if f.strong]
        for row in collect_sorted_by_id(findings_df)
    ]
    assert strong_spans == list(map(plain_spans, texts))


def test_weak_matches_require_a_nearby_complementary_match(spark):
    filler = " word" * 50
    cases = [
        (f"{ACCESS_KEY} {HIGH_ENTROPY_SECRET}", ["access", "random"]),
        (f"just {HIGH_ENTROPY_SECRET}", []),
        (f"{ACCESS_KEY}\n\n{HIGH_ENTROPY_SECRET}", ["access"]),
        (f"{ACCESS_KEY}{filler} {HIGH_ENTROPY_SECRET}", ["access"]),
        ("user=ann https://db.test/x", []),
        (f"pwd=open1 {HIGH_ENTROPY_SECRET}", []),
        (
            "user: ann\npwd: open1\nhost = db.test:5432",
            ["account", "passphrase", "host"],
        ),
        ("https://api.test/v1 with token=madeup123", ["url", "assign"]),
        (f"https://cdn.test/{HIGH_ENTROPY_SECRET}", []),
        ("pwd=open1" + " " * 195 + "user=ann", ["passphrase", "account"]),
        ("pwd=open1" + " " * 196 + "user=ann", []),
        (
            "postgres://ann:p@ss@db.test:5432/x",
            ["url_user", "url_password", "url_host"],
        ),
        ("redis://:open1@cache.test", ["url_password", "url_host"]),
        ("ssh://ann@git.test:22/x and http://a.test:80/@ann", []),
    ]
    actual = collect_sorted_by_id(
        find_secrets(numbered(spark, [text for text, _ in cases]))
    )
    assert [[f.kind for f in row.findings] for row in actual] == [
        kinds for _, kinds in cases
    ]
    assert [row.findings[0].linked for row in (actual[0], actual[2])] == [True, False]


def compute_reference_findings(text, max_distance):
    """Yield strong or linked findings by comparing all pairs of candidate matches."""
    candidates = sorted(
        (match.start(1), order, match.end(1), detector)
        for order, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.A)
        if len(match[1]) >= detector.min_length
    )
    for start, _, end, current_detector in candidates:
        linked = any(
            (current_detector.role == SECRET) != (other_detector.role == SECRET)
            and 0 <= max(start - other_end, other_start - end) <= max_distance
            and "\n\n" not in text[min(end, other_end) : max(start, other_start)]
            for other_start, _, other_end, other_detector in candidates
        )
        if current_detector.strong or linked:
            yield current_detector, start, end, linked


def test_links_and_redactions_match_brute_force(spark):
    parts = [
        ACCESS_KEY,
        HIGH_ENTROPY_SECRET,
        "pwd=open1",
        "user: ann",
        "host=db.test",
        "my://ann:pw@db.test/x",
    ]
    parts += ["token=" + "ab" * 12, "\n\n", "\ufeff😀", *["some filler"] * 8]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(parts, k=12)) for _ in range(150)]
    texts.append(f"{ACCESS_KEY}\ufeff{ACCESS_KEY}")
    docs = numbered(spark, [*texts, texts[0], *EDGE_CASE_TEXTS]).withColumn(
        "gap", lit("mine")
    )
    redacted_df = redact_secrets(docs, "\0", reach=25)
    assert_no_python_udfs(redacted_df)
    assert redacted_df.columns == docs.columns
    results = zip(
        collect_sorted_by_id(docs),
        collect_sorted_by_id(find_secrets(docs, reach=25)),
        collect_sorted_by_id(redacted_df),
        strict=True,
    )
    for doc, row, redacted_row in results:
        expected = list(compute_reference_findings(doc.text or "", 25))
        assert row.findings == [
            (d.kind, *span, d.strong, linked) for d, *span, linked in expected
        ]
        redacted_offsets = {
            n
            for d, *span, _ in expected
            if d.strong or d.role == SECRET
            for n in range(*span)
        }
        expected_chars = (
            "\0" * (n - 1 not in redacted_offsets) if n in redacted_offsets else c
            for n, c in enumerate(doc.text or "")
        )
        assert redacted_row.text == (doc.text and "".join(expected_chars))


def test_rows_with_duplicate_or_null_keys_are_scanned_independently(spark):
    rows = [(1, ACCESS_KEY), (1, ACCESS_KEY), (1, "clean"), (None, f"x {ACCESS_KEY}")]
    actual = find_secrets(create_text_df(spark, rows)).collect()
    starts = sorted(
        (row.doc_id or 0, [f.start for f in row.findings]) for row in actual
    )
    assert starts == [(0, [2]), (1, []), (1, [0]), (1, [0])]
    assert find_secrets(create_text_df(spark, [])).collect() == []


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        ('😀 Token = "' + "ab" * 12 + '"', "assign:2:35,hex:11:35"),
        (f"api_key={ACCESS_KEY}", "assign:0:28,access:8:28"),
        ("f" * 23 + "apikey:madeup", "hex:0:24,assign:23:36"),
        ("password=short secret=madeup", "assign:15:28"),
        ("token=token: madeup", ""),
        (None, ""),
    ]
    texts = [text for text, _ in cases] + ["user=ann token=madeup"]
    numbered(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    *rows, linked_row = collect_sorted_by_id(queries.secret_spans(spark, str(tmp_path)))
    for row, (_, spans) in zip(rows, cases, strict=True):
        assert (row.spans, row.base_sha256) == (
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
    assert linked_row.spans == "account:5:8,assign:9:21"


def test_spans_match_reference_on_sample_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = collect_sorted_by_id(queries.read_table(spark, data_dir, "documents"))
    for doc, row in zip(
        docs, collect_sorted_by_id(queries.secret_spans(spark, data_dir)), strict=True
    ):
        spans = plain_spans(doc.text, group=0)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(s[0] == kind for s in spans) for kind, *_ in STRONG_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
