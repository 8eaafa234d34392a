"""Tests for reports on a small edge-case dataset and on an empty dataset.

All rows, including the malformed ones, are synthetic.
"""

import random

import pyarrow.parquet as pq
import pytest

from tagtide.plans.catalog import PLANS
from tagtide.plans.sql import load_expected_sql
from tagtide.sources.recordings import TABLE_SCHEMAS
from tests.support import (
    to_arrow_table,
    assert_matches,
    lines,
    open_dataset,
    record,
    run_cases_concurrently,
    make_tweet,
)

START_MS = 1_700_000_040_000
YEAR_MS = 365 * 86_400_000
TAGS = ["a", "A", "İ", "i̇", "ΟΔΟΣ", "", " ", 'q"\\', "￿", "\U0001f600", None]
TEXT_FRAGMENTS = [
    "#a",
    "#A",
    "#",
    "##",
    "#İ",
    "#a\n#b",
    "x#y",
    "Word",
    "word,",
    "",
    "\r",
    "\x00",
    "ẞ",
    "😀",
]

REPORTS = [
    "archive_word_count",
    "batch_length_totals",
    "book_keywords",
    "feed_delay_report",
    "feed_outages",
    "hashtag_components",
    "hashtag_decayed_scores",
    "hashtag_lifetimes",
    "hashtag_spellings",
    "hashtag_token_entity_gap",
    "hashtag_top_words",
    "hashtag_trend_forecast",
    "leaderboard_snapshots",
    "length_by_language",
    "log_traffic_rollup",
    "longest_tweets",
    "record_running_max",
    "related_hashtags",
    "relay_reconciliation",
    "topic_offset_audit",
    "topic_throughput",
    "trending_spells",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def random_timestamp_ms():
        """Return a timestamp on or near a minute boundary, occasionally a year earlier."""
        minute = rng.choice([*range(12), -YEAR_MS // 60_000])
        return START_MS + minute * 60_000 + rng.choice([-1, 0, 0, 1, 10_000, 10_001])

    def random_text():
        return " ".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(7)))

    def random_tags():
        return rng.choice([None, rng.choices(TAGS, k=rng.randrange(5))])

    def random_log_line():
        ip = rng.choice(["", "1.1.1.1", "01.1.1.1"])
        size = rng.choice(["-", "7", "9" * 16])
        timestamp = rng.choice(
            ["31/Dec/2023:23:59:59 -0030", "01/Jan/2024:00:00:00 +0000", "never"]
        )
        return f'{ip} - - [{timestamp}] "GET / HTTP/1.1" {rng.choice([200, 503])} {size} "" ""'

    # The same ID can have different contents at different times, and any row can be duplicated.
    arrivals = {(rng.randrange(-5, 200), random_timestamp_ms()) for _ in range(500)}
    tweets = [
        make_tweet(
            ms,
            rng.choice([None, random_text(), random_text()]),
            random_tags(),
            id=tweet_id,
            lang=rng.choice(["en", "en", "EN", "", None]),
            created_at=random_timestamp_ms(),
        )
        for tweet_id, ms in sorted(arrivals)
    ]
    records = [
        record(
            rng.choice(
                [
                    None,
                    b"",
                    b"\xff",
                    {"id": rng.randrange(300), "hashtags": random_tags()},
                ]
            ),
            random_timestamp_ms(),
            rng.choice([None, b"", b"\xfe", b"\xff"]),
            partition_no=rng.randrange(2),
            record_offset=offset,
        )
        for offset in rng.sample([*range(8000, 8400), *range(2**40, 2**40 + 50)], 300)
    ]
    book_lines = [
        row
        for name in ("", "a", "A")
        for row in lines(random_text(), random_text(), file_name=name)
    ]
    return {
        "tweets": tweets + tweets[:40] + tweets[:1] * 200,
        "topic_records": records,
        "book_lines": book_lines + lines("  ", file_name="blank"),
        "access_log_lines": lines(*(random_log_line() for _ in range(60))),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    dataset_dirs = {}
    for dataset, tables in (("awkward", make_edge_case_tables()), ("empty", {})):
        dataset_dirs[dataset] = tmp_path_factory.mktemp(dataset)
        for name in TABLE_SCHEMAS:
            pq.write_table(
                to_arrow_table(name, tables.get(name, [])),
                dataset_dirs[dataset] / f"{name}.parquet",
            )

    def compare_with_sql(case):
        dataset, name = case
        result_df = PLANS[name](spark, str(dataset_dirs[dataset]))
        return assert_matches(
            result_df, open_dataset(dataset_dirs[dataset]), load_expected_sql(name)
        )

    yield from run_cases_concurrently(request, compare_with_sql)


@pytest.mark.parametrize("case", [("awkward", name) for name in REPORTS], ids=REPORTS)
def test_report_matches_reference_sql_on_edge_cases(comparisons, case):
    assert comparisons[case].result() > 0


@pytest.mark.parametrize("case", [("empty", name) for name in REPORTS], ids=REPORTS)
def test_report_returns_at_most_grand_total_on_empty_input(comparisons, case):
    assert comparisons[case].result() <= 1
