"""Test plans and their reference SQL against small, hand-computed examples."""

import math

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tagtide.plans.catalog import PLANS
from tagtide.plans.sql import load_expected_sql
from tagtide.sources.recordings import TABLE_SCHEMAS
from tests.support import (
    to_arrow_table,
    lines,
    open_dataset,
    record,
    collect_sorted_rows,
    run_cases_concurrently,
    sort_rows,
    make_tweet,
)

SMILE = "\U0001f600"


def make_tagged_tweets(*tag_lists):
    return [make_tweet(0, tags=tags) for tags in tag_lists]


# Plan name -> (input, expected rows). Input is a list of tweets or a dict of rows by table name.
EXAMPLES = {
    "trending_spells": (
        [
            make_tweet(0, "#a #b #b"),
            make_tweet(31_000, "#a"),
            make_tweet(1_010_000, "#c"),
        ],
        [
            ("#a", 1000, 30_000, 30, 2, 1),
            ("#a", 32_000, 61_000, 30, 1, 1),
            ("#b", 1000, 30_000, 30, 1, 2),
            ("#c", 1_011_000, 1_040_000, 30, 1, 1),
        ],
    ),
    "hashtag_surges": (
        [make_tweet(minute * 60_000, tags="aaaaabbbb") for minute in (0, 5, 6, 7)],
        [(300_000, "a", 5, 5), (360_000, "a", 5, 5)],
    ),
    "hashtag_bursts": (
        [make_tweet(ms, tags="a") for ms in (0, 30_000, 60_001)],
        [("a", 0, 30_000, 2), ("a", 60_001, 60_001, 1)],
    ),
    "hashtag_lifetimes": (
        [
            make_tweet(0, tags="aa", id=-1),
            make_tweet(0, tags="aa", id=-1, received_at=5),
            make_tweet(61_000, tags="a", lang="de"),
            make_tweet(62_000, tags="a", lang=None),
        ],
        [("a", 3, 0, 62_000, 2, 60_000, 2)],
    ),
    "hashtag_pairs": (
        make_tagged_tweets("baa", "abC"),
        [("C", "a", 1), ("C", "b", 1), ("a", "b", 2)],
    ),
    "related_hashtags": (
        make_tagged_tweets("ab", "ab", "a", "ac"),
        [("a", "b", 2, 0.5, 1), ("b", "a", 2, 0.5, 1)],
    ),
    "hashtag_components": (
        make_tagged_tweets("ab", "ab", "bc", "bc", "cd"),
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
    ),
    "hashtag_late_corrections": (
        [make_tweet(ms, tags="a", created_at=0) for ms in (70_000, 70_001)],
        [(0, "a", 2, 1)],
    ),
    "hashtag_decayed_scores": (
        [make_tweet(0, tags="a"), make_tweet(60_000, tags="a"), make_tweet(120_000)],
        [("a", 2, 0.75)],
    ),
    "tweets_with_trending_tags": (
        [
            make_tweet(0, "#a #b #b"),
            make_tweet(999, "#a"),
            make_tweet(1000, "#b #a", id=-3),
            make_tweet(31_000, "#b", id=-2),
            make_tweet(62_000, "#b"),
        ],
        [(-3, 1000, "#a", 1), (-2, 31_000, "#b", 2)],
    ),
    "trending_words": (
        [make_tweet(59_999, "B b a\tb  A"), make_tweet(0, "nicht", lang="de")],
        [(0, "a", 1, 2), (0, "a\tb", 1, 3), (0, "b", 2, 1)],
    ),
    "length_by_language": (
        [
            make_tweet(0, "abc"),
            make_tweet(60_000, SMILE),
            make_tweet(0, "", lang=None),
            make_tweet(0, None),
        ],
        [
            ("all", None, None, 3, 5, 1, 0, 3),
            ("lang", None, None, 1, 0, 0, 0, 0),
            ("lang", "en", None, 2, 5, 2, 2, 3),
            ("minute", None, 0, 1, 0, 0, 0, 0),
            ("minute", "en", 0, 1, 3, 3, 3, 3),
            ("minute", "en", 60_000, 1, 2, 2, 2, 2),
        ],
    ),
    "longest_tweets": (
        [
            make_tweet(0, "ab", id=-2),
            make_tweet(0, "ab", id=-2, received_at=1),
            make_tweet(0, SMILE, id=-1),
        ],
        [("en", 1, -2, 2, "ab"), ("en", 2, -1, 2, SMILE)],
    ),
    "hashtag_top_words": (
        [make_tweet(0, "#a #a X x y")],
        [("#a", "x", 2, 1), ("#a", "y", 1, 2)],
    ),
    "sliding_length_stats": (
        [make_tweet(0, "abcd"), make_tweet(29_000, "a")],
        [
            *((end, 1, 4, 4, 4) for end in range(1000, 30_000, 1000)),
            (30_000, 2, 5, 2, 4),
            *((end, 1, 1, 1, 1) for end in range(31_000, 60_000, 1000)),
        ],
    ),
    "feed_outages": (
        [make_tweet(ms, None) for ms in (999, 1000, 3000, 3999, 7500)],
        [(2000, 3000, 1, 2), (4000, 7000, 3, 1)],
    ),
    "feed_delay_report": (
        [
            make_tweet(59_999, created_at=59_999 - delay)
            for delay in (-1, 0, 10_000, 10_001)
        ]
        + [make_tweet(60_000, created_at=59_000)],
        [(0, 4, 1, 1, 0, 10_001, 10_001), (60_000, 1, 0, 0, 1000, 1000, 1000)],
    ),
    "hashtag_spellings": (
        make_tagged_tweets(["Rain", "rain", "RAIN"], ["rain", "Rain", "é", "E"]),
        [("e", 1, 1, "E", 1), ("rain", 5, 3, "Rain", 2), ("é", 1, 1, "é", 1)],
    ),
    "hashtag_token_entity_gap": (
        [
            make_tweet(0, "#a #a #b, #", "ab"),
            make_tweet(0, "x\n#a", "aa"),
            make_tweet(0, None, None),
        ],
        [("", 1, 0, 0), ("a", 2, 3, 1), ("b", 0, 1, 0), ("b,", 1, 0, 0)],
    ),
    "hashtag_trend_forecast": (
        [
            make_tweet(60_000 * x, tags=["up"] * x + ["flat"] + ["rare"] * (x > 0))
            for x in range(11)
        ],
        [
            ("flat", 10, approx(0, abs=1e-9), approx(1)),
            ("up", 45, approx(1), approx(10)),
        ],
    ),
    "topic_throughput": (
        {
            "topic_records": [
                *(record("ab", 0, b"k", partition_no=n) for n in (2, 1)),
                *(
                    record(None, 59_999, key, partition_no=n)
                    for n, key in ((2, b""), (1, None))
                ),
                record("é", 60_000),
            ]
        },
        [("twitter", 0, 4, 6, 2, 1, 0.5), ("twitter", 60_000, 1, 2, 0, 0, 1.0)],
    ),
    "relay_reconciliation": (
        {
            "tweets": [
                make_tweet(0, id=1),
                make_tweet(0, id=1),
                make_tweet(0, None, id=2),
            ],
            "topic_records": [
                *map(record, ({"id": "1"}, {"id": 3}, {"id": 3}, '{"id":2'))
            ],
        },
        [(1, 2, 1, "both"), (2, 1, 0, "feed_only"), (3, 0, 2, "topic_only")],
    ),
    "log_traffic_rollup": (
        {
            "access_log_lines": lines(
                '1.1.1.1 - - [01/Jan/1970:00:59:59 +0000] "GET /" 200 7 "" ""',
                '1.1.1.1 - - [01/Jan/1970:00:30:00 -0030] "GET /" 200 - "" ""',
                ' - - [01/Jan/1970:01:00:00 +0000] "GET /" 404 5 "" ""',
                '2.2.2.2 - - [never] "GET /" 200 9 "" ""',
            )
        },
        [
            (None, None, 3, 12, 1),
            *((0, None, 1, 7, 1), (0, "200", 1, 7, 1), (3_600_000, None, 2, 5, 1)),
            *((3_600_000, "200", 1, 0, 1), (3_600_000, "404", 1, 5, 0)),
        ],
    ),
    "book_keywords": (
        {
            "book_lines": lines("The whale  WHALE", "sea")
            + lines("the sea,", file_name="b.txt")
        },
        [
            ("a.txt", "sea", 1, 1, approx(math.log(2)), 2),
            ("a.txt", "whale", 2, 1, approx(math.log(4)), 1),
            ("b.txt", "sea,", 1, 1, approx(math.log(2)), 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    dataset_dirs = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}
    for name, (input_data, _) in EXAMPLES.items():
        tables = input_data if isinstance(input_data, dict) else {"tweets": input_data}
        for table_name in TABLE_SCHEMAS:
            arrow_table = to_arrow_table(table_name, tables.get(table_name, []))
            pq.write_table(arrow_table, dataset_dirs[name] / f"{table_name}.parquet")
    return dataset_dirs


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_plan(name):
        return collect_sorted_rows(PLANS[name](spark, str(folders[name])))

    yield from run_cases_concurrently(request, run_plan)


@pytest.mark.parametrize("case", EXAMPLES)
def test_plan_returns_expected_rows(results, case):
    assert results[case].result() == EXAMPLES[case][1]


@pytest.mark.parametrize("name", EXAMPLES)
def test_reference_sql_returns_expected_rows(folders, name):
    actual = open_dataset(folders[name]).execute(load_expected_sql(name)).fetchall()
    assert sort_rows(actual) == EXAMPLES[name][1]
