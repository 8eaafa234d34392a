"""Tests that approximate results match exact results within their stated error bounds."""

import bisect
import json
from collections import Counter, defaultdict

import pytest

from tagtide.operators.lengths import compute_length_quantiles
from tagtide.operators.traffic import count_visitors_per_path
from tagtide.operators.words import estimate_vocabulary_sizes
from tagtide.plans.catalog import PLANS
from tagtide.plans.sql import load_expected_sql
from tagtide.streaming.history import DistinctHashtagsJob
from tagtide.streaming.leaderboards import HeavyHittersJob
from tests.support import (
    LandingZone,
    to_dataframe,
    make_dataframe,
    lines,
    drop_last_commit,
    open_dataset,
    record,
    collect_sorted_rows,
    make_tweet,
)


@pytest.fixture(scope="module")
def dataset(data_root):
    return data_root / "sf0.1"


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def query_exact_result(dataset, plan_name, query):
    """Run `query` against a plan's exact output, exposed as the `result` CTE."""
    sql = f"WITH result AS ({load_expected_sql(plan_name)}) {query}"
    return open_dataset(dataset).execute(sql).fetchall()


def test_distinct_hashtags_per_minute_and_cumulative(spark, dataset):
    query = """
        SELECT epoch_ms(received_at) // 60000 * 60000, unnest(hashtag_entities).text FROM tweets
    """
    tags_by_minute = defaultdict(list)
    for minute, tag in open_dataset(dataset).execute(query).fetchall():
        if tag is not None:
            tags_by_minute[minute].append(tag)
    seen, expected = set(), []
    for minute, tags in sorted(tags_by_minute.items()):
        seen.update(tags)
        expected.append(
            (minute, len(tags), approx_count(len(set(tags))), approx_count(len(seen)))
        )
    assert (
        collect_sorted_rows(PLANS["distinct_hashtags_approx"](spark, str(dataset)))
        == expected
    )


def test_minute_spanning_restarts_is_counted_once(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "feed")
    folder = str(tmp_path / "job")
    DistinctHashtagsJob(spark, folder).run(
        landing.land([make_tweet(0, tags=["a", "a", ""])])
    )
    drop_last_commit(folder)
    new_tweets = [
        make_tweet(1, tags=["a", "b", None]),
        make_tweet(10**9, tags=["b", "c"]),
    ]
    job = DistinctHashtagsJob(spark, folder).run(landing.land(new_tweets))
    assert collect_sorted_rows(job.estimates()) == [
        (0, 5, 3, 3),
        (999_960_000, 2, 2, 4),
    ]


def test_file_arriving_one_hour_late_is_counted(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "feed")
    folder = str(tmp_path / "job")
    for ms, tag in ((0, "a"), (3_600_000, "b"), (3_600_001, "b"), (1, "c")):
        landing.land([make_tweet(ms, tags=[tag])])
    job = DistinctHashtagsJob(spark, folder).run(landing.stream(files_per_delivery=1))
    assert collect_sorted_rows(job.estimates()) == [(0, 2, 2, 2), (3_600_000, 2, 1, 3)]


def test_vocabulary_sizes(spark, dataset):
    words_sql = "result JOIN book_lines USING (line_id) WHERE word <> ''"
    query = f"SELECT file_name, count(*), count(DISTINCT word) FROM {words_sql} GROUP BY ROLLUP (1)"
    sizes = query_exact_result(dataset, "lowercase_words", query)
    expected = {name: (n, approx_count(n_distinct)) for name, n, n_distinct in sizes}
    actual = PLANS["vocabulary_size_approx"](spark, str(dataset)).collect()
    assert {row.file_name: (row.n_words, row.n_distinct) for row in actual} == expected


def test_file_without_words_has_empty_vocabulary(spark):
    book_lines = lines("A a b") + lines("", "  ", file_name="blank.txt")
    actual = collect_sorted_rows(
        estimate_vocabulary_sizes(to_dataframe(spark, "book_lines", book_lines))
    )
    assert actual == [(None, 3, 2), ("a.txt", 3, 2), ("blank.txt", 0, 0)]


def test_length_quantiles(spark, dataset):
    query = """
        SELECT lang, list(2 * length(text) - len(regexp_extract_all(text, '[\\x00-\\x{FFFF}]')))
        FROM tweets WHERE text IS NOT NULL AND lang IS NOT NULL GROUP BY lang
    """
    language_rows = open_dataset(dataset).execute(query).fetchall()
    lengths = {lang: sorted(values) for lang, values in language_rows}
    actual = PLANS["length_quantiles_approx"](spark, str(dataset)).collect()
    assert {row.lang: row.n_tweets for row in actual} == {
        k: len(v) for k, v in lengths.items()
    }
    for row in actual:
        values = lengths[row.lang]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            assert bisect.bisect_left(values, value) / len(values) <= quantile + 0.001
            assert bisect.bisect_right(values, value) / len(values) >= quantile - 0.001


def test_quantiles_are_exact_for_small_inputs(spark):
    tweets = [make_tweet(0, "a" * length) for length in range(1, 101)]
    tweets += [
        make_tweet(0, "", lang=""),
        make_tweet(0, "\U0001f600", lang=""),
        make_tweet(0, None, lang="de"),
    ]
    tweets += [make_tweet(0, "no language", lang=None)]
    actual = collect_sorted_rows(
        compute_length_quantiles(to_dataframe(spark, "tweets", tweets))
    )
    assert actual == [("", 2, 0, 2, 2), ("en", 100, 50, 90, 99)]


def test_null_ips_count_as_requests_but_not_visitors(spark):
    requests_df = make_dataframe(
        spark,
        path=["/a", "/a", "/a", "/b", None],
        ip=["1.1.1.1", "1.1.1.1", None, None, "2.2.2.2"],
    )
    assert collect_sorted_rows(count_visitors_per_path(requests_df)) == [
        ("/a", 3, 1),
        ("/b", 1, 0),
    ]


def test_visitors_per_path(spark, dataset):
    query = """
        SELECT split_part(split_part(request, ' ', 2), '?', 1) AS path, count(*), count(DISTINCT ip)
        FROM result
        WHERE path <> '' AND try_strptime(date_time, '[%d/%b/%Y:%H:%M:%S %z]') IS NOT NULL
        GROUP BY path
    """
    expected = [
        (path, n, approx_count(n_ips))
        for path, n, n_ips in query_exact_result(dataset, "parse_access_log", query)
    ]
    actual = collect_sorted_rows(PLANS["log_visitors_approx"](spark, str(dataset)))
    assert actual == sorted(expected, key=lambda row: row[0])


def assert_heavy_hitters(actual, exact_counts, share, error):
    total = sum(exact_counts.values())
    assert {row.total for row in actual} == {total}
    expected_tags = {tag for tag, n in exact_counts.items() if n >= share * total}
    assert expected_tags and expected_tags <= {row.hashtag for row in actual}
    for row in actual:
        assert 0 <= exact_counts[row.hashtag] - row.estimate <= error * total
        assert exact_counts[row.hashtag] >= (share - error) * total


def test_heavy_hitters_on_recorded_topic(spark, dataset):
    exact_counts = dict(
        query_exact_result(dataset, "hashtag_totals", "SELECT * FROM result")
    )
    actual = PLANS["leaderboard_heavy_hitters"](spark, str(dataset)).collect()
    assert_heavy_hitters(actual, exact_counts, share=0.005, error=0.001)


def test_heavy_hitters_are_found_with_bounded_state_on_long_tail_input(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "topic", "topic_records")
    folder = str(tmp_path / "job")
    exact_counts = Counter()
    for batch_id in range(4):
        tail_tags = [f"{batch_id}-{i % 30}" for i in range(60)]
        tags = ["steady"] * 12 + ["early"] * 45 * (batch_id == 0) + tail_tags
        exact_counts.update(tags)
        job = HeavyHittersJob(spark, folder, counters=19)
        job.run(landing.land([record(json.dumps({"hashtags": tags}))]))
        assert job.state.rows(batch_id).count() <= 19
        drop_last_commit(folder)
    assert_heavy_hitters(
        job.heavy_hitters(share=0.13).collect(), exact_counts, share=0.13, error=0.05
    )
    with pytest.raises(ValueError):
        job.heavy_hitters(share=0.01)
