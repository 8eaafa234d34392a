"""Test sliding windows, running aggregates and ranks against plain Python implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id

from tagtide import session
from tagtide.functions.time import ALL_TIME, TimeRange
from tagtide.operators import running, sliding, trends
from tagtide.operators.lengths import with_running_max_length
from tagtide.operators.ranking import build_leaderboard, number_rows
from tagtide.operators.sessions import merge_intervals, sessionize
from tagtide.operators.sliding import SlidingWindow
from tests.support import make_dataframe, collect_sorted_rows

SLIDE = 10
SPANS = [ALL_TIME, TimeRange(35, 400), TimeRange(100, 130)]


@pytest.fixture(scope="module")
def uses():
    """Return (pane end, hashtag) pairs with a long tail, a spike, gaps, ties and pre-epoch times."""
    rng = random.Random(1)
    baseline = [
        (rng.randint(-20, 60), f"t{int(rng.paretovariate(0.7))}") for _ in range(900)
    ]
    surge = [(rng.randint(20, 22), "surge") for _ in range(200)]
    after_gap = [
        (150, "\uffff"),
        (150, "\U0001f600"),
        (150, ""),
        (151, "t1"),
        (1100, "t1"),
    ]
    return [(pane * SLIDE, tag) for pane, tag in baseline + surge + after_gap]


@pytest.fixture(scope="module")
def panes(spark, uses):
    counts = Counter(uses)
    pane_ends, tags = zip(*counts)
    return make_dataframe(
        spark, batch_ms=pane_ends, hashtag=tags, n=list(counts.values())
    )


def count_tags_by_window(occurrences, window):
    offsets = range(0, window.length, SLIDE)
    return Counter(
        (end + offset, tag) for end, tag in occurrences for offset in offsets
    )


def top(counts, k):
    """Return the top k (end, hashtag, n, rank) rows per window from (end, hashtag) counts."""
    ordered = sorted((end, -n, tag) for (end, tag), n in counts.items())
    return sorted(
        (end, tag, -n, rank)
        for _, group in itertools.groupby(ordered, lambda row: row[0])
        for rank, (end, n, tag) in enumerate(itertools.islice(group, k), 1)
    )


def filter_to_span(span, rows):
    return sorted(row for row in rows if span.after < row[0] <= span.until)


@pytest.mark.parametrize("span", SPANS)
def test_sliding_counts(panes, uses, span):
    window = SlidingWindow(30 * SLIDE, SLIDE)
    expected = [(*key, n) for key, n in count_tags_by_window(uses, window).items()]
    result_df = sliding.sliding_counts(panes, ["hashtag"], window, span)
    assert collect_sorted_rows(result_df) == filter_to_span(span, expected)


@pytest.mark.parametrize("span", SPANS)
def test_zero_filled_series_run_from_first_occurrence_to_last_window(panes, uses, span):
    window = SlidingWindow(3 * SLIDE, SLIDE)
    counts = count_tags_by_window(uses, window)
    last_end = max(end for end, _ in counts)
    first_end_by_tag = {tag: end for end, tag in sorted(counts, reverse=True)}
    expected = [
        (end, tag, counts[end, tag])
        for tag, first_end in first_end_by_tag.items()
        for end in range(first_end, last_end + 1, SLIDE)
    ]
    result_df = sliding.sliding_counts_with_zeros(panes, ["hashtag"], window, span)
    assert collect_sorted_rows(result_df) == filter_to_span(span, expected)


@pytest.mark.parametrize(
    ("length", "k", "span"),
    [
        (1, 3, ALL_TIME),
        (7, 1, ALL_TIME),
        (31, 3, ALL_TIME),
        *((30, 10, span) for span in SPANS),
    ],
)
def test_sliding_top_k_is_exact_with_pruning(panes, uses, length, k, span):
    window = SlidingWindow(length * SLIDE, SLIDE)
    result_df = sliding.sliding_top_k(panes, "hashtag", window, k, span=span)
    assert collect_sorted_rows(result_df) == filter_to_span(
        span, top(count_tags_by_window(uses, window), k)
    )


def test_sliding_top_k_is_exact_when_candidates_exceed_broadcast_threshold(
    panes, uses, monkeypatch
):
    monkeypatch.setattr(session, "BROADCAST_BYTES", 0)
    window = SlidingWindow(30 * SLIDE, SLIDE)
    result_df = sliding.sliding_top_k(panes, "hashtag", window, 5)
    assert collect_sorted_rows(result_df) == top(count_tags_by_window(uses, window), 5)


@pytest.mark.parametrize(
    ("block", "span"), [(4096, ALL_TIME), (11, ALL_TIME), (64, TimeRange(35, 400))]
)
def test_cumulative_top_k_is_exact(panes, uses, monkeypatch, block, span):
    monkeypatch.setattr(trends, "_PLACES_PER_BLOCK", block)
    pane_ends = {end for end, _ in uses}
    cumulative_counts = Counter(
        (cutoff, tag) for end, tag in uses for cutoff in pane_ends if end <= cutoff
    )
    assert collect_sorted_rows(
        trends.cumulative_top_k(panes, 3, SLIDE, span)
    ) == filter_to_span(span, top(cumulative_counts, 3))


@pytest.mark.parametrize(("length", "slide"), [(25, 10), (0, 10), (10, 0)])
def test_window_length_must_be_positive_multiple_of_slide(length, slide):
    with pytest.raises(ValueError):
        SlidingWindow(length, slide)


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_accumulate_across_blocks(spark, inclusive):
    rng = random.Random(2)
    positions = range(-5 * running.POSITIONS_PER_BLOCK, 5 * running.POSITIONS_PER_BLOCK)
    rows = [
        (g, pos, rng.randint(-9, 99)) for g in "ab" for pos in rng.sample(positions, 40)
    ]
    expected = []
    for group, pos, value in rows:
        frame_values = [
            v for g, p, v in rows if g == group and (p < pos or inclusive and p == pos)
        ]
        expected.append(
            (
                group,
                pos,
                value,
                sum(frame_values) if frame_values else None,
                max(frame_values, default=None),
            )
        )
    result_df = running.with_running_aggregates(
        make_dataframe(spark, **dict(zip(("group", "at", "value"), zip(*rows)))),
        "at",
        {"total": (F.sum, "value"), "most": (F.max, "value")},
        by=["group"],
        inclusive=inclusive,
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_running_max_length_orders_by_arrival_then_id_and_keeps_duplicates(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50) * 100, i, rng.randint(0, i)) for i in range(300)]
    rows = sorted(rows + rows[:50])
    arrival_times, ids, lengths = zip(*rows)
    batch_ends = [ms // 1000 * 1000 + 1000 for ms in arrival_times]
    input_df = make_dataframe(
        spark,
        received_ms=arrival_times,
        id=ids,
        text_length=lengths,
        batch_ms=batch_ends,
    )
    running_max = list(itertools.accumulate(lengths, max, initial=120))[1:]
    actual = collect_sorted_rows(
        with_running_max_length(input_df, start=120),
        "received_ms",
        "id",
        "longest_so_far",
    )
    assert actual == list(zip(arrival_times, ids, running_max))


def test_number_rows_splits_skewed_group_across_partitions(spark):
    skewed_df = spark.range(60_000).select(
        least(col("id") % 9, lit(2)).alias("group"), "id"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = number_rows(skewed_df, ["group"], ["id"], "place")
        actual = collect_sorted_rows(
            numbered_df.withColumn("task", spark_partition_id())
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for _, group in itertools.groupby(actual, lambda row: row[0]):
        row_numbers = [row[2] for row in group]
        assert row_numbers == list(range(len(row_numbers)))
    assert len({partition_id for group, _, _, partition_id in actual if group == 2}) > 1


def test_leaderboard_breaks_ties_by_code_point(spark):
    counts_df = make_dataframe(
        spark, hashtag=["\U0001f600", "a", "\uffff", "B", "top"], n=[1, 1, 1, 1, 2]
    )
    ranked = collect_sorted_rows(
        build_leaderboard(counts_df, "hashtag"), "rank", "hashtag"
    )
    assert ranked == list(enumerate(["top", "B", "a", "\uffff", "\U0001f600"], 1))


def test_gap_equal_to_timeout_does_not_split_session(spark):
    times = [-5, 25, 25, 55, 86, 200]
    events_df = make_dataframe(
        spark, key=["k"] * 6, first_ms=times, last_ms=times, n=[1] * 6
    )
    result_df = sessionize(
        merge_intervals(events_df, "key", 30, ["n"]), "key", 30, F.sum("n")
    )
    assert collect_sorted_rows(result_df) == [
        ("k", -5, 55, 4),
        ("k", 86, 86, 1),
        ("k", 200, 200, 1),
    ]
