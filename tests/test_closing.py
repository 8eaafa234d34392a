"""Tests for batch finalization and the handling of on-time and late rows."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit, spark_partition_id, timestamp_seconds

from tagtide.operators.sliding import SlidingWindow
from tagtide.sinks import console
from tagtide.streaming.capture import CaptureJob, PreviewJob
from tagtide.streaming.lengths import (
    AverageLengthJob,
    LengthTotalsJob,
    LongestLengthJob,
)
from tagtide.streaming.revising import CreationTimeTrendingJob
from tagtide.streaming.state import VersionedState
from tagtide.streaming.trending import TrendingJob, ZeroFilledCountsJob
from tagtide.streaming.windowed import SlidingCountsJob, SlidingLengthJob
from tests.support import LandingZone, collect_sorted_rows, make_tweet


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path / "feed")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_window_is_emitted_once_after_it_closes(spark, feed, folder, shown):
    def make_job():
        return TrendingJob(spark, folder, window=SlidingWindow(2000, 1000), top=1)

    make_job().run(feed.land([make_tweet(0, "#a"), make_tweet(1500, "#b")]))
    assert shown() == ["Window ending at 1000 ms", "  1. #a (1)"]
    make_job().run(feed.land([make_tweet(1999, "#b"), make_tweet(2000, "#c #c #c")]))
    assert collect_sorted_rows(make_job().lists.read()) == [
        (1000, "#a", 1, 1),
        (2000, "#b", 2, 1),
    ]
    make_job().finish()
    assert collect_sorted_rows(make_job().lists.read())[2:] == [
        (3000, "#c", 3, 1),
        (4000, "#c", 3, 1),
    ]


def test_windows_advance_on_tweets_without_counted_hashtags(spark, feed, folder):
    def run_and_get_window_ends(*tweets):
        feed.land(tweets)
        job = TrendingJob(spark, folder, window=SlidingWindow(5000, 1000)).run(
            feed.source()
        )
        return [
            end for (end,) in collect_sorted_rows(job.lists.read(), "window_end_ms")
        ]

    assert run_and_get_window_ends(make_tweet(0, "#a"), make_tweet(1000, "no tag")) == [
        1000
    ]
    assert run_and_get_window_ends(make_tweet(3000, "#b", lang="de")) == [
        1000,
        2000,
        3000,
    ]
    assert run_and_get_window_ends(make_tweet(9000, None)) == [
        1000,
        2000,
        3000,
        4000,
        5000,
    ]


def test_zero_filled_counts_fill_gaps_and_store_each_hashtag_once(spark, feed, folder):
    for tweets in (
        [make_tweet(0, "#a #b"), make_tweet(4000, "no tag")],
        [make_tweet(5000, "#a #c"), make_tweet(6000, "no tag")],
        [make_tweet(6000, "#b"), make_tweet(20_000, "no tag")],
    ):
        feed.land(tweets)
        job = ZeroFilledCountsJob(spark, folder, window=SlidingWindow(2000, 1000)).run(
            feed.source()
        )
    job.finish()
    series = {
        "#a": [1, 1, 0, 0, 0, 1, 1, 0],
        "#b": [1, 1, 0, 0, 0, 0, 1, 1],
        "#c": [1, 1, 0],
    }
    assert collect_sorted_rows(job.counts.read()) == sorted(
        (8000 - 1000 * lag, tag, n)
        for tag in series
        for lag, n in enumerate(series[tag][::-1])
    )
    written_hashtags = [
        collect_sorted_rows(job.known.changed_by(batch_id), "hashtag")
        for batch_id in range(3)
    ]
    assert written_hashtags == [[("#a",), ("#b",)], [("#c",)], []]


@pytest.mark.parametrize("job_type", [SlidingCountsJob, SlidingLengthJob])
def test_rows_are_not_exploded_into_windows_before_aggregation(
    spark, feed, folder, job_type
):
    job, stream = job_type(spark, folder), feed.land(
        [make_tweet(ms, "#a") for ms in range(0, 2000, 50)]
    )
    plan = job.select(stream)._jdf.queryExecution().analyzed().toString()
    assert "sequence(" not in plan and "Expand" not in plan
    job.run(stream)
    assert spark.read.format("statestore").load(job.checkpoint.path).count() == 2


def test_preview_paginates_all_backlog_batches(spark, feed, folder, shown, monkeypatch):
    dataframe_cls = type(spark.range(0))
    page_sizes = []
    original_to_local_iterator = dataframe_cls.toLocalIterator

    def spy_to_local_iterator(df):
        page_sizes.extend(
            row[1] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_to_local_iterator(df)

    monkeypatch.setattr(dataframe_cls, "toLocalIterator", spy_to_local_iterator)
    monkeypatch.setattr(console, "PAGE_ROWS", 500)
    feed.land(
        [
            make_tweet(1000 * second + n, f"{second}.{n}")
            for n in (1, 0)
            for second in range(1200)
        ]
    )
    PreviewJob(spark, folder).replay(feed.source())
    batches = (
        (f"Batch ending at {1000 * s + 1000} ms", f"{s}.0", f"{s}.1")
        for s in range(1200)
    )
    assert shown() == [line for batch in batches for line in batch]
    assert sum(page_sizes) == 2400 and max(page_sizes) < 1000


def test_failure_between_output_and_state_writes_does_not_duplicate_output(
    spark, feed, folder, monkeypatch
):
    feed.land([make_tweet(0, "abc"), make_tweet(0, "abcd"), make_tweet(2000, "a" * 10)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedState, "replace", lambda *_: 1 / 0)
        AverageLengthJob(spark, folder).run(feed.stream())
    job = AverageLengthJob(spark, folder).replay(feed.stream())
    assert collect_sorted_rows(job.report.read()) == [(1000, 2, 7, 3), (3000, 3, 17, 5)]


def test_late_row_logs_warning_and_is_still_counted(spark, feed, folder, caplog):
    AverageLengthJob(spark, folder).run(
        feed.land([make_tweet(0, "a"), make_tweet(5000, "bb")])
    )
    job = AverageLengthJob(spark, folder).replay(feed.land([make_tweet(1, "ccc")]))
    assert "1 rows came after their batch closed" in caplog.text
    assert collect_sorted_rows(job.stragglers.read(), "batch_ms", "n_chars") == [
        (1000, 3)
    ]
    assert collect_sorted_rows(job.report.read()) == [(1000, 1, 1, 1), (6000, 3, 6, 2)]


def test_late_row_is_archived_with_its_original_batch(spark, feed, folder):
    CaptureJob(spark, folder).run(
        feed.land([make_tweet(0, "a"), make_tweet(5000, "b")])
    )
    job = CaptureJob(spark, folder).replay(feed.land([make_tweet(1, "late")]))
    assert collect_sorted_rows(job.audit()) == [(1000, 2, 2, 2), (6000, 1, 3, 1)]
    assert collect_sorted_rows(job.archive.batch_lines()) == [
        (1000, "a"),
        (1000, "late"),
        (6000, "b"),
    ]


def test_live_job_closes_batches_after_each_micro_batch(spark, feed, folder):
    job = PreviewJob(spark, folder)
    stream = feed.land([make_tweet(0, "a"), make_tweet(1000, "b")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job.run, stream, every_ms=50, stop_when=lambda: 1 in job.state
        )
        while 0 not in job.state and not future.done():
            time.sleep(0.1)
        feed.land([make_tweet(2000, "c")])
        future.result(timeout=120)
    assert collect_sorted_rows(job.shown.read(), "text") == [("a",), ("b",)]


def test_trending_continues_and_capture_finishes_when_feed_is_idle(spark, feed, folder):
    feed.land([make_tweet(0, "#a"), make_tweet(1, "#a")])
    capture = CaptureJob(spark, f"{folder}/capture", limit=1, idle_ms=100)
    trending = TrendingJob(
        spark, f"{folder}/trending", window=SlidingWindow(3000, 1000), idle_ms=100
    )
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(job.run, feed.source(), every_ms=50)
            for job in (capture, trending)
        ]
        try:
            futures[0].result(timeout=120)
            for _ in range(600):
                if futures[1].done() or trending.lists.read().count() == 3:
                    break
                time.sleep(0.2)
        finally:
            capture.stop()
            trending.stop()
        futures[1].result()
    assert collect_sorted_rows(capture.audit()) == [(1000, 2, 2, 2)]
    assert collect_sorted_rows(trending.lists.read()) == [
        (end, "#a", 2, 1) for end in (1000, 2000, 3000)
    ]


def test_window_counts_emit_immediately_include_late_rows_and_evict_state(
    spark, feed, folder
):
    class TenMinuteClockJob(SlidingCountsJob):
        def reading_minute(self):
            return timestamp_seconds(lit(600 * len(list(feed.folder.iterdir()))))

    job = TenMinuteClockJob(spark, folder, window=SlidingWindow(2000, 1000))
    job.run(feed.land([make_tweet(0, "#a"), make_tweet(3_600_000, "#b")]))
    later_counts = [(3_601_000, "#b", 1), (3_602_000, "#b", 1)]
    assert collect_sorted_rows(job.counts()) == [
        (1000, "#a", 1),
        (2000, "#a", 1),
        *later_counts,
    ]
    job.run(feed.land([make_tweet(1, "#a #a")]))
    assert collect_sorted_rows(job.counts()) == [
        (1000, "#a", 3),
        (2000, "#a", 3),
        *later_counts,
    ]
    assert collect_sorted_rows(job.counts(job.changed_by(2))) == [
        (1000, "#a", 3),
        (2000, "#a", 3),
    ]
    assert spark.read.format("statestore").load(f"{folder}/_checkpoint").count() == 1


def test_delay_keeps_batches_open_for_late_rows(spark, feed, folder, shown):
    job = PreviewJob(spark, folder, rows=2, delay_ms=5000)
    job.run(
        feed.land(
            [make_tweet(900, "c"), make_tweet(500, None), make_tweet(5000, "next")]
        )
    )
    job.replay(feed.land([make_tweet(100, "a")]))
    assert shown() == [
        "Batch ending at 1000 ms",
        "a",
        "None",
        "Batch ending at 6000 ms",
        "next",
    ]


def test_running_max_never_resets_and_old_state_is_removed(spark, feed, folder):
    job = LongestLengthJob(spark, folder)
    for ms, length in ((0, 5), (1, 9), (1000, 2), (2000, 4)):
        job.run(feed.land([make_tweet(ms, "a" * length)]))
    job.finish()
    actual = collect_sorted_rows(job.report.read(), "received_ms", "longest_so_far")
    assert actual == [(0, 5), (1, 9), (1000, 9), (2000, 9)]
    assert job.state.folder.numbered("delivery=") == [6, 7]
    assert (job.folder / "_closings").numbered("") == []


def test_micro_batch_writes_only_new_rows_when_no_window_closes(spark, feed, folder):
    for ms in (9000, 0, 5000):
        feed.land([make_tweet(ms, "#a")])
    job = TrendingJob(spark, folder, window=SlidingWindow(1000, 1000), delay_ms=None)
    job.run(feed.stream(files_per_delivery=1))
    assert job.lists.read().isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(job.state.folder.path), "delivery"
    ) == [(0,), (1,), (2,)]
    job.finish()
    assert collect_sorted_rows(job.lists.read(), "window_end_ms") == [
        (1000,),
        (6000,),
        (10_000,),
    ]


def test_running_job_can_be_stopped_from_another_thread(spark, feed, folder):
    job = PreviewJob(spark, folder)
    stream = feed.land([make_tweet(0, "a"), make_tweet(1000, "b")])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, stream, every_ms=50)
        while 0 not in job.state and not future.done():
            time.sleep(0.1)
        job.stop()
        future.result(timeout=60)
    assert spark.streams.active == []
    assert collect_sorted_rows(job.replay(feed.stream()).shown.read(), "text") == [
        ("a",),
        ("b",),
    ]


def test_finished_job_rejects_new_input(spark, feed, folder):
    PreviewJob(spark, folder).replay(feed.land([make_tweet(0)]))
    with pytest.raises(Exception, match="takes no more input"):
        PreviewJob(spark, folder).run(feed.land([make_tweet(5000)]))


def test_restart_with_different_window_is_rejected(spark, feed, folder):
    TrendingJob(spark, folder).run(feed.stream())
    TrendingJob(spark, folder, top=3).run(feed.stream())
    with pytest.raises(ValueError, match="use a new folder"):
        TrendingJob(spark, folder, window=SlidingWindow(60_000, 1000)).run(
            feed.stream()
        )


def test_late_tweets_are_quarantined_and_future_tweets_do_not_close_windows(
    spark, feed, folder
):
    job = CreationTimeTrendingJob(spark, folder, window=SlidingWindow(1000, 1000))
    job.run(feed.land([make_tweet(20_000, "#future", created_at=99_000)]))
    on_time_tweet, late_tweet = (
        make_tweet(ms, "#a", created_at=11_000) for ms in (21_000, 21_001)
    )
    job.replay(
        feed.land(
            [on_time_tweet, late_tweet, make_tweet(50_000, "no tag", created_at=0)]
        )
    )
    assert collect_sorted_rows(job.lists()) == [
        (12_000, "#a", 1, 1),
        (100_000, "#future", 1, 1),
    ]
    assert collect_sorted_rows(job.late_tweets.read(), "text") == [("#a",), ("no tag",)]


def test_scheduled_runs_process_only_new_tweets(spark, feed, folder):
    LengthTotalsJob(spark, folder).run(feed.stream())
    LengthTotalsJob(spark, folder).run(
        feed.land([make_tweet(0, "abc"), make_tweet(0, None)])
    )
    LengthTotalsJob(spark, folder).run(feed.land([make_tweet(0, "\U0001f600")]))
    job = LengthTotalsJob(spark, folder).run(feed.stream())
    assert collect_sorted_rows(job.runs.read()) == [
        (1, 0, 0, 0, None, 0),
        (2, 1, 1, 3, 3, 3),
        (3, 1, 2, 5, 2, 3),
        (4, 0, 2, 5, 2, 3),
    ]


def test_only_latest_versions_of_length_totals_are_retained(spark, feed, folder):
    for text in ("a", "bb", "ccc"):
        feed.land([make_tweet(0, text)])
    job = LengthTotalsJob(spark, folder).run(feed.source(max_files=1))
    assert job.totals.folder.numbered("delivery=") == [1, 2]
    assert collect_sorted_rows(job.runs.read()) == [(1, 3, 3, 6, 2, 3)]
