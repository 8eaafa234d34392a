"""Tests for retention policies that bound the output size of streaming jobs."""

import pytest

from tagtide.sinks import folders
from tagtide.sinks.archive import TextArchive
from tagtide.streaming.leaderboards import LeaderboardJob
from tagtide.streaming.retention import RollingArchiveJob
from tests.support import (
    LandingZone,
    drop_last_commit,
    record,
    collect_sorted_rows,
    make_tweet,
)


def list_file_names(directory, pattern):
    return sorted(path.name for path in directory.glob(pattern))


def test_rolling_archive_handles_late_data_and_failures(spark, tmp_path, monkeypatch):
    feed = LandingZone(spark, tmp_path / "feed", "tweet_deliveries")
    batches_dir = tmp_path / "job/archive/batches"

    def run_job(delivery_no=None, *tweets):
        if tweets:
            feed.land(
                [make_tweet(ms, text, delivery_no=delivery_no) for ms, text in tweets]
            )
        return RollingArchiveJob(spark, str(tmp_path / "job"), keep_ms=3000).run(
            feed.stream(1)
        )

    run_job(1, (0, "a\nb"), (0, "a\nb"), (1500, "é"), (2000, None))
    assert list_file_names(batches_dir, "batch*") == ["batch_ms=1000", "batch_ms=2000"]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(TextArchive, "batch_sizes", lambda _: 1 / 0)
        run_job(3, (3000, ""), (1999, "late"), (999, "too late"))
    assert collect_sorted_rows(run_job().lines()) == [
        (2000, "late"),
        (2000, "é"),
        (4000, ""),
    ]
    assert list_file_names(batches_dir, "batch*") == ["batch_ms=2000", "batch_ms=4000"]
    drop_last_commit(tmp_path / "job")
    job = run_job(4, (0, "too late"), (9000, None))
    assert (
        list_file_names(batches_dir, "batch*")
        == list_file_names(batches_dir, "**/*.txt")
        == job.leftovers()
        == []
    )
    assert list_file_names(batches_dir, "_deliveries/delivery*") == ["delivery=2"]
    assert collect_sorted_rows(job.report.read()) == [
        (1, 0, 3, 0, 0, 2, 11),
        (3, 1000, 2, 1, 2, 2, 9),
        (4, 7000, 0, 1, 3, 0, 0),
    ]


def test_directories_from_previous_process_expire_but_are_not_deleted(
    spark, tmp_path, monkeypatch
):
    feed = LandingZone(spark, tmp_path / "feed")
    job_dir = str(tmp_path / "job")
    RollingArchiveJob(spark, job_dir, keep_ms=2000).run(
        feed.land([make_tweet(0, "old")])
    )
    monkeypatch.setattr(folders, "_disposable", set())
    feed.land([make_tweet(1000, "newer")])
    feed.land([make_tweet(5000, "newest")])
    job = RollingArchiveJob(spark, job_dir, keep_ms=2000).run(feed.stream(1))
    assert collect_sorted_rows(job.report.read())[-1] == (2, 4000, 1, 0, 2, 1, 7)
    assert collect_sorted_rows(job.lines()) == [(6000, "newest")]
    assert job.leftovers() == [f"{job_dir}/archive/batches/batch_ms=1000"]


def test_retains_only_latest_leaderboards_across_restarts(spark, tmp_path, monkeypatch):
    topic = LandingZone(spark, tmp_path / "topic", "topic_records")
    job_dir = tmp_path / "job"

    def run_batches(num_batches):
        for _ in range(num_batches):
            topic.land([record({"hashtags": ["a"]})])
        return LeaderboardJob(spark, str(job_dir), keep=2).run(topic.stream(1))

    run_batches(2)
    drop_last_commit(job_dir)
    assert collect_sorted_rows(run_batches(1).boards.read()) == [
        ("a", 2, 1),
        ("a", 3, 1),
    ]
    assert list_file_names(job_dir, "boards/delivery*") == ["delivery=1", "delivery=2"]

    # Simulate a restart in a new process.
    monkeypatch.setattr(folders, "_disposable", set())
    job = run_batches(3)
    assert collect_sorted_rows(job.boards.read()) == [("a", 5, 1), ("a", 6, 1)]
    assert collect_sorted_rows(job.board()) == [("a", 6, 1)]
    assert job.boards.leftovers() == [f"{job_dir}/boards/delivery={n}" for n in (1, 2)]
