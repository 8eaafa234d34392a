"""Tests for the window updates emitted by each micro-batch."""

import pytest

from tagtide.functions.time import HOUR
from tagtide.operators.sliding import SlidingWindow
from tagtide.streaming.windowed import SlidingCountsJob, SlidingLengthJob
from tests.support import LandingZone, collect_sorted_rows, make_tweet


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path / "feed")


def test_changelog_records_full_counts_for_updated_windows_once(
    spark, feed, tmp_path, monkeypatch
):
    settings = {"window": SlidingWindow(2000, 1000), "log_changes": True}
    job = SlidingCountsJob(spark, str(tmp_path / "job"), **settings)
    job.run(
        feed.land(
            [make_tweet(-1, "#a #b"), make_tweet(1000, "#a"), make_tweet(9000, "#a")]
        )
    )
    stream = feed.land(
        [make_tweet(0, "#a"), make_tweet(HOUR, "#b"), make_tweet(0, None)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(job, "updates", lambda _: 1 / 0)
        job.run(stream)
    first_batch_id, second_batch_id = job.run(stream).changes.deliveries()
    assert collect_sorted_rows(job.changes.read([second_batch_id])) == [
        *((1000, "#a", 2), (2000, "#a", 2)),
        *((HOUR + 1000, "#b", 1), (HOUR + 2000, "#b", 1)),
    ]
    replica = {
        row[:2]: row
        for n in (first_batch_id, second_batch_id)
        for row in collect_sorted_rows(job.changes.read([n]))
    }
    assert sorted(replica.values()) == collect_sorted_rows(job.counts())


def test_late_tweet_reemits_only_affected_windows(spark, feed, tmp_path, shown):
    job = SlidingLengthJob(
        spark, str(tmp_path / "job"), window=SlidingWindow(1000, 1000)
    )
    job.run(feed.land([make_tweet(0, "a"), make_tweet(5000, "bb")]))
    job.run(feed.land([make_tweet(1, "ccc"), make_tweet(HOUR, "d")]))
    assert shown()[2:] == [
        "1000 ms: 2 tweets, mean 2, longest 3",
        f"{HOUR + 1000} ms: 1 tweets, mean 1, longest 1",
    ]
