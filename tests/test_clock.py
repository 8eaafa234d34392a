"""Tests for which rows advance a job's watermark, and by how much."""

import time

import pytest

from tagtide.functions.time import HOUR, MINUTE
from tagtide.operators.sliding import SlidingWindow
from tagtide.streaming.capture import CaptureJob, PreviewJob
from tagtide.streaming.lengths import AverageLengthJob, LongestLengthJob
from tagtide.streaming.trending import TrendingJob, TrendingTweetsJob
from tests.support import LandingZone, collect_sorted_rows, make_tweet


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path / "feed")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize(
    "job_type", [PreviewJob, CaptureJob, AverageLengthJob, LongestLengthJob]
)
def test_long_batch_closes_once_any_tweet_passes_watermark_delay(
    spark, feed, folder, job_type
):
    def ingest_and_count_output(*tweets):
        feed.land(tweets)
        job = job_type(spark, folder, width=MINUTE, delay_ms=5000).run(feed.source())
        return (job.shown if job_type is PreviewJob else job.report).read().count()

    assert ingest_and_count_output(make_tweet(0), make_tweet(64_999)) == 0
    assert ingest_and_count_output(make_tweet(65_000, None)) == 1


def test_untagged_and_other_language_tweets_advance_watermark(spark, feed, folder):
    def ingest_and_collect_matches(*tweets):
        feed.land(tweets)
        job = TrendingTweetsJob(spark, folder).run(feed.source())
        return collect_sorted_rows(job.matches.read(), "received_ms")

    assert ingest_and_collect_matches(
        make_tweet(0, "#a"), make_tweet(1000, "#a"), make_tweet(2000, "no tag")
    ) == [(1000,)]
    assert ingest_and_collect_matches(
        make_tweet(2500, "#a"), make_tweet(3000, "#b", lang="de")
    ) == [(1000,), (2500,)]


def test_future_dated_tweet_does_not_close_future_windows(spark, feed, folder):
    next_hour = (time.time_ns() // 10**6 // HOUR + 1) * HOUR
    job = TrendingJob(spark, folder, window=SlidingWindow(HOUR, HOUR))
    feed.land([make_tweet(0, "#old"), make_tweet(next_hour + 99 * HOUR, "no tag")])
    assert collect_sorted_rows(job.run(feed.source()).lists.read(), "hashtag") == [
        ("#old",)
    ]
    feed.land([make_tweet(next_hour, "#new")])
    job.replay(feed.source())
    assert collect_sorted_rows(job.lists.read()) == [
        (HOUR, "#old", 1, 1),
        (next_hour + HOUR, "#new", 1, 1),
    ]
    assert job.stragglers.read().isEmpty()
