"""Tests for revising trending rankings when tweets arrive late."""

import pytest

from tagtide.operators.sliding import SlidingWindow
from tagtide.streaming.revising import CreationTimeTrendingJob, RevisedTrendingJob
from tests.support import LandingZone, drop_last_commit, collect_sorted_rows, make_tweet

HOUR_MS = 3_600_000


@pytest.fixture
def feed(spark, tmp_path):
    return LandingZone(spark, tmp_path / "feed")


def test_ranking_is_emitted_on_window_close_and_reemitted_only_on_change(
    spark, feed, tmp_path
):
    def create_job():
        return RevisedTrendingJob(
            spark, str(tmp_path / "job"), window=SlidingWindow(2000, 1000), top=1
        )

    # The first tweet's windows end in two different periods. A tweet in any language closes them.
    create_job().run(
        feed.land([make_tweet(58_500, "#b #b"), make_tweet(HOUR_MS, None, lang="de")])
    )
    initial_emissions = [(0, 59_000, 0, "#b", 2, 1), (0, 60_000, 0, "#b", 2, 1)]
    assert collect_sorted_rows(create_job().emissions.read()) == initial_emissions

    # At 59,000, #a occurs once and does not rank. At 60,000, it occurs twice and wins the tie-break.
    create_job().run(
        feed.land(
            [
                make_tweet(58_000, "#a"),
                make_tweet(59_999, "#a"),
                make_tweet(HOUR_MS, "#c"),
            ]
        )
    )
    drop_last_commit(tmp_path / "job")
    create_job().replay(feed.stream())
    create_job().finish()
    assert collect_sorted_rows(create_job().emissions.read()) == [
        *initial_emissions,
        (1, 60_000, 1, "#a", 2, 1),
        (1, 61_000, 0, "#a", 1, 1),
        (1, HOUR_MS + 1000, 0, "#c", 1, 1),
        (1, HOUR_MS + 2000, 0, "#c", 1, 1),
    ]
    assert collect_sorted_rows(create_job().lists())[:2] == [
        (59_000, "#b", 2, 1),
        (60_000, "#a", 2, 1),
    ]


def test_creation_time_windows_close_after_allowed_lateness_and_are_revised(
    spark, feed, tmp_path
):
    job = CreationTimeTrendingJob(
        spark, str(tmp_path / "job"), window=SlidingWindow(1000, 1000)
    )
    job.run(feed.land([make_tweet(500, "#a"), make_tweet(10_999, "no tag")]))
    assert job.emissions.read().isEmpty()
    job.run(feed.land([make_tweet(11_000, "no tag")]))
    job.run(feed.land([make_tweet(9000, "#a", created_at=0)]))
    assert collect_sorted_rows(job.emissions.read()) == [
        (1, 1000, 0, "#a", 1, 1),
        (2, 1000, 1, "#a", 2, 1),
    ]
    assert collect_sorted_rows(job.lists()) == [(1000, "#a", 2, 1)]
