"""Streaming jobs produce the same results regardless of batching, restarts and replays."""

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagtide.plans.sql import load_expected_sql
from tagtide.streaming import (
    capture,
    history,
    ingest,
    leaderboards,
    lengths,
    relay,
    revising,
    stores,
    traffic,
    trending,
    windowed,
)
from tests.support import (
    LandingZone,
    assert_matches,
    drop_last_commit,
    open_dataset,
    run_cases_concurrently,
)


@dataclass(frozen=True)
class Source:
    table: str
    order: str
    where: str = "true"


FEED = Source("tweets", "received_at, id")
SHUFFLED_FEED = Source("tweets", "hash(id, received_at)")
TWEET_TOPIC = Source("topic_records", "record_time", "topic = 'twitter'")
SHUFFLED_TWEET_TOPIC = Source(
    "topic_records", "hash(record_offset)", "topic = 'twitter'"
)
SHUFFLED_TEXT_TOPIC = Source("topic_records", "hash(record_offset)", "topic = 'topic'")
SHUFFLED_LOGS = Source("access_log_lines", "hash(line_id)")
SHUFFLED_FEED_FILES = Source("feed_lines", "hash(line_id)")


@dataclass(frozen=True)
class Case:
    job: type
    source: Source
    result: Callable[..., DataFrame]
    settings: dict = field(default_factory=dict)


def minutes(job) -> DataFrame:
    rankings_df = job.lists.read()
    return rankings_df.withColumn("minute_ms", col("window_end_ms") - 60_000).drop(
        "window_end_ms"
    )


CASES = {
    "tweet_preview_job": Case(capture.PreviewJob, FEED, lambda job: job.shown.read()),
    "tweet_capture_job": Case(capture.CaptureJob, FEED, lambda job: job.audit()),
    "running_avg_length": Case(
        lengths.AverageLengthJob, FEED, lambda job: job.report.read()
    ),
    "record_running_max": Case(
        lengths.LongestLengthJob, FEED, lambda job: job.report.read()
    ),
    "sliding_length_stats": Case(
        windowed.SlidingLengthJob, SHUFFLED_FEED, lambda job: job.report()
    ),
    "sliding_hashtag_counts": Case(
        windowed.SlidingCountsJob, SHUFFLED_FEED, lambda job: job.counts()
    ),
    "trending_hashtags": Case(trending.TrendingJob, FEED, lambda job: job.lists.read()),
    "trending_by_language": Case(
        trending.TrendingJob,
        SHUFFLED_FEED,
        lambda job: job.lists.read(),
        {"lang": None, "delay_ms": None},
    ),
    "trending_by_creation_time": Case(
        revising.CreationTimeTrendingJob, SHUFFLED_FEED, lambda job: job.lists()
    ),
    "trending_words": Case(trending.TrendingWordsJob, FEED, minutes),
    "sliding_counts_with_zeros": Case(
        trending.ZeroFilledCountsJob, FEED, lambda job: job.counts.read()
    ),
    "tweets_with_trending_tags": Case(
        trending.TrendingTweetsJob, FEED, lambda job: job.matches.read()
    ),
    "hashtag_surges": Case(trending.SurgeJob, FEED, lambda job: job.surges.read()),
    "hashtag_late_corrections": Case(
        history.MinuteCountsJob, SHUFFLED_FEED, lambda job: job.stored.read()
    ),
    "hashtag_bursts": Case(history.BurstsJob, SHUFFLED_FEED, lambda job: job.bursts()),
    "hashtag_decayed_scores": Case(
        history.DecayedScoresJob, SHUFFLED_FEED, lambda job: job.scores()
    ),
    "feed_deduplication": Case(
        stores.TweetStoreJob, FEED, lambda job: job.from_feed.read()
    ),
    "topic_schema_audit": Case(
        stores.SchemaAuditJob, SHUFFLED_TWEET_TOPIC, lambda job: job.stored.read()
    ),
    "hashtag_leaderboard": Case(
        leaderboards.LeaderboardJob, SHUFFLED_TWEET_TOPIC, lambda job: job.board()
    ),
    "leaderboard_snapshots": Case(
        leaderboards.SnapshotJob, TWEET_TOPIC, lambda job: job.snapshots.read()
    ),
    "leaderboard_upsert": Case(
        leaderboards.HashtagTotalsJob,
        SHUFFLED_TWEET_TOPIC,
        lambda job: job.stored.read(),
    ),
    "leaderboard_once_per_tweet": Case(
        leaderboards.DistinctTweetsJob, SHUFFLED_TWEET_TOPIC, lambda job: job.board()
    ),
    "topic_trending_hashtags": Case(
        leaderboards.TopicTrendingJob, SHUFFLED_TWEET_TOPIC, lambda job: job.lists()
    ),
    "tweet_store_upsert": Case(
        stores.TopicTweetStoreJob, SHUFFLED_TWEET_TOPIC, lambda job: job.tweets()
    ),
    "topic_tweet_ingest": Case(
        ingest.TopicTweetIngestJob,
        SHUFFLED_TWEET_TOPIC,
        lambda job: job.outcomes().withColumnRenamed("is_valid", "is_good"),
    ),
    "message_consume_job": Case(
        relay.ConsumeJob,
        SHUFFLED_TEXT_TOPIC,
        lambda job: job.messages.read().drop("topic", "n_bytes"),
    ),
    "topic_latest_by_key": Case(
        stores.LatestValuesJob, SHUFFLED_TEXT_TOPIC, lambda job: job.values()
    ),
    "tweet_store_deletions": Case(
        stores.FeedTweetStoreJob, SHUFFLED_FEED_FILES, lambda job: job.tweets()
    ),
    "log_top_paths": Case(traffic.TopPathsJob, SHUFFLED_LOGS, lambda job: job.lists()),
    "log_error_alarm": Case(
        traffic.ErrorAlarmJob, SHUFFLED_LOGS, lambda job: job.windows()
    ),
    "log_sessions": Case(traffic.VisitsJob, SHUFFLED_LOGS, lambda job: job.visits()),
}
SHUFFLED_CASES = ["tweet_capture_job", "tweet_preview_job", "trending_hashtags"]


def run_with_restart(spark, data_root, tmp_path, case_name):
    """Process half the input, simulate a crash, then process the rest in two micro-batches."""
    case = CASES[case_name]
    source = CASES[case_name].source
    database = open_dataset(data_root / "sf0.001")
    query = f"SELECT * FROM {source.table} WHERE {source.where} ORDER BY {source.order}"
    rows = database.sql(query).to_arrow_table()
    # The first split falls within the feed's peak traffic.
    first_split = len(rows) // 2
    second_split = len(rows) * 3 // 4
    landing = LandingZone(spark, tmp_path / "input", source.table)

    def create_job():
        return case.job(spark, str(tmp_path / "job"), **case.settings)

    create_job().run(landing.land(rows[:first_split]))
    drop_last_commit(tmp_path / "job")
    landing.land(rows[first_split:second_split])
    landing.land(rows[second_split:])
    job = create_job().replay(landing.stream(files_per_delivery=1))

    return assert_matches(case.result(job), database, load_expected_sql(case_name))


@pytest.fixture(scope="module")
def runs(request, spark, data_root, tmp_path_factory):
    case_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}
    yield from run_cases_concurrently(
        request, lambda name: run_with_restart(spark, data_root, case_dirs[name], name)
    )


@pytest.mark.parametrize("case", CASES)
def test_results_are_correct_after_restart_and_batch_replay(runs, case):
    assert runs[case].result() > 0


@pytest.fixture(scope="module")
def shuffled_runs(request, spark, data_root, tmp_path_factory):
    case_dirs = {name: tmp_path_factory.mktemp(name) for name in CASES}

    def run_case(params):
        """Process two files from an unordered backlog, then restart and process the rest."""
        name, input_mode = params
        case = CASES[name]
        database = open_dataset(data_root / "sf0.001")
        rows = database.sql(
            f"SELECT * FROM tweets ORDER BY {SHUFFLED_FEED.order}"
        ).to_arrow_table()
        landing = LandingZone(spark, case_dirs[name] / input_mode)
        job_dir = str(case_dirs[name] / f"job on {input_mode}")
        for part in range(4):
            landing.land(rows[len(rows) * part // 4 : len(rows) * (part + 1) // 4])
        job = case.job(spark, job_dir)
        feed = (
            landing.stream(1) if input_mode == "stream" else landing.source(max_files=1)
        )
        job.run(feed, stop_when=lambda: 1 in job.state)
        job = case.job(spark, job_dir).replay(feed)
        assert job.stragglers.read().isEmpty()
        return assert_matches(case.result(job), database, load_expected_sql(name))

    yield from run_cases_concurrently(request, run_case)


@pytest.mark.parametrize(
    "case", list(product(SHUFFLED_CASES, ["stream", "source"])), ids="-".join
)
def test_results_are_independent_of_backlog_order(shuffled_runs, case):
    assert shuffled_runs[case].result() > 0
