"""Plans for all-time hashtag counts from the JSON tweet topic."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import hashtags
from tagtide.operators.decoding import extract_hashtag_uses
from tagtide.operators.ranking import build_leaderboard
from tagtide.session import checkpoint, new_scratch_path
from tagtide.sources.recordings import read_topic, stream_table, stream_topic
from tagtide.streaming.leaderboards import (
    DistinctTweetsJob,
    HashtagTotalsJob,
    HeavyHittersJob,
    LeaderboardJob,
    SnapshotJob,
)
from tagtide.streaming.relay import RelayJob
from tagtide.topics.broker import TWEET_TOPIC
from tagtide.topics.folder import FolderBroker


def explode_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid payload into one row per hashtag."""
    occurrences_df = extract_hashtag_uses(read_topic(spark, data_dir, TWEET_TOPIC))
    return occurrences_df.select("partition_no", "record_offset", "hashtag")


def hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each hashtag in the topic."""
    return hashtags.hashtag_totals(explode_hashtags(spark, data_dir))


def hashtag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags by total occurrences in batch mode."""
    return build_leaderboard(checkpoint(hashtag_totals(spark, data_dir)), "hashtag")


def hashtag_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming leaderboard job and return its final leaderboard."""
    job = LeaderboardJob(spark, new_scratch_path(spark))
    return job.replay(stream_topic(spark, data_dir, TWEET_TOPIC)).board()


def relay_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the feed to an empty topic and build the leaderboard from that topic alone."""
    scratch_dir = new_scratch_path(spark)
    broker = FolderBroker(spark, f"{scratch_dir}/broker")
    relay_job = RelayJob(spark, f"{scratch_dir}/relay", broker=broker)
    relay_job.replay(stream_table(spark, data_dir, "tweets"))
    return (
        LeaderboardJob(spark, f"{scratch_dir}/board")
        .replay(broker.subscribe([TWEET_TOPIC]))
        .board()
    )


def leaderboard_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the top twenty hashtags at the end of every minute."""
    job = SnapshotJob(spark, new_scratch_path(spark))
    return job.replay(stream_topic(spark, data_dir, TWEET_TOPIC)).snapshots.read()


def leaderboard_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each hashtag's count and first and last record times, and return the stored table."""
    job = HashtagTotalsJob(spark, new_scratch_path(spark))
    return job.replay(stream_topic(spark, data_dir, TWEET_TOPIC)).stored.read()


def leaderboard_once_per_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags by distinct tweet count rather than by occurrences."""
    job = DistinctTweetsJob(spark, new_scratch_path(spark))
    return job.replay(stream_topic(spark, data_dir, TWEET_TOPIC)).board()


def leaderboard_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hashtags at a 0.5% frequency threshold, using a fixed number of counters."""
    job = HeavyHittersJob(spark, new_scratch_path(spark))
    return job.replay(stream_topic(spark, data_dir, TWEET_TOPIC)).heavy_hitters()
