"""Plans that maintain current-state tables with one row per tweet or key."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.decoding import decode_csv_lines
from tagtide.session import new_scratch_path
from tagtide.sources.recordings import read_table, stream_table, stream_topic
from tagtide.streaming.stores import (
    FeedTweetStoreJob,
    LatestValuesJob,
    TopicTweetStoreJob,
    TweetStoreJob,
)
from tagtide.topics.broker import MESSAGE_TOPIC, TWEET_TOPIC


def feed_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping the first delivery of each tweet."""
    job = TweetStoreJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "tweets")).from_feed.read()


def parse_tweet_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the CSV exports into typed columns, flagging invalid lines."""
    parsed_df = decode_csv_lines(read_table(spark, data_dir, "tweet_csv_lines"))
    return parsed_df.select("line_id", "is_valid", "id", "text", "timestamp_ms")


def tweet_store_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed, then backfill missing tweets from the CSV exports."""
    job = TweetStoreJob(spark, new_scratch_path(spark))
    job.replay(stream_table(spark, data_dir, "tweets"))
    job.backfill(read_table(spark, data_dir, "tweet_csv_lines"))
    return job.tweets().drop("received_ms")


def tweet_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tweets from the topic and return the latest version of each."""
    job = TopicTweetStoreJob(spark, new_scratch_path(spark))
    return job.replay(stream_topic(spark, data_dir, TWEET_TOPIC)).tweets()


def tweet_store_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed feed files, apply deletion notices and return the remaining tweets."""
    job = FeedTweetStoreJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "feed_lines")).tweets()


def topic_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per key in the text topic, excluding tombstoned keys."""
    job = LatestValuesJob(spark, new_scratch_path(spark))
    return job.replay(stream_topic(spark, data_dir, MESSAGE_TOPIC)).values()
