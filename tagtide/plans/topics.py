"""Plans for publishing to, consuming from and auditing topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.batch import publish_messages
from tagtide.operators import feed_health, topic_health
from tagtide.operators.decoding import decode_messages, decode_payloads, topic_tweets
from tagtide.operators.tweets import ENGLISH, to_relay_messages
from tagtide.session import new_scratch_path
from tagtide.sources.recordings import (
    read_table,
    read_topic,
    stream_table,
    stream_topic,
    table_path,
)
from tagtide.streaming.ingest import PayloadRepairJob, TopicTweetIngestJob
from tagtide.streaming.relay import ConsumeJob, LatencyJob, RelayJob
from tagtide.streaming.stores import SchemaAuditJob
from tagtide.topics.broker import MESSAGE_TOPIC, TWEET_TOPIC
from tagtide.topics.folder import FolderBroker

_PAYLOAD_COLUMNS = ("id", "hashtags", "text", "timestamp_ms")
_POSITION_COLUMNS = ("partition_no", "record_offset")


def _run_relay(
    spark: SparkSession, data_dir: str, tagged_lang: str | None = None
) -> RelayJob:
    scratch_dir = new_scratch_path(spark)
    broker = FolderBroker(spark, f"{scratch_dir}/broker")
    job = RelayJob(spark, f"{scratch_dir}/job", broker=broker, tagged_lang=tagged_lang)
    return job.replay(stream_table(spark, data_dir, "tweets"))


def epoch_millis_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message key used to relay each tweet."""
    return to_relay_messages(read_table(spark, data_dir, "tweets")).select(
        "message_id", "message_key"
    )


def encode_tweet_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each tweet to its JSON relay payload."""
    messages_df = to_relay_messages(read_table(spark, data_dir, "tweets"))
    return messages_df.select("message_id", "message_value")


def project_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's key and value as strings."""
    messages_df = decode_messages(read_table(spark, data_dir, "topic_records"))
    return messages_df.select(
        "topic", *_POSITION_COLUMNS, "message_key", "message_value"
    )


def decode_tweet_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record in the tweet topic, flagging invalid payloads."""
    payloads_df = decode_payloads(read_topic(spark, data_dir, TWEET_TOPIC))
    return payloads_df.select(*_POSITION_COLUMNS, "is_valid", *_PAYLOAD_COLUMNS)


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid payloads into top-level columns."""
    return (
        decode_tweet_json(spark, data_dir).filter("is_valid").select(*_PAYLOAD_COLUMNS)
    )


def message_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the keyed messages to an empty topic and report their partitions and offsets."""
    broker = FolderBroker(spark, new_scratch_path(spark))
    return publish_messages(spark, table_path(data_dir, "keyed_messages"), broker)


def message_consume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer job on the text topic and return every consumed message."""
    job = ConsumeJob(spark, new_scratch_path(spark))
    messages_df = job.replay(
        stream_topic(spark, data_dir, MESSAGE_TOPIC)
    ).messages.read()
    return messages_df.select(*_POSITION_COLUMNS, "message_key", "message_value")


def tweet_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the feed to an empty topic and report each record with its partition and offset."""
    report_df = _run_relay(spark, data_dir).report()
    return report_df.select(
        col("message_id").alias("id"),
        col("message_key").alias("record_key"),
        col("message_value").alias("record_value"),
        *_POSITION_COLUMNS,
    )


def tagged_english_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the English tweets that have a hashtag, and decode them from the topic."""
    records_df = _run_relay(spark, data_dir, ENGLISH).broker.read(TWEET_TOPIC)
    return decode_payloads(records_df).select(*_PAYLOAD_COLUMNS)


def topic_tweet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tweet topic into a table, routing invalid records to a dead-letter table."""
    job = TopicTweetIngestJob(spark, new_scratch_path(spark))
    outcomes_df = job.replay(stream_topic(spark, data_dir, TWEET_TOPIC)).outcomes()
    return outcomes_df.withColumnRenamed("is_valid", "is_good")


def relay_payload_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed JSON records, with any tweets that were recovered and republished."""
    scratch_dir = new_scratch_path(spark)
    job = PayloadRepairJob(
        spark, f"{scratch_dir}/job", broker=FolderBroker(spark, f"{scratch_dir}/broker")
    )
    outcomes_df = job.replay(stream_topic(spark, data_dir, TWEET_TOPIC)).outcomes()
    return outcomes_df.withColumnRenamed("is_valid", "repaired")


def relay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts per tweet ID between the feed and the tweet topic."""
    topic_tweets_df = topic_tweets(read_topic(spark, data_dir, TWEET_TOPIC))
    return feed_health.reconcile(read_table(spark, data_dir, "tweets"), topic_tweets_df)


def relay_latency_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-tweet latency by joining the feed and topic streams within a one-minute bound."""
    feed_df = stream_table(spark, data_dir, "tweets")
    job = LatencyJob(spark, new_scratch_path(spark))
    return job.replay(feed_df, stream_topic(spark, data_dir, TWEET_TOPIC)).pairs.read()


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for offset gaps, resent records and out-of-order timestamps."""
    return topic_health.audit_offsets(read_table(spark, data_dir, "topic_records"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's per-minute throughput and partition skew."""
    return topic_health.compute_throughput(read_table(spark, data_dir, "topic_records"))


def topic_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in the tweet topic and when each was first seen."""
    job = SchemaAuditJob(spark, new_scratch_path(spark))
    return job.replay(stream_topic(spark, data_dir, TWEET_TOPIC)).stored.read()
