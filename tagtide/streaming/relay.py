"""Streaming jobs that produce to and consume from topics."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, count, lit, octet_length

from tagtide.functions.text import escape_line_breaks
from tagtide.functions.time import MINUTE, period_end, received_ms, record_ms
from tagtide.operators.decoding import decode_messages, topic_tweets
from tagtide.operators.lengths import (
    BATCH_TOTALS_SCHEMA,
    compute_batch_totals,
    lengths_by_batch,
    merge_total_aggs,
)
from tagtide.operators.relay_latency import find_latency_pairs
from tagtide.operators.tweets import (
    ENGLISH,
    filter_has_text,
    to_relay_messages,
    filter_tagged_by_language,
    with_batch,
)
from tagtide.schemas import conform_to_schema
from tagtide.session import cached, checkpoint
from tagtide.sinks.archive import TextArchive
from tagtide.sinks.partitions import PartitionedTable
from tagtide.sinks.tables import AppendTable
from tagtide.streaming.job import StreamJob
from tagtide.topics.broker import TWEET_TOPIC, Broker, ProducerBatch
from tagtide.topics.publishing import build_delivery_report, publish_micro_batch


@dataclass(kw_only=True)
class RelayJob(StreamJob):
    """Publishes tweets as JSON, optionally only those in `tagged_lang` that have a hashtag."""

    broker: Broker
    topic: str = TWEET_TOPIC
    tagged_lang: str | None = None

    def select(self, tweets: DataFrame) -> DataFrame:
        if self.tagged_lang is not None:
            tweets = filter_tagged_by_language(tweets, self.tagged_lang)
        return filter_has_text(tweets).drop("lang")

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        producer_batch = ProducerBatch(self.identity, batch_id)
        publish_micro_batch(
            self.broker, to_relay_messages(batch_df), self.topic, producer_batch
        )

    def report(self) -> DataFrame:
        """Return a delivery report showing where each record in the topic is stored."""
        return build_delivery_report(self.broker.read(self.topic))


@dataclass(kw_only=True)
class ConsumeJob(StreamJob):
    """Decodes records as text and writes them to `output`, or to the `messages` table by default.

    `output` is called with each micro-batch and its ID. The last micro-batch may be replayed
    after a failure, which the callback can detect from the ID.
    """

    output: Callable[[DataFrame, int], None] | None = None

    schema: ClassVar[str] = (
        "topic string, partition_no int, record_offset bigint, "
        "message_key string, message_value string, n_bytes bigint"
    )

    @property
    def messages(self) -> AppendTable:
        return self.table("messages", self.schema)

    def select(self, records: DataFrame) -> DataFrame:
        with_size = records.withColumn(
            "n_bytes", coalesce(octet_length("record_value"), lit(0))
        )
        return conform_to_schema(decode_messages(with_size), self.schema)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        (self.output or self.messages.append)(batch_df, batch_id)


@dataclass(kw_only=True)
class FanOutJob(StreamJob):
    """Reads the feed once and writes to a text archive, a table of length totals and a topic.

    Line breaks are escaped in the archive so that its line count equals the tweet count. Only
    tweets in `tagged_lang` that have a hashtag are published to the topic.
    """

    broker: Broker
    topic: str = TWEET_TOPIC
    tagged_lang: str = ENGLISH

    @property
    def archive(self) -> TextArchive:
        return TextArchive(self.folder / "archive", "as_is")

    @property
    def totals(self) -> AppendTable:
        return self.table("totals", BATCH_TOTALS_SCHEMA)

    def select(self, tweets: DataFrame) -> DataFrame:
        return filter_has_text(tweets)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            lines = with_batch(batch_df, MINUTE).withColumn(
                "text", escape_line_breaks(col("text"))
            )
            self.archive.append(lines, batch_id)
            self.totals.append(
                compute_batch_totals(lengths_by_batch(batch_df, MINUTE)), batch_id
            )
            messages = to_relay_messages(
                filter_tagged_by_language(batch_df, self.tagged_lang)
            )
            publish_micro_batch(
                self.broker,
                messages,
                self.topic,
                ProducerBatch(self.identity, batch_id),
            )

    def account(self) -> DataFrame:
        """Return per-minute totals for reconciling the three sinks.

        Topic records are grouped by record timestamp, which is the tweet's arrival time for a
        file-based topic and the send time for Kafka.
        """
        lines = self.archive.batch_lines()
        archived = lines.groupBy("batch_ms").agg(count("*").alias("n_archived"))
        length_totals = self.totals.read().groupBy("batch_ms").agg(*merge_total_aggs())
        published = (
            self.broker.read(self.topic)
            .groupBy(period_end(record_ms(), MINUTE).alias("batch_ms"))
            .agg(count("*").alias("n_published"))
        )
        return (
            archived.join(length_totals, "batch_ms", "full")
            .join(published, "batch_ms", "full")
            .fillna(0)
            .select(
                (col("batch_ms") - MINUTE).alias("minute_ms"),
                *("n_archived", "n_chars", "longest", "n_published"),
            )
        )


@dataclass(kw_only=True)
class LatencyJob(StreamJob):
    """Joins the feed with the topic to measure each tweet's latency between the two.

    Events are stored in a table rather than in watermarked state, so either stream can run
    arbitrarily far ahead. Each micro-batch lists only the minute partitions near its own events.
    """

    within_ms: int = MINUTE

    @property
    def sightings(self) -> PartitionedTable:
        schema = "id bigint, seen_ms bigint, partition_no int, record_offset bigint"
        return PartitionedTable(self.folder / "sightings", schema, _seen_minute_end())

    @property
    def pairs(self) -> AppendTable:
        return self.table(
            "pairs",
            "id bigint, received_ms bigint, partition_no int, record_offset bigint, lag_ms bigint",
        )

    def select(self, tweets: DataFrame, records: DataFrame) -> DataFrame:
        topic_events = topic_tweets(records).select(
            "id", record_ms().alias("seen_ms"), "partition_no", "record_offset"
        )
        feed_events = tweets.select("id", received_ms().alias("seen_ms"))
        return topic_events.unionByName(feed_events, allowMissingColumns=True)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.sightings:
            return
        incoming = checkpoint(batch_df.distinct())
        minute_ends = incoming.agg(collect_set(_seen_minute_end())).first()[0]
        if not minute_ends:
            return
        margin_ms = -(-self.within_ms // MINUTE) * MINUTE
        partitions = (
            ms
            for end in minute_ends
            for ms in range(end - margin_ms, end + margin_ms + 1, MINUTE)
        )
        existing = self.sightings.read_blocks(partitions)
        join_condition = [
            incoming[column].eqNullSafe(existing[column]) for column in batch_df.columns
        ]
        new_events = incoming.join(existing, join_condition, "left_anti")
        self.pairs.append(
            find_latency_pairs(new_events, existing, self.within_ms), batch_id
        )
        self.sightings.append(new_events, batch_id)


def _seen_minute_end() -> Column:
    return period_end(col("seen_ms"), MINUTE)
