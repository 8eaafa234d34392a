"""Streaming jobs that maintain tables with one current row per tweet, key, word or field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, shiftright

from tagtide.functions.time import created_ms, received_ms, record_ms
from tagtide.operators.decoding import (
    decode_csv_lines,
    decode_messages,
    parse_feed_changes,
    topic_tweets,
)
from tagtide.operators.ranking import first_per_group
from tagtide.operators.topic_health import extract_payload_fields
from tagtide.operators.words import count_words_per_file
from tagtide.schemas import conform_to_schema
from tagtide.session import cached
from tagtide.sinks.partitions import PartitionedTable
from tagtide.sinks.tables import AppendTable
from tagtide.streaming.job import StreamJob, UpsertJob

_VERSION_COLUMNS = ("updated_ms", "partition_no", "record_offset")
_VERSION_SCHEMA = "updated_ms bigint, partition_no int, record_offset bigint"


def _descending(*columns: str) -> list[Column]:
    return [desc(column) for column in columns]


def _id_block() -> Column:
    """Derive a partition key from a tweet ID's timestamp bits, in roughly 15-minute buckets.

    Bucket numbers wrap around, so the partition count stays bounded even for random IDs.
    """
    return pmod(shiftright("id", 42), lit(1024))


class TweetStoreJob(StreamJob):
    """Deduplicates and stores feed tweets, keeping the first seen. Supports backfill from CSV."""

    schema = (
        "id bigint, text string, lang string, created_ms bigint, received_ms bigint"
    )

    @property
    def from_feed(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "from_feed", self.schema, _id_block())

    @property
    def from_csv(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "from_csv", self.schema, _id_block())

    def select(self, tweets: DataFrame) -> DataFrame:
        with_timestamps = tweets.withColumns(
            {"created_ms": created_ms(), "received_ms": received_ms()}
        )
        return conform_to_schema(with_timestamps, self.schema)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self._insert(
            first_per_group(batch_df, ["id"], ["received_ms"]), self.from_feed, batch_id
        )

    def backfill(self, lines: DataFrame) -> None:
        """Insert missing tweets from CSV exports, keeping the last line for each ID."""
        valid = decode_csv_lines(lines).filter("is_valid")
        order_by = _descending("line_id", "file_name", "timestamp_ms", "text")
        latest = first_per_group(valid, ["id"], order_by)
        tweets = latest.withColumns(
            {
                "lang": lit(None),
                "created_ms": col("timestamp_ms"),
                "received_ms": lit(None),
            }
        )
        self._insert(
            conform_to_schema(tweets, self.schema),
            self.from_csv,
            self.from_csv.next_delivery(),
        )

    def tweets(self) -> DataFrame:
        """Return all stored tweets with an `origin` column identifying their source."""
        from_feed = self.from_feed.read().withColumn("origin", lit("feed"))
        return from_feed.union(self.from_csv.read().withColumn("origin", lit("csv")))

    def _insert(
        self, tweets: DataFrame, table: PartitionedTable, batch_id: int
    ) -> None:
        if batch_id in table:
            return
        if not (self.from_feed.folder.exists() or self.from_csv.folder.exists()):
            table.append(tweets, batch_id)
            return
        with cached(tweets):
            partitions, *id_bounds = tweets.agg(
                collect_set(_id_block()), F.min("id"), F.max("id")
            ).first()
            existing = self.from_feed.read_blocks(partitions).union(
                self.from_csv.read_blocks(partitions)
            )
            existing_in_range = existing.filter(col("id").between(*id_bounds))
            table.append(tweets.join(existing_in_range, "id", "left_anti"), batch_id)


class TopicTweetStoreJob(UpsertJob):
    """Upserts the latest version of each tweet in a topic. Older records never overwrite it."""

    schema = f"id bigint, hashtags array<string>, text string, timestamp_ms bigint, {_VERSION_SCHEMA}"

    def select(self, records: DataFrame) -> DataFrame:
        return conform_to_schema(
            topic_tweets(records).withColumn("updated_ms", record_ms()), self.schema
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, ["id"], _descending(*_VERSION_COLUMNS))

    def tweets(self) -> DataFrame:
        return self.stored.read().drop("partition_no", "record_offset")


class LatestValuesJob(UpsertJob):
    """Upserts the latest value for each key in a topic. A null value deletes its key.

    Deletes remain in the table as tombstones so that an older record cannot restore the key.
    """

    schema = f"message_key string, message_value string, {_VERSION_SCHEMA}"

    def select(self, records: DataFrame) -> DataFrame:
        keyed = decode_messages(records.filter(col("record_key").isNotNull()))
        return conform_to_schema(
            keyed.withColumn("updated_ms", record_ms()), self.schema
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, ["message_key"], _descending(*_VERSION_COLUMNS))

    def values(self) -> DataFrame:
        active = self.stored.read().filter(col("message_value").isNotNull())
        return active.select("message_key", "message_value", "updated_ms")


class FeedTweetStoreJob(UpsertJob):
    """Upserts tweets from landed feed files and applies the feed's delete events.

    A delete takes precedence over every version of its tweet, including later ones. Otherwise the
    version with the highest line ID is kept, falling back to the last file name without line IDs.
    """

    schema = (
        "id bigint, text string, lang string, created_ms bigint, "
        "deleted boolean, line_id bigint, file_name string"
    )

    def select(self, lines: DataFrame) -> DataFrame:
        return conform_to_schema(parse_feed_changes(lines), self.schema)

    def merge(self, df: DataFrame) -> DataFrame:
        order_by = _descending(
            "deleted", "line_id", "file_name", "created_ms", "text", "lang"
        )
        return first_per_group(df, ["id"], order_by)

    def tweets(self) -> DataFrame:
        active = self.stored.read().filter(~col("deleted"))
        return active.select("id", "text", "lang", "created_ms")


class WordCountJob(UpsertJob):
    """Updates word counts incrementally as text files land. Files are deduplicated by name."""

    schema = "word string, n bigint, n_files bigint"

    @property
    def counted_files(self) -> AppendTable:
        return self.table("counted_files", "file_name string")

    def select(self, lines: DataFrame) -> DataFrame:
        return lines.select("file_name", "line")

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(
            F.sum("n").alias("n"), F.sum("n_files").alias("n_files")
        )

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.counted_files:
            return
        new_lines = batch_df.join(self.counted_files.read(), "file_name", "left_anti")
        self.stored.upsert(
            count_words_per_file(new_lines).withColumn("n_files", lit(1)), batch_id
        )
        self.counted_files.append(new_lines.select("file_name").distinct(), batch_id)


class SchemaAuditJob(UpsertJob):
    """Tracks record counts and first/last seen times for each field and type in a tweet topic."""

    schema = (
        "field string, kind string, n_records bigint, first_ms bigint, last_ms bigint"
    )

    def select(self, records: DataFrame) -> DataFrame:
        seen_ms = col("record_ms")
        initial_stats = {"n_records": lit(1), "first_ms": seen_ms, "last_ms": seen_ms}
        return conform_to_schema(
            extract_payload_fields(records).withColumns(initial_stats), self.schema
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("field", "kind").agg(
            F.sum("n_records").alias("n_records"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )
