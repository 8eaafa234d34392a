"""Jobs that ingest raw input into typed tables and quarantine records that cannot be parsed."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, when
from pyspark.sql.types import StructType

from tagtide.functions.access_logs import LOG_FIELDS
from tagtide.functions.payloads import encode_payload
from tagtide.operators.decoding import (
    decode_csv_lines,
    decode_feed_lines,
    decode_log_lines,
    decode_messages,
    decode_payloads,
    recover_payloads,
)
from tagtide.schemas import conform_to_schema
from tagtide.session import cached
from tagtide.sinks import console
from tagtide.sinks.tables import AppendTable
from tagtide.streaming.job import StreamJob
from tagtide.topics.broker import TWEET_TOPIC, Broker, ProducerBatch
from tagtide.topics.publishing import publish_micro_batch

_LOG_COLUMNS_SCHEMA = ", ".join(f"`{name}` string" for name in LOG_FIELDS)


class RawLinesJob(StreamJob):
    """Stores each line of landed text files unchanged, with its source file and micro-batch number.

    If the source limits bytes per trigger and archives loaded files, the job drains a backlog of
    any size at a steady rate and leaves the landing directory empty. `delivery_no` starts at 1.
    """

    @property
    def lines(self) -> AppendTable:
        schema = "file_name string, file_size bigint, line string, delivery_no int"
        return self.table("lines", schema)

    def select(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select("file_name", "_metadata.file_size", "line")

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.append(
            batch_df.withColumn("delivery_no", lit(batch_id + 1)), batch_id
        )

    def files(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Return `n_lines`, `n_bytes` and `delivery_no` for each non-empty loaded file."""
        by_file = self.lines.read(batch_ids).groupBy("file_name", "delivery_no")
        sizes_df = by_file.agg(
            count("*").alias("n_lines"), F.max("file_size").alias("n_bytes")
        )
        return sizes_df.select("file_name", "n_lines", "n_bytes", "delivery_no")

    def display(self, batch_id: int) -> None:
        template = "{file_name}: {n_lines} lines, {n_bytes} bytes"
        console.show(
            self.files([batch_id]),
            ["file_name"],
            template,
            heading="Delivery {delivery_no}",
        )


class IngestJob(StreamJob):
    """Routes each input row to exactly one of the `accepted` and `quarantine` tables.

    Both tables include the `origin` lineage columns. `accepted` adds the decoded `fields`, and
    `quarantine` adds the `raw` input.
    """

    origin: ClassVar[str] = "file_name string, line_id bigint"
    raw: ClassVar[str] = "line string"
    fields: ClassVar[str]

    def decode(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    @property
    def accepted(self) -> AppendTable:
        return self.table("accepted", f"{self.origin}, {self.fields}")

    @property
    def quarantine(self) -> AppendTable:
        return self.table("quarantine", f"{self.origin}, {self.raw}")

    def select(self, df: DataFrame) -> DataFrame:
        """Decode the input and null out the raw columns of valid rows to avoid caching raw data."""
        schema = f"{self.origin}, is_valid boolean, {self.fields}, {self.raw}"
        decoded_df = conform_to_schema(self.decode(df), schema)
        raw_cols = StructType.fromDDL(self.raw).names
        return decoded_df.withColumns(
            {name: when(~col("is_valid"), col(name)) for name in raw_cols}
        )

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.accepted.append(batch_df.filter("is_valid"), batch_id)
            self.quarantine.append(batch_df.filter(~col("is_valid")), batch_id)

    def outcomes(self) -> DataFrame:
        """Union both tables, returning `origin`, `is_valid` and `fields` (null if invalid)."""
        accepted_df = self.accepted.read().withColumn("is_valid", lit(True))
        rejected_df = self.quarantine.read().withColumn("is_valid", lit(False))
        combined_df = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        return conform_to_schema(
            combined_df, f"{self.origin}, is_valid boolean, {self.fields}"
        )

    def display(self, batch_id: int) -> None:
        counts = (
            table.read([batch_id]).count() for table in (self.accepted, self.quarantine)
        )
        console.log.info("Delivery %d: %d accepted, %d quarantined", batch_id, *counts)


class FeedIngestJob(IngestJob):
    """Loads the feed's landed JSON lines, quarantining keep-alives, notices and malformed lines."""

    fields = (
        "id bigint, text string, lang string, created_ms bigint, hashtags array<string>"
    )

    def decode(self, df: DataFrame) -> DataFrame:
        return decode_feed_lines(df)


class CsvIngestJob(IngestJob):
    """Loads unquoted CSV exports with id, text and timestamp columns."""

    fields = "id bigint, text string, timestamp_ms bigint"

    def decode(self, df: DataFrame) -> DataFrame:
        return decode_csv_lines(df)


class LogIngestJob(IngestJob):
    """Loads access log files."""

    fields = _LOG_COLUMNS_SCHEMA

    def decode(self, df: DataFrame) -> DataFrame:
        return decode_log_lines(df)


class _TopicIngestJob(IngestJob):
    origin = "partition_no int, record_offset bigint"
    raw = "record_key binary, record_value binary"


class TopicLogIngestJob(_TopicIngestJob):
    """Loads access log lines from a topic that may also contain other messages."""

    fields = _LOG_COLUMNS_SCHEMA

    def decode(self, df: DataFrame) -> DataFrame:
        return decode_log_lines(decode_messages(df), "message_value")


class TopicTweetIngestJob(_TopicIngestJob):
    """Loads JSON tweets from a topic, using `quarantine` as the dead-letter table."""

    fields = "id string, hashtags array<string>, text string, timestamp_ms bigint"

    def decode(self, df: DataFrame) -> DataFrame:
        return decode_payloads(df)


@dataclass(kw_only=True)
class PayloadRepairJob(_TopicIngestJob):
    """Repairs tweets whose producer did not escape backslashes and republishes them as valid JSON.

    Valid records are skipped. Records malformed in other ways go to the dead-letter table.
    """

    broker: Broker
    topic: str = TWEET_TOPIC

    fields: ClassVar[str] = (
        "id bigint, hashtags array<string>, text string, timestamp_ms bigint"
    )

    def decode(self, df: DataFrame) -> DataFrame:
        return recover_payloads(df)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        super().deliver(batch_df, batch_id)
        payload = encode_payload(*map(col, ("id", "hashtags", "text", "timestamp_ms")))
        messages_df = self.accepted.read([batch_id]).select(
            col("id").alias("message_id"),
            col("timestamp_ms").cast("string").alias("message_key"),
            payload.alias("message_value"),
            current_timestamp().alias("sent_at"),
        )
        publish_micro_batch(
            self.broker, messages_df, self.topic, ProducerBatch(self.identity, batch_id)
        )
