"""Kafka-backed topics. Requires the spark-sql-kafka-0-10 connector on the classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, struct

from tagtide.topics.broker import ProducerBatch, StartingOffsets

_ID_HEADER = "message_id"


@dataclass(frozen=True)
class KafkaBroker:
    """Kafka broker with at-least-once publishing: retried tasks or micro-batches resend records."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(
        self,
        topic: str,
        messages: DataFrame,
        producer: ProducerBatch | None = None,
        in_order: bool = False,
    ) -> DataFrame | None:
        if in_order:
            # Kafka only preserves order per writer, so each key must be written by a single task.
            key = coalesce("message_key", col("message_id").cast("string"))
            messages = messages.repartition(key).sortWithinPartitions(
                "sent_at", "message_id"
            )
        to_kafka(messages).write.format("kafka").options(
            **self.sink_options(topic)
        ).save()
        return None

    def read(self, topic: str) -> DataFrame:
        options = self.source_options([topic], "earliest")
        return from_kafka(self.spark.read.format("kafka").options(**options).load())

    def subscribe(
        self,
        topics: Sequence[str],
        start: StartingOffsets = "earliest",
        job_folder: str | None = None,
    ) -> DataFrame:
        """Stream the topics. Spark checkpoints the starting offsets and commits none to Kafka."""
        options = self.source_options(topics, start)
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def sink_options(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": topic,
            **self.options,
        }

    def source_options(
        self, topics: Sequence[str], start: StartingOffsets
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": start,
            "includeHeaders": "true",
            **self.options,
        }


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, with an ID header for the delivery report."""
    header = struct(
        lit(_ID_HEADER).alias("key"),
        col("message_id").cast("string").cast("binary").alias("value"),
    )
    return messages.select(
        col("message_key").alias("key"),
        col("message_value").alias("value"),
        array(header).alias("headers"),
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka source rows to this library's column names."""
    id_header = get(F.filter("headers", lambda header: header["key"] == _ID_HEADER), 0)
    return records.select(
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("record_time"),
        id_header["value"].cast("string").try_cast("bigint").alias("message_id"),
    )
