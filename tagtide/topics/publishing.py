"""Publish messages and report their partitions and offsets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from tagtide.operators.decoding import decode_messages
from tagtide.sinks import console
from tagtide.topics.broker import MESSAGE_TOPIC, Broker, ProducerBatch


def publish_table(
    broker: Broker, messages: DataFrame, topic: str = MESSAGE_TOPIC
) -> DataFrame:
    """Publish rows of `message_id`, `message_key` and `message_value`, in ID order per key.

    Returns the delivery report. Spark's Kafka sink does not return what it wrote, so for Kafka the
    report is read from the topic and also includes earlier messages.
    """
    timestamped_df = messages.withColumn("sent_at", current_timestamp())
    records = broker.publish(topic, timestamped_df, in_order=True)
    report = build_delivery_report(broker.read(topic) if records is None else records)
    _show_report(report)
    return report


def publish_micro_batch(
    broker: Broker, messages: DataFrame, topic: str, producer: ProducerBatch
) -> None:
    """Publish one micro-batch of a streaming job, skipping empty batches."""
    if messages.isEmpty():
        return
    records = broker.publish(topic, messages, producer)
    if records is not None and console.is_enabled():
        _show_report(build_delivery_report(records))


def build_delivery_report(records: DataFrame) -> DataFrame:
    """Return each stored message with its partition and offset."""
    return decode_messages(records).select(
        "message_id",
        "topic",
        "message_key",
        "message_value",
        "partition_no",
        "record_offset",
    )


def _show_report(report: DataFrame) -> None:
    console.show(
        report,
        ["message_id"],
        "message {message_id}, key {message_key}: partition {partition_no}, offset {record_offset}",
        limit=console.MAX_CONSOLE_ROWS,
    )
