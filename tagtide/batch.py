"""One-off batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators.words import preview_word_counts, count_words
from tagtide.schemas import KEYED_MESSAGES_SCHEMA
from tagtide.session import checkpoint
from tagtide.sinks import console
from tagtide.sources.text_files import read_lines
from tagtide.topics.broker import MESSAGE_TOPIC, Broker
from tagtide.topics.publishing import publish_table


def count_text_files(spark: SparkSession, path: str, shown: int = 20) -> DataFrame:
    """Count the words in a directory of text files and show the first entries in sort order."""
    counts = checkpoint(count_words(read_lines(spark, path)))
    console.show(preview_word_counts(counts, shown), ["word"], "{shown}")
    return counts


def publish_messages(
    spark: SparkSession, path: str, broker: Broker, topic: str = MESSAGE_TOPIC
) -> DataFrame:
    """Publish a Parquet table of keyed messages and report where each one was written."""
    return publish_table(
        broker, spark.read.schema(KEYED_MESSAGES_SCHEMA).parquet(path), topic
    )
