"""Recorded datasets: a folder with one Parquet table, NAME.parquet, per input type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.schemas import (
    KEYED_MESSAGES_SCHEMA,
    TEXT_LINES_SCHEMA,
    TOPIC_RECORDS_SCHEMA,
    TWEET_DELIVERIES_SCHEMA,
    TWEETS_SCHEMA,
)
from tagtide.sources.files import FileSource, IngestOptions

TABLE_SCHEMAS = {
    "tweets": TWEETS_SCHEMA,
    "tweet_deliveries": TWEET_DELIVERIES_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "keyed_messages": KEYED_MESSAGES_SCHEMA,
    "feed_lines": TEXT_LINES_SCHEMA,
    "tweet_csv_lines": TEXT_LINES_SCHEMA,
    "access_log_lines": TEXT_LINES_SCHEMA,
    "book_lines": TEXT_LINES_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def table_file_source(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    intake: IngestOptions = IngestOptions(),
) -> FileSource:
    return FileSource(
        spark,
        table_path(data_dir, table_name),
        "parquet",
        TABLE_SCHEMAS[table_name],
        intake,
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a recorded table as a single micro-batch, so its rows may be in any order."""
    return table_file_source(spark, data_dir, table_name).stream()


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records").filter(col("topic") == topic)


def stream_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_records").filter(col("topic") == topic)
