"""Source for the tweet feed files that a collector writes to a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from tagtide.schemas import TWEETS_SCHEMA
from tagtide.sources.files import FileSource, IngestOptions


def tweet_file_source(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    intake: IngestOptions = IngestOptions(),
) -> FileSource:
    """Create a source for tweets in Parquet or JSON Lines files.

    A missing `received_at` defaults to the file's modification time, so replays are deterministic.
    Non-tweet records, such as keep-alives and notices, are filtered out; the feed ingest job
    accounts for them.
    """
    return FileSource(
        spark, path, file_format, TWEETS_SCHEMA, intake, _normalize_tweets
    )


def stream_tweets(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame from `tweet_file_source`."""
    return tweet_file_source(
        spark, path, file_format, IngestOptions(max_files_per_trigger)
    ).stream()


def _normalize_tweets(rows: DataFrame) -> DataFrame:
    file_modified_at = col("_metadata.file_modification_time")
    return rows.withColumn(
        "received_at", coalesce("received_at", file_modified_at)
    ).filter(col("id").isNotNull() & col("created_at").isNotNull())
