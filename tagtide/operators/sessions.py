"""Sessionization of each key's events by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag

from tagtide.functions.time import period_start


def merge_intervals(
    intervals: DataFrame, key_col: str, gap_ms: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate events or event intervals to one row per key and `gap_ms` time bucket.

    Rows have `first_ms`, `last_ms` and the columns in `sum_cols`. Events in the same bucket always
    share a session, so this shrinks hot keys before the shuffle without changing the sessions.
    """
    bucket = period_start(col("first_ms"), gap_ms).alias("period")
    return (
        intervals.groupBy(key_col, bucket)
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
        .drop("period")
    )


def sessionize(
    intervals: DataFrame, key_col: str, gap_ms: int, *aggregates: Column
) -> DataFrame:
    """Merge disjoint intervals into sessions. A gap of exactly `gap_ms` does not end a session."""
    key_window = Window.partitionBy(key_col).orderBy("first_ms")
    is_new_session = col("first_ms") - lag("last_ms").over(key_window) > gap_ms
    return (
        intervals.withColumn("starts", is_new_session)
        .withColumn("session", count_if("starts").over(key_window))
        .groupBy(key_col, "session")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            *aggregates,
        )
        .drop("session")
    )
