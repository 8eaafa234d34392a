"""Relay latency, measured by matching a tweet's feed arrivals to its topic records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit

from tagtide.functions.time import period_start


def find_latency_pairs(
    new_events: DataFrame, previous_events: DataFrame, max_lag_ms: int
) -> DataFrame:
    """Join feed and topic events that share an id and are at most `max_lag_ms` apart.

    At least one event in each pair comes from `new_events`. All events have `id` and `seen_ms`;
    topic events also have `partition_no` and `record_offset`. The join key includes a time bucket,
    so a frequently repeated id is compared only with events close in time.
    """
    events = new_events.withColumn("is_new", lit(True)).unionByName(
        previous_events.withColumn("is_new", lit(False))
    )
    bucket_ms = 2 * max_lag_ms + 1
    seen_ms = col("seen_ms")
    buckets = array(
        period_start(seen_ms - max_lag_ms, bucket_ms),
        period_start(seen_ms + max_lag_ms, bucket_ms),
    )
    feed_events = events.filter(col("partition_no").isNull()).select(
        "id",
        period_start(seen_ms, bucket_ms).alias("period"),
        seen_ms.alias("received_ms"),
        col("is_new").alias("new_in_feed"),
    )
    topic_events = events.filter(col("partition_no").isNotNull()).withColumn(
        "period", explode(array_distinct(buckets))
    )
    return (
        feed_events.join(topic_events, ["id", "period"])
        .withColumn("lag_ms", seen_ms - col("received_ms"))
        .filter((F.abs("lag_ms") <= max_lag_ms) & (col("new_in_feed") | col("is_new")))
        .select("id", "received_ms", "partition_no", "record_offset", "lag_ms")
    )
