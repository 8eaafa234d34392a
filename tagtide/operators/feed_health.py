"""Completeness and latency checks for the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trim, when, zeroifnull

from tagtide.functions.time import MINUTE, SECOND, created_ms, period_start, received_ms
from tagtide.operators.decoding import decode_feed_lines, with_notice
from tagtide.operators.running import with_running_aggregates
from tagtide.operators.sliding import count_panes
from tagtide.session import checkpoint


def find_outages(tweets: DataFrame) -> DataFrame:
    """Find whole-second gaps in arrivals, with the tweet count for the second after each gap."""
    counts = checkpoint(count_panes(tweets, received_ms(), [], SECOND))
    aggregates = {"start_ms": (F.max, "batch_ms")}
    end_ms = col("batch_ms") - SECOND
    return (
        with_running_aggregates(
            counts, "batch_ms", aggregates, step=SECOND, inclusive=False
        )
        .filter(col("start_ms") < end_ms)
        .select(
            "start_ms",
            end_ms.alias("end_ms"),
            ((end_ms - col("start_ms")) / SECOND).cast("bigint").alias("n_seconds"),
            col("n").alias("n_after"),
        )
    )


def build_delay_report(
    tweets: DataFrame, late_threshold_ms: int = 10 * SECOND
) -> DataFrame:
    """Report the delay between tweet creation and arrival, grouped by arrival minute.

    Exact percentiles are computed from a histogram to avoid sorting each minute's rows.
    """
    delay = col("delay")
    histogram = checkpoint(
        tweets.groupBy(
            period_start(received_ms(), MINUTE).alias("minute_ms"),
            (received_ms() - created_ms()).alias("delay"),
        ).agg(count("*").alias("rows"))
    )
    minute_totals = histogram.groupBy("minute_ms").agg(F.sum("rows").alias("n"))
    cumulative = with_running_aggregates(
        histogram, "delay", {"up_to": (F.sum, "rows")}, by=["minute_ms"]
    )
    percentiles = (
        F.min(when(col("up_to") * 100 >= col("n") * percent, delay)).alias(
            f"p{percent}_ms"
        )
        for percent in (50, 99)
    )
    return (
        cumulative.join(minute_totals, "minute_ms")
        .groupBy("minute_ms", "n")
        .agg(
            F.sum(when(delay > late_threshold_ms, col("rows")).otherwise(0)).alias(
                "n_late"
            ),
            F.sum(when(delay < 0, col("rows")).otherwise(0)).alias("n_early"),
            *percentiles,
            F.max(delay).alias("max_ms"),
        )
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Count each landed feed file's lines by type, and the tweets it reports as missed.

    Limit notices are the only record of tweets that were never delivered.
    """
    missed = col("notice.limit.missed")
    line_types = {
        "n_tweets": col("is_valid"),
        "n_deletions": col("notice.delete.id").isNotNull(),
        "n_limit_notices": missed.isNotNull() & col("notice.delete.id").isNull(),
        "n_keep_alives": trim("line") == "",
    }
    return (
        with_notice(decode_feed_lines(lines))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *(
                count_if(condition).alias(name)
                for name, condition in line_types.items()
            ),
            zeroifnull(F.sum(missed)).alias("n_missed"),
        )
        .withColumn("n_damaged", col("n_lines") - sum(map(col, line_types)))
    )


def reconcile(feed: DataFrame, topic: DataFrame) -> DataFrame:
    """Count each `id` in the feed and in the topic, using one aggregation to avoid join skew."""
    in_feed = col("in_feed")
    status = (
        when(col("n_topic") == 0, "feed_only")
        .when(col("n_feed") == 0, "topic_only")
        .otherwise("both")
    )
    return (
        feed.select("id", lit(True).alias("in_feed"))
        .union(topic.select("id", lit(False)))
        .groupBy("id")
        .agg(count_if(in_feed).alias("n_feed"), count_if(~in_feed).alias("n_topic"))
        .withColumn("status", status)
    )
