"""Traffic reports on web requests parsed from access logs by `parse_log_requests`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tagtide.functions.sketches import estimate_distinct_count, build_distinct_sketch
from tagtide.functions.time import HOUR, period_start


def compute_traffic_rollup(requests: DataFrame) -> DataFrame:
    """Count requests, bytes and distinct IPs per hour and status, per hour, and overall.

    Pre-aggregation reduces a high-traffic IP to one row per hour and status before the grouping
    sets replicate it. The grand total row is returned even for empty input.
    """
    per_ip = requests.groupBy(
        period_start(col("time_ms"), HOUR).alias("hour_ms"), "status", "ip"
    ).agg(count("*").alias("n_requests"), F.sum("n_bytes").alias("n_bytes"))
    sum_cols = ("n_requests", "n_bytes")
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    grouping_sets = [["hour_ms", "status", "ip"], ["hour_ms", "ip"], ["ip"]]
    zero_row = requests.sparkSession.range(1).select(
        *(lit(0).alias(name) for name in sum_cols)
    )
    return (
        per_ip.groupingSets(grouping_sets, "hour_ms", "status", "ip")
        .agg(*sum_exprs)
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy("hour_ms", "status")
        .agg(*sum_exprs, count("ip").alias("n_addresses"))
    )


def count_visitors_per_path(requests: DataFrame) -> DataFrame:
    """Count requests and estimate distinct IPs for each path."""
    return (
        requests.filter(col("path").isNotNull())
        .groupBy("path")
        .agg(
            count("*").alias("n_requests"),
            estimate_distinct_count(build_distinct_sketch(col("ip"))).alias(
                "n_addresses"
            ),
        )
    )
