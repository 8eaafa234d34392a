"""Skew-resistant ranking and row numbering that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from tagtide.session import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_MAX_ROWS_PER_PARTITION = 2**33


def top_k(df: DataFrame, by: Sequence[str], order_by: SortOrder, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Spark applies the limit on both sides of the shuffle, so each task sends at most `k` rows per
    group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def first_per_group(df: DataFrame, by: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, by, order_by, 1).drop("rank")


def top_k_by_count(
    counts: DataFrame, by: Sequence[str], item_col: str, k: int
) -> DataFrame:
    """Return the `k` items with the highest `n` per group, breaking ties by ascending item."""
    return top_k(counts, by, [desc("n"), item_col], k)


def range_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-sort rows, breaking ties by source partition ID so equal keys can span partitions."""
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    return with_partition_id.orderBy(*order_by, "_origin").drop("_origin")


def number_rows_without_shuffle(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add 0-based row numbers per group, ordered by partition ID and then by `order_by`.

    Intended for a small number of groups. The rows are neither shuffled nor persisted. `df` is
    read twice, first only for counts, and must be partitioned identically both times, as a scan or
    cached DataFrame is. Otherwise the query fails rather than assign duplicate numbers.
    """

    def count_preceding_rows(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        running_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("_size").over(running_window) - col("_size")

    with_partition_id = df.withColumn("_slice", spark_partition_id())
    sizes = (
        with_partition_id.groupBy(*by, "_slice")
        .agg(count("*").alias("_size"))
        .coalesce(1)
    )
    offset_cols = {
        "_shift": count_preceding_rows(by, ["_slice"]),
        "_first": count_preceding_rows(["_slice"], by),
    }
    sorted_df = with_partition_id.sortWithinPartitions(*by, *order_by)
    sorted_df = sorted_df.withColumn(
        "_row", monotonically_increasing_id() % _MAX_ROWS_PER_PARTITION
    )
    local_index = col("_row") - col("_first")
    row_number = when(
        (local_index >= 0) & (local_index < col("_size")), local_index + col("_shift")
    )
    row_number = row_number.otherwise(
        raise_error("the rows changed between two reads; cache them")
    )
    with_offsets = sorted_df.join(
        broadcast(sizes.withColumns(offset_cols)), [*by, "_slice"], "left"
    )
    return with_offsets.select(*df.columns, row_number.alias(output_col))


def number_rows(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add 0-based row numbers per group. Intended for ungrouped data or a few groups of any size.

    After a range sort, each partition numbers its rows locally and adds the row count of the
    preceding partitions as an offset. There is at most one offset per task and group, so the
    offsets can be broadcast.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(range_sort(df, [*by, *order_by]).withColumns(position_cols))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sorted_df.groupBy(*by, "_slice")
        .agg(F.min("_row").alias("_first"), count("*").alias("_size"))
        .withColumn(
            "_shift",
            coalesce(F.sum("_size").over(preceding_window), lit(0)) - col("_first"),
        )
    )
    return sorted_df.join(broadcast(offsets), [*by, "_slice"]).select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )


def build_leaderboard(counts: DataFrame, item_col: str) -> DataFrame:
    """Add a 1-based `rank` to every item, ordered by `n` descending and then by item."""
    numbered = number_rows(counts, [], [desc("n"), item_col], "rank")
    return numbered.withColumn("rank", col("rank") + 1)
