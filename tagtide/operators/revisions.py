"""Versioned top-k rankings. Each update emits the full ranking with an incremented `revision`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    desc,
    inline,
    lit,
    rank,
    sort_array,
    struct,
)


def get_latest_rankings(
    emitted_rankings: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of the latest revision for each window and group."""
    revision_window = Window.partitionBy(*by, "window_end_ms").orderBy(desc("revision"))
    return (
        emitted_rankings.withColumn("age", rank().over(revision_window))
        .filter("age = 1")
        .drop("age")
    )


def get_revised_rankings(
    rankings: DataFrame,
    emitted_rankings: DataFrame,
    item_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return rankings that are new or changed since last emitted, with their next `revision`."""
    window_keys = [*by, "window_end_ms"]
    entries = sort_array(collect_list(struct(item_col, "n", "rank")))
    last_emitted = (
        get_latest_rankings(emitted_rankings, by)
        .groupBy(*window_keys)
        .agg(entries.alias("emitted"), (F.max("revision") + 1).alias("revision"))
    )
    return (
        rankings.groupBy(*window_keys)
        .agg(entries.alias("entries"))
        .join(last_emitted, window_keys, "left")
        .filter("NOT entries <=> emitted")
        .select(
            *window_keys,
            coalesce("revision", lit(0)).alias("revision"),
            inline("entries")
        )
    )
