"""Sliding-window totals computed with Spark's built-in streaming aggregation.

Aggregation has two stages. The state store holds panes (partial aggregates per slide interval), so
a tweet is counted once instead of once per overlapping window. Windows are then aggregated from
the stored panes.

An event-time watermark would bound the state by dropping late tweets. These jobs instead watermark
on processing time, truncated to the minute, so no row is ever late. Spark keeps state for the
current minute, each micro-batch upserts the panes it changed, and a pane's total is aggregated
across minutes. Results are emitted incrementally and are exact even for out-of-order input.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    date_trunc,
    explode,
    lit,
)

from tagtide.functions.time import ALL_TIME, TimeRange, period_start
from tagtide.operators.lengths import (
    average_length,
    length_total_aggs,
    lengths_by_batch,
    merge_total_aggs,
)
from tagtide.operators.sliding import (
    SlidingWindow,
    explode_into_windows,
    sliding_counts,
)
from tagtide.operators.tweets import (
    ENGLISH,
    filter_by_language,
    with_batch,
    explode_token_hashtags,
)
from tagtide.schemas import conform_to_schema, create_empty_df
from tagtide.sinks import console
from tagtide.sinks.tables import AppendTable
from tagtide.streaming.job import UpsertJob


@dataclass(kw_only=True)
class _WindowedJob(UpsertJob):
    """Base class for pane-based sliding-window jobs.

    With `log_changes`, each micro-batch also appends its updated windows to the `changes` table.
    A consumer that upserts those rows in batch order has the current result without aggregating
    the full pane history.
    """

    window: SlidingWindow = SlidingWindow()
    log_changes: bool = False

    output_mode: ClassVar[str] = "update"
    keys: ClassVar[tuple[str, ...]] = ()
    window_schema: ClassVar[str]

    @property
    def changes(self) -> AppendTable:
        return self.table("changes", self.window_schema)

    def sum_windows(self, panes: DataFrame, time_range: TimeRange) -> DataFrame:
        """Aggregate panes into the windows in `time_range`, returning `window_schema` rows."""
        raise NotImplementedError

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        super().deliver(batch_df, batch_id)
        if self.log_changes and not batch_df.isEmpty():
            self.changes.append(self.updates(batch_id), batch_id)

    def updates(self, batch_id: int) -> DataFrame:
        """Return the current totals for only the windows and keys that a micro-batch updated.

        Only panes near a changed pane are aggregated, so a tweet that arrives hours late recomputes
        its own windows rather than every window since.
        """
        if (time_range := self.changed_by(batch_id)) is None:
            return create_empty_df(self.spark, self.window_schema)
        keys, length = list(self.keys), self.window.length
        changed_panes = self.stored.changed_by(batch_id).select(
            "batch_ms", *keys, lit(1).alias("n")
        )
        bucket = period_start(col("batch_ms"), length)
        nearby_bucket = explode(array(bucket - length, bucket, bucket + length))
        candidate_buckets = changed_panes.select(
            nearby_bucket.alias("stretch"), *keys
        ).distinct()
        panes = self.panes(time_range).withColumn("stretch", bucket)
        windows = self.sum_windows(
            panes.join(candidate_buckets, ["stretch", *keys], "left_semi"), time_range
        )
        affected_windows = sliding_counts(changed_panes, keys, self.window)
        updated_windows = windows.join(
            affected_windows, ["window_end_ms", *keys], "left_semi"
        )
        return conform_to_schema(updated_windows, self.window_schema)

    def by_pane(self, df: DataFrame) -> GroupedData:
        """Group rows by processing-time minute, `batch_ms` and `keys`."""
        return (
            df.withColumn("read_at", self.reading_minute())
            .withWatermark("read_at", "1 minute")
            .groupBy("read_at", "batch_ms", *self.keys)
        )

    def panes(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Read the panes for the windows in `time_range`. The filter is pushed down to the scan."""
        pane_range = TimeRange(time_range.after - self.window.reach, time_range.until)
        return self.stored.read().filter(pane_range.holds("batch_ms")).drop("read_at")

    def changed_by(self, batch_id: int) -> TimeRange | None:
        """Return the time range covering the windows that a micro-batch changed, if any."""
        changed_panes = self.stored.changed_by(batch_id)
        min_ms, max_ms = changed_panes.agg(F.min("batch_ms"), F.max("batch_ms")).first()
        return (
            None
            if min_ms is None
            else TimeRange(min_ms - self.window.slide, max_ms + self.window.reach)
        )

    def reading_minute(self) -> Column:
        """Return the processing-time minute, which Spark fixes per micro-batch, even on retry."""
        return date_trunc("minute", current_timestamp())

    def merge(self, df: DataFrame) -> DataFrame:
        """Keep the latest totals per key. Totals never decrease, so the maximum is the latest."""
        key_cols = ["read_at", "batch_ms", *self.keys]
        max_aggs = (
            F.max(name).alias(name) for name in df.columns if name not in key_cols
        )
        return df.groupBy(*key_cols).agg(*max_aggs)


@dataclass(kw_only=True)
class SlidingCountsJob(_WindowedJob):
    """Counts hashtag tokens per arrival-time window for one language."""

    lang: str = ENGLISH

    keys: ClassVar[tuple[str, ...]] = ("hashtag",)
    schema: ClassVar[str] = (
        "read_at timestamp, batch_ms bigint, hashtag string, n bigint"
    )
    window_schema: ClassVar[str] = "window_end_ms bigint, hashtag string, n bigint"

    def select(self, tweets: DataFrame) -> DataFrame:
        hashtags = explode_token_hashtags(
            with_batch(filter_by_language(tweets, self.lang), self.window.slide)
        )
        return self.by_pane(hashtags.select("batch_ms", "hashtag")).agg(
            count("*").alias("n")
        )

    def sum_windows(self, panes: DataFrame, time_range: TimeRange) -> DataFrame:
        return sliding_counts(panes, self.keys, self.window, time_range)

    def counts(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        return self.sum_windows(self.panes(time_range), time_range)


@dataclass(kw_only=True)
class SlidingLengthJob(_WindowedJob):
    """Reports the average and maximum tweet length per arrival-time window."""

    schema: ClassVar[str] = (
        "read_at timestamp, batch_ms bigint, n_tweets bigint, n_chars bigint, longest bigint"
    )
    window_schema: ClassVar[str] = (
        "window_end_ms bigint, n_tweets bigint, n_chars bigint, avg_length bigint, longest bigint"
    )

    def select(self, tweets: DataFrame) -> DataFrame:
        lengths = lengths_by_batch(tweets, self.window.slide).select(
            "batch_ms", "text_length"
        )
        return self.by_pane(lengths).agg(*length_total_aggs())

    def sum_windows(self, panes: DataFrame, time_range: TimeRange) -> DataFrame:
        windows = explode_into_windows(panes, self.window, time_range).groupBy(
            "window_end_ms"
        )
        return windows.agg(*merge_total_aggs()).select(
            "window_end_ms",
            "n_tweets",
            "n_chars",
            average_length("n_chars", "n_tweets"),
            "longest",
        )

    def report(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        return self.sum_windows(self.panes(time_range), time_range)

    def display(self, batch_id: int) -> None:
        line_format = "{window_end_ms} ms: {n_tweets} tweets, mean {avg_length}, longest {longest}"
        console.show(self.updates(batch_id), ["window_end_ms"], line_format)
