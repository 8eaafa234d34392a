"""Streaming jobs that preview or save tweet texts by batch."""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter

from tagtide.functions.time import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS, SECOND, TimeRange
from tagtide.operators.ranking import top_k
from tagtide.operators.running import with_running_aggregates
from tagtide.operators.tweets import filter_has_text, with_batch
from tagtide.session import cached
from tagtide.sinks import console
from tagtide.sinks.archive import (
    Layout,
    TextArchive,
    repartition_for_layout,
    read_text_folders,
)
from tagtide.sinks.tables import AppendTable
from tagtide.streaming.closing import WatermarkJob, Totals
from tagtide.streaming.job import StreamJob


@dataclass(kw_only=True)
class PreviewJob(WatermarkJob):
    """Shows the first texts of each batch, to check the feed's liveness and content."""

    width: int = SECOND
    rows: int = 10

    held_schema: ClassVar[str] = (
        "batch_ms bigint, received_ms bigint, id bigint, text string"
    )

    @property
    def shown(self) -> AppendTable:
        return self.table("shown", "batch_ms bigint, place int, text string")

    def select(self, tweets_df: DataFrame) -> DataFrame:
        return tweets_df.select("received_at", "id", "text")

    def summarise(self, df: DataFrame) -> DataFrame:
        return self._firsts(with_batch(df, self.width)).drop("received_at", "rank")

    def emit(
        self,
        df: DataFrame,
        closed_range: TimeRange,
        totals: Totals,
        micro_batch_id: int,
    ) -> Totals:
        preview_df = self._firsts(df.filter(closed_range.holds("batch_ms")))
        self.shown.append(preview_df.withColumnRenamed("rank", "place"), micro_batch_id)
        return totals

    def display(self, micro_batch_id: int) -> None:
        heading = "Batch ending at {batch_ms} ms"
        console.show(
            self.shown.read([micro_batch_id]),
            ["batch_ms", "place"],
            "{text}",
            heading=heading,
        )

    def _firsts(self, df: DataFrame) -> DataFrame:
        return top_k(df, ["batch_ms"], ["received_ms", "id"], self.rows)


@dataclass(kw_only=True)
class CaptureJob(WatermarkJob):
    """Saves texts partitioned by batch and reports the running count.

    Batches are saved in full and in order. The job stops after the batch that takes the count above
    `limit`; with None, it archives the feed indefinitely. With a file source, it stops without
    reading files that contain only later batches, and writes no text that it will not save.
    Late texts for a closed batch are appended to that batch's folder as an additional file.
    """

    width: int = SECOND
    limit: int | None = 1000
    layout: Layout = "one_file"
    # The batch that takes the count above the limit, once the lookahead count has found it.
    _last_ms: int = field(default=MAX_TIMESTAMP_MS, init=False, repr=False)
    _counted_until: int = field(default=MIN_TIMESTAMP_MS, init=False, repr=False)

    held_schema: ClassVar[str] = "batch_ms bigint, text string"
    caches: ClassVar[bool] = False

    @property
    def archive(self) -> TextArchive:
        return TextArchive(self.folder / "archive", self.layout)

    @property
    def report(self) -> AppendTable:
        return self.table(
            "report", "batch_ms bigint, n_tweets bigint, total_tweets bigint"
        )

    def select(self, tweets_df: DataFrame) -> DataFrame:
        return tweets_df.select("received_at", "text")

    def summarise(self, df: DataFrame) -> DataFrame:
        return with_batch(filter_has_text(df), self.width).select("batch_ms", "text")

    def is_done(self) -> bool:
        return self._is_past_limit(self.totals())

    def emit(
        self,
        df: DataFrame,
        closed_range: TimeRange,
        totals: Totals,
        micro_batch_id: int,
    ) -> Totals:
        if self._is_past_limit(totals):
            return totals
        with cached(
            self._counts(df.filter(col("batch_ms") <= closed_range.until), totals)
        ) as counts_df:
            last_batch_ms, total_saved = counts_df.agg(
                F.max("batch_ms"), F.max("total_tweets")
            ).first()
            if total_saved is None:
                return totals
            self.archive.append(
                df.filter(col("batch_ms") <= last_batch_ms), micro_batch_id
            )
            self.report.append(counts_df, micro_batch_id)
        return {"saved": total_saved}

    def last_needed(self, buffered_df: DataFrame, totals: Totals) -> int:
        """Return the last `batch_ms` to save, or `MAX_TIMESTAMP_MS` if no cutoff is known.

        Counts the open batches, including texts in pending files up to the end of those batches.
        Returns `MIN_TIMESTAMP_MS` if the limit has already been exceeded.
        """
        if self._is_past_limit(totals):
            return MIN_TIMESTAMP_MS
        if self.limit is None or self._last_ms < MAX_TIMESTAMP_MS:
            return self._last_ms
        last_batch_ms, projected_total = self._count_ahead(buffered_df, totals)
        if self.backlog is not None and last_batch_ms > self._counted_until:
            self._counted_until = last_batch_ms
            if (pending_df := self.backlog.reaching_before(last_batch_ms)) is not None:
                combined_df = buffered_df.unionByName(self.summarise(pending_df))
                last_batch_ms, projected_total = self._count_ahead(
                    combined_df.filter(col("batch_ms") <= last_batch_ms), totals
                )
        if projected_total > self.limit:
            self._last_ms = last_batch_ms
        return self._last_ms

    def audit(self) -> DataFrame:
        """Return each batch's counts, including late texts, and the `n_lines` in its folder."""
        tweet_counts_df = (
            self.report.read()
            .groupBy("batch_ms")
            .agg(F.sum("n_tweets").alias("n_tweets"))
        )
        line_counts_df = (
            self.archive.batch_lines()
            .groupBy("batch_ms")
            .agg(count("*").alias("n_lines"))
        )
        return self._with_totals(tweet_counts_df, 0).join(
            line_counts_df, "batch_ms", "left"
        )

    def display(self, micro_batch_id: int) -> None:
        line_template = "{batch_ms} ms: {total_tweets} tweets saved"
        console.show(self.report.read([micro_batch_id]), ["batch_ms"], line_template)

    def _counts(self, df: DataFrame, totals: Totals) -> DataFrame:
        """Return `n_tweets` and `total_tweets` per batch, through the one that crosses `limit`."""
        tweet_counts_df = df.groupBy("batch_ms").agg(count("*").alias("n_tweets"))
        counts_df = self._with_totals(tweet_counts_df, totals.get("saved", 0))
        if self.limit is None:
            return counts_df
        return counts_df.filter(col("total_tweets") - col("n_tweets") <= self.limit)

    def _count_ahead(self, df: DataFrame, totals: Totals) -> tuple[int, int]:
        """Return the last batch to save and its running total, assuming no more rows arrive."""
        max_row = (
            self._counts(df, totals)
            .agg(F.max("batch_ms"), F.max("total_tweets"))
            .first()
        )
        return (MIN_TIMESTAMP_MS, 0) if max_row[0] is None else tuple(max_row)

    def _with_totals(self, tweet_counts_df: DataFrame, initial_total: int) -> DataFrame:
        cumulative_df = with_running_aggregates(
            tweet_counts_df, "batch_ms", {"added": (F.sum, "n_tweets")}, step=self.width
        )
        return cumulative_df.withColumn(
            "total_tweets", col("added") + initial_total
        ).drop("added")

    def _is_past_limit(self, totals: Totals) -> bool:
        return self.limit is not None and totals.get("saved", 0) > self.limit


@dataclass(kw_only=True)
class TextDumpJob(StreamJob):
    """Writes texts to their batch partition as they arrive, using Spark's built-in file sink.

    The job does not wait for a batch to close, so a partition can contain any number of files.
    """

    width: int = SECOND
    layout: Layout = "few_files"

    def select(self, tweets_df: DataFrame) -> DataFrame:
        return repartition_for_layout(
            with_batch(filter_has_text(tweets_df), self.width), self.layout
        )

    def sink(
        self, df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        path = (self.folder / "texts").path
        return (
            df.writeStream.format("text").partitionBy("batch_ms").option("path", path)
        )

    def lines(self) -> DataFrame:
        return read_text_folders(self.folder / "texts", "batch_ms")

    def sizes(self) -> DataFrame:
        """Return the line count and total file size of each batch."""
        file_stats_df = (
            self.lines().groupBy("batch_ms", "file_path", "file_size").count()
        )
        return file_stats_df.groupBy("batch_ms").agg(
            F.sum("count").alias("n_lines"), F.sum("file_size").alias("n_bytes")
        )


class CopyJob(StreamJob):
    """Writes any stream to Parquet files unchanged."""

    def select(self, df: DataFrame) -> DataFrame:
        return df

    def sink(
        self, df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        return df.writeStream.format("parquet").option(
            "path", (self.folder / "rows").path
        )

    def rows(self) -> DataFrame:
        return self.spark.read.parquet((self.folder / "rows").path)
