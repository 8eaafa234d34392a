"""Jobs that compute tweet length statistics."""

from dataclasses import dataclass
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tagtide.functions.text import utf16_length
from tagtide.functions.time import SECOND, TimeRange
from tagtide.operators.lengths import (
    BATCH_TOTALS_SCHEMA,
    average_length,
    compute_batch_maxima,
    compute_batch_totals,
    length_total_aggs,
    merge_total_aggs,
    with_running_max_length,
    with_running_totals,
)
from tagtide.operators.tweets import with_batch, with_length
from tagtide.sinks import console
from tagtide.sinks.tables import AppendTable, SnapshotTable
from tagtide.streaming.closing import WatermarkJob, Totals
from tagtide.streaming.job import JobInput, StreamJob


@dataclass(kw_only=True)
class _LengthJob(WatermarkJob):
    """Computes tweet text lengths. Tweets with null text only advance the watermark."""

    width: int = SECOND

    def select(self, tweets_df: DataFrame) -> DataFrame:
        return tweets_df.select(
            "id", "received_at", utf16_length(col("text")).alias("text_length")
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return with_batch(df.dropna(subset="text_length"), self.width).drop(
            "received_at"
        )


@dataclass(kw_only=True)
class AverageLengthJob(_LengthJob):
    """Reports running tweet and character totals and average length per non-empty time bucket."""

    held_schema: ClassVar[str] = BATCH_TOTALS_SCHEMA

    @property
    def report(self) -> AppendTable:
        schema = "batch_ms bigint, total_tweets bigint, total_chars bigint, avg_length bigint"
        return self.table("report", schema)

    def select(self, tweets_df: DataFrame) -> DataFrame:
        return super().select(tweets_df).drop("id")

    def summarise(self, df: DataFrame) -> DataFrame:
        return compute_batch_totals(super().summarise(df))

    def emit(
        self, df: DataFrame, closed_range: TimeRange, totals: Totals, step_id: int
    ) -> Totals:
        closed_df = df.filter(col("batch_ms") <= closed_range.until)
        running_df = with_running_totals(
            closed_df.groupBy("batch_ms").agg(*merge_total_aggs()), self.width, totals
        )
        self.report.append(running_df.filter(closed_range.holds("batch_ms")), step_id)
        delta = closed_df.agg(*merge_total_aggs()).first()
        return {
            name: totals.get(name, 0) + (delta[name] or 0)
            for name in ("n_tweets", "n_chars")
        }

    def display(self, step_id: int) -> None:
        template = "{batch_ms} ms: {total_tweets} tweets, {total_chars} characters, mean {avg_length}"
        console.show(self.report.read([step_id]), ["batch_ms"], template)


@dataclass(kw_only=True)
class LongestLengthJob(_LengthJob):
    """Reports each tweet's length and the running maximum length."""

    held_schema: ClassVar[str] = (
        "id bigint, received_ms bigint, batch_ms bigint, text_length bigint"
    )

    @property
    def report(self) -> AppendTable:
        schema = (
            "id bigint, received_ms bigint, text_length bigint, longest_so_far bigint"
        )
        return self.table("report", schema)

    def emit(
        self, df: DataFrame, closed_range: TimeRange, totals: Totals, step_id: int
    ) -> Totals:
        closed_df = df.filter(col("batch_ms") <= closed_range.until)
        prev_max = totals.get("longest", 0)
        maxima_df = compute_batch_maxima(closed_df)
        self.report.append(
            with_running_max_length(closed_df, self.width, prev_max, maxima_df), step_id
        )
        return {"longest": max(prev_max, maxima_df.agg(F.max("best")).first()[0] or 0)}

    def display(self, step_id: int) -> None:
        template = "tweet {id}: length {text_length}, longest so far {longest_so_far}"
        console.show(self.report.read([step_id]), ["received_ms", "id"], template)


class LengthTotalsJob(StreamJob):
    """Maintains all-time length totals in Spark's state store, for scheduled incremental runs."""

    output_mode = "complete"

    @property
    def totals(self) -> SnapshotTable:
        schema = "n_tweets bigint, n_chars bigint, longest bigint"
        return SnapshotTable(self.folder / "totals", schema, keep=2)

    @property
    def runs(self) -> AppendTable:
        return self.table(
            "runs",
            "run_no int, n_new bigint, total_tweets bigint, total_chars bigint, "
            "avg_length bigint, longest bigint",
        )

    def select(self, tweets_df: DataFrame) -> DataFrame:
        return with_length(tweets_df).agg(*length_total_aggs())

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.append(batch_df, batch_id)

    def run(self, *inputs: JobInput, **run_options: Any) -> Self:
        """Process the tweets that arrived since the last run and record this run in `runs`."""
        super().run(*inputs, **run_options)
        run_id = self.runs.next_delivery()
        prev_total = self.runs.read_latest().agg(F.max("total_tweets")).first()[0] or 0
        run_summary_df = (
            self.totals.read_latest()
            .agg(*merge_total_aggs())
            .fillna(0)
            .select(
                lit(run_id + 1).alias("run_no"),
                (col("n_tweets") - prev_total).alias("n_new"),
                col("n_tweets").alias("total_tweets"),
                col("n_chars").alias("total_chars"),
                average_length("n_chars", "n_tweets"),
                "longest",
            )
        )
        self.runs.append(run_summary_df, run_id)
        template = "Run {run_no}: {n_new} new of {total_tweets}, mean {avg_length}, longest {longest}"
        console.show(self.runs.read([run_id]), ["run_no"], template)
        return self
