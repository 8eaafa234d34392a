"""Rolling archive of an unbounded feed with time-based retention."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tagtide.functions.time import MIN_TIMESTAMP_MS, MINUTE, SECOND
from tagtide.operators.tweets import filter_has_text, with_batch
from tagtide.session import cached
from tagtide.sinks import console
from tagtide.sinks.archive import Layout, TextArchive
from tagtide.sinks.tables import AppendTable
from tagtide.streaming.job import StreamJob
from tagtide.streaming.state import VersionedState

log = logging.getLogger(__name__)


@dataclass(kw_only=True)
class RollingArchiveJob(StreamJob):
    """Archives tweet text in one directory per `batch_ms` and deletes those older than `keep_ms`.

    The retention cutoff is the latest `batch_ms` seen so far minus `keep_ms`. Rows after the cutoff
    are written to their batch's directory however late they arrive. All other rows are rejected,
    so a deleted batch is never recreated. Each micro-batch appends a row to `report`, keyed by the
    stream's `delivery_no` column if present and by Spark's micro-batch ID otherwise.

    A process deletes only the directories it created. Expired directories from earlier runs are
    excluded from `lines` and the report, and `leftovers` lists them for their owner to clean up.
    """

    width: int = SECOND
    keep_ms: int = 5 * MINUTE
    layout: Layout = "few_files"

    @property
    def archive(self) -> TextArchive:
        return TextArchive(self.folder / "archive", self.layout, expiring=True)

    @property
    def report(self) -> AppendTable:
        return self.table(
            "report",
            "delivery_no int, cutoff_ms bigint, n_added bigint, n_refused bigint, "
            "n_expired bigint, n_batches bigint, n_bytes bigint",
        )

    @cached_property
    def state(self) -> VersionedState:
        """The cutoff and each retained batch's tweet count, which can differ from its line count."""
        return VersionedState(self.folder / "_state", "batch_ms bigint, n_held bigint")

    def cutoff_ms(self) -> int:
        return self.state.counters(self.state.last_delivery()).get(
            "cutoff_ms", MIN_TIMESTAMP_MS
        )

    def lines(self) -> DataFrame:
        return self.archive.batch_lines().filter(col("batch_ms") > self.cutoff_ms())

    def leftovers(self) -> list[str]:
        """Return the paths of expired directories created by an earlier process."""
        return [folder.path for folder in self.archive.folders_until(self.cutoff_ms())]

    def select(self, tweets: DataFrame) -> DataFrame:
        optional_columns = {"delivery_no"} & set(tweets.columns)
        return with_batch(tweets, self.width).select(
            "batch_ms", "text", *optional_columns
        )

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.state:
            return
        delivery_no_col = (
            col("delivery_no") if "delivery_no" in batch_df.columns else lit(batch_id)
        )
        new_counts = batch_df.groupBy("batch_ms").agg(
            count("text").alias("n_new"), F.max(delivery_no_col).alias("delivery_no")
        )
        counts = new_counts.unionByName(
            self.state.rows(batch_id - 1), allowMissingColumns=True
        )
        with cached(counts):
            delivery_no, latest_ms = counts.agg(
                F.max("delivery_no"), F.max("batch_ms")
            ).first()
            cutoff = max(
                self.cutoff_ms(),
                MIN_TIMESTAMP_MS if latest_ms is None else latest_ms - self.keep_ms,
            )
            is_retained = col("batch_ms") > cutoff
            if delivery_no is not None:
                self.archive.append(
                    filter_has_text(batch_df).filter(is_retained), batch_id
                )
                if n_remaining := self.archive.expire(cutoff):
                    log.info(
                        "%s: %d expired folders of an earlier run remain",
                        self.path,
                        n_remaining,
                    )
                self.report.append(self._account(counts, delivery_no, cutoff), batch_id)
            total_count = (
                _sum_or_zero(col("n_new")) + _sum_or_zero(col("n_held"))
            ).alias("n_held")
            retained_counts = (
                counts.filter(is_retained).groupBy("batch_ms").agg(total_count)
            )
            self.state.replace(batch_id, retained_counts, {"cutoff_ms": cutoff})

    def display(self, batch_id: int) -> None:
        template = (
            "Delivery {delivery_no}: {n_added} added, {n_refused} refused, {n_expired} expired; "
            "{n_bytes} bytes in {n_batches} batches"
        )
        console.show(self.report.read([batch_id]), ["delivery_no"], template, limit=1)

    def _account(self, counts: DataFrame, delivery_no: int, cutoff: int) -> DataFrame:
        is_retained = col("batch_ms") > cutoff
        retained_sizes = self.archive.batch_sizes().filter(is_retained)
        return counts.unionByName(retained_sizes, allowMissingColumns=True).agg(
            lit(delivery_no).alias("delivery_no"),
            lit(cutoff).alias("cutoff_ms"),
            _sum_or_zero(when(is_retained, col("n_new"))).alias("n_added"),
            _sum_or_zero(when(~is_retained, col("n_new"))).alias("n_refused"),
            _sum_or_zero(when(~is_retained, col("n_held"))).alias("n_expired"),
            count("n_bytes").alias("n_batches"),
            _sum_or_zero(col("n_bytes")).alias("n_bytes"),
        )


def _sum_or_zero(value: Column) -> Column:
    return zeroifnull(F.sum(value))
