"""Jobs that count the hashtags in a topic of JSON tweets. Invalid payloads are not counted."""

from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode_outer, greatest, lit

from tagtide.functions.time import (
    MIN_TIMESTAMP_MS,
    MAX_TIMESTAMP_MS,
    MINUTE,
    TimeRange,
    period_end,
    record_ms,
)
from tagtide.operators.decoding import (
    decode_payloads,
    extract_hashtag_uses,
    topic_tweets,
)
from tagtide.operators.hashtags import hashtag_totals
from tagtide.operators.ranking import build_leaderboard
from tagtide.operators.sliding import SlidingWindow, count_panes, sliding_top_k
from tagtide.operators.trends import cumulative_top_k
from tagtide.session import cached, checkpoint
from tagtide.sinks import console
from tagtide.sinks.tables import AppendTable, SnapshotTable
from tagtide.streaming.closing import WatermarkJob, Totals
from tagtide.streaming.job import StreamJob, UpsertJob
from tagtide.streaming.state import VersionedState

_LEADERBOARD_ROW_FORMAT = "{rank:>3}. {hashtag} ({n})"


@dataclass(kw_only=True)
class LeaderboardJob(StreamJob):
    """Keeps all-time counts in Spark's state store and writes the full leaderboard per micro-batch.

    Only the latest `keep` snapshots are retained, or all of them if `keep` is None.
    """

    keep: int | None = 10

    output_mode: ClassVar[str] = "complete"
    usual_interval_ms: ClassVar[int] = MINUTE

    @property
    def boards(self) -> SnapshotTable:
        schema = "hashtag string, n bigint, rank bigint"
        return SnapshotTable(self.folder / "boards", schema, self.keep)

    def select(self, records_df: DataFrame) -> DataFrame:
        return hashtag_totals(extract_hashtag_uses(records_df))

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        self.boards.append(build_leaderboard(batch_df, "hashtag"), batch_id)

    def board(self) -> DataFrame:
        return self.boards.read_latest()

    def display(self, batch_id: int) -> None:
        console.show(
            self.boards.read([batch_id]),
            ["rank"],
            _LEADERBOARD_ROW_FORMAT,
            heading=f"Refresh {batch_id}",
            limit=console.MAX_CONSOLE_ROWS,
        )


@dataclass(kw_only=True)
class SnapshotJob(WatermarkJob):
    """Snapshots the `top` hashtags by all-time count at the end of each record-time bucket.

    By default, a bucket stays open for an extra minute to allow for producer clock skew.
    """

    width: int = MINUTE
    top: int = 20
    delay_ms: int | None = MINUTE

    usual_interval_ms: ClassVar[int] = MINUTE
    held_schema: ClassVar[str] = "batch_ms bigint, hashtag string, n bigint"

    @property
    def snapshots(self) -> AppendTable:
        return self.table(
            "snapshots", "refresh_ms bigint, hashtag string, n bigint, rank int"
        )

    def select(self, records_df: DataFrame) -> DataFrame:
        hashtag = explode_outer("hashtags").alias("hashtag")
        return decode_payloads(records_df).select("record_time", hashtag)

    def clock(self) -> Column:
        return F.max(record_ms())

    def summarise(self, df: DataFrame) -> DataFrame:
        return count_panes(df, record_ms(), ["hashtag"], self.width)

    def emit(
        self, df: DataFrame, closed_range: TimeRange, totals: Totals, step_id: int
    ) -> Totals:
        self.snapshots.append(
            cumulative_top_k(df, self.top, self.width, closed_range), step_id
        )
        return totals

    def retain(self, df: DataFrame, watermark_ms: int) -> DataFrame:
        batch_ms = greatest("batch_ms", lit(watermark_ms)).alias("batch_ms")
        return df.groupBy(batch_ms, "hashtag").agg(F.sum("n").alias("n"))

    def display(self, step_id: int) -> None:
        df = self.snapshots.read([step_id])
        console.show(
            df,
            ["refresh_ms", "rank"],
            _LEADERBOARD_ROW_FORMAT,
            heading="Board at {refresh_ms} ms",
        )


class HashtagTotalsJob(UpsertJob):
    """Maintains all-time counts in a table, upserting only the hashtags in each micro-batch."""

    schema = "hashtag string, n bigint, first_ms bigint, last_ms bigint"

    def select(self, records_df: DataFrame) -> DataFrame:
        time_ms = record_ms()
        return extract_hashtag_uses(records_df).select(
            "hashtag",
            lit(1).alias("n"),
            time_ms.alias("first_ms"),
            time_ms.alias("last_ms"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("hashtag").agg(
            F.sum("n").alias("n"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
        )


class DistinctTweetsJob(UpsertJob):
    """Deduplicates (hashtag, tweet ID) pairs so resent records do not inflate the leaderboard."""

    schema = "hashtag string, id bigint"

    def select(self, records_df: DataFrame) -> DataFrame:
        return extract_hashtag_uses(records_df, topic_tweets).select("hashtag", "id")

    def merge(self, df: DataFrame) -> DataFrame:
        return df.distinct()

    def board(self) -> DataFrame:
        with cached(hashtag_totals(self.stored.read())) as counts_df:
            return build_leaderboard(counts_df, "hashtag")


@dataclass(kw_only=True)
class TopicTrendingJob(UpsertJob):
    """Counts hashtags per slide interval by payload event time, accepting arbitrarily late data."""

    window: SlidingWindow = SlidingWindow(5 * MINUTE, MINUTE)

    schema: ClassVar[str] = "batch_ms bigint, hashtag string, n bigint"

    def select(self, records_df: DataFrame) -> DataFrame:
        valid_df = extract_hashtag_uses(records_df).filter(
            col("timestamp_ms").between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS)
        )
        batch_ms = period_end(col("timestamp_ms"), self.window.slide).alias("batch_ms")
        return valid_df.select(batch_ms, "hashtag", lit(1).alias("n"))

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("batch_ms", "hashtag").agg(F.sum("n").alias("n"))

    def lists(self, top_k: int = 10) -> DataFrame:
        return sliding_top_k(self.stored.read(), "hashtag", self.window, top_k)


@dataclass(kw_only=True)
class HeavyHittersJob(StreamJob):
    """Finds the most frequent hashtags in an unbounded topic with at most `counters` rows of state.

    The state is a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012):
    add a micro-batch's exact counts, then subtract the (counters + 1)-th largest count from all
    others. Estimates never overcount, and undercount by at most total / (counters + 1).
    """

    counters: int = 2000

    @cached_property
    def state(self) -> VersionedState:
        return VersionedState(self.folder / "_state", "hashtag string, n bigint")

    def select(self, records_df: DataFrame) -> DataFrame:
        return extract_hashtag_uses(records_df).select("hashtag")

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.state:
            return
        with cached(hashtag_totals(batch_df)) as counts_df:
            batch_total = counts_df.agg(F.sum("n")).first()[0] or 0
            total = self.state.counters(batch_id - 1).get("total", 0) + batch_total
            combined_df = counts_df.union(self.state.rows(batch_id - 1))
            merged_df = combined_df.groupBy("hashtag").agg(F.sum("n").alias("n"))
            top_df = checkpoint(merged_df.orderBy(desc("n")).limit(self.counters + 1))
        n_candidates, min_count = top_df.agg(count("*"), F.min("n")).first()
        decrement = min_count if n_candidates > self.counters else 0
        summary_df = top_df.filter(col("n") > decrement).withColumn(
            "n", col("n") - decrement
        )
        self.state.replace(batch_id, summary_df, {"total": total})

    def heavy_hitters(self, share: float = 0.005) -> DataFrame:
        """Return every hashtag that accounts for at least `share` of all occurrences.

        May include false positives that fall below `share` by no more than the error bound.
        """
        error_bound = 1 / (self.counters + 1)
        if share <= error_bound:
            raise ValueError(
                f"{self.counters} counters are too few for a share of {share}"
            )
        last_batch_id = self.state.last_delivery()
        total = self.state.counters(last_batch_id).get("total", 0)
        return (
            self.state.rows(last_batch_id)
            .filter(col("n") >= (share - error_bound) * total)
            .withColumnRenamed("n", "estimate")
            .withColumn("total", lit(total).cast("bigint"))
        )
