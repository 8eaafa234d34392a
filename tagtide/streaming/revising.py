"""Trending rankings that are emitted as windows close and revised when late tweets change them.

Pane (per-slide) counts from every micro-batch are retained, so lateness is unbounded. Counts and
emitted rankings are partitioned into periods of at least a minute. A micro-batch reads only the
periods in which it closes or updates a window, so its cost does not grow with the history.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count,
    explode_outer,
    lit,
    when,
)

from tagtide.functions.text import token_hashtags
from tagtide.functions.time import (
    MIN_TIMESTAMP_MS,
    MAX_TIMESTAMP_MS,
    MINUTE,
    SECOND,
    TimeRange,
    created_ms,
    period_end,
    period_start,
    received_ms,
)
from tagtide.operators.revisions import get_latest_rankings, get_revised_rankings
from tagtide.operators.sliding import SlidingWindow, sliding_top_k
from tagtide.operators.tweets import ENGLISH, filter_by_language, is_in_language
from tagtide.schemas import TWEETS_SCHEMA
from tagtide.session import cached
from tagtide.sinks import console
from tagtide.sinks.partitions import PartitionedTable
from tagtide.sinks.tables import AppendTable
from tagtide.streaming.job import StreamJob

Progress = dict[str, Any]

_FINISHED_MARKER = "_finished"


@dataclass(kw_only=True)
class RevisedTrendingJob(StreamJob):
    """Emits a window's `top` hashtags when it closes, and again whenever the ranking changes.

    A window closes once any tweet has been received at or after its end. Each emission appends the
    full ranking to the `emissions` table with a zero-based, per-window `revision`. `delivery_no`
    comes from the stream if it has that column, and is Spark's micro-batch ID otherwise.
    """

    lang: str | None = ENGLISH
    window: SlidingWindow = SlidingWindow()
    top: int = 10

    @property
    def by(self) -> list[str]:
        return ["lang"] if self.lang is None else []

    @property
    def emissions(self) -> PartitionedTable:
        columns = (
            "window_end_ms bigint, revision int, hashtag string, n bigint, rank int"
        )
        schema = f"delivery_no int, {self._groups}{columns}"
        return self._table("emissions", schema, "window_end_ms")

    def lists(self) -> DataFrame:
        """Return the latest ranking emitted for each window."""
        return get_latest_rankings(self.emissions.read(), self.by).drop(
            "delivery_no", "revision"
        )

    def event_ms(self) -> Column:
        """Return the event time used to assign a tweet to windows."""
        return received_ms()

    def clock_ms(self) -> Column:
        """Return the time to which a tweet advances the watermark that closes windows."""
        return received_ms()

    def is_counted(self) -> Column:
        return is_in_language(self.lang)

    def select(self, tweets: DataFrame) -> DataFrame:
        return tweets.drop("id", "created_at", "hashtag_entities")

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        if (self.folder / f"_progress/{batch_id}").exists():
            return
        if (self.folder / _FINISHED_MARKER).exists():
            raise RuntimeError(
                f"the job in {self.path} was finished and takes no more input"
            )
        with cached(self._summarise(batch_df, batch_id)) as panes:
            delivery_no, watermark, first_window_end, affected_periods = self._describe(
                panes
            )
            self._panes.append(panes.filter(col("hashtag").isNotNull()), batch_id)

        prev_progress = self._progress(batch_id - 1)
        slide = self.window.slide
        prev_until = prev_progress["closed_until"]
        until = (
            prev_until
            if watermark is None
            else max(prev_until, watermark - watermark % slide)
        )
        after = (
            prev_until
            if first_window_end is None
            else min(prev_until, first_window_end - slide)
        )
        periods = sorted({*prev_progress["open_periods"], *affected_periods})
        progress = {
            "delivery_no": (
                prev_progress["delivery_no"] if delivery_no is None else delivery_no
            ),
            "closed_until": until,
            "open_periods": [
                start for start in periods if start + self._period - slide > until
            ],
        }
        self._emit(
            TimeRange(after, until),
            periods,
            progress["delivery_no"],
            batch_id,
            after < prev_until,
        )
        (self.folder / "_progress").note_once(str(batch_id), lambda: progress)

    def finish(self) -> None:
        """Close all open windows and emit their rankings under the last `delivery_no`."""
        emission_id = self._panes.next_delivery()
        if emission_id:
            progress = self._progress(emission_id - 1)
            self.folder.note_once(_FINISHED_MARKER, lambda: {"emission": emission_id})
            open_range = TimeRange(progress["closed_until"], MAX_TIMESTAMP_MS)
            self._emit(
                open_range,
                progress["open_periods"],
                progress["delivery_no"],
                emission_id,
                revising=False,
            )
            self.after_delivery(emission_id)

    def display(self, batch_id: int) -> None:
        heading = "Window ending at {window_end_ms} ms, revision {revision}"
        console.show(
            self.emissions.read([batch_id]),
            ["window_end_ms", *self.by, "rank"],
            "{rank:>3}. {hashtag} ({n})",
            heading=heading + (" [{lang}]" if self.by else ""),
        )

    @property
    def _groups(self) -> str:
        return "".join(f"{name} string, " for name in self.by)

    @property
    def _period(self) -> int:
        """One minute rounded up to whole window lengths, so a pane affects at most two periods."""
        return -(-MINUTE // self.window.length) * self.window.length

    @property
    def _panes(self) -> PartitionedTable:
        columns = "batch_ms bigint, hashtag string, n bigint"
        return self._table("_panes", f"{self._groups}{columns}", "batch_ms")

    def _table(self, name: str, schema: str, time_col: str) -> PartitionedTable:
        return PartitionedTable(
            self.folder / name, schema, period_start(col(time_col), self._period)
        )

    def _progress(self, batch_id: int) -> Progress:
        if batch_id < 0:
            return {
                "delivery_no": 0,
                "closed_until": MIN_TIMESTAMP_MS,
                "open_periods": [],
            }
        return (self.folder / f"_progress/{batch_id}").read_note()

    def _summarise(self, tweets: DataFrame, batch_id: int) -> DataFrame:
        """Count hashtags per pane. Uncounted tweets get a null hashtag and still advance the watermark."""
        delivery_no_col = (
            col("delivery_no") if "delivery_no" in tweets.columns else lit(batch_id)
        )
        hashtag = explode_outer(when(self.is_counted(), token_hashtags(col("text"))))
        batch_ms = period_end(self.event_ms(), self.window.slide).alias("batch_ms")
        return (
            tweets.withColumn("hashtag", hashtag)
            .groupBy(batch_ms, *self.by, "hashtag")
            .agg(
                count("*").alias("n"),
                F.max(self.clock_ms()).alias("clock_ms"),
                F.max(delivery_no_col).alias("delivery_no"),
            )
        )

    def _periods_of_pane(self) -> list[Column]:
        window_ends = col("batch_ms"), col("batch_ms") + self.window.reach
        return [period_start(end, self._period) for end in window_ends]

    def _describe(
        self, panes: DataFrame
    ) -> tuple[int | None, int | None, int | None, list[int]]:
        """Return a micro-batch's `delivery_no`, watermark, first window end and affected periods."""
        has_hashtag = col("hashtag").isNotNull()
        periods = (
            collect_set(when(has_hashtag, start)) for start in self._periods_of_pane()
        )
        first_window_end = F.min(when(has_hashtag, col("batch_ms")))
        aggs = (
            F.max("delivery_no"),
            F.max("clock_ms"),
            first_window_end,
            array_union(*periods),
        )
        return tuple(panes.agg(*aggs).first())

    def _emit(
        self,
        time_range: TimeRange,
        periods: list[int],
        delivery_no: int,
        emission_id: int,
        revising: bool,
    ) -> None:
        """Emit new and changed rankings for windows that end within both `time_range` and `periods`."""
        last_offset = self._period - self.window.slide
        due_periods = [
            start
            for start in periods
            if time_range.after < start + last_offset and start <= time_range.until
        ]
        if not due_periods or time_range.after >= time_range.until:
            return
        first_period, last_period = self._periods_of_pane()
        panes = self._panes.read_blocks(
            [*due_periods, *(start - self._period for start in due_periods)]
        ).filter(
            TimeRange(time_range.after - self.window.reach, time_range.until).holds(
                "batch_ms"
            )
            & (first_period.isin(due_periods) | last_period.isin(due_periods))
        )
        is_due = period_start(col("window_end_ms"), self._period).isin(due_periods)
        rankings = sliding_top_k(
            panes, "hashtag", self.window, self.top, by=self.by, span=time_range
        )
        rankings = rankings.filter(is_due)
        if revising:
            emitted = self.emissions.read_blocks(due_periods).filter(
                time_range.holds("window_end_ms") & is_due
            )
            rankings = get_revised_rankings(rankings, emitted, "hashtag", self.by)
        else:
            rankings = rankings.withColumn("revision", lit(0))
        self.emissions.append(
            rankings.withColumn("delivery_no", lit(delivery_no)), emission_id
        )


@dataclass(kw_only=True)
class CreationTimeTrendingJob(RevisedTrendingJob):
    """Ranks trending hashtags using tweet creation time as the event time.

    Tweets that arrive more than `lateness_ms` after creation go to the `late_tweets` table instead.
    A window closes when arrival time is `lateness_ms` past its end, so future-dated tweets cannot
    close windows early and a feed ordered by arrival time needs no revisions.
    """

    lateness_ms: int = 10 * SECOND

    @property
    def late_tweets(self) -> AppendTable:
        return self.table("late_tweets", TWEETS_SCHEMA)

    def event_ms(self) -> Column:
        return created_ms()

    def clock_ms(self) -> Column:
        return received_ms() - self.lateness_ms

    def is_counted(self) -> Column:
        return super().is_counted() & ~self._is_late()

    def select(self, tweets: DataFrame) -> DataFrame:
        return tweets

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        super().deliver(batch_df, batch_id)
        self.late_tweets.append(
            filter_by_language(batch_df, self.lang).filter(self._is_late()), batch_id
        )

    def _is_late(self) -> Column:
        return received_ms() - created_ms() > self.lateness_ms
