"""Streaming jobs that track trending hashtags and words over time windows."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, when

from tagtide.functions.text import lowercase_words
from tagtide.functions.time import (
    MIN_TIMESTAMP_MS,
    MAX_TIMESTAMP_MS,
    MINUTE,
    TimeRange,
    received_ms,
)
from tagtide.operators.sliding import (
    SlidingWindow,
    count_panes,
    sliding_counts_with_zeros,
    sliding_top_k,
)
from tagtide.operators.trends import match_trending_tweets, surges
from tagtide.operators.tweets import (
    ENGLISH,
    filter_has_text,
    is_in_language,
    with_batch,
    explode_entity_hashtags,
    explode_token_hashtags,
)
from tagtide.sinks import console
from tagtide.sinks.tables import AppendTable, UpsertTable
from tagtide.streaming.closing import WatermarkJob, Totals


@dataclass(kw_only=True)
class _HashtagWindowJob(WatermarkJob):
    """Counts token hashtags per arrival-time pane and keeps the counts for open windows in state.

    If `lang` is None, counts are grouped by language. Every tweet advances the watermark, so
    windows still close when only untagged tweets or tweets in other languages arrive.
    """

    lang: str | None = ENGLISH
    window: SlidingWindow = SlidingWindow()

    item: ClassVar[str] = "hashtag"

    @property
    def by(self) -> list[str]:
        return ["lang"] if self.lang is None else []

    @property
    def keys(self) -> list[str]:
        return [*self.by, self.item]

    @property
    def width(self) -> int:
        return self.window.slide

    @property
    def held_schema(self) -> str:
        return f"batch_ms bigint, {_string_columns_ddl(self.keys)}n bigint"

    def select(self, tweets: DataFrame) -> DataFrame:
        return tweets.select("received_at", *self.by, _text_if_language(self.lang))

    def uses(self, tweets: DataFrame) -> DataFrame:
        """Explode tweets into one row per occurrence of an `item`."""
        return explode_token_hashtags(tweets)

    def summarise(self, df: DataFrame) -> DataFrame:
        return count_panes(self.uses(df), received_ms(), self.keys, self.width)

    def retain(self, df: DataFrame, watermark: int) -> DataFrame:
        return df.filter(col("batch_ms") > watermark - self.window.reach)


@dataclass(kw_only=True)
class TrendingJob(_HashtagWindowJob):
    """Emits each window's `top` hashtags once, as soon as the window closes."""

    top: int = 10

    @property
    def lists(self) -> AppendTable:
        schema = f"{_string_columns_ddl(self.by)}window_end_ms bigint, {self.item} string, n bigint, rank int"
        return self.table("lists", schema)

    def emit(
        self, df: DataFrame, closed_range: TimeRange, totals: Totals, batch_id: int
    ) -> Totals:
        rankings = sliding_top_k(
            df, self.item, self.window, self.top, by=self.by, span=closed_range
        )
        self.lists.append(rankings, batch_id)
        return totals

    def display(self, batch_id: int) -> None:
        console.show(
            self.lists.read([batch_id]),
            ["window_end_ms", *self.by, "rank"],
            f"{{rank:>3}}. {{{self.item}}} ({{n}})",
            heading="Window ending at {window_end_ms} ms"
            + (" [{lang}]" if self.by else ""),
        )


@dataclass(kw_only=True)
class TrendingWordsJob(TrendingJob):
    """Ranks the most frequent words, using one-minute tumbling windows by default."""

    window: SlidingWindow = SlidingWindow(MINUTE, MINUTE)
    top: int = 20

    item: ClassVar[str] = "word"

    def uses(self, tweets: DataFrame) -> DataFrame:
        return filter_has_text(tweets).withColumn(
            "word", explode(lowercase_words(col("text")))
        )


@dataclass(kw_only=True)
class ZeroFilledCountsJob(_HashtagWindowJob):
    """Counts hashtags per window, filling in 0 for previously seen hashtags that are absent.

    Output stops at the last window containing any hashtag and resumes from there when another
    hashtag arrives. Output size grows as all hashtags ever seen times all windows, but each step
    upserts only new hashtags into the `known` table.
    """

    @property
    def counts(self) -> AppendTable:
        return self.table(
            "counts", f"window_end_ms bigint, {_string_columns_ddl(self.keys)}n bigint"
        )

    @property
    def known(self) -> UpsertTable:
        """All hashtags seen in closed batches, each with the `batch_ms` of its first occurrence."""

        def get_first_occurrences(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.keys).agg(F.min("batch_ms").alias("batch_ms"))

        schema = f"{_string_columns_ddl(self.keys)}batch_ms bigint"
        return UpsertTable(self.folder / "known", schema, get_first_occurrences)

    def emit(
        self, df: DataFrame, closed_range: TimeRange, totals: Totals, batch_id: int
    ) -> Totals:
        known_hashtags = self.known.read()
        n_upserts = totals.get("n_upserts", 0)
        emit_range = TimeRange(
            totals.get("emitted_until", MIN_TIMESTAMP_MS), closed_range.until
        )
        panes = df.unionByName(known_hashtags.withColumn("n", lit(0)))
        self.counts.append(
            sliding_counts_with_zeros(panes, self.keys, self.window, emit_range),
            batch_id,
        )
        if (
            closed_range.until == MAX_TIMESTAMP_MS
            or (latest_ms := df.agg(F.max("batch_ms")).first()[0]) is None
        ):
            return totals
        closed_panes = df.filter(col("batch_ms") <= closed_range.until)
        self.known.upsert(
            closed_panes.join(known_hashtags, self.keys, "left_anti"), n_upserts
        )
        emitted_until = max(
            emit_range.after, min(closed_range.until, latest_ms + self.window.reach)
        )
        return {"emitted_until": emitted_until, "n_upserts": n_upserts + 1}


@dataclass(kw_only=True)
class TrendingTweetsJob(WatermarkJob):
    """Finds tweets containing a hashtag that was trending when they arrived."""

    lang: str = ENGLISH
    window: SlidingWindow = SlidingWindow()
    top: int = 10

    held_schema: ClassVar[str] = (
        "batch_ms bigint, id bigint, received_ms bigint, hashtag string, n bigint"
    )

    @property
    def width(self) -> int:
        return self.window.slide

    @property
    def matches(self) -> AppendTable:
        return self.table(
            "matches", "id bigint, received_ms bigint, hashtag string, rank int"
        )

    def select(self, tweets: DataFrame) -> DataFrame:
        return tweets.select("id", "received_at", _text_if_language(self.lang))

    def summarise(self, df: DataFrame) -> DataFrame:
        occurrences = explode_token_hashtags(with_batch(df, self.width))
        return occurrences.groupBy("batch_ms", "id", "received_ms", "hashtag").agg(
            count("*").alias("n")
        )

    def emit(
        self, df: DataFrame, closed_range: TimeRange, totals: Totals, batch_id: int
    ) -> Totals:
        self.matches.append(
            match_trending_tweets(df, self.window, self.top, closed_range), batch_id
        )
        return totals

    def retain(self, df: DataFrame, watermark: int) -> DataFrame:
        return df.filter(col("batch_ms") > watermark - self.window.length)


@dataclass(kw_only=True)
class SurgeJob(WatermarkJob):
    """Flags entity hashtags whose per-minute count reaches `factor` times their trailing average.

    The first `history` minutes of the feed are a warm-up period used only to build that average.
    """

    history: int = 5
    factor: int = 3
    minimum: int = 5

    width: ClassVar[int] = MINUTE
    held_schema: ClassVar[str] = "batch_ms bigint, hashtag string, n bigint"

    @property
    def surges(self) -> AppendTable:
        return self.table(
            "surges", "minute_ms bigint, hashtag string, n bigint, n_before bigint"
        )

    def select(self, tweets: DataFrame) -> DataFrame:
        return explode_entity_hashtags(tweets, keep_untagged=True).select(
            "received_at", "hashtag"
        )

    def summarise(self, df: DataFrame) -> DataFrame:
        return count_panes(df, received_ms(), ["hashtag"], MINUTE)

    def emit(
        self, df: DataFrame, closed_range: TimeRange, totals: Totals, batch_id: int
    ) -> Totals:
        first_ms = (
            totals["first_ms"] if totals else df.agg(F.min("batch_ms")).first()[0]
        )
        if first_ms is None:
            return totals
        hashtag_counts = df.filter(col("hashtag").isNotNull())
        detected_surges = surges(
            hashtag_counts, MINUTE, self.history, self.factor, self.minimum
        ).filter(
            closed_range.holds("batch_ms")
            & (col("batch_ms") >= first_ms + self.history * MINUTE)
        )
        self.surges.append(
            detected_surges.withColumn("minute_ms", col("batch_ms") - MINUTE), batch_id
        )
        return {"first_ms": first_ms}

    def retain(self, df: DataFrame, watermark: int) -> DataFrame:
        return df.filter(col("batch_ms") > watermark - self.history * MINUTE)

    def display(self, batch_id: int) -> None:
        console.show(
            self.surges.read([batch_id]),
            ["minute_ms", desc("n"), "hashtag"],
            "{hashtag}: {n} after {n_before}",
            heading="Surges in the minute from {minute_ms} ms",
        )


def _text_if_language(lang: str | None) -> Column:
    """Return `text`, or null for other languages, whose rows are kept to advance the watermark."""
    return when(is_in_language(lang), col("text")).alias("text")


def _string_columns_ddl(names: list[str]) -> str:
    return "".join(f"{name} string, " for name in names)
