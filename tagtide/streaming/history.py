"""Jobs that maintain historical aggregates of the feed's entity hashtags."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_union_agg, least, lit

from tagtide.functions.sketches import estimate_distinct_count, build_distinct_sketch
from tagtide.functions.time import MINUTE, SECOND, created_ms, period_start, received_ms
from tagtide.operators.running import with_running_aggregates
from tagtide.operators.sessions import merge_intervals, sessionize
from tagtide.operators.tweets import explode_entity_hashtags
from tagtide.streaming.job import UpsertJob

# Keeps weights within an era below 2^32, well within the range of a double.
_HALF_LIVES_PER_ERA = 32


@dataclass(kw_only=True)
class MinuteCountsJob(UpsertJob):
    """Counts hashtags per minute of creation time, updating past minutes when late tweets arrive.

    `n_late` counts the occurrences that arrived more than `lateness_ms` after the minute ended.
    """

    lateness_ms: int = 10 * SECOND

    schema: ClassVar[str] = "minute_ms bigint, hashtag string, n bigint, n_late bigint"

    def select(self, tweets_df: DataFrame) -> DataFrame:
        minute_ms = period_start(created_ms(), MINUTE)
        is_late = received_ms() > minute_ms + (MINUTE + self.lateness_ms)
        return explode_entity_hashtags(tweets_df).select(
            minute_ms.alias("minute_ms"),
            "hashtag",
            lit(1).alias("n"),
            is_late.cast("int").alias("n_late"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("minute_ms", "hashtag").agg(
            F.sum("n").alias("n"), F.sum("n_late").alias("n_late")
        )


@dataclass(kw_only=True)
class BurstsJob(UpsertJob):
    """Sessionizes each hashtag's occurrences into bursts separated by gaps longer than `gap_ms`."""

    gap_ms: int = 30 * SECOND

    schema: ClassVar[str] = "hashtag string, first_ms bigint, last_ms bigint, n bigint"

    def select(self, tweets_df: DataFrame) -> DataFrame:
        arrival_ms = received_ms()
        return explode_entity_hashtags(tweets_df).select(
            "hashtag",
            arrival_ms.alias("first_ms"),
            arrival_ms.alias("last_ms"),
            lit(1).alias("n"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return merge_intervals(df, "hashtag", self.gap_ms, ["n"])

    def bursts(self) -> DataFrame:
        return sessionize(
            self.stored.read(), "hashtag", self.gap_ms, F.sum("n").alias("n")
        )


@dataclass(kw_only=True)
class DecayedScoresJob(UpsertJob):
    """Scores hashtags with exponential decay: an occurrence's weight halves every `half_life_ms`.

    Stored weights grow with time instead of shrinking (forward decay), so they are plain sums that
    never need rewriting. Each weight is relative to the start of its era to prevent overflow.
    """

    half_life_ms: int = MINUTE

    schema: ClassVar[str] = (
        "hashtag string, era_ms bigint, n bigint, weight double, last_ms bigint"
    )

    def select(self, tweets_df: DataFrame) -> DataFrame:
        era_ms = period_start(received_ms(), self.half_life_ms * _HALF_LIVES_PER_ERA)
        return explode_entity_hashtags(tweets_df, keep_untagged=True).select(
            "hashtag",
            era_ms.alias("era_ms"),
            lit(1).alias("n"),
            self._growth(received_ms() - era_ms).alias("weight"),
            received_ms().alias("last_ms"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("hashtag", "era_ms").agg(
            F.sum("n").alias("n"),
            F.sum("weight").alias("weight"),
            F.max("last_ms").alias("last_ms"),
        )

    def scores(self) -> DataFrame:
        """Return each hashtag's count and decayed score as of the latest tweet."""
        weights_df = self.stored.read()
        latest_ms = weights_df.agg(F.max("last_ms")).scalar()
        decayed_weight = col("weight") * self._growth(col("era_ms") - latest_ms)
        return (
            weights_df.filter(col("hashtag").isNotNull())
            .withColumn("faded", least(decayed_weight, col("n")))
            .groupBy("hashtag")
            .agg(F.sum("n").alias("n"), F.sum("faded").alias("score"))
        )

    def _growth(self, elapsed_ms: Column) -> Column:
        return F.pow(lit(2.0), elapsed_ms / self.half_life_ms)


class DistinctHashtagsJob(UpsertJob):
    """Estimates the distinct hashtag count per minute of arrival time using HyperLogLog sketches.

    Each micro-batch stores its own counts and sketches, which are merged with earlier ones by
    summing the counts and unioning the sketches.
    """

    schema: ClassVar[str] = "minute_ms bigint, n_uses bigint, sketch binary"

    def select(self, tweets_df: DataFrame) -> DataFrame:
        minute_ms = period_start(received_ms(), MINUTE).alias("minute_ms")
        return explode_entity_hashtags(tweets_df).select(minute_ms, "hashtag")

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        sketches_df = batch_df.groupBy("minute_ms").agg(
            count("*").alias("n_uses"),
            build_distinct_sketch(col("hashtag")).alias("sketch"),
        )
        super().deliver(sketches_df, batch_id)

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("minute_ms").agg(
            F.sum("n_uses").alias("n_uses"), hll_union_agg("sketch").alias("sketch")
        )

    def estimates(self) -> DataFrame:
        running_aggs = {"so_far": (hll_union_agg, "sketch")}
        return with_running_aggregates(
            self.stored.read(), "minute_ms", running_aggs, step=MINUTE
        ).select(
            "minute_ms",
            "n_uses",
            estimate_distinct_count(col("sketch")).alias("n_distinct"),
            estimate_distinct_count(col("so_far")).alias("n_distinct_so_far"),
        )
