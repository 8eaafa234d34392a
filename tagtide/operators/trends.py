"""Hashtag trends: top-k rankings over time and surge detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    timestamp_millis,
)

from tagtide.functions.time import (
    ALL_TIME,
    MINUTE,
    TimeRange,
    period_start,
    received_ms,
)
from tagtide.operators.ranking import first_per_group, top_k_by_count
from tagtide.operators.sessions import sessionize
from tagtide.operators.sliding import SlidingWindow, count_panes, sliding_top_k
from tagtide.operators.tweets import (
    ENGLISH,
    filter_by_language,
    explode_entity_hashtags,
    explode_token_hashtags,
)
from tagtide.session import checkpoint

_PLACES_PER_BLOCK = 64
_WINDOWS_PER_INTERVAL_BLOCK = 1024


def trending_hashtags(
    tweets: DataFrame,
    lang: str = ENGLISH,
    window: SlidingWindow = SlidingWindow(),
    k: int = 10,
) -> DataFrame:
    """Return the `k` most frequent token hashtags in each arrival-time window."""
    occurrences = explode_token_hashtags(filter_by_language(tweets, lang))
    panes = checkpoint(
        count_panes(occurrences, received_ms(), ["hashtag"], window.slide)
    )
    return sliding_top_k(panes, "hashtag", window, k)


def trending_spells(rankings: DataFrame, slide: int) -> DataFrame:
    """Find the intervals of consecutive windows in which a hashtag stayed in the top k.

    Consecutive windows are first merged within blocks (gaps and islands), so a hashtag that is
    always ranked reaches the final sessionization as one row per block.
    """
    window_end = col("window_end_ms")
    block = period_start(window_end, slide * _WINDOWS_PER_INTERVAL_BLOCK)
    row_number = F.row_number().over(
        Window.partitionBy("hashtag", "block").orderBy(window_end)
    )
    block_intervals = (
        rankings.withColumn("block", block)
        .withColumn("run", window_end - row_number.cast("bigint") * slide)
        .groupBy("hashtag", "block", "run")
        .agg(
            F.min(window_end).alias("first_ms"),
            F.max(window_end).alias("last_ms"),
            count("*").alias("n_windows"),
            F.min("rank").alias("rank"),
            F.max("n").alias("n"),
        )
    )
    intervals = sessionize(
        block_intervals,
        "hashtag",
        slide,
        F.sum("n_windows").alias("n_windows"),
        F.min("rank").alias("best_rank"),
        F.max("n").alias("peak_n"),
    )
    return intervals.withColumnsRenamed(
        {"first_ms": "first_end_ms", "last_ms": "last_end_ms"}
    )


def match_trending_tweets(
    hashtag_counts: DataFrame, window: SlidingWindow, k: int, span: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the top-ranked trending hashtag of each tweet delivery in `span` that has one.

    `hashtag_counts` holds a count `n` per `id`, `received_ms`, `batch_ms` and `hashtag`. Each tweet
    is matched against the window that ended at the start of its batch.
    """
    panes = hashtag_counts.groupBy("batch_ms", "hashtag").agg(F.sum("n").alias("n"))
    shifted_span = TimeRange(span.after - window.slide, span.until - window.slide)
    rankings = sliding_top_k(panes, "hashtag", window, k, span=shifted_span).select(
        (col("window_end_ms") + window.slide).alias("batch_ms"), "hashtag", "rank"
    )
    matches = hashtag_counts.join(rankings, ["batch_ms", "hashtag"]).withColumnRenamed(
        "rank", "place"
    )
    best_matches = first_per_group(matches, ["id", "received_ms"], ["place"])
    return best_matches.select(
        "id", "received_ms", "hashtag", col("place").alias("rank")
    )


def surges(
    panes: DataFrame,
    width: int = MINUTE,
    history: int = 5,
    factor: int = 3,
    minimum: int = 5,
) -> DataFrame:
    """Find periods in which a hashtag's count is at least `factor` times its trailing average.

    The average covers the previous `history` periods. Counts below `minimum` are not reported.
    """
    hashtag_window = Window.partitionBy("hashtag").orderBy("batch_ms")
    trailing_window = hashtag_window.rangeBetween(-history * width, -width)
    return (
        panes.groupBy("batch_ms", "hashtag")
        .agg(F.sum("n").alias("n"))
        .withColumn("n_before", coalesce(F.sum("n").over(trailing_window), lit(0)))
        .filter(
            (col("n") >= minimum) & (col("n") * history >= col("n_before") * factor)
        )
    )


def cumulative_top_k(
    panes: DataFrame, k: int, width: int, span: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the top `k` hashtags by cumulative count at the end of each batch (`refresh_ms`).

    A pane with a null hashtag is not counted but still triggers a refresh. Totals never decrease,
    so any ranked hashtag was among the top `k` of those updated in the batch where it last changed.
    Only those totals are carried forward, rather than every hashtag to every refresh. `panes` is
    read more than once.
    """
    panes = panes.filter(col("batch_ms") <= span.until)
    min_batch_ms, max_batch_ms = (
        ms or 0 for ms in panes.agg(F.min("batch_ms"), F.max("batch_ms")).first()
    )
    batch_index = call_function("div", col("batch_ms") - min_batch_ms, lit(width))
    running_totals = (
        panes.filter(col("hashtag").isNotNull())
        .groupBy(batch_index.alias("place"), "hashtag")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "n", F.sum("n").over(Window.partitionBy("hashtag").orderBy("place"))
        )
    )
    candidates = checkpoint(
        top_k_by_count(running_totals, ["place"], "hashtag", k).drop("rank")
    )
    next_indices = (
        panes.filter(span.holds("batch_ms"))
        .select((batch_index + 1).alias("place"))
        .distinct()
    )
    rankings = _get_preceding_top_k(
        candidates, next_indices, (max_batch_ms - min_batch_ms) // width + 1, k
    )
    refresh_ms = (col("place") - 1) * width + min_batch_ms
    return rankings.select(refresh_ms.alias("refresh_ms"), "hashtag", "n", "rank")


def _get_preceding_top_k(
    candidates: DataFrame, indices: DataFrame, max_index: int, k: int
) -> DataFrame:
    """For each index (`place`), return the `k` hashtags with the highest `n` at any earlier index.

    Totals are forward-filled only to the end of their block. Earlier blocks are summarized by
    recursing at block level, so the work grows linearly with the number of indices.
    """

    def top_k_by_max_count(df: DataFrame) -> DataFrame:
        max_counts = df.groupBy("place", "hashtag").agg(F.max("n").alias("n"))
        return top_k_by_count(max_counts, ["place"], "hashtag", k)

    index = col("place")
    block_size = _PLACES_PER_BLOCK
    block = call_function("div", index, lit(block_size))
    remaining_indices = sequence(index + 1, block * block_size + (block_size - 1))
    forward_filled = candidates.filter(index % block_size < block_size - 1).withColumn(
        "place", explode(remaining_indices)
    )
    if max_index >= block_size:
        block_top_k = top_k_by_max_count(candidates.withColumn("place", block)).drop(
            "rank"
        )
        blocks = indices.select(block.alias("place")).distinct()
        preceding_top_k = _get_preceding_top_k(
            block_top_k, blocks, max_index // block_size, k
        ).drop("rank")
        indices_in_block = sequence(
            index * block_size, index * block_size + (block_size - 1)
        )
        forward_filled = forward_filled.unionByName(
            preceding_top_k.withColumn("place", explode(indices_in_block))
        )
    return top_k_by_max_count(forward_filled.join(indices, "place", "left_semi"))


def forecast_trends(
    tweets: DataFrame, lookback_minutes: int = 10, minimum: int = 10
) -> DataFrame:
    """Forecast each hashtag's next-minute count by linear regression over the last full minutes.

    Minutes with no occurrences add nothing to the least-squares sums, so they need no zero-filling.
    """
    end_ms = tweets.agg(period_start(F.max(received_ms()), MINUTE)).first()[0] or 0
    start_ms = end_ms - lookback_minutes * MINUTE
    recent_tweets = tweets.filter(
        (col("received_at") >= timestamp_millis(lit(start_ms)))
        & (col("received_at") < timestamp_millis(lit(end_ms)))
    )
    mean_minute = (lookback_minutes - 1) / 2
    sum_of_squares = lookback_minutes * (lookback_minutes**2 - 1) / 12
    centered_minute = floor((received_ms() - start_ms) / MINUTE) - mean_minute
    return (
        explode_entity_hashtags(recent_tweets)
        .groupBy("hashtag")
        .agg(
            count("*").alias("n"),
            (F.sum(centered_minute) / sum_of_squares).alias("slope"),
        )
        .filter(col("n") >= minimum)
        .withColumn(
            "forecast",
            col("n") / lookback_minutes
            + col("slope") * (lookback_minutes - mean_minute),
        )
    )
