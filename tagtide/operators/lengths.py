"""Tweet length statistics. Lengths are in UTF-16 code units and averages are integers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    nullifzero,
    percentile_approx,
    struct,
    when,
)

from tagtide.functions.text import utf16_length
from tagtide.functions.time import MINUTE, SECOND, period_start, received_ms
from tagtide.operators.ranking import top_k
from tagtide.operators.running import with_running_aggregates
from tagtide.operators.tweets import (
    deduplicate_tweets,
    filter_by_language,
    with_batch,
    with_length,
)
from tagtide.session import broadcast_if_small, checkpoint

BATCH_TOTALS_SCHEMA = "batch_ms bigint, n_tweets bigint, n_chars bigint, longest bigint"


def average_length(char_count_col: str, tweet_count_col: str) -> Column:
    """Compute `avg_length` by integer division, or null if the tweet count is zero."""
    return call_function("div", col(char_count_col), nullifzero(tweet_count_col)).alias(
        "avg_length"
    )


def lengths_by_batch(tweets: DataFrame, interval_ms: int = SECOND) -> DataFrame:
    """Return `id`, `received_ms`, `batch_ms` and `text_length` for tweets with non-null text."""
    lengths = with_batch(with_length(tweets), interval_ms)
    return lengths.select("id", "received_ms", "batch_ms", "text_length")


def length_total_aggs() -> list[Column]:
    """Return partial aggregates over `text_length` that `merge_total_aggs` can combine."""
    return [
        count("*").alias("n_tweets"),
        F.sum("text_length").alias("n_chars"),
        F.max("text_length").alias("longest"),
    ]


def merge_total_aggs() -> list[Column]:
    return [
        F.sum("n_tweets").alias("n_tweets"),
        F.sum("n_chars").alias("n_chars"),
        F.max("longest").alias("longest"),
    ]


def compute_batch_totals(lengths: DataFrame) -> DataFrame:
    """Compute the tweet count, character count and maximum length of each non-empty batch."""
    return lengths.groupBy("batch_ms").agg(*length_total_aggs())


def with_running_totals(
    totals: DataFrame, interval_ms: int = SECOND, start: Mapping[str, int] | None = None
) -> DataFrame:
    """Add `total_tweets`, `total_chars`, `avg_length` and `longest_so_far` to batch totals.

    `start` holds the initial `n_tweets`, `n_chars` and `longest`, carried over from prior batches.
    `totals` is read twice.
    """
    start = start or {}
    agg_specs = {
        "total_tweets": (F.sum, "n_tweets"),
        "total_chars": (F.sum, "n_chars"),
        "longest_so_far": (F.max, "longest"),
    }
    return (
        with_running_aggregates(totals, "batch_ms", agg_specs, step=interval_ms)
        .withColumns(
            {
                "total_tweets": col("total_tweets") + start.get("n_tweets", 0),
                "total_chars": col("total_chars") + start.get("n_chars", 0),
                "longest_so_far": greatest(
                    "longest_so_far", lit(start.get("longest", 0))
                ),
            }
        )
        .select("*", average_length("total_chars", "total_tweets"))
    )


def compute_batch_maxima(lengths: DataFrame) -> DataFrame:
    """Compute each batch's maximum length (`best`) and where its running max rises (`steps`)."""
    batch_window = Window.partitionBy("batch_ms").orderBy("since")
    return checkpoint(
        lengths.groupBy("batch_ms", "text_length")
        .agg(F.min(struct("received_ms", "id")).alias("since"))
        .withColumn("best", F.max("text_length").over(batch_window))
        .filter(col("text_length") == col("best"))
        .groupBy("batch_ms")
        .agg(
            F.max("best").alias("best"),
            collect_list(struct("since", "best")).alias("steps"),
        )
    )


def with_running_max_length(
    lengths: DataFrame,
    interval_ms: int = SECOND,
    start: int = 0,
    batch_maxima: DataFrame | None = None,
) -> DataFrame:
    """Add `longest_so_far`, the running maximum length ordered by `received_ms` and `id`.

    Avoids sorting the tweets, since a skewed batch may hold most of them. The running maximum
    changes at most once per distinct length, so each tweet instead looks up the maximum before
    its batch and the change points within it. Pass `batch_maxima` to reuse an existing result of
    `compute_batch_maxima`.
    """
    sort_key = struct("received_ms", "id")
    maxima = compute_batch_maxima(lengths) if batch_maxima is None else batch_maxima
    max_lookup = (
        with_running_aggregates(
            maxima,
            "batch_ms",
            {"before": (F.max, "best")},
            step=interval_ms,
            inclusive=False,
        )
        .withColumn("before", greatest("before", lit(start)))
        .withColumn(
            "steps", F.filter("steps", lambda step: step["best"] > col("before"))
        )
    )
    maxima_so_far = F.filter("steps", lambda step: step["since"] <= sort_key)["best"]
    return lengths.join(broadcast_if_small(max_lookup), "batch_ms").select(
        *lengths.columns,
        greatest("before", array_max(maxima_so_far)).alias("longest_so_far"),
    )


def compute_length_rollup(tweets: DataFrame) -> DataFrame:
    """Roll up length statistics per language and minute, per language, and overall.

    The `level` column identifies each row's aggregation level.
    """
    minute_stats = (
        with_length(tweets)
        .groupBy("lang", period_start(received_ms(), MINUTE).alias("minute_ms"))
        .agg(*length_total_aggs(), F.min("text_length").alias("shortest"))
    )
    grouping_id = F.grouping_id()
    level = (
        when(grouping_id == 0, "minute").when(grouping_id == 1, "lang").otherwise("all")
    )
    return (
        minute_stats.rollup("lang", "minute_ms")
        .agg(
            level.alias("level"),
            *merge_total_aggs(),
            F.min("shortest").alias("shortest"),
        )
        .select(
            *("level", "lang", "minute_ms", "n_tweets", "n_chars"),
            *(average_length("n_chars", "n_tweets"), "shortest", "longest"),
        )
    )


def compute_length_quantiles(tweets: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 lengths per language, with relative rank error 1/`accuracy`."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx("text_length", list(probabilities.values()), accuracy)
    return (
        with_length(filter_by_language(tweets, None))
        .groupBy("lang")
        .agg(count("*").alias("n_tweets"), quantiles.alias("quantiles"))
        .select(
            "lang",
            "n_tweets",
            *(col("quantiles")[i].alias(p) for i, p in enumerate(probabilities)),
        )
    )


def get_longest_per_language(tweets: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` longest tweets per language, deduplicated to their earliest delivery.

    Only lengths are shuffled. The text of the top tweets is then fetched in a second scan.
    """
    join_keys = ["id", "received_at"]
    lengths = tweets.select(
        *join_keys, "lang", utf16_length(col("text")).alias("text_length")
    )
    valid_lengths = filter_by_language(deduplicate_tweets(lengths), None).dropna(
        subset="text_length"
    )
    longest_tweets = top_k(valid_lengths, ["lang"], [desc("text_length"), "id"], k)
    with_text = tweets.select(*join_keys, "text").join(
        broadcast_if_small(longest_tweets), join_keys
    )
    return with_text.select("lang", "rank", "id", "text_length", "text").distinct()
