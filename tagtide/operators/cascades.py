"""Group retweets into cascades and match them to their original tweets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tagtide.functions.time import created_ms
from tagtide.operators.tweets import deduplicate_tweets, filter_has_text
from tagtide.session import broadcast_if_small, materialize

# Longer retweets are truncated to this many code points, including a trailing ellipsis.
CUT_LENGTH, CUT_MARK = 140, "…"

_RETWEET_PATTERN = r"(?s)\ART @([A-Za-z0-9_]+): (.*)\z"
_JOIN_KEYS = ["is_cut", "stem"]


def build_retweet_cascades(tweets: DataFrame) -> DataFrame:
    """Return the `handle`, `quote`, count, time range and `original_id` of each retweet text.

    Tweets are deduplicated by id, keeping the first received. The original is the earliest
    non-retweet whose text equals the quote, with ties broken by lowest id. Truncated retweets are
    matched by prefix instead. `original_id` is null if there is no match.
    """
    deduplicated = deduplicate_tweets(
        tweets.select("id", "text", "created_at", "received_at")
    )
    texts = materialize(_deduplicate_texts(filter_has_text(deduplicated)))
    cascades = _aggregate_cascades(texts.filter("is_retweet"))
    originals = texts.filter("NOT is_retweet").select("text", "oldest")
    full_texts = originals.select(
        lit(False).alias("is_cut"), col("text").alias("stem"), "oldest"
    )
    matches = (
        full_texts.unionByName(
            _get_candidate_prefixes(originals, cascades.filter("is_cut"))
        )
        .groupBy(*_JOIN_KEYS)
        .agg(F.min("oldest")["id"].alias("original_id"))
        .join(cascades.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_semi")
    )
    return cascades.join(broadcast_if_small(matches), _JOIN_KEYS, "left").drop(
        *_JOIN_KEYS
    )


def _deduplicate_texts(tweets: DataFrame) -> DataFrame:
    """Return one row per distinct text. Map-side aggregation avoids skew from viral texts."""
    texts = tweets.groupBy("text").agg(
        count("*").alias("n"),
        F.min(struct(created_ms().alias("ms"), "id")).alias("oldest"),
        F.max(created_ms()).alias("last_ms"),
    )
    return texts.withColumn("is_retweet", col("text").rlike(_RETWEET_PATTERN))


def _aggregate_cascades(retweets: DataFrame) -> DataFrame:
    """Build cascades with the join key `stem`: the original's text, or its prefix if `is_cut`."""
    quote = regexp_extract("text", _RETWEET_PATTERN, 2)
    is_truncated = (length("text") == CUT_LENGTH) & col("text").endswith(CUT_MARK)
    return retweets.select(
        regexp_extract("text", _RETWEET_PATTERN, 1).alias("handle"),
        quote.alias("quote"),
        col("n").alias("n_retweets"),
        col("oldest.ms").alias("first_ms"),
        "last_ms",
        is_truncated.alias("is_cut"),
        when(is_truncated, left(quote, length(quote) - 1))
        .otherwise(quote)
        .alias("stem"),
    )


def _get_candidate_prefixes(originals: DataFrame, truncated: DataFrame) -> DataFrame:
    """Return prefixes of the original texts that could match a truncated retweet's `stem`.

    Stem length depends only on the handle, so there are fewer than CUT_LENGTH distinct lengths and
    prefix matching becomes an equi-join on each. Only texts that share their shortest prefix with
    some stem are exploded.
    """
    lengths = truncated.agg(collect_set(length("stem"))).first()[0]
    min_length = lit(min(lengths, default=0))
    hashes = truncated.select(
        xxhash64(left("stem", min_length)).alias("opening")
    ).distinct()
    prefix_matches = xxhash64(left("text", min_length)) == col("opening")
    return (
        originals.filter(length("text") >= min_length)
        .join(broadcast_if_small(hashes), prefix_matches, "left_semi")
        .withColumn("length", explode(lit(lengths).cast("array<int>")))
        .filter(length("text") >= col("length"))
        .select(
            lit(True).alias("is_cut"), left("text", "length").alias("stem"), "oldest"
        )
    )
