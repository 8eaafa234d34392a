"""Per-hashtag counts and summary statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_union,
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    lower,
    min_by,
    size,
    struct,
    substr,
    transform,
)

from tagtide.functions.text import extract_entity_hashtags, token_hashtags
from tagtide.functions.time import MINUTE, created_ms, period_start
from tagtide.operators.tweets import deduplicate_tweets, explode_entity_hashtags


def hashtag_totals(occurrences: DataFrame) -> DataFrame:
    """Return the row count `n` for each `hashtag`."""
    return occurrences.groupBy("hashtag").agg(count("*").alias("n"))


def compute_lifetimes(tweets: DataFrame) -> DataFrame:
    """Return each entity hashtag's time range, tweet and language counts, and peak minute."""
    tags = array_distinct(extract_entity_hashtags(col("hashtag_entities")))
    minute_lang_stats = (
        deduplicate_tweets(tweets)
        .select(explode(tags).alias("hashtag"), "lang", created_ms().alias("ms"))
        .groupBy("hashtag", period_start(col("ms"), MINUTE).alias("minute_ms"), "lang")
        .agg(
            count("*").alias("n"),
            F.min("ms").alias("first_ms"),
            F.max("ms").alias("last_ms"),
        )
        .repartition("hashtag")
        .withColumn(
            "in_minute", F.sum("n").over(Window.partitionBy("hashtag", "minute_ms"))
        )
    )
    return minute_lang_stats.groupBy("hashtag").agg(
        F.sum("n").alias("n_tweets"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        count_distinct("lang").alias("n_langs"),
        min_by("minute_ms", struct(-col("in_minute"), "minute_ms")).alias(
            "peak_minute_ms"
        ),
        F.max("in_minute").alias("peak_n"),
    )


def count_case_insensitive(tweets: DataFrame) -> DataFrame:
    """Count entity hashtags case-insensitively and report the most frequent spelling of each."""
    return (
        hashtag_totals(explode_entity_hashtags(tweets))
        .groupBy(lower("hashtag").alias("folded"))
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_spellings"),
            min_by("hashtag", struct(-col("n"), "hashtag")).alias("spelling"),
            F.max("n").alias("spelling_n"),
        )
    )


def compare_tokens_to_entities(tweets: DataFrame) -> DataFrame:
    """Count each hashtag's occurrences as a text token, a feed entity, and both in one tweet."""

    def count_in(tags_col: str) -> Column:
        return size(tags_col) - size(array_remove(tags_col, col("hashtag")))

    tokens = transform(token_hashtags(col("text")), lambda tag: substr(tag, lit(2)))
    entities = extract_entity_hashtags(col("hashtag_entities"))
    per_tweet_counts = (
        tweets.select(tokens.alias("tokens"), entities.alias("entities"))
        .withColumn("hashtag", explode(array_union("tokens", "entities")))
        .withColumns({"n_token": count_in("tokens"), "n_entity": count_in("entities")})
    )
    return per_tweet_counts.groupBy("hashtag").agg(
        F.sum("n_token").alias("n_token"),
        F.sum("n_entity").alias("n_entity"),
        F.sum(least("n_token", "n_entity")).alias("n_matched"),
    )
