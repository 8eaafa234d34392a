"""Row-level tweet transformations shared by the table operators and the streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, explode_outer, size

from tagtide.functions.payloads import encode_payload
from tagtide.functions.text import (
    extract_entity_hashtags,
    single_line,
    token_hashtags,
    utf16_length,
)
from tagtide.functions.time import created_ms, period_end, received_ms
from tagtide.operators.ranking import first_per_group

ENGLISH = "en"


def is_in_language(lang: str | None) -> Column:
    return col("lang").isNotNull() if lang is None else col("lang") == lang


def filter_by_language(tweets: DataFrame, lang: str | None) -> DataFrame:
    """Keep tweets whose language code equals `lang`, or is non-null if `lang` is None."""
    return tweets.filter(is_in_language(lang))


def filter_has_text(tweets: DataFrame) -> DataFrame:
    return tweets.filter(col("text").isNotNull())


def filter_tagged_by_language(tweets: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Keep tweets in `lang` that have at least one hashtag entity from the feed."""
    return filter_by_language(tweets, lang).filter(size("hashtag_entities") > 0)


def deduplicate_tweets(tweets: DataFrame) -> DataFrame:
    """Deduplicate tweets by `id`, keeping the earliest received."""
    return first_per_group(tweets, ["id"], ["received_at"])


def with_batch(tweets: DataFrame, interval_ms: int) -> DataFrame:
    """Add `received_ms` and `batch_ms`, the end time of the batch in which the tweet arrived."""
    return tweets.withColumns(
        {
            "received_ms": received_ms(),
            "batch_ms": period_end(received_ms(), interval_ms),
        }
    )


def with_length(tweets: DataFrame) -> DataFrame:
    """Drop tweets with null text and add `text_length`."""
    return filter_has_text(tweets).withColumn("text_length", utf16_length(col("text")))


def explode_token_hashtags(tweets: DataFrame) -> DataFrame:
    """Return one row per `hashtag` occurrence in the text."""
    with_hash_sign = tweets.filter(col("text").contains("#"))
    return with_hash_sign.withColumn("hashtag", explode(token_hashtags(col("text"))))


def explode_entity_hashtags(
    tweets: DataFrame, keep_untagged: bool = False
) -> DataFrame:
    """Return one row per `hashtag` entity occurrence.

    With `keep_untagged`, tweets without hashtags are kept with a null `hashtag`, so their
    timestamps remain available downstream.
    """
    if keep_untagged:
        return tweets.withColumn("hashtag", explode_outer("hashtag_entities.text"))
    occurrences = tweets.withColumn("hashtag", explode("hashtag_entities.text"))
    return occurrences.filter(col("hashtag").isNotNull())


def to_relay_messages(tweets: DataFrame) -> DataFrame:
    """Serialize each tweet with text as a single-line JSON message, keyed by its creation time."""
    hashtags = extract_entity_hashtags(col("hashtag_entities"))
    payload = encode_payload(
        col("id"), hashtags, single_line(col("text")), created_ms()
    )
    return filter_has_text(tweets).select(
        col("id").alias("message_id"),
        created_ms().cast("string").alias("message_key"),
        payload.alias("message_value"),
        col("received_at").alias("sent_at"),
    )
