"""Convert tweets into input documents for the models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, when

from tagtide.functions.text import extract_entity_hashtags, plain_words
from tagtide.functions.time import received_ms
from tagtide.operators.tweets import ENGLISH, deduplicate_tweets, filter_has_text


def build_tweet_documents(tweets: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Return one row per tweet with `id`, `received_ms`, distinct `tags` and non-tag `words`."""
    # Deduplication needs rows in all languages to find the first delivery. Null out the text of
    # other languages to avoid shuffling it.
    masked_df = tweets.withColumn("text", when(col("lang") == lang, col("text")))
    return filter_has_text(deduplicate_tweets(masked_df)).select(
        "id",
        received_ms().alias("received_ms"),
        array_distinct(extract_entity_hashtags(col("hashtag_entities"))).alias("tags"),
        plain_words(col("text")).alias("words"),
    )
