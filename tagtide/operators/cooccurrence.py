"""Hashtag co-occurrence. Rows sharing an id count as one tweet, with entity hashtags merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tagtide.operators.hashtags import hashtag_totals
from tagtide.operators.ranking import top_k
from tagtide.operators.tweets import explode_entity_hashtags
from tagtide.session import get_shuffle_partitions

# Number of a tweet's hashtags that a single task pairs with its remaining hashtags.
_TAGS_PER_TASK = 64


def extract_tag_sets(tweets: DataFrame) -> DataFrame:
    """Return the sorted `tags` of each tagged tweet, deduplicating before the shuffle."""
    occurrences = explode_entity_hashtags(tweets)
    return occurrences.groupBy("id").agg(
        sort_array(collect_set("hashtag")).alias("tags")
    )


def build_tag_suffixes(tag_sets: DataFrame) -> DataFrame:
    """Return one suffix of the sorted `tags` per chunk of hashtags to pair, with its `n_tweets`."""
    size = F.size("tags")
    return (
        tag_sets.filter(size > 1)
        .withColumn("start", explode(sequence(lit(1), size - 1, lit(_TAGS_PER_TASK))))
        .groupBy(F.slice("tags", "start", size).alias("tags"))
        .agg(count("*").alias("n_tweets"))
        # Suffixes are far smaller than their pairs, so AQE would coalesce them into one partition.
        .repartition(get_shuffle_partitions(tag_sets.sparkSession), xxhash64("tags"))
    )


def count_tag_pairs(tag_sets: DataFrame) -> DataFrame:
    """Count the tweets (`n_tweets`) containing each sorted pair of `hashtag_a` and `hashtag_b`.

    Pairs are generated within each tweet, without a self-join on hashtag. Identical tag sets, such
    as those of retweets, are expanded once. Large tag sets are split into suffixes and distributed
    across tasks, so no tweet is dropped and no single task generates all its pairs.
    """
    left_tags = posexplode(F.slice("tags", 1, _TAGS_PER_TASK)).alias(
        "place", "hashtag_a"
    )
    return (
        build_tag_suffixes(tag_sets)
        .select("*", left_tags)
        .withColumn(
            "hashtag_b", explode(F.slice("tags", col("place") + 2, F.size("tags")))
        )
        .groupBy("hashtag_a", "hashtag_b")
        .agg(F.sum("n_tweets").alias("n_tweets"))
    )


def build_cooccurrence_edges(tag_sets: DataFrame, min_tweets: int = 1) -> DataFrame:
    """Return the co-occurrence graph as undirected edges (`a`, `b`, `weight`)."""
    return (
        count_tag_pairs(tag_sets)
        .filter(col("n_tweets") >= min_tweets)
        .toDF("a", "b", "weight")
    )


def related_hashtags(tweets: DataFrame, k: int = 5, min_tweets: int = 2) -> DataFrame:
    """Return each hashtag's top `k` related hashtags by Jaccard similarity of their tweet sets."""
    tag_sets = extract_tag_sets(tweets)
    occurrences = tag_sets.select(explode("tags").alias("hashtag"))
    tag_counts = hashtag_totals(occurrences).filter(col("n") >= min_tweets)
    union_size = col("n_a") + col("n_b") - col("weight")
    symmetric_pairs = array(
        struct(col("a").alias("hashtag"), col("b").alias("related")),
        struct(col("b").alias("hashtag"), col("a").alias("related")),
    )
    scored = (
        build_cooccurrence_edges(tag_sets, min_tweets)
        .join(tag_counts.toDF("a", "n_a"), "a")
        .join(tag_counts.toDF("b", "n_b"), "b")
        .select(
            inline(symmetric_pairs),
            col("weight").alias("n_shared"),
            (col("weight") / union_size).alias("similarity"),
        )
    )
    return top_k(scored, ["hashtag"], [desc("similarity"), "related"], k)
