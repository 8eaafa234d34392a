"""Word counts and derived statistics. Text is tokenized on spaces and punctuation is preserved."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    hll_union_agg,
    lit,
    log,
    lower,
)

from tagtide.functions.sketches import estimate_distinct_count, build_distinct_sketch
from tagtide.functions.text import lowercase_words, split_at_spaces, token_hashtags
from tagtide.operators.ranking import top_k_by_count, top_k
from tagtide.session import checkpoint


def explode_tokens(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Return one row per space-delimited token (`piece`), including non-trailing empty tokens."""
    return lines.withColumn("piece", explode(split_at_spaces(col(text_col))))


def explode_words(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Return one row per lowercased token (`word`)."""
    return (
        explode_tokens(lines, text_col).withColumn("word", lower("piece")).drop("piece")
    )


def count_words(lines: DataFrame) -> DataFrame:
    """Count occurrences of each word, including empty tokens from blank lines and double spaces."""
    return explode_words(lines).groupBy("word").agg(count("*").alias("n"))


def count_words_per_file(lines: DataFrame) -> DataFrame:
    return explode_words(lines).groupBy("file_name", "word").agg(count("*").alias("n"))


def preview_word_counts(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return the first `k` word counts ordered by word, with a display string in `shown`."""
    return (
        counts.orderBy("word").limit(k).withColumn("shown", concat_ws(" ", "word", "n"))
    )


def extract_file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` words of each file by TF-IDF score."""
    total_files: Column = lines.agg(count_distinct("file_name")).scalar()
    scored = (
        count_words_per_file(lines)
        .filter(col("word") != "")
        .withColumn("n_files", count("*").over(Window.partitionBy("word")))
        .withColumn("all_files", total_files)
        .filter(col("n_files") < col("all_files"))
        .withColumn("score", col("n") * log(col("all_files") / col("n_files")))
        .drop("all_files")
    )
    return top_k(scored, ["file_name"], [F.round("score", 6).desc(), "word"], k)


def estimate_vocabulary_sizes(lines: DataFrame) -> DataFrame:
    """Count words and estimate distinct words per file and overall (null `file_name`)."""
    words = lines.select(
        "file_name", explode_outer(lowercase_words(col("line"))).alias("word")
    )
    per_file = checkpoint(
        words.groupBy("file_name").agg(
            count("word").alias("n_words"),
            build_distinct_sketch(col("word")).alias("sketch"),
        )
    )
    overall = per_file.agg(
        coalesce(F.sum("n_words"), lit(0)).alias("n_words"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return per_file.unionByName(overall, allowMissingColumns=True).select(
        "file_name",
        "n_words",
        estimate_distinct_count(col("sketch")).alias("n_distinct"),
    )


def top_words_by_hashtag(tweets: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` words that co-occur most often with each token hashtag."""
    text = col("text")
    pairs = (
        tweets.filter(text.contains("#"))
        .select(
            token_hashtags(text).alias("tags"), lowercase_words(text).alias("words")
        )
        .select(explode(array_distinct("tags")).alias("hashtag"), "words")
        .select("hashtag", explode("words").alias("word"))
        .filter(~col("word").startswith("#"))
    )
    counts = pairs.groupBy("hashtag", "word").agg(count("*").alias("n"))
    return top_k_by_count(counts, ["hashtag"], "word", k)
