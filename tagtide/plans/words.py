"""Plans for word counts over text files and tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.functions.time import MINUTE
from tagtide.operators import words
from tagtide.operators.tweets import ENGLISH, filter_by_language
from tagtide.session import new_scratch_path
from tagtide.sources.recordings import read_table, stream_table, table_file_source
from tagtide.streaming.capture import TextDumpJob
from tagtide.streaming.trending import TrendingWordsJob


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into space-delimited tokens."""
    return words.explode_tokens(read_table(spark, data_dir, "book_lines")).select(
        "line_id", "piece"
    )


def lowercase_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into space-delimited tokens and lowercase them."""
    return words.explode_words(read_table(spark, data_dir, "book_lines")).select(
        "line_id", "word"
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the books."""
    return words.count_words(read_table(spark, data_dir, "book_lines"))


def word_count_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty word counts in sort order."""
    return words.preview_word_counts(word_count(spark, data_dir))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten most distinctive keywords from each book."""
    return words.extract_file_keywords(read_table(spark, data_dir, "book_lines"))


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per book and across all books."""
    return words.estimate_vocabulary_sizes(read_table(spark, data_dir, "book_lines"))


def archive_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the feed as text files, and count the words in those files."""
    job = TextDumpJob(spark, new_scratch_path(spark), width=MINUTE)
    return words.count_words(
        job.replay(stream_table(spark, data_dir, "tweets")).lines()
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty most frequent words in English tweets per minute."""
    job = TrendingWordsJob(spark, new_scratch_path(spark))
    rankings_df = job.replay(table_file_source(spark, data_dir, "tweets")).lists.read()
    return rankings_df.select(
        (col("window_end_ms") - MINUTE).alias("minute_ms"), "word", "n", "rank"
    )


def hashtag_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words that co-occur most often with each hashtag in English tweets."""
    return words.top_words_by_hashtag(
        filter_by_language(read_table(spark, data_dir, "tweets"), ENGLISH)
    )
