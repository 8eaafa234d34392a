"""Plans for per-batch, cumulative, windowed and per-language tweet length statistics."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import lengths
from tagtide.operators.tweets import with_length
from tagtide.session import checkpoint, new_scratch_path
from tagtide.sources.recordings import read_table, stream_table, table_file_source
from tagtide.streaming.lengths import AverageLengthJob, LongestLengthJob
from tagtide.streaming.windowed import SlidingLengthJob


def _read_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return lengths.lengths_by_batch(read_table(spark, data_dir, "tweets"))


def _compute_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return lengths.with_running_totals(
        checkpoint(lengths.compute_batch_totals(_read_lengths(spark, data_dir)))
    )


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text length of each tweet."""
    return with_length(read_table(spark, data_dir, "tweets")).select(
        "id", "text_length"
    )


def batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets and characters in each one-second batch."""
    return lengths.compute_batch_totals(_read_lengths(spark, data_dir)).drop("longest")


def batch_length_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals for each one-second batch, with the running maximum length."""
    running_totals_df = _compute_running_totals(spark, data_dir)
    return running_totals_df.select(
        "batch_ms", "n_tweets", "n_chars", "longest", "longest_so_far"
    )


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running tweet count after each one-second batch."""
    return _compute_running_totals(spark, data_dir).select("batch_ms", "total_tweets")


def running_avg_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running totals and average length after each second, in batch mode."""
    running_totals_df = _compute_running_totals(spark, data_dir)
    return running_totals_df.select(
        "batch_ms", "total_tweets", "total_chars", "avg_length"
    )


def running_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running maximum length after each one-second batch."""
    return _compute_running_totals(spark, data_dir).select("batch_ms", "longest_so_far")


def record_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tweet's length and the running maximum in batch mode."""
    return lengths.with_running_max_length(_read_lengths(spark, data_dir)).drop(
        "batch_ms"
    )


def average_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming average length job and return its per-second report."""
    job = AverageLengthJob(spark, new_scratch_path(spark))
    return job.replay(table_file_source(spark, data_dir, "tweets")).report.read()


def longest_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming maximum length job and return its per-tweet report."""
    job = LongestLengthJob(spark, new_scratch_path(spark))
    return job.replay(table_file_source(spark, data_dir, "tweets")).report.read()


def sliding_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average and maximum length over a 30-second window sliding every second."""
    job = SlidingLengthJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "tweets")).report()


def length_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up length statistics by language and minute, with subtotals and a grand total."""
    return lengths.compute_length_rollup(read_table(spark, data_dir, "tweets"))


def length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of tweet length per language."""
    return lengths.compute_length_quantiles(read_table(spark, data_dir, "tweets"))


def longest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest tweets per language."""
    return lengths.get_longest_per_language(read_table(spark, data_dir, "tweets"))
