"""Plans for exploring, monitoring and archiving the tweet feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtide.functions.text import extract_entity_hashtags, single_line
from tagtide.functions.time import MINUTE, SECOND, created_ms, received_ms
from tagtide.operators import cascades, feed_health, tweets
from tagtide.operators.sliding import count_panes
from tagtide.session import new_scratch_path
from tagtide.sources.files import IngestOptions
from tagtide.sources.recordings import read_table, stream_table, table_file_source
from tagtide.streaming.capture import CaptureJob, CopyJob, PreviewJob, TextDumpJob
from tagtide.streaming.relay import FanOutJob
from tagtide.topics.folder import FolderBroker


def _read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def stream_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every row of the tweet stream into a table."""
    stream_df = stream_table(spark, data_dir, "tweets").select(
        "id",
        "text",
        "lang",
        created_ms().alias("created_ms"),
        received_ms().alias("received_ms"),
    )
    return CopyJob(spark, new_scratch_path(spark)).replay(stream_df).rows()


def project_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the text of every tweet."""
    return _read_tweets(spark, data_dir).select("text")


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to English tweets."""
    return tweets.filter_by_language(
        _read_tweets(spark, data_dir), tweets.ENGLISH
    ).select("id", "text")


def filter_tagged_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed to English tweets with at least one hashtag entity."""
    return tweets.filter_tagged_by_language(_read_tweets(spark, data_dir)).select(
        "id", "text"
    )


def filter_hashtag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tokens that start with '#' from each tweet's text."""
    return tweets.explode_token_hashtags(_read_tweets(spark, data_dir)).select(
        "id", "hashtag"
    )


def hashtag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hashtags from each tweet's entity metadata."""
    hashtags = extract_entity_hashtags(col("hashtag_entities"))
    return _read_tweets(spark, data_dir).select("id", hashtags.alias("hashtags"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line breaks and control characters from each tweet's text."""
    return _read_tweets(spark, data_dir).select(
        "id", single_line(col("text")).alias("text")
    )


def tumbling_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tweet to a one-second tumbling window by arrival time."""
    batched_df = tweets.with_batch(_read_tweets(spark, data_dir), SECOND)
    return batched_df.select("id", "received_ms", "batch_ms")


def skip_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets in each non-empty one-second batch."""
    return count_panes(_read_tweets(spark, data_dir), received_ms(), [], SECOND)


def tweet_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preview job and return the first ten tweet texts of each one-second batch."""
    job = PreviewJob(spark, new_scratch_path(spark))
    return job.replay(table_file_source(spark, data_dir, "tweets")).shown.read()


def tweet_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture complete one-second batches until the total exceeds 1,000 tweets, then audit them."""
    job = CaptureJob(spark, new_scratch_path(spark))
    return job.replay(
        table_file_source(spark, data_dir, "tweets", IngestOptions(max_bytes=2**30))
    ).audit()


def archive_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the feed into one directory per second and report the file sizes."""
    job = TextDumpJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "tweets")).sizes()


def archive_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed, merging part files into one file per minute, and report the file sizes."""
    job = CaptureJob(spark, new_scratch_path(spark), width=MINUTE, limit=None)
    return job.replay(
        table_file_source(spark, data_dir, "tweets")
    ).archive.batch_sizes()


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one-second batches, compact them by minute and report the compacted sizes."""
    job = CaptureJob(spark, new_scratch_path(spark), limit=None, layout="few_files")
    archive = job.replay(table_file_source(spark, data_dir, "tweets")).archive
    archive.compact(include_newest=True)
    return archive.compacted_sizes().withColumnRenamed("period_ms", "minute_ms")


def feed_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to an archive, length totals and a topic, and summarize each sink."""
    scratch_dir = new_scratch_path(spark)
    job = FanOutJob(
        spark, f"{scratch_dir}/job", broker=FolderBroker(spark, f"{scratch_dir}/broker")
    )
    return job.replay(stream_table(spark, data_dir, "tweets")).account()


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which no tweets arrived."""
    return feed_health.find_outages(_read_tweets(spark, data_dir))


def feed_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tweet arrival latency per minute."""
    return feed_health.build_delay_report(_read_tweets(spark, data_dir))


def feed_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tweets, notices, malformed lines and tweets reported as missed in each landed file."""
    return feed_health.build_file_report(read_table(spark, data_dir, "feed_lines"))


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reach, duration and original tweet of each retweet cascade."""
    return cascades.build_retweet_cascades(_read_tweets(spark, data_dir))
