"""Plans for hashtag trends over sliding windows."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.functions.time import MINUTE, SECOND
from tagtide.operators import trends
from tagtide.operators.sliding import SlidingWindow
from tagtide.session import new_scratch_path
from tagtide.sources.recordings import (
    read_table,
    stream_table,
    stream_topic,
    table_file_source,
)
from tagtide.streaming.leaderboards import TopicTrendingJob
from tagtide.streaming.revising import CreationTimeTrendingJob
from tagtide.streaming.trending import (
    SurgeJob,
    TrendingJob,
    TrendingTweetsJob,
    ZeroFilledCountsJob,
)
from tagtide.streaming.windowed import SlidingCountsJob
from tagtide.topics.broker import TWEET_TOPIC


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten English hashtags in batch mode (30-second window, one-second slide)."""
    return trends.trending_hashtags(read_table(spark, data_dir, "tweets"))


def trending_hashtags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same rankings as `trending_hashtags` using the streaming job."""
    job = TrendingJob(spark, new_scratch_path(spark))
    return job.replay(table_file_source(spark, data_dir, "tweets")).lists.read()


def trending_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten English hashtags over a five-minute window sliding every second."""
    window = SlidingWindow(5 * MINUTE, SECOND)
    job = TrendingJob(spark, new_scratch_path(spark), window=window)
    return job.replay(table_file_source(spark, data_dir, "tweets")).lists.read()


def trending_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten hashtags per language over a 30-second window sliding every second."""
    job = TrendingJob(spark, new_scratch_path(spark), lang=None)
    return job.replay(table_file_source(spark, data_dir, "tweets")).lists.read()


def trending_by_creation_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hashtags over creation-time windows, dropping tweets more than 10 seconds late."""
    job = CreationTimeTrendingJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "tweets")).lists()


def sliding_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each English hashtag over a 30-second window sliding every second."""
    job = SlidingCountsJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "tweets")).counts()


def sliding_counts_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same counts as `sliding_hashtag_counts`, zero-filling inactive windows."""
    job = ZeroFilledCountsJob(spark, new_scratch_path(spark))
    return job.replay(table_file_source(spark, data_dir, "tweets")).counts.read()


def trending_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each hashtag entered and left the top ten, and its peak rank."""
    return trends.trending_spells(trending_hashtags(spark, data_dir), SECOND)


def tweets_with_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English tweets with a hashtag that was in the top ten when they arrived."""
    job = TrendingTweetsJob(spark, new_scratch_path(spark))
    return job.replay(table_file_source(spark, data_dir, "tweets")).matches.read()


def topic_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tweet topic's top ten hashtags (five-minute event-time window, one-minute slide)."""
    job = TopicTrendingJob(spark, new_scratch_path(spark))
    return job.replay(stream_topic(spark, data_dir, TWEET_TOPIC)).lists()


def hashtag_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which a hashtag's count reaches three times its prior five-minute average."""
    job = SurgeJob(spark, new_scratch_path(spark))
    return job.replay(table_file_source(spark, data_dir, "tweets")).surges.read()


def hashtag_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each frequent hashtag's trend over the last ten minutes and forecast the next minute."""
    return trends.forecast_trends(read_table(spark, data_dir, "tweets"))
