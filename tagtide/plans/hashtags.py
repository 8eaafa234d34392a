"""Plans for hashtag history, profiling and co-occurrence graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.models.documents import build_tweet_documents
from tagtide.models.suggestions import backtest
from tagtide.models.themes import assign_themes, describe_themes
from tagtide.operators import cooccurrence, hashtags, network
from tagtide.session import new_scratch_path
from tagtide.sources.recordings import read_table, stream_table
from tagtide.streaming.history import (
    BurstsJob,
    DecayedScoresJob,
    DistinctHashtagsJob,
    MinuteCountsJob,
)


def hashtag_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving hashtag occurrences per minute of creation time."""
    job = MinuteCountsJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "tweets")).stored.read()


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each hashtag's occurrences into bursts, split at gaps of more than 30 seconds."""
    job = BurstsJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "tweets")).bursts()


def hashtag_decayed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hashtags using exponential decay with a one-minute half-life."""
    job = DecayedScoresJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "tweets")).scores()


def distinct_hashtags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-minute and cumulative distinct hashtag counts."""
    job = DistinctHashtagsJob(spark, new_scratch_path(spark))
    return job.replay(stream_table(spark, data_dir, "tweets")).estimates()


def hashtag_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's first and last occurrence, reach and peak minute."""
    return hashtags.compute_lifetimes(read_table(spark, data_dir, "tweets"))


def hashtag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hashtags case-insensitively, labeling each with its most frequent spelling."""
    return hashtags.count_case_insensitive(read_table(spark, data_dir, "tweets"))


def hashtag_token_entity_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between hashtag tokens in the text and the feed's hashtag entities."""
    return hashtags.compare_tokens_to_entities(read_table(spark, data_dir, "tweets"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tweets in which each pair of hashtags co-occurs."""
    return cooccurrence.count_tag_pairs(
        cooccurrence.extract_tag_sets(read_table(spark, data_dir, "tweets"))
    )


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most closely related hashtags for each hashtag."""
    return cooccurrence.related_hashtags(read_table(spark, data_dir, "tweets"))


def hashtag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of hashtags linked by repeated co-occurrence."""
    return network.find_hashtag_components(read_table(spark, data_dir, "tweets"))


def hashtag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hashtag's centrality in the co-occurrence graph."""
    return network.compute_hashtag_centrality(read_table(spark, data_dir, "tweets"))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the co-occurrence graph, one per conversation."""
    return network.detect_hashtag_communities(read_table(spark, data_dir, "tweets"))


def hashtag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three hashtags for each tweet in the last five minutes, training on earlier tweets."""
    return backtest(read_table(spark, data_dir, "tweets"), new_scratch_path(spark))


def tweet_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group English tweets into themes and report each theme's size, top words and top hashtags."""
    return describe_themes(
        assign_themes(build_tweet_documents(read_table(spark, data_dir, "tweets")))
    )
