"""Graph analytics on the hashtag co-occurrence network."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from tagtide.operators.cooccurrence import build_cooccurrence_edges, extract_tag_sets
from tagtide.operators.graphs import detect_communities, connected_components, page_rank
from tagtide.operators.tweets import explode_entity_hashtags


def find_hashtag_components(tweets: DataFrame, min_tweets: int = 2) -> DataFrame:
    """Label each hashtag with its connected component (`circle`) and the component's size.

    Two hashtags share an edge if they co-occur in at least `min_tweets` tweets.
    """
    components = connected_components(
        build_cooccurrence_edges(extract_tag_sets(tweets), min_tweets)
    ).toDF("hashtag", "circle")
    sized_components = _with_group_size(components, "circle")
    hashtags = explode_entity_hashtags(tweets).select("hashtag").distinct()
    return hashtags.join(sized_components, "hashtag", "left").select(
        "hashtag",
        coalesce("circle", "hashtag").alias("circle"),
        coalesce("circle_size", lit(1)).alias("circle_size"),
    )


def compute_hashtag_centrality(tweets: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of each hashtag that co-occurs with another."""
    return page_rank(
        build_cooccurrence_edges(extract_tag_sets(tweets)), iterations
    ).withColumnRenamed("node", "hashtag")


def detect_hashtag_communities(tweets: DataFrame) -> DataFrame:
    """Assign a `community` to each hashtag that co-occurs with another."""
    communities = detect_communities(
        build_cooccurrence_edges(extract_tag_sets(tweets))
    ).withColumnRenamed("node", "hashtag")
    return _with_group_size(communities, "community")


def _with_group_size(members: DataFrame, group_col: str) -> DataFrame:
    """Add group sizes with a join, since a window would put the largest group in one task."""
    sizes = members.groupBy(group_col).agg(count("*").alias(f"{group_col}_size"))
    return members.join(sizes, group_col).select(
        "hashtag", group_col, f"{group_col}_size"
    )
