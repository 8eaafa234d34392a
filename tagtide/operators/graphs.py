"""Algorithms on undirected, weighted graphs, represented as edge lists (`a`, `b`, `weight`).

Every step is a join or an aggregation, so no node's adjacency list is ever collected.
Iterative algorithms persist their latest state to shared storage to survive executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tagtide.operators.ranking import first_per_group
from tagtide.session import IterationState, materialize

# Edges of high-degree nodes are salted into groups of about this size.
_EDGES_PER_GROUP = 10_000
_MATERIALIZE_INTERVAL = 5
# If all nodes moved at once, neighbours would keep swapping their communities.
_ACTIVE_NODE_PERCENT = 75


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by its smallest node.

    Edges are rewired until every component is a star, which converges quickly even for long chains.
    See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    state = IterationState()
    stars = state.advance(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        .distinct()
    )
    while not _is_star_forest(stars):
        stars = state.advance(_small_star(_large_star(stars)))
    leaves = stars.select(col("high").alias("node"), col("low").alias("component"))
    return leaves.union(stars.select("low", "low").distinct())


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_get_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = edges.join(_get_min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf of degree one."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return nodes.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    arcs = array(
        struct(col("a").alias("node"), col("b").alias("other")),
        struct(col("b").alias("node"), col("a").alias("other")),
    )
    return edges.select(inline(arcs), "weight")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its `n_neighbours` and PageRank `score`. Scores sum to 1.

    To limit skew, the edges of high-degree nodes are salted into groups and the node's score is
    replicated to each group.
    """
    n_groups = ceil(col("n_neighbours") / _EDGES_PER_GROUP)
    degree_aggs = [
        F.count("*").alias("n_neighbours"),
        F.sum("weight").alias("strength"),
    ]
    arcs = _symmetrize_edges(materialize(edges))
    nodes = materialize(arcs.groupBy("node").agg(*degree_aggs))
    n_nodes = max(nodes.count(), 1)
    arcs = materialize(
        arcs.join(nodes, "node").select(
            "node", pmod(xxhash64("other"), n_groups).alias("group"), "other", "weight"
        )
    )
    state = IterationState()
    scores = nodes.withColumn("score", lit(1 / n_nodes))
    for iteration in range(1, iterations + 1):
        contributions = scores.select(
            "node",
            explode(sequence(lit(0), n_groups - 1)).alias("group"),
            (col("score") / col("strength")).alias("per_weight"),
        )
        incoming_score = damping * F.sum(col("per_weight") * col("weight"))
        scores = (
            arcs.join(contributions.hint("shuffle_hash"), ["node", "group"])
            .groupBy(col("other").alias("node"))
            .agg(
                *degree_aggs, ((1 - damping) / n_nodes + incoming_score).alias("score")
            )
        )
        if iteration % _MATERIALIZE_INTERVAL == 0:
            scores = state.advance(scores)
    return scores.drop("strength")


def detect_communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Assign each `node` a `community`, labelled by the member with the highest weighted degree.

    Uses the Louvain method with parallel moves. At each level, nodes move to the neighbouring
    community with the largest modularity gain until a sweep gains less than `tolerance`. The
    communities are then contracted into the nodes of the next level, until a whole level gains less
    than `tolerance`. Modularity is measured against a random baseline, so a hashtag that co-occurs
    with everything does not merge all communities into one.
    """
    level_state = IterationState()
    sweep_state = IterationState()
    membership_state = IterationState()
    arcs = level_state.advance(_symmetrize_edges(edges))
    nodes = arcs.groupBy("node").agg(F.sum("weight").alias("strength"))
    membership = members = membership_state.advance(
        nodes.withColumn("community", col("node"))
    )
    total = members.agg(F.sum("strength")).first()[0]
    while total:
        members, gain = _optimize_modularity(
            arcs, members, total, tolerance, sweep_state
        )
        if gain < tolerance:
            break
        community_mapping = members.select("node", "community").toDF(
            "community", "merged"
        )
        membership = membership_state.advance(
            membership.join(community_mapping, "community").select(
                "node", "strength", col("merged").alias("community")
            )
        )
        arcs, members = _contract_graph(arcs, members)
        arcs = level_state.advance(arcs)
        members = sweep_state.advance(members)
    labels = first_per_group(
        membership, ["community"], [desc("strength"), "node"]
    ).select("community", col("node").alias("name"))
    return membership.join(labels, "community").select(
        "node", col("name").alias("community")
    )


def _optimize_modularity(
    arcs: DataFrame,
    members: DataFrame,
    total: float,
    tolerance: float,
    state: IterationState,
) -> tuple[DataFrame, float]:
    """Sweep until modularity converges; return the assignments and their gain over singletons.

    Each sweep measures the gain of its input assignments, so the last sweep's input is returned.
    """
    gain = 0.0
    for sweep in count():
        moves = state.advance(_move_nodes(arcs, members, total, sweep))
        if sweep:
            previous_gain = gain
            gain = moves.agg(F.sum("gain_at_home")).first()[0] / total
            if gain - previous_gain < tolerance:
                return (
                    moves.select("node", "strength", col("home").alias("community")),
                    gain,
                )
        members = moves.select("node", "strength", "community")


def _move_nodes(
    arcs: DataFrame, members: DataFrame, total: float, sweep: int
) -> DataFrame:
    """Assign eligible nodes to the current or neighbouring community with the highest gain."""
    node = col("node")
    strength = col("strength")
    volume = col("volume")
    is_current = col("community") == col("home")
    if sweep == 0:
        # All communities are singletons. Any node may move, but only to one with higher strength.
        can_move = (volume > strength) | (
            (volume == strength) & (col("community") < node)
        )
    else:
        can_move = pmod(xxhash64(node, lit(sweep)), lit(100)) < _ACTIVE_NODE_PERCENT
    link_weights = (
        arcs.join(members.select(node.alias("other"), "community"), "other")
        .select("node", "community", "weight")
        .union(members.select("node", "community", lit(0)))
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = members.groupBy("community").agg(F.sum("strength").alias("volume"))
    volume_without_node = when(is_current, volume - strength).otherwise(volume)
    candidates = (
        link_weights.join(members.withColumnRenamed("community", "home"), "node")
        .join(volumes, "community")
        .filter(is_current | can_move)
        .withColumn("gain", col("weight") - strength * (volume_without_node / total))
    )
    best = F.min(
        struct((-col("gain")).alias("loss"), (~is_current).alias("leaves"), "community")
    )
    return candidates.groupBy("node", "strength", "home").agg(
        best["community"].alias("community"),
        F.max(when(is_current, col("gain"))).alias("gain_at_home"),
    )


def _contract_graph(arcs: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract each community into one node; return the new arcs and singleton assignments."""
    for endpoint in ("node", "other"):
        labels = members.select(col("node").alias(endpoint), "community")
        arcs = (
            arcs.join(labels, endpoint)
            .drop(endpoint)
            .withColumnRenamed("community", endpoint)
        )
    inter_community_arcs = arcs.filter(col("node") != col("other")).groupBy(
        "node", "other"
    )
    communities = members.groupBy("community").agg(F.sum("strength").alias("strength"))
    return (
        inter_community_arcs.agg(F.sum("weight").alias("weight")),
        communities.select(col("community").alias("node"), "strength", "community"),
    )
