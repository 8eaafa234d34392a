import itertools
import random
from collections import Counter, defaultdict

import pytest

from tagtide.operators import cooccurrence, graphs
from tagtide.plans.hashtags import hashtag_communities
from tagtide.plans.sql import load_expected_sql
from tests.support import (
    to_dataframe,
    make_dataframe,
    open_dataset,
    collect_sorted_rows,
    make_tweet,
)


def make_edges_df(spark, edges):
    a, b, weight = zip(*edges)
    return make_dataframe(spark, a=a, b=b, weight=weight)


def compute_modularity(edges, community_by_node):
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight for a, b, weight in edges if community_by_node[a] == community_by_node[b]
    )
    volumes = Counter()
    for a, b, weight in edges:
        volumes[community_by_node[a]] += weight
        volumes[community_by_node[b]] += weight
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


def test_tag_pairs_count_distinct_tweets_without_truncating_large_tag_sets(spark):
    many_tags = [f"t{i:03}" for i in range(150)]
    tweets = [
        make_tweet(0, tags=many_tags[:90], id=1),
        make_tweet(1, tags=many_tags[60:] + [None], id=1),
        make_tweet(0, tags=["t001", "t149", "t001"], id=2),
        make_tweet(0, tags=["t149", "t001"], id=3),
        make_tweet(0, tags=["alone"]),
        make_tweet(0, tags=None),
    ]
    expected = Counter(itertools.combinations(many_tags, 2)) + Counter(
        {("t001", "t149"): 2}
    )
    pairs_df = cooccurrence.count_tag_pairs(
        cooccurrence.extract_tag_sets(to_dataframe(spark, "tweets", tweets))
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


def test_connected_components_handles_long_chains(spark):
    chain = [f"c{i:03}" for i in range(200)]
    random.Random(4).shuffle(chain)
    edges = [(a, b, 1) for a, b in itertools.pairwise(chain)]
    edges += [("hub", f"leaf{i}", 1) for i in range(20)] + [
        ("y", "x", 1),
        ("x", "y", 1),
    ]
    expected = {node: "c000" for node in chain} | {"x": "x", "y": "x", "hub": "hub"}
    expected |= {f"leaf{i}": "hub" for i in range(20)}
    components_df = graphs.connected_components(make_edges_df(spark, edges))
    assert collect_sorted_rows(components_df) == sorted(expected.items())


def test_page_rank_is_unchanged_when_hub_is_split(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_EDGES_PER_GROUP", 4)
    edges = [("hub", f"n{i}", 1 + i % 3) for i in range(30)] + [
        ("n1", "n2", 5),
        ("x", "y", 1),
    ]
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        scores = {
            node: 0.15 / len(weights)
            + 0.85
            * sum(
                scores[src] * w / sum(weights[src].values())
                for src, w in neighbours.items()
            )
            for node, neighbours in weights.items()
        }
    actual = graphs.page_rank(make_edges_df(spark, edges), iterations=7).collect()
    assert {row.node: row.score for row in actual} == pytest.approx(scores, rel=1e-12)
    assert {row.node: row.n_neighbours for row in actual} == {
        n: len(weights[n]) for n in weights
    }


def test_communities_are_detected_despite_shared_hub(spark):
    rng = random.Random(5)
    groups = [[f"g{group}-{member}" for member in range(12)] for group in range(6)]
    edges = [
        (a, b, rng.randint(2, 6))
        for group in groups
        for a, b in itertools.combinations(group, 2)
        if rng.random() < 0.6
    ]
    edges += [("everywhere", node, 2) for group in groups for node in group]
    edges += [(left[0], right[1], 1) for left, right in itertools.pairwise(groups)]
    edges += [("x", "y", 1)]
    community_by_node = dict(
        collect_sorted_rows(graphs.detect_communities(make_edges_df(spark, edges)))
    )
    label_sets = [
        {community_by_node[node] for node in group} for group in [*groups, ["x", "y"]]
    ]
    assert all(len(labels) == 1 for labels in label_sets)
    assert len(set.union(*label_sets)) == len(label_sets)


def test_long_ring_of_planted_communities_is_recovered(spark):
    groups = [[f"g{group}-{member}" for member in range(10)] for group in range(60)]
    edges = [(a, b, 2) for group in groups for a, b in itertools.combinations(group, 2)]
    edges += [
        (left[0], right[1], 1)
        for left, right in itertools.pairwise([*groups, groups[0]])
    ]
    community_by_node = dict(
        collect_sorted_rows(graphs.detect_communities(make_edges_df(spark, edges)))
    )
    label_sets = [{community_by_node[node] for node in group} for group in groups]
    assert all(len(labels) == 1 for labels in label_sets)
    assert len(set.union(*label_sets)) == len(groups)


def test_recorded_feed_communities_have_high_modularity(spark, data_root):
    dataset = data_root / "sf0.01"
    edges = open_dataset(dataset).execute(load_expected_sql("hashtag_pairs")).fetchall()
    actual = hashtag_communities(spark, str(dataset)).collect()
    community_by_tag = {row.hashtag: row.community for row in actual}
    sizes = Counter(community_by_tag.values())
    assert (
        len(actual)
        == len(community_by_tag)
        == len({tag for a, b, _ in edges for tag in (a, b)})
    )
    assert all(row.community_size == sizes[row.community] for row in actual)
    assert compute_modularity(edges, community_by_tag) > 0.7
