import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tagtide.llm import lemp, queries
from tagtide.llm.hard_negatives import mine_hard_negatives, quantise

SCHEMA = "vec_id long, label int, embedding array<long>"


def reference_negatives(rows, is_anchor):
    """Yield hard negatives by scoring and sorting all (id, label, integer vector) rows."""
    for anchor_id, label, vector in rows:
        if is_anchor(anchor_id):
            ranked = sorted(
                (
                    -sum(x * y for x, y in zip(vector, other_vector)),
                    other_id,
                    other_label == label,
                )
                for other_id, other_label, other_vector in rows
                if other_id != anchor_id
            )
            for pos_score, pos_id, _ in [entry for entry in ranked if entry[2]][:5]:
                negatives = [
                    e
                    for e in ranked
                    if not e[2] and -80 * pos_score <= -100 * e[0] <= -100 * pos_score
                ]
                for rank, (neg_score, neg_id, _) in enumerate(negatives[:5], 1):
                    yield anchor_id, pos_id, rank, neg_id, -pos_score, -neg_score


def to_lemp_rows(vectors, labels):
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    return lemp.Rows(np.arange(len(vectors)), labels, norms, vectors)


def generate_skewed_vectors(rng, n, scale):
    """Generate vectors with varied norms, each with one dominant coordinate."""
    vectors = rng.normal(size=(n, 24))
    vectors[np.arange(n), rng.integers(24, size=n)] += rng.choice([-15, 15], n)
    return (vectors * scale * rng.lognormal(0, 0.4, (n, 1))).astype(np.int64)


@pytest.mark.parametrize("scale", [0.2, 20, 20_000, 10**7])
@pytest.mark.parametrize("same_label", [True, False])
def test_pruned_search_matches_brute_force(scale, same_label):
    rng = np.random.default_rng(0)
    rows = to_lemp_rows(
        generate_skewed_vectors(rng, 3000, scale), rng.integers(3, size=3000)
    )
    anchors = rows.take(slice(300))
    scores = anchors.vectors @ rows.vectors.T
    sq_norms = scores.diagonal()[:, None]
    lows = np.hstack([-sq_norms, sq_norms // 2, 0 * sq_norms])
    highs = np.hstack([sq_norms * 2, sq_norms // 4 * 3, 0 * sq_norms])
    actual = lemp.search(rows, anchors, lows, highs, 4, same_label)
    expected = []
    for band, (anchor, column) in enumerate(np.ndindex(lows.shape)):
        anchor_scores = scores[anchor]
        mask = (lows[anchor, column] <= anchor_scores) & (
            anchor_scores <= highs[anchor, column]
        )
        mask &= ((rows.labels == rows.labels[anchor]) == same_label) & (
            rows.ids != anchor
        )
        ids = np.flatnonzero(mask)
        expected += [
            (band, n, anchor_scores[n])
            for n in ids[np.lexsort((ids, -anchor_scores[ids]))][:4]
        ]
    assert list(zip(*actual)) == expected


def test_coordinate_bounds_prune_most_dissimilar_vectors():
    vectors = generate_skewed_vectors(np.random.default_rng(1), 2000, 100).astype(float)
    normalised = (1000 * vectors / np.linalg.norm(vectors, axis=1)[:, None]).astype(
        np.int64
    )
    rows = to_lemp_rows(normalised, np.zeros(2000, int))
    focus_coords = np.argsort(-np.abs(normalised[:50]))[:, :4]
    candidates = lemp.Bucket(rows).candidates(
        rows.take(slice(50)), focus_coords, np.full(50, 850_000)
    )
    assert (
        candidates[normalised[:50] @ normalised.T >= 850_000].all()
        and candidates.mean() < 0.03
    )


def test_skips_scoring_redundant_duplicate_vectors(monkeypatch):
    original_verify = lemp.Bucket.verify
    candidate_counts = []

    def verify_spy(bucket, anchors, candidates, thresholds):
        candidate_counts.append(candidates.sum())
        return original_verify(bucket, anchors, candidates, thresholds)

    monkeypatch.setattr(lemp.Bucket, "verify", verify_spy)
    rows = to_lemp_rows(np.tile([3, 4], (100_000, 1)), np.arange(100_000) % 3)
    actual = lemp.search(
        rows, rows.take(slice(1)), np.array([[20]]), np.array([[25]]), 3, False
    )
    assert actual.ids.tolist() == [1, 2, 4] and sum(candidate_counts) < 5000


def test_mining_matches_brute_force_across_partitions_and_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            rng.choice([0, 0, 1, 2]),
            [rng.randint(-3, 3) * (1 + n % 4) for _ in range(5)],
        )
        for n in range(-20, 300)
    ]
    rows += [(n, n % 3, [2, 2, 2, 2, 2]) for n in range(300, 450)]
    rows += [
        (450, 0, [0] * 5),
        (460, 1, []),
        (470, 1, [9]),
        (471, 2, [1] * 9),
        (480, 7, [1] * 5),
    ]
    rows += [
        (490, 8, [1, 1]),
        (491, 8, [-1, -1]),
        (500, 0, [10**9]),
        (501, 0, [10**9 - 1]),
    ]
    rows += [(502, 1, [10**9 - 2])]
    invalid_rows = [
        (None, 0, [1]),
        (600, None, [1]),
        (610, 0, None),
        (620, 0, [1, None]),
    ]
    invalid_rows += [(630, 0, [2**62]), rows[20], (0, 9, [1])]
    df = spark.createDataFrame(rows + invalid_rows, SCHEMA).withColumn(
        "score", lit("mine")
    )
    result_df = mine_hard_negatives(df, col("vec_id") % 10 == 0, lane_components=1000)
    assert sorted(result_df.collect()) == sorted(
        reference_negatives(rows, lambda vec_id: vec_id % 10 == 0)
    )


def test_empty_table_has_no_negatives(spark):
    assert (
        mine_hard_negatives(spark.createDataFrame([], SCHEMA), lit(True)).collect()
        == []
    )


def test_quantise_floors_components_and_nulls_non_finite_values(spark):
    vector = [0.999, -0.001, None, math.nan, math.inf, -math.inf]
    df = spark.createDataFrame([(vector,)], "v array<float>")
    assert df.select(quantise("v", 256)).first()[0] == [255, -1, None, None, None, None]


def load_recorded_rows(spark, data_dir):
    rows = queries.read_table(spark, data_dir, "embeddings").collect()
    return [
        (r.vec_id, r.label, [math.floor(256 * x) for x in r.embedding]) for r in rows
    ]


def test_recorded_embeddings_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = sorted(
        reference_negatives(
            load_recorded_rows(spark, data_dir), lambda vec_id: vec_id % 100 == 0
        )
    )
    assert len(expected) > 400
    assert sorted(queries.mined_negatives(spark, data_dir).collect()) == expected
