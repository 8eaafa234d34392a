"""A Gray-order hierarchical index for matching 64-bit fingerprints by Hamming distance.

Fingerprints are sorted by Gray rank, so neighbours share most of their leading bits. Each index
node covers a contiguous range of that order and stores the bits shared by the whole range as a
`mask` and a `pattern`. The index is self-joined from the root down. Each node pair adds the
differences in the bits newly fixed on both sides to its parents' distance, and is pruned along with
its descendants once the total exceeds the threshold (Tang et al., EDBT 2015).

The upper levels are DataFrames, traversed with joins. Their leaves are sorted runs of bounded
length, whose subtrees each task builds and traverses as arrays. A large cluster of similar
fingerprints is therefore split across many runs.

A threshold of k uses k + 1 indexes, each over a different bit rotation. A matching pair agrees on
the leading 64 // (k + 1) bits of at least one rotation, so each index requires an exact match on
that prefix. This keeps the candidates per run few at any corpus size, without missing a match.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    sort_array,
)

from tagtide.session import materialize, get_shuffle_partitions

_FAN_OUT_BITS = 4
_ROW_NUMBER_BITS = 33
_FRONTIER_PAIRS = 2**18


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, run_bits: int = 14
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all pairs within `max_distance` bits.

    `fingerprints` must have distinct longs in `fingerprint`. Each task reduces the pairs it finds
    to a spanning forest, so a dense cluster yields about one edge per member. A run holds at most
    2 ** `run_bits` fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    prefix_bits = 64 // (max_distance + 1)
    runs = materialize(
        _build_runs(fingerprints, max_distance + 1, prefix_bits, run_bits)
    )
    candidates = (
        _find_candidate_run_pairs(runs, max_distance, prefix_bits)
        .join(_alias_join_side(runs, "a", "ranks"), ["turn", "a"])
        .join(_alias_join_side(runs, "b", "ranks"), ["turn", "b"])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, left, right in zip(*batch.columns, strict=True):
                ranks = [
                    side.values.to_numpy().view(np.uint64) for side in (left, right)
                ]
                for pairs in _search_runs(
                    *(r ^ (r >> 1) for r in ranks), max_distance, prefix_bits
                ):
                    endpoints = (pairs >> rotation.as_py()) | (
                        pairs << (64 - rotation.as_py()) % 64
                    )
                    yield pa.record_batch(
                        _build_spanning_forest(endpoints.view(np.int64)), ["a", "b"]
                    )

    return candidates.select("turn", "a_ranks", "b_ranks").mapInArrow(
        search, "a long, b long"
    )


def gray_rank(bits: Column) -> Column:
    """Return the position of `bits` in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(shiftrightunsigned(bits, shift))
    return bits


def _build_runs(
    fingerprints: DataFrame, n_rotations: int, prefix_bits: int, run_bits: int
) -> DataFrame:
    """Build the lowest DataFrame level: one row per run of consecutive Gray ranks in a rotation."""
    rotations = explode(lit([prefix_bits * index for index in range(n_rotations)]))
    rotated = expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    return (
        fingerprints.withColumn("turn", rotations)
        .select("turn", rotated.alias("pattern"))
        .withColumn("rank", gray_rank(col("pattern")))
        .repartitionByRange(
            get_shuffle_partitions(fingerprints.sparkSession), "turn", "rank"
        )
        .sortWithinPartitions("turn", "rank")
        .withColumn("node", shiftright(monotonically_increasing_id(), run_bits))
        .groupBy("turn", "node")
        .agg(
            *_aggregate_shared_bits(lit(-1)),
            sort_array(collect_list("rank")).alias("ranks"),
        )
        .withColumn("part", shiftright("node", _ROW_NUMBER_BITS - run_bits))
        .withColumn("place", col("node") % 2 ** (_ROW_NUMBER_BITS - run_bits))
    )


def _aggregate_shared_bits(mask: Column) -> list[Column]:
    """Return aggregate expressions for the bits fixed to the same value across a whole group."""
    varying_bits = bit_or("pattern").bitwiseXOR(bit_and("pattern"))
    return [
        bit_and(mask).bitwiseAND(bitwise_not(varying_bits)).alias("mask"),
        bit_and("pattern").alias("pattern"),
    ]


def _alias_join_side(nodes: DataFrame, side: str, *columns: str) -> DataFrame:
    renamed = (col(name).alias(f"{side}_{name}") for name in columns)
    return nodes.select("turn", col("node").alias(side), *renamed)


def _find_candidate_run_pairs(
    runs: DataFrame, max_distance: int, prefix_bits: int
) -> DataFrame:
    """Traverse the upper levels to find the run pairs (`a`, `b`) that may contain a match."""
    max_partition, max_offset = (
        n or 0 for n in runs.agg(F.max("part"), F.max("place")).first()
    )
    position = col("part") * (max_offset + 1) + col("place")
    height = max(1, (max_partition * (max_offset + 1) + max_offset).bit_length())
    zero = lit(0).cast("long")
    rotations = runs.sparkSession.range(
        0, prefix_bits * (max_distance + 1), prefix_bits, 1
    )
    pairs = rotations.select(col("id").cast("int").alias("turn"))
    pairs = pairs.withColumns(
        dict.fromkeys(("a_parent", "b_parent", "compared", "spent"), zero)
    )
    for shift in reversed(range(0, height, _FAN_OUT_BITS)):
        nodes = runs.withColumn("place", shiftright(position, shift))
        if shift:
            nodes = nodes.groupBy("turn", "place").agg(
                *_aggregate_shared_bits(col("mask")), F.min("node").alias("node")
            )
        nodes = nodes.withColumn("parent", shiftright("place", _FAN_OUT_BITS))
        for side in "ab":
            children = _alias_join_side(
                nodes, side, "parent", "place", "mask", "pattern"
            )
            pairs = pairs.join(children, ["turn", f"{side}_parent"])
        diff_bits = expr("(a_pattern ^ b_pattern) & a_mask & b_mask & ~compared")
        pairs = (
            pairs.withColumn("spent", col("spent") + bit_count(diff_bits))
            .filter(shiftrightunsigned(diff_bits, 64 - prefix_bits) == 0)
            .filter((col("a") <= col("b")) & (col("spent") <= max_distance))
        )
        if shift:
            pairs = pairs.selectExpr(
                "turn",
                "a_place AS a_parent",
                "b_place AS b_parent",
                "a_mask & b_mask AS compared",
                "spent",
            )
    return pairs.select("turn", "a", "b")


def _build_tree_levels(
    patterns: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the masks and patterns for each level of a binary tree over a run, leaves first."""
    ones, zeros = patterns, ~patterns
    levels = [(ones | zeros, ones)]
    for _ in range(height):
        pair_starts = np.arange(0, len(ones), 2)
        ones, zeros = (
            np.bitwise_and.reduceat(bits, pair_starts) for bits in (ones, zeros)
        )
        levels.append((ones | zeros, ones))
    return levels


def _search_runs(
    left: np.ndarray, right: np.ndarray, max_distance: int, prefix_bits: int
) -> Iterator[np.ndarray]:
    """Yield the matching pairs between two runs, or within one run, as arrays of shape (2, n)."""
    is_same_run = left[0] == right[0]
    height = max(len(left), len(right)).bit_length()
    trees = list(
        zip(
            _build_tree_levels(left, height),
            _build_tree_levels(right, height),
            strict=True,
        )
    )
    root = np.zeros(1, np.int64)
    stack = [(height, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))]
    while stack:
        level, parents_a, parents_b, compared_mask, distance = stack.pop()
        (masks_a, patterns_a), (masks_b, patterns_b) = trees[level - 1]
        child_offsets = np.array(list(product((0, 1), repeat=2)))
        a = (2 * parents_a[:, None] + child_offsets[:, 0]).ravel()
        b = (2 * parents_b[:, None] + child_offsets[:, 1]).ravel()
        in_bounds = (a < len(masks_a)) & (b < len(masks_b))
        valid = np.flatnonzero(in_bounds & (a <= b) if is_same_run else in_bounds)
        a, b = a[valid], b[valid]
        shared_mask = masks_a[a] & masks_b[b]
        diff_bits = (
            (patterns_a[a] ^ patterns_b[b]) & shared_mask & ~compared_mask[valid // 4]
        )
        distance = distance[valid // 4] + np.bitwise_count(diff_bits)
        candidates = np.flatnonzero(
            (distance <= max_distance) & (diff_bits >> (64 - prefix_bits) == 0)
        )
        if level > 1:
            for start in range(0, len(candidates), _FRONTIER_PAIRS):
                batch = candidates[start : start + _FRONTIER_PAIRS]
                stack.append(
                    (level - 1, a[batch], b[batch], shared_mask[batch], distance[batch])
                )
        elif len(matches := candidates[distance[candidates] > 0]):
            yield np.stack([left[a[matches]], right[b[matches]]])


def _build_spanning_forest(pairs: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node in `pairs` to the smallest node in its component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    is_child = parent != np.arange(len(nodes))
    return [nodes[is_child], nodes[parent[is_child]]]
