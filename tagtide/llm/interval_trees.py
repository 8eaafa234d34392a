"""Merkle trees whose nodes are labelled with the interval of leaf ranks that they cover.

Intervals are nested, so no parent or child pointers are needed. A leaf's ancestors are the nodes
whose interval [low, high) contains its rank. Its siblings under an ancestor are the children whose
intervals do not contain that rank.

Multiple trees share one table. Each has `size` leaves with consecutive ranks starting at `origin`.
Digests are stored as 32 bytes and hashed as lowercase hexadecimal text.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    least,
    lit,
    lower,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from tagtide.llm.columns import let
from tagtide.schemas import create_empty_df
from tagtide.session import materialize

PATH = "array<struct<left: binary, right: binary>>"
NODES_SCHEMA = (
    "origin long, size long, level int, low long, high long, digest binary, "
    "children array<struct<low: long, high: long, digest: binary>>"
)

# Levels are processed in ranges (bands) to cap the rows per shuffle key at these limits. The band
# just above the leaves is smaller, because each of its levels adds work for every leaf.
_BAND_NODES = 8192
_LEAF_BAND_NODES = 32


class Forest(NamedTuple):
    """The internal `nodes` (see NODES_SCHEMA) of a set of trees, and their maximum `height`."""

    nodes: DataFrame
    height: int
    arity: int

    def width(self, level: Column) -> Column:
        """Return the number of leaves covered by a full node at `level`."""
        widths = (lit(self.arity**n).cast("long") for n in range(self.height + 1))
        return array(*widths)[level]

    def bucket(self, rank: str, level: Column) -> Column:
        """Round `rank` down to the start of the node interval that contains it at `level`."""
        return col(rank) - (col(rank) - col("origin")) % self.width(level)

    def band_top(self, base: int, max_nodes: int) -> int:
        """Return the highest level with at most `max_nodes` level-`base` descendants per node."""
        return min(
            base + max(_compute_tree_height(max_nodes + 1, self.arity) - 1, 1),
            self.height,
        )


def to_hex(digest: Column | str) -> Column:
    return lower(F.hex(digest))


def build_forest(leaves: DataFrame, max_tree_size: int, arity: int) -> Forest:
    """Build trees from `leaves` (origin, size, rank, digest), with sizes up to `max_tree_size`.

    Each group of `arity` consecutive nodes gets a parent, until a single root remains. The last
    group may be smaller, even a single node. Each band of levels is built in one shuffle.
    """
    forest = Forest(
        create_empty_df(leaves.sparkSession, NODES_SCHEMA),
        _compute_tree_height(max_tree_size, arity),
        arity,
    )
    base_nodes = leaves.withColumns({"low": col("rank"), "high": col("rank") + 1})
    bands, base = [], 0
    while base < forest.height:
        top = forest.band_top(base, _BAND_NODES)
        bands.append(materialize(_build_level_range(base_nodes, base, top, forest)))
        base_nodes = bands[-1].filter(col("level") == top)
        base = top
    return forest._replace(nodes=reduce(DataFrame.union, bands, forest.nodes))


def get_roots(leaves: DataFrame, forest: Forest) -> DataFrame:
    """Return each tree's `origin` and root `digest`. A single-leaf tree's root is that leaf."""
    internal_roots = forest.nodes.filter("high - low = size").select("origin", "digest")
    return internal_roots.union(leaves.filter("size = 1").select("origin", "digest"))


def with_proof_paths(rows: DataFrame, forest: Forest) -> DataFrame:
    """Add a Merkle proof `path` for the leaf identified by each row's `origin` and `rank`.

    Each step holds the concatenated sibling digests to the `left` and `right` of the leaf's branch.
    The path is empty for single-leaf trees and null ranks. `rows` is read more than once.
    """
    paths = rows.withColumn("path", array().cast(PATH))
    base = 0
    while base < forest.height:
        top = forest.band_top(base, _BAND_NODES if base else _LEAF_BAND_NODES)
        branch = forest.bucket("rank", lit(base))
        branches = rows.select("origin", branch.alias("branch")).distinct()
        steps = materialize(_build_proof_steps(branches, base, top, forest))
        paths = (
            paths.withColumn("branch", branch)
            .join(steps, "branch", "left")
            .withColumn("path", concat("path", coalesce("steps", array())))
            .drop("branch", "steps")
        )
        base = top
    return paths


def _compute_tree_height(n_leaves: int, arity: int) -> int:
    height = 0
    while arity**height < n_leaves:
        height += 1
    return height


def _build_level_range(
    base_nodes: DataFrame, base: int, top: int, forest: Forest
) -> DataFrame:
    """Build all nodes at levels (`base`, `top`] from the nodes at level `base`."""
    subtrees = (
        base_nodes.filter(col("size") > forest.arity**base)
        .groupBy("origin", "size", forest.bucket("low", lit(top)))
        .agg(
            sort_array(collect_list(struct("low", "high", "digest"))).alias(
                f"on_{base}"
            )
        )
    )
    levels = range(base + 1, top + 1)
    for level in levels:
        parents = _build_parent_nodes(col(f"on_{level - 1}"), level, forest.arity)
        subtrees = subtrees.withColumn(f"on_{level}", parents)
    nodes = subtrees.select(
        "origin", "size", inline(concat(*(f"on_{n}" for n in levels)))
    )
    return nodes.filter(col("size") > forest.width(col("level") - 1))


def _build_parent_nodes(nodes: Column, level: int, arity: int) -> Column:
    def get_child(index: Column) -> Column:
        return struct(
            *(nodes[index][name].alias(name) for name in ("low", "high", "digest"))
        )

    def build_parent(children: Column) -> Column:
        hex_digests = array_join(
            transform(children, lambda node: to_hex(node["digest"])), ""
        )
        return struct(
            lit(level).alias("level"),
            children[0]["low"].alias("low"),
            element_at(children, -1)["high"].alias("high"),
            unhex(sha2(hex_digests, 256)).alias("digest"),
            children.alias("children"),
        )

    def get_children(start: Column) -> Column:
        return transform(
            sequence(start, least(start + arity, size(nodes)) - 1), get_child
        )

    group_starts = sequence(lit(0), size(nodes) - 1, lit(arity))
    return transform(group_starts, lambda start: let(get_children(start), build_parent))


def _build_proof_steps(
    branches: DataFrame, base: int, top: int, forest: Forest
) -> DataFrame:
    """Build the proof `steps` at levels (`base`, `top`] for each node starting at rank `branch`."""
    level, branch = col("level"), col("branch")
    ancestor_keys = branches.withColumn(
        "level", explode(sequence(lit(base + 1), lit(top)))
    )
    ancestor_keys = ancestor_keys.select(
        "branch", "level", forest.bucket("branch", level).alias("bucket")
    )
    band_nodes = forest.nodes.filter(level.between(base + 1, top))
    ancestors = ancestor_keys.join(
        band_nodes.withColumn("bucket", forest.bucket("low", level)),
        ["level", "bucket"],
    ).filter("low <= branch AND branch < high")

    def concat_digests(siblings: Column) -> Column:
        return aggregate(
            siblings, lit(b""), lambda acc, node: concat(acc, node["digest"])
        )

    step = struct(
        concat_digests(F.filter("children", lambda node: node["high"] <= branch)).alias(
            "left"
        ),
        concat_digests(F.filter("children", lambda node: node["low"] > branch)).alias(
            "right"
        ),
    )
    sorted_steps = sort_array(collect_list(struct("level", step.alias("step"))))
    return ancestors.groupBy("branch").agg(sorted_steps["step"].alias("steps"))
