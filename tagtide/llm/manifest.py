"""A Merkle manifest: a root digest for a whole dataset, and an inclusion proof for each row.

Each group of rows, such as a source, has its own tree, and the groups' subroots are the leaves of a
top-level tree. This allows comparing two releases group by group, and verifying a single row
against the published root without the rest of the data. Only digests are shuffled, never texts.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from tagtide.llm.interval_trees import (
    Forest,
    to_hex,
    build_forest,
    get_roots,
    with_proof_paths,
)
from tagtide.operators.ranking import number_rows
from tagtide.session import broadcast_if_small, materialize

_TABLES = ("leaves", "groups", "nodes")


class ManifestLayout(NamedTuple):
    """The `fields` hashed into each leaf, the key and group columns, and the tree arity."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    key: str = "doc_id"
    group: str = "source"
    arity: int = 3


class Manifest(NamedTuple):
    """The Merkle trees of a dataset. `root` is a hex digest, or None for an empty dataset.

    `leaves` has `key`, `digest`, `rank` and the `origin` of the leaf's group. `groups` has `group`,
    `origin`, `size`, `subroot` and the subroot's proof `path` through the top-level tree.
    """

    layout: ManifestLayout
    root: str | None
    leaves: DataFrame
    groups: DataFrame
    forest: Forest


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<byte length>:<value>`, or `-` if null."""
    values = [col(name).cast("string") for name in fields]
    encoded = (coalesce(concat(octet_length(v), lit(":"), v), lit("-")) for v in values)
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step["left"], node, step["right"]), 256)

    return aggregate(proof, leaf, hash_parent)


def build_manifest(
    df: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Hash every row and build the Merkle trees.

    Rows are sorted ascending by group and key, with nulls first and strings in byte order; null is
    a valid group. Ties on the key are broken by digest, and duplicate rows get separate leaves.
    Columns outside the layout are ignored. Each text is hashed once, before any shuffle, in time
    linear in its length. Ranking and hashing are spread across tasks even within a large group.
    """
    if layout.arity < 2:
        raise ValueError("the arity must be at least 2")
    hashed = materialize(_hash_rows(df, layout, col(layout.group).alias("group")))
    ranked = number_rows(hashed, [], ["group", "key", "digest"], "rank")
    spans = ranked.groupBy(col("group").alias("name"))
    spans = materialize(
        spans.agg(F.min("rank").alias("origin"), count("*").alias("size"))
    )
    n_groups, max_group_size = spans.agg(count("*"), F.max("size")).first()
    leaves = ranked.join(
        broadcast_if_small(spans), col("group").eqNullSafe(col("name"))
    )
    leaves = materialize(leaves.select("key", "digest", "rank", "origin", "size"))
    forest = build_forest(leaves, max_group_size or 0, layout.arity)

    subroots = materialize(spans.join(get_roots(leaves, forest), "origin"))
    top_leaves = number_rows(subroots, [], ["origin"], "rank").select(
        struct(col("name").alias("group"), "origin", "size").alias("own"),
        "digest",
        "rank",
        lit(0).cast("long").alias("origin"),
        lit(n_groups).cast("long").alias("size"),
    )
    top_leaves = materialize(top_leaves)
    top_tree = build_forest(top_leaves, n_groups, layout.arity)
    groups = with_proof_paths(top_leaves, top_tree).select(
        "own.*", to_hex("digest").alias("subroot"), "path"
    )
    root = get_roots(top_leaves, top_tree).agg(F.max(to_hex("digest"))).first()[0]
    return Manifest(layout, root, leaves.drop("size"), materialize(groups), forest)


def audit(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify every row against the manifest.

    The result has the row's key and its manifest entry: `leaf`, `subroot`, `root` and `proof`, a
    list of steps with the `left` and `right` sibling digests. `folded_root` is the root recomputed
    from the current row and that proof, and `verified` is true if it equals `root`.

    Each row is matched to the first leaf with the same digest, falling back to the first with the
    same key (null-safe). For an unknown key only `root` is set, and `verified` is false.
    """
    key_col = manifest.layout.key
    first_leaf = F.min(struct("rank", "origin", col("digest").alias("leaf")))
    by_digest = manifest.leaves.groupBy("digest").agg(first_leaf.alias("equal"))
    by_key = manifest.leaves.groupBy(col("key").alias("known")).agg(
        first_leaf.alias("namesake")
    )
    rows_with_leaves = (
        _hash_rows(df, manifest.layout)
        .join(materialize(by_digest), "digest", "left")
        .join(materialize(by_key), col("key").eqNullSafe(col("known")), "left")
        .select("key", "digest", coalesce("equal", "namesake").alias("place"))
        .select("key", "digest", "place.*")
    )
    groups = manifest.groups.select("origin", "subroot", col("path").alias("above"))
    rows_with_paths = with_proof_paths(materialize(rows_with_leaves), manifest.forest)
    proof = transform(
        concat("path", "above"),
        lambda step: struct(
            *(to_hex(step[side]).alias(side) for side in ("left", "right"))
        ),
    )
    return (
        rows_with_paths.join(broadcast_if_small(groups), "origin", "left")
        .withColumns({"proof": proof, "root": lit(manifest.root).cast("string")})
        .withColumn("folded_root", compute_root_from_proof(to_hex("digest"), "proof"))
        .select(
            col("key").alias(key_col),
            to_hex("leaf").alias("leaf"),
            *("subroot", "root", "proof", "folded_root"),
            coalesce(col("folded_root") == col("root"), lit(False)).alias("verified"),
        )
    )


def find_missing_rows(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the key and `leaf` of each manifest leaf whose row was deleted or modified."""
    missing = manifest.leaves.join(
        _hash_rows(df, manifest.layout), "digest", "left_anti"
    )
    return missing.select(
        col("key").alias(manifest.layout.key), to_hex("digest").alias("leaf")
    )


def find_changed_keys(old: Manifest, new: Manifest, level: int = 6) -> DataFrame:
    """Diff two releases using only their manifests.

    Each key whose rows differ gets `n_removed`, `n_added` and a `change` type: "added", "removed"
    or, if rows were both removed and added, "changed". Duplicate rows are counted individually,
    null is a valid key, and either release may be empty.

    Subtree digests at `level` are compared first, and only the leaves of differing subtrees are
    shuffled. An update therefore shuffles one subtree. An insert or delete shifts all later ranks,
    so it shuffles the rest of its group.
    """
    layout = old.layout
    if (tuple(layout.fields), *layout[1:]) != (
        tuple(new.layout.fields),
        *new.layout[1:],
    ):
        raise ValueError("the manifests have different layouts")
    if layout.key not in layout.fields or level < 1:
        raise ValueError(
            "the leaves must cover the key, and the level must be positive"
        )
    level = min(level, max(old.forest.height, new.forest.height, 1))
    old_subtrees = _get_subtrees(old, level)
    new_subtrees = _get_subtrees(new, level)
    changed_digests = materialize(
        _diff_row_counts(old_subtrees, new_subtrees, "digest")
    )

    def get_candidate_leaves(manifest: Manifest, subtrees: DataFrame) -> DataFrame:
        changed_starts = subtrees.join(changed_digests, "digest", "left_semi").select(
            "low"
        )
        subtree_start = (
            col("rank") - (col("rank") - col("origin")) % layout.arity**level
        )
        leaves = manifest.leaves.withColumn("low", subtree_start)
        return leaves.join(broadcast_if_small(changed_starts), "low", "left_semi")

    count_delta = col("surplus")
    row_diffs = _diff_row_counts(
        get_candidate_leaves(old, old_subtrees),
        get_candidate_leaves(new, new_subtrees),
        "key",
        "digest",
    )
    key_diffs = row_diffs.groupBy("key").agg(
        F.sum(greatest(-count_delta, lit(0))).alias("n_removed"),
        F.sum(greatest(count_delta, lit(0))).alias("n_added"),
    )
    change = when(col("n_removed") == 0, "added").when(col("n_added") == 0, "removed")
    change = change.otherwise("changed").alias("change")
    return key_diffs.select(
        col("key").alias(layout.key), change, "n_removed", "n_added"
    )


def save_manifest(manifest: Manifest, path: str) -> None:
    """Write the manifest to a new directory. The summary is written last, as a commit marker."""
    tables = manifest.leaves, manifest.groups, manifest.forest.nodes
    for name, table in zip(_TABLES, tables, strict=True):
        table.write.parquet(f"{path}/{name}")
    summary = {
        "root": manifest.root,
        "height": manifest.forest.height,
        **manifest.layout._asdict(),
    }
    summary_df = manifest.leaves.sparkSession.range(1, numPartitions=1).select(
        lit(json.dumps(summary))
    )
    summary_df.write.text(f"{path}/summary")


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    summary = json.loads(spark.read.text(f"{path}/summary").first().value)
    root = summary.pop("root")
    height = summary.pop("height")
    layout = ManifestLayout(**summary)
    leaves, groups, nodes = (spark.read.parquet(f"{path}/{name}") for name in _TABLES)
    return Manifest(layout, root, leaves, groups, Forest(nodes, height, layout.arity))


def _get_subtrees(manifest: Manifest, level: int) -> DataFrame:
    """Return `low` and `digest` for the nodes at `level` and for the roots of shorter trees."""
    nodes = manifest.forest.nodes.filter(col("level") == level).select("low", "digest")
    small_groups = manifest.groups.filter(
        col("size") <= manifest.layout.arity ** (level - 1)
    )
    return nodes.union(small_groups.select("origin", unhex("subroot")))


def _diff_row_counts(old_df: DataFrame, new_df: DataFrame, *columns: str) -> DataFrame:
    """Return the values of `columns` whose row count changed, with the delta as `surplus`."""
    deltas = old_df.select(*columns, lit(-1).alias("n")).union(
        new_df.select(*columns, lit(1))
    )
    return (
        deltas.groupBy(*columns).agg(F.sum("n").alias("surplus")).filter("surplus != 0")
    )


def _hash_rows(df: DataFrame, layout: ManifestLayout, *extra_cols: Column) -> DataFrame:
    digest = unhex(leaf_digest(layout.fields))
    return df.select(col(layout.key).alias("key"), digest.alias("digest"), *extra_cols)
