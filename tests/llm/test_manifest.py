import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from tagtide.llm import __main__ as command_line
from tagtide.llm import interval_trees
from tagtide.llm.manifest import (
    ManifestLayout,
    audit,
    build_manifest,
    find_changed_keys,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_sorted_by_id,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def reference_merkle_tree(nodes, arity):
    """Return the Merkle root and each node's proof: its (left, right) siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos - pos % arity
            proof.append(
                ("".join(nodes[start:pos]), "".join(nodes[pos + 1 : start + arity]))
            )
        nodes = [digest(nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
        positions = [pos // arity for pos in positions]
    return nodes[0], proofs


def build_reference_manifest(rows, arity=3):
    """Map each leaf digest to (subroot, root, proof), keeping the first of any duplicate leaves."""

    def sort_key(row):
        key, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            key is not None,
            key,
            plain_leaf(row),
        )

    rows_by_source = groupby(sorted(rows, key=sort_key), key=lambda row: row[1])
    leaf_groups = [
        list(map(plain_leaf, source_rows)) for _, source_rows in rows_by_source
    ]
    subtrees = [reference_merkle_tree(leaves, arity) for leaves in leaf_groups]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    entries = {}
    for leaves, (subroot, proofs), subroot_proof in zip(
        leaf_groups, subtrees, subroot_proofs
    ):
        for leaf, proof in zip(leaves, proofs):
            entries.setdefault(leaf, (subroot, root, proof + subroot_proof))
    return entries


def make_documents(source_counts):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return [
        (n * 37 % 1009 - 20, name, "en", n, f"text {n}")
        for n, name in enumerate(sources)
    ]


def assert_valid_proofs(spark, rows, arity=3):
    conflicting_columns = dict.fromkeys(
        ("rank", "digest", "origin", "group", "root", "path"), lit("mine")
    )
    df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    audited_df = audit(df, build_manifest(df, ManifestLayout(arity=arity)))
    assert_no_python_udfs(audited_df)
    actual = audited_df.collect()
    expected = build_reference_manifest(rows, arity)
    assert sorted(row.leaf for row in actual) == sorted(map(plain_leaf, rows))
    for row in actual:
        assert (row.subroot, row.root, list(map(tuple, row.proof))) == expected[
            row.leaf
        ]
        assert row.verified and row.folded_root == row.root


@pytest.mark.parametrize("arity", [2, 3])
def test_proofs_match_reference_tree_across_bands(spark, monkeypatch, arity):
    monkeypatch.setattr(interval_trees, "_BAND_NODES", 9)
    monkeypatch.setattr(interval_trees, "_LEAF_BAND_NODES", 4)
    rows = make_documents(
        {"hot": 244, None: 4, "": 1, "Z": 27, "é": 28, "￿": 2, "😀": 3}
    )
    rows += [
        (2000 + n, "odd", None, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[0], rows[0], (rows[1][0], "hot", "de", 0, "same id"), (None,) * 5]
    assert_valid_proofs(spark, rows, arity)


def test_single_row_leaf_is_the_root(spark):
    assert_valid_proofs(spark, make_documents({"only": 1}))


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(empty_df)
    assert manifest.root is None and audit(empty_df, manifest).collect() == []
    (row,) = audit(
        spark.createDataFrame(make_documents({"a": 1}), SCHEMA), manifest
    ).collect()
    assert row[1:] == (None, None, None, None, None, False)


def test_saved_manifest_detects_changed_added_and_removed_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda **_: spark)
    old_rows = [(n, "ab"[n % 2], "en", 1, "x") for n in range(6)]
    new_rows = [
        *old_rows[:3],
        (3, "b", "en", 1, "y"),
        (4, "b", "en", 1, "x"),
        (9, "a", "en", 1, "x"),
    ]
    for name, rows in (("first", old_rows), ("second", new_rows)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    manifest_dir = f"{tmp_path}/manifest"
    report_dir = f"{tmp_path}/report"
    command_line.main(
        ["manifest", "--data", f"{tmp_path}/first", "--out", manifest_dir]
    )
    new_data_dir = f"{tmp_path}/second"
    command_line.main(
        [
            "audit",
            "--data",
            new_data_dir,
            "--manifest",
            manifest_dir,
            "--out",
            report_dir,
        ]
    )
    audit_results = [
        (row.doc_id, row.verified)
        for row in collect_sorted_by_id(spark.read.parquet(f"{report_dir}/rows"))
    ]
    assert audit_results == [
        (0, True),
        (1, True),
        (2, True),
        (3, False),
        (4, False),
        (9, False),
    ]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(spark.read.parquet(f"{report_dir}/missing"))
    ] == [3, 4, 5]
    command_line.main(["manifest", "--data", new_data_dir, "--out", f"{manifest_dir}2"])
    command_line.main(
        [
            "changes",
            "--old",
            manifest_dir,
            "--new",
            f"{manifest_dir}2",
            "--out",
            f"{report_dir}/keys",
        ]
    )
    changes = [
        row[:2]
        for row in collect_sorted_by_id(spark.read.parquet(f"{report_dir}/keys"))
    ]
    assert changes == [(3, "changed"), (4, "changed"), (5, "removed"), (9, "added")]


def compute_reference_diff(old_rows, new_rows):
    removed = Counter(
        row[0] for row in (Counter(old_rows) - Counter(new_rows)).elements()
    )
    added = Counter(
        row[0] for row in (Counter(new_rows) - Counter(old_rows)).elements()
    )
    change_types = {
        (True, True): "changed",
        (True, False): "removed",
        (False, True): "added",
    }
    return Counter(
        (key, change_types[key in removed, key in added], removed[key], added[key])
        for key in removed | added
    )


def test_manifest_diff_matches_row_level_diff(spark):
    unchanged = make_documents({"same": 30, "lone": 1, None: 4})
    edited = [(2000 + n, "edited", "en", 1, "x") for n in range(82)]
    shifted = [(3000 + n, "shifted", None, None, None) for n in range(28)]
    duplicate = (4000, "copies", "en", 0, "")
    old_rows = (
        unchanged + edited + shifted + [duplicate] * 27 + [(None, "gone", "en", 1, "x")]
    )
    edited[40], edited[81] = (2040, "edited", "en", 1, "y"), (2081, "A", "en", 1, "x")
    new_rows = (
        unchanged
        + edited
        + shifted[:12]
        + shifted[13:]
        + [duplicate] * 18
        + [(5000, None, "de", 1, "z")]
    )
    old_manifest, new_manifest, empty_manifest = (
        build_manifest(spark.createDataFrame(rows, SCHEMA))
        for rows in (old_rows, new_rows, [])
    )
    for level in (1, 2, 9):
        assert Counter(
            find_changed_keys(old_manifest, new_manifest, level).collect()
        ) == compute_reference_diff(old_rows, new_rows)
    assert Counter(
        find_changed_keys(empty_manifest, new_manifest).collect()
    ) == compute_reference_diff([], new_rows)
    assert find_changed_keys(old_manifest, old_manifest).collect() == []
    with pytest.raises(ValueError, match="different layouts"):
        find_changed_keys(
            old_manifest, new_manifest._replace(layout=ManifestLayout(arity=2))
        )
