import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col, create_map, lit

from tagtide.llm import queries
from tagtide.llm.components import connected_components
from tagtide.llm.gray_index import gray_rank, find_hamming_edges
from tagtide.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_fingerprint,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_text_df,
    numbered,
    prose,
)


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "Two Words", "a b a b a b", prose(1)]
    actual = collect_sorted_by_id(
        with_fingerprint(numbered(spark, texts).withColumn("fingerprint", lit("old")))
    )
    assert [row.fingerprint % 2**64 for row in actual] == [
        compute_reference_fingerprint(t) for t in texts
    ]


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    ordered = [
        row.id for row in spark.range(64).orderBy(gray_rank(col("id"))).collect()
    ]
    assert all((a ^ b).bit_count() == 1 for a, b in zip(ordered, ordered[1:]))


@pytest.mark.parametrize("max_distance, run_bits", [(0, 4), (2, 2), (2, 14), (5, 5)])
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, max_distance, run_bits
):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))}
    dense_cluster_centre = rng.getrandbits(64)
    for centre in [*fingerprints, *[dense_cluster_centre] * 300, *sorted(fingerprints)]:
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 2))
        fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    expected_edges = [
        p
        for p in combinations(fingerprints, 2)
        if (p[0] ^ p[1]).bit_count() <= max_distance
    ]
    df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint long"
    )
    edges = find_hamming_edges(df, max_distance, run_bits).collect()
    assert find_component_roots(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges]
    ) == find_component_roots(fingerprints, expected_edges)


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == find_component_roots(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )


def test_grouping_handles_nulls_and_duplicate_rows(spark):
    long_text = prose(2, 3000)
    rows = [
        (7, long_text),
        (7, long_text),
        (3, long_text + " more"),
        (None, long_text.replace("\n", "  ")),
    ]
    rows += [(5, None), (4, ""), (9, prose(3)), (None, prose(4))]
    groups_df = find_near_duplicate_groups(create_text_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    expected = [(7, 3), (7, 3), (3, 3), (None, 3), (5, 4), (4, 4), (9, 9), (None, None)]
    assert sorted(map(repr, map(tuple, groups_df.collect()))) == sorted(
        map(repr, expected)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (2, prose(1)),
        (None, prose(1)),
        (2, prose(2)),
    ]
    rows += [(None, prose(3)), (None, prose(3)), (8, None), (9, "")]
    conflicting_columns = {"mark": lit("m"), "id": create_map(), "root": lit(1)}
    docs = create_text_df(spark, rows).withColumns(conflicting_columns)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, prose(1)), (2, prose(2)), (8, None), (None, prose(3))]
    assert [row[:2] for row in collect_sorted_by_id(deduplicated_df)] == expected


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_text_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_text_df(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.read_table(spark, data_dir, "documents").collect()
    fingerprints = {doc.doc_id: compute_reference_fingerprint(doc.text) for doc in docs}
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = [
        (i, f"{fingerprints[i]:016x}", root)
        for i, root in sorted(
            find_component_roots(fingerprints, expected_edges).items()
        )
    ]
    assert (
        expected_edges
        and list(
            map(tuple, collect_sorted_by_id(queries.simhash_groups(spark, data_dir)))
        )
        == expected
    )
