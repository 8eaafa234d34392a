import zlib
from collections import defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tagtide.llm import queries
from tagtide.llm.sharding import assign_shards, estimate_row_size, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_text_df,
    numbered,
)


def assert_balanced(rows, n_shards):
    """Assert slots are contiguous and each boundary is within tolerance or half the largest row of its target."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(n_shards))
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    boundaries = list(
        accumulate(
            sum(row.size for row in rows_by_shard[shard]) for shard in range(n_shards)
        )
    )
    target_size = boundaries[-1] / n_shards
    max_deviation = max(0.001 * target_size, max(row.size for row in rows) / 2) + 1e-6
    assert all(
        abs(boundary - target_size * i) <= max_deviation
        for i, boundary in enumerate(boundaries, 1)
    )


@pytest.mark.parametrize("n_shards, cell_bytes", [(1, 2**27), (7, 2**27), (7, 50_000)])
def test_shards_are_balanced_with_skewed_keys(spark, n_shards, cell_bytes):
    df = spark.range(30_000).select(
        when(col("id") % 3 > 0, col("id")).alias("doc_id"),
        (col("id") * 7919 % 211).alias("size"),
        lit("old").alias("slot"),
    )
    assignments = assign_shards(
        df, n_shards, col("size"), cell_bytes=cell_bytes
    ).collect()
    assert len(assignments) == 30_000
    assert_balanced(assignments, n_shards)


def test_zero_tolerance_matches_exact_sort(spark):
    df = spark.range(400).selectExpr("id AS doc_id", "id * 7919 % 211 + 1 AS size")
    sorted_rows = sorted(
        df.select("*", xxhash64("doc_id")).collect(), key=lambda r: r[2] % 2**64
    )
    prefix_sums = [0, *accumulate(row.size for row in sorted_rows)]
    boundaries = [
        min(range(401), key=lambda n: abs(prefix_sums[n] - prefix_sums[-1] * k / 7))
        for k in range(8)
    ]
    expected = [
        (row.doc_id, shard, slot)
        for shard, (start, end) in enumerate(pairwise(boundaries))
        for slot, row in enumerate(sorted_rows[start:end])
    ]
    assignments_df = assign_shards(df, 7, col("size"), tolerance=0).select(
        "doc_id", "shard", "slot"
    )
    assert collect_sorted_by_id(assignments_df) == sorted(expected)


def test_handles_edge_case_texts_and_more_shards_than_rows(spark):
    docs = numbered(spark, EDGE_CASE_TEXTS * 2).withColumn("size", estimate_row_size())
    assignments = collect_sorted_by_id(assign_shards(docs, 40, col("size")))
    assert [row.size for row in assignments] == [
        len((t or "").encode()) + 16 for t in EDGE_CASE_TEXTS * 2
    ]
    assert_balanced(assignments, 40)


def test_handles_null_sizes_and_empty_input(spark):
    assignments = assign_shards(numbered(spark, "abc"), 2, lit(None)).collect()
    assert len({(row.shard, row.slot) for row in assignments}) == 3
    assert (
        assign_shards(create_text_df(spark, []), 3, estimate_row_size()).collect() == []
    )


def test_written_shards_are_independent_of_input_partitioning(spark, tmp_path):
    docs = numbered(spark, ["x" * (i % 50) for i in range(500)])
    outputs = []
    for n_partitions in (1, 5):
        write_shards(
            docs.repartition(n_partitions), str(tmp_path / str(n_partitions)), 4
        )
        outputs.append(
            collect_sorted_by_id(spark.read.parquet(str(tmp_path / str(n_partitions))))
        )
    assert outputs[0] == outputs[1] and len(outputs[0]) == 500


def test_shards_are_balanced_and_preserve_text_on_sample_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = [
        doc.text.encode()
        for doc in collect_sorted_by_id(
            queries.read_table(spark, data_dir, "documents")
        )
    ]
    assignments = collect_sorted_by_id(queries.balanced_shards(spark, data_dir))
    assert [(r.size, r.text_crc32) for r in assignments] == [
        (len(t) + 16, zlib.crc32(t)) for t in texts
    ]
    assert_balanced(assignments, queries.N_SHARDS)
