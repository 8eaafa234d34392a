import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tagtide.llm import decontamination, mapped_tables, queries
from tagtide.llm.decontamination import decontaminate, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_text_df,
    numbered,
    prose,
)

BENCHMARK_TEXT = "One two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, BENCHMARK_TEXT),
    (2, "two-three, FOUR"),
    (2, "two three four"),
    (3, None),
    (4, "?!"),
]
BENCHMARK_ITEMS += [(None, "Ñu é")]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"Before: {BENCHMARK_TEXT.upper()}! After.",
    "one two three four five six seven eight nine",
    "x two three",
    "four Ñu_é ñu é",
    f"{BENCHMARK_TEXT} gap {BENCHMARK_TEXT} {BENCHMARK_TEXT}",
]


def words_of(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_hits(texts, items):
    ngram_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            id_str = "" if item_id is None else str(item_id)
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(id_str)
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for width in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield len(words), len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 8])
def test_hits_match_brute_force_with_sparse_or_saturated_bitmap(spark, broadcast_bytes):
    docs = numbered(spark, TEXTS)
    items = create_text_df(spark, BENCHMARK_ITEMS, "item_id")
    actual = collect_sorted_by_id(
        find_contamination(docs, items, broadcast_bytes=broadcast_bytes)
    )
    assert [(r.n_words, r.n_hit, r.item_ids) for r in actual] == list(
        reference_hits(TEXTS, BENCHMARK_ITEMS)
    )
    assert list(map(tuple, actual[-1].hit_ranges)) == [(0, 12), (13, 37)]


def test_sharded_multi_file_benchmark_uses_single_scan(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_WINDOWS_PER_SHARD", 500)
    monkeypatch.setattr(mapped_tables, "FILE_BYTES", 100_000)
    items = [(n, prose(n % 150, 30)) for n in range(200)]
    texts = [f"{prose(-n - 500, 20)} {prose(3 * n, 8 + n % 20)}" for n in range(80)]
    benchmark = create_text_df(spark, items, "item_id")
    result_df = find_contamination(numbered(spark, texts), benchmark, broadcast_bytes=8)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "parquet" not in plan
    )
    expected = list(reference_hits(texts, items))
    assert [
        (r.n_words, r.n_hit, r.item_ids) for r in collect_sorted_by_id(result_df)
    ] == expected
    assert {len(ids) for *_, ids in expected} == {0, 1, 2}


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "hash_words", lambda w: np.zeros(len(w), np.uint64)
    )
    actual = collect_sorted_by_id(
        find_contamination(
            numbered(spark, TEXTS), create_text_df(spark, BENCHMARK_ITEMS, "item_id")
        )
    )
    assert [(r.n_words, r.n_hit, r.item_ids) for r in actual] == list(
        reference_hits(TEXTS, BENCHMARK_ITEMS)
    )


def test_removing_documents_or_spans_preserves_other_columns(spark):
    texts = [None, prose(1), f"Été: {BENCHMARK_TEXT}! After.", prose(1)]
    docs = numbered(spark, texts).withColumn("N_hit", lit("mine"))
    items = create_text_df(spark, BENCHMARK_ITEMS[:1], "item_id")
    clean_df = decontaminate(docs, items)
    assert clean_df.columns == docs.columns
    assert [(row.doc_id, row.N_hit) for row in collect_sorted_by_id(clean_df)] == [
        (n, "mine") for n in (0, 1, 3)
    ]
    clean_texts = [
        row.text for row in collect_sorted_by_id(decontaminate(docs, items, "spans"))
    ]
    assert clean_texts == [None, prose(1), "Été: ! After.", prose(1)]


def test_empty_tables(spark):
    assert (
        decontaminate(
            create_text_df(spark, []), create_text_df(spark, BENCHMARK_ITEMS, "item_id")
        ).count()
        == 0
    )
    assert decontaminate(
        numbered(spark, TEXTS), create_text_df(spark, [], "item_id")
    ).count() == len(TEXTS)


def test_recorded_documents_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = [
        doc.text
        for doc in collect_sorted_by_id(
            queries.read_table(spark, data_dir, "documents")
        )
    ]
    items = queries.read_table(spark, data_dir, "benchmark").collect()
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in reference_hits(texts, items)
    ]
    assert any(row[-1] for row in expected)
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.benchmark_overlap(spark, data_dir))
    ] == expected
