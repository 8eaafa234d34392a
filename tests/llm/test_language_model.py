import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tagtide.llm import keyed_tables, language_model, log_bloom, mapped_tables, queries
from tagtide.llm.language_model import train, with_score
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_text_df,
    numbered,
    prose,
)

TRAINING_TEXTS = [*EDGE_CASE_TEXTS, *(prose(seed % 30, 200) for seed in range(50))]
SCORING_TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1, 200),
    prose(1, 200),
    prose(25, 200),
    prose(99, 200),
]


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_scores(training_texts, texts, order):
    """Yield each text's log probability using the model's smoothing with exact n-gram counts."""

    def iter_ngrams(text):
        tokens = ["start"] * (order - 1) + reference_tokenize(text)
        for end in range(order, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in range(1, order + 1)]

    counts = Counter(
        ngram
        for text in training_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    context_totals = Counter()
    n_successors = Counter()
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        n_successors[ngram[:-1]] += 1
    for text in texts:
        score = 0
        for ngrams in iter_ngrams(text):
            p = 1 / (n_successors[()] + 1)
            for ngram in ngrams:
                if context_totals[ngram[:-1]]:
                    p = (
                        max(counts[ngram] - 1, 0) + n_successors[ngram[:-1]] * p
                    ) / context_totals[ngram[:-1]]
            score += math.log10(p)
        yield score


def test_bloom_filter_estimates_counts_within_one_level_with_low_error_rate():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    counts = rng.zipf(1.7, len(keys)).clip(max=10**12)
    filter_words = log_bloom.build_filter(keys, counts)
    shard = mapped_tables.ShardView(
        filter_words, np.zeros(len(keys), int), np.full(len(keys), len(filter_words))
    )
    ratios = log_bloom.probe_filter(shard, keys) / counts
    assert ratios.min() > 0.8 and (ratios > 1.25).mean() < 0.01
    assert (log_bloom.probe_filter(shard, absent_keys) > 0).mean() < 0.01


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_approximate_exact_count_reference(spark, order):
    model = train(numbered(spark, TRAINING_TEXTS), order)
    actual = collect_sorted_by_id(with_score(numbered(spark, SCORING_TEXTS), model))
    assert [row.n_tokens for row in actual] == [
        len(reference_tokenize(text)) for text in SCORING_TEXTS
    ]
    for row, expected in zip(
        actual, reference_scores(TRAINING_TEXTS, SCORING_TEXTS, order), strict=True
    ):
        assert row.score == pytest.approx(expected, abs=0.3 + 0.1 * row.n_tokens)


def test_scores_unchanged_with_shared_partitions_and_multiple_fetched_files(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 30_000)
    single_file_model = train(numbered(spark, TRAINING_TEXTS))
    monkeypatch.setattr(keyed_tables, "MAX_LANES", 3)
    monkeypatch.setattr(mapped_tables, "FILE_BYTES", 60_000)
    monkeypatch.setattr(mapped_tables, "MOUNTED_SCHEMES", ())
    multi_file_model = train(numbered(spark, TRAINING_TEXTS))
    assert (
        1
        == len(single_file_model.counts.files)
        < len(multi_file_model.counts.files)
        < multi_file_model.counts.n_shards
    )
    docs = numbered(spark, SCORING_TEXTS).withColumns(
        {"score": lit("old"), "key": lit("mine")}
    )
    scored_df = with_score(docs, multi_file_model, baseline=True)
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_by_id(scored_df) == collect_sorted_by_id(
        with_score(docs, single_file_model, baseline=True)
    )
    assert {row.key for row in scored_df.collect()} == {"mine"}


def test_document_with_null_id_is_scored_but_excluded_from_training(spark, tmp_path):
    create_text_df(spark, [(None, "a b"), (1, "a")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted_by_id(queries.language_model_scores(spark, str(tmp_path)))
    assert [row[:5] for row in actual] == [(1, False, 2, 2, 2), (None, None, 3, 2, 2)]


def test_empty_tables(spark):
    model = train(create_text_df(spark, []))
    scored_df = with_score(numbered(spark, ["a b", None]), model, baseline=True)
    assert [row[2:] for row in collect_sorted_by_id(scored_df)] == [
        (3, 0.0, 0, 0.0),
        (1, 0.0, 0, 0.0),
    ]
    assert with_score(create_text_df(spark, []), model).collect() == []


def test_baseline_is_exact_and_model_outperforms_it_on_recorded_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    docs = collect_sorted_by_id(queries.read_table(spark, data_dir, "documents"))
    held_out_mask = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in docs]
    training_texts = [
        doc.text for doc, is_held_out in zip(docs, held_out_mask) if not is_held_out
    ]
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    n_train_tokens = counts.total()
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    actual = collect_sorted_by_id(queries.language_model_scores(spark, data_dir))
    for doc, is_held_out, row in zip(docs, held_out_mask, actual, strict=True):
        token_counts = [counts[token] for token in reference_tokenize(doc.text)]
        assert row[:5] == (
            doc.doc_id,
            is_held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            n_train_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
    held_out_rows = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
