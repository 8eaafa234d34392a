import math
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import count_distinct, lit

from tagtide.llm import gumbel_search, queries
from tagtide.llm.gumbel_search import GumbelSearch, log_inclusion
from tagtide.llm.segmentation import decode, sample_segmentations
from tests.llm.support import EDGE_CASE_TEXTS, create_text_df, numbered, prose

ALPHA = 0.2


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_piece_vocabulary()


def enumerate_segmentations(text, vocabulary):
    """Map every segmentation of `text` to its probability. Assumes in-vocabulary characters."""
    piece_to_id = {piece: i for i, piece in enumerate(vocabulary.pieces.to_pylist())}

    def segment(suffix):
        if not suffix:
            yield ()
        for n in range(1, len(suffix) + 1):
            if suffix[:n] in piece_to_id:
                yield from (
                    (piece_to_id[suffix[:n]], *tail) for tail in segment(suffix[n:])
                )

    weights = {
        ids: math.exp(ALPHA * vocabulary.log_probs[list(ids)].sum())
        for ids in segment(text)
    }
    return {
        segmentation: weight / sum(weights.values())
        for segmentation, weight in weights.items()
    }


def draw_samples(text, vocabulary, k, n_rows):
    """Return each row's samples as (ids, log probability, log inclusion probability) tuples."""
    search = GumbelSearch(
        [text] * n_rows, np.arange(n_rows, dtype=np.uint64), vocabulary, ALPHA
    )
    rows = [[] for _ in range(n_rows)]
    for sample in list(search.run(k)):
        log_inclusion_probs = log_inclusion(
            sample.log_prob, search.threshold[sample.rows]
        )
        for i, row_index in enumerate(sample.rows):
            ids = tuple(sample.ids[sample.offsets[i] : sample.offsets[i + 1]].tolist())
            rows[row_index].append((ids, sample.log_prob[i], log_inclusion_probs[i]))
    return rows


def test_returns_each_segmentation_once_when_k_exceeds_total(vocabulary):
    exact_probs = enumerate_segmentations(b" in the", vocabulary)
    for samples in draw_samples(b" in the", vocabulary, len(exact_probs) + 3, 3):
        assert sorted(ids for ids, *_ in samples) == sorted(exact_probs)
        assert [math.exp(s[1]) for s in samples] == pytest.approx(
            [exact_probs[s[0]] for s in samples]
        )
        assert [s[2] for s in samples] == pytest.approx([0] * len(exact_probs))


def test_samples_without_replacement_with_unbiased_estimates(vocabulary):
    exact_probs = enumerate_segmentations(b" in the", vocabulary)
    n_rows = 30_000
    rows = draw_samples(b" in the", vocabulary, 3, n_rows)
    first_draw_counts, second_draw_counts = (
        Counter(samples[rank][0] for samples in rows) for rank in (0, 1)
    )
    estimates = Counter()
    for ids, log_prob, log_inclusion_prob in (
        sample for samples in rows for sample in samples
    ):
        estimates[ids] += math.exp(log_prob - log_inclusion_prob) / n_rows
    for ids, p in exact_probs.items():
        second_draw_prob = sum(
            q * p / (1 - q) for other_ids, q in exact_probs.items() if other_ids != ids
        )
        assert first_draw_counts[ids] / n_rows == pytest.approx(p, abs=0.01)
        assert second_draw_counts[ids] / n_rows == pytest.approx(
            second_draw_prob, abs=0.01
        )
        assert estimates[ids] == pytest.approx(p, abs=0.01)


def test_pruning_does_not_change_samples_for_long_text(vocabulary, monkeypatch):
    text = f" {prose(4, 1500)}".encode()
    pruned = draw_samples(text, vocabulary, 4, 10)
    monkeypatch.setattr(gumbel_search, "_MAX_NOISE", 1e8)
    assert draw_samples(text, vocabulary, 4, 10) == pruned


def test_lattice_stays_small_for_long_text_without_spaces(vocabulary):
    text = (" " + "".join(chr(0x4E00 + n * n % 3001) for n in range(130_000))).encode()
    search = GumbelSearch([text], np.zeros(1, np.uint64), vocabulary, ALPHA)
    assert len(search.lattice.source) < len(text) / 10
    for sample in search.run(2):
        assert b"".join(vocabulary.pieces.take(sample.ids).to_pylist()) == text


def test_samples_are_distinct_and_decode_to_original_text(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "  two  spaces ", "a" * 5000, "<s> <0x41>", prose(1)]
    docs = numbered(spark, texts).withColumns({"rank": lit("old"), "seed": lit("mine")})
    samples_df = sample_segmentations(docs, vocabulary, k=3)
    rows = samples_df.withColumn("decoded", decode("ids", vocabulary)).collect()
    assert all(
        r.decoded == texts[r.doc_id] and r.restores and r.seed == "mine" for r in rows
    )
    assert len({(row.doc_id, tuple(row.ids or ())) for row in rows}) == len(rows)
    sample_counts = Counter(row.doc_id for row in rows)
    assert [sample_counts[0], sample_counts[1], sample_counts[len(texts) - 1]] == [
        1,
        1,
        3,
    ]
    assert all(row.log_prob <= 0 and -math.inf < row.log_inclusion <= 0 for row in rows)
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert all(
        reference_tokenizer.decode(row.ids) == row.decoded
        for row in rows
        if row.doc_id >= 5
    )


def test_sampling_depends_on_key_not_row_order_or_partitioning(spark, vocabulary):
    def collect_samples(rows, n_partitions):
        samples_df = sample_segmentations(
            create_text_df(spark, rows).repartition(n_partitions), vocabulary
        )
        return [
            (r.doc_id, r.rank, tuple(r.ids), r.log_inclusion)
            for r in samples_df.collect()
        ]

    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (2, prose(1)),
        (None, prose(2)),
        (4, prose(3, 900)),
    ]
    single_partition = collect_samples(rows, 1)
    multi_partition = collect_samples(rows[::-1], 5)
    assert Counter(single_partition) == Counter(multi_partition)
    assert len({sample[2] for sample in single_partition}) == 8


def test_decode_skips_special_null_and_out_of_range_ids(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [([1, None, 272, -4, 10**6, 2],), ([],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(decode("ids", vocabulary)).collect()] == [
        "the",
        "",
    ]


def test_handles_empty_input(spark, vocabulary):
    assert sample_segmentations(create_text_df(spark, []), vocabulary).collect() == []


def test_segmentations_round_trip_on_sample_dataset(spark, data_root):
    samples_df = queries.sampled_segmentations(spark, str(data_root / "sf0.01"))
    counts_df = samples_df.agg(
        count_distinct("doc_id"), count_distinct("doc_id", "ids")
    )
    assert tuple(counts_df.first()) == (1000, 2000)
    assert samples_df.filter("NOT restores").isEmpty()
