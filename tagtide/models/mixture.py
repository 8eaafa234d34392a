"""Executor-side computation for one iteration of fitting a multinomial mixture model.

Each batch has one row per document: `id`, all `words`, the `rare_words` subset, and `rare_scores`,
the summed log probabilities of the rare words per theme. The rest of the vocabulary is in
`common_words`, and `log_probs` holds their log probabilities with shape (themes, words).
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def word_sums(
    batches: Iterable[pa.RecordBatch],
    common_words: pa.Array,
    log_probs: np.ndarray,
    columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's count, log-likelihood contribution and per-theme responsibilities.

    Common words are aggregated across all batches; rare words get one row per occurrence.
    """

    def to_record_batch(words: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [words, values[0].astype(np.int64), *values[1:]], names=columns
        )

    sums = np.zeros((2 + len(log_probs), len(common_words)))
    for batch in batches:
        doc_indices, word_indices, scores, doc_lengths = _score_batch(
            batch, common_words, log_probs
        )
        max_scores = scores.max(axis=0)
        exp_scores = np.exp(scores - max_scores)
        normaliser = exp_scores.sum(axis=0)
        log_likelihood_per_word = (max_scores + np.log(normaliser)) / np.maximum(
            doc_lengths, 1
        )
        doc_stats = np.vstack(
            [np.ones(len(batch)), log_likelihood_per_word, exp_scores / normaliser]
        )
        for acc, stat in zip(sums, doc_stats):
            np.add.at(acc, word_indices, stat[doc_indices])
        if len(rare_doc_indices := _get_parent_indices(batch["rare_words"])):
            yield to_record_batch(
                batch["rare_words"].flatten(), doc_stats[:, rare_doc_indices]
            )
    if len(seen_indices := np.flatnonzero(sums[0])):
        yield to_record_batch(common_words.take(seen_indices), sums[:, seen_indices])


def best_themes(
    batches: Iterable[pa.RecordBatch],
    common_words: pa.Array,
    log_probs: np.ndarray,
    columns: Sequence[str],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's id and most likely theme (null if it has no in-vocabulary words)."""
    for batch in batches:
        _, _, scores, doc_lengths = _score_batch(batch, common_words, log_probs)
        themes = pa.array(scores.argmax(axis=0).astype(np.int32), mask=doc_lengths == 0)
        yield pa.record_batch([batch["id"], themes], names=columns)


def _score_batch(
    batch: pa.RecordBatch, common_words: pa.Array, log_probs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the document and word index of each common-word occurrence, followed by each
    document's per-theme log-likelihood and in-vocabulary word count."""
    vocab_indices = (
        pc.index_in(batch["words"].flatten(), value_set=common_words)
        .fill_null(-1)
        .to_numpy()
    )
    doc_indices = _get_parent_indices(batch["words"])[vocab_indices >= 0]
    word_indices = vocab_indices[vocab_indices >= 0].astype(np.intp)
    n_rare = np.bincount(_get_parent_indices(batch["rare_words"]), minlength=len(batch))
    scores = np.zeros((len(log_probs), len(batch)))
    scores[:, n_rare > 0] = (
        batch["rare_scores"].flatten().to_numpy().reshape(-1, len(log_probs)).T
    )
    for theme_scores, theme_log_probs in zip(scores, log_probs):
        theme_scores += np.bincount(
            doc_indices, theme_log_probs[word_indices], minlength=len(batch)
        )
    return (
        doc_indices,
        word_indices,
        scores,
        n_rare + np.bincount(doc_indices, minlength=len(batch)),
    )


def _get_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each list element."""
    return pc.list_parent_indices(lists).to_numpy()
