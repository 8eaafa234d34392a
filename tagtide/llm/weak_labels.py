"""Heuristic labeling functions for text quality, and a label model that estimates their accuracy.

No ground truth is used. Expectation-maximisation uses agreement between overlapping functions to
estimate how each votes on good and bad texts (Dawid and Skene, 1979; Ratner et al., 2016).
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tagtide.llm.batches import (
    flatten,
    hash_words,
    lengths_to_offsets,
    splitmix64,
    sum_runs,
)

BAD, ABSTAIN, GOOD = 0, 1, 2
_MIN_WORDS = 5


class LabelingFunction(NamedTuple):
    """Thresholds for one signal: GOOD if <= `good_to`, BAD if >= `bad_from`, otherwise ABSTAIN."""

    signal: str
    good_to: float
    bad_from: float


LABELING_FUNCTIONS = (
    LabelingFunction("symbols_per_word", 0.02, 0.15),
    LabelingFunction("capital_share", 0.1, 0.3),
    LabelingFunction("non_letter_share", 0.08, 0.12),
    LabelingFunction("unusual_word_share", 0.4, 0.55),
    LabelingFunction("stutter_share", 0.05, 0.2),
    LabelingFunction("echo_share", 0.08, 0.2),
    LabelingFunction("repeated_triple_share", 0.15, 0.4),
    LabelingFunction("top_word_share", 0.09, 0.12),
)


def _build_byte_mask(chars: str, beyond_ascii: bool = False) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[list(chars.encode())] = True
    mask[0x80:] = beyond_ascii
    return mask


_WHITESPACE_MASK = _build_byte_mask(string.whitespace)
_SYMBOL_MASK = _build_byte_mask("#*$%&|<>")
_UPPERCASE_MASK = _build_byte_mask(string.ascii_uppercase)
_LETTER_MASK = _build_byte_mask(string.ascii_letters, beyond_ascii=True)
_LOWERCASE_MASK = _build_byte_mask(string.ascii_lowercase, beyond_ascii=True)


class TokenizedBatch:
    """Word arrays for a batch of texts, shared by labeling functions and feature extraction."""

    def __init__(self, texts: list[bytes]):
        words, self.offsets = flatten([text.split() for text in texts])
        self.hashes = hash_words(words)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
        boundaries = np.flatnonzero(np.diff(_WHITESPACE_MASK[data]))
        self.first_bytes = data[boundaries[::2] + 1]
        self.last_bytes = data[boundaries[1::2]]
        self.byte_counts = np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in texts
            ]
        )

    def repeats(self, distance: int) -> np.ndarray:
        """Return a mask of words equal to the word `distance` positions earlier in their text."""
        in_bounds = np.arange(len(self.rows)) - self.offsets[self.rows] >= distance
        return in_bounds & (self.hashes == np.roll(self.hashes, distance))

    def runs(self, keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of each distinct key per text, and each text's offset into them."""
        unique_keys, counts = np.unique(
            rows.astype(np.uint64) << 40 | keys >> 24, return_counts=True
        )
        row_indices = (unique_keys >> 40).view(np.int64)
        return counts, lengths_to_offsets(
            np.bincount(row_indices, minlength=len(self.counts))
        )


def _compute_signals(batch: TokenizedBatch) -> dict[str, np.ndarray]:
    n_words = np.maximum(batch.counts, 1)
    n_bytes = np.maximum(batch.byte_counts @ ~_WHITESPACE_MASK, 1)
    has_lowercase_ends = (
        _LOWERCASE_MASK[batch.first_bytes] & _LOWERCASE_MASK[batch.last_bytes]
    )
    hashes = batch.hashes
    trigram_starts = np.flatnonzero(batch.rows[2:] == batch.rows[:-2])
    trigram_hashes = splitmix64(
        splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
    )
    counts, offsets = batch.runs(
        trigram_hashes[trigram_starts], batch.rows[trigram_starts]
    )
    n_repeated_trigrams = sum_runs(counts - 1, offsets)
    counts, offsets = batch.runs(hashes, batch.rows)
    top_word_counts = np.maximum.reduceat(np.append(counts, 0), offsets[:-1])
    return {
        "symbols_per_word": batch.byte_counts @ _SYMBOL_MASK / n_words,
        "capital_share": batch.byte_counts @ _UPPERCASE_MASK / n_bytes,
        "non_letter_share": 1 - batch.byte_counts @ _LETTER_MASK / n_bytes,
        "unusual_word_share": 1 - sum_runs(has_lowercase_ends, batch.offsets) / n_words,
        "stutter_share": sum_runs(batch.repeats(1), batch.offsets) / n_words,
        "echo_share": sum_runs(batch.repeats(2), batch.offsets) / n_words,
        "repeated_triple_share": n_repeated_trigrams / n_words,
        # Discount two occurrences, which can be a large fraction of a short text by chance.
        "top_word_share": (top_word_counts - 2) / n_words,
    }


def apply_labeling_functions(
    batch: TokenizedBatch, labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    """Encode each text's votes as one base-3 digit per function. All abstain below _MIN_WORDS."""
    signals = _compute_signals(batch)
    patterns = np.zeros(len(batch.counts), np.int64)
    for lf in reversed(labeling_functions):
        value = signals[lf.signal]
        conditions = [
            batch.counts < _MIN_WORDS,
            value >= lf.bad_from,
            value <= lf.good_to,
        ]
        patterns = 3 * patterns + np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)
    return patterns


def _decode_votes(patterns: np.ndarray, n_functions: int) -> np.ndarray:
    return patterns[:, None] // 3 ** np.arange(n_functions) % 3


class LabelModel(NamedTuple):
    """Label model where `prior` is the fraction of good texts. `vote_probs[lf, is_good, vote]`
    sums to one over BAD and GOOD votes; ABSTAIN is uninformative and is fixed at one.
    """

    prior: float
    vote_probs: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, given its vote pattern."""
        log_ratios = np.log(self.vote_probs[:, 1] / self.vote_probs[:, 0])
        votes = _decode_votes(patterns, len(log_ratios))
        total_log_ratio = log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        return sigmoid(total_log_ratio + np.log(self.prior / (1 - self.prior)))

    def accuracies(self) -> np.ndarray:
        """Return each labeling function's estimated accuracy, excluding abstentions."""
        sensitivity = self.vote_probs[:, 1, GOOD]
        specificity = self.vote_probs[:, 0, BAD]
        return self.prior * sensitivity + (1 - self.prior) * specificity


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, n_functions: int
) -> LabelModel:
    """Fit a label model to vote pattern counts by running expectation-maximisation to convergence.

    Texts with at least two BAD votes are initialised as bad. A pseudocount of one correct vote per
    class prevents label switching and keeps the estimates finite on a single-class corpus.
    """
    votes = _decode_votes(patterns, n_functions)
    one_hot_votes = np.stack([votes == BAD, votes == GOOD], axis=2)
    pseudocounts = np.array([[1.0, 0.5], [0.01, 1.0]])
    p_good = ((votes == BAD).sum(axis=1) < 2).astype(np.float64)
    while True:
        weights = np.stack([1 - p_good, p_good]) * counts
        vote_counts = np.einsum("cp,plv->lcv", weights, one_hot_votes) + pseudocounts
        probs = np.ones((n_functions, 2, 3))
        probs[:, :, [BAD, GOOD]] = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        model = LabelModel((weights[1].sum() + 1) / (counts.sum() + 2), probs)
        p_good, prev_p_good = model.posterior(patterns), p_good
        if np.abs(p_good - prev_p_good).max(initial=0) < 1e-7:
            return model
