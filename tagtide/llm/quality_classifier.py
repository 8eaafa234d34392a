"""Weakly supervised quality classifier: a linear model over hashed features.

Labeling functions vote on every document, and a label model estimates their accuracies from those
votes. Its probabilities are the soft labels for a logistic regression over hashed words and word
shapes, which can also learn from features that no labeling function uses.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, xxhash64

from tagtide.llm.batches import (
    chunks,
    lengths_to_offsets,
    splitmix64,
    sum_runs,
    get_chunk_texts,
    with_computed_columns,
)
from tagtide.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    TokenizedBatch,
    fit_label_model,
    sigmoid,
    apply_labeling_functions,
)

FEATURE_BITS = 18
_MAX_LABELLERS = 12
_ROWS_PER_TRAINING_TASK = 2500
_STEPS = 120
_RATE = 8.0
_MOMENTUM = 0.9
_PENALTY = 1e-4


class QualityModel(NamedTuple):
    """A trained classifier. `weights` has one entry per hashed feature, followed by the bias."""

    labellers: tuple[LabelingFunction, ...]
    label_model: LabelModel
    weights: np.ndarray


def train(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_training_rows: int = 20_000,
    text: str = "text",
) -> QualityModel:
    """Fit the label model on all documents, and the classifier on at most `max_training_rows`.

    The label model collects only the count of each vote pattern, at most 3**n rows for n labeling
    functions. The classifier trains on distinct texts sampled by hash. Each task fits one partition
    of the sample, and the weights are averaged. Texts without words are ignored. With no training
    data, the classifier predicts 0.5 for every text.
    """
    labeling_functions = tuple(labeling_functions)
    if not 1 <= len(labeling_functions) <= _MAX_LABELLERS:
        raise ValueError(f"there must be from 1 to {_MAX_LABELLERS} labellers")
    texts = docs.select(col(text).alias("text"))

    def compute_vote_patterns(chunk: pa.StructArray) -> dict:
        return {
            "pattern": apply_labeling_functions(
                TokenizedBatch(get_chunk_texts(chunk)), labeling_functions
            )
        }

    pattern_counts = (
        with_computed_columns(texts, "text", "pattern long", compute_vote_patterns)
        .groupBy("pattern")
        .count()
    )
    patterns, counts = (
        column.to_numpy()
        for column in pattern_counts.toArrow().sort_by("pattern").columns
    )
    label_model = fit_label_model(patterns, counts, len(labeling_functions))

    def train_group(rows: pa.Table) -> pa.Table:
        weights = _train_partition(
            rows.sort_by("mark").select(["text"]), labeling_functions, label_model
        )
        return pa.table(
            {"learner": rows["learner"][:1], "weights": [weights.tobytes()]}
        )

    sample = _sample_texts(texts, int(counts.sum()), max_training_rows)
    weights_df = sample.groupBy("learner").applyInArrow(
        train_group, "learner long, weights binary"
    )
    partition_weights = [
        np.frombuffer(row.weights) for row in sorted(weights_df.collect())
    ]
    weights = (
        np.mean(partition_weights, axis=0)
        if partition_weights
        else np.zeros(2**FEATURE_BITS + 1)
    )
    return QualityModel(labeling_functions, label_model, weights)


def classify(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add `score`, the predicted probability of high quality, and `kept` (score >= `threshold`).

    Also adds `weak_label`, the label model's probability. A null text or one without words scores
    zero and is not kept. A very long text needs a few hundred bytes of task memory per word.
    """
    labeling_functions = model.labellers
    label_model = model.label_model
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def compute_scores(chunk: pa.StructArray) -> dict:
        batch = TokenizedBatch(get_chunk_texts(chunk))
        weights = broadcast_weights.value
        weight_sums = sum_runs(
            weights[_extract_word_features(batch)].sum(axis=0), batch.offsets
        )
        scores = sigmoid(weight_sums / np.maximum(batch.counts, 1) + weights[-1])
        return {
            "score": np.where(batch.counts > 0, scores, 0.0),
            "weak_label": label_model.posterior(
                apply_labeling_functions(batch, labeling_functions)
            ),
        }

    scored = with_computed_columns(
        docs, text, "score double, weak_label double", compute_scores
    )
    return scored.withColumn("kept", col("score") >= threshold)


def _sample_texts(texts: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    n_partitions = max(1, math.ceil(min(n_rows, max_rows) / _ROWS_PER_TRAINING_TASK))
    hash_fraction = shiftrightunsigned("mark", 11) / 2**53
    row_number = F.row_number().over(Window.partitionBy("learner").orderBy("mark"))
    return (
        texts.withColumn("mark", xxhash64("text"))
        .filter((hash_fraction < max_rows / max(n_rows, 1)) & col("text").rlike(r"\S"))
        .dropDuplicates(["mark"])
        .withColumn("learner", pmod("mark", lit(n_partitions)))
        .repartition(n_partitions, "learner")
        .withColumn("place", row_number)
        .filter(col("place") <= max_rows // n_partitions)
        .select("learner", "mark", col("text").cast("binary"))
    )


def _train_partition(
    texts: pa.Table,
    labeling_functions: Sequence[LabelingFunction],
    label_model: LabelModel,
) -> np.ndarray:
    """Fit weights on one partition, converting its texts to sparse features a chunk at a time."""
    sparse_chunks, labels = [], []
    for chunk in chunks(texts.to_struct_array().combine_chunks()):
        batch = TokenizedBatch(get_chunk_texts(chunk))
        row_indices, feature_indices, values = _build_sparse_features(batch)
        sparse_chunks.append(
            (row_indices + sum(map(len, labels)), feature_indices, values)
        )
        labels.append(
            label_model.posterior(apply_labeling_functions(batch, labeling_functions))
        )
    return _fit_logistic_regression(
        *map(np.concatenate, zip(*sparse_chunks, strict=True)), np.concatenate(labels)
    )


def _extract_word_features(batch: TokenizedBatch) -> np.ndarray:
    """Hash three features per word: the word, its first and last byte classes, and repetition."""
    shape = _BYTE_CLASSES[batch.first_bytes] << 8 | _BYTE_CLASSES[batch.last_bytes]
    repeat_flags = batch.repeats(1) + np.uint64(2) * batch.repeats(2)
    hashes = np.stack(
        [batch.hashes, splitmix64(shape), splitmix64(repeat_flags + np.uint64(2**16))]
    )
    return (hashes >> (64 - FEATURE_BITS)).view(np.int64)


def _classify_byte(byte: int) -> int:
    char = chr(byte)
    if byte >= 0x80 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint64)


def _build_sparse_features(
    batch: TokenizedBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO (row, feature, value) arrays of feature counts divided by the row's word count."""
    packed_keys = batch.rows << FEATURE_BITS | _extract_word_features(batch)
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    row_indices = unique_keys >> FEATURE_BITS
    return (
        row_indices,
        unique_keys & (2**FEATURE_BITS - 1),
        counts / batch.counts[row_indices],
    )


def _fit_logistic_regression(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
):
    """Fit a logistic regression to soft labels using gradient descent with momentum."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(labels)))
    weights, velocity = np.zeros((2, 2**FEATURE_BITS + 1))
    for _ in range(_STEPS):
        logits = sum_runs(weights[feature_indices] * values, offsets) + weights[-1]
        errors = (sigmoid(logits) - labels) / len(labels)
        gradient = (
            np.bincount(feature_indices, errors[row_indices] * values, len(weights))
            + _PENALTY * weights
        )
        gradient[-1] = errors.sum()
        velocity = _MOMENTUM * velocity - _RATE * gradient
        weights += velocity
    return weights
