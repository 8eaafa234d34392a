"""Training and scoring for an n-gram language model stored in a log-frequency Bloom filter.

Smoothing uses interpolated absolute discounting with a discount of one. For each distinct successor
of a context, one count is redistributed to the lower-order model:

    P(word | context) = (count - 1 + followers * P(word | shorter context)) / total

The filter stores each n-gram's discounted count and, for each context, the sum of those counts and
its number of distinct successors (`followers`). A singleton n-gram counts as a successor but needs
no entry of its own, so n-grams seen only once do not inflate the score of their training text.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
Words and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, struct

from tagtide.llm.batches import (
    chunks,
    flatten,
    hash_words,
    lengths_to_offsets,
    splitmix64,
    sum_runs,
    get_chunk_texts,
    with_computed_columns,
)
from tagtide.llm.keyed_tables import (
    Exchange,
    pack_shards,
    packed_schema,
    plan_exchange,
    sum_by_key,
)
from tagtide.llm.log_bloom import build_filter, probe_filter
from tagtide.llm.mapped_tables import (
    RECORDS_SCHEMA,
    MappedTable,
    broadcast_table,
    read_exact,
    decode_shard_record,
    encode_shard_record,
)
from tagtide.session import materialize, get_shuffle_partitions

# Maps keys in ascending order to their counts, returning zero for unknown keys.
CountLookup = Callable[[np.ndarray], np.ndarray]

_TEXT_BYTES_PER_SHARD = 2**23
_TOKENS_PER_BLOCK = 2**20
# Words never contain whitespace, so this cannot collide with one.
_END_TOKEN = b"\n"
_EMPTY_CONTEXT_KEY = np.uint64(0x6A09E667F3BCC908)
_START_TOKEN_HASH = np.uint64(0xBB67AE8584CAA73B)
# Successor counts use the context key with its lowest bit flipped, so both are in the same shard.
_SUCCESSOR_KEY_SALT = np.uint64(1)


class LanguageModel(NamedTuple):
    """A trained model. `counts` is the Bloom filter; `vocabulary` holds exact token counts."""

    order: int
    n_tokens: int
    n_distinct: int
    vocabulary: MappedTable
    counts: MappedTable


def train(docs: DataFrame, order: int = 2, text: str = "text") -> LanguageModel:
    """Count all n-grams of up to `order` tokens and broadcast the resulting Bloom filter.

    Null texts are treated as empty and contribute one end token. Rows are not deduplicated. The
    filter is sized by entry count, so its error rate is independent of the corpus. N-grams are
    pre-aggregated within tasks and partitioned by their own hash to avoid skew on frequent contexts.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select(struct(col(text).cast("binary").alias("text")))
    n_bytes = docs.agg(F.sum(octet_length(text)) + count("*")).first()[0] or 0
    n_shards = math.ceil(n_bytes * max(1, order - 1) / _TEXT_BYTES_PER_SHARD)
    exchange = plan_exchange(max(n_shards, get_shuffle_partitions(docs.sparkSession)))
    vocabulary = materialize(_count_words(texts, exchange))
    n_tokens, n_distinct = vocabulary.agg(
        F.sum("n_tokens"), F.sum("n_distinct")
    ).first()
    counts = broadcast_table(
        materialize(_build_filter_shards(texts, vocabulary, order, exchange))
    )
    return LanguageModel(
        order, n_tokens, n_distinct, broadcast_table(vocabulary), counts
    )


def with_score(
    docs: DataFrame, model: LanguageModel, baseline: bool = False, text: str = "text"
) -> DataFrame:
    """Add `n_tokens` and `score`, the log10 probability of the whole text under the model.

    Out-of-vocabulary words share one extra vocabulary entry. Null texts are scored as empty. A
    model trained on an empty corpus scores every text as zero. Texts are never shuffled,
    regardless of model size. A very long text needs about 200 bytes of task memory per word.

    `baseline` adds `n_known`, the number of in-vocabulary tokens, and `base_score`, the log10
    probability under a unigram model with exact counts and add-0.5 smoothing.
    """
    uniform_prob = 1 / (model.n_distinct + 1)
    smoothed_total = model.n_tokens + 0.5 * (model.n_distinct + 1)

    def score_chunk(chunk: pa.StructArray) -> dict:
        tokens, offsets = _tokenise(get_chunk_texts(chunk))
        lookup = partial(model.counts.lookup, probe_filter)
        token_probs = _compute_token_probabilities(
            tokens, offsets, model.order, uniform_prob, lookup
        )
        columns = {
            "n_tokens": np.diff(offsets),
            "score": sum_runs(np.log10(token_probs), offsets),
        }
        if baseline:
            unique_tokens, token_idx = np.unique(tokens, return_inverse=True)
            counts = model.vocabulary.lookup(read_exact, unique_tokens)
            columns["n_known"] = sum_runs((counts > 0)[token_idx], offsets)
            columns["base_score"] = sum_runs(
                np.log10((counts + 0.5) / smoothed_total)[token_idx], offsets
            )
        return columns

    schema = (
        "n_tokens long, score double" + ", n_known long, base_score double" * baseline
    )
    return with_computed_columns(docs, text, schema, score_chunk)


def _compute_token_probabilities(
    tokens: np.ndarray,
    offsets: np.ndarray,
    order: int,
    uniform_prob: float,
    lookup: CountLookup,
) -> np.ndarray:
    """Compute each token's conditional probability, interpolating from the lowest order up."""
    token_probs = np.full(len(tokens), uniform_prob)
    for contexts, ngrams in _iter_ngram_keys(tokens, offsets, order):
        contexts, context_idx = np.unique(contexts, return_inverse=True)
        ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
        context_counts = lookup(contexts)[context_idx]
        discount_mass = np.maximum(lookup(contexts ^ _SUCCESSOR_KEY_SALT), 1)[
            context_idx
        ]
        # An n-gram's count cannot exceed its context's, so capping it removes many false positives.
        ngram_counts = np.minimum(lookup(ngrams)[ngram_idx], context_counts)
        token_probs = (ngram_counts + discount_mass * token_probs) / (
            context_counts + discount_mass
        )
    return token_probs


def _tokenise(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = flatten([[*text.lower().split(), _END_TOKEN] for text in texts])
    return hash_words(words), offsets


def _iter_ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple]:
    """Yield the context and n-gram keys of all tokens, for each length from 1 to `order`."""
    ngrams = tokens
    yield np.full(len(tokens), _EMPTY_CONTEXT_KEY), ngrams
    for length in range(2, order + 1):
        prev_ngrams = np.roll(ngrams, 1)
        prev_ngrams[offsets[:-1]] = _START_TOKEN_HASH
        contexts = splitmix64(prev_ngrams + np.uint64(length))
        ngrams = splitmix64(contexts ^ tokens)
        yield contexts, ngrams


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield tokens and text offsets in large blocks to improve map-side aggregation."""
    tokens, lengths = [], []
    for chunk in chain.from_iterable(chunks(batch.column(0)) for batch in batches):
        hashes, offsets = _tokenise(get_chunk_texts(chunk))
        tokens.append(hashes)
        lengths.append(np.diff(offsets))
        if sum(map(len, tokens)) >= _TOKENS_PER_BLOCK:
            yield np.concatenate(tokens), lengths_to_offsets(np.concatenate(lengths))
            tokens, lengths = [], []
    if tokens:
        yield np.concatenate(tokens), lengths_to_offsets(np.concatenate(lengths))


def _count_words(texts: DataFrame, exchange: Exchange) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _iter_token_blocks(batches):
            keys, counts = np.unique(tokens, return_counts=True)
            yield pack_shards(exchange.lane_of(keys), keys=keys, counts=counts)

    def merge_counts(
        shard: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        keys, _, counts = sum_by_key(keys, counts)
        return encode_shard_record(
            shard, keys, counts, n_tokens=counts.sum(), n_distinct=len(keys)
        )

    partial_counts = texts.mapInArrow(count_tokens, packed_schema("keys", "counts"))
    return exchange.reduce(
        partial_counts,
        f"{RECORDS_SCHEMA}, n_tokens long, n_distinct long",
        merge_counts,
    )


def _build_filter_shards(
    texts: DataFrame, vocabulary: DataFrame, order: int, exchange: Exchange
) -> DataFrame:
    """Build the Bloom filter shards that store discounted n-gram and context counts."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, offsets in _iter_token_blocks(batches):
            for contexts, ngrams in islice(
                _iter_ngram_keys(tokens, offsets, order), 1, None
            ):
                keys, key_idx, counts = sum_by_key(
                    ngrams, np.ones(len(ngrams), np.int64)
                )
                partition_keys = exchange.lane_of(keys)
                contexts = contexts[key_idx]
                # Sort equal contexts together so that they compress well.
                sort_idx = np.argsort(
                    partition_keys.view(np.uint64) << 32 | contexts >> 32
                )
                yield pack_shards(
                    partition_keys[sort_idx],
                    keys=keys[sort_idx],
                    counts=counts[sort_idx],
                    contexts=contexts[sort_idx],
                )

    def pack_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in chain.from_iterable(batch["record"] for batch in batches):
            keys, counts = np.split(decode_shard_record(record), 2)
            contexts = np.full(len(keys), _EMPTY_CONTEXT_KEY)
            yield pack_shards(
                exchange.lane_of(keys), keys=keys, counts=counts, contexts=contexts
            )

    def discount_counts(
        _: int, keys: np.ndarray, counts: np.ndarray, contexts: np.ndarray
    ):
        keys, key_idx, counts = sum_by_key(keys, counts)
        contexts, _, discounted, followers = sum_by_key(
            contexts[key_idx], counts - 1, np.ones_like(counts)
        )
        is_repeated = counts > 1
        keys = np.concatenate([keys[is_repeated], contexts])
        discounted = np.concatenate([counts[is_repeated] - 1, discounted])
        followers = np.concatenate([np.zeros(is_repeated.sum(), np.uint64), followers])
        return pack_shards(
            exchange.lane_of(keys), keys=keys, kept=discounted, followers=followers
        )

    def build_shard(
        shard: int, keys: np.ndarray, kept: np.ndarray, followers: np.ndarray
    ):
        keys, _, kept, followers = sum_by_key(keys, kept, followers)
        # A context whose discounted count (`kept`) is zero is treated as unseen.
        has_count = kept > 0
        is_context = (kept > 0) & (followers > 0)
        keys = np.concatenate([keys[has_count], keys[is_context] ^ _SUCCESSOR_KEY_SALT])
        counts = np.concatenate([kept[has_count], followers[is_context]])
        return encode_shard_record(shard, build_filter(keys, counts))

    schema = packed_schema("keys", "counts", "contexts")
    ngrams = vocabulary.mapInArrow(pack_unigrams, schema).union(
        texts.mapInArrow(count_ngrams, schema)
    )
    entries = exchange.reduce(
        ngrams, packed_schema("keys", "kept", "followers"), discount_counts
    )
    return exchange.reduce(entries, RECORDS_SCHEMA, build_shard)
