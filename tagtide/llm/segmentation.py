"""SentencePiece encoding with sampled segmentations, and decoding.

Training on several segmentations of a text makes a model robust to tokenization (subword
regularization; Kudo, 2018). Sampling without replacement avoids repeating a segmentation across
epochs, and inclusion probabilities allow unbiased estimates. Encoding needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline, lit, xxhash64

from tagtide.llm.batches import (
    chunks,
    lengths_to_offsets,
    get_chunk_texts,
    with_computed_columns,
)
from tagtide.llm.columns import temp_column_name
from tagtide.llm.gumbel_search import GumbelSearch, log_inclusion
from tagtide.llm.lattice import Vocabulary, parse_vocabulary

# Bytes of text per search batch. A search uses many times its input size in memory.
_SEARCH_CHUNK_BYTES = 2**18
_SAMPLE_SCHEMA = "rank: int, ids: array<int>, log_prob: double, log_inclusion: double, restores: boolean"


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a `.model` file on the driver. The file size bounds the size of the broadcast."""
    return parse_vocabulary(Path(model_path).read_bytes())


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    k: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Replace `text` with up to `k` distinct segmentations of the whole text, one per row.

    - `rank`: 1-based sampling order. `ids`: the piece ids.
    - `log_prob`: natural log of the segmentation's probability, normalized over all segmentations
      of the text. Each is weighted by the product of its piece probabilities raised to `alpha`.
    - `log_inclusion`: natural log of its inclusion probability, given the top excluded Gumbel key.
      Weighting by exp(log_prob - log_inclusion) gives unbiased estimates of expectations.
    - `restores`: whether decoding `ids` reproduces the text.

    Sampling depends only on `seed`, `keys` and the text, so task retries and duplicate rows get the
    same result; null keys are allowed. A text with fewer than `k` segmentations returns all of
    them, with inclusion probability 1. An empty text produces one row with empty `ids`, and a null
    text one row with null `ids`. Texts are not normalized: a space is prepended, and
    out-of-vocabulary characters fall back to byte pieces.

    A very long text needs about 60 times its size in task memory. Runtime is linear, with or
    without spaces, but much higher per byte in long runs where a piece crosses every position, such
    as a single repeated letter.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary._asdict())

    def compute_samples(chunk: pa.StructArray) -> dict:
        vocab = Vocabulary(**broadcast_vocab.value)
        subchunks = chunks(chunk, _SEARCH_CHUNK_BYTES)
        return {
            samples_col: pa.concat_arrays(
                [_sample_chunk(subchunk, vocab, k, alpha) for subchunk in subchunks]
            )
        }

    samples_col = temp_column_name()
    schema = f"{samples_col} array<struct<{_SAMPLE_SCHEMA}>>"
    sampled = with_computed_columns(
        docs, text, schema, compute_samples, seed=xxhash64(lit(seed), *keys)
    )
    field_names = ("rank", "ids", "log_prob", "log_inclusion", "restores")
    return (
        sampled.drop(text, *field_names)
        .select("*", inline(samples_col))
        .drop(samples_col)
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text, skipping null, control and unknown ids. Null arrays stay null."""
    pieces = vocabulary.pieces

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            flat_ids = np.where(
                (flat_ids >= 0) & (flat_ids < len(pieces)), flat_ids, len(pieces)
            )
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            decoded = _decode_pieces(
                pa.concat_arrays([pieces, pa.array([b""])]), flat_ids, offsets
            )
            texts = [text.removeprefix(b" ") for text in decoded.to_pylist()]
            yield pa.array(texts, pa.binary(), mask=id_lists.is_null().to_numpy(False))

    return decode_batches(ids).cast("string")


def _decode_pieces(
    pieces: pa.BinaryArray, ids: np.ndarray, offsets: np.ndarray
) -> pa.BinaryArray:
    """Concatenate the pieces for each slice of `ids` delimited by `offsets`."""
    _, piece_offsets, data = pieces.take(ids).buffers()
    text_offsets = np.frombuffer(piece_offsets, np.int32, len(ids) + 1)[offsets]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(text_offsets), data]
    )


def _sample_chunk(
    chunk: pa.StructArray, vocabulary: Vocabulary, k: int, alpha: float
) -> pa.Array:
    raw_texts = get_chunk_texts(chunk)
    nonempty_rows = np.flatnonzero([bool(text) for text in raw_texts])
    empty_rows = np.delete(np.arange(len(raw_texts)), nonempty_rows)
    empty_ids = [
        None if is_null else []
        for is_null in chunk.field("text").take(empty_rows).is_null().tolist()
    ]
    zero_log_probs = np.zeros(len(empty_rows))
    row_indices = [empty_rows]
    record_arrays = [
        _build_sample_records(
            0,
            pa.array(empty_ids, pa.list_(pa.int32())),
            zero_log_probs,
            zero_log_probs,
            zero_log_probs == 0,
        )
    ]
    if len(nonempty_rows):
        texts = [b" " + raw_texts[row] for row in nonempty_rows]
        seeds = chunk.field("seed").to_numpy().view(np.uint64)[nonempty_rows]
        search = GumbelSearch(texts, seeds, vocabulary, alpha)
        originals = pa.array(texts, pa.binary())
        for rank, sample in enumerate(list(search.run(k))):
            decoded = _decode_pieces(vocabulary.pieces, sample.ids, sample.offsets)
            ids = pa.ListArray.from_arrays(sample.offsets.astype(np.int32), sample.ids)
            inclusion_log_probs = log_inclusion(
                sample.log_prob, search.threshold[sample.rows]
            )
            round_trips = pc.equal(decoded, originals.take(sample.rows))
            row_indices.append(nonempty_rows[sample.rows])
            record_arrays.append(
                _build_sample_records(
                    rank, ids, sample.log_prob, inclusion_log_probs, round_trips
                )
            )
    row_indices = np.concatenate(row_indices)
    records = pa.concat_arrays(record_arrays).take(
        np.argsort(row_indices, kind="stable")
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices)).astype(np.int32), records
    )


def _build_sample_records(
    rank: int, ids: pa.Array, *metrics: Sequence
) -> pa.StructArray:
    ranks = np.full(len(ids), rank + 1, np.int32)
    field_names = ["rank", "ids", "log_prob", "log_inclusion", "restores"]
    return pa.StructArray.from_arrays([ranks, ids, *metrics], field_names)
