"""Helpers for vectorised text processing over size-bounded chunks of Arrow rows."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tagtide.llm.columns import temp_column_name

CHUNK_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64

ChunkFunction = Callable[[pa.StructArray], dict[str, Sequence]]


def chunks(
    rows: pa.StructArray, n_bytes: int = CHUNK_BYTES
) -> Iterator[pa.StructArray]:
    """Yield slices with roughly `n_bytes` of `text` each. An oversized text is never split."""
    if len(rows):
        sizes = (
            pc.binary_length(rows.field("text")).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // n_bytes)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(rows)]):
            yield rows.slice(start, end - start)


def with_computed_columns(
    rows: DataFrame,
    text: Column | str,
    schema: str,
    compute: ChunkFunction,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each chunk of rows in an Arrow UDF.

    Each chunk has a `text` field of UTF-8 bytes, plus one field for each of `inputs`.
    No other column is transferred out of the JVM.
    """
    result_type = DataType.fromDDL(f"struct<{schema}>")
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chain.from_iterable(map(chunks, batches)):
            outputs = compute(chunk)
            yield pa.StructArray.from_arrays(
                [_to_arrow_array(outputs[field.name], field.type) for field in fields],
                fields=fields,
            )

    text = col(text) if isinstance(text, str) else text
    input_struct = struct(
        text.cast("binary").alias("text"),
        *(value.alias(name) for name, value in inputs.items()),
    )
    temp_col = temp_column_name()
    # The UDF is deterministic, but marking it otherwise stops Spark re-evaluating it for filters.
    compute_udf = arrow_udf(process_batches, result_type).asNondeterministic()
    return (
        rows.withColumn(temp_col, compute_udf(input_struct))
        .withColumns({name: col(temp_col)[name] for name in result_type.names})
        .drop(temp_col)
    )


def _to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def get_chunk_texts(chunk: pa.StructArray) -> list[bytes]:
    """Return a chunk's texts, replacing nulls with empty bytes."""
    return chunk.field("text").fill_null(b"").to_pylist()


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(word_lists: list[list[bytes]]) -> tuple[list[bytes], np.ndarray]:
    """Flatten per-text word lists, returning the combined list and each text's offsets into it."""
    return list(chain.from_iterable(word_lists)), lengths_to_offsets(
        [len(words) for words in word_lists]
    )


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of `values` as int64 or float64. Empty runs sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that mixes every input bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
