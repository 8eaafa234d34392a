"""Size-balanced sharding using histogram sort (Kale and Krishnan, 1993).

Rows are ordered by a hash of their key, which also randomises the corpus order. Each scan computes
the exact byte and row counts below a set of candidate boundaries (probes). If no probe is close
enough to a target boundary, the interval containing it is subdivided. The rows are then shuffled
once. No sampling is used, so the shard sizes are known before the shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from tagtide.llm.columns import null_to_empty, temp_column_name
from tagtide.session import materialize, get_shuffle_partitions

ROW_OVERHEAD_BYTES = 16
_KEY_BITS, _TIE_BITS = 62, 16
_PROBES_PER_GAP = 32
_CELL_TOLERANCE = 0.25


class Histogram(NamedTuple):
    """Ascending probe keys with the exact cumulative byte and row counts strictly below each."""

    probes: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray


def estimate_row_size(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length (zero if null) plus a fixed per-row overhead."""
    return octet_length(null_to_empty(text)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    keys: Sequence[str] = ("doc_id",),
    tolerance: float = 0.001,
    cell_bytes: int = 2**27,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's consecutive index within that shard.

    Each boundary is within `tolerance` times the mean shard size of its ideal position, or at the
    nearest edge of the row spanning that position. A null or negative `size` counts as zero. Shards
    may be empty if there are fewer rows than shards.

    Assignment depends only on `keys`, except that ties (including null keys) are broken by input
    position, so even a hot key holding a third of all rows is split evenly. This requires
    materializing the input once. Each shard is shuffled as cells of about `cell_bytes`, with
    starting slots taken from the histogram, so no task has to sort a whole shard.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sort_col = temp_column_name()
    size_col = temp_column_name()
    cell_col = temp_column_name()
    key_hash = shiftrightunsigned(xxhash64(*keys), 64 - _KEY_BITS + _TIE_BITS)
    tiebreaker = shiftrightunsigned(
        xxhash64(monotonically_increasing_id()), 64 - _TIE_BITS
    )
    keyed_df = materialize(
        df.withColumns(
            {
                sort_col: shiftleft(key_hash, _TIE_BITS) + tiebreaker,
                size_col: greatest(size.cast("long"), lit(0)),
            }
        )
    )
    sizes_df = keyed_df.select(sort_col, size_col).toDF("key", "size")
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    n_cells = max(
        math.ceil(total_bytes / cell_bytes), get_shuffle_partitions(df.sparkSession)
    )
    cells_per_shard = math.ceil(n_cells / n_shards)
    cells = np.arange(n_shards * cells_per_shard)
    tolerances = (
        np.where(cells % cells_per_shard, _CELL_TOLERANCE / cells_per_shard, tolerance)
        * total_bytes
        / n_shards
    )
    splitters, rows_below = find_splitters(
        sizes_df, cells * (total_bytes / len(cells)), tolerances
    )
    first_slots = rows_below - rows_below[cells - cells % cells_per_shard]
    broadcast_bounds = df.sparkSession.sparkContext.broadcast((splitters, first_slots))

    @arrow_udf("struct<cell: long, first_slot: long>")
    def find_cell(sort_keys: pa.Array) -> pa.Array:
        splitters, first_slots = broadcast_bounds.value
        cell = np.searchsorted(splitters, sort_keys.to_numpy(), side="right") - 1
        return pa.StructArray.from_arrays(
            [cell, first_slots[cell]], ["cell", "first_slot"]
        )

    cell = col(cell_col)["cell"]
    rank = row_number().over(Window.partitionBy(cell).orderBy(sort_col))
    return (
        keyed_df.withColumn(cell_col, find_cell(sort_col))
        .withColumn("slot", col(cell_col)["first_slot"] + rank - 1)
        .withColumn("shard", floor(cell / cells_per_shard).cast("int"))
        .drop(sort_col, size_col, cell_col)
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, text: str = "text") -> None:
    """Write `shard=N` Parquet partitions balanced by text size. `path` must not already exist."""
    assign_shards(docs, n_shards, estimate_row_size(text)).write.partitionBy(
        "shard"
    ).parquet(path)


def find_splitters(
    sizes_df: DataFrame, targets: np.ndarray, tolerances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending split keys near the `targets` byte offsets, and the row count below each.

    A target is resolved when a probe is within its tolerance, or when the interval containing it
    cannot be subdivided. Each iteration narrows the unresolved intervals, so the loop terminates.
    The row counts are exact.
    """
    indices = np.arange(1, len(targets) + _PROBES_PER_GAP, dtype=np.int64)
    probes = np.concatenate(
        [[0], indices * (2**_KEY_BITS // (len(indices) + 1)), [2**_KEY_BITS]]
    )
    while True:
        histogram = _compute_histogram(sizes_df, probes)
        upper = np.searchsorted(histogram.bytes_below, targets).clip(1, len(probes) - 1)
        lower_error = targets - histogram.bytes_below[upper - 1]
        upper_error = histogram.bytes_below[upper] - targets
        is_splittable = (np.diff(histogram.rows_below) > 1) & (np.diff(probes) > 1)
        unresolved = np.unique(
            upper[
                (np.minimum(lower_error, upper_error) > tolerances)
                & is_splittable[upper - 1]
            ]
        )
        if not len(unresolved):
            nearest = np.where(lower_error <= upper_error, upper - 1, upper)
            return probes[nearest], histogram.rows_below[nearest]
        low = probes[unresolved - 1, None]
        high = probes[unresolved, None]
        step = np.maximum((high - low) // _PROBES_PER_GAP, 1)
        new_probes = np.minimum(low + step * np.arange(1, _PROBES_PER_GAP), high)
        next_probes = [
            probes[[0, -1]],
            probes[upper - 1],
            probes[upper],
            new_probes.ravel(),
        ]
        probes = np.unique(np.concatenate(next_probes))


def _compute_histogram(sizes_df: DataFrame, probes: np.ndarray) -> Histogram:
    """Compute the histogram in one scan of two columns, collecting at most one row per probe."""
    broadcast_probes = sizes_df.sparkSession.sparkContext.broadcast(probes)

    @arrow_udf("long")
    def find_next_probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for keys in batches:
            yield pa.array(
                np.searchsorted(broadcast_probes.value, keys.to_numpy(), side="right")
            )

    buckets_df = sizes_df.groupBy(find_next_probe("key").alias("probe")).agg(
        F.sum("size"), count("*")
    )
    probe_indices, *totals = (
        column.to_numpy() for column in buckets_df.toArrow().columns
    )
    broadcast_probes.unpersist()
    counts = np.zeros((2, len(probes)), np.int64)
    counts[:, probe_indices] = totals
    return Histogram(probes, *counts.cumsum(axis=1))
