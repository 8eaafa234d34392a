"""Large tables keyed by 64-bit hashes, shuffled as packed arrays and reduced per shard.

Counting n-grams produces about one record per word in the corpus. As Spark rows, these would be
several times larger than the corpus, so tasks pre-aggregate them and shuffle them as arrays.

A shard is a key range that fits in a task's memory. The number of shuffle partitions (lanes) is
capped so that the packed arrays stay large regardless of the shard count. A partition that
contains several shards is split by the task that receives it.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from tagtide.llm.batches import find_run_starts

MAX_LANES = 2**13


def get_shard_ids(keys: np.ndarray, n_shards: int | np.ndarray) -> np.ndarray:
    """Range-partition keys into shards, so sorted keys produce sorted shard ids."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def packed_schema(*names: str) -> str:
    return ", ".join(["shard long", *(f"{name} binary" for name in names)])


def pack_shards(shards: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Pack arrays of 8-byte values into binary columns, with one row per run of equal `shards`."""
    starts = find_run_starts(shards)
    offsets = pa.py_buffer((np.append(starts, len(shards)) * 8).astype(np.int32))
    columns = {
        name: pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
        )
        for name, values in arrays.items()
    }
    return pa.record_batch({"shard": shards[starts], **columns})


def unpack_column(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), np.uint64)


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, an index of each in `keys`, and each array's sums by key."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    key_idx = order[starts]
    return (
        keys[key_idx],
        key_idx,
        *(np.add.reduceat(array[order], starts) for array in values),
    )


class Exchange(NamedTuple):
    n_shards: int
    shards_per_lane: int

    def lane_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the first shard id of each key's partition, used for map-side packing."""
        return (
            get_shard_ids(keys, self.n_shards)
            // self.shards_per_lane
            * self.shards_per_lane
        )

    def reduce(
        self, packed: DataFrame, schema: str, reducer: Callable[..., pa.RecordBatch]
    ) -> DataFrame:
        """Shuffle `packed` and call `reducer(shard, **arrays)` once per shard, even if empty."""
        names = packed.columns[1:]

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, shard_batches in groupby(
                _split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
            ):
                table = pa.Table.from_batches(shard_batches)
                yield reducer(
                    shard, **{name: unpack_column(table[name]) for name in names}
                )

        all_shards = packed.sparkSession.range(self.n_shards).toDF("shard")
        partition_id = floor(col("shard") / self.shards_per_lane).cast("int")
        n_partitions = -(-self.n_shards // self.shards_per_lane)
        shuffled = all_shards.unionByName(
            packed, allowMissingColumns=True
        ).repartitionById(n_partitions, partition_id)
        if self.shards_per_lane > 1:
            shuffled = shuffled.mapInArrow(
                self._split, shuffled.schema
            ).sortWithinPartitions("shard")
        return shuffled.mapInArrow(reduce_partition, schema)

    def _split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repack a partition's arrays by shard, keeping the placeholder rows for empty shards."""
        for batch in batches:
            arrays = {
                name: unpack_column(batch[name]) for name in batch.schema.names[1:]
            }
            shards = get_shard_ids(arrays["keys"], self.n_shards)
            order = np.argsort(shards)
            sorted_arrays = {name: values[order] for name, values in arrays.items()}
            yield pack_shards(shards[order], **sorted_arrays).cast(batch.schema)
            yield batch.filter(batch["keys"].is_null())


def plan_exchange(n_shards: int) -> Exchange:
    return Exchange(n_shards, -(-n_shards // MAX_LANES))


def _split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            [*find_run_starts(batch["shard"].to_numpy()), len(batch)]
        ):
            yield batch.slice(start, end - start)
