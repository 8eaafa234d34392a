"""Broadcast a lookup table that may exceed driver memory as flat files that workers memory-map.

Tasks write the shards to the shared directory. On a mounted file system, workers map the files in
place; otherwise Spark downloads them once to each executor's disk. No process holds the table on
its heap, and all workers on a machine share one copy in the page cache, which the OS can evict.
Table size is limited only by executor disk space, and lookups are fast while it fits in that cache.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length

from tagtide.llm.batches import find_run_starts
from tagtide.llm.keyed_tables import get_shard_ids
from tagtide.session import new_scratch_path

RECORDS_SCHEMA = "shard long, record binary"
FILE_BYTES = 2**28
MOUNTED_SCHEMES = ("file",)


class ShardView(NamedTuple):
    """A file's 8-byte `words`, with the offset and size of the shard for each lookup key."""

    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def search(
        self, counts: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search shards that start with `counts` sorted keys; return (found, offsets)."""
        low, high = self.starts, self.starts + counts
        for _ in range(int(counts.max()).bit_length()):
            mid = (low + high) >> 1
            below_key = (self.words[mid] < keys) & (low < high)
            low = np.where(below_key, mid + 1, low)
            high = np.where(below_key, high, mid)
        return (low < self.starts + counts) & (self.words[low] == keys), low


class MappedTable:
    """A lightweight handle that is serialized with each task and memory-maps files on demand."""

    def __init__(self, files: Sequence[str], n_shards: int, mounted: bool) -> None:
        self.files = files
        self.n_shards = n_shards
        self.mounted = mounted
        self._mapped: dict[int, ShardView] = {}

    def locate(self, keys: np.ndarray) -> Iterator[tuple[slice, ShardView]]:
        """Split the sorted `keys` by file, and yield each slice with a view of its shards."""
        shard_ids = get_shard_ids(keys, self.n_shards)
        file_ids = shard_ids * len(self.files) // self.n_shards
        for start, end in pairwise([*find_run_starts(file_ids), len(keys)]):
            file_id = int(file_ids[start])
            if file_id not in self._mapped:
                self._mapped[file_id] = self._map(self.files[file_id])
            words, starts, sizes = self._mapped[file_id]
            local_ids = shard_ids[start:end] - math.ceil(
                file_id * self.n_shards / len(self.files)
            )
            yield slice(start, end), ShardView(
                words, starts[local_ids], sizes[local_ids]
            )

    def lookup(
        self, reader: Callable[[ShardView, np.ndarray], np.ndarray], keys: np.ndarray
    ):
        """Look up the numeric value of each of the sorted `keys` using `reader`."""
        values = np.zeros(len(keys))
        for key_slice, shards in self.locate(keys):
            values[key_slice] = reader(shards, keys[key_slice])
        return values

    def _map(self, uri: str) -> ShardView:
        path = unquote(urlparse(uri).path)
        local_path = path if self.mounted else SparkFiles.get(path.rpartition("/")[2])
        words = np.asarray(np.memmap(local_path, np.uint64, "r"))
        starts = [1]
        while (next_start := starts[-1] + int(words[starts[-1] - 1]) + 2) < len(words):
            starts.append(next_start)
        return ShardView(
            words, np.array(starts), words[np.array(starts) - 1].view(np.int64)
        )


def encode_shard_record(
    shard: int, *arrays: np.ndarray, **totals: int
) -> pa.RecordBatch:
    """Encode a shard as one RECORDS_SCHEMA row, with extra columns for `totals`.

    The record consists of a word count, the arrays of 8-byte words, and seven padding bytes. The
    newline appended by Spark's text writer completes the last word, keeping records aligned.
    """
    size = np.array([sum(map(len, arrays))], np.uint64)
    record = b"".join([*(array.tobytes() for array in (size, *arrays)), bytes(7)])
    int_totals = {name: int(total) for name, total in totals.items()}
    return pa.RecordBatch.from_pylist(
        [{"shard": shard, "record": record, **int_totals}]
    )


def decode_shard_record(record: pa.BinaryScalar) -> np.ndarray:
    """Return the record's arrays as one concatenated array."""
    return np.frombuffer(record.as_py()[8:-7], np.uint64)


def broadcast_table(records: DataFrame) -> MappedTable:
    """Broadcast materialized RECORDS_SCHEMA rows: one per shard, numbered from zero."""
    spark = records.sparkSession
    scratch_dir = new_scratch_path(records.sparkSession)
    n_shards, n_bytes = records.agg(count("*"), F.sum(length("record"))).first()
    n_files = min(math.ceil(n_bytes / FILE_BYTES), n_shards)
    file_id = expr(f"int(shard * {n_files} div {n_shards})")
    sorted_df = records.repartitionById(n_files, file_id).sortWithinPartitions("shard")
    sorted_df.select(col("record").cast("string")).write.text(
        scratch_dir, compression="none"
    )
    files = sorted(
        spark.read.text(scratch_dir).inputFiles(), key=lambda name: (len(name), name)
    )
    mounted = urlparse(files[0]).scheme in MOUNTED_SCHEMES
    if not mounted:
        for uri in files:
            spark.sparkContext.addFile(uri)
    return MappedTable(files, n_shards, mounted)


def read_exact(shards: ShardView, keys: np.ndarray) -> np.ndarray:
    """Look up `keys` in shards of sorted keys followed by their values. Missing keys return 0."""
    counts = shards.sizes // 2
    found, offsets = shards.search(counts, keys)
    return np.where(found, shards.words[offsets + counts], 0)
