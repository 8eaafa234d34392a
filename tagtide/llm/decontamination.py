"""Detect and remove benchmark text in a training corpus.

The hashes of the benchmark's word windows (n-grams) are broadcast as a bitmap of bounded size. Each
task hashes every window of its documents, probes the bitmap, and verifies each hit by exact match
against a memory-mapped table of the windows, so hash collisions never cause false positives.
Regardless of benchmark size, the corpus is read once and is neither shuffled nor copied.
"""

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    inline,
    lit,
    shiftright,
    shiftrightunsigned,
)

from tagtide.llm.batches import (
    flatten,
    hash_words,
    lengths_to_offsets,
    get_chunk_texts,
    with_computed_columns,
)
from tagtide.llm.columns import null_to_empty, temp_column_name
from tagtide.llm.keyed_tables import get_shard_ids
from tagtide.llm.mapped_tables import (
    RECORDS_SCHEMA,
    MappedTable,
    broadcast_table,
    encode_shard_record,
)
from tagtide.session import (
    BROADCAST_BYTES,
    materialize,
    get_shuffle_partitions,
    temporary_tables,
)

# A word is a run of ASCII letters, digits and non-ASCII characters. A-Z is lower-cased.
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else 0x20 for byte in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_WINDOW = 64
_WINDOWS_PER_SHARD = 2**16
_RANGES_TYPE = "array<struct<start: long, end: long>>"
_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_ranges {_RANGES_TYPE}, item_ids array<string>"
)
_HIT_COLUMNS = ("n_words", "n_hit", "hit_ranges", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text: str = "text",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_ranges` and `item_ids` to every document.

    `benchmark` has columns `item_id` and `text`. Each item is split into sliding windows of
    `window_words` words; a shorter item yields one window, and an item without words yields none.
    A document word is a hit if it falls within any occurrence of a window. `hit_ranges` holds the
    maximal ranges of hit words (zero-based, end exclusive). `item_ids` holds the distinct ids of
    the matched items as sorted strings; a null id becomes the empty string. A null text has no
    words.

    The bitmap is capped at `broadcast_bytes`. A saturated bitmap only means more candidates to
    verify. A very long text needs about 100 bytes of task memory per word.
    """
    spark = docs.sparkSession
    with temporary_tables(spark):
        windows = materialize(_build_benchmark_windows(benchmark, window_words))
        n_windows, widths = windows.agg(F.count("*"), collect_set("width")).first()
        bitmap = spark.sparkContext.broadcast(
            _build_bitmap(windows, n_windows, broadcast_bytes)
        )
        table = broadcast_table(materialize(_build_window_shards(windows, n_windows)))
    return with_computed_columns(
        docs, text, _HITS_SCHEMA, _make_scanner(set(widths), bitmap, table)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = 10,
    text: str = "text",
) -> DataFrame:
    """Remove contaminated "documents" or "spans" from `docs`, as selected by `remove`.

    A span runs from its first hit word to its last; everything else, including nulls, is preserved.
    Words that become adjacent after a span is removed are not rescanned.
    """
    if remove not in ("documents", "spans"):
        raise ValueError('remove must be "documents" or "spans"')
    temp_names = {
        name: temp_column_name()
        for name in docs.columns
        if name.lower() in _HIT_COLUMNS
    }
    scanned = find_contamination(
        docs.withColumnsRenamed(temp_names), benchmark, window_words, text
    )
    if remove == "documents":
        clean = scanned.filter(col("n_hit") == 0)
    else:
        stripped = with_computed_columns(
            scanned,
            text,
            f"{text} binary",
            _make_span_remover(text),
            ranges=scanned.hit_ranges,
        )
        clean = stripped.withColumn(text, col(text).cast("string"))
    return clean.drop(*_HIT_COLUMNS).withColumnsRenamed(
        {v: k for k, v in temp_names.items()}
    )


def _iter_window_hashes(
    hashes: np.ndarray, longest: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width up to `longest` with the rolling hashes of all windows of that width."""
    window_hashes = hashes
    for width in range(1, min(longest, len(hashes)) + 1):
        if width > 1:
            window_hashes = window_hashes[:-1] * _HASH_MULTIPLIER + hashes[width - 1 :]
        yield width, window_hashes


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows as space-joined words, with their widths and hashes."""

    def extract_windows(chunk: pa.StructArray) -> dict:
        return {
            "windows": [
                _extract_item_windows(body, window_words)
                for body in get_chunk_texts(chunk)
            ]
        }

    items = benchmark.select(
        null_to_empty(col("item_id").cast("string")).alias("item_id"), "text"
    )
    schema = "windows array<struct<window: binary, width: int, hash: long>>"
    repartitioned = items.distinct().repartition(
        get_shuffle_partitions(items.sparkSession)
    )
    return with_computed_columns(repartitioned, "text", schema, extract_windows).select(
        "item_id", inline("windows")
    )


def _extract_item_windows(
    text: bytes, window_words: int
) -> list[tuple[bytes, int, int]]:
    words = text.translate(_NORMALISATION_TABLE).split()
    if not words:
        return []
    *_, (width, hashes) = _iter_window_hashes(hash_words(words), window_words)
    windows = {
        b" ".join(words[start : start + width]): window_hash
        for start, window_hash in enumerate(hashes.view(np.int64).tolist())
    }
    return [(window, width, window_hash) for window, window_hash in windows.items()]


def _build_bitmap(windows: DataFrame, n_windows: int, max_bytes: int) -> np.ndarray:
    """Build a bitmap where each hash's high 32 bits select a word and its low 6 the bit to set."""
    n_words = max(min(n_windows * _BITS_PER_WINDOW // 64, max_bytes // 8), 1)
    word_index = shiftright(shiftrightunsigned("hash", 32) * n_words, 32).alias("word")
    nonzero_words = windows.groupBy(word_index).agg(
        expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
    )
    word_indices, bits = nonzero_words.toArrow().columns
    bitmap = np.zeros(n_words, np.int64)
    bitmap[word_indices.to_numpy()] = bits.to_numpy()
    return bitmap.view(np.uint64)


def _build_window_shards(windows: DataFrame, n_windows: int) -> DataFrame:
    """Build lookup shards, each holding sorted hashes, entry offsets, entries and an entry count.

    An entry is a window, a line feed and the id of an item that contains the window.
    """

    def encode_shard(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.drop_null()
        hashes = rows["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        entries = rows["entry"].take(order).to_pylist()
        payload = b"".join(entries)
        padded = np.frombuffer(payload + bytes(-len(payload) % 8), np.uint64)
        offsets = lengths_to_offsets(list(map(len, entries)))
        count = np.array([len(entries)])
        return pa.table(
            encode_shard_record(key[0].as_py(), hashes[order], offsets, padded, count)
        )

    spark = windows.sparkSession
    n_shards = max(math.ceil(n_windows / _WINDOWS_PER_SHARD), 1)
    entries = windows.select(
        shiftright(shiftrightunsigned("hash", 32) * n_shards, 32).alias("shard"),
        "hash",
        concat("window", lit(b"\n"), col("item_id").cast("binary")).alias("entry"),
    )
    all_shards = (
        spark.range(n_shards)
        .toDF("shard")
        .unionByName(entries, allowMissingColumns=True)
    )
    return (
        all_shards.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(encode_shard, RECORDS_SCHEMA)
    )


def _lookup_items_by_window(
    table: MappedTable, hashes: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Return the hashes found in `table` and their item ids by window. `hashes` must be sorted."""
    is_found = np.zeros(len(hashes), bool)
    items_by_window = {}
    for selection, shards in table.locate(hashes):
        words = shards.words
        counts = words[shards.starts + shards.sizes - 1].view(np.int64)
        is_found[selection], positions = shards.search(counts, hashes[selection])
        matches = np.stack([shards.starts, counts, positions], axis=1)[
            is_found[selection]
        ]
        for start, count, first in matches.tolist():
            entries = words[start + 2 * count + 1 :].view(np.uint8)
            pos = first
            while pos < start + count and words[pos] == words[first]:
                entry = entries[words[pos + count] : words[pos + count + 1]].tobytes()
                window, _, item_id = entry.partition(b"\n")
                items_by_window.setdefault(window, []).append(
                    item_id.decode(errors="replace")
                )
                pos += 1
    return hashes[is_found], items_by_window


def _make_scanner(widths: set[int], bitmap: Broadcast, table: MappedTable):
    def scan(chunk: pa.StructArray) -> dict:
        words, offsets = flatten(
            [
                body.translate(_NORMALISATION_TABLE).split()
                for body in get_chunk_texts(chunk)
            ]
        )
        ranges: list[list[tuple[int, int]]] = [[] for _ in range(len(chunk))]
        matched_items: list[dict[bytes, list[str]]] = [{} for _ in ranges]
        for width, hashes in _iter_window_hashes(
            hash_words(words), max(widths, default=0)
        ):
            if width not in widths:
                continue
            bits = bitmap.value[get_shard_ids(hashes, len(bitmap.value))] >> (
                hashes & 63
            )
            starts = np.flatnonzero(bits & 1)
            matched_hashes, items_by_window = _lookup_items_by_window(
                table, np.unique(hashes[starts])
            )
            starts = starts[np.isin(hashes[starts], matched_hashes)]
            rows = np.searchsorted(offsets, starts, side="right") - 1
            within_doc = starts + width <= offsets[rows + 1]
            for start, row in zip(
                starts[within_doc].tolist(), rows[within_doc].tolist()
            ):
                if (
                    window := b" ".join(words[start : start + width])
                ) in items_by_window:
                    start_in_doc = start - int(offsets[row])
                    ranges[row].append((start_in_doc, start_in_doc + width))
                    matched_items[row][window] = items_by_window[window]
        merged = [_merge_ranges(row) for row in ranges]
        return {
            "n_words": np.diff(offsets),
            "n_hit": [sum(end - start for start, end in row) for row in merged],
            "hit_ranges": merged,
            "item_ids": [
                sorted(set().union(*matches.values())) for matches in matched_items
            ],
        }

    return scan


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _make_span_remover(output_col: str):
    def remove_spans(body: bytes | None, ranges: list[dict]) -> bytes | None:
        if not ranges:
            return body
        word_spans = [
            word.span()
            for word in re.finditer(rb"[^ ]+", body.translate(_NORMALISATION_TABLE))
        ]
        bounds = [
            pos
            for r in ranges
            for pos in (word_spans[r["start"]][0], word_spans[r["end"] - 1][1])
        ]
        return b"".join(
            body[a:b] for a, b in zip([0, *bounds[1::2]], [*bounds[::2], len(body)])
        )

    def clean_chunk(chunk: pa.StructArray) -> dict:
        return {
            output_col: list(
                map(
                    remove_spans,
                    chunk.field("text").tolist(),
                    chunk.field("ranges").tolist(),
                )
            )
        }

    return clean_chunk
