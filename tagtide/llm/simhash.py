"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64

from tagtide.llm.batches import get_chunk_texts, with_computed_columns
from tagtide.llm.columns import temp_column_name
from tagtide.llm.components import connected_components
from tagtide.llm.gray_index import find_hamming_edges
from tagtide.session import broadcast_if_small, materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add `fingerprint`, a long with the bits that are set in over half of the shingle hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Shingles are hashed with XXH64
    and weighted by frequency. A text shorter than `shingle_words` forms a single shingle; a null
    or blank text has fingerprint zero. Very long texts use about 70 bytes of task memory per
    word.
    """

    def compute_fingerprints(chunk: pa.StructArray) -> dict:
        return {
            "fingerprint": [
                _compute_fingerprint(doc_text, shingle_words)
                for doc_text in get_chunk_texts(chunk)
            ]
        }

    return with_computed_columns(docs, text, "fingerprint long", compute_fingerprints)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    if not width:
        return 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    n_shingles = len(words) - width + 1
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", n_shingles
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id` (the smallest key in its group).

    Groups are the connected components of rows whose fingerprints are within Hamming distance
    `max_distance`. Sharing a key does not connect two rows. Null keys are ignored when choosing
    `component_id`, which is null only if every key in the group is null. Blank texts form one
    group. Each distinct fingerprint is indexed once, so exact duplicates only add scan cost.
    """
    fingerprints_df = with_fingerprint(
        docs.select(col(key).alias("id"), text), shingle_words, text
    )
    groups_df = _with_group_roots(
        materialize(fingerprints_df.select("id", "fingerprint")), max_distance
    )
    component_ids_df = materialize(
        groups_df.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    return groups_df.join(component_ids_df, "root").select(
        col("id").alias(key), "fingerprint", "component_id"
    )


def _with_group_roots(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add `root`, the smallest fingerprint in each row's group, and materialize the result."""
    edges_df = find_hamming_edges(
        fingerprints_df.select("fingerprint").distinct(), max_distance
    )
    return materialize(
        fingerprints_df.join(
            connected_components(edges_df), col("fingerprint") == col("node"), "left"
        )
        .withColumn("root", coalesce("root", "fingerprint"))
        .drop("node")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key (nulls last) in each `find_near_duplicate_groups` group.

    Ties on the key are broken by a hash of the text. Rows with the same key and text are
    deduplicated to one. The texts are shuffled only if the set of rows to drop is too large to
    broadcast.
    """
    text_hash = xxhash64(text)
    projected_df = docs.select(
        col(key).alias("id"), text_hash.alias("mark"), col(text).alias("text")
    )
    fingerprints_df = materialize(
        with_fingerprint(projected_df, shingle_words).drop("text")
    )
    groups_df = _with_group_roots(fingerprints_df, max_distance)
    sort_key = struct(col("id").isNull().alias("unkeyed"), "id", "mark")
    canonical_df = materialize(
        groups_df.groupBy("root")
        .agg(F.min(sort_key).alias("winner"), count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    duplicates_df = materialize(
        groups_df.join(canonical_df, "root")
        .groupBy("id", "mark", (sort_key == col("winner")).alias("wins"))
        .count()
        .filter("NOT wins OR count > 1")
    )

    def join_docs(lookup_df: DataFrame, how: str) -> DataFrame:
        key_col = temp_column_name()
        hash_col = temp_column_name()
        lookup_df = broadcast_if_small(
            lookup_df.select("id", "mark").toDF(key_col, hash_col)
        )
        join_condition = col(key).eqNullSafe(col(key_col)) & (
            text_hash == col(hash_col)
        )
        return docs.join(lookup_df, join_condition, how)

    unique_df = join_docs(duplicates_df, "left_anti")
    repeated_canonical_df = duplicates_df.filter("wins")
    if repeated_canonical_df.isEmpty():
        return unique_df
    return unique_df.union(
        join_docs(repeated_canonical_df, "left_semi").dropDuplicates([key, text])
    )
