"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Rows are hash-partitioned by id into partitions of bounded size, so frequent labels and duplicate
vectors do not cause skew. Each task buckets its partition by vector norm and processes the anchors
in batches. It returns a local top-k per anchor, which Spark reduces to the global top-k.

The search is exact. Pruning is effective when vectors vary in norm or are dominated by a few
coordinates. For vectors uniformly distributed on a sphere, the cost approaches O(anchors * rows).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtide.llm.lemp import Rows, search
from tagtide.operators.ranking import first_per_group, top_k
from tagtide.session import materialize, get_shuffle_partitions

LANE_COMPONENTS = 2**25
_MIN_LANE_ROWS = 4096
_MAX_SCORE = 2**62


def quantise(vector: Column | str, scale: float) -> Column:
    """Multiply each component by `scale` and round down. Non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < math.inf, floor(scaled))

    return transform(vector, quantise_component)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    key_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    lane_components: int = LANE_COMPONENTS,
) -> DataFrame:
    """Return ranked hard negatives for each anchor-positive pair.

    The output columns are `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and
    `negative_score`.

    Keys, labels and vectors are integers; see `quantise`. Rows are ordered by descending score (the
    inner product with the anchor), then ascending key. An anchor's positives are the top
    `n_positives` other rows with the same label. Each positive gets the top `n_negatives` rows with
    a different label whose score is within `percent_range` (inclusive) of its own, ranked from 1.
    A positive scoring below zero has no negatives, and pairs without negatives are omitted.

    Rows are dropped if the key, label, vector or any component is null, or if the vector's norm is
    too large for 64-bit scores. Vectors with fewer dimensions are zero-padded. Rows are
    deduplicated by key, keeping the first by label and vector. Other columns are ignored.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 200
    ):
        raise ValueError(
            "counts must be positive, and percentages ascend from 0 to at most 200"
        )
    rows = materialize(
        _select_valid_rows(rows, is_anchor, key_col, label_col, vector_col)
    )
    n_rows, n_dimensions = rows.agg(count("*"), F.max(size("vector"))).first()
    width = max(n_dimensions or 0, 1)
    min_partitions = min(
        get_shuffle_partitions(rows.sparkSession), n_rows // _MIN_LANE_ROWS
    )
    index = _PartitionedIndex(
        rows, max(math.ceil(n_rows * width / lane_components), min_partitions, 1), width
    )

    anchors = rows.filter("is_anchor")
    full_score_range = {"lows": lit([-_MAX_SCORE]), "highs": lit([_MAX_SCORE])}
    positives = index.best(
        anchors.withColumns(full_score_range), 1, n_positives, same_label=True
    )
    positives = materialize(
        positives.selectExpr(
            "anchor_id",
            "rank - 1 AS band",
            "id AS positive_id",
            "score AS positive_score",
        )
    )
    anchors_with_bands = anchors.join(
        _compute_score_bands(positives, percent_range), "id"
    )
    negatives = index.best(
        anchors_with_bands, n_positives, n_negatives, same_label=False
    )
    return negatives.join(positives, ["anchor_id", "band"]).select(
        *("anchor_id", "positive_id", "rank", col("id").alias("negative_id")),
        *("positive_score", col("score").alias("negative_score")),
    )


def _select_valid_rows(
    rows: DataFrame, is_anchor: Column, key_col: str, label_col: str, vector_col: str
) -> DataFrame:
    typed_rows = rows.select(
        col(key_col).cast("long").alias("id"),
        col(label_col).cast("long").alias("label"),
        col(vector_col).cast("array<long>").alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_rows = typed_rows.dropna().filter(squared_norm < _MAX_SCORE / 2)
    return first_per_group(valid_rows, ["id"], ["label", "vector", desc("is_anchor")])


def _compute_score_bands(
    positives: DataFrame, percent_range: tuple[int, int]
) -> DataFrame:
    """Return the minimum and maximum negative score for each positive, grouped by anchor `id`."""
    scores = sort_array(collect_list(struct("band", "positive_score")))[
        "positive_score"
    ]
    decimal_scores = scores.cast("array<decimal(20, 0)>")
    return positives.groupBy(col("anchor_id").alias("id")).agg(
        transform(
            decimal_scores, lambda s: ceil(s * percent_range[0] / 100).cast("long")
        ).alias("lows"),
        transform(
            decimal_scores, lambda s: floor(s * percent_range[1] / 100).cast("long")
        ).alias("highs"),
    )


class _PartitionedIndex:
    def __init__(self, rows: DataFrame, n_partitions: int, width: int) -> None:
        partition_id = pmod(xxhash64("id"), lit(n_partitions)).cast("int").alias("lane")
        self.rows = rows.select(
            "id", "label", "vector", partition_id, lit(False).alias("asks")
        )
        self.count, self.width = n_partitions, width

    def best(
        self, anchors: DataFrame, n_bands: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return the `id`, `score` and `rank` of the top `k` rows per anchor and score `band`."""
        width = self.width

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index_chunks: list[Rows] = []
            for batch in batches:
                n_index_rows = batch["asks"].false_count
                if n_index_rows:
                    index_chunks.append(_batch_to_rows(batch[:n_index_rows], width))
                if index_chunks and n_index_rows < len(batch):
                    if len(index_chunks) > 1:
                        index_chunks = [
                            Rows(*map(np.concatenate, zip(*index_chunks, strict=True)))
                        ]
                    yield _search_partition(
                        index_chunks[0], batch[n_index_rows:], n_bands, k, same_label
                    )

        partition_id = explode(sequence(lit(0), lit(self.count - 1))).alias("lane")
        queries = anchors.select("id", "label", "vector", "lows", "highs", partition_id)
        local_top_k = (
            self.rows.unionByName(
                queries.withColumn("asks", lit(True)), allowMissingColumns=True
            )
            .repartitionById(self.count, "lane")
            .sortWithinPartitions("asks", "label")
            .mapInArrow(
                search_batches, "anchor_id long, band long, id long, score long"
            )
        )
        return top_k(local_top_k, ["anchor_id", "band"], [desc("score"), "id"], k)


def _search_partition(
    index_rows: Rows, queries: pa.RecordBatch, n_bands: int, k: int, same_label: bool
) -> pa.RecordBatch:
    anchors = _batch_to_rows(queries, index_rows.vectors.shape[1])
    # Pad anchors that have fewer than `n_bands` bands with bounds that no score can reach.
    lows, highs = (
        _to_padded_matrix(queries[name], n_bands, _MAX_SCORE)
        for name in ("lows", "highs")
    )
    flat_band_idx, ids, scores = search(index_rows, anchors, lows, highs, k, same_label)
    anchor_idx, band_idx = np.divmod(flat_band_idx, n_bands)
    return pa.record_batch(
        {
            "anchor_id": anchors.ids[anchor_idx],
            "band": band_idx,
            "id": ids,
            "score": scores,
        }
    )


def _batch_to_rows(batch: pa.RecordBatch, width: int) -> Rows:
    vectors = _to_padded_matrix(batch["vector"], width, 0)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    downcast = vectors.astype(np.min_scalar_type(-np.abs(vectors).max() - 1))
    return Rows(
        batch["id"].to_numpy().copy(), batch["label"].to_numpy().copy(), norms, downcast
    )


def _to_padded_matrix(lists: pa.Array, width: int, fill_value: int) -> np.ndarray:
    matrix = np.full((len(lists), width), fill_value, np.int64)
    sizes = pc.list_value_length(lists).to_numpy()
    matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix
