"""Exact top-k inner product search using LEMP (Teflioudi et al., 2015).

An inner product is the product of two norms and a cosine. Rows are bucketed by norm, so a score
threshold becomes a per-bucket cosine threshold, which bounds each coordinate of a row's unit
vector. Buckets keep a sorted list per coordinate. The bounds on an anchor's largest coordinates
select a range of each list, and only rows in the intersection of those ranges are verified.

Vectors are integers and every score is exact.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tagtide.llm.batches import lengths_to_offsets, find_run_starts

_LENGTH_RATIO = 1.1
_BUCKET_ROWS = 2048
_TILE_ANCHORS = 256
_FOCUS_COORDINATES = 4
# Widens every bound enough to absorb floating-point rounding error.
_TOLERANCE = 1e-6
# Approximate per-score speedup of a matrix product over individual dot products.
_BULK_SPEEDUP = 32
# Dtypes, fastest first, each with a bound up to which it represents integers exactly.
_EXACT_DTYPE_LIMITS = ((np.float32, 2**24), (np.float64, 2**53), (np.int64, 2**62))
_INT64_MAX = np.iinfo(np.int64).max


class Rows(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray
    vectors: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Rows":
        return Rows(*(column[indices] for column in self))


class Hits(NamedTuple):
    """Matching row `ids` and `scores`. `bands` holds row-major (anchor, band) indices."""

    bands: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class Bucket:
    """Rows of similar norm, with a sorted list for each coordinate of their unit vectors."""

    def __init__(self, rows: Rows) -> None:
        self.rows = rows
        self.shortest = rows.lengths.min()
        self.longest = rows.lengths.max()
        self.least_id = rows.ids.min()
        unit_coords = np.ascontiguousarray(_normalise_vectors(rows).T)
        order = np.argsort(unit_coords, axis=1)
        # Shift the lists into disjoint value ranges so that one binary search covers them all.
        self._shifts = 4.0 * np.arange(len(unit_coords))
        self._lists = (
            np.take_along_axis(unit_coords, order, 1) + self._shifts[:, None]
        ).ravel()
        self._places = np.empty(order.shape, np.uint16)
        np.put_along_axis(
            self._places, order, np.arange(len(rows.ids), dtype=np.uint16), 1
        )

    def candidates(
        self, anchors: Rows, focus_dims: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a per-anchor mask of rows that could reach `thresholds`, based on `focus_dims`."""
        norm_products = anchors.lengths * np.where(
            thresholds > 0, self.longest, self.shortest
        )
        min_cosine = (
            thresholds / np.maximum(norm_products, _TOLERANCE) - _TOLERANCE
        ).clip(-1, 1)[:, None]
        anchor_coords = np.take_along_axis(_normalise_vectors(anchors), focus_dims, 1)
        half_width = np.sqrt((1 - anchor_coords**2).clip(0) * (1 - min_cosine**2))
        lower = (
            np.where(
                -anchor_coords >= min_cosine,
                -1,
                anchor_coords * min_cosine - half_width,
            )
            - _TOLERANCE
        )
        upper = (
            np.where(
                anchor_coords >= min_cosine, 1, anchor_coords * min_cosine + half_width
            )
            + _TOLERANCE
        )
        starts, ends = (
            np.searchsorted(self._lists, bound + self._shifts[focus_dims])
            - focus_dims * len(self.rows.ids)
            for bound in (lower, upper)
        )
        starts, sizes = starts.astype(np.uint16), (ends - starts).astype(np.uint16)
        feasible = np.ones((len(thresholds), len(self.rows.ids)), bool)
        for i in range(focus_dims.shape[1]):
            selective = np.flatnonzero(sizes[:, i] < len(self.rows.ids))
            # Positions before the start wrap around in uint16 and fail the range check.
            offsets = (
                self._places[focus_dims[selective, i]] - starts[selective, i, None]
            )
            feasible[selective] &= offsets < sizes[selective, i, None]
        return feasible

    def verify(
        self, anchors: Rows, candidates: np.ndarray, thresholds: np.ndarray
    ) -> tuple:
        """Return the anchor index, row index and exact score of candidates meeting `thresholds`."""
        max_score = anchors.lengths.max() * self.longest * (1 + _TOLERANCE)
        dtype, bound = next(
            entry for entry in _EXACT_DTYPE_LIMITS if max_score < entry[1]
        )
        anchor_vectors = anchors.vectors.astype(dtype)
        row_vectors = self.rows.vectors.astype(dtype)
        thresholds = thresholds.clip(-bound, bound).astype(dtype)
        if np.count_nonzero(candidates) * _BULK_SPEEDUP > candidates.size:
            products = anchor_vectors @ row_vectors.T
            anchor_idx, row_idx = _sparse_nonzero(
                candidates & (products >= thresholds[:, None])
            )
            return anchor_idx, row_idx, products[anchor_idx, row_idx].astype(np.int64)
        anchor_idx, row_idx = _sparse_nonzero(candidates)
        scores = np.einsum("ij,ij->i", anchor_vectors[anchor_idx], row_vectors[row_idx])
        is_hit = scores >= thresholds[anchor_idx]
        return anchor_idx[is_hit], row_idx[is_hit], scores[is_hit].astype(np.int64)


class _TileSearch:
    """Top-k search state for a tile of anchors. A band's threshold rises once it has `k` hits."""

    def __init__(
        self, anchors: Rows, lows: np.ndarray, highs: np.ndarray, k: int, same: bool
    ):
        self.anchors, self.ceilings = anchors, highs
        self.k, self.same_label = k, same
        self.focus = np.argsort(-np.abs(_normalise_vectors(anchors)))[
            :, :_FOCUS_COORDINATES
        ].copy()
        # Sorted top-k rows per band, initialised with sentinels that any hit replaces.
        self.ids = np.full((lows.size, k), _INT64_MAX)
        self.scores = lows.reshape(-1, 1).repeat(k, 1)
        self.n_hits = np.zeros(lows.size, np.int64)
        # Views of each band's k-th id and score.
        self.last_ids, self.floors = (
            table.reshape(*lows.shape, k)[..., -1] for table in (self.ids, self.scores)
        )

    def hits(self, band_offset: int) -> Hits:
        bands, ranks = _sparse_nonzero(np.arange(self.k) < self.n_hits[:, None])
        return Hits(
            bands + band_offset, self.ids[bands, ranks], self.scores[bands, ranks]
        )

    def visit(self, bucket: Bucket) -> None:
        # Require a strictly higher score if every row would lose the tie-break, to prune duplicates.
        min_scores = self.floors + (self.last_ids < bucket.least_id)
        thresholds = np.where(min_scores <= self.ceilings, min_scores, _INT64_MAX).min(
            axis=1
        )
        can_match = thresholds <= self.anchors.lengths * bucket.longest * (
            1 + _TOLERANCE
        )
        if self.same_label:
            can_match &= np.isin(self.anchors.labels, bucket.rows.labels)
        if not len(active := np.flatnonzero(can_match)):
            return
        anchors = self.anchors.take(active)
        thresholds = thresholds[active]
        candidates = bucket.candidates(anchors, self.focus[active], thresholds)
        candidates &= (anchors.labels[:, None] == bucket.rows.labels) == self.same_label
        anchor_idx, row_idx, scores = bucket.verify(anchors, candidates, thresholds)
        self._offer(active[anchor_idx], bucket.rows.ids[row_idx], scores)

    def _offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        score = scores[:, None]
        threshold = self.floors[anchor_idx]
        wins_tie = (score == threshold) & (ids[:, None] <= self.last_ids[anchor_idx])
        qualifies = ((score > threshold) | wins_tie) & (
            score <= self.ceilings[anchor_idx]
        )
        hit_idx, band_idx = _sparse_nonzero(
            qualifies & (ids != self.anchors.ids[anchor_idx])[:, None]
        )
        flat_band_idx = anchor_idx[hit_idx] * self.floors.shape[1] + band_idx
        updated_bands, n_new = np.unique(flat_band_idx, return_counts=True)
        ids = np.append(self.ids[updated_bands], ids[hit_idx])
        scores = np.append(self.scores[updated_bands], scores[hit_idx])
        order = np.lexsort(
            (ids, -scores, np.append(updated_bands.repeat(self.k), flat_band_idx))
        )
        top_k_idx = order[
            lengths_to_offsets(n_new + self.k)[:-1, None] + np.arange(self.k)
        ]
        self.ids[updated_bands], self.scores[updated_bands] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self.n_hits[updated_bands] += n_new


def search(
    rows: Rows,
    anchors: Rows,
    lows: np.ndarray,
    highs: np.ndarray,
    k: int,
    same_label: bool,
) -> Hits:
    """Return the top `k` rows per anchor and score band, excluding the anchor itself.

    `lows` and `highs` are inclusive bounds of shape (anchors, bands). Rows must share the anchor's
    label if `same_label` is true, and must have a different one otherwise. Smaller ids win ties.
    """
    starts = range(0, len(lows), _TILE_ANCHORS)
    slices = [slice(start, start + _TILE_ANCHORS) for start in starts]
    tiles = [
        _TileSearch(anchors.take(s), lows[s], highs[s], k, same_label) for s in slices
    ]
    for row_idx in _bucket_by_length(rows):
        bucket = Bucket(rows.take(row_idx))
        for tile in tiles:
            tile.visit(bucket)
    tile_hits = [
        tile.hits(start * lows.shape[1])
        for start, tile in zip(starts, tiles, strict=True)
    ]
    return Hits(*map(np.concatenate, zip(*tile_hits, strict=True)))


def _bucket_by_length(rows: Rows) -> list[np.ndarray]:
    """Return each bucket's row indices, largest norms first to raise the thresholds early."""
    norm_bins = np.floor(np.log(np.maximum(rows.lengths, 0.5)) / np.log(_LENGTH_RATIO))
    order = np.lexsort((rows.ids, rows.labels, -norm_bins))
    return [
        order[bucket_start : min(bucket_start + _BUCKET_ROWS, end)]
        for start, end in pairwise([*find_run_starts(norm_bins[order]), len(order)])
        for bucket_start in range(start, end, _BUCKET_ROWS)
    ]


def _sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of true cells. Much faster than `nonzero` on sparse masks."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _normalise_vectors(rows: Rows) -> np.ndarray:
    return rows.vectors / np.maximum(rows.lengths, 1)[:, None]
