"""Sample distinct segmentations by perturbed A* search (Maddison et al., 2014; Kool et al., 2019).

If every segmentation's log probability is perturbed by Gumbel noise, the top k form a sample
without replacement. Noise is drawn top-down, only for the nodes the search visits. Each entry in
the agenda (priority queue) is a prefix, keyed by the best perturbed score among its completions;
the lattice gives its exact probability. Popping the best entry follows that maximum to the end of
the text, which amounts to ordinary sampling from the lattice, and pushes the unexplored branches
with keys sampled below the popped key.

These steps are vectorized across all texts in a chunk. Noise is a hash of the row's seed and the
position in its text, so each row's result is independent of the other rows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tagtide.llm.batches import lengths_to_offsets, find_run_starts, splitmix64
from tagtide.llm.lattice import Lattice, Vocabulary, build_lattice

# Noise is drawn from 32 bits, so it never adds more than this to a score. That makes pruning exact.
_MAX_NOISE = 23.0
# Log probabilities are summed in fixed point, so a row's sum does not depend on preceding rows.
_FIXED_POINT_UNIT = 2.0**-32
_STREAM_STEP = 0x9E3779B97F4A7C15


class Agenda(NamedTuple):
    """Queue entries, each the path of sample `parent` up to byte offset `place`, then `edge`."""

    row: np.ndarray
    key: np.ndarray
    parent: np.ndarray
    place: np.ndarray
    edge: np.ndarray

    def take(self, indices: np.ndarray) -> "Agenda":
        return Agenda(*(column[indices] for column in self))


class SegmentationSample(NamedTuple):
    """One segmentation for each of `rows`; `offsets` delimits each row's slice of `ids`."""

    rows: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    log_prob: np.ndarray


class GumbelSearch:
    """Gumbel top-k search over non-empty texts that start with a space, with one seed per text."""

    def __init__(
        self,
        texts: list[bytes],
        seeds: np.ndarray,
        vocabulary: Vocabulary,
        alpha: float,
    ):
        joined = b"".join(texts)
        self.bounds = lengths_to_offsets([len(text) for text in texts])
        # Split wherever no piece spans the boundary, so scripts without spaces get short words too.
        data = np.frombuffer(joined, np.uint8)
        is_word_start = vocabulary.parted[
            np.roll(data, 1).astype(np.uint16) << 8 | data
        ]
        is_word_start[self.bounds[:-1]] = True
        self.word_places = np.flatnonzero(is_word_start)
        self.word_rows = (
            np.searchsorted(self.bounds, self.word_places, side="right") - 1
        )
        word_offsets = np.append(self.word_places, len(joined)).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        # No piece spans two words, so the lattice is built only once per distinct word.
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        self.lattice: Lattice = build_lattice(words.dictionary, vocabulary, alpha)
        self.word_nodes = self.lattice.word_starts[words.indices.to_numpy()]
        self.prob = np.exp(self.lattice.log_prob)
        self.prob[self.lattice.first_edge[1:] - 1] = np.inf
        self.units = np.round(self.lattice.log_prob / _FIXED_POINT_UNIT).astype(
            np.int64
        )
        self.forks = (np.diff(self.lattice.first_edge) > 1)[self.lattice.source]
        self.seeds = seeds
        self.threshold = np.full(len(texts), -np.inf)

    def run(self, k: int) -> Iterator[SegmentationSample]:
        """Yield up to `k` samples per text, best first, then set `threshold` to the next key."""
        rows = np.arange(len(self.seeds))
        root = np.full(len(rows), -1)
        keys = _to_gumbel(self._uniform(0, rows, self.bounds[:-1]))
        agenda = Agenda(rows, keys, root, self.bounds[:-1], root)
        paths = []
        for rank in range(k):
            if not len(agenda.row):
                return
            best = find_run_starts(agenda.row)
            popped = agenda.take(best)
            remaining = agenda.take(np.delete(np.arange(len(agenda.row)), best))
            paths.append(self._complete(popped, paths))
            positions = np.flatnonzero(paths[-1] >= 0)
            edges = paths[-1][positions]
            offsets = np.append(
                np.searchsorted(positions, self.bounds[popped.row]), len(positions)
            )
            prefix_sums = lengths_to_offsets(self.units[edges])
            log_prob = np.diff(prefix_sums[offsets]) * _FIXED_POINT_UNIT
            yield SegmentationSample(
                popped.row, self.lattice.piece[edges], offsets, log_prob
            )
            branches = self._branches(
                popped, rank, k - rank, positions, edges, offsets, prefix_sums
            )
            agenda = _top_n_per_row(
                Agenda(*map(np.concatenate, zip(remaining, branches))), k - rank
            )
        best = find_run_starts(agenda.row)
        self.threshold[agenda.row[best]] = agenda.key[best]

    def _counters(self, stream: int, rows: np.ndarray) -> np.ndarray:
        """Return each row's base RNG counter for `stream`, to which a position offset is added."""
        bases = splitmix64(self.seeds + np.uint64(stream * _STREAM_STEP % 2**64))
        return (bases.view(np.int64) - (self.bounds[:-1] << 8))[rows]

    def _uniform(
        self, stream: int, rows: np.ndarray, positions: np.ndarray, lengths=0
    ) -> np.ndarray:
        return _to_uniform(self._counters(stream, rows) + (positions << 8) + lengths)

    def _complete(self, popped: Agenda, paths: list[np.ndarray]) -> np.ndarray:
        """Sample a completion of each prefix and return the edge starting at each byte, or -1."""
        lattice = self.lattice
        path = np.full(self.bounds[-1], -1, np.int32)
        prefixes = popped.take(np.flatnonzero(popped.edge >= 0))
        for start, end, parent in zip(
            self.bounds[prefixes.row], prefixes.place, prefixes.parent
        ):
            path[start:end] = paths[parent][start:end]
        path[prefixes.place] = prefixes.edge
        resume_positions = np.full(len(self.seeds), len(path))
        resume_positions[popped.row] = popped.place
        resume_positions[prefixes.row] += lattice.length[prefixes.edge]
        words = np.flatnonzero(self.word_places >= resume_positions[self.word_rows])
        mid_word = prefixes.take(np.flatnonzero(lattice.target[prefixes.edge] >= 0))
        nodes = np.concatenate([self.word_nodes[words], lattice.target[mid_word.edge]])
        positions = np.concatenate(
            [self.word_places[words], resume_positions[mid_word.row]]
        )
        rows = np.concatenate([self.word_rows[words], mid_word.row])
        counters = self._counters(2 * len(paths) + 1, rows)
        while len(nodes):
            edges = lattice.first_edge[nodes]
            residual = _to_uniform(counters + (positions << 8)) - self.prob[edges]
            pending = np.flatnonzero(residual >= 0)
            residual = residual[pending]
            while len(pending):
                edges[pending] += 1
                residual -= self.prob[edges[pending]]
                pending = pending[residual >= 0]
                residual = residual[residual >= 0]
            path[positions] = edges
            nodes = lattice.target[edges]
            active = np.flatnonzero(nodes >= 0)
            nodes, counters = nodes[active], counters[active]
            positions = positions[active] + lattice.length[edges[active]]
        return path

    def _branches(
        self, popped, rank, top_n, positions, edges, offsets, prefix_sums
    ) -> Agenda:
        """Return the branches off the new paths that could rank in their row's `top_n`."""
        lattice = self.lattice
        forks = np.flatnonzero(self.forks[edges])
        suffix_starts = np.searchsorted(positions, popped.place + (popped.edge >= 0))
        fork_starts = np.searchsorted(forks, suffix_starts)
        fork_ends = np.searchsorted(forks, offsets[1:])

        def score_branches(stop: np.ndarray) -> tuple[np.ndarray, ...]:
            entries, fork_indices = _expand_ranges(fork_starts, stop - fork_starts)
            steps = forks[fork_indices]
            edge_starts = lattice.first_edge[lattice.source[edges[steps]]]
            edge_ends = lattice.first_edge[lattice.source[edges[steps]] + 1]
            range_ids, alt_edges = _expand_ranges(
                edge_starts, edge_ends - edge_starts - 1
            )
            entries = entries[range_ids]
            steps = steps[range_ids]
            alt_edges += alt_edges >= edges[steps]
            rows = popped.row[entries]
            lengths = lattice.length[alt_edges]
            noise = _to_gumbel(
                self._uniform(2 * rank + 2, rows, positions[steps], lengths)
            )
            log_prob = (
                prefix_sums[steps]
                - prefix_sums[offsets[entries]]
                + self.units[alt_edges]
            ) * _FIXED_POINT_UNIT
            return entries, log_prob + noise, positions[steps], alt_edges

        # The first forks supply enough branches. Prune later ones that no noise could rank as high.
        entries, scores, *_ = score_branches(np.minimum(fork_starts + top_n, fork_ends))
        min_scores = np.zeros(len(fork_starts))
        np.minimum.at(min_scores, entries, scores)
        cutoff = prefix_sums[offsets[:-1]] + np.floor(
            (min_scores - _MAX_NOISE) / _FIXED_POINT_UNIT
        ).astype(np.int64)
        search_ends = np.searchsorted(
            forks, np.searchsorted(-prefix_sums, -cutoff, side="right")
        )
        entries, scores, alt_positions, alt_edges = score_branches(
            np.clip(search_ends, fork_starts, fork_ends)
        )
        candidates = np.flatnonzero(scores >= min_scores[entries])
        entries, scores, alt_positions, alt_edges = (
            array[candidates] for array in (entries, scores, alt_positions, alt_edges)
        )
        keys = -np.logaddexp(-popped.key[entries], -scores)
        return Agenda(
            popped.row[entries],
            keys,
            np.full(len(keys), rank),
            alt_positions,
            alt_edges,
        )


def log_inclusion(log_prob: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Return the log probability that a segmentation's perturbed score exceeds `threshold`."""
    margin = log_prob - threshold
    exact = np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
    return np.where(margin < -30, margin, exact)


def _to_uniform(counters: np.ndarray) -> np.ndarray:
    return (
        (splitmix64(counters.view(np.uint64)) >> 32).view(np.int64) + 0.5
    ) * 2.0**-32


def _to_gumbel(uniform: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(uniform))


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, count) ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(counts)[:-1])[range_ids],
    )


def _top_n_per_row(agenda: Agenda, n: int) -> Agenda:
    """Return the top `n` entries per row by key, sorted by row and then by descending key."""
    order = np.lexsort((-agenda.key, agenda.row))
    rows = agenda.row[order]
    return agenda.take(order[np.arange(len(rows)) - np.searchsorted(rows, rows) < n])
