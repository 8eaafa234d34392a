"""SentencePiece vocabulary parsing and batched construction of word segmentation lattices."""

import re
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from tagtide.llm.batches import lengths_to_offsets

_SPACE_MARKER = "▁"
_DEAD, _ROOT = 0, 1
# Zipf-Mandelbrot offset: keeps the first few merges from taking most of the probability mass.
_RANK_OFFSET = 10


class Vocabulary(NamedTuple):
    """Pieces indexed by id, stored as bytes with literal spaces, and a trie for matching them.

    `moves` is the trie's transition table, indexed by state and byte class. `ends` maps each state
    to its piece id, or -1 if non-terminal. Control pieces are empty and byte pieces are not in the
    trie. `parted[256 * a + b]` is true if no piece contains byte `a` directly followed by byte `b`.
    """

    pieces: pa.BinaryArray
    log_probs: np.ndarray
    byte_ids: np.ndarray
    parted: np.ndarray
    byte_classes: np.ndarray
    moves: np.ndarray
    ends: np.ndarray


def parse_vocabulary(model: bytes) -> Vocabulary:
    """Parse a serialised SentencePiece model that has byte fallback and splits on spaces.

    A unigram model's scores are log probabilities and are used unchanged. A BPE model has only
    merge ranks, so its piece probabilities are derived from rank using Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    byte_ids = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    )
    if not all(map(processor.is_byte, byte_ids.tolist())):
        raise ValueError(
            "the model needs byte fallback, so that every text can be restored"
        )
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_pieces = {
        i: processor.id_to_piece(i).replace(_SPACE_MARKER, " ").encode()
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    if any(re.search(rb"[^ ] ", piece) for piece in normal_pieces.values()):
        raise ValueError("the model has pieces that span words")
    scores = np.array([processor.get_score(i) for i in normal_pieces])
    if (scores == scores.round()).all():
        weights = 1 / (np.arange(len(scores)) + _RANK_OFFSET)
        scores = np.log(weights / weights.sum())
    log_probs = np.full(len(ids), scores.min())
    log_probs[list(normal_pieces)] = scores
    pieces = normal_pieces | {
        i: bytes([byte]) for byte, i in enumerate(byte_ids.tolist())
    }
    piece_array = pa.array([pieces.get(i, b"") for i in ids], pa.binary())
    is_boundary = np.ones(256 * 256, bool)
    is_boundary[
        [256 * a + b for piece in normal_pieces.values() for a, b in pairwise(piece)]
    ] = False
    return Vocabulary(
        piece_array, log_probs, byte_ids, is_boundary, *_build_trie(normal_pieces)
    )


def _build_trie(pieces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    alphabet = sorted(set(b"".join(pieces.values())))
    byte_classes = np.zeros(256, np.int32)
    byte_classes[alphabet] = np.arange(1, len(alphabet) + 1)
    prefixes = sorted(
        {piece[:n] for piece in pieces.values() for n in range(len(piece) + 1)}
    )
    states = {prefix: state for state, prefix in enumerate(prefixes, _ROOT)}
    shape = (len(states) + 1, len(alphabet) + 1)
    transitions = np.full(shape, _DEAD, np.min_scalar_type(len(states)))
    for prefix in prefixes[1:]:
        transitions[states[prefix[:-1]], byte_classes[prefix[-1]]] = states[prefix]
    piece_by_state = np.full(len(transitions), -1, np.int32)
    piece_by_state[[states[piece] for piece in pieces.values()]] = list(pieces)
    return byte_classes, transitions, piece_by_state


class Lattice(NamedTuple):
    """A graph with byte positions as nodes and pieces as edges, stored contiguously by source.

    `log_prob` is an edge's exact log probability given its source, marginalised over all
    segmentations of the rest of the word. A `target` of -1 marks the end of the word.
    """

    word_starts: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    log_prob: np.ndarray


def build_lattice(
    words: pa.BinaryArray, vocabulary: Vocabulary, alpha: float
) -> Lattice:
    """Build the lattice for non-empty `words`, weighting each path by `probability ** alpha`."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(data), dtype=np.int32
    )
    # Number nodes by the bytes remaining in their word, so each depends only on earlier nodes.
    positions = np.argsort(
        remaining.astype(np.min_scalar_type(remaining.max())), kind="stable"
    )
    node_ids = np.empty(len(data) + 1, np.int32)
    node_ids[positions] = np.arange(len(data), dtype=np.int32)
    remaining = remaining[positions]
    source, piece, length = _build_edges(data, positions, remaining, vocabulary)
    target = np.where(
        length < remaining[source], node_ids[positions[source] + length], -1
    )
    edge_offsets = lengths_to_offsets(np.bincount(source, minlength=len(data)))

    scores = (alpha * vocabulary.log_probs)[piece]
    backward_scores = np.zeros(len(data) + 1)
    for low, high in pairwise(
        np.searchsorted(remaining, np.arange(1, remaining[-1] + 2)).tolist()
    ):
        edges = slice(edge_offsets[low], edge_offsets[high])
        scores[edges] += backward_scores[target[edges]]
        backward_scores[low:high] = np.logaddexp.reduceat(
            scores[edges], edge_offsets[low:high] - edges.start
        )
    scores -= backward_scores[source]
    return Lattice(
        node_ids[offsets[:-1]], edge_offsets, source, target, piece, length, scores
    )


def _build_edges(
    data: np.ndarray,
    positions: np.ndarray,
    remaining: np.ndarray,
    vocabulary: Vocabulary,
):
    """Return each edge's source, piece and length, sorted by source and then longest first.

    Nodes with no matching piece get a byte fallback edge.
    """
    byte_classes = vocabulary.byte_classes[data]
    nodes = np.arange(len(data), dtype=np.int32)
    states = np.full(len(data), _ROOT)
    transitions = vocabulary.moves.ravel()
    n_classes = vocabulary.moves.shape[1]
    is_unmatched = np.ones(len(data), bool)
    edge_batches = []
    while len(nodes):
        depth = len(edge_batches)
        states = transitions[
            states * n_classes + byte_classes[positions[nodes] + depth]
        ].astype(np.int64)
        pieces = vocabulary.ends[states]
        matches = np.flatnonzero(pieces >= 0)
        edge_batches.append(
            (
                nodes[matches],
                pieces[matches],
                np.full(len(matches), depth + 1, np.int32),
            )
        )
        is_unmatched[edge_batches[-1][0]] = False
        active = np.flatnonzero((states != _DEAD) & (remaining[nodes] > depth + 1))
        nodes, states = nodes[active], states[active]
    nodes = np.flatnonzero(is_unmatched).astype(np.int32)
    fallback_ids = vocabulary.byte_ids[data[positions[nodes]]].astype(np.int32)
    edge_batches.append((nodes, fallback_ids, np.ones(len(nodes), np.int32)))
    source, piece, length = map(
        np.concatenate, zip(*reversed(edge_batches), strict=True)
    )
    order = np.argsort(source, kind="stable")
    return source[order], piece[order], length[order]
