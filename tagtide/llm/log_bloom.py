"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A count is quantised to a level on a logarithmic scale, and its key is inserted once for every level
up to that one. A lookup probes successive levels until the first miss. Errors are one-sided: levels
are never underestimated, and each level of overestimation requires another false positive.

All bits of one probe lie in one 64-bit word, so a probe costs a single memory access.
"""

import numpy as np

from tagtide.llm.batches import splitmix64
from tagtide.llm.keyed_tables import get_shard_ids
from tagtide.llm.mapped_tables import ShardView

BITS_PER_ENTRY = 16
_LOG_BASE = 1.5
_BITS_PER_PROBE = 5
_LEVEL_STEP = 0x9E3779B97F4A7C15

# The minimum count and the estimated count for each level. Level zero means the key is absent.
_LEVEL_LOWER_BOUNDS = np.unique(np.ceil(_LOG_BASE ** np.arange(100)))
_LEVEL_ESTIMATES = np.concatenate(
    [
        [0],
        np.sqrt(_LEVEL_LOWER_BOUNDS[:-1] * (_LEVEL_LOWER_BOUNDS[1:] - 1)),
        _LEVEL_LOWER_BOUNDS[-1:],
    ]
)


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, side="right")


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one filter shard as an array of 64-bit words, sized by its number of entries."""
    levels = quantise_counts(counts)
    n_words = levels.sum() * BITS_PER_ENTRY // 64 + 1
    words = np.zeros(n_words, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_compute_probe_positions(keys, level, n_words))
    return words


def probe_filter(shards: ShardView, keys: np.ndarray) -> np.ndarray:
    """Return the quantised count estimate for each key."""
    levels = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    for level in range(1, len(_LEVEL_ESTIMATES)):
        word_idx, bitmasks = _compute_probe_positions(
            keys[active], level, shards.sizes[active]
        )
        active = active[
            shards.words[shards.starts[active] + word_idx] & bitmasks == bitmasks
        ]
        if not len(active):
            break
        levels[active] = level
    return _LEVEL_ESTIMATES[levels]


def _compute_probe_positions(
    keys: np.ndarray, level: int, n_words: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    hashes = splitmix64(keys + np.uint64(level * _LEVEL_STEP % 2**64))
    bitmasks = np.uint64(1) << (hashes & 63)
    for index in range(1, _BITS_PER_PROBE):
        bitmasks |= np.uint64(1) << (hashes >> 6 * index & 63)
    return get_shard_ids(hashes, n_words), bitmasks
