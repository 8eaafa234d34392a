"""Keyed permutations of the integers below any bound, by a Feistel network with cycle walking."""

import hashlib
import hmac

_ROUNDS = 10


def _permute(value: int, size: int, key: bytes, inverse: bool) -> int:
    """Apply a pseudo-random permutation of range(size) or its inverse (Black and Rogaway, 2002)."""
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    n_bytes = (half_bits + 7) // 8

    def round_function(round_index: int, half_block: int) -> int:
        seed = key + bytes([round_index]) + half_block.to_bytes(n_bytes, "big")
        return int.from_bytes(hashlib.shake_256(seed).digest(n_bytes), "big") & mask

    while True:
        left, right = value >> half_bits, value & mask
        if inverse:
            for round_index in reversed(range(_ROUNDS)):
                left, right = right ^ round_function(round_index, left), left
        else:
            for round_index in range(_ROUNDS):
                left, right = right, left ^ round_function(round_index, right)
        value = left << half_bits | right
        if value < size:
            return value


def move(value: int, size: int, secret: bytes, domain: str, steps: int = 1) -> int:
    """Advance `value` by `steps` along a keyed cyclic permutation of range(size).

    A single step is a permutation with no fixed points, and `steps=-1` inverts it. Each combination
    of `domain` and `size` has its own cycle.
    """
    key = hmac.digest(secret, f"{domain}:{size:x}".encode(), "sha256")
    position = _permute(value, size, key, inverse=False)
    return _permute((position + steps) % size, size, key, inverse=True)
