"""A keyed permutation of the integers in `[0, bound)`, for any bound.

A balanced Feistel network permutes the range up to the next power of four, and is reapplied until
the result falls below the bound (cycle walking). See Black and Rogaway (2002), "Ciphers with
arbitrary finite domains".
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 10
MIN_KEY_BYTES = 16


@dataclass(frozen=True)
class Permutation:
    """Shifts each integer `step` positions along a key-derived cycle over its entire domain.

    Because it is a single cycle, it has no fixed points. A `step` of -1 inverts a `step` of 1.
    """

    key: bytes = field(repr=False)
    step: int = 1

    def __post_init__(self) -> None:
        if len(self.key) < MIN_KEY_BYTES:
            raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")

    def number(self, value: int, bound: int, domain: str) -> int:
        """Permute `value` within `[0, bound)`, using a separate cycle for each `domain`."""
        half_bits = ((bound - 1).bit_length() + 1) // 2
        seed = hashlib.sha256(self.key).digest() + f"{domain}:{bound:x}:".encode()

        def cycle_walk(block: int, rounds: Sequence[int]) -> int:
            while (block := _feistel_network(block, half_bits, seed, rounds)) >= bound:
                pass
            return block

        position = cycle_walk(value, range(ROUNDS))
        return cycle_walk((position + self.step) % bound, range(ROUNDS)[::-1])

    def choices(
        self, values: Sequence, alphabets: Sequence[Sequence], domain: str
    ) -> list:
        """Permute `values` as one mixed-radix integer, keeping each value within its alphabet."""
        rank = 0
        for value, alphabet in zip(values, alphabets):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = self.number(rank, math.prod(map(len, alphabets)), domain)
        permuted = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]


def _feistel_network(
    block: int, half_bits: int, seed: bytes, rounds: Sequence[int]
) -> int:
    """Apply the Feistel rounds to `block`. Applying them in reverse order inverts the result."""
    n_bytes = (half_bits + 7) // 8
    mask = (1 << half_bits) - 1
    left, right = block >> half_bits, block & mask
    for round_no in rounds:
        message = seed + bytes([round_no]) + right.to_bytes(n_bytes, "big")
        round_output = int.from_bytes(hashlib.shake_256(message).digest(n_bytes), "big")
        left, right = right, left ^ (round_output & mask)
    return right << half_bits | left
