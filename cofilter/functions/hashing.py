"""Hash families for MinHash signatures."""

from __future__ import annotations

from itertools import chain, count, islice
from math import isqrt

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The affine hash coefficients are the ascending primes in 277..367, in 541..677, and from 929
# upwards. With 40 hashes, the last coefficient is 937.
PRIME_RANGES = ((277, 367), (541, 677))
EXTRA_PRIMES_START = 929


def affine_coefficients(n_hashes: int) -> list[tuple[int, int]]:
    """Return each hash's (multiplier, offset): consecutive primes from the ranges above."""
    candidates = chain(
        *(range(low, high + 1) for low, high in PRIME_RANGES), count(EXTRA_PRIMES_START)
    )
    primes = (
        n for n in candidates if all(n % factor for factor in range(2, isqrt(n) + 1))
    )
    coefficients = list(islice(primes, n_hashes + 1))
    return list(zip(coefficients, coefficients[1:]))


def affine_hashes(index_col: str, modulus: int, n_hashes: int) -> list[Column]:
    """Return `(a * x + b) mod modulus` hashes of a bigint column of dense indices < `modulus`."""
    return [
        expr(f"({multiplier} * {index_col} + {offset}) % {max(modulus, 1)}")
        for multiplier, offset in affine_coefficients(n_hashes)
    ]


def seeded_hashes(column: str, n_hashes: int) -> list[Column]:
    """Return independent 64-bit hashes of a column, stable when other ids are added or removed."""
    return [expr(f"xxhash64({seed}, xxhash64({column}))") for seed in range(n_hashes)]
