"""Deterministic pseudo-random values derived from row keys.

``rand`` depends on a row's position in its partition, so a task retried after executor loss may produce
different values. Hashing the row key gives the same value on every attempt and under any partitioning.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_DOUBLE_BITS = 53


def uniform(*keys: str | Column, seed: int, purpose: str) -> Column:
    """Return a uniform random value in [0, 1). Different ``purpose`` values give independent samples."""
    return shiftrightunsigned(
        _random_bits(keys, seed, purpose), 64 - _DOUBLE_BITS
    ) / float(2**_DOUBLE_BITS)


def uniform_int(n_choices: int, *keys: str | Column, seed: int, purpose: str) -> Column:
    """Return a uniform random integer in ``[0, n_choices)``."""
    return pmod(_random_bits(keys, seed, purpose), lit(n_choices))


def _random_bits(keys: tuple[str | Column, ...], seed: int, purpose: str) -> Column:
    return xxhash64(lit(f"{purpose}:{seed}"), *keys)
