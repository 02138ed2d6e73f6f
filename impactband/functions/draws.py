"""Deterministic pseudorandom values, hashed from a row's id, the seed and a purpose string.

Unlike ``rand()``, they are stable across task retries, reordering and repartitioning. Salting the hash
with the purpose keeps sampling, split assignment and fold assignment independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def random_bits(key: str, seed: int, purpose: str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{purpose}:{seed}"), key)


def random_uniform(key: str, seed: int, purpose: str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return (
        shiftrightunsigned(random_bits(key, seed, purpose), 64 - _MANTISSA_BITS)
        / 2.0**_MANTISSA_BITS
    )
