"""Seeded, hash-based random values that depend only on row contents, so task retries are deterministic."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def bucket(n_buckets: int | Column, *cols: Column | str, seed: int = 0) -> Column:
    """Hash ``cols`` to a uniformly distributed bucket id from 0 to ``n_buckets`` - 1."""
    return pmod(xxhash64(lit(seed), *cols), lit(n_buckets)).cast("int")


def uniform(*cols: Column | str, seed: int) -> Column:
    """Hash ``cols`` to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / 2.0**53
