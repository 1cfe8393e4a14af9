"""Pseudorandom values hashed from row ids, deterministic across retries and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from quern.functions.numeric import ColumnOrName

DEFAULT_SEED = 42


def seeded_hash(seed: int | str, *columns: ColumnOrName) -> Column:
    """Compute a deterministic 64-bit hash of the seed and column values."""
    return xxhash64(lit(str(seed)), *columns)


def seeded_uniform(seed: int | str, *columns: ColumnOrName) -> Column:
    """Hash the seed and column values to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(seeded_hash(seed, *columns), 12) + 0.5) / float(2**52)


def seeded_bucket(
    seed: int | str, n_buckets: int | Column, *columns: ColumnOrName
) -> Column:
    """Hash the seed and column values to a uniformly distributed bucket in ``[0, n_buckets)``."""
    return pmod(seeded_hash(seed, *columns), lit(n_buckets)).cast("int")
