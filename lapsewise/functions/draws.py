"""Deterministic pseudorandom values computed by hashing a seed and a row's key.

Unlike `rand()`, they are stable across repartitioning, changes in input order, and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_sort_key(seed: int, *key: Column | str) -> Column:
    """Return a 64-bit hash for sorting rows in pseudorandom order."""
    return F.xxhash64(F.lit(seed).cast("long"), *key)


def random_int_below(bound: Column | int, seed: int, *key: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, `bound`)."""
    return F.pmod(random_sort_key(seed, *key), F.lit(bound))
