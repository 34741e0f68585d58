"""Deterministic, size-bounded sampling for fitting small models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def deterministic_sample(df: DataFrame, size: int, *keys: Column | str) -> DataFrame:
    """Sample at most ``size`` rows by a hash of the keys, independent of partitioning.

    Rows are counted and pre-filtered so that the final sort and limit processes only slightly more
    than ``size`` rows, regardless of the number of tasks.
    """
    fraction = (size + 6 * math.sqrt(size) + 30) / max(df.count(), 1)
    sample_key = hash_uniform(*keys)
    return df.where(sample_key < fraction).orderBy(sample_key).limit(size)
