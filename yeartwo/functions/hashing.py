"""Deterministic pseudo-random values derived from a row's key.

``rand()`` depends on partitioning and row order, so a retried task could produce different values.
Hashing the key avoids this. ``purpose`` salts the hash so that operators sharing a seed stay independent.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from yeartwo.functions.bands import band_left_closed


def seeded_hash(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    return xxhash64(lit(f"{purpose}:{seed}"), *key_cols)


def seeded_uniform(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform sample in the open interval (0, 1)."""
    return (
        shiftrightunsigned(seeded_hash(seed, purpose, *key_cols), 12) + 0.5
    ) / 2.0**52


def weighted_choice(
    weights: Mapping[str, float], seed: int, *key_cols: Column | str
) -> Column:
    """Sample one label per key, with probability proportional to its weight."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be positive."
        )
    cut_points = [
        cumulative_weight / total for cumulative_weight in accumulate(weights.values())
    ]
    return band_left_closed(
        seeded_uniform(seed, "choice", *key_cols), cut_points[:-1], list(weights)
    )
