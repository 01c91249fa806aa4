"""Deterministic random sampling based only on a seed and a row key.

Unlike ``rand()``, results are stable across repartitioning and task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DOUBLE_BITS = 53


@dataclass(frozen=True)
class RowSampler:
    """Generates random values for the row identified by ``key``. Samples with different names are independent."""

    key: Column
    seed: int

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly from ``[low, high)``."""
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self.seed}/{name}"), self.key), 64 - DOUBLE_BITS
        )
        return bits / 2.0**DOUBLE_BITS * (high - low) + low

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return F.floor(self.uniform(name, 0, high - low + 1)) + low

    def chance(self, name: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        return self.uniform(name) < probability

    def exponential(self, name: str, mean: float) -> Column:
        """Sample a double from an exponential distribution with the given mean."""
        return F.log1p(-self.uniform(name)) * -mean

    def choice(self, name: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` uniformly."""
        return F.lit(list(values))[self.integer(name, 0, len(values) - 1)]

    def weighted_choice(self, name: str, weights: Mapping[str, int]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its integer weight."""
        return self.choice(
            name, [value for value, weight in weights.items() for _ in range(weight)]
        )
