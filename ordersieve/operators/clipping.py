"""Sigma clipping: iteratively remove values far from their group's mean until convergence.

Rows are aggregated once into counts per distinct value. The retained values always form an interval,
so each iteration only aggregates the newly excluded values. The sums are integers and the new bounds
are computed with exact arithmetic, so rounding never removes a value that lies exactly on a bound.
"""

import math
from collections.abc import Collection, Hashable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.workspace import stage

INT64_RANGE = (-(2**63), 2**63 - 1)
# Values are split into high and low parts in this base before squaring, so sums fit Spark's widest decimal.
SPLIT_BASE = 10**9


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares of a group of values."""

    count: int
    total: int
    squares: int

    def __sub__(self, other: Self) -> Self:
        return type(self)(
            self.count - other.count,
            self.total - other.total,
            self.squares - other.squares,
        )

    def narrow(
        self, interval: tuple[int, int], num_stddevs: Fraction
    ) -> tuple[int, int]:
        """Narrow ``interval`` to the integers x that satisfy ``|n * x - total| <= num_stddevs * n * sigma``."""
        margin = math.isqrt(
            math.floor(num_stddevs**2 * (self.count * self.squares - self.total**2))
        )
        low = math.ceil(Fraction(self.total - margin, self.count))
        high = (self.total + margin) // self.count
        return max(low, interval[0]), min(high, interval[1])


def sigma_clip(
    df: DataFrame, key: str, value_column: str, num_stddevs: float = 3
) -> DataFrame:
    """Clip outliers and return summary statistics per ``key``.

    The result has the total count (``rows``), the retained count (``kept``), and the ``mean`` and
    maximum (``largest``) of the retained values.

    ``value_column`` must contain non-null integers. Intended for low-cardinality keys such as
    categories, since each iteration collects three sums per group to the driver.
    """
    if num_stddevs < 1:
        raise ValueError(
            "with less than one deviation a group could lose all of its values"
        )
    value_counts = (
        df.groupBy(key, value_column)
        .count()
        .toDF("key", "value", "count")
        .sortWithinPartitions("value")
    )
    counts = _with_powers(stage(value_counts, "value-counts"))
    is_in_bounds = F.col("value").between(F.col("low"), F.col("high"))
    is_newly_clipped = ~is_in_bounds & F.col("value").between(
        F.col("earlier_low"), F.col("earlier_high")
    )

    initial_moments = _collect_moments(counts)
    retained_moments, intervals, active_groups = (
        dict(initial_moments),
        dict.fromkeys(initial_moments, INT64_RANGE),
        set(initial_moments),
    )
    while active_groups:
        new_intervals = {
            group: retained_moments[group].narrow(
                intervals[group], Fraction(str(num_stddevs))
            )
            for group in active_groups
        }
        bounds = {
            group: (*intervals[group], *new_intervals[group]) for group in active_groups
        }
        tails = counts.filter(_in_any_tail(bounds.values()))
        tails_with_bounds = _join_group_stats(
            tails, bounds, "earlier_low long, earlier_high long, low long, high long"
        )
        clipped_moments = _collect_moments(tails_with_bounds.filter(is_newly_clipped))
        retained_moments |= {
            group: retained_moments[group] - moments
            for group, moments in clipped_moments.items()
        }
        intervals |= new_intervals
        active_groups = set(clipped_moments)

    group_stats = {
        group: (
            initial_moments[group].count,
            retained.count,
            retained.total / retained.count,
            *intervals[group],
        )
        for group, retained in retained_moments.items()
    }
    return (
        _join_group_stats(
            counts,
            group_stats,
            "rows long, kept long, mean double, low long, high long",
        )
        .filter(is_in_bounds)
        .groupBy(F.col("key").alias(key), "rows", "kept", "mean")
        .agg(F.max("value").alias("largest"))
    )


def _in_any_tail(bounds: Collection[tuple[int, int, int, int]]) -> Column:
    """Build a literal range predicate covering all newly clipped values, for data skipping on the sorted counts."""
    value, predicate = F.col("value"), F.lit(False)
    lower_tails = [(old, new - 1) for old, _, new, _ in bounds]
    upper_tails = [(new + 1, old) for _, old, _, new in bounds]
    for ranges in (lower_tails, upper_tails):
        if ranges := [(start, end) for start, end in ranges if start <= end]:
            predicate |= value.between(
                min(start for start, _ in ranges), max(end for _, end in ranges)
            )
    return predicate


def _with_powers(counts: DataFrame) -> DataFrame:
    value = F.col("value")
    count = F.col("count").cast("decimal(19,0)")
    upper = F.call_function("div", value, F.lit(SPLIT_BASE))
    lower = value % SPLIT_BASE
    terms = {
        "total": value,
        "upper": upper * upper,
        "mixed": upper * lower,
        "lower": lower * lower,
    }
    return counts.withColumns({name: count * term for name, term in terms.items()})


def _collect_moments(counts: DataFrame) -> dict[Hashable, Moments]:
    sums = (
        counts.groupBy("key").sum("count", "total", "upper", "mixed", "lower").collect()
    )
    return {
        group: Moments(
            count,
            int(total),
            int(upper) * SPLIT_BASE**2 + 2 * int(mixed) * SPLIT_BASE + int(lower),
        )
        for group, count, total, upper, mixed, lower in sums
    }


def _join_group_stats(
    counts: DataFrame, group_stats: Mapping[Hashable, tuple], stats_schema: str
) -> DataFrame:
    """Inner join ``counts`` to ``group_stats``, whose columns are defined by the DDL string ``stats_schema``."""
    schema = f"_key {counts.schema['key'].dataType.simpleString()}, {stats_schema}"
    stats_df = create_dataframe(
        counts.sparkSession,
        [(group, *values) for group, values in group_stats.items()],
        schema,
    )
    return counts.join(F.broadcast(stats_df), F.expr("key <=> _key"))
