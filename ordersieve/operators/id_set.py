"""Count the ids in a large table and run id membership tests using bitmaps."""

from functools import cached_property
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.bitmaps import (
    bitmap_agg,
    null_safe_block_and_mask,
    block_index,
    holds,
)
from ordersieve.operators.id_ranges import build_id_range_filter
from ordersieve.operators.lookup import LookupJoin
from ordersieve.plans.sizing import broadcast_if_small, fits_broadcast, is_tiny
from ordersieve.sources.workspace import pin, stage


class IdCounts(NamedTuple):
    """A table's row count and distinct id count. Null counts as one id."""

    rows: int
    distinct: int

    @property
    def repeats(self) -> int:
        """The number of duplicate rows, excluding the first row of each id."""
        return self.rows - self.distinct


def count_ids(table: DataFrame, key: str) -> IdCounts:
    """Return exact row and distinct id counts in a single pass over the id column."""
    ids_per_block = F.coalesce(F.bit_count(bitmap_agg(key)), F.lit(1))
    block_counts = table.groupBy(block_index(key)).agg(
        F.count("*").alias("rows"), ids_per_block.alias("ids")
    )
    row_count, distinct_count = block_counts.agg(F.sum("rows"), F.sum("ids")).first()
    return IdCounts(row_count or 0, distinct_count or 0)


class LookupIds:
    """The ids in one column of a batch, including null, aggregated once for reuse across lookups.

    ``nearby`` is their ``build_id_range_filter`` predicate. ``bitmaps`` is the DataFrame that ``match_ids``
    joins against, already marked for broadcast if it is small enough.
    """

    def __init__(self, batch: DataFrame, key: str) -> None:
        blocks = pin(
            _build_bitmaps(
                batch, key, F.min(key).alias("low"), F.max(key).alias("high")
            )
        )
        # Ranges never split a block, so each block's min and max yield the same ranges as the full set of ids.
        self.nearby = build_id_range_filter(
            blocks.select(F.explode(F.array("low", "high")).alias(key)), key
        )
        self.bitmaps = broadcast_if_small(blocks.drop("low", "high"))


def match_ids(
    df: DataFrame,
    ids: DataFrame | LookupIds,
    key: str,
    how: Literal["left_semi", "left_anti"],
) -> DataFrame:
    """Run a null-safe semi or anti join of ``df`` against ``ids``. The ids in ``df`` are expected to be unique.

    Encoding the ids as bitmaps lets far more of them fit in a broadcast, which avoids shuffling ``df``.
    """
    block, mask = null_safe_block_and_mask(key)
    bitmaps = (
        ids.bitmaps
        if isinstance(ids, LookupIds)
        else broadcast_if_small(_build_bitmaps(ids, key))
    )
    join_condition = (block == F.col("_block")) & (
        mask.bitwiseAND(F.col("_bitmap")) != 0
    )
    return df.join(bitmaps, join_condition, how)


def _build_bitmaps(ids: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    block, mask = null_safe_block_and_mask(key)
    return ids.groupBy(block.alias("_block")).agg(
        F.bit_or(mask).alias("_bitmap"), *aggregates
    )


class IdSet:
    """The non-null ids in one column of a table, stored as bitmaps.

    About 100 million sequential ids fit in a broadcast this way, so membership tests need no shuffle.
    Larger sets fall back to a shuffle join with salting for hot blocks.
    """

    def __init__(self, table: DataFrame, key: str) -> None:
        self.key = key
        bitmaps = (
            table.dropna(subset=key)
            .groupBy(block_index(key).alias("_block"))
            .agg(bitmap_agg(key).alias("_bitmap"))
        )
        self._bitmaps = (
            bitmaps if is_tiny(bitmaps) else stage(bitmaps, f"{key}-bitmaps")
        )

    def flag(
        self,
        df: DataFrame,
        flag_col: str,
        spread_by: str,
        shaped_like: DataFrame | None = None,
    ) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether each row's id is in the set.

        See ``LookupJoin.join`` for ``spread_by``. If ``df`` is expensive to compute, pass a cheaper
        DataFrame as ``shaped_like`` for hot key detection.
        """
        block = block_index(self.key).alias("_block")
        if self._fits_broadcast:
            lookup = LookupJoin("_block", broadcast=True)
        else:
            lookup = LookupJoin.shuffled(
                (df if shaped_like is None else shaped_like).select(block), "_block"
            )
        joined = lookup.join(df.select("*", block), self._bitmaps, "left", spread_by)
        return joined.select(*df.columns, holds("_bitmap", self.key).alias(flag_col))

    @property
    def flags_in_place(self) -> bool:
        """Whether ``flag`` preserves the input's partitioning and row order."""
        return self._fits_broadcast

    @cached_property
    def _fits_broadcast(self) -> bool:
        return fits_broadcast(self._bitmaps)
