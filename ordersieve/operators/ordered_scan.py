"""Running totals and lag values for groups of any size.

A window function sorts each group in a single task. This module instead splits large groups into
slices at sampled split points. Each slice is windowed independently, then a small broadcast table
supplies the totals and last row carried over from the preceding slices. The result does not depend
on the choice of split points.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordersieve.operators.skew import SAMPLE_ROWS_PER_SLICE, sample_distribution
from ordersieve.sources.workspace import pin, stage


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Add running totals and lag values in ascending order per group of ``keys`` (globally if ``keys`` is empty).

    ``order_by`` takes plain expressions, compared nulls first, that uniquely order the rows of a group.
    Each entry in ``totals`` adds a column with the cumulative sum of an integer expression, including
    the current row. Each entry in ``previous`` adds an expression's value from the previous row.

    ``df`` is read several times unless ``shaped_like`` provides a cheaper DataFrame with roughly the
    same rows. In that case ``shaped_like`` is sampled instead, and ``df`` is computed only once.
    """
    totals, previous = totals or {}, previous or {}
    # Without keys, all rows form one group. Use hash % 1 because a literal cannot be a hash join key.
    group_key = _to_struct(keys or [F.hash(*order_by) % 1]).alias("_group")
    sort_key = _to_struct(order_by).alias("_rank")
    split_points, max_splits = _sample_split_points(
        (df if shaped_like is None else shaped_like).select(group_key, sort_key)
    )
    if max_splits == 0:
        return df.withColumns(
            _build_window_columns(
                Window.partitionBy(*keys).orderBy(*order_by), totals, previous
            )
        )

    with_split_points = df.select("*", group_key, sort_key).join(
        F.broadcast(split_points), "_group", "left"
    )
    sliced = _with_slice(with_split_points, max_splits).select(*df.columns, "_slice")
    if shaped_like is not None:
        sliced = stage(sliced, "slices")
    window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    windowed = sliced.select("*", group_key).withColumns(
        {
            **_build_window_columns(window, totals, previous),
            "_opens": F.row_number().over(window) == 1,
        }
    )
    carryover = F.broadcast(
        _compute_slice_carryover(
            sliced.select("*", group_key, sort_key), totals, previous
        )
    )
    return windowed.join(carryover, ["_group", "_slice"], "left").select(
        *df.columns,
        *[
            (F.col(name) + F.coalesce(F.col("_carried")[name], F.lit(0))).alias(name)
            for name in totals
        ],
        *[
            F.when(F.col("_opens"), F.col("_carried")[name])
            .otherwise(F.col(name))
            .alias(name)
            for name in previous
        ],
    )


def _to_struct(fields: Sequence[Column | str]) -> Column:
    columns = [F.col(field) if isinstance(field, str) else field for field in fields]
    return F.struct(
        *[column.alias(f"part_{index}") for index, column in enumerate(columns)]
    )


def _build_window_columns(
    window: WindowSpec, totals: Mapping[str, Column], previous: Mapping[str, Column]
) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        **{
            name: F.coalesce(F.sum(value).over(cumulative_window), F.lit(0))
            for name, value in totals.items()
        },
        **{name: F.lag(value).over(window) for name, value in previous.items()},
    }


def _sample_split_points(keys_df: DataFrame) -> tuple[DataFrame | None, int]:
    """Return sorted split points (``_cuts``) for each group that fills a slice, and their maximum count per group.

    The sample size is fixed, so there are at most about ``MAX_SLICES`` split points across all groups.
    """
    sample = sample_distribution(keys_df)
    if sample is None:
        return None, 0
    row_number = F.row_number().over(Window.partitionBy("_group").orderBy("_rank"))
    split_points = pin(
        sample.withColumn("number", row_number)
        .filter(F.col("number") % SAMPLE_ROWS_PER_SLICE == 0)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_set("_rank")).alias("_cuts"))
    )
    return split_points, split_points.agg(F.max(F.size("_cuts"))).first()[0] or 0


def _with_slice(df: DataFrame, max_splits: int) -> DataFrame:
    """Add ``_slice``, the number of split points at or before the row, by binary search. Null for unsplit groups."""
    slice_index = F.col("_slice")
    indexed = df.withColumn("_slice", F.when(F.col("_cuts").isNotNull(), 0))
    for step in (2**bit for bit in reversed(range(max_splits.bit_length()))):
        at_or_after_split = F.get("_cuts", slice_index + (step - 1)) <= F.col("_rank")
        indexed = indexed.withColumn(
            "_slice", slice_index + F.when(at_or_after_split, step).otherwise(0)
        )
    # The explode is an optimization barrier. Without it, Catalyst would inline the search steps into
    # every downstream filter and join key, doubling the expression size with each step.
    return indexed.withColumn("_slice", F.explode(F.array(slice_index)))


def _compute_slice_carryover(
    sliced: DataFrame, totals: Mapping[str, Column], previous: Mapping[str, Column]
) -> DataFrame:
    """Compute the totals and lag values carried into each slice of a split group (at most two rows per split point)."""
    last_row = F.struct(
        "_rank", *[value.alias(name) for name, value in previous.items()]
    )
    summaries = (
        sliced.filter(F.col("_slice").isNotNull())
        .groupBy("_slice", "_group")
        .agg(
            F.max(last_row).alias("_last"),
            *[F.sum(value).alias(name) for name, value in totals.items()],
        )
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    carryover = F.struct(
        *[
            F.sum(name)
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(name)
            for name in totals
        ],
        *[F.lag(F.col("_last")[name]).over(window).alias(name) for name in previous],
    )
    return summaries.select("_group", "_slice", carryover.alias("_carried"))
