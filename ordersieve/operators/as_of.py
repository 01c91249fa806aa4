"""As-of join: match each fact to the dimension version in effect on its date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.lookup import LookupJoin
from ordersieve.sources.workspace import stage


def join_as_of(
    facts: DataFrame,
    versions: DataFrame,
    join_key: str,
    as_of_date: Column,
    spread_by: str,
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Add the columns of the latest version with ``valid_from <= as_of_date``, or nulls if there is none.

    ``versions`` must have at most one row per key and date, which bounds the size of each key's timeline.
    Facts are joined to their timeline array in one skew-safe join and the version is found by binary
    search, so the join never fans out. See ``LookupJoin.join`` for ``spread_by``. ``shaped_like`` is an
    optional, cheaper DataFrame to use instead of ``facts`` when detecting hot keys.
    """
    version = F.struct("valid_from", *versions.drop(join_key, "valid_from").columns)
    timelines = stage(
        versions.groupBy(join_key).agg(
            F.sort_array(F.collect_list(version)).alias("_timeline")
        ),
        "timelines",
    )
    timeline = F.col("_timeline")

    def binary_search_step(position: Column, bit: Column) -> Column:
        next_position = position + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(timeline, next_position - 1)["valid_from"] <= as_of_date,
            next_position,
        ).otherwise(position)

    bits = F.sequence(F.length(F.bin(F.array_size(timeline))) - 1, F.lit(0))
    effective_version = F.get(
        timeline, F.aggregate(bits, F.lit(0), binary_search_step) - 1
    ).alias("_current")
    lookup = LookupJoin.measure(
        facts if shaped_like is None else shaped_like, timelines, join_key
    )
    joined = lookup.join(facts, timelines, "left", spread_by)
    return joined.select(*facts.columns, effective_version).select(
        *facts.columns, "_current.*"
    )
