"""Find connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
count never increases, and the number of steps grows logarithmically with component size.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.operators.lookup import LookupJoin
from ordersieve.plans.sizing import fits_broadcast
from ordersieve.sources.workspace import pin


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, identified by the component's minimum node id.

    ``raw_edges`` must have two columns of non-null ids. Direction, duplicates and self-loops are ignored.
    """
    edges = pin(
        raw_edges.select(
            F.greatest(*raw_edges.columns).alias("high"),
            F.least(*raw_edges.columns).alias("low"),
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    # The edge count never grows, so edges that can be broadcast now can be broadcast at every step.
    can_broadcast = fits_broadcast(edges)
    steps = cycle([_large_star, _small_star])
    steps_without_change = 0
    while steps_without_change < 2:
        edges = pin(
            next(steps)(edges, can_broadcast)
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        steps_without_change = (
            steps_without_change + 1 if edges.filter("moved").isEmpty() else 0
        )
    roots = edges.select("low", "low").distinct()
    return edges.select("high", "low").union(roots).toDF("node", "component")


def _large_star(edges: DataFrame, small: bool) -> DataFrame:
    """Reconnect each edge's ``high`` endpoint to the minimum neighbour of its ``low`` endpoint."""
    return _with_parent(edges, small, of="low", spread_by="high").select(
        "high",
        F.coalesce("parent", "low").alias("low"),
        F.col("parent").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, small: bool) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    is_moved = F.col("low") != F.col("parent")
    return _with_parent(edges, small, of="high", spread_by="low").select(
        F.when(is_moved, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("parent").alias("low"),
        is_moved.alias("moved"),
    )


def _with_parent(edges: DataFrame, small: bool, of: str, spread_by: str) -> DataFrame:
    """Add ``parent``: the minimum neighbour of the endpoint in column ``of``, or null if no neighbour is smaller."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF(of, "parent")
    lookup = LookupJoin(of, broadcast=True) if small else LookupJoin.shuffled(edges, of)
    return lookup.join(edges, parents, "left", spread_by)
