"""What a query cost, read from the metrics of its executed plan. No web interface is involved."""

from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame


class ShuffleCost(NamedTuple):
    """The rows and bytes that went through shuffles, and the number of tasks that read them."""

    tasks: int
    rows: int
    bytes: int


def measure_shuffle_cost(collected: Iterable[DataFrame]) -> ShuffleCost:
    """The total for frames on which ``collect`` has been called. A shared shuffle counts once."""
    shuffles = dict(
        pair
        for frame in collected
        for pair in _iter_shuffles(frame._jdf.queryExecution().executedPlan())
    )
    return ShuffleCost(
        *map(sum, zip(ShuffleCost(0, 0, 0), *shuffles.values(), strict=True))
    )


def count_scanned_rows(collected: Iterable[DataFrame]) -> int:
    """The rows read from files for frames on which ``collect`` has been called. A shared scan counts once."""
    plans = [frame._jdf.queryExecution().executedPlan() for frame in collected]
    return sum(dict(pair for plan in plans for pair in _iter_scans(plan)).values())


def _iter_scans(node: Any) -> Iterator[tuple[int, int]]:
    name = node.nodeName()
    if name.startswith(("Scan parquet", "Scan csv")):
        yield node.id(), node.metrics().apply("numOutputRows").value()
    for child in _get_child_nodes(node, name):
        yield from _iter_scans(child)


def _iter_shuffles(
    node: Any, coalesced_to: int | None = None
) -> Iterator[tuple[int, ShuffleCost]]:
    def metric(name: str) -> int:
        return node.metrics().apply(name).value()

    name = node.nodeName()
    if name == "AQEShuffleRead":
        coalesced_to = metric("numPartitions")
    elif name == "Exchange":
        tasks = coalesced_to or metric("numPartitions")
        yield node.id(), ShuffleCost(
            tasks, metric("shuffleRecordsWritten"), metric("shuffleBytesWritten")
        )
        coalesced_to = None
    for child in _get_child_nodes(node, name):
        yield from _iter_shuffles(child, coalesced_to)


def _get_child_nodes(node: Any, name: str) -> list[Any]:
    if name == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    if name.endswith("QueryStage"):
        return [node.plan()]
    if name == "InMemoryTableScan":
        return [node.relation().cachedPlan()]
    children = node.children()
    return [children.apply(index) for index in range(children.size())]
