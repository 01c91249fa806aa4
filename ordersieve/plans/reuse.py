"""Scoped DataFrame caching."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def reused(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``frame`` for all actions inside the block, and unpersist it on exit.

    Lineage is preserved, so partitions can be recomputed if an executor is lost.
    """
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()
