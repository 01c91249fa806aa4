"""Run vectorised Python functions on the executors in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ordersieve.llm.arrays import iter_chunk_slices
from ordersieve.session import is_local

CHUNK_BYTES = 1 << 20
# Added to each row's estimated size, so that empty texts also count towards the chunk limit.
ROW_OVERHEAD_BYTES = 128


def distribute_package(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster, ship it with ``--py-files``."""
    sc = spark.sparkContext
    root = str(Path(__file__).parents[2])
    paths = [path for path in sc.environment.get("PYTHONPATH", "").split(":") if path]
    if is_local(sc.master) and root not in paths:
        sc.environment["PYTHONPATH"] = ":".join([*paths, root])


def make_vectorised_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of texts or lists, which must not be null.

    Task memory scales with the chunk size or the largest value, whichever is greater. Each result is
    yielded immediately.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in split_batches(
            (pa.record_batch({"values": values}) for values in batches),
            "values",
            chunk_bytes,
        ):
            yield func(chunk["values"])

    distribute_package(SparkSession.active())
    return F.arrow_udf(apply_in_chunks, return_type)


def map_batches_to_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch and return the resulting tuples as a DataFrame with the DDL ``schema``."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_struct_array(pa.array(list(func(batch)), row_type))
            for batch in batches
        )

    return df.mapInArrow(map_batches, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most about ``max_bytes`` bytes of ``column``."""
    for batch in batches:
        for row_slice in iter_chunk_slices(
            _estimate_row_bytes(batch[column]), max_bytes
        ):
            yield batch[row_slice]
        # Workers are reused, and Arrow's allocator would otherwise retain its peak allocation across tasks.
        pa.default_memory_pool().release_unused()


def _estimate_row_bytes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return (
            values.value_lengths().to_numpy().astype(np.int64)
            * values.type.value_type.byte_width
            + ROW_OVERHEAD_BYTES
        )
    return pc.binary_length(values).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
