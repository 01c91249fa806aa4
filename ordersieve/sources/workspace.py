"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ordersieve.session import is_local
from ordersieve.sources.storage import (
    delete_temp_folder,
    delete_temp_folder_on_exit,
    new_temp_folder,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without this, the shuffle files of a completed step stay on disk until JVM garbage collection runs.
EAGER_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}

_staging_folders: ContextVar[list[str]] = ContextVar("interim_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not is_local(context.master):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="ordersieve-")
        )
    return context.getCheckpointDir()


def new_workspace_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path in shared storage."""
    return new_temp_folder(f"{get_shared_folder(spark)}/{purpose}")


def pin(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint. Cheapest for small DataFrames."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a Parquet staging table that is kept for the lifetime of the application.

    Unlike a checkpoint, the table supports pruning on read and gives Spark size statistics.
    """
    spark = frame.sparkSession
    folder = new_workspace_folder(spark, purpose)
    frame.write.parquet(folder, mode="errorifexists", partitionBy=partition_by)
    delete_temp_folder_on_exit(spark, folder)
    _staging_folders.get([]).append(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def stage_result(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Stage the DataFrame returned by ``build``, then delete the intermediate tables that ``build`` staged."""
    intermediate_folders = []
    try:
        token = _staging_folders.set(intermediate_folders)
        try:
            frame = build()
        finally:
            _staging_folders.reset(token)
        return stage(frame, purpose)
    finally:
        for folder in intermediate_folders:
            delete_temp_folder(spark, folder)


@contextmanager
def staged_briefly(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the files on exit. Use for large tables read only inside the ``with`` block."""
    spark = frame.sparkSession
    folder = new_workspace_folder(spark, purpose)
    try:
        frame.write.parquet(folder, mode="errorifexists")
        yield spark.read.schema(frame.schema).parquet(folder)
    finally:
        delete_temp_folder(spark, folder)
