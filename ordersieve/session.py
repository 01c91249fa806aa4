"""SparkSession setup and context managers for temporary configuration overrides."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default cache size of 100, and loads and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# In local mode a single JVM does all the work, and throughput matters more than short GC pauses.
LOCAL_DEFAULTS = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Any other classic (non-Connect) session produces the same results."""
    builder = SparkSession.builder.appName("ordersieve").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether ``master`` selects local mode, where all tasks share one process and file system."""
    return master.partition("[")[0] == "local"


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit, even after an exception."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def job_label(spark: SparkSession, label: str) -> Iterator[None]:
    """Set the description of Spark jobs started in the block, so they can be found in the event log."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(label)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)
