"""Benchmark query variants and verify that they produce the same results."""

import statistics
import time
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.errors import ReconciliationError
from ordersieve.plans.costs import count_scanned_rows, measure_shuffle_cost
from ordersieve.plans.reuse import reused
from ordersieve.session import job_label, scoped_settings
from ordersieve.settings import get_shuffle_partitions
from ordersieve.sources.literals import create_dataframe

RESULT_SCHEMA = (
    "comparison string, variant string, setup string, applicable boolean, seconds double, cache_fill_seconds double, "
    "scanned_rows long, shuffle_tasks long, shuffle_rows long, shuffle_bytes long, median_task_rows double, "
    "max_task_rows long, answer_rows long, answer_checksum string, same_answer boolean"
)


@dataclass(frozen=True)
class Variant:
    """A query variant that computes ``answers`` under the given ``settings``, with ``cached`` held in memory.

    A variant with no ``answers`` is not applicable. ``shuffled`` is the step whose rows are counted per task.
    """

    setup: str
    answers: Sequence[DataFrame]
    settings: Mapping[str, int | bool] = field(default_factory=dict)
    cached: DataFrame | None = None
    shuffled: DataFrame | None = None


class Measurement(NamedTuple):
    """A variant's performance metrics and an order-independent fingerprint of its result rows."""

    seconds: float | None = None
    cache_fill_seconds: float | None = None
    scanned_rows: int | None = None
    shuffle_tasks: int | None = None
    shuffle_rows: int | None = None
    shuffle_bytes: int | None = None
    median_task_rows: float | None = None
    max_task_rows: int | None = None
    answer_rows: int | None = None
    answer_checksum: str | None = None


Comparisons = Mapping[str, Mapping[str, Variant]]


def compare(
    spark: SparkSession,
    comparisons: Comparisons,
    runs: int = 1,
    warm_ups: Comparisons | None = None,
) -> DataFrame:
    """Return one row of metrics per variant, reporting the fastest of ``runs`` warm runs.

    ``warm_ups`` are the same comparisons over fewer rows. Without them, each variant warms up on its full input.
    Raises ``ReconciliationError`` if the variants in a comparison produce different results.
    """
    rows = []
    for name, variants in comparisons.items():
        fingerprints = set()
        for variant_name, variant in variants.items():
            applicable = bool(variant.answers)
            warm_up = warm_ups[name][variant_name] if warm_ups else None
            result = (
                measure(spark, variant, f"{name}, {variant_name}", runs, warm_up)
                if applicable
                else Measurement()
            )
            fingerprints |= (
                {(result.answer_rows, result.answer_checksum)} if applicable else set()
            )
            if len(fingerprints) > 1:
                raise ReconciliationError(
                    f"{name}: '{variant.setup}' changes the answer"
                )
            rows.append(
                (
                    name,
                    variant_name,
                    variant.setup,
                    applicable,
                    *result,
                    applicable or None,
                )
            )
    return create_dataframe(spark, rows, RESULT_SCHEMA)


def measure(
    spark: SparkSession,
    variant: Variant,
    label: str,
    runs: int = 1,
    warm_up: Variant | None = None,
) -> Measurement:
    """Benchmark a variant by fully evaluating its results ``runs`` times, then restore the session state.

    An initial untimed run compiles code and starts workers. It uses ``warm_up`` if given, or else the variant itself.
    """
    with job_label(spark, label), scoped_settings(spark, variant.settings):
        if warm_up is not None:
            with _cache_context(warm_up):
                _run_untimed(warm_up)
        start_time, durations = time.perf_counter(), []
        with _cache_context(variant):
            cache_fill_seconds = (
                None
                if variant.cached is None
                else round(time.perf_counter() - start_time, 3)
            )
            if warm_up is None:
                _run_untimed(variant)
            for _ in range(runs):
                start_time, digests = time.perf_counter(), [
                    _digest(result_df) for result_df in variant.answers
                ]
                results = [digest.collect()[0] for digest in digests]
                durations.append(time.perf_counter() - start_time)
            io_metrics = count_scanned_rows(digests), *measure_shuffle_cost(digests)
        skew_metrics = None, None
        if variant.shuffled is not None:
            skew_metrics = compute_task_skew(
                variant.shuffled.groupBy(F.spark_partition_id()).count(),
                get_shuffle_partitions(spark),
            )
    checksum = "-".join(
        f"{int(result.checksum or 0) % 2**64:016x}" for result in results
    )
    row_count = sum(result.rows for result in results)
    return Measurement(
        round(min(durations), 3),
        cache_fill_seconds,
        *io_metrics,
        *skew_metrics,
        row_count,
        checksum,
    )


def compute_task_skew(rows_per_task: DataFrame, num_tasks: int) -> tuple[float, int]:
    """Return the median and maximum rows per task from (task, count) rows, padded with zeros to ``num_tasks``."""
    counts = [count for _, count in rows_per_task.collect()]
    counts += [0] * (num_tasks - len(counts))
    return float(statistics.median(counts)), max(counts)


def _cache_context(variant: Variant) -> AbstractContextManager:
    return nullcontext() if variant.cached is None else reused(variant.cached)


def _run_untimed(variant: Variant) -> None:
    for result_df in variant.answers:
        _digest(result_df).collect()


def _digest(answer: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
    return answer.agg(F.count("*").alias("rows"), F.sum(row_hash).alias("checksum"))
