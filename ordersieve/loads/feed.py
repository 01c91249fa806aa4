"""Split a feed into incremental loads by the UTC date of ``sent_at``.

A ledger, written last, records each day's row count at load time. A day is pending whenever its count
in the feed differs from the ledger: it is new, it has more rows, or its load was interrupted. Loading
a day is idempotent, so every row takes effect exactly once.

Python code represents dates as days since the Unix epoch, as feed dates may be out of range for ``datetime``.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.errors import ReconciliationError
from ordersieve.functions.times import SECONDS_PER_DAY, utc_date
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.stored_table import StoredTable

DEFAULT_MAX_LOADS = 3
LOADED_DAYS_SCHEMA = "load_date date, rows_in long"
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


@dataclass(frozen=True)
class Load:
    """A batch of feed ``rows`` for one or more days, with their ``load_date`` and daily row counts."""

    rows: DataFrame
    rows_per_day: dict[int, int]

    def reconcile(self, ledger_rows: DataFrame, *outcome_columns: str) -> None:
        """Raise ``ReconciliationError`` unless each day's ``outcome_columns`` sum to its row count in the feed."""
        processed_counts = dict(
            ledger_rows.select(
                F.unix_date("load_date"), sum(map(F.col, outcome_columns))
            ).collect()
        )
        if processed_counts != self.rows_per_day:
            raise ReconciliationError(
                f"the feed holds {self.rows_per_day}, but the load accounts for {processed_counts}"
            )


def get_pending_loads(
    feed: DataFrame, ledger: StoredTable, max_loads: int
) -> list[Load]:
    """Group the pending days into at most ``max_loads`` loads, oldest first."""
    if max_loads < 1:
        raise ValueError("a feed needs at least one load")
    feed_counts = feed.groupBy(F.unix_date(utc_date(F.col("sent_at")))).count()
    pending_days = sorted(
        feed_counts.exceptAll(
            ledger.read().select(F.unix_date("load_date"), "rows_in")
        ).collect()
    )
    days_per_load = max(math.ceil(len(pending_days) / max_loads), 1)
    batches = [
        dict(pending_days[start : start + days_per_load])
        for start in range(0, len(pending_days), days_per_load)
    ]
    return [Load(filter_feed_by_days(feed, list(batch)), batch) for batch in batches]


def filter_feed_by_days(feed: DataFrame, days: list[int]) -> DataFrame:
    """Filter the feed to the given days and add ``load_date``. The scan skips files outside the date range."""
    start = _micros_to_timestamp(min(days) * MICROS_PER_DAY)
    end = _micros_to_timestamp((max(days) + 1) * MICROS_PER_DAY - 1)
    rows_in_range = feed.filter(F.col("sent_at").between(start, end)).withColumn(
        "load_date", utc_date(F.col("sent_at"))
    )
    return rows_in_range.filter(F.unix_date("load_date").isin(days))


def merge_in_loads(
    feed: DataFrame,
    table: StoredTable,
    merge: Callable[[DataFrame], None],
    max_loads: int,
) -> None:
    """Call ``merge(rows)`` for each pending load, tracking progress in a ledger next to the target table."""
    ledger = StoredTable(
        table.spark,
        f"{table.folder}_loaded_days",
        LOADED_DAYS_SCHEMA,
        key=["load_date"],
    )
    for load in get_pending_loads(feed, ledger, max_loads):
        merge(load.rows)
        daily_counts = create_dataframe(
            table.spark, load.rows_per_day.items(), "day int, rows_in long"
        )
        ledger.write_changes(
            ledger.version() + 1,
            daily_counts.withColumn("load_date", F.date_from_unix_date("day")),
        )


def _micros_to_timestamp(micros: int) -> Column:
    return F.timestamp_micros(F.lit(min(max(micros, -(2**63)), 2**63 - 1)))
