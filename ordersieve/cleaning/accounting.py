"""Reconcile row counts to verify that cleaning neither loses nor double-counts rows.

Duplicates are counted on the raw table, where they can be aggregated before the shuffle. Other outcomes
are counted on the deduplicated rows. The two counts are computed independently, so they cross-check each other.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.orders import (
    BAD_AMOUNT,
    BAD_TIMESTAMP,
    CLEAN,
    DUPLICATE,
    ORPHAN,
    OUTCOMES,
)
from ordersieve.cleaning.shop import Shop
from ordersieve.errors import ReconciliationError
from ordersieve.functions.money import MONEY, to_money, wide_total
from ordersieve.operators.id_set import count_ids
from ordersieve.plans.together import run_together
from ordersieve.sources.workspace import pin

METRICS_SCHEMA = "item string, n long"


@dataclass(frozen=True)
class OrderCounts:
    """Row counts for the raw input (``start``), orders reaching the customer rule (``valid``) and each outcome."""

    start: int
    valid: int
    duplicate: int
    bad_amount: int
    bad_timestamp: int
    orphan: int
    clean: int

    def reconcile(self) -> None:
        """Raise ``ReconciliationError`` unless every row is accounted for."""
        if sum(getattr(self, outcome) for outcome in OUTCOMES) != self.start:
            raise ReconciliationError(
                f"rows at the start minus rows removed is not the clean rows: {self}"
            )
        if self.orphan + self.clean != self.valid:
            raise ReconciliationError(
                f"orphans and clean orders do not make up the valid orders: {self}"
            )


def count_outcome(outcome: str, weight: str | None = None) -> Column:
    """Return an aggregate that counts rows with the given outcome, or sums their ``weight`` column if given."""
    return _count_where(F.col("outcome") == outcome, weight)


def count_orders(
    raw_orders: DataFrame, judged_orders: DataFrame, weight: str | None = None
) -> OrderCounts:
    """Count orders by outcome and raise if the counts do not reconcile.

    If ``judged_orders`` is pre-aggregated, ``weight`` names the column holding each row's order count.
    """
    counts_df = judged_orders.agg(
        _count_where(F.col("valid"), weight).alias("valid"),
        *[
            count_outcome(outcome, weight).alias(outcome)
            for outcome in OUTCOMES
            if outcome != DUPLICATE
        ],
    )
    deduped_counts, raw_counts = run_together(
        raw_orders.sparkSession,
        counts_df.first,
        partial(count_ids, raw_orders, "order_id"),
    )
    counts = OrderCounts(
        start=raw_counts.rows, duplicate=raw_counts.repeats, **deduped_counts.asDict()
    )
    counts.reconcile()
    return counts


def quality_figures(
    shop: Shop, judged_orders: DataFrame, weight: str | None = None
) -> dict[str, int]:
    """Return reconciled data quality metrics in report order. See ``count_orders`` for ``weight``."""
    order_counts, customer_counts, product_count = run_together(
        judged_orders.sparkSession,
        partial(count_orders, shop.raw_orders, judged_orders, weight),
        partial(count_ids, shop.raw_customers, "customer_id"),
        shop.products.count,
    )
    return {
        "orders_start": order_counts.start,
        "duplicates_removed": order_counts.duplicate,
        "bad_amounts_removed": order_counts.bad_amount,
        "bad_timestamps_removed": order_counts.bad_timestamp,
        "orphans_set_aside": order_counts.orphan,
        "clean_orders": order_counts.clean,
        "customers_start": customer_counts.rows,
        "customer_dupes_removed": customer_counts.repeats,
        "clean_customers": customer_counts.distinct,
        "products_start": product_count,
    }


def outcome_counts(clean_name: str = "clean") -> list[Column]:
    """Return one row count aggregate per outcome, for use in a ledger entry."""
    aliases = {
        DUPLICATE: "duplicates",
        BAD_AMOUNT: "bad_amounts",
        BAD_TIMESTAMP: "bad_timestamps",
        ORPHAN: "orphans",
        CLEAN: clean_name,
    }
    return [count_outcome(outcome).alias(name) for outcome, name in aliases.items()]


def build_cleaning_waterfall(
    raw_orders: DataFrame, judged_orders: DataFrame, group_col: str
) -> DataFrame:
    """Return five rows per ``group_col`` value, with each step's input count and its outcome's row count and amount.

    Raises unless the total matches the raw row count and the deduplicated total matches the distinct order count.
    """
    deltas_df, raw_counts = run_together(
        raw_orders.sparkSession,
        partial(pin, _build_outcome_deltas(raw_orders, judged_orders, group_col)),
        partial(count_ids, raw_orders, "order_id"),
    )
    waterfall_counts = tuple(
        deltas_df.agg(
            _sum_rows_for_outcomes(*OUTCOMES), _sum_rows_for_outcomes(*OUTCOMES[1:])
        ).first()
    )
    if waterfall_counts != raw_counts:
        raise ReconciliationError(
            f"the waterfall's rows and orders {waterfall_counts} are not those of the input: {raw_counts}"
        )
    steps = [
        F.struct(
            F.lit(outcome).alias("outcome"),
            F.lit(index + 1).alias("step"),
            _sum_rows_for_outcomes(*OUTCOMES[index:]).alias("rows_in"),
            _sum_rows_for_outcomes(outcome).alias("row_count"),
            wide_total(F.when(F.col("outcome") == outcome, F.col("amount")))
            .cast(MONEY)
            .alias("amount"),
        )
        for index, outcome in enumerate(OUTCOMES)
    ]
    return (
        deltas_df.groupBy(group_col)
        .agg(F.array(*steps).alias("steps"))
        .select(group_col, F.inline("steps"))
    )


def _count_where(condition: Column, weight: str | None) -> Column:
    return (
        F.count_if(condition)
        if weight is None
        else F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))
    )


def _sum_rows_for_outcomes(*outcomes: str) -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("outcome").isin(*outcomes), F.col("rows"))), F.lit(0)
    )


def _build_outcome_deltas(
    raw_orders: DataFrame, judged_orders: DataFrame, group_col: str
) -> DataFrame:
    """Build count and amount deltas that treat all raw rows as duplicates, then move retained rows to their outcome."""

    def aggregate_by_outcome(orders: DataFrame) -> DataFrame:
        total_amount = wide_total(to_money(F.col("amount"))).alias("amount")
        return orders.groupBy(group_col, "outcome").agg(
            F.count("*").alias("rows"), total_amount
        )

    is_addition = F.col("sign") == 1
    adjustments_df = (
        aggregate_by_outcome(judged_orders)
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn(
            "outcome", F.when(is_addition, F.col("outcome")).otherwise(DUPLICATE)
        )
        .select(
            group_col,
            "outcome",
            *[(F.col(name) * F.col("sign")).alias(name) for name in ("rows", "amount")],
        )
    )
    return aggregate_by_outcome(
        raw_orders.withColumn("outcome", F.lit(DUPLICATE))
    ).unionByName(adjustments_df)
