"""Label orders by their amount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.errors import ReconciliationError
from ordersieve.functions.labels import (
    LARGE_THRESHOLD,
    MEDIUM_THRESHOLD,
    LabelRule,
    apply_label_rule,
    size_label,
)


def count_orders_by_size(
    orders: DataFrame,
    medium_threshold: float = MEDIUM_THRESHOLD,
    large_threshold: float = LARGE_THRESHOLD,
) -> DataFrame:
    """Count small, medium and large orders."""
    return orders.groupBy(
        size_label(F.col("amount"), medium_threshold, large_threshold).alias("size")
    ).count()


def label_orders(orders: DataFrame, rule: LabelRule) -> DataFrame:
    """Return each order's id and amount, with the ``size`` label assigned by ``rule``."""
    return orders.select(
        "order_id", "amount", apply_label_rule(F.col("amount"), rule).alias("size")
    )


def validate_size_counts(labelled_orders: DataFrame) -> None:
    """Raise ``ReconciliationError`` if the label counts differ from the standard size counts."""
    count_deltas = F.stack(
        F.lit(2), F.col("size"), F.lit(1), size_label(F.col("amount")), F.lit(-1)
    ).alias("size", "surplus")
    if (
        not labelled_orders.select(count_deltas)
        .groupBy("size")
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus != 0")
        .isEmpty()
    ):
        raise ReconciliationError(
            "the rule's labels do not add up to the standard size counts"
        )
