"""Order validation rules. A rejected row is attributed to the first rule it fails.

1. ``duplicate``: another row with the same ``order_id`` is kept instead.
2. ``bad_amount``: the amount is missing, not positive or too large for the money type.
3. ``bad_timestamp``: the timestamp cannot be parsed.
4. ``orphan``: the customer is unknown.

Rule order matters: deduplication runs before validation, and there is no fallback to another
duplicate if the retained row is invalid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.money import is_valid_amount, to_money
from ordersieve.functions.times import is_valid_timestamp, parse_validated_timestamp
from ordersieve.operators.ranking import first_per_key, flag_repeats
from ordersieve.operators.repeats import split_off_duplicates

DUPLICATE = "duplicate"
BAD_AMOUNT = "bad_amount"
BAD_TIMESTAMP = "bad_timestamp"
ORPHAN = "orphan"
CLEAN = "clean"
OUTCOMES = (DUPLICATE, BAD_AMOUNT, BAD_TIMESTAMP, ORPHAN, CLEAN)

# Deduplication keeps the row that sorts first by these columns, so the result is deterministic.
VALUE_COLUMNS = ("customer_id", "product_id", "amount", "ts", "country")


def deduplicate(raw_orders: DataFrame) -> DataFrame:
    """Return one unchanged row per ``order_id``. All null ids count as one order."""
    return first_per_key(raw_orders, ["order_id"], _dedup_ordering())


def deduplicate_stored(raw_orders: DataFrame) -> DataFrame:
    """Return the same rows as ``deduplicate``, shuffling only candidate duplicates. Use when rescanning is cheap."""
    unique_df, candidates_df = split_off_duplicates(raw_orders, "order_id")
    return unique_df.unionByName(deduplicate(candidates_df))


def flag_duplicates(raw_orders: DataFrame) -> DataFrame:
    """Add a ``repeated`` flag that is true for rows ``deduplicate`` would drop."""
    return flag_repeats(raw_orders, "order_id", _dedup_ordering())


def typed(orders: DataFrame) -> DataFrame:
    """Cast ``amount`` to ``MONEY`` and ``ts`` to a timestamp. Only meaningful for valid orders."""
    return orders.withColumns(
        {
            "amount": to_money(F.col("amount")),
            "ts": parse_validated_timestamp(F.col("ts")),
        }
    )


def is_valid_order() -> Column:
    """Check whether a raw order row has a valid amount and timestamp."""
    return is_valid_amount(F.col("amount")) & is_valid_timestamp(F.col("ts"))


def validate(orders: DataFrame) -> DataFrame:
    """Filter to orders with a valid amount and timestamp, and cast both columns."""
    return typed(orders.filter(is_valid_order()))


def outcome(is_duplicate: Column, is_known_customer: Column) -> Column:
    """Build the ``outcome`` column: the first rule that a raw order row fails, or ``clean``."""
    return (
        F.when(is_duplicate, DUPLICATE)
        .when(~is_valid_amount(F.col("amount")), BAD_AMOUNT)
        .when(~is_valid_timestamp(F.col("ts")), BAD_TIMESTAMP)
        .when(~is_known_customer, ORPHAN)
        .otherwise(CLEAN)
        .alias("outcome")
    )


def filter_by_outcome(classified_orders: DataFrame, target_outcome: str) -> DataFrame:
    """Filter to rows with the given outcome and drop the ``outcome`` and ``valid`` columns."""
    return classified_orders.filter(F.col("outcome") == target_outcome).drop(
        "outcome", "valid"
    )


def get_bad_amount_orders(orders: DataFrame) -> DataFrame:
    """Filter deduplicated orders to those with an invalid amount, adding the rejection reason as ``fault``."""
    amount = F.col("amount")
    reason = (
        F.when(amount.isNull(), "missing")
        .when(amount <= 0, "not_positive")
        .otherwise("out_of_range")
    )
    return orders.filter(~is_valid_amount(amount)).withColumn("fault", reason)


def get_bad_timestamp_orders(orders: DataFrame) -> DataFrame:
    """Filter deduplicated orders to those with a valid amount but an invalid timestamp."""
    return orders.filter(
        is_valid_amount(F.col("amount")) & ~is_valid_timestamp(F.col("ts"))
    )


def chronological_ordering() -> list[Column]:
    """Return sort keys for clean orders: timestamp, then order id with nulls last."""
    return [F.col("ts"), F.col("order_id").isNull(), F.col("order_id")]


def _dedup_ordering() -> list[Column]:
    return [F.asc_nulls_last(name) for name in VALUE_COLUMNS]
