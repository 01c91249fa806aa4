"""Exact money arithmetic.

Raw amounts are doubles, whose sum depends on row order. They are rounded to cents once, during
cleaning, and all subsequent arithmetic is exact.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_LIMIT = 1e16
CENT = Decimal("0.01")
# A double guarantees 15 significant decimal digits of precision.
EXACT_CENTS_LIMIT = 1e13


def is_valid_amount(amount: Column) -> Column:
    """Check whether a raw amount is positive and fits in ``MONEY``. False for null, NaN and infinity."""
    return amount.isNotNull() & (amount > 0) & (amount < MONEY_LIMIT)


def to_money(amount: Column) -> Column:
    """Convert to ``MONEY``, rounding to cents with ties away from zero. Returns null on overflow."""
    # Casting a double to decimal goes through a string. Skip that cost for whole-cent amounts, the common case.
    cents = F.rint(amount * 100)
    is_whole_cents = (cents / 100 == amount) & (F.abs(amount) < EXACT_CENTS_LIMIT)
    return F.when(is_whole_cents, from_cents(cents.cast("long"))).otherwise(
        amount.try_cast(MONEY)
    )


def to_cents(amount: Column) -> Column:
    """Convert a ``MONEY`` value to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to ``MONEY``."""
    return (cents * F.lit(CENT)).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Sum ``MONEY`` values exactly, returning 0 if there are none.

    Sums integer cents because Spark's decimal sum needs an aggregation buffer wider than 64 bits,
    which makes a grouped sum take about 50% longer.
    """
    column = F.col(amount) if isinstance(amount, str) else amount
    return from_cents(F.coalesce(F.sum(to_cents(column)), F.lit(0)))


def wide_total(amount: Column | str) -> Column:
    """Sum like ``total``, but with higher precision for intermediate results that may overflow ``MONEY``."""
    return coalesce_zero(F.sum(amount))


def coalesce_zero(amount: Column) -> Column:
    """Replace a null amount with 0.00."""
    return F.coalesce(amount, F.lit(0).cast(MONEY))


def rounded_mean(total_amount: Column, count: Column) -> Column:
    """Compute the exact mean from a non-negative total and return it as a double, rounded half-up to cents."""
    return F.call_function("div", total_amount * 200 + count, count * 2) / 100


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
