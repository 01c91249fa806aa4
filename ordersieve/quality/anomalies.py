"""Detect anomalous orders that pass all cleaning rules."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.money import total
from ordersieve.functions.times import parse_date, utc_date
from ordersieve.operators.lookup import LookupJoin, join_dimension
from ordersieve.operators.ordered_scan import scan_in_order
from ordersieve.operators.quantiles import exact_quantiles
from ordersieve.sources.workspace import pin, stage


def find_orders_before_signup(
    valid_orders: DataFrame, raw_customers: DataFrame, shaped_like: DataFrame
) -> DataFrame:
    """Summarize each customer's orders that predate the signup date retained by cleaning.

    An earlier record for the same customer can explain such an order. ``unexplained_orders`` counts
    those that predate even the customer's earliest signup date.
    """
    signup_dates = raw_customers.select("customer_id", "signup_date")
    signups = signup_dates.groupBy("customer_id").agg(
        parse_date(F.max("signup_date")).alias("signup_date"),
        F.min(parse_date(F.col("signup_date"))).alias("first_signup_date"),
    )
    order_date = utc_date(F.col("ts"))
    return (
        LookupJoin.measure(shaped_like, signup_dates, "customer_id")
        .join(valid_orders, signups, "inner", spread_by="order_id")
        .filter(order_date < F.col("signup_date"))
        .groupBy(*signups.columns)
        .agg(
            F.count("*").alias("early_orders"),
            total("amount").alias("early_revenue"),
            F.count_if(order_date < F.col("first_signup_date")).alias(
                "unexplained_orders"
            ),
        )
    )


def find_double_submissions(
    orders: DataFrame, within_seconds: int = 60, shaped_like: DataFrame | None = None
) -> DataFrame:
    """Return orders placed within ``within_seconds`` of the previous one with the same customer, product and amount."""
    match_keys = ["customer_id", "product_id", "amount"]
    with_previous = scan_in_order(
        orders.select("order_id", "ts", *match_keys).dropna(
            subset=["order_id", "customer_id", "product_id"]
        ),
        keys=match_keys,
        order_by=[F.col("ts"), F.col("order_id")],
        previous={"previous_order_id": F.col("order_id"), "previous_ts": F.col("ts")},
        shaped_like=shaped_like,
    )
    gap_seconds = F.unix_seconds("ts") - F.unix_seconds("previous_ts")
    suspected_duplicates = with_previous.filter(gap_seconds <= within_seconds)
    return suspected_duplicates.select(
        "order_id", "previous_order_id", *match_keys, gap_seconds.alias("gap_seconds")
    )


def amount_outliers(clean_orders: DataFrame, factor: float = 10) -> DataFrame:
    """Return orders whose amount exceeds ``factor`` times the exact median amount for their product."""
    amounts = stage(
        clean_orders.select("order_id", "product_id", "amount").dropna(
            subset="product_id"
        ),
        "amounts",
    )
    medians = pin(
        exact_quantiles(
            amounts, "product_id", "amount", {"median_amount": Fraction(1, 2)}
        )
    )
    with_medians = join_dimension(
        amounts, medians, "product_id", "inner", spread_by="order_id"
    )
    return with_medians.filter(
        F.col("amount") > F.col("median_amount") * Decimal(str(factor))
    )
