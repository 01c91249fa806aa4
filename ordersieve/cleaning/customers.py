"""Deduplicate customers and match orders to them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.times import parse_date
from ordersieve.operators.id_set import IdSet
from ordersieve.operators.ranking import first_per_key


def latest_record_ordering() -> list[Column]:
    """Return sort keys that rank a customer's rows by raw signup date string descending, then name and country."""
    return [
        F.desc_nulls_last("signup_date"),
        F.asc_nulls_last("name"),
        F.asc_nulls_last("country"),
    ]


def get_latest_records(raw_customers: DataFrame) -> DataFrame:
    """Return the latest signup row per ``customer_id``, unchanged. All null ids count as one customer."""
    return first_per_key(raw_customers, ["customer_id"], latest_record_ordering())


def get_distinct_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null ``customer_id`` values."""
    return customers.select("customer_id").dropna().distinct()


def build_customer_history(raw_customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from rows with valid dates. Each numbered version is valid until the next begins.

    Rows are first deduplicated by customer and date, so the number of dates bounds each window partition.
    """
    dated_df = raw_customers.withColumn("valid_from", parse_date(F.col("signup_date")))
    versions_df = first_per_key(
        dated_df.dropna(subset=["customer_id", "valid_from"]),
        ["customer_id", "valid_from"],
        latest_record_ordering(),
    )
    version_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return versions_df.select(
        "customer_id",
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
        F.row_number().over(version_window).alias("version_no"),
        "name",
        "country",
    )


class KnownCustomers:
    """The set of ids in a customer table, built once and reused across lookups."""

    def __init__(self, customers: DataFrame) -> None:
        self._ids = IdSet(customers, "customer_id")

    def flag(
        self,
        orders: DataFrame,
        spread_by: str = "order_id",
        shaped_like: DataFrame | None = None,
    ) -> DataFrame:
        """Add a ``known_customer`` flag. Null ids never match. See ``IdSet.flag`` for the options."""
        return self._ids.flag(orders, "known_customer", spread_by, shaped_like)


def known(flagged_orders: DataFrame) -> DataFrame:
    """Return the orders that ``KnownCustomers.flag`` matched to a customer."""
    return flagged_orders.filter("known_customer").drop("known_customer")


def unknown(flagged_orders: DataFrame) -> DataFrame:
    """Return the orders that ``KnownCustomers.flag`` did not match to a customer."""
    return flagged_orders.filter(~F.col("known_customer")).drop("known_customer")
