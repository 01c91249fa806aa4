"""A shop's raw tables and the cleaned views derived from them."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.cleaning import orders
from ordersieve.cleaning.customers import (
    KnownCustomers,
    known,
    get_latest_records,
    unknown,
)
from ordersieve.operators.lookup import JoinType, LookupJoin
from ordersieve.operators.skew import origin
from ordersieve.plans.together import run_together
from ordersieve.sources.csv_files import EXPORT_FILE_NAMES, read_export, write_export
from ordersieve.sources.schemas import RAW_TABLES, TABLE_SCHEMAS
from ordersieve.sources.tables import read_table
from ordersieve.sources.workspace import stage


class Shop:
    """Shop data with views built on first access. Views are lazy query plans, not materialized data.

    Join strategies are chosen from raw table statistics, which are cheap to compute and bound the cleaned tables.
    """

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        """``read`` loads a table by name: ``raw_orders``, ``raw_customers`` or ``products``."""
        self._read = read

    @classmethod
    def from_frames(cls, **tables: DataFrame) -> Self:
        """Create a dataset from existing DataFrames, keyed by table name."""
        return cls(tables.__getitem__)

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a dataset from the Parquet tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def from_csv(
        cls, spark: SparkSession, export_dir: str, multi_line: bool = False
    ) -> Self:
        """A shop over ``orders.csv``, ``customers.csv`` and ``products.csv`` in ``export_dir``. See ``staged``."""
        return cls(
            lambda name: read_export(
                spark,
                f"{export_dir}/{EXPORT_FILE_NAMES[name]}",
                TABLE_SCHEMAS[name],
                multi_line,
            )
        )

    def to_csv(self, export_dir: str) -> None:
        """Write the raw tables to three new CSV directories that ``from_csv`` can read."""
        self._for_each(
            RAW_TABLES,
            lambda table, name: write_export(
                table, f"{export_dir}/{EXPORT_FILE_NAMES[name]}"
            ),
        )

    def staged(self, table_names: Sequence[str] = RAW_TABLES) -> Self:
        """Return a dataset with the given raw tables staged as Parquet, so text is parsed only once."""
        staged_tables = dict(
            zip(table_names, self._for_each(table_names, stage), strict=True)
        )
        return type(self)(
            lambda name: (
                staged_tables[name] if name in staged_tables else self._read(name)
            )
        )

    @cached_property
    def raw_orders(self) -> DataFrame:
        """The raw order export."""
        return self._read("raw_orders")

    @cached_property
    def raw_customers(self) -> DataFrame:
        """The raw customer export."""
        return self._read("raw_customers")

    @cached_property
    def products(self) -> DataFrame:
        """The product catalogue, with one row per product."""
        return self._read("products")

    @cached_property
    def customers(self) -> DataFrame:
        """The latest record for each customer."""
        return get_latest_records(self.raw_customers)

    @cached_property
    def known_customers(self) -> KnownCustomers:
        """The set of customer ids that orders are matched against."""
        return KnownCustomers(self.raw_customers)

    @cached_property
    def kept_orders(self) -> DataFrame:
        """Raw orders deduplicated by ``order_id``."""
        return orders.deduplicate(self.raw_orders)

    @cached_property
    def valid_orders(self) -> DataFrame:
        """Typed orders that pass the first three rules, including both clean and orphan orders.

        Per-customer aggregations start from this view and join the totals to ``customers``, which
        drops orphans without an order-level join.
        """
        return orders.validate(self.kept_orders)

    @cached_property
    def flagged_orders(self) -> DataFrame:
        """Valid orders with a ``known_customer`` flag."""
        return self.known_customers.flag(self.valid_orders, shaped_like=self.raw_orders)

    @cached_property
    def clean_orders(self) -> DataFrame:
        """Orders that pass all four rules."""
        return known(self.flagged_orders)

    @cached_property
    def orphan_orders(self) -> DataFrame:
        """Valid orders with no matching customer."""
        return unknown(self.flagged_orders)

    @cached_property
    def rough_orders(self) -> DataFrame:
        """Typed but uncleaned orders, used as a cheap approximation of the clean orders for planning."""
        return orders.typed(self.raw_orders)

    @cached_property
    def judged_orders(self) -> DataFrame:
        """Deduplicated raw orders with ``outcome`` and ``valid`` columns added."""
        deduped_df = self.kept_orders.withColumn("valid", orders.is_valid_order())
        flagged_df = self.known_customers.flag(deduped_df, shaped_like=self.raw_orders)
        return flagged_df.select(
            *deduped_df.columns, orders.outcome(F.lit(False), F.col("known_customer"))
        )

    @cached_property
    def tagged_orders(self) -> DataFrame:
        """All raw order rows with an ``outcome`` column added."""
        orders_df = orders.flag_duplicates(
            self.raw_orders.select("*", origin("order_id"))
        )
        flagged_df = self.known_customers.flag(
            orders_df, spread_by="origin", shaped_like=self.raw_orders
        )
        return flagged_df.select(
            *self.raw_orders.columns,
            orders.outcome(F.col("repeated"), F.col("known_customer")),
        )

    @cached_property
    def catalogued_orders(self) -> DataFrame:
        """Clean orders with a matching product in the catalogue, enriched with its ``category``."""
        return self.join_products(self.clean_orders, "inner", "category")

    def of_known_customers(self, orders_df: DataFrame) -> DataFrame:
        """Drop orphans from a DataFrame derived from ``valid_orders``. Cheapest after most rows are filtered out."""
        return known(self.known_customers.flag(orders_df, shaped_like=self.raw_orders))

    def clean_deliveries(self, feed_df: DataFrame) -> DataFrame:
        """Return the clean orders from the order feed, where all duplicates are exact copies."""
        return known(
            self.known_customers.flag(
                orders.validate(feed_df).distinct(), shaped_like=feed_df
            )
        )

    def join_products(
        self, orders_df: DataFrame, how: JoinType, *columns: str
    ) -> DataFrame:
        """Join a DataFrame derived from this shop's orders to the given product catalogue columns."""
        products_df = self.products.select("product_id", *columns)
        return LookupJoin.measure(self.raw_orders, products_df, "product_id").join(
            orders_df, products_df, how, "order_id"
        )

    def clean_orders_with(self, *columns: Column | str) -> DataFrame:
        """Return clean orders enriched with customer columns. A single join adds the columns and drops orphans."""
        lookup = LookupJoin.measure(
            self.raw_orders,
            self.raw_customers.select("customer_id", *columns),
            "customer_id",
        )
        return lookup.join(
            self.valid_orders,
            self.customers.select("customer_id", *columns),
            "inner",
            "order_id",
        )

    def _for_each(
        self, table_names: Sequence[str], action: Callable[[DataFrame, str], Any]
    ) -> list[Any]:
        tables = [self._read(name) for name in table_names]
        actions = [
            partial(action, table, name)
            for table, name in zip(tables, table_names, strict=True)
        ]
        return run_together(tables[0].sparkSession, *actions)


class ColumnarShopDataset(Shop):
    """A dataset for columnar files that finds duplicate order ids first to avoid shuffling the other orders."""

    @cached_property
    def kept_orders(self) -> DataFrame:
        """Raw orders deduplicated by ``order_id``."""
        return orders.deduplicate_stored(self.raw_orders)
