"""Streaming revenue aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.customers import known, get_latest_records
from ordersieve.cleaning.orders import validate
from ordersieve.functions.times import utc_hour
from ordersieve.reports.revenue import order_count, revenue
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.stored_table import StoredTable, upsert_totals
from ordersieve.streaming.runner import StreamJob, first_deliveries

HOURLY_REVENUE_SCHEMA = (
    "order_hour timestamp, country string, revenue decimal(18,2), orders long"
)
TOP_CUSTOMERS_SCHEMA = "place int, customer_id long, name string, revenue decimal(18,2)"


class HourlyRevenue(StreamJob):
    """Maintains revenue and order counts per country and order hour in ``figures``, with no limit on lateness."""

    def __init__(self, raw_customers: DataFrame, output_dir: str) -> None:
        super().__init__(raw_customers, output_dir)
        self.figures = StoredTable(
            self.spark,
            f"{output_dir}/hourly_revenue",
            HOURLY_REVENUE_SCHEMA,
            key=["order_hour", "country"],
        )

    def prepare(self, order_feed: DataFrame) -> DataFrame:
        return first_deliveries(validate(order_feed).drop("product_id", "sent_at"))

    def store(self, batch_df: DataFrame, version: int) -> None:
        orders = known(self.known_customers.flag(batch_df))
        increments = orders.groupBy(
            utc_hour(F.col("ts")).alias("order_hour"), "country"
        ).agg(revenue(), order_count())
        upsert_totals(self.figures, version, increments)


class TopCustomers(StreamJob):
    """Maintains the top ``count`` customers by revenue in ``leaders``.

    The state store holds a running total per customer, and each batch contains the updated totals.
    Totals never decrease, so the new top N is a subset of the updated customers and the previous top N.
    Names are looked up only for the new top N.
    """

    def __init__(
        self, raw_customers: DataFrame, output_dir: str, count: int = 10
    ) -> None:
        super().__init__(raw_customers, output_dir)
        self.count = count
        self.leaders = StoredTable(
            self.spark,
            f"{output_dir}/top_customers",
            TOP_CUSTOMERS_SCHEMA,
            key=["place"],
        )

    def prepare(self, order_feed: DataFrame) -> DataFrame:
        orders = first_deliveries(
            validate(order_feed).select("order_id", "customer_id", "amount")
        )
        return orders.groupBy("customer_id").agg(revenue())

    def store(self, batch_df: DataFrame, version: int) -> None:
        batch_top = self._best(
            known(self.known_customers.flag(batch_df, spread_by="customer_id"))
        )
        prev_top = self.leaders.read(version - 1).select(*batch_top.columns)
        new_top = self._best(
            batch_top.union(prev_top)
            .groupBy("customer_id")
            .agg(F.max("revenue").alias("revenue"))
        )
        revenues = dict(new_top.collect())
        customers = get_latest_records(
            self.raw_customers.filter(F.col("customer_id").isin(list(revenues)))
        )
        names = dict(customers.select("customer_id", "name").collect())
        rows = [
            (rank, customer, names[customer], revenues[customer])
            for rank, customer in enumerate(revenues, 1)
        ]
        self.leaders.write_changes(
            version, create_dataframe(self.spark, rows, TOP_CUSTOMERS_SCHEMA)
        )

    def _best(self, totals: DataFrame) -> DataFrame:
        return totals.orderBy(F.desc("revenue"), "customer_id").limit(self.count)
