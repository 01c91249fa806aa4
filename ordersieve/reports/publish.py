"""Publish the standard reports as CSV, each as a single sorted file in its own folder."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.money import wide_total
from ordersieve.functions.times import SECONDS_PER_DAY, utc_month
from ordersieve.operators.lookup import join_dimension
from ordersieve.plans.together import run_together
from ordersieve.reports import revenue
from ordersieve.sources.csv_files import read_output_csv, write_sorted_csv
from ordersieve.sources.workspace import pin, stage

ACCOUNTING_FOLDER = "cleaning_accounting"
# These reports are sorted by descending revenue. All others are sorted by their first column.
RANKED_BY_REVENUE = {
    "revenue_by_country",
    "revenue_by_country_sql",
    "top_ten_customers",
    "revenue_by_category",
}


def publish(name: str, answer: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the folder ``name`` under ``output_dir`` with the report, and read it back."""
    path = f"{output_dir}/{name}"
    revenue_sort = [F.desc("revenue")] if name in RANKED_BY_REVENUE else []
    write_sorted_csv(answer, path, *revenue_sort, F.asc(answer.columns[0]))
    return read_output_csv(answer.sparkSession, path, answer.schema)


def stage_buyers(clean_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Eagerly materialize the result of ``revenue.aggregate_revenue_by_customer`` for downstream reuse."""
    return stage(
        revenue.aggregate_revenue_by_customer(clean_orders, customers), "buyers"
    )


def publish_standard_answers(
    clean_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    output_dir: str,
    year: int,
    staged_buyers: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Publish all seven standard reports and return them by name.

    ``clean_orders`` should be materialized because it is scanned three times: once to aggregate by
    month, country and category (four reports), once to aggregate by customer (two reports), and once
    for the SQL statement, which needs order-level rows. Pass the result of ``stage_buyers`` as
    ``staged_buyers`` to skip the second scan.
    """
    spark = clean_orders.sparkSession
    totals_df, buyers_df = run_together(
        spark,
        partial(pin, _monthly_totals(clean_orders, products)),
        lambda: (
            stage_buyers(clean_orders, customers)
            if staged_buyers is None
            else staged_buyers
        ),
    )
    catalogued_df = totals_df.filter("catalogued")
    reports = {
        "revenue_by_country": totals_df.groupBy("country").agg(
            revenue.revenue(), F.sum("orders").alias("orders")
        ),
        "revenue_by_country_sql": revenue.run_sql(
            clean_orders, revenue.REVENUE_BY_COUNTRY_STATEMENT
        ),
        "top_ten_customers": revenue.top_customers(buyers_df),
        "revenue_by_category": revenue.by_category(catalogued_df),
        "aov_by_signup_year": revenue.average_order_value_by_signup_year(buyers_df),
        "monthly_revenue": revenue.by_month(totals_df, year),
        "best_category_per_country": revenue.best_category_per_country(catalogued_df),
    }
    published_dfs = run_together(
        spark, *[partial(publish, name, df, output_dir) for name, df in reports.items()]
    )
    return dict(zip(reports, published_dfs, strict=True))


def _monthly_totals(clean_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pre-aggregate to one order-like row per month, country and category, with ``ts`` set to the month start."""
    catalogue_df = products.select(
        "product_id", "category", F.lit(True).alias("catalogued")
    )
    month_start = F.timestamp_seconds(
        F.unix_date(utc_month(F.col("ts"))).cast("long") * SECONDS_PER_DAY
    )
    return (
        join_dimension(
            clean_orders, catalogue_df, "product_id", "left", spread_by="order_id"
        )
        .groupBy(month_start.alias("ts"), "country", "category", "catalogued")
        .agg(wide_total("amount").alias("amount"), revenue.order_count())
    )
