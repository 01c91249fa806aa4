"""Report queries over the Parquet tables in ``data_dir``.

Queries that write output take an ``output_dir``, which defaults to a new folder in shared storage,
and return the rows as written.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.cleaning.shop import Shop
from ordersieve.functions.labels import (
    LARGE_THRESHOLD,
    MEDIUM_THRESHOLD,
    LabelRule,
    make_size_rule,
)
from ordersieve.operators.sampling import stratified_sample
from ordersieve.reports import (
    breakdowns,
    buyers,
    enriched,
    estimates,
    products,
    revenue,
    sizes,
    trends,
)
from ordersieve.reports.publish import publish
from ordersieve.sources.workspace import new_workspace_folder, stage


def revenue_by_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write revenue and order count per order country to CSV."""
    report = revenue.by_country(Shop.from_parquet(spark, data_dir).clean_orders)
    return publish(
        "revenue_by_country",
        report,
        output_dir or new_workspace_folder(spark, "answers"),
    )


def revenue_by_country_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the SQL version of ``revenue_by_country``. The ``clean_orders`` temp view stays registered."""
    report = revenue.run_sql(
        Shop.from_parquet(spark, data_dir).clean_orders,
        revenue.REVENUE_BY_COUNTRY_STATEMENT,
    )
    return publish(
        "revenue_by_country_sql",
        report,
        output_dir or new_workspace_folder(spark, "answers"),
    )


def top_ten_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top ten customers by revenue, including their names, to CSV."""
    shop = Shop.from_parquet(spark, data_dir)
    report = revenue.top_customers(
        revenue.aggregate_revenue_by_customer(shop.valid_orders, shop.customers)
    )
    return publish(
        "top_ten_customers",
        report,
        output_dir or new_workspace_folder(spark, "answers"),
    )


def revenue_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write revenue per product category to CSV, excluding unknown products."""
    report = revenue.by_category(Shop.from_parquet(spark, data_dir).catalogued_orders)
    return publish(
        "revenue_by_category",
        report,
        output_dir or new_workspace_folder(spark, "answers"),
    )


def aov_by_signup_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write average order value per customer signup year to CSV."""
    shop = Shop.from_parquet(spark, data_dir)
    report = revenue.average_order_value_by_signup_year(
        revenue.aggregate_revenue_by_customer(shop.valid_orders, shop.customers)
    )
    return publish(
        "aov_by_signup_year",
        report,
        output_dir or new_workspace_folder(spark, "answers"),
    )


def monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = revenue.REPORT_YEAR,
) -> DataFrame:
    """Write monthly revenue for one calendar year to CSV."""
    report = revenue.by_month(Shop.from_parquet(spark, data_dir).clean_orders, year)
    return publish(
        "monthly_revenue", report, output_dir or new_workspace_folder(spark, "answers")
    )


def best_category_per_country(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the highest-revenue category in each order country to CSV."""
    report = revenue.best_category_per_country(
        Shop.from_parquet(spark, data_dir).catalogued_orders
    )
    return publish(
        "best_category_per_country",
        report,
        output_dir or new_workspace_folder(spark, "answers"),
    )


def revenue_by_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's home country rather than the order country."""
    shop = Shop.from_parquet(spark, data_dir)
    return revenue.aggregate_revenue_by_customer_country(
        revenue.aggregate_revenue_by_customer(shop.valid_orders, shop.customers)
    )


def recent_revenue_by_category(
    spark: SparkSession, data_dir: str, since: date = revenue.RECENT_SINCE
) -> DataFrame:
    """Aggregate revenue by product category for orders placed on or after ``since``."""
    return revenue.by_category(
        revenue.filter_orders_since(
            Shop.from_parquet(spark, data_dir).catalogued_orders, since
        )
    )


def recent_orders_by_month(
    spark: SparkSession, data_dir: str, since: date = revenue.RECENT_SINCE
) -> DataFrame:
    """Count orders of catalogued products placed on or after ``since``, by month of the year."""
    return revenue.count_by_month(
        revenue.filter_orders_since(
            Shop.from_parquet(spark, data_dir).catalogued_orders, since
        )
    )


def order_size_counts(
    spark: SparkSession,
    data_dir: str,
    medium_threshold: float = MEDIUM_THRESHOLD,
    large_threshold: float = LARGE_THRESHOLD,
) -> DataFrame:
    """Count small, medium and large orders."""
    return sizes.count_orders_by_size(
        Shop.from_parquet(spark, data_dir).clean_orders,
        medium_threshold,
        large_threshold,
    )


def label_orders_custom_rule(
    spark: SparkSession, data_dir: str, rule: LabelRule | None = None
) -> DataFrame:
    """Label every clean order with a custom Python rule.

    If no rule is given, apply the default size rule and validate its labels against the standard counts.
    """
    orders = Shop.from_parquet(spark, data_dir).clean_orders
    if rule is not None:
        return sizes.label_orders(orders, rule)
    labelled_orders = stage(
        sizes.label_orders(orders, make_size_rule()), "labelled-orders"
    )
    sizes.validate_size_counts(labelled_orders)
    return labelled_orders


def enriched_orders_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean orders with customer and product details, partitioned by month."""
    orders = enriched.enrich_orders(Shop.from_parquet(spark, data_dir))
    return enriched.publish_by_month(
        orders, output_dir or new_workspace_folder(spark, "tables")
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and buyers by year, country and category, including all subtotals."""
    return breakdowns.build_revenue_cube(
        Shop.from_parquet(spark, data_dir).catalogued_orders
    )


def cross_border_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between revenue by order country and by customer country, per country pair."""
    shop = Shop.from_parquet(spark, data_dir)
    return breakdowns.cross_border(
        shop.clean_orders_with(F.col("country").alias("customer_country"))
    )


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date revenue per country, with month-over-month and year-over-year ratios."""
    return trends.compute_monthly_growth(
        Shop.from_parquet(spark, data_dir).clean_orders
    )


def trailing_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category, with trailing 28-day revenue and distinct buyers."""
    return trends.compute_trailing_metrics_by_category(
        Shop.from_parquet(spark, data_dir).catalogued_orders
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each signup-month cohort."""
    shop = Shop.from_parquet(spark, data_dir)
    return trends.compute_cohort_retention(shop.valid_orders, shop.customers)


def top_customers_per_country(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top customers per order country and year."""
    shop = Shop.from_parquet(spark, data_dir)
    return buyers.top_per_country(shop.valid_orders, shop.customers, count)


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime orders, revenue and favourite category per customer, including those with no orders."""
    shop = Shop.from_parquet(spark, data_dir)
    return buyers.lifetime_summary(
        shop.join_products(shop.valid_orders, "left", "category"), shop.raw_customers
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and revenue, relative to all other buyers."""
    shop = Shop.from_parquet(spark, data_dir)
    return buyers.rfm_scores(buyers.buyer_totals(shop.valid_orders, shop.raw_customers))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and compute the top customers' share of the total."""
    shop = Shop.from_parquet(spark, data_dir)
    return buyers.compute_revenue_concentration(
        buyers.buyer_totals(shop.valid_orders, shop.raw_customers)
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically to distinguish first from repeat purchases."""
    shop = Shop.from_parquet(spark, data_dir)
    return buyers.order_sequence(shop.clean_orders, shaped_like=shop.rough_orders)


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the best-selling products per category and month, with their share of category revenue."""
    return products.top_per_category(
        Shop.from_parquet(spark, data_dir).catalogued_orders, count
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 2
) -> DataFrame:
    """Find pairs of products bought by the same customer on the same day."""
    return products.find_copurchased_pairs(
        Shop.from_parquet(spark, data_dir).catalogued_orders, min_baskets
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the graph of customers' purchase sequences."""
    shop = Shop.from_parquet(spark, data_dir)
    return products.compute_product_pagerank(
        shop.catalogued_orders, shop.products, shaped_like=shop.rough_orders
    )


def clipped_order_value(
    spark: SparkSession, data_dir: str, deviations: float = 3
) -> DataFrame:
    """Compute average order value per category, clipping outliers such as mistyped and bulk amounts."""
    return products.clipped_order_value(
        Shop.from_parquet(spark, data_dir).catalogued_orders, deviations
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and year-to-date distinct buyers per country."""
    return estimates.estimate_distinct_buyers(
        Shop.from_parquet(spark, data_dir).clean_orders
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per country, for choosing size thresholds."""
    return estimates.estimate_amount_quantiles(
        Shop.from_parquet(spark, data_dir).clean_orders
    )


def stratified_order_sample(
    spark: SparkSession, data_dir: str, rows_per_country: int = 200, seed: int = 42
) -> DataFrame:
    """Return a reproducible, weighted sample of clean orders, stratified so the largest country does not dominate."""
    return stratified_sample(
        Shop.from_parquet(spark, data_dir).clean_orders,
        "country",
        "order_id",
        rows_per_country,
        seed,
    )
