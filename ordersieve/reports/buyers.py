"""Customer-level reports. Orders are aggregated per customer before any join or ranking."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.cleaning.customers import get_distinct_customer_ids
from ordersieve.cleaning.orders import chronological_ordering
from ordersieve.functions.money import from_cents, coalesce_zero, safe_divide, to_cents
from ordersieve.functions.times import utc_date
from ordersieve.operators.ordered_scan import scan_in_order
from ordersieve.operators.quantiles import exact_quantiles
from ordersieve.operators.ranking import top_per_group
from ordersieve.reports.revenue import cast_revenue_to_money, order_count, wide_revenue
from ordersieve.sources.workspace import stage

TOP_SCORE = 5


def buyer_totals(valid_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known buyer's ``recency_days``, ``orders`` and ``revenue``, backed by materialized totals.

    Recency is the number of days from the buyer's last order to the latest order across all known buyers.
    """
    last_day = F.unix_date(utc_date(F.max("ts"))).alias("last_day")
    totals_df = valid_orders.groupBy("customer_id").agg(
        last_day, order_count(), wide_revenue()
    )
    buyers_df = stage(
        cast_revenue_to_money(
            totals_df.join(get_distinct_customer_ids(customers), "customer_id")
        ),
        "buyers",
    )
    recency = (buyers_df.agg(F.max("last_day")).first()[0] or 0) - F.col("last_day")
    return buyers_df.select(
        "customer_id", recency.alias("recency_days"), "orders", "revenue"
    )


def rfm_scores(buyers: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5 to ``buyer_totals``, based on the share of buyers who rank strictly lower.

    At least k/5 of buyers rank strictly lower if and only if the buyer exceeds the k-th quintile, so
    twelve thresholds determine all scores without sorting the buyers.
    """
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("orders"),
        "m_score": to_cents(F.col("revenue")),
    }
    metrics_df = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintiles = {f"quintile_{k}": Fraction(k, TOP_SCORE) for k in range(1, TOP_SCORE)}
    thresholds = {
        score: cutoffs
        for score, *cutoffs in exact_quantiles(
            metrics_df, "score", "merit", quintiles
        ).collect()
    }

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > cutoff).cast("int")
                for cutoff in thresholds.get(name, [])
            ),
            F.lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def compute_revenue_concentration(buyers: DataFrame) -> DataFrame:
    """Rank ``buyer_totals`` by descending revenue, with the cumulative revenue and share at each rank."""
    ranked_df = scan_in_order(
        buyers.select("customer_id", "revenue"),
        keys=[],
        order_by=[-F.col("revenue"), F.col("customer_id")],
        totals={"place": F.lit(1), "cents": to_cents(F.col("revenue"))},
    )
    total_cents = buyers.agg(F.sum(to_cents(F.col("revenue")))).scalar()
    return ranked_df.withColumns(
        {
            "cumulative_revenue": from_cents(F.col("cents")),
            "cumulative_share": safe_divide(F.col("cents"), total_cents),
        }
    ).drop("cents")


def top_per_country(
    valid_orders: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by revenue for each year and order country."""
    order_year = F.year(utc_date(F.col("ts"))).alias("order_year")
    totals_df = valid_orders.groupBy(order_year, "country", "customer_id").agg(
        wide_revenue()
    )
    joined_df = totals_df.join(customers.select("customer_id", "name"), "customer_id")
    top_df = top_per_group(
        joined_df,
        ["order_year", "country"],
        [F.desc("revenue"), F.asc("customer_id")],
        top_n,
    )
    return cast_revenue_to_money(top_df).select(
        "order_year", "country", "place", "customer_id", "name", "revenue"
    )


def lifetime_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row of lifetime metrics per customer, from valid orders with a nullable ``category``."""
    ts_bounds = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    category_totals_df = (
        orders.withColumns({"first_ts": F.col("ts"), "last_ts": F.col("ts")})
        .groupBy("customer_id", "category")
        .agg(order_count(), wide_revenue(), *ts_bounds)
    )
    sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("revenue"), "category")
    )
    lifetime_df = category_totals_df.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        wide_revenue("revenue"),
        *ts_bounds,
        F.min(sort_key).category.alias("top_category"),
    )
    return cast_revenue_to_money(
        get_distinct_customer_ids(customers)
        .join(lifetime_df, "customer_id", "left")
        .withColumns(
            {
                "orders": F.coalesce("orders", F.lit(0)),
                "revenue": coalesce_zero(F.col("revenue")),
            }
        )
    )


def order_sequence(
    clean_orders: DataFrame, shaped_like: DataFrame | None = None
) -> DataFrame:
    """Number each customer's orders chronologically, with the time since the previous order and cumulative revenue."""
    numbered_df = scan_in_order(
        clean_orders.select("order_id", "customer_id", "ts", "amount"),
        keys=["customer_id"],
        order_by=chronological_ordering(),
        totals={"order_no": F.lit(1), "cents": to_cents(F.col("amount"))},
        previous={"previous_ts": F.col("ts")},
        shaped_like=shaped_like,
    )
    return numbered_df.select(
        "order_id",
        "customer_id",
        "ts",
        "order_no",
        (F.unix_seconds("ts") - F.unix_seconds("previous_ts")).alias("gap_seconds"),
        from_cents(F.col("cents")).alias("revenue_so_far"),
    )
