"""Boundary tests for query rules and parameters, using small synthetic datasets with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest

from ordersieve.catalog import get_all_queries
from tests.compare import assert_rows_equal
from tests.shops import customer, order, with_sent_at, write_tables

HUGE_AMOUNT = 6 * 10**15


@pytest.fixture
def shop(spark, tmp_path):
    """Provide a factory that writes input tables and returns a function to run a named query on them."""

    def make_query_runner(**tables):
        defaults = {
            "raw_orders": [],
            "raw_customers": [customer(1)],
            "products": [(1, "audio", 1.0)],
        }
        data_dir = write_tables(tmp_path, **defaults | tables)
        return lambda name, **options: get_all_queries()[name](
            spark, data_dir, **options
        )

    return make_query_runner


def order_on(day, order_id, **overrides):
    return order(order_id, ts=f"{day} 12:00:00", **overrides)


def test_customer_history_and_point_in_time_lookup(shop):
    rows = [
        ("Bo", "XB", "2024-01-01"),
        ("Al", None, "2024-01-01"),
        ("Al", "XC", "2024-03-01"),
    ]
    rows += [("Cy", "XD", "2024-2-1")]
    run_query = shop(
        raw_customers=[
            *[customer(1, *row) for row in rows],
            customer(None),
            customer(2, signup_date=None),
        ],
        raw_orders=[
            order_on("2023-12-31", 1),
            order_on("2024-02-29", 2),
            order_on("2024-03-01", 3),
            order(4, 2),
            order(5, 9),
        ],
    )
    january = date(2024, 1, 1)
    march = date(2024, 3, 1)
    assert_rows_equal(
        run_query("customer_history"),
        [(1, january, march, 1, "Al", None), (1, march, None, 2, "Al", "XC")],
    )
    assert_rows_equal(
        run_query("customer_at_order_time").drop("customer_id", "amount", "ts"),
        [
            (1, None, None, None),
            (2, january, "Al", None),
            (3, march, "Al", "XC"),
            (4, None, None, None),
        ],
    )


def test_waterfall_reconciles_when_raw_total_overflows_money_type(shop):
    invalid_orders = [
        order(2, amount=-2.005),
        order(3, amount=nan),
        order(4, ts="soon"),
        order(5, 9, amount=3.0),
    ]
    run_query = shop(raw_orders=[order(1, amount=6e15)] * 2 + invalid_orders)
    steps = [
        ("duplicate", 1, 6, 1, HUGE_AMOUNT),
        ("bad_amount", 2, 5, 2, Decimal("-2.01")),
        ("bad_timestamp", 3, 3, 1, 10),
    ]
    assert_rows_equal(
        run_query("waterfall_by_country").drop("country"),
        [*steps, ("orphan", 4, 2, 1, 3), ("clean", 5, 1, 1, HUGE_AMOUNT)],
    )


def test_average_order_value_when_total_overflows_money_type(shop):
    run_query = shop(raw_orders=[order(n, amount=6e15) for n in range(20)])
    assert_rows_equal(run_query("aov_by_signup_year"), [(2020, 6e15)])


def test_orphan_total_overflow_does_not_affect_customer_reports(shop):
    run_query = shop(
        raw_orders=[order(1), order(2, 9, amount=6e15), order(3, 9, amount=6e15)]
    )
    for name in (
        "top_ten_customers",
        "top_customers_per_country",
        "customer_lifetime_summary",
        "customer_rfm_scores",
    ):
        assert_rows_equal(run_query(name).select("customer_id", "revenue"), [(1, 10)])


def test_column_and_skew_profiles(shop):
    values = [
        (10, 0.0, "🛒é"),
        (10, -0.0, ""),
        (9, nan, None),
        (9, nan, None),
        (None, None, None),
    ]
    run_query = shop(
        raw_orders=[
            order(n, customer_id, amount=amount, country=country)
            for n, (customer_id, amount, country) in enumerate(values)
        ]
    )
    profile_df = run_query("column_profile").filter(
        "table_name = 'raw_orders' AND column_name IN ('amount', 'country')"
    )
    assert_rows_equal(
        profile_df.drop("table_name"),
        [("amount", 5, 1, 2, None), ("country", 5, 3, 2, 2)],
    )
    assert_rows_equal(
        run_query("key_skew_profile"),
        [
            ("order_id", 5, 1, 1.0, 1.0, 0.2, "0"),
            ("customer_id", 3, 2, 2.0, 1.0, 0.4, "9"),
            ("product_id", 1, 5, 5.0, 1.0, 1.0, "1"),
            ("country", 3, 3, 1.0, 3.0, 0.6, None),
        ],
    )


def test_csv_file_audit(shop):
    header = "customer_id,name,country,signup_date"
    texts = [header, '1,"a,b",XA,', "2,b", "3,c,XA,2020-01-01,x", "  ", None, header]
    lines = [(n, "c.csv", n, text) for n, text in enumerate(texts, 1)]
    run_query = shop(
        customer_csv_lines=lines, order_csv_lines=[(1, "o.csv", 1, header)]
    )
    expected = [
        ("customers", "c.csv", True, 4, 2, 1, 1, 1),
        ("orders", "o.csv", False, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(run_query("csv_file_audit"), expected)


def test_reject_rate_lookback_is_exactly_four_weeks(shop):
    january_orders = [order_on("2025-01-01", 1), order_on("2025-01-01", 2, amount=0.0)]
    january_orders += [
        order_on("2025-01-29", 3),
        order_on("2025-01-30", 4, amount=None),
    ]
    assert_rows_equal(
        shop(raw_orders=[*january_orders, order(5, ts=None)])("daily_reject_rates"),
        [
            (date(2025, 1, 1), 2, 1, 0.5, None),
            (date(2025, 1, 29), 1, 0, 0.0, 0.5),
            (date(2025, 1, 30), 1, 1, 1.0, 0.0),
            (None, 1, 1, 1.0, None),
        ],
    )


def test_orders_before_signup_and_cohort_retention(shop):
    days = ["2023-12-31", "2024-01-01", "2024-03-09", "2024-03-10", "2024-05-01"]
    run_query = shop(
        raw_customers=[
            customer(n, signup_date=f"2024-{day}")
            for n, day in [(1, "01-01"), (1, "03-10"), (2, "03-31")]
        ],
        raw_orders=[order_on(day, n) for n, day in enumerate(days)],
    )
    march = date(2024, 3, 1)
    assert_rows_equal(
        run_query("orders_before_signup"),
        [(1, date(2024, 3, 10), date(2024, 1, 1), 3, 30, 1)],
    )
    assert_rows_equal(
        run_query("signup_cohort_retention"),
        [(march, 0, 2, 1, 20, 0.5), (march, 2, 2, 1, 10, 0.5)],
    )


def test_cross_border_revenue_and_country_spellings(shop):
    run_query = shop(
        raw_orders=[
            order(1, amount=30.0),
            order(2, country=" xa"),
            order(3, country=None),
        ]
    )
    expected = [
        ("XA", "XA", 1, 30, 0.6),
        ("XA", " xa", 1, 10, 0.2),
        ("XA", None, 1, 10, 0.2),
    ]
    assert_rows_equal(run_query("cross_border_revenue"), expected)
    assert_rows_equal(run_query("country_spellings"), [(" xa", "XA", 1, 10, 0.25)])


def test_revenue_growth_is_null_when_prior_period_is_missing(shop):
    revenue_by_month = {"2024-01": 10.0, "2024-12": 20.0, "2025-01": 40.0}
    run_query = shop(
        raw_orders=[
            order_on(f"{month}-15", n, amount=amount)
            for n, (month, amount) in enumerate(revenue_by_month.items())
        ]
    )
    assert_rows_equal(
        run_query("monthly_revenue_growth").drop("country", "order_month"),
        [(10, 10, None, None), (20, 30, None, None), (40, 40, 2.0, 4.0)],
    )


def test_lifetime_summary_and_top_products(shop):
    sales = [(4, 5.0), (3, 5.0), (2, 5.0), (1, 35.0), (5, 50.0), (77, 900.0)]
    run_query = shop(
        raw_customers=[customer(1), customer(2)],
        products=[(n, "bags" if n < 5 else "audio", 1.0) for n in range(1, 6)],
        raw_orders=[
            order_on(f"2025-03-0{n}", n, product_id=product_id, amount=amount)
            for n, (product_id, amount) in enumerate(sales, 1)
        ],
    )
    active_customer = (
        1,
        6,
        1000,
        datetime(2025, 3, 1, 12),
        datetime(2025, 3, 6, 12),
        "audio",
    )
    assert_rows_equal(
        run_query("customer_lifetime_summary"),
        [active_customer, (2, 0, 0, None, None, None)],
    )
    assert_rows_equal(
        run_query("top_products_per_category").drop("order_month"),
        [
            ("bags", 1, 1, 35, 0.7),
            ("bags", 2, 2, 5, 0.1),
            ("bags", 3, 3, 5, 0.1),
            ("audio", 1, 5, 50, 1.0),
        ],
    )


def test_amount_outliers_respects_factor(shop):
    run_query = shop(
        raw_orders=[
            order(n, amount=amount)
            for n, amount in enumerate([8.0, 9.0, 10.0, 25.0, 25.01, 100.0])
        ]
    )
    assert_rows_equal(run_query("amount_outliers"), [])
    assert_rows_equal(
        run_query("amount_outliers", factor=2.5),
        [(4, 1, Decimal("25.01"), 10), (5, 1, 100, 10)],
    )


def test_suspected_double_orders_respects_within_seconds(shop):
    run_query = shop(
        raw_orders=[
            order(n, ts=f"2025-03-01 12:00:{second:02}")
            for n, second in enumerate([0, 5, 11])
        ]
    )
    assert_rows_equal(
        run_query("suspected_double_orders", within_seconds=5), [(1, 0, 1, 1, 10, 5)]
    )


def test_products_bought_together_respects_min_baskets(shop):
    baskets = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1)]
    run_query = shop(
        products=[(n, "audio", 1.0) for n in (1, 2, 3)],
        raw_orders=[
            order_on(f"2025-03-0{day}", n, product_id=product_id)
            for n, (day, product_id) in enumerate(baskets)
        ],
    )
    assert_rows_equal(run_query("products_bought_together"), [(1, 2, 2, 1.0)])
    assert_rows_equal(
        run_query("products_bought_together", min_baskets=1),
        [(1, 2, 2, 1.0), (1, 3, 1, 1.0), (2, 3, 1, 1.5)],
    )


def test_stream_customer_visits_respects_session_gap(shop):
    times = ["10:00:00", "10:05:00", "10:10:01"]
    run_query = shop(
        order_feed=[
            with_sent_at(order(n, ts=f"2026-07-01 {time}"), "2026-07-02")
            for n, time in enumerate(times)
        ]
    )
    assert_rows_equal(
        run_query("stream_customer_visits", gap_minutes=5).select("orders", "revenue"),
        [(2, 20), (1, 10)],
    )


def test_stream_await_customers_respects_wait_hours(shop):
    run_query = shop(
        order_feed=[with_sent_at(order(n, n), "2026-07-01 10:00") for n in (7, 8)],
        customer_feed=[
            with_sent_at(customer(7), "2026-07-01 11:30"),
            with_sent_at(customer(8), "2026-07-01 11:31"),
        ],
    )
    statuses_df = run_query("stream_await_customers", wait_hours=1.5).select(
        "order_id", "status"
    )
    assert_rows_equal(statuses_df, [(7, "released"), (8, "orphan")])


def test_feed_drift_report(shop):
    run_query = shop(
        raw_orders=[
            order(1, product_id=n % 2, amount=amount)
            for n, amount in enumerate([0.0, 2.0, 3.0, 4.0])
        ],
        order_feed=[
            *[
                with_sent_at(order(n, amount=amount, country="xa"), "2026-07-01")
                for n, amount in enumerate([-0.0, 5.0, inf])
            ],
            with_sent_at(order(9, product_id=None, amount=nan), "2026-07-02"),
        ],
    )
    expected_day_1 = [
        ("amount", 2, 4, 0.5),
        ("product_id", 3, 4, 0.5),
        ("country", 3, 4, 1.0),
    ]
    expected_day_2 = [
        ("amount", 0, 4, None),
        ("product_id", 0, 4, None),
        ("country", 1, 4, 0.0),
    ]
    assert_rows_equal(
        run_query("feed_drift_report").drop("load_date"),
        expected_day_1 + expected_day_2,
    )


def test_forecast_captures_yearly_seasonality(shop):
    june_orders = [
        order_on(f"{year}-06-15", year, product_id=2, amount=3000.0)
        for year in (2023, 2024, 2025)
    ]
    baseline_orders = [
        order_on(date.fromordinal(date(2026, 5, 31).toordinal() - 3 * n), n)
        for n in range(400)
    ]
    run_query = shop(
        raw_orders=june_orders + baseline_orders,
        products=[(1, "audio", 1.0), (2, "parasols", 1.0)],
    )
    assert (
        run_query("revenue_forecast")
        .filter("category = 'parasols' AND forecast > 1")
        .count()
        == 30
    )


@pytest.mark.parametrize("later", [[], [order_on("2026-05-31", 3)]])
def test_forecast_stays_finite_with_year_zero_orders(shop, later):
    run_query = shop(
        raw_orders=[
            order(1, ts="0000-01-01 00:00:00"),
            order_on("0000-01-08", 2, amount=900.0),
            *later,
        ]
    )
    assert (
        run_query("revenue_forecast")
        .filter("forecast BETWEEN 0 AND 10 AND revenue = 0")
        .count()
        == 30
    )
