"""Builders for small shop test datasets. All names, values and malformed text are synthetic."""

import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ordersieve.cleaning.shop import Shop
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.schemas import CUSTOMERS_SCHEMA, ORDERS_SCHEMA, TABLE_SCHEMAS

NOON = "2025-03-01 12:00:00"
HOT_CUSTOMER_ID = 2**40

EDGE_CASE_AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -3.005,
    0.004,
    1.005,
    2.675,
    1e16,
    -1e300,
    5e-324,
    123456789.125,
]
TYPICAL_AMOUNTS = [10.0, 10.0, 19.99, 50.0, 50.01, 200.0, 200.004, 200.005]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-03-01",
    "2025-03-01T12:00:00",
    "2025-03-01 12:00:00.5",
    "2025-03-01 12:00:00\n",
    " 2025-03-01 12:00:00",
    "2025-3-1 1:2:3",
    "2025-02-30 00:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 23:59:60",
    "0000-00-00 00:00:00",
    "２０２５-03-01 12:00:00",
    "1582-10-10 08:00:00",
    "1969-12-31 23:59:59",
    "2024-02-29 00:00:00",
    "2024-12-31 23:59:59",
    "2025-01-01 00:00:00",
    "2025-03-09 02:30:00",
    "2026-01-01 00:00:00",
    "8999-12-31 23:59:59",
]
COUNTRIES = ["XA"] * 8 + ["XB", "XB", "xa", "XA ", "", None, 'X,"C"', "Ö"]
NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann ",
    "Bo",
    "ÉLAN",
    "élan",
    'Cy "C", Jr',
    "c\\o Di",
    "two\nlines",
    "a\r\nb",
    "🛒",
    "～",
]
SIGNUPS = [
    None,
    "",
    "unknown",
    "2025-02-30",
    "2025-1-1",
    "01/02/2020",
    "2020-01-31",
    "2024-12-31",
    "2025-03-01",
]
CATEGORIES = ["audio", "bags, luggage", "café", "", None]
CSV_CELLS = ["", '""', "7", "+7", "-07", " 7", "7.0", '"7"', "C7", "#7", "9" * 20]
CSV_CELLS += ['"12,5"', " 1.5e2 ", ".5", "5.", "5d", "NaN", "Inf", "-Inf", "infinity"]
CSV_CELLS += [
    NOON,
    f'"{NOON}"',
    " XA ",
    '"a ""b"", c"',
    '""""',
    '"c\\"',
    "c\\o",
    "ヅ🛒",
    "x" * 5000,
]


def order(
    order_id, customer_id=1, product_id=1, amount=10.0, ts=NOON, country="XA"
) -> tuple:
    """Build a raw order row with valid defaults."""
    return (order_id, customer_id, product_id, amount, ts, country)


def customer(customer_id, name="Ann", country="XA", signup_date="2020-01-01") -> tuple:
    """Build a raw customer row."""
    return (customer_id, name, country, signup_date)


def with_sent_at(row: tuple, sent_at: str) -> tuple:
    """Append a UTC publish timestamp to a row to make a feed record."""
    return (*row, datetime.fromisoformat(sent_at).replace(tzinfo=UTC))


def make_shop(
    spark: SparkSession,
    orders: Sequence,
    customers: Sequence = (customer(1),),
    products: Sequence = (),
) -> Shop:
    """Build a ``Shop`` from the given rows."""
    tables = {"raw_orders": orders, "raw_customers": customers, "products": products}
    return Shop.from_frames(
        **{
            name: create_dataframe(spark, rows, TABLE_SCHEMAS[name])
            for name, rows in tables.items()
        }
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append the rows to each named table in ``data_dir`` as one Parquet file."""
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all shop tables with nulls, ties, boundary values and hot keys."""
    rng = random.Random(seed)

    def make_random_order(order_id, start: datetime, days: int) -> tuple:
        placed_at = start + timedelta(
            days=rng.randrange(days),
            seconds=rng.choice([0, 60, 61, 1800, 3600, 5401, 86399]),
        )
        return order(
            order_id,
            rng.choice([HOT_CUSTOMER_ID] * 20 + [None, *range(-2, 45)]),
            rng.choice([1] * 6 + [None, *range(14)]),
            rng.choice(EDGE_CASE_AMOUNTS if rng.random() < 0.2 else TYPICAL_AMOUNTS),
            (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if rng.random() < 0.15
                else rng.choice([NOON] + [str(placed_at)] * 4)
            ),
            rng.choice(COUNTRIES),
        )

    def make_random_customer(ids: list) -> tuple:
        return customer(
            rng.choice(ids),
            rng.choice(NAMES),
            rng.choice(COUNTRIES),
            rng.choice(SIGNUPS),
        )

    def with_random_sent_at(row: tuple) -> tuple:
        delay = timedelta(
            days=rng.randrange(6), microseconds=rng.choice([0, 0, 1, -1, 60_000_000])
        )
        return (*row, datetime(2026, 10, 30, tzinfo=UTC) + delay)

    def with_duplicates(rows: list[tuple], hot_key_copies: int) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * hot_key_copies
        return rng.sample(rows, len(rows))

    def make_csv_lines(header: list[str], count: int) -> list[tuple]:
        def make_random_line(line_no: int) -> str | None:
            cells = [
                str(line_no % 300),
                str(line_no % 90),
                "1",
                "9.5",
                NOON,
                "XA",
                "extra",
            ][: rng.randrange(1, 12)]
            fuzzed_cells = [
                rng.choice(CSV_CELLS) if rng.random() < 0.3 else cell for cell in cells
            ]
            return rng.choice(
                [None, "", "   ", "\t", ",".join(header)]
                + [",".join(fuzzed_cells)] * 30
            )

        valid_header = ",".join(header)
        reversed_header = ",".join(reversed(header))
        headers = [
            (0, "a.csv", 1, valid_header),
            (1, "b.csv", 1, reversed_header),
            (2, "c.csv", 1, None),
        ]
        return headers + [
            (n, rng.choice(["a.csv", "b.csv", "d.csv"]), n, make_random_line(n))
            for n in range(3, count)
        ]

    order_ids = [5, *range(1200), *range(0, 1200, 9), *[None] * 150]
    return {
        "raw_orders": with_duplicates(
            [make_random_order(n, datetime(2024, 11, 1), 620) for n in order_ids],
            hot_key_copies=250,
        ),
        "raw_customers": with_duplicates(
            [
                make_random_customer([HOT_CUSTOMER_ID, None, *range(32)])
                for _ in range(120)
            ],
            hot_key_copies=120,
        )
        + [customer(HOT_CUSTOMER_ID)]
        + [
            customer(n, f"No. {n}", signup_date=f"2025-{n - 31:02}-15")
            for n in range(32, 38)
        ],
        "products": [
            (n, CATEGORIES[n % 5], rng.choice([None, 0.0, nan, 9.5, 20.0]))
            for n in [*range(11), 99]
        ],
        "order_feed": with_duplicates(
            [
                with_random_sent_at(make_random_order(n, datetime(2026, 10, 29), 3))
                for n in range(1100, 1600)
            ],
            hot_key_copies=200,
        ),
        "customer_feed": with_duplicates(
            [
                with_random_sent_at(make_random_customer([*range(-1, 43, 2)]))
                for _ in range(60)
            ],
            hot_key_copies=5,
        ),
        "order_csv_lines": make_csv_lines(ORDERS_SCHEMA.names, 900),
        "customer_csv_lines": make_csv_lines(CUSTOMERS_SCHEMA.names, 80),
    }
