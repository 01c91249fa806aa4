"""Tests for CSV parsing and file I/O. All malformed and edge-case text is synthetic."""

import csv
import random
import re
from collections import Counter

import pytest

from ordersieve.cleaning import queries
from ordersieve.definitions import get_query_sql
from ordersieve.jobs.report import run_report
from ordersieve.session import scoped_settings
from ordersieve.sources import schemas
from ordersieve.sources.csv_files import read_output_csv, read_export, write_csv
from ordersieve.sources.csv_lines import parse_lines
from ordersieve.sources.literals import create_dataframe
from tests.compare import assert_rows_equal, assert_tables_equal, collect_rows, run_sql
from tests.shops import NOON, write_tables


def as_id(cell):
    return (
        int(cell)
        if re.fullmatch(r"[+-]?[0-9]+", cell) and -(2**63) <= int(cell) < 2**63
        else None
    )


def as_amount(cell):
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell.strip(" \t")
    )
    return float(cell) if is_number or cell in ("NaN", "Inf", "-Inf") else None


def as_text(cell):
    return cell or None


ORDER_CONVERTERS = (as_id, as_id, as_id, as_amount, as_text, as_text)
CUSTOMER_CONVERTERS = (as_id, as_text, as_text, as_text)


def parse_in_python(data_dir, table, converters):
    lines = collect_rows(
        run_sql(data_dir, f"SELECT line_text FROM {table} WHERE line_no <> 1")
    )
    records = [
        next(csv.reader([text])) + [""] * len(converters)
        for (text,) in lines
        if text and text.strip(" ")
    ]
    return [
        tuple(convert(cell) for convert, cell in zip(converters, cells, strict=False))
        for cells in records
    ]


def make_lines_df(spark, texts):
    return create_dataframe(
        spark,
        [(n, "a.csv", n, text) for n, text in enumerate(texts, 2)],
        schemas.CSV_LINES_SCHEMA,
    )


def random_texts(alphabet, count):
    rng = random.Random(3)
    return ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(count)]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_ingested_lines_match_python_csv_parser(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    orders = parse_in_python(data_dir, "order_csv_lines", ORDER_CONVERTERS)
    customers = parse_in_python(data_dir, "customer_csv_lines", CUSTOMER_CONVERTERS)
    assert_rows_equal(queries.ingest_order_csv(spark, data_dir), orders)
    assert_rows_equal(queries.ingest_customer_csv(spark, data_dir), customers)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_csv_quality_report_accounts_for_every_record(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    orders = parse_in_python(data_dir, "order_csv_lines", ORDER_CONVERTERS)
    customers = parse_in_python(data_dir, "customer_csv_lines", CUSTOMER_CONVERTERS)
    typed_dir = write_tables(
        tmp_path / "typed", raw_orders=orders, raw_customers=customers
    )
    expected = Counter(
        row[-1]
        for row in collect_rows(
            run_sql(typed_dir, get_query_sql("cleaning", "tag_orders"))
        )
    )
    distinct_customers = len({row[0] for row in customers})
    expected.update(
        orders_start=len(orders),
        customers_start=len(customers),
        clean_customers=distinct_customers,
    )
    expected.update(customer_dupes=len(customers) - distinct_customers)

    assert_rows_equal(
        queries.csv_quality_report(spark, data_dir, str(tmp_path)), expected.items()
    )
    quarantine_df = read_output_csv(
        spark, str(tmp_path / "orphan_orders"), schemas.CLEAN_ORDERS_SCHEMA
    )
    assert_tables_equal(
        quarantine_df, run_sql(typed_dir, get_query_sql("cleaning", "orphan_orders"))
    )


def test_quoted_names_are_ingested_unchanged(spark):
    names = random_texts('a,"\\ \t#é🛒\0', 2_000)
    lines_df = make_lines_df(
        spark,
        [
            '{},"{}",XA'.format(n, name.replace('"', '""'))
            for n, name in enumerate(names)
        ],
    )
    assert_rows_equal(
        parse_lines(lines_df, schemas.CUSTOMERS_SCHEMA),
        [(n, name or None, "XA", None) for n, name in enumerate(names)],
    )


def test_malformed_lines_parse_without_errors_or_dropped_rows(spark):
    texts = [
        '1,"open',
        '2,a"b,"c"d',
        '"',
        "3," + "x," * 30_000,
        "4," + "y" * 2_000_000,
        ",,,",
        "\0",
    ]
    parsed_df = parse_lines(make_lines_df(spark, texts), schemas.CUSTOMERS_SCHEMA)
    assert len(parsed_df.collect()) == len(texts)
    assert_rows_equal(
        parsed_df.filter("customer_id > 2"),
        [(3, "x", "x", "x"), (4, "y" * 2_000_000, None, None)],
    )


def test_csv_output_round_trips(spark, tmp_path):
    texts = [None, *random_texts('a,"\\ \t#\n\ré🛒\0', 2_000)]
    df = create_dataframe(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n long, last string",
    )
    write_csv(df, str(tmp_path / "rows"))
    assert_tables_equal(read_output_csv(spark, str(tmp_path / "rows"), df.schema), df)


def test_read_export_keeps_malformed_lines(spark, tmp_path):
    path = tmp_path / "orders.csv"
    header = ",".join(schemas.ORDERS_SCHEMA.names)
    path.write_bytes(
        f"{header}\r\n1,1,1,abc,{NOON},XA\r\n2,1\r\n3,1,1,,, XA ,extra\r\n".encode()
    )
    expected = [
        (1, 1, 1, None, NOON, "XA"),
        (2, 1, None, None, None, None),
        (3, 1, 1, None, None, " XA "),
    ]
    assert_rows_equal(read_export(spark, str(path), schemas.ORDERS_SCHEMA), expected)


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_files_and_line_tables_produce_same_counts(spark, tmp_path, multi_line):
    amounts = ["12d", "0x1p3", "5f", "infinity", '"12,5"', " 7.5 ", "1e1"]
    orders = [f"{n},1,1,{amount},{NOON},XA" for n, amount in enumerate(amounts)] + [
        f"8,2,1,3,{NOON}" + ",x" * 30_000
    ]
    files = {
        "orders": [*orders, orders[-2], ""],
        "customers": ['1,"Ann, ""A""",XA'],
        "products": [],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(["header", *lines]))
    numbered_lines = {
        f"{name[:-1]}_csv_lines": list(enumerate(files[name], 2))
        for name in ("orders", "customers")
    }
    write_tables(
        tmp_path,
        **{
            name: [(n, "a.csv", n, line) for n, line in lines]
            for name, lines in numbered_lines.items()
        },
    )

    file_metrics = run_report(
        spark, str(tmp_path), str(tmp_path / "out"), multi_line=multi_line
    ).figures
    table_metrics = queries.csv_quality_report(spark, str(tmp_path)).collect()
    assert (
        list(file_metrics.values())[:9]
        == [row.n for row in table_metrics]
        == [9, 1, 5, 0, 1, 2, 1, 0, 1]
    )


def test_read_export_splits_file_into_partitions_and_skips_only_first_line(
    spark, tmp_path
):
    header = ",".join(schemas.CUSTOMERS_SCHEMA.names)
    (tmp_path / "customers.csv").write_text(
        "\n".join([header, *[f'"{n}",\0"a\\,XA' for n in range(500)], header])
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        customers_df = read_export(
            spark, str(tmp_path / "customers.csv"), schemas.CUSTOMERS_SCHEMA
        )
        assert customers_df.selectExpr("spark_partition_id()").distinct().count() > 5
        assert_rows_equal(
            customers_df,
            [
                *[(n, '\0"a\\', "XA", None) for n in range(500)],
                (None, *header.split(",")[1:]),
            ],
        )
