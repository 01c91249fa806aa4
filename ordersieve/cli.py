"""Command line: run the report job, generate test data, compare tuning choices or run a named query."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordersieve.catalog import get_all_queries
from ordersieve.cleaning.shop import Shop
from ordersieve.jobs.generate import DEFAULT_SEED, generate_messy_shop
from ordersieve.jobs.report import run_report
from ordersieve.jobs.tuning import build_standard_comparisons
from ordersieve.plans.comparison import compare
from ordersieve.reports import revenue
from ordersieve.session import build_session

MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, using the given Spark session or creating one if needed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(spark or build_session(args.master), args)


def _handle_generate(spark: SparkSession, args: argparse.Namespace) -> None:
    generate_messy_shop(spark, args.orders, args.seed).to_csv(args.export_dir)


def _handle_report(spark: SparkSession, args: argparse.Namespace) -> None:
    report = run_report(
        spark, args.export_dir, args.output_dir, args.year, args.multi_line
    )
    for name, value in report.figures.items():
        print(f"{name:<24}{value:>18,}")
    for name, df in report.folders.items():
        print(f"\n{name}")
        _show(df)
    _show(report.control_totals())


def _handle_tune(spark: SparkSession, args: argparse.Namespace) -> None:
    shop = Shop.from_csv(spark, args.export_dir, args.multi_line).staged()
    _show(compare(spark, build_standard_comparisons(shop), args.runs))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    shop = Shop.from_csv(spark, args.export_dir, args.multi_line).staged()
    result_df = revenue.run_sql(shop.clean_orders, args.statement)
    if args.output_dir is None:
        _show(result_df)
    else:
        result_df.write.parquet(args.output_dir)


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_all_queries()[args.name]
    if args.output_dir is None:
        _show(query(spark, args.data_dir))
    elif "output_dir" in inspect.signature(query).parameters:
        query(spark, args.data_dir, output_dir=args.output_dir)
    else:
        query(spark, args.data_dir).write.parquet(f"{args.output_dir}/{args.name}")


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordersieve", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that spark-submit or Spark's settings name",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    export_parser = argparse.ArgumentParser(add_help=False)
    export_parser.add_argument(
        "export_dir", help="folder with orders.csv, customers.csv and products.csv"
    )
    export_parser.add_argument(
        "--multi-line", action="store_true", help="quoted cells may hold line breaks"
    )

    generate_parser = subparsers.add_parser(
        "generate", help="write a made-up, messy CSV export"
    )
    generate_parser.add_argument("export_dir")
    generate_parser.add_argument("--orders", type=int, default=1_000_000)
    generate_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    generate_parser.set_defaults(run=_handle_generate)

    report_parser = subparsers.add_parser(
        "report",
        parents=[export_parser],
        help="clean an export and write every standard answer",
    )
    report_parser.add_argument("output_dir")
    report_parser.add_argument(
        "--year",
        type=int,
        default=revenue.REPORT_YEAR,
        help="the year of the monthly revenue",
    )
    report_parser.set_defaults(run=_handle_report)

    tune_parser = subparsers.add_parser(
        "tune", parents=[export_parser], help="compare five tuning choices on an export"
    )
    tune_parser.add_argument(
        "--runs", type=int, default=1, help="report the fastest of this many warm runs"
    )
    tune_parser.set_defaults(run=_handle_tune)

    sql_parser = subparsers.add_parser(
        "sql", parents=[export_parser], help="run SQL over the view clean_orders"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--output-dir",
        help="store the whole result in this new folder instead of showing its first rows",
    )
    sql_parser.set_defaults(run=_sql)

    query_parser = subparsers.add_parser(
        "query", help="run a named query on Parquet tables"
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output-dir", help="store the result here instead of showing its first rows"
    )
    query_parser.set_defaults(run=_handle_query)

    subparsers.add_parser("list", help="list the named queries")
    return parser
