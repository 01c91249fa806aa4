"""Validate an export against caller-defined rules and thresholds before publishing, and persist the violations."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.money import is_valid_amount
from ordersieve.functions.times import is_valid_timestamp, parse_date
from ordersieve.operators.lookup import LookupJoin
from ordersieve.operators.ranking import flag_repeats
from ordersieve.operators.skew import origin
from ordersieve.plans.together import run_together
from ordersieve.sources.literals import create_dataframe
from ordersieve.sources.storage import new_temp_folder
from ordersieve.sources.stored_table import StoredTable

RESULT_SCHEMA = "rule string, rows_checked long, violations long, passed boolean, export_accepted boolean"
RUN_SCHEMA = "run long, export string, evidence string"


@dataclass(frozen=True)
class Rule(ABC):
    """A data quality rule applied to every row of ``table``. Passes if at most ``max_percent`` of rows violate it."""

    name: str
    table: str
    max_percent: float

    @abstractmethod
    def flag(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Add a ``_breaks`` column that is true for violating rows. ``df`` must have an ``origin`` column."""


@dataclass(frozen=True)
class RowRule(Rule):
    """Flags rows where the ``holds`` predicate is false or null."""

    holds: Column

    def flag(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        return df.withColumn("_breaks", ~F.coalesce(self.holds, F.lit(False)))


@dataclass(frozen=True)
class UniqueRule(Rule):
    """Flags duplicates on ``column``, except the first row in ascending order. Nulls are treated as equal."""

    column: str

    def flag(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        source_df = tables[self.table]
        sort_order = [F.asc_nulls_last(name) for name in source_df.columns]
        return flag_repeats(
            df, self.column, sort_order, shaped_like=source_df
        ).withColumnRenamed("repeated", "_breaks")


@dataclass(frozen=True)
class ReferenceRule(Rule):
    """Flags rows whose foreign key ``column`` is null or missing from the same column of the ``target`` table."""

    column: str
    target: str

    def flag(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        keys_df = tables[self.target].select(self.column)
        lookup = LookupJoin.measure(tables[self.table], keys_df, self.column)
        joined_df = lookup.join(
            df,
            keys_df.distinct().withColumn("_breaks", F.lit(False)),
            "left",
            spread_by="origin",
        )
        return joined_df.fillna({"_breaks": True})


def standard_rules(
    max_duplicate_percent: float = 5, max_invalid_percent: float = 2
) -> list[Rule]:
    """Return the seven default data quality rules for a shop export."""
    return [
        UniqueRule("order_id_unique", "raw_orders", max_duplicate_percent, "order_id"),
        RowRule(
            "amount_valid",
            "raw_orders",
            max_invalid_percent,
            is_valid_amount(F.col("amount")),
        ),
        RowRule(
            "ts_valid",
            "raw_orders",
            max_invalid_percent,
            is_valid_timestamp(F.col("ts")),
        ),
        ReferenceRule(
            "customer_known",
            "raw_orders",
            max_invalid_percent,
            "customer_id",
            "raw_customers",
        ),
        ReferenceRule(
            "product_known", "raw_orders", max_invalid_percent, "product_id", "products"
        ),
        UniqueRule(
            "customer_id_unique", "raw_customers", max_duplicate_percent, "customer_id"
        ),
        RowRule(
            "signup_date_valid",
            "raw_customers",
            max_invalid_percent,
            parse_date(F.col("signup_date")).isNotNull(),
        ),
    ]


class QualityGate:
    """Validates exports and stores all ``results`` under one folder.

    Each run's ``evidence`` column points to a folder with one violations table per validated table.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.results = StoredTable(
            spark, f"{folder}/results", f"{RUN_SCHEMA}, {RESULT_SCHEMA}"
        )

    def check(
        self, export_name: str, tables: Mapping[str, DataFrame], rules: Sequence[Rule]
    ) -> DataFrame:
        """Validate the export's ``tables``, record the run, and return one result row per rule.

        Every violating row is written with its ``broken_rules``. Results are committed last, so an
        interrupted run does not change the export's status.
        """
        if not rules or len({rule.name for rule in rules}) < len(rules):
            raise ValueError("a gate needs rules, each with a name of its own")
        spark = self.results.spark
        run_id = self.results.version() + 1
        evidence = new_temp_folder(f"{self.folder}/violations/run-{run_id}")
        rule_groups = [
            [rule for rule in rules if rule.table == name]
            for name in {rule.table for rule in rules}
        ]
        table_results = run_together(
            spark,
            *[
                partial(_evaluate_rules, tables, group, evidence)
                for group in rule_groups
            ],
        )
        rows = [row for table_rows in table_results for row in table_rows]
        accepted = all(passed for *_, passed in rows)
        results_df = create_dataframe(
            spark,
            [(run_id, export_name, evidence, *row, accepted) for row in rows],
            self.results.schema,
        )
        self.results.write_changes(run_id, results_df)
        return results_df.drop("run", "export", "evidence")

    def is_fit_to_publish(self, export_name: str) -> bool:
        """Return whether the export has been validated and passed every rule in its latest run."""
        runs_df = self.results.read().filter(F.col("export") == export_name)
        return bool(runs_df.agg(F.max_by("export_accepted", "run")).first()[0])


def _evaluate_rules(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule], evidence: str
) -> list[tuple[str, int, int, bool]]:
    """Apply one table's rules in a single pass, write the violations, and count them from the written output."""
    source_df = tables[rules[0].table]
    output_path = f"{evidence}/{rules[0].table}"
    flagged_df = source_df.select("*", origin(source_df.columns[0]))
    for index, rule in enumerate(rules):
        flagged_df = rule.flag(flagged_df, tables).withColumnRenamed(
            "_breaks", f"_breaks_{index}"
        )
    broken_rules = F.array_compact(
        F.array(
            *[F.when(F.col(f"_breaks_{i}"), rule.name) for i, rule in enumerate(rules)]
        )
    )
    violations_df = flagged_df.select(
        *source_df.columns, broken_rules.alias("broken_rules")
    ).filter(F.size("broken_rules") > 0)
    violations_df.write.parquet(output_path)

    written_df = source_df.sparkSession.read.schema(violations_df.schema).parquet(
        output_path
    )
    counts = dict(
        written_df.select(F.explode("broken_rules")).groupBy("col").count().collect()
    )
    total_rows = source_df.count()
    violation_counts = [counts.get(rule.name, 0) for rule in rules]
    return [
        (
            rule.name,
            total_rows,
            count,
            100 * count <= Fraction(str(rule.max_percent)) * total_rows,
        )
        for rule, count in zip(rules, violation_counts, strict=True)
    ]
