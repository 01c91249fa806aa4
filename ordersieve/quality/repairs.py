"""Suggested fixes for recoverable data errors. They are never applied, because cleaning does not infer values."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.money import safe_divide, total
from ordersieve.functions.times import parse_timestamp


class TimeFormat(NamedTuple):
    """A full-match regex ``pattern`` and the replacement template that converts it to the ``standard`` format."""

    pattern: str
    standard: str


DAY = r"(\d{4}-\d\d-\d\d)"
CLOCK = r"(\d\d:\d\d:\d\d)"
OTHER_TIME_FORMATS = {
    "padded": TimeFormat(f" *{DAY} {CLOCK} *", "$1 $2"),
    "iso_8601": TimeFormat(rf"{DAY}T{CLOCK}(?:\.\d+)?Z?", "$1 $2"),
    "fraction": TimeFormat(rf"{DAY} {CLOCK}\.\d+", "$1 $2"),
    "date_only": TimeFormat(DAY, "$1 00:00:00"),
    "day_first": TimeFormat(r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)", "$3-$2-$1 $4:00"),
}


def find_repairable_timestamps(rejected_orders: DataFrame) -> DataFrame:
    """Return orders whose ``ts`` is valid in another ``time_format``, with the parsed value as ``proposed_ts``."""
    candidates = []
    for name, (pattern, replacement) in OTHER_TIME_FORMATS.items():
        anchored_pattern = rf"\A{pattern}\z"
        parsed_ts = parse_timestamp(
            F.regexp_replace("ts", anchored_pattern, replacement)
        )
        candidate = F.struct(
            F.lit(name).alias("time_format"), parsed_ts.alias("proposed_ts")
        )
        candidates.append(F.when(F.col("ts").rlike(anchored_pattern), candidate))
    parsed_df = rejected_orders.select(
        "order_id", "ts", F.coalesce(*candidates).alias("reading")
    )
    return parsed_df.select("order_id", "ts", "reading.*").dropna(subset="proposed_ts")


def country_spellings(clean_orders: DataFrame) -> DataFrame:
    """Return country values that differ from their trimmed, upper-case ``code``, with their share of its revenue."""
    variants_df = clean_orders.groupBy("country").agg(
        F.upper(F.trim("country")).alias("code"),
        F.count("*").alias("orders"),
        total("amount").alias("revenue"),
    )
    share = safe_divide(
        F.col("revenue"), F.sum("revenue").over(Window.partitionBy("code"))
    )
    return variants_df.withColumn("share", share).filter(
        F.col("country") != F.col("code")
    )
