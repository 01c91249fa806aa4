"""Generate a synthetic shop dataset of any size, with known defect rates, to load-test the cleaning job.

Every value is derived from the seed and the row id, so the output is deterministic on any cluster.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.cleaning.shop import Shop
from ordersieve.functions.draws import RowSampler
from ordersieve.functions.times import SECONDS_PER_DAY

DEFAULT_SEED = 42
ROWS_PER_PARTITION = 4_000_000

# Cardinalities and value distributions of the synthetic dataset.
PRODUCT_COUNT = 500
ORDERS_PER_CUSTOMER = 100
CATEGORIES = (
    "electronics",
    "clothing",
    "grocery",
    "books",
    "sports",
    "beauty",
    "toys",
    "home",
)
COUNTRY_PERCENTAGES = {
    "NP": 60,
    "US": 8,
    "IN": 8,
    "JP": 6,
    "AU": 5,
    "DE": 5,
    "GB": 4,
    "BR": 4,
}
GIVEN_NAMES = (
    "Alex",
    "Bo",
    "Chen",
    "Dara",
    "Eli",
    "Femi",
    "Inès",
    "Jun",
    "Lior",
    "Noor",
    "Sasha",
    "Teo",
)
FAMILY_NAMES = (
    "Alder",
    "Birch",
    "Cedar",
    "Elm",
    "Hazel",
    "Larch",
    "Maple",
    "Oak",
    "Pine",
    "Willow",
)
PRICE_RANGE = (1, 500)
MIN_AMOUNT = 1
MEAN_AMOUNT_ABOVE_MIN = 80
ORDER_PERIOD = (date(2023, 1, 1), date(2026, 6, 30))
SIGNUP_PERIOD = (date(2020, 1, 1), date(2025, 6, 30))

# Injected defects and the fraction of rows affected by each.
DUPLICATE_CUSTOMER_RATE = 0.03
DUPLICATE_ORDER_RATE = 0.02
UNKNOWN_CUSTOMER_RATE = 0.01
NEGATIVE_AMOUNT_RATE = 0.01
MISSING_AMOUNT_RATE = 0.005
INVALID_TIMESTAMP_RATE = 0.005
UNKNOWN_CUSTOMER_IDS = 500
NEGATIVE_AMOUNT_RANGE = (-200, 0)
INVALID_TIMESTAMP = "not-a-date"


def generate_messy_shop(
    spark: SparkSession, order_count: int, seed: int = DEFAULT_SEED
) -> Shop:
    """Generate a dataset with order ids 1 to ``order_count`` and one customer per hundred orders."""
    customer_count = math.ceil(order_count / ORDERS_PER_CUSTOMER)
    return Shop.from_frames(
        raw_orders=_generate_orders(
            _ids(spark, order_count), customer_count, RowSampler(F.col("id"), seed)
        ),
        raw_customers=_generate_customers(
            _ids(spark, customer_count), RowSampler(F.col("id"), seed)
        ),
        products=_generate_products(
            _ids(spark, PRODUCT_COUNT).coalesce(1), RowSampler(F.col("id"), seed)
        ),
    )


def _ids(spark: SparkSession, count: int) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(count / ROWS_PER_PARTITION)
    )
    return spark.range(1, count + 1, numPartitions=num_partitions)


def _generate_products(ids: DataFrame, sampler: RowSampler) -> DataFrame:
    return ids.select(
        F.col("id").alias("product_id"),
        sampler.choice("category", CATEGORIES).alias("category"),
        F.round(sampler.uniform("price", *PRICE_RANGE), 2).alias("unit_price"),
    )


def _generate_customers(ids: DataFrame, sampler: RowSampler) -> DataFrame:
    start_date, end_date = SIGNUP_PERIOD

    def random_signup_date(label: str) -> Column:
        return F.date_add(
            F.lit(start_date),
            sampler.integer(label, 0, (end_date - start_date).days).cast("int"),
        )

    name = F.concat_ws(
        " ",
        sampler.choice("given name", GIVEN_NAMES),
        sampler.choice("family name", FAMILY_NAMES),
    )
    signup_date = F.when(
        F.col("is_repeat"), random_signup_date("new signup")
    ).otherwise(random_signup_date("signup"))
    return _with_duplicates(
        ids, sampler.chance("repeated customer", DUPLICATE_CUSTOMER_RATE)
    ).select(
        F.col("id").alias("customer_id"),
        name.alias("name"),
        sampler.weighted_choice("home country", COUNTRY_PERCENTAGES).alias("country"),
        signup_date.cast("string").alias("signup_date"),
    )


def _generate_orders(
    ids: DataFrame, customer_count: int, sampler: RowSampler
) -> DataFrame:
    unknown_customer_id = sampler.integer(
        "customer", customer_count + 1, customer_count + UNKNOWN_CUSTOMER_IDS
    )
    customer_id = F.when(
        sampler.chance("unknown customer", UNKNOWN_CUSTOMER_RATE), unknown_customer_id
    ).otherwise(sampler.integer("customer", 1, customer_count))
    ts = F.when(
        sampler.chance("unreadable time", INVALID_TIMESTAMP_RATE), INVALID_TIMESTAMP
    ).otherwise(_random_order_timestamp(sampler))
    return _with_duplicates(
        ids, sampler.chance("repeated order", DUPLICATE_ORDER_RATE)
    ).select(
        F.col("id").alias("order_id"),
        customer_id.alias("customer_id"),
        sampler.integer("product", 1, PRODUCT_COUNT).alias("product_id"),
        _random_amount(sampler).alias("amount"),
        ts.alias("ts"),
        sampler.weighted_choice("order country", COUNTRY_PERCENTAGES).alias("country"),
    )


def _random_amount(sampler: RowSampler) -> Column:
    defect_sample = sampler.uniform("kind of amount")
    valid_amount = sampler.exponential("amount", MEAN_AMOUNT_ABOVE_MIN) + MIN_AMOUNT
    amount = F.when(
        defect_sample >= MISSING_AMOUNT_RATE + NEGATIVE_AMOUNT_RATE, valid_amount
    ).when(
        defect_sample >= MISSING_AMOUNT_RATE,
        sampler.uniform("amount", *NEGATIVE_AMOUNT_RANGE),
    )
    return F.rint(amount * 100).cast("long") / 100


def _random_order_timestamp(sampler: RowSampler) -> Column:
    start_date, end_date = ORDER_PERIOD
    offset_seconds = sampler.integer(
        "time", 0, (end_date - start_date).days * SECONDS_PER_DAY
    )
    return F.timestamp_add(
        "second", offset_seconds, F.lit(start_date).cast("timestamp_ntz")
    ).cast("string")


def _with_duplicates(ids: DataFrame, should_duplicate: Column) -> DataFrame:
    return ids.withColumn(
        "is_repeat",
        F.explode(
            F.when(should_duplicate, F.lit([False, True])).otherwise(F.lit([False]))
        ),
    )
