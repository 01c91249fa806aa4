"""Explicit schemas for the shop's input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ordersieve.functions.money import MONEY


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_timestamp_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` with a timestamp field appended for each of ``names``."""
    return StructType(
        [*schema.fields, *[StructField(name, TimestampType()) for name in names]]
    )


ORDERS_SCHEMA = _build_schema(
    order_id=LongType(),
    customer_id=LongType(),
    product_id=LongType(),
    amount=DoubleType(),
    ts=StringType(),
    country=StringType(),
)
CUSTOMERS_SCHEMA = _build_schema(
    customer_id=LongType(),
    name=StringType(),
    country=StringType(),
    signup_date=StringType(),
)
PRODUCTS_SCHEMA = _build_schema(
    product_id=LongType(), category=StringType(), unit_price=DoubleType()
)
CSV_LINES_SCHEMA = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)

# Order schema after cleaning has cast the amount and parsed the timestamp.
CLEAN_ORDERS_SCHEMA = _build_schema(
    **{field.name: field.dataType for field in ORDERS_SCHEMA}
    | {"amount": MONEY, "ts": TimestampType()}
)

RAW_TABLES = ("raw_orders", "raw_customers", "products")
TABLE_SCHEMAS = {
    "raw_orders": ORDERS_SCHEMA,
    "raw_customers": CUSTOMERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "order_feed": with_timestamp_fields(ORDERS_SCHEMA, "sent_at"),
    "customer_feed": with_timestamp_fields(CUSTOMERS_SCHEMA, "sent_at"),
    "order_csv_lines": CSV_LINES_SCHEMA,
    "customer_csv_lines": CSV_LINES_SCHEMA,
}
