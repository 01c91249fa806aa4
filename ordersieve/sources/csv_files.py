"""Read and write CSV files with a header and RFC 4180 quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ordersieve.sources.csv_lines import cast_cells, parse_records

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}
# Line breaks never occur within a line, so using them as delimiter and quote reads each line as one cell.
# Unlike the text source, the CSV source still skips each file's header, however the files are split.
RAW_LINE_OPTIONS = {"header": "true", "sep": "\n", "quote": "\r"}
MAX_CELLS = 1_000_000

# File or folder name of each table in a CSV export.
EXPORT_FILE_NAMES = {
    "raw_orders": "orders.csv",
    "raw_customers": "customers.csv",
    "products": "products.csv",
}


def read_export(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read a CSV export using the ``parse_records`` rules: malformed lines are kept and never fail the job.

    Set ``multi_line`` only if quoted cells contain line breaks: such files are not splittable and
    require Spark's own CSV parser, which is limited to ``MAX_CELLS`` cells per record.
    """
    if not multi_line:
        return parse_records(
            spark.read.options(**RAW_LINE_OPTIONS).csv(path, schema="line_text string"),
            schema,
        )
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    reader = spark.read.options(**CSV_OPTIONS, maxColumns=MAX_CELLS)
    return cast_cells(
        reader.csv(path, schema=string_schema, mode="PERMISSIVE", multiLine=True),
        schema,
    )


def write_export(df: DataFrame, path: str) -> None:
    """Write one table of a new export. Fails if the path exists, to avoid overwriting a real export."""
    df.write.options(**CSV_OPTIONS).csv(path, mode="errorifexists")


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with a DataFrame of any size, writing one CSV file per task."""
    df.write.options(**CSV_OPTIONS).csv(folder, mode="overwrite")


def write_sorted_csv(summary: DataFrame, folder: str, *order_by: Column) -> None:
    """Write an aggregated result as one sorted file. Only the final sort and write run in a single task."""
    write_csv(summary.repartition(1).sortWithinPartitions(*order_by), folder)


def read_output_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read back this module's CSV output, preserving line breaks and distinguishing empty strings from nulls."""
    # Spark reads quoted empty strings as null unless nullValue is set to something else. This sentinel
    # consists of Unicode noncharacters, which are reserved for such internal use.
    return spark.read.options(**CSV_OPTIONS).csv(
        folder,
        schema=schema,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        nullValue="\ufdd0\ufdd1",
    )
