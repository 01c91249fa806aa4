"""Parse raw CSV lines, read from files or from a table, into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

# Valid numeric formats. A plain cast would also accept "12d", "0x1p3" or "infinity".
INTEGER_PATTERN = r"\A[+-]?\d++\z"
DOUBLE_PATTERN = (
    r"\A(?:[ \t]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t]*+|NaN|-?Inf)\z"
)

# RFC 4180: match a quoted or unquoted cell after its comma, and the quotes to strip when unescaping it.
CELL_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
CELL_QUOTES_PATTERN = r'\A"|"\z|"(")'
# Match quoted text, where commas are not delimiters. An unclosed quote extends to the end of the line.
QUOTED_TEXT_PATTERN = r'"[^"]*+"?'


def is_blank(line: Column) -> Column:
    """Return whether a line is null, empty or only spaces."""
    return line.isNull() | (F.trim(line) == "")


def count_cells(line: Column) -> Column:
    """Count the cells in a line, including a trailing empty cell."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, QUOTED_TEXT_PATTERN, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a table of numbered lines into records, skipping each file's header line."""
    return parse_records(lines.filter(F.col("line_no") != 1), schema)


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-blank ``line_text`` into a row matching ``schema``.

    Cells map to columns by position. Extra cells are ignored, and empty, missing or invalid cells
    become null without affecting the rest of the record. ``from_csv`` is not used because a single
    line with too many cells would fail the whole job.
    """
    line = F.col("line_text")
    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(CELL_PATTERN)
    )
    cells = F.when(line.contains('"'), quote_aware_cells).otherwise(
        F.split(line, ",", len(schema) + 1)
    )
    split_lines = lines.filter(~is_blank(line)).select(cells.alias("cells"))
    string_cols = [
        _unquote(F.get("cells", index)).alias(name)
        for index, name in enumerate(schema.names)
    ]
    return cast_cells(split_lines.select(string_cols), schema)


def cast_cells(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``. Empty or invalid values become null."""
    return df.select(
        *[
            _cast_cell(F.col(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _unquote(cell: Column) -> Column:
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, CELL_QUOTES_PATTERN, "$1")
    ).otherwise(cell)


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, LongType):
        is_valid = cell.rlike(INTEGER_PATTERN)
    elif isinstance(data_type, DoubleType):
        is_valid = cell.rlike(DOUBLE_PATTERN)
    else:
        is_valid = cell != ""
    return F.when(is_valid, cell.try_cast(data_type))
