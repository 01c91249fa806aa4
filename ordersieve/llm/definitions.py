"""Reference DuckDB queries for results expressible in SQL. Tests compare the Spark output against them."""

from importlib.resources import files

_SQL_DIR = files("ordersieve.llm") / "sql"

HOST_QUALITY_SQL = (_SQL_DIR / "host_quality.sql").read_text(encoding="utf-8")
NEAR_DUPLICATES_SQL = (_SQL_DIR / "near_duplicates.sql").read_text(encoding="utf-8")
