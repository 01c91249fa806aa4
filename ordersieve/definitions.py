"""Reference SQL for the queries, in the DuckDB dialect.

Each package stores its statements in its ``sql`` directory. They define the expected results without
regard to scalability, and the tests validate the Spark implementations against them.
"""

from importlib.resources import files


def with_cleaning_ctes(statement: str) -> str:
    """Wrap ``statement`` with CTEs for ``clean_orders``, ``tagged_orders`` and the other cleaning steps."""
    return f"{_read('cleaning', 'cleaning_steps')}SELECT * FROM (\n{statement})"


def get_query_sql(package: str, name: str) -> str:
    """Return the full reference SQL for a query in ``package``, runnable against the raw tables."""
    return with_cleaning_ctes(_read(package, name))


def _read(package: str, name: str) -> str:
    return (
        files(f"ordersieve.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
