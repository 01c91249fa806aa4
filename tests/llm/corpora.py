"""Helpers for building small test corpora. All text here is synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.sources.literals import create_dataframe

SYLLABLES = "ba de ki lo mu na pe ri so tu vé wö xa yo zu".split()
EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "\n",
        " \t\n\v\f\r",
        "a",
        " leading and trailing  ",
        "two\n\nblank\r\n lines\r\r",
    ],
    *[
        "<s> </s><unk> <0x41>",
        "a <|endoftext|> b  <|endoftext|>",
        "a▁b ▁▁ ▁",
        "nul\0byte",
        "it's 'll  's",
    ],
    *[
        "ÉLAN İ ß ǅ ﬁ Ａ",
        "no\xa0 break  em　 wide\x85 x",
        "🛒🛒 👩‍👩‍👧 𐍈\U0010ffff�",
        "日本語の文章です。" * 40,
    ],
    *[
        " " * 700 + "x",
        "a" * 1500,
        "ab" * 700,
        "=" * 333 + "-" * 333,
        "#1 $2 <b>&|</b> 100%*",
    ],
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """
    anchors bucket candidate carried chains component count directory gaps grade host kept leader license listed_id
    n_tokens n_words notices place result row score sentences severity shingles sketch statistics tail
    toxic values votes
""".split()


def generate_words(seed: int | str, length: int) -> list[str]:
    """Generate deterministic random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)]


def replace_words(
    words: Sequence[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    """Return a copy of ``words`` with a new word substituted at each of ``positions``."""
    edit_positions = set(positions)
    return [
        f"edit{tag}x{position}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], source: str | None = "web"
) -> DataFrame:
    """Build a multi-partition DataFrame from (ID, text or word list) rows, with ``source`` and conflicting columns."""
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    df = create_dataframe(spark, text_rows, "doc_id long, text string").repartition(2)
    extra_columns = [f"'theirs' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    return df.withColumn("source", F.lit(source).cast("string")).selectExpr(
        "*", *extra_columns
    )


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows covering the edge-case texts, a very long text, a null text, a null ID and a duplicate row."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_words("long", long_text_words)), None]
        )
    )
    return [*rows, (None, "a text without an id"), rows[5]]


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet")
        .select(columns)
        .to_pylist()
    ]


def run_sql(documents: pa.Table, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with ``documents`` registered as a view."""
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        return connection.sql(statement).to_arrow_table()
