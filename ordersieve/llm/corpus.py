"""Corpus table schemas and document selection helpers shared by the operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ordersieve.operators.ranking import first_per_key
from ordersieve.plans.sizing import broadcast_if_small
from ordersieve.sources.workspace import stage

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so all operators read text consistently."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is in the single-column ``ids``, which should be cheap to evaluate twice."""
    return _join_on_ids(documents, ids, "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is non-null and not in the single-column ``ids``."""
    return _join_on_ids(documents, ids, "left_anti")


def get_null_id_rows(documents: DataFrame) -> DataFrame:
    """Return rows with a null ``doc_id``."""
    return documents.filter(F.col("doc_id").isNull())


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each non-null ``doc_id``. Text is only shuffled for duplicate IDs."""
    with_id = documents.filter(F.col("doc_id").isNotNull())
    duplicate_ids = stage(
        with_id.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id"),
        "repeated-ids",
    )
    if duplicate_ids.isEmpty():
        return with_id
    duplicates = filter_by_ids(with_id, duplicate_ids).select(
        "doc_id", sanitize_text().alias("text"), F.struct("*").alias("row")
    )
    deduplicated = first_per_key(
        duplicates, ["doc_id"], [F.col("text"), F.col("row").cast("string")]
    )
    return exclude_ids(with_id, duplicate_ids).unionByName(deduplicated.select("row.*"))


def apply_text_updates(changes: DataFrame) -> DataFrame:
    """Rebuild documents from two columns: the original row as a struct and its new text (null if unchanged).

    If the row has an ``n_chars`` field, it is recomputed from the new text.
    """
    renamed = changes.toDF("row", "text")
    updates = {"text": F.col("text"), "n_chars": F.length("text")}

    def resolve_field(field: StructField) -> Column:
        original = F.col("row")[field.name]
        return (
            F.coalesce(updates[field.name].cast(field.dataType), original)
            if field.name in updates
            else original
        )

    return renamed.select(
        *[
            resolve_field(field).alias(field.name)
            for field in renamed.schema["row"].dataType
        ]
    )


def _join_on_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup = broadcast_if_small(ids.toDF("listed_id"))
    return documents.filter(F.col("doc_id").isNotNull()).join(
        lookup, F.col("doc_id") == lookup["listed_id"], how
    )
