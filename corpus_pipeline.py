"""Convert raw documents to token ids in five sequential stages, each consuming the previous stage's full output.

A stage takes the session, the documents and the data directory, which contains ``labels`` and ``benchmark``.
Every stage except the last preserves its input columns, including any extra ones.

Null or empty text passes through every stage and produces no tokens. Near-duplicate removal also deduplicates
by ``doc_id``; rows with a null id bypass that stage and are processed normally by the others.
Nulls in other columns have no effect, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.llm.corpus import read_corpus_table, get_tokenizer_path
from ordersieve.llm.decontamination import drop_contaminated
from ordersieve.llm.near_duplicates import drop_near_duplicates
from ordersieve.llm.queries import PIECE_MODEL_FILE
from ordersieve.llm.secret_examples import generate_synthetic_findings
from ordersieve.llm.secret_scan import fit_secret_filter, redact_secrets
from ordersieve.llm.toxicity import drop_toxic, fit_severity_from_flags
from ordersieve.llm.unigram import encode_documents, load_codec
from ordersieve.sources.workspace import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a severity model on the labelled documents and drop the documents it classifies as toxic."""
    return drop_toxic(
        docs, fit_severity_from_flags(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark items."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker, keeping the rest of the document as usable text."""
    return redact_secrets(
        docs, fit_secret_filter(generate_synthetic_findings(spark)), path="source"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_documents(docs, load_codec(get_tokenizer_path(PIECE_MODEL_FILE)))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", hide_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage as Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
