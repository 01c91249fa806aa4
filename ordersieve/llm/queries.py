"""Queries that apply each operator to the full ``documents`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.circulant import SimilarityConfig
from ordersieve.llm.corpus import read_corpus_table, get_tokenizer_path
from ordersieve.llm.decontamination import find_leaks
from ordersieve.llm.host_quality import evaluate_quality
from ordersieve.llm.near_duplicates import cluster_near_duplicates
from ordersieve.llm.pieces import load_pieces
from ordersieve.llm.repeated_passages import find_repeated_passages
from ordersieve.llm.secret_examples import generate_synthetic_findings
from ordersieve.llm.secret_scan import find_secrets, fit_secret_filter
from ordersieve.llm.token_counts import count_tokens
from ordersieve.llm.token_store import write_token_store
from ordersieve.llm.toxicity import fit_severity_from_flags, score_severity
from ordersieve.llm.unigram import encode_documents, load_codec
from ordersieve.sources.workspace import new_workspace_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity with a model trained on ``labels``."""
    documents = _documents(spark, data_dir)
    return score_severity(
        documents,
        fit_severity_from_flags(
            documents, read_corpus_table(spark, data_dir, "labels")
        ),
    )


def unigram_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode back to its text."""
    return encode_documents(
        _documents(spark, data_dir),
        load_codec(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)),
    )


def addressable_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as a token store, and read back each document's offset, length and checksum."""
    store_dir = output_dir or new_workspace_folder(spark, "token-store")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    stored_documents = write_token_store(
        _documents(spark, data_dir), store_dir, tokenizer_path, END_OF_DOCUMENT_ID
    ).documents()
    return stored_documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that leaks a ``benchmark`` item, with the item and how much of it the document contains."""
    return find_leaks(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    return count_tokens(
        _documents(spark, data_dir),
        load_pieces(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate credential with the random forest's prediction, using ``source`` as the document path."""
    return find_secrets(
        _documents(spark, data_dir),
        fit_secret_filter(generate_synthetic_findings(spark)),
        path="source",
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, and whether it and its source pass the quality rules."""
    return evaluate_quality(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words repeated from an earlier document, verbatim or lightly edited."""
    return find_repeated_passages(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(
        _documents(spark, data_dir), SimilarityConfig(shingle_words=4, percent=80)
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
