"""Document-level quality rules and host-level filtering.

If most of a host's documents fail, its remaining documents are rejected too. Each host's failure rate is
first shrunk towards the mean across hosts with an empirical beta prior, to avoid rejections on small samples.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.arrays import offsets_to_segment_ids, flatten_bytes, records
from ordersieve.llm.batches import make_vectorised_udf
from ordersieve.llm.corpus import sanitize_text
from ordersieve.llm.words import Words, split_on_whitespace
from ordersieve.operators.lookup import join_dimension
from ordersieve.sources.workspace import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
# Bounds on the prior's effective sample size, which is estimated from the variance between hosts.
LEAST_PRIOR_WEIGHT = 2.0
MOST_PRIOR_WEIGHT = 1000.0
IS_SYMBOL = bytes(value in b"#*$%&|<>" for value in range(256))
TEXT_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, defined by its ``mean`` and effective sample size ``weight``."""

    mean: float
    weight: float

    def shrink(self, num_failures: Column, num_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (num_failures + self.mean * self.weight) / (num_documents + self.weight)


def too_short_or_repetitive() -> Column:
    """Return the default failure predicate over the ``TEXT_STATS_SCHEMA`` columns."""
    num_words = F.col("n_words")
    return (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )


def evaluate_quality(
    documents: DataFrame,
    rule: Callable[[], Column] = too_short_or_repetitive,
    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """Return text statistics and quality flags for each row of ``documents`` (``doc_id``, ``text``, ``source``).

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by trigrams that occur more than once in the text.
    A row is ``kept`` unless ``rule`` flags it (``base_failed``) or its host's smoothed failure rate
    exceeds the threshold (``host_failed``). A rate equal to the threshold passes.

    Null text is treated as empty and is therefore too short. Rows without a source have no host, so only
    ``rule`` applies. Duplicate rows count separately, ``doc_id`` may be null, and other columns are ignored.
    """
    statistics = make_vectorised_udf(_compute_text_stats, TEXT_STATS_SCHEMA)(
        sanitize_text()
    ).alias("statistics")
    with_stats = documents.select(
        "doc_id", statistics, extract_host(F.col("source")).alias("host")
    )
    evaluated = stage(
        with_stats.select("doc_id", "statistics.*", "host").withColumn(
            "base_failed", rule()
        ),
        "quality",
    )
    hosts = compute_host_failure_rates(evaluated)
    host_failed = F.coalesce(
        F.col("host_failure_rate") > max_host_failure_rate, F.lit(False)
    )
    return join_dimension(evaluated, hosts, "host", "left", spread_by="doc_id").select(
        *evaluated.drop("host").columns,
        (~F.col("base_failed") & ~host_failed).alias("kept"),
        *hosts.columns,
        host_failed.alias("host_failed"),
    )


def extract_host(source: Column) -> Column:
    """Return the URL's host, falling back to the raw source, lowercased and without ``www.``. Null if empty."""
    host = F.lower(F.coalesce(F.try_parse_url(source, F.lit("HOST")), source))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def compute_host_failure_rates(evaluated: DataFrame) -> DataFrame:
    """Compute the document count, ``base_failed`` count and smoothed ``host_failure_rate`` per ``host``."""
    hosts = stage(
        evaluated.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("host_documents"),
            F.count_if("base_failed").alias("host_failures"),
        ),
        "hosts",
    )
    rate = fit_prior(hosts).shrink(F.col("host_failures"), F.col("host_documents"))
    # Round so that Spark's floating-point summation order in the prior cannot change whether a host passes.
    return hosts.withColumn("host_failure_rate", F.round(rate, 9))


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial by the method of moments. Hosts are weighted equally so a large one cannot dominate."""
    rate = F.col("host_failures") / F.col("host_documents")
    mean, variance, sampling_noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("host_documents"))
    ).first()
    if not variance or sampling_noise == 1:
        return BetaPrior(mean or 0.0, LEAST_PRIOR_WEIGHT)
    # The variance of a host's rate is mean * (1 - mean) * (1 / n + (1 - 1 / n) / (weight + 1)).
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    weight = 1 / correlation - 1 if correlation > 0 else MOST_PRIOR_WEIGHT
    return BetaPrior(mean, min(max(weight, LEAST_PRIOR_WEIGHT), MOST_PRIOR_WEIGHT))


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    words, (data, offsets) = split_on_whitespace(texts), flatten_bytes(texts)
    word_bytes = np.bincount(
        offsets_to_segment_ids(words.bounds), words.ends - words.starts, len(texts)
    ).astype(np.int64)
    symbol_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(IS_SYMBOL), bool)
    )
    return records(
        n_words=np.diff(words.bounds),
        word_chars=pc.utf8_length(texts).to_numpy() - (np.diff(offsets) - word_bytes),
        n_symbols=np.diff(np.searchsorted(symbol_positions, offsets)),
        n_dup_lines=np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()),
            np.int64,
        ),
        n_repeat_words=_count_repeated_trigram_words(words),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    text_ids = offsets_to_segment_ids(words.bounds)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    # Dictionary-encode after each word so the (text, word, word, word) key fits in 64 bits without collisions.
    trigram_ids = text_ids[starts]
    for offset in range(3):
        packed_keys = trigram_ids.astype(np.int64) << 32 | words.codes[starts + offset]
        trigram_ids = pa.array(packed_keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(len(text_ids), bool)
    covered[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(text_ids[covered], minlength=len(words.bounds) - 1)
