"""Toxicity severity scoring with cumulative-link ordinal regression on sparse word features.

Uses the proportional odds model (McCullagh, 1980): ``P(grade > k) = sigmoid(score - thresholds[k])``.
All grades share a single ``score``, a weighted sum of the square roots of a text's word and stem
counts. Stems generalise to unseen inflections. Counts are not normalised by text length, so abusive
terms are not diluted in long texts. An L1 penalty keeps the weights of neutral words at zero, so
length alone does not cause a text to be classified as toxic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
    records,
)
from ordersieve.llm.batches import make_vectorised_udf
from ordersieve.llm.corpus import sanitize_text
from ordersieve.llm.ordinal import SparseCooMatrix, fit_cumulative_logit, sigmoid
from ordersieve.llm.words import count_per_text, split_into_terms
from ordersieve.plans.sizing import broadcast_if_small
from ordersieve.sources.workspace import stage

MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000
STEM_LENGTH = 5
# Chi-squared critical value for p = 0.001 with one degree of freedom.
MIN_CHI_SQUARED = 10.83
# Minimum abusive term counts for moderate (2) and severe (3). Other flagged texts are mild (1).
ABUSE_COUNT_THRESHOLDS = (5, 12)
SEVERITY_SCHEMA = (
    "toxic boolean, toxic_probability double, expected_severity double, grade int"
)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per term and ascending ``thresholds`` between grades 0, 1, 2 and so on."""

    terms: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, text: Column | str = "text") -> Column:
        """Return a ``SEVERITY_SCHEMA`` struct. ``grade`` is the median predicted grade, and ``toxic`` is ``grade > 0``."""
        return make_vectorised_udf(self._predict, SEVERITY_SCHEMA)(sanitize_text(text))

    def _predict(self, texts: pa.Array) -> pa.Array:
        rows, term_ids, counts = _count_known_terms(texts, self.terms)
        scores = SparseCooMatrix(
            rows, term_ids, np.sqrt(counts), (len(texts), len(self.terms))
        ).times(self.weights)
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        grades = (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32)
        return records(
            toxic=grades > 0,
            toxic_probability=exceedance_probs.max(axis=1, initial=0),
            expected_severity=exceedance_probs.sum(axis=1),
            grade=grades,
        )


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each row's full text and return ``doc_id`` with the ``SEVERITY_SCHEMA`` fields.

    Null or empty text has a score of 0. A probability of exactly 0.5 is not toxic. Rows are scored
    independently, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    return documents.select("doc_id", model.severity().alias("severity")).select(
        "doc_id", "severity.*"
    )


def drop_toxic(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out rows that the model classifies as toxic, preserving all columns."""
    return documents.filter(~model.severity()["toxic"])


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> SeverityModel:
    """Fit a severity model on ``labels`` (``doc_id`` and an ordinal ``grade``, where 0 is non-toxic).

    Samples up to ``max_examples`` labelled documents by id hash and selects up to ``max_terms`` terms
    from them. Only those term counts are passed to the optimiser. Null and negative grades are ignored,
    and duplicate ids or identical texts take their highest grade. If no example has a grade above 0,
    the model classifies everything as non-toxic.
    """
    terms, counts, grades = _build_training_set(
        documents, labels, max_examples, max_terms
    )
    return _fit_model(terms, counts, grades)


def fit_severity_from_flags(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> SeverityModel:
    """Like ``fit_severity``, but for ``labels`` with only a binary ``toxic`` flag (0 or 1).

    An initial fit on the flags identifies abusive terms. Each flagged example is then graded by its abusive
    term count (``ABUSE_COUNT_THRESHOLDS``), and the model is refit on those grades using the initial fit's terms.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("grade")
    )
    terms, counts, toxic_flags = _build_training_set(
        documents, binary_labels, max_examples, max_terms
    )
    weights, _ = fit_cumulative_logit(counts.map(np.sqrt), toxic_flags)
    abuse_counts = counts.times((weights > weights.max(initial=0) / 4).astype(float))
    return _fit_model(
        terms,
        counts.only(weights > 0),
        toxic_flags
        * (1 + np.searchsorted(ABUSE_COUNT_THRESHOLDS, abuse_counts, "right")),
    )


def _fit_model(
    terms: pa.Array, counts: SparseCooMatrix, grades: np.ndarray
) -> SeverityModel:
    weights, thresholds = fit_cumulative_logit(counts.map(np.sqrt), grades)
    return SeverityModel(terms.filter(weights != 0), weights[weights != 0], thresholds)


def _build_training_set(
    documents: DataFrame, labels: DataFrame, max_examples: int, max_terms: int
) -> tuple[pa.Array, SparseCooMatrix, np.ndarray]:
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & (F.col("grade") >= 0))
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = stage(
        documents.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast_if_small(stage(sampled_labels, "drawn-labels")), "doc_id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade")),
        "graded-examples",
    )
    terms = _select_toxic_terms(examples, max_terms)

    def count_terms(texts: pa.Array) -> pa.Array:
        rows, term_ids, counts = _count_known_terms(texts, terms)
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
        return records(
            terms=to_list_array(term_ids.astype(np.int32), offsets),
            counts=to_list_array(counts.astype(np.int32), offsets),
        )

    term_counts = make_vectorised_udf(
        count_terms, "terms array<int>, counts array<int>"
    )(F.col("text")).alias("known")
    table = (
        examples.select(F.xxhash64("text").alias("key"), "grade", term_counts)
        .toArrow()
        .sort_by("key")
        .flatten()
    )
    term_ids, offsets = flatten_lists(table["known.terms"].combine_chunks())
    counts, _ = flatten_lists(table["known.counts"].combine_chunks())
    return (
        terms,
        SparseCooMatrix(
            offsets_to_segment_ids(offsets), term_ids, counts, (len(table), len(terms))
        ),
        table["grade"].to_numpy(),
    )


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select terms that are significantly overrepresented in toxic examples, using Pearson's chi-squared test."""
    is_toxic = F.col("grade") > 0
    n_examples, n_toxic = examples.agg(F.count("*"), F.count_if(is_toxic)).first()
    if n_toxic in (0, n_examples):
        return pa.array([], pa.string())
    toxic_rate = n_toxic / n_examples
    doc_freq = F.count("*")
    residual = F.count_if(is_toxic) - doc_freq * toxic_rate
    signed_chi_squared = F.try_divide(
        residual * F.abs(residual),
        doc_freq * (1 - doc_freq / n_examples) * toxic_rate * (1 - toxic_rate),
    )
    distinct_terms = make_vectorised_udf(_extract_distinct_terms, "array<string>")(
        F.col("text")
    )
    top_terms = (
        examples.select("grade", F.explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(signed_chi_squared.alias("association"), doc_freq.alias("holders"))
        .filter((F.col("association") >= MIN_CHI_SQUARED) & (F.col("holders") > 1))
        .orderBy(F.desc("association"), "term")
        .limit(max_terms)
    )
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the term ids of each word and its stem (e.g. ``stupi-``), and per-text offsets."""
    words = split_into_terms(texts)
    distinct_words = words.distinct.cast(pa.string())
    stems = pc.utf8_slice_codeunits(distinct_words, 0, STEM_LENGTH).dictionary_encode()
    terms = pa.concat_arrays(
        [distinct_words, pc.binary_join_element_wise(stems.dictionary, "-", "")]
    )
    term_ids = np.column_stack(
        [words.codes, len(distinct_words) + stems.indices.to_numpy()[words.codes]]
    )
    return terms, term_ids.ravel(), 2 * words.bounds


def _count_known_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, term_ids, offsets = _extract_terms(texts)
    return count_per_text(
        pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[term_ids], offsets
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.Array:
    terms, term_ids, offsets = _extract_terms(texts)
    rows, distinct_ids, _ = count_per_text(term_ids, offsets)
    return to_list_array(
        terms.take(distinct_ids),
        sizes_to_offsets(np.bincount(rows, minlength=len(texts))),
    )
