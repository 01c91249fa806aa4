"""Detect benchmark items in training documents using BM25 retrieval and question/answer overlap checks.

Items are indexed as entries of at most ``ENTRY_WORDS`` words. Documents are split into passages twice
that long with 50% overlap, so any copied entry falls entirely within one passage. Each passage is used
as a query. BM25 ignores word order, so each hit is then verified against the item's word trigrams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ordersieve.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
)
from ordersieve.llm.batches import make_vectorised_udf
from ordersieve.llm.corpus import sanitize_text
from ordersieve.llm.wand import BlockMaxIndex
from ordersieve.llm.words import count_per_text, split_into_terms
from ordersieve.operators.lookup import LookupJoin
from ordersieve.plans.sizing import broadcast_if_small
from ordersieve.sources.workspace import stage

ENTRY_WORDS = 64
# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75
MATCH_WORDS = 3
# Approximate number of words per index shard. Each shard is broadcast and searched in a separate pass.
SHARD_WORDS = 1_000_000
LEAKS_SCHEMA = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a passage leaks a benchmark item.

    The passage must reach ``min_score`` times the BM25 self-score of one of the item's entries, and
    matching trigrams must cover ``min_question`` of the question's words. They must also cover ``min_answer``
    of the answer, unless it is empty or ``telling_words`` question words match, which is unlikely by chance.
    Once the score is met, an exact match of ``telling_words`` consecutive words is a leak regardless of coverage.
    """

    min_score: float = 0.55
    min_question: float = 0.7
    min_answer: float = 0.5
    telling_words: int = 13

    def is_leak(
        self,
        question_words: int,
        question_overlap: float,
        answer_overlap: float | None,
        has_exact_span: bool,
    ) -> bool:
        """Check a hit against the inclusive thresholds. ``has_exact_span`` flags a ``telling_words``-gram match."""
        answer_matches = answer_overlap is None or answer_overlap >= self.min_answer
        is_long_match = round(question_overlap * question_words) >= self.telling_words
        return has_exact_span or (
            question_overlap >= self.min_question and (answer_matches or is_long_match)
        )


DEFAULT_LEAK_RULE = LeakRule()


@dataclass(frozen=True)
class _Shard:
    """A subset of items, encoded as ``vocabulary`` IDs, and its index. Entry ``e`` belongs to item ``owners[e]``."""

    vocabulary: pa.Array
    item_ids: pa.Array
    questions: pa.ListArray
    answers: pa.ListArray
    owners: np.ndarray
    index: BlockMaxIndex

    def leaks_in(self, texts: pa.Array, rule: LeakRule) -> list[list[tuple]]:
        words = split_into_terms(texts)
        term_ids = words.numbers_in(self.vocabulary)
        passage_counts = np.maximum((np.diff(words.bounds) - 1) // ENTRY_WORDS, 1)
        rows = offsets_to_segment_ids(sizes_to_offsets(passage_counts))
        starts = words.bounds[rows] + ENTRY_WORDS * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        in_vocab = np.flatnonzero(term_ids >= 0)
        lo, hi = np.searchsorted(
            in_vocab,
            [starts, np.minimum(starts + 2 * ENTRY_WORDS, words.bounds[rows + 1])],
        )
        passages, terms, _ = count_per_text(
            term_ids[in_vocab][concat_ranges(lo, hi - lo)], sizes_to_offsets(hi - lo)
        )
        hits = self.index.search(
            terms,
            sizes_to_offsets(np.bincount(passages, minlength=len(rows))),
            rule.min_score,
        )

        best_matches = [{} for _ in range(len(texts))]
        for passage, entry, score in hits:
            row, item = rows[passage], self.owners[entry]
            question = self.questions[item].as_py()
            answer = self.answers[item].as_py()
            doc_terms = term_ids[words.bounds[row] : words.bounds[row + 1]]
            start = starts[passage] - words.bounds[row]
            margin = len(question) + len(answer)
            context = doc_terms[
                max(start - margin, 0) : start + 2 * ENTRY_WORDS + margin
            ].tolist()
            overlaps = _ngram_overlap(question, context), _ngram_overlap(
                answer, context
            )
            has_exact_span = not set(
                _iter_ngrams(question + answer, rule.telling_words)
            ).isdisjoint(_iter_ngrams(context, rule.telling_words))
            if rule.is_leak(len(question), *overlaps, has_exact_span):
                best_matches[row][item] = max(
                    best_matches[row].get(item, ()), (*overlaps, round(score, 6))
                )
        return [
            [
                (self.item_ids[item].as_py(), score, *overlaps)
                for item, (*overlaps, score) in matches.items()
            ]
            for matches in best_matches
        ]


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = DEFAULT_LEAK_RULE,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row per document and leaked item: ``doc_id``, ``item_id``, ``score`` and both overlaps (0 to 1).

    ``items`` needs ``item_id`` and either ``question`` and ``answer`` or a single ``text``, whose last
    quarter is treated as the answer. Matching ignores case and punctuation. Null or empty texts and items
    without a question never match. Items are deduplicated. Document rows are searched independently,
    so duplicate rows and null IDs are preserved. Other columns are ignored.
    """
    return (
        _search_shards(documents, items, rule, shard_words)
        .select("row.doc_id", "*")
        .drop("row")
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = DEFAULT_LEAK_RULE
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all columns."""
    leaked = broadcast_if_small(
        _search_shards(documents, items, rule, SHARD_WORDS).select("row").distinct()
    )
    return documents.join(leaked, _row_key(documents) == leaked["row"], "left_anti")


def build_bm25_postings(entries: DataFrame) -> DataFrame:
    """Compute term weights for ``entries`` (``item``, ``entry``, ``words``), normalized by entry BM25 self-score."""
    num_entries, mean_length = entries.agg(F.count("*"), F.avg(F.size("words"))).first()
    occurrences = entries.select(
        "item",
        "entry",
        F.size("words").alias("length"),
        F.explode("words").alias("term"),
    )
    term_counts = stage(
        occurrences.groupBy(*occurrences.columns).count(), "term-counts"
    )
    doc_freq = F.col("holders")
    term_freq = F.col("count")
    idf = F.log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    weight = (
        idf
        * term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * F.col("length") / (mean_length or 1)))
    )
    doc_frequencies = term_counts.groupBy("term").agg(F.count("*").alias("holders"))
    return (
        LookupJoin.shuffled(term_counts, "term")
        .join(term_counts, doc_frequencies, "inner", spread_by="entry")
        .select(
            "item",
            "entry",
            "term",
            (weight / F.sum(weight).over(Window.partitionBy("entry"))).alias("weight"),
        )
    )


def _search_shards(
    documents: DataFrame, items: DataFrame, rule: LeakRule, shard_words: int
) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(LEAKS_SCHEMA))

    def search_shard(shard: _Shard) -> DataFrame:
        broadcast = documents.sparkSession.sparkContext.broadcast(shard)
        leaks = make_vectorised_udf(
            lambda texts: pa.array(broadcast.value.leaks_in(texts, rule), arrow_type),
            LEAKS_SCHEMA,
        )(sanitize_text())
        matches = stage(
            documents.select(_row_key(documents).alias("row"), F.inline(leaks)), "leaks"
        )
        broadcast.unpersist()
        return matches

    return reduce(
        DataFrame.unionByName, map(search_shard, _build_shards(items, shard_words))
    )


def _row_key(documents: DataFrame) -> Column:
    return F.struct(
        documents["doc_id"].alias("doc_id"),
        F.xxhash64(documents["text"]).alias("text_hash"),
    )


def _build_shards(items: DataFrame, shard_words: int) -> Iterator[_Shard]:
    tokenized = stage(_tokenize_items(items), "items")
    postings = stage(build_bm25_postings(_split_into_entries(tokenized)), "postings")
    total_words = (
        tokenized.agg(F.sum(F.size("question") + F.size("answer"))).first()[0] or 0
    )
    num_shards = total_words // shard_words + 1
    for shard_id in range(num_shards):
        in_shard = F.pmod("item", num_shards) == shard_id
        yield _build_shard_index(
            tokenized.where(in_shard).toArrow().sort_by("item"),
            postings.where(in_shard).toArrow(),
        )


def _tokenize_items(items: DataFrame) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        words = split_into_terms(texts)
        return to_list_array(
            words.distinct.cast(pa.string()).take(words.codes), words.bounds
        )

    tokenize_udf = make_vectorised_udf(tokenize, "array<string>")
    if {"question", "answer"} <= set(items.columns):
        question = tokenize_udf(sanitize_text("question"))
        answer = tokenize_udf(sanitize_text("answer"))
    else:
        words = tokenize_udf(sanitize_text())
        question_length = F.size(words) - F.floor(F.size(words) / 4).cast("int")
        question = F.slice(words, 1, question_length)
        answer = F.slice(words, question_length + 1, F.size(words))
    tokenized = items.select(
        F.col("item_id").cast("long"),
        question.alias("question"),
        answer.alias("answer"),
    ).distinct()
    return tokenized.withColumn(
        "item", F.xxhash64("item_id", F.size("question"), "question", "answer")
    )


def _split_into_entries(tokenized: DataFrame) -> DataFrame:
    """Split items into evenly sized entries. Also index the question alone if the answer would dominate the score."""
    all_words = F.concat("question", "answer")
    words = F.col("words")
    views = F.when(
        3 * F.size("answer") > F.size("question"), F.array(all_words, "question")
    ).otherwise(F.array(all_words))
    num_parts = F.ceil(F.size(words) / ENTRY_WORDS)
    part = F.col("part")
    start, end = (
        F.floor(boundary * F.size(words) / num_parts).cast("int")
        for boundary in (part, part + 1)
    )
    return (
        tokenized.where(F.size("question") > 0)
        .select("item", F.posexplode(views).alias("view", "words"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .select(
            "item",
            F.xxhash64("item", "view", part),
            F.slice(words, start + 1, end - start),
        )
        .toDF("item", "entry", "words")
    )


def _build_shard_index(items: pa.Table, postings: pa.Table) -> _Shard:
    terms = postings["term"].combine_chunks().dictionary_encode()
    _, first_indices, entry_ids = np.unique(
        postings["entry"].to_numpy(), return_index=True, return_inverse=True
    )

    def encode_terms(column: str) -> pa.ListArray:
        words = items[column].combine_chunks()
        return to_list_array(
            pc.index_in(words.flatten(), terms.dictionary),
            sizes_to_offsets(words.value_lengths().to_numpy()),
        )

    return _Shard(
        vocabulary=terms.dictionary,
        item_ids=items["item_id"].combine_chunks(),
        questions=encode_terms("question"),
        answers=encode_terms("answer"),
        owners=np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()[first_indices]
        ),
        index=BlockMaxIndex.build(
            terms.indices.to_numpy(), entry_ids, postings["weight"].to_numpy()
        ),
    )


def _ngram_overlap(reference: list[int], text: list[int]) -> float | None:
    """Return the fraction of ``reference`` covered by trigrams in ``text``. Shorter references must match in full."""
    if not reference:
        return None
    n = min(MATCH_WORDS, len(reference))
    reference_ngrams = _iter_ngrams(reference, n)
    text_ngrams = set(_iter_ngrams(text, n))
    covered = {
        i + offset
        for i, ngram in enumerate(reference_ngrams)
        if ngram in text_ngrams
        for offset in range(n)
    }
    return len(covered) / len(reference)


def _iter_ngrams(words: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(n)), strict=False)
