"""Criteria for a repeated passage, and the seeds used to match a copy to its source.

Seeds are the winnowed minimizers (Schleimer, Wilkerson and Aiken, 2003) of a text's word k-mers. Each
seed is joined only to its first occurrence in the corpus, so the number of matches is linear rather than
quadratic in the number of documents that share a passage.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.arrays import is_run_start, offsets_to_segment_ids, flatten_bytes
from ordersieve.llm.batches import split_batches
from ordersieve.llm.words import Words, ngram_hashes, split_on_whitespace
from ordersieve.operators.lookup import LookupJoin

SEEDS_SCHEMA = "seed long, doc_id long, place int, is_first boolean"
PASSAGES_SCHEMA = (
    "doc_id long, source_doc_id long, start long, end long, first_word long, n_words long, "
    "source_first_word long, source_words long, edits long"
)


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for a repeated passage: at least ``min_words`` words and at most ``max_edit_rate`` edits per word."""

    min_words: int = 50
    max_edit_rate: float = 0.2
    seed_words: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.seed_words <= self.window:
            raise ValueError("a passage must be at least three seeds long")
        if not 0 <= self.max_edit_rate < 1:
            raise ValueError("the edit rate must be at least 0 and less than 1")

    @property
    def window(self) -> int:
        """The winnowing window size: every run of this many consecutive k-mers contains a seed."""
        return self.min_words // 3

    @property
    def least_seeded_words(self) -> int:
        """The minimum number of words spanned by the seeds of a verbatim repeat."""
        return self.min_words - 2 * (self.window - 1)

    @cached_property
    def run_words(self) -> int:
        """The exact-match length in words guaranteed in every passage, since n edits leave at most n + 1 runs."""
        edits_by_size = {
            size: int(self.max_edit_rate * size)
            for size in range(self.min_words, 3 * self.min_words)
        }
        return min(
            self.seed_words,
            *(
                ceil((size - max_edits) / (max_edits + 1))
                for size, max_edits in edits_by_size.items()
            )
        )

    @property
    def reach(self) -> int:
        """The number of words spanned by two ``min_words`` repeats with the maximum allowed edits between them."""
        return ceil(2 * self.min_words / (1 - self.max_edit_rate))


def tokenize_passages(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on whitespace to get the words used to compare passages."""
    return split_on_whitespace(pc.ascii_lower(texts))


def compute_character_spans(
    texts: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end character offsets of each word within its text."""
    data, byte_offsets = flatten_bytes(texts)
    char_offsets = np.zeros(len(data) + 1, np.int32)
    np.cumsum(data & 0xC0 != 0x80, dtype=np.int32, out=char_offsets[1:])
    text_starts = np.repeat(char_offsets[byte_offsets[:-1]], np.diff(words.bounds))
    return (
        char_offsets[words.starts] - text_starts,
        char_offsets[words.ends] - text_starts,
    )


def extract_minimizer_seeds(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return one ``SEEDS_SCHEMA`` row for each seed of each text."""
    return texts.mapInArrow(
        lambda batches: (
            _select_minimizers(batch, rule) for batch in split_batches(batches, "text")
        ),
        SEEDS_SCHEMA,
    )


def build_seed_batch(
    doc_ids: pa.Array, hashes: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> pa.RecordBatch:
    """Build seed rows for the k-mers at ascending ``indices``. ``is_first`` marks a seed's first occurrence in its text."""
    seeds = hashes.view(np.int64)[indices]
    row_ids = np.searchsorted(offsets, indices, "right") - 1
    order = np.argsort(seeds, kind="stable")
    is_first = np.zeros(len(seeds), bool)
    is_first[order] = is_run_start(seeds[order]) | is_run_start(row_ids[order])
    positions = (indices - offsets[row_ids]).astype(np.int32)
    return pa.record_batch(
        {
            "seed": seeds,
            "doc_id": doc_ids.take(row_ids),
            "place": positions,
            "is_first": is_first,
        }
    )


def find_anchors(seeds: DataFrame) -> DataFrame:
    """Return each document's ``anchors``: seeds found in an earlier one, with ``source_doc_id`` and ``source_place``."""
    first_occurrences = (
        seeds.filter("is_first")
        .groupBy("seed")
        .agg(F.min("doc_id"), F.min_by("place", "doc_id"), F.count("*"))
        .toDF("seed", "source_doc_id", "source_place", "holders")
        .filter(F.col("holders") > 1)
        .drop("holders")
    )
    matched = LookupJoin.shuffled(seeds, "seed").join(
        seeds.drop("is_first"), first_occurrences, "inner", spread_by="doc_id"
    )
    return (
        matched.filter(F.col("source_doc_id") < F.col("doc_id"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*matched.drop("doc_id").columns)).alias("anchors"))
    )


def get_sorted_anchor_fields(anchors: pa.ListScalar, *fields: str) -> list[np.ndarray]:
    """Return the given fields of one document's anchors, sorted by ascending position."""
    values = anchors.values
    order = np.argsort(values.field("place").to_numpy())
    return [values.field(name).to_numpy()[order] for name in fields]


def _select_minimizers(batch: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    words = tokenize_passages(batch["text"])
    hashes, offsets = ngram_hashes(words.hashes(), words.bounds, rule.seed_words)
    row_ids = offsets_to_segment_ids(offsets)
    # Pack the position into the low bits so that a window's minimum key also gives its index.
    min_keys = hashes.view(np.int64) >> 32 << 32 | np.arange(len(hashes))
    width = 1
    while width < rule.window:
        step = min(width, rule.window - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width = width + step
    # A text's first and last k-mers are also seeds, so that a copy of a whole text is matched end to end.
    is_seed = is_run_start(row_ids) | is_run_start(row_ids[::-1])[::-1]
    is_seed[
        min_keys[row_ids[: len(min_keys)] == row_ids[rule.window - 1 :]] & 0xFFFFFFFF
    ] = True
    return build_seed_batch(batch["doc_id"], hashes, offsets, np.flatnonzero(is_seed))
