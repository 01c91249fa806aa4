"""Exact-match pass after chaining: find verbatim repeats that the aligned passages leave fully or partly uncovered.

A short seed matches only the first document containing it, which may have less of a passage than a later one.
Passage-length seeds avoid this, but generating one at every word of a corpus is too expensive. They are
generated only around uncovered seeds: those at the start of a span that is fully matched but not covered.
A copy and its source share that short seed, so both produce the long one.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
)
from ordersieve.llm.batches import map_batches_to_rows, split_batches
from ordersieve.llm.passage_seeds import (
    PASSAGES_SCHEMA,
    SEEDS_SCHEMA,
    PassageRule,
    find_anchors,
    compute_character_spans,
    get_sorted_anchor_fields,
    tokenize_passages,
    build_seed_batch,
)
from ordersieve.llm.words import ngram_hashes
from ordersieve.operators.lookup import join_dimension
from ordersieve.plans.sizing import broadcast_if_small
from ordersieve.sources.workspace import stage

LONG_SEEDS_SCHEMA = f"{SEEDS_SCHEMA}, start int, end int"
# The first word index and word count of each aligned passage in one document.
Spans = list[list[int]]


def find_residual_passages(
    texts: DataFrame,
    seeds: DataFrame,
    anchors: DataFrame,
    passages: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Return the extra passages needed to cover any ``min_words`` consecutive words found in an earlier text.

    ``seeds``, their ``anchors`` and the aligned ``passages`` are read more than once and should be materialized.
    """
    spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.array("first_word", "n_words")).alias("spans")
    )

    def map_documents(
        anchors_df: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
    ) -> DataFrame:
        def process_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
            documents = zip(
                batch["doc_id"].to_pylist(),
                batch["anchors"],
                batch["spans"].to_pylist(),
                strict=True,
            )
            return (
                (doc_id, *row)
                for doc_id, doc_anchors, doc_spans in documents
                for row in func(doc_anchors, doc_spans or [], rule)
            )

        return map_batches_to_rows(
            anchors_df.join(spans, "doc_id", "left"), process_batch, schema
        )

    def generate_long_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _extract_long_seeds(batch, rule) for batch in split_batches(batches, "text")
        )

    uncovered_seeds = stage(
        map_documents(anchors, _find_uncovered_seeds, "doc_id long, seed long")
        .select("seed")
        .distinct(),
        "loose",
    )
    occurrences = join_dimension(
        seeds, uncovered_seeds, "seed", "left_semi", spread_by="doc_id"
    ).repartition("doc_id")
    positions = stage(
        occurrences.groupBy("doc_id").agg(F.collect_list("place").alias("places")),
        "loose-places",
    )
    long_seeds = texts.join(broadcast_if_small(positions), "doc_id").mapInArrow(
        generate_long_seeds, LONG_SEEDS_SCHEMA
    )
    return map_documents(
        find_anchors(stage(long_seeds, "long-seeds")),
        _merge_uncovered_seeds,
        PASSAGES_SCHEMA,
    )


def _find_uncovered_seeds(
    anchors: pa.ListScalar, spans: Spans, rule: PassageRule
) -> Iterator[tuple[int]]:
    """Return the seeds in the first window of each uncovered span that has an anchor in every window."""
    positions, seeds = get_sorted_anchor_fields(anchors, "place", "seed")
    is_gap = np.diff(positions) > rule.window
    margin = rule.window - 1
    min_starts = np.maximum(positions[np.append(True, is_gap)] - margin, 0)
    max_starts = (
        positions[np.append(is_gap, True)] + margin + rule.seed_words - rule.min_words
    )
    starts = concat_ranges(min_starts, np.maximum(max_starts - min_starts + 1, 0))
    starts = starts[_is_uncovered(starts, spans, rule)]
    in_first_window = np.searchsorted(starts, positions - margin) < np.searchsorted(
        starts, positions, "right"
    )
    return zip(set(seeds[in_first_window].tolist()))


def _extract_long_seeds(batch: pa.RecordBatch, rule: PassageRule) -> pa.RecordBatch:
    """Return a ``LONG_SEEDS_SCHEMA`` row for each ``min_words``-gram with one of ``places`` in its first window."""
    words, (positions, position_offsets) = tokenize_passages(
        batch["text"]
    ), flatten_lists(batch["places"])
    (hashes, offsets), row_ids = ngram_hashes(
        words.hashes(), words.bounds, rule.min_words
    ), offsets_to_segment_ids(position_offsets)
    ngram_counts = np.maximum(np.diff(words.bounds) - rule.min_words + 1, 0)
    start_counts, end_counts = (
        np.bincount(
            offsets[row_ids] + np.clip(boundary, 0, ngram_counts[row_ids]),
            minlength=len(hashes) + 1,
        )
        for boundary in (positions + 1 - rule.window, positions + 1)
    )
    seed_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))
    first_words = (
        seed_indices
        + (words.bounds - offsets)[np.searchsorted(offsets, seed_indices, "right") - 1]
    )
    starts, ends = compute_character_spans(batch["text"], words)
    return (
        build_seed_batch(batch["doc_id"], hashes, offsets, seed_indices)
        .append_column("start", pa.array(starts[first_words]))
        .append_column("end", pa.array(ends[first_words + rule.min_words - 1]))
    )


def _merge_uncovered_seeds(
    anchors: pa.ListScalar, spans: Spans, rule: PassageRule
) -> Iterator[tuple]:
    """Merge uncovered long seeds that are consecutive in both texts, skipping runs covered by adjacent runs."""
    fields = np.array(
        get_sorted_anchor_fields(
            anchors, "place", "source_doc_id", "source_place", "start", "end"
        )
    )
    positions, source_ids, source_positions, starts, ends = fields[
        :, _is_uncovered(fields[0], spans, rule)
    ]
    is_new_run = (
        is_run_start(positions - np.arange(len(positions)))
        | is_run_start(source_ids)
        | is_run_start(positions - source_positions)
    )
    run_starts = np.flatnonzero(is_new_run)
    covered_end = 0
    for run_start, run_end in zip(
        run_starts, np.append(run_starts, len(positions))[1:], strict=True
    ):
        if run_end == len(positions) or positions[run_end] > covered_end:
            covered_end = positions[run_end - 1] + rule.min_words
            size = covered_end - positions[run_start]
            yield source_ids[run_start], starts[run_start], ends[
                run_end - 1
            ], positions[run_start], size, source_positions[run_start], size, 0


def _is_uncovered(starts: np.ndarray, spans: Spans, rule: PassageRule) -> np.ndarray:
    """Return, for each start, whether any of the ``min_words`` words beginning there is outside all spans."""
    covered = np.zeros(starts.max(initial=0) + rule.min_words, bool)
    for first, size in spans:
        covered[first : first + size] = True
    prefix_sums = sizes_to_offsets(covered)
    return prefix_sums[starts + rule.min_words] - prefix_sums[starts] < rule.min_words
