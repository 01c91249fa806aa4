"""Find additional sources for matched segments that the first sources of their seeds leave uncovered.

The first document containing a seed may have only part of a passage that a later document has in full. Joining each
seed to every document containing it would pair all documents that share a common line. The join key is therefore a
pair of seeds one passage length apart, and a segment matches every earlier document that contains both. Documents
with identical text between the two seeds are deduplicated.

Repetitive text contains the same segment at hundreds of positions. These duplicates are looked up once, and the
matches of the first occurrence are offset to the others. Such text also has thousands of segments between the same
two seeds. They are joined as one bundle and unpacked only in the task that converts them to anchors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    is_run_start,
    offsets_to_segment_ids,
    iter_chunk_slices,
    concat_ranges,
)
from ordersieve.llm.batches import map_batches_to_rows, split_batches
from ordersieve.llm.corpus import filter_by_ids
from ordersieve.llm.passage_bundles import (
    BITMAP_COLUMNS,
    RAW_BUNDLES_SCHEMA,
    bundle_matches,
    bundle_segments,
    deduplicate_bundles,
    find_matching_anchors,
    open_bundles,
    outlines,
)
from ordersieve.llm.passage_edges import (
    find_seed_occurrences,
    is_outside_spans,
    with_spans,
)
from ordersieve.llm.passage_excerpts import find_unalignable_pairs
from ordersieve.llm.passage_seeds import (
    PassageRule,
    get_sorted_anchor_fields,
    tokenize_passages,
)
from ordersieve.llm.words import HASH_MULTIPLIER, hash_rows
from ordersieve.plans.sizing import broadcast_if_small
from ordersieve.sources.workspace import stage, stage_result

UNCOVERED_SEGMENTS_SCHEMA = (
    "doc_id long, place int, size int, pair long, head long, tail long, "
    + ", ".join([*(f"{name} long" for name in BITMAP_COLUMNS), "shifts array<int>"])
)
SEGMENT_BATCH_SIZE = 1 << 16


def find_additional_anchors(
    texts: DataFrame,
    anchors: DataFrame,
    passages: DataFrame,
    rule: PassageRule,
    estimated_words: int = 0,
) -> DataFrame:
    """Find each document's ``anchors`` in all earlier documents that may contain a segment not covered by ``passages``.

    A document may have several rows, each with its ``spans`` and all its anchors for a subset of the sources.
    The inputs ``anchors`` (from the edge seeds) and ``passages`` should be materialized. ``estimated_words``
    is the approximate size of ``texts`` and affects only how the work is partitioned.
    """

    def extract_endpoints(batch: pa.RecordBatch) -> Iterator[tuple]:
        documents = zip(
            batch["doc_id"].to_pylist(),
            batch["anchors"],
            batch["spans"].to_pylist(),
            strict=True,
        )
        return (
            (doc_id, *row)
            for doc_id, doc_anchors, spans in documents
            for row in _find_uncovered_endpoints(doc_anchors, spans, rule)
        )

    endpoints = map_batches_to_rows(
        with_spans(anchors, passages),
        extract_endpoints,
        "doc_id long, places array<int>, open array<int>",
    )
    uncovered_segments = stage(
        _extract_segments(texts, stage(endpoints, "stretch-ends"), rule),
        "open-stretches",
    )
    candidates = stage_result(
        texts.sparkSession,
        lambda: _find_candidate_sources(texts, uncovered_segments, rule),
        "offered-pairs",
    )
    max_segments = (candidates.agg(F.sum(F.size("places"))).first()[0] or 0) * (
        rule.reach - rule.min_words + 1
    )
    source_bundles = stage(
        deduplicate_bundles(_extract_segments(texts, candidates, rule), max_segments),
        "held-bundles",
    )
    query_bundles = stage(
        open_bundles(uncovered_segments, source_bundles), "open-bundles"
    )
    matches = stage(
        bundle_matches(query_bundles, source_bundles, rule), "bundle-matches"
    )
    unalignable_pairs = find_unalignable_pairs(
        stage(outlines(matches), "outlines"), texts, estimated_words, rule
    )
    return find_matching_anchors(
        query_bundles,
        matches.join(unalignable_pairs, ["doc_id", "source_doc_id"], "left_anti"),
        passages,
        rule,
    )


def _find_candidate_sources(
    texts: DataFrame, uncovered_segments: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return documents with seed ``pairs`` that a later document queries, and the ``places`` of all queried seeds."""

    def extract_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pair_batch
            for batch in split_batches(batches, "places")
            for pair_batch in _iter_pair_batches(batch, rule)
        )

    seeds = uncovered_segments.select(
        F.explode(F.array("head", "tail")).alias("seed")
    ).distinct()
    occurrences = find_seed_occurrences(seeds, texts, rule).repartition("doc_id")
    seeds_by_doc = occurrences.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "seed"))).alias("found")
    )
    seed_positions = stage(
        seeds_by_doc.select("doc_id", "found.place", "found.seed").toDF(
            "doc_id", "places", "seeds"
        ),
        "seed-places",
    )
    query_pairs = stage(
        uncovered_segments.groupBy("pair").agg(F.max("doc_id").alias("last_copy")),
        "open-pairs",
    )
    return (
        seed_positions.mapInArrow(extract_pairs, "doc_id long, pair long")
        .join(broadcast_if_small(query_pairs), "pair")
        .filter(F.col("doc_id") < F.col("last_copy"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("pair").alias("pairs"))
        .join(seed_positions.drop("seeds"), "doc_id")
    )


def _iter_pair_batches(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    seeds, offsets = flatten_lists(batch["seeds"])
    doc_ids = batch["doc_id"].to_numpy()[offsets_to_segment_ids(offsets)]
    for heads, tails in _iter_segment_endpoints(batch, rule):
        pairs = _hash_seed_pairs(seeds[heads], seeds[tails])
        order = np.argsort(pairs + doc_ids[heads])
        unique_indices = order[
            is_run_start(pairs[order]) | is_run_start(doc_ids[heads[order]])
        ]
        yield pa.record_batch(
            {"doc_id": doc_ids[heads[unique_indices]], "pair": pairs[unique_indices]}
        )


def _hash_seed_pairs(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    return hash_rows(np.array([heads, tails]).view(np.uint64).T).view(np.int64)


def _iter_segment_endpoints(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of segment endpoints, as head and tail indices into the batch's flattened ``places``."""
    positions, offsets = flatten_lists(batch["places"])
    starts = offsets_to_segment_ids(offsets) << 32 | positions
    first_tails = np.searchsorted(starts + rule.run_words, starts + rule.min_words)
    if "open" in batch.schema.names:
        cumulative_uncovered = sizes_to_offsets(flatten_lists(batch["open"])[0])
        first_tails = np.maximum(
            first_tails,
            np.searchsorted(
                cumulative_uncovered[1:], cumulative_uncovered[:-1], "right"
            ),
        )
    counts = np.maximum(
        np.searchsorted(starts + rule.run_words, starts + rule.reach, "right")
        - first_tails,
        0,
    )
    for chunk in iter_chunk_slices(counts, SEGMENT_BATCH_SIZE):
        yield chunk.start + offsets_to_segment_ids(
            sizes_to_offsets(counts[chunk])
        ), concat_ranges(first_tails[chunk], counts[chunk])


def _find_uncovered_endpoints(
    anchors: pa.ListScalar, spans: list[list[int]], rule: PassageRule
) -> Iterator[tuple]:
    """Yield one document's candidate segment endpoints and a mask of the uncovered ones, if there are any.

    A segment may also extend into a covered passage, where there may be no edge seed.
    """
    (positions,) = get_sorted_anchor_fields(anchors, "place")
    interior_positions = [
        (start + rule.min_words - rule.run_words, start + size - rule.min_words)
        for start, size in spans
    ]
    positions = np.union1d(positions, np.array(interior_positions, positions.dtype))
    if (is_uncovered := is_outside_spans(positions, spans, rule)).any() and positions[
        -1
    ] + rule.run_words - positions[0] >= rule.min_words:
        yield positions, is_uncovered.astype(np.int32)


def _extract_segments(
    texts: DataFrame, endpoints: DataFrame, rule: PassageRule
) -> DataFrame:
    """Extract segments of ``min_words`` to ``reach`` words that start and end with k-mers at a document's ``places``.

    ``endpoints`` should be materialized. If it has an ``open`` column, return ``UNCOVERED_SEGMENTS_SCHEMA`` rows:
    segments containing an uncovered position, each with the ``shifts`` to itself and to its duplicates, which differ
    only in position. Otherwise, return ``RAW_BUNDLES_SCHEMA`` rows for segments that match one of the ``pairs``.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_batches = (
            batch.sort_by("doc_id") for batch in split_batches(batches, "text")
        )
        return (
            segment_batch
            for batch in sorted_batches
            for segment_batch in _iter_segment_batches(batch, rule)
        )

    output_schema = (
        UNCOVERED_SEGMENTS_SCHEMA if "open" in endpoints.columns else RAW_BUNDLES_SCHEMA
    )
    filtered_texts = filter_by_ids(texts, endpoints.select("doc_id"))
    return filtered_texts.join(broadcast_if_small(endpoints), "doc_id").mapInArrow(
        process_batches, output_schema
    )


def _iter_segment_batches(
    batch: pa.RecordBatch, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    words, (positions, offsets) = tokenize_passages(batch["text"]), flatten_lists(
        batch["places"]
    )
    hashes = np.append(words.hashes(), np.uint64(0))
    row_indices = offsets_to_segment_ids(offsets)
    starts = words.bounds[row_indices] + positions
    ends = starts + rule.run_words
    seeds = hash_rows(hashes[starts[:, None] + np.arange(rule.run_words)]).view(
        np.int64
    )
    uncovered_only = "open" in batch.schema.names
    query_pairs = None if uncovered_only else np.sort(flatten_lists(batch["pairs"])[0])
    # The polynomial hash of any segment is the difference of two prefix sums, divided by a power of the multiplier.
    factors = HASH_MULTIPLIER, pow(int(HASH_MULTIPLIER), -1, 1 << 64)
    powers, inverses = (
        np.cumprod(np.full(len(hashes), factor, np.uint64)) for factor in factors
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    column_indices = (hashes >> 6) % len(BITMAP_COLUMNS)
    bits = np.uint64(1) << (hashes & 63)
    bitmasks = {
        name: bits * (column_indices == index)
        for index, name in enumerate(BITMAP_COLUMNS)
    }
    for heads, tails in _iter_segment_endpoints(batch, rule):
        if not uncovered_only:
            pairs = _hash_seed_pairs(seeds[heads], seeds[tails])
            is_queried = (
                query_pairs.take(np.searchsorted(query_pairs, pairs), mode="clip")
                == pairs
            )
            heads = heads[is_queried]
            tails = tails[is_queried]
            content_hashes = (
                prefix_sums[ends[tails]] - prefix_sums[starts[heads]]
            ) * inverses[starts[heads]]
            # Keep segments in text order, because ``reduceat`` also scans all words between consecutive segments.
            first_indices = np.sort(np.unique(content_hashes, return_index=True)[1])
            heads = heads[first_indices]
            tails = tails[first_indices]
            content_hashes = content_hashes[first_indices].view(np.int64)
        boundaries = np.column_stack([starts[heads], ends[tails]]).ravel()
        segments = {
            "doc_id": batch["doc_id"].to_numpy()[row_indices[heads]],
            "place": positions[heads],
            "size": (ends[tails] - starts[heads]).astype(np.int32),
            "pair": _hash_seed_pairs(seeds[heads], seeds[tails]),
            "head": seeds[heads],
            "tail": seeds[tails],
            **{
                name: np.bitwise_or.reduceat(bitmasks[name], boundaries)[::2].astype(
                    np.int64
                )
                for name in BITMAP_COLUMNS
            },
        }
        yield pa.record_batch(
            _group_segment_families(segments)
            if uncovered_only
            else bundle_segments(segments | {"content": content_hashes})
        )


def _group_segment_families(
    stretches: dict[str, np.ndarray],
) -> dict[str, np.ndarray | pa.Array]:
    """Deduplicate segments that differ only in position, keeping the first with the ``shifts`` to each occurrence."""
    group_keys = hash_rows(
        np.array([values for name, values in stretches.items() if name != "place"])
        .view(np.uint64)
        .T
    )
    order = np.argsort(group_keys, kind="stable")
    offsets = np.flatnonzero(np.append(is_run_start(group_keys[order]), True))
    first_indices = order[offsets[:-1]]
    positions = stretches["place"]
    shifts = to_list_array(
        positions[order] - np.repeat(positions[first_indices], np.diff(offsets)),
        offsets,
    )
    text_order = np.argsort(first_indices)
    return {
        name: values[first_indices[text_order]] for name, values in stretches.items()
    } | {"shifts": shifts.take(text_order)}
