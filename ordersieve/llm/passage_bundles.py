"""Match query segments to source segments in bundles, to avoid shuffling one row per match.

A bundle holds the segments of one document that share the same pair of endpoint seeds and ``BITMAP_COLUMNS``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.arrays import (
    to_binary_array,
    flatten_lists,
    to_list_array,
    is_run_start,
    offsets_to_segment_ids,
    iter_chunk_slices,
    concat_ranges,
    flatten_bytes,
    records,
)
from ordersieve.llm.passage_edges import with_spans
from ordersieve.llm.passage_seeds import PassageRule
from ordersieve.llm.words import hash_rows
from ordersieve.operators.lookup import LookupJoin, join_dimension
from ordersieve.settings import get_shuffle_partitions

# Each word sets one bit in these columns. A bit set in only one of two segments implies at least one edit.
BITMAP_COLUMNS = [f"bits{i}" for i in range(4)]
KEY_COLUMNS = ["doc_id", "pair", *BITMAP_COLUMNS]
# A raw bundle packs one ``SEGMENT_DTYPE`` record per segment. After deduplication by content, segments with the
# same start position and consecutive sizes are run-length encoded as one ``SEGMENT_RUN_DTYPE`` record.
SEGMENT_DTYPE = np.dtype([("content", "<i8"), ("place", "<i4"), ("size", "<i4")])
SEGMENT_RUN_DTYPE = np.dtype([("place", "<i4"), ("size", "<i4"), ("count", "<i4")])
RAW_BUNDLES_SCHEMA = (
    ", ".join(f"{name} long" for name in KEY_COLUMNS) + ", stretches binary"
)
# A bundle's segments are ``least`` to ``most`` words long and lie within the word range ``start:end``.
BUNDLES_SCHEMA = (
    ", ".join(f"{name} long" for name in KEY_COLUMNS)
    + ", least int, most int, start int, end int, fans binary"
)
ANCHORS_SCHEMA = "doc_id long, spans array<array<long>>, anchors array<struct<place: int, source_doc_id: long, source_place: int>>"
SEGMENTS_PER_GROUP = 1 << 20
# Matches spanning more words than this are cheaper to chain than to prefilter.
OUTLINE_WORDS = 1 << 13
SEGMENT_RUN_BATCH_SIZE = 1 << 10
FAMILY_BATCH_SIZE = 1 << 8
COMPARISON_BATCH_SIZE = 1 << 20


def bundle_segments(
    segments: dict[str, np.ndarray],
) -> dict[str, np.ndarray | pa.Array]:
    """Build the ``RAW_BUNDLES_SCHEMA`` columns from segments given in text order."""
    keys = hash_rows(
        np.array([segments[name] for name in KEY_COLUMNS]).view(np.uint64).T
    )
    order = np.argsort(keys, kind="stable")
    packed = np.empty(len(keys), SEGMENT_DTYPE)
    for name in SEGMENT_DTYPE.names:
        packed[name] = segments[name][order]
    offsets = _run_offsets(keys[order])
    return {name: segments[name][order[offsets[:-1]]] for name in KEY_COLUMNS} | {
        "stretches": _pack_records(packed, offsets)
    }


def deduplicate_bundles(raw_bundles: DataFrame, max_segments: int) -> DataFrame:
    """Keep the first occurrence of each distinct segment in the corpus, returning ``BUNDLES_SCHEMA`` rows.

    ``max_segments`` is an estimated upper bound on the segment count. It only affects partitioning.
    """
    group = F.pmod(
        F.xxhash64("pair", *BITMAP_COLUMNS), max_segments // SEGMENTS_PER_GROUP + 1
    )
    return (
        raw_bundles.withColumn("group", group)
        .groupBy("group")
        .applyInArrow(_keep_first_occurrences, BUNDLES_SCHEMA)
    )


def open_bundles(query_segments: DataFrame, source_bundles: DataFrame) -> DataFrame:
    """Group query segments by document and seed pair, ANDing their bitmaps. Keep only pairs in ``source_bundles``."""
    return (
        join_dimension(
            query_segments,
            source_bundles.select("pair").distinct(),
            "pair",
            "left_semi",
            spread_by="doc_id",
        )
        .repartition("doc_id")
        .groupBy("doc_id", "pair")
        .agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.min("place").alias("start"),
            F.max(F.col("place") + F.array_max("shifts") + F.col("size")).alias("end"),
            *[F.bit_and(name).alias(name) for name in BITMAP_COLUMNS],
            F.collect_list(F.struct("place", "size", "shifts", *BITMAP_COLUMNS)).alias(
                "stretches"
            ),
        )
    )


def bundle_matches(
    query_bundles: DataFrame, source_bundles: DataFrame, rule: PassageRule
) -> DataFrame:
    """Join each query bundle to every ``source`` bundle from an earlier document that may contain a similar segment."""
    source = F.col("source")
    max_edits = rule.max_edit_rate * F.col("most")
    return (
        LookupJoin.shuffled(query_bundles, "pair")
        .join(
            query_bundles.drop("stretches"),
            source_bundles.select("pair", F.struct("*").alias("source")),
            "inner",
            spread_by="doc_id",
        )
        .filter(source["doc_id"] < F.col("doc_id"))
        .filter(
            F.greatest(source["least"] - F.col("most"), F.col("least") - source["most"])
            <= max_edits
        )
        .filter(
            sum(
                F.bit_count(F.col(name).bitwiseAND(F.bitwise_not(source[name])))
                for name in BITMAP_COLUMNS
            )
            <= max_edits
        )
        .select(
            "doc_id", source["doc_id"].alias("source_doc_id"), "start", "end", "source"
        )
    )


def outlines(matches: DataFrame) -> DataFrame:
    """For each document-source pair worth prefiltering, return one chain whose endpoints enclose all its anchors."""
    query_range = F.array(F.min("start"), F.max("end"))
    source_range = F.array(F.min("source.start"), F.max("source.end"))
    n_words = query_range[1] - query_range[0] + source_range[1] - source_range[0]
    return (
        matches.groupBy("doc_id", "source_doc_id")
        .agg(
            source_range.alias("source_places"),
            F.array(query_range).alias("placings"),
            n_words.alias("words"),
        )
        .filter(F.col("words") <= OUTLINE_WORDS)
        .drop("words")
    )


def find_matching_anchors(
    query_bundles: DataFrame, matches: DataFrame, passages: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return ``ANCHORS_SCHEMA`` rows linking both ends of each query segment to each similar segment in ``matches``."""

    def generate_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_columns = {
                    name: batch[name][row : row + 1] for name in ("doc_id", "spans")
                }
                for anchors in _iter_anchors(
                    batch["asked"][row].values, batch["sources"][row].values, rule
                ):
                    yield pa.record_batch(
                        doc_columns
                        | {
                            "anchors": to_list_array(
                                anchors, np.array([0, len(anchors)])
                            )
                        }
                    )

    # These rows are small but expensive to process, so Spark must not coalesce the partitions.
    repartitioned = matches.repartition(
        get_shuffle_partitions(matches.sparkSession), "doc_id"
    )
    sources = repartitioned.groupBy("doc_id").agg(
        F.collect_list("source").alias("sources")
    )
    queries = query_bundles.groupBy("doc_id").agg(
        F.collect_list(F.struct("pair", "stretches")).alias("asked")
    )
    return with_spans(sources.join(queries, "doc_id"), passages).mapInArrow(
        generate_anchors, ANCHORS_SCHEMA
    )


def _keep_first_occurrences(raw_bundles: pa.Table) -> pa.Table:
    segments, offsets = _unpack_records(
        raw_bundles["stretches"].combine_chunks(), SEGMENT_DTYPE
    )
    bundle_ids = offsets_to_segment_ids(offsets)
    order = np.lexsort(
        (segments["place"], raw_bundles["doc_id"].to_numpy()[bundle_ids])
    )
    unique_idx = np.sort(
        order[np.unique(segments["content"][order], return_index=True)[1]]
    )
    bundle_ids, positions, sizes = (
        bundle_ids[unique_idx],
        segments["place"][unique_idx],
        segments["size"][unique_idx],
    )
    run_starts = np.flatnonzero(
        is_run_start(bundle_ids)
        | is_run_start(positions)
        | is_run_start(sizes - np.arange(len(sizes)))
    )
    runs = np.empty(len(run_starts), SEGMENT_RUN_DTYPE)
    runs["place"], runs["size"], runs["count"] = (
        positions[run_starts],
        sizes[run_starts],
        np.diff(run_starts, append=len(unique_idx)),
    )
    offsets = _run_offsets(bundle_ids[run_starts])
    bundle_starts = run_starts[offsets[:-1]]
    range_columns = {
        "least": np.minimum.reduceat(sizes, bundle_starts),
        "most": np.maximum.reduceat(sizes, bundle_starts),
        "start": positions[bundle_starts],
        "end": np.maximum.reduceat(positions + sizes, bundle_starts),
    }
    keys = {
        name: raw_bundles[name].take(bundle_ids[bundle_starts]) for name in KEY_COLUMNS
    }
    return pa.table(keys | range_columns | {"fans": _pack_records(runs, offsets)})


def _iter_anchors(
    query_bundles: pa.StructArray, source_bundles: pa.StructArray, rule: PassageRule
) -> Iterator[pa.StructArray]:
    """Yield distinct anchors between one document's query bundles and their matched sources, batched by source."""
    pair_to_idx = {
        pair: i for i, pair in enumerate(query_bundles.field("pair").to_pylist())
    }
    source_bundles = source_bundles.take(np.argsort(source_bundles.field("doc_id")))
    doc_ids = source_bundles.field("doc_id").to_numpy()
    pairs = source_bundles.field("pair").to_numpy()
    bitmaps = _extract_bitmaps(source_bundles)
    (all_runs, run_offsets), source_offsets = _unpack_records(
        source_bundles.field("fans"), SEGMENT_RUN_DTYPE
    ), _run_offsets(doc_ids)
    source_idx = offsets_to_segment_ids(source_offsets)
    n_runs = np.diff(run_offsets)
    for chunk in iter_chunk_slices(
        np.diff(run_offsets[source_offsets]), SEGMENT_RUN_BATCH_SIZE
    ):
        bundle_start, bundle_stop = source_offsets[[chunk.start, chunk.stop]]
        order = bundle_start + np.argsort(pairs[bundle_start:bundle_stop])
        runs = all_runs[concat_ranges(run_offsets[order], n_runs[order])]
        bundle_ids = np.repeat(np.repeat(order, n_runs[order]), runs["count"])
        sizes = concat_ranges(runs["size"], runs["count"])
        heads = source_idx[bundle_ids] << 32 | np.repeat(runs["place"], runs["count"])
        endpoints, endpoint_ids = np.unique(
            [heads, heads + sizes - rule.run_words], return_inverse=True
        )
        pair_offsets = _run_offsets(pairs[bundle_ids])
        keys = []
        for pair_slice in map(slice, pair_offsets[:-1], pair_offsets[1:]):
            segments = query_bundles.field("stretches")[
                pair_to_idx[pairs[bundle_ids[pair_slice.start]]]
            ].values
            for start in range(0, len(segments), FAMILY_BATCH_SIZE):
                queries = segments[start : start + FAMILY_BATCH_SIZE]
                keys += _iter_segment_matches(
                    queries,
                    bitmaps,
                    bundle_ids[pair_slice],
                    sizes[pair_slice],
                    endpoint_ids[:, pair_slice],
                    rule,
                )
        keys = np.sort(np.concatenate(keys))
        if len(keys := keys[is_run_start(keys)]):
            matched_endpoints = endpoints[keys >> 32]
            source_doc_ids = doc_ids[source_offsets[matched_endpoints >> 32]]
            yield records(
                place=keys.astype(np.int32),
                source_doc_id=source_doc_ids,
                source_place=matched_endpoints.astype(np.int32),
            )


def _iter_segment_matches(
    queries: pa.StructArray,
    bitmaps: np.ndarray,
    bundle_ids: np.ndarray,
    sizes: np.ndarray,
    endpoint_ids: np.ndarray,
    rule: PassageRule,
) -> Iterator[np.ndarray]:
    """Yield ``endpoint_id << 32 | position`` keys where query segments or their repeats match similar source segments.

    Source segments are described by ``bitmaps`` (indexed by ``bundle_ids``), ``sizes`` and ``endpoint_ids``
    (one row of heads and one row of tails).
    """
    (shifts, offsets), query_sizes = (
        flatten_lists(queries.field("shifts")),
        queries.field("size").to_numpy(),
    )
    family_ids = offsets_to_segment_ids(offsets)
    max_edits = rule.max_edit_rate * query_sizes
    heads = queries.field("place").to_numpy()[family_ids] + shifts
    incidences = [
        _build_incidence_matrix(positions, family_ids)
        for positions in (heads, heads + query_sizes[family_ids] - rule.run_words)
    ]
    chunk_size = COMPARISON_BATCH_SIZE // max(len(queries), len(incidences[0][0])) + 1
    for start in range(0, len(sizes), chunk_size):
        chunk = slice(start, start + chunk_size)
        signatures, signature_ids = np.unique(
            bundle_ids[chunk] << 32 | sizes[chunk], return_inverse=True
        )
        n_missing_bits = sum(
            np.bitwise_count(
                _extract_bitmaps(queries)[:, None] & ~bitmaps[:, signatures >> 32, None]
            ).astype(np.int16)
        )
        is_similar = (n_missing_bits <= max_edits) & (
            np.abs(signatures.astype(np.int32)[:, None] - query_sizes) <= max_edits
        )
        is_similar = np.packbits(is_similar, axis=1)
        for (positions, incidence_matrix), source_endpoints in zip(
            incidences, endpoint_ids[:, chunk], strict=True
        ):
            order = np.argsort(source_endpoints)
            group_starts = np.flatnonzero(is_run_start(source_endpoints[order]))
            match_matrix = np.unpackbits(
                np.bitwise_or.reduceat(is_similar[signature_ids[order]], group_starts),
                axis=1,
                count=len(queries),
            )
            rows, columns = np.nonzero(
                match_matrix.astype(np.float32) @ incidence_matrix
            )
            yield source_endpoints[order[group_starts]][rows] << 32 | positions[columns]


def _build_incidence_matrix(
    positions: np.ndarray, family_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct positions and a binary matrix marking which of them each segment family occurs at."""
    distinct, columns = np.unique(positions, return_inverse=True)
    matrix = np.zeros((family_ids[-1] + 1, len(distinct)), np.float32)
    matrix[family_ids, columns] = 1
    return distinct, matrix


def _extract_bitmaps(rows: pa.StructArray) -> np.ndarray:
    return np.array([rows.field(name).to_numpy() for name in BITMAP_COLUMNS]).view(
        np.uint64
    )


def _run_offsets(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(is_run_start(values), True))


def _pack_records(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary_array(values.view(np.uint8), offsets * values.itemsize)


def _unpack_records(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return data.view(dtype), offsets // dtype.itemsize
