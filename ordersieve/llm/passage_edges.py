"""Find boundary seeds: the first and last k-mers of word runs shared between documents.

Wherever its edits fall, a passage shares ``run_words`` consecutive words with its source, so scanning every k-mer
of that size misses no passage. Where a shared run starts or ends, the k-mer has different neighbouring words in
the two documents. Only these boundary k-mers are kept, since those inside a run add no information.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    concat_ranges,
    flatten_bytes,
)
from ordersieve.llm.batches import split_batches
from ordersieve.llm.passage_seeds import (
    SEEDS_SCHEMA,
    PassageRule,
    tokenize_passages,
    build_seed_batch,
)
from ordersieve.llm.words import hash_rows, ngram_hashes
from ordersieve.operators.lookup import join_dimension
from ordersieve.sources.workspace import stage

# There is about one k-mer per word, so occurrences are packed into one row per batch and seed range for the shuffle.
OCCURRENCE_DTYPE = np.dtype([("seed", "<i8"), ("neighbours", "<i4")])
OCCURRENCES_PER_RANGE = 1 << 20
# A bitmap of the requested seeds drops most other k-mers before the join. Saturation only adds false positives.
BITMAP_BITS_PER_SEED = 16
MAX_BITMAP_BITS = 1 << 28


def find_boundary_seeds(
    texts: DataFrame, max_words: int, rule: PassageRule
) -> DataFrame:
    """Return ``SEEDS_SCHEMA`` rows for all occurrences of k-mers with more than one distinct pair of neighbouring words.

    ``max_words`` is an estimated upper bound on the word count of ``texts``. It only affects partitioning.
    """
    n_ranges = max_words // OCCURRENCES_PER_RANGE + 1

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _partition_occurrences(batch, n_ranges, rule)
            for batch in split_batches(batches, "text")
        )

    packed = texts.mapInArrow(extract_occurrences, "seed_range long, sightings binary")
    return find_seed_occurrences(
        packed.groupBy("seed_range").applyInArrow(
            _find_multi_context_seeds, "seed long"
        ),
        texts,
        rule,
    )


def find_seed_occurrences(
    seeds: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return ``SEEDS_SCHEMA`` rows for all occurrences of the k-mers (k = ``run_words``) in the ``seed`` column."""
    staged_seeds = stage(seeds.select("seed"), "listed-seeds")
    return join_dimension(
        _extract_dense_seeds(texts, _bitmap(staged_seeds), rule),
        staged_seeds,
        "seed",
        "left_semi",
        spread_by="doc_id",
    )


def with_spans(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a ``spans`` column holding ``[first_word, n_words]`` for each passage in the document."""
    spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.array("first_word", "n_words")).alias("spans")
    )
    return documents.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def is_outside_spans(
    positions: np.ndarray, spans: list[list[int]], rule: PassageRule
) -> np.ndarray:
    """Return a mask of the positions whose k-mer has at least one word not covered by any span."""
    covered = np.zeros(positions.max(initial=0) + rule.run_words, bool)
    for start, size in spans:
        covered[start : start + size] = True
    prefix_sums = sizes_to_offsets(covered)
    return (
        prefix_sums[positions + rule.run_words] - prefix_sums[positions]
        < rule.run_words
    )


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap indexed by the low bits of each seed, stored in a power-of-two number of 64-bit cells."""
    n_cells = min(
        1 << (seeds.count() * BITMAP_BITS_PER_SEED // 64).bit_length(),
        MAX_BITMAP_BITS // 64,
    )
    cell = F.shiftright("seed", 6).bitwiseAND(n_cells - 1).cast("int").alias("cell")
    nonzero_cells = (
        seeds.groupBy(cell)
        .agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _extract_dense_seeds(
    texts: DataFrame, bitmap: np.ndarray, rule: PassageRule
) -> DataFrame:
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def extract_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_candidate_kmers(batch, broadcast_bitmap.value, rule)
            for batch in split_batches(batches, "text")
        )

    return texts.mapInArrow(extract_kmers, SEEDS_SCHEMA)


def _extract_candidate_kmers(
    batch: pa.RecordBatch, bitmap: np.ndarray, rule: PassageRule
) -> pa.RecordBatch:
    words = tokenize_passages(batch["text"])
    hashes, offsets = ngram_hashes(words.hashes(), words.bounds, rule.run_words)
    kmer_idx = concat_ranges(
        offsets[:-1], np.maximum(np.diff(words.bounds) - rule.run_words + 1, 0)
    )
    seeds = hashes.view(np.int64)[kmer_idx]
    is_candidate = bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63) & 1 == 1
    return build_seed_batch(batch["doc_id"], hashes, offsets, kmer_idx[is_candidate])


def _partition_occurrences(
    batch: pa.RecordBatch, n_ranges: int, rule: PassageRule
) -> pa.RecordBatch:
    """Partition a batch's k-mers by seed range, packing up to two distinct contexts each as ``OCCURRENCE_DTYPE``."""
    words = tokenize_passages(batch["text"])
    k = rule.run_words
    word_hashes = words.hashes()
    counts = np.maximum(np.diff(words.bounds) - k + 1, 0)
    hashes, offsets = ngram_hashes(word_hashes, words.bounds, k)
    starts = concat_ranges(words.bounds[:-1], counts)
    rows = offsets_to_segment_ids(sizes_to_offsets(counts))
    # Use the document ID as a sentinel neighbour at both ends of the text, since it is unique per document.
    doc_ids = batch["doc_id"].to_numpy().view(np.uint64)[rows]
    left_context = np.where(
        starts > words.bounds[rows], word_hashes[starts - 1], doc_ids
    )
    right_context = np.where(
        starts + k < words.bounds[rows + 1],
        word_hashes.take(starts + k, mode="clip"),
        doc_ids,
    )
    context_hashes = hash_rows(np.array([left_context, right_context]).T).astype(
        np.int32
    )
    occurrences = _sample_distinct_contexts(
        hashes.view(np.int64)[concat_ranges(offsets[:-1], counts)], context_hashes
    )
    seed_ranges = (occurrences["seed"] >> 32) * n_ranges >> 32
    range_offsets = np.flatnonzero(np.append(is_run_start(seed_ranges), True))
    packed = to_binary_array(
        occurrences.view(np.uint8), range_offsets * OCCURRENCE_DTYPE.itemsize
    )
    return pa.record_batch(
        {"seed_range": seed_ranges[range_offsets[:-1]], "sightings": packed}
    )


def _find_multi_context_seeds(packed: pa.Table) -> pa.Table:
    """Return the seeds in one range that occur in more than one context."""
    occurrences = np.concatenate(
        [flatten_bytes(chunk)[0] for chunk in packed["sightings"].chunks]
    ).view(OCCURRENCE_DTYPE)
    seeds = _sample_distinct_contexts(
        occurrences["seed"].copy(), occurrences["neighbours"].copy()
    )["seed"]
    return pa.table({"seed": seeds[~is_run_start(seeds)]})


def _sample_distinct_contexts(
    seeds: np.ndarray, context_hashes: np.ndarray
) -> np.ndarray:
    """Return ``OCCURRENCE_DTYPE`` records for up to two distinct contexts per seed, sorted by seed."""
    order = np.argsort(seeds)
    seeds = seeds[order]
    context_hashes = context_hashes[order]
    is_new_seed = is_run_start(seeds)
    run_starts = np.flatnonzero(is_new_seed | is_run_start(context_hashes))
    sample_idx = run_starts[
        is_new_seed[run_starts] | np.roll(is_new_seed[run_starts], 1)
    ]
    occurrences = np.empty(len(sample_idx), OCCURRENCE_DTYPE)
    occurrences["seed"], occurrences["neighbours"] = (
        seeds[sample_idx],
        context_hashes[sample_idx],
    )
    return occurrences
