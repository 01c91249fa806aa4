"""Find passages repeated from an earlier document, verbatim or edited, using seed-chain-align.

A document's seed matches with each source are chained, and every chain is aligned word by word against
only the source excerpt it needs. An exact-match pass then adds the remaining verbatim repeats.
Sparse seeds handle most of a corpus this way. Uncovered text is chained and aligned again with seeds dense
enough for the rule's edit rate: first against each seed's earliest document, then against the others containing it.

Together the steps write many times the size of the corpus, so each frees its disk space when it finishes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.llm.batches import (
    map_batches_to_rows,
    split_batches,
    distribute_package,
)
from ordersieve.llm.chaining import (
    MAX_GAP_WORDS,
    Alignment,
    Anchor,
    extend_core,
    align_chain,
    find_best_cores,
    find_collinear_chains,
    align_full_core,
)
from ordersieve.llm.corpus import (
    get_null_id_rows,
    sanitize_text,
    deduplicate_by_id,
    apply_text_updates,
)
from ordersieve.llm.passage_edges import (
    find_boundary_seeds,
    is_outside_spans,
    with_spans,
)
from ordersieve.llm.passage_excerpts import (
    WORD_BYTES,
    map_excerpts,
    max_alignment_margin,
)
from ordersieve.llm.passage_holders import find_additional_anchors
from ordersieve.llm.passage_remnants import find_residual_passages
from ordersieve.llm.passage_screen import filter_candidate_chains
from ordersieve.llm.passage_seeds import (
    PASSAGES_SCHEMA,
    PassageRule,
    find_anchors,
    compute_character_spans,
    get_sorted_anchor_fields,
    extract_minimizer_seeds,
    tokenize_passages,
)
from ordersieve.plans.sizing import broadcast_if_small
from ordersieve.session import scoped_settings
from ordersieve.sources.workspace import (
    EAGER_SHUFFLE_CLEANUP,
    stage,
    stage_result,
    staged_briefly,
)

# Repetitive text matches the same source positions many times. Such chains share one row and one excerpt.
CHAINS_SCHEMA = "doc_id long, source_doc_id long, source_places array<int>, placings array<array<int>>"
DEFAULT_RULE = PassageRule()


def find_repeated_passages(
    documents: DataFrame, rule: PassageRule = DEFAULT_RULE
) -> DataFrame:
    """Return one ``PASSAGES_SCHEMA`` row for each passage that also occurs in a document with a smaller id.

    ``start`` and ``end`` are zero-based character offsets in the copy; other offsets and counts are in words.
    Text is split on ASCII whitespace, with A to Z lowercased. Any ``min_words`` consecutive words found
    verbatim in an earlier document are fully covered. An edited passage always shares a seed with its source,
    and is aligned with the first document containing that seed. Text that remains uncovered is aligned with
    every earlier document that shares two seeds spanning ``min_words`` to ``reach`` similar words.
    Passages may overlap, and repeats within one document are not reported.

    Null, empty and short texts have no passages. Rows with a null id are dropped, rows with the same
    id are deduplicated by keeping the minimum text, and other columns are ignored.
    """
    spark = documents.sparkSession
    distribute_package(spark)
    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    with scoped_settings(spark, EAGER_SHUFFLE_CLEANUP):
        return stage_result(spark, lambda: _find_all_passages(texts, rule), "passages")


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Deduplicate documents by id and remove the given passages. Rows with a null id pass through unchanged.

    All columns are preserved, and ``n_chars``, if present, is updated when the text changes.
    """
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    retained_ranges = stage(
        passages.select(
            "doc_id",
            "start",
            "end",
            F.coalesce(F.max("end").over(preceding_window), F.lit(0)).alias("resume"),
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "resume"))).alias("gaps"),
            F.max("end").alias("tail"),
        ),
        "cuts",
    )
    text = sanitize_text("row.text")

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    retained_segments = F.transform(
        "gaps", lambda gap: slice_text(gap["resume"], gap["start"])
    )
    cleaned_text = F.concat(
        F.array_join(retained_segments, ""), slice_text(F.col("tail"), F.length(text))
    )
    rows = deduplicate_by_id(documents).select("doc_id", F.struct("*").alias("row"))
    updates = rows.join(broadcast_if_small(retained_ranges), "doc_id", "left").select(
        "row", cleaned_text
    )
    return apply_text_updates(updates).unionByName(get_null_id_rows(documents))


def _find_all_passages(texts: DataFrame, rule: PassageRule) -> DataFrame:
    spark = texts.sparkSession
    with staged_briefly(extract_minimizer_seeds(texts, rule), "seeds") as seeds:
        max_words = seeds.count() * rule.window
        sparse_passages = stage_result(
            spark,
            lambda: _find_sparse_passages(texts, seeds, max_words, rule),
            "passages",
        )
    boundary_anchors = stage_result(
        spark,
        lambda: find_anchors(
            stage(find_boundary_seeds(texts, max_words, rule), "edges")
        ),
        "anchors",
    )
    chains = stage(
        _find_uncovered_chains(with_spans(boundary_anchors, sparse_passages), rule),
        "open-chains",
    )
    dense_passages = _add_passages_from_chains(
        sparse_passages, chains, texts, max_words, rule
    )
    chains = stage_result(
        spark,
        lambda: _find_uncovered_chains(
            find_additional_anchors(
                texts, boundary_anchors, dense_passages, rule, max_words
            ),
            rule,
        ),
        "open-chains",
    )
    return _add_passages_from_chains(dense_passages, chains, texts, max_words, rule)


def _find_sparse_passages(
    texts: DataFrame, seeds: DataFrame, max_words: int, rule: PassageRule
) -> DataFrame:
    def align_copies(copies: DataFrame) -> DataFrame:
        return _align_documents(copies, _align_chains, MAX_GAP_WORDS, rule)

    anchors = stage(find_anchors(seeds).filter(F.size("anchors") > 1), "anchors")
    passages = map_excerpts(
        stage(_build_chains(anchors, rule), "chains"),
        texts,
        MAX_GAP_WORDS,
        max_words,
        align_copies,
    )
    return passages.unionByName(
        find_residual_passages(texts, seeds, anchors, passages, rule)
    )


def _add_passages_from_chains(
    passages: DataFrame,
    chains: DataFrame,
    texts: DataFrame,
    max_words: int,
    rule: PassageRule,
) -> DataFrame:
    """Union ``passages`` with the new passages found by aligning the materialized ``chains``."""

    def align_copies(copies: DataFrame) -> DataFrame:
        return _align_documents(
            with_spans(copies, passages),
            _align_remaining_chains,
            max_alignment_margin(rule),
            rule,
        )

    return passages.unionByName(
        map_excerpts(chains, texts, max_alignment_margin(rule), max_words, align_copies)
    )


def _find_uncovered_chains(anchors: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the chains with an anchor outside their document's ``spans``, including single-anchor chains."""

    def chain_documents(batch: pa.RecordBatch) -> Iterator[tuple]:
        documents = zip(
            batch["doc_id"].to_pylist(),
            batch["anchors"],
            batch["spans"].to_pylist(),
            strict=True,
        )
        for doc_id, doc_anchors, spans in documents:
            fields = np.column_stack(
                get_sorted_anchor_fields(
                    doc_anchors, "place", "source_doc_id", "source_place"
                )
            )
            positions, source_ids, _ = fields[
                is_outside_spans(fields[:, 0], spans, rule)
            ].T
            if uncovered := set(positions.tolist()):
                chains = _build_chains_by_source(
                    fields[np.isin(fields[:, 1], source_ids)]
                )
                yield from _chains_to_rows(
                    doc_id,
                    [
                        entry
                        for entry in chains
                        if any(pos in uncovered for pos, _ in entry[1])
                    ],
                )

    return map_batches_to_rows(anchors, chain_documents, CHAINS_SCHEMA)


def _build_chains(anchors: DataFrame, rule: PassageRule) -> DataFrame:
    def chain_documents(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, doc_anchors in zip(
            batch["doc_id"].to_pylist(), batch["anchors"], strict=True
        ):
            fields = get_sorted_anchor_fields(
                doc_anchors, "place", "source_doc_id", "source_place"
            )
            yield from _chains_to_rows(doc_id, _find_candidate_chains(*fields, rule))

    return map_batches_to_rows(anchors, chain_documents, CHAINS_SCHEMA)


def _chains_to_rows(
    doc_id: int, chains: list[tuple[int, list[Anchor]]]
) -> Iterator[tuple]:
    occurrences = defaultdict(list)
    for source_id, chain in chains:
        positions, source_positions = zip(*chain, strict=True)
        occurrences[source_id, source_positions].append(positions)
    return ((doc_id, *key, positions) for key, positions in occurrences.items())


def _build_chains_by_source(matches: np.ndarray) -> list[tuple[int, list[Anchor]]]:
    """Group (position, source id, source position) rows by source and return all of their chains."""
    anchors_by_source = defaultdict(list)
    for pos, source_id, source_pos in matches.tolist():
        anchors_by_source[source_id].append((pos, source_pos))
    return [
        (source_id, chain)
        for source_id, anchors in anchors_by_source.items()
        for chain in find_collinear_chains(sorted(anchors))
    ]


def _find_candidate_chains(
    positions: np.ndarray,
    source_ids: np.ndarray,
    source_positions: np.ndarray,
    rule: PassageRule,
) -> list[tuple[int, list[Anchor]]]:
    """Return the chains of one document that may belong to a passage.

    A short chain also qualifies if it lies in a long run of matched seeds that no long chain spans,
    because the rest of its passage's seeds may have first occurred in other documents.
    """
    min_span = rule.least_seeded_words - rule.seed_words
    if positions[-1] - positions[0] < min_span:
        return []
    chains = _build_chains_by_source(
        np.column_stack([positions, source_ids, source_positions])
    )

    in_uncovered_run = np.zeros(positions[-1] + 1, bool)
    is_gap = np.diff(positions) > rule.window
    for first, last in zip(
        positions[np.append(True, is_gap)],
        positions[np.append(is_gap, True)],
        strict=True,
    ):
        in_uncovered_run[first : last + 1] = last - first >= min_span
    spans = [(chain[0][0], chain[-1][0]) for _, chain in chains]
    for first, last in spans:
        if last - first >= min_span:
            in_uncovered_run[first : last + 1] = False
    return [
        candidate
        for candidate, (first, last) in zip(chains, spans, strict=True)
        if last - first >= min_span or in_uncovered_run[first : last + 1].any()
    ]


def _align_documents(
    copies: DataFrame,
    align: Callable[..., Iterator[tuple[int, Alignment]]],
    margin: int,
    rule: PassageRule,
) -> DataFrame:
    """Return the passages that ``align`` finds within ``margin`` words of each text's candidate ``chains``.

    Any extra columns are passed to ``align`` as keyword arguments.
    """
    extra_columns = [
        name for name in copies.columns if name not in ("doc_id", "text", "chains")
    ]

    def align_batch(input_batch: pa.RecordBatch) -> Iterator[tuple]:
        for batch in split_batches([input_batch], "text"):
            words = tokenize_passages(batch["text"])
            hashes, (starts, ends) = words.hashes().astype(
                f"<u{WORD_BYTES}"
            ), compute_character_spans(batch["text"], words)
            chains = filter_candidate_chains(
                batch["chains"], hashes, words.bounds, margin, rule
            )
            for row in np.flatnonzero(chains.value_lengths()).tolist():
                doc_id = batch["doc_id"][row].as_py()
                doc_slice = slice(words.bounds[row], words.bounds[row + 1])
                kwargs = {name: batch[name][row].as_py() for name in extra_columns}
                for source_id, alignment in align(
                    hashes[doc_slice].tolist(), chains[row].as_py(), rule=rule, **kwargs
                ):
                    copy_span = (
                        starts[doc_slice][alignment.start],
                        ends[doc_slice][alignment.end - 1],
                        alignment.start,
                        alignment.end - alignment.start,
                    )
                    source_span = (
                        alignment.source_start,
                        alignment.source_end - alignment.source_start,
                    )
                    yield doc_id, source_id, *copy_span, *source_span, alignment.edits

    return map_batches_to_rows(copies, align_batch, PASSAGES_SCHEMA)


def _align_chains(
    copy: list[int], chains: list[dict], rule: PassageRule
) -> Iterator[tuple[int, Alignment]]:
    """Align one document's chains and yield the passages not fully covered by earlier ones."""
    covered = np.zeros(len(copy), bool)
    for positions, chain in _iter_chains_to_align(chains, covered, rule):
        offset = chain["offset"]
        anchors = [
            (pos, source_pos - offset)
            for pos, source_pos in zip(positions, chain["source_places"], strict=True)
        ]
        source = np.frombuffer(chain["excerpt"], f"<u{WORD_BYTES}").tolist()
        for start, end, source_start, source_end, edits in align_chain(
            copy, source, anchors, rule.max_edit_rate
        ):
            if end - start >= rule.min_words and not covered[start:end].all():
                covered[start:end] = True
                yield chain["source_doc_id"], Alignment(
                    start, end, offset + source_start, offset + source_end, edits
                )


def _align_remaining_chains(
    copy: list[int], chains: list[dict], spans: list[list[int]], rule: PassageRule
) -> Iterator[tuple[int, Alignment]]:
    """Align one document's chains, longest first, and yield passages not fully covered by ``spans`` and earlier ones."""
    covered = np.zeros(len(copy), bool)
    for first, size in spans:
        covered[first : first + size] = True
    occurrences = [
        (positions, chain) for chain in chains for positions in chain["placings"]
    ]
    occurrences.sort(
        key=lambda entry: (
            -len(entry[0]),
            entry[0],
            entry[1]["source_doc_id"],
            entry[1]["source_places"],
        )
    )
    for positions, chain in occurrences:
        offset = chain["offset"]
        anchors = [
            (pos, source_pos - offset)
            for pos, source_pos in zip(positions, chain["source_places"], strict=True)
        ]
        source = np.frombuffer(chain["excerpt"], f"<u{WORD_BYTES}").tolist()
        for start, end, source_start, source_end, edits in _iter_candidate_alignments(
            copy, source, anchors, covered, rule
        ):
            if end - start >= rule.min_words and not covered[start:end].all():
                covered[start:end] = True
                yield chain["source_doc_id"], Alignment(
                    start, end, offset + source_start, offset + source_end, edits
                )


def _iter_candidate_alignments(
    copy: list[int],
    source: list[int],
    chain: list[Anchor],
    covered: np.ndarray,
    rule: PassageRule,
) -> Iterator[Alignment]:
    """Yield alignments along a chain, then around each anchor that the caller has not yet marked as ``covered``."""
    (first, _), (last, _) = chain[0], chain[-1]
    if not covered[first : last + rule.run_words].all():
        yield from align_chain(copy, source, chain, rule.max_edit_rate)
    if not covered[first : last + rule.run_words].all():
        seen_cores = set()
        full_core = align_full_core(copy, source, chain)
        for (pos, source_pos), best_core in zip(
            chain, find_best_cores(copy, source, chain, rule.max_edit_rate), strict=True
        ):
            for core in (
                best_core,
                Alignment(pos, pos, source_pos, source_pos, 0),
                full_core,
            ):
                if (
                    core not in seen_cores
                    and not covered[pos : pos + rule.run_words].all()
                ):
                    seen_cores.add(core)
                    yield from extend_core(
                        copy,
                        source,
                        core,
                        rule.max_edit_rate,
                        rule.min_words,
                        rule.reach,
                    )


def _iter_chains_to_align(
    chains: list[dict], covered: np.ndarray, rule: PassageRule
) -> Iterator[tuple[list[int], dict]]:
    """Yield chains not yet ``covered``, longest first, then the deferred ones that may extend into uncovered text."""
    occurrences = [
        (positions, chain) for chain in chains for positions in chain["placings"]
    ]
    deferred = []
    for positions, chain in sorted(
        occurrences, key=lambda entry: (-len(entry[0]), entry[0][0])
    ):
        if covered[positions[0] : positions[-1] + rule.seed_words].all():
            deferred.append((positions, chain))
        else:
            yield positions, chain
    yield from (
        (positions, chain)
        for positions, chain in deferred
        if not covered[positions[0] : positions[0] + rule.min_words].all()
    )
