"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

Blocks are aligned ranges of entry ids (Dimopoulos, Nepomnyachiy and Suel, 2013), so the block
maxima for a batch of queries can be summed in one vectorised pass. The WAND cursors then visit only
blocks whose upper bound meets the threshold. Most queries have no such blocks.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np

from ordersieve.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    iter_chunk_slices,
    concat_ranges,
)

ENTRIES_PER_BLOCK = 4
CELLS_AT_ONCE = 1 << 17
# Tolerance for threshold comparisons, so floating-point rounding never drops a match.
SCORE_TOLERANCE = 1e-9


class PostingCursor(NamedTuple):
    """Cursor over a posting list: the current entry and position, and the list's end offset and maximum weight."""

    entry: int
    place: int
    end: int
    bound: float


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index with per-block maximum weights.

    The postings of term ``t`` are the slice ``bounds[t]:bounds[t + 1]`` of ``entries`` and ``weights``,
    sorted by entry. ``block_bounds`` slices ``blocks`` and ``block_maxima`` in the same way.
    """

    bounds: np.ndarray
    entries: np.ndarray
    weights: np.ndarray
    term_maxima: np.ndarray
    block_bounds: np.ndarray
    blocks: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(cls, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray) -> Self:
        """Build an index from postings. Weights must be positive and term ids contiguous from 0."""
        order = np.lexsort([entries, terms])
        terms = terms[order]
        entries = entries[order]
        weights = weights[order]
        offsets = sizes_to_offsets(np.bincount(terms))
        blocks = entries // ENTRIES_PER_BLOCK
        block_starts = np.flatnonzero(is_run_start(terms) | is_run_start(blocks))
        term_maxima = np.maximum.reduceat(weights, offsets[:-1])
        block_maxima = np.maximum.reduceat(weights, block_starts)
        block_offsets = sizes_to_offsets(np.bincount(terms[block_starts]))
        return cls(
            offsets,
            entries,
            weights,
            term_maxima,
            block_offsets,
            blocks[block_starts],
            block_maxima,
        )

    def search(
        self, terms: np.ndarray, query_offsets: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, entry, score)`` that scores at least ``threshold``, which must be positive.

        Query ``i`` consists of the distinct terms ``terms[query_offsets[i]:query_offsets[i + 1]]``.
        """
        n_blocks = int(self.blocks.max(initial=0)) + 1
        block_counts = np.diff(self.block_bounds)[terms]
        for query_slice in iter_chunk_slices(
            np.diff(sizes_to_offsets(block_counts)[query_offsets]) + n_blocks,
            CELLS_AT_ONCE,
        ):
            offsets = query_offsets[query_slice.start : query_slice.stop + 1]
            term_slice = slice(offsets[0], offsets[-1])
            positions = concat_ranges(
                self.block_bounds[terms[term_slice]], block_counts[term_slice]
            )
            cells = (
                np.repeat(
                    offsets_to_segment_ids(offsets) * n_blocks, block_counts[term_slice]
                )
                + self.blocks[positions]
            )
            upper_bounds = np.bincount(
                cells, self.block_maxima[positions], (len(offsets) - 1) * n_blocks
            )
            is_candidate = (
                upper_bounds.reshape(-1, n_blocks) >= threshold - SCORE_TOLERANCE
            )
            for row in np.flatnonzero(is_candidate.any(axis=1)).tolist():
                hits = self._wand(
                    terms[offsets[row] : offsets[row + 1]],
                    np.flatnonzero(is_candidate[row]).tolist(),
                    threshold,
                )
                yield from (
                    (query_slice.start + row, entry, score) for entry, score in hits
                )

    def _wand(
        self, terms: np.ndarray, candidate_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        entries = memoryview(self.entries)
        starts = self.bounds[terms]
        columns = (
            self.entries[starts],
            starts,
            self.bounds[terms + 1],
            self.term_maxima[terms],
        )
        cursors, target = (
            list(map(PostingCursor, *(column.tolist() for column in columns))),
            candidate_blocks[0] * ENTRIES_PER_BLOCK,
        )

        def advance_to_target(cursor: PostingCursor) -> PostingCursor | None:
            if cursor.entry >= target:
                return cursor
            position = bisect_left(entries, target, cursor.place, cursor.end)
            return (
                PostingCursor(entries[position], position, cursor.end, cursor.bound)
                if position < cursor.end
                else None
            )

        while cursors := sorted(filter(None, map(advance_to_target, cursors))):
            # No entry before the pivot appears in enough posting lists to reach the threshold.
            pivot_index = bisect_left(
                list(accumulate(cursor.bound for cursor in cursors)),
                threshold - SCORE_TOLERANCE,
            )
            if (
                pivot_index == len(cursors)
                or (pivot := cursors[pivot_index].entry) // ENTRIES_PER_BLOCK
                > candidate_blocks[-1]
            ):
                return
            target = max(
                pivot,
                candidate_blocks[
                    bisect_left(candidate_blocks, pivot // ENTRIES_PER_BLOCK)
                ]
                * ENTRIES_PER_BLOCK,
            )
            if cursors[0].entry == target:
                score = float(
                    sum(
                        self.weights[cursor.place]
                        for cursor in cursors
                        if cursor.entry == target
                    )
                )
                if score >= threshold - SCORE_TOLERANCE:
                    yield target, score
                target += 1
