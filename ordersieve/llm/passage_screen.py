"""Vectorized prefilter that drops chains that cannot belong to a passage before alignment.

A word found in only one of two texts costs an edit. So in both the copy and the source, a passage is a long
span around its anchor with few words missing from the other text. The filter has no false negatives.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa

from ordersieve.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
    iter_chunk_slices,
    concat_ranges,
    flatten_bytes,
    records,
)
from ordersieve.llm.passage_seeds import PassageRule

WORD_BATCH_SIZE = 1 << 16
# Words that hash to the same slot are treated as equal, so collisions can only cause false positives.
SLOTS_PER_WORD = 32
# Tolerance for comparing bounds, so that rounding errors never drop a passage.
EPSILON = 1e-3


@dataclass(frozen=True)
class Excerpts:
    """The 32-bit hashes ``words[starts[i]:ends[i]]`` around each chain, with anchors from ``firsts`` to ``lasts``."""

    words: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    ends: np.ndarray

    def __getitem__(self, index: slice | np.ndarray) -> "Excerpts":
        return Excerpts(
            self.words,
            self.starts[index],
            self.firsts[index],
            self.lasts[index],
            self.ends[index],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each excerpt."""
        return self.ends - self.starts

    def slots(self, table_offsets: np.ndarray) -> np.ndarray:
        """Return each word's slot in a hash table that has one segment per excerpt."""
        words = self.words[concat_ranges(self.starts, self.sizes)]
        return np.repeat(table_offsets[:-1], self.sizes) + (
            words * np.repeat(np.diff(table_offsets), self.sizes) >> 32
        )


def filter_candidate_chains(
    chains: pa.ListArray,
    words: np.ndarray,
    word_offsets: np.ndarray,
    margin: int,
    rule: PassageRule,
) -> pa.ListArray:
    """Filter each copy's ``chains`` to the occurrences that may have a passage within ``margin`` words."""
    rows = chains.flatten()
    row_offsets = sizes_to_offsets(chains.value_lengths().to_numpy())
    fields = {field.name: rows.field(field.name) for field in rows.type}
    occurrences = fields["placings"].flatten()
    occurrence_offsets = sizes_to_offsets(fields["placings"].value_lengths().to_numpy())
    chain_ids = offsets_to_segment_ids(occurrence_offsets)
    text_ids = offsets_to_segment_ids(row_offsets)[chain_ids]
    first_anchors, last_anchors = (
        _get_chain_endpoints(occurrences) + word_offsets[text_ids]
    )
    starts = np.maximum(first_anchors - margin, word_offsets[text_ids])
    ends = np.minimum(last_anchors + margin, word_offsets[text_ids + 1])
    data, excerpt_offsets = flatten_bytes(fields["excerpt"])
    excerpt_offsets = excerpt_offsets // words.itemsize
    source_endpoints = (
        _get_chain_endpoints(fields["source_places"])
        - fields["offset"].to_numpy()
        + excerpt_offsets[:-1]
    )
    sources = Excerpts(
        data.view(words.dtype),
        excerpt_offsets[:-1],
        *source_endpoints,
        excerpt_offsets[1:]
    )
    is_candidate = may_align(
        Excerpts(words, starts, first_anchors, last_anchors, ends),
        sources[chain_ids],
        rule,
    )
    candidate_offsets = sizes_to_offsets(is_candidate)[occurrence_offsets]
    fields["placings"], has_candidates = (
        to_list_array(occurrences.filter(is_candidate), candidate_offsets),
        np.diff(candidate_offsets) > 0,
    )
    return to_list_array(
        records(**fields).filter(has_candidates),
        sizes_to_offsets(has_candidates)[row_offsets],
    )


def may_align(copies: Excerpts, sources: Excerpts, rule: PassageRule) -> np.ndarray:
    """Return whether each copy and its source share enough words for a passage, ignoring word order."""
    is_candidate = np.zeros(len(copies.starts), bool)
    for chunk in iter_chunk_slices(copies.sizes + sources.sizes, WORD_BATCH_SIZE):
        indices = chunk.start + _find_high_overlap_excerpts(
            copies[chunk], sources[chunk], rule.min_words, rule
        )
        is_candidate[
            indices[
                _find_high_overlap_excerpts(sources[indices], copies[indices], 1, rule)
            ]
        ] = True
    return is_candidate


def _get_chain_endpoints(chains: pa.ListArray) -> np.ndarray:
    positions, offsets = flatten_lists(chains)
    return np.array([positions[offsets[:-1]], positions[offsets[1:] - 1]])


def _find_high_overlap_excerpts(
    query: Excerpts, reference: Excerpts, min_size: int, rule: PassageRule
) -> np.ndarray:
    """Return the indices of ``query`` excerpts with a span that overlaps their chain and could be one side of a passage.

    The span has at least ``min_size`` words. ``reference`` must contain its first and last words and at least as
    many of its words as the shortest passage leaves unedited. The missing fraction must not exceed the edit rate.
    """
    table_offsets = sizes_to_offsets(reference.sizes * SLOTS_PER_WORD + 1)
    word_offsets = sizes_to_offsets(query.sizes)
    edit_rate = rule.max_edit_rate
    table = np.zeros(table_offsets[-1], bool)
    table[reference.slots(table_offsets)] = True
    matches = np.flatnonzero(table[query.slots(table_offsets)])
    excerpt_ids = offsets_to_segment_ids(np.searchsorted(matches, word_offsets))
    # The penalty for crossing into the next excerpt exceeds the maximum score, so spans stay within one excerpt.
    scores = (
        np.arange(len(matches))
        - (1 - edit_rate) * matches
        - excerpt_ids * (word_offsets[-1] + 1)
    )
    thresholds = np.minimum.accumulate(scores) - edit_rate - EPSILON
    min_lag = max(ceil((1 - edit_rate) * rule.min_words - EPSILON) - 1, 0)
    ends = min_lag + np.flatnonzero(
        scores[min_lag:] >= thresholds[: max(len(matches) - min_lag, 0)]
    )
    candidate_ids = excerpt_ids[ends]
    shifts = word_offsets[candidate_ids] - query.starts[candidate_ids]
    max_starts = np.minimum(
        matches[ends] - min_size + 1, query.lasts[candidate_ids] + shifts
    )
    starts = np.minimum(
        np.searchsorted(matches, max_starts, "right") - 1, ends - min_lag
    )
    overlaps_chain = (starts >= 0) & (
        matches[ends] >= query.firsts[candidate_ids] + shifts
    )
    return np.unique(
        candidate_ids[overlaps_chain & (scores[ends] >= thresholds[starts])]
    )
