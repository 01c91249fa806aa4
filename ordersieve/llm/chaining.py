"""Collinear chaining of seed matches between two texts, and word alignment along a chain."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise, product
from math import inf
from typing import NamedTuple

import numpy as np

# The word offsets at which a seed starts in the query (the suspected copy) and in the source.
Anchor = tuple[int, int]

MAX_GAP_WORDS = 128
# Each anchor scores 1, minus this penalty per word since the previous anchor in either text.
GAP_COST = 1 / (2 * MAX_GAP_WORDS)
MAX_GAP_EDITS = 24
# Stop extending after this many edits without a score improvement.
PATIENCE = 6
# Tolerance for comparing bounds, so that floating-point rounding never drops a matching passage.
EPSILON = 1e-9


class Alignment(NamedTuple):
    """An alignment of query words ``start:end`` to source words ``source_start:source_end`` with ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """Prefix maximum queries over ``(value, index)`` entries that can only increase (Fenwick, 1994)."""

    def __init__(self, size: int) -> None:
        self._tree = [(-inf, -1)] * (size + 1)

    def lift(self, place: int, item: tuple[float, int]) -> None:
        """Update the entry at index ``place`` to the maximum of its current value and ``item``."""
        tree = self._tree
        size = len(self._tree)
        node = place + 1
        while node < size and tree[node] < item:
            tree[node] = item
            node += node & -node

    def before(self, place: int) -> tuple[float, int]:
        """Return the maximum entry before index ``place``."""
        tree, best = self._tree, self._tree[0]
        while place:
            if tree[place] > best:
                best = tree[place]
            place &= place - 1
        return best


def compute_chain_scores(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each anchor, and each anchor's predecessor (-1 at a chain start).

    Anchors must be sorted by query position. The gap cost is additive over the two texts, so a predecessor's
    adjusted score is independent of its successor, and one prefix maximum query by source position finds the best.
    """
    source_positions = sorted({source_pos for _, source_pos in anchors})
    tree = MaxFenwickTree(len(source_positions))
    scores = []
    predecessors = []
    for index, (pos, source_pos) in enumerate(anchors):
        rank = bisect_left(source_positions, source_pos)
        position_cost = GAP_COST * (pos + source_pos)
        adjusted_score, best_index = tree.before(rank)
        scores.append(1 + max(adjusted_score - position_cost, 0))
        predecessors.append(best_index if adjusted_score >= position_cost else -1)
        tree.lift(rank, (scores[-1] + position_cost, index))
    return scores, predecessors


def find_collinear_chains(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Yield disjoint chains covering all anchors, highest score first, with no gap over ``MAX_GAP_WORDS``."""
    scores, predecessors = compute_chain_scores(anchors)
    unused = set(range(len(anchors)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused and not (
            chain and _anchor_gap(anchors[index], chain[-1]) > MAX_GAP_WORDS
        ):
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    query: list[int], source: list[int], chain: Sequence[Anchor], edit_rate: float
) -> Iterator[Alignment]:
    """Align between anchors and extend both ends, yielding segments with at most ``edit_rate`` edits per word.

    The chain is split at any gap exceeding ``MAX_GAP_EDITS``, and at its costliest gaps until each segment qualifies.
    """
    gap_edits = [
        _bounded_edit_distance(query[a:b], source[c:d])
        for (a, c), (b, d) in pairwise(chain)
    ]
    segments = [(0, len(gap_edits))]
    while segments:
        first, last = segments.pop()
        (start, source_start), (end, source_end), core_edits = (
            chain[first],
            chain[last],
            sum(gap_edits[first:last]),
        )
        if core_edits > edit_rate * (end - start):
            worst_gap = max(
                range(first, last),
                key=lambda gap: (gap_edits[gap], -abs(2 * gap - first - last)),
            )
            segments += [(worst_gap + 1, last), (first, worst_gap)]
            continue
        back_len, source_back_len, back_edits = _find_best_extension(
            _words_before(query, start), _words_before(source, source_start), edit_rate
        )
        fwd_len, source_fwd_len, fwd_edits = _find_best_extension(
            _words_after(query, end), _words_after(source, source_end), edit_rate
        )
        total_edits = back_edits + core_edits + fwd_edits
        yield Alignment(
            start - back_len,
            end + fwd_len,
            source_start - source_back_len,
            source_end + source_fwd_len,
            total_edits,
        )


def find_best_cores(
    query: list[int], source: list[int], chain: Sequence[Anchor], edit_rate: float
) -> Iterator[Alignment]:
    """For each anchor, yield the alignment of the subchain containing it that maximises ``edit_rate * words - edits``."""
    gap_edits = [
        _bounded_edit_distance(query[a:b], source[c:d])
        for (a, c), (b, d) in pairwise(chain)
    ]

    def find_best_endpoints(
        anchors: Sequence[Anchor], gap_costs: list[float]
    ) -> list[tuple[Anchor, int]]:
        endpoints = [(anchors[0], 0)]
        for anchor, gap_cost in zip(anchors[1:], gap_costs, strict=True):
            endpoint = endpoints[-1][0]
            edits = endpoints[-1][1] + gap_cost
            endpoints.append(
                (endpoint, edits)
                if edits <= edit_rate * abs(anchor[0] - endpoint[0])
                else (anchor, 0)
            )
        return endpoints

    starts = find_best_endpoints(chain, gap_edits)
    ends = find_best_endpoints(chain[::-1], gap_edits[::-1])[::-1]
    for (first, back_edits), (last, fwd_edits) in zip(starts, ends, strict=True):
        yield Alignment(first[0], last[0], first[1], last[1], back_edits + fwd_edits)


def align_full_core(
    query: list[int], source: list[int], chain: Sequence[Anchor]
) -> Alignment:
    """Align the span from a chain's first anchor to its last, with no limit on the edit rate."""
    edits = sum(
        _bounded_edit_distance(query[a:b], source[c:d])
        for (a, c), (b, d) in pairwise(chain)
    )
    return Alignment(chain[0][0], chain[-1][0], chain[0][1], chain[-1][1], edits)


def extend_core(
    query: list[int],
    source: list[int],
    core: Alignment,
    edit_rate: float,
    min_words: int,
    window: int,
) -> Iterator[Alignment]:
    """Extend ``core`` by up to ``window`` words per side and yield the best alignment of at least ``min_words``, if any.

    The alignment starts and ends on matching words. ``edit_rate`` applies to the whole, so parts may exceed it.
    """
    start, end, source_start, source_end, core_edits = core
    back_flanks = (
        query[max(start - window, 0) : start][::-1],
        source[max(source_start - window, 0) : source_start][::-1],
    )
    fwd_flanks = query[end : end + window], source[source_end : source_end + window]
    # Most seed matches are spurious. Skip alignment unless extensions that reach ``min_words`` could score high enough.
    max_edits, missing_words = int(edit_rate * window), min_words - (end - start)
    gains = [
        _gain_bounds(*flanks, edit_rate, max_edits)
        for flanks in (back_flanks, fwd_flanks)
    ]
    min_gain = core_edits - edit_rate * (end - start) - EPSILON
    if (max_back_len := _max_extension_length(*gains, missing_words, min_gain)) < 0:
        return
    max_length = (
        max_back_len
        + end
        - start
        + _max_extension_length(*gains[::-1], missing_words, min_gain)
    )
    max_edits = int(
        min(max_edits, max(edit_rate * max_length - core_edits + EPSILON, 0))
    )
    backward, forward = (
        list(_iter_matching_prefixes(*flanks, max_edits))
        for flanks in (back_flanks, fwd_flanks)
    )
    candidates = [
        Alignment(
            start - back_len,
            end + fwd_len,
            source_start - source_back_len,
            source_end + source_fwd_len,
            back_edits + core_edits + fwd_edits,
        )
        for (back_len, source_back_len, back_edits), (
            fwd_len,
            source_fwd_len,
            fwd_edits,
        ) in product(backward, forward)
        if (size := back_len + end - start + fwd_len) >= min_words
        and back_edits + core_edits + fwd_edits <= edit_rate * size
    ]
    if candidates:
        yield max(
            candidates,
            key=lambda alignment: (edit_rate + EPSILON)
            * (alignment.end - alignment.start)
            - alignment.edits,
        )


def _max_extension_length(
    gains: np.ndarray, other_gains: np.ndarray, missing_words: int, min_gain: float
) -> int:
    """Return one side's maximum length for which both sides could total ``missing_words`` and ``min_gain``, or -1."""
    suffix_max = np.append(np.maximum.accumulate(other_gains[::-1])[::-1], -inf)
    feasible_lengths = np.flatnonzero(
        gains + suffix_max.take(missing_words - np.arange(len(gains)), mode="clip")
        >= min_gain
    )
    return int(feasible_lengths[-1]) if len(feasible_lengths) else -1


def _gain_bounds(
    left: list[int], right: list[int], edit_rate: float, max_edits: int
) -> np.ndarray:
    """Return an upper bound on the gain of each prefix of ``left`` within ``max_edits`` of a prefix of ``right``.

    Gain is ``edit_rate * words - edits``. Every word outside the longest common subsequence (LCS) costs an edit.
    The LCS length is the number of cleared bits among the reachable positions of ``right`` (Allison and Dix, 1986).
    Both prefixes must also end in the same word, and each word of length difference costs an edit.
    """
    match_masks, bit = {}, 1
    for word in right:
        match_masks[word] = match_masks.get(word, 0) | bit
        bit += bit
    row = bit - 1
    band_mask = (1 << max_edits) - 1
    gains = [0.0]
    for size, word in enumerate(left, 1):
        band_mask += band_mask + 1
        match_mask = band_mask & match_masks.get(word, 0)
        if matches := row & match_mask:
            row = ((row + matches) | (row - matches)) & (bit - 1)
        edits = size - len(right) + row.bit_count()
        if edits > max_edits:
            break
        if match_mask:
            min_length = (match_mask & -match_mask).bit_length()
            max_length = match_mask.bit_length()
            gains.append(
                edit_rate * size
                - max(edits, edits + min_length - size, size - max_length)
            )
        else:
            gains.append(-inf)
    return np.array(gains)


def _iter_matching_prefixes(
    left: list[int], right: list[int], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(left_length, right_length, edits)`` for increasingly long prefix pairs that end in the same word."""
    max_length = -1
    for edits, wavefront in enumerate(islice(_wavefronts(left, right), max_edits + 1)):
        for diagonal, pos in wavefront.items():
            while (
                pos > max(max_length, -diagonal, 0)
                and left[pos - 1] != right[pos + diagonal - 1]
            ):
                pos -= 1
            if edits == 0 or pos > max(max_length, -diagonal):
                max_length = pos
                yield pos, pos + diagonal, edits


def _anchor_gap(earlier: Anchor, later: Anchor) -> int:
    return max(later[0] - earlier[0], later[1] - earlier[1])


def _words_after(words: list[int], place: int) -> list[int]:
    return words[place : place + MAX_GAP_WORDS]


def _words_before(words: list[int], place: int) -> list[int]:
    return words[max(place - MAX_GAP_WORDS, 0) : place][::-1]


def _wavefronts(left: list[int], right: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest position in ``left`` reached on each diagonal after 0, 1, 2 ... edits (Ukkonen, 1985)."""
    wavefront = {0: 0}
    while wavefront:
        for diagonal, pos in wavefront.items():
            limit = min(len(left), len(right) - diagonal)
            while pos < limit and left[pos] == right[pos + diagonal]:
                pos += 1
            wavefront[diagonal] = pos
        yield wavefront
        prev_entries, wavefront = wavefront.items(), {}
        for diagonal, pos in prev_entries:
            for next_diagonal, next_pos in (
                (diagonal, pos + 1),
                (diagonal - 1, pos + 1),
                (diagonal + 1, pos),
            ):
                if wavefront.get(next_diagonal, -1) < next_pos <= len(
                    left
                ) and next_pos + next_diagonal <= len(right):
                    wavefront[next_diagonal] = next_pos


def _bounded_edit_distance(left: list[int], right: list[int]) -> float:
    """Return the edit distance, or infinity if it exceeds ``MAX_GAP_EDITS``."""
    if left == right:
        return 0
    wavefronts = enumerate(islice(_wavefronts(left, right), MAX_GAP_EDITS + 1))
    return next(
        (
            edits
            for edits, wavefront in wavefronts
            if wavefront.get(len(right) - len(left)) == len(left)
        ),
        inf,
    )


def _find_best_extension(
    left: list[int], right: list[int], edit_rate: float
) -> tuple[int, int, int]:
    """Return ``(left_length, right_length, edits)`` for the prefix alignment maximising ``edit_rate * words - edits``."""
    best_gain, best = 0.0, (0, 0, 0)
    for edits, wavefront in enumerate(_wavefronts(left, right)):
        diagonal = max(wavefront, key=wavefront.get)
        if edits == 0 or edit_rate * wavefront[diagonal] - edits > best_gain:
            best_gain = edit_rate * wavefront[diagonal] - edits
            best = (wavefront[diagonal], wavefront[diagonal] + diagonal, edits)
        if edits - best[2] >= PATIENCE or wavefront[diagonal] == len(left):
            break
    return best
