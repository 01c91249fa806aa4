"""A SentencePiece BPE vocabulary compiled into a deterministic transducer that counts tokens.

A state is the pending text: the input since the last finalised token boundary, which no later character
can change. A transition consumes one character and emits the number of tokens that it finalises.
The full transducer is too large to precompute, so each process compiles transitions lazily, like a regex
engine's lazy DFA, and clears its cache once it exceeds ``MAX_TRANSITIONS``.
"""

from functools import lru_cache, reduce
from itertools import accumulate
from math import inf
from operator import add, and_

import numpy as np

from ordersieve.llm.pieces import (
    NUM_CODE_POINTS,
    WHITESPACE_MARKER,
    PieceVocabulary,
    utf8_lengths,
)
from ordersieve.llm.words import HASH_MULTIPLIER

START_STATE = 0
# Symbol 0 marks the end of a text. Symbols 1 to 4 represent out-of-vocabulary characters by UTF-8 byte length.
END, FIRST_CHARACTER = 0, 5
MAX_TRANSITIONS = 1_500_000
SYMBOL_BITS = 21
EMPTY_SLOT = -1
TRANSITION_DTYPE = np.dtype(
    [("key", np.int64), ("target", np.int32), ("emitted", np.int32)]
)


class CountingTransducer:
    """Lazily compiled transducer. Transitions are cached in an open-addressing hash table that NumPy can probe."""

    def __init__(self, pieces: PieceVocabulary) -> None:
        self._scores = dict(zip(pieces.spellings, pieces.scores, strict=True))
        self._stems = {
            piece[:length]
            for piece in pieces.spellings
            for length in range(1, len(piece))
        }
        self._characters = [""] * FIRST_CHARACTER + pieces.alphabet()
        self._symbols = utf8_lengths(np.arange(NUM_CODE_POINTS)).astype(np.int32)
        self._symbols[list(map(ord, pieces.alphabet()))] = np.arange(
            FIRST_CHARACTER, len(self._characters)
        )
        self._symbols[ord(WHITESPACE_MARKER)] = self._symbols[ord(" ")]
        bigrams = {
            piece[i : i + 2]
            for piece in pieces.spellings
            for i in range(len(piece) - 1)
        }
        self._joinable = _pack_keys(
            *[
                self._symbols[[ord(bigram[side]) for bigram in bigrams]]
                for side in (0, 1)
            ]
        )
        self._forget()

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points to input symbols."""
        return self._symbols[code_points]

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the two symbols are adjacent in any piece. If not, nothing before ``right`` stays pending."""
        return np.isin(_pack_keys(left, right), self._joinable)

    def pending_lengths(self, states: np.ndarray) -> np.ndarray:
        """Return the number of pending characters in each state."""
        return np.fromiter(
            (len(self._pending[state]) for state in states.tolist()),
            np.int64,
            len(states),
        )

    def make_room(self) -> None:
        """Clear the transition cache if it exceeds ``MAX_TRANSITIONS``. Clearing invalidates existing state ids."""
        if self._filled > MAX_TRANSITIONS:
            self._forget()

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        keys = _pack_keys(states, symbols)
        transitions = self._table.take(self._slots(keys))
        cache_misses = np.flatnonzero(transitions["key"] != keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.array(
                [self._compile(key) for key in new_keys.tolist()], TRANSITION_DTYPE
            )
            self._store(compiled)
            transitions[cache_misses] = compiled[inverse]
        return transitions["target"], transitions["emitted"]

    def _forget(self) -> None:
        # For each state, _readings holds one segmentation up to every possible start of its last token,
        # plus one for the whole pending text. A segmentation is a bitmask with a bit set at each token boundary.
        self._pending, self._readings, self._numbers = [""], [(1,)], {"": START_STATE}
        self._table, self._filled = np.full(1 << 16, EMPTY_SLOT, TRANSITION_DTYPE), 0

    def _compile(self, key: int) -> tuple[int, int, int]:
        state, symbol = divmod(key, 1 << SYMBOL_BITS)
        if symbol < FIRST_CHARACTER:
            return key, START_STATE, self._readings[state][-1].bit_count() - 1 + symbol
        text = self._pending[state] + self._characters[symbol]
        candidates = [
            (mask, text[mask.bit_length() - 1 :]) for mask in self._readings[state]
        ]
        matched_masks = [mask for mask, suffix in candidates if suffix in self._scores]
        full_mask = (
            matched_masks[0] | 1 << len(text)
            if len(matched_masks) == 1
            else self._merged(text)
        )
        segmentations = [
            mask for mask, suffix in candidates if suffix in self._stems
        ] + [full_mask]
        common_boundaries = reduce(and_, segmentations)
        finalised_length = common_boundaries.bit_length() - 1
        pending = text[finalised_length:]
        if pending not in self._numbers:
            self._numbers[pending] = len(self._pending)
            self._pending.append(pending)
            self._readings.append(
                tuple(mask >> finalised_length for mask in segmentations)
            )
        return key, self._numbers[pending], common_boundaries.bit_count() - 1

    def _merged(self, text: str) -> int:
        """Return the BPE boundary bitmask of ``text`` by repeatedly merging the best-scoring pair (leftmost on ties)."""
        tokens, get_score = list(text), self._scores.get
        merge_scores = [get_score(pair, -inf) for pair in map(add, tokens, tokens[1:])]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            i = merge_scores.index(best_score)
            tokens[i] += tokens.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(tokens[i - 1] + tokens[i], -inf)
            if i < len(merge_scores):
                merge_scores[i] = get_score(tokens[i] + tokens[i + 1], -inf)
        return sum(
            1 << boundary for boundary in accumulate(map(len, tokens), initial=0)
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the empty slot where it would be inserted."""
        stored_keys = self._table["key"]
        slot_mask = len(self._table) - 1
        slots = (
            keys.view(np.uint64) * HASH_MULTIPLIER
            >> np.uint64(64 - slot_mask.bit_length())
        ).view(np.int64)
        unresolved = np.flatnonzero(stored_keys[slots] != keys)
        while len(unresolved):
            probed_keys = stored_keys[slots[unresolved]]
            unresolved = unresolved[
                (probed_keys != keys[unresolved]) & (probed_keys != EMPTY_SLOT)
            ]
            slots[unresolved] = (slots[unresolved] + 1) & slot_mask
        return slots

    def _store(self, transitions: np.ndarray) -> None:
        self._filled += len(transitions)
        if 5 * self._filled > 2 * len(self._table):
            transitions = np.concatenate(
                [self._table[self._table["key"] != EMPTY_SLOT], transitions]
            )
            self._table = np.full(
                1 << (3 * self._filled).bit_length(), EMPTY_SLOT, TRANSITION_DTYPE
            )
        while len(transitions):
            slots = self._slots(transitions["key"].copy())
            self._table[slots] = transitions
            transitions = transitions[self._table["key"][slots] != transitions["key"]]


@lru_cache(maxsize=1)
def transducer_of(pieces: PieceVocabulary) -> CountingTransducer:
    """Return the transducer for a vocabulary, cached per process so that later tasks reuse compiled transitions."""
    return CountingTransducer(pieces)


def _pack_keys(high: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << SYMBOL_BITS | symbols
