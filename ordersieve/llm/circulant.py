"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2021).

Two permutations generate the whole signature. The first permutes the shingles. Signature value ``k``
is the minimum of the second over those positions after a circular shift by ``k``, so all hash values
for one shingle form a contiguous slice of a single lookup table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from ordersieve.llm.arrays import sizes_to_offsets, to_list_array, is_run_start, records
from ordersieve.llm.words import hash_rows, ngram_hashes, split_on_whitespace

UNIVERSE_SIZE = 1 << 22
PERMUTATION_SEED = 2021
SHINGLE_BATCH_SIZE = 1024
MAX_BAND_ROWS = 16
SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: ``shingle_words`` words per shingle and a Jaccard threshold of ``percent``.

    Texts are ASCII-lowercased and split on ASCII whitespace, and each shingle is hashed to 64 bits.
    ``miss_chance`` is the maximum LSH false negative probability for a pair exactly at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"{self} is out of range")

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), targeting a per-band collision probability of 1/3 at the threshold."""
        threshold = self.percent / 100
        if threshold == 1:
            return 1, MAX_BAND_ROWS
        band_rows = min(max(round(math.log(1 / 3, threshold)), 1), MAX_BAND_ROWS)
        return (
            math.ceil(math.log(self.miss_chance, 1 - threshold**band_rows)),
            band_rows,
        )

    def holds(
        self,
        intersection_size: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pair of sets meets the Jaccard threshold, using exact integer arithmetic."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct shingle hashes of each text."""
        sets = list(self._sets(texts))
        return to_list_array(
            np.concatenate(sets),
            sizes_to_offsets(np.fromiter(map(len, sets), np.int64)),
        )

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` record per text: shingle count, 128-bit set hash and one LSH bucket per band."""
        (bands, band_rows), sets = self.banding(), list(self._sets(texts))
        signatures = np.array(
            [
                compute_minhash_signature(shingles, bands * band_rows)
                for shingles in sets
            ]
        )
        buckets = hash_rows(signatures.reshape(-1, bands, band_rows)) + np.arange(
            bands, dtype=np.uint64
        )
        return records(
            n_shingles=np.fromiter(map(len, sets), np.int64),
            fingerprint=pa.array(
                [xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            ),
            buckets=to_list_array(
                buckets.view(np.int64).ravel(), np.arange(len(sets) + 1) * bands
            ),
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_on_whitespace(pc.ascii_lower(texts))
        hashes, offsets = ngram_hashes(words.hashes(), words.bounds, self.shingle_words)
        for start, end in pairwise(offsets.tolist()):
            shingles = np.sort(hashes[start:end].view(np.int64))
            yield shingles[is_run_start(shingles)]


def compute_minhash_signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """Compute the first ``size`` values of a shingle set's MinHash signature."""
    permutation, shifts = _get_permutations(size)
    positions = permutation[shingles & (UNIVERSE_SIZE - 1)]
    signature = np.full(size, UNIVERSE_SIZE, np.uint32)
    for start in range(0, len(positions), SHINGLE_BATCH_SIZE):
        np.minimum(
            signature,
            shifts[positions[start : start + SHINGLE_BATCH_SIZE]].min(axis=0),
            out=signature,
        )
    return signature


@lru_cache(maxsize=1)
def _get_permutations(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view where ``[i, k]`` is ``second[(i + k) % UNIVERSE_SIZE]``."""
    # RandomState's stream is stable across NumPy versions, so every executor gets the same permutations.
    rng = np.random.RandomState(PERMUTATION_SEED)
    first, second = (
        rng.permutation(np.arange(UNIVERSE_SIZE, dtype=np.uint32)) for _ in range(2)
    )
    return first, np.lib.stride_tricks.sliding_window_view(
        np.append(second, second[: size - 1]), size
    )
