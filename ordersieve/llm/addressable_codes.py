"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit ids.

Each id is split into chunks of bits, least significant first. Level ``k`` stores the ``k``-th chunk of every id
that has one, plus a continuation bitmap. The number of set bits before a chunk is the index of the id's
next chunk, so random access takes one rank query per level and decodes no other ids.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

WORDS_PER_RANK = 4
RANK_BITS = 32
LEVEL_SCHEMA = "struct<width: int, chunks: binary, continues: binary, ranks: binary>"


class Level(NamedTuple):
    """One serialised level. All buffers are little-endian, and the last level has only ``chunks``.

    ``chunks`` packs ``width`` bits per id, followed by eight padding bytes. ``continues`` has one continuation bit
    per chunk. ``ranks`` has a 32-bit count of the bits set before every ``WORDS_PER_RANK``-th 64-bit word.
    """

    width: int
    chunks: bytes
    continues: bytes = b""
    ranks: bytes = b""

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the chunks at the given indices."""
        unaligned_words = np.ndarray(
            len(self.chunks) - 7, "<i8", self.chunks, strides=(1,)
        )
        bit_offsets = indices * self.width
        return (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        """Return whether the id at each index has another chunk."""
        return (
            np.frombuffer(self.continues, np.uint8)[indices >> 3] >> (indices & 7) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each index.

        Each query takes one rank directory lookup and at most ``WORDS_PER_RANK`` popcounts.
        """
        block, offset = np.divmod(indices, 64 * WORDS_PER_RANK)
        words = np.frombuffer(self.continues, "<u8").reshape(-1, WORDS_PER_RANK)[block]
        prefix_bits = np.clip(
            offset[:, None] - 64 * np.arange(WORDS_PER_RANK), 0, 64
        ).astype(np.uint64)
        masked_words = np.where(
            prefix_bits == 64,
            words,
            words & (np.uint64(1) << prefix_bits % 64) - np.uint64(1),
        )
        return np.frombuffer(self.ranks, "<u4")[block] + np.bitwise_count(
            masked_words
        ).sum(axis=1, dtype=np.int64)


def pack(ids: np.ndarray, widths: Sequence[int] | None = None) -> list[Level]:
    """Encode ``ids`` into levels, by default using the chunk widths that minimise the encoded size."""
    remaining, levels = ids.astype("<u4"), []
    for width in widths or find_optimal_widths(remaining):
        bits = np.unpackbits(
            remaining.view(np.uint8).reshape(-1, 4),
            axis=1,
            count=width,
            bitorder="little",
        )
        chunks = np.packbits(bits, bitorder="little").tobytes() + bytes(8)
        remaining = (remaining.astype(np.int64) >> width).astype("<u4")
        if not remaining.any():
            return [*levels, Level(width, chunks)]
        bitmap = np.packbits(
            np.pad(remaining > 0, (0, -len(remaining) % (64 * WORDS_PER_RANK))),
            bitorder="little",
        )
        counts = (
            np.bitwise_count(bitmap.view("<u8")).reshape(-1, WORDS_PER_RANK).sum(axis=1)
        )
        levels.append(
            Level(
                width,
                chunks,
                bitmap.tobytes(),
                (counts.cumsum() - counts).astype("<u4").tobytes(),
            )
        )
        remaining = remaining[remaining > 0]
    raise ValueError(f"chunks of {list(widths)} bits cannot hold the id {ids.max()}")


def find_optimal_widths(ids: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise total size, including bitmaps and rank directories, by dynamic programming."""
    bit_length_counts = np.bincount(np.frexp(np.maximum(ids, 1))[1], minlength=2)
    max_bits = len(bit_length_counts) - 1
    count_longer_than = len(ids) - np.cumsum(bit_length_counts)
    overhead = 1 + RANK_BITS / (64 * WORDS_PER_RANK)
    best_from_bit = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        best_from_bit[low] = min(
            (
                count_longer_than[low] * (high - low + overhead * (high < max_bits))
                + cost,
                [high - low, *remaining_widths],
            )
            for high, (cost, remaining_widths) in best_from_bit.items()
        )
    return best_from_bit[0][1]


def access(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the ids at ``positions``. The time per lookup is independent of the number of stored ids."""
    indices = positions.astype(np.int64)
    ids = np.zeros(len(indices), np.int64)
    pending = np.arange(len(indices))
    shift = 0
    for level in levels:
        ids[pending] |= level.chunks_at(indices) << shift
        if level.continues:
            has_next = level.continues_at(indices)
            pending = pending[has_next]
            indices = level.rank(indices[has_next])
            shift = shift + level.width
    return ids


def unpack(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all ``count`` ids sequentially, which needs no rank queries."""
    level, *remaining_levels = levels
    ids = level.chunks_at(np.arange(count))
    if remaining_levels:
        pending = np.flatnonzero(
            np.unpackbits(
                np.frombuffer(level.continues, np.uint8), bitorder="little"
            ).view(bool)
        )
        ids[pending] |= unpack(remaining_levels, len(pending)) << level.width
    return ids
