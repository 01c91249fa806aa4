"""Vectorised word tokenization and n-gram hashing for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ordersieve.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    flatten_bytes,
)

# Lookup tables marking the byte values that can be part of a word.
NON_WHITESPACE_MASK = bytes(value not in b" \t\n\v\f\r" for value in range(256))
ALPHANUMERIC_MASK = bytes(
    value > 127 or chr(value) in string.ascii_letters + string.digits
    for value in range(256)
)
NON_ASCII_PUNCTUATION = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
# The odd integer nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch, in order. Text ``i`` contains the words ``bounds[i]:bounds[i + 1]``.

    ``codes`` index into ``distinct``. ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.spellings()), np.uint64, len(self.distinct)
        )[self.codes]

    def spellings(self) -> np.ndarray:
        """Return the distinct words as ``bytes`` objects."""
        return self.distinct.to_numpy(zero_copy_only=False)

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each word in ``vocabulary``, or -1 if it is missing."""
        return (
            pc.index_in(self.distinct, vocabulary.cast(pa.binary()))
            .fill_null(-1)
            .to_numpy()[self.codes]
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, leaving the words unchanged."""
    return _split_by_mask(texts, NON_WHITESPACE_MASK)


def split_into_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits."""
    return _split_by_mask(
        pc.utf8_lower(pc.replace_substring_regex(texts, NON_ASCII_PUNCTUATION, " ")),
        ALPHANUMERIC_MASK,
    )


def split_at_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, split_mask: np.ndarray
) -> Words:
    """Split concatenated texts at the start of each text and wherever ``split_mask`` is true, keeping every byte."""
    is_boundary = np.append(split_mask, True)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        to_binary_array(data, word_offsets),
        word_offsets[:-1],
        word_offsets[1:],
        text_offsets,
    )


def ngram_hashes(
    word_hashes: np.ndarray, text_offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams and each text's offsets into them.

    A text with fewer than ``ngram_size`` words yields one hash of all its words, or none if it has no words.
    """
    lengths = np.diff(text_offsets)
    starts = text_offsets[:-1] + np.arange(len(lengths)) * ngram_size
    padded = np.zeros(len(word_hashes) + (len(lengths) + 1) * ngram_size, np.uint64)
    padded[concat_ranges(starts, lengths)] = word_hashes
    ngram_counts = np.maximum(lengths - ngram_size + 1, lengths > 0)
    windows = np.lib.stride_tricks.sliding_window_view(padded, ngram_size)
    return hash_rows(windows)[concat_ranges(starts, ngram_counts)], sizes_to_offsets(
        ngram_counts
    )


def hash_rows(values: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of the unsigned values along the last axis."""
    combined = np.zeros(values.shape[:-1], np.uint64)
    for column in np.moveaxis(values, -1, 0):
        combined += column
        combined *= HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def count_per_text(
    term_ids: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term frequencies per text as sorted ``(text, term_id, count)`` arrays, ignoring negative ids."""
    keys, counts = np.unique(
        (offsets_to_segment_ids(text_offsets) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _split_by_mask(texts: pa.Array, byte_mask: bytes) -> Words:
    data, text_offsets = flatten_bytes(texts)
    in_word = np.frombuffer(data.tobytes().translate(byte_mask), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return _dictionary_encode(
        to_binary_array(data[in_word], sizes_to_offsets(ends - starts)),
        starts,
        ends,
        text_offsets,
    )


def _dictionary_encode(
    words: pa.Array, starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> Words:
    encoded = words.dictionary_encode()
    return Words(
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
