"""Encode text with the ``tokenizers`` library, caching token ids per word."""

import json
import os
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordersieve.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_lists,
    flatten_bytes,
)
from ordersieve.llm.words import split_at_boundaries

MAX_CACHED_WORDS = 690_000
WORDS_PER_CALL = 512


class WordCachingEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level tokenizer never merges whitespace with a preceding visible character, or punctuation
    with a letter. For these tokenizers, texts are split at those boundaries and the ids of the first
    ``MAX_CACHED_WORDS`` distinct words are cached. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self._remembered: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text."""
        if not self._by_word:
            return self._ask_library(texts.to_pylist(), is_pretokenized=False)
        data, text_offsets = flatten_bytes(texts)
        words = split_at_boundaries(data, text_offsets, _find_safe_boundaries(data))
        packed, byte_offsets = flatten_bytes(
            self._packed_ids(words.spellings().tolist()).take(words.codes)
        )
        return packed.view(np.uint32), byte_offsets[words.bounds] // 4

    def _packed_ids(self, words: list[bytes]) -> pa.Array:
        packed = list(map(self._remembered.get, words))
        miss_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached = [words[index] for index in miss_indices]
        ids, _ = self._ask_library(
            list(batched(map(bytes.decode, uncached), WORDS_PER_CALL)),
            is_pretokenized=True,
        )
        # Every byte belongs to exactly one token, so word boundaries can be recovered from token lengths.
        offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]),
            sizes_to_offsets(np.fromiter(map(len, uncached), np.int64)),
        )
        encoded = to_binary_array(ids, offsets).to_numpy(zero_copy_only=False).tolist()
        for index, word_ids in zip(miss_indices, encoded, strict=True):
            packed[index] = word_ids
        self._remembered.update(
            zip(
                uncached[: MAX_CACHED_WORDS - len(self._remembered)],
                encoded,
                strict=False,
            )
        )
        return pa.array(packed, pa.binary())

    def _ask_library(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return flatten_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordCachingEncoder:
    """Return the encoder for a ``tokenizers`` JSON definition, cached per process."""
    # Spark allocates one core per task, so stop the library from starting a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCachingEncoder(definition)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    prev_byte = np.roll(data, 1)
    lead_byte = np.roll(data, 2)
    # Visible ASCII characters and two-byte UTF-8 sequences with lead bytes C3 to DF are never whitespace.
    after_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    return (is_whitespace & after_visible) | (is_punctuation & after_letter)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                definition["model"].get,
                ["unk_token", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(
            set(token["content"]).isdisjoint(" \n.,")
            and not any(map(token.get, ["lstrip", "rstrip", "single_word"]))
            for token in definition["added_tokens"]
        )
    )
