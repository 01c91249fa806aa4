"""SentencePiece unigram encoding with the Viterbi algorithm (Kudo, 2018), and decoding.

Each text is prefixed with a space and segmented into the pieces with the highest total log score.
Out-of-vocabulary characters fall back to UTF-8 byte pieces. Literal whitespace markers also use
byte fallback, so decoding is lossless.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    decode_code_points,
    flatten_lists,
    to_list_array,
    concat_ranges,
    flatten_bytes,
    records,
)
from ordersieve.llm.batches import make_vectorised_udf
from ordersieve.llm.corpus import sanitize_text
from ordersieve.llm.double_array import DoubleArrayTrie
from ordersieve.llm.pieces import PieceVocabulary, load_pieces, utf8_lengths
from ordersieve.llm.words import split_at_boundaries

# Subtracted from the lowest piece score to get the score of a byte-fallback character.
FALLBACK_PENALTY = 10.0
# Sentinel lattice values. As negative indices, they select the last two scores.
FALLBACK, NO_PIECE = -2, -1
# Below this many remaining segments, a Python loop is faster than vectorised numpy.
FEW_SEGMENTS_THRESHOLD = 8
ENCODED_SCHEMA = (
    "ids array<int>, n_tokens long, n_byte_tokens long, round_trips boolean"
)


@dataclass(frozen=True)
class UnigramCodec:
    """Unigram tokenizer. ``scores`` and ``ids`` are indexed by trie key index; ``surfaces`` maps token ids to bytes."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    ids: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    longest_piece: int
    pieces_span_words: bool

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word in the batch is encoded only once."""
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        prefixed = pc.if_else(
            pc.equal(texts, empty),
            texts,
            pc.binary_join_element_wise(space, texts, empty),
        )
        data, offsets = flatten_bytes(prefixed)
        is_word_start = (
            (data == ord(" "))
            & (np.roll(data, 1) != ord(" "))
            & (not self.pieces_span_words)
        )
        words = split_at_boundaries(data, offsets, is_word_start)
        ids, word_offsets = flatten_lists(
            self._encode_each(words.distinct).take(words.codes)
        )
        return to_list_array(ids, word_offsets[words.bounds])

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, stripping the leading space added during encoding."""
        ids, id_offsets = flatten_lists(sequences)
        unknown_id = len(self.surfaces) - 1
        data, byte_offsets = flatten_bytes(
            self.surfaces.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        raw_texts = to_binary_array(data, byte_offsets[id_offsets]).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in raw_texts],
            pa.string(),
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        code_points, word_offsets = decode_code_points(words)
        # lattice[length - 1, end] holds the piece of that length ending at position ``end`` (exclusive).
        lattice = np.full(
            (self.longest_piece, len(code_points) + 1),
            NO_PIECE,
            np.min_scalar_type(-len(self.scores)),
        )
        lattice[0] = FALLBACK
        max_ends = np.arange(1, len(code_points) + 1)
        for length, (starts, pieces) in enumerate(
            self.trie.matches(code_points, word_offsets), 1
        ):
            if len(starts):
                lattice[length - 1, starts + length] = pieces
                max_ends[starts] = starts + length
        # Split at positions that no piece spans, since the best paths on either side are independent.
        segment_offsets = np.append(
            0,
            np.flatnonzero(
                np.maximum.accumulate(max_ends) == np.arange(1, len(code_points) + 1)
            )
            + 1,
        )
        ends = _find_best_path(lattice, self.scores, segment_offsets)
        pieces = lattice[np.diff(ends, prepend=0) - 1, ends]

        is_fallback = pieces == FALLBACK
        token_counts = np.where(is_fallback, utf8_lengths(code_points[ends - 1]), 1)
        ids = np.repeat(self.ids.take(pieces, mode="clip"), token_counts)
        token_offsets = sizes_to_offsets(token_counts)
        fallback_bytes = (
            code_points[ends[is_fallback] - 1].tobytes().decode("utf-32-le").encode()
        )
        ids[
            concat_ranges(token_offsets[:-1][is_fallback], token_counts[is_fallback])
        ] = self.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return to_list_array(
            ids, token_offsets[np.searchsorted(ends, word_offsets, "right")]
        )


def compute_log_probs(pieces: PieceVocabulary) -> np.ndarray:
    """Return the log probability of each piece.

    Unigram models store these directly. BPE models store integer ranks, which are converted to
    probabilities using Zipf's law.
    """
    scores = np.array(pieces.scores)
    if np.any(scores != np.round(scores)):
        return scores
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    return -np.log(ranks * np.sum(1 / ranks))


def build_codec(pieces: PieceVocabulary) -> UnigramCodec:
    """Build a codec from a piece vocabulary."""
    scores = compute_log_probs(pieces)
    surfaces = [b""] * (pieces.size + 1)
    for token_id, piece_text in zip(pieces.ids, pieces.spellings, strict=True):
        surfaces[token_id] = piece_text.encode()
    for byte_value, token_id in enumerate(pieces.byte_ids):
        surfaces[token_id] = bytes([byte_value])
    return UnigramCodec(
        trie=DoubleArrayTrie.build(pieces.spellings),
        scores=np.append(scores, [scores.min() - FALLBACK_PENALTY, -np.inf]),
        ids=np.array(pieces.ids, np.int32),
        byte_ids=np.array(pieces.byte_ids, np.int32),
        surfaces=pa.array(surfaces, pa.binary()),
        longest_piece=max(map(len, pieces.spellings)),
        pieces_span_words=any(
            " " in piece_text.lstrip(" ") for piece_text in pieces.spellings
        ),
    )


@cache
def load_codec(model_path: str) -> UnigramCodec:
    """Load a codec from a SentencePiece model file."""
    return build_codec(load_pieces(model_path))


def encode_text(text: Column | str, codec: UnigramCodec) -> Column:
    """Encode a text column as token ids. Null or empty text yields an empty array."""
    return make_vectorised_udf(codec.encode, "array<int>")(sanitize_text(text))


def decode_ids(ids: Column | str, codec: UnigramCodec) -> Column:
    """Decode token ids to text. Null, control and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    return make_vectorised_udf(codec.decode, "string")(
        F.coalesce(F.array_compact(ids), F.array()).cast("array<long>")
    )


def encode_documents(documents: DataFrame, codec: UnigramCodec) -> DataFrame:
    """Encode each document, returning ``doc_id`` and the ``ENCODED_SCHEMA`` fields.

    ``round_trips`` is true if the ids decode back to the text. Null text is treated as empty and has
    no ids. Ties between segmentations are broken in favour of the longer last piece. Rows are encoded
    independently, so duplicate rows and null document ids are preserved. Other columns are ignored.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        sequences = codec.encode(texts)
        ids, offsets = flatten_lists(sequences)
        fallback_positions = np.flatnonzero(np.isin(ids, codec.byte_ids))
        return records(
            ids=sequences,
            n_tokens=np.diff(offsets),
            n_byte_tokens=np.diff(np.searchsorted(fallback_positions, offsets)),
            round_trips=pc.equal(codec.decode(sequences), texts),
        )

    result = make_vectorised_udf(encode_and_verify, ENCODED_SCHEMA)(
        sanitize_text()
    ).alias("result")
    return documents.select("doc_id", result).select("doc_id", "result.*")


def _find_best_path(
    lattice: np.ndarray, scores: np.ndarray, segment_offsets: np.ndarray
) -> np.ndarray:
    """Return the end offsets of the pieces on the Viterbi path, vectorising over all but the longest segments."""
    order = np.argsort(np.diff(segment_offsets))
    starts = segment_offsets[order]
    sizes = np.diff(segment_offsets)[order]
    best_scores = np.zeros(lattice.shape[1])
    last_lengths = np.zeros(lattice.shape[1], np.int16)
    for step in range(1, sizes[:-FEW_SEGMENTS_THRESHOLD].max(initial=0) + 1):
        ends = starts[np.searchsorted(sizes, step) :] + step
        lengths = np.arange(min(step, len(lattice)), 0, -1)[:, None]
        path_scores = scores[lattice[lengths - 1, ends]] + np.where(
            lengths < step, best_scores[ends - lengths], 0
        )
        best_scores[ends], last_lengths[ends] = path_scores.max(axis=0), len(
            lengths
        ) - path_scores.argmax(axis=0)
    for start, size in zip(
        starts[-FEW_SEGMENTS_THRESHOLD:], sizes[-FEW_SEGMENTS_THRESHOLD:], strict=True
    ):
        segment = slice(start + 1, start + size + 1)
        last_lengths[segment] = np.fromiter(
            _iter_last_piece_lengths(lattice[:, segment], scores), np.int16
        )

    on_path = np.zeros(lattice.shape[1], bool)
    ends = starts + sizes
    while len(ends):
        on_path[ends] = True
        ends = ends - last_lengths[ends]
        starts, ends = starts[ends > starts], ends[ends > starts]
    return np.flatnonzero(on_path)


def _iter_last_piece_lengths(lattice: np.ndarray, scores: np.ndarray) -> Iterator[int]:
    """Yield the length of the last piece on the best path to each position in a segment."""
    previous_scores = deque([0.0], maxlen=len(lattice))
    for pieces in lattice.T:
        best_score, length = max(
            zip(map(add, scores.take(pieces).tolist(), previous_scores), count(1))
        )
        previous_scores.appendleft(best_score)
        yield length
