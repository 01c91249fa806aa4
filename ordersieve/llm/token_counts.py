"""Exact token counts from a finite-state transducer, without materialising the tokens.

Texts are split into fixed-size chunks, which run through the transducer in parallel. A chunk's entry
state is not known in advance, so each chunk produces a state map from every possible entry state to
the exit state and emitted token count. Maps compose associatively, so a parallel prefix scan
(Hillis and Steele, 1986) combines them within each text.

A state is a suffix of the text read so far, so at a chunk boundary its length identifies it uniquely.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.arrays import (
    sizes_to_offsets,
    decode_code_points,
    offsets_to_segment_ids,
    concat_ranges,
)
from ordersieve.llm.batches import make_vectorised_udf
from ordersieve.llm.corpus import sanitize_text
from ordersieve.llm.pieces import PieceVocabulary
from ordersieve.llm.transducer import (
    END,
    START_STATE,
    CountingTransducer,
    transducer_of,
)

CONTEXT_TOKENS = 4096
CHUNK_CHARACTERS = 256
CHUNKS_PER_BATCH = 8192
# Runs of a chunk from different entry states converge quickly, so deduplicate them after this many characters.
MERGE_AFTER = 12
FIRST_LOOKBEHIND = 32


@dataclass(frozen=True)
class StateMaps:
    """Exit pending length ``exits[i, k]`` and token count ``emitted[i, k]`` for chunk ``i`` and entry pending length ``k``."""

    exits: np.ndarray
    emitted: np.ndarray


def token_count(text: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Return the SentencePiece token count of the full text for the given BPE ``vocabulary``."""
    broadcast_vocabulary = SparkSession.active().sparkContext.broadcast(vocabulary)

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(count_batch(texts, transducer_of(broadcast_vocabulary.value)))

    return make_vectorised_udf(count, "long", CHUNKS_PER_BATCH * CHUNK_CHARACTERS)(
        sanitize_text(text)
    )


def count_tokens(
    documents: DataFrame, vocabulary: PieceVocabulary, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) for each row.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null text
    is treated as empty and has no tokens. Duplicate rows and null ids are preserved. Other columns are ignored.
    """
    counts = documents.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        token_count("text", vocabulary).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def count_batch(
    texts: pa.Array, transducer: CountingTransducer, chunk_size: int = CHUNK_CHARACTERS
) -> np.ndarray:
    """Return the token count of each text."""
    transducer.make_room()
    code_points, offsets = decode_code_points(texts)
    # Prefix each non-empty text with a space, and pad every text's last chunk with END symbols.
    lengths = np.diff(offsets)
    chunk_offsets = sizes_to_offsets((lengths + 1) // chunk_size + 1)
    symbols = np.full(chunk_offsets[-1] * chunk_size, END, np.int32)
    text_starts = chunk_offsets[:-1] * chunk_size
    symbols[text_starts[lengths > 0]] = transducer.symbols(ord(" "))
    symbols[concat_ranges(text_starts + 1, lengths)] = transducer.symbols(code_points)

    lookbehind = FIRST_LOOKBEHIND
    while (
        maps := _build_state_maps(symbols, chunk_size, lookbehind, transducer)
    ).exits.max() > lookbehind:
        lookbehind *= 2
    return prefix_scan(maps, chunk_offsets).emitted[chunk_offsets[1:] - 1, 0]


def prefix_scan(maps: StateMaps, offsets: np.ndarray) -> StateMaps:
    """Compose the state maps within each text with an inclusive prefix scan, in a logarithmic number of steps."""
    exits = maps.exits.copy()
    emitted = maps.emitted.copy()
    positions = np.arange(len(exits)) - offsets[offsets_to_segment_ids(offsets)]
    stride = 1
    while len(active := np.flatnonzero(positions >= stride)):
        previous_exits = exits[active - stride]
        emitted[active] = (
            emitted[active - stride] + emitted[active[:, None], previous_exits]
        )
        exits[active] = exits[active[:, None], previous_exits]
        stride *= 2
    return StateMaps(exits, emitted)


def _build_state_maps(
    symbols: np.ndarray,
    chunk_size: int,
    lookbehind: int,
    transducer: CountingTransducer,
) -> StateMaps:
    """Build each chunk's state map for entry states with at most ``lookbehind`` pending characters."""
    columns = np.ascontiguousarray(symbols.reshape(-1, chunk_size).T)
    chunk_ids, entry_lengths, states = _find_entry_states(
        symbols, chunk_size, lookbehind, transducer
    )
    states, head_counts = _run_transducer(
        transducer, states, columns[:MERGE_AFTER, chunk_ids]
    )
    run_keys, inverse = np.unique(chunk_ids << 32 | states, return_inverse=True)
    states, tail_counts = _run_transducer(
        transducer,
        run_keys & 0xFFFFFFFF,
        columns[MERGE_AFTER:].take(run_keys >> 32, axis=1),
    )
    maps = StateMaps(*np.zeros((2, columns.shape[1], lookbehind + 1), np.int64))
    maps.exits[chunk_ids, entry_lengths] = transducer.pending_lengths(states)[inverse]
    maps.emitted[chunk_ids, entry_lengths] = head_counts + tail_counts[inverse]
    return maps


def _find_entry_states(
    symbols: np.ndarray,
    chunk_size: int,
    lookbehind: int,
    transducer: CountingTransducer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return every ``(chunk, pending length, state)`` consistent with the characters preceding each chunk."""
    chunk_starts = np.arange(0, len(symbols), chunk_size)
    # Wrapping around is safe: the last symbol is END, so nothing is pending before the first chunk.
    preceding = symbols.take(
        chunk_starts[:, None] - np.arange(1, lookbehind + 1), mode="wrap"
    )
    is_joinable = np.logical_and.accumulate(
        transducer.may_join(preceding[:, 1:], preceding[:, :-1]), axis=1
    )
    n_candidates = is_joinable.sum(axis=1) + 2
    chunk_ids = offsets_to_segment_ids(sizes_to_offsets(n_candidates))
    lengths = concat_ranges(np.zeros_like(n_candidates), n_candidates)
    states = np.full(len(chunk_ids), START_STATE, np.int32)
    for distance in range(lengths.max(), 0, -1):
        active = np.flatnonzero(lengths >= distance)
        states[active], _ = transducer.step(
            states[active], preceding[chunk_ids[active], distance - 1]
        )
    is_valid = transducer.pending_lengths(states) == lengths
    return chunk_ids[is_valid], lengths[is_valid], states[is_valid]


def _run_transducer(
    transducer: CountingTransducer, states: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    token_counts = np.zeros(len(states), np.int64)
    for symbols in columns:
        states, emitted = transducer.step(states, symbols)
        token_counts += emitted
    return states, token_counts
