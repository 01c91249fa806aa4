"""Tests for transducer token counts against the SentencePiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from ordersieve.llm import queries, token_counts, transducer
from ordersieve.llm.corpus import get_tokenizer_path
from ordersieve.llm.pieces import load_pieces
from ordersieve.llm.token_counts import (
    StateMaps,
    count_batch,
    count_tokens,
    prefix_scan,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def pieces():
    return load_pieces(get_tokenizer_path(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library_count():
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    return lambda text: len(processor.encode(text or ""))


def make_edge_case_texts(pieces):
    rng = random.Random(5)
    concatenated_pieces = [
        "".join(rng.choices(pieces.spellings, k=40)).replace(" ", rng.choice(["", " "]))
        for _ in range(60)
    ]
    alphabets = [" ", " a", " ▁\n", "ab", "-=*", "etaoin ", "\r;)}", ".…", "ол "]
    return (
        EDGE_CASE_TEXTS
        + concatenated_pieces
        + [
            "".join(rng.choices(alphabet, k=size))
            for alphabet in alphabets
            for size in range(70)
        ]
    )


@pytest.mark.parametrize("chunk_size", [1, 5, 16, 256])
def test_counts_are_independent_of_chunk_boundaries(pieces, library_count, chunk_size):
    texts = make_edge_case_texts(pieces)
    counts = count_batch(pa.array(texts), transducer.transducer_of(pieces), chunk_size)
    assert counts.tolist() == list(map(library_count, texts))


def test_counts_are_correct_with_short_lookbehind_and_full_transition_table(
    pieces, library_count, monkeypatch
):
    monkeypatch.setattr(token_counts, "FIRST_LOOKBEHIND", 2)
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    counting_transducer = transducer.CountingTransducer(pieces)
    assert [
        count_batch(pa.array([text]), counting_transducer, 7)[0]
        for text in EDGE_CASE_TEXTS
    ] == list(map(library_count, EDGE_CASE_TEXTS))


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(2)
    offsets = np.array([0, 1, 3, 40])
    state_maps = StateMaps(rng.integers(0, 4, (40, 4)), rng.integers(0, 9, (40, 4)))
    scanned = prefix_scan(state_maps, offsets)
    for chunk in range(40):
        if chunk in offsets:
            states, totals = np.arange(4), 0
        states, totals = (
            state_maps.exits[chunk, states],
            totals + state_maps.emitted[chunk, states],
        )
        assert (scanned.exits[chunk] == states).all() and (
            scanned.emitted[chunk] == totals
        ).all()


def test_counts_edge_case_rows_and_flags_only_counts_above_limit(
    spark, pieces, library_count
):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            library_count(text),
            library_count(text) > 1,
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        count_tokens(make_documents_df(spark, make_edge_case_rows()), pieces, limit=1),
        expected,
    )
    assert count_tokens(make_documents_df(spark, []), pieces).collect() == []


def test_corpus_token_counts_match_sentencepiece(spark, small_dir, library_count):
    reference_counts = [
        (doc_id, text, library_count(text))
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in reference_counts
    ]
    assert_rows_equal(queries.token_counts(spark, small_dir), expected)
