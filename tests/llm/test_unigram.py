"""Tests for the double-array trie and for unigram encoding against a reference Viterbi implementation."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ordersieve.llm import queries
from ordersieve.llm.arrays import decode_code_points
from ordersieve.llm.corpus import get_tokenizer_path
from ordersieve.llm.double_array import DoubleArrayTrie
from ordersieve.llm.pieces import PieceVocabulary, load_pieces
from ordersieve.llm.unigram import (
    FALLBACK_PENALTY,
    build_codec,
    decode_ids,
    encode_documents,
    encode_text,
    load_codec,
)
from ordersieve.llm.unigram import compute_log_probs as scores_of
from ordersieve.sources.literals import create_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(queries.PIECE_MODEL_FILE)


def reference_viterbi(vocab, texts):
    piece_lookup = dict(
        zip(vocab.spellings, zip(vocab.ids, scores_of(vocab), strict=True), strict=True)
    )
    fallback_score = min(scores_of(vocab)) - FALLBACK_PENALTY
    max_piece_len = max(map(len, piece_lookup))
    for text in texts:
        text, best = text and f" {text}", [(0.0, [])]
        for end in range(1, len(text) + 1):
            candidates = [
                (
                    best[start][0] + piece_lookup[piece][1],
                    best[start][1],
                    [piece_lookup[piece][0]],
                )
                for start in range(max(end - max_piece_len, 0), end)
                if (piece := text[start:end]) in piece_lookup
            ]
            candidates.append(
                (
                    best[-1][0] + fallback_score,
                    best[-1][1],
                    [vocab.byte_ids[b] for b in text[end - 1].encode()],
                )
            )
            score, prefix_ids, suffix_ids = max(
                candidates, key=lambda candidate: candidate[0]
            )
            best.append((score, prefix_ids + suffix_ids))
        yield best[-1][1]


@settings(deadline=None)
@given(
    st.sets(st.text("abé🛒", min_size=1, max_size=4)),
    st.lists(st.text("abcé🛒", max_size=12), min_size=1),
)
def test_trie_finds_all_keys_in_each_text(keys, texts):
    keys, (code_points, offsets) = list(keys), decode_code_points(pa.array(texts))
    matches = DoubleArrayTrie.build(keys).matches(code_points, offsets)
    actual = {
        (start, keys[key_id])
        for starts, key_ids in matches
        for start, key_id in zip(starts, key_ids, strict=True)
    }
    suffixes = [
        (offset + n, text[n:])
        for offset, text in zip(offsets, texts, strict=False)
        for n in range(len(text))
    ]
    assert actual == {
        (start, key)
        for start, suffix in suffixes
        for key in keys
        if suffix.startswith(key)
    }


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_reference_viterbi_for_random_vocabulary(seed):
    rng = random.Random(seed)
    pieces = sorted(
        {"".join(rng.choices("ab é", k=rng.randint(1, 4))) for _ in range(25)}
    )
    # Multiples of 0.5 sum exactly in floating point, so rounding cannot affect ties.
    scores = tuple(-0.5 - rng.randrange(6) for _ in pieces)
    vocab = PieceVocabulary(
        tuple(pieces),
        tuple(range(256, 256 + len(scores))),
        scores,
        tuple(range(256)),
        300,
    )
    texts = [
        "".join(rng.choices("aaabb  é🛒", k=rng.randrange(30))) for _ in range(200)
    ]
    assert build_codec(vocab).encode(pa.array(texts)).to_pylist() == list(
        reference_viterbi(vocab, texts)
    )


def test_corpus_encoding_is_optimal_and_decodes_with_sentencepiece(
    model_path, tiny_dir
):
    texts = EDGE_CASE_TEXTS + [
        text
        for (text,) in read_table_rows(tiny_dir, "documents", "text")
        if len(text) < 1500
    ]
    vocab = load_pieces(model_path)
    sequences = load_codec(model_path).encode(pa.array(texts)).to_pylist()
    scores = np.full(vocab.size, -100.0)
    scores[list(vocab.ids)] = scores_of(vocab)
    assert math.isclose(np.exp(scores_of(vocab)).sum(), 1)
    expected = [scores[ids].sum() for ids in reference_viterbi(vocab, texts)]
    assert [scores[ids].sum() for ids in sequences] == pytest.approx(
        expected, rel=1e-12
    )
    processor = SentencePieceProcessor(model_file=model_path)
    assert [processor.decode(ids) for ids in sequences] == texts


@settings(deadline=None)
@given(texts=st.lists(st.text(), min_size=1, max_size=5))
def test_arbitrary_text_round_trips(model_path, texts):
    codec = load_codec(model_path)
    assert codec.decode(codec.encode(pa.array(texts))).to_pylist() == texts


def test_edge_case_rows_round_trip_through_spark(spark, model_path):
    codec = load_codec(model_path)
    documents_df = make_documents_df(spark, make_edge_case_rows())
    result_df = encode_documents(documents_df, codec).select(
        "doc_id", decode_ids("ids", codec), "round_trips"
    )
    assert_rows_equal(
        result_df,
        [(doc_id, text or "", True) for doc_id, text in make_edge_case_rows()],
    )
    assert_rows_equal(
        encode_documents(make_documents_df(spark, [(1, "𐍈")]), codec).select(
            "n_tokens", "n_byte_tokens"
        ),
        [(5, 4)],
    )
    assert (
        make_documents_df(spark, []).select(encode_text("text", codec)).collect() == []
    )


def test_decode_skips_special_and_invalid_token_ids(spark, model_path):
    sequences_df = create_dataframe(
        spark,
        [(None,), ([],), ([1, 264, None, -5, 10**6, 2],), ([3 + 0xFF],)],
        "ids array<int>",
    )
    assert_rows_equal(
        sequences_df.select(decode_ids("ids", load_codec(model_path))),
        [("",), ("",), ("a",), ("�",)],
    )
