"""Tests for directly addressable codes, and for the token store against token IDs from the tokenizers library."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ordersieve.llm import queries
from ordersieve.llm.addressable_codes import access, pack, unpack
from ordersieve.llm.arrays import to_list_array
from ordersieve.llm.byte_bpe import WordCachingEncoder, encoder_of
from ordersieve.llm.corpus import get_tokenizer_path
from ordersieve.llm.token_store import write_token_store
from ordersieve.sources.literals import create_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    read_table_rows,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\xa0",
    " ",
    "\x1f",
    "a",
    "é",
    "à",
    "語",
    "7",
    "'s",
    "'",
    "!",
    ".",
    ",",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def expected_stored_rows(tokenizer, rows):
    offset = 0
    texts = [(doc_id, text or "") for doc_id, text in rows]
    for doc_id, text in sorted(
        texts, key=lambda row: (row[0] is not None, row[0], zlib.crc32(row[1].encode()))
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.mark.parametrize("widths", [None, [32], [8] * 4, [1] * 32, [3, 17, 12]])
@pytest.mark.parametrize("count", [0, 1, 63, 64, 256, 257, 5000])
def test_packed_ids_round_trip_and_support_random_access(widths, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)
    positions = rng.permutation(count)
    levels = pack(ids, widths)
    assert (unpack(levels, count) == ids).all() and (
        access(levels, positions) == ids[positions]
    ).all()


def test_auto_widths_compress_better_than_fixed_and_insufficient_widths_raise():
    def get_packed_size(widths):
        return sum(len(part) for level in pack(ids, widths) for part in level[1:])

    ids = np.minimum(np.random.default_rng(1).zipf(1.2, 50_000), 50_000)
    assert get_packed_size(None) < min(
        get_packed_size([16]), get_packed_size([8, 8]), get_packed_size([4] * 4)
    )
    with pytest.raises(ValueError, match="cannot hold"):
        pack(ids, [4, 4])


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(path, library, texts):
    encoded = to_list_array(*encoder_of(Path(path).read_text()).encode(pa.array(texts)))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encoded = to_list_array(
        *WordCachingEncoder(word_tokenizer.to_str()).encode(pa.array(EDGE_CASE_TEXTS))
    )
    assert encoded.to_pylist() == [
        word_tokenizer.encode(text, add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]


def test_stores_edge_case_rows_in_order_and_supports_random_access(
    spark, tmp_path, path, library, no_broadcast
):
    rows = (
        make_edge_case_rows()
        + [(3, "another text of this id")] * 200
        + [(n, f"text {n}") for n in range(100, 400)]
    )
    store = write_token_store(
        make_documents_df(spark, rows), str(tmp_path), path, end_id=2, segment_bytes=300
    )
    expected = list(expected_stored_rows(library, rows))
    assert_rows_equal(store.documents(), expected)
    doc_id_columns = [
        pq.read_table(file)["doc_ids"]
        for file in sorted((tmp_path / "segments").glob("*.parquet"))
    ]
    assert [
        doc_id
        for column in doc_id_columns
        for segment in column.to_pylist()
        for doc_id in segment
    ] == [row[0] for row in expected]

    ids = np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    valid_positions = [*range(0, len(ids) - 1, 97), len(ids) - 1]
    positions_df = create_dataframe(
        spark,
        [(position,) for position in [*valid_positions, 0, -1, len(ids), None]],
        "position long",
    )
    assert_rows_equal(
        store.tokens_at(positions_df),
        [(position, ids[position]) for position in valid_positions],
    )


def test_empty_store_is_readable_and_overwrite_raises(spark, tmp_path, path):
    assert (
        write_token_store(make_documents_df(spark, []), str(tmp_path), path, end_id=2)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            make_documents_df(spark, [(1, "text")]), str(tmp_path), path, end_id=2
        )


def test_corpus_round_trips_with_expected_offsets_and_checksums(
    spark, tiny_dir, library
):
    expected = expected_stored_rows(
        library, read_table_rows(tiny_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        queries.addressable_token_ids(spark, tiny_dir),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
