"""Tests for block-max WAND against exhaustive scoring, and for leak detection on synthetic benchmark items."""

import math
import re

import numpy as np
import pytest

from ordersieve.llm import queries, wand
from ordersieve.llm.arrays import sizes_to_offsets
from ordersieve.llm.decontamination import (
    build_bm25_postings,
    drop_contaminated,
    find_leaks,
)
from ordersieve.sources.literals import create_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
)

QUESTION = generate_words("question", 30)
ANSWER = generate_words("answer", 10)
LONG_QUESTION = generate_words("long question", 300)
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION), " ".join(ANSWER)),
    (1, " ".join(QUESTION), " ".join(ANSWER)),
    (2, "Which river flows through Quorvania?", "The Zelp"),
    (3, " ".join(LONG_QUESTION), None),
    (4, None, "an answer without a question"),
    (None, "", ""),
]


def make_items_df(spark, rows=BENCHMARK_ITEMS):
    return create_dataframe(spark, rows, "item_id long, question string, answer string")


@pytest.mark.parametrize("threshold", [0.1, 1.0, 2.0, 3.5])
def test_wand_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr(wand, "CELLS_AT_ONCE", 2_000)
    rng = np.random.default_rng(3)
    term_probs = 0.9 / np.arange(1, 61) ** 0.6
    weights = rng.random((150, 60)) * (rng.random((150, 60)) < term_probs)
    query_matrix = rng.random((80, 60)) < term_probs * rng.integers(0, 3, (80, 1))
    entries, terms = np.nonzero(weights)
    index = wand.BlockMaxIndex.build(terms, entries, weights[entries, terms])
    hits = index.search(
        np.nonzero(query_matrix)[1],
        sizes_to_offsets(query_matrix.sum(axis=1)),
        threshold,
    )
    scores = query_matrix @ weights.T
    expected = {
        (query, entry): scores[query, entry]
        for query, entry in np.argwhere(scores >= threshold).tolist()
    }
    assert expected and {
        (query, entry): score for query, entry, score in hits
    } == pytest.approx(expected)


def test_postings_have_normalized_bm25_weights(spark):
    entries = create_dataframe(
        spark,
        [(1, 1, ["a", "a", "b"]), (2, 2, ["b"])],
        "item long, entry long, words array<string>",
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    a = math.log(1 + 1.5 / 1.5) * 2 * 2.2 / (2 + length_norm)
    b = math.log(1 + 0.5 / 2.5) * 2.2 / (1 + length_norm)
    assert_rows_equal(
        build_bm25_postings(entries),
        [(1, 1, "a", a / (a + b)), (1, 1, "b", b / (a + b)), (2, 2, "b", 1.0)],
    )


@pytest.mark.parametrize("shard_words", [10**6, 150])
def test_finds_leaks_at_any_offset_without_false_positives(spark, shard_words):
    positives = [
        (
            100 + offset,
            generate_words(offset, offset)
            + QUESTION
            + ANSWER
            + generate_words(-offset, offset % 3),
        )
        for offset in range(200)
    ]
    positives += [
        (
            400,
            generate_words(1, 40_000)
            + [word.upper() + "," for word in QUESTION + ANSWER],
        ),
        (401, replace_words(QUESTION, [10, 20]) + ANSWER),
        (402, QUESTION + generate_words(2, 50)),
        (403, "Quiz! WHICH river flows through Quorvania — the Zelp."),
        (404, generate_words(3, 77) + LONG_QUESTION),
    ]
    negatives = [
        (500, sorted(QUESTION + ANSWER)),
        (501, QUESTION[:12] + ANSWER),
        (502, BENCHMARK_ITEMS[2][1]),
        (503, BENCHMARK_ITEMS[4][2]),
    ]
    leaks = find_leaks(
        make_documents_df(spark, make_edge_case_rows() + positives + negatives),
        make_items_df(spark),
        shard_words=shard_words,
    )
    full_matches = [(doc_id, 1, 1.0, 1.0) for doc_id in [*range(100, 300), 400]]
    other_matches = [
        (401, 1, 28 / 30, 1.0),
        (402, 1, 1.0, 0.0),
        (403, 2, 1.0, 1.0),
        (404, 3, 1.0, None),
    ]
    assert_rows_equal(leaks.drop("score"), full_matches + other_matches)


def test_flags_long_verbatim_overlap_as_leak(spark):
    words = [f"w{n}" for n in range(59)]
    items = make_items_df(
        spark, [*BENCHMARK_ITEMS, (5, " ".join(words[:45]), " ".join(words[45:]))]
    )
    rows = [(1, words[14:]), (2, generate_words(3, 77) + LONG_QUESTION[50:250])]
    # These contain every word of the item, but only a 13-gram or 12-gram across the question/answer boundary is intact.
    rows += [
        (size, words[:38][::-1] + words[38 : 38 + size] + words[38 + size :][::-1])
        for size in (13, 12)
    ]
    assert_rows_equal(
        find_leaks(make_documents_df(spark, rows), items).select("doc_id", "item_id"),
        [(1, 5), (2, 3), (13, 5)],
    )


def test_drops_only_contaminated_rows_despite_duplicate_or_null_ids(
    spark, no_broadcast
):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "also clean"), (2, None)]
    documents = make_documents_df(
        spark, [*clean_rows, (1, QUESTION + ANSWER), (None, QUESTION + ANSWER)]
    )
    result = drop_contaminated(documents, make_items_df(spark))
    assert result.schema == documents.schema
    assert_rows_equal(result.select("doc_id", "text"), clean_rows)


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_leaks(
            make_documents_df(spark, [(1, QUESTION)]), make_items_df(spark, [])
        ).collect()
        == []
    )
    assert (
        find_leaks(make_documents_df(spark, []), make_items_df(spark)).collect() == []
    )


def test_corpus_leaks_match_substring_search(spark, small_dir):
    def read_normalized_texts(table, key):
        return [
            (n, " ".join(re.findall(r"\w+", text.lower())))
            for n, text in read_table_rows(small_dir, table, key, "text")
        ]

    items = [
        (item, text.partition(" ")[2])
        for item, text in read_normalized_texts("benchmark", "item_id")
    ]
    expected = [
        (doc, item)
        for doc, text in read_normalized_texts("documents", "doc_id")
        for item, words in items
        if words in text
    ]
    assert expected
    assert_rows_equal(
        queries.benchmark_leaks(spark, small_dir).select("doc_id", "item_id"), expected
    )
