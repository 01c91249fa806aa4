"""Tests for near-duplicate clustering against a brute-force SQL reference."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from ordersieve.llm import circulant, near_duplicates, queries
from ordersieve.llm.circulant import SimilarityConfig, compute_minhash_signature
from ordersieve.llm.definitions import NEAR_DUPLICATES_SQL
from ordersieve.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_words,
    run_sql,
)

FOUR_WORD_SIMILARITY = SimilarityConfig(shingle_words=4)


def assert_exact_components(documents_df, **kwargs):
    expected = run_sql(
        documents_df.select("doc_id", "text").toArrow(), NEAR_DUPLICATES_SQL
    )
    assert_tables_equal(
        cluster_near_duplicates(documents_df, FOUR_WORD_SIMILARITY, **kwargs), expected
    )
    return dict(
        zip(
            expected["doc_id"].to_pylist(),
            expected["component_id"].to_pylist(),
            strict=True,
        )
    )


def test_minhash_signature_uses_circular_shifts_of_one_permutation():
    first_permutation, shifts = circulant._get_permutations(8)
    second_permutation = shifts[:, 0]
    shingles = np.append(np.arange(2_000), np.argmax(first_permutation))
    assert all(
        (np.sort(permutation) == np.arange(circulant.UNIVERSE_SIZE)).all()
        for permutation in (first_permutation, second_permutation)
    )
    assert compute_minhash_signature(shingles, 8).tolist() == [
        np.roll(second_permutation, -k)[first_permutation[shingles]].min()
        for k in range(8)
    ]


def test_signature_agreement_estimates_jaccard_similarity():
    shingles = np.random.default_rng(1).integers(0, 2**62, 1_000)
    agreement = np.mean(
        compute_minhash_signature(shingles[:900], 2_000)
        == compute_minhash_signature(shingles[100:], 2_000)
    )
    assert agreement == pytest.approx(0.8, abs=0.03)
    num_bands, rows_per_band = SimilarityConfig().banding()
    assert (1 - 0.8**rows_per_band) ** num_bands <= SimilarityConfig().miss_chance


def test_corpus_clusters_match_brute_force(spark, small_dir):
    expected = run_sql(
        pq.read_table(f"{small_dir}/documents.parquet"), NEAR_DUPLICATES_SQL
    )
    assert_tables_equal(queries.near_duplicates(spark, small_dir), expected)


def test_handles_edge_case_texts_ties_chains_and_large_clusters(spark, no_broadcast):
    numbered = [f"w{n}" for n in range(400)]
    base = generate_words("base", 150)
    long_text = generate_words("long", 8_000)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                None,
                None,
                "A b",
                "a\tB",
                "a b a",
                "É",
                "é",
                long_text,
                long_text[500:],
            ]
        )
    )
    rows += [(100, numbered[:103]), (101, numbered[:83]), (102, numbered[21:103])]
    rows += [(200 - n, numbered[150 + 8 * n : 250 + 8 * n]) for n in range(12)]
    rows += [(300 + n, base) for n in range(250)] + [
        (600 + n, replace_words(base, [n % 150], n)) for n in range(250)
    ]
    rows += [(900 + n, base[:100] + generate_words(n, 30)) for n in range(80)]
    component_ids = assert_exact_components(make_documents_df(spark, rows))
    assert [component_ids[n] for n in (101, 102, 200, 849, 979)] == [
        100,
        102,
        189,
        300,
        979,
    ]


def test_tiled_comparison_finds_edges_missed_by_bucket_representatives(
    spark, monkeypatch
):
    rng = random.Random(1)
    base = generate_words("base", 200)
    tiled_results = []
    # The low-ID documents represent nearly all LSH buckets, but their similarity to the rest is just below the threshold.
    rows = [(n, base + generate_words(n, 52)) for n in range(100)] + [(500, base)]
    rows += [
        (200 + n, replace_words(base, rng.sample(range(200), rng.randint(2, 6))))
        for n in range(60)
    ]
    original_compare = near_duplicates.links_between_components
    monkeypatch.setattr(
        near_duplicates,
        "links_between_components",
        lambda *args: tiled_results.append(original_compare(*args)) or tiled_results[0],
    )
    assert_exact_components(make_documents_df(spark, rows), tile_shingles=2_000)
    assert not tiled_results[0].isEmpty()


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    text = generate_words(1, 100)
    rows = [
        (5, text),
        (3, replace_words(text, [50])),
        (3, "zz"),
        (7, None),
        (7, None),
        (8, ""),
        (None, "x"),
        (None, "x"),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [(3, " ".join(rows[1][1])), *rows[4:]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert_exact_components(make_documents_df(spark, []))
