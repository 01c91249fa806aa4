"""Tests for document quality statistics and host-level filtering."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from ordersieve.llm import queries
from ordersieve.llm.definitions import HOST_QUALITY_SQL
from ordersieve.llm.host_quality import fit_prior, evaluate_quality
from ordersieve.sources.literals import create_dataframe
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    run_sql,
)


def test_host_quality_matches_reference_sql(spark, small_dir):
    expected = run_sql(
        pq.read_table(f"{small_dir}/documents.parquet"), HOST_QUALITY_SQL
    )
    assert_tables_equal(queries.host_quality(spark, small_dir), expected)


@pytest.mark.parametrize(
    ("rows", "source"),
    [(make_edge_case_rows(5_000), "web"), (make_edge_case_rows(60), None), ([], "web")],
)
def test_edge_cases_match_reference_sql(spark, rows, source):
    documents = make_documents_df(spark, rows, source)
    expected = run_sql(
        documents.select("doc_id", "text", "source").toArrow(), HOST_QUALITY_SQL
    )
    assert_tables_equal(evaluate_quality(documents), expected)


def test_statistics_and_thresholds_match_hand_computed_values(spark):
    unique_words = [f"w{n}" for n in range(300_000)]
    rows = [
        (1, "a b é\n \n \na b é\n<x> a b é"),
        (2, unique_words[:49]),
        (3, unique_words[:50]),
        (4, unique_words[:45] + unique_words[:15]),
        (5, unique_words[:44] + unique_words[:15]),
        (6, unique_words + unique_words[:3]),
    ]
    result = evaluate_quality(make_documents_df(spark, rows))
    assert_rows_equal(
        result.filter("doc_id = 1").select("word_chars", "n_symbols", "n_dup_lines"),
        [(12, 2, 1)],
    )
    assert_rows_equal(
        result.select("n_words", "n_repeat_words", "base_failed"),
        [
            (10, 9, True),
            (49, 0, True),
            (50, 0, False),
            (60, 30, False),
            (59, 30, True),
            (300_003, 6, False),
        ],
    )


def test_rejects_passing_pages_of_low_quality_host_only_if_host_is_large(
    spark, no_broadcast
):
    host_counts = {f"good{n}.org": (20, n % 4) for n in range(30)} | {
        "spam.com": (300, 225),
        "tiny.net": (4, 3),
    }
    rows = [
        (
            n,
            f"https://{'WWW.' * (n % 2)}{host}/{n}",
            "short" if n < failures else " ".join(generate_words(n, 60)),
        )
        for host, (page_count, failures) in host_counts.items()
        for n in range(page_count)
    ]
    result = evaluate_quality(
        create_dataframe(spark, rows, "doc_id long, source string, text string")
    )
    host_results = result.filter("NOT base_failed").select("host", "kept").distinct()
    assert_rows_equal(
        host_results, [(host, host != "spam.com") for host in host_counts]
    )


def test_fit_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 60, 5_000)
    hosts = zip(sizes, rng.binomial(sizes, rng.beta(2, 8, len(sizes))), strict=True)
    prior = fit_prior(
        create_dataframe(spark, hosts, "host_documents long, host_failures long")
    )
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.15)
