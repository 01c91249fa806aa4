"""Tests for the ordinal toxicity severity model. The "abusive" words are invented placeholders."""

import random

import numpy as np
import pytest

from ordersieve.llm.corpus import read_corpus_table
from ordersieve.llm.ordinal import SparseCooMatrix, fit_cumulative_logit
from ordersieve.llm.toxicity import (
    drop_toxic,
    fit_severity,
    fit_severity_from_flags,
    score_severity,
)
from ordersieve.sources.literals import create_dataframe
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
)

WORDS_BY_GRADE = [[], ["grumpf"], ["blärgh"], ["zorkk"]]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, n % 4 if n % 8 < 4 else 0) for n in range(320)]
    texts = [(n, generate_words(n, 30) + WORDS_BY_GRADE[grade]) for n, grade in labels]
    unusable_labels = [(None, 3), (4, None), (12, -1), (1, 1), (9_999, 2)]
    return fit_severity(
        make_documents_df(spark, texts),
        create_dataframe(spark, labels + unusable_labels, "doc_id long, grade int"),
    )


def test_cumulative_logit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    features = rng.poisson(0.5, (20_000, 4))
    weights = np.array([2.0, 0.7, 0, 1.2])
    thresholds = np.array([1, 2.5, 4])
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows, columns = np.nonzero(features)
    fitted_params = fit_cumulative_logit(
        SparseCooMatrix(rows, columns, features[rows, columns], features.shape), grades
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.12
    )


def test_expected_severity_matches_grades_of_unseen_texts(spark, model):
    texts = [
        (grade, generate_words(f"new{grade}", 40) + words)
        for grade, words in enumerate(WORDS_BY_GRADE)
    ]
    predictions = sorted(
        score_severity(make_documents_df(spark, texts), model).collect()
    )
    assert [(row.grade, row.toxic) for row in predictions] == [
        (0, False),
        (1, True),
        (2, True),
        (3, True),
    ]
    assert [row.expected_severity for row in predictions] == pytest.approx(
        [0, 1, 2, 3], abs=0.3
    )


def test_drops_only_toxic_documents_regardless_of_word_position_or_case(spark, model):
    toxic_rows = [
        (100, [*generate_words(1, 50_000), "“BLÄRGH”!!"]),
        (None, "so—zorkk—there"),
    ]
    documents_df = make_documents_df(spark, make_edge_case_rows() + toxic_rows)
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.schema == documents_df.schema
    assert sorted(
        map(repr, map(tuple, filtered_df.select("doc_id", "text").collect()))
    ) == sorted(map(repr, make_edge_case_rows()))


@pytest.mark.parametrize("flags", [[], [(0, 0), (1, None)]])
def test_severity_is_zero_without_toxic_training_examples(spark, flags):
    documents_df = make_documents_df(spark, [(0, "some text"), (1, None)])
    fitted_model = fit_severity_from_flags(
        documents_df, create_dataframe(spark, flags, "doc_id long, toxic int")
    )
    assert [
        row.expected_severity
        for row in score_severity(documents_df, fitted_model).collect()
    ] == [0, 0]
    assert score_severity(make_documents_df(spark, []), fitted_model).isEmpty()


def test_predicts_held_out_labels(spark, medium_dir):
    labels = read_table_rows(medium_dir, "labels", "doc_id", "toxic")
    random.Random(1).shuffle(labels)
    held_out = dict(labels[:800])
    documents_df = read_corpus_table(spark, medium_dir, "documents")
    fitted_model = fit_severity_from_flags(
        documents_df, create_dataframe(spark, labels[800:], "doc_id long, toxic int")
    )
    flagged_ids = {
        row.doc_id
        for row in score_severity(documents_df, fitted_model).filter("toxic").collect()
    } & held_out.keys()
    toxic_ids = {doc_id for doc_id, is_toxic in held_out.items() if is_toxic}
    assert len(fitted_model.thresholds) == 3 and np.all(
        np.diff(fitted_model.thresholds) > 0
    )
    assert len(flagged_ids & toxic_ids) >= 0.9 * len(toxic_ids)
    assert len(flagged_ids - toxic_ids) <= 0.005 * len(held_out)
