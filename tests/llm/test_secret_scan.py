"""Tests for secret detection and redaction. All credentials are fake, with values derived from hashes of plain words."""

import base64
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ordersieve.llm.corpus import read_corpus_table
from ordersieve.llm.forest import fit_forest
from ordersieve.llm.secret_examples import (
    DEFAULT_FINDING_COUNT,
    generate_synthetic_findings,
)
from ordersieve.llm.secret_scan import (
    REDACTION,
    find_secrets,
    fit_secret_filter,
    redact_secrets,
)
from ordersieve.sources.literals import create_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    read_table_rows,
)

HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_SECRET = base64.b64encode(
    hashlib.sha256(b"made up").digest(), b"Qz"
).decode()[:36]
PRIVATE_KEY_BLOCK = "\n".join(
    [
        "-----BEGIN {0}-----",
        ALPHANUMERIC_SECRET,
        ALPHANUMERIC_SECRET,
        "-----END {0}-----",
    ]
).format("RSA PRIVATE KEY")
# Each case is (prefix, secret, suffix).
LEAK_CASES = [
    ('café 🛒 token = "', HEX_SECRET, '" and more'),
    ("log in with password=", HEX_SECRET[:18], " today"),
    ('SHOUTED!! TOKEN = "', HEX_SECRET.upper(), '"!! YES!!'),
    ("left in a chat: ", f"ghp_{ALPHANUMERIC_SECRET}", "."),
    ("mysql://root:", f"{ALPHANUMERIC_SECRET[:9]}!7", "@db.internal/shop"),
    (f"commit {HEX_SECRET} sets SERVICE_2_SECRET_KEY=", ALPHANUMERIC_SECRET, ""),
    ("", PRIVATE_KEY_BLOCK, "\nthe end"),
    (" ".join(generate_words(1, 40_000)) + " api_key: ", ALPHANUMERIC_SECRET, ""),
]
HARMLESS_TEXTS = [
    f"fixed in commit {HEX_SECRET}, sha256: {HEX_SECRET}",
    'token = "YOUR_TOKEN_HERE" or password=xxxxxxxxxxxx or password: required',
    "card 4068516892505468, host mail3.example.com, address 124.243.215.198",
    "request 123e4567-e89b-12d3-a456-426614174000 to userAccountManager42",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_filter(generate_synthetic_findings(spark))


def test_sql_forest_learns_xor(spark):
    points = [
        ([float(x), float(y)], (x < 3) != (y < 7)) for x in range(10) for y in range(10)
    ] * 5
    training_df = create_dataframe(
        spark, points, "features array<double>, label boolean"
    )
    assert (
        training_df.filter(
            f"({fit_forest(training_df).vote_share('features')} >= 0.5) != label"
        ).count()
        <= 10
    )
    with pytest.raises(ValueError, match="labelled example"):
        fit_forest(training_df.limit(0))


def test_locates_secrets_and_rejects_false_positives(spark, forest):
    leaks = [(100 + n, "".join(parts)) for n, parts in enumerate(LEAK_CASES)]
    rows = (
        make_edge_case_rows()
        + leaks
        + leaks[:2]
        + [(None, leaks[0][1]), *enumerate(HARMLESS_TEXTS, 200)]
    )
    findings = find_secrets(
        make_documents_df(spark, rows, source=None), forest, path="source"
    ).collect()
    expected = {
        (100 + n, len(prefix), len(secret))
        for n, (prefix, secret, _) in enumerate(LEAK_CASES)
    } | {(None, 16, 40)}
    assert sorted((row[:3] for row in findings if row.is_secret), key=str) == sorted(
        expected, key=str
    )
    assert {row.doc_id for row in findings} >= {200, 201, 202, 203}


def test_redacts_only_secrets_without_python_udfs_or_shuffle(
    spark, forest, plan_of, tiny_dir
):
    clean_rows = make_edge_case_rows() + list(enumerate(HARMLESS_TEXTS, 200))
    documents_df = make_documents_df(
        spark, [*clean_rows, (300, "\n".join(map("".join, LEAK_CASES)))]
    )
    documents_df = documents_df.withColumn("n_chars", F.lit(-1))
    redacted_df = redact_secrets(documents_df, forest, "source")
    expected_text = "\n".join(
        prefix + REDACTION + suffix for prefix, _, suffix in LEAK_CASES
    )
    assert redacted_df.dtypes == documents_df.dtypes
    expected = [(*row, -1, "theirs") for row in clean_rows] + [
        (300, expected_text, len(expected_text), "theirs")
    ]
    assert_rows_equal(
        redacted_df.select("doc_id", "text", "n_chars", "votes"), expected
    )
    plan = plan_of(
        redact_secrets(
            read_corpus_table(spark, tiny_dir, "documents"), forest, "source"
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_fully_redacts_keys_without_digits_and_quoted_values_with_punctuation(
    spark, forest
):
    # These keys and passwords are fake test data.
    leaks = [
        (
            "left in a chat ",
            "AKIA" + re.sub(r"\d", "", ALPHANUMERIC_SECRET).upper()[:16],
            " yesterday",
        ),
        ("see ", "ghp_" + re.sub(r"\d", "", ALPHANUMERIC_SECRET), "."),
        ('password="', "Xk29&fjq81Lm", '"'),
        *[
            (
                "password = '",
                f"{ALPHANUMERIC_SECRET[:10]}{delimiter}{ALPHANUMERIC_SECRET[10:18]}",
                "', next",
            )
            for delimiter in ',;&():=" '
        ],
        (
            '{"api_key": "',
            f'{ALPHANUMERIC_SECRET[:10]}\\"{ALPHANUMERIC_SECRET[10:18]}',
            '", "port": 80}',
        ),
        ('link="mysql://root:', f"{ALPHANUMERIC_SECRET[:9]}!7", '@db.internal/shop"'),
        ('credentials="user=me;password=', HEX_SECRET[:18], ';port=80"'),
        ('secret: "ask the admin for ', f"ghp_{ALPHANUMERIC_SECRET}", ' please"'),
    ]
    documents_df = make_documents_df(spark, enumerate(map("".join, leaks)))
    expected = [
        (n, prefix + REDACTION + suffix) for n, (prefix, _, suffix) in enumerate(leaks)
    ]
    assert_rows_equal(
        redact_secrets(documents_df, forest, "source").select("doc_id", "text"),
        expected,
    )


def test_empty_input_returns_no_findings(spark, forest):
    empty_df = make_documents_df(spark, [])
    assert (
        find_secrets(empty_df, forest, "source").collect()
        == redact_secrets(empty_df, forest, "source").collect()
        == []
    )


def test_classifies_held_out_findings_accurately(spark, forest):
    held_out = generate_synthetic_findings(spark, DEFAULT_FINDING_COUNT + 1_000).tail(
        1_000
    )
    rows = [
        (n, row.path, row.before + row.value + row.after)
        for n, row in enumerate(held_out)
    ]
    secrets_df = find_secrets(
        create_dataframe(spark, rows, "doc_id long, path string, text string"), forest
    ).filter("is_secret")
    assert (
        len(
            {row.doc_id for row in secrets_df.collect()}
            ^ {n for n, row in enumerate(held_out) if row.is_secret}
        )
        <= 30
    )


def test_flags_only_token_assignments_in_corpus(spark, forest, small_dir):
    texts = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, match.start(1))
        for doc_id, text in texts
        for match in re.finditer(r'(?i)token = "(\w{40})"', text)
    ]
    findings_df = find_secrets(
        read_corpus_table(spark, small_dir, "documents"), forest, "source"
    )
    assert expected
    assert_rows_equal(
        findings_df.filter("is_secret").select("doc_id", "start"), expected
    )
