"""Tests for license detection on a synthetic source tree."""

import math
import re
import textwrap

import pytest
from pyspark.sql import DataFrameWriter

from ordersieve.llm.license_scan import UNRECOGNISED, scan_licenses
from ordersieve.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from ordersieve.sources.literals import create_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_words

LICENSE_TEXTS = dict(reversed(TEMPLATES))


def make_files_df(spark, rows):
    df = create_dataframe(
        spark,
        [(n or None, *row) for n, row in enumerate(rows)],
        "doc_id long, path string, text string",
    )
    return df.selectExpr(
        "*", *[f"'theirs' AS {name}" for name in CONFLICTING_COLUMN_NAMES]
    )


def make_source_with_header(license_text):
    lines = [
        "Copyright (c) 2031 Made-up Company. All rights reserved.",
        *textwrap.wrap(license_text, 66),
    ]
    return "".join(f" * {line}\n" for line in lines) + "int main() { return 0; }\n"


def test_detects_every_template_in_rewrapped_header(spark):
    files_df = make_files_df(
        spark,
        [
            (f"{spdx}/main.c", make_source_with_header(license_text))
            for spdx, license_text in TEMPLATES
        ],
    )
    assert_rows_equal(
        scan_licenses(files_df).select("path", "license"),
        [(f"{spdx}/main.c", spdx) for spdx, _ in TEMPLATES],
    )


def test_files_inherit_from_nearest_license_file(spark, no_broadcast):
    text_with_trailing_notice = (
        " ".join(generate_words(1, 50_000)) + ". Licensed under CC BY-NC 4.0."
    )
    mit = ("MIT", "directory", "app/LICENSE.md", False)
    gpl = ("GPL-3.0", "directory", "app/lib/COPYING", False)
    cases = [
        (
            "app/LICENSE.md",
            "Copyright 2031 Nobody\n" + LICENSE_TEXTS["MIT"],
            "MIT",
            "file",
            "app/LICENSE.md",
            False,
        ),
        (
            "app/lib/COPYING",
            LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "file",
            "app/lib/COPYING",
            False,
        ),
        (
            "app/own/LICENSE",
            "Ask us first.",
            UNRECOGNISED,
            "directory",
            "app/own/LICENSE",
            False,
        ),
        ("app/own/a.c", "", UNRECOGNISED, "directory", "app/own/LICENSE", False),
        ("app/a/b/c/deep.py", None, *mit),
        (
            "app/library/license.py",
            "He lost his driving license on the way to the market.",
            *mit,
        ),
        ("app/lib/x/util.c", "code", *gpl),
        ("./app\\lib//odd.c", "code", *gpl),
        (
            "app/story.txt",
            text_with_trailing_notice,
            "CC-BY-NC-4.0",
            "file",
            "app/story.txt",
            True,
        ),
        (
            "apple/notes.txt",
            "ALL RIGHTS RESERVED",
            ALL_RIGHTS_RESERVED,
            "file",
            "apple/notes.txt",
            False,
        ),
        ("top.txt", "text", None, None, None, False),
        (None, "text", None, None, None, False),
        *[("app/same.txt", text, *mit) for text in EDGE_CASE_TEXTS * 8],
    ]
    result_df = scan_licenses(make_files_df(spark, [row[:2] for row in cases])).drop(
        "doc_id", "cosine"
    )
    assert_rows_equal(result_df, [(row[0], *row[2:]) for row in cases])


def test_root_license_is_inherited_with_expected_cosine_similarity(spark):
    templates = [("A", "alpha license"), ("B", "beta license")]
    files_df = make_files_df(spark, [("LICENSE", "new alpha license"), ("a/b.c", "")])
    rare_idf_sq = math.log(3 / 1) ** 2
    common_idf_sq = math.log(3 / 2) ** 2
    cosine = round(
        math.sqrt(
            (2 * rare_idf_sq + common_idf_sq) / (4 * rare_idf_sq + common_idf_sq)
        ),
        6,
    )
    assert_rows_equal(
        scan_licenses(files_df, templates, min_cosine=cosine).select(
            "license", "cosine"
        ),
        [("A", cosine)] * 2,
    )


@pytest.mark.parametrize("rows", [[], [("a", "text")]])
def test_plans_have_no_python_udfs_or_cross_joins(spark, plan_of, monkeypatch, rows):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = scan_licenses(make_files_df(spark, rows))
    assert result_df.count() == len(rows)
    assert plans
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop",
        "".join(plans) + plan_of(result_df),
    )
