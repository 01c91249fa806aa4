"""End-to-end pipeline tests on a synthetic corpus with one type of defect per stage."""

import hashlib

import pytest

import corpus_pipeline
from ordersieve.llm.corpus import SCHEMAS, read_corpus_table, get_tokenizer_path
from ordersieve.llm.queries import PIECE_MODEL_FILE
from ordersieve.llm.secret_scan import REDACTION
from ordersieve.llm.unigram import decode_ids, load_codec
from ordersieve.sources.literals import create_dataframe
from tests.compare import assert_rows_equal
from tests.llm.corpora import replace_words, generate_words

# A fake password for testing redaction.
PASSWORD = hashlib.md5(b"made up").hexdigest()[:18]


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(**tables):
        for name, schema in SCHEMAS.items():
            create_dataframe(spark, tables.get(name, []), schema).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write


def test_applies_every_stage_despite_executor_loss(
    spark, write_corpus, monkeypatch, losses
):
    clean = {n: " ".join(generate_words(n, 120)) for n in range(60)} | {
        60: None,
        61: "",
        None: "without an id",
    }
    clean[62] = " ".join(generate_words("long", 40_000))
    item_words = generate_words("item", 24)
    schemas = []
    dirty = {
        100 + n: [*generate_words(100 + n, 80), "zorkk", "grumpf"] for n in range(20)
    }
    dirty |= {
        200: generate_words(1, 120),
        201: replace_words(generate_words(2, 120), [60]),
        300: generate_words(300, 90) + item_words,
    }
    texts = (
        clean
        | {n: " ".join(words) for n, words in dirty.items()}
        | {400: f"use password={PASSWORD} today"}
    )
    rows = [(n, text, "en", "web", len(text or "")) for n, text in texts.items()]
    data_dir = write_corpus(
        documents=[*rows, rows[3], (4, clean[4], None, None, None)],
        labels=[(n, 1, int(n >= 100)) for n in [*range(40), *range(100, 112)]],
        benchmark=[(1, " ".join(item_words))],
    )
    stage = corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda docs, name: schemas.append(docs.dtypes) or stage(docs, name),
    )

    result = corpus_pipeline.run(spark, data_dir)

    expected = [(n, text or "") for n, text in clean.items()] + [
        (400, f"use password={REDACTION} today")
    ]
    assert_rows_equal(
        result.select(
            "doc_id",
            decode_ids("ids", load_codec(get_tokenizer_path(PIECE_MODEL_FILE))),
        ),
        expected,
    )
    assert schemas[:-1] == [read_corpus_table(spark, data_dir, "documents").dtypes] * 4
    assert losses


def test_empty_corpus_returns_no_rows(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus()).collect() == []
