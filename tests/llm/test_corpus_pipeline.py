"""Each stage of the corpus pipeline on small tables of made-up text with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, lang, size=40):
    """Made-up words; each language has letters of its own."""
    letters = {"aa": "abcde", "oo": "opqrs"}[lang]
    return " ".join("".join(rng.choice(letters) for _ in range(6)) for _ in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    rows = [(i, sentence(rng, lang), lang, f"s{i % 2}", 1) for i in range(80) for lang in ["ao"[i % 2] * 2]]
    copied = rows[4][1]
    rows += [(80, copied, None, None, None), (81, copied + " and", "aa", "s1", 1), (None, sentence(rng, "oo"), None, None, 1),
             (82, None, "aa", "s0", None), (83, "", None, "s0", 0), (84, "12 .. 3", "aa", None, 7), rows[7]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs):
    from tillroll.session import new_run_dir

    path = new_run_dir(spark, "test")
    leaked = docs.where("doc_id = 9").first().text
    spark.createDataFrame([(1, leaked), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda x: (x is None, x))


def test_languages_keep_whole_rows(spark, docs, folder):
    kept = pipeline.keep_known_languages(spark, docs, folder)
    assert kept.schema == docs.schema
    assert ids(kept) == sorted([*range(82), 7]) + [None]
    assert kept.exceptAll(docs).count() == 0


def test_one_of_similar_stays(spark, docs, folder):
    kept = pipeline.keep_one_of_similar(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([*range(80), 7, 82, 83, 84]) + [None]


def test_leaks_go(spark, docs, folder):
    kept = pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert ids(kept) == sorted([*({*range(85)} - {9}), 7]) + [None]


def test_stages_take_empty_tables(spark, docs, folder):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_run(spark, folder):
    tokens = pipeline.run(spark, folder)
    assert tokens.columns == ["doc_id", "tokens", "ends"]
    assert ids(tokens) == sorted([*({*range(80)} - {9}), 7]) + [None]
