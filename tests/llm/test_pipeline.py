"""The stages of the corpus pipeline with missing and repeated ids. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from tessera.llm import jobs

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def text(seed, words=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeiourstln", k=pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    texts = [(1, text(1)), (1, text(1)), (1, text(2)), (2, text(1)), (None, text(3)), (None, text(3)), (None, text(4)), (5, text(4) + " "), (6, None), (7, ""), (None, " ")]
    return [(d, t, "en", None if d == 5 else "a", 0) for d, t in texts]


def frame(spark, rows):
    return spark.createDataFrame(rows, COLUMNS)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_equal_texts_stays(spark, rows):
    left = kept(pipeline.drop_exact_copies(spark, frame(spark, rows), ""))
    assert left == sorted([(1, text(1)), (1, text(2)), (None, text(3)), (5, text(4) + " "), (None, " ")], key=str)


def test_one_row_of_near_texts_stays(spark, rows):
    left = kept(pipeline.drop_near_copies(spark, frame(spark, rows), ""))
    assert sorted((t or "").strip() for _, t in left) == sorted(["", *map(text, (1, 2, 3, 4))])


def test_mix_keeps_to_rows(spark, rows):
    mixed = kept(pipeline.mix_sources(spark, frame(spark, rows), ""))
    given = kept(frame(spark, rows))
    assert set(mixed) <= set(given) and all(mixed.count(r) <= 2 * given.count(r) for r in mixed)
    assert any(d is None for d, _ in mixed)


def test_whole_run(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "token_ranks", lambda: {bytes([i]): i for i in range(256)})
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    for name, table in (("full", rows), ("empty", [])):
        frame(spark, table).write.parquet(str(tmp_path / name / "documents.parquet"))
        labels.write.parquet(str(tmp_path / name / "labels.parquet"))
        found = pipeline.run(spark, str(tmp_path / name))
        assert found.columns[0] == "doc_id" and (found.count() > 0) == bool(table)
