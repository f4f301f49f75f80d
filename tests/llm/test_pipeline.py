import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Made up for these tests; it opens nothing.
PASSWORD = "correct-horse-battery-staple"


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(3, 8))) for _ in range(words))


SHARED = prose(99, 55)
TEXTS = {
    1: prose(1), 2: prose(1).upper(), 3: None, 4: "", 5: "12 34 !!", 6: f"{prose(6)} {SHARED} {prose(7)}",
    8: f"{prose(8)} {SHARED} {prose(9)}", 10: f"{prose(10)} password = {PASSWORD} {prose(11)}", 12: prose(12, 9_000)}


@pytest.fixture(scope="module")
def docs(documents):
    """Texts of every kind, one row twice, and extra columns named like those the stages make."""
    rows = [*TEXTS.items(), (1, TEXTS[1])]
    return documents(rows).withColumns({c: F.lit("own") for c in ("id", "kept", "carried", "whole", "redacted", "component_id")})


def texts(found) -> dict:
    return {r.doc_id: r.text for r in found.collect()}


def test_texts_without_letters_go(spark, docs):
    found = pipeline.keep_known_languages(spark, docs, "")
    assert found.columns == docs.columns
    assert texts(found) == {i: t for i, t in TEXTS.items() if i not in (3, 4, 5)}


def test_texts_stay_where_no_language_is_given(spark, docs):
    found = pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert found.columns == docs.columns
    assert texts(found) == {i: t for i, t in TEXTS.items() if i not in (3, 4, 5)}


def test_one_of_each_group_of_copies_stays(spark, docs):
    found = pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    # Null and empty texts have the same fingerprint, so they form a group as well.
    assert texts(found) == {i: t for i, t in TEXTS.items() if i not in (2, 4)}


def test_rows_are_told_apart_by_id_and_text(spark, documents):
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (3, prose(3)), (3, prose(3)), (4, prose(4)), (4, prose(5))]
    found = pipeline.drop_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted({*rows} - {(2, prose(1))})


def test_a_missing_language_is_filled_in(spark, documents):
    rows = documents([(i, prose(i)) for i in range(40)])
    unknown = rows.withColumn("lang", F.when(F.col("doc_id") != 7, F.col("lang")))
    assert {r.lang for r in pipeline.keep_known_languages(spark, unknown, "").collect()} == {"en"}


def test_a_passage_stays_where_it_comes_first(spark, docs):
    found = pipeline.drop_repeated_passages(spark, docs.where("doc_id > 5"), "")
    assert found.columns == docs.columns
    assert texts(found) == {i: t for i, t in TEXTS.items() if i > 5} | {8: f"{prose(8)} {prose(9)}"}
    assert all(r.n_chars == len(r.text) and r.kept == r.carried == "own" for r in found.collect())


def test_secrets_are_marked(spark, docs):
    found = pipeline.redact_secrets(spark, docs.where("doc_id in (3, 4, 10)"), "")
    assert found.columns == docs.columns
    text = texts(found)[10]
    assert PASSWORD not in text and pipeline.SECRET_MARK in text
    assert text.startswith(prose(10)) and text.endswith(prose(11))


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_a_stage_takes_an_empty_table(spark, docs, name, stage):
    assert stage(spark, docs.limit(0), "").count() == 0


def test_run_packs_what_every_stage_kept(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {1, 6, 8, 10, 12}
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 4096
