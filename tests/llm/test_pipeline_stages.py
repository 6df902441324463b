"""The stages of the corpus pipeline on empty tables and on columns with names that steps use themselves."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spokewise.llm import language

CLASHING = ("score", "accepted", "whole_text", "row", "gone", "removed_lines", "times", "rate", "shorter", "n")


@pytest.fixture(scope="module")
def docs(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet").withColumns({c: F.lit(c) for c in CLASHING})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:4])
def test_stage_keeps_columns_and_empty_tables(spark, small, docs, name, stage):
    out = stage(spark, docs, small)
    assert out.columns == docs.columns and out.where(" and ".join(f"`{c}` = '{c}'" for c in CLASHING)).count() == out.count() > 0
    none = stage(spark, docs.limit(0), small)
    assert none.columns == docs.columns and none.count() == 0


def test_repeated_ids_leave_one_row(docs):
    twice = docs.limit(5).unionByName(docs.limit(5).withColumn("text", F.lit("short")))
    once = corpus_pipeline.one_row_per_document(twice)
    assert once.columns == docs.columns and once.count() == 5 and once.where("text = 'short'").count() == 0


def test_numbers_are_no_letters_and_vowel_signs_belong_to_words(spark):
    assert [language.letters_of(t) for t in ("½", "² Ⅷ", "_1", "́", None, "A-b2", "é½ß")] == ["", "", "", "", "", " a b ", " é ß "]
    assert language.letters_of("हिन्दी भाषा") == " हिन्दी भाषा "


def test_without_labels_texts_stay_unknown(spark):
    rows = spark.createDataFrame([(1, "some text", None), (2, "12", None), (3, None, "en")], "doc_id bigint, text string, lang string")
    got = language.predict_languages(rows, language.train_languages(rows)).collect()
    assert [(r.doc_id, r.lang_pred, r.score, r.accepted) for r in got] == [(1, "und", 0.0, True), (2, "und", 0.0, False), (3, "und", 0.0, False)]
