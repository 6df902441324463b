"""Training-corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All but the last return the
columns of ``documents`` (doc_id, text, lang, source, n_chars). Null and blank
texts leave at the first stage. ``sf_dir`` holds the tables, ``labels`` among them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import bpe, language, lines, mixing, similar
from spokewise.llm.queries import TARGET_WEIGHTS, labelled_domains, table, tokenizer_definition
from spokewise.llm.storage import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as doc_id, text and ``row``, which holds all columns, so that no name clashes with those of a step."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))


def unpacked(rows: DataFrame) -> DataFrame:
    """The documents of packed rows, with the text that they have now and its length."""
    now = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*(now[c].alias(c) if c in now else F.col("row")[c].alias(c) for c in rows.schema["row"].dataType.names))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that no language model accepts; the rest stay as they are.

    If no document names its language, all that have a letter stay. An empty table stays empty.
    """
    found = language.predict_languages(packed(docs), language.train_languages(docs), keep=("row",))
    return found.where("accepted").select("row.*")


def one_row_per_document(docs: DataFrame) -> DataFrame:
    """One row per doc_id: of several, the one with the longest text, then the smallest text and other columns."""
    repeated = stored(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    rows = docs.select("doc_id", F.struct((-F.coalesce(F.length("text"), F.lit(0))).alias("shorter"), "text", others).alias("one"))
    kept = rows.join(similar.few(repeated), "doc_id").groupBy("doc_id").agg(F.min("one").alias("one")).select("one.text", "one.row.*")
    rest = docs.join(similar.few(repeated), "doc_id", "left_anti")
    return stored(rest.select(*docs.columns).unionByName(kept.select(*docs.columns)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out lines that an earlier line nearly equals; documents with nothing left go.

    Of rows with one doc_id, only the one that ``one_row_per_document`` names stays.
    """
    docs = one_row_per_document(docs)
    left = lines.remove_lines(packed(docs), lines.repeated_lines(docs))
    return unpacked(left.where(F.length(F.trim("text")) > 0))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies.

    Of rows with one doc_id, only the one that ``one_row_per_document`` names stays.
    """
    docs = one_row_per_document(docs)
    groups = similar.near_duplicates(docs)
    copies = stored(groups.where("component_id <> doc_id").select("doc_id"))
    return docs.join(similar.few(copies), "doc_id", "left_anti").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps good documents, and draws low and toxic ones down to their target weights.

    Low text that is too scarce for its weight stays whole and falls short of it.
    An empty table stays empty.
    """
    if docs.isEmpty():
        return docs
    model = mixing.train_domains(docs, labelled_domains(spark, sf_dir))
    rates = mixing.fit_rates(*mixing.domain_posteriors(docs, model), TARGET_WEIGHTS, in_full="good")
    return mixing.draw(packed(docs), rates.select("doc_id", "rate")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return bpe.encode_texts(docs, tokenizer_definition())


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("mixing", mix_domains),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
