"""One job per text operator: ``(spark, data_dir) -> DataFrame`` over whole tables.

Each job reads its table from ``data_dir``, runs the operator with production
settings and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import bpe, exact, language, licenses, lines, mixing, passages, similar, toxicity, whitening


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_definition(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the word-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from models trained on four fifths of the labelled ones.

    Documents whose ``crc32(doc_id) mod 5`` is 0 are held out of training, so the
    result also measures accuracy.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    models = language.train_languages(docs.where("not held_out"))
    found = language.predict_languages(docs, models, keep=("held_out",))
    return found.select("doc_id", "held_out", "lang_pred", "score", "cost", "accepted")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to."""
    definition = tokenizer_definition()
    return bpe.digest_tokens(bpe.encode_texts(table(spark, data_dir, "documents"), definition), definition)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact.exact_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document has."""
    docs = table(spark, data_dir, "documents")
    left = passages.remove_passages(docs, passages.repeated_passages(docs))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return licenses.summarize_licenses(licenses.scan_licenses(table(spark, data_dir, "documents")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: nine tenths of all 3-word shingles in common."""
    return similar.near_duplicates(table(spark, data_dir, "documents"), shingle_size=3, percent=90)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line nearly equals."""
    docs = table(spark, data_dir, "documents")
    return lines.remove_lines(docs.select("doc_id", "text"), lines.repeated_lines(docs))


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled documents as domains: toxic, low for poor quality, good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low").when(F.col("quality") == 1, "good")
    return table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))


#: The share of tokens that each domain should have in training.
TARGET_WEIGHTS = {"good": 0.9, "low": 0.1, "toxic": 0.0}


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use every document so that good, low and toxic text meet their target weights."""
    docs = table(spark, data_dir, "documents")
    model = mixing.train_domains(docs, labelled_domains(spark, data_dir))
    posteriors, domains = mixing.domain_posteriors(docs, model)
    rated = mixing.fit_rates(posteriors, domains, TARGET_WEIGHTS)
    return rated.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), *(F.col("posterior")[i].alias(d) for i, d in enumerate(domains)), "rate")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from confirmed toxic documents and unlabelled ones.

    Documents whose ``crc32(doc_id) mod 3`` is 1 are held out of training, so the
    result also measures accuracy.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    docs = docs.withColumn("held_out", F.coalesce("held_out", F.lit(False)))
    model = toxicity.train_toxicity(docs.where("not held_out"), table(spark, data_dir, "labels"))
    return toxicity.score_texts(docs, model, keep=("held_out",))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's first four principal components, scaled to unit variance."""
    vectors = whitening.whole_vectors(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))
