"""Licence scans with a positional index of rare words, in DataFrame functions only.

Each licence notice is a template: its words in order, and the key phrase that must
stand word for word. The corpus says how rare each licence word is. A file is looked
up by the rarest word of each template's key phrase; where that word stands fixes
where the whole notice would begin, and the other words are checked from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: every ASCII character but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice: its label, the words that must stand together, and the words that usually follow them."""

    label: str
    phrase: str
    more: str = ""
    base: bool = False

    @property
    def key(self) -> list[str]:
        return self.phrase.split()

    @property
    def words(self) -> list[str]:
        return f"{self.phrase} {self.more}".split()


TEMPLATES = (
    LicenseTemplate("gpl", "gnu general public license", base=True),
    LicenseTemplate("apache", "apache license", base=True),
    LicenseTemplate("cc-by", "cc by", base=True),
    LicenseTemplate("mit", "mit license", base=True),
    LicenseTemplate("gpl-3.0", "gnu general public license version 3"),
    LicenseTemplate("apache-2.0", "apache license version 2 0"),
    LicenseTemplate("cc-by-nc-4.0", "cc by nc 4 0"),
    LicenseTemplate("cc-by-sa-4.0", "cc by sa 4 0"),
    LicenseTemplate("mit-text", "permission is hereby granted free of charge", "to any person obtaining a copy of this software"),
    LicenseTemplate("bsd-text", "redistribution and use in source and binary forms", "with or without modification are permitted"),
    LicenseTemplate("mozilla", "mozilla public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)


def words_of(text: Column) -> Column:
    """The words of a text in lower case; null counts as empty."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def license_word_counts(docs: DataFrame, templates: tuple[LicenseTemplate, ...] = TEMPLATES) -> dict[str, int]:
    """In how many documents each word of the key phrases occurs: one row per licence word."""
    known = sorted({w for t in templates for w in t.key})
    found = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), F.lit(known))).alias("word"))
    return dict.fromkeys(known, 0) | {r.word: r["n"] for r in found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def scan_licenses(docs: DataFrame, templates: tuple[LicenseTemplate, ...] = TEMPLATES) -> DataFrame:
    """The licence notices in every whole text of ``docs`` (doc_id, text).

    Returns ``(doc_id, n_words, found)``; ``found`` is an array of ``struct<label,
    base, at, score>`` with one entry per place: ``at`` is the key phrase's first
    word, from 0, and ``score`` the share of the notice's words that stand where
    the template has them. Null and empty texts have no words and nothing found;
    repeated rows are scanned each; other columns are left out.
    """
    counts = license_word_counts(docs, templates)
    anchors = {t: min(range(len(t.key)), key=lambda i, t=t: (counts[t.key[i]], i)) for t in templates}
    rare = sorted({t.key[i] for t, i in anchors.items()})
    words = F.col("words")
    spots = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda s: s["word"].isin(rare))
    looked_up = (
        docs.select("doc_id", words_of(F.col("text")).alias("words"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("spots", F.when(F.arrays_overlap(words, F.lit(rare)), spots))
    )

    def places(template: LicenseTemplate) -> Column:
        offset, key, whole = anchors[template], template.key, template.words
        start = lambda s: s["at"] - offset
        stands = lambda s: (s["word"] == key[offset]) & (start(s) >= 0) & (F.slice(words, F.greatest(start(s) + 1, F.lit(1)), len(key)) == F.lit(key))
        score = lambda s: sum(((F.get(words, start(s) + i).eqNullSafe(w)).cast("double") for i, w in enumerate(whole)), F.lit(0.0)) / len(whole)
        return F.transform(
            F.filter("spots", stands),
            lambda s: F.struct(F.lit(template.label).alias("label"), F.lit(template.base).alias("base"), start(s).cast("long").alias("at"), score(s).alias("score")),
        )

    nothing = F.expr("cast(array() as array<struct<label: string, base: boolean, at: bigint, score: double>>)")
    found = F.when(F.col("spots").isNotNull(), F.concat(*map(places, templates))).otherwise(nothing)
    return looked_up.select("doc_id", "n_words", found.alias("found"))


def summarize_licenses(scanned: DataFrame) -> DataFrame:
    """One row per document: counts, first and last place of the base phrases, and labels.

    ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``;
    places are null where no base phrase stands; labels are distinct, sorted and
    joined by commas; ``score`` is the best notice's, else 0.
    """
    base = F.filter("found", lambda f: f["base"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda f: f["at"])).alias("first_word"),
        F.array_max(F.transform(base, lambda f: f["at"])).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["score"])), F.lit(0.0)).alias("score"),
    )
