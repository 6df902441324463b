"""Document fingerprints by I-Match with randomised lexicons.

The lexicon keeps terms within a band of inverse document frequency: not so common
that every document has them, not so rare that one typing error makes a document
look new. A document's distinct terms in the lexicon are sorted and hashed, once
for each of several random subsets of the lexicon. Documents that agree on many
subsets share most of their characteristic terms.

Subsets thin out as documents grow, so that each picks about one term of a
document: the share of equal subsets then follows the overlap of the term sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import mix, word_hashes

_BUCKET_BITS = 18
_SUBSETS = 40
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _terms(text: str | None) -> np.ndarray:
    """The sorted distinct terms of a text, as hashes."""
    return np.unique(word_hashes((text or "").lower(), separators=_SEPARATORS))


def term_lexicon(docs: DataFrame, min_share: float = 0.002, max_share: float = 0.2) -> np.ndarray:
    """The terms found in between ``min_share`` and ``max_share`` of all documents, as a bitmap.

    Document frequencies are counted over every row by hash bucket. A document adds
    to as many buckets as it has distinct terms, so a bucket's rare terms stay a
    small constant share of the documents at any corpus size, below the band.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts[np.unique(_terms(text.as_py()) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)] += 1
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(counts[found])], ["bucket", "n"])

    total = docs.count()
    found = docs.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    kept = found.where(F.col("n").between(min_share * total, max_share * total)).select("bucket").toArrow()
    lexicon = np.zeros(1 << _BUCKET_BITS, bool)
    lexicon[kept.column("bucket").to_numpy()] = True
    return lexicon


def fingerprint_of(text: str | None, lexicon: np.ndarray) -> str:
    """``level:hashes`` of one text. Texts without a term in the band use all their terms; without terms: ''."""
    terms = _terms(text)
    kept = terms[lexicon[(terms >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)]]
    terms = kept if len(kept) else terms
    if not len(terms):
        return ""
    level = max(0, round(np.log2(len(terms))))
    picks = mix(terms[None, :] + np.arange(1, _SUBSETS + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15))
    values = mix(terms, 1)
    rows = []
    for bits in (level, level + 1):
        inside = (picks & np.uint64((1 << bits) - 1)) == 0
        sums = mix(np.where(inside, values, np.uint64(0)).sum(axis=1, dtype=np.uint64)) >> np.uint64(48)
        rows.append(np.where(inside.any(axis=1), np.maximum(sums, 1), 0).astype(">u2"))
    return f"{level}:{np.concatenate(rows).tobytes().hex()}"


def _likeness(a: str | None, b: str | None) -> float:
    if not a or not b:
        return 0.0
    (level_a, _, hex_a), (level_b, _, hex_b) = a.partition(":"), b.partition(":")
    if a == b:
        return 1.0
    first, second = np.frombuffer(bytes.fromhex(hex_a), ">u2"), np.frombuffer(bytes.fromhex(hex_b), ">u2")
    shift = int(level_b) - int(level_a)
    if abs(shift) > 1:
        return 0.0
    if shift:  # one level in common
        first, second = (first[_SUBSETS:], second[:_SUBSETS]) if shift > 0 else (first[:_SUBSETS], second[_SUBSETS:])
    used = (first > 0) | (second > 0)
    return float((first == second)[used].mean()) if used.any() else 0.0


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: the share of used subsets that agree. Null or empty: 0."""

    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([_likeness(i, j) for i, j in zip(x, y, strict=True)], dtype="float64")

    return compare(a, b)


def add_fingerprints(docs: DataFrame, lexicon: np.ndarray, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole text as column ``name``, replacing a column of that name.

    Equal texts have equal fingerprints. Null and empty texts have ''. All other
    columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(lexicon))

    @F.pandas_udf("string")
    def mark(texts: pd.Series) -> pd.Series:
        held = np.unpackbits(shared.value).astype(bool)
        return pd.Series([fingerprint_of(t, held) for t in texts], dtype="object")

    return docs.withColumn(name, mark(F.col(text_column)))
