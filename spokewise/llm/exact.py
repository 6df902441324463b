"""Exact deduplication of texts that differ at most in white space.

Each text is reduced to a digest where it is read, so texts never move. A first
pass over the digests fills a Bloom filter that also remembers which of its bits
were set more than once; a digest whose bits were all set more than once may be
repeated. Only those digests are shuffled and compared exactly; the rest pass
straight through as their own groups.

The filter has a fixed largest size. On a corpus too large for it more digests
count as possibly repeated and are compared; results never depend on it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.sizing import materialize

_WHITE = bytes([9, 10, 11, 12, 13, 32])
_HASHES = 2
_CHUNK = 1 << 15


def text_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_chars, text_sha256)`` of every row: code points, and the digest without white space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                sizes.append(len(text))
                digests.append(hashlib.sha256(text.encode().translate(None, _WHITE)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], ["doc_id", "n_chars", "text_sha256"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, n_chars bigint, text_sha256 string")


def _positions(digests: pa.Array, bits: int) -> np.ndarray:
    """The filter positions of each digest: one row per digest."""
    words = np.array([[int(d[16 * i : 16 * i + 16], 16) for i in range(_HASHES)] for d in digests.to_pylist()], np.uint64)
    return (words.reshape(-1, _HASHES) & np.uint64(bits - 1)).astype(np.int64)


def repeated_bits(digests: DataFrame, bits: int) -> np.ndarray:
    """The filter after one pass: true for bits that at least two digests have set.

    Tasks count their own digests per bit (up to two), chunks of counts are added
    on the cluster, and only the finished filter of ``bits`` bits is returned.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_positions(b.column(0), bits).ravel() for b in batches if b.num_rows]
        if found:
            at, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.minimum(times, 2))], ["bit", "n"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            at = batch.column(0).to_numpy()
            for chunk in np.unique(at // _CHUNK).tolist():
                held = chunks.setdefault(chunk, np.zeros(_CHUNK, bool))
                held[at[at // _CHUNK == chunk] % _CHUNK] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(chunks), pa.int64()), pa.array([np.packbits(c).tobytes() for c in chunks.values()], pa.binary())], ["chunk", "bits"])

    counted = digests.select("text_sha256").mapInArrow(fill, "bit bigint, n bigint").groupBy("bit").agg(F.sum("n").alias("n"))
    packed = counted.where("n > 1").select("bit").mapInArrow(pack, "chunk bigint, bits binary")
    out = np.zeros(max(bits, _CHUNK), bool)
    for row in packed.toLocalIterator():
        out[row.chunk * _CHUNK : (row.chunk + 1) * _CHUNK] |= np.unpackbits(np.frombuffer(row.bits, np.uint8)).astype(bool)
    return out


def exact_duplicates(docs: DataFrame, max_filter_bits: int = 1 << 27) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), dropped ones too.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``. Texts are equal
    when identical after deleting every character of ``[\\x20\\x09-\\x0D]``; the row
    with the most code points stays, then the smallest doc_id. Null counts as
    empty, and all empty texts are one group. Other columns are left out. An
    empty table gives an empty result. ``max_filter_bits`` (a power of two)
    bounds the broadcast filter.
    """
    digests = materialize(text_digests(docs))
    bits = 1 << 15
    rows = digests.count()
    while bits < min(max_filter_bits, 16 * rows):
        bits *= 2
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(repeated_bits(digests, bits)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = shared.value
        for batch in batches:
            at = _positions(batch.column(2), bits)
            hit = ((packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1) if batch.num_rows else np.empty(0, bool)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hit, pa.bool_())], ["doc_id", "n_chars", "text_sha256", "maybe"])

    marked = materialize(digests.mapInArrow(mark, "doc_id bigint, n_chars bigint, text_sha256 string, maybe boolean"))
    alone = marked.where(~F.col("maybe")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    again = marked.where("maybe").select("doc_id", "n_chars", "text_sha256")
    best = again.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").alias("id"))).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    compared = again.join(best, "text_sha256").select(
        "doc_id", F.col("best.id").alias("keep_id"), "group_size", (F.col("doc_id") == F.col("best.id")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(compared)
