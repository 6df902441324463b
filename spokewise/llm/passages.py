"""Removal of passages that an earlier document already has.

A passage is a window of consecutive words. Every window has an anchor: the smallest
hash among its short word runs, which depends on the window's words alone, so equal
windows have equal anchors wherever they stand. Neighbouring windows mostly share
one, which turns a document into a few stretches per hundred words.

Stretches are compared first. One that an earlier document has word for word is
settled at once, so copies cost one row per stretch. Single windows are compared
only where stretches with the same anchor differ, that is at the edges of shared
passages and around edits. No step gathers the rows of one passage: minima combine
before the shuffle, and joins on a common passage can be split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.storage import discard, stored
from spokewise.llm.words import as_signed, gram_hashes, mix, word_hashes

_RUN = 8
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The smallest run hash inside every window."""
    low, size, width = gram_hashes(words, _RUN, 3), window - _RUN + 1, 1
    while width * 2 <= size:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = size - width
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def _stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, content hash, first window, windows."""
    if len(words) < window:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    anchors = _window_anchors(words, window)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(np.concatenate([first, [len(anchors)]]))
    powers = np.cumprod(np.full(len(words), _STEP), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words, 4) * powers, dtype=np.uint64)])
    content = sums[first + count + window - 1] - sums[first]
    # the same words further on have larger powers: bring each stretch to the start
    inverse = np.cumprod(np.full(len(words), np.uint64(pow(int(_STEP), -1, 2**64))), dtype=np.uint64)
    return anchors[first], mix(content * inverse[first] + count.astype(np.uint64), 5), first, count


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, start, stop)``: words of windows that also start in a document with a smaller doc_id.

    Words are runs of ``[^\\x20\\x09-\\x0D]``, taken as they are; positions count from
    0 and ``stop`` is not included. Spans may overlap. Texts shorter than a window,
    null ones included, have none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [_stretches(word_hashes(t.as_py()), window) for t in part.column(1)]
                ids = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                anchor, content, first, count = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(as_signed(anchor)), pa.array(as_signed(content)), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["doc_id", "anchor", "content", "first", "count"],
                )

    texts = docs.select("doc_id", "text")
    stretches = stored(texts.mapInArrow(cut, "doc_id bigint, anchor bigint, content bigint, first int, count int"))
    shared = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("content") < F.max("content")).alias("differ")).where("n > 1").drop("n")
    repeated = stored(stretches.join(shared, "anchor"))
    earliest = repeated.groupBy("anchor", "content").agg(F.min("doc_id").alias("earliest"))
    discard(stretches)
    compared = stored(repeated.join(earliest, ["anchor", "content"]).drop("anchor", "content"))
    discard(repeated)
    settled = compared.where("earliest < doc_id").select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("count") + window - 1).alias("stop"))
    unsettled = compared.where("earliest = doc_id and differ").groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("at"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, at in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                words = word_hashes(text.as_py())
                starts = np.concatenate([np.arange(x["first"], x["first"] + x["count"]) for x in at])
                hashes = gram_hashes(words, window, 6)[starts]
                check = gram_hashes(words, window, 7)[starts]
                columns = [pa.array(np.full(len(starts), doc)), pa.array(as_signed(hashes)), pa.array(as_signed(check)), pa.array(starts.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "hash", "check", "start"])

    single = stored(texts.join(unsettled, "doc_id").mapInArrow(windows, "doc_id bigint, hash bigint, check bigint, start int"))
    earliest = single.groupBy("hash", "check").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")).where("earliest < latest").drop("latest")
    late = single.join(earliest, ["hash", "check"]).where("earliest < doc_id")
    return settled.unionByName(late.select("doc_id", "start", (F.col("start") + window).alias("stop")))


def remove_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the words in ``spans`` (doc_id, start, stop).

    Returns ``(doc_id, n_words, n_removed, kept_text)``, the kept words joined by
    one space. Null and empty texts keep ''. doc_id is a key of ``docs``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, sizes, removed, kept = batch.slice(at, 500), [], [], []
                for text, spans in zip(part.column(1), part.column(2), strict=True):
                    words = (text.as_py() or "").encode().split()
                    if spans.is_valid:
                        depth = np.zeros(len(words) + 1, np.int64)
                        edges = spans.values
                        np.add.at(depth, edges.field(0).to_numpy(), 1)
                        np.add.at(depth, edges.field(1).to_numpy(), -1)
                        stay = np.flatnonzero(np.cumsum(depth)[:-1] == 0).tolist()
                        left = [words[i] for i in stay]
                    else:
                        left = words
                    sizes.append(len(words))
                    removed.append(len(words) - len(left))
                    kept.append(b" ".join(left))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.select("doc_id", "text").join(by_doc, "doc_id", "left").mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
