"""Removal of lines that repeat or nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. Words are ordered by how rare they are in the whole
corpus, and two similar lines must have two neighbours in this order in common among
their first few: only lines that meet there are compared. Single words would bring
together many more lines, and ever more as the corpus grows. Words that occur once in
the corpus cannot meet and are left out. A sketch of 128 bits
holds the parity of a line's words: two lines differ in at least as many words as
their sketches in bits, which settles most comparisons without the words.

Equal lines are settled by one small row each, and lines of so few words that any
other word makes them unlike need nothing more. The rest are first compared with the
likeliest of the earlier lines they meet, by their sketches. That settles groups of
near copies without comparing the words of all their members with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.similar import few
from spokewise.llm.storage import discard, stored
from spokewise.llm.words import as_signed, joined_texts, mix, placed_words

_TABLE_BITS = 24
_CHUNK = 1 << 15
_LINES = 1 << 14  # lines handled at a time
_HASH_BITS = 44
_FLUSH = 1 << 22
_REACH = 512  # earlier lines of one key that a line is compared with at first
_SHARES = 4  # parts of the keys that are shuffled one after the other, to bound the disk they take


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """A table of word frequencies by hash: 0 for at most one occurrence in the corpus, then powers of two.

    The table has a fixed size. In a corpus with more words than it has places,
    words share places, which costs comparisons but changes no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([*held, np.empty(0, np.int32)]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(n)], ["bucket", "n"])

        for batch in batches:
            for _, _, text in joined_texts(batch.column(0)):
                held.append(_bucket(placed_words(text, fold_case=True)[0]).astype(np.int32))
                size += len(held[-1])
                if size > _FLUSH:
                    yield flush()
                    size = 0
        yield flush()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            at, level = batch.column(0).to_numpy(), np.log2(batch.column(1).to_numpy()).astype(np.uint8)
            order = np.argsort(at // _CHUNK, kind="stable")
            numbers, first = np.unique((at // _CHUNK)[order], return_index=True)
            for number, own in zip(numbers.tolist(), np.split(order, first[1:]), strict=True):
                chunks.setdefault(number, np.zeros(_CHUNK, np.uint8))[at[own] % _CHUNK] = level[own]
        yield pa.RecordBatch.from_arrays([pa.array(list(chunks), pa.int32()), pa.array([c.tobytes() for c in chunks.values()], pa.binary())], ["chunk", "levels"])

    counts = docs.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).where("n > 1")
    table = np.zeros(1 << _TABLE_BITS, np.uint8)
    for row in counts.repartition(8, F.floor(F.col("bucket") / _CHUNK)).mapInArrow(pack, "chunk int, levels binary").toLocalIterator():
        table[row.chunk * _CHUNK : (row.chunk + 1) * _CHUNK] = np.frombuffer(row.levels, np.uint8)
    return table


def line_sets(text: str | None, rarity: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The word sets of a text's lines: line numbers, set sizes, and the words of all sets, rarest first.

    Sets of up to a few thousand lines come at a time; lines without words are left out.
    """
    words, places = placed_words(text, fold_case=True)
    if not len(words):
        return
    breaks = np.flatnonzero(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8) == 10)
    lines = np.searchsorted(breaks, places)
    tokens = (rarity[_bucket(words)].astype(np.uint64) << np.uint64(_HASH_BITS)) | (mix(words, 14) >> np.uint64(64 - _HASH_BITS))
    for low in range(0, int(lines[-1]) + 1, _LINES):
        a, b = np.searchsorted(lines, [low, low + _LINES])
        if a == b:
            continue
        keys = np.sort(((lines[a:b] - low).astype(np.uint64) << np.uint64(50)) | tokens[a:b])
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        numbers, sizes = np.unique(keys >> np.uint64(50), return_counts=True)
        yield numbers.astype(np.int64) + low, sizes, keys & np.uint64((1 << 50) - 1)


def parity(tokens: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit halves of each set's sketch: every word flips one bit of the 128."""
    place = mix(tokens, 16) >> np.uint64(57)
    bit = np.uint64(1) << (place & np.uint64(63))
    return [as_signed(np.bitwise_xor.reduceat(np.where(place >> np.uint64(6) == half, bit, np.uint64(0)), first)) for half in (0, 1)]


@dataclass(frozen=True)
class LineIds:
    """Lines as single numbers in order of doc_id, then line: cheap to compare and to combine before a shuffle."""

    lines: int
    wide: bool

    @classmethod
    def of(cls, lines: DataFrame) -> LineIds:
        last, low, high = lines.agg(F.max("line"), F.min("doc_id"), F.max("doc_id")).first()
        size = (last or 0) + 1
        return cls(size, max(abs(low or 0), abs(high or 0)) + 1 > 2**62 // size)

    def number(self) -> Column:
        doc = F.col("doc_id").cast("decimal(38,0)") if self.wide else F.col("doc_id")
        return doc * F.lit(self.lines) + F.col("line")

    def split(self, name: str) -> list[Column]:
        line = F.pmod(F.col(name), F.lit(self.lines))
        return [((F.col(name) - line) / self.lines if self.wide else F.expr(f"({name} - pmod({name}, {self.lines})) div {self.lines}")).cast("long").alias("doc_id"), line.cast("long").alias("line")]


def _may_differ(size: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """Whether a set of ``size`` words can be similar to one that it does not equal."""
    return size * 100 >= (size + 1) * percent


def meeting_keys(tokens: np.ndarray, at: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """What lines meet by: a key for every word and whether it is needed. ``at`` is a word's place in its own set.

    With a words of its own and b that the other has more, a set misses at most 2a + b of
    the other's pairs of neighbours, so one of its first 2a + b + 1 pairs is in both sets.
    Words that occur once in the corpus come first and are among the a, but part only one
    pair each, which is no key: every one of them leaves one pair less to look at.
    Below 75 % similar sets may have no such pair; there the words themselves are keys.
    """
    own = np.repeat(sizes, sizes)
    if percent < 75:
        return tokens, (at < own - (own * percent + 99) // 100 + 1) & (tokens >> np.uint64(_HASH_BITS) > 0)
    after = np.append(tokens[1:], np.uint64(0))
    single = np.add.reduceat(tokens >> np.uint64(_HASH_BITS) == 0, np.cumsum(sizes) - sizes, dtype=np.int64)
    first = (at < own * (100 - percent) * 2 // 100 + 1 - np.repeat(single, sizes)) & (at + 1 < own)
    return mix(tokens, 17) + mix(after, 18), first & (np.minimum(tokens, after) >> np.uint64(_HASH_BITS) > 0)


def _sketches_allow(percent: int) -> Column:
    """Whether the sketches of two lines, the columns of one ending in ``_2``, leave the similarity possible."""
    apart = F.bit_count(F.col("left").bitwiseXOR(F.col("left_2"))) + F.bit_count(F.col("right").bitwiseXOR(F.col("right_2")))
    return apart * (100 + percent) <= (F.col("size") + F.col("size_2")) * (100 - percent)


def _earlier(entries: DataFrame, percent: int) -> DataFrame:
    """The likeliest earlier line ``early`` of each line ``late``, for every key of ``entries`` where there is one.

    ``more`` tells that the line may be similar to others there too, or that the key
    has more lines than the ``_REACH`` before it. ``apart`` is small for similar lines.
    """
    kind = entries.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cut = None, False
        for batch in batches:
            old = held.num_rows if held else 0
            rows = pa.concat_batches([held, batch]) if held else batch
            if not rows.num_rows:
                continue
            key, size = rows.column("key").to_numpy(), rows.column("size").to_numpy()
            left, right = (rows.column(c).to_numpy().view(np.uint64) for c in ("left", "right"))
            ids, place = rows.column("id"), np.arange(len(key))
            line = np.append(0, np.cumsum(pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)))
            begin = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), place, 0))
            early, apart, more = np.full(len(key), -1), np.full(len(key), np.inf), (begin == 0) & cut
            late, step = place[old:][begin[old:] < place[old:]], 1
            while len(late):
                other = late - step
                bits = np.bitwise_count(left[late] ^ left[other]).astype(np.int64) + np.bitwise_count(right[late] ^ right[other])
                share = np.where(line[late] == line[other], np.inf, bits * (100 + percent) / ((size[late] + size[other]) * (100 - percent)))
                met = share <= 1
                at = late[met]
                more[at] |= early[at] >= 0
                nearer = share[met] < apart[at]
                early[at[nearer]], apart[at[nearer]] = other[met][nearer], share[met][nearer]
                more[late[share <= 0.5]] = True
                step += 1
                late = late[(share > 0.5) & (late - begin[late] >= step)]
                if step > _REACH:
                    more[late] = True
                    break
            found = place[old:][(early[old:] >= 0) | more[old:]]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(found)), ids.take(pa.array(early[found], mask=early[found] < 0)), pa.array(apart[found]), pa.array(more[found])], ["late", "early", "apart", "more"])
            first = max(int(begin[-1]), len(key) - _REACH)
            cut = first > begin[-1] or (cut and begin[-1] == 0)
            held = rows.slice(first)

    ordered = entries.repartition("key").sortWithinPartitions("key", "id")
    return ordered.mapInArrow(compare, f"late {kind}, early {kind}, apart double, more boolean")


def _matching(pairs: DataFrame, docs: DataFrame, rarity: Broadcast, percent: int, ids: LineIds) -> DataFrame:
    """The later lines of the pairs (early, late) whose sets reach the similarity."""
    pairs = stored(pairs)
    wanted = pairs.select(F.col("early").alias("id")).unionByName(pairs.select(F.col("late").alias("id"))).distinct()
    by_doc = stored(wanted.select(*ids.split("id")).groupBy("doc_id").agg(F.collect_list("line").alias("wanted")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rarity.value
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for rows, begins, text in joined_texts(batch.column(1)):
                lists = batch.column(2)[rows]
                wanted = lists.flatten().to_numpy() + np.repeat(begins, lists.value_lengths().to_numpy())
                for lines, sizes, tokens in line_sets(text, table):
                    use = np.isin(lines, wanted)
                    ends = np.concatenate([[0], np.cumsum(sizes[use])]).astype(np.int32)
                    words = pa.ListArray.from_arrays(pa.array(ends), pa.array(as_signed(tokens[np.repeat(use, sizes)])))
                    owner = np.searchsorted(begins, lines[use], "right") - 1
                    yield pa.RecordBatch.from_arrays([pa.array(docs[rows][owner]), pa.array(lines[use] - begins[owner]), words], ["doc_id", "line", "words"])

    words = stored(docs.join(few(by_doc, "wanted"), "doc_id").select("doc_id", "text", "wanted").mapInArrow(sets, "doc_id bigint, line bigint, words array<bigint>").select(ids.number().alias("id"), "words"))
    both = words.withColumnsRenamed({"id": "late", "words": "y"}).join(few(pairs), "late").join(words.withColumnsRenamed({"id": "early", "words": "x"}), "early")
    overlap = F.size(F.array_intersect("x", "y"))
    found = stored(both.where(overlap * 100 >= percent * (F.size("x") + F.size("y") - overlap)).select("late").distinct())
    discard(pairs, by_doc, words)
    return found


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, line)`` of every line similar to an earlier one, in order of doc_id, then line number from 0.

    Lines end at a line break; their words are runs of ``[^\\x20\\x09-\\x0D]`` with A-Z
    in lower case. Two lines are similar if the words they share are at least
    ``percent`` hundredths of all their distinct words. Lines of any length count;
    only those without words stay. Lines are judged on the input, whether or not the
    earlier one is removed too. Null and empty texts have no lines. doc_id is a key
    of ``docs``.
    """
    docs = docs.select("doc_id", "text")
    rarity = docs.sparkSession.sparkContext.broadcast(word_rarity(docs))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rarity.value
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for rows, begins, text in joined_texts(batch.column(1)):
                for lines, sizes, tokens in line_sets(text, table):
                    first = np.cumsum(sizes) - sizes
                    digest = mix(np.add.reduceat(mix(tokens, 15), first))
                    at = np.arange(len(tokens)) - np.repeat(first, sizes)
                    prefix = sizes - (sizes * percent + 99) // 100 + 1
                    use = (at < np.repeat(prefix, sizes)) & (tokens >> np.uint64(_HASH_BITS) > 0)
                    ok = np.logical_or.reduceat(use, first)
                    keys, use = meeting_keys(tokens, at, sizes, percent)
                    use &= np.repeat(ok & _may_differ(sizes, percent), sizes)
                    kept = np.add.reduceat(use, first, dtype=np.int64)
                    owner = np.searchsorted(begins, lines[ok], "right") - 1
                    ends = pa.array(np.concatenate([[0], np.cumsum(kept[ok])]).astype(np.int32))
                    columns = [docs[rows][owner], lines[ok] - begins[owner], sizes[ok].astype(np.int32), as_signed(digest[ok]), *(half[ok] for half in parity(tokens, first))]
                    lists = pa.ListArray.from_arrays(ends, pa.array(as_signed(keys[use])))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), lists], ["doc_id", "line", "size", "digest", "left", "right", "keys"])

    schema = "doc_id bigint, line bigint, size int, digest bigint, left bigint, right bigint, keys array<bigint>"
    lines = stored(docs.mapInArrow(profile, schema))
    ids = LineIds.of(lines)
    numbered = lines.select(ids.number().alias("id"), "size", "digest", "left", "right", "keys")
    again = stored(numbered.groupBy("digest", "size").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = numbered.join(few(again), ["digest", "size"], "left")
    repeats = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    copies = stored(marked.where(repeats).select("id"))
    entries = marked.where(~repeats).select("id", "size", "left", "right", F.explode("keys").alias("key"))

    # every line against the likeliest of the earlier lines it meets, a share of the keys at a time
    shares = [entries.where(F.pmod("key", F.lit(_SHARES)) == n) for n in range(_SHARES)]
    met = [stored(_earlier(share, percent)) for share in shares]
    nearest = stored(reduce(DataFrame.unionByName, met).groupBy("late").agg(F.min_by("early", "apart").alias("early"), (F.bool_or("more") | (F.min("early") < F.max("early"))).alias("more")))
    discard(*met)
    late = _matching(nearest.where("early is not null").select("early", "late"), docs, rarity, percent, ids)

    # lines that this does not settle, against all earlier lines they meet
    unsettled = stored(nearest.where("more").select(F.col("late").alias("id")).join(few(late.select(F.col("late").alias("id"))), "id", "left_anti"))
    left = stored(entries.join(few(unsettled), "id"))
    other = entries.select("key", F.col("id").alias("early"), *(F.col(c).alias(f"{c}_2") for c in ("size", "left", "right")))
    pairs = other.join(few(left), "key").where((F.col("early") < F.col("id")) & _sketches_allow(percent)).select("early", F.col("id").alias("late")).distinct()
    near = _matching(pairs, docs, rarity, percent, ids)
    discard(lines, again, nearest, unsettled, left)
    return copies.unionByName(late.unionByName(near).distinct().withColumnRenamed("late", "id")).select(*ids.split("id"))


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``docs`` with the given lines (doc_id, line) cut out of ``text``; every row and column stays.

    A column ``removed_lines`` counts them. Null texts stay null.
    """
    gone = few(stored(lines.groupBy("doc_id").agg(F.collect_set("line").alias("gone"))), "gone")
    joined = docs.join(gone, "doc_id", "left")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i.cast("long")))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.select(*(text.alias("text") if c == "text" else F.col(c) for c in docs.columns), F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))
