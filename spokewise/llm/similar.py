"""Exact near-duplicate join of documents on word shingles, by partitioned sets.

The universe of shingles is hashed into segments. Two sets that are similar enough
differ in fewer shingles than there are segments, so they agree on a whole segment:
equal segments of sets of like size are the only candidates. Where blank segments
would agree by chance, there are some more segments than that, or neighbouring
ones are merged and matched with one shingle left out; what is cheapest is worked
out for each size band from the number of documents in it.

Linked documents form groups, and a group of many near copies must not be compared
pair by pair. Each document is compared first with one hub of its segments, then
with the most typical document there. Only documents that are still in different
groups, and whose shared shingles leave a link possible, are compared one by one.
Every comparison is exact, and no link between different groups is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.components import components
from spokewise.llm.storage import discard, stored
from spokewise.llm.words import as_signed, gram_hashes, mix, word_hashes

_GROWTH = 1.5
_SMALL_ROWS = 1_000_000  # ids broadcast at most: 16 MB
_PAIR_COST = 50.0  # comparing two sets, in units of one signature


@dataclass(frozen=True)
class SizeBand:
    """Sets of ``low`` to ``high`` shingles: how many segments, and how many pairs of them are merged."""

    low: int
    high: int
    segments: int
    merged: int


def most_different(size: int, high: int, percent: int) -> int:
    """How many shingles at most a set and a similar one of up to ``high`` shingles do not share."""
    return (size + min(high, 100 * size // percent)) * (100 - percent) // (100 + percent)


def _cost(high: int, segments: int, spare: int, merged: bool, rows: int) -> float:
    """The expected work for one set: its signatures, and the sets it meets only because both have blank segments."""
    width = 2 if merged else 1
    mean, places = high * width / segments, segments / width
    blank = math.exp(-mean) * (1 + mean if merged else 1)
    often = places * blank
    emitted = math.erfc((spare / width - 0.5 - often) / math.sqrt(2 * often + 1e-9)) / 2
    return places * (1 + mean if merged else 1) + _PAIR_COST * places * (blank * emitted) ** 2 * rows / 2


def allocate(percent: int, counts: dict[int, int], largest: int = 1 << 40) -> list[SizeBand]:
    """The cheapest allocation for every size band; ``counts`` has documents by their rough size's power of two.

    Segments beyond the number of possible differences make similar sets agree on
    several, so that blank ones seldom need to be looked at.
    """
    bands, low = [], 1
    while low <= largest:
        high = max(low, int(low * _GROWTH) - 1)
        differ, rows = most_different(high, high, percent), counts.get(int(math.log2(high)), 0)
        spares = {1, 2, 3, 4} | {1 + differ * k // 50 for k in range(8)}
        _, spare, merged = min((_cost(high, differ + s, s, m, rows), s, m) for s in spares for m in (False, True))
        bands.append(SizeBand(low, high, differ + spare, (differ + spare) // 2 if merged else 0))
        low = high + 1
    return bands


def shingles_of(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct shingles of a text: all its words as one if they are fewer than ``size``."""
    words = word_hashes(text, fold_case=True)
    return np.unique(gram_hashes(words, min(size, len(words)), 8)) if len(words) else words


def signatures(shingles: np.ndarray, band: SizeBand, number: int, percent: int) -> np.ndarray:
    """What a set is found by in one size band.

    Similar sets agree on at least as many segments as exceed their differences. A set
    with fewer blank segments than that agrees on one with shingles, and needs no
    signatures of blank ones. A merged segment counts twice, and as blank if leaving
    out one shingle can empty it.
    """
    values = mix(shingles, 9)
    segment = (mix(shingles, 10) >> np.uint64(20)) % np.uint64(band.segments)
    segment = np.where(segment < 2 * band.merged, segment // 2, segment - band.merged).astype(np.int64)
    sums = np.zeros(band.segments - band.merged, np.uint64)
    np.add.at(sums, segment, values)
    held = np.bincount(segment, minlength=len(sums))
    blank = 2 * np.count_nonzero(held[: band.merged] <= 1) + np.count_nonzero(held[band.merged :] == 0)
    all_needed = blank >= band.segments - most_different(len(shingles), band.high, percent)
    place = mix(np.arange(len(sums), dtype=np.uint64) + np.uint64(number << 40), 11)
    whole = mix(sums + place)[all_needed | (held > 0)]
    if not band.merged:
        return whole
    loose = (segment < band.merged) & (all_needed | (held[segment] > 1))
    return np.unique(np.concatenate([whole, mix(sums[segment[loose]] - values[loose] + place[segment[loose]])]))


def bands_of(size: int, lows: np.ndarray, percent: int) -> range:
    """The bands that a set of ``size`` shingles is indexed in: its own, and those of similar larger sets."""
    return range(int(np.searchsorted(lows, size, "right")) - 1, int(np.searchsorted(lows, 100 * size // percent, "right")))


def few(rows: DataFrame, lists: str | None = None) -> DataFrame:
    """Broadcasts a table of ids if it is small; else the join shuffles.

    If the column ``lists`` holds arrays of ids, each of those counts as a row too.
    """
    size = rows.agg(F.sum(F.size(lists) + F.lit(1).cast("long"))).first()[0] or 0 if lists else rows.count()
    return F.broadcast(rows) if size <= _SMALL_ROWS else rows


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")).join(few(stored(pairs)), "a")
    both = first.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    return both.select("a", "b", "x", "y").mapInArrow(verify, "a bigint, b bigint")


def _with_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of segments where documents of more than one group meet."""
    roots = few(components(links))
    found = members.join(roots.select(F.col("id").alias("doc_id"), "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    mixed = found.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("signature")
    return stored(found.join(mixed, "signature"))


def _differences(spokes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """What tells each document of ``spokes`` (doc_id, hub) from its hub: the shingles that only one of both has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, found, linked = batch.slice(at, 500), [], []
                for x, y in zip(part.column(2), part.column(3), strict=True):
                    x, y = x.values.to_numpy(), y.values.to_numpy()
                    found.append(np.setxor1d(x, y, assume_unique=True))
                    linked.append(len(found[-1]) * (100 + percent) <= (len(x) + len(y)) * (100 - percent))
                ends = pa.array(np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32))
                columns = [pc.list_value_length(part.column(2)), pa.array(linked, pa.bool_()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found)))]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *columns], ["hub", "doc_id", "size", "linked", "unlike"])

    own = sets.join(few(stored(spokes)), "doc_id").select("hub", "doc_id", F.col("shingles").alias("x"))
    both = own.join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("y")), "hub")
    return both.select("hub", "doc_id", "x", "y").mapInArrow(compare, "hub bigint, doc_id bigint, size int, linked boolean, unlike array<bigint>")


def _pairs_by_difference(unlike: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of documents around one hub that may be linked and would join two groups.

    Two similar documents of which one is not similar to the hub differ from it in
    some of the same shingles. So only documents that share such a difference meet,
    and the places it takes among their differences, rarest first, bound how many
    they can share: near copies with changes of their own never form pairs.
    """
    roots = few(components(links)).withColumnRenamed("id", "doc_id")
    found = unlike.join(roots, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    mixed = found.groupBy("hub").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("hub")
    found = stored(found.join(few(stored(mixed)), "hub").select("hub", "doc_id", "root", "size", F.size("unlike").alias("differ"), "unlike"))
    single = found.select("hub", "doc_id", "root", "size", "differ", F.explode("unlike").alias("shingle"))
    often = single.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("n > 1")
    ordered = single.join(often, ["hub", "shingle"]).groupBy("hub", "doc_id", "root", "size", "differ").agg(F.array_sort(F.collect_list(F.struct("n", "shingle", (F.col("low") < F.col("high")).alias("mixed")))).alias("met"))
    placed = ordered.select("hub", "doc_id", "root", "size", "differ", F.size("met").alias("n_met"), F.posexplode("met").alias("at", "one")).where("one.mixed")
    placed = stored(placed.select("hub", "one.shingle", "doc_id", "root", "size", "differ", (F.col("n_met") - F.col("at")).alias("rest")))
    other = placed.select("hub", "shingle", *(F.col(c).alias(f"{c}_2") for c in ("doc_id", "root", "size", "differ", "rest")))
    needed = (F.col("differ") + F.col("differ_2")) * (100 + percent) - (F.col("size") + F.col("size_2")) * (100 - percent)
    able = (F.col("root") != F.col("root_2")) & (F.col("doc_id") < F.col("doc_id_2")) & (F.least("rest", "rest_2") * 2 * (100 + percent) >= needed)
    return placed.join(other, ["hub", "shingle"]).where(able).select(F.col("doc_id").alias("a"), F.col("doc_id_2").alias("b")).distinct()


def _shared_shingles(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, shared)``: how many shingles of a document occur in another of ``docs`` too."""
    inside = sets.join(few(docs), "doc_id").select("doc_id", F.explode("shingles").alias("shingle"))
    once = inside.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
    return once.groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone"))


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word shingles.

    Two rows of ``docs`` (doc_id, text) are linked if the intersection of their
    shingle sets is at least ``percent`` hundredths of the union. Words are runs of
    ``[^\\x20\\x09-\\x0D]`` with A-Z in lower case; a text with fewer words than a
    shingle is one shingle. Returns one row per document: ``(doc_id, n_shingles,
    component_id)``, the smallest doc_id that links lead to. Null, empty and blank
    texts have no shingles and are linked with nothing. Other columns are left out.
    """
    docs = docs.select("doc_id", "text")
    rough = F.floor(F.log2(F.greatest(F.length("text") / 6, F.lit(1.0)))).cast("int")
    bands = allocate(percent, {r["size"]: r["n"] for r in docs.where("text is not null").groupBy(rough.alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()})
    lows = np.array([b.low for b in bands])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(at, 1000), []
                for text in part.column(1):
                    found = shingles_of(text.as_py(), shingle_size)
                    own = [signatures(found, bands[k], k, percent) for k in bands_of(len(found), lows, percent)] if len(found) else []
                    digest = [int(mix(found, seed).sum(dtype=np.uint64).astype(np.int64)) for seed in (12, 13)]
                    rows.append((len(found), *digest, as_signed(np.concatenate(own)) if own else np.empty(0, np.int64)))
                size, first, second, lists = zip(*rows, strict=True)
                ends = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32))
                columns = [pa.array(size, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(lists)))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_shingles", "first", "second", "signatures"])

    profiles = stored(docs.mapInArrow(profile, "doc_id bigint, n_shingles bigint, first bigint, second bigint, signatures array<bigint>"))
    key = ["n_shingles", "first", "second"]
    classes = stored(profiles.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id")))
    distinct = profiles.join(few(stored(classes.select(F.col("class_id").alias("doc_id")))), "doc_id")
    signed = distinct.select("doc_id", F.explode("signatures").alias("signature"))
    buckets = signed.groupBy("signature").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").drop("last")
    members = stored(signed.join(buckets, "signature"))

    def explode_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = [as_signed(shingles_of(t.as_py(), shingle_size)) for t in part.column(1)]
                ends = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(lists)))], ["doc_id", "shingles"])

    met = few(stored(members.select("doc_id").distinct()))
    sizes = stored(profiles.drop("signatures"))
    discard(profiles)
    sets = stored(docs.join(met, "doc_id").mapInArrow(explode_sets, "doc_id bigint, shingles array<bigint>"))

    # every document against the hub that most of its segments have
    most = lambda hub: F.max_by(hub, F.struct("n", -F.col(hub)))
    by_hub = members.where("doc_id <> hub").groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("n"))
    links = stored(_similar(by_hub.groupBy(F.col("doc_id").alias("a")).agg(most("hub").alias("b")), sets, percent))

    # those still apart, against the document there with the fewest shingles of its own
    apart = _with_groups(members.select("doc_id", "signature"), links)
    alone = _shared_shingles(sets, stored(apart.select("doc_id").distinct()))
    own = sizes.select("doc_id", "n_shingles").join(few(stored(apart.select("doc_id").distinct())), "doc_id")
    facts = stored(own.join(alone, "doc_id", "left").select("doc_id", "n_shingles", (F.col("n_shingles") - F.coalesce("alone", F.lit(0))).alias("shared")).where(F.col("shared") * 100 >= F.col("n_shingles") * percent))
    able = stored(apart.join(few(facts), "doc_id"))
    typical = able.groupBy("signature").agg(F.min_by("doc_id", F.struct(F.col("n_shingles") - F.col("shared"), "doc_id")).alias("hub"))
    by_hub = able.join(typical, "signature").where("doc_id <> hub").groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("n"))
    links = stored(links.unionByName(_similar(by_hub.groupBy(F.col("doc_id").alias("a")).agg(most("hub").alias("b")), sets, percent)))

    # the rest by what tells them from the most typical document of their segments
    apart = _with_groups(able.select("doc_id", "signature", "n_shingles", "shared"), links)
    typical = apart.groupBy("signature").agg(F.min_by("doc_id", F.struct(F.col("n_shingles") - F.col("shared"), "doc_id")).alias("hub"))
    spokes = apart.join(typical, "signature").where("doc_id <> hub").select("doc_id", "hub").distinct()
    unlike = stored(_differences(spokes, sets, percent))
    links = stored(links.unionByName(unlike.where("linked").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))))
    links = links.unionByName(_similar(_pairs_by_difference(unlike, links, percent), sets, percent))

    links = stored(links)
    discard(sets, members, able, unlike)
    roots = components(links).select(F.col("id").alias("class_id"), "root")
    groups = classes.join(roots, "class_id", "left").select(*key, F.coalesce("root", "class_id").alias("component_id"))
    return sizes.join(groups, key, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
