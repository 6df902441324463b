"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody labels every clean document, so the classifiers see two samples: confirmed
toxic texts, and texts drawn from the whole corpus, toxic ones among them. The
risk of a classifier that calls unlabelled text clean is corrected by the share of
toxic text (the class prior), and the corrected part is kept from turning negative,
which is where such a classifier would begin to learn its positive texts by heart.

A text's features are the words it holds and their first letters, so that inflected
forms of a word count together. Several classifiers, each with its own unlabelled
texts, are trained side by side on the executors; their mean is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import mix

BITS = 18
_PREFIXES = 3, 4, 5, 6, 8  # bytes
_BLOCK = 1 << 19

#: Bytes that words are made of: lower-case a-z and everything outside ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lower-case texts as bytes, about half a megabyte at a time: the rows in it, where each begins, and the bytes.

    Longer texts are cut at a space, so that memory does not follow their length.
    """
    rows, held, total = [], [], 0
    for row, text in enumerate(texts):
        data = (text.as_py() or "").lower().encode("utf-8", "surrogatepass")
        while data:
            cut = len(data)
            if total + cut > _BLOCK:
                cut = data.rfind(b" ", 0, _BLOCK - total) + 1 or (0 if total else _BLOCK)
            if cut:
                rows.append(row)
                held.append(data[:cut] + b" ")
                total += cut + 1
                data = data[cut:]
            if data or total >= _BLOCK:
                yield np.array(rows), np.cumsum([0, *map(len, held[:-1])]), np.frombuffer(b"".join(held), np.uint8)
                rows, held, total = [], [], 0
    if rows:
        yield np.array(rows), np.cumsum([0, *map(len, held[:-1])]), np.frombuffer(b"".join(held), np.uint8)


def word_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row and feature, block by block: words of up to 8 bytes, and beginnings of 3 to 8 bytes.

    A pair comes as often as the text holds it. Null and empty texts have none.
    """
    for rows, begins, data in _blocks(texts):
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = _LETTER[data]
        edges = np.diff(inside)
        starts, sizes = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - np.flatnonzero(edges == 1)
        owner = rows[np.searchsorted(begins, starts, "right") - 1]
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        packed, parts = np.zeros(len(starts), np.uint64), []
        for k in range(8):
            packed |= np.where(sizes > k, padded[starts + k], 0).astype(np.uint64) << np.uint64(8 * k)
            if k + 1 in _PREFIXES:
                at = sizes > k
                parts.append((owner[at], mix(packed[at], k + 1)))
        whole = sizes <= 8
        parts.append((owner[whole], mix(packed[whole])))
        yield np.concatenate([o for o, _ in parts]), (np.concatenate([h for _, h in parts]) >> np.uint64(64 - BITS)).astype(np.int64)


def _feature_lists(texts: pa.Array) -> pa.Array:
    """The distinct features of every text, as one list each."""
    pairs = [np.unique(owner << BITS | feature) for owner, feature in word_features(texts)]
    pairs = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)
    ends = np.searchsorted(pairs >> BITS, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs & (1 << BITS) - 1, pa.int32()))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_classifier(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, sparsity: float = 1e-4, steps: int = 400, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights per feature, and a constant, that minimise the non-negative positive-unlabelled risk.

    The risk is ``prior`` times the loss of toxic texts called clean, plus the loss of
    unlabelled texts called toxic less ``prior`` times that of toxic texts called
    toxic. When the second part is negative, a step leads back out of it. Only
    features that toxic texts have more often than others can get a weight, and
    ``sparsity`` keeps rare chance hits at 0.
    """
    size, counts = 1 << BITS, []
    for texts in (toxic, unlabelled):
        counts.append(np.bincount(np.concatenate(texts), minlength=size))
    telling = np.flatnonzero((counts[0] > 1) & (counts[0] / len(toxic) > 2 * (counts[1] + 1) / (len(unlabelled) + 1)))
    place = np.full(size, -1)
    place[telling] = np.arange(len(telling))
    rows, columns = [], []
    for texts in (toxic, unlabelled):
        found = place[np.concatenate(texts)]
        rows.append(np.repeat(np.arange(len(texts)), [len(t) for t in texts])[found >= 0])
        columns.append(found[found >= 0])
    weights, constant = np.zeros(len(telling)), 0.0
    seen, seen_constant = np.full(len(telling), 1e-12), 1e-12
    for _ in range(steps):
        z, u = (np.bincount(r, weights[c], len(t)) + constant for r, c, t in zip(rows, columns, (toxic, unlabelled), strict=True))
        clean_part = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, z).mean()
        of_unlabelled, of_toxic = _sigmoid(u) / len(u), -prior * _sigmoid(z) / len(z)
        if clean_part >= 0:
            of_toxic = of_toxic - prior * _sigmoid(-z) / len(z)
        else:
            of_unlabelled, of_toxic = -of_unlabelled, -of_toxic
        slope = sum(np.bincount(c, g[r], len(telling)) for r, c, g in zip(rows, columns, (of_toxic, of_unlabelled), strict=True))
        slope_constant = of_toxic.sum() + of_unlabelled.sum()
        seen, seen_constant = seen + slope**2, seen_constant + slope_constant**2
        pace = rate / np.sqrt(seen)
        weights = weights - pace * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace * sparsity, 0)
        constant -= rate / np.sqrt(seen_constant) * slope_constant
    full = np.zeros(size, np.float32)
    full[telling] = weights
    return full, float(constant)


@dataclass
class ToxicityModel:
    """One row of weights and one constant per classifier. Without classifiers every score is 0."""

    weights: np.ndarray
    constants: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """From 0 to 1 per text, by the classifiers' mean before it is squeezed into that range."""
        if not len(self.constants):
            return np.zeros(len(texts))
        mean = self.weights.mean(0)
        held = [np.empty(0, np.int64)]
        for owner, feature in word_features(texts):
            tells = mean[feature] != 0
            held.append(np.unique(owner[tells] << BITS | feature[tells]))
        pairs = np.unique(np.concatenate(held))
        return _sigmoid(np.bincount(pairs >> BITS, mean[pairs & (1 << BITS) - 1], len(texts)) + self.constants.mean())


def _place(seed: str) -> Column:
    """A number from 0 to 1 that follows from doc_id."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000


def train_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None, classifiers: int = 3, max_toxic: int = 4000, max_unlabelled: int = 4000) -> ToxicityModel:
    """Learns from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) confirms as toxic.

    ``prior`` is the share of toxic texts in ``docs``; by default that of label 1 among
    the labels 0 and 1, which serve for nothing else. Give it where only toxic texts
    are labelled. Each classifier sees about ``max_toxic`` confirmed texts and
    ``max_unlabelled`` others of its own, all whole and picked by a hash of doc_id.

    Null labels teach nothing, a doc_id with several labels is toxic if one of them
    says so, and null texts count as empty. Without confirmed texts the model has no
    classifiers.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    toxic, total = known.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    if not toxic:
        return ToxicityModel(np.empty((0, 1 << BITS), np.float32), np.empty(0))
    prior = toxic / total if prior is None else prior
    confirmed = known.where((F.col("toxic") == 1) & (_place("toxic") < max_toxic / toxic)).select("doc_id")
    every = F.array(*[F.lit(i) for i in range(classifiers)])
    from_toxic = docs.join(F.broadcast(confirmed), "doc_id", "left_semi").select(F.lit(True).alias("toxic"), every.alias("to"), "text")
    share = classifiers * max_unlabelled / docs.count()
    own = F.array(F.pmod(F.xxhash64("doc_id", F.lit("classifier")), F.lit(classifiers)).cast("int"))
    drawn = docs.where(_place("unlabelled") < share).select(F.lit(False).alias("toxic"), (own if share < 1 else every).alias("to"), "text")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _feature_lists(batch.column(2))], ["toxic", "to", "features"])

    def fit(key: tuple, group: pa.Table) -> pa.Table:
        lists = group.column("features").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        texts = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        is_toxic = group.column("toxic").to_pylist()
        weights, constant = fit_classifier([t for t, x in zip(texts, is_toxic, strict=True) if x], [t for t, x in zip(texts, is_toxic, strict=True) if not x], prior)
        return pa.table({"classifier": pa.array([key[0].as_py()], pa.int32()), "constant": [constant], "weights": pa.array([weights.tobytes()], pa.binary())})

    rows = from_toxic.unionByName(drawn).mapInArrow(featurize, "toxic boolean, to array<int>, features array<int>")
    found = rows.select("toxic", "features", F.explode("to").alias("classifier")).groupBy("classifier").applyInArrow(fit, "classifier int, constant double, weights binary").orderBy("classifier").collect()
    return ToxicityModel(np.stack([np.frombuffer(r.weights, np.float32) for r in found]), np.array([r.constant for r in found]))


def score_texts(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = (), limit: float = 0.7) -> DataFrame:
    """``(doc_id, <keep>, score, predicted)`` for every whole text of ``docs``; 1 is predicted from ``limit`` on.

    Null and empty texts get the score of a text without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(0))
            made = [pa.array(scores, pa.float64()), pa.array((scores >= limit).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], ["doc_id", *keep, "score", "predicted"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in ("doc_id", *keep))
    return docs.select("text", "doc_id", *keep).mapInArrow(run, f"{kinds}score double, predicted int")
