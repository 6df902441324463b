"""Language identification with character language models.

One interpolated Kneser-Ney model of character n-grams per language is trained on
labelled texts. All models share one set of sorted hash arrays, so a text is
looked up once for every language: its n-grams are sorted, counted and found by
binary search. The language with the lowest cross-entropy per character wins. A
text whose best cross-entropy lies above what its language's training texts of
such length show is marked as not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from spokewise.llm.words import mix

UNKNOWN = "und"
ORDER = 5
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")  # vowel signs and accents belong to their letters
_LETTER = regex.compile(r"\p{L}")
_NOT_ASCII_LETTERS = re.compile(r"[^A-Za-z]+")
_DISCOUNT = 0.75
_ALPHABET = 2000.0  # letters that an unseen one is shared among
_BLOCK = 1 << 20


def letters_of(text: str | None) -> str:
    """The text's letters in lower case, with one space for each run of anything else; '' without letters."""
    text = text or ""
    plain = (_NOT_ASCII_LETTERS if text.isascii() else _NOT_LETTERS).sub(" ", text).strip()
    return f" {plain.lower()} " if plain and _LETTER.search(plain) else ""


def gram_codes(plain: str, order: int) -> np.ndarray:
    """One 64-bit code for every run of ``order`` characters."""
    chars = np.frombuffer(plain.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(chars) < order:
        return np.empty(0, np.uint64)
    if order <= 3:  # 21 bits each: the code is the text
        size = len(chars) - order + 1
        return sum((chars[i : i + size] << np.uint64(21 * i) for i in range(order)), np.zeros(size, np.uint64)) + np.uint64(order)
    size = len(chars) - order + 1
    total = np.zeros(size, np.uint64)
    for i in range(order):
        total = total * np.uint64(0x100000001B3) + chars[i : i + size]
    return mix(total, order)


def _counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes and how often each occurs."""
    codes = np.sort(codes)
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.empty(0, int)
    return codes[starts], np.diff(np.concatenate([starts, [len(codes)]]))


@dataclass
class LanguageModels:
    """The models of all languages as sorted arrays.

    ``codes[k]`` holds the n-grams of length k+1 seen in any language, sorted;
    ``costs[k]`` their cost (negative log probability) in each language.
    ``backoffs[k]`` holds, for each context of that length, what a language adds
    when the character after it was not seen there.
    """

    languages: list[str]
    codes: list[np.ndarray]
    costs: list[np.ndarray]
    backoffs: list[np.ndarray]
    limits: np.ndarray | None = None

    def costs_of(self, text: str | None) -> tuple[np.ndarray | None, int]:
        """Mean cost per character in each language, and the number of characters; None and 0 without letters."""
        plain = letters_of(text)
        if not plain:
            return None, 0
        total, count = np.zeros(len(self.languages)), 0
        for at in range(0, len(plain), _BLOCK):
            chunk = plain[max(0, at - ORDER + 1) : at + _BLOCK]
            cost, n = self._chunk_cost(chunk)
            total, count = total + cost, count + n
        return total / count, count

    def _chunk_cost(self, plain: str) -> tuple[np.ndarray, int]:
        order = min(ORDER, len(plain))
        codes, counts = _counted(gram_codes(plain, order))
        number, total = int(counts.sum()), np.zeros(len(self.languages))
        at = np.minimum(np.searchsorted(self.codes[order - 1], codes), len(self.codes[order - 1]) - 1)
        seen = self.codes[order - 1][at] == codes
        total += counts[seen] @ self.costs[order - 1][at[seen]]
        if not seen.all():
            missing = np.isin(full := gram_codes(plain, order), codes[~seen])
            total += self._lower_cost(plain, np.flatnonzero(missing), order, len(full))
        return total, number

    def _lower_cost(self, plain: str, starts: np.ndarray, order: int, size: int) -> np.ndarray:
        """The cost of characters whose longest n-gram no language has seen."""
        total = np.zeros(len(self.languages))
        while order > 1 and len(starts):
            contexts = gram_codes(plain, order - 1)
            table = self.codes[order - 2]
            before = contexts[starts]
            at = np.minimum(np.searchsorted(table, before), len(table) - 1)
            known = table[at] == before
            total += self.backoffs[order - 2][at[known]].sum(axis=0)
            starts, order = starts + 1, order - 1
            grams = contexts[starts]
            at = np.minimum(np.searchsorted(table, grams), len(table) - 1)
            seen = table[at] == grams
            total += self.costs[order - 1][at[seen]].sum(axis=0)
            starts = starts[~seen]
        return total + len(starts) * np.log(_ALPHABET) * 2


def _kneser_ney(counts: list[dict[str, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]], languages: list[str]) -> LanguageModels:
    """Interpolated probabilities of every n-gram in every language, from counts by order.

    ``counts[k][language]``: codes, counts, and the codes of each n-gram's context
    and of the n-gram without its first character.
    """
    codes = [np.unique(np.concatenate([level[x][0] for x in languages])) for level in counts]
    shape = [(len(c), len(languages)) for c in codes]
    costs, backoffs = [np.zeros(s, np.float32) for s in shape], [np.zeros(s, np.float32) for s in shape]
    shorter: list[np.ndarray] = [np.zeros(0, int)] * len(codes)
    before: list[np.ndarray] = [np.zeros(0, int)] * len(codes)
    for k in range(1, len(codes)):
        shorter[k], before[k] = np.zeros(len(codes[k]), int), np.zeros(len(codes[k]), int)
        for x in languages:
            own, _, contexts, tails = counts[k][x]
            at = np.searchsorted(codes[k], own)
            before[k][at], shorter[k][at] = np.searchsorted(codes[k - 1], contexts), np.searchsorted(codes[k - 1], tails)
    for j, x in enumerate(languages):
        lower = None
        for k in range(len(codes)):
            weight = np.zeros(len(codes[k]))
            if k == len(codes) - 1:
                weight[np.searchsorted(codes[k], counts[k][x][0])] = counts[k][x][1]
            else:  # how many different characters it follows
                tails = np.searchsorted(codes[k], counts[k + 1][x][3])
                np.add.at(weight, tails, 1.0)
            if k == 0:
                total = weight.sum() + 1.0
                probability = (np.maximum(weight - _DISCOUNT, 0) + (_DISCOUNT * (weight > 0).sum() + 1.0) / _ALPHABET) / total
            else:
                total, kinds = np.zeros(len(codes[k - 1])), np.zeros(len(codes[k - 1]))
                np.add.at(total, before[k], weight)
                np.add.at(kinds, before[k], weight > 0)
                left = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
                probability = np.maximum(weight - _DISCOUNT, 0) / np.maximum(total[before[k]], 1) + left[before[k]] * lower[shorter[k]]
                backoffs[k - 1][:, j] = -np.log(left)
            costs[k][:, j] = -np.log(probability)
            lower = probability
    return LanguageModels(languages, codes, costs, backoffs)


def _length_class(characters: int | np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(characters, 1)), 9).astype(int)


def train_languages(labelled: DataFrame, texts_per_language: int = 1500, tolerance: float = 1.5) -> LanguageModels:
    """Fits the models on labelled rows (doc_id, text, lang).

    Rows with null lang, or without letters, teach nothing. About
    ``texts_per_language`` texts of each language, picked by a hash of doc_id, are
    used whole: this bounds the model and the work of fitting it. One in five of
    them is kept aside to calibrate rejection: a text is accepted while its cost
    per character is at most ``tolerance`` times the highest cost seen for texts
    of its language and length. Without a usable row there are no models, and
    nothing can be told apart or rejected.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    share = {r.lang: min(1.0, texts_per_language / r.n) for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not share:
        return LanguageModels([], [], [], [])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    rate = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col("lang")]
    picked = labelled.where(place < rate).withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], list[np.ndarray]] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                plain = letters_of(text)
                for k in range(1, ORDER + 1):
                    codes = gram_codes(plain, k)
                    if len(codes):
                        around = gram_codes(plain, k - 1) if k > 1 else np.zeros(len(codes) + 1, np.uint64)
                        held.setdefault((lang, k), []).append(np.stack([codes, around[:-1], around[1:]]))
        for (lang, k), parts in held.items():
            codes, before, after = np.concatenate(parts, axis=1)
            found, first, times = np.unique(codes, return_index=True, return_counts=True)
            columns = [pa.array([lang] * len(found)), pa.array(np.full(len(found), k, np.int32)), *(pa.array(x.view(np.int64)) for x in (found, before[first], after[first])), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "code", "context", "tail", "n"])

    counted = (
        picked.where("not aside").select("text", "lang").mapInArrow(count, "lang string, size int, code bigint, context bigint, tail bigint, n bigint")
        .groupBy("lang", "size", "code").agg(F.first("context").alias("context"), F.first("tail").alias("tail"), F.sum("n").alias("n"))
        .where("size < 4 or n > 1")
        .toArrow()
    )
    lang = np.array(counted.column("lang").to_pylist(), object)
    size, n = counted.column("size").to_numpy(), counted.column("n").to_numpy()
    code, context, tail = (counted.column(c).to_numpy().view(np.uint64) for c in ("code", "context", "tail"))
    languages = sorted(set(lang[size == 1].tolist()))
    if not languages:
        return LanguageModels([], [], [], [])
    levels = []
    for k in range(1, ORDER + 1):
        level = {}
        for x in languages:
            at = np.flatnonzero((size == k) & (lang == x))
            if k > 1:  # keep n-grams whose parts were kept too
                lower = np.sort(levels[-1][x][0])
                at = at[np.isin(context[at], lower) & np.isin(tail[at], lower)]
            level[x] = code[at], n[at], context[at], tail[at]
        levels.append(level)
    models = _kneser_ney(levels, languages)
    models.limits = np.zeros((len(languages), 10))
    aside = predict_languages(picked.where("aside").select("doc_id", "text", "lang"), models, keep=("lang",)).where("lang_pred = lang")
    worst = aside.groupBy("lang", F.least(F.floor(F.log2(F.greatest("characters", F.lit(1)))), F.lit(9)).alias("size")).agg(F.max("cost").alias("cost"))
    for row in worst.collect():
        models.limits[languages.index(row.lang), int(row.size)] = row.cost * tolerance
    # shorter texts vary more: a class takes at least the limit of every longer one
    models.limits = np.maximum.accumulate(models.limits[:, ::-1], axis=1)[:, ::-1]
    models.limits[models.limits == 0] = np.inf
    return models


def predict_languages(docs: DataFrame, models: LanguageModels, keep: tuple[str, ...] = ()) -> DataFrame:
    """The language of every whole text of ``docs`` (doc_id, text).

    Returns ``(doc_id, <keep>, lang_pred, score, cost, characters, accepted)``.
    ``score`` is the winner's share of the likelihood per word-length run of
    characters, from 0 to 1; ``cost`` its cross-entropy per character in nats.
    Null texts and texts without letters give ``und``, score 0 and are not
    accepted. Without models all others give ``und`` too, but are accepted. Equal costs go to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            names, scores, costs, sizes, accepted = [], [], [], [], []
            for text in batch.column(1):
                cost, size = models.costs_of(text.as_py()) if models.languages else (None, len(letters_of(text.as_py())))
                if cost is None and size:
                    found = UNKNOWN, 0.0, None, size, True
                elif cost is None:
                    found = UNKNOWN, 0.0, None, 0, False
                else:
                    best = int(cost.argmin())
                    score = 1.0 / np.exp(np.clip((cost[best] - cost) * min(size, 20), -700, 0)).sum()
                    limit = np.inf if models.limits is None else models.limits[best, _length_class(size)]
                    found = models.languages[best], float(score), float(cost[best]), size, bool(cost[best] <= limit) if limit else True
                for column, value in zip((names, scores, costs, sizes, accepted), found, strict=True):
                    column.append(value)
            made = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(costs, pa.float64()), pa.array(sizes, pa.int64()), pa.array(accepted, pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], *made], [*out_names])

    out_names = ["doc_id", *keep, "lang_pred", "score", "cost", "characters", "accepted"]
    made = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("cost", DoubleType()), StructField("characters", LongType()), StructField("accepted", BooleanType())]
    kinds = StructType([docs.schema["doc_id"], *(docs.schema[c] for c in keep), *made])
    return docs.select("doc_id", "text", *keep).mapInArrow(run, kinds)
