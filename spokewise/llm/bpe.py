"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

The encoder walks each word once: an Aho-Corasick automaton over the vocabulary
gives every token found at each position, the longest is tried first, and a
table of compatible pairs says whether two neighbouring tokens can stand in the
output of the merge rules. An incompatible or dead-ended choice is undone
(backtracking), so the result equals applying the merges one by one, in time
linear in the word. Decoding gathers token texts through an offset table.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

_WORD_END = "</w>"
_END = "\0"
_INF = 1 << 40
_SUPPORTED = ["NFC", "Replace", "Lowercase"]


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class _Cache(dict):
    """Encodings of recent strings. When full, those not used since the last time go, so memory is bounded."""

    def __init__(self, encode, limit: int):
        self.encode, self.limit, self.older = encode, limit, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(piece) < 100:
            self[piece] = ids
        return ids


class TokenTable:
    """Texts of tokens in one byte string, found by offsets: ids to text without a loop."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) for t in texts], np.int64)
        self.blob = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])

    def gather(self, ids: np.ndarray, block: int = 1 << 17) -> Iterator[bytes]:
        """The texts of ``ids`` joined, in bounded pieces."""
        for at in range(0, len(ids), block):
            part = ids[at : at + block]
            starts = self.offsets[part]
            sizes = self.offsets[part + 1] - starts
            first = np.cumsum(sizes) - sizes
            yield self.blob[np.arange(int(sizes.sum())) + np.repeat(starts - first, sizes)].tobytes()


class BpeTokenizer:
    """A tokenizer read from the JSON text of a word-level BPE file.

    The file must normalise by NFC, white space and lower case, split by one
    pattern, map bytes to letters and mark word ends; anything else raises
    ``ValueError``.
    """

    _letters_whole = r"[\p{L}]+"

    def __init__(self, definition: str, cached_words: int = 250_000):
        spec = json.loads(definition)
        model, before = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if steps != _SUPPORTED or model["end_of_word_suffix"] != _WORD_END or spec["decoder"] or [b["type"] for b in before] != ["Split", "ByteLevel"]:
            raise ValueError("this tokenizer file's steps are not supported")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in spec["added_tokens"]):
            raise ValueError("added tokens with matching options are not supported")
        if self._letters_whole not in before[0]["pattern"]["Regex"]:
            raise ValueError("the split pattern must keep runs of letters whole")
        self.pattern = regex.compile(before[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.white, self.odd_white = regex.compile(r"\s+"), regex.compile("[\x1c-\x1f]")  # str.split() cuts at these too
        self.letters = _byte_letters()

        self.vocab = {self._inner(t): i for t, i in model["vocab"].items()}
        self.rank = dict.fromkeys(self.vocab.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.pair_rank: dict[tuple[int, int], int] = {}
        for n, (a, b) in enumerate(model["merges"]):
            pair = self.vocab[self._inner(a)], self.vocab[self._inner(b)]
            made = self.vocab[self._inner(a + b)]
            self.pair_rank[pair], self.rank[made], self.halves[made] = n, n, pair
        self.pairs: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            if i in self.halves or len(token.removesuffix(_END)) == 1:
                self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.pieces = _Cache(self._encode_piece, cached_words)
        self.words = _Cache(self._encode_word, cached_words)

        texts = {i: t for t, i in (model["vocab"] | self.special).items()}
        ids = range(max(texts) + 1)
        self.texts = TokenTable([texts.get(i, "").encode() + b" " for i in ids])
        self.numbers = TokenTable([b"%d " % i for i in ids])

    @staticmethod
    def _inner(token: str) -> str:
        return token.removesuffix(_WORD_END) + _END if token.endswith(_WORD_END) and token != _WORD_END else token

    def compatible(self, a: int, b: int) -> bool:
        """Whether the merge rules leave ``a`` and ``b`` apart when they stand side by side.

        Undoes the merges inside both tokens from the last back, and looks for a
        moment when a merge across the border would have come first.
        """
        left, right, left_until, right_until, fits = a, b, _INF, _INF, True
        while True:
            across = self.pair_rank.get((left, right), _INF)
            if across < left_until and across <= right_until and across < _INF:
                fits = False
                break
            if self.rank[left] > self.rank[right]:
                left_until, left = self.rank[left], self.halves[left][1]
            elif right in self.halves:
                right_until, right = self.rank[right], self.halves[right][0]
            else:
                break
        if len(self.pairs) > 2_000_000:
            self.pairs.clear()
        self.pairs[a, b] = fits
        return fits

    def _encode_word(self, word: str) -> bytes:
        if word.isalpha():  # one run of letters, which the pattern leaves whole
            return self.pieces[word]
        if word[-1] in ".,;:!?" and word[:-1].isalpha():
            return self.pieces[word[:-1]] + self.pieces[word[-1]]
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(word)))

    def _encode_piece(self, piece: str) -> bytes:
        word = (piece if piece.isascii() and piece.isalnum() else "".join(self.letters[b] for b in piece.encode("utf-8", "replace"))) + _END
        found: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, match in self.automaton.iter(word):
            found[end + 1 - match[0]].append(match)
        out: list[int] = []
        path: list[tuple[int, int]] = []  # where each token begins, and how many choices are left there
        dead = bytearray(len(word) + 1)
        pairs = self.pairs
        at, left = 0, len(found[0])
        while at < len(word):
            while left:
                left -= 1
                size, token = found[at][left]
                if not dead[at + size] and (not out or (pairs[out[-1], token] if (out[-1], token) in pairs else self.compatible(out[-1], token))):
                    out.append(token)
                    path.append((at, left))
                    at += size
                    left = len(found[at]) if at < len(word) else 0
                    break
            else:
                dead[at] = 1
                if not path:
                    raise ValueError(f"no encoding for {piece!r}")
                at, left = path.pop()
                out.pop()
        return array("i", out).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the whole text (null: none); special tokens in it keep their own ids."""
        parts = self.special_pattern.split(text or "") if self.special_pattern else [text or ""]
        found = []
        for n, part in enumerate(parts):
            if n % 2:
                found.append(np.array([self.special[part]], np.int32).tobytes())
            elif part:
                plain = (part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")).lower()
                words = filter(None, self.white.split(plain)) if self.odd_white.search(plain) else plain.split()
                found.extend(map(self.words.__getitem__, words))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts joined by a space, in UTF-8."""
        return b"".join(self.texts.gather(ids))[:-1]


_loaded: dict[str, BpeTokenizer] = {}


def load_tokenizer(definition: str) -> BpeTokenizer:
    """One tokenizer per definition and Python worker, so its tables are built once."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BpeTokenizer(definition)
    return _loaded[key]


def encode_texts(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_tokens, token_ids)`` for every row of ``docs``, whole texts.

    Null and empty texts give an empty list; repeated rows are encoded each;
    other columns are left out. ``definition`` is the tokenizer file's content.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [tokenizer.encode(t) for t in part.column(1).to_pylist()]
                sizes = np.array([len(x) for x in ids], np.int64)
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*ids, np.empty(0, np.int32)]).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), lists], ["id", "n_tokens", "token_ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    out = docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, n_tokens bigint, token_ids array<int>")
    return out.withColumnRenamed("id", id_column)


def digest_tokens(encoded: DataFrame, definition: str, id_column: str = "doc_id") -> DataFrame:
    """Digests of the token ids and of the text they decode to, for comparing tokenizer versions.

    Returns ``(id, n_tokens, ids_sha256, decoded_sha256)``: the hashes of the
    decimal ids joined by one space, and of the decoded text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)

        def digest(table: TokenTable, ids: np.ndarray) -> str:
            total, held = hashlib.sha256(), b""
            for piece in table.gather(ids):
                total.update(held)
                held = piece
            total.update(held[:-1])
            return total.hexdigest()

        for batch in batches:
            lists = batch.column(2)
            flat, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            spans = [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([digest(tokenizer.numbers, s) for s in spans], pa.string()), pa.array([digest(tokenizer.texts, s) for s in spans], pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = encoded.schema[id_column].dataType.simpleString()
    out = encoded.select(id_column, "n_tokens", "token_ids").mapInArrow(run, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_column)
