"""Vectorised word and word-sequence hashes of one text, shared by the text operators.

Words are runs of bytes between separators, so any separator set made of ASCII
characters works on UTF-8 without decoding. Hashes are 64-bit and depend only on
the bytes, so every executor gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The separators of ``[\x20\x09-\x0D]``.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Lower-cases A-Z and leaves every other byte as it is.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_BLOCK = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_POWERS, _INVERSES = (np.cumprod(np.full(1 << 16, x), dtype=np.uint64) for x in (_BASE, _INVERSE))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit values; different seeds give independent values."""
    x = x ^ np.uint64((seed * 0xA0761D6478BD642F + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word: a polynomial over its bytes, then scrambled with its length.

    Running sums give every word's share at once; multiplying by the inverse power
    of its start makes the hash independent of where the word stands.
    """
    global _POWERS, _INVERSES
    if len(data) >= len(_POWERS):
        _POWERS, _INVERSES = (np.cumprod(np.full(2 * len(data), x), dtype=np.uint64) for x in (_BASE, _INVERSE))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSES[starts] + (ends - starts).astype(np.uint64))


def placed_words(text: str | None, fold_case: bool = False, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's words in order, and the byte where each begins; empty for null or blank texts.

    Long texts are hashed in blocks that end at a separator, so memory stays
    bounded by the block or the longest word.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if fold_case:
        data = FOLD[data]
    found, places, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(data):
        end = min(at + _BLOCK, len(data))
        while end < len(data):
            cut = np.flatnonzero(separators[data[at:end]])
            if len(cut):
                end = at + int(cut[-1]) + 1
                break
            end = min(end + _BLOCK, len(data))
        starts, ends = _spans(data[at:end], separators)
        found.append(_hash_spans(data[at:end], starts, ends))
        places.append(starts + at)
        at = end
    return np.concatenate(found), np.concatenate(places)


def word_hashes(text: str | None, fold_case: bool = False, separators: np.ndarray = SPACE) -> np.ndarray:
    """The hashes of a text's words in order."""
    return placed_words(text, fold_case, separators)[0]


def joined_texts(texts: pa.Array, size: int = _BLOCK) -> Iterator[tuple[slice, np.ndarray, str]]:
    """Texts joined by line breaks, about ``size`` characters at a time, so that short ones are handled together.

    Gives the rows of each piece, the line at which every text begins in it, and the piece. Null is an empty text.
    """
    first, held, total = 0, [], 0
    for row, text in enumerate(texts):
        held.append(text.as_py() or "")
        total += len(held[-1])
        if total >= size or row == len(texts) - 1:
            lines = np.array([t.count("\n") + 1 for t in held])
            yield slice(first, row + 1), np.cumsum(lines) - lines, "\n".join(held)
            first, held, total = row + 1, [], 0


def gram_hashes(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, by doubling run lengths."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    total, covered, run, length = None, 0, mix(words, seed), 1
    with np.errstate(over="ignore"):
        while True:
            if size & length:
                total = run if total is None else total[: len(run) - covered] + np.uint64(pow(_STEP, covered, 2**64)) * run[covered:][: len(total)]
                covered += length
                if covered == size:
                    return mix(total[: len(words) - size + 1], seed)
            run = run[:-length] + np.uint64(pow(_STEP, length, 2**64)) * run[length:]
            length *= 2


def as_signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's ``bigint``."""
    return hashes.view(np.int64)
