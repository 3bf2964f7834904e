"""Words of whole text columns as NumPy arrays.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Words
are represented by 64-bit hashes, computed for a batch of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Bytes of text hashed at once; a longer text makes a batch of its own.
BATCH_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def word_count(text: str) -> Column:
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LETTER[65:91] = _LETTER[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Tables:
    """Powers of the hash's base and of its inverse, grown to the longest batch seen."""

    up = _powers(_BASE, 1)
    down = _powers(_BASE_INVERSE, 1)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            cls.up, cls.down = _powers(_BASE, n), _powers(_BASE_INVERSE, n)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets of each; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.empty(0, np.uint8)
    return body, at - at[0]


def byte_batches(offsets: np.ndarray, most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding at most ``most`` bytes, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_hashes(body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each text's words."""
    inside = _IS_WORD[body]
    cut = np.zeros(len(body) + 1, bool)
    cut[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    _Tables.reach(len(body) + 1)
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(_LETTER[body] * _Tables.up[: len(body)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _Tables.down[starts]), np.searchsorted(starts, offsets)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each byte batch of ``texts``: its first row, word hashes and word offsets per text."""
    body, offsets = utf8(texts)
    for first, last in byte_batches(offsets):
        lo, hi = offsets[first], offsets[last]
        yield first, *word_hashes(body[lo:hi], offsets[first : last + 1] - lo)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct runs of ``width`` words as sorted hashes.

    A text of fewer words has one run, the whole; one without words has none.
    """
    step = np.uint64(0xD6E8FEB86659FD93)
    for _, words, at in hashed_words(texts):
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            runs = runs * step + words[k : k + len(runs)]
        runs = mix(runs)
        for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
            if hi - lo >= width:
                yield np.unique(runs[lo : hi - width + 1])
            elif hi > lo:
                whole = np.array([hi - lo], np.uint64)
                for word in words[lo:hi]:
                    whole = whole * step + word
                yield mix(whole)
            else:
                yield np.empty(0, np.uint64)
