"""Words of Arrow text columns as numpy arrays, without a Python string per word.

Texts are read as one buffer of UTF-8 bytes, and every word becomes a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes hashed at a time; bounds the memory of the hashing.
HASH_BLOCK = 1 << 19

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Every ASCII byte that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: One random 64-bit value per byte, and the same with those of a-z for A-Z.
_EXACT_KEYS = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_KEYS = _EXACT_KEYS.copy()
_FOLDED_KEYS[65:91] = _EXACT_KEYS[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    factors = np.full(HASH_BLOCK + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of ``column`` and where each text starts and ends; null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold at most ``max_bytes`` together, or one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, first = np.cumsum(sizes), 0
        while first < len(ends):
            seen = ends[first] - sizes[first]
            last = max(first + 1, int(np.searchsorted(ends, seen + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


def from_text(text: Column, results: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.StructArray]], kind: str) -> Column:
    """A struct of type ``kind`` for each text; only texts go to Python, all else of their rows stays in the JVM.

    ``results`` gets batches with one column, ``text``, and may answer in smaller ones.
    """

    def answer(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from results(pa.RecordBatch.from_arrays([part], ["text"]) for part in texts)

    return F.arrow_udf(answer, kind)(text)


def word_bounds(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words of each text; ``breaks`` marks the bytes between words."""
    if bounds[-1] == bounds[0]:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds) - 1, np.int64)
    inside = ~breaks[data[bounds[0] : bounds[-1]]]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    # Neighbouring texts share the buffer: a word never runs from one into the next.
    cuts = bounds[1:-1] - bounds[0]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first, last = np.flatnonzero(starts) + bounds[0], np.flatnonzero(ends) + bounds[0] + 1
    return first, last, np.diff(np.searchsorted(first, bounds))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; spans are in order of their starts. ``fold`` takes A-Z for a-z."""
    keys = _FOLDED_KEYS if fold else _EXACT_KEYS
    out, i = np.empty(len(starts), np.uint64), 0
    up, down = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
    while i < len(starts):
        base = starts[i]
        k = int(np.searchsorted(starts, base + HASH_BLOCK // 2, "right"))
        # By length alone, so that a word has one hash wherever it stands.
        inner = ends[i:k] - starts[i:k] <= HASH_BLOCK // 2
        stop = int(ends[i:k][inner].max(initial=base))
        sums = np.zeros(stop - base + 1, np.uint64)
        np.cumsum(keys[data[base:stop]] * up[: stop - base], out=sums[1:])
        from_, to = starts[i:k] - base, np.minimum(ends[i:k], stop) - base
        out[i:k] = (sums[to] - sums[np.minimum(from_, stop - base)]) * down[from_]
        for j in np.flatnonzero(~inner):  # a word too long for a block
            word = data[starts[i + j] : ends[i + j]].tobytes()
            out[i + j] = int.from_bytes(blake2b(word.lower() if fold else word, digest_size=8).digest(), "little")
        i = k
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


class WordNumbers(dict):
    """Numbers distinct words from 0; ``fresh`` lists those numbered since it was last emptied."""

    def __init__(self) -> None:
        self.fresh: list = []

    def __missing__(self, word):
        self[word] = number = len(self)
        self.fresh.append(word)
        return number

    def numbers(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


class KnownWords:
    """Numbers from 1 for a fixed set of hashes, and 0 for all others, by one look at a table.

    Where two known hashes meet in the table, the one given first stays.
    """

    def __init__(self, hashes: np.ndarray, bits: int = 20):
        self.shift = np.uint64(64 - bits)
        self.keys, self.numbers = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)
        slots = hashes[::-1] >> self.shift
        self.keys[slots], self.numbers[slots] = hashes[::-1], np.arange(len(hashes), 0, -1)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> self.shift
        return np.where(self.keys[slots] == hashes, self.numbers[slots], 0)
