"""Words of text columns as numpy arrays.

The operators of this package read texts in Arrow batches.  Splitting and
hashing all words of a batch at once with array arithmetic is many times
faster than a Python loop over words, and its memory is bounded: texts are
taken in blocks of about a megabyte, and a longer text forms a block alone.

A word's hash depends only on its bytes, so tasks on any machine agree on it.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

LIBRARY = ctypes.CDLL(None)
BLOCK_BYTES = 1 << 20
HASH_BYTES = 1 << 18

#: ASCII white space: tab to carriage return, and space.
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: Everything in ASCII but letters and digits; bytes of other scripts count as letters.
NON_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Everything in ASCII but letters.
NON_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])

#: Maps A-Z to a-z and leaves all other bytes.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: A random odd value for each byte.
BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Runs:
    """Hashes of any runs of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(1 << max(18, len(values).bit_length()))
        self.total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=self.total[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for each pair."""
        length = (ends - starts).astype(np.uint64)
        return mix((self.total[ends] - self.total[starts]) * self.down[starts] + length)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte span; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + HASH_BYTES, side="right")))
        out[i:j] = Runs(BYTE_VALUES[data[base : ends[j - 1]]]).hashes(starts[i:j] - base, ends[i:j] - base)
        i = j
    return out


@dataclass
class Words:
    """Words of texts ``lo`` to ``hi`` of a column.

    ``data`` holds the texts' bytes and ``offsets`` where each text begins;
    word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words
    ``first[t]`` to ``first[t + 1]``.
    """

    lo: int
    hi: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """For each word, the number of its text within the block."""
        return np.repeat(np.arange(self.hi - self.lo), self.counts)

    def word(self, w: int) -> bytes:
        return self.data[self.starts[w] : self.ends[w]].tobytes()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offset of each value; a null is empty."""
    column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string())
    if column.null_count:
        column = column.fill_null("" if pa.types.is_large_string(column.type) else b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def release_memory() -> None:
    """Give freed memory back to the system, which allocators else keep while a worker waits for its next task."""
    pa.default_memory_pool().release_unused()
    if hasattr(LIBRARY, "malloc_trim"):
        LIBRARY.malloc_trim(0)


def blocks(offsets: np.ndarray, block_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of values that together hold about ``block_bytes``; after the last, freed memory is given back."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + block_bytes, side="right")) - 1)
        yield lo, min(hi, n)
        lo = hi
    release_memory()


def word_blocks(
    column: pa.Array,
    breaks: np.ndarray = SPACES,
    lower: bool = False,
    longest: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[Words]:
    """Split every text of ``column`` at the bytes that ``breaks`` marks.

    With ``longest``, a word of more bytes is cut into runs of that many.
    """
    data, offsets = text_bytes(column)
    for lo, hi in blocks(offsets, block_bytes):
        part = data[offsets[lo] : offsets[hi]]
        at = offsets[lo : hi + 1] - offsets[lo]
        part = LOWER[part] if lower else part
        inside = ~breaks[part]
        edges = at[:-1][at[:-1] < at[1:]]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        finishes[:-1] &= ~inside[1:]
        finishes[edges[1:] - 1] = inside[edges[1:] - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        if longest and len(starts) and (ends - starts).max() > longest:
            runs = -(-(ends - starts) // longest)
            run = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
            starts = np.repeat(starts, runs) + run * longest
            ends = np.minimum(starts + longest, np.repeat(ends, runs))
        first = np.searchsorted(starts, at)
        yield Words(lo, hi, part, at, starts, ends, first, span_hashes(part, starts, ends))


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all spans in a row, and where each begins; spans may repeat and overlap."""
    sizes = ends - starts
    first = np.append(0, np.cumsum(sizes))
    return data[np.arange(first[-1]) + np.repeat(starts - first[:-1], sizes)], first


class PartEncoder:
    """Token ids of whole texts, where each part between cuts is encoded once and remembered.

    A tokenizer says where its texts can be cut without changing their ids
    (``cuts``) and encodes new parts (``encode_parts``).  At ``size`` parts all
    are forgotten, which costs time but changes no result.
    """

    def __init__(self, size: int = 1_000_000):
        self.size = size
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.places = np.zeros((0, 2), dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def cuts(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where parts begin; ``texts`` are the starts of texts that are not empty."""
        raise NotImplementedError

    def encode_parts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts, and where each part's begin in them and how many they are."""
        raise NotImplementedError

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin."""
        starts = self.cuts(data, offsets[:-1][offsets[:-1] < offsets[1:]]) if len(data) else np.zeros(0, dtype=np.int64)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, at, part = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > self.size:
            self.forget()
        near = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = np.flatnonzero(self.known[near] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            ids, places = self.encode_parts(data, starts[at[new]], ends[at[new]])
            places[:, 0] += len(self.ids)
            where = np.searchsorted(self.known, hashes[new])
            self.known = np.insert(self.known, where, hashes[new])
            self.places = np.insert(self.places, where, places, axis=0)
            self.ids = np.concatenate([self.ids, ids])
        begins, counts = self.places[np.searchsorted(self.known, hashes)][part].T
        ids, total = gather(self.ids, begins, begins + counts)
        return ids, total[np.searchsorted(starts, offsets)]


class Memo:
    """Remembers a row of numbers for each hash, so that a repeated word is worked out once.

    It holds at most ``size`` words; when full it starts again, which costs
    time but changes no result.
    """

    def __init__(self, compute: Callable[[np.ndarray], np.ndarray], size: int = 400_000):
        self.compute, self.size = compute, size
        self.keys, self.rows = np.zeros(0, dtype=np.uint64), None

    def __call__(self, hashes: np.ndarray, *spans) -> np.ndarray:
        """Rows for distinct ``hashes``; ``compute`` gets the positions of the new ones."""
        at = np.minimum(np.searchsorted(self.keys, hashes), max(0, len(self.keys) - 1))
        known = self.keys[at] == hashes if len(self.keys) else np.zeros(len(hashes), dtype=bool)
        new = np.flatnonzero(~known)
        fresh = self.compute(new, *spans)
        out = np.empty((len(hashes), *fresh.shape[1:]), dtype=fresh.dtype)
        out[new] = fresh
        if self.rows is not None:
            out[known] = self.rows[at[known]]
        if len(new):
            if self.rows is None or len(self.keys) + len(new) > self.size:
                keys, rows = hashes[new], fresh
            else:
                keys, rows = np.concatenate([self.keys, hashes[new]]), np.concatenate([self.rows, fresh])
            order = np.argsort(keys)
            self.keys, self.rows = keys[order], rows[order]
        return out


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of the words' ``values`` for each text."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]
