"""Packs tokenised documents into training sequences of a fixed length.

A document's token ids, closed by an end token, stay whole if they fit into one
sequence.  A longer document is cut into full sequences, and what is left over
is its first piece.  The pieces are then packed so that little padding remains:
each goes to the fullest sequence with room for it, and a local search moves
and swaps pieces between the sequences left underfull.

Packing needs only the pieces' lengths.  Drop their ids before :func:`place` and
no more than a few numbers of each piece are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rinklake.llm.text import BLOCK_BYTES, SPACES, PartEncoder, blocks, text_bytes, tokenizer_file
from rinklake.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
LENGTH = 1024
END = 2
#: A task packs once so many tokens wait, and then keeps all sequences that still have room open for what follows.
HELD_TOKENS = 1 << 24

#: First bytes, in UTF-8, of white space outside ASCII: U+0085 and U+00A0; U+1680; U+2000 to U+205F; U+3000.
WIDE_SPACES = [0xC2, 0xE1, 0xE2, 0xE3]


def cuts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Places where texts can be cut without changing their tokens.

    Byte-level tokenizers join a space to the word after it and white space to
    nothing before it.  So a text can be cut before any run of white space, and
    also after a single line break.  ``texts`` are the starts of texts.
    """
    space = SPACES[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    # White space outside ASCII has two or three bytes; it may stand before a cut.
    wide = np.flatnonzero(cut[1:] & (data[:-1] >= 128)) + 1
    two, three = data[np.maximum(wide - 2, 0)], data[np.maximum(wide - 3, 0)]
    unsure = (two == 0xC2) | np.isin(three, WIDE_SPACES)
    line = np.flatnonzero(cut[:-1] & (data[:-1] == 10) & ~space[1:] & ~np.isin(data[1:], WIDE_SPACES))
    cut[wide[unsure]] = False
    cut[line[cut[line]] + 1] = True
    cut[texts] = True
    return np.flatnonzero(cut)


class Encoder(PartEncoder):
    """Token ids of whole texts by a byte-level tokenizer."""

    def __init__(self, path: str, size: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.line = self.encode(b"\n")
        super().__init__(size)

    def encode(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, dtype=np.uint32)

    def cuts(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        return cuts(data, texts)

    def encode_parts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts, and where each part's begin in them and how many they are.

        Most parts are a word, perhaps after a space.  They go through the
        tokenizer as the lines of one text, which is faster than one by one.
        """
        second = np.minimum(starts + 1, ends - 1)
        plain = ~SPACES[data[second]] & (~SPACES[data[starts]] | (data[starts] == 32))
        # A part at whose edges other white space than ASCII's may stand is encoded by itself.
        for byte in (data[starts], data[second], data[np.maximum(starts, ends - 2)], data[np.maximum(starts, ends - 3)]):
            plain &= ~np.isin(byte, WIDE_SPACES)
        sizes = ends[plain] - starts[plain] + 1
        stops = np.cumsum(sizes)
        lines = np.full(stops[-1] if len(stops) else 0, 10, dtype=np.uint8)
        letters = np.ones(len(lines), dtype=bool)
        letters[stops - 1] = False
        source = np.repeat(starts[plain] - (stops - sizes), sizes) + np.arange(len(lines))
        lines[letters] = data[source[letters]]
        found = [self.encode(lines.tobytes())]
        line_ends = np.flatnonzero(found[0] == self.line[0])
        if len(line_ends) != len(stops):  # this tokenizer does not keep a line break to itself
            plain[:], line_ends, found = False, line_ends[:0], []
        places = np.zeros((len(starts), 2), dtype=np.int64)
        places[plain, 0] = np.append(0, line_ends + 1)[: len(line_ends)]
        places[plain, 1] = line_ends - places[plain, 0]
        begin = sum(map(len, found))
        for i in np.flatnonzero(~plain):
            found.append(self.encode(data[starts[i] : ends[i]].tobytes()))
            places[i] = begin, len(found[-1])
            begin += len(found[-1])
        return np.concatenate([self.ids[:0], *found]), places


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that it meets a word for the first time once."""
    return Encoder(path)


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Put pieces, the largest first, each into the fullest sequence with room; returns the pieces of each."""
    sequences: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set if some sequence has room r
    for piece in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[piece]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = length, len(sequences)
            sequences.append([])
        sequences[sequence].append(piece)
        if room > size:
            by_room[room - size].append(sequence)
            rooms |= 1 << (room - size)
    return sequences


class Rooms:
    """Underfull sequences by the sizes of their pieces: which has most room beside a piece of that size."""

    def __init__(self, sequences: list[list[int]], sizes: list[int], fill: list[int], length: int):
        self.sequences, self.sizes, self.fill, self.length = sequences, sizes, fill, length
        self.versions = [0] * len(sequences)
        self.heaps: list[list[tuple[int, int, int]]] = [[] for _ in range(length + 1)]
        #: The largest piece that fits in place of one of each size, or into free room for size 0.
        self.reach = np.zeros(length + 1, dtype=np.int64)

    def held(self, k: int) -> set[int]:
        return {0, *(self.sizes[i] for i in self.sequences[k])}

    def add(self, k: int) -> None:
        room = self.length - self.fill[k]
        for size in self.held(k) if room else ():
            heappush(self.heaps[size], (-room, k, self.versions[k]))
            self.reach[size] = max(self.reach[size], size + room)

    def drop(self, k: int) -> None:
        self.versions[k] += 1
        for size in self.held(k):
            heap = self.heaps[size]
            while heap and heap[0][2] != self.versions[heap[0][1]]:
                heappop(heap)
            self.reach[size] = size - heap[0][0] if heap else 0

    def exchange(self, low: int) -> tuple[int, int, list[int]] | None:
        """The exchange that takes most from ``low``: the other sequence, the size it gives (0: none), the pieces it gets."""
        own: dict[int, list[int]] = {}  # up to two pieces of each size; more would only repeat the same exchanges
        for i in self.sequences[low]:
            own.setdefault(self.sizes[i], []).append(i)
        two = [i for x in own.values() for i in x[:2]]
        gets = {self.sizes[i] + self.sizes[j]: [i, j] for k, i in enumerate(two) for j in two[:k]}
        gets |= {size: x[:1] for size, x in own.items()}
        got = np.array([size for size in gets if size <= self.length], dtype=np.int64)
        given = np.searchsorted(np.maximum.accumulate(self.reach), got)  # the smallest size that makes room
        if not len(got) or (got - given).max() <= 0:
            return None
        best = int((got - given).argmax())
        return self.heaps[given[best]][0][1], int(given[best]), gets[int(got[best])]


def search(sequences: list[list[int]], sizes: list[int], length: int) -> list[list[int]]:
    """Empty underfull sequences into the others by moves and swaps.

    Each step takes tokens from one sequence to one at least as full, so the sum
    of squared fills rises and the search ends: when no step is left between any
    two sequences, or when there are as few as the tokens need at least.
    """
    fill = [sum(sizes[i] for i in s) for s in sequences]
    count, least = sum(map(bool, sequences)), -(-sum(fill) // length)
    changed = True
    while changed and count > least:
        changed = False
        under = sorted((k for k in range(len(sequences)) if 0 < fill[k] < length), key=fill.__getitem__)
        rooms = Rooms(sequences, sizes, fill, length)
        for k in under:
            rooms.add(k)
        for low in under:
            rooms.drop(low)
            while found := rooms.exchange(low):
                k, given, gets = found
                gives = [next(i for i in sequences[k] if sizes[i] == given)] if given else []
                rooms.drop(k)
                moved = sum(sizes[i] for i in gets) - given
                sequences[k] = [i for i in sequences[k] if i not in gives] + gets
                sequences[low] = [i for i in sequences[low] if i not in gets] + gives
                fill[k], fill[low] = fill[k] + moved, fill[low] - moved
                rooms.add(k)
                changed = True
            count -= not fill[low]
            if count == least:
                break
    return [s for s in sequences if s]


def pack_sizes(sizes: list[int], length: int) -> list[list[int]]:
    """Pack pieces of at most ``length`` into few sequences; returns the pieces of each."""
    return search(best_fit(sizes, length), sizes, length)


def tokenize(documents: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``length``.

    Columns: doc_id; ``piece`` from 0; ``start``, the document's ids before it;
    ``length``; ``ids``, its token ids as little-endian unsigned 32-bit numbers.
    A null text is an empty one and has the end token alone.  Other columns of
    ``documents`` are ignored.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for lo, hi in blocks(offsets, BLOCK_BYTES):
                ids, first = encode(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
                ids = np.insert(ids, first[1:], end)
                first = first + np.arange(len(first))
                sizes = np.diff(first)
                pieces = -(-sizes // length)
                doc = np.repeat(np.arange(hi - lo), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.maximum(0, sizes[doc] - (pieces[doc] - piece) * length)
                edges = np.append(first[doc] + start, len(ids)).astype(np.int32)
                packed = pa.py_buffer(ids.astype("<u4")), pa.py_buffer(edges * np.int32(4))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(lo + doc)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(np.diff(edges).astype(np.int64)),
                        pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, packed[1], packed[0]]),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    columns = f"doc_id {key}, piece int, start long, length long, ids binary"
    return documents.select("doc_id", "text").mapInArrow(run, columns)


def place(pieces: DataFrame, groups: int, length: int = LENGTH) -> DataFrame:
    """Add to each piece its ``sequence_id``, and its ``offset`` there; pieces follow one another without a gap.

    ``pieces`` has a column ``length`` and any others.  They are dealt evenly
    into ``groups``, each packed by one task.  The more pieces a group has, the
    less padding remains; some ten thousand leave a fraction of a percent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        held: list[pa.Table] = []
        waiting = 0

        def placed(rows: pa.Table, sequence: np.ndarray, offset: np.ndarray) -> Iterator[pa.RecordBatch]:
            rows = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from rows.to_batches(max_chunksize=4096)

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, number
            rows = pa.concat_tables(held).combine_chunks()
            sizes = rows["length"].to_pylist()
            sequences = pack_sizes(sizes, length)
            ready = [s for s in sequences if last or sum(sizes[i] for i in s) == length]
            order = np.array([i for s in ready for i in s], dtype=np.int64)
            counts = np.array([len(s) for s in ready], dtype=np.int64)
            offsets = np.array([o for s in ready for o in np.cumsum([0, *(sizes[i] for i in s[:-1])])], dtype=np.int64)
            yield from placed(rows.take(order), number + np.repeat(np.arange(len(ready)), counts), offsets)
            number += len(ready)
            rest = np.ones(len(sizes), dtype=bool)
            rest[order] = False
            held = [rows.filter(pa.array(rest))]

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            full = rows["length"].to_numpy() >= length
            whole = rows.filter(pa.array(full))
            yield from placed(whole, number + np.arange(len(whole)), np.zeros(len(whole), dtype=np.int64))
            number += len(whole)
            held.append(rows.filter(pa.array(~full)))
            waiting += int(rows["length"].to_numpy()[~full].sum())
            if waiting > HELD_TOKENS:
                yield from flush(last=False)
                waiting = 0
        if held:
            yield from flush(last=True)

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(groups).mapInArrow(run, f"{columns}, sequence_id long, offset long")


def groups_for(documents: DataFrame) -> int:
    """Groups of about 40,000 documents."""
    return documents.count() // 40_000 + 1


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in training sequences, with a checksum of each piece's ids."""
    documents = read_table(spark, root, "documents")
    pieces = tokenize(documents, tokenizer_file(TOKENIZER))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place(digests, groups_for(documents))
