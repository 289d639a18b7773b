"""Finds benchmark passages in documents, also when they were paraphrased.

A stretch of a document holds a passage if the longest common subsequence of
their words covers most of the passage, or a good part of it and the passage's
answer.  Only stretches that share enough words are compared in that way.  A
singular value decomposition of a few hundred passages gives a space with a
dimension for each, in which a product tells the weight of the words shared.
The least weight that a match can have follows from the passage's own words,
so the search drops no match; rare words count most, which leaves few others.

Documents are scanned where they are read and never shuffled.  The benchmark is
taken in blocks of several such spaces, so its size does not matter to a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.llm.text import NON_WORD, Words, word_blocks
from rinklake.sources.tables import read_table

PASSAGE = 64
STEP = 8


def places(words: np.ndarray) -> dict[int, int]:
    """For each word, its places in the sequence as the bits of a number."""
    found: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        found[word] = found.get(word, 0) | 1 << i
    return found


def common(words: np.ndarray, at: dict[int, int], near: list[int]) -> int:
    """Length of the longest common subsequence of ``words`` and ``near``, by one addition of long numbers for each match."""
    all_ones = row = (1 << len(words)) - 1
    for bits in filter(None, map(at.get, near)):
        hit = row & bits
        row = ((row + hit) | (row - hit)) & all_ones
    return len(words) - row.bit_count()


@dataclass
class Passages:
    """Benchmark passages from short to long, with their items' answers, and their latent space over all their words.

    The product of a passage's row of ``latent`` and the sum of a stretch's
    rows of ``space`` is the weight of the stretch's words that the passage has.
    """

    items: tuple[int, ...]
    words: tuple[np.ndarray, ...]
    answers: tuple[np.ndarray, ...]
    vocabulary: np.ndarray
    weight: np.ndarray
    space: np.ndarray
    latent: np.ndarray


def cut_passages(benchmark: pa.Table) -> tuple[list[int], list[np.ndarray], list[np.ndarray]]:
    """Every item cut evenly into passages of at most 64 words, each with the item's last sentence as its answer."""
    items, words, answers = [], [], []
    texts = benchmark["text"].to_pylist()
    last = pa.array([(t or "").rstrip(" .!?\n").replace("\n", ". ").rpartition(". ")[2] for t in texts], type=pa.string())
    ends = [w.hashes[a:b] for w in word_blocks(last, NON_WORD, lower=True) for a, b in zip(w.first[:-1], w.first[1:])]
    for w in word_blocks(benchmark["text"].combine_chunks(), NON_WORD, lower=True):
        for i in range(w.hi - w.lo):
            own = w.hashes[w.first[i] : w.first[i + 1]]
            for part in np.array_split(own, -(-len(own) // PASSAGE)) if len(own) else ():
                items.append(benchmark["item_id"][w.lo + i].as_py())
                words.append(part)
                answers.append(ends[w.lo + i])
    return items, words, answers


def latent_space(passages: list[tuple[int, np.ndarray, np.ndarray]]) -> Passages:
    """The space of some passages (item, words, answer), with as many dimensions as there are passages."""
    items, words, answers = zip(*passages)
    vocabulary = np.unique(np.concatenate(words))
    matrix = np.zeros((len(words), len(vocabulary)))
    for row, own in zip(matrix, words):
        row[np.searchsorted(vocabulary, own)] = 1
    weight = np.log1p(len(words) / matrix.sum(axis=0))
    matrix *= np.sqrt(weight)
    directions = np.linalg.svd(matrix, full_matrices=False)[2].T
    space = (directions * np.sqrt(weight)[:, None]).astype(np.float32)
    return Passages(items, words, answers, vocabulary, weight, space, (matrix @ directions).astype(np.float32))


def learn(benchmark: pa.Table, rank: int) -> list[Passages]:
    """All passages from short to long, in spaces of at most ``rank`` each."""
    passages = sorted(zip(*cut_passages(benchmark)), key=lambda p: len(p[1]))
    return [latent_space(passages[k : k + rank]) for k in range(0, len(passages), rank)]


def least_shared(known: Passages, part: float) -> np.ndarray:
    """For each passage, the least weight of any ``part`` of its words, less a little for rounding."""
    weight = [np.sort(known.weight[np.searchsorted(known.vocabulary, w)]) for w in known.words]
    return np.array([0.99 * w[: int(np.ceil(part * len(w) - 1e-6))].sum() for w in weight])


def stretches(first: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first step and end of every stretch of ``steps`` steps; a text with fewer is one stretch."""
    own = np.diff(first)
    count = np.where(own > 0, np.maximum(own - steps, 0) + 1, 0)
    text = np.repeat(np.arange(len(own)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + first[:-1][text]
    return text, start, np.minimum(start + steps, first[1:][text])


def scanner(known: Passages, most: float, part: float):
    """Scans a block of words for the passages of one space."""
    steps = np.array([-(-len(w) // STEP) + 1 for w in known.words])
    least = least_shared(known, min(part, most))
    words_at, answers_at = [places(w) for w in known.words], [places(a) for a in known.answers]

    def share(near: list[int], passage: int) -> float:
        """How much of the passage the words ``near`` cover in order, or 0 if that is too little."""
        words, answer = known.words[passage], known.answers[passage]
        covered = common(words, words_at[passage], near) / len(words)
        if not part <= covered < most:
            return covered if covered >= most else 0.0
        answered = len(answer) > 0 and common(answer, answers_at[passage], near) >= most * len(answer)
        return covered if answered else 0.0

    def scan(w: Words) -> Iterator[tuple[int, int, float, int, int]]:
        at = np.minimum(np.searchsorted(known.vocabulary, w.hashes), len(known.vocabulary) - 1)
        inside = np.flatnonzero(known.vocabulary[at] == w.hashes)
        # Each text is read in steps of a few words, the last of which may be shorter.
        count = -(-w.counts // STEP)
        first = np.append(0, np.cumsum(count))
        text = np.repeat(np.arange(len(count)), count)
        begin = w.first[:-1][text] + (np.arange(len(text)) - first[:-1][text]) * STEP
        latent = np.zeros((len(begin) + 1, known.space.shape[1]), dtype=np.float32)
        step = np.searchsorted(begin, inside, side="right")
        if not len(inside):
            return
        turn = np.arange(len(step)) - np.searchsorted(step, step)
        for k in range(STEP):  # a step's words one by one, so that no addition has a step twice
            latent[step[turn == k]] += known.space[at[inside[turn == k]]]
        products = np.cumsum(latent @ known.latent.T, axis=0, dtype=np.float64)
        # No passage shares more with a stretch than all the known words in it weigh.
        whole = np.cumsum(np.bincount(step, known.weight[at[inside]], len(latent)))
        for size in np.unique(steps):
            own = slice(*np.searchsorted(steps, [size, size + 1]))
            doc, start, end = stretches(first, size)
            heavy = whole[end] - whole[start] >= 0.99 * least[own].min()
            doc, start, end = doc[heavy], start[heavy], end[heavy]
            row, column = np.nonzero(products[end, own] - products[start, own] >= least[own])
            for i, p in zip(row, column + own.start):
                a, b = begin[start[i]], min(begin[end[i] - 1] + STEP, w.first[doc[i] + 1])
                if covered := share(w.hashes[a:b].tolist(), p):
                    yield int(doc[i]), known.items[p], covered, int(a - w.first[doc[i]]), int(b - w.first[doc[i]])

    return scan


def finder(spaces: list[Passages], *settings):
    """Scans documents for the passages of all spaces; see :func:`find_passages`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scans = [scanner(known, *settings) for known in spaces]
        for batch in batches:
            for w in word_blocks(batch.column(1), NON_WORD, lower=True):
                if found := [match for scan in scans for match in scan(w)]:
                    rows, items, shares, starts, ends = zip(*found)
                    ids = batch.column(0).slice(w.lo).take(pa.array(rows))
                    columns = [ids, *map(pa.array, (items, starts, ends, shares))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "end", "share"])

    return run


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    most: float = 0.8,
    part: float = 0.5,
    rank: int = 256,
    block: int = 2048,
) -> DataFrame:
    """Documents that hold passages of the benchmark, (item_id long, text), one row for each document and item.

    Columns: doc_id; item_id; ``start`` and ``end``, the place of the best match
    in words, with the end exclusive; ``share``, how much of the passage it
    covers in order.  That must be ``most`` of it, or at least ``part`` of it if
    the answer, the item's last sentence, is there too.  Words are runs of
    letters and digits in any case.  Null or empty texts match nothing.
    """
    key = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, item_id long, start long, end long, share double"
    texts = documents.select("doc_id", "text")
    usable = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = -(-usable.count() // block)
    found = documents.sparkSession.createDataFrame([], schema)
    for k in range(blocks):
        own = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        if spaces := learn(own, rank):
            found = found.union(texts.mapInArrow(finder(spaces, most, part), schema))
    best = F.max_by(F.struct("start", "end", "share"), F.struct("share", -F.col("start"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
