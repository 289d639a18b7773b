"""Finds phrases whose words stand together more often than chance would have it.

Every run of two to five words that occurs often enough is counted exactly,
without counting the far more numerous rare ones one by one:

1. Words are counted.  A frequent phrase has frequent words only.
2. Pairs of frequent words are dealt by their hash into partitions.  Each
   partition keeps a Misra-Gries summary, which never drops a pair that occurs
   often enough, and whose size is bounded by what the partition counts.
3. The same is done for longer runs, of which only those count whose pairs were
   all kept.
4. A last pass over the texts counts exactly what the summaries have kept.

The passes tell kept runs from others by bitmaps of bounded size.  These let a
few rare runs pass, which are dropped when the exact counts are known.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinklake.llm.samples import stored
from rinklake.llm.text import Runs, Words, gather, mix, word_blocks
from rinklake.sources.tables import read_table

LONGEST = 5
#: Bits of the largest bitmap of kept runs.
MOST_BITS = 1 << 27
#: Text whose runs one partition of the summaries counts, about.
PARTITION_BYTES = 1 << 26
#: A summary has so many times the counters it needs, which leaves fewer rare runs in it.
SPARE = 8
#: Runs wait in a task until there are so many, so that repeated ones are added up.
WAITING = 1 << 20

#: What ends a run of words: punctuation and line breaks.
STOPS = np.zeros(256, dtype=bool)
STOPS[[*b".,;:!?", 10, 11, 12, 13]] = True
BREAKS = STOPS.copy()
BREAKS[[9, 32]] = True

Counted = tuple[np.ndarray, np.ndarray]


def seed(lang: str) -> int:
    return int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")


class Phrases:
    """Runs of words of a block of texts; equal runs of different languages differ."""

    def __init__(self, w: Words, langs: list[str]):
        self.w, self.langs = w, langs
        text = w.text_of_word()
        stops = np.cumsum(STOPS[w.data])[w.starts] if len(w.starts) else w.starts
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (stops[1:] != stops[:-1])
        self.piece = np.cumsum(new)
        self.seeds = np.array([seed(lang) for lang in langs], dtype=np.uint64)[text]
        self.runs = Runs(w.hashes)

    def of(self, size: int, usable: np.ndarray | None = None, inner: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words.

        ``usable`` tells for each word whether the run of ``inner`` words that
        begins there may be part of a longer one.
        """
        starts = np.arange(max(0, len(self.piece) - size + 1))
        inside = self.piece[starts] == self.piece[starts + size - 1]
        if usable is not None:
            total = np.append(0, np.cumsum(usable))
            parts = size - inner + 1
            inside &= total[starts + parts] - total[starts] == parts
        starts = starts[inside]
        return starts, mix(self.runs.hashes(starts, starts + size) ^ self.seeds[starts])

    def marks(self, table: np.ndarray, size: int, usable: np.ndarray | None = None) -> np.ndarray:
        """For each word, whether ``table`` has the run of ``size`` words that begins there."""
        starts, grams = self.of(size, usable)
        found = np.zeros(len(self.piece), dtype=bool)
        found[starts] = marked(table, grams)
        return found


def phrase_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    """Phrases of the texts (first column) and languages (second column) of a task."""
    for batch in batches:
        langs = batch.column(1).to_pylist()
        for w in word_blocks(batch.column(0), BREAKS, lower=True):
            yield Phrases(w, langs[w.lo : w.hi])


def added(grams: np.ndarray, counts: np.ndarray) -> Counted:
    """Distinct ``grams`` in order, and the sum of each one's counts."""
    order = np.argsort(grams)
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def added_up(parts: Iterator[np.ndarray]) -> Iterator[Counted]:
    """Distinct hashes and their counts, for each ``WAITING`` hashes or so."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= WAITING:
            yield np.unique(np.concatenate(held), return_counts=True)
            held, size = [], 0
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


class Summary:
    """Misra-Gries counters: at most ``capacity`` hashes, each counted at most ``error`` too low.

    When there are more, as much is taken from all as leaves ``capacity``.
    That takes from at least ``capacity`` others what it takes from one, so
    ``error`` stays below all that was counted, divided by ``capacity``.
    Summaries can be added to one another.
    """

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.grams, self.counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.waiting: list[Counted] = []
        self.size = 0

    def add(self, grams: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((grams, counts))
        self.size += len(grams)
        if self.size > self.capacity:
            self.settle()

    def settle(self) -> None:
        parts = [(self.grams, self.counts), *self.waiting]
        self.waiting, self.size = [], 0
        self.grams, self.counts = added(np.concatenate([g for g, _ in parts]), np.concatenate([c for _, c in parts]))
        over = len(self.grams) - self.capacity
        if over > 0:
            less = np.partition(self.counts, over - 1)[over - 1]
            keep = self.counts > less
            self.grams, self.counts, self.error = self.grams[keep], self.counts[keep] - less, self.error + int(less)

    def at_least(self, threshold: int) -> np.ndarray:
        """All hashes that may have been counted so often, and every one that was."""
        self.settle()
        return self.grams[self.counts + self.error >= threshold]


def bitmap(grams: DataFrame) -> np.ndarray:
    """A bit for each hash in column ``gram``; eight for each if the largest size allows."""
    bits = min(MOST_BITS, max(1 << 15, 1 << (8 * grams.count()).bit_length()))
    place = F.pmod("gram", F.lit(bits)) + 1  # Spark numbers bits and buckets from 1
    marked = grams.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    table = np.zeros(bits // 8 + 4096, dtype=np.uint8)
    for row in marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("map")).toLocalIterator():
        at = (row.bucket - 1) * 4096
        table[at : at + 4096] = np.frombuffer(row.map, dtype=np.uint8)
    return table[: bits // 8]


def marked(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit in ``table``."""
    place = grams & np.uint64(len(table) * 8 - 1)
    return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def frequent_words(texts: DataFrame, threshold: int) -> DataFrame:
    """Hashes of all words that a language has often enough, as (gram)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, counts in added_up(p.of(1)[1] for p in phrase_blocks(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

    return texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= threshold).select("gram")


def frequent_runs(texts: DataFrame, runs: Callable[[Phrases], Iterator[np.ndarray]], partitions: int, threshold: int) -> DataFrame:
    """Those of the hashes in ``runs`` that occur often enough, and a few others, as (gram)."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, counts in added_up(part for p in phrase_blocks(batches) for part in runs(p)):
            # The hashes are in order, so each partition's are together.
            part = ((grams >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)).astype(np.int64)
            edges = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
            ends = np.append(edges[1:], len(part))[: len(edges)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part[edges]),
                    pa.array(np.add.reduceat(counts, edges) if len(edges) else edges),
                    pa.array([grams[a:b].tobytes() for a, b in zip(edges, ends)], pa.binary()),
                    pa.array([counts[a:b].astype("<u4").tobytes() for a, b in zip(edges, ends)], pa.binary()),
                ],
                ["part", "mass", "grams", "counts"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, grams, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if part not in summaries:
                    summaries[part] = Summary(SPARE * (mass[part] // threshold + 1))
                summaries[part].add(np.frombuffer(grams, np.uint64), np.frombuffer(counts, "<u4").astype(np.int64))
        for summary in summaries.values():
            yield pa.RecordBatch.from_arrays([pa.array(summary.at_least(threshold).view(np.int64))], ["gram"])

    parts = stored(texts.mapInArrow(summarise, "part long, mass long, grams binary, counts binary"), "summaries")
    mass = {r.part: r.whole for r in parts.groupBy("part").agg(F.sum("mass").alias("whole")).collect()}
    return parts.select("part", "grams", "counts").repartitionById(partitions, F.col("part").cast("int")).mapInArrow(merge, "gram long")


def phrase_counts(documents: DataFrame, threshold: int = 100) -> DataFrame:
    """Phrases of up to five words that a language has ``threshold`` times or more, as (lang, words, phrase, n).

    A phrase is lower-cased (A-Z) with a space between its words; it crosses no
    punctuation or line break.  Occurrences may overlap.  A row with no words
    and an empty phrase has the number of all words of its language.  Null
    texts have no words, and documents without a language are in ``und``.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    share = texts.sparkSession.sparkContext.broadcast
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = size // PARTITION_BYTES + 1
    words = share(bitmap(stored(frequent_words(texts, threshold), "words")))

    def pair_runs(p: Phrases) -> Iterator[np.ndarray]:
        yield p.of(2, p.marks(words.value, 1))[1]

    pairs = share(bitmap(stored(frequent_runs(texts, pair_runs, partitions, threshold), "pairs")))

    def longer_runs(p: Phrases) -> Iterator[np.ndarray]:
        usable = p.marks(pairs.value, 2, p.marks(words.value, 1))
        yield from (p.of(size, usable, 2)[1] for size in range(3, LONGEST + 1))

    longer = share(bitmap(stored(frequent_runs(texts, longer_runs, partitions, threshold), "runs")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in phrase_blocks(batches):
            w = p.w
            # The block's words with one space after each.
            spaced, first = gather(np.append(w.data, np.uint8(32)), w.starts, w.ends + 1)
            spaced[first[1:] - 1] = 32
            langs, text = pa.array(p.langs, pa.string()), w.text_of_word()
            yield rows(langs, np.zeros(len(langs), np.int64), pa.array([""] * len(langs), pa.string()), w.counts)
            usable = p.marks(words.value, 1)
            both = p.marks(pairs.value, 2, usable)
            for size in range(1, LONGEST + 1):
                starts, grams = p.of(size, both, 2) if size > 1 else p.of(1, usable)
                if size > 2:
                    known = marked(longer.value, grams)
                    starts, grams = starts[known], grams[known]
                _, at, counts = np.unique(grams, return_index=True, return_counts=True)
                at = starts[at]
                data, ends = gather(spaced, first[at], first[at + size] - 1)
                phrases = pa.StringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))
                yield rows(langs.take(pa.array(text[at])), np.full(len(at), size), phrases, counts)

    def rows(langs: pa.Array, sizes: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([langs, pa.array(sizes.astype(np.int32)), phrases, pa.array(counts.astype(np.int64))], ["lang", "words", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, words int, phrase string, n long")
    whole = counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    return stored(whole.where((F.col("n") >= threshold) | (F.col("words") == 0)), "phrases")


def collocations(documents: DataFrame, threshold: int = 100, percent: int = 100, most: int = 2000) -> DataFrame:
    """Each language's phrases of two to five words that most exceed chance, best first.

    Cut in two parts that occur ``l`` and ``r`` times, a phrase that occurs
    ``a`` times among ``n`` words scores 1000 a n / (l r), rounded down; its
    lowest-scoring cut counts, the first of equal ones.  A phrase within a
    longer one that has at least ``percent`` of its occurrences is left out.
    Columns: lang, rank, phrase, a, l, r, n, score.
    """
    counts = phrase_counts(documents, threshold)
    known = counts.where("words > 0").select("lang", "phrase", "n")
    found = counts.where("words > 1").withColumnRenamed("n", "a")
    inner = found.where("words > 2").select(
        "lang", F.col("a").alias("longer"), F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase")
    )
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = found.join(inner, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {percent} * a")
    cuts = alone.select("lang", "phrase", "words", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.selectExpr("*", "substring_index(phrase, ' ', cut) as left", "substring_index(phrase, ' ', cut - words) as right")
    cuts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    cuts = cuts.join(counts.where("words = 0").select("lang", "n"), "lang")
    score = F.expr("(cast(a as decimal(19, 0)) * 1000 * n) div (cast(l as decimal(19, 0)) * r)")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, root, "documents"))
