"""Groups words that differ in one letter, and finds the usual form of rare ones.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words have nearly equal letter counts: the squared distance of
the count vectors is 1 after an insertion and at most 2 after a replacement.  So
the distances of all words of a block come from one matrix product, and only the
few pairs within 2 are compared letter by letter.

One edit leaves the first or the second half of a word as it is.  Words are
therefore compared only within blocks of words of one length or one letter more
that share a half.  Large blocks are cut into parts, and each two parts
form a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.llm.samples import stored
from rinklake.llm.text import gather, word_blocks
from rinklake.sources.tables import read_table

#: Letters are those of Latin-1; the range has two signs, which count as letters.
NO_LETTERS = "[^A-Za-zÀ-ÿ]+"
SHORTEST = 5
#: Letter counts have so many columns; a letter with an accent may share one with another letter.
COLUMNS = 64
#: One matrix product compares so many words with those that follow.
TILE = 1024
#: A block has about twice as many words at most.
PART_WORDS = 8192


def altered(word: str, mark: int) -> str:
    """The word without the letter that ``mark`` falls on."""
    k = mark % len(word)
    return word[:k] + word[k + 1 :]


def word_counts(documents: DataFrame, slips: int | None = None, shortest: int = SHORTEST) -> DataFrame:
    """How often each word of ``shortest`` letters or more occurs, as (word, n); A-Z count as lower case.

    With ``slips``, about one word of a document in so many loses a letter, the
    same wherever it stands in that document.  That plants spelling mistakes,
    whose right forms are known, to measure how well they are found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = pc.replace_substring_regex(batch.column(1).cast(pa.large_string()).fill_null(""), NO_LETTERS, " ")
            keys = [f"{i}:".encode() for i in batch.column(0).to_pylist()]
            for w in word_blocks(letters, lower=True, block_bytes=1 << 22):
                # Only letters with accents have two bytes, and these begin with the same one.
                accents = np.append(0, np.cumsum(w.data == 0xC3))
                long = np.flatnonzero(w.ends - w.starts - accents[w.ends] + accents[w.starts] >= shortest)
                text = w.text_of_word()[long]
                order = np.lexsort((w.hashes[long], text))
                long, text = long[order], text[order]
                new = np.ones(len(long), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (w.hashes[long][1:] != w.hashes[long][:-1])
                first = np.flatnonzero(new)
                times, at = np.diff(np.append(first, len(long))), long[first]
                if slips:
                    data, own = w.data.tobytes(), [crc32(k) for k in keys[w.lo : w.hi]]
                    spans = zip(w.starts[at].tolist(), w.ends[at].tolist(), text[first].tolist())
                    marks = np.array([crc32(data[a:b], own[t]) for a, b, t in spans], dtype=np.int64)
                    slipped = marks % slips == 0
                    words = [altered(w.word(i).decode(), m) for i, m in zip(at[slipped], marks[slipped].tolist())]
                    kept = [len(word) >= shortest for word in words]
                    yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(times[slipped])], ["word", "n"]).filter(pa.array(kept, pa.bool_()))
                    at, times = at[~slipped], times[~slipped]
                _, one, same = np.unique(w.hashes[at], return_index=True, return_inverse=True)
                data, ends = gather(w.data, w.starts[at[one]], w.ends[at[one]])
                words = pa.StringArray.from_buffers(len(one), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))
                yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(same, times, len(one)).astype(np.int64))], ["word", "n"])

    rows = documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def halves(size: str, skipped: int) -> str:
    """The two blocks of a word for words of ``size`` letters; a longer word skips one in the middle."""
    head = f"struct({size} as size, true as head, substring(word, 1, ({size}) div 2) as half)"
    return f"array({head}, struct({size} as size, false as head, substring(word, ({size}) div 2 + {skipped + 1}) as half))"


def blocks_of(words: DataFrame) -> DataFrame:
    """Every word in each of its blocks, as (size, head, block, part, crossed, word, n).

    A block is for words of ``size`` letters and of one more, all with the same
    first half (``head``) or second half.  In a block that is ``crossed``, only
    words of different parts are to be compared.
    """
    keys = F.explode(F.expr(f"concat({halves('length(word)', 0)}, {halves('length(word) - 1', 1)})"))
    keyed = words.select("word", "n", keys.alias("key")).select("word", "n", "key.size", "key.head", F.xxhash64("key").alias("block"))
    large = keyed.groupBy("block").count().where(F.col("count") > PART_WORDS).select("block", F.expr(f"cast(ceil(count / {PART_WORDS}) as int) as parts"))
    dealt = keyed.join(large, "block", "left").withColumn("part", F.expr("cast(coalesce(pmod(xxhash64(word), parts), 0) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, coalesce(parts, 1) - 1)")))
    both = F.when(F.col("parts").isNull(), F.col("block")).otherwise(F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")))
    return dealt.select("size", "head", both.alias("block"), "part", (F.col("part") != F.col("other")).alias("crossed"), "word", "n")


class Block:
    """Words of whole blocks, which follow one another."""

    def __init__(self, rows: pa.Table):
        self.size, self.head, self.block, self.part, self.crossed = (rows[c].to_numpy() for c in ("size", "head", "block", "part", "crossed"))
        words = [w.encode("latin-1") for w in rows["word"].to_pylist()]
        self.length = np.array([len(w) for w in words], dtype=np.int64)
        self.ends = np.cumsum(self.length)
        self.data = np.frombuffer(b"".join(words), dtype=np.uint8)
        place = np.repeat(np.arange(len(words)), self.length) * COLUMNS + self.data % COLUMNS
        self.letters = np.bincount(place, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of words of a block whose squared distance is at most 2."""
        norm = (self.letters**2).sum(axis=1)
        edges = np.append(np.flatnonzero(self.block[1:] != self.block[:-1]) + 1, len(self.block))
        for a in range(0, len(norm), TILE):
            b = min(a + TILE, len(norm))
            end = edges[np.searchsorted(edges, b - 1, side="right")]
            apart = norm[a:b, None] + norm[None, a:end] - 2 * (self.letters[a:b] @ self.letters[a:end].T)
            x, y = np.nonzero(apart < 2.5)
            x, y = x[x < y] + a, y[x < y] + a
            fit = (self.block[x] == self.block[y]) & (~self.crossed[x] | (self.part[x] != self.part[y]))
            # Two words that are both a letter longer meet in the block of their own length.
            fit &= (self.length[x] == self.size[x]) | (self.length[y] == self.size[y])
            yield x[fit], y[fit]

    def shared(self, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """How many letters the words have in common from the start (``step`` 1) or the end (-1)."""
        least = np.minimum(self.length[x], self.length[y])
        first = [self.ends[w] - self.length[w] if step > 0 else self.ends[w] - 1 for w in (x, y)]
        same, open_ = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        while len(open_):
            open_ = open_[same[open_] < least[open_]]
            at = same[open_] * step
            open_ = open_[self.data[first[0][open_] + at] == self.data[first[1][open_] + at]]
            same[open_] += 1
        return same

    def near(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of near words.  A pair that has both halves in common is left to the block of the first."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for x, y in self.candidates():
            head, tail = self.shared(x, y, 1), self.shared(x, y, -1)
            near = head + tail >= np.maximum(self.length[x], self.length[y]) - 1
            near &= self.head[x] | (head < self.size[x] // 2)
            found.append((x[near], y[near]))
        return tuple(np.concatenate(side) for side in zip(*found))


def near_words(words: DataFrame) -> DataFrame:
    """All near words of each word, as (word, near, near_n); ``words`` has (word, n), each word once."""

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        x, y = Block(rows).near()
        x, y = pa.array(np.concatenate([x, y])), pa.array(np.concatenate([y, x]))
        yield from pa.table({"word": rows["word"].take(x), "near": rows["word"].take(y), "near_n": rows["n"].take(y)}).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            block = held["block"].to_numpy()
            whole = np.flatnonzero(block[1:] != block[:-1]) + 1
            if len(whole) and whole[-1] >= TILE:
                yield from pairs(held.slice(0, whole[-1]))
                held = held.slice(whole[-1])
        if held is not None and len(held):
            yield from pairs(held)

    dealt = blocks_of(words).repartition("block").sortWithinPartitions("size", "block")
    return dealt.mapInArrow(compare, "word string, near string, near_n long")


def roots(forms: DataFrame) -> DataFrame:
    """Where following ``forms`` (word, form) from each word ends, as (word, root).

    Each round doubles the steps taken, so few are needed for chains of any length.
    """
    found = stored(forms.toDF("word", "root"), "roots")
    while True:
        further = found.join(found.toDF("root", "next"), "root", "left")
        found = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def spelling_variants(counts: DataFrame, least: int = 3, times: int = 2) -> DataFrame:
    """The usual form of every word that occurs ``least`` times or more; ``counts`` has (word, n).

    A word's ``form`` is its most frequent near word (of equally frequent ones
    the first by code points) if that occurs at least ``times`` as often, else
    null.  ``root`` is where following the forms ends: the word itself if it has
    none.  ``n_near`` counts the near words, and ``form_n`` is how often the form
    occurs.  Words are of Latin-1 letters.
    """
    words = stored(counts.where(F.col("n") >= least).select("word", "n"), "vocabulary")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.near", (-F.col("best.less")).alias("near_n"))
    usual = F.col("near_n") >= times * F.col("n")
    found = stored(found.select("word", "n", "n_near", F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    ends = roots(found.where("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Usual forms of the documents' words, in which one word in 97 has lost a letter."""
    return spelling_variants(word_counts(read_table(spark, root, "documents"), slips=97))
