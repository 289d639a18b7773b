"""Removes passages that an earlier document already has.

A passage repeats if a window of 50 consecutive words also starts somewhere in
a document with a smaller id.  Comparing all windows would move every word 50
times.  Instead each window has a minimiser, the least hash among its word
12-grams, which neighbouring windows mostly share.  Consecutive windows with
the same one travel together as one packed string to the minimiser's bucket,
where sorting the windows finds the first document of each.

Two things keep rare text and hot text at home.  A minimiser that only one
document has cannot be in a repeated window, so its windows stay.  And of
windows that repeat within one task's block of documents only the first goes.

A minimiser of very many documents, such as that of a common line, would fill
one task's memory.  Its windows travel one by one, each to the bucket of its own
hash, where the first document comes first and nothing has to be held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.llm.text import Runs, Words, mix, word_blocks
from rinklake.sources.tables import read_table

GRAM = 12

#: Documents with the same minimiser from which its windows travel one by one.
MANY = 1000


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of every window of ``size`` words within a text."""
    counts = np.maximum(w.counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    return text, np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + w.first[:-1][text]


def minimisers(w: Words, starts: np.ndarray, size: int) -> np.ndarray:
    """The least hash among the 12-grams (or shorter, in small windows) of each window."""
    gram = min(GRAM, size)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    begins = np.arange(len(w.hashes) - gram + 1)
    least, span, width = Runs(w.hashes).hashes(begins, begins + gram), 1, size - gram + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[starts], least[starts + width - span])


def repeats(groups: np.ndarray, hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """True for each window that a document with a smaller id has in the same group."""
    order = np.lexsort((ids, hashes, groups))
    g, h, i = groups[order], hashes[order], ids[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (g[1:] != g[:-1]) | (h[1:] != h[:-1])
    out = np.zeros(len(order), dtype=bool)
    out[order] = i > i[new][np.cumsum(new) - 1] if len(order) else False
    return out


def runs(*columns: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of runs of consecutive ``places`` with equal ``columns``."""
    new = np.ones(len(places), dtype=bool)
    new[1:] = places[1:] != places[:-1] + 1
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    first = np.flatnonzero(new)
    return first, np.append(first[1:], len(places))[: len(first)] - 1


def rows(bucket, ids, starts, ends, packed, window=None) -> pa.RecordBatch:
    columns = [pa.array(bucket), pa.array(ids), pa.array(starts), pa.array(ends), pa.array(packed, type=pa.binary())]
    columns.append(pa.nulls(len(ids), pa.int64()) if window is None else pa.array(window))
    return pa.RecordBatch.from_arrays(columns, ["bucket", "doc_id", "start", "end", "packed", "window"])


#: ``packed`` has a string of windows and ``window`` the hash of a single one; a row with neither is a range found to repeat.
ROWS = "bucket long, doc_id long, start long, end long, packed binary, window long"


def row_keys(lists: pa.Array) -> np.ndarray:
    """A key for each value of each row's list, in order."""
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    return np.sort(mix(lists.flatten().to_numpy().view(np.uint64) + row.astype(np.uint64)))


def document_minimisers(size: int) -> Column:
    """Function of a text column: the distinct minimisers of its windows."""

    @F.arrow_udf("array<long>")
    def find(text: pa.Array) -> pa.Array:
        sizes, parts = np.zeros(len(text), dtype=np.int64), [np.zeros(0, dtype=np.uint64)]
        for w in word_blocks(text):
            doc, starts = windows(w, size)
            least = minimisers(w, starts, size)
            order = np.lexsort((least, doc))
            doc, least = doc[order], least[order]
            new = np.ones(len(doc), dtype=bool)
            new[1:] = (doc[1:] != doc[:-1]) | (least[1:] != least[:-1])
            parts.append(least[new])
            sizes[w.lo : w.hi] = np.bincount(doc[new], minlength=w.hi - w.lo)
        ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int64)))

    return find


def pack(size: int):
    """Sends windows with a shared minimiser to its bucket, or to their own if it is frequent, but reports those that repeat within a block at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            wanted, frequent = row_keys(batch.column(2)), row_keys(batch.column(3))
            for w in word_blocks(batch.column(1)):
                doc, starts = windows(w, size)
                least = minimisers(w, starts, size)
                keys = mix(least + (doc + w.lo).astype(np.uint64))
                near = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
                keep = wanted[near] == keys
                doc, starts, least, keys = doc[keep], starts[keep], least[keep], keys[keep]
                hashes = Runs(w.hashes).hashes(starts, starts + size)
                again = repeats(least, hashes, ids[w.lo + doc])
                alone = ~again & np.isin(keys, frequent)
                if alone.any():
                    d, s, h = doc[alone], starts[alone] - w.first[doc[alone]], hashes[alone]
                    yield rows(mix(h ^ least[alone]).view(np.int64), ids[w.lo + d], s, s + size, [None] * len(d), h.view(np.int64))
                for here in (True, False):
                    own = (again == here) & ~alone
                    d, s, m = doc[own], starts[own], least[own]
                    a, b = runs(d, *(() if here else (m,)), places=s)
                    own = ids[w.lo + d[a]]
                    from_word, to_word = s[a], s[b] + size
                    text = [None] * len(a) if here else [
                        w.data[i:j].tobytes() for i, j in zip(w.starts[from_word].tolist(), w.ends[to_word - 1].tolist())
                    ]
                    bucket = mix(own.astype(np.uint64)) if here else m[a]
                    base = w.first[d[a]]
                    yield rows(bucket.view(np.int64), own, from_word - base, to_word - base, text)

    return run


def later_windows(batch: pa.RecordBatch, first: tuple[int, int, int] | None) -> tuple[pa.RecordBatch, tuple[int, int, int]]:
    """Of single windows in order, those that an earlier document has, and the last window's bucket, hash and first document.

    ``first`` is what the batch before returned.
    """
    bucket, ids, starts, ends, window = (batch.column(c).to_numpy() for c in ("bucket", "doc_id", "start", "end", "window"))
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (window[1:] != window[:-1])
    least = ids[new][np.cumsum(new) - 1]
    if first and first[:2] == (bucket[0], window[0]):
        least[np.cumsum(new) == 1] = first[2]
    again = ids > least
    found = rows(bucket[again], ids[again], starts[again], ends[again], [None] * int(again.sum()))
    return found, (int(bucket[-1]), int(window[-1]), int(least[-1]))


def sort_buckets(size: int):
    """Finds repeated windows in buckets that arrive in order; passes on what was reported before."""

    def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        reported = pc.is_null(table["packed"])
        yield from table.filter(reported).to_batches()
        table = table.filter(pc.invert(reported)).combine_chunks()
        if not len(table):
            return
        bucket, ids, begin = (table[c].to_numpy() for c in ("bucket", "doc_id", "start"))
        found = []
        for w in word_blocks(table["packed"].chunk(0)):
            row, starts = windows(w, size)
            found.append((w.lo + row, Runs(w.hashes).hashes(starts, starts + size), starts - w.first[row]))
        row, hashes, at = (np.concatenate(c) for c in zip(*found))
        again = repeats(bucket[row], hashes, ids[row])
        row, at = row[again], at[again]
        a, b = runs(row, places=at)
        own = row[a]
        yield rows(bucket[own], ids[own], begin[own] + at[a], begin[own] + at[b] + size, [None] * len(a))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        first = None
        for batch in batches:
            single = pc.is_valid(batch.column("window"))
            if alone := batch.filter(single):
                found, first = later_windows(alone, first)
                yield found
                batch = batch.filter(pc.invert(single))
            if not len(batch):
                continue
            bucket = batch.column(0).to_numpy()
            cut = int(np.searchsorted(bucket, bucket[-1]))
            if cut or (held and held[-1].column(0)[-1].as_py() != bucket[0]):
                yield from settle(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from settle(pa.Table.from_batches(held))

    return run


def without(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Each text's words outside the given ranges, joined by one space, with the numbers of all and of removed words."""
    out = []
    for t, a, b in zip(text.to_pylist(), starts.to_pylist(), ends.to_pylist()):
        words = (t or "").encode().split()
        kept, at = [], 0
        for i, j in sorted(zip(a or [], b or [])):
            kept += words[at:i]
            at = max(at, j)
        kept += words[at:]
        out.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept).decode()})
    return pa.array(out, type=pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))


def windows_by_bucket(texts: DataFrame, size: int, many: int) -> DataFrame:
    """The windows of ``texts`` (doc_id, text) that may repeat, as rows for :func:`sort_buckets`."""
    seen = texts.select("doc_id", F.explode(document_minimisers(size)("text")).alias("value"))
    counted = seen.groupBy("value").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("documents"))
    shared = counted.where("a != b").select("value", F.when(F.col("documents") > many, F.col("value")).alias("frequent"))
    lists = F.collect_set("value").alias("shared"), F.collect_set("frequent").alias("frequent")
    wanted = seen.join(shared, "value").groupBy("doc_id").agg(*lists)
    return texts.join(wanted, "doc_id").select("doc_id", "text", "shared", "frequent").mapInArrow(pack(size), ROWS)


def remove_repeats(documents: DataFrame, size: int = 50, many: int = MANY) -> DataFrame:
    """Documents without the passages of ``size`` or more words that one with a smaller doc_id has.

    Columns: doc_id, n_words, n_removed, and ``text``, the kept words joined by
    one space.  Passages are judged on the texts as given, not on what is left.
    Words end at white space and are compared as they stand.  A null text has no
    words.  Rows without a doc_id are left out; rows that share one are treated
    as one document whose texts do not repeat each other.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    packed = windows_by_bucket(texts, size, many).repartition("bucket").sortWithinPartitions("bucket", "window", "doc_id")
    found = packed.mapInArrow(sort_buckets(size), ROWS)
    ranges = found.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    cut = F.arrow_udf(without, "struct<n_words: long, n_removed: long, text: string>")
    return texts.join(ranges, "doc_id", "left").select("doc_id", cut("text", "starts", "ends").alias("r")).select("doc_id", "r.*")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier documents, with a digest of the words kept."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
