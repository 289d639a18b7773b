"""Groups of documents whose sets of word n-grams are similar.

Two documents are linked when the Jaccard similarity of their sets is at least
a given percentage.  The links are found in three steps, each on fewer rows:

1. Documents with equal sets form one class, which its smallest id stands for.
2. Classes that agree in most of a few min-hashes are compared with one leader
   each.  That joins large groups of near copies without forming their pairs.
3. All links left between different groups are found by prefix filtering.  With
   n-grams ordered from rare to frequent, two similar sets share one among
   their first few.  Candidates that pass the length, positional and suffix
   filters are compared once in full.  A few numbers that travel with each set
   tell the join how much two sets differ at least, so that large groups of
   documents with a passage in common don't come out of it as pairs.

The order of n-grams uses counts over all documents in a table of fixed size.
Any order gives the same links; a better one gives fewer candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.llm.components import among, components
from rinklake.llm.samples import stored, summed
from rinklake.llm.text import SPACES, Runs, Words, mix, text_bytes, word_blocks
from rinklake.sources.tables import read_table

BUCKETS = 1 << 20
PARTS = 256
HASHES = 8
BANDS = 4
BITS = [f"b{k}" for k in range(PARTS // 64)]
ODD = f"struct<{', '.join(f'{b}: long' for b in BITS)}>"
SEEDS = np.random.default_rng(7).integers(0, 1 << 63, HASHES, dtype=np.uint64)


def ngram_sets(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, as hashes in order within each text, and where each text's begin.

    A text with fewer words is one n-gram as a whole; one without words has none.
    """
    counts = np.where(w.counts > 0, np.maximum(w.counts - n + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + w.first[:-1][text]
    grams = Runs(w.hashes).hashes(starts, np.minimum(starts + n, w.first[1:][text]))
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def signatures(n: int) -> Column:
    """Function of a text column: set size, a 128-bit digest of the set, its min-hashes, and how many n-grams fall into each part.

    The parts split all possible hashes evenly.  They are left null for a set
    with more n-grams in one part than a byte can count.  ``odd`` has a bit for
    each part, set if the number there is odd.
    """

    @F.arrow_udf(f"struct<n: long, x: long, y: long, least: array<long>, parts: binary, odd: {ODD}>")
    def sign(text: pa.Array) -> pa.Array:
        sizes, digest, least = np.zeros(len(text), np.int64), np.zeros((2, len(text)), np.uint64), np.zeros((len(text), HASHES), np.uint64)
        parts: list[bytes | None] = []
        odd = np.zeros((len(text), PARTS // 8), np.uint8)
        for w in word_blocks(text, lower=True):
            grams, first = ngram_sets(w, n)
            some = np.flatnonzero(np.diff(first))
            sizes[w.lo : w.hi] = np.diff(first)
            place = np.repeat(np.arange(w.hi - w.lo), np.diff(first)) * PARTS + (grams >> np.uint64(56)).astype(np.int64)
            counts = np.bincount(place, minlength=PARTS * (w.hi - w.lo)).reshape(-1, PARTS)
            parts += [c.astype(np.uint8).tobytes() if c.max() < 256 else None for c in counts]
            odd[w.lo : w.hi] = np.packbits(counts & 1, axis=1)
            for k in (0, 1) if len(some) else ():
                digest[k, w.lo + some] = np.add.reduceat(mix(grams + SEEDS[k]), first[some])
            for k in range(HASHES) if len(some) else ():
                least[w.lo + some, k] = np.minimum.reduceat(mix(grams ^ SEEDS[k]), first[some])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1, dtype=np.int32) * HASHES), pa.array(least.view(np.int64).ravel()))
        bits = pa.StructArray.from_arrays([pa.array(b) for b in np.ascontiguousarray(odd.view(np.int64).T)], BITS)
        columns = [pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digest), lists, pa.array(parts, type=pa.binary()), bits]
        return pa.StructArray.from_arrays(columns, ["n", "x", "y", "least", "parts", "odd"])

    return sign


def frequencies(texts: DataFrame, n: int, breaks: np.ndarray = SPACES) -> np.ndarray:
    """How many texts' n-grams fall into each of a fixed number of buckets; a text counts once for each n-gram."""

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for w in word_blocks(batch.column(0), breaks, lower=True):
                total += np.bincount((ngram_sets(w, n)[0] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        return total

    found = summed(texts.select("text"), count)
    return np.minimum(found, (1 << 31) - 1).astype(np.int32) if len(found) else np.zeros(BUCKETS, dtype=np.int32)


def prefixes(n: int, percent: int, frequency: np.ndarray) -> Column:
    """Function of a text column: the n-grams, rare ones first, among which every similar set has one of its first."""

    @F.arrow_udf("array<long>")
    def prefix(text: pa.Array) -> pa.Array:
        sizes, parts = np.zeros(len(text), dtype=np.int64), [np.zeros(0, dtype=np.uint64)]
        for w in word_blocks(text, lower=True):
            grams, first = ngram_sets(w, n)
            size = np.diff(first)
            doc = np.repeat(np.arange(len(size)), size)
            order = np.argsort((doc << 32) + frequency[(grams % np.uint64(BUCKETS)).astype(np.int64)], kind="stable")
            keep = np.where(size > 0, size - -(-size * percent // 100) + 1, 0)
            rank = np.arange(len(doc)) - first[:-1][doc]
            parts.append(grams[order][rank < keep[doc]])
            sizes[w.lo : w.hi] = keep
        ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int64)))

    return prefix


def may_be_similar(percent: int) -> Column:
    """Suffix filter: two sets share at most, in each part of the hashes, what the set with fewer there has."""

    @F.arrow_udf("boolean")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.ones(len(a), dtype=bool)
        both = np.flatnonzero(a.is_valid().to_numpy(zero_copy_only=False) & b.is_valid().to_numpy(zero_copy_only=False))
        x, y = (text_bytes(side.take(pa.array(both)))[0].reshape(-1, PARTS) for side in (a, b))
        most = np.minimum(x, y).sum(axis=1, dtype=np.int64)
        out[both] = most * (100 + percent) >= percent * (x.sum(axis=1, dtype=np.int64) + y.sum(axis=1, dtype=np.int64))
        return pa.array(out)

    return compare


def similar(n: int, percent: int) -> Column:
    """Function of two text columns: whether their sets are similar enough."""

    @F.arrow_udf("boolean")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        out = np.zeros(len(a), dtype=bool)
        for k in range(0, len(a), 256):
            sides = []
            for text in (a.slice(k, 256), b.slice(k, 256)):
                sets = [ngram_sets(w, n) for w in word_blocks(text, lower=True)]
                size = np.concatenate([np.diff(first) for _, first in sets])
                sides.append((np.concatenate([grams for grams, _ in sets]), np.repeat(np.arange(len(size)), size), size))
            (grams_a, pair_a, size_a), (grams_b, pair_b, size_b) = sides
            keys_a, keys_b = (mix(g + p.astype(np.uint64)) for g, p in ((grams_a, pair_a), (grams_b, pair_b)))
            common = np.isin(keys_a, keys_b)
            shared = np.bincount(pair_a[common], minlength=len(size_a))
            out[k : k + 256] = (shared > 0) & (100 * shared >= percent * (size_a + size_b - shared))
        return pa.array(out)

    return compare


def verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are similar; ``classes`` has the documents' ``parts``."""
    parts = classes.select("doc_id", "parts")
    pairs = pairs.select("a", "b").distinct().join(parts.toDF("a", "parts_a"), "a").join(parts.toDF("b", "parts_b"), "b")
    pairs = stored(pairs.where(may_be_similar(percent)("parts_a", "parts_b")).select("a", "b"), "pairs")
    ids = pairs.select("a").union(pairs.select("b")).distinct()
    needed = among(texts.select("doc_id", "text"), "doc_id", ids)
    both = pairs.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b")
    return stored(both.where(similar(n, percent)("text_a", "text_b")).select("a", "b"), "similar")


def leader_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Each class with the first class that has the same min-hash, if they agree in most others."""
    rows = classes.where("n > 0").select("doc_id", "n", "least")
    bands = rows.select("doc_id", "n", "least", F.posexplode(F.slice("least", 1, BANDS)).alias("band", "value"))
    leader = bands.groupBy("band", "value").agg(F.min("doc_id").alias("a"), F.count("*").alias("members")).where("members > 1")
    pairs = bands.join(leader, ["band", "value"]).where("doc_id != a").select("a", F.col("doc_id").alias("b"), F.col("least").alias("own")).distinct()
    agree = F.size(F.filter(F.zip_with("own", "least", lambda x, y: x == y), lambda same: same))
    return pairs.join(rows.select(F.col("doc_id").alias("a"), "least"), "a").where(agree >= HASHES * percent // 100 - 1).select("a", "b")


def close(a: str, b: str, percent: int) -> Column:
    """Whether two sets, as structs (n, odd), may be similar; true if one of them is null.

    Each part whose number of n-grams is odd in one set and even in the other
    holds at least one n-gram that only one of them has.
    """
    size = F.col(f"{a}.n") + F.col(f"{b}.n")
    apart = sum((F.bit_count(F.col(f"{a}.odd.{k}").bitwiseXOR(F.col(f"{b}.odd.{k}"))) for k in BITS), F.lit(0))
    near = (apart * (100 + percent) <= size * (100 - percent)) & (100 * F.col(f"{a}.n") >= percent * F.col(f"{b}.n"))
    return F.coalesce(near & (F.col(f"{a}.n") <= F.col(f"{b}.n")), F.lit(True))


def prefix_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Candidates between groups that share an n-gram of their prefixes: ``rows`` has (doc_id, part, set, grams).

    ``set`` is a struct (n, odd).  Groups meet first, and then their documents.
    A group with one document for an n-gram brings its set along, so the joins
    compare sets as early as they can.
    """
    keys = stored(rows.select("doc_id", "part", "set", F.posexplode("grams").alias("place", "gram")), "prefixes")
    groups = keys.groupBy("gram").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x != y").select("gram")
    keys = stored(keys.join(groups, "gram"), "shared-prefixes")
    # The smaller set needs a shorter prefix, as it must share more of itself.
    short = keys.where(f"place <= set.n - ceil(2 * {percent} * set.n / {100 + percent})")
    a, b = (side.select("gram", *(F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "part", "set", "place"))) for side, name in ((short, "a"), (keys, "b")))
    only = lambda rows, name: rows.groupBy("gram", f"part_{name}").agg(F.count("*").alias("members"), F.min(f"set_{name}").alias("set")).select(
        "gram", f"part_{name}", F.when(F.col("members") == 1, F.col("set")).alias(f"only_{name}")
    )
    meeting = only(a, "a").join(only(b, "b"), "gram").where((F.col("part_a") != F.col("part_b")) & close("only_a", "only_b", percent))
    pairs = meeting.join(a, ["gram", "part_a"]).where(close("set_a", "only_b", percent))
    pairs = pairs.join(b, ["gram", "part_b"]).where(close("set_a", "set_b", percent) & F.expr("set_a.n < set_b.n or doc_id_a < doc_id_b"))
    most = "1 + least(place_a, place_b) + least(set_a.n - place_a, set_b.n - place_b) - 1"
    pairs = pairs.where(f"({most}) * {100 + percent} >= {percent} * (set_a.n + set_b.n)")
    return pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))


def similar_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """For each document, as (doc_id, n_shingles, component_id), the size of its set and its group.

    A group holds all documents that links reach from one another; its id is
    the smallest doc_id.  A-Z count as lower case and words end at white space.
    A null text or one without words has an empty set and is linked with none.
    Rows without a doc_id are left out; of repeated ids each row is returned.
    """
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    signed = stored(texts.select("doc_id", signatures(n)("text").alias("s")).select("doc_id", "s.*"), "signatures")
    classes = signed.where("n > 0").groupBy("n", "x", "y").agg(F.min("doc_id").alias("class"))
    members = signed.join(classes, ["n", "x", "y"], "left").select("doc_id", "n", F.coalesce("class", "doc_id").alias("class"), "least", "parts", "odd")
    members = stored(members, "members")
    own = stored(members.where("n > 0 and doc_id = class").dropDuplicates(["doc_id"]), "own")
    near = components(verified(leader_pairs(own, percent), own, texts, n, percent))
    parts = own.join(near.toDF("doc_id", "part"), "doc_id", "left").select("doc_id", F.struct("n", "odd").alias("set"), F.coalesce("part", "doc_id").alias("part"))
    parts = stored(parts, "parts")
    grams = texts.select("doc_id", prefixes(n, percent, frequencies(texts, n))("text").alias("grams"))
    links = verified(prefix_pairs(parts.join(grams, "doc_id"), percent), own, texts, n, percent)
    ends = links.join(parts.select(F.col("doc_id").alias("a"), F.col("part").alias("x")), "a")
    ends = ends.join(parts.select(F.col("doc_id").alias("b"), F.col("part").alias("y")), "b")
    whole = components(ends.select(F.col("x").alias("a"), F.col("y").alias("b")))
    found = parts.join(whole.toDF("part", "whole"), "part", "left").select(F.col("doc_id").alias("class"), F.coalesce("whole", "part").alias("component"))
    return members.join(found, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have at least 90 % in common."""
    return similar_groups(read_table(spark, root, "documents"), 3, 90)
