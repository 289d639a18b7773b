"""Near copies among embeddings, found by product quantisation.

A coarse codebook deals the vectors, scaled to length one, into inverted lists,
one for each centroid and label.  What a vector differs from its centroid is
cut into subspaces, each stored as a one-byte code.  A query visits every list
that can hold a near copy, reads squared distances off a table of its distances
to the codewords, and computes the exact cosine of the few that come close.

No near copy is missed.  How far a code lies from its vector is stored with it,
so the triangle inequality bounds the true distance.  In the same way a list is
passed over only if the boundary between it and the query's own list is farther
away than a near copy can be.

Links are counted where they are found, and each task hands on a spanning
forest of them.  So a large group of near copies costs no row for each pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.llm.components import components
from rinklake.llm.samples import bounded_sample, stored
from rinklake.sources.tables import read_table

SLACK = 1e-5
BLOCK = 1024


@dataclass
class Codebook:
    """``centroids`` (lists x dimensions) and ``words`` (subspaces x codewords x dimensions of one)."""

    centroids: np.ndarray
    words: np.ndarray


def unit_vectors(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors scaled to length one; shorter ones are filled up with zeros, which changes no cosine."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.list_value_length(column).to_numpy()
    values = column.flatten().to_numpy().astype(np.float64)
    x = np.zeros((len(lengths), max(size, int(lengths.max(initial=0)))))
    row = np.repeat(np.arange(len(lengths)), lengths)
    x[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def k_means(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.random.default_rng(11).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        own = nearest(x, centres)
        size = np.bincount(own, minlength=len(centres))
        for d in range(x.shape[1]):
            total = np.bincount(own, x[:, d], len(centres))
            centres[:, d] = np.where(size > 0, total / np.maximum(size, 1), centres[:, d])
    return centres


def train(sample: np.ndarray, lists: int, subspaces: int, codewords: int) -> Codebook:
    centroids = k_means(sample, max(1, min(lists, len(sample) // 16)))
    rest = sample - centroids[nearest(sample, centroids)]
    width = -(-sample.shape[1] // subspaces)
    rest = np.pad(rest, ((0, 0), (0, width * subspaces - sample.shape[1])))
    words = [k_means(rest[:, i * width : (i + 1) * width], min(codewords, len(rest))) for i in range(subspaces)]
    return Codebook(centroids, np.stack(words))


def subspaces_of(rest: np.ndarray, book: Codebook) -> np.ndarray:
    """Differences from centroids, cut into subspaces (vectors x subspaces x dimensions of one)."""
    count, _, width = book.words.shape
    return np.pad(rest, ((0, 0), (0, count * width - rest.shape[1]))).reshape(len(rest), count, width)


def encoder(book: Codebook, radius: float) -> Column:
    """Function of an embedding: its list, its code, the code's error, and all lists from its own on that near copies may be in."""
    between = np.sqrt(((book.centroids[:, None] - book.centroids) ** 2).sum(axis=2)) + 1e-12

    @F.arrow_udf("struct<home: int, code: binary, error: double, lists: array<int>>")
    def encode(embedding: pa.Array) -> pa.Array:
        x = unit_vectors(embedding, book.centroids.shape[1])
        distances = 1 + (book.centroids**2).sum(axis=1) - 2 * x @ book.centroids.T
        home = distances.argmin(axis=1)
        boundary = (distances - distances.min(axis=1, keepdims=True)) / (2 * between[home])
        near = (boundary <= radius) & (np.arange(len(book.centroids)) >= home[:, None])
        rest = subspaces_of(x - book.centroids[home], book)
        codes = np.column_stack([nearest(rest[:, i], words) for i, words in enumerate(book.words)])
        decoded = book.words[np.arange(len(book.words)), codes]
        error = np.sqrt(((rest - decoded) ** 2).sum(axis=(1, 2)))
        ends = np.append(0, np.cumsum(near.sum(axis=1))).astype(np.int32)
        return pa.StructArray.from_arrays(
            [
                pa.array(home.astype(np.int32)),
                pa.array([c.tobytes() for c in codes.astype(np.uint8)], type=pa.binary()),
                pa.array(error),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(near)[1].astype(np.int32))),
            ],
            ["home", "code", "error", "lists"],
        )

    return encode


def searcher(book: Codebook, cosine: float, radius: float):
    """Finds the near copies between the queries and the entries of one block of a list.

    Returns for each vector the copies that it is linked with, and for each
    linked vector one that links within the block lead to.
    """

    def search(table: pa.Table) -> pa.Table:
        entry = table["entry"].to_numpy()
        x = unit_vectors(table["embedding"], book.centroids.shape[1])
        ids, homes, copies = (table[c].to_numpy() for c in ("vec_id", "home", "copies"))
        e, q = np.flatnonzero(entry), np.flatnonzero(~entry)
        code = np.frombuffer(b"".join(table["code"].take(pa.array(e)).to_pylist()), dtype=np.uint8).reshape(len(e), -1)
        error = table["error"].to_numpy()[e]
        left, right = [e[:0]], [e[:0]]
        for k in range(0, len(q), 64) if len(e) else ():
            some = q[k : k + 64]
            rest = subspaces_of(x[some] - book.centroids[table["list"][0].as_py()], book)
            squares = np.zeros((len(some), len(e)))
            for i, words in enumerate(book.words):
                squares += (((rest[:, i, None] - words) ** 2).sum(axis=2))[:, code[:, i]]
            a, b = np.nonzero(np.sqrt(squares) - error <= radius)
            a, b = some[a], e[b]
            once = (homes[a] < homes[b]) | ((homes[a] == homes[b]) & (ids[a] < ids[b]))
            a, b = a[once], b[once]
            linked = np.einsum("ij,ij->i", x[a], x[b]) >= cosine
            left.append(a[linked])
            right.append(b[linked])
        a, b = np.concatenate(left), np.concatenate(right)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        # Rows of one vector, as a query and as an entry, start with the same id; the least id then spreads along links.
        least, before = ids.copy(), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, a, before[b])
            np.minimum.at(least, b, before[a])
        some = links > 0
        columns = [pa.array(ids[some]), pa.array(least[some]), pa.array(links[some].astype(np.int64))]
        return pa.Table.from_arrays(columns, ["a", "b", "links"])

    return search


def near_copies(
    vectors: DataFrame, cosine: float = 0.98, sample: int = 20_000, subspaces: int = 16, codewords: int = 64
) -> DataFrame:
    """Links between vectors with the same label whose cosine is at least ``cosine``.

    ``vectors`` has (vec_id, embedding, label).  Columns of the result: vec_id;
    ``n_links``, other vectors linked directly; ``component_id``, the smallest
    vec_id that links reach; ``kept``, whether that is the vector itself.  A
    vector or label that is null, and a vector that is empty, all zero or has a
    null or non-finite part, links with nothing.  So do vectors of different
    lengths with one another.  The codebook comes from about ``sample`` vectors;
    every vector is indexed and searched for.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
    rows = vectors.where("vec_id is not null").select("vec_id", "embedding", "label", F.coalesce(usable, F.lit(False)).alias("usable"))
    whole = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies"))
    whole = stored(whole, "vector-classes")
    count = whole.count()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = whole.agg(F.max(F.size("embedding"))).first()[0]
    chosen = bounded_sample(whole, "class", sample).select("embedding").toArrow()["embedding"]
    chosen = unit_vectors(chosen if len(chosen) else whole.limit(1).toArrow()["embedding"], size)
    book = train(chosen, min(1024, 1 + int(count**0.5) // 4), subspaces, codewords)
    radius = (2 - 2 * cosine) ** 0.5 + SLACK

    coded = whole.withColumn("c", encoder(book, radius)("embedding"))
    coded = coded.select(F.col("class").alias("vec_id"), "label", F.size("embedding").alias("size"), "embedding", "copies", "c.*")
    coded = stored(coded, "vector-codes")
    place = ["label", "size", "list"]
    queries = coded.withColumn("list", F.explode("lists"))
    entries = coded.withColumn("list", F.col("home"))
    sizes = queries.groupBy(place).agg(
        F.ceil(F.count("*") / BLOCK).alias("query_blocks"), F.ceil(F.sum((F.col("home") == F.col("list")).cast("int")) / BLOCK).alias("entry_blocks")
    )
    own = lambda count: F.pmod(F.xxhash64("vec_id"), count)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = ["vec_id", "embedding", "copies", "home", "code", "error", *place, "entry", "query_block", "entry_block"]
    sizes = sizes.where("entry_blocks > 0")
    asked = queries.join(sizes, place).withColumn("query_block", own(F.col("query_blocks"))).withColumn("entry_block", every("entry_blocks"))
    held = entries.join(sizes, place).withColumn("entry_block", own(F.col("entry_blocks"))).withColumn("query_block", every("query_blocks"))
    both = asked.withColumn("entry", F.lit(False)).select(columns).union(held.withColumn("entry", F.lit(True)).select(columns))
    found = both.groupBy(*place, "query_block", "entry_block").applyInArrow(searcher(book, cosine, radius), "a long, b long, links long")
    found = stored(found, "vector-links")

    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "class")
    groups = components(found.select("a", "b")).toDF("class", "component")
    result = whole.join(links, "class", "left").join(groups, "class", "left")
    result = result.select("label", "embedding", "copies", "links", F.coalesce("component", "class").alias("component"))
    linked = rows.join(result.withColumn("usable", F.lit(True)), ["label", "embedding", "usable"], "left")
    component = F.coalesce("component", "vec_id")
    return linked.select(
        "vec_id",
        (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"),
    )


def embedding_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_copies(read_table(spark, root, "embeddings"))
