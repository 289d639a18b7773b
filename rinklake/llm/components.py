"""Connected components of large link tables, and a bounded filter for ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklake.llm.samples import stored


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``links`` has (a, b) long, the result (node, component).

    ``component`` is the smallest node that links reach.  Each round, every node
    joins the first of itself and its neighbours in a random order, and the
    links between the joined nodes remain.  So the links shrink by a constant
    factor, whatever the shape of the graph, and a hub costs one row for each
    task that counts it.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
    links = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        joined = both.groupBy("a").agg(F.min(rank("b")).alias("first"))
        joined = joined.select(F.col("a").alias("node"), F.least("first", rank("a"))["node"].alias("root"))
        joined = stored(joined, "joined")
        links = links.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b").where("x != y")
        links = stored(links.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if roots is None:
            roots = joined
        else:
            later = roots.join(joined.toDF("root", "next"), "root", "left")
            roots = later.select("node", F.coalesce("next", "root").alias("root"))
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stored(roots, "roots")
    least = roots.groupBy("root").agg(F.min("node").alias("component"))
    return stored(roots.join(least, "root").select("node", "component"), "components")


def among(rows: DataFrame, key: str, ids: DataFrame, bits: int = 1 << 25) -> DataFrame:
    """Those of ``rows`` whose ``key`` is among ``ids`` (one column), and a few others.

    It spares rows a shuffle before a join that would drop them anyway.  Each id
    sets one of ``bits`` bits, which travel to all tasks as at most ``bits`` / 64
    numbers.  With many more ids than ``bits`` most rows stay, and the join alone
    decides.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(bits))
    marks = ids.select(place(ids.columns[0]).alias("place")).groupBy(F.expr("place div 64").alias("_word"))
    marks = marks.agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("_marks"))
    found = rows.withColumn("_place", place(key)).join(F.broadcast(marks), F.expr("_place div 64 = _word and getbit(_marks, cast(_place % 64 as int)) = 1"), "left_semi")
    return found.drop("_place")
