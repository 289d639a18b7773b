"""Collection responses: pages whose body is ``{"data": [element, ...]}``.

The games, teams and seasons collections arrive as saved response bodies.
A body is *usable* when it parses as a JSON object whose ``data`` key holds
an array.  These helpers parse each body once, flag usable
ones and turn them into one row per element, all with built-in expressions
so the work stays in the JVM and spreads over the scan's partitions.

Elements stay JSON text, which is read where its fields are needed.  So an
element of an odd shape costs no other, and a repeated key is no error: the
last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_pages(pages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``data`` (the page's elements as JSON text, or null) and ``usable`` to raw pages.

    ``usable`` is true exactly when the body is one JSON object with a ``data``
    array; an empty array is usable.
    """
    # Within an array, text after a complete value makes the body unparsable.
    found = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<struct<data: array<string>>>")
    alone = F.when(F.size("_found") == 1, F.get("_found", F.lit(0)).getField("data"))
    parsed = pages.withColumn("_found", found).withColumn("data", alone).drop("_found")
    return parsed.withColumn("usable", F.col("data").isNotNull())


def unusable_reason(payload: str = "payload") -> Column:
    """Why a page is not usable: its body is no JSON value, or one without a ``data`` array."""
    one_value = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    return F.when(one_value, F.lit("no_data")).otherwise(F.lit("unparsable"))


def distinct_pages(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """One row per page id; rows that share a page id are copies.

    ``dropDuplicates`` plans as an aggregate with a map-side partial step, so
    even a page copied a huge number of times shrinks to one row per task
    before the shuffle.
    """
    return pages.dropDuplicates([key])


def elements(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per entry of each usable page's ``data`` array.

    Output: the ``keep`` columns, ``element_index`` (0-based) and ``element``
    (JSON text; a JSON string without its quotes).  Empty arrays give no rows.
    """
    return pages.where("usable").select(
        *keep, F.posexplode("data").alias("element_index", "element")
    ).withColumn("element_index", F.col("element_index").cast("bigint"))


def object_elements(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Like :func:`elements`, keeping only entries that are JSON objects."""
    return elements(pages, keep).where(F.col("element").startswith("{"))
