"""Backlog operators: which keys still need work, and the next batch of them.

``pending_keys`` is a plain left anti join after removing duplicate and null
keys, so it shuffles (or, when AQE sees a small side, broadcasts) like any
join and never relies on a forced broadcast.  ``not_in`` keeps SQL's
three-valued ``NOT IN`` semantics for callers that need them, expressed as
an anti join plus two scalar flags instead of a null-aware broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pending_keys(wanted: DataFrame, key: str, *loaded: DataFrame) -> DataFrame:
    """Distinct non-null ``key`` values of ``wanted`` found in none of ``loaded``.

    Each ``loaded`` frame must have a column named ``key``.
    """
    out = wanted.where(F.col(key).isNotNull()).select(key).distinct()
    for done in loaded:
        out = out.join(done.where(F.col(key).isNotNull()).select(key).distinct(), key, "left_anti")
    return out


def not_in(rows: DataFrame, key: str, values: DataFrame, value: str) -> DataFrame:
    """Rows whose ``key`` is ``NOT IN`` the ``value`` column, with SQL null semantics.

    * a null among the values empties the result;
    * no values at all keeps every row, even one with a null key;
    * otherwise rows with a non-null key absent from the values.

    Repeated rows stay repeated.  The two flags are one-row aggregates used
    as scalar subqueries, so no row pairs are formed.
    """
    flags = values.agg(
        F.coalesce(F.max(F.col(value).isNull().cast("int")), F.lit(0)).alias("has_null"),
        F.count(F.lit(1)).alias("n"),
    )
    has_null = flags.select("has_null").scalar()
    n_values = flags.select("n").scalar()
    kept = rows.join(
        values.where(F.col(value).isNotNull()).select(F.col(value).alias(key)).distinct(), key, "left_anti"
    )
    return kept.where((has_null == 0) & (F.col(key).isNotNull() | (n_values == 0)))


def next_batch(pending: DataFrame, key: str, size: int | None) -> DataFrame:
    """One row holding the ``size`` smallest pending keys, ascending (all if ``size`` is None).

    The ordered limit runs as a per-task top-k followed by a merge, so only
    ``size`` keys per task move.  With no pending keys the array is empty.
    """
    keys = pending.select(key)
    if size is not None:
        keys = keys.orderBy(key).limit(size)
    return keys.agg(F.sort_array(F.collect_list(key)).alias(f"{key}s"))


def batch_keys(pending: DataFrame, key: str, size: int | None) -> DataFrame:
    """The next batch as rows (one per key) rather than one array."""
    keys = pending.select(key)
    if size is not None:
        keys = keys.orderBy(key).limit(size)
    return keys


def url_for(template: str, key: Column) -> Column:
    """``template`` with every ``{id}`` replaced by the key in plain decimal."""
    return F.replace(F.lit(template), F.lit("{id}"), key.cast("string"))
