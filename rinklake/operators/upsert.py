"""Keyed upsert: the next version of a current-state table.

Parquet tables cannot be merged in place, so an upsert returns the whole
next table for the caller to write to a new location.  The merge is one
``full_outer`` join on the key, with a presence marker on each side so that
null keys (which never match) and absent rows are told apart, followed by
one ``when`` per column.  Both sides shuffle once by key; on a table that is
already stored bucketed or partitioned by the key, Spark reuses that layout.

Rules:

* a change row whose key matches stored rows updates each of them (the
  stored ``create_dtm`` survives, ``update_dtm`` becomes the change time),
  unless ``frozen`` says the stored row must be left alone;
* a change row whose key matches no stored row is inserted with both
  audit columns set to the change time; a null key is always inserted;
* stored rows without a change stay; nothing is ever deleted.

Gates that decide which incoming rows count as changes are applied by the
caller before the merge (see :func:`gate_anti`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IN = "_in_"

# Name of the incoming change time inside a ``frozen`` expression.
INCOMING_AT = "_in__at"


def fail_on_conflicts(changes: DataFrame, key: str, what: str) -> DataFrame:
    """Return ``changes``, failing the job when a non-null key holds two different rows.

    The check is a one-row aggregate evaluated as a scalar subquery inside
    the plan, so the error surfaces when the result is computed and no extra
    action runs on the driver.  Callers pass rows already de-duplicated.
    """
    dups = (
        changes.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("k"))
    )
    guard = dups.select(
        F.when(
            F.col("n") > 0,
            F.raise_error(F.concat(F.lit(f"conflicting {what} rows for {key} "), F.col("k").cast("string"))),
        ).otherwise(F.lit(True))
    ).scalar()
    return changes.where(F.coalesce(guard.cast("boolean"), F.lit(True)))


def gate_anti(incoming: DataFrame, stored: DataFrame, on: list[str], condition: Column | None = None) -> DataFrame:
    """Incoming rows for which no stored row matches (``NOT EXISTS``).

    Equality on ``on`` uses ``=``, so a null on either side never matches and
    such rows always pass.  ``condition`` may add tests over the stored row
    (columns prefixed ``_t_``) and the incoming row.
    """
    s = stored.select(*[F.col(c).alias(f"_t_{c}") for c in stored.columns])
    cond = None
    for c in on:
        e = incoming[c] == s[f"_t_{c}"]
        cond = e if cond is None else cond & e
    if condition is not None:
        cond = cond & condition
    return incoming.join(s, cond, "left_anti")


def merge_changes(
    stored: DataFrame,
    changes: DataFrame,
    key: str,
    fields: list[str],
    changed_at: str,
    frozen: Column | None = None,
) -> DataFrame:
    """Apply ``changes`` (at most one per non-null key) to ``stored``.

    ``fields`` are the non-key, non-audit columns copied on update;
    ``changed_at`` names the change rows' time column.  ``frozen`` is an
    expression over stored columns and the incoming time (column
    ``INCOMING_AT``) that, when true, leaves the stored row untouched.
    Output columns: key, fields, ``create_dtm``, ``update_dtm``.
    """
    c = changes.select(
        F.lit(True).alias("_c"),
        *[F.col(x).alias(_IN + x) for x in [key, *fields]],
        F.col(changed_at).alias(INCOMING_AT),
    )
    t = stored.select(F.lit(True).alias("_t"), key, *fields, "create_dtm", "update_dtm")
    j = t.join(c, t[key] == c[_IN + key], "full_outer")
    frozen_now = F.coalesce(frozen, F.lit(False)) if frozen is not None else F.lit(False)
    has_t = F.col("_t").isNotNull()
    has_c = F.col("_c").isNotNull()
    update = has_t & has_c & ~frozen_now
    insert = ~has_t
    out = []
    for x in [key, *fields]:
        out.append(F.when(insert | update, F.col(_IN + x)).otherwise(F.col(x)).alias(x))
    out.append(F.when(insert, F.col(INCOMING_AT)).otherwise(F.col("create_dtm")).alias("create_dtm"))
    out.append(F.when(insert | update, F.col(INCOMING_AT)).otherwise(F.col("update_dtm")).alias("update_dtm"))
    return j.select(*out)
