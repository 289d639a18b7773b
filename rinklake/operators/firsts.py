"""Keep the first row per key.

``first_per_key`` keeps, for every key, the row that sorts first by the given
columns, considering only rows flagged valid.  It is an aggregate
(``min_by``) rather than a window, so Spark runs a partial aggregate on the
map side: a key that holds a third of all rows is reduced to one row per
input task before the shuffle, and no task ever sees a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    key: str | list[str],
    order: list[str | Column],
    valid: Column | None = None,
    carry: list[str] | None = None,
) -> DataFrame:
    """One row per key: the valid row with the smallest ``order``.

    Keys with no valid row give nothing.  Rows with a null key are never
    valid.  ``carry`` lists the columns to return besides the key (default:
    all other columns).  Ties in ``order`` pick any of the tied rows, so the
    order should end in a column that is unique up to exact copies.

    The keys are returned from the aggregated value rather than the grouping
    key, so filters that later queries infer on the key (an inner join adds
    ``key IS NOT NULL``) stop at the aggregate instead of being pushed into
    the scan, where they would re-evaluate whatever expression derives the
    key (often a JSON parse) a second time.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = carry if carry is not None else [c for c in df.columns if c not in keys]
    ok = F.lit(True) if valid is None else F.coalesce(valid, F.lit(False))
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    value = F.struct(ok.alias("_valid"), *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], *[F.col(c) for c in cols])
    ordering = F.struct((~ok).alias("_invalid"), *order_cols)
    picked = df.groupBy(*keys).agg(F.min_by(value, ordering).alias("_first"))
    return picked.where(F.col("_first._valid")).select(
        *[F.col("_first").getField(f"_key_{i}").alias(k) for i, k in enumerate(keys)],
        *[F.col("_first").getField(c).alias(c) for c in cols],
    )
