"""Held-out splits, bounded samples of labelled rows, and calibration."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.sources.tables import checkpoint_base


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one run under the session's shared checkpoint folder."""
    return f"{checkpoint_base(spark).rstrip('/')}/rinklake-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that no later stage repeats its work."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows of one fold, dealt by the CRC-32 of the key as text; a null key is in the fold."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(True))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of ``rows``, or all if they are fewer, chosen by a hash of the key."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(share * (1 << 20)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts of about ``most`` labelled documents, as (doc_id, text, label).

    The chosen ids number at most about ``most`` whatever the corpus size, so
    they are broadcast and the texts are found in one scan without a shuffle.
    Rows without an id or a label are left out; of a document's different
    labels the largest counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    chosen = bounded_sample(known, "doc_id", most).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id")


def summed(rows: DataFrame, total: Callable[[Iterator[pa.RecordBatch]], np.ndarray], chunk: int = 4096) -> np.ndarray:
    """Sum over all tasks of the array that ``total`` makes of a task's rows.

    The arrays travel in chunks, each added up by a task of its own, so only
    the sum reaches the session's process.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = total(batches).astype(np.float64)
        parts = [values[k : k + chunk].tobytes() for k in range(0, len(values), chunk)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())], ["chunk", "sums"])

    def add(table: pa.Table) -> pa.Table:
        whole = sum(np.frombuffer(c.as_py()) for c in table["sums"])
        return pa.table({"chunk": table["chunk"][:1], "sums": pa.array([whole.tobytes()], pa.binary())})

    kind = "chunk long, sums binary"
    found = rows.mapInArrow(emit, kind).groupBy("chunk").applyInArrow(add, kind).orderBy("chunk").collect()
    return np.frombuffer(b"".join(r.sums for r in found))


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression with an intercept (last), by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    if len(np.unique(y)) < 2:
        w[-1] = 4.0 if len(y) and y[0] else -4.0
        return w
    for _ in range(rounds):
        p = logistic(x @ w)
        slope = x.T @ (y - p) - ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))
