"""Apply a sequence of snapshots to a table, one stored version per snapshot.

Each snapshot depends on the table left by the previous one, so snapshots
are applied in ascending retrieval time.  Every step is a distributed job
(gate and merge) whose result is written as a new version; the next step
reads that version back, which keeps lineage short and makes each step
restartable.  A marker records the last applied snapshot time, so a run that was
stopped continues from there if its inputs are unchanged.  After a finished
run, or over other inputs, the replay starts again.

The loop runs on the driver over snapshot *times* only: their number grows
with the calendar (one per load), not with the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.sources.tables import read_marker, write_marker


def _stamp(t: dt.datetime) -> str:
    return t.strftime("%Y%m%dT%H%M%S%f")


def digest(table: DataFrame) -> str:
    """Row count and sum of row hashes, equal for equal rows in any order."""
    total = F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))
    return "{}:{}".format(*table.agg(F.count("*"), total).first())


def by_time(rows: DataFrame, time: str, path: str) -> tuple[DataFrame, dict[dt.datetime, Column]]:
    """Store snapshot rows in a folder for each ``time``; returns the table and a filter for each time.

    A step that uses its filter reads the files of its own snapshot only.
    """
    rows.withColumn("snapshot", F.col(time).cast("string")).hint("rebalance", "snapshot").write.mode("overwrite").partitionBy("snapshot").parquet(path)
    table = rows.sparkSession.read.schema(f"{rows._jdf.schema().toDDL()}, snapshot string").parquet(path)
    times = table.groupBy("snapshot").agg(F.first(time).alias("time")).collect()
    return table, {r.time: F.col("snapshot") == r.snapshot for r in times}


def replay(
    spark: SparkSession,
    start: DataFrame,
    times: list[dt.datetime],
    snapshot_at: Callable[[dt.datetime], DataFrame],
    apply: Callable[[DataFrame, DataFrame], DataFrame],
    state_dir: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply ``snapshot_at(t)`` for every ``t`` in ``times`` (ascending) and return the final table.

    ``source`` holds the raw snapshots; with ``start`` and ``times`` it tells
    whether a stopped run had the same inputs.
    """
    marker_path, inputs_path = f"{state_dir}/_applied", f"{state_dir}/_inputs"
    inputs = " ".join([digest(start), digest(source) if source is not None else "", *map(_stamp, sorted(times))])
    if read_marker(spark, inputs_path) != inputs:
        write_marker(spark, marker_path, "")
        write_marker(spark, inputs_path, inputs)
    done = read_marker(spark, marker_path)
    current = start
    last = None
    if done:
        last_stamp, version = done.split("\t")
        current = spark.read.parquet(f"{state_dir}/{version}")
        last = last_stamp
    for t in sorted(times):
        stamp = _stamp(t)
        if last is not None and stamp <= last:
            continue
        version = f"v_{stamp}"
        apply(current, snapshot_at(t)).write.mode("overwrite").parquet(f"{state_dir}/{version}")
        write_marker(spark, marker_path, f"{stamp}\t{version}")
        current = spark.read.parquet(f"{state_dir}/{version}")
        last = stamp
    write_marker(spark, inputs_path, "finished")
    return current
