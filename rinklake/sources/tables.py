"""Reading and writing tables.

Tables are Parquet directories (or single Parquet files) under a root folder
that the caller names.  Jobs that must persist intermediate or final tables
write them under a *workspace*: the shared folder named by the session's
``spark.checkpoint.dir``.  That folder is read from the session; only when
it is unset (a local session) does the library pick a fresh local one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Where a row is stored: its file, and its number there.
PLACE = ["_file", "_row"]

#: Rows that a reader of Parquet files holds at a time.
BATCH_ROWS = 128
_BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    p = os.path.join(root, f"{name}.parquet")
    if root.startswith(("/", "file:")) and not os.path.exists(p.removeprefix("file:")):
        alt = os.path.join(root, name)
        if os.path.exists(alt.removeprefix("file:")):
            return alt
    return p


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    read_few_bodies(spark)
    return spark.read.parquet(table_path(root, name))


def read_few_bodies(spark: SparkSession) -> None:
    """Have the session read Parquet in batches of at most ``BATCH_ROWS`` rows; a smaller setting stays.

    A reader holds a whole batch in memory that Spark neither counts nor spills.
    With bodies of a hundred kilobytes, Spark's own 4096 rows take half a gigabyte a task.
    """
    if int(spark.conf.get(_BATCH_SETTING)) > BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, BATCH_ROWS)


def with_places(table: DataFrame) -> DataFrame:
    """Add to each row of a table read from Parquet files the columns ``PLACE``."""
    return table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def at_places(table: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``table`` at the places of ``chosen``; both have the columns ``PLACE``, which the result lacks.

    So a query can choose among rows by a few narrow columns and then read the
    wide ones, which are never shuffled.  The chosen places reach all tasks as
    one bit for each stored row, 64 to a number.
    """
    block = F.expr("_row div 64").alias("_block")
    marks = chosen.groupBy("_file", block).agg(F.expr("bit_or(shiftleft(1L, cast(_row % 64 as int)))").alias("_marks"))
    found = table.select("*", block).join(F.broadcast(marks), ["_file", "_block"])
    return found.where("getbit(_marks, cast(_row % 64 as int)) = 1").select([c for c in table.columns if c not in PLACE])


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a fresh local one if unset."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rinklake-"))
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, job: str, *scope: str) -> str:
    """Stable folder for one job over one set of inputs.

    ``scope`` (typically the input root) is hashed into the path so that
    two different inputs never share state, while a rerun over the same
    inputs finds its earlier progress and resumes from it.
    """
    tag = hashlib.sha1("\x00".join(scope).encode()).hexdigest()[:16] if scope else "default"
    return f"{checkpoint_base(spark).rstrip('/')}/rinklake/{job}/{tag}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the table read back.

    Reading back cuts the lineage, so later stages start from stored rows
    instead of recomputing, and a lost executor only costs its own tasks.
    """
    write_table(df, path, "overwrite")
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system the session uses."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Atomically publish a small text marker (write to a temporary name, then rename)."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(jpath):
        fs.delete(jpath, False)
    fs.rename(tmp, jpath)


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
