"""Keep the stored games table current from game-collection pages arriving as a stream.

Each micro-batch lands its usable pages whose ``page_id`` was not seen
before (a re-delivered page changes nothing).  When every new page is newer
than the last applied snapshot, the new snapshots are applied in retrieval
order on top of the current table.  When a page arrives late, belonging to a
snapshot at or before the last applied one, the table is rebuilt from the
starting table by replaying every landed snapshot in order, so the result
is always the in-order replay whatever order pages arrive in.

Every applied step is written as a table version; a pointer file names the
current one.  Batch outputs live in folders named by batch id, so a batch
re-run after a failure resumes its own work instead of repeating it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.functions.json import ntz_literal
from rinklake.operators.replay import replay
from rinklake.plans import games
from rinklake.sources.snapshots import parse_pages
from rinklake.sources.tables import read_marker, read_table, workspace, write_marker
from rinklake.streaming.runner import read_log, run_until_caught_up, stream_table

_POINTER = "_current"


def _times(pages: DataFrame) -> list[dt.datetime]:
    return [r[0] for r in pages.select("retrieve_dtm").distinct().orderBy("retrieve_dtm").collect()]


def apply_batch(batch: DataFrame, batch_id: int, base: str, start_path: str) -> None:
    spark = batch.sparkSession
    pages_log = f"{base}/pages"
    usable = parse_pages(batch.dropDuplicates(["page_id"])).where("usable").select("page_id", "retrieve_dtm", "payload")
    seen = read_log(spark, pages_log, before=batch_id)
    if seen is not None:
        usable = usable.join(seen.select("page_id"), "page_id", "left_anti")
    usable.write.mode("overwrite").parquet(f"{pages_log}/batch={batch_id}")
    new = spark.read.parquet(f"{pages_log}/batch={batch_id}")
    new_times = _times(new)
    if not new_times:
        return
    pointer = read_marker(spark, f"{base}/{_POINTER}")
    landed = parse_pages(spark.read.parquet(pages_log).drop("batch"))
    run_dir = f"{base}/run_{batch_id}"
    if pointer is None:
        start, times = spark.read.parquet(start_path), _times(landed)
    else:
        last_iso, current_path = pointer.split("\t")
        last = dt.datetime.fromisoformat(last_iso)
        if min(new_times) > last:
            start, times = spark.read.parquet(current_path), new_times
        else:
            start, times = spark.read.parquet(start_path), _times(landed)
    replay(
        spark,
        start,
        times,
        lambda t: games.snapshot_rows(landed.where(F.col("retrieve_dtm") == ntz_literal(t))),
        games.apply_snapshot,
        run_dir,
    )
    stamp, version = read_marker(spark, f"{run_dir}/_applied").split("\t")
    write_marker(spark, f"{base}/{_POINTER}", f"{max(times).isoformat(sep=' ')}\t{run_dir}/{version}")


def games_upsert_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Run the page stream until caught up and return the current games table."""
    base = state_dir or workspace(spark, "games_upsert_stream", root)
    start_path = f"{base}/start"
    if read_marker(spark, f"{base}/_start_written") is None:
        read_table(spark, root, "game_store").write.mode("overwrite").parquet(start_path)
        write_marker(spark, f"{base}/_start_written", "1")
    run_until_caught_up(
        stream_table(spark, root, "game_feed"),
        lambda df, bid: apply_batch(df, bid, base, start_path),
        f"{base}/_checkpoint",
    )
    pointer = read_marker(spark, f"{base}/{_POINTER}")
    if pointer is None:
        return spark.read.parquet(start_path)
    return spark.read.parquet(pointer.split("\t")[1])
