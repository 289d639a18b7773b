"""Incremental backfill of play-by-play documents.

Repeat until nothing is pending: take the pending finished games (not staged
and not yet tried in this run), fetch the next batch, write the results,
and append the new valid documents to the staged table.  A rerun starts
from what is stored, so staged games are never fetched again; a game that
failed is tried once per run, so a key that never returns its document
cannot keep the loop going forever.

Each round takes one batch.  Where the permitted rate allows several batches a
minute, their rounds share one distributed fetch and one anti-join append, so
that the number of Spark jobs follows the time that requests take and not the
number of games; an interrupted run loses what it fetched in about a minute.
A game of such a joint fetch is requested even if an earlier batch of it was
answered with that game's document.  With ``batch_size=None`` every pending key
is fetched in a single round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinklake.operators.backlog import batch_keys, pending_keys
from rinklake.operators.fetch import fetch_to
from rinklake.plans.documents import BACKLOG_TYPES, finished_games
from rinklake.sources.documents import stage_new
from rinklake.sources.tables import PLACE, path_exists, with_places

#: Batches are fetched together as long as their requests fit into so many seconds.
FETCH_SECONDS = 60

STATUS_SCHEMA = "game_id bigint, status string, http_status int, error string, round int"


def _as_fetch_rows(results: DataFrame, first_id: int) -> DataFrame:
    """Stored fetch results in the fetch-result table's shape, with their places."""
    return with_places(results).select(
        (F.lit(first_id) + F.monotonically_increasing_id()).alias("fetch_id"),
        F.col("key").alias("requested_game_id"),
        "retrieve_dtm",
        "http_status",
        "payload",
        *PLACE,
    )


def rounds_at_once(batch_size: int | None, max_rate: float) -> int:
    """How many whole batches the permitted rate lets through in ``FETCH_SECONDS``; at least one."""
    return max(1, int(FETCH_SECONDS * max_rate) // batch_size) if batch_size else 1


def backfill(
    spark: SparkSession,
    games: DataFrame,
    staged_path: str,
    run_dir: str,
    template: str,
    batch_size: int | None = 100,
    types=BACKLOG_TYPES,
    max_rounds: int | None = None,
    max_rate: float = 2.0,
    **fetch_options,
) -> DataFrame:
    """Fetch and stage documents until no pending game is left untried; one status row per tried game.

    ``max_rounds`` stops early (as an interrupted run would); a later run
    picks up from the staged table.
    """
    wanted = finished_games(games, types)
    tried_path = f"{run_dir}/tried"
    round_no = 0
    while max_rounds is None or round_no < max_rounds:
        loaded = [spark.read.parquet(staged_path).select("game_id")] if path_exists(spark, staged_path) else []
        tried = [spark.read.parquet(tried_path).select("game_id")] if path_exists(spark, tried_path) else []
        pending = pending_keys(wanted, "game_id", *loaded, *tried)
        rounds = rounds_at_once(batch_size, max_rate)
        if max_rounds is not None:
            rounds = min(rounds, max_rounds - round_no)
        batch = batch_keys(pending, "game_id", batch_size and batch_size * rounds)
        number = F.lit(round_no)
        if rounds > 1:
            # The ordered limit has gathered these few keys already.
            number += F.floor((F.row_number().over(Window.orderBy("game_id")) - 1) / batch_size)
        batch = batch.select("game_id", number.cast("int").alias("round"))
        batch_path = f"{run_dir}/batch_{round_no:05d}"
        batch.write.mode("overwrite").parquet(batch_path)
        batch = spark.read.parquet(batch_path)
        if batch.limit(1).count() == 0:
            break
        results = fetch_to(batch, "game_id", template, f"{run_dir}/fetched_{round_no:05d}", max_rate=max_rate, **fetch_options)
        stage_new(_as_fetch_rows(results, round_no << 40), staged_path)
        status = results.join(
            spark.read.parquet(staged_path).select(F.col("game_id").alias("key"), F.lit(True).alias("_ok")),
            "key",
            "left",
        ).join(batch.withColumnRenamed("game_id", "key"), "key").select(
            F.col("key").alias("game_id"),
            F.when(F.col("_ok"), F.lit("staged")).otherwise(F.lit("failed")).alias("status"),
            "http_status",
            "error",
            "round",
        )
        status.write.mode("append").parquet(tried_path)
        round_no += rounds
    if not path_exists(spark, tried_path):
        return spark.createDataFrame([], STATUS_SCHEMA)
    return spark.read.parquet(tried_path)


def new_run_dir(base: str) -> str:
    """A fresh folder for one run's fetch results and progress."""
    return f"{base}/runs/{uuid.uuid4().hex}"
