"""Jobs that fetch play-by-play documents: keyed fetch and incremental backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.functions.json import ntz_literal
from rinklake.jobs.games import games_replay_snapshots
from rinklake.operators.backlog import pending_keys
from rinklake.operators.fetch import fetch_to
from rinklake.plans import facts
from rinklake.plans.backfill import backfill, new_run_dir
from rinklake.plans.documents import BACKLOG_TYPES, finished_games, pending_games
from rinklake.sources.documents import read_fetches, stage_new, staged_documents
from rinklake.sources.tables import materialize, path_exists, read_table, workspace


def keyed_fetch(
    spark: SparkSession,
    root: str,
    template: str,
    max_rate: float = 2.0,
    partitions: int = 8,
    out: str | None = None,
    **options,
) -> DataFrame:
    """Fetch one document per pending game id; return key, address, status, body and error as stored."""
    pending = pending_games(read_table(spark, root, "game_store"), read_table(spark, root, "pbp_fetches"))
    path = out or new_run_dir(workspace(spark, "keyed_fetch", root))
    return fetch_to(pending, "game_id", template, path, max_rate=max_rate, partitions=partitions, **options)


def incremental_backfill(
    spark: SparkSession,
    root: str,
    template: str,
    batch_size: int | None = 100,
    seed_from_fetches: bool = True,
    state_dir: str | None = None,
    max_rounds: int | None = None,
    **fetch_options,
) -> DataFrame:
    """Backfill until nothing is pending; one status row per game tried in this run.

    The staged table lives under ``state_dir`` and persists across runs; on
    the first run it is seeded with the staged documents of the stored fetch
    results (unless ``seed_from_fetches`` is false).
    """
    base = state_dir or workspace(spark, "backfill", root)
    staged_path = f"{base}/staged_documents"
    if seed_from_fetches and not path_exists(spark, f"{staged_path}/_SUCCESS"):
        staged_documents(read_fetches(spark, root)).write.mode("overwrite").parquet(staged_path)
    return backfill(
        spark,
        read_table(spark, root, "game_store"),
        staged_path,
        new_run_dir(base),
        template,
        batch_size,
        max_rounds=max_rounds,
        **fetch_options,
    )


def backfill_to_facts(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2024, 12, 1), out: str | None = None) -> DataFrame:
    """Bring the documents of newly finished games into the play and roster tables; one row per staged document.

    Fetch results from before ``since`` are staged already.  Later ones answer the
    requests for finished games that were not: of these, each document's first
    valid answer is appended to the staged documents, which are never replaced.
    Both fact tables are then rebuilt from all staged documents.  Returns how many
    rows each document gave them.
    """
    base = out or new_run_dir(workspace(spark, "backfill_to_facts", root))
    fetches, late = read_fetches(spark, root), F.col("retrieve_dtm") >= ntz_literal(since)
    before = materialize(staged_documents(fetches.where(~late)), f"{base}/staged_documents")
    finished = finished_games(games_replay_snapshots(spark, root, f"{base}/games"), BACKLOG_TYPES)
    pending = pending_keys(finished, "game_id", before.select("game_id")).select(F.col("game_id").alias("requested_game_id"))
    staged = stage_new(fetches.where(late), f"{base}/staged_documents", asked=pending)
    docs = facts.parse_documents(staged)
    plays = materialize(facts.shred_plays(docs), f"{base}/play_by_play")
    roster = materialize(facts.shred_roster(docs), f"{base}/game_roster")
    rows = plays.select("game_id", F.lit(1).alias("play"), F.lit(0).alias("spot")).union(roster.select("game_id", F.lit(0), F.lit(1)))
    counts = rows.groupBy("game_id").agg(F.sum("play").alias("plays"), F.sum("spot").alias("roster_spots"))
    found = staged.select("game_id", late.alias("newly_staged")).join(counts, "game_id", "left")
    return found.select("game_id", "newly_staged", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("plays", "roster_spots")))
