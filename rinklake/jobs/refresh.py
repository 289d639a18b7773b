"""The whole load in one run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rinklake.jobs.backfill import backfill_to_facts
from rinklake.jobs.games import games_replay_snapshots
from rinklake.jobs.seasons import seasons_replay_snapshots, teams_reload
from rinklake.plans.backfill import new_run_dir
from rinklake.plans.completeness import season_completeness
from rinklake.sources.tables import materialize, workspace


def refresh_all_tables(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2024, 12, 1), out: str | None = None) -> DataFrame:
    """Bring games, seasons, teams, documents, plays and rosters up to date; report how complete each season is.

    All tables are written under one folder, ``out`` or a new one for the run.
    Documents fetched before ``since`` count as staged, as in ``backfill_to_facts``.
    That job replays the games first; the table is then read from its state, not built twice.
    """
    base = out or new_run_dir(workspace(spark, "refresh", root))
    documents = materialize(backfill_to_facts(spark, root, since, base), f"{base}/documents_report")
    games = games_replay_snapshots(spark, root, f"{base}/games")
    seasons = seasons_replay_snapshots(spark, root, f"{base}/seasons")
    return season_completeness(games, seasons, teams_reload(spark, root, f"{base}/teams"), documents)
