"""Jobs that answer questions about games, teams, players and shots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.functions.json import json_long
from rinklake.functions.spec import typed_columns
from rinklake.jobs.facts import plays_of
from rinklake.jobs.games import games_replay_snapshots
from rinklake.plans import consistency, facts, forecast, leads, players, shots, standings, teams
from rinklake.plans.columns import PLAY_FIELDS
from rinklake.sources.documents import read_fetches, staged_documents
from rinklake.sources.tables import materialize, read_table, workspace


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Every team's regular-season record, points and rank."""
    names = teams.current_teams(read_table(spark, root, "team_feed"))
    return standings.standings(read_table(spark, root, "game_store"), read_table(spark, root, "season_store"), names)


def player_season_totals(spark: SparkSession, root: str) -> DataFrame:
    """Games, goals, assists and points of every player, by season and game type."""
    staged = materialize(staged_documents(read_fetches(spark, root)), workspace(spark, "player_totals_staged", root))
    docs = facts.parse_documents(staged)
    season = F.from_json("payload", "season string, gameType string")
    games = staged.select("game_id", season.alias("doc")).select("game_id", json_long(F.col("doc.season")).alias("season_id"), json_long(F.col("doc.gameType")).alias("game_type"))
    return players.season_totals(facts.shred_plays(docs), facts.shred_roster(docs), games)


def penalty_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Penalty minutes of each team by game and period."""
    return players.penalty_minutes(plays_of(spark, root))


def expected_goals(spark: SparkSession, root: str) -> DataFrame:
    """Every shot with its chance to score from where it was taken."""
    return shots.expected_goals(materialize(shots.shots(plays_of(spark, root)), workspace(spark, "shots", root)))


def win_rate_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """How often the home team wins, by minute and lead.

    Only the plays with a running score are read from a body, before documents are chosen.
    """
    scores = ["play_detail_home_score", "play_detail_away_score"]
    fields = [f for f in PLAY_FIELDS if f.name in ("play_period_num", "play_time_in_period", *scores)]
    body = F.col("payload")
    parts = {
        "plays": facts.plays_with(body, fields, [f.path for f in fields if f.name in scores]),
        "played": F.size(F.from_json(body, "plays array<string>").getField("plays")) > 0,
    }
    staged = staged_documents(read_table(spark, root, "pbp_fetches"), parts).where("played").drop("played")
    staged = materialize(staged, workspace(spark, "running_scores", root))
    goals = staged.select("game_id", F.explode("plays").alias("play")).select("game_id", *typed_columns(F.col("play"), fields))
    return leads.win_rate_by_lead(goals, staged, read_table(spark, root, "game_store"))


def game_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Final games compared with their plays and rosters."""
    staged = materialize(staged_documents(read_fetches(spark, root)), workspace(spark, "consistency_staged", root))
    docs = facts.parse_documents(staged)
    plays = materialize(facts.shred_plays(docs), workspace(spark, "consistency_plays", root))
    return consistency.game_consistency(read_table(spark, root, "game_store"), plays, facts.shred_roster(docs))


def game_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Games still to be decided after all snapshots, with the home team's chance to win."""
    return forecast.forecast(games_replay_snapshots(spark, root))
