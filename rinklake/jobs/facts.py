"""Jobs over staged play-by-play documents: fact tables and scoring analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.functions.spec import typed_columns
from rinklake.plans import facts, scoring
from rinklake.plans.columns import PLAY_FIELDS
from rinklake.sources.documents import read_fetches, staged_documents
from rinklake.sources.tables import materialize, read_table, workspace


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return staged_documents(read_fetches(spark, root))


def _rosters(spark: SparkSession, root: str) -> DataFrame:
    """Staged documents of which only the roster spots were read, so that no whole body is shuffled."""
    doc = F.from_json("payload", facts.document_schema([], [], facts.ROSTER_FIELDS))
    return staged_documents(read_table(spark, root, "pbp_fetches"), {"doc": doc})


def plays_of(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Play fact rows of the staged documents, computed (not written)."""
    return facts.shred_plays(facts.parse_documents(_staged(spark, root)), now)


def play_fact(spark: SparkSession, root: str, now=None, out: str | None = None) -> DataFrame:
    """Rebuild the play fact table in full and return it as stored."""
    path = out or workspace(spark, "play_by_play", root)
    return materialize(plays_of(spark, root, now), path)


def game_roster(spark: SparkSession, root: str, now=None, out: str | None = None) -> DataFrame:
    """Rebuild the game roster table in full and return it as stored."""
    path = out or workspace(spark, "game_roster", root)
    return materialize(facts.shred_roster(_rosters(spark, root), now), path)


def rebuild_fact_tables(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Rebuild plays and roster from one stored set of staged documents; report row counts.

    The staged set is written once and both tables are shredded from that
    copy, so they always describe the same documents.
    """
    staged = materialize(_staged(spark, root), workspace(spark, "staged_documents_rebuild", root))
    docs = facts.parse_documents(staged)
    plays = materialize(facts.shred_plays(docs, now), workspace(spark, "play_by_play", root))
    roster = materialize(facts.shred_roster(docs, now), workspace(spark, "game_roster", root))
    counts = plays.select(F.lit("play_by_play").alias("table_name"), F.count(F.lit(1)).alias("row_count")).unionByName(
        roster.select(F.lit("game_roster").alias("table_name"), F.count(F.lit(1)).alias("row_count"))
    )
    return counts


def scoring_fields_of(spark: SparkSession, root: str) -> DataFrame:
    """The plays with a running score and the fields that the scoring analyses read.

    They are taken from every fetched body before the staged documents are
    chosen, so no body is shuffled.
    """
    fields = [f for f in PLAY_FIELDS if f.name in scoring.SCORING_PLAY_COLUMNS]
    scores = [f.path for f in fields if f.name.endswith("_score")]
    plays = facts.plays_with(F.col("payload"), fields, scores)
    staged = staged_documents(read_table(spark, root, "pbp_fetches"), {"plays": plays})
    return staged.select("game_id", F.explode("plays").alias("_play")).select("game_id", *typed_columns(F.col("_play"), fields))


def scoring_plays(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scoring_plays(scoring_fields_of(spark, root), read_table(spark, root, "game_store"))


def score_transitions(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_transitions(scoring_plays(spark, root))


def first_to_n_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """For each goal count N, how often the first team to N goals wins."""
    return scoring.first_to_n(score_transitions(spark, root))


def score_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return scoring.score_anomalies(scoring_fields_of(spark, root))


def first_to_n_end_to_end(spark: SparkSession, root: str, now=None) -> DataFrame:
    """From raw pages and fetch results to the win rates, writing every intermediate table.

    Games are the final table of the in-order snapshot replay; plays and
    roster come from the staged documents, which are written first.
    """
    from rinklake.jobs.games import games_replay_snapshots

    games = games_replay_snapshots(spark, root, workspace(spark, "end_to_end_games", root))
    staged = materialize(_staged(spark, root), workspace(spark, "end_to_end_staged", root))
    docs = facts.parse_documents(staged)
    plays = materialize(facts.shred_plays(docs, now), workspace(spark, "end_to_end_plays", root))
    materialize(facts.shred_roster(docs, now), workspace(spark, "end_to_end_roster", root))
    return scoring.first_to_n(scoring.score_transitions(scoring.scoring_plays(plays, games)))


def roster_quality(spark: SparkSession, root: str) -> DataFrame:
    """Roster spots with missing names, missing headshots or repeated players, per game."""
    return facts.roster_issues(facts.shred_roster(_rosters(spark, root)))
