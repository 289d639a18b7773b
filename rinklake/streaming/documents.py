"""Streaming staging of play-by-play documents, and the facts kept current from it.

State is a log of *staging candidates*: for each batch, the first valid
document per game id in that batch, kept only if it is earlier than what
the log already holds for that id.  The current staged set is the first
candidate per id over the whole log (a skew-safe aggregate), so a late row
with an earlier retrieval time replaces a document staged from a later one,
and a later document for a staged id adds nothing.

The play log holds the shredded plays of every candidate, tagged with its
``fetch_id``; the current play table is the plays whose ``fetch_id`` is the
current staged document of their game.  Shredding happens once per
candidate document, at arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.operators.firsts import first_per_key
from rinklake.operators.upsert import gate_anti
from rinklake.plans import facts
from rinklake.plans.columns import PLAY_COLUMNS
from rinklake.sources.documents import staged_documents
from rinklake.sources.tables import read_table, with_places, workspace
from rinklake.streaming.runner import read_log, run_until_caught_up, stream_table, write_batch

_CANDIDATES = "candidates"
_PLAYS = "plays"


def _current(log: DataFrame) -> DataFrame:
    """Which document of each game is current; its body stays in the log and is not shuffled."""
    return first_per_key(log, "game_id", ["retrieve_dtm", "fetch_id"], carry=["fetch_id", "retrieve_dtm"])


def stage_batch(batch: DataFrame, batch_id: int, base: str, with_plays: bool) -> None:
    """Add this batch's improvements to the candidate log (and their plays to the play log)."""
    spark = batch.sparkSession
    earlier = read_log(spark, f"{base}/{_CANDIDATES}", before=batch_id)

    def improvements(firsts: DataFrame) -> DataFrame:
        if earlier is None:
            return firsts
        held = earlier.select("game_id", "retrieve_dtm", "fetch_id")
        not_better = (F.col("_t_retrieve_dtm") < firsts["retrieve_dtm"]) | (
            (F.col("_t_retrieve_dtm") == firsts["retrieve_dtm"]) & (F.col("_t_fetch_id") <= firsts["fetch_id"])
        )
        return gate_anti(firsts, held, ["game_id"], not_better)

    path = f"{base}/{_CANDIDATES}/batch={batch_id}"
    staged_documents(batch, but=improvements).write.mode("overwrite").parquet(path)
    if with_plays:
        candidates = spark.read.parquet(path)
        plays = facts.shred_plays(facts.parse_documents(candidates), keep=["fetch_id"])
        write_batch(plays, f"{base}/{_PLAYS}", batch_id)


def current_staged(spark: SparkSession, base: str) -> DataFrame | None:
    log = read_log(spark, f"{base}/{_CANDIDATES}")
    return None if log is None else _current(log)


def current_plays(spark: SparkSession, base: str) -> DataFrame:
    staged = current_staged(spark, base)
    plays = read_log(spark, f"{base}/{_PLAYS}")
    if staged is None or plays is None:
        return spark.createDataFrame([], facts.shred_plays(facts.parse_documents(_empty_staged(spark))).schema)
    return plays.join(staged.select("game_id", "fetch_id"), ["game_id", "fetch_id"], "left_semi").select(*PLAY_COLUMNS)


def _empty_staged(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "game_id bigint, fetch_id bigint, retrieve_dtm timestamp_ntz, payload string")


def run_staging_stream(spark: SparkSession, root: str, base: str, with_plays: bool) -> None:
    run_until_caught_up(
        with_places(stream_table(spark, root, "pbp_fetches")),
        lambda df, bid: stage_batch(df, bid, base, with_plays),
        f"{base}/_checkpoint",
    )


def document_landing_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stage documents as fetch results arrive; return the staged set once caught up."""
    base = state_dir or workspace(spark, "document_landing_stream", root)
    run_staging_stream(spark, root, base, with_plays=False)
    staged = current_staged(spark, base)
    if staged is None:
        staged = _empty_staged(spark)
    return staged.select("game_id", "fetch_id", "retrieve_dtm")


def play_fact_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Keep the play fact table current as fetch results arrive; return it once caught up."""
    base = state_dir or workspace(spark, "play_fact_stream", root)
    run_staging_stream(spark, root, base, with_plays=True)
    return current_plays(spark, base)


def first_to_n_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """First-to-N win rates over the plays kept current by the staging stream."""
    from rinklake.plans import scoring

    base = state_dir or workspace(spark, "first_to_n_stream", root)
    run_staging_stream(spark, root, base, with_plays=True)
    plays = current_plays(spark, base)
    games = read_table(spark, root, "game_store")
    return scoring.first_to_n(scoring.score_transitions(scoring.scoring_plays(plays, games)))
