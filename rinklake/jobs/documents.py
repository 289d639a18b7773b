"""Jobs over play-by-play fetch results and the staged documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.operators.backlog import batch_keys, url_for
from rinklake.plans import documents as docs
from rinklake.sources.documents import classify_fetches, read_fetches, stage_new, staged_documents
from rinklake.sources.landing import land_once
from rinklake.sources.tables import read_table, workspace

# Public play-by-play endpoint the staged documents come from; {id} is the game id.
DEFAULT_URL_TEMPLATE = "https://api-web.nhle.com/v1/gamecenter/{id}/play-by-play"


def _fetches(spark, root):
    return read_table(spark, root, "pbp_fetches")


def _store(spark, root):
    return read_table(spark, root, "game_store")


def _staged(spark, root, **parts):
    """The named parts of the staged documents, which are all that is shuffled."""
    return staged_documents(_fetches(spark, root), parts)


def append_new_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage the first valid document of every game id not staged yet; bodies unchanged.

    Appends to the staged documents table only ids it does not hold, so a
    stored document is never replaced, and returns the staged set.
    """
    staged = stage_new(read_fetches(spark, root), out or workspace(spark, "staged_documents", root))
    return staged.select("game_id", "fetch_id", "retrieve_dtm")


def fetch_validation(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every fetch attempt; failed attempts are kept in a quarantine table."""
    fetches = _fetches(spark, root)
    outcomes = classify_fetches(fetches)
    bad = outcomes.where(F.col("outcome") != "valid").select("fetch_id", "outcome")
    land_once(
        fetches.join(bad, "fetch_id"),
        workspace(spark, "pbp_fetch_quarantine", root),
        "fetch_id",
    )
    return outcomes


def stuck_fetches(spark: SparkSession, root: str) -> DataFrame:
    return docs.stuck_fetches(_fetches(spark, root))


def stale_documents(spark: SparkSession, root: str) -> DataFrame:
    return docs.stale_documents(_fetches(spark, root), _staged(spark, root, digest=docs.digest(F.col("payload"))))


def fetch_backlog(spark: SparkSession, root: str) -> DataFrame:
    return docs.pending_games(_store(spark, root), _fetches(spark, root))


def fetch_next_batch(spark: SparkSession, root: str, size: int | None = 100) -> DataFrame:
    return docs.fetch_next_batch(_store(spark, root), _fetches(spark, root), size)


def backlog_count(spark: SparkSession, root: str) -> DataFrame:
    return docs.backlog_count(_store(spark, root), _fetches(spark, root))


def pending_not_in(spark: SparkSession, root: str) -> DataFrame:
    return docs.pending_not_in(_store(spark, root), _fetches(spark, root))


def loaded_game_ids(spark: SparkSession, root: str) -> DataFrame:
    return docs.loaded_game_ids(_staged(spark, root, plays=docs.play_count()))


def orphan_documents(spark: SparkSession, root: str) -> DataFrame:
    return docs.orphan_documents(_staged(spark, root, plays=docs.play_count()), _store(spark, root))


def batch_request_urls(
    spark: SparkSession, root: str, template: str = DEFAULT_URL_TEMPLATE, size: int | None = 100
) -> DataFrame:
    """The request address of every id in the next batch."""
    pending = docs.pending_games(_store(spark, root), _fetches(spark, root))
    return batch_keys(pending, "game_id", size).select("game_id", url_for(template, F.col("game_id")).alias("url"))


def document_root_keys(spark: SparkSession, root: str) -> DataFrame:
    return docs.document_root_keys(_staged(spark, root, keys=F.json_object_keys("payload")))


def flatten_plays(spark: SparkSession, root: str) -> DataFrame:
    return docs.flatten_plays(_staged(spark, root, plays=docs.play_types()))


def key_profile_root(spark: SparkSession, root: str) -> DataFrame:
    return docs.profile(_staged(spark, root, keys=docs.key_sets(F.col("payload"))))


def key_profile_play(spark: SparkSession, root: str) -> DataFrame:
    return docs.profile(_staged(spark, root, keys=docs.key_sets(F.get(docs.elements_of("plays"), F.lit(0)))))


def key_profile_details(spark: SparkSession, root: str) -> DataFrame:
    return docs.profile(_staged(spark, root, keys=docs.key_sets(docs.details_of(F.get(docs.elements_of("plays"), F.lit(0))))))


def key_profile_all_plays(spark: SparkSession, root: str) -> DataFrame:
    return docs.profile(_staged(spark, root, keys=docs.element_key_sets("plays")))


def key_profile_all_details(spark: SparkSession, root: str) -> DataFrame:
    return docs.profile(_staged(spark, root, keys=docs.element_key_sets("plays", docs.details_of)))


def key_profile_roster_spots(spark: SparkSession, root: str) -> DataFrame:
    return docs.profile(_staged(spark, root, keys=docs.element_key_sets("rosterSpots")))


def unmapped_detail_keys(spark: SparkSession, root: str) -> DataFrame:
    return docs.unmapped_detail_keys(_staged(spark, root, details=docs.detail_keys()))
