"""Jobs over the games collection pages and the stored games table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.operators.profile import key_profile
from rinklake.operators.replay import by_time, replay
from rinklake.plans import games
from rinklake.plans.documents import finished_games as _finished
from rinklake.sources.landing import land_once, split_usable
from rinklake.sources.snapshots import distinct_pages, elements
from rinklake.sources.tables import materialize, read_table, workspace


def _feed(spark, root):
    return read_table(spark, root, "game_feed")


def _store(spark, root):
    return read_table(spark, root, "game_store")


def games_shred(spark: SparkSession, root: str) -> DataFrame:
    """Typed game rows, one per object element of every usable page (copies read twice)."""
    feed = _feed(spark, root)
    _, bad = split_usable(feed)
    land_once(bad.select("page_id", "retrieve_dtm", "payload", "reason"), workspace(spark, "game_feed_quarantine", root), "page_id")
    return games.games_shred(feed)


def snapshot_elements(spark: SparkSession, root: str) -> DataFrame:
    return games.snapshot_elements(_feed(spark, root))


def games_gate_pass(spark: SparkSession, root: str) -> DataFrame:
    return games.gate_pass(games.newest_snapshot(_feed(spark, root)), _store(spark, root))


def games_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the newest snapshot; write and return the next table version."""
    nxt = games.apply_snapshot(_store(spark, root), games.newest_snapshot(_feed(spark, root)))
    return materialize(nxt, out or workspace(spark, "games_next", root))


def games_upsert_audit(spark: SparkSession, root: str) -> DataFrame:
    return games.upsert_audit(_store(spark, root), games.newest_snapshot(_feed(spark, root)))


def ignored_score_corrections(spark: SparkSession, root: str) -> DataFrame:
    return games.ignored_corrections(_store(spark, root), games.newest_snapshot(_feed(spark, root)))


def games_replay_snapshots(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Apply every snapshot in retrieval order, writing the table after each; resumable.

    The feed is read once.  Its typed rows are stored by snapshot, and each step
    reads only its own.
    """
    state_dir = state_dir or workspace(spark, "games_replay", root)
    rows, own = by_time(games.snapshot_rows(games.usable_pages(_feed(spark, root))), "create_dtm", f"{state_dir}/snapshots")
    snapshot = lambda t: rows.where(own[t]).drop("snapshot")
    return replay(spark, _store(spark, root), list(own), snapshot, games.apply_snapshot, state_dir, rows)


def games_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write and return what the games table overwrites: every version of each game, with its times."""
    found = games.history(games.snapshot_rows(games.usable_pages(_feed(spark, root))))
    return materialize(found, out or workspace(spark, "games_history", root))


def finished_games(spark: SparkSession, root: str, types=(2, 3)) -> DataFrame:
    return _finished(_store(spark, root), types)


def land_game_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land each usable page id once with its body unchanged; quarantine the rest."""
    feed = _feed(spark, root)
    usable, bad = split_usable(distinct_pages(feed))
    land_once(bad.select("page_id", "retrieve_dtm", "payload", "reason"), workspace(spark, "game_feed_quarantine", root), "page_id")
    landed = land_once(usable, workspace(spark, "raw_game_pages", root), "page_id")
    return landed.select("page_id", "retrieve_dtm", "element_count")


def game_feed_validation(spark: SparkSession, root: str) -> DataFrame:
    feed = _feed(spark, root)
    _, bad = split_usable(feed)
    land_once(bad.select("page_id", "retrieve_dtm", "payload", "reason"), workspace(spark, "game_feed_quarantine", root), "page_id")
    return games.feed_validation(feed)


def key_profile_game_feed(spark: SparkSession, root: str) -> DataFrame:
    pages = games.usable_pages(_feed(spark, root))
    elems = elements(pages, ["page_id"])
    return key_profile(elems, F.json_object_keys("element"))
