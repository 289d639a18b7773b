"""Play-by-play documents: backlog, fetch health, staging checks and key profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinklake.functions.json import json_long, sorted_keys
from rinklake.operators.backlog import next_batch, not_in, pending_keys
from rinklake.operators.profile import key_profile
from rinklake.plans.columns import MAPPED_DETAIL_KEYS
from rinklake.sources.documents import probe_fetches, valid_documents

BACKLOG_TYPES = (1, 2, 3)
FINAL_STATE = 7


def finished_games(games: DataFrame, types=(2, 3)) -> DataFrame:
    """Stored games that are final (state 7) and of the wanted types; repeats stay."""
    return games.where((F.col("game_state_id") == FINAL_STATE) & F.col("game_type").isin(list(types))).select(
        "game_id", "season_id", "game_type", "game_state_id"
    )


def staged_ids(fetches: DataFrame) -> DataFrame:
    """Distinct ids that have a staged document.

    Any valid document makes its id staged, so this needs no choice of the
    first document and never moves a body through a shuffle.
    """
    return (
        valid_documents(fetches)
        .where("valid")
        .select(F.col("doc_id").alias("game_id"))
        .distinct()
    )


def pending_games(games: DataFrame, fetches: DataFrame, types=BACKLOG_TYPES) -> DataFrame:
    """Finished games of the backlog types that no staged document covers."""
    return pending_keys(finished_games(games, types), "game_id", staged_ids(fetches))


def fetch_next_batch(games: DataFrame, fetches: DataFrame, size: int | None = 100) -> DataFrame:
    return next_batch(pending_games(games, fetches), "game_id", size)


def backlog_count(games: DataFrame, fetches: DataFrame) -> DataFrame:
    return pending_games(games, fetches).agg(F.count(F.lit(1)).cast("bigint").alias("pending_count"))


def pending_not_in(games: DataFrame, fetches: DataFrame) -> DataFrame:
    """Backlog candidates ``NOT IN`` the ids of fetched 200 JSON objects, with SQL null semantics."""
    ids = (
        probe_fetches(fetches.where(F.col("http_status") == 200))
        .where("is_object")
        .select(F.col("doc_id").alias("id"))
    )
    candidates = finished_games(games, BACKLOG_TYPES).select("game_id")
    return not_in(candidates, "game_id", ids, "id")


def play_count(payload: str = "payload") -> F.Column:
    """Elements of a document's ``plays``, 0 if that is no array."""
    plays = F.from_json(F.col(payload), "plays string").getField("plays")
    return F.coalesce(F.json_array_length(plays), F.lit(0))


def loaded_game_ids(staged: DataFrame) -> DataFrame:
    """Staged ids tagged ``staged`` plus one ``fact`` row per play; ``staged`` has (game_id, plays)."""
    facts = staged.select(F.explode(F.array_repeat("game_id", F.col("plays"))).alias("game_id")).select(
        "game_id", F.lit("fact").alias("source")
    )
    return staged.select("game_id", F.lit("staged").alias("source")).unionByName(facts)


def stuck_fetches(fetches: DataFrame) -> DataFrame:
    """Requested ids with no valid document carrying that id, with their attempt history.

    Copies are removed on narrow rows first; the per-id aggregate then has a
    map-side partial step, so a key asked for on every round stays cheap.
    """
    attempts = fetches.select("fetch_id", "requested_game_id", "retrieve_dtm", "http_status").dropDuplicates(
        ["fetch_id"]
    )
    good = staged_ids(fetches).select(F.col("game_id").alias("requested_game_id"))
    history = attempts.groupBy("requested_game_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.min("retrieve_dtm").alias("first_attempt_dtm"),
        F.max("retrieve_dtm").alias("last_attempt_dtm"),
        F.max_by("http_status", F.struct("retrieve_dtm", "fetch_id")).alias("last_status"),
    )
    return history.join(good, "requested_game_id", "left_anti")


def digest(c):
    return F.struct(F.sha2(c, 256).alias("h"), F.length(c).alias("n"))


def stale_documents(fetches: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged documents that a later valid fetch returned with a different body.

    Bodies are compared by SHA-256 digest and length, so no body is shuffled;
    ``staged`` has that :func:`digest` of each document.
    """
    later = (
        valid_documents(fetches)
        .where("valid")
        .select(F.col("doc_id").alias("game_id"), "fetch_id", "retrieve_dtm", digest(F.col("payload")).alias("d"))
    )
    first = staged.select(
        "game_id",
        F.col("fetch_id").alias("staged_fetch_id"),
        F.col("retrieve_dtm").alias("staged_dtm"),
        F.col("digest").alias("staged_d"),
    )
    j = later.join(first, "game_id", "inner").where(
        (
            (F.col("retrieve_dtm") > F.col("staged_dtm"))
            | ((F.col("retrieve_dtm") == F.col("staged_dtm")) & (F.col("fetch_id") > F.col("staged_fetch_id")))
        )
        & (F.col("d") != F.col("staged_d"))
    )
    newest = F.max_by(F.struct("fetch_id", "retrieve_dtm"), F.struct("retrieve_dtm", "fetch_id"))
    return j.groupBy("game_id", "staged_fetch_id").agg(newest.alias("n")).select(
        "game_id",
        "staged_fetch_id",
        F.col("n.fetch_id").alias("newest_fetch_id"),
        F.col("n.retrieve_dtm").alias("newest_retrieve_dtm"),
    )


def orphan_documents(staged: DataFrame, games: DataFrame) -> DataFrame:
    """Staged documents whose id matches no stored game; ``staged`` has (game_id, plays)."""
    known = games.where(F.col("game_id").isNotNull()).select("game_id").distinct()
    return staged.join(known, "game_id", "left_anti").select("game_id", F.col("plays").cast("bigint").alias("plays"))


def document_root_keys(staged: DataFrame) -> DataFrame:
    """Sorted top-level keys; ``staged`` has (game_id, keys)."""
    return staged.select("game_id", sorted_keys(F.col("keys")).alias("keys"))


def elements_of(name: str) -> Column:
    """The elements of one of a document's arrays, each as JSON text."""
    return F.from_json("payload", f"{name} array<string>").getField(name)


def details_of(play: Column) -> Column:
    """The details of a play as JSON text."""
    return F.from_json(play, "details string").getField("details")


def play_types() -> Column:
    """The event id and type key of each of a document's plays."""
    return F.transform(elements_of("plays"), lambda play: F.from_json(play, "eventId string, typeDescKey string"))


def flatten_plays(staged: DataFrame) -> DataFrame:
    """One row per play with its 0-based position, event id and type key; ``staged`` has (game_id, plays)."""
    return staged.select("game_id", F.posexplode("plays").alias("play_index", "p")).select(
        "game_id",
        F.col("play_index").cast("bigint").alias("play_index"),
        json_long(F.col("p.eventId")).alias("event_id"),
        F.col("p.typeDescKey").alias("type_desc_key"),
    )


def key_sets(*objects: Column) -> Column:
    """The keys of each of a document's ``objects``, given as JSON text."""
    return F.array(*(F.json_object_keys(text) for text in objects))


def element_key_sets(name: str, part=lambda element: element) -> Column:
    """The different sets of keys among the elements of one of a document's arrays, or among a ``part`` of each."""
    return F.array_distinct(F.transform(elements_of(name), lambda element: F.json_object_keys(part(element))))


def profile(staged: DataFrame) -> DataFrame:
    """Profile of the key sets that each document holds in column ``keys``.

    Equal sets number their keys alike, so a document needs each only once.
    """
    return key_profile(staged.select(F.explode("keys").alias("keys")), F.col("keys"))


def detail_keys() -> Column:
    """For each play of a document, the keys of its details."""
    return F.transform(elements_of("plays"), lambda play: sorted_keys(F.json_object_keys(details_of(play))))


def unmapped_detail_keys(staged: DataFrame) -> DataFrame:
    """Detail keys the play table does not map, with how many plays and documents carry each.

    ``staged`` has (game_id, details), the keys of each play's details.
    """
    keys = staged.select("game_id", F.explode("details").alias("keys")).select("game_id", F.explode("keys").alias("key"))
    unmapped = keys.where(~F.col("key").isin(MAPPED_DETAIL_KEYS))
    per_doc = unmapped.groupBy("key", "game_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("key").agg(
        F.sum("n").cast("bigint").alias("plays"), F.count(F.lit(1)).cast("bigint").alias("documents")
    )


def _docs_sql(body: str) -> str:
    from rinklake.sources.documents import STAGED_DOCUMENTS_SQL

    return f"WITH {STAGED_DOCUMENTS_SQL},\n{body}"


_PENDING_SQL = """pending AS (
    SELECT DISTINCT game_id FROM game_store
    WHERE game_state_id = 7 AND game_type IN (1, 2, 3) AND game_id IS NOT NULL
      AND game_id NOT IN (SELECT game_id FROM staged_documents)
)"""

# DuckDB reference: stored games that are final and of types 2 or 3.
FINISHED_GAMES_SQL = """SELECT game_id, season_id, game_type, game_state_id FROM game_store
WHERE game_state_id = 7 AND game_type IN (2, 3)"""

# DuckDB reference: pending finished games.
FETCH_BACKLOG_SQL = _docs_sql(_PENDING_SQL + "\nSELECT game_id FROM pending")

# DuckDB reference: number of pending finished games.
BACKLOG_COUNT_SQL = _docs_sql(_PENDING_SQL + "\nSELECT count(*)::BIGINT AS pending_count FROM pending")

# DuckDB reference: the 100 smallest pending ids as one sorted list.
FETCH_NEXT_BATCH_SQL = _docs_sql(
    _PENDING_SQL
    + "\nSELECT coalesce(list(game_id ORDER BY game_id), []::BIGINT[]) AS game_ids"
    + " FROM (SELECT game_id FROM pending ORDER BY game_id LIMIT 100)"
)

# DuckDB reference: literal NOT IN over the ids of fetched JSON objects.
PENDING_NOT_IN_SQL = """SELECT game_id FROM game_store
WHERE game_state_id = 7 AND game_type IN (1, 2, 3)
  AND game_id NOT IN (
      SELECT TRY_CAST(TRY_CAST(json_extract_string(payload, '$.id') AS DECIMAL(38,0)) AS BIGINT)
      FROM pbp_fetches
      WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  )"""

# DuckDB reference: one row per staged document.
APPEND_NEW_DOCUMENTS_SQL = _docs_sql("unused AS (SELECT 1)\nSELECT game_id, fetch_id, retrieve_dtm FROM staged_documents")

# DuckDB reference: staged documents whose id is not a stored game.
ORPHAN_DOCUMENTS_SQL = _docs_sql(
    """unused AS (SELECT 1)
SELECT game_id,
       CASE WHEN json_type(payload, '$.plays') = 'ARRAY' THEN json_array_length(payload, '$.plays') ELSE 0 END::BIGINT AS plays
FROM staged_documents
WHERE game_id NOT IN (SELECT game_id FROM game_store WHERE game_id IS NOT NULL)"""
)

# DuckDB reference: staged ids plus one fact row per play.
LOADED_GAME_IDS_SQL = _docs_sql(
    """unused AS (SELECT 1)
SELECT game_id, 'staged' AS source FROM staged_documents
UNION ALL
SELECT s.game_id, 'fact' AS source
FROM staged_documents s, json_each(s.payload, '$.plays') p
WHERE json_type(s.payload, '$.plays') = 'ARRAY'"""
)

# DuckDB reference: one row per play with its position, event id and type key.
FLATTEN_PLAYS_SQL = _docs_sql(
    """unused AS (SELECT 1)
SELECT s.game_id, CAST(p.key AS BIGINT) AS play_index,
       TRY_CAST(TRY_CAST(json_extract_string(p.value, '$.eventId') AS DECIMAL(38,0)) AS BIGINT) AS event_id,
       json_extract_string(p.value, '$.typeDescKey') AS type_desc_key
FROM staged_documents s, json_each(s.payload, '$.plays') p
WHERE json_type(s.payload, '$.plays') = 'ARRAY'"""
)

# DuckDB reference: each staged document's sorted root keys.
DOCUMENT_ROOT_KEYS_SQL = _docs_sql(
    "unused AS (SELECT 1)\nSELECT game_id, list_sort(list_distinct(json_keys(payload))) AS keys FROM staged_documents"
)

# DuckDB reference: profile of the staged documents' root keys.
KEY_PROFILE_ROOT_SQL = _docs_sql(
    """keys AS (SELECT list_sort(list_distinct(json_keys(payload))) AS k FROM staged_documents),
numbered AS (SELECT unnest(k) AS key, generate_subscripts(k, 1) - 1 AS pos FROM keys)
SELECT key, min(pos)::BIGINT AS min_index, max(pos)::BIGINT AS max_index
FROM numbered GROUP BY key ORDER BY min_index, max_index DESC, key"""
)

# DuckDB reference: requested ids that never returned a valid document.
STUCK_FETCHES_SQL = """WITH attempts AS (SELECT DISTINCT fetch_id, requested_game_id, retrieve_dtm, http_status FROM pbp_fetches),
good AS (
    SELECT DISTINCT TRY_CAST(TRY_CAST(json_extract_string(payload, '$.id') AS DECIMAL(38,0)) AS BIGINT) AS id
    FROM pbp_fetches
    WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT requested_game_id, count(*)::BIGINT AS attempts,
       min(retrieve_dtm) AS first_attempt_dtm, max(retrieve_dtm) AS last_attempt_dtm,
       arg_max(http_status, (retrieve_dtm, fetch_id)) AS last_status
FROM attempts
WHERE requested_game_id NOT IN (SELECT id FROM good WHERE id IS NOT NULL)
GROUP BY requested_game_id"""
