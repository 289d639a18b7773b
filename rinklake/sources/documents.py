"""Play-by-play fetch results and the staged documents chosen from them.

A fetch result row holds ``fetch_id, requested_game_id, retrieve_dtm,
http_status, payload``.  Rows that share a ``fetch_id`` are copies.

A *valid document* is a row with status 200 whose body parses as a JSON
object with an integer ``id``.  The *staged document* of a game id is its
valid document with the earliest ``retrieve_dtm`` (ties to the smallest
``fetch_id``); once staged it is never replaced by a later fetch.

Validity needs a parse of the whole body.  We read the body once, as the only
element of an array, with a schema holding only ``id``: the parser streams
through the document, skipping everything else without building it.  Spark's
parser ignores text after a complete value; within an array such text makes
the body unparsable, as it should.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinklake.functions.json import json_long
from rinklake.operators.firsts import first_per_key
from rinklake.sources.tables import PLACE, at_places, path_exists, read_table, with_places

_ID_PROBE = "array<struct<id: string>>"

FETCH_COLUMNS = ["fetch_id", "requested_game_id", "retrieve_dtm", "http_status", "payload"]


def read_fetches(spark: SparkSession, root: str) -> DataFrame:
    """The stored fetch results with their places, by which documents are chosen without a shuffle of bodies."""
    return with_places(read_table(spark, root, "pbp_fetches"))


def probe_fetches(fetches: DataFrame) -> DataFrame:
    """Add ``is_object`` (body is a JSON object) and ``doc_id`` (its integer id) to fetch rows.

    The probe is computed in one projection, so each body is parsed once.
    """
    probe = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), _ID_PROBE)
    probed = fetches.select("*", probe.alias("_found")).select("*", F.get("_found", F.lit(0)).alias("_probe"))
    closed = F.col("payload").rlike(r"\}\s*\z")
    is_obj = closed & (F.size("_found") == 1) & F.col("_probe").isNotNull()
    return probed.select(
        *fetches.columns,
        F.coalesce(is_obj, F.lit(False)).alias("is_object"),
        F.when(is_obj, json_long(F.col("_probe.id"))).alias("doc_id"),
        F.when(is_obj, F.col("_probe.id")).alias("_raw_id"),
    )


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Outcome of every fetch attempt, one row per distinct ``fetch_id``.

    Outcomes, first match wins: ``timeout`` (no status), ``http_error``
    (status other than 200), ``unparsable`` (body not a JSON object),
    ``missing_id`` (id absent or null), ``id_mismatch`` (id, read as an
    integer, differs from the requested id), else ``valid``.  Copies are
    removed after the probe, on narrow rows, so the shuffle never carries
    bodies.
    """
    p = probe_fetches(fetches.where(F.col("http_status") == 200).select(*FETCH_COLUMNS))
    ok = p.select(
        "fetch_id",
        "requested_game_id",
        "retrieve_dtm",
        F.when(~F.col("is_object"), F.lit("unparsable"))
        .when(F.col("_raw_id").isNull(), F.lit("missing_id"))
        .when(~F.col("doc_id").eqNullSafe(F.col("requested_game_id")), F.lit("id_mismatch"))
        .otherwise(F.lit("valid"))
        .alias("outcome"),
    )
    failed = fetches.where(F.col("http_status").isNull() | (F.col("http_status") != 200)).select(
        "fetch_id",
        "requested_game_id",
        "retrieve_dtm",
        F.when(F.col("http_status").isNull(), F.lit("timeout")).otherwise(F.lit("http_error")).alias("outcome"),
    )
    return ok.unionByName(failed).dropDuplicates(["fetch_id"])


def valid_documents(fetches: DataFrame) -> DataFrame:
    """Probe fetch rows and flag valid documents (``valid`` column); all rows kept."""
    place = [c for c in PLACE if c in fetches.columns]
    p = probe_fetches(fetches.where(F.col("http_status") == 200).select(*FETCH_COLUMNS, *place))
    return p.withColumn("valid", F.col("is_object") & F.col("doc_id").isNotNull())


def staged_documents(
    fetches: DataFrame,
    parts: dict[str, Column] | None = None,
    asked: DataFrame | None = None,
    but: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The staged document of every game id: ``game_id, fetch_id, retrieve_dtm, payload``.

    One parse per row for validity and id, then a skew-safe first-per-key
    aggregate.  A query that needs little of a body names it in ``parts``, as
    columns made of ``payload``; they are read before the shuffle and travel in
    its place.  For others only the place of a row travels, and the chosen
    bodies are read there afterwards.  Rows without a place (see
    :func:`read_fetches`) carry their body through the shuffle.

    With ``asked``, only answers to its ``requested_game_id`` count.  ``but``
    is given the chosen documents without their bodies and returns those to keep.
    """
    placed = parts is None and set(PLACE) <= set(fetches.columns)
    carry = PLACE if placed else ["payload"] if parts is None else list(parts)
    v = valid_documents(fetches).withColumnRenamed("doc_id", "game_id")
    if parts is not None:
        v = v.select("game_id", "requested_game_id", "valid", "fetch_id", "retrieve_dtm", *[c.alias(name) for name, c in parts.items()])
    order, carry, valid = ["retrieve_dtm", "fetch_id"], ["fetch_id", "retrieve_dtm", *carry], F.col("valid")
    if asked is not None:
        # Joined after an aggregate, lest the join be moved to before the bodies are dropped.
        v = first_per_key(v, ["requested_game_id", "game_id"], order, valid, carry).join(asked, "requested_game_id", "left_semi")
        valid = None
    first = first_per_key(v, "game_id", order, valid, carry)
    if but is not None:
        first = but(first)
    if not placed:
        return first
    rows = at_places(fetches.select("fetch_id", "retrieve_dtm", "payload", *PLACE), first)
    return rows.select(json_long(F.from_json("payload", "id string")["id"]).alias("game_id"), "fetch_id", "retrieve_dtm", "payload")


def stage_new(fetches: DataFrame, path: str, asked: DataFrame | None = None) -> DataFrame:
    """Append the staged documents of ids that are not stored at ``path`` yet; return the stored table."""
    spark, but = fetches.sparkSession, None
    if path_exists(spark, path):
        # The declared schema also reads a folder that an interrupted first write left without files.
        stored = spark.read.schema("game_id long").parquet(path)
        but = lambda first: first.join(stored, "game_id", "left_anti")
    fresh = staged_documents(fetches, asked=asked, but=but)
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(fresh.schema).parquet(path)


def duck_long(expr: str) -> str:
    """DuckDB text-to-integer read matching :func:`rinklake.functions.json.json_long`."""
    return f"TRY_CAST(TRY_CAST({expr} AS DECIMAL(38,0)) AS BIGINT)"


# DuckDB reference for the staged documents, as a WITH-clause fragment over
# the raw pbp_fetches table: valid documents, then the first per game id.
STAGED_DOCUMENTS_SQL = f"""
valid_documents AS (
    SELECT fetch_id, retrieve_dtm, payload,
           {duck_long("json_extract_string(payload, '$.id')")} AS game_id
    FROM pbp_fetches
    WHERE http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
staged_documents AS (
    SELECT game_id, fetch_id, retrieve_dtm, payload
    FROM (
        SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY retrieve_dtm, fetch_id) AS rn
        FROM valid_documents
        WHERE game_id IS NOT NULL
    )
    WHERE rn = 1
)"""
