"""Play and roster fact tables shredded from staged play-by-play documents.

The staged documents are parsed once with ``from_json`` against a schema
derived from the column maps (every leaf read as text, then typed).  The
optimizer prunes that schema to the fields a query actually uses, so an
analysis that needs four play fields parses only those.  Exploding ``plays``
or ``rosterSpots`` is a narrow ``Generate``: the fact tables add no shuffle
beyond the one that chose the staged documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from rinklake.functions.json import ntz_literal
from rinklake.functions.spec import struct_schema, typed_columns
from rinklake.plans.columns import (
    DOC_ROOT_FIELDS,
    PLAY_COLUMNS,
    PLAY_FIELDS,
    ROSTER_COLUMNS,
    ROSTER_FIELDS,
)


def document_schema(root_fields=DOC_ROOT_FIELDS, play_fields=PLAY_FIELDS, roster_fields=ROSTER_FIELDS) -> StructType:
    """All-text schema of the document parts to read.

    Only the listed paths are in the schema, so the parser skips everything
    else in the document without building it.  The elements of ``plays`` and
    ``rosterSpots`` stay JSON text, and are parsed one by one after the array
    is exploded: an element of an unexpected shape costs only its own fields.
    """
    parts = list(struct_schema(root_fields).fields)
    if play_fields:
        parts.append(StructField("plays", ArrayType(StringType())))
    if roster_fields:
        parts.append(StructField("rosterSpots", ArrayType(StringType())))
    return StructType(parts)


def parse_documents(
    staged: DataFrame, root_fields=DOC_ROOT_FIELDS, play_fields=PLAY_FIELDS, roster_fields=ROSTER_FIELDS
) -> DataFrame:
    """Staged documents with their body parsed into ``doc`` (body dropped)."""
    schema = document_schema(root_fields, play_fields, roster_fields)
    return staged.select(
        "game_id",
        "fetch_id",
        "retrieve_dtm",
        F.from_json(F.col("payload"), schema).alias("doc"),
    )


def elements_of(array) -> list:
    """Generator output for one row per array element, as ``(pos, value)``.

    ``posexplode_outer`` plus a filter on the position keeps exactly the
    elements (empty and missing arrays give nothing, a JSON null element
    still gives a row), and unlike ``explode`` it does not make the
    optimizer add a ``size(array) > 0`` filter that would evaluate the
    document parse a second time.
    """
    return F.posexplode_outer(array).alias("_pos", "_elem")


def _now(now) -> Column:
    if now is None:
        return F.localtimestamp()
    return ntz_literal(now)


def shred_plays(docs: DataFrame, now=None, keep: list[str] | None = None, play_fields=PLAY_FIELDS, root_fields=None) -> DataFrame:
    """One typed row per element of each document's ``plays`` array.

    ``period_num``, ``ot_periods`` and ``period_type`` come from the
    document's own ``periodDescriptor`` and repeat on every play.
    ``create_dtm`` is the document's retrieval time, ``update_dtm`` is
    ``now`` (the rebuild time).  ``keep`` names extra document columns to
    carry onto every play row.
    """
    keep = keep or []
    root_fields = DOC_ROOT_FIELDS[1:] if root_fields is None else root_fields
    root = typed_columns(F.col("doc"), root_fields)
    # The document's own columns are read first, lest each play carry a copy of the whole document.
    whole = docs.select("game_id", *root, "retrieve_dtm", *keep, F.col("doc.plays").alias("_plays"))
    exploded = whole.select(*[c for c in whole.columns if c != "_plays"], elements_of(F.col("_plays"))).where(F.col("_pos").isNotNull())
    exploded = exploded.withColumn("_elem", F.from_json("_elem", struct_schema(play_fields)))
    columns = ["game_id", *[f.name for f in root_fields], *[f.name for f in play_fields], "create_dtm", "update_dtm"]
    return exploded.select(
        "game_id",
        *[f.name for f in root_fields],
        *typed_columns(F.col("_elem"), play_fields),
        F.col("retrieve_dtm").alias("create_dtm"),
        _now(now).alias("update_dtm"),
        *keep,
    ).select(*[c for c in PLAY_COLUMNS if c in columns], *keep)


def plays_with(payload: Column, fields: list, paths: list[str]) -> Column:
    """Those plays of a document in which one of ``paths`` has a value, as an array that holds only ``fields``."""
    plays = F.from_json(payload, "plays array<string>").getField("plays")
    parsed = F.transform(plays, lambda play: F.from_json(play, struct_schema(fields)))

    def has_value(play: Column) -> Column:
        return reduce(Column.__or__, [reduce(Column.getField, path.split("."), play).isNotNull() for path in paths])

    return F.filter(parsed, has_value)


def shred_roster(docs: DataFrame, now=None) -> DataFrame:
    """One typed row per element of each document's ``rosterSpots`` array.

    First and last names come from their ``default`` entry only.
    """
    exploded = docs.select("game_id", "retrieve_dtm", elements_of(F.col("doc.rosterSpots"))).where(
        F.col("_pos").isNotNull()
    )
    exploded = exploded.withColumn("_elem", F.from_json("_elem", struct_schema(ROSTER_FIELDS)))
    return exploded.select(
        "game_id",
        *typed_columns(F.col("_elem"), ROSTER_FIELDS),
        F.col("retrieve_dtm").alias("create_dtm"),
        _now(now).alias("update_dtm"),
    ).select(*ROSTER_COLUMNS)


def roster_issues(roster: DataFrame) -> DataFrame:
    """How many of a player's roster spots in a game lack a name or headshot, or are repeated.

    Spots without a player id count as one player for what they lack, and
    never as repeated.
    """
    lacking = {
        "missing_first_name": "player_first_name",
        "missing_last_name": "player_last_name",
        "missing_headshot": "player_headshot",
    }
    counts = [F.count_if(F.col(c).isNull()).alias(issue) for issue, c in lacking.items()]
    players = roster.groupBy("game_id", "player_id").agg(*counts, F.count("*").alias("_all"))
    repeated = F.when(F.col("player_id").isNotNull() & (F.col("_all") > 1), F.col("_all")).otherwise(0)
    players = players.withColumn("repeated_spot", repeated.cast("long"))
    issues = players.unpivot(["game_id", "player_id"], [*lacking, "repeated_spot"], "issue", "spots")
    return issues.where("spots > 0")


def _fact_sql(array: str, root_fields, element_fields, order: list[str]) -> str:
    from rinklake.functions.spec import duck_columns
    from rinklake.sources.documents import STAGED_DOCUMENTS_SQL

    root = duck_columns("s.payload", root_fields)
    elem = duck_columns("e.value", element_fields)
    select = ",\n           ".join(x for x in [root, elem] if x)
    return f"""WITH {STAGED_DOCUMENTS_SQL}
SELECT s.game_id,
           {select},
           s.retrieve_dtm AS create_dtm
FROM staged_documents s, json_each(s.payload, '$.{array}') e
WHERE json_type(s.payload, '$.{array}') = 'ARRAY'"""


# DuckDB reference: play fact rows without the rebuild time.
PLAY_FACT_SQL = _fact_sql("plays", DOC_ROOT_FIELDS[1:], PLAY_FIELDS, PLAY_COLUMNS)

# DuckDB reference: roster rows without the rebuild time.
GAME_ROSTER_SQL = _fact_sql("rosterSpots", [], ROSTER_FIELDS, ROSTER_COLUMNS)
