"""Teams: the teams table is reloaded in full from the staged team responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklake.functions.spec import parsed, typed_columns
from rinklake.operators.upsert import fail_on_conflicts
from rinklake.plans.columns import TEAM_COLUMNS, TEAM_FIELDS
from rinklake.sources.snapshots import object_elements, parse_pages


def teams_reload(team_feed: DataFrame) -> DataFrame:
    """Every object element of every usable response; repeated rows and elements kept."""
    elems = object_elements(parse_pages(team_feed), ["retrieve_dtm"])
    return parsed(elems, "element", TEAM_FIELDS).select(
        *typed_columns(F.col("element"), TEAM_FIELDS),
        F.col("retrieve_dtm").alias("create_dtm"),
        F.col("retrieve_dtm").alias("update_dtm"),
    ).select(*TEAM_COLUMNS)


def _teams_sql() -> str:
    from rinklake.functions.spec import duck_columns

    return f"""WITH usable AS (
    SELECT * FROM team_feed
    WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.data') = 'ARRAY'
)
SELECT {duck_columns("e.value", TEAM_FIELDS)},
       u.retrieve_dtm AS create_dtm, u.retrieve_dtm AS update_dtm
FROM usable u, json_each(u.payload, '$.data') e
WHERE e.type = 'OBJECT'"""


# DuckDB reference: every team element of every usable response.
TEAMS_RELOAD_SQL = _teams_sql()


def current_teams(team_feed: DataFrame) -> DataFrame:
    """The teams of the newest snapshot, each with all names it ever had if they are more than one.

    Two different elements with one id in that snapshot make the job fail.
    """
    responses = parse_pages(team_feed).where("usable")
    elems = object_elements(responses, ["retrieve_dtm"])
    teams = parsed(elems, "element", TEAM_FIELDS).select(*typed_columns(F.col("element"), TEAM_FIELDS), "retrieve_dtm").where("team_id is not null")
    newest = teams.where(F.col("retrieve_dtm") == responses.agg(F.max("retrieve_dtm")).scalar()).distinct()
    names = teams.where("team_name is not null").groupBy("team_id", "team_name")
    names = names.agg(F.min("retrieve_dtm").alias("first_dtm"), F.max("retrieve_dtm").alias("last_dtm"))
    history = names.groupBy("team_id").agg(F.array_sort(F.collect_list(F.struct("first_dtm", "last_dtm", "team_name"))).alias("names"))
    named = F.transform("names", lambda n: F.struct(n["team_name"], n["first_dtm"], n["last_dtm"]))
    several = F.when(F.size("names") > 1, named).otherwise(F.slice(named, 1, 0))
    none = F.array().cast("array<struct<team_name: string, first_dtm: timestamp_ntz, last_dtm: timestamp_ntz>>")
    current = fail_on_conflicts(newest, "team_id", "team").join(history, "team_id", "left")
    return current.select(*newest.columns, F.coalesce(several, none).alias("name_history"))


def name_history(teams: DataFrame) -> DataFrame:
    """One row per team id and exact name, with the first and last retrieval that carried it.

    Names are compared exactly, so a rename, a changed accent or stray
    whitespace each show up as their own row.  The aggregate has a map-side
    partial step, so repeated snapshots cost one row per task and name.
    """
    return teams.groupBy("team_id", "team_name").agg(
        F.min("create_dtm").alias("first_seen_dtm"),
        F.max("create_dtm").alias("last_seen_dtm"),
        F.count(F.lit(1)).cast("bigint").alias("elements"),
    )


# DuckDB reference: team names with the first and last retrieval carrying them.
TEAM_NAME_HISTORY_SQL = f"""WITH teams AS ({TEAMS_RELOAD_SQL})
SELECT team_id, team_name, min(create_dtm) AS first_seen_dtm, max(create_dtm) AS last_seen_dtm,
       count(*)::BIGINT AS elements
FROM teams GROUP BY team_id, team_name"""
