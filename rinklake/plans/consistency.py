"""Whether stored games agree with their plays and rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklake.plans.columns import PLAY_COLUMNS
from rinklake.plans.standings import FINAL_STATE

PLAYER_COLUMNS = [c for c in PLAY_COLUMNS if c == "play_detail_goalie_in_net_id" or c.startswith("play_detail_") and c.endswith("player_id")]


def game_consistency(games: DataFrame, plays: DataFrame, roster: DataFrame) -> DataFrame:
    """Every final game that has plays, with the score by its plays and what doesn't fit.

    A shootout adds a goal to the winner's score but to no play, so the side with
    the higher stored score gets one more.  ``other_team_plays`` counts plays of
    teams that did not play, and ``unlisted_players`` players who are not on the
    game's roster.  Equal games and equal plays count once.
    """
    owner = F.col("play_detail_event_owner_team_id")
    teams = plays.distinct().groupBy("game_id", owner.alias("team_id")).agg(
        F.count("*").alias("plays"),
        F.max("play_detail_home_score").alias("home"),
        F.max("play_detail_away_score").alias("away"),
        F.coalesce(F.bool_or(F.col("play_period_type") == "SO"), F.lit(False)).alias("shootout"),
    )
    # A game has a row here for each team, so the list stays short.
    found = teams.groupBy("game_id").agg(
        F.coalesce(F.max("home"), F.lit(0)).alias("home"),
        F.coalesce(F.max("away"), F.lit(0)).alias("away"),
        F.bool_or("shootout").alias("shootout"),
        F.collect_list(F.when(F.col("team_id").isNotNull(), F.struct("team_id", "plays"))).alias("teams"),
    )
    credited = plays.select("game_id", F.explode(F.array(*PLAYER_COLUMNS)).alias("player_id")).where("player_id is not null").distinct()
    unlisted = credited.join(roster.select("game_id", "player_id"), ["game_id", "player_id"], "left_anti").groupBy("game_id").agg(F.count("*").alias("unlisted"))
    rows = games.where(F.col("game_state_id") == FINAL_STATE).distinct().join(found, "game_id").join(unlisted, "game_id", "left")
    extra = lambda own, other: F.when(F.col("shootout") & (F.col(f"{own}_score") > F.col(f"{other}_score")), 1).otherwise(0)
    others = F.filter("teams", lambda t: ~(t.team_id.eqNullSafe(F.col("home_team_id")) | t.team_id.eqNullSafe(F.col("visiting_team_id"))))
    rows = rows.select(
        "game_id",
        "home_score",
        "visiting_score",
        (F.col("home") + extra("home", "visiting")).alias("play_home_score"),
        (F.col("away") + extra("visiting", "home")).alias("play_visiting_score"),
        F.aggregate(others, F.lit(0).cast("long"), lambda total, t: total + t.plays).alias("other_team_plays"),
        F.coalesce("unlisted", F.lit(0)).alias("unlisted_players"),
    )
    agree = (F.col("home_score") == F.col("play_home_score")) & (F.col("visiting_score") == F.col("play_visiting_score"))
    return rows.select(*rows.columns[:5], F.coalesce(agree, F.lit(False)).alias("scores_agree"), *rows.columns[5:])


# DuckDB reference, over the play table ``plays`` and the roster table ``roster``.
GAME_CONSISTENCY_SQL = f"""WITH scores AS (
    SELECT game_id, coalesce(max(play_detail_home_score), 0) AS home, coalesce(max(play_detail_away_score), 0) AS away,
           coalesce(bool_or(play_period_type = 'SO'), false) AS shootout
    FROM plays GROUP BY game_id
), found AS (
    SELECT g.*, home + (shootout AND coalesce(home_score > visiting_score, false))::INT AS play_home,
           away + (shootout AND coalesce(visiting_score > home_score, false))::INT AS play_visiting
    FROM (SELECT DISTINCT * FROM game_store WHERE game_state_id = 7) g JOIN scores USING (game_id)
), credited AS ({" UNION ".join(f"SELECT game_id, {c} AS player_id FROM plays WHERE {c} IS NOT NULL" for c in PLAYER_COLUMNS)}),
unlisted AS (SELECT game_id, count(*) AS n FROM credited c WHERE NOT EXISTS (FROM roster r WHERE r.game_id = c.game_id AND r.player_id = c.player_id) GROUP BY game_id)
SELECT game_id, home_score, visiting_score, play_home, play_visiting,
       coalesce(home_score = play_home AND visiting_score = play_visiting, false) AS scores_agree,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM plays) p WHERE p.game_id = f.game_id AND play_detail_event_owner_team_id IS NOT NULL
        AND play_detail_event_owner_team_id IS DISTINCT FROM home_team_id AND play_detail_event_owner_team_id IS DISTINCT FROM visiting_team_id),
       coalesce((SELECT n FROM unlisted u WHERE u.game_id = f.game_id), 0)
FROM found f"""
