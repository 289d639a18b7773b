"""Regular-season standings from the games, seasons and teams tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REGULAR_SEASON = 2
FINAL_STATE = 7
REGULATION_PERIODS = 3


def team_results(games: DataFrame) -> DataFrame:
    """One row for each side of every final regular-season game, with its goals and the other's.

    Equal rows count once.  Games that lack an id, a season, a team or a score are left out.
    """
    needed = ["game_id", "season_id", "home_team_id", "visiting_team_id", "home_score", "visiting_score"]
    played = games.where((F.col("game_state_id") == FINAL_STATE) & (F.col("game_type") == REGULAR_SEASON)).dropna(subset=needed).distinct()
    side = lambda own, other: F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_score").alias("own"), F.col(f"{other}_score").alias("other"))
    sides = F.explode(F.array(side("home", "visiting"), side("visiting", "home")))
    return played.select("season_id", "period", sides.alias("side")).select("season_id", "period", "side.*")


def standings(games: DataFrame, seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Each team's record, goals, points and rank in every season that it played.

    A win gives two points, a tie one, and a loss after regulation one in
    seasons that reward it.  Teams with equal points share a rank.  ``teams`` has
    the current names (team_id, team_name).
    """
    won, tied, lost = F.col("own") > F.col("other"), F.col("own") == F.col("other"), F.col("own") < F.col("other")
    late = F.coalesce(F.col("period") > REGULATION_PERIODS, F.lit(False))
    record = team_results(games).groupBy("season_id", "team_id").agg(
        F.count("*").alias("games"),
        F.count_if(won).alias("wins"),
        F.count_if(lost & ~late).alias("losses"),
        F.count_if(lost & late).alias("overtime_losses"),
        F.count_if(tied).alias("ties"),
        F.sum("own").alias("goals_for"),
        F.sum("other").alias("goals_against"),
    )
    rewarding = seasons.where("point_for_ot_loss_in_us = 1").select("season_id").distinct().withColumn("late_point", F.lit(1))
    scored = record.join(rewarding, "season_id", "left").join(teams.select("team_id", "team_name"), "team_id", "left")
    scored = scored.withColumn("points", F.expr("2 * wins + ties + overtime_losses * coalesce(late_point, 0)"))
    rank = F.rank().over(Window.partitionBy("season_id").orderBy(F.desc("points"))).cast("long")
    return scored.select(
        "season_id", "team_id", "team_name", "games", "wins", "losses", "overtime_losses", "ties", "goals_for", "goals_against", "points", rank.alias("rank")
    )


# DuckDB reference: the standings without the teams' names.
STANDINGS_SQL = """WITH played AS (
    SELECT DISTINCT * FROM game_store
    WHERE game_state_id = 7 AND game_type = 2 AND game_id IS NOT NULL AND season_id IS NOT NULL
      AND home_team_id IS NOT NULL AND visiting_team_id IS NOT NULL AND home_score IS NOT NULL AND visiting_score IS NOT NULL
), sides AS (
    SELECT season_id, home_team_id AS team_id, home_score AS own, visiting_score AS other, period > 3 AS late FROM played
    UNION ALL
    SELECT season_id, visiting_team_id, visiting_score, home_score, period > 3 FROM played
), record AS (
    SELECT season_id, team_id, count(*) AS games, count(*) FILTER (own > other) AS wins,
           count(*) FILTER (own < other AND late IS NOT TRUE) AS losses, count(*) FILTER (own < other AND late) AS overtime_losses,
           count(*) FILTER (own = other) AS ties, sum(own)::BIGINT AS goals_for, sum(other)::BIGINT AS goals_against
    FROM sides GROUP BY season_id, team_id
), scored AS (
    SELECT *, 2 * wins + ties + CASE WHEN season_id IN (SELECT season_id FROM season_store WHERE point_for_ot_loss_in_us = 1)
                                     THEN overtime_losses ELSE 0 END AS points
    FROM record
)
SELECT *, rank() OVER (PARTITION BY season_id ORDER BY points DESC) AS rank FROM scored"""
