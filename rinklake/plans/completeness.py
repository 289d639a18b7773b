"""How complete each season is in the games, teams and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklake.plans.documents import BACKLOG_TYPES
from rinklake.plans.standings import FINAL_STATE


def season_completeness(games: DataFrame, seasons: DataFrame, teams: DataFrame, documents: DataFrame) -> DataFrame:
    """Counts for every season of the games or seasons table, 0 where there is nothing.

    ``documents`` has one row for each staged document: (game_id, plays,
    roster_spots).  Documents, plays and roster spots count for finished games.
    ``unknown_teams`` are teams of the season's games that ``teams`` lacks.
    """
    final = F.coalesce((F.col("game_state_id") == FINAL_STATE) & F.col("game_type").isin(*BACKLOG_TYPES), F.lit(False))
    each = games.where("game_id is not null").groupBy("season_id", "game_id").agg(F.bool_or(final).alias("finished"))
    loaded = each.join(documents.select("game_id", "plays", "roster_spots", F.lit(True).alias("staged")), "game_id", "left")
    of_finished = lambda c: F.sum(F.when(F.col("finished"), F.col(c)))
    counts = loaded.groupBy("season_id").agg(
        F.count("*").alias("games"),
        F.count_if("finished").alias("finished_games"),
        F.count_if(F.col("finished") & F.col("staged")).alias("documents"),
        of_finished("plays").alias("plays"),
        of_finished("roster_spots").alias("roster_spots"),
    )
    playing = games.select("season_id", F.explode(F.array("home_team_id", "visiting_team_id")).alias("team_id")).where("team_id is not null").distinct()
    unknown = playing.join(teams.select("team_id"), "team_id", "left_anti").groupBy("season_id").agg(F.count("*").alias("unknown_teams"))
    known = games.select("season_id").union(seasons.select("season_id")).where("season_id is not null").distinct()
    return known.join(counts, "season_id", "left").join(unknown, "season_id", "left").na.fill(0)
