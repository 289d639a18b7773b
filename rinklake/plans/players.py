"""What players did, from the play and roster tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def season_totals(plays: DataFrame, roster: DataFrame, games: DataFrame) -> DataFrame:
    """Games, goals, assists and points of every player for each season and game type.

    ``games`` has (game_id, season_id, game_type), one row a game.  Equal plays
    and equal roster rows count once, and shootout goals not at all.  A player who
    is credited with a goal or an assist but on no roster has 0 games.
    """
    goals = plays.distinct().where("play_type_description_key = 'goal' and not play_period_type <=> 'SO'")
    credit = lambda column, goal: goals.select(
        "game_id", F.col(column).alias("player_id"), F.lit(None).cast("string").alias("player_last_name"), F.lit(0).alias("game"), F.lit(goal).alias("goal"), F.lit(1 - goal).alias("assist")
    )
    listed = roster.select("game_id", "player_id", "player_last_name", F.lit(1).alias("game"), F.lit(0).alias("goal"), F.lit(0).alias("assist"))
    credits = [credit("play_detail_scoring_player_id", 1), credit("play_detail_assist1_player_id", 0), credit("play_detail_assist2_player_id", 0)]
    in_game = reduce(DataFrame.unionByName, credits, listed).where("player_id is not null").groupBy("game_id", "player_id")
    in_game = in_game.agg(F.max("player_last_name").alias("player_last_name"), *(f(c).cast("long").alias(c) for f, c in ((F.max, "game"), (F.sum, "goal"), (F.sum, "assist"))))
    return in_game.join(games, "game_id").groupBy("season_id", "game_type", "player_id").agg(
        F.max("player_last_name").alias("player_last_name"),
        F.sum("game").alias("games"),
        F.sum("goal").alias("goals"),
        F.sum("assist").alias("assists"),
        F.sum(F.col("goal") + F.col("assist")).alias("points"),
    )


def penalty_minutes(plays: DataFrame) -> DataFrame:
    """Penalty minutes of each team by game and period, and each period's share of the team's minutes in the game.

    Equal plays count once.  The share is null if the minutes add up to none.
    """
    minutes = F.sum(F.coalesce("play_detail_duration", F.lit(0)))
    periods = plays.distinct().where("play_type_description_key = 'penalty'").groupBy(
        "game_id", F.col("play_detail_event_owner_team_id").alias("team_id"), F.col("play_period_num").alias("period")
    )
    whole = F.sum("penalty_minutes").over(Window.partitionBy("game_id", "team_id"))
    found = periods.agg(minutes.alias("penalty_minutes")).withColumn("game_penalty_minutes", whole)
    return found.withColumn("period_share", F.try_divide("penalty_minutes", "game_penalty_minutes").cast("double"))
