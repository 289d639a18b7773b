"""How often a team that leads by some goals at some minute goes on to win."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinklake.plans.standings import FINAL_STATE, REGULATION_PERIODS

PERIOD_MINUTES = 20
LAST_MINUTE = PERIOD_MINUTES * REGULATION_PERIODS


def minute_reached() -> Column:
    """First full minute of regulation time at or after a play; null without a usable time."""
    clock = F.when(F.col("play_time_in_period").rlike("^[0-9]{2}:[0-9]{2}$"), F.split("play_time_in_period", ":"))
    seconds = clock[0].cast("int") * 60 + clock[1].cast("int")
    minute = (F.col("play_period_num") - 1) * PERIOD_MINUTES + F.ceil(seconds / 60)
    return F.when(F.col("play_period_num").between(1, REGULATION_PERIODS), minute)


def win_rate_by_lead(goals: DataFrame, played: DataFrame, games: DataFrame) -> DataFrame:
    """Wins of either side for each minute from 0 to 60 and each lead of the home team.

    ``goals`` has the plays with a running score, and ``played`` the ids of all
    games with plays.  Equal rows of ``games`` count once.  A score holds from its
    minute until the next one changes it, so games are added up by such spans
    before these become minutes.
    """
    final = games.where((F.col("game_state_id") == FINAL_STATE) & F.col("home_score").isNotNull() & F.col("visiting_score").isNotNull()).distinct()
    final = final.join(played.select("game_id").distinct(), "game_id", "left_semi")
    won = F.signum(F.col("home_score") - F.col("visiting_score")).cast("int")
    final = final.groupBy("game_id", won.alias("winner")).agg(F.count("*").alias("games"))
    scores = goals.select("game_id", minute_reached().alias("minute"), F.col("play_detail_home_score").alias("home"), F.col("play_detail_away_score").alias("away"))
    start = played.select("game_id", F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(None).cast("long"))
    scores = scores.where(F.col("minute") <= LAST_MINUTE).union(start).groupBy("game_id", "minute").agg(F.max("home").alias("home"), F.max("away").alias("away"))
    in_order = Window.partitionBy("game_id").orderBy("minute")
    so_far = lambda side: F.coalesce(F.max(side).over(in_order), F.lit(0))
    spans = scores.select("game_id", "minute", (so_far("home") - so_far("away")).alias("home_lead"), F.lead("minute", 1, LAST_MINUTE + 1).over(in_order).alias("next"))
    spans = spans.join(final, "game_id").groupBy("minute", "next", "home_lead", "winner").agg(F.sum("games").alias("games"))
    minutes = spans.select(F.explode(F.expr("sequence(minute, next - 1)")).alias("minute"), "home_lead", "winner", "games")
    wins = lambda side: F.sum(F.when(F.col("winner") == side, F.col("games")).otherwise(0))
    found = minutes.groupBy("minute", "home_lead").agg(F.sum("games").alias("games"), wins(1).alias("home_wins"), wins(-1).alias("visiting_wins"))
    return found.withColumn("home_win_pct", 100 * F.col("home_wins") / F.col("games"))


# DuckDB reference, over the play table ``plays``.
WIN_RATE_BY_LEAD_SQL = """WITH games AS (
    SELECT row_number() OVER () AS game, game_id, home_score, visiting_score
    FROM (SELECT DISTINCT * FROM game_store WHERE game_state_id = 7 AND home_score IS NOT NULL AND visiting_score IS NOT NULL)
    WHERE game_id IN (SELECT game_id FROM plays)
), timed AS (
    SELECT game_id, play_detail_home_score AS home, play_detail_away_score AS away,
           (play_period_num - 1) * 1200 + split_part(play_time_in_period, ':', 1)::INT * 60 + split_part(play_time_in_period, ':', 2)::INT AS seconds
    FROM plays WHERE play_period_num BETWEEN 1 AND 3 AND regexp_full_match(play_time_in_period, '[0-9]{2}:[0-9]{2}')
), leads AS (
    SELECT m.minute, g.game, any_value(home_score) AS home_score, any_value(visiting_score) AS visiting_score,
           coalesce(max(home), 0) - coalesce(max(away), 0) AS home_lead
    FROM games g CROSS JOIN range(61) AS m(minute) LEFT JOIN timed t ON t.game_id = g.game_id AND t.seconds <= 60 * m.minute
    GROUP BY m.minute, g.game
)
SELECT minute, home_lead, count(*) AS games, count(*) FILTER (home_score > visiting_score) AS home_wins,
       count(*) FILTER (home_score < visiting_score) AS visiting_wins,
       100.0::DOUBLE * count(*) FILTER (home_score > visiting_score) / count(*) AS home_win_pct
FROM leads GROUP BY minute, home_lead"""
