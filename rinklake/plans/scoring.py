"""Scoring analysis: who reached each goal count first, and did they win.

Scoring rows are plays that carry a running score (``homeScore`` or
``awayScore`` in their details), joined to their game's final score.  Per
game, in play order, each row is compared with the previous *scoring* row
(0-0 before the first): a side scored if its running score went up.  The
goal number reached is the visitors' score if they scored, else the home
score.  A side "scored first to N" when it scored and now leads; ties and
unknown results never count as wins.

Plan shape: the staged documents arrive hash-partitioned by ``game_id``
(from the aggregate that chose them).  The window shuffles scoring rows only,
and the final aggregate one row per N and task.  A window partition is one
game's scoring plays, bounded by one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORING_PLAY_COLUMNS = [
    "game_id",
    "play_sort_order",
    "play_event_id",
    "play_detail_home_score",
    "play_detail_away_score",
]


def scoring_plays(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Plays with a running score, one row per play and matching games row.

    Output: ``game_id, play_sort_order, play_event_id,
    play_detail_home_score, play_detail_away_score, home_score,
    visiting_score`` (the last two from the games row).  Plays without a
    game drop out; a null id never matches.
    """
    scored = plays.where(
        F.col("play_detail_home_score").isNotNull() | F.col("play_detail_away_score").isNotNull()
    ).select(*SCORING_PLAY_COLUMNS)
    g = games.where(F.col("game_id").isNotNull()).select("game_id", "home_score", "visiting_score")
    return scored.join(g, "game_id", "inner")


def score_transitions(scoring: DataFrame) -> DataFrame:
    """Per scoring row: who scored, the goal number, whether they led and won.

    ``lag(x, 1, 0)`` gives 0 only for a game's first scoring row; a previous
    value that is null stays null, so the comparison is null and counts as
    false.
    """
    w = Window.partitionBy("game_id").orderBy(
        F.col("play_sort_order").asc_nulls_last(), F.col("play_event_id").asc_nulls_last()
    )
    home = F.col("play_detail_home_score")
    away = F.col("play_detail_away_score")
    prev_home = F.lag(home, 1, 0).over(w)
    prev_away = F.lag(away, 1, 0).over(w)
    t = scoring.select(
        "*",
        F.coalesce(home > prev_home, F.lit(False)).alias("home_scored"),
        F.coalesce(away > prev_away, F.lit(False)).alias("visiting_scored"),
    )
    home_win = F.coalesce(F.col("home_score") > F.col("visiting_score"), F.lit(False))
    visiting_win = F.coalesce(F.col("visiting_score") > F.col("home_score"), F.lit(False))
    return t.select(
        "game_id",
        "play_sort_order",
        "play_event_id",
        home.alias("home_score"),
        away.alias("away_score"),
        "home_scored",
        "visiting_scored",
        F.when(F.col("visiting_scored"), away).otherwise(home).alias("scored_point"),
        F.coalesce(
            (F.col("visiting_scored") & (home < away)) | (F.col("home_scored") & (home > away)),
            F.lit(False),
        ).alias("scored_first"),
        ((F.col("visiting_scored") & visiting_win) | (F.col("home_scored") & home_win)).alias(
            "scored_and_won"
        ),
    )


def win_pct(won: str, total: str) -> F.Column:
    """``100 * won / total`` rounded half up to 4 places, computed exactly.

    Integer arithmetic: ``floor((2 * won * 10^6 + total) / (2 * total))`` is
    ``won * 10^6 / total`` rounded half up, so there is no binary drift and
    no double rounding; 2/3 gives 66.6667.
    """
    scaled = F.expr(f"({won} * 2000000 + {total}) div (2 * {total})")
    return F.when(F.col(total) > 0, scaled / F.lit(10000.0))


def first_to_n(transitions: DataFrame) -> DataFrame:
    """For each goal count N: wins, non-wins and win percentage of the first team to N."""
    firsts = transitions.where("scored_first")
    counts = firsts.groupBy("scored_point").agg(
        F.count_if(F.col("scored_and_won")).alias("won_cnt"),
        F.count_if(~F.col("scored_and_won")).alias("no_won_cnt"),
    )
    return (
        counts.withColumn("_total", F.col("won_cnt") + F.col("no_won_cnt"))
        .select(
            F.col("scored_point").cast("bigint").alias("scored_point"),
            F.col("won_cnt").cast("bigint").alias("won_cnt"),
            F.col("no_won_cnt").cast("bigint").alias("no_won_cnt"),
            win_pct("won_cnt", "_total").alias("win_pct"),
        )
        .orderBy(F.col("scored_point").asc_nulls_last())
    )


def score_anomalies(plays: DataFrame) -> DataFrame:
    """Scoring rows whose running score falls, where both rise, or where one is missing.

    Works on the plays alone (no games join): one row per scoring row and
    anomaly, with ``anomaly`` one of ``score_decreased``, ``both_rose`` and
    ``one_score_missing``.
    """
    home = F.col("play_detail_home_score")
    away = F.col("play_detail_away_score")
    scoring = plays.where(home.isNotNull() | away.isNotNull()).select(*SCORING_PLAY_COLUMNS)
    w = Window.partitionBy("game_id").orderBy(
        F.col("play_sort_order").asc_nulls_last(), F.col("play_event_id").asc_nulls_last()
    )
    prev_home = F.lag(home, 1, 0).over(w)
    prev_away = F.lag(away, 1, 0).over(w)
    flagged = scoring.select(
        "*",
        F.coalesce((home < prev_home) | (away < prev_away), F.lit(False)).alias("score_decreased"),
        F.coalesce((home > prev_home) & (away > prev_away), F.lit(False)).alias("both_rose"),
        (home.isNull() != away.isNull()).alias("one_score_missing"),
    )
    kinds = ["score_decreased", "both_rose", "one_score_missing"]
    return (
        flagged.select(
            "game_id",
            "play_sort_order",
            "play_event_id",
            home.alias("home_score"),
            away.alias("away_score"),
            F.explode(
                F.filter(
                    F.array(*[F.when(F.col(k), F.lit(k)) for k in kinds]),
                    lambda x: x.isNotNull(),
                )
            ).alias("anomaly"),
        )
    )


def _scoring_reference_sql() -> str:
    from rinklake.sources.documents import STAGED_DOCUMENTS_SQL, duck_long

    def field(path: str) -> str:
        return duck_long(f"json_extract_string(play, '$.{path}')")

    return f"""
WITH {STAGED_DOCUMENTS_SQL},
play_rows AS (
    SELECT s.game_id,
           {field("sortOrder")} AS play_sort_order,
           {field("eventId")} AS play_event_id,
           {field("details.homeScore")} AS home,
           {field("details.awayScore")} AS away
    FROM staged_documents s, unnest(json_extract(s.payload, '$.plays[*]')) AS p(play)
    WHERE json_type(s.payload, '$.plays') = 'ARRAY'
),
scoring AS (
    SELECT p.*, g.home_score, g.visiting_score
    FROM play_rows p JOIN game_store g ON g.game_id = p.game_id
    WHERE p.home IS NOT NULL OR p.away IS NOT NULL
),
lagged AS (
    SELECT *,
           lag(home, 1, 0) OVER w AS prev_home,
           lag(away, 1, 0) OVER w AS prev_away
    FROM scoring
    WINDOW w AS (PARTITION BY game_id ORDER BY play_sort_order NULLS LAST, play_event_id NULLS LAST)
),
flags AS (
    SELECT *,
           coalesce(home > prev_home, false) AS home_scored,
           coalesce(away > prev_away, false) AS visiting_scored,
           coalesce(home_score > visiting_score, false) AS home_win,
           coalesce(visiting_score > home_score, false) AS visiting_win
    FROM lagged
),
transitions AS (
    SELECT game_id, play_sort_order, play_event_id, home AS home_score, away AS away_score,
           home_scored, visiting_scored,
           CASE WHEN visiting_scored THEN away ELSE home END AS scored_point,
           coalesce((visiting_scored AND home < away) OR (home_scored AND home > away), false) AS scored_first,
           (visiting_scored AND visiting_win) OR (home_scored AND home_win) AS scored_and_won
    FROM flags
)"""


# DuckDB reference: one row per scoring row with its transition flags.
SCORE_TRANSITIONS_SQL = _scoring_reference_sql() + "\nSELECT * FROM transitions"

# DuckDB reference: the first-to-N win rates.
FIRST_TO_N_WIN_RATE_SQL = _scoring_reference_sql() + """
, counts AS (
    SELECT scored_point,
           count(*) FILTER (WHERE scored_and_won)::BIGINT AS won_cnt,
           count(*) FILTER (WHERE NOT scored_and_won)::BIGINT AS no_won_cnt
    FROM transitions
    WHERE scored_first
    GROUP BY scored_point
)
SELECT scored_point, won_cnt, no_won_cnt,
       ((won_cnt * 2000000 + (won_cnt + no_won_cnt)) // (2 * (won_cnt + no_won_cnt)))::DOUBLE / 10000 AS win_pct
FROM counts
ORDER BY scored_point NULLS LAST"""
