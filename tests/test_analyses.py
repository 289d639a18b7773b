"""Standings, player totals, penalties, shots and game history on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from rinklake.jobs.analyses import season_standings
from rinklake.plans import players, shots
from rinklake.plans.columns import PLAY_COLUMNS, PLAY_FIELDS
from rinklake.plans.standings import STANDINGS_SQL
from tests.conftest import duck

KINDS = {f.name: f.spark_type for f in PLAY_FIELDS}
NOON = dt.datetime(2024, 11, 1, 12)


def plays_table(spark, *rows):
    """Play rows with the named columns (without their prefix ``play_``) set."""
    schema = ", ".join(f"{c} {KINDS.get(c, 'string' if c == 'period_type' else 'timestamp_ntz' if c.endswith('_dtm') else 'long')}" for c in PLAY_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c.removeprefix("play_"), r.get(c)) for c in PLAY_COLUMNS) for r in rows], schema)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_standings_equal_the_reference_sql(spark, data_root, folder):
    got = season_standings(spark, f"{data_root}/{folder}").drop("team_name").collect()
    assert sorted(map(tuple, got)) == sorted(duck(STANDINGS_SQL, f"{data_root}/{folder}"))
    assert got


def test_player_totals(spark):
    goal = dict(type_description_key="goal", detail_scoring_player_id=1, detail_assist1_player_id=2)
    plays = plays_table(
        spark, {**goal, "game_id": 7, "event_id": 1}, {**goal, "game_id": 7, "event_id": 1}, {**goal, "game_id": 7, "event_id": 2, "detail_assist2_player_id": 2},
        {**goal, "game_id": 7, "event_id": 3, "play_period_type": "SO"}, {**goal, "game_id": 8, "type_description_key": "Goal"}, {**goal, "game_id": 8, "detail_scoring_player_id": 9},
    )
    roster = spark.createDataFrame([(7, 1, "Ö "), (7, 1, None), (8, 1, None), (8, 3, None), (8, None, "x")], "game_id long, player_id long, player_last_name string")
    seasons = spark.createDataFrame([(7, 2024, 2), (8, None, 2)], "game_id long, season_id long, game_type long")
    got = {tuple(r) for r in players.season_totals(plays, roster, seasons).collect()}
    assert got == {
        (2024, 2, 1, "Ö ", 1, 2, 0, 2), (2024, 2, 2, None, 0, 0, 3, 3),
        (None, 2, 1, None, 1, 0, 0, 0), (None, 2, 2, None, 0, 0, 1, 1), (None, 2, 3, None, 1, 0, 0, 0), (None, 2, 9, None, 0, 1, 0, 1),
    }


def test_penalty_minutes(spark):
    penalty = lambda team, period, minutes, event: dict(game_id=7, type_description_key="penalty", detail_event_owner_team_id=team, play_period_num=period, detail_duration=minutes, event_id=event)
    plays = plays_table(spark, penalty(1, 1, 2, 1), penalty(1, 1, 2, 1), penalty(1, 1, 4, 2), penalty(1, 4, 2, 3), penalty(2, 1, None, 4), penalty(None, None, 5, 5))
    got = {tuple(r) for r in players.penalty_minutes(plays).collect()}
    assert got == {(7, 1, 1, 6, 8, 0.75), (7, 1, 4, 2, 8, 0.25), (7, 2, 1, 0, 0, None), (7, None, None, 5, 5, 1.0)}


def test_expected_goals_have_the_greatest_likelihood(spark):
    rows = [dict(game_id=7, event_id=i, type_description_key="goal" if i % 7 == 0 or i % (2 + (i * 37) % 80) == 0 else "missed-shot", detail_x_coordinate=(-1) ** i * ((i * 37) % 95), detail_y_coordinate=(i * 11) % 80 - 40) for i in range(900)]
    odd = [dict(rows[0], play_period_type="SO"), dict(rows[0], detail_x_coordinate=None), dict(rows[0], type_description_key="blocked-shot"), rows[0]]
    found = shots.expected_goals(shots.shots(plays_table(spark, *rows, *odd)).cache()).collect()
    assert len(found) == 900
    # At the greatest likelihood, goals and chances agree in sum, also when weighted by distance or angle.
    off = [r.is_goal - r.expected_goal for r in found]
    for feature in (lambda r: 1, lambda r: math.hypot(89 - abs(r.x), r.y) / 89, lambda r: math.atan2(abs(r.y), 89 - abs(r.x))):
        assert sum(o * feature(r) for o, r in zip(off, found)) == pytest.approx(0, abs=1e-6)
    for kind, want in (("goal", {1.0}), ("missed-shot", {0.0})):
        same = shots.expected_goals(shots.shots(plays_table(spark, *(dict(r, type_description_key=kind) for r in rows[:5]))))
        assert {r.expected_goal for r in same.collect()} == want
    assert shots.expected_goals(shots.shots(plays_table(spark, *rows).where("false"))).count() == 0
