"""Hand-worked cases for the rules the jobs implement, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rinklake.functions.json import json_long, sorted_keys
from rinklake.operators.backlog import next_batch, not_in, pending_keys
from rinklake.operators.firsts import first_per_key
from rinklake.plans import scoring
from rinklake.plans.columns import GAME_COLUMNS, SEASON_COLUMNS

PLAY_SCHEMA = "game_id bigint, play_sort_order bigint, play_event_id bigint, play_detail_home_score bigint, play_detail_away_score bigint"
GAME_SCHEMA = "game_id bigint, home_score bigint, visiting_score bigint"


def first_to_n(spark, plays, finals):
    p = spark.createDataFrame(plays, PLAY_SCHEMA)
    g = spark.createDataFrame(finals, GAME_SCHEMA)
    out = scoring.first_to_n(scoring.score_transitions(scoring.scoring_plays(p, g)))
    return [tuple(r) for r in out.collect()]


def sequence(game, scores):
    """Plays of one game from (home, away) running scores; None pairs are plays without a score."""
    rows = []
    for i, s in enumerate(scores):
        h, a = s if s is not None else (None, None)
        rows.append((game, i + 1, 100 + i, h, a))
    return rows


def test_first_to_n_mixed_games(spark):
    plays = (
        sequence(1, [None, (0, 1), (1, 1), None, (2, 1), (2, 2), (3, 2)])
        + sequence(2, [(0, 1), (0, 2)])
        + sequence(3, [(1, 0), (1, 1)])
        + sequence(4, [(1, 0)])
    )
    finals = [(1, 3, 2), (2, 0, 2), (3, 1, 1), (5, 0, 0)]
    assert first_to_n(spark, plays, finals) == [(1, 1, 2, 33.3333), (2, 2, 0, 100.0), (3, 1, 0, 100.0)]


@pytest.mark.parametrize(
    "scores,final,expected",
    [
        ([(1, None), (1, 1), (2, 1)], (2, 1), [(2, 1, 0, 100.0)]),
        ([(2, 1)], (2, 1), [(1, 1, 0, 100.0)]),
        ([(1, 0), (1, 0), (3, 0)], (3, 0), [(1, 1, 0, 100.0), (3, 1, 0, 100.0)]),
        ([(1, 0)], (None, None), [(1, 0, 1, 0.0)]),
        ([(1, 0), (0, 0), (1, 0)], (1, 0), [(1, 2, 0, 100.0)]),
    ],
    ids=["one_score_missing", "both_rise", "repeat_then_jump", "unknown_result", "goal_revoked"],
)
def test_first_to_n_edge_cases(spark, scores, final, expected):
    assert first_to_n(spark, sequence(7, scores), [(7, *final)]) == expected


def test_win_pct_rounds_half_up(spark):
    df = spark.createDataFrame([(2, 3), (1, 8), (1, 3), (0, 5)], "won bigint, total bigint")
    got = [r[0] for r in df.select(scoring.win_pct("won", "total")).collect()]
    assert got == [66.6667, 12.5, 33.3333, 0.0]


T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)


def game_row(gid, state, home, away, at):
    return (gid, 20232024, None, None, 1, state, 1, 2, 3, home, 10, away, 11, at, at)


GAME_SCHEMA_FULL = (
    "game_id bigint, season_id bigint, eastern_start_dtm timestamp_ntz, game_date date, game_num bigint, "
    "game_state_id bigint, game_scheduled_state_id bigint, game_type bigint, period bigint, home_score bigint, "
    "home_team_id bigint, visiting_score bigint, visiting_team_id bigint, create_dtm timestamp_ntz, update_dtm timestamp_ntz"
)


def season_row(sid, end, updated, retrieved=None):
    values = [sid, "x"] + [None] * 3 + [end] + [None] * 17 + [updated, updated]
    if retrieved is not None:
        values[-2:] = [retrieved, retrieved]
    return tuple(values)


def season_schema():
    types = {"season_id": "bigint", "formatted_season_id": "string"}
    cols = []
    for c in SEASON_COLUMNS:
        t = "timestamp_ntz" if c.endswith("_dtm") else types.get(c, "bigint")
        cols.append(f"{c} {t}")
    return ", ".join(cols)


def d(m, day):
    return dt.datetime(2024, m, day)


def test_json_long_and_keys(spark):
    df = spark.createDataFrame([("0651",), ("2.5",), ("-2.5",), ("x",), (None,)], "t string")
    assert [r[0] for r in df.select(json_long(F.col("t"))).collect()] == [651, 3, -3, None, None]
    keys = spark.createDataFrame([('{"z":1,"B":2,"a":null}',)], "p string")
    assert keys.select(sorted_keys(F.json_object_keys("p"))).first()[0] == ["B", "a", "z"]


def test_not_in_null_semantics(spark):
    rows = spark.createDataFrame([(1,), (3,), (None,)], "game_id bigint")
    with_null = spark.createDataFrame([(2,), (None,)], "id bigint")
    plain = spark.createDataFrame([(2,), (3,)], "id bigint")
    empty = spark.createDataFrame([], "id bigint")
    assert not_in(rows, "game_id", with_null, "id").count() == 0
    assert sorted(r[0] for r in not_in(rows, "game_id", plain, "id").collect()) == [1]
    assert not_in(rows, "game_id", empty, "id").count() == 3


def test_pending_and_next_batch(spark):
    wanted = spark.createDataFrame([(1,), (3,), (6,), (3,), (None,)], "game_id bigint")
    staged = spark.createDataFrame([(2,), (None,)], "game_id bigint")
    pending = pending_keys(wanted, "game_id", staged)
    assert sorted(r[0] for r in pending.collect()) == [1, 3, 6]
    assert next_batch(pending, "game_id", 2).first()[0] == [1, 3]
    none = pending_keys(wanted, "game_id", wanted)
    assert next_batch(none, "game_id", 2).first()[0] == []


def test_first_per_key_prefers_earliest_valid(spark):
    rows = spark.createDataFrame(
        [
            (1, 10, T2, True),
            (1, 11, T1, True),
            (1, 9, T1, True),
            (1, 8, dt.datetime(2023, 1, 1), False),
            (2, 12, T1, False),
            (None, 13, T1, True),
        ],
        "k bigint, fetch_id bigint, at timestamp_ntz, ok boolean",
    )
    got = first_per_key(rows, "k", ["at", "fetch_id"], valid=F.col("ok"), carry=["fetch_id"]).collect()
    assert [tuple(r) for r in got] == [(1, 9)]


def test_game_columns_order():
    assert GAME_COLUMNS[:3] == ["game_id", "season_id", "eastern_start_dtm"]
    assert GAME_COLUMNS[-2:] == ["create_dtm", "update_dtm"]
