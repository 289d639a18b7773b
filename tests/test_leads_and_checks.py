"""Win rates by lead, consistency of games, forecasts and the whole load."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from rinklake.jobs.analyses import game_consistency, win_rate_by_lead
from rinklake.jobs.facts import game_roster, play_fact
from rinklake.jobs.refresh import refresh_all_tables
from rinklake.plans.completeness import season_completeness
from rinklake.plans.consistency import GAME_CONSISTENCY_SQL
from rinklake.plans.forecast import forecast
from rinklake.plans.leads import WIN_RATE_BY_LEAD_SQL
from tests.conftest import duck, normalize, spark_rows

GAME = "game_id long, season_id long, game_type long, game_state_id long, home_team_id long, visiting_team_id long, home_score long, visiting_score long"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leads_and_consistency_equal_the_reference_sql(spark, data_root, tmp_path, folder):
    root = f"{data_root}/{folder}"
    play_fact(spark, root, now=dt.datetime(2025, 1, 1), out=str(tmp_path / "plays"))
    game_roster(spark, root, out=str(tmp_path / "roster"))
    tables = ", ".join(f"{t} AS (FROM '{tmp_path}/{t}/*.parquet')" for t in ("plays", "roster"))
    for job, sql in ((win_rate_by_lead, WIN_RATE_BY_LEAD_SQL), (game_consistency, GAME_CONSISTENCY_SQL)):
        got = spark_rows(job(spark, root))
        assert got and normalize(got) == normalize(duck(sql.replace("WITH ", f"WITH {tables}, ", 1), root))


def test_forecast_has_the_greatest_likelihood(spark):
    # Made-up results: team 1 mostly wins, team 9 has none, season 2 has none at all.
    pairs = list(itertools.permutations([1, 2, 3], 2)) * 4
    results = [(i, 1, 2, 7, h, v, int(h < v or i % 5 == 0), int(h > v and i % 5 > 0)) for i, (h, v) in enumerate(pairs)]
    upcoming = [(100, 1, 2, 1, 1, 2, None, None), (101, 1, 3, 1, 9, 2, None, None), (102, 2, 2, 1, 1, 2, None, None)]
    left_out = [(103, 1, 1, 1, 1, 2, None, None), (104, 1, 2, None, 1, 2, None, None), (105, 1, 2, 7, 2, 1, 3, 3), (106, 1, 2, 1, None, 2, None, None), results[0], upcoming[0]]
    got = {r.game_id: r.home_win_chance for r in forecast(spark.createDataFrame(results + upcoming + left_out, GAME)).collect()}
    w = np.zeros(4)  # plain gradient ascent: the home advantage, then teams 1 to 3
    for _ in range(5000):
        slope = -w
        for _, _, _, _, h, v, a, b in results:
            off = (a > b) - 1 / (1 + np.exp(-(w[0] + w[h] - w[v])))
            slope = slope + off * (np.eye(4)[0] + np.eye(4)[h] - np.eye(4)[v])
        w = w + 0.05 * slope
    chance = lambda score: pytest.approx(1 / (1 + np.exp(-score)), rel=1e-6)
    assert got == {100: chance(w[0] + w[1] - w[2]), 101: chance(w[0] - w[2]), 102: 0.5}
    assert forecast(spark.createDataFrame([], GAME)).count() == 0


def test_completeness_of_seasons(spark):
    games = [(1, 10, 2, 7, 1, 2, 3, 1), (1, 10, 2, 1, 1, 2, 0, 0), (2, 10, 4, 7, 1, 5, 3, 1), (3, 10, 3, 7, None, 6, 3, 1), (None, 11, 2, 7, 1, 5, 1, 0), (4, None, 2, 7, 7, 8, 1, 0)]
    documents = spark.createDataFrame([(1, 5, 2), (2, 7, 2), (4, 1, 1)], "game_id long, plays long, roster_spots long")
    seasons, teams = spark.createDataFrame([(10,), (12,), (None,)], "season_id long"), spark.createDataFrame([(1,), (2,), (2,)], "team_id long")
    got = season_completeness(spark.createDataFrame(games, GAME), seasons, teams, documents)
    assert set(map(tuple, got.collect())) == {(10, 3, 2, 1, 5, 2, 2), (11, 0, 0, 0, 0, 0, 1), (12, 0, 0, 0, 0, 0, 0)}


def test_the_whole_load_writes_all_tables(spark, data_root, tmp_path):
    rows = refresh_all_tables(spark, f"{data_root}/sf0.001", out=str(tmp_path)).collect()
    stored = lambda t: spark.read.parquet(str(tmp_path / t))
    assert 0 < sum(r.plays for r in rows) <= stored("play_by_play").count()
    assert 0 < sum(r.documents for r in rows) <= stored("staged_documents").count()
    assert stored("game_roster").count() and stored("teams").count()
