"""The home team's chance to win a game, from team strengths fitted to a season's results."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinklake.plans.standings import FINAL_STATE

ROUNDS = 100


def fit_strengths(home: np.ndarray, visiting: np.ndarray, won: np.ndarray, lost: np.ndarray, teams: int) -> np.ndarray:
    """Strengths of all teams and then the home advantage, by Newton's method.

    ``home`` and ``visiting`` number the teams of each pairing, of which the home
    team ``won`` and ``lost`` so many games.  The best values maximise the
    results' log-likelihood less half the sum of their squares.
    """
    x = np.zeros((len(home), teams + 1))
    rows = np.arange(len(home))
    np.add.at(x, (rows, home), 1)
    np.add.at(x, (rows, visiting), -1)
    x[:, -1] = 1
    value = lambda w: -won @ np.logaddexp(0, -x @ w) - lost @ np.logaddexp(0, x @ w) - w @ w / 2
    w = np.zeros(teams + 1)
    for _ in range(ROUNDS):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (won - (won + lost) * p) - w
        step = np.linalg.solve((x * ((won + lost) * p * (1 - p))[:, None]).T @ x + np.eye(teams + 1), slope)
        while value(w + step) < value(w) and np.abs(step).max() > 1e-12:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-10:
            break
    return w


def season_strengths(results: pd.DataFrame) -> pd.DataFrame:
    """Strength of each team of one season; the row without a team has the home advantage."""
    both = np.concatenate([results["home_team_id"], results["visiting_team_id"]])
    teams, number = np.unique(both, return_inverse=True)
    home, visiting = np.split(number, 2)
    w = fit_strengths(home, visiting, results["won"].to_numpy(float), results["lost"].to_numpy(float), len(teams))
    return pd.DataFrame({"season_id": results["season_id"].iloc[0], "team_id": pd.array([*teams, None], dtype="Int64"), "strength": w})


def forecast(games: DataFrame) -> DataFrame:
    """Every regular-season or playoff game that isn't final, with the home team's chance to win it.

    Results are added up by pairing first, so a season's fit reads at most a row
    for each two teams.  A team without results has strength 0, and a season
    without results gives even chances.  Equal games count once; games that lack an
    id, a season, a state or a team are left out, and results without a winner too.
    """
    known = games.where(F.col("game_type").isin(2, 3)).dropna(subset=["game_id", "season_id", "game_state_id", "home_team_id", "visiting_team_id"]).distinct()
    home_won, home_lost = F.col("home_score") > F.col("visiting_score"), F.col("home_score") < F.col("visiting_score")
    results = known.where((F.col("game_state_id") == FINAL_STATE) & (home_won | home_lost)).groupBy("season_id", "home_team_id", "visiting_team_id")
    results = results.agg(F.count_if(home_won).alias("won"), F.count_if(home_lost).alias("lost"))
    strengths = results.groupBy("season_id").applyInPandas(season_strengths, "season_id long, team_id long, strength double")
    of = lambda side: strengths.where("team_id is not null").select("season_id", F.col("team_id").alias(f"{side}_team_id"), F.col("strength").alias(side))
    advantage = strengths.where("team_id is null").select("season_id", F.col("strength").alias("advantage"))
    open_games = known.where(F.col("game_state_id") != FINAL_STATE).select("game_id", "season_id", "home_team_id", "visiting_team_id")
    found = open_games.join(advantage, "season_id", "left").join(of("home"), ["season_id", "home_team_id"], "left").join(of("visiting"), ["season_id", "visiting_team_id"], "left")
    score = F.expr("coalesce(advantage, 0D) + coalesce(home, 0D) - coalesce(visiting, 0D)")
    return found.select(*open_games.columns, (1 / (1 + F.exp(-score))).alias("home_win_chance"))
