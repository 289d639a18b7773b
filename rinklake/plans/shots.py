"""How likely a shot is to score, given where it was taken."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHOTS = ("goal", "shot-on-goal", "missed-shot")
#: How far the nets are from centre ice, in feet.
NET = 89
#: Newton's method needs about seven rounds; more mean that no finite weights are best.
ROUNDS = 50


def shots(plays: DataFrame) -> DataFrame:
    """Shots at a net with a known place, outside shootouts; equal plays count once."""
    taken = plays.distinct().where(F.col("play_type_description_key").isin(*SHOTS) & ~F.col("play_period_type").eqNullSafe("SO"))
    return taken.select(
        "game_id",
        "play_sort_order",
        "play_event_id",
        F.col("play_detail_x_coordinate").alias("x"),
        F.col("play_detail_y_coordinate").alias("y"),
        (F.col("play_type_description_key") == "goal").alias("is_goal"),
    ).where("x is not null and y is not null")


def features() -> list[Column]:
    """One, the distance to the nearer net, and the angle there between the shot and centre ice."""
    along, across = F.lit(float(NET)) - F.abs("x"), F.abs("y").cast("double")
    return [F.lit(1.0), F.hypot(along, across), F.atan2(across, along)]


def chance(weights: np.ndarray) -> Column:
    score = sum((F.lit(float(w)) * x for w, x in zip(weights, features())), F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-score))


def fit(taken: DataFrame) -> np.ndarray:
    """Weights of greatest likelihood, by Newton's method.

    Shots from equally placed spots are added up first, so each round reads one
    row a spot, however many shots there are, and returns nine sums.  The
    caller stores ``taken``, which is read in each round.
    """
    spots = taken.groupBy(F.abs("x").alias("x"), F.abs("y").alias("y")).agg(F.count("*").alias("n"), F.count_if("is_goal").alias("goals"))
    n, goals = spots.agg(F.sum("n"), F.sum("goals")).first()
    if not n or goals in (0, n):
        return np.array([np.inf if goals else -np.inf, 0.0, 0.0])
    weights = np.array([np.log(goals / (n - goals)), 0.0, 0.0])
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    for _ in range(ROUNDS):
        p, x = chance(weights), features()
        slope = [F.sum((F.col("goals") - F.col("n") * p) * x[i]) for i in range(3)]
        bend = [F.sum(F.col("n") * p * (1 - p) * x[i] * x[j]) for i, j in pairs]
        sums = np.array(spots.agg(*(s.alias(f"s{k}") for k, s in enumerate(slope + bend))).first(), dtype=float)
        matrix = np.zeros((3, 3))
        for (i, j), value in zip(pairs, sums[3:]):
            matrix[i, j] = matrix[j, i] = value
        step = np.linalg.lstsq(matrix, sums[:3], rcond=1e-12)[0]
        weights = weights + step
        if np.abs(step * [1, NET, np.pi]).max() < 1e-8:
            break
    return weights


def expected_goals(taken: DataFrame) -> DataFrame:
    """Every shot with its chance to score; if all or none of them scored, that is 1 or 0."""
    weights = fit(taken)
    likely = chance(weights) if np.isfinite(weights).all() else F.lit(float(weights[0] > 0))
    return taken.withColumn("expected_goal", likely)
