"""Reports over teams, seasons and rosters, with their results written out."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rinklake.plans import facts, teams

DAYS = [dt.datetime(2025, 1, d) for d in range(1, 5)]
FEED = "retrieve_dtm timestamp_ntz, payload string"


def feed(spark, *snapshots):
    return spark.createDataFrame([(day, json.dumps({"data": data})) for day, data in snapshots], FEED)


def test_current_teams_and_their_names(spark):
    old, new = {"id": 1, "fullName": "Old"}, {"id": 1, "fullName": "New"}
    same = {"id": 2, "fullName": "Same"}
    rows = feed(spark, (DAYS[1], [new, same, same]), (DAYS[0], [old, same, {"id": 3, "fullName": "Gone"}]), (DAYS[0], [old]))
    got = {r.team_id: (r.team_name, [tuple(n) for n in r.name_history]) for r in teams.current_teams(rows).collect()}
    assert got == {1: ("New", [("Old", DAYS[0], DAYS[0]), ("New", DAYS[1], DAYS[1])]), 2: ("Same", [])}
    with pytest.raises(Exception, match="conflicting team rows"):
        teams.current_teams(feed(spark, (DAYS[0], [old, new]))).collect()


def test_roster_issues(spark):
    rows = [(1, 5, "A", "B", None), (1, 5, "A", "B", "x"), (1, None, None, "B", "x"), (1, None, "", "B", "x"), (2, 5, "A", "B", "x")]
    roster = spark.createDataFrame(rows, "game_id long, player_id long, player_first_name string, player_last_name string, player_headshot string")
    got = {tuple(r) for r in facts.roster_issues(roster).collect()}
    assert got == {(1, 5, "missing_headshot", 1), (1, 5, "repeated_spot", 2), (1, None, "missing_first_name", 1)}
