"""Rules for odd inputs, each with its expected result written out."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from rinklake.operators.replay import replay
from rinklake.plans import documents, facts
from rinklake.plans.scoring import win_pct
from rinklake.sources.documents import classify_fetches

NOON = dt.datetime(2025, 1, 1, 12)


def staged(spark, payload):
    return spark.createDataFrame([(7, 1, NOON, payload)], "game_id long, fetch_id long, retrieve_dtm timestamp_ntz, payload string")


def test_mixed_arrays_give_one_row_per_element(spark):
    docs = staged(spark, '{"id":7,"plays":[{"eventId":1},5,{"eventId":2},null],"rosterSpots":[{"playerId":8},"x"]}')
    plays = facts.shred_plays(facts.parse_documents(docs)).collect()
    assert sorted((r.play_event_id is None, r.play_event_id) for r in plays if r.play_event_id) == [(False, 1), (False, 2)]
    assert len(plays) == 4
    assert facts.shred_roster(facts.parse_documents(docs)).count() == 2
    assert [r.event_id for r in documents.flatten_plays(docs.select("game_id", documents.play_types().alias("plays"))).orderBy("play_index").collect()] == [1, None, 2, None]


def test_given_time_does_not_follow_the_process_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        plays = facts.shred_plays(facts.parse_documents(staged(spark, '{"plays":[{}]}')), now=NOON)
        assert plays.select(F.col("update_dtm").cast("string")).first()[0] == "2025-01-01 12:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


@pytest.mark.parametrize("won, total, want", [(1_500_002, 3_000_001, 50.0), (2, 3, 66.6667), (1, 8, 12.5), (0, 4, 0.0)])
def test_percentages_round_half_up_once(spark, won, total, want):
    row = spark.createDataFrame([(won, total)], "w long, t long")
    assert row.select(win_pct("w", "t")).first()[0] == want


def test_text_after_a_document_makes_it_unparsable(spark):
    bodies = ['{"id":7}', '{"id":7} tail', '{"id":7}{"id":8}', ' {"id":7} \n', '{"id":7}]', "[]", "7"]
    rows = [(i, 7, NOON, 200, b) for i, b in enumerate(bodies)]
    fetches = spark.createDataFrame(
        rows, "fetch_id long, requested_game_id long, retrieve_dtm timestamp_ntz, http_status int, payload string"
    )
    got = {r.fetch_id for r in classify_fetches(fetches).where("outcome = 'valid'").collect()}
    assert got == {0, 3}


def test_replay_resumes_a_stopped_run_and_restarts_after_a_finished_one(spark, tmp_path):
    times = [NOON, NOON + dt.timedelta(days=1)]
    calls = []

    def add(table, snapshot):
        calls.append(1)
        if len(calls) == 2:
            raise InterruptedError
        return table.union(snapshot)

    run = lambda start: replay(
        spark, spark.createDataFrame([(start,)], "x long"), times, lambda t: spark.createDataFrame([(t.day,)], "x long"), add, str(tmp_path)
    )
    with pytest.raises(InterruptedError):
        run(10)
    assert sorted(r.x for r in run(10).collect()) == [1, 2, 10]
    assert len(calls) == 3
    assert sorted(r.x for r in run(20).collect()) == [1, 2, 20]
