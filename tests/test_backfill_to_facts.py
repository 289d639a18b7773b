"""Carrying newly fetched documents into the fact tables, on made-up games and fetch results."""

from __future__ import annotations

import datetime as dt
import json

from rinklake.jobs.backfill import backfill_to_facts
from rinklake.plans.columns import GAME_COLUMNS, GAME_FIELDS


def test_new_documents_reach_the_facts(spark, tmp_path):
    early, late = dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 5)
    body = lambda game, plays: json.dumps({"id": game, "plays": [{"eventId": i} for i in range(plays)], "rosterSpots": [{"playerId": 1}]})
    fetches = [
        (1, 1, early, 200, body(1, 3)),
        (2, 1, late, 200, body(1, 9)),  # staged before, so never replaced
        (3, 2, late, 200, None),
        (4, 2, late, 404, body(2, 7)),
        (5, 2, late + dt.timedelta(1), 200, body(2, 2)),
        (6, 2, late + dt.timedelta(2), 200, body(2, 8)),  # not the first valid answer
        (7, 3, late, 200, body(3, 5)),  # not finished
        (8, 4, late, 200, '{"id":4}'),  # final only in the newest snapshot
        (9, 5, late, 200, '{"id":'),
    ]
    spark.createDataFrame(fetches, "fetch_id long, requested_game_id long, retrieve_dtm timestamp_ntz, http_status int, payload string").write.parquet(str(tmp_path / "pbp_fetches.parquet"))
    game = lambda i, state: tuple({"game_id": i, "game_state_id": state, "game_type": 2, "create_dtm": early, "update_dtm": early}.get(c) for c in GAME_COLUMNS)
    schema = ", ".join([f"{f.name} {f.spark_type}" for f in GAME_FIELDS] + ["create_dtm timestamp_ntz", "update_dtm timestamp_ntz"])
    spark.createDataFrame([game(1, 7), game(2, 7), game(3, 1), game(4, 1), game(5, 7)], schema).write.parquet(str(tmp_path / "game_store.parquet"))
    page = '{"data":[{"id":4,"gameStateId":7,"gameType":2}]}'
    spark.createDataFrame([(1, late, page)], "page_id long, retrieve_dtm timestamp_ntz, payload string").write.parquet(str(tmp_path / "game_feed.parquet"))
    got = {tuple(r) for r in backfill_to_facts(spark, str(tmp_path), out=str(tmp_path / "out")).collect()}
    assert got == {(1, False, 3, 1), (2, True, 2, 1), (4, True, 0, 0)}
    assert spark.read.parquet(str(tmp_path / "out" / "play_by_play")).count() == 5
