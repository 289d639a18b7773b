"""Backfill against a folder of saved responses written by the test.

Documents here are made up for the test: tiny play-by-play bodies keyed by
game id, one deliberately without its id and one cut off.
"""

from __future__ import annotations

import json
import os
import tempfile

from rinklake.operators.fetch import fetch_by_key
from rinklake.plans.backfill import backfill, rounds_at_once
from rinklake.plans.documents import finished_games
from rinklake.sources.tables import at_places
from tests.test_hand_cases import GAME_SCHEMA_FULL, T1, game_row


def archive(ids_ok, id_missing=(), cut_off=()):
    folder = tempfile.mkdtemp(prefix="saved-")
    for i in ids_ok:
        with open(os.path.join(folder, f"{i}.json"), "w") as fh:
            json.dump({"id": i, "plays": [{"sortOrder": 1}]}, fh)
    for i in id_missing:
        with open(os.path.join(folder, f"{i}.json"), "w") as fh:
            json.dump({"plays": []}, fh)
    for i in cut_off:
        with open(os.path.join(folder, f"{i}.json"), "w") as fh:
            fh.write('{"id": %d, "plays": [' % i)
    return folder


def games_table(spark):
    # (id, type, state): types 1-3 and state 7 are wanted; 4 is all-star, 5 is unfinished.
    spec = [(1, 1, 7), (2, 2, 7), (3, 3, 7), (4, 4, 7), (5, 2, 1), (6, 2, 7)]
    rows = []
    for gid, gtype, state in spec:
        r = list(game_row(gid, state, 0, 0, T1))
        r[7] = gtype
        rows.append(tuple(r))
    return spark.createDataFrame(rows, GAME_SCHEMA_FULL)


def test_finished_games_default_types(spark):
    got = sorted(r[0] for r in finished_games(games_table(spark)).collect())
    assert got == [2, 3, 6]


def test_backfill_any_batch_size_then_nothing_left(spark):
    for size in (1, 2, None):
        folder = archive([1, 2, 3, 6])
        state = tempfile.mkdtemp(prefix="bf-")
        staged = f"{state}/staged"
        template = "file://" + folder + "/{id}.json"
        out = backfill(spark, games_table(spark), staged, f"{state}/run1", template, size, max_rate=1000.0, retries=0)
        assert sorted((r["game_id"], r["status"]) for r in out.collect()) == [
            (1, "staged"), (2, "staged"), (3, "staged"), (6, "staged")
        ]
        assert sorted(r[0] for r in spark.read.parquet(staged).select("game_id").collect()) == [1, 2, 3, 6]
        again = backfill(spark, games_table(spark), staged, f"{state}/run2", template, size, max_rate=1000.0, retries=0)
        assert again.count() == 0


def test_backfill_failures_end_the_run_and_retry_next_run(spark):
    folder = archive([1, 2], id_missing=[6], cut_off=[3])
    state = tempfile.mkdtemp(prefix="bf-")
    staged = f"{state}/staged"
    template = "file://" + folder + "/{id}.json"
    out = backfill(spark, games_table(spark), staged, f"{state}/run1", template, 2, max_rate=1000.0, retries=0)
    status = {r["game_id"]: r["status"] for r in out.collect()}
    assert status == {1: "staged", 2: "staged", 3: "failed", 6: "failed"}
    with open(os.path.join(folder, "6.json"), "w") as fh:
        json.dump({"id": 6, "plays": []}, fh)
    rerun = backfill(spark, games_table(spark), staged, f"{state}/run2", template, 2, max_rate=1000.0, retries=0)
    assert {r["game_id"]: r["status"] for r in rerun.collect()} == {3: "failed", 6: "staged"}


def test_batches_share_a_fetch_when_the_rate_allows(spark):
    folder = archive([1, 2, 6])
    state = tempfile.mkdtemp(prefix="bf-")
    template = "file://" + folder + "/{id}.json"
    out = backfill(spark, games_table(spark), f"{state}/staged", f"{state}/run1", template, 1, max_rounds=3, max_rate=1000.0, retries=0)
    assert sorted((r["game_id"], r["status"], r["round"]) for r in out.collect()) == [(1, "staged", 0), (2, "staged", 1), (3, "failed", 2)]
    assert [name for name in os.listdir(f"{state}/run1") if name.startswith("fetched")] == ["fetched_00000"]
    rest = backfill(spark, games_table(spark), f"{state}/staged", f"{state}/run2", template, 1, max_rate=1000.0, retries=0)
    assert sorted((r["game_id"], r["status"], r["round"]) for r in rest.collect()) == [(3, "failed", 0), (6, "staged", 1)]


def test_fetched_bodies_are_staged_from_their_places(spark, monkeypatch):
    seen = []
    monkeypatch.setattr("rinklake.sources.documents.at_places", lambda table, chosen: seen.append(chosen.columns) or at_places(table, chosen))
    folder = archive([1, 2, 3, 6])
    state = tempfile.mkdtemp(prefix="bf-")
    backfill(spark, games_table(spark), f"{state}/staged", f"{state}/run1", "file://" + folder + "/{id}.json", None, max_rate=1000.0, retries=0)
    assert len(seen) == 1 and "payload" not in seen[0]
    stored = spark.read.parquet(f"{state}/staged").collect()
    assert {r["game_id"]: json.loads(r["payload"])["id"] for r in stored} == {1: 1, 2: 2, 3: 3, 6: 6}


def test_a_slow_rate_stores_every_batch_by_itself():
    assert rounds_at_once(100, 2.0) == rounds_at_once(None, 1000.0) == 1
    assert rounds_at_once(25, 2.0) == 4


def test_fetch_reports_missing_files(spark):
    folder = archive([1])
    keys = spark.createDataFrame([(1,), (9,)], "game_id bigint")
    rows = {r["key"]: r for r in fetch_by_key(keys, "game_id", "file://" + folder + "/{id}.json", max_rate=1000.0, retries=0).collect()}
    assert rows[1]["http_status"] == 200 and json.loads(rows[1]["payload"])["id"] == 1
    assert rows[9]["http_status"] == 404 and rows[9]["payload"] is None
