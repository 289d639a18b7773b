"""Documents are chosen by their places in files, so that no body is shuffled; fetch results here are made up."""

from __future__ import annotations

import datetime as dt

from rinklake.jobs import facts
from rinklake.plans.facts import parse_documents, shred_plays
from rinklake.sources.documents import read_fetches, stage_new, staged_documents

NOON = dt.datetime(2025, 1, 1, 12)
COLUMNS = "fetch_id long, requested_game_id long, retrieve_dtm timestamp_ntz, http_status int, payload string"


def stored_fetches(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).coalesce(1).write.parquet(f"{folder}/pbp_fetches.parquet")
    return read_fetches(spark, str(folder))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def above_shuffles(text):
    """The lines of a plan for what is shuffled: each exchange's child."""
    lines = text.splitlines()
    return [below for line, below in zip(lines, lines[1:]) if " Exchange hashpartitioning" in line]


def test_no_body_is_shuffled_and_copies_count_once(spark, tmp_path):
    rows = [(i, i % 70, NOON + dt.timedelta(i), 200, '{"id":%d,"plays":[{"eventId":%d}]}' % (i % 70, i)) for i in range(200)]
    fetches = stored_fetches(spark, tmp_path, [*rows, rows[3], rows[3]])
    staged = staged_documents(fetches)
    assert sorted((r.game_id, r.fetch_id, r.payload) for r in staged.collect()) == [(i, i, rows[i][4]) for i in range(70)]
    shuffled = above_shuffles(plan(facts.plays_of(spark, str(tmp_path))))
    assert shuffled and not any("payload" in line for line in shuffled)


def test_plays_do_not_carry_their_document(spark):
    docs = spark.createDataFrame([(7, 1, NOON, '{"id":7,"plays":[{"eventId":1}]}')], "game_id long, fetch_id long, retrieve_dtm timestamp_ntz, payload string")
    generate = next(line for line in plan(shred_plays(parse_documents(docs))).splitlines() if "Generate" in line)
    assert "doc#" not in generate


def test_new_documents_are_appended_once(spark, tmp_path):
    fetches = stored_fetches(spark, tmp_path, [(1, 7, NOON, 200, '{"id":7}'), (2, 8, NOON, 200, '{"id":8}'), (3, 9, NOON, 200, '{"id":8}')])
    asked = spark.createDataFrame([(7,), (9,)], "requested_game_id long")
    path = str(tmp_path / "staged")
    for _ in range(2):
        assert sorted((r.game_id, r.fetch_id) for r in stage_new(fetches, path, asked).collect()) == [(7, 1), (8, 3)]
    assert stage_new(fetches.where("fetch_id < 3"), path).count() == 2
