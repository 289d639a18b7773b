"""Streams fed out of order must end where the batch jobs end.

The raw tables are split into several files that arrive one per trigger,
ordered so that earlier fetches and an older snapshot arrive late; a second
run over the same checkpoint must change nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from rinklake.jobs import documents, facts, games
from rinklake.streaming import documents as doc_streams
from rinklake.streaming import games as game_streams
from tests.conftest import normalize, spark_rows, table_dir


def split_into_files(src: str, dst: str, order: list, chunks: int) -> None:
    """Write the rows of ``src`` (taken in ``order`` of row positions) as ``chunks`` files with rising times."""
    table = pq.read_table(src)
    os.makedirs(dst)
    taken = table.take(pa.array(order))
    size = -(-len(order) // chunks)
    for i in range(chunks):
        part = taken.slice(i * size, size)
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def late_fetch_root(folder: str) -> str:
    root = tempfile.mkdtemp(prefix="stream-root-")
    src = os.path.join(folder, "pbp_fetches.parquet")
    times = pq.read_table(src, columns=["retrieve_dtm"]).column(0).to_pylist()
    newest_first = sorted(range(len(times)), key=lambda i: times[i], reverse=True)
    split_into_files(src, os.path.join(root, "pbp_fetches.parquet"), newest_first, 4)
    os.symlink(os.path.join(folder, "game_store.parquet"), os.path.join(root, "game_store.parquet"))
    return root


def test_document_stream_matches_batch(spark, data_root):
    folder = table_dir(data_root, "odd")
    root = late_fetch_root(folder)
    state = tempfile.mkdtemp(prefix="stream-state-")
    want = normalize(spark_rows(documents.append_new_documents(spark, folder)))
    got = normalize(spark_rows(doc_streams.document_landing_stream(spark, root, state)))
    assert got == want
    again = normalize(spark_rows(doc_streams.document_landing_stream(spark, root, state)))
    assert again == want


def test_current_documents_are_found_without_their_bodies(spark, tmp_path):
    noon, early = dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 1, 9)
    columns = "fetch_id long, requested_game_id long, retrieve_dtm timestamp_ntz, http_status int, payload string"
    for batch, row in enumerate([(1, 7, noon, 200, '{"id":7}'), (2, 7, early, 200, '{"id":7,"plays":[]}')]):
        doc_streams.stage_batch(spark.createDataFrame([row], columns), batch, str(tmp_path), with_plays=False)
    assert spark_rows(doc_streams.current_staged(spark, str(tmp_path))) == [(7, 2, early)]


def test_play_and_rate_streams_match_batch(spark, data_root):
    folder = table_dir(data_root, "odd")
    root = late_fetch_root(folder)
    drop = ["update_dtm"]
    want = normalize(spark_rows(facts.plays_of(spark, folder).drop(*drop)))
    got = normalize(spark_rows(doc_streams.play_fact_stream(spark, root, tempfile.mkdtemp()).drop(*drop)))
    assert len(got) == len(want)
    assert got == want
    rates = spark_rows(doc_streams.first_to_n_stream(spark, root, tempfile.mkdtemp()))
    assert rates == spark_rows(facts.first_to_n_win_rate(spark, folder))


def test_games_stream_with_late_snapshot_matches_replay(spark, data_root):
    folder = table_dir(data_root, "odd")
    root = tempfile.mkdtemp(prefix="stream-games-")
    src = os.path.join(folder, "game_feed.parquet")
    times = pq.read_table(src, columns=["retrieve_dtm"]).column(0).to_pylist()
    ascending = sorted(range(len(times)), key=lambda i: times[i])
    oldest = [i for i in ascending if times[i] == times[ascending[0]]]
    order = [i for i in ascending if i not in oldest] + oldest
    split_into_files(src, os.path.join(root, "game_feed.parquet"), order, len(order))
    os.symlink(os.path.join(folder, "game_store.parquet"), os.path.join(root, "game_store.parquet"))
    state = tempfile.mkdtemp(prefix="stream-games-state-")
    want = normalize(spark_rows(games.games_replay_snapshots(spark, folder, tempfile.mkdtemp())))
    got = normalize(spark_rows(game_streams.games_upsert_stream(spark, root, state)))
    assert got == want
    again = normalize(spark_rows(game_streams.games_upsert_stream(spark, root, state)))
    assert again == want
