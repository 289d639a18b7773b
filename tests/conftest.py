"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from rinklake.session import local_session

TABLES = ["game_feed", "game_store", "team_feed", "season_feed", "season_store", "pbp_fetches"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rinklake-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(data_root: str, name: str) -> str:
    return os.path.join(data_root, name)


def duck(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


def normalize(rows):
    """Rows as sortable tuples (nulls sort first), so results compare as multisets."""

    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 9))
        if isinstance(v, list):
            return (2, tuple(key(x) for x in v))
        return (1, v)

    return sorted(tuple(key(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
