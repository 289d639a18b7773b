"""Reading tables whose rows hold large bodies."""

from __future__ import annotations

import pytest

from rinklake.sources.tables import BATCH_ROWS, read_table
from rinklake.streaming.runner import stream_table

SETTING = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.mark.parametrize("read", [read_table, stream_table])
@pytest.mark.parametrize("before, after", [(4096, BATCH_ROWS), (16, 16)])
def test_few_bodies_are_held_at_a_time(spark, tmp_path, read, before, after):
    own = spark.newSession()
    own.range(3).write.parquet(f"{tmp_path}/bodies.parquet")
    own.conf.set(SETTING, before)
    assert read(own, str(tmp_path), "bodies").columns == ["id"]
    assert int(own.conf.get(SETTING)) == after
