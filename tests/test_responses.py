"""Loading saved responses from files, and replaying snapshots that are stored by time."""

from __future__ import annotations

import datetime as dt
from rinklake.operators.replay import by_time


def test_a_step_reads_only_its_own_snapshot(spark, tmp_path):
    times = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 1, 12, 0, 0, 120)]
    rows = spark.createDataFrame([(i, times[i % 2]) for i in range(10)], "id long, at timestamp_ntz")
    table, own = by_time(rows, "at", str(tmp_path / "rows"))
    assert sorted(own) == times
    for k, t in enumerate(times):
        step = table.where(own[t])
        assert sorted(r.id for r in step.collect()) == list(range(k, 10, 2))
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(snapshot" in plan
