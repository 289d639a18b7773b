"""Session settings the jobs are written for.

On a cluster the session is created by the platform; these settings are
what the jobs assume and can be passed through ``spark-submit --conf``.
``local_session`` builds an equivalent single-machine session for tests and
command-line runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    # Wall-clock times carry no zone; read and write them as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions, switch to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Fetches must not run twice at once.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, memory: str = "8g") -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName("rinklake")
    for k, v in SETTINGS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config(
        "spark.driver.memory", memory
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
