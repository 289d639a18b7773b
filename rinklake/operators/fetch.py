"""Keyed fetch: one remote document per key, fetched on the executors.

Keys are spread over ``partitions`` tasks; each task opens one connection
opener (so connections are reused) and requests its keys one after another,
pausing so that all tasks together stay under ``max_rate`` requests per
second.  Every request has a timeout and a bounded number of retries, and a
failure becomes an ``error`` value instead of failing the job.  Results are
meant to be written once and read back (see :func:`fetch_to`), because
Spark may re-run a task and a lazy plan would fetch again.

Addresses are built from a template with ``{id}``; ``http(s)://`` and
``file://`` addresses are both supported, the latter for archives of saved
responses.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's task functions by value, so executors need not have the
# library installed to run a fetch.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = ["key", "url", "retrieve_dtm", "http_status", "payload", "error"]

#: A task hands on its results in groups of so many bodies, to hold few at a time.
BODIES = 32

FETCH_SCHEMA = "key bigint, url string, retrieve_dtm timestamp_ntz, http_status int, payload string, error string"


def urllib_get(opener, url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) for one request; a timeout gives no status."""
    try:
        with opener.open(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp is not None else None
        return e.code, body, f"http {e.code}"
    except FileNotFoundError as e:
        return 404, None, f"not found: {e.filename}"
    except urllib.error.URLError as e:
        if isinstance(e.reason, FileNotFoundError):
            return 404, None, "not found"
        return None, None, f"unreachable: {e.reason}"
    except TimeoutError:
        return None, None, "timeout"
    except OSError as e:
        return None, None, f"io error: {e}"


def _fetcher(template: str, per_task_rate: float, timeout: float, retries: int):
    pause = 1.0 / per_task_rate if per_task_rate > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opener = urllib.request.build_opener()
        for pdf in batches:
            out = []
            for key in pdf["key"].tolist():
                url = template.replace("{id}", str(int(key)))
                status, body, error = None, None, None
                for attempt in range(retries + 1):
                    status, body, error = urllib_get(opener, url, timeout)
                    if status is not None and status < 500 and status != 429:
                        break
                    time.sleep(pause * (attempt + 1))
                out.append((int(key), url, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body, error))
                time.sleep(pause)
                if len(out) == BODIES:
                    yield pd.DataFrame(out, columns=COLUMNS)
                    out = []
            yield pd.DataFrame(out, columns=COLUMNS)

    return run


def fetch_by_key(
    keys: DataFrame,
    key: str,
    template: str,
    max_rate: float = 2.0,
    partitions: int = 8,
    timeout: float = 10.0,
    retries: int = 2,
) -> DataFrame:
    """Lazily fetch ``template`` for every key; columns as ``FETCH_SCHEMA``.

    ``max_rate`` is the total request rate; each of the ``partitions`` tasks
    takes an equal share.
    """
    spread = keys.select(F.col(key).cast("bigint").alias("key")).repartition(partitions, "key")
    return spread.mapInPandas(_fetcher(template, max_rate / partitions, timeout, retries), FETCH_SCHEMA)


def fetch_to(keys: DataFrame, key: str, template: str, path: str, **options) -> DataFrame:
    """Fetch and write the results to ``path`` once, returning them as stored."""
    fetch_by_key(keys, key, template, **options).write.mode("overwrite").parquet(path)
    return keys.sparkSession.read.parquet(path)
