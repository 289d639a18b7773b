"""Typed reads of JSON values.

Every helper takes a column that holds the *text* of one JSON value, as
``from_json`` yields for a ``string`` field (a JSON string arrives unquoted,
a number as its literal text, an object or array as its JSON text).  All of them are built-in Spark
expressions, so they stay inside whole-stage code generation.

Conversions are lenient: a value that cannot be read as the wanted type
becomes SQL null instead of failing the whole job, which matters when one
bad document sits among billions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_long(text: Column) -> Column:
    """Integer read from a JSON number or numeric text.

    ``"0651"`` gives 651; fractions round half away from zero, so ``2.5``
    gives 3 and ``-2.5`` gives -3 (Spark's decimal rounding is HALF_UP,
    which is away from zero).  Anything else gives null.
    """
    return text.try_cast("decimal(38,0)").try_cast("bigint")


def json_text(text: Column) -> Column:
    """Text exactly as given; a JSON null or missing key is null."""
    return text


def json_timestamp(text: Column) -> Column:
    """Wall-clock time from ``YYYY-MM-DDTHH:MM:SS`` text, with no zone."""
    return text.try_cast("timestamp_ntz")


def json_date(text: Column) -> Column:
    """Calendar date from ``YYYY-MM-DD`` text."""
    return text.try_cast("date")


READERS = {
    "long": json_long,
    "text": json_text,
    "ts": json_timestamp,
    "date": json_date,
}

SPARK_TYPES = {
    "long": "bigint",
    "text": "string",
    "ts": "timestamp_ntz",
    "date": "date",
}


def sorted_keys(keys: Column) -> Column:
    """An object's keys once each, in ascending code-point order.

    Spark compares strings by their UTF-8 bytes, which orders them by code
    point, so ``array_sort`` gives the binary order that key profiles number.
    """
    return F.array_sort(F.array_distinct(keys))


def ntz_literal(t) -> Column:
    """A wall-clock literal that survives any session or process time zone.

    Python datetimes are converted through the local zone when passed as
    literals; going through ISO text keeps the exact wall time.
    """
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
