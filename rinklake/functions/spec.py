"""Column maps: declarative descriptions of how JSON fields become columns.

A :class:`Field` names an output column, the dotted path of the JSON value
it comes from and the kind of value it holds.  From a list of fields we
derive two things:

* the ``from_json`` schema that reads exactly those paths, every leaf as
  text, so one streaming parse of a document extracts all of them and skips
  the rest without building it;
* the typed projection over the parsed struct.

Reading leaves as text keeps the original spelling of every value, which is
what lets integers arrive as numbers or numeric text and still be typed the
same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rinklake.functions.json import READERS, SPARK_TYPES


@dataclass(frozen=True)
class Field:
    name: str
    path: str
    kind: str = "long"

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


def struct_schema(fields: list[Field]) -> StructType:
    """Nested all-text ``StructType`` covering the fields' paths."""
    tree: dict = {}
    for f in fields:
        node = tree
        parts = f.path.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
            if not isinstance(node, dict):
                raise ValueError(f"path {f.path} crosses a leaf")
        node.setdefault(parts[-1], None)
    return _to_struct(tree)


def _to_struct(tree: dict) -> StructType:
    return StructType(
        [
            StructField(k, StringType() if v is None else _to_struct(v))
            for k, v in tree.items()
        ]
    )


def typed_columns(parent: Column, fields: list[Field]) -> list[Column]:
    """Typed output columns read from a parsed all-text struct."""
    out = []
    for f in fields:
        c = parent
        for p in f.path.split("."):
            c = c.getField(p)
        out.append(READERS[f.kind](c).cast(f.spark_type).alias(f.name))
    return out


def parsed(rows: DataFrame, text: str, fields: list[Field]) -> DataFrame:
    """``rows`` with the JSON text of column ``text`` parsed for :func:`typed_columns`."""
    return rows.withColumn(text, F.from_json(text, struct_schema(fields)))


# DuckDB equivalents of the typed reads, for reference SQL written beside
# the jobs.  ``json`` is a DuckDB expression holding a JSON value.
_DUCK_READERS = {
    "long": "TRY_CAST(TRY_CAST(json_extract_string({j}, '$.{p}') AS DECIMAL(38,0)) AS BIGINT)",
    "text": "json_extract_string({j}, '$.{p}')",
    "ts": "TRY_CAST(json_extract_string({j}, '$.{p}') AS TIMESTAMP)",
    "date": "TRY_CAST(json_extract_string({j}, '$.{p}') AS DATE)",
}


def duck_columns(json: str, fields: list[Field]) -> str:
    """Comma-separated DuckDB select list reading ``fields`` from ``json``."""
    return ",\n           ".join(
        _DUCK_READERS[f.kind].format(j=json, p=f.path) + f" AS {f.name}" for f in fields
    )
