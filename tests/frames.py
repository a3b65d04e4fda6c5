"""Small tables built by the tests, with the declared column types."""

from __future__ import annotations

import datetime as dt

from buyline.sources.schemas import SCHEMAS


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema) for r in rows]
    return spark.createDataFrame(data, schema)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
