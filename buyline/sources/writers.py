"""Writers: one output per table, replacing earlier output."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from buyline.sources.releases import Release

#: Which column deals each fact table to buckets, and the columns of a second copy of the
#: deliveries, dealt by their own id: orders meet deliveries by order, inspections by delivery.
BUCKET_COLUMNS = {"purchase_orders": "po_id", "deliveries": "po_id", "quality_inspections": "delivery_id"}
DELIVERY_KEYS, DELIVERY_KEY_COLUMNS = "delivery_keys.parquet", ("delivery_id", "po_id", "vendor_id")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace the output ``path`` by ``df`` as Parquet or headed CSV; return rows written.

    The former output can be read until the new one is complete; read both with ``read_output``.
    """
    folder, name = os.path.split(path.rstrip("/"))
    with Release(df.sparkSession, folder) as release:
        return release.write(df, name, fmt)


def save_dataset(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, fmt: str = "parquet", buckets: int = 0
) -> DataFrame:
    """Write each table to ``folder`` as ``<name>.parquet`` or ``<name>.csv``, all replaced at once.

    Returns one row per table: table_name, format and rows_written.

    With ``buckets``, orders, deliveries and inspections are stored in that many buckets by
    the ids they are joined on, so that these joins need no shuffle.  Choose it so that one
    bucket of orders fits a task, some hundred MB.
    """
    rows = []
    with Release(spark, folder) as release:
        for name, df in tables.items():
            column = BUCKET_COLUMNS.get(name) if buckets else None
            rows.append((name, fmt, release.write(df, f"{name}.{fmt}", fmt, column, buckets if column else 0)))
        if buckets and "deliveries" in tables:
            release.write(tables["deliveries"].select(*DELIVERY_KEY_COLUMNS), DELIVERY_KEYS, fmt, "delivery_id", buckets)
        else:
            release.drop([DELIVERY_KEYS])
    return spark.createDataFrame(rows, "table_name string, format string, rows_written bigint")
