"""Readers for stored tables: Parquet, headed CSV and JDBC."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buyline.sources.conform import conform_types
from buyline.sources.csv_records import csv_records
from buyline.sources.releases import output_path, read_output
from buyline.sources.schemas import SCHEMAS, TABLE_NAMES

_log = logging.getLogger(__name__)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Where a named table lives in a data folder."""
    return os.path.join(folder, f"{name}.{'csv' if fmt == 'csv' else 'parquet'}")


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the six tables and conform it to its declared schema.

    Stored columns outside the declared schema pass through unchanged.
    """
    output = os.path.basename(table_path(folder, name, fmt))
    if fmt == "csv":
        return scan_csv(spark, output_path(spark, folder, output), SCHEMAS[name])
    return conform_types(read_output(spark, folder, output), SCHEMAS[name])


def scan_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table, keeping only ``columns`` (all when None).

    The projection reaches the scan, so only those columns are read.
    """
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    date_format: str = "yyyy-MM-dd",
    multi_line: bool = True,
    split: bool | None = None,
) -> DataFrame:
    """Read headed CSV text with a declared schema and no type inference.

    Every field is read as text and then cast to its declared type, so a
    field that does not parse becomes null instead of failing the read.
    Text keeps its leading and trailing spaces; empty fields are null.

    ``multi_line`` allows quoted fields that span lines.  One task then reads each
    file, unless ``split`` cuts the files over many tasks, at the price of a look through
    them and, if a record does span lines, a shuffle; by default it does where one file is
    larger than a task's usual share.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema])
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": str(multi_line).lower()}
    if multi_line and split is None:
        largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0
        split = largest > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if multi_line and split:
        raw = csv_records(spark, path, text_schema, options)
    else:
        raw = spark.read.schema(text_schema).option("header", True).option("mode", "PERMISSIVE").options(**options).csv(path)
    return conform_types(raw, schema, date_format=date_format)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    equals: Mapping[str, object] | None = None,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table, keeping rows whose columns equal the given values.

    Parameter values are applied as Spark column comparisons with predicate
    push-down switched off, so they are never written into the SQL text the
    database receives; a value holding quotes simply matches nothing.  A
    numeric ``partition_column`` splits the read over parallel connections.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("pushDownPredicate", "false")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    df = reader.load()
    for col, val in (equals or {}).items():
        df = df.where(F.col(col) == F.lit(val))
    return df


def load_dataset(
    spark: SparkSession, folder: str, fmt: str = "parquet", register: bool = True
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the six tables by name from ``folder``.

    Returns the loaded tables and a manifest with one row per table name:
    table_name, loaded, row_count and column_count.  A missing or
    unreadable table is skipped and reported, never fatal.  Loaded tables
    are registered as temporary views under their names when ``register``.
    """
    tables: dict[str, DataFrame] = {}
    rows: list[tuple] = []
    for name in TABLE_NAMES:
        try:
            df = read_table(spark, folder, name, fmt)
            count = df.count()  # opens every file, so a damaged one shows here and not in a later query
        except Exception as error:
            _log.warning("table %s cannot be read: %s", name, error)
            rows.append((name, False, None, None))
            continue
        tables[name] = df
        if register:
            df.createOrReplaceTempView(name)
        rows.append((name, True, count, len(df.columns)))
    manifest = spark.createDataFrame(rows, "table_name string, loaded boolean, row_count bigint, column_count int")
    return tables, manifest
