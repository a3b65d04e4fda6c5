"""Streaming aggregates over arriving purchase orders and deliveries.

Both jobs read new files of a table folder as they appear, keep their
aggregate in the state store, and after every micro-batch replace a
Parquet snapshot of the complete result.  Progress and state live in a
checkpoint folder, so a restarted job resumes where it stopped without
counting anything twice.  Neither job sets a watermark: an order entered
months late still counts in its own order month, which needs state for
every group, and that state is bounded by categories × months or by
vendors.  Re-sent deliveries are dropped by delivery_id, which keeps one
key per delivery in state; the RocksDB state store holds that off-heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from buyline.functions.columns import period_label
from buyline.sources.schemas import DELIVERIES, PURCHASE_ORDERS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    """A file stream over a folder, or over one file given by its path."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    return reader.parquet(path)


def _snapshot_sink(query: DataFrame, output_path: str, checkpoint: str, name: str) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    return (
        query.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(write)
        .start()
    )


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB)


def vendor_on_time_aggregate(deliveries: DataFrame) -> DataFrame:
    """Per vendor: distinct deliveries, on-time deliveries and on-time share.

    Works on a stream or a batch table alike.
    """
    unique = deliveries.where(F.col("vendor_id").isNotNull()).dropDuplicates(["delivery_id"])
    return unique.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("on_time")).alias("on_time_deliveries"),
        F.count(F.col("on_time")).alias("_known"),
    )


def vendor_on_time_view(aggregate: DataFrame) -> DataFrame:
    """Final columns of the per-vendor on-time table, with the share over known flags."""
    return aggregate.select(
        "vendor_id", F.col("deliveries").cast("long"), F.col("on_time_deliveries").cast("long"),
        F.when(F.col("_known") > 0, 100.0 * F.col("on_time_deliveries") / F.col("_known")).alias("on_time_pct"),
    )


def category_month_aggregate(po: DataFrame) -> DataFrame:
    """Spend and order rows per category and order month (stream or batch)."""
    return (
        po.where(F.col("category").isNotNull())
        .groupBy("category", period_label("order_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("spend"), F.count(F.lit(1)).alias("order_rows"))
    )


def vendor_on_time_stream(
    spark: SparkSession, source: str, output_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the per-vendor on-time stream over a deliveries folder."""
    _use_rocksdb(spark)
    agg = vendor_on_time_aggregate(_source(spark, source, DELIVERIES, max_files_per_trigger))
    return _snapshot_sink(agg, output_path, checkpoint, "vendor_on_time")


def category_month_spend_stream(
    spark: SparkSession, source: str, output_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the category-by-month spend stream over an orders folder."""
    _use_rocksdb(spark)
    agg = category_month_aggregate(_source(spark, source, PURCHASE_ORDERS, max_files_per_trigger))
    return _snapshot_sink(agg, output_path, checkpoint, "category_month_spend")


def run_to_completion(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# DuckDB SQL for the final state of each stream over a whole table; the tests compare with it.

VENDOR_ON_TIME_SQL = """
WITH u AS (SELECT DISTINCT * FROM deliveries WHERE vendor_id IS NOT NULL)
SELECT vendor_id, count(*) AS deliveries, count(*) FILTER (WHERE on_time) AS on_time_deliveries,
       100.0e0 * count(*) FILTER (WHERE on_time) / nullif(count(on_time), 0) AS on_time_pct
FROM u GROUP BY vendor_id
"""

CATEGORY_MONTH_SPEND_SQL = """
SELECT category, strftime(order_date, '%Y-%m') AS month, sum(total_amount) AS spend, count(*) AS order_rows
FROM purchase_orders WHERE category IS NOT NULL GROUP BY ALL
"""
