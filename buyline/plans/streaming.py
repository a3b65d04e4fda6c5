"""Streaming plans: run a stream over a stored table to its end and
return the final snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyline.sources.workspace import fresh_folder
from buyline.sources.readers import table_path
from buyline.streaming import jobs


def stream_vendor_on_time(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Consume the stored deliveries as a stream and return the final
    per-vendor on-time table."""
    work = work_dir or fresh_folder(spark, "stream-vendor-on-time")
    q = jobs.vendor_on_time_stream(spark, table_path(data_dir, "deliveries"), f"{work}/snapshot", f"{work}/checkpoint")
    jobs.run_to_completion(q)
    return jobs.vendor_on_time_view(spark.read.parquet(f"{work}/snapshot"))


def stream_category_month_spend(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Consume the stored orders as a stream and return the final
    category-by-month spend table."""
    work = work_dir or fresh_folder(spark, "stream-category-month")
    q = jobs.category_month_spend_stream(
        spark, table_path(data_dir, "purchase_orders"), f"{work}/snapshot", f"{work}/checkpoint"
    )
    jobs.run_to_completion(q)
    return spark.read.parquet(f"{work}/snapshot").select(
        "category", "month", F.col("spend").cast("double"), F.col("order_rows").cast("long")
    )

