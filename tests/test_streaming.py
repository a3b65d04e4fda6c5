"""Streaming jobs: final state equals the batch aggregate, and a restart
from saved progress counts nothing twice."""

import tempfile

from pyspark.sql import functions as F

from buyline.plans.tables import Tables
from buyline.streaming import jobs


def _split(df, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="buyline-stream-src-")
    staged = df.withColumn("_part", F.pmod(F.xxhash64("delivery_id" if "delivery_id" in df.columns else "po_id"), F.lit(parts)))
    for i in range(parts):
        staged.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return folder


def _same(a, b):
    cols = sorted(a.columns)

    def rows(df):
        data = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
        return sorted(data, key=lambda t: tuple((v is None, 0 if v is None else v) for v in t))

    return rows(a) == rows(b)


def test_vendor_on_time_survives_restart(spark, odd_dir):
    deliveries = Tables(spark, odd_dir).deliveries
    src = _split(deliveries, 4)
    work = tempfile.mkdtemp(prefix="buyline-stream-")
    q = jobs.vendor_on_time_stream(spark, src, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    # Same input appended again as new files: copies must not be counted twice.
    deliveries.limit(500).write.mode("append").parquet(src)
    q = jobs.vendor_on_time_stream(spark, src, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=2)
    jobs.run_to_completion(q)
    got = jobs.vendor_on_time_view(spark.read.parquet(f"{work}/out"))
    expected = jobs.vendor_on_time_view(jobs.vendor_on_time_aggregate(deliveries))
    assert _same(got, expected)


def test_category_month_spend_survives_restart(spark, odd_dir):
    po = Tables(spark, odd_dir).purchase_orders
    src = _split(po, 3)
    work = tempfile.mkdtemp(prefix="buyline-stream-")
    q = jobs.category_month_spend_stream(spark, src, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    q = jobs.category_month_spend_stream(spark, src, f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    jobs.run_to_completion(q)
    got = spark.read.parquet(f"{work}/out").withColumn("spend", F.round("spend", 4))
    expected = jobs.category_month_aggregate(po).withColumn("spend", F.round("spend", 4))
    assert _same(got.select(*expected.columns), expected)
