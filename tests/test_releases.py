"""Outputs replaced together or not at all, and tables stored in buckets."""

import re

import pytest
from pyspark.sql import functions as F

from buyline.plans import  jobs
from buyline.sources import Release, load_dataset, output_path, read_output, write_table
from buyline.sources.schemas import TABLE_NAMES
from frames import d, frame


def broken(spark):
    """Rows that fail while they are written, after some have been."""
    return spark.range(1000).repartition(4).withColumn("x", F.when(F.col("id") == 777, F.raise_error(F.lit("made up for the test"))).otherwise("y"))


def test_a_failed_write_leaves_the_former_output(spark, tmp_path):
    out = str(tmp_path)
    assert write_table(spark.range(3), f"{out}/a") == 3
    with pytest.raises(Exception, match="made up for the test"):
        write_table(broken(spark), f"{out}/a")
    assert read_output(spark, out, "a").count() == 3
    with pytest.raises(Exception, match="made up for the test"):
        with Release(spark, out) as release:
            assert release.write(spark.range(5), "a") == 5 and release.read("a").count() == 5
            release.write(broken(spark), "b")
    assert read_output(spark, out, "a").count() == 3
    with Release(spark, out) as release:
        release.write(spark.range(5), "a")
        release.write(spark.range(2), "b", "csv")
        assert read_output(spark, out, "a").count() == 3  # others see nothing before the commit
    assert read_output(spark, out, "a").count() == 5 and spark.read.csv(output_path(spark, out, "b"), header=True).count() == 2


def test_plain_files_are_read_until_a_release_replaces_them(spark, tmp_path):
    spark.range(4).write.parquet(f"{tmp_path}/t.parquet")
    assert read_output(spark, str(tmp_path), "t.parquet").count() == 4
    write_table(spark.range(6), f"{tmp_path}/t.parquet")
    assert read_output(spark, str(tmp_path), "t.parquet").count() == 6


def test_etl_that_fails_late_keeps_the_former_tables(spark, tmp_path):
    """The second run's inspections carry no delivery_id, so the last tables cannot be enriched."""
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    order = dict(po_id="P1", po_line=1, vendor_id="V1", product_id="X", order_date=d("2024-01-02"), quantity=1, unit_price=2.0)
    with Release(spark, source) as release:
        for name in TABLE_NAMES:
            release.write(frame(spark, name, [order] if name == "purchase_orders" else []), f"{name}.parquet")
    assert {r.status for r in jobs.etl_run(spark, source, out).collect()} == {"success"}
    with Release(spark, source) as release:
        release.write(frame(spark, "purchase_orders", [order] * 2), "purchase_orders.parquet")
        release.write(frame(spark, "quality_inspections", []).drop("delivery_id"), "quality_inspections.parquet")
    rows = jobs.etl_run(spark, source, out, validate=False).collect()
    assert {(r.status, r.rows_out) for r in rows} == {("partial", None)}
    tables, _ = load_dataset(spark, out, register=False)
    assert tables["purchase_orders"].count() == 1 and len(tables) == 6


def exchanges_below_join(df) -> int:
    """Shuffles of the join's inputs, however deep."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    at = re.search(r"\n([\s:|+-]*)SortMergeJoin", plan)
    assert at, plan
    below = []
    for line in plan[at.end() :].split("\n")[1:]:
        if len(re.match(r"[\s:|+-]*", line)[0]) <= len(at[1]):
            break
        below.append(line)
    return sum("Exchange hashpartitioning" in line for line in below)
