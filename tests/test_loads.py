"""Loads of orders merged into the stored table, on a few made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from buyline.plans.loads import apply_order_load, order_months, stored_orders
from frames import d, frame


def orders(spark, *rows):
    names = ("po_id", "order_date", "total_amount", "status")
    return frame(spark, "purchase_orders", [dict(zip(names, (r[0], d(r[1]), *r[2:]))) for r in rows])


def files(folder, month):
    found = [(at, n) for at, _, names in os.walk(folder) if f"order_month={month}" in at for n in names if n.startswith("part-")]
    return {(at, n, os.stat(f"{at}/{n}").st_mtime_ns) for at, n in found}


def months(df):
    return [(str(r.order_month)[:7], *r[1:]) for r in df.orderBy("order_month").collect()]


def test_corrections_restate_their_months_alone(spark, tmp_path):
    folder = str(tmp_path)
    first = orders(spark, ("A", "2025-01-05", 10.0, "Open"), ("A", "2025-01-05", 10.0, "Open"), ("B", "2025-02-01", 5.0, "Open"),
                   ("B", "2025-02-02", 6.0, None), ("C", "2025-03-01", 7.0, "Open"), ("D", "2025-04-01", None, "Cancelled"))
    got = months(apply_order_load(spark, folder, first))
    assert got == [("2025-01", 1, 0, 10.0, True), ("2025-02", 2, 0, 11.0, True), ("2025-03", 1, 0, 7.0, True), ("2025-04", 1, 1, 0.0, True)]
    january = files(folder, "2025-01-01")
    # B changes, C moves to another month and so leaves March empty, E is new.
    second = orders(spark, ("B", "2025-02-01", 0.0, "Cancelled"), ("C", "2025-05-09", 8.0, "Open"), ("E", "2025-04-30", 1.0, "cancelled"))
    want = [("2025-01", 1, 0, 10.0, False), ("2025-02", 1, 1, 0.0, True), ("2025-04", 2, 1, 1.0, True), ("2025-05", 1, 0, 8.0, True)]
    assert months(apply_order_load(spark, folder, second)) == want
    assert january and files(folder, "2025-01-01") == january
    assert months(apply_order_load(spark, folder, second)) == want  # a load that comes twice counts once
    assert sorted(r.po_id for r in stored_orders(spark, folder).collect()) == ["A", "B", "C", "D", "E"]

    failing = second.withColumn("total_amount", F.when(F.col("po_id") == "E", F.raise_error(F.lit("made up for the test")).cast("double")).otherwise(99.0))
    with pytest.raises(Exception, match="made up for the test"):
        apply_order_load(spark, folder, failing)
    assert months(order_months(spark, folder)) == want and stored_orders(spark, folder).count() == 5
    assert [m[-1] for m in months(apply_order_load(spark, folder, second.where("false")))] == [False] * 4
