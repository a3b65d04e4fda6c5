"""Keep a stored order table and its monthly totals current as loads arrive.

Orders are stored by the month of their order date.  A load brings new orders and
corrections of earlier ones; only the months that it changes are written again, and they
appear together with the new totals, or not at all if the load fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyline.sources.releases import Release, current_outputs, read_output, read_parts
from buyline.sources.schemas import PURCHASE_ORDERS

ORDERS, TOTALS = "orders_by_month", "order_months"


def _month() -> Column:
    return F.trunc("order_date", "month")


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """All order rows that the loads so far have left."""
    return read_parts(spark, folder, ORDERS, PURCHASE_ORDERS)


def order_months(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, cancelled rows and spend of each month with orders, and whether the latest load changed it."""
    return read_output(spark, folder, TOTALS)


def apply_order_load(spark: SparkSession, folder: str, load: DataFrame) -> DataFrame:
    """Merge a load of orders into the table stored in ``folder``; the new monthly totals.

    Rows equal in every column count once.  Every stored row whose po_id is in the load goes,
    then the load's rows come in; differing rows of one po_id all stay.  So applying a load
    again changes nothing.  Months that lose all rows leave the totals.
    """
    load = load.select(*PURCHASE_ORDERS.names).distinct()
    ids = load.select("po_id").distinct()
    before = stored_orders(spark, folder)
    # The months are few; only ids and dates are read to find them.
    changed = load.select(_month().alias("month")).union(before.join(ids, "po_id", "left_semi").select(_month())).distinct()
    months = sorted(str(r.month) for r in changed.collect())

    kept = read_parts(spark, folder, ORDERS, PURCHASE_ORDERS, months).join(ids, "po_id", "left_anti")
    merged = kept.select(*PURCHASE_ORDERS.names).union(load).withColumn("order_month", _month())
    first = TOTALS not in current_outputs(spark, folder)
    with Release(spark, folder) as release:
        release.drop(f"{ORDERS}/{m}" for m in months)
        release.write_parts(merged, ORDERS, "order_month")
        written = release.read_staged(ORDERS, PURCHASE_ORDERS)
        totals = written.groupBy(_month().alias("order_month")).agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.count_if(F.col("status") == "Cancelled").alias("cancelled_rows"),
            F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("spend"),
            F.lit(True).alias("restated"),
        )
        if not first:
            others = order_months(spark, folder).where(~F.col("order_month").cast("string").isin(months))
            totals = others.withColumn("restated", F.lit(False)).union(totals)
        release.write(totals.coalesce(1), TOTALS)
    return order_months(spark, folder)
