"""Replay past demand against an inventory policy."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLAY_SCHEMA = (
    "product_id string, days long, demand long, served long, stockout_days long, "
    "replenishments long, mean_stock double, fill_rate double"
)
#: Products replayed side by side; bounds the memory of a task.
_PRODUCTS = 256


def replay(first_to_last: np.ndarray, demand: np.ndarray, eoq: np.ndarray, reorder_point: np.ndarray, lead_days: int) -> dict[str, np.ndarray]:
    """Live through ``demand`` (a row per day, a column per product), each product for its own number of days."""
    stock = np.maximum(reorder_point, 0)
    ordered = np.zeros_like(stock)
    due = np.zeros((lead_days, len(stock)), dtype=np.int64)
    served, stockouts, orders = (np.zeros_like(stock) for _ in range(3))
    stock_days = np.zeros(len(stock))
    for day, wanted in enumerate(demand):
        live = day < first_to_last
        arriving = due[day % lead_days]
        stock, ordered = stock + arriving, ordered - arriving
        sold = np.minimum(stock, wanted)
        stock = stock - sold
        reorder = live & (eoq > 0) & (stock + ordered <= reorder_point)
        due[day % lead_days] = np.where(reorder, eoq, 0)
        ordered = ordered + due[day % lead_days]
        served += sold
        stockouts += sold < wanted
        orders += reorder
        stock_days += np.where(live, stock, 0)
    return {"served": served, "stockout_days": stockouts, "replenishments": orders, "mean_stock": stock_days / first_to_last}


def inventory_backtest(po: DataFrame, policy: DataFrame, lead_time_days: int = 14) -> DataFrame:
    """The service level and stock that each product's policy would have reached.

    Every day from a product's first order to its last is replayed, from a stock of its
    reorder point: units due arrive, demand is served as far as stock reaches and lost
    beyond it, then the order quantity is ordered if stock and units on order are down at the
    reorder point.  A day's demand is the sum of its quantities, or 0 if that is negative.
    Products without orders or outside the policy have no row.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    daily = po.groupBy("product_id", "order_date").agg(F.greatest(F.coalesce(F.sum("quantity"), F.lit(0)), F.lit(0)).alias("units"))
    # At most one entry for each day of the calendar, however many orders a product has.
    series = daily.groupBy("product_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), F.collect_list(F.struct("order_date", "units")).alias("demand")
    )
    rows = series.join(policy.select("product_id", "eoq", "reorder_point"), "product_id").select(
        "product_id", "eoq", "reorder_point",
        (F.datediff("last", "first") + 1).cast("long").alias("days"),
        F.transform("demand", lambda d: F.datediff(d.order_date, F.col("first"))).alias("day"),
        F.col("demand.units").alias("units"),
    )

    def replayed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _PRODUCTS):
                part = batch.iloc[start : start + _PRODUCTS]
                days = part["days"].to_numpy(np.int64)
                demand = np.zeros((days.max(), len(part)), dtype=np.int64)
                for column, (day, units) in enumerate(zip(part["day"], part["units"])):
                    demand[day, column] = units
                result = replay(days, demand, part["eoq"].to_numpy(np.int64), part["reorder_point"].to_numpy(np.int64), lead_time_days)
                yield pd.DataFrame({"product_id": part["product_id"].to_numpy(), "days": days, "demand": demand.sum(axis=0)} | result)

    totals = rows.mapInPandas(replayed, REPLAY_SCHEMA.rsplit(",", 1)[0])
    return totals.withColumn("fill_rate", F.try_divide(F.col("served") * F.lit(100.0), F.col("demand")))
