"""Inventory plans over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyline.operators import inventory, replay, reports
from buyline.plans.tables import Tables


def _policy(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inventory.inventory_policy(t.purchase_orders, t.products)


def demand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand statistics per product."""
    return inventory.demand_stats(Tables(spark, data_dir).purchase_orders)


def inventory_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full inventory policy per product."""
    return _policy(spark, data_dir)


def inventory_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service level and stock of each product's policy, had it been in force all along."""
    return replay.inventory_backtest(Tables(spark, data_dir).purchase_orders, _policy(spark, data_dir))


def inventory_eoq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economic order quantity per product."""
    return inventory.inventory_eoq(_policy(spark, data_dir))


def inventory_safety_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Safety stock per product."""
    return inventory.inventory_safety_stock(_policy(spark, data_dir))


def inventory_reorder_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder point and maximum stock per product."""
    return inventory.inventory_reorder_point(_policy(spark, data_dir))


def inventory_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual inventory costs per product."""
    return inventory.inventory_costs(_policy(spark, data_dir))


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of supply and turnover per product."""
    return inventory.inventory_turnover(_policy(spark, data_dir))


def inventory_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC class by cumulative share of annual spend."""
    t = Tables(spark, data_dir)
    return inventory.inventory_abc(t.purchase_orders, t.products)


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline inventory figures in one row."""
    return inventory.inventory_summary(_policy(spark, data_dir))


def inventory_abc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, eoq and cost per ABC class."""
    return inventory.inventory_abc_summary(_policy(spark, data_dir))


def eoq_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary, mean and deviation of positive order quantities per ABC class."""
    policy = _policy(spark, data_dir).where("eoq > 0")
    return reports.group_distribution(policy, "abc_class", "eoq")


def eoq_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order quantity and costs across demand multipliers, per product."""
    t = Tables(spark, data_dir)
    return inventory.eoq_sensitivity(t.purchase_orders, t.products)
