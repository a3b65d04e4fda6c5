"""Cost plans over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyline.operators import cost, fulfilment, reports
from buyline.plans.tables import Tables


def _tco(t: Tables) -> DataFrame:
    return cost.vendor_tco(t.purchase_orders, t.vendor_master, t.deliveries, t.quality_inspections)


def vendor_tco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost of ownership per vendor."""
    return _tco(Tables(spark, data_dir))


def tco_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's TCO as four ordered steps with a running total."""
    return cost.tco_breakdown(_tco(Tables(spark, data_dir)))


def consolidation_opportunities(spark: SparkSession, data_dir: str, min_savings_usd: float = 10_000) -> DataFrame:
    """Categories spread over many vendors, with estimated consolidation savings."""
    return cost.consolidation_opportunities(Tables(spark, data_dir).purchase_orders, min_savings_usd)


def cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and median order-to-delivery days per vendor and category."""
    t = Tables(spark, data_dir)
    return cost.cycle_time(t.purchase_orders, t.deliveries)


def category_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the vendor-level cycle times per category."""
    t = Tables(spark, data_dir)
    return cost.category_cycle_time(cost.cycle_time(t.purchase_orders, t.deliveries))


def group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of vendor-level cycle times within each category."""
    t = Tables(spark, data_dir)
    return reports.group_distribution(cost.cycle_time(t.purchase_orders, t.deliveries), "category", "avg_cycle_days")


def cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline cost figures in one row."""
    t = Tables(spark, data_dir)
    return cost.cost_summary(_tco(t), cost.consolidation_opportunities(t.purchase_orders))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its deliveries and their defects."""
    t = Tables(spark, data_dir)
    return fulfilment.order_fulfilment(t.purchase_orders, t.deliveries, t.quality_inspections)
