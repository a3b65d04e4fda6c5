"""KPI plans over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyline.operators import kpis
from buyline.plans.tables import Tables


def kpi_otd_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time delivery rate."""
    return kpis.kpi_otd_rate(Tables(spark, data_dir).deliveries)


def kpi_supplier_defect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier defect rate."""
    return kpis.kpi_supplier_defect_rate(Tables(spark, data_dir).quality_inspections)


def kpi_procurement_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order-to-delivery days."""
    t = Tables(spark, data_dir)
    return kpis.kpi_procurement_cycle_time(t.deliveries, t.purchase_orders)


def kpi_cost_savings_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price advantage against the category median."""
    return kpis.kpi_cost_savings_pct(Tables(spark, data_dir).purchase_orders)


def kpi_inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean inventory turnover."""
    t = Tables(spark, data_dir)
    return kpis.kpi_inventory_turnover(t.purchase_orders, t.products)


def kpi_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of deliveries that delivered the ordered quantity."""
    t = Tables(spark, data_dir)
    return kpis.kpi_fill_rate(t.deliveries, t.purchase_orders)


def kpi_maverick_spend_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergency spend share."""
    return kpis.kpi_maverick_spend_pct(Tables(spark, data_dir).purchase_orders)


def kpi_vendor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl index of vendor spend."""
    return kpis.kpi_vendor_concentration(Tables(spark, data_dir).purchase_orders)


def kpi_contract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of spend with contracted vendors."""
    t = Tables(spark, data_dir)
    return kpis.kpi_contract_coverage(t.purchase_orders, t.contracts)


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine KPIs against their targets."""
    t = Tables(spark, data_dir)
    return kpis.kpi_scorecard(t.purchase_orders, t.deliveries, t.quality_inspections, t.products, t.contracts)


def kpi_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each KPI per order quarter with its change."""
    t = Tables(spark, data_dir)
    return kpis.kpi_period_change(t.purchase_orders, t.deliveries, t.quality_inspections, t.products, t.contracts)
