"""Enrichment and filter plans over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyline.operators import enrich
from buyline.plans.tables import Tables


def po_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns and requested lead time of every order."""
    return enrich.po_calendar(Tables(spark, data_dir).purchase_orders)


def po_price_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, Mid or High price tier of every order."""
    return enrich.po_price_tier(Tables(spark, data_dir).purchase_orders)


def delivery_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early/late bucket of every delivery."""
    return enrich.delivery_buckets(Tables(spark, data_dir).deliveries)


def inspection_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inspection with its delivering vendor."""
    t = Tables(spark, data_dir)
    return enrich.inspection_vendor(t.quality_inspections, t.delivery_keys)


def quality_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect-rate tier of every inspection."""
    return enrich.quality_tiers(Tables(spark, data_dir).quality_inspections)


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the orders can be filtered by."""
    t = Tables(spark, data_dir)
    return enrich.filter_domains(t.purchase_orders, t.vendor_master)
