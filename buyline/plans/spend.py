"""Spend plans over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyline.operators import cost, enrich, spend
from buyline.operators.cost import tco_sql
from buyline.operators.enrich import SAMPLE_SELECTION_SQL
from buyline.operators.spend import SPEND_SUMMARY_SQL
from buyline.plans.tables import Tables

# The sample selection of the interactive spend and cost views.
DEFAULT_SELECTION = {
    "start_date": "2024-01-01",
    "end_date": "2024-06-30",
    "categories": ("Solvents", "Fasteners"),
    "abc_classes": ("A", "B"),
    "tiers": ("Tier 1",),
}


def spend_pareto(spark: SparkSession, data_dir: str, by: str = "vendor_id", threshold: float = 0.80) -> DataFrame:
    """Pareto classes of keys by spend."""
    return spend.spend_pareto(Tables(spark, data_dir).purchase_orders, by, threshold)


def vendor_pareto_by_category(spark: SparkSession, data_dir: str, threshold: float = 0.80) -> DataFrame:
    """Pareto classes of vendors within each category."""
    return spend.vendor_pareto_by_category(Tables(spark, data_dir).purchase_orders, threshold)


def category_pareto(spark: SparkSession, data_dir: str, threshold: float = 0.80) -> DataFrame:
    """Pareto classes of categories by spend."""
    return spend.spend_pareto(Tables(spark, data_dir).purchase_orders, "category", threshold)


def maverick_off_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders off any contracted vendor-category pair."""
    t = Tables(spark, data_dir)
    return spend.maverick_off_contract(t.purchase_orders, t.contracts)


def maverick_price_premium(spark: SparkSession, data_dir: str, threshold: float = 0.15) -> DataFrame:
    """Orders priced above the vendor's contracted price by more than the threshold."""
    t = Tables(spark, data_dir)
    return spend.maverick_price_premium(t.purchase_orders, t.contracts, threshold)


def maverick_spend(spark: SparkSession, data_dir: str, threshold: float = 0.15) -> DataFrame:
    """Orders flagged by the first maverick rule that applies."""
    t = Tables(spark, data_dir)
    return spend.maverick_spend(t.purchase_orders, t.contracts, threshold)


def spend_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What made each category's spend change from quarter to quarter: price, volume or range."""
    return spend.spend_change_drivers(Tables(spark, data_dir).purchase_orders)


def category_period_spend(spark: SparkSession, data_dir: str, period: str = "quarter") -> DataFrame:
    """Zero-filled spend per category and period."""
    return spend.category_period_spend(Tables(spark, data_dir).purchase_orders, period)


def spend_hhi(spark: SparkSession, data_dir: str, by: str = "vendor_id") -> DataFrame:
    """Herfindahl index of spend and its band."""
    return spend.spend_hhi(Tables(spark, data_dir).purchase_orders, by)


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor price against the category median price."""
    return spend.price_variance(Tables(spark, data_dir).purchase_orders)


def spend_trend(spark: SparkSession, data_dir: str, period: str = "month") -> DataFrame:
    """Spend per period with its change."""
    return spend.spend_trend(Tables(spark, data_dir).purchase_orders, period)


def spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline spend figures in one row."""
    t = Tables(spark, data_dir)
    return spend.spend_summary(t.purchase_orders, t.contracts)


def spend_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per category and vendor with shares of parent."""
    return spend.spend_hierarchy(Tables(spark, data_dir).purchase_orders)


def top_category_trend(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Monthly spend of the top categories."""
    return spend.top_category_trend(Tables(spark, data_dir).purchase_orders, n)


def approx_category_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median price per category."""
    return spend.approx_category_median_price(Tables(spark, data_dir).purchase_orders)


def approx_category_vendor_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vendors per category."""
    return spend.approx_category_vendor_count(Tables(spark, data_dir).purchase_orders)


def _selected(t: Tables, selection: dict | None) -> DataFrame:
    return enrich.po_filter(t.purchase_orders, t.vendor_master, **(selection or DEFAULT_SELECTION))


def po_filter(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Orders inside the selection (the sample selection by default)."""
    return _selected(Tables(spark, data_dir), selection)


def filtered_spend_overview(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Headline spend figures of a filtered selection (contracts unfiltered)."""
    t = Tables(spark, data_dir)
    return spend.spend_summary(_selected(t, selection), t.contracts)


def filtered_vendor_tco(spark: SparkSession, data_dir: str, selection: dict | None = None) -> DataFrame:
    """Vendor TCO of a filtered selection; lateness and quality stay unfiltered."""
    t = Tables(spark, data_dir)
    return cost.vendor_tco(_selected(t, selection), t.vendor_master, t.deliveries, t.quality_inspections)


# DuckDB SQL for the default selection; the tests compare with it.

_SELECTED = f"({SAMPLE_SELECTION_SQL})"
PO_FILTER_SQL = SAMPLE_SELECTION_SQL
FILTERED_SPEND_OVERVIEW_SQL = SPEND_SUMMARY_SQL.replace("FROM purchase_orders", f"FROM {_SELECTED}")
FILTERED_VENDOR_TCO_SQL = tco_sql(_SELECTED)
