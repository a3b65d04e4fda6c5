"""Row-level enrichment, labelling and filtering of the fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyline.functions.columns import day_diff, period_label
from buyline.functions.quantiles import exact_percentiles


def add_po_calendar(po: DataFrame) -> DataFrame:
    """Add order_month, order_quarter, order_year and requested_lead_days."""
    return po.withColumns(
        {
            "order_month": F.trunc("order_date", "month"),
            "order_quarter": period_label("order_date", "quarter"),
            "order_year": F.year("order_date"),
            "requested_lead_days": day_diff("requested_delivery_date", "order_date"),
        }
    )


def po_calendar(po: DataFrame) -> DataFrame:
    """Calendar columns and requested lead time for every order row."""
    return add_po_calendar(po).select(
        "po_id", "order_date", "requested_delivery_date", "order_month", "order_quarter",
        "order_year", "requested_lead_days",
    )


def add_price_tier(po: DataFrame) -> DataFrame:
    """Add price_tier: Low up to the price P25, Mid up to P75, High above.

    The quartiles interpolate over all non-null prices of the table and
    enter the plan as a scalar subquery, computed once.  Equal quartiles
    still give every priced row a tier.
    """
    q = exact_percentiles(po, [], "unit_price", [0.25, 0.75], ["p25", "p75"])
    quartiles = q.select(F.struct("p25", "p75")).scalar()
    p25, p75 = quartiles.getField("p25"), quartiles.getField("p75")
    price = F.col("unit_price")
    tier = (
        F.when(price.isNull(), F.lit(None).cast("string"))
        .when(price <= p25, "Low")
        .when(price <= p75, "Mid")
        .otherwise("High")
    )
    return po.withColumn("price_tier", tier)


def po_price_tier(po: DataFrame) -> DataFrame:
    """Label each order Low, Mid or High against the table's price quartiles."""
    return add_price_tier(po).select("po_id", "unit_price", "price_tier")


def delivery_bucket(days: str = "days_early_late"):
    """How early or late a delivery arrived; bins close on the right."""
    d = F.col(days)
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(d <= -3, "Early (>3d)")
        .when(d <= 0, "Early (≤3d)")
        .when(d <= 3, "Late (1-3d)")
        .when(d <= 7, "Late (4-7d)")
        .otherwise("Late (>7d)")
    )


def add_delivery_bucket(deliveries: DataFrame) -> DataFrame:
    """Add delivery_bucket to every delivery row."""
    return deliveries.withColumn("delivery_bucket", delivery_bucket())


def delivery_buckets(deliveries: DataFrame) -> DataFrame:
    """Label every delivery by how early or late it arrived."""
    return add_delivery_bucket(deliveries).select("delivery_id", "days_early_late", "delivery_bucket")


def attach_vendor(inspections: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Give each inspection the vendor of its delivery.

    Joins to the distinct (delivery_id, vendor_id) pairs of deliveries, so
    re-sent delivery copies count once; an inspection of an unknown
    delivery keeps one row with a null vendor, and a delivery carrying
    several vendors yields one row per vendor.  Inspections that already
    carry vendor_id are returned unchanged.
    """
    if "vendor_id" in inspections.columns:
        return inspections
    pairs = deliveries.select("delivery_id", "vendor_id").distinct()
    return inspections.join(pairs, "delivery_id", "left")


def inspection_vendor(inspections: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Attach the delivering vendor to each inspection."""
    return attach_vendor(inspections, deliveries).select("inspection_id", "delivery_id", "vendor_id")


def quality_tier(rate: str = "defect_rate"):
    """Defect-rate band; rates outside [0, 1] stay unlabelled."""
    r = F.col(rate)
    return (
        F.when((r >= 0) & (r <= 0.01), "Excellent")
        .when((r > 0.01) & (r <= 0.03), "Acceptable")
        .when((r > 0.03) & (r <= 0.05), "At Risk")
        .when((r > 0.05) & (r <= 1), "Reject")
    )


def add_quality_tier(inspections: DataFrame) -> DataFrame:
    """Add quality_tier to every inspection row."""
    return inspections.withColumn("quality_tier", quality_tier())


def quality_tiers(inspections: DataFrame) -> DataFrame:
    """Label every inspection by its defect rate."""
    return add_quality_tier(inspections).select("inspection_id", "defect_rate", "quality_tier")


def po_filter(
    po: DataFrame,
    vendors: DataFrame | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
    categories: Sequence[str] = (),
    abc_classes: Sequence[str] = (),
    tiers: Sequence[str] = (),
) -> DataFrame:
    """Keep orders in an inclusive date range and the chosen categories,
    ABC classes and vendor tiers; an empty list leaves that attribute open.

    Comparing the stored date column lets the date range reach the Parquet
    scan.  The tier test is a semi join to the vendor master, so an order
    is never repeated.
    """
    out = po
    if start_date is not None:
        out = out.where(F.col("order_date") >= F.to_date(F.lit(start_date)))
    if end_date is not None:
        out = out.where(F.col("order_date") <= F.to_date(F.lit(end_date)))
    if categories:
        out = out.where(F.col("category").isin(list(categories)))
    if abc_classes:
        out = out.where(F.col("abc_class").isin(list(abc_classes)))
    if tiers:
        if vendors is None:
            raise ValueError("filtering by tier needs the vendor master")
        tiered = vendors.where(F.col("tier").isin(list(tiers))).select("vendor_id")
        out = out.join(tiered, "vendor_id", "left_semi").select(*po.columns)
    return out


def filter_domains(po: DataFrame, vendors: DataFrame) -> DataFrame:
    """Values a user can filter orders by, as (facet, value) text rows."""
    bounds = po.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    dates = bounds.select(
        F.explode(
            F.array(
                F.struct(F.lit("min_order_date").alias("facet"), F.date_format("lo", "yyyy-MM-dd").alias("value")),
                F.struct(F.lit("max_order_date").alias("facet"), F.date_format("hi", "yyyy-MM-dd").alias("value")),
            )
        ).alias("f")
    ).select("f.facet", "f.value").where(F.col("value").isNotNull())
    cats = po.where(F.col("category").isNotNull()).select(
        F.lit("category").alias("facet"), F.col("category").alias("value")
    ).distinct()
    tiers = vendors.where(F.col("tier").isNotNull()).select(
        F.lit("tier").alias("facet"), F.col("tier").alias("value")
    ).distinct()
    return dates.unionByName(cats).unionByName(tiers)


# DuckDB SQL stating each result over the stored tables; the tests compare with it.

PO_CALENDAR_SQL = """
SELECT po_id, order_date, requested_delivery_date, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(year(order_date) AS VARCHAR) || 'Q' || CAST(quarter(order_date) AS VARCHAR) AS order_quarter,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(requested_delivery_date - order_date AS INTEGER) AS requested_lead_days
FROM purchase_orders
"""

PO_PRICE_TIER_SQL = """
WITH q AS (SELECT quantile_cont(unit_price, 0.25) AS p25, quantile_cont(unit_price, 0.75) AS p75 FROM purchase_orders)
SELECT po_id, unit_price,
       CASE WHEN unit_price IS NULL THEN NULL WHEN unit_price <= p25 THEN 'Low'
            WHEN unit_price <= p75 THEN 'Mid' ELSE 'High' END AS price_tier
FROM purchase_orders, q
"""

DELIVERY_BUCKETS_SQL = """
SELECT delivery_id, days_early_late,
       CASE WHEN days_early_late IS NULL THEN NULL WHEN days_early_late <= -3 THEN 'Early (>3d)'
            WHEN days_early_late <= 0 THEN 'Early (≤3d)' WHEN days_early_late <= 3 THEN 'Late (1-3d)'
            WHEN days_early_late <= 7 THEN 'Late (4-7d)' ELSE 'Late (>7d)' END AS delivery_bucket
FROM deliveries
"""

INSPECTION_VENDOR_SQL = """
SELECT i.inspection_id, i.delivery_id, d.vendor_id
FROM quality_inspections i
LEFT JOIN (SELECT DISTINCT delivery_id, vendor_id FROM deliveries) d ON d.delivery_id = i.delivery_id
"""

QUALITY_TIERS_SQL = """
SELECT inspection_id, defect_rate,
       CASE WHEN defect_rate >= 0 AND defect_rate <= 0.01e0 THEN 'Excellent'
            WHEN defect_rate > 0.01e0 AND defect_rate <= 0.03e0 THEN 'Acceptable'
            WHEN defect_rate > 0.03e0 AND defect_rate <= 0.05e0 THEN 'At Risk'
            WHEN defect_rate > 0.05e0 AND defect_rate <= 1 THEN 'Reject' END AS quality_tier
FROM quality_inspections
"""

SAMPLE_SELECTION_SQL = """
SELECT * FROM purchase_orders
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND category IN ('Solvents', 'Fasteners') AND abc_class IN ('A', 'B')
  AND vendor_id IN (SELECT vendor_id FROM vendor_master WHERE tier IN ('Tier 1'))
"""

FILTER_DOMAINS_SQL = """
SELECT 'min_order_date' AS facet, strftime(min(order_date), '%Y-%m-%d') AS value FROM purchase_orders
UNION ALL SELECT 'max_order_date', strftime(max(order_date), '%Y-%m-%d') FROM purchase_orders
UNION ALL SELECT DISTINCT 'category', category FROM purchase_orders WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'tier', tier FROM vendor_master WHERE tier IS NOT NULL
"""
