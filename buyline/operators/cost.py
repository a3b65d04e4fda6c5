"""Cost analysis: total cost of ownership, make-or-buy, consolidation and
procurement cycle times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyline.functions.columns import day_diff, fixed_point_mean, round_half_even
from buyline.operators.enrich import attach_vendor

TCO_DEFAULTS = {
    "admin_cost_per_po": 75.0,
    "logistics_rate": 0.08,
    "late_cost_per_day": 250.0,
    "defect_cost_per_unit": 150.0,
}
TCO_STEPS = (("Material", "material_cost"), ("Logistics", "total_logistics_cost"), ("Quality", "quality_cost"), ("Admin", "admin_cost"))


def vendor_tco(
    po: DataFrame,
    vendors: DataFrame,
    deliveries: DataFrame,
    inspections: DataFrame,
    admin_cost_per_po: float = 75.0,
    logistics_rate: float = 0.08,
    late_cost_per_day: float = 250.0,
    defect_cost_per_unit: float = 150.0,
) -> DataFrame:
    """Total cost of ownership per vendor with orders.

    Each fact is aggregated to one row per vendor before any join, so the
    joins run between vendor-sized tables.  Lateness counts positive
    days_early_late of the vendor's deliveries; quality counts defects of
    inspections assigned to it through their delivery.
    """
    orders = po.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("material_cost"),
        F.count(F.lit(1)).alias("po_count"),
    )
    d = F.col("days_early_late")
    late = deliveries.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id").agg(
        F.sum(F.when(d > 0, d)).alias("_late_days")
    )
    defects = (
        attach_vendor(inspections, deliveries)
        .where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(F.sum("defects_found").alias("_defects"))
    )
    master = vendors.select("vendor_id", "vendor_name", "tier")
    t = orders.join(late, "vendor_id", "left").join(defects, "vendor_id", "left").join(master, "vendor_id", "left")
    t = t.withColumns(
        {
            "admin_cost": F.col("po_count") * F.lit(float(admin_cost_per_po)),
            "logistics_cost_base": F.col("material_cost") * F.lit(float(logistics_rate)),
            "late_delivery_cost": F.coalesce(F.col("_late_days"), F.lit(0)) * F.lit(float(late_cost_per_day)),
            "quality_cost": F.coalesce(F.col("_defects"), F.lit(0)) * F.lit(float(defect_cost_per_unit)),
        }
    )
    t = t.withColumn("total_logistics_cost", F.col("logistics_cost_base") + F.col("late_delivery_cost"))
    t = t.withColumn(
        "total_tco",
        F.col("material_cost") + F.col("admin_cost") + F.col("total_logistics_cost") + F.col("quality_cost"),
    )
    premium = F.when(
        F.col("material_cost") != 0,
        round_half_even((F.col("total_tco") - F.col("material_cost")) / F.col("material_cost") * 100, 2),
    )
    return t.select(
        "vendor_id", "material_cost", F.col("po_count").cast("long"), "admin_cost", "logistics_cost_base",
        "late_delivery_cost", "quality_cost", "total_logistics_cost", "total_tco",
        premium.alias("tco_premium_pct"), "vendor_name", "tier",
    )


def tco_breakdown(tco: DataFrame) -> DataFrame:
    """Each vendor's TCO as four ordered steps with a running total."""
    steps = []
    running = None
    for i, (name, col) in enumerate(TCO_STEPS, start=1):
        running = F.col(col) if running is None else running + F.col(col)
        steps.append(
            F.struct(
                F.lit(i).alias("step_order"), F.lit(name).alias("step"),
                F.col(col).alias("amount"), running.alias("running_total"),
            )
        )
    return tco.select("vendor_id", F.explode(F.array(*steps)).alias("s")).select(
        "vendor_id", "s.step_order", "s.step", "s.amount", "s.running_total"
    )


def discount_factor_sum(discount_rate: float, horizon_years: int) -> float:
    """Present value of 1 a year for ``horizon_years`` years."""
    if discount_rate == 0:
        return float(horizon_years)
    return sum(1.0 / (1.0 + discount_rate) ** y for y in range(1, horizon_years + 1))


def make_vs_buy(
    scenarios: DataFrame, discount_rate: float = 0.10, horizon_years: int = 5
) -> DataFrame:
    """Discounted cost of buying against making, per scenario row.

    ``scenarios`` carries product_id, annual_demand, buy_unit_cost,
    make_fixed_cost and make_variable_cost.  Breakeven volume is infinite
    unless making is cheaper per unit.  MAKE is recommended only when it is
    strictly cheaper over the horizon.
    """
    pvf = discount_factor_sum(discount_rate, horizon_years)
    Fv = F.lit(pvf)
    D, buy = F.col("annual_demand"), F.col("buy_unit_cost")
    fixed, var = F.col("make_fixed_cost"), F.col("make_variable_cost")
    npv_buy = D * buy * Fv
    npv_make = fixed + D * var * Fv
    diff = buy - var
    breakeven = F.when((diff > 0) & (Fv > 0), F.rint(fixed / (Fv * diff))).otherwise(F.lit(float("inf")))
    return scenarios.select(
        "product_id",
        D.cast("double").alias("annual_demand"),
        round_half_even(npv_buy, 2).alias("npv_buy_usd"),
        round_half_even(npv_make, 2).alias("npv_make_usd"),
        round_half_even(npv_buy - npv_make, 2).alias("npv_savings_usd"),
        breakeven.alias("breakeven_annual_volume"),
        F.when(npv_make < npv_buy, "MAKE").otherwise("BUY").alias("recommendation"),
    )


def consolidation_opportunities(po: DataFrame, min_savings_usd: float = 10_000) -> DataFrame:
    """Categories whose spend is spread over many vendors, with the saving
    estimated from consolidating to two vendors."""
    per = po.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_spend"),
        F.count_distinct("vendor_id").alias("vendor_count"),
        F.count(F.lit(1)).alias("po_count"),
    )
    n = F.col("vendor_count")
    rate = F.when(n > 10, 0.12).when(n > 5, 0.08).otherwise(0.05)
    out = per.where((n > 3) & (F.col("total_spend") >= 50_000)).withColumn("saving_rate", rate)
    out = out.withColumn("estimated_savings_usd", round_half_even(F.col("total_spend") * F.col("saving_rate"), 2))
    return out.where(F.col("estimated_savings_usd") >= min_savings_usd).select(
        "category", "total_spend", F.col("vendor_count").cast("long"), F.col("po_count").cast("long"),
        F.lit(2).alias("recommended_vendors"), "saving_rate", "estimated_savings_usd",
    )


def delivery_orders(deliveries: DataFrame, po: DataFrame, columns: tuple[str, ...], how: str = "inner") -> DataFrame:
    """Deliveries joined to the distinct order attributes of their po_id.

    A shuffle join between the two fact tables on po_id, with orders
    reduced to the distinct combinations first.
    """
    orders = po.select("po_id", *columns).distinct()
    return deliveries.join(orders, "po_id", how)


def cycle_time(po: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Average and median days from order to delivery per vendor and category.

    po_count counts deliveries, not orders.  Deliveries are first counted by their number of
    days, of which there are few, so one join of the two fact tables serves all three figures.
    """
    days = day_diff("actual_date", "order_date").alias("days")
    counts = (
        delivery_orders(deliveries, po, ("order_date", "category"))
        .where(F.col("vendor_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("vendor_id", "category", days)
        .count()
    )
    known = F.sum(F.when(F.col("days").isNotNull(), F.col("count")))
    return counts.groupBy("vendor_id", "category").agg(
        round_half_even(F.try_divide(F.sum(F.col("days") * F.col("count")), known), 1).alias("avg_cycle_days"),
        round_half_even(F.percentile("days", F.lit(0.5), F.col("count")), 1).alias("median_cycle_days"),
        F.sum("count").alias("po_count"),
    )


def category_cycle_time(cycle: DataFrame) -> DataFrame:
    """Unweighted mean of the vendor-level average cycle days per category."""
    return cycle.where(F.col("avg_cycle_days").isNotNull()).groupBy("category").agg(
        F.avg("avg_cycle_days").alias("avg_cycle_days"), F.count(F.lit(1)).alias("vendor_count")
    )


def cost_summary(tco: DataFrame, consolidation: DataFrame) -> DataFrame:
    """Headline cost figures in one row.

    Vendor and category rows are stacked and reduced by one aggregate.
    """
    none = F.lit(None).cast("double")
    vendor_rows = tco.select(
        "total_tco", "quality_cost", "total_logistics_cost", "tco_premium_pct",
        none.alias("estimated_savings_usd"), F.lit(0).alias("_category"),
    )
    category_rows = consolidation.select(
        none.alias("total_tco"), none.alias("quality_cost"), none.alias("total_logistics_cost"),
        none.alias("tco_premium_pct"), "estimated_savings_usd", F.lit(1).alias("_category"),
    )
    z = F.lit(0.0)
    return vendor_rows.unionByName(category_rows).agg(
        round_half_even(F.coalesce(F.sum("total_tco"), z), 2).alias("total_tco_usd"),
        round_half_even(F.coalesce(F.sum("quality_cost"), z), 2).alias("total_quality_cost_usd"),
        round_half_even(F.coalesce(F.sum("total_logistics_cost"), z), 2).alias("total_logistics_cost_usd"),
        round_half_even(F.coalesce(fixed_point_mean("tco_premium_pct", 2), z), 2).alias("avg_tco_premium_pct"),
        round_half_even(F.coalesce(F.sum("estimated_savings_usd"), z), 2).alias("consolidation_savings_potential_usd"),
        F.coalesce(F.sum("_category"), F.lit(0)).cast("long").alias("consolidation_categories"),
    )


# DuckDB SQL stating each result over the stored tables; the tests compare with it.


def tco_sql(orders: str) -> str:
    """DuckDB SQL for vendor TCO over the given orders relation."""
    return f"""
WITH o AS (SELECT vendor_id, coalesce(sum(total_amount), 0e0) AS material_cost, count(*) AS po_count
           FROM {orders} WHERE vendor_id IS NOT NULL GROUP BY ALL),
l AS (SELECT vendor_id, sum(CASE WHEN days_early_late > 0 THEN days_early_late END) AS late_days
      FROM deliveries WHERE vendor_id IS NOT NULL GROUP BY ALL),
q AS (SELECT d.vendor_id, sum(i.defects_found) AS defects FROM quality_inspections i
      LEFT JOIN (SELECT DISTINCT delivery_id, vendor_id FROM deliveries) d ON d.delivery_id = i.delivery_id
      WHERE d.vendor_id IS NOT NULL GROUP BY ALL),
t AS (SELECT o.vendor_id, material_cost, po_count, po_count * 75e0 AS admin_cost, material_cost * 0.08e0 AS logistics_cost_base,
             coalesce(l.late_days, 0) * 250e0 AS late_delivery_cost, coalesce(q.defects, 0) * 150e0 AS quality_cost
      FROM o LEFT JOIN l ON l.vendor_id = o.vendor_id LEFT JOIN q ON q.vendor_id = o.vendor_id),
u AS (SELECT *, logistics_cost_base + late_delivery_cost AS total_logistics_cost FROM t),
w AS (SELECT *, material_cost + admin_cost + total_logistics_cost + quality_cost AS total_tco FROM u)
SELECT w.vendor_id, material_cost, po_count, admin_cost, logistics_cost_base, late_delivery_cost, quality_cost,
       total_logistics_cost, total_tco,
       CASE WHEN material_cost <> 0 THEN round_even((total_tco - material_cost) / material_cost * 100 * 100, 0) / 100 END
         AS tco_premium_pct,
       v.vendor_name, v.tier
FROM w LEFT JOIN vendor_master v ON v.vendor_id = w.vendor_id
"""


VENDOR_TCO_SQL = tco_sql("purchase_orders")

TCO_BREAKDOWN_SQL = f"""
WITH t AS ({VENDOR_TCO_SQL})
SELECT vendor_id, 1 AS step_order, 'Material' AS step, material_cost AS amount, material_cost AS running_total FROM t
UNION ALL SELECT vendor_id, 2, 'Logistics', total_logistics_cost, material_cost + total_logistics_cost FROM t
UNION ALL SELECT vendor_id, 3, 'Quality', quality_cost, material_cost + total_logistics_cost + quality_cost FROM t
UNION ALL SELECT vendor_id, 4, 'Admin', admin_cost, material_cost + total_logistics_cost + quality_cost + admin_cost FROM t
"""

CONSOLIDATION_OPPORTUNITIES_SQL = """
WITH c AS (SELECT category, coalesce(sum(total_amount), 0e0) AS total_spend, count(DISTINCT vendor_id) AS vendor_count,
                  count(*) AS po_count FROM purchase_orders WHERE category IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CASE WHEN vendor_count > 10 THEN 0.12e0 WHEN vendor_count > 5 THEN 0.08e0 ELSE 0.05e0 END AS saving_rate
      FROM c WHERE vendor_count > 3 AND total_spend >= 50000),
s AS (SELECT *, round_even(total_spend * saving_rate * 100, 0) / 100 AS estimated_savings_usd FROM r)
SELECT category, total_spend, vendor_count, po_count, 2 AS recommended_vendors, saving_rate, estimated_savings_usd
FROM s WHERE estimated_savings_usd >= 10000
"""

CYCLE_TIME_SQL = """
WITH j AS (SELECT d.vendor_id, o.category, d.actual_date - o.order_date AS cycle_days
           FROM deliveries d JOIN (SELECT DISTINCT po_id, order_date, category FROM purchase_orders) o ON o.po_id = d.po_id)
SELECT vendor_id, category, round_even(avg(cycle_days) * 10, 0) / 10 AS avg_cycle_days,
       round_even(quantile_cont(cycle_days, 0.5) * 10, 0) / 10 AS median_cycle_days, count(*) AS po_count
FROM j WHERE vendor_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""

CATEGORY_CYCLE_TIME_SQL = f"""
SELECT category, avg(avg_cycle_days) AS avg_cycle_days, count(*) AS vendor_count
FROM ({CYCLE_TIME_SQL}) c WHERE avg_cycle_days IS NOT NULL GROUP BY category
"""

COST_SUMMARY_SQL = f"""
WITH t AS ({VENDOR_TCO_SQL}), c AS ({CONSOLIDATION_OPPORTUNITIES_SQL})
SELECT round_even(coalesce(sum(total_tco), 0e0) * 100, 0) / 100 AS total_tco_usd,
       round_even(coalesce(sum(quality_cost), 0e0) * 100, 0) / 100 AS total_quality_cost_usd,
       round_even(coalesce(sum(total_logistics_cost), 0e0) * 100, 0) / 100 AS total_logistics_cost_usd,
       round_even(coalesce(sum(CAST(round_even(tco_premium_pct * 100, 0) AS BIGINT)) / (count(tco_premium_pct) * 100), 0e0) * 100, 0) / 100
         AS avg_tco_premium_pct,
       round_even(coalesce((SELECT sum(estimated_savings_usd) FROM c), 0e0) * 100, 0) / 100 AS consolidation_savings_potential_usd,
       (SELECT count(*) FROM c) AS consolidation_categories
FROM t
"""

MAKE_VS_BUY_DEMAND_SQL = """
SELECT product_id, round_even(avg(q) * 365, 0) AS annual_demand
FROM (SELECT product_id, order_date, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS q FROM purchase_orders GROUP BY ALL) d
GROUP BY product_id
"""
