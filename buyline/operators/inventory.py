"""Inventory policy per product: demand statistics, economic order
quantity, safety stock, reorder point, costs, turnover and ABC classes.

Rounded values feed later formulas (safety stock into the reorder point,
eoq into costs and turnover), exactly in that order.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyline.functions.columns import fixed_point_mean, fixed_point_sum, round_half_even
from buyline.functions.ordering import ordered_running_sum

DEFAULTS = {"ordering_cost": 150.0, "holding_cost_rate": 0.25, "service_level": 0.95, "lead_time_days": 14}
CLASSES = ("A", "B", "C")


def service_z(service_level: float) -> float:
    """Standard normal quantile of the service level (1.6449 at 95%)."""
    return NormalDist().inv_cdf(service_level)


def demand_stats(po: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Daily demand statistics per product.

    Quantities are first summed per product and day (all statuses, repeats
    and negatives included).  The mean and sample deviation run over days
    with orders only, and annual_demand is that mean × 365, which
    overstates products ordered on few days.  total_po_count counts order
    days, not orders.
    """
    daily = po.groupBy("product_id", *keys, "order_date").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("_q")
    )
    stats = daily.groupBy("product_id", *keys).agg(
        F.avg("_q").alias("avg_daily_demand"),
        F.coalesce(F.stddev_samp("_q"), F.lit(0.0)).alias("demand_std_daily"),
        F.count(F.lit(1)).alias("total_po_count"),
    )
    return stats.withColumn("annual_demand", round_half_even(F.col("avg_daily_demand") * 365, 0))


def inventory_policy(
    po: DataFrame,
    products: DataFrame,
    ordering_cost: float = 150.0,
    holding_cost_rate: float = 0.25,
    service_level: float = 0.95,
    lead_time_days: int = 14,
    keys: tuple[str, ...] = (),
    all_products: bool = True,
) -> DataFrame:
    """One row per product with its full inventory policy.

    Products without orders get zero demand.  Orders of products unknown
    to the master are ignored.  A null unit cost counts as 0 in formulas
    and is reported as stored.  With ``keys`` (such as a quarter) the
    policy is computed per key from that key's orders, for products with
    orders under it unless ``all_products``.
    """
    K, h, L = float(ordering_cost), float(holding_cost_rate), float(lead_time_days)
    z = service_z(service_level)
    stats = demand_stats(po, keys)
    master = products.select("product_id", "category", "unit_cost", "abc_class")
    how = "left" if (all_products and not keys) else "inner"
    base = master.join(stats, "product_id", how).na.fill(
        0, ["avg_daily_demand", "demand_std_daily", "total_po_count", "annual_demand"]
    )
    c = F.coalesce(F.col("unit_cost"), F.lit(0.0))
    D = F.col("annual_demand")
    eoq = F.when((D > 0) & (c > 0), F.rint(F.sqrt(2 * D * K / (c * h)))).otherwise(F.lit(0.0)).cast("long")
    safety = F.rint(F.lit(z) * F.col("demand_std_daily") * F.lit(math.sqrt(L))).cast("long")
    out = base.withColumns({"eoq": eoq, "safety_stock": safety})
    out = out.withColumn(
        "reorder_point", F.rint(F.col("avg_daily_demand") * L + F.col("safety_stock")).cast("long")
    ).withColumn("max_stock", F.col("reorder_point") + F.col("eoq"))
    holding = round_half_even(F.col("eoq") / 2 * c * h, 2)
    ordering = round_half_even(D / F.greatest(F.col("eoq"), F.lit(1)) * K, 2)
    out = out.withColumns({"annual_holding_cost": holding, "annual_ordering_cost": ordering})
    out = out.withColumn(
        "total_annual_cost", round_half_even(F.col("annual_holding_cost") + F.col("annual_ordering_cost"), 2)
    )
    avg = F.col("avg_daily_demand")
    out = out.withColumns(
        {
            "days_of_supply": F.when(avg > 0, round_half_even(F.col("reorder_point") / avg, 1)).otherwise(F.lit(0.0)),
            "inventory_turnover": F.when(F.col("eoq") > 0, round_half_even(D / (F.col("eoq") / 2), 2)).otherwise(F.lit(0.0)),
        }
    )
    return out.select(
        "product_id", *keys, "category", "unit_cost", "abc_class", "avg_daily_demand", "demand_std_daily",
        F.col("total_po_count").cast("long"), "annual_demand", "eoq", "safety_stock", "reorder_point",
        "max_stock", "annual_holding_cost", "annual_ordering_cost", "total_annual_cost",
        "days_of_supply", "inventory_turnover",
    )


def inventory_eoq(policy: DataFrame) -> DataFrame:
    """Economic order quantity per product, with the demand and cost it uses."""
    return policy.select("product_id", "annual_demand", "unit_cost", "eoq")


def inventory_safety_stock(policy: DataFrame) -> DataFrame:
    """Safety stock per product for the policy's service level and lead time."""
    return policy.select("product_id", "demand_std_daily", "safety_stock")


def inventory_reorder_point(policy: DataFrame) -> DataFrame:
    """Reorder point and maximum stock per product."""
    return policy.select("product_id", "reorder_point", "max_stock")


def inventory_costs(policy: DataFrame) -> DataFrame:
    """Annual holding, ordering and total inventory cost per product."""
    return policy.select("product_id", "annual_holding_cost", "annual_ordering_cost", "total_annual_cost")


def inventory_turnover(policy: DataFrame) -> DataFrame:
    """Days of supply at the reorder point and annual turnover per product."""
    return policy.select("product_id", "days_of_supply", "inventory_turnover")


def inventory_abc(po: DataFrame, products: DataFrame, a_limit: float = 0.80, b_limit: float = 0.95) -> DataFrame:
    """Class products by cumulative share of annual spend (demand × cost).

    Products are ordered by spend descending, ties by id; a product is A
    while the cumulative share including itself is at most ``a_limit``,
    B up to ``b_limit``, else C.  With zero total spend every product is C.
    The running share is distributed over range partitions.
    """
    stats = demand_stats(po).select("product_id", "annual_demand")
    spend = products.select("product_id", "unit_cost").join(stats, "product_id", "left").select(
        "product_id",
        (F.coalesce(F.col("annual_demand"), F.lit(0.0)) * F.coalesce(F.col("unit_cost"), F.lit(0.0))).alias("annual_spend"),
    )
    ranked = ordered_running_sum(
        spend, [F.col("annual_spend").desc(), F.col("product_id").asc()], "annual_spend", "_row", "_cum", "_total",
        narrow=True,
    )
    cum = F.when(F.col("_total") != 0, F.col("_cum") / F.col("_total"))
    return ranked.select("product_id", "annual_spend", cum.alias("cumulative_pct")).withColumn(
        "abc_class",
        F.when(F.col("cumulative_pct").isNull(), "C")
        .when(F.col("cumulative_pct") <= a_limit, "A")
        .when(F.col("cumulative_pct") <= b_limit, "B")
        .otherwise("C"),
    )


def inventory_summary(policy: DataFrame, service_level: float = 0.95) -> DataFrame:
    """Headline inventory figures over all products, in one row."""
    cls = F.col("abc_class")
    return policy.agg(
        F.count(F.lit(1)).alias("total_skus"),
        F.count_if(cls == "A").alias("abc_a_count"),
        F.count_if(cls == "B").alias("abc_b_count"),
        F.count_if(cls == "C").alias("abc_c_count"),
        round_half_even(F.avg("eoq"), 1).alias("avg_eoq"),
        round_half_even(F.avg("safety_stock"), 1).alias("avg_safety_stock"),
        round_half_even(fixed_point_mean("days_of_supply", 1), 1).alias("avg_days_of_supply"),
        round_half_even(fixed_point_sum("total_annual_cost", 2), 2).alias("total_annual_inv_cost_usd"),
        round_half_even(fixed_point_mean("inventory_turnover", 2), 2).alias("avg_inventory_turnover"),
        F.lit(float(service_level)).alias("service_level_target"),
    ).select(
        F.col("total_skus").cast("long"), F.col("abc_a_count").cast("long"),
        F.col("abc_b_count").cast("long"), F.col("abc_c_count").cast("long"),
        "avg_eoq", "avg_safety_stock", "avg_days_of_supply", "total_annual_inv_cost_usd",
        "avg_inventory_turnover", "service_level_target",
    )


def eoq_sensitivity(
    po: DataFrame,
    products: DataFrame,
    low: float = 0.5,
    high: float = 2.0,
    n_points: int = 50,
    ordering_cost: float = 150.0,
    holding_cost_rate: float = 0.25,
) -> DataFrame:
    """Order quantity and costs for every product across ``n_points``
    demand multipliers from ``low`` to ``high`` (ends included).

    Base demand is the product's all-time ordered quantity, deliberately
    not annualised.  Nothing is rounded.
    """
    if n_points < 1:
        raise ValueError("n_points must be at least 1")
    K, h = float(ordering_cost), float(holding_cost_rate)
    base = po.groupBy("product_id").agg(F.sum("quantity").alias("_base"))
    rows = products.select("product_id", "unit_cost").join(base, "product_id", "left")
    step = F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("_i")
    grid = rows.select("product_id", "unit_cost", "_base", step)
    if n_points == 1:
        mult = F.lit(float(low))
    else:
        mult = F.lit(float(low)) + F.lit(float(high - low)) * F.col("_i") / F.lit(float(n_points - 1))
    c = F.coalesce(F.col("unit_cost"), F.lit(0.0))
    grid = grid.withColumn("demand_multiplier", mult).withColumn(
        "annual_demand", F.coalesce(F.col("_base"), F.lit(0)).cast("double") * F.col("demand_multiplier")
    )
    D = F.col("annual_demand")
    grid = grid.withColumn("eoq", F.when((D > 0) & (c > 0), F.sqrt(2 * D * K / (c * h))).otherwise(F.lit(0.0)))
    pos = F.col("eoq") > 0
    grid = grid.withColumns(
        {
            "annual_holding_cost": F.when(pos, F.col("eoq") / 2 * c * h).otherwise(F.lit(0.0)),
            "annual_ordering_cost": F.when(pos, D / F.col("eoq") * K).otherwise(F.lit(0.0)),
        }
    )
    return grid.select(
        "product_id", "demand_multiplier", "annual_demand", "eoq", "annual_holding_cost", "annual_ordering_cost",
        (F.col("annual_holding_cost") + F.col("annual_ordering_cost")).alias("total_cost"),
    )


def inventory_abc_summary(policy: DataFrame) -> DataFrame:
    """Products, average eoq and annual cost per ABC class (A, B, C)."""
    spark = policy.sparkSession
    classes = spark.createDataFrame([(c,) for c in CLASSES], "abc_class string")
    per = policy.where(F.col("abc_class").isin(list(CLASSES))).groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.avg("eoq").alias("_eoq"),
        F.sum(F.rint(F.col("total_annual_cost") * 100).cast("long")).alias("_cents"),
    )
    # Costs carry cents and are added as whole cents, so shares are exact ratios.
    cents = F.coalesce(F.col("_cents"), F.lit(0))
    grand = F.sum(cents).over(Window.partitionBy())
    return classes.join(per, "abc_class", "left").select(
        "abc_class",
        F.coalesce(F.col("product_count"), F.lit(0)).cast("long").alias("product_count"),
        round_half_even(F.coalesce(F.col("_eoq"), F.lit(0.0)), 2).alias("avg_eoq"),
        round_half_even(cents / F.lit(100.0), 2).alias("total_cost"),
        round_half_even(F.when(grand != 0, cents * 100 / grand).otherwise(F.lit(0.0)), 2).alias("cost_share_pct"),
    )


# DuckDB SQL stating each result over the stored tables; the tests compare with it.

DEMAND_STATS_SQL = """
SELECT product_id, avg(q) AS avg_daily_demand, coalesce(stddev_samp(q), 0e0) AS demand_std_daily,
       count(*) AS total_po_count, round_even(avg(q) * 365, 0) AS annual_demand
FROM (SELECT product_id, order_date, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS q
      FROM purchase_orders GROUP BY ALL) d
GROUP BY product_id
"""

INVENTORY_POLICY_SQL = f"""
WITH s AS ({DEMAND_STATS_SQL}),
b AS (SELECT p.product_id, p.category, p.unit_cost, p.abc_class,
             coalesce(s.avg_daily_demand, 0e0) AS avg_daily_demand, coalesce(s.demand_std_daily, 0e0) AS demand_std_daily,
             coalesce(s.total_po_count, 0) AS total_po_count, coalesce(s.annual_demand, 0e0) AS annual_demand,
             coalesce(p.unit_cost, 0e0) AS c
      FROM products p LEFT JOIN s ON s.product_id = p.product_id),
e AS (SELECT *, CAST(CASE WHEN annual_demand > 0 AND c > 0
                          THEN round_even(sqrt(2 * annual_demand * 150e0 / (c * 0.25e0)), 0) ELSE 0 END AS BIGINT) AS eoq,
             CAST(round_even({1.6448536269514722!r}e0 * demand_std_daily * sqrt(14e0), 0) AS BIGINT) AS safety_stock FROM b),
r AS (SELECT *, CAST(round_even(avg_daily_demand * 14e0 + safety_stock, 0) AS BIGINT) AS reorder_point FROM e),
k AS (SELECT *, reorder_point + eoq AS max_stock,
             round_even(eoq / 2 * c * 0.25e0 * 100, 0) / 100 AS annual_holding_cost,
             round_even(annual_demand / greatest(eoq, 1) * 150e0 * 100, 0) / 100 AS annual_ordering_cost FROM r)
SELECT product_id, category, unit_cost, abc_class, avg_daily_demand, demand_std_daily, total_po_count, annual_demand,
       eoq, safety_stock, reorder_point, max_stock, annual_holding_cost, annual_ordering_cost,
       round_even((annual_holding_cost + annual_ordering_cost) * 100, 0) / 100 AS total_annual_cost,
       CASE WHEN avg_daily_demand > 0 THEN round_even(reorder_point / avg_daily_demand * 10, 0) / 10 ELSE 0e0 END AS days_of_supply,
       CASE WHEN eoq > 0 THEN round_even(annual_demand / (eoq / 2) * 100, 0) / 100 ELSE 0e0 END AS inventory_turnover
FROM k
"""

INVENTORY_EOQ_SQL = f"SELECT product_id, annual_demand, unit_cost, eoq FROM ({INVENTORY_POLICY_SQL}) p"
INVENTORY_SAFETY_STOCK_SQL = f"SELECT product_id, demand_std_daily, safety_stock FROM ({INVENTORY_POLICY_SQL}) p"
INVENTORY_REORDER_POINT_SQL = f"SELECT product_id, reorder_point, max_stock FROM ({INVENTORY_POLICY_SQL}) p"
INVENTORY_COSTS_SQL = (
    f"SELECT product_id, annual_holding_cost, annual_ordering_cost, total_annual_cost FROM ({INVENTORY_POLICY_SQL}) p"
)
INVENTORY_TURNOVER_SQL = f"SELECT product_id, days_of_supply, inventory_turnover FROM ({INVENTORY_POLICY_SQL}) p"

INVENTORY_ABC_SQL = f"""
WITH s AS ({DEMAND_STATS_SQL}),
a AS (SELECT p.product_id, coalesce(s.annual_demand, 0e0) * coalesce(p.unit_cost, 0e0) AS annual_spend
      FROM products p LEFT JOIN s ON s.product_id = p.product_id),
c AS (SELECT product_id, annual_spend,
             sum(annual_spend) OVER (ORDER BY annual_spend DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / nullif(sum(annual_spend) OVER (), 0) AS cumulative_pct FROM a)
SELECT product_id, annual_spend, cumulative_pct,
       CASE WHEN cumulative_pct IS NULL THEN 'C' WHEN cumulative_pct <= 0.8e0 THEN 'A'
            WHEN cumulative_pct <= 0.95e0 THEN 'B' ELSE 'C' END AS abc_class
FROM c
"""

INVENTORY_SUMMARY_SQL = f"""
SELECT count(*) AS total_skus, count(*) FILTER (WHERE abc_class = 'A') AS abc_a_count,
       count(*) FILTER (WHERE abc_class = 'B') AS abc_b_count, count(*) FILTER (WHERE abc_class = 'C') AS abc_c_count,
       round_even(avg(eoq) * 10, 0) / 10 AS avg_eoq, round_even(avg(safety_stock) * 10, 0) / 10 AS avg_safety_stock,
       round_even(sum(CAST(round_even(days_of_supply * 10, 0) AS BIGINT)) / (count(days_of_supply) * 10) * 10, 0) / 10
         AS avg_days_of_supply,
       round_even(sum(CAST(round_even(total_annual_cost * 100, 0) AS BIGINT)) / 100 * 100, 0) / 100 AS total_annual_inv_cost_usd,
       round_even(sum(CAST(round_even(inventory_turnover * 100, 0) AS BIGINT)) / (count(inventory_turnover) * 100) * 100, 0) / 100
         AS avg_inventory_turnover,
       0.95e0 AS service_level_target
FROM ({INVENTORY_POLICY_SQL}) p
"""

EOQ_SENSITIVITY_SQL = """
WITH b AS (SELECT p.product_id, coalesce(p.unit_cost, 0e0) AS c, CAST(coalesce(q.base, 0) AS DOUBLE) AS base
           FROM products p LEFT JOIN (SELECT product_id, sum(quantity) AS base FROM purchase_orders GROUP BY ALL) q
             ON q.product_id = p.product_id),
g AS (SELECT product_id, c, 0.5e0 + 1.5e0 * i / 49e0 AS demand_multiplier, base * (0.5e0 + 1.5e0 * i / 49e0) AS annual_demand
      FROM b, range(0, 50) t(i)),
e AS (SELECT *, CASE WHEN annual_demand > 0 AND c > 0 THEN sqrt(2 * annual_demand * 150e0 / (c * 0.25e0)) ELSE 0e0 END AS eoq FROM g),
k AS (SELECT product_id, demand_multiplier, annual_demand, eoq,
             CASE WHEN eoq > 0 THEN eoq / 2 * c * 0.25e0 ELSE 0e0 END AS annual_holding_cost,
             CASE WHEN eoq > 0 THEN annual_demand / eoq * 150e0 ELSE 0e0 END AS annual_ordering_cost FROM e)
SELECT *, annual_holding_cost + annual_ordering_cost AS total_cost FROM k
"""

INVENTORY_ABC_SUMMARY_SQL = f"""
WITH p AS ({INVENTORY_POLICY_SQL}),
g AS (SELECT abc_class, count(*) AS n, avg(eoq) AS e, sum(CAST(round_even(total_annual_cost * 100, 0) AS BIGINT)) AS cents
      FROM p WHERE abc_class IN ('A', 'B', 'C') GROUP BY ALL),
t AS (SELECT sum(cents) AS total FROM g)
SELECT c.abc_class, coalesce(g.n, 0) AS product_count, round_even(coalesce(g.e, 0e0) * 100, 0) / 100 AS avg_eoq,
       round_even(coalesce(g.cents, 0) / 100 * 100, 0) / 100 AS total_cost,
       round_even(CASE WHEN coalesce(t.total, 0) <> 0 THEN coalesce(g.cents, 0) * 100 / t.total ELSE 0e0 END * 100, 0) / 100
         AS cost_share_pct
FROM (VALUES ('A'), ('B'), ('C')) c(abc_class) LEFT JOIN g ON g.abc_class = c.abc_class, t
"""
