"""Procurement KPIs, the scorecard that grades them against targets, and
their change from one order quarter to the next.

Each KPI function returns its ``keys`` plus ``value``; with no keys it is
one row over the whole input.  Passing a period key computes every
period in the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyline.functions.columns import day_diff, fixed_point_mean, period_label, round_half_even
from buyline.functions.quantiles import exact_percentiles
from buyline.operators.inventory import INVENTORY_POLICY_SQL, inventory_policy
from buyline.operators.spend import VENDOR_HHI_SQL, hhi_of

# name, category, unit, target, higher_is_better, description
CATALOG = (
    ("On-Time Delivery Rate", "logistics", "%", 95.0, True, "Share of deliveries recorded as on time"),
    ("Supplier Defect Rate", "vendor", "%", 1.0, False, "Defective units as a share of units inspected"),
    ("Procurement Cycle Time", "logistics", "days", 14.0, False, "Mean days from order to actual delivery"),
    ("Cost Savings %", "spend", "%", 5.0, True, "Mean price advantage against the category median price"),
    ("Inventory Turnover", "inventory", "×", 12.0, True, "Mean annual inventory turnover per product"),
    ("Fill Rate", "logistics", "%", 98.0, True, "Share of deliveries that delivered the ordered quantity"),
    ("Maverick Spend %", "spend", "%", 5.0, False, "Emergency purchase spend as a share of all spend"),
    ("Vendor Concentration (HHI)", "vendor", "", 0.10, False, "Herfindahl index of spend across vendors"),
    ("Contract Coverage %", "spend", "%", 85.0, True, "Share of spend with vendors holding a contract"),
)


def _value(df: DataFrame, keys: Sequence[str], expr) -> DataFrame:
    """Aggregate ``expr`` per keys; 0 when the input has no rows."""
    if keys:
        return df.groupBy(*keys).agg(F.coalesce(expr, F.lit(0.0)).cast("double").alias("value"))
    return df.agg(F.coalesce(expr, F.lit(0.0)).cast("double").alias("value"))


def kpi_otd_rate(deliveries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """On-time delivery rate: 100 × share of deliveries recorded on time (target 95, higher is better)."""
    return _value(deliveries, keys, 100 * F.avg(F.col("on_time").cast("int")))


def kpi_supplier_defect_rate(inspections: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Supplier defect rate: 100 × defects / max(units inspected, 1) (target 1, lower is better)."""
    defects = F.coalesce(F.sum("defects_found"), F.lit(0))
    inspected = F.coalesce(F.sum("quantity_inspected"), F.lit(0))
    return _value(inspections, keys, 100 * defects / F.greatest(inspected, F.lit(1)))


def delivery_kpis(
    deliveries: DataFrame, po: DataFrame, inspections: DataFrame | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """The KPIs of deliveries from one join with their orders: a column for each.

    Where an order came in several versions, a delivery counts once for each distinct
    order date in the cycle time and for each distinct quantity in the fill rate.

    ``keys`` are columns of ``po``, such as the order's period.  A delivery then belongs to
    every key that its order has, one without an order to none.  ``inspections`` adds the
    defect rate; an inspection belongs to the keys of its delivery.
    """
    by_date = Window.partitionBy("po_id").orderBy(*keys, "order_date", "quantity")
    by_quantity = Window.partitionBy("po_id").orderBy(*keys, "quantity", "order_date")

    def new(order, *columns: str):
        """Is it the order's first row with these values?"""
        values = F.struct(F.lit(0).alias("_"), *columns)
        return ~F.lag(values).over(order).eqNullSafe(values)

    orders = po.select("po_id", *keys, "order_date", "quantity").withColumns({
        "_new": new(by_date, *keys), "_new_date": new(by_date, *keys, "order_date"), "_new_quantity": new(by_quantity, *keys, "quantity"),
    })
    rows = deliveries.join(orders.where("_new_date or _new_quantity"), "po_id", "inner" if keys else "left")

    def first(flag: str):  # a delivery without an order counts too
        return F.coalesce(flag, F.lit(True))

    filled = F.when(F.col("quantity_delivered") >= F.col("quantity"), 1).otherwise(0)
    rows = rows.withColumns({
        "_on_time": F.when(first("_new"), F.col("on_time").cast("int")),
        "_days": F.when(F.col("_new_date"), day_diff("actual_date", "order_date")),
        "_filled": F.when(first("_new_quantity"), filled),
    })
    aggregates = {
        "On-Time Delivery Rate": 100 * F.avg("_on_time"),
        "Procurement Cycle Time": F.avg("_days"),
        "Fill Rate": 100 * F.avg("_filled"),
    }
    if inspections is not None:
        found = inspections.groupBy("delivery_id").agg(
            F.sum("defects_found").alias("_defects"), F.sum("quantity_inspected").alias("_inspected")
        )
        # A delivery sent again has the same inspections.  Its copies meet by the id alone, as the join needs them.
        copies = Window.partitionBy("delivery_id").orderBy(*keys, "delivery_id")
        rows = rows.withColumn("_first", new(copies, *keys)).join(found, "delivery_id", "left")
        defects = F.coalesce(F.sum(F.when(F.col("_first"), F.col("_defects"))), F.lit(0))
        inspected = F.coalesce(F.sum(F.when(F.col("_first"), F.col("_inspected"))), F.lit(0))
        aggregates["Supplier Defect Rate"] = 100 * defects / F.greatest(inspected, F.lit(1))
    return rows.groupBy(*keys).agg(*(F.coalesce(a, F.lit(0.0)).alias(n) for n, a in aggregates.items()))


def kpi_procurement_cycle_time(deliveries: DataFrame, po: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Procurement cycle time: mean days from order to actual delivery (target 14, lower is better)."""
    return delivery_kpis(deliveries, po, keys=keys).select(*keys, F.col("Procurement Cycle Time").alias("value"))


def kpi_fill_rate(deliveries: DataFrame, po: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fill rate: 100 × share of delivery rows that delivered at least the ordered quantity; deliveries without an order count as unfilled (target 98, higher is better)."""
    return delivery_kpis(deliveries, po, keys=keys).select(*keys, F.col("Fill Rate").alias("value"))


def kpi_cost_savings_pct(po: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cost savings: 100 × mean relative price advantage against the category median price, per order row, not spend-weighted (target 5, higher is better)."""
    prices = exact_percentiles(po, ["category", *keys], "unit_price", [0.5], ["_median"], "_n", "_prices")
    advantage = F.sum(F.col("_n") - F.col("_prices") / F.col("_median"))
    return _value(prices.where(F.col("_median") != 0), keys, 100 * advantage / F.sum("_n"))


def kpi_inventory_turnover(
    po: DataFrame, products: DataFrame, keys: Sequence[str] = (), policy: DataFrame | None = None
) -> DataFrame:
    """Inventory turnover: mean turnover over all products, zeros included (target 12, higher is better)."""
    if not keys:
        base = policy if policy is not None else inventory_policy(po, products)
        return _value(base, keys, fixed_point_mean("inventory_turnover", 2))
    # Products without orders in a period have turnover 0, so the mean over
    # all products is the sum over products ordered in it / product count.
    # Turnovers carry two decimals and are added as whole hundredths.
    per = inventory_policy(po, products, keys=tuple(keys), all_products=False)
    n_products = products.agg(F.count(F.lit(1))).scalar()
    summed = per.groupBy(*keys).agg(F.sum(F.rint(F.col("inventory_turnover") * 100).cast("long")).alias("_s"))
    vals = summed.select(*keys, F.coalesce(F.try_divide(F.col("_s"), n_products * 100), F.lit(0.0)).alias("value"))
    return vals


def kpi_maverick_spend_pct(po: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Maverick spend: 100 × emergency spend / max(total spend, 1) (target 5, lower is better)."""
    emergency = F.coalesce(F.sum(F.when(F.col("is_emergency"), F.col("total_amount"))), F.lit(0.0))
    total = F.coalesce(F.sum("total_amount"), F.lit(0.0))
    return _value(po, keys, 100 * emergency / F.greatest(total, F.lit(1.0)))


def kpi_vendor_concentration(po: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Vendor concentration: Herfindahl index of spend across vendors (target 0.10, lower is better)."""
    spend = F.when(F.col("vendor_id").isNotNull(), F.coalesce(F.sum("total_amount"), F.lit(0.0)))
    return _value(po.groupBy("vendor_id", *keys).agg(spend.alias("_s")), keys, hhi_of("_s"))


def kpi_contract_coverage(po: DataFrame, contracts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Contract coverage: 100 × spend with vendors holding any contract / max(total spend, 1) (target 85, higher is better)."""
    holders = contracts.select("vendor_id").distinct().withColumn("_held", F.lit(True))
    rows = po.groupBy("vendor_id", *keys).agg(F.sum("total_amount").alias("total_amount")).join(holders, "vendor_id", "left")
    covered = F.coalesce(F.sum(F.when(F.col("_held"), F.col("total_amount"))), F.lit(0.0))
    total = F.coalesce(F.sum("total_amount"), F.lit(0.0))
    return _value(rows, keys, 100 * covered / F.greatest(total, F.lit(1.0)))


def kpi_values(
    po: DataFrame,
    deliveries: DataFrame,
    inspections: DataFrame,
    products: DataFrame,
    contracts: DataFrame,
    keys: Sequence[str] = (),
    policy: DataFrame | None = None,
) -> DataFrame:
    """All nine KPI values as (kpi, *keys, value) rows.

    With ``keys``, columns of ``po``, deliveries and inspections count for those of their order.
    ``policy`` may pass an inventory policy already computed from the same
    orders and products.  The spend KPIs share one table of totals per vendor.
    """
    totals = po.groupBy("vendor_id", "is_emergency", *keys).agg(F.sum("total_amount").alias("total_amount"))
    parts = {
        "Cost Savings %": kpi_cost_savings_pct(po, keys),
        "Inventory Turnover": kpi_inventory_turnover(po, products, keys, policy),
        "Maverick Spend %": kpi_maverick_spend_pct(totals, keys),
        "Vendor Concentration (HHI)": kpi_vendor_concentration(totals, keys),
        "Contract Coverage %": kpi_contract_coverage(totals, contracts, keys),
    }
    if not keys:
        parts["Supplier Defect Rate"] = kpi_supplier_defect_rate(inspections)
    matched = delivery_kpis(deliveries, po, inspections if keys else None, keys)
    out = matched.unpivot([*keys], [c for c in matched.columns if c not in keys], "kpi", "value")
    for name, df in parts.items():
        out = out.unionByName(df.select(F.lit(name).alias("kpi"), *keys, "value"))
    if not keys:
        return out
    # Every KPI gets a value for every period with orders, 0 where its
    # input had no rows in that period.
    frame = po.select(*keys).distinct().select(*keys, F.explode(F.array(*[F.lit(n) for n, *_ in CATALOG])).alias("kpi"))
    return frame.join(out, ["kpi", *keys], "left").select(
        "kpi", *keys, F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
    )


def _catalog(spark):
    return spark.createDataFrame(
        [(n, c, u, float(t), bool(h), d) for n, c, u, t, h, d in CATALOG],
        "kpi string, category string, unit string, target double, higher_is_better boolean, description string",
    )


def kpi_scorecard(
    po: DataFrame,
    deliveries: DataFrame,
    inspections: DataFrame,
    products: DataFrame,
    contracts: DataFrame,
    period: str = "Current",
    policy: DataFrame | None = None,
) -> DataFrame:
    """Nine KPIs with unit, target, achievement, gap to target and status."""
    values = kpi_values(po, deliveries, inspections, products, contracts, policy=policy)
    cat = _catalog(po.sparkSession)
    v = round_half_even(F.col("value"), 4)
    t = F.col("target")
    ach = F.when(t == 0, F.lit(100.0)).otherwise(round_half_even(100 * F.col("value_r") / t, 1))
    gap = F.when(F.col("higher_is_better"), F.col("value_r") - t).otherwise(t - F.col("value_r"))
    a = F.col("achievement_pct")
    status = (
        F.when(F.col("higher_is_better") & (a >= 95), "on_target")
        .when(F.col("higher_is_better") & (a >= 80), "at_risk")
        .when(~F.col("higher_is_better") & (a <= 105), "on_target")
        .when(~F.col("higher_is_better") & (a <= 125), "at_risk")
        .otherwise("off_target")
    )
    out = values.withColumn("value_r", v).join(F.broadcast(cat), "kpi", "inner")
    out = out.withColumn("achievement_pct", ach).withColumn("vs_target", gap).withColumn("status", status)
    return out.select(
        "kpi", "category", F.col("value_r").alias("value"), "unit", "target", "achievement_pct", "vs_target",
        "status", F.lit(None).cast("double").alias("period_change"), F.lit(period).alias("period"), "description",
    )


def kpi_changes(scorecard: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """``kpi_scorecard`` rows with their change since an earlier run.

    ``previous`` holds the earlier (kpi, value) rows.  Without it, or for a
    KPI that it lacks, previous_value and period_change are null.
    """
    if previous is None:
        previous = scorecard.select("kpi", F.lit(None).cast("double").alias("value")).limit(0)
    earlier = previous.select("kpi", round_half_even(F.col("value"), 4).alias("previous_value"))
    return scorecard.drop("period_change").join(earlier, "kpi", "left").withColumn(
        "period_change", round_half_even(F.col("value") - F.col("previous_value"), 4)
    )


def kpi_period_change(
    po: DataFrame,
    deliveries: DataFrame,
    inspections: DataFrame,
    products: DataFrame,
    contracts: DataFrame,
    period: str = "quarter",
) -> DataFrame:
    """Each KPI per order period with its change from the previous period.

    A delivery belongs to the periods of its order, an inspection to the
    periods of its delivery; all periods are computed in one plan.
    """
    p = "period"
    po_p = po.withColumn(p, period_label("order_date", period))
    values = kpi_values(po_p, deliveries, inspections, products, contracts, keys=[p]).withColumn(
        "value", round_half_even(F.col("value"), 4)
    )
    prev = F.lag("value").over(Window.partitionBy("kpi").orderBy(p))
    return values.select("kpi", p, "value", round_half_even(F.col("value") - prev, 4).alias("period_change"))


# DuckDB SQL stating each result over the stored tables; the tests compare with it.

KPI_OTD_RATE_SQL = "SELECT coalesce(100 * avg(CAST(on_time AS INTEGER)), 0e0) AS value FROM deliveries"

KPI_SUPPLIER_DEFECT_RATE_SQL = """
SELECT coalesce(100 * coalesce(sum(defects_found), 0) / greatest(coalesce(sum(quantity_inspected), 0), 1), 0e0) AS value
FROM quality_inspections
"""

KPI_PROCUREMENT_CYCLE_TIME_SQL = """
SELECT coalesce(avg(d.actual_date - o.order_date), 0e0) AS value
FROM deliveries d LEFT JOIN (SELECT DISTINCT po_id, order_date FROM purchase_orders) o ON o.po_id = d.po_id
"""

KPI_COST_SAVINGS_PCT_SQL = """
WITH m AS (SELECT category, quantile_cont(unit_price, 0.5) AS m FROM purchase_orders
           WHERE category IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL)
SELECT coalesce(100 * avg((m.m - p.unit_price) / m.m), 0e0) AS value
FROM purchase_orders p JOIN m ON m.category = p.category WHERE p.unit_price IS NOT NULL AND m.m <> 0
"""

KPI_INVENTORY_TURNOVER_SQL = f"""
SELECT coalesce(sum(CAST(round_even(inventory_turnover * 100, 0) AS BIGINT)) / (count(inventory_turnover) * 100), 0e0) AS value
FROM ({INVENTORY_POLICY_SQL}) p
"""

KPI_FILL_RATE_SQL = """
SELECT coalesce(100 * avg(CASE WHEN d.quantity_delivered >= o.quantity THEN 1 ELSE 0 END), 0e0) AS value
FROM deliveries d LEFT JOIN (SELECT DISTINCT po_id, quantity FROM purchase_orders) o ON o.po_id = d.po_id
"""

KPI_MAVERICK_SPEND_PCT_SQL = """
SELECT coalesce(100 * coalesce(sum(CASE WHEN is_emergency THEN total_amount END), 0e0)
                / greatest(coalesce(sum(total_amount), 0e0), 1e0), 0e0) AS value
FROM purchase_orders
"""

KPI_VENDOR_CONCENTRATION_SQL = f"SELECT coalesce(({VENDOR_HHI_SQL}), 0e0) AS value"

KPI_CONTRACT_COVERAGE_SQL = """
SELECT coalesce(100 * coalesce(sum(CASE WHEN vendor_id IN (SELECT vendor_id FROM contracts) THEN total_amount END), 0e0)
                / greatest(coalesce(sum(total_amount), 0e0), 1e0), 0e0) AS value
FROM purchase_orders
"""

_KPI_SQL = {
    "On-Time Delivery Rate": KPI_OTD_RATE_SQL,
    "Supplier Defect Rate": KPI_SUPPLIER_DEFECT_RATE_SQL,
    "Procurement Cycle Time": KPI_PROCUREMENT_CYCLE_TIME_SQL,
    "Cost Savings %": KPI_COST_SAVINGS_PCT_SQL,
    "Inventory Turnover": KPI_INVENTORY_TURNOVER_SQL,
    "Fill Rate": KPI_FILL_RATE_SQL,
    "Maverick Spend %": KPI_MAVERICK_SPEND_PCT_SQL,
    "Vendor Concentration (HHI)": KPI_VENDOR_CONCENTRATION_SQL,
    "Contract Coverage %": KPI_CONTRACT_COVERAGE_SQL,
}

_CATALOG_VALUES = ", ".join(
    f"('{n}', '{c}', '{u}', {t!r}e0, {str(h).upper()})" for n, c, u, t, h, _ in CATALOG
)

KPI_SCORECARD_SQL = f"""
WITH v AS ({" UNION ALL ".join(f"SELECT '{name}' AS kpi, value FROM ({sql}) x{i}" for i, (name, sql) in enumerate(_KPI_SQL.items()))}),
c AS (SELECT * FROM (VALUES {_CATALOG_VALUES}) t(kpi, category, unit, target, higher)),
r AS (SELECT v.kpi, c.category, round_even(v.value * 10000, 0) / 10000 AS value, c.unit, c.target, c.higher
      FROM v JOIN c ON c.kpi = v.kpi),
a AS (SELECT *, CASE WHEN target = 0 THEN 100e0 ELSE round_even(100 * value / target * 10, 0) / 10 END AS achievement_pct FROM r)
SELECT kpi, category, value, unit, target, achievement_pct,
       CASE WHEN higher THEN value - target ELSE target - value END AS vs_target,
       CASE WHEN higher AND achievement_pct >= 95 THEN 'on_target' WHEN higher AND achievement_pct >= 80 THEN 'at_risk'
            WHEN NOT higher AND achievement_pct <= 105 THEN 'on_target' WHEN NOT higher AND achievement_pct <= 125 THEN 'at_risk'
            ELSE 'off_target' END AS status,
       CAST(NULL AS DOUBLE) AS period_change, 'Current' AS period
FROM a
"""

_QUARTER_SQL = "CAST(year(order_date) AS VARCHAR) || 'Q' || CAST(quarter(order_date) AS VARCHAR)"
_KPI_NAMES_SQL = ", ".join(f"('{n}')" for n, *_ in CATALOG)

KPI_PERIOD_CHANGE_SQL = f"""
WITH po AS (SELECT *, {_QUARTER_SQL} AS period FROM purchase_orders),
dl AS (SELECT d.*, x.period FROM deliveries d JOIN (SELECT DISTINCT po_id, period FROM po) x ON x.po_id = d.po_id),
qi AS (SELECT q.*, x.period FROM quality_inspections q
       JOIN (SELECT DISTINCT delivery_id, period FROM dl) x ON x.delivery_id = q.delivery_id),
otd AS (SELECT period, 100 * avg(CAST(on_time AS INTEGER)) AS v FROM dl GROUP BY period),
defect AS (SELECT period, 100 * coalesce(sum(defects_found), 0) / greatest(coalesce(sum(quantity_inspected), 0), 1) AS v
           FROM qi GROUP BY period),
cycle AS (SELECT d.period, avg(d.actual_date - o.order_date) AS v FROM dl d
          LEFT JOIN (SELECT DISTINCT po_id, period, order_date FROM po) o ON o.po_id = d.po_id AND o.period = d.period
          GROUP BY d.period),
med AS (SELECT category, period, quantile_cont(unit_price, 0.5) AS m FROM po
        WHERE category IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
savings AS (SELECT p.period, 100 * avg((m.m - p.unit_price) / m.m) AS v FROM po p
            JOIN med m ON m.category = p.category AND m.period = p.period
            WHERE p.unit_price IS NOT NULL AND m.m <> 0 GROUP BY p.period),
ds AS (SELECT product_id, period, round_even(avg(q) * 365, 0) AS dem
       FROM (SELECT product_id, period, order_date, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS q FROM po GROUP BY ALL) d
       GROUP BY ALL),
eo AS (SELECT s.period, s.dem,
              CAST(CASE WHEN s.dem > 0 AND coalesce(p.unit_cost, 0e0) > 0
                        THEN round_even(sqrt(2 * s.dem * 150e0 / (coalesce(p.unit_cost, 0e0) * 0.25e0)), 0) ELSE 0 END AS BIGINT) AS eoq
       FROM ds s JOIN products p ON p.product_id = s.product_id),
turnover AS (SELECT period, sum(CASE WHEN eoq > 0 THEN CAST(round_even(dem / (eoq / 2) * 100, 0) AS BIGINT) ELSE 0 END)
                            / ((SELECT count(*) FROM products) * 100) AS v FROM eo GROUP BY period),
fill AS (SELECT d.period, 100 * avg(CASE WHEN d.quantity_delivered >= o.quantity THEN 1 ELSE 0 END) AS v FROM dl d
         LEFT JOIN (SELECT DISTINCT po_id, period, quantity FROM po) o ON o.po_id = d.po_id AND o.period = d.period
         GROUP BY d.period),
mav AS (SELECT period, 100 * coalesce(sum(CASE WHEN is_emergency THEN total_amount END), 0e0)
                       / greatest(coalesce(sum(total_amount), 0e0), 1e0) AS v FROM po GROUP BY period),
vs AS (SELECT vendor_id, period, coalesce(sum(total_amount), 0e0) AS s FROM po WHERE vendor_id IS NOT NULL GROUP BY ALL),
hhi AS (SELECT vs.period, sum(pow(vs.s / nullif(t.t, 0), 2)) AS v FROM vs
        JOIN (SELECT period, sum(s) AS t FROM vs GROUP BY period) t ON t.period = vs.period GROUP BY vs.period),
cov AS (SELECT period, 100 * coalesce(sum(CASE WHEN vendor_id IN (SELECT vendor_id FROM contracts) THEN total_amount END), 0e0)
                       / greatest(coalesce(sum(total_amount), 0e0), 1e0) AS v FROM po GROUP BY period),
vals AS (SELECT 'On-Time Delivery Rate' AS kpi, period, v FROM otd
         UNION ALL SELECT 'Supplier Defect Rate', period, v FROM defect
         UNION ALL SELECT 'Procurement Cycle Time', period, v FROM cycle
         UNION ALL SELECT 'Cost Savings %', period, v FROM savings
         UNION ALL SELECT 'Inventory Turnover', period, v FROM turnover
         UNION ALL SELECT 'Fill Rate', period, v FROM fill
         UNION ALL SELECT 'Maverick Spend %', period, v FROM mav
         UNION ALL SELECT 'Vendor Concentration (HHI)', period, v FROM hhi
         UNION ALL SELECT 'Contract Coverage %', period, v FROM cov),
grid AS (SELECT k.kpi, p.period FROM (SELECT DISTINCT period FROM po) p, (VALUES {_KPI_NAMES_SQL}) k(kpi)),
r AS (SELECT g.kpi, g.period, round_even(coalesce(v.v, 0e0) * 10000, 0) / 10000 AS value
      FROM grid g LEFT JOIN vals v ON v.kpi = g.kpi AND v.period = g.period)
SELECT kpi, period, value,
       round_even((value - lag(value) OVER (PARTITION BY kpi ORDER BY period)) * 10000, 0) / 10000 AS period_change
FROM r
"""
