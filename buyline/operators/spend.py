"""Spend analysis: Pareto classes, maverick buying, concentration, trends.

"Spend" is the sum of total_amount over orders of every status, repeats
included; callers that want only received orders filter first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyline.functions.columns import period_label, round_half_even
from buyline.functions.ordering import ordered_running_sum, top_keys
from buyline.functions.quantiles import exact_percentiles
from buyline.functions.skew import join_lookup

OFF_CONTRACT = "Off-contract vendor-category pair"
EMERGENCY = "Emergency / unplanned purchase"
MAVERICK_COLUMNS = ("po_id", "vendor_id", "category", "unit_price", "total_amount", "is_emergency")


def price_premium_reason(threshold: float) -> str:
    """The maverick reason text for a price premium threshold."""
    return f"Price >{round(threshold * 100)}% above contracted rate"


def spend_by(po: DataFrame, by: str) -> DataFrame:
    """Spend per non-null key, 0 when all of a key's amounts are null."""
    return (
        po.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_spend"))
    )


def spend_pareto(po: DataFrame, by: str = "vendor_id", threshold: float = 0.80) -> DataFrame:
    """Rank keys by spend and class them A, B or C by cumulative share.

    A while the cumulative share (including the row itself) is at most
    ``threshold``, B up to ``threshold + 0.15``, C beyond; ties in spend
    are ordered by key.  The running share is computed over range
    partitions, so the key count may be large.
    """
    b_limit = round(threshold + 0.15, 12)
    ranked = ordered_running_sum(
        spend_by(po, by), [F.col("total_spend").desc(), F.col(by).asc()], "total_spend", "rank", "_cum", "_total",
        narrow=True,
    )
    cum = F.try_divide(F.col("_cum"), F.col("_total"))
    return ranked.select(
        F.col("rank").cast("int"),
        by,
        "total_spend",
        F.try_divide(F.col("total_spend"), F.col("_total")).alias("spend_pct"),
        cum.alias("cumulative_pct"),
        F.when(cum <= threshold, "A").when(cum <= b_limit, "B").otherwise("C").alias("pareto_class"),
    )


def _contract_keys(po: DataFrame) -> DataFrame:
    return po.withColumns(
        {
            "_vk": F.coalesce(F.col("vendor_id"), F.lit("UNKNOWN")),
            "_ck": F.coalesce(F.col("category"), F.lit("UNKNOWN")),
        }
    )


def _covered_pairs(contracts: DataFrame) -> DataFrame:
    return contracts.select(F.col("vendor_id").alias("_vk"), F.col("category").alias("_ck")).distinct()


def _lowest_positive_price(contracts: DataFrame) -> DataFrame:
    return (
        contracts.where(F.col("contracted_price_per_unit") > 0)
        .groupBy("vendor_id")
        .agg(F.min("contracted_price_per_unit").alias("_lowest_price"))
    )


def vendor_pareto_by_category(po: DataFrame, threshold: float = 0.80) -> DataFrame:
    """Rank vendors by spend within each category and class them as in ``spend_pareto``.

    Orders are summed per vendor and category first, so a category's window
    holds one row per vendor.  A category without spend is all C.
    """
    pairs = (
        po.where(F.col("vendor_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("category", "vendor_id")
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_spend"))
    )
    ordered = Window.partitionBy("category").orderBy(F.col("total_spend").desc(), "vendor_id")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("total_spend").over(Window.partitionBy("category"))
    share = F.try_divide(F.sum("total_spend").over(upto), total)
    return pairs.select(
        "category",
        F.row_number().over(ordered).alias("rank"),
        "vendor_id",
        "total_spend",
        F.try_divide("total_spend", total).alias("spend_pct"),
        share.alias("cumulative_pct"),
        F.when(share <= threshold, "A").when(share <= round(threshold + 0.15, 12), "B").otherwise("C").alias("pareto_class"),
    )


def _any_rows(df: DataFrame):
    return df.select((F.count(F.lit(1)) > 0).alias("any")).scalar()


def maverick_off_contract(po: DataFrame, contracts: DataFrame) -> DataFrame:
    """Orders whose (vendor, category) pair no contract covers.

    Null keys on the order become 'UNKNOWN'.  Contract dates and status
    are ignored.  With no contracts at all the rule is off.
    """
    flagged = (
        join_lookup(_contract_keys(po), _covered_pairs(contracts), ["_vk", "_ck"], "po_id", "left_anti")
        .where(_any_rows(contracts))
    )
    return flagged.select(*MAVERICK_COLUMNS, F.lit(OFF_CONTRACT).alias("maverick_reason"))


def maverick_price_premium(
    po: DataFrame, contracts: DataFrame, threshold: float = 0.15
) -> DataFrame:
    """Orders priced more than ``threshold`` above the vendor's lowest
    positive contracted price (which is exceeding any of its prices)."""
    lowest = _lowest_positive_price(contracts)
    premium = (F.col("unit_price") - F.col("_lowest_price")) / F.col("_lowest_price")
    return (
        join_lookup(po, lowest, ["vendor_id"], "po_id", "inner")
        .where(premium > threshold)
        .select(*MAVERICK_COLUMNS, F.lit(price_premium_reason(threshold)).alias("maverick_reason"))
    )


def flag_maverick(po: DataFrame, contracts: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Every order with maverick_reason: the first rule that applies, else null.

    One pass over the orders and one join, to a row per vendor that holds its
    contracted categories and lowest price.
    """
    terms = contracts.groupBy(F.col("vendor_id").alias("_vk")).agg(
        F.collect_set("category").alias("_categories"),
        F.min(F.when(F.col("contracted_price_per_unit") > 0, F.col("contracted_price_per_unit"))).alias("_lowest_price"),
    )
    covered = F.coalesce(F.array_contains("_categories", F.col("_ck")), F.lit(False))
    has_contracts = _any_rows(contracts)
    premium = (F.col("unit_price") - F.col("_lowest_price")) / F.col("_lowest_price")
    reason = (
        F.when(has_contracts & ~covered, F.lit(OFF_CONTRACT))
        .when(F.col("vendor_id").isNotNull() & (premium > threshold), F.lit(price_premium_reason(threshold)))
        .when(F.col("is_emergency"), F.lit(EMERGENCY))
    )
    return (
        join_lookup(_contract_keys(po), terms, ["_vk"], "po_id")
        .withColumn("maverick_reason", reason)
        .drop("_vk", "_ck", "_categories", "_lowest_price")
    )


def maverick_spend(po: DataFrame, contracts: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Orders that bypass contracts or are emergency buys, with the reason."""
    return (
        flag_maverick(po.select(*MAVERICK_COLUMNS), contracts, threshold)
        .where(F.col("maverick_reason").isNotNull())
        .select(*MAVERICK_COLUMNS, "maverick_reason")
    )


def category_period_spend(po: DataFrame, period: str = "quarter") -> DataFrame:
    """Spend per category and period, zero-filled over the observed periods.

    The category-by-period matrix is built with ``pivot`` (period labels
    are discovered once, bounded by the calendar) and turned back into
    long rows, so every category gets a row for every observed period.
    """
    cells = (
        po.where(F.col("category").isNotNull())
        .withColumn("period", period_label("order_date", period))
        .groupBy("category", "period")
        .agg(F.sum("total_amount").alias("spend"))
    )
    wide = cells.groupBy("category").pivot("period").agg(F.first("spend"))
    labels = [c for c in wide.columns if c != "category"]
    if not labels:
        return cells.select(
            "category", "period", F.col("spend").cast("double"), F.col("spend").alias("category_total")
        )
    long = wide.unpivot(["category"], labels, "period", "spend").withColumn(
        "spend", F.coalesce(F.col("spend"), F.lit(0.0))
    )
    totals = cells.groupBy("category").agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("category_total")
    )
    return long.join(totals, "category").select("category", "period", "spend", "category_total")


def hhi_of(spend: str = "total_spend"):
    """Aggregate: Σ (s / Σ s)² over per-key spend s, written as Σ s² / (Σ s)²
    so one pass over the per-key rows suffices.  Null when total spend is 0."""
    return F.try_divide(F.sum(F.col(spend) * F.col(spend)), F.pow(F.sum(spend), 2))


def hhi_band(hhi):
    """Concentration band of a Herfindahl index: high above 0.25, moderate above 0.15, else low."""
    return F.when(hhi > 0.25, "high").when(hhi > 0.15, "moderate").when(hhi.isNotNull(), "low")


def spend_hhi(po: DataFrame, by: str = "vendor_id") -> DataFrame:
    """Herfindahl index of spend across keys and its concentration band."""
    hhi = spend_by(po, by).agg(hhi_of().alias("hhi"))
    return hhi.select(F.col("hhi").cast("double"), hhi_band(F.col("hhi")).alias("band"))


def category_median_price(po: DataFrame, keys: tuple[str, ...] = ("category",)) -> DataFrame:
    """Exact median unit_price per category (and any extra keys)."""
    return exact_percentiles(po, list(keys), "unit_price", [0.5], ["median_price"]).drop("n")


def price_variance(po: DataFrame) -> DataFrame:
    """Each vendor's average price in a category against the category median.

    The median is that of all the category's orders, those without a vendor included.
    """
    rows = po.where(F.col("vendor_id").isNotNull() & F.col("category").isNotNull())
    bench = category_median_price(po).withColumnRenamed("median_price", "benchmark_price")
    agg = rows.groupBy("vendor_id", "category").agg(
        F.avg("unit_price").alias("avg_price"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_spend"),
        F.count(F.lit(1)).alias("po_count"),
    )
    out = agg.join(bench, "category", "left")
    variance = F.try_divide(F.col("avg_price") - F.col("benchmark_price"), F.col("benchmark_price")) * 100
    return out.select(
        "vendor_id", "category", "avg_price", "total_spend", "po_count", "benchmark_price",
        variance.alias("price_variance_pct"),
    )


def spend_trend(po: DataFrame, period: str = "month") -> DataFrame:
    """Spend per period with the percent change from the previous period
    that had orders.  The window runs over one row per period."""
    per = po.groupBy(period_label("order_date", period).alias("period")).agg(
        F.sum("total_amount").alias("total_spend")
    )
    prev = F.lag("total_spend").over(Window.orderBy("period"))
    return per.select(
        "period",
        "total_spend",
        (F.try_divide(F.col("total_spend") - prev, prev) * 100).alias("pct_change"),
    )


def spend_summary(po: DataFrame, contracts: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Headline spend figures over all order rows, in one row.

    total and average spend, order count, distinct vendors, maverick spend
    and its share, and the vendor Herfindahl index.  A ratio with a zero
    divisor is 0.
    """
    flagged = flag_maverick(po.select(*MAVERICK_COLUMNS), contracts, threshold)
    per_vendor = flagged.groupBy("vendor_id").agg(
        F.sum("total_amount").alias("_spend"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(F.col("maverick_reason").isNotNull(), F.col("total_amount"))).alias("_mav"),
    ).withColumn("_known", F.when(F.col("vendor_id").isNotNull(), F.coalesce("_spend", F.lit(0.0))))
    base = per_vendor.agg(
        F.sum("_spend").alias("_total"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("total_po_count"),
        F.count("vendor_id").alias("active_vendors"),
        F.sum("_mav").alias("_mav"),
        hhi_of("_known").alias("_hhi"),
    )
    total = F.coalesce(F.col("_total"), F.lit(0.0))
    mav = F.coalesce(F.col("_mav"), F.lit(0.0))
    return base.select(
        round_half_even(total, 2).alias("total_spend_usd"),
        F.col("total_po_count").cast("long"),
        F.col("active_vendors").cast("long"),
        round_half_even(F.coalesce(F.try_divide(total, F.col("total_po_count")), F.lit(0.0)), 2).alias("avg_po_value_usd"),
        round_half_even(mav, 2).alias("maverick_spend_usd"),
        round_half_even(F.when(total != 0, mav / total * 100).otherwise(F.lit(0.0)), 2).alias("maverick_spend_pct"),
        round_half_even(F.coalesce("_hhi", F.lit(0.0)), 4).alias("spend_hhi"),
    )


def spend_hierarchy(po: DataFrame) -> DataFrame:
    """Spend at every level of category → vendor with each node's share of
    its parent.  Level totals come from one ``rollup``; parents are joined
    back from the (small) level-0 and level-1 rows."""
    rows = po.where(F.col("category").isNotNull() & F.col("vendor_id").isNotNull())
    pairs = rows.groupBy("category", "vendor_id").agg(F.sum("total_amount").alias("total_amount"))
    nodes = pairs.rollup("category", "vendor_id").agg(
        F.sum("total_amount").alias("total_spend"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 3, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    nodes = nodes.withColumn("level", level.cast("int"))
    whole = nodes.where(F.col("level") == 0).select(F.col("total_spend").alias("_whole"))
    grand = whole.scalar()
    cats = nodes.where(F.col("level") == 1).select("category", F.col("total_spend").alias("_cat"))
    out = nodes.join(cats, "category", "left")
    share = (
        F.when(F.col("level") == 0, F.lit(1.0))
        .when(F.col("level") == 1, F.try_divide(F.col("total_spend"), grand))
        .otherwise(F.try_divide(F.col("total_spend"), F.col("_cat")))
    )
    return out.select(
        "level",
        F.when(F.col("level") >= 1, F.col("category")).alias("category"),
        F.when(F.col("level") == 2, F.col("vendor_id")).alias("vendor_id"),
        "total_spend",
        share.alias("share_of_parent"),
    )


def top_category_trend(po: DataFrame, n: int = 6) -> DataFrame:
    """Monthly spend of the ``n`` categories with the most spend."""
    rows = po.where(F.col("category").isNotNull())
    top = top_keys(spend_by(rows, "category"), "category", "total_spend", n)
    return (
        rows.join(top, "category", "left_semi")
        .groupBy(period_label("order_date", "month").alias("month"), "category")
        .agg(F.sum("total_amount").alias("total_amount"))
    )


def spend_change_drivers(po: DataFrame) -> DataFrame:
    """Each category's change in spend from one calendar quarter to the next, by its cause.

    A product bought in both quarters changes spend by its mean price and by its volume;
    one whose units do not add up to more than 0 in either belongs to a change of range.  The first
    quarter of the table has none before it and is left out.  Every row counts as half
    of two comparisons, so no quarter is joined to another.
    """
    quarter = F.trunc("order_date", "quarter")
    first, last = (po.select(F.trunc(f("order_date"), "quarter")).scalar() for f in (F.min, F.max))
    units, amount = (F.coalesce(F.sum(c), F.lit(0)) for c in ("quantity", "total_amount"))
    bought = (
        po.where(F.col("category").isNotNull())
        .groupBy("category", "product_id", quarter.alias("_q"))
        .agg(units.alias("_units"), amount.alias("_amount"))
    )
    sides = F.array(
        F.struct(F.col("_q").alias("_quarter"), F.lit(1).alias("_side")),
        F.struct(F.add_months("_q", 3).alias("_quarter"), F.lit(0).alias("_side")),
    )
    compared = bought.select("category", "product_id", "_units", "_amount", F.inline(sides))
    compared = compared.where((F.col("_quarter") > first) & (F.col("_quarter") <= last))

    def of(side: int, column: str):
        return F.sum(F.when(F.col("_side") == side, F.col(column)).otherwise(0))

    products = compared.groupBy("category", "product_id", "_quarter").agg(
        of(0, "_units").alias("q0"), of(1, "_units").alias("q1"), of(0, "_amount").alias("s0"), of(1, "_amount").alias("s1")
    )
    q0, q1, s0, s1 = (F.col(c) for c in ("q0", "q1", "s0", "s1"))
    both = (q0 > 0) & (q1 > 0)
    effects = {
        "previous_spend": s0,
        "spend": s1,
        "price_effect": F.when(both, (s1 / q1 - s0 / q0) * q1).otherwise(0.0),
        "volume_effect": F.when(both, (q1 - q0) * s0 / q0).otherwise(0.0),
        "range_effect": F.when(both, 0.0).otherwise(s1 - s0),
    }
    return (
        products.groupBy("category", "_quarter")
        .agg(*(round_half_even(F.sum(value)).alias(name) for name, value in effects.items()))
        .select("category", F.concat(F.year("_quarter"), F.lit("Q"), F.quarter("_quarter")).alias("quarter"), *effects)
    )


def approx_category_median_price(po: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median unit price per category.

    ``percentile_approx`` keeps a bounded summary per group, so a category
    of any size is summarised in fixed memory; the rank error is at most
    n / accuracy.
    """
    rows = po.where(F.col("category").isNotNull() & F.col("unit_price").isNotNull())
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("unit_price", 0.5, accuracy).alias("approx_median"),
    )


def approx_category_vendor_count(po: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vendors per category (HyperLogLog++)."""
    rows = po.where(F.col("category").isNotNull())
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.approx_count_distinct("vendor_id", rsd).cast("double").alias("approx_vendors"),
    )


# DuckDB SQL stating each result over the stored tables; the tests compare with it.

MAVERICK_FLAGS_SQL = """
SELECT p.*,
  CASE
    WHEN EXISTS (SELECT 1 FROM contracts)
     AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.vendor_id = coalesce(p.vendor_id, 'UNKNOWN')
                                               AND c.category = coalesce(p.category, 'UNKNOWN'))
      THEN 'Off-contract vendor-category pair'
    WHEN EXISTS (SELECT 1 FROM contracts c WHERE c.vendor_id = p.vendor_id AND c.contracted_price_per_unit > 0
                   AND (p.unit_price - c.contracted_price_per_unit) / c.contracted_price_per_unit > 0.15e0)
      THEN 'Price >15% above contracted rate'
    WHEN p.is_emergency THEN 'Emergency / unplanned purchase'
  END AS maverick_reason
FROM purchase_orders p
"""

VENDOR_PARETO_BY_CATEGORY_SQL = """
WITH s AS (SELECT category, vendor_id, coalesce(sum(total_amount), 0e0) AS total_spend FROM purchase_orders
           WHERE vendor_id IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
     r AS (SELECT *, row_number() OVER w AS rank, sum(total_spend) OVER (PARTITION BY category) AS total,
                  sum(total_spend) OVER (PARTITION BY category ORDER BY total_spend DESC, vendor_id
                                         ROWS UNBOUNDED PRECEDING) AS cum
           FROM s WINDOW w AS (PARTITION BY category ORDER BY total_spend DESC, vendor_id))
SELECT category, CAST(rank AS INTEGER) AS rank, vendor_id, total_spend, total_spend / nullif(total, 0) AS spend_pct,
       cum / nullif(total, 0) AS cumulative_pct,
       CASE WHEN cum / nullif(total, 0) <= 0.80e0 THEN 'A' WHEN cum / nullif(total, 0) <= 0.95e0 THEN 'B' ELSE 'C' END AS pareto_class
FROM r
"""

SPEND_PARETO_SQL = """
WITH s AS (SELECT vendor_id, coalesce(sum(total_amount), 0e0) AS total_spend
           FROM purchase_orders WHERE vendor_id IS NOT NULL GROUP BY vendor_id),
p AS (SELECT *, total_spend / nullif(sum(total_spend) OVER (), 0) AS spend_pct FROM s),
c AS (SELECT row_number() OVER w AS rank, vendor_id, total_spend, spend_pct,
             sum(spend_pct) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
      FROM p WINDOW w AS (ORDER BY total_spend DESC, vendor_id))
SELECT CAST(rank AS INTEGER) AS rank, vendor_id, total_spend, spend_pct, cumulative_pct,
       CASE WHEN cumulative_pct <= 0.8e0 THEN 'A' WHEN cumulative_pct <= 0.95e0 THEN 'B' ELSE 'C' END AS pareto_class
FROM c
"""

CATEGORY_PARETO_SQL = SPEND_PARETO_SQL.replace("vendor_id", "category")

MAVERICK_OFF_CONTRACT_SQL = """
SELECT po_id, vendor_id, category, unit_price, total_amount, is_emergency,
       'Off-contract vendor-category pair' AS maverick_reason
FROM purchase_orders p
WHERE EXISTS (SELECT 1 FROM contracts)
  AND NOT EXISTS (SELECT 1 FROM contracts c WHERE c.vendor_id = coalesce(p.vendor_id, 'UNKNOWN')
                                            AND c.category = coalesce(p.category, 'UNKNOWN'))
"""

MAVERICK_PRICE_PREMIUM_SQL = """
SELECT po_id, vendor_id, category, unit_price, total_amount, is_emergency,
       'Price >15% above contracted rate' AS maverick_reason
FROM purchase_orders p
WHERE EXISTS (SELECT 1 FROM contracts c WHERE c.vendor_id = p.vendor_id AND c.contracted_price_per_unit > 0
                AND (p.unit_price - c.contracted_price_per_unit) / c.contracted_price_per_unit > 0.15e0)
"""

MAVERICK_SPEND_SQL = f"""
SELECT po_id, vendor_id, category, unit_price, total_amount, is_emergency, maverick_reason
FROM ({MAVERICK_FLAGS_SQL}) f WHERE maverick_reason IS NOT NULL
"""

CATEGORY_PERIOD_SPEND_SQL = """
WITH r AS (SELECT category, CAST(year(order_date) AS VARCHAR) || 'Q' || CAST(quarter(order_date) AS VARCHAR) AS period,
                  total_amount FROM purchase_orders WHERE category IS NOT NULL),
cells AS (SELECT category, period, sum(total_amount) AS spend FROM r GROUP BY ALL),
tot AS (SELECT category, coalesce(sum(total_amount), 0e0) AS category_total FROM r GROUP BY ALL)
SELECT c.category, p.period, coalesce(x.spend, 0e0) AS spend, t.category_total
FROM (SELECT DISTINCT category FROM r) c CROSS JOIN (SELECT DISTINCT period FROM r) p
LEFT JOIN cells x ON x.category = c.category AND x.period = p.period
JOIN tot t ON t.category = c.category
"""

VENDOR_HHI_SQL = """
WITH s AS (SELECT vendor_id, coalesce(sum(total_amount), 0e0) AS s FROM purchase_orders
           WHERE vendor_id IS NOT NULL GROUP BY ALL)
SELECT sum(pow(s / nullif((SELECT sum(s) FROM s), 0), 2)) AS hhi FROM s
"""

SPEND_HHI_SQL = f"""
SELECT hhi, CASE WHEN hhi > 0.25e0 THEN 'high' WHEN hhi > 0.15e0 THEN 'moderate' WHEN hhi IS NOT NULL THEN 'low' END AS band
FROM ({VENDOR_HHI_SQL}) h
"""

PRICE_VARIANCE_SQL = """
WITH r AS (SELECT * FROM purchase_orders WHERE vendor_id IS NOT NULL AND category IS NOT NULL),
b AS (SELECT category, quantile_cont(unit_price, 0.5) AS benchmark_price FROM purchase_orders GROUP BY ALL),
a AS (SELECT vendor_id, category, avg(unit_price) AS avg_price, coalesce(sum(total_amount), 0e0) AS total_spend,
             count(*) AS po_count FROM r GROUP BY ALL)
SELECT a.vendor_id, a.category, avg_price, total_spend, po_count, benchmark_price,
       (avg_price - benchmark_price) / nullif(benchmark_price, 0) * 100 AS price_variance_pct
FROM a LEFT JOIN b USING (category)
"""

SPEND_TREND_SQL = """
WITH m AS (SELECT strftime(order_date, '%Y-%m') AS period, sum(total_amount) AS total_spend
           FROM purchase_orders GROUP BY ALL),
l AS (SELECT *, lag(total_spend) OVER (ORDER BY period) AS prev FROM m)
SELECT period, total_spend, (total_spend - prev) / nullif(prev, 0) * 100 AS pct_change FROM l
"""

SPEND_SUMMARY_SQL = f"""
WITH f AS ({MAVERICK_FLAGS_SQL}),
t AS (SELECT coalesce(sum(total_amount), 0e0) AS total, count(*) AS n, count(DISTINCT vendor_id) AS v,
             coalesce(sum(CASE WHEN maverick_reason IS NOT NULL THEN total_amount END), 0e0) AS mav FROM f)
SELECT round_even(total * 100, 0) / 100 AS total_spend_usd, n AS total_po_count, v AS active_vendors,
       round_even(CASE WHEN n > 0 THEN total / n ELSE 0e0 END * 100, 0) / 100 AS avg_po_value_usd,
       round_even(mav * 100, 0) / 100 AS maverick_spend_usd,
       round_even(CASE WHEN total <> 0 THEN mav / total * 100 ELSE 0e0 END * 100, 0) / 100 AS maverick_spend_pct,
       round_even(coalesce(({VENDOR_HHI_SQL}), 0e0) * 10000, 0) / 10000 AS spend_hhi
FROM t
"""

SPEND_HIERARCHY_SQL = """
WITH r AS (SELECT * FROM purchase_orders WHERE category IS NOT NULL AND vendor_id IS NOT NULL),
w AS (SELECT sum(total_amount) AS s FROM r),
c AS (SELECT category, sum(total_amount) AS s FROM r GROUP BY ALL),
v AS (SELECT category, vendor_id, sum(total_amount) AS s FROM r GROUP BY ALL)
SELECT 0 AS level, NULL::VARCHAR AS category, NULL::VARCHAR AS vendor_id, s AS total_spend, 1e0 AS share_of_parent FROM w
UNION ALL
SELECT 1, category, NULL, c.s, c.s / nullif(w.s, 0) FROM c, w
UNION ALL
SELECT 2, v.category, v.vendor_id, v.s, v.s / nullif(c.s, 0) FROM v JOIN c USING (category)
"""

TOP_CATEGORY_TREND_SQL = """
WITH r AS (SELECT * FROM purchase_orders WHERE category IS NOT NULL),
top AS (SELECT category FROM r GROUP BY category
        ORDER BY coalesce(sum(total_amount), 0e0) DESC, category LIMIT 6)
SELECT strftime(order_date, '%Y-%m') AS month, category, sum(total_amount) AS total_amount
FROM r WHERE category IN (SELECT category FROM top) GROUP BY ALL
"""

SPEND_CHANGE_DRIVERS_SQL = """
WITH b AS (SELECT category, product_id, date_trunc('quarter', order_date) AS q,
                  coalesce(sum(quantity), 0) AS units, coalesce(sum(total_amount), 0e0) AS amount
           FROM purchase_orders WHERE category IS NOT NULL GROUP BY ALL),
p AS (SELECT category, product_id, CAST(q + INTERVAL 3 MONTH AS DATE) AS q, units, amount FROM b),
c AS (SELECT coalesce(b.category, p.category) AS category, coalesce(b.q, p.q) AS q,
             coalesce(p.units, 0) AS q0, coalesce(b.units, 0) AS q1, coalesce(p.amount, 0e0) AS s0, coalesce(b.amount, 0e0) AS s1
      FROM b FULL JOIN p ON b.category = p.category AND b.product_id = p.product_id AND b.q = p.q)
SELECT category, CAST(year(q) AS VARCHAR) || 'Q' || CAST(quarter(q) AS VARCHAR) AS quarter,
       round_even(sum(s0) * 100, 0) / 100 AS previous_spend, round_even(sum(s1) * 100, 0) / 100 AS spend,
       round_even(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN (s1 / q1 - s0 / q0) * q1 ELSE 0 END) * 100, 0) / 100 AS price_effect,
       round_even(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * s0 / q0 ELSE 0 END) * 100, 0) / 100 AS volume_effect,
       round_even(sum(CASE WHEN q0 > 0 AND q1 > 0 THEN 0 ELSE s1 - s0 END) * 100, 0) / 100 AS range_effect
FROM c WHERE q > (SELECT date_trunc('quarter', min(order_date)) FROM purchase_orders)
         AND q <= (SELECT max(order_date) FROM purchase_orders)
GROUP BY category, q
"""

APPROX_CATEGORY_VENDOR_COUNT_SQL = """
SELECT category, count(*) AS order_rows, CAST(count(DISTINCT vendor_id) AS DOUBLE) AS approx_vendors
FROM purchase_orders WHERE category IS NOT NULL GROUP BY category
"""
