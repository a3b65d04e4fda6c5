"""Plan shape: no Python outside the forecast fits, approximate
aggregates within their stated error."""

import re

import pytest
from pyspark.sql import functions as F

from buyline.operators import kpis as operators
from buyline.plans import cost, inventory, kpis, quality, spend
from buyline.plans.tables import Tables
from frames import d, frame

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "plan",
    [spend.spend_pareto, spend.maverick_spend, spend.price_variance, cost.vendor_tco,
     cost.cycle_time, inventory.inventory_policy, inventory.inventory_abc, kpis.kpi_scorecard, quality.dq_report],
)
def test_no_python_in_relational_plans(spark, small_dir, plan):
    text = plan_text(plan(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def order_scans(plan: str) -> int:
    return len(re.findall("ReadSchema: .*(?:order_date:|unit_price:|total_amount:)", plan))


def test_spend_summary_reads_orders_once(spark, small_dir):
    assert order_scans(plan_text(spend.spend_summary(spark, small_dir))) == 1


def test_scorecard_shares_order_scans(spark, small_dir):
    scorecard = kpis.kpi_scorecard(spark, small_dir)
    scorecard.collect()  # scans are shared at run time
    assert order_scans(scorecard._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]) == 4


@pytest.mark.parametrize("plan", [cost.cycle_time, kpis.kpi_period_change, kpis.kpi_scorecard])
def test_deliveries_meet_their_orders_once(spark, small_dir, plan):
    """One scan of the deliveries' figures, and one of the orders' keys to join them to."""
    schemas = re.findall("ReadSchema: (.*)", plan_text(plan(spark, small_dir)))
    assert sum("actual_date:" in s for s in schemas) == 1
    assert sum("po_id:" in s and "order_date:" in s for s in schemas) == 1


def test_approx_vendor_count_within_five_percent(spark, odd_dir):
    po = Tables(spark, odd_dir).purchase_orders
    exact = {r.category: r.n for r in po.where("category IS NOT NULL").groupBy("category").agg(F.count_distinct("vendor_id").alias("n")).collect()}
    for r in spend.approx_category_vendor_count(spark, odd_dir).collect():
        assert abs(r.approx_vendors - exact[r.category]) <= 0.05 * exact[r.category]


def test_approx_median_rank_error(spark, odd_dir):
    po = Tables(spark, odd_dir).purchase_orders.where("category IS NOT NULL AND unit_price IS NOT NULL")
    prices = {}
    for r in po.select("category", "unit_price").collect():
        prices.setdefault(r.category, []).append(r.unit_price)
    for r in spend.approx_category_median_price(spark, odd_dir).collect():
        values = sorted(prices[r.category])
        n = len(values)
        assert r.n == n and r.approx_median in values
        below = sum(v < r.approx_median for v in values)
        at_or_below = sum(v <= r.approx_median for v in values)
        assert below - 0.01 * n <= n / 2 <= at_or_below + 0.01 * n


def _kpis_by_quarter(spark):
    """Delivery A came twice, B for two orders of one quarter and one of the next, two have no id."""
    order = dict(po_line=1, quantity=10)
    orders = [order | dict(po_id=p, order_date=d(day)) for p, day in (("1", "2024-01-01"), ("2", "2024-02-01"), ("3", "2024-04-01"))]
    sent = dict(actual_date=d("2024-04-11"), quantity_delivered=10, on_time=True)
    deliveries = [sent | dict(delivery_id=i, po_id=p) for i, p in (("A", "1"), ("A", "1"), ("B", "1"), ("B", "2"), ("B", "3"), (None, "3"), (None, "3"), ("C", "9"))]
    inspections = [dict(inspection_id=f"{n}", delivery_id=i, defects_found=f, quantity_inspected=10) for n, (i, f) in enumerate([("A", 1), ("B", 3), ("B", 0), (None, 9), ("C", 9)])]
    po = frame(spark, "purchase_orders", orders).withColumn("quarter", F.quarter("order_date"))
    return operators.delivery_kpis(frame(spark, "deliveries", deliveries), po, frame(spark, "quality_inspections", inspections), ["quarter"])


def test_inspections_count_once_for_each_delivery_and_quarter(spark):
    got = {r.quarter: r for r in _kpis_by_quarter(spark).collect()}
    assert {q: r["Supplier Defect Rate"] for q, r in got.items()} == {1: pytest.approx(100 * 4 / 30), 2: 15.0}
    assert {q: r["Procurement Cycle Time"] for q, r in got.items()} == {1: pytest.approx((3 * 101 + 70) / 4), 2: 10.0}


def test_deliveries_are_shuffled_by_order_and_by_their_id_only(spark):
    plan = _kpis_by_quarter(spark)._jdf.queryExecution().executedPlan().toString()
    dealt_by = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan))
    assert sorted(dealt_by) == ["delivery_id", "delivery_id", "po_id", "po_id", "quarter"]
