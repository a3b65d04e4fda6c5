"""Hand-computed cases at the boundaries of each rule."""

import pytest

from buyline.operators import cost, enrich, forecast, inventory, kpis, quality, spend
from frames import d, frame


def _po(i, vendor="V1", amount=100.0, **kw):
    row = {"po_id": f"PO{i}", "po_line": 1, "vendor_id": vendor, "product_id": "P1", "order_date": d("2024-01-15"),
           "total_amount": amount, "category": "Tools"}
    row.update(kw)
    return row


def test_pareto_classes_and_sole_vendor(spark):
    po = frame(spark, "purchase_orders", [_po(1, "V1", 70.0), _po(2, "V2", 20.0), _po(3, "V3", 10.0)])
    rows = spend.spend_pareto(po).orderBy("rank").collect()
    assert [r.pareto_class for r in rows] == ["A", "B", "C"]
    assert [r.rank for r in rows] == [1, 2, 3]
    assert rows[-1].cumulative_pct == pytest.approx(1.0)
    sole = spend.spend_pareto(frame(spark, "purchase_orders", [_po(1, "V1", 5.0)])).collect()
    assert [r.pareto_class for r in sole] == ["C"]


def test_pareto_ties_order_by_key(spark):
    po = frame(spark, "purchase_orders", [_po(i, f"V{i}", 10.0) for i in (3, 1, 2)])
    rows = spend.spend_pareto(po).orderBy("rank").collect()
    assert [r.vendor_id for r in rows] == ["V1", "V2", "V3"]


def _contract(cid, vendor, category, price):
    return {"contract_id": cid, "vendor_id": vendor, "category": category, "start_date": d("2023-01-01"),
            "contracted_price_per_unit": price, "status": "Active"}


def test_maverick_first_reason_wins(spark):
    po = frame(spark, "purchase_orders", [_po(1, "V1", unit_price=500.0, is_emergency=True, category="Other")])
    c = frame(spark, "contracts", [_contract("C1", "V1", "Tools", 100.0)])
    rows = spend.maverick_spend(po, c).collect()
    assert len(rows) == 1 and rows[0].maverick_reason == "Off-contract vendor-category pair"


def test_maverick_without_contracts_keeps_emergencies_only(spark):
    po = frame(spark, "purchase_orders", [_po(1, is_emergency=True), _po(2, is_emergency=False), _po(3, is_emergency=None)])
    c = frame(spark, "contracts", [])
    rows = spend.maverick_spend(po, c).collect()
    assert [(r.po_id, r.maverick_reason) for r in rows] == [("PO1", "Emergency / unplanned purchase")]
    assert spend.maverick_off_contract(po, c).count() == 0


def test_price_premium_flagged_once_against_lowest_price(spark):
    po = frame(spark, "purchase_orders", [_po(1, unit_price=120.0)])
    c = frame(spark, "contracts", [_contract("C1", "V1", "Tools", 100.0), _contract("C2", "V1", "Tools", 200.0),
                                    _contract("C3", "V1", "Tools", 0.0)])
    rows = spend.maverick_price_premium(po, c).collect()
    assert len(rows) == 1 and rows[0].maverick_reason == "Price >15% above contracted rate"


def test_unknown_keys_match_only_literal_unknown(spark):
    po = frame(spark, "purchase_orders", [_po(1, vendor=None, category=None)])
    c = frame(spark, "contracts", [_contract("C1", "UNKNOWN", "UNKNOWN", 10.0)])
    assert spend.maverick_off_contract(po, c).count() == 0


def test_spend_trend_skips_missing_month(spark):
    po = frame(spark, "purchase_orders", [_po(1, amount=100.0, order_date=d("2024-01-10")),
                                          _po(2, amount=150.0, order_date=d("2024-03-05"))])
    rows = spend.spend_trend(po).orderBy("period").collect()
    assert [(r.period, r.pct_change) for r in rows] == [("2024-01", None), ("2024-03", 50.0)]


def test_hhi_single_and_equal_vendors(spark):
    one = frame(spark, "purchase_orders", [_po(1, "V1", 10.0), _po(2, "V1", 30.0)])
    four = frame(spark, "purchase_orders", [_po(i, f"V{i}", 25.0) for i in range(4)])
    assert spend.spend_hhi(one).first().hhi == pytest.approx(1.0)
    r = spend.spend_hhi(four).first()
    assert r.hhi == pytest.approx(0.25) and r.band == "moderate"


def test_price_tiers_from_quartiles(spark):
    po = frame(spark, "purchase_orders", [_po(i, unit_price=p) for i, p in enumerate([1.0, 2.0, 3.0, 10.0, None])])
    got = {r.po_id: r.price_tier for r in enrich.po_price_tier(po).collect()}
    assert got == {"PO0": "Low", "PO1": "Mid", "PO2": "Mid", "PO3": "High", "PO4": None}
    same = frame(spark, "purchase_orders", [_po(i, unit_price=5.0) for i in range(3)])
    assert {r.price_tier for r in enrich.po_price_tier(same).collect()} == {"Low"}


def test_delivery_buckets_close_on_the_right(spark):
    rows = [{"delivery_id": f"D{i}", "po_id": "P", "days_early_late": v} for i, v in enumerate([-3, 0, 3, 7, 8, None])]
    got = [r.delivery_bucket for r in enrich.delivery_buckets(frame(spark, "deliveries", rows)).orderBy("delivery_id").collect()]
    assert got == ["Early (>3d)", "Early (≤3d)", "Late (1-3d)", "Late (4-7d)", "Late (>7d)", None]


def test_quality_tiers(spark):
    rates = [0.0, 0.01, 0.03, 0.05, 1.0, 1.1, -0.1, None]
    rows = [{"inspection_id": f"I{i}", "delivery_id": "D", "defects_found": 0, "defect_rate": r} for i, r in enumerate(rates)]
    got = [r.quality_tier for r in enrich.quality_tiers(frame(spark, "quality_inspections", rows)).orderBy("inspection_id").collect()]
    assert got == ["Excellent", "Excellent", "Acceptable", "At Risk", "Reject", None, None, None]


def test_inventory_policy_example(spark):
    po = frame(spark, "purchase_orders", [
        {"po_id": "A", "po_line": 1, "product_id": "P1", "order_date": d("2024-01-01"), "quantity": 10},
        {"po_id": "B", "po_line": 1, "product_id": "P1", "order_date": d("2024-01-02"), "quantity": 20},
    ])
    products = frame(spark, "products", [{"product_id": "P1", "unit_cost": 100.0, "abc_class": "A"},
                                         {"product_id": "P2", "unit_cost": None, "abc_class": "C"}])
    got = {r.product_id: r for r in inventory.inventory_policy(po, products).collect()}
    p = got["P1"]
    assert (p.annual_demand, p.eoq, p.safety_stock, p.reorder_point, p.max_stock) == (5475.0, 256, 44, 254, 510)
    assert (p.annual_holding_cost, p.annual_ordering_cost, p.total_annual_cost) == (3200.0, 3208.01, 6408.01)
    assert got["P2"].eoq == 0 and got["P2"].annual_demand == 0.0 and got["P2"].unit_cost is None


def test_tco_example(spark):
    po = frame(spark, "purchase_orders", [_po(1, "V1", 400.0), _po(2, "V1", 600.0)])
    dl = frame(spark, "deliveries", [{"delivery_id": "D1", "po_id": "PO1", "vendor_id": "V1", "days_early_late": 3},
                                     {"delivery_id": "D2", "po_id": "PO2", "vendor_id": "V1", "days_early_late": -2}])
    qi = frame(spark, "quality_inspections", [{"inspection_id": "I1", "delivery_id": "D1", "defects_found": 2}])
    vm = frame(spark, "vendor_master", [{"vendor_id": "V1", "vendor_name": "One", "tier": "Tier 1", "active": True}])
    r = cost.vendor_tco(po, vm, dl, qi).first()
    assert r.total_tco == pytest.approx(2280.0) and r.tco_premium_pct == 128.0
    steps = cost.tco_breakdown(cost.vendor_tco(po, vm, dl, qi)).orderBy("step_order").collect()
    assert [s.step for s in steps] == ["Material", "Logistics", "Quality", "Admin"]
    assert steps[-1].running_total == pytest.approx(2280.0)


def test_make_vs_buy_example(spark):
    sc = spark.createDataFrame([("P1", 1000.0, 10.0, 10000.0, 6.0), ("P2", 1000.0, 10.0, 10000.0, 12.0)],
                               "product_id string, annual_demand double, buy_unit_cost double, make_fixed_cost double, make_variable_cost double")
    got = {r.product_id: r for r in cost.make_vs_buy(sc).collect()}
    r = got["P1"]
    assert (r.npv_buy_usd, r.npv_make_usd, r.breakeven_annual_volume, r.recommendation) == (37907.87, 32744.72, 659.0, "MAKE")
    assert got["P2"].breakeven_annual_volume == float("inf") and got["P2"].recommendation == "BUY"


def test_consolidation_example(spark):
    rows = []
    for cat, n in (("A3", 3), ("B4", 4), ("C6", 6), ("D11", 11)):
        rows += [_po(f"{cat}{i}", f"V{i}", 200_000.0 / n, category=cat) for i in range(n)]
    got = {r.category: r.estimated_savings_usd for r in cost.consolidation_opportunities(frame(spark, "purchase_orders", rows)).collect()}
    assert got == {"B4": 10000.0, "C6": 16000.0, "D11": 24000.0}


def test_weekly_series_example(spark):
    po = frame(spark, "purchase_orders", [
        _po(1, order_date=d("2024-01-07"), quantity=1), _po(2, order_date=d("2024-01-08"), quantity=2),
        _po(3, order_date=d("2024-01-25"), quantity=4)])
    rows = forecast.demand_weekly(po).orderBy("ds").collect()
    assert [(str(r.ds), r.y) for r in rows] == [("2024-01-07", 1.0), ("2024-01-14", 2.0), ("2024-01-21", 0.0), ("2024-01-28", 4.0)]


def test_accuracy_example(spark):
    a = spark.createDataFrame([("e", d("2024-01-0%d" % i), y) for i, y in ((1, 0.0), (2, 10.0), (3, 20.0))], "entity_id string, ds date, y double")
    p = spark.createDataFrame([("e", d("2024-01-0%d" % i), y) for i, y in ((1, 2.0), (2, 8.0), (3, 25.0))], "entity_id string, ds date, yhat double")
    r = forecast.forecast_accuracy(a, p).first()
    assert (r.n_points, r.mae, r.mape) == (3, 3.0, 22.5)


def test_fill_rate_counts_orphan_delivery_as_unfilled(spark):
    po = frame(spark, "purchase_orders", [_po(1, quantity=10)])
    dl = frame(spark, "deliveries", [{"delivery_id": "D1", "po_id": "PO1", "quantity_delivered": 10},
                                     {"delivery_id": "D2", "po_id": "NOPE", "quantity_delivered": 10}])
    assert kpis.kpi_fill_rate(dl, po).first().value == 50.0


def test_kpi_status_bands(spark):
    qi = frame(spark, "quality_inspections", [{"inspection_id": "I", "delivery_id": "D", "defects_found": 105, "quantity_inspected": 10000}])
    empty_po, empty_d = frame(spark, "purchase_orders", []), frame(spark, "deliveries", [])
    prod, con = frame(spark, "products", []), frame(spark, "contracts", [])
    card = {r.kpi: r for r in kpis.kpi_scorecard(empty_po, empty_d, qi, prod, con).collect()}
    r = card["Supplier Defect Rate"]
    assert r.value == 1.05 and r.achievement_pct == 105.0 and r.status == "on_target"
    assert card["On-Time Delivery Rate"].value == 0.0 and card["On-Time Delivery Rate"].status == "off_target"


def test_null_share_grades(spark):
    rows = [{"vendor_id": f"V{i}", "vendor_name": None if i < 5 else "x", "tier": "Tier 1", "active": True} for i in range(100)]
    issues = quality.table_issues("vendor_master", frame(spark, "vendor_master", rows), ["null_values"]).collect()
    assert [(i.severity, i.affected_rows) for i in issues] == [("WARNING", 5)]
    rows[5]["vendor_name"] = None
    issues = quality.table_issues("vendor_master", frame(spark, "vendor_master", rows), ["null_values"]).collect()
    assert [(i.severity, i.affected_rows) for i in issues] == [("ERROR", 6)]


def test_duplicate_keys_count_rows_beyond_first(spark):
    rows = [{"vendor_id": k, "vendor_name": "n", "tier": "Tier 1", "active": True} for k in ("a", "a", "a", "b", None, None)]
    issues = quality.table_issues("vendor_master", frame(spark, "vendor_master", rows), ["duplicate_pk"]).collect()
    assert [i.affected_rows for i in issues] == [3]


def test_contract_status_allowed_per_table(spark):
    c = frame(spark, "contracts", [_contract("C1", "V1", "Tools", 1.0)])
    assert quality.table_issues("contracts", c, ["invalid_category"]).count() == 0


def test_empty_table_only_warns(spark):
    issues = quality.dq_issues({"vendor_master": frame(spark, "vendor_master", [])}).collect()
    assert [(i.rule, i.severity) for i in issues] == [("empty_table", "WARNING")]


def test_missing_columns_reported(spark):
    df = spark.createDataFrame([("V1",)], "vendor_id string")
    issues = quality.table_issues("vendor_master", df, ["missing_columns"]).collect()
    assert len(issues) == 1 and issues[0].rule == "missing_columns" and "vendor_name" in issues[0].message


def test_contract_coverage_and_hierarchy(spark):
    po = frame(spark, "purchase_orders", [_po(1, "V1", 30.0), _po(2, "V1", 10.0, category="Parts"), _po(3, "V2", 60.0), _po(4, None, 100.0)])
    contracts = frame(spark, "contracts", [{"contract_id": f"C{i}", "vendor_id": "V1", "start_date": d("2024-01-01")} for i in (1, 2)])
    assert kpis.kpi_contract_coverage(po, contracts).first().value == pytest.approx(20.0)
    nodes = {(r.level, r.category, r.vendor_id): (r.total_spend, round(r.share_of_parent, 4)) for r in spend.spend_hierarchy(po).collect()}
    assert nodes == {(0, None, None): (100.0, 1.0), (1, "Tools", None): (90.0, 0.9), (1, "Parts", None): (10.0, 0.1),
                     (2, "Tools", "V1"): (30.0, 0.3333), (2, "Tools", "V2"): (60.0, 0.6667), (2, "Parts", "V1"): (10.0, 1.0)}


def test_vendor_classes_within_a_category(spark):
    po = frame(spark, "purchase_orders", [_po(1, "V1", 80.0), _po(2, "V2", 15.0), _po(3, "V3", 5.0), _po(4, "V9", 7.0, category="Parts"), _po(5, "V8", 0.0, category="None")])
    got = {(r.category, r.vendor_id): (r.rank, r.pareto_class) for r in spend.vendor_pareto_by_category(po).collect()}
    assert got == {("Tools", "V1"): (1, "A"), ("Tools", "V2"): (2, "B"), ("Tools", "V3"): (3, "C"), ("Parts", "V9"): (1, "C"), ("None", "V8"): (1, "C")}


def test_cost_summary_without_orders(spark):
    none = cost.consolidation_opportunities(frame(spark, "purchase_orders", []))
    tco = cost.vendor_tco(*(frame(spark, t, []) for t in ("purchase_orders", "vendor_master", "deliveries", "quality_inspections")))
    assert cost.cost_summary(tco, none).first().consolidation_categories == 0


def test_kpi_changes(spark):
    scorecard = spark.createDataFrame([("a", 2.5, None), ("b", 1.0, None)], "kpi string, value double, period_change double")
    earlier = spark.createDataFrame([("a", 2.00004)], "kpi string, value double")
    assert {r.kpi: (r.previous_value, r.period_change) for r in kpis.kpi_changes(scorecard, earlier).collect()} == {"a": (2.0, 0.5), "b": (None, None)}
    assert {r.period_change for r in kpis.kpi_changes(scorecard).collect()} == {None}


def test_cycle_time_counts_each_delivery_of_an_order(spark):
    po = frame(spark, "purchase_orders", [_po(1, order_date=d("2024-01-01")), _po(1, order_date=d("2024-01-01"), quantity=9), _po(2)])
    rows = [{"delivery_id": f"D{i}", "po_id": po_id, "vendor_id": "V1", "actual_date": day and d(day)}
            for i, (po_id, day) in enumerate([("PO1", "2024-01-03"), ("PO1", "2024-01-11"), ("PO2", "2024-01-16"), ("PO2", None), ("PO9", "2024-01-01")])]
    got = cost.cycle_time(po, frame(spark, "deliveries", rows)).collect()
    assert [tuple(r) for r in got] == [("V1", "Tools", 4.3, 2.0, 4)]  # 2, 10 and 1 days
    assert kpis.kpi_procurement_cycle_time(frame(spark, "deliveries", rows), po).first().value == pytest.approx(13 / 3)


def test_pareto_without_any_spend_is_all_c(spark):
    po = frame(spark, "purchase_orders", [_po(1, "V1", 0.0), _po(2, "V2", None)])
    assert [(r.rank, r.vendor_id, r.pareto_class) for r in spend.spend_pareto(po).orderBy("rank").collect()] == [(1, "V1", "C"), (2, "V2", "C")]


def test_price_variance_example(spark):
    """The median of Tools is 30: the order without a vendor counts there, though it has no row."""
    po = frame(spark, "purchase_orders", [_po(1, unit_price=10.0, total_amount=None), _po(2, unit_price=20.0, total_amount=None), _po(3, "V2", unit_price=40.0, total_amount=7.0), _po(4, None, unit_price=999.0)])
    got = {r.vendor_id: (r.avg_price, r.total_spend, r.po_count, r.benchmark_price, r.price_variance_pct) for r in spend.price_variance(po).collect()}
    assert got == {"V1": (15.0, 0.0, 2, 30.0, -50.0), "V2": (40.0, 7.0, 1, 30.0, 10 / 30 * 100)}


def test_inspections_take_the_vendor_of_their_delivery(spark):
    deliveries = frame(spark, "deliveries", [{"delivery_id": "D1", "vendor_id": "V1"}] * 2 + [{"delivery_id": "D2"}])
    inspections = frame(spark, "quality_inspections", [{"inspection_id": f"I{i}", "delivery_id": f"D{i}"} for i in (1, 2, 3)])
    got = sorted(tuple(r) for r in enrich.inspection_vendor(inspections, deliveries).collect())
    assert got == [("I1", "D1", "V1"), ("I2", "D2", None), ("I3", "D3", None)]


def test_inventory_classes_by_share_of_spend(spark):
    """One order day each: annual demand is 365 times the quantity, and shares are 80, 15 and 5 percent."""
    po = frame(spark, "purchase_orders", [_po(i, product_id=p, quantity=q) for i, (p, q) in enumerate([("P1", 80), ("P2", 15), ("P3", 5)])])
    products = frame(spark, "products", [{"product_id": f"P{i}", "unit_cost": 1.0} for i in (1, 2, 3, 4)])
    got = {r.product_id: (r.annual_spend, r.abc_class) for r in inventory.inventory_abc(po, products).collect()}
    assert got == {"P1": (29200.0, "A"), "P2": (5475.0, "B"), "P3": (1825.0, "C"), "P4": (0.0, "C")}
