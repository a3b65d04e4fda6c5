"""Batch jobs: ETL manifest and outputs, analysis outputs, and the
per-quarter KPIs against a brute-force loop over quarters."""

import tempfile

import pytest
from pyspark.sql import functions as F

from buyline.functions.columns import period_label
from buyline.operators import kpis
from buyline.plans import jobs
from buyline.plans.tables import Tables
from buyline.sources import Release, load_dataset, read_output, table_path
from buyline.sources.schemas import CONTRACT_PRICES, TABLE_NAMES
from frames import d, frame


def test_etl_run_writes_enriched_tables(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="buyline-etl-")
    manifest = {r.table_name: r for r in jobs.etl_run(spark, odd_dir, out).collect()}
    t = Tables(spark, odd_dir)
    assert set(manifest) == set(TABLE_NAMES)
    assert {r.status for r in manifest.values()} == {"success"}
    for name in TABLE_NAMES:
        assert manifest[name].rows_in == getattr(t, name).count()
    assert manifest["purchase_orders"].rows_out == manifest["purchase_orders"].rows_in
    assert manifest["quality_inspections"].rows_out >= manifest["quality_inspections"].rows_in
    written = read_output(spark, out, "purchase_orders.parquet")
    assert {"order_month", "order_quarter", "order_year", "requested_lead_days", "price_tier"} <= set(written.columns)
    assert "vendor_id" in read_output(spark, out, "quality_inspections.parquet").columns
    assert "delivery_bucket" in read_output(spark, out, "deliveries.parquet").columns
    assert sum(r.issue_count for r in manifest.values()) > 0
    again = {r.table_name: r.rows_out for r in jobs.etl_run(spark, odd_dir, out).collect()}
    assert again == {k: v.rows_out for k, v in manifest.items()}


def test_etl_run_fails_on_unreadable_folder(spark):
    rows = jobs.etl_run(spark, tempfile.mkdtemp(prefix="buyline-empty-"), tempfile.mkdtemp()).collect()
    assert {r.status for r in rows} == {"failed"}


def test_analysis_outputs_manifest(spark, small_dir):
    out = tempfile.mkdtemp(prefix="buyline-analysis-")
    rows = {r.output_name: r.row_count for r in jobs.analysis_outputs(spark, small_dir, out, include_forecast=False).collect()}
    assert len(rows) == 7 and "demand_forecast_total" not in rows
    assert rows["kpi_scorecard"] == 9
    expected = jobs.analysis_tables(Tables(spark, small_dir), include_forecast=False)
    for name in ("pareto_vendors", "pareto_categories", "vendor_scorecards", "tier_performance", "kpi_scorecard",
                 "consolidation_opportunities"):
        back = read_output(spark, out, name)
        assert rows[name] == back.count()
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected[name].select(*back.columns).collect()))


def test_analysis_outputs_with_forecast_writes_eight(spark, small_dir):
    out = tempfile.mkdtemp(prefix="buyline-analysis-")
    rows = {r.output_name: r.row_count for r in jobs.analysis_outputs(spark, small_dir, out).collect()}
    assert len(rows) == 8 and rows["demand_forecast_total"] > 0


def test_period_change_matches_one_scorecard_per_quarter(spark, small_dir):
    t = Tables(spark, small_dir)
    po = t.purchase_orders.withColumn("q", period_label("order_date", "quarter"))
    got = {(r.kpi, r.period): r.value for r in kpis.kpi_period_change(
        t.purchase_orders, t.deliveries, t.quality_inspections, t.products, t.contracts).collect()}
    quarters = sorted(r.q for r in po.select("q").distinct().collect())
    for q in quarters[:3] + quarters[-2:]:
        po_q = po.where(F.col("q") == q).drop("q")
        d_q = t.deliveries.join(po_q.select("po_id").distinct(), "po_id", "left_semi")
        qi_q = t.quality_inspections.join(d_q.select("delivery_id").distinct(), "delivery_id", "left_semi")
        card = kpis.kpi_scorecard(po_q, d_q, qi_q, t.products, t.contracts).collect()
        for r in card:
            assert got[(r.kpi, q)] == pytest.approx(r.value, abs=1e-9), (r.kpi, q)


def test_cleansing_keeps_clean_rows_and_names_broken_rules(spark):
    folder, out = tempfile.mkdtemp(prefix="buyline-raw-"), tempfile.mkdtemp(prefix="buyline-clean-")
    good = dict(po_id="P1", po_line=1, vendor_id="V1", product_id="X", order_date=d("2024-01-02"), quantity=1, unit_price=2.0,
                total_amount=2.0, status="Open")
    orders = [
        good, good, good | {"po_id": "P2"}, good | {"po_id": "P2", "quantity": 5},
        good | {"po_id": "P3", "vendor_id": None, "requested_delivery_date": d("2024-01-01")},
        good | {"po_id": "P4", "vendor_id": "V9", "status": "open"},
    ]
    rows = {"purchase_orders": orders, "vendor_master": [dict(vendor_id="V1", vendor_name=" A ", tier="Tier 1", active=True)]}
    for name in TABLE_NAMES:
        frame(spark, name, rows.get(name, [])).write.parquet(table_path(folder, name))
    for _ in range(2):  # a rerun replaces the output
        counts = {r.table_name: tuple(r)[1:] for r in jobs.cleanse_dataset(spark, folder, out).collect()}
    assert counts.pop("purchase_orders") == (6, 1, 4, 1) and counts.pop("vendor_master") == (1, 0, 0, 1)
    assert set(counts.values()) == {(0, 0, 0, 0)}
    assert load_dataset(spark, f"{out}/clean", register=False)[0]["purchase_orders"].collect() == frame(spark, "purchase_orders", [good]).collect()
    bad = read_output(spark, f"{out}/quarantined", "purchase_orders.parquet").collect()
    assert sorted((r.po_id, r.quantity, sorted(r.broken_rules)) for r in bad) == [
        ("P2", 1, ["duplicate_pk"]), ("P2", 5, ["duplicate_pk"]),
        ("P3", 1, ["delivery_before_order", "fk_violation", "null_values"]),
        ("P4", 1, ["fk_violation", "invalid_category"]),
    ]


def test_contract_performance_by_hand(spark):
    folder, out = tempfile.mkdtemp(prefix="buyline-raw-"), tempfile.mkdtemp(prefix="buyline-contracts-")
    c = dict(vendor_id="V1", category="Bolts", start_date=d("2024-01-01"), end_date=d("2024-06-30"), contracted_volume=200,
             contracted_price_per_unit=10.0)
    contracts = [c | {"contract_id": "C1"}, c | {"contract_id": "C2", "end_date": None, "contracted_volume": 0},
                 c | {"contract_id": "C3", "category": "bolts"}]
    o = dict(po_id="P", vendor_id="V1", category="Bolts", order_date=d("2024-06-30"), quantity=50, unit_price=10.0, total_amount=500.0)
    orders = [o, o | {"unit_price": 12.0, "total_amount": None}, o | {"order_date": d("2024-07-01"), "unit_price": 20.0, "quantity": None}]
    for name, rows in (("contracts", contracts), ("purchase_orders", orders)):
        frame(spark, name, rows).write.parquet(table_path(folder, name))
    got = sorted(tuple(r) for r in jobs.contract_performance(spark, folder, out).collect())
    assert got == [
        ("C1", "V1", "Bolts", 2, 100, 500.0, 50.0, 1, 100.0),
        ("C2", "V1", "Bolts", 3, 100, 1000.0, None, 2, 100.0),
        ("C3", "V1", "bolts", 0, 0, 0.0, 0.0, 0, 0.0),
    ]
    written = read_output(spark, out, "overpriced_orders").collect()
    assert sorted((r.contract_id, r.unit_price, r.contracted_price_per_unit) for r in written) == [
        ("C1", 12.0, 10.0), ("C2", 12.0, 10.0), ("C2", 20.0, 10.0)]


def test_contract_price_of_the_day_by_hand(spark, tmp_path):
    """V1's Bolts cost 10 until March, then 8 or 9 under two contracts; Nuts have a price of 0 only."""
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    prices = [("p1", "C1", "Bolts", 10.0, d("2024-01-01"), d("2024-03-31")), ("p2", "C1", "Bolts", 9.0, d("2024-04-01"), None),
              ("p3", "C2", "Bolts", 8.0, d("2024-04-01"), d("2024-04-30")), ("p4", "C2", "Nuts", 0.0, d("2024-01-01"), None)]
    o = dict(po_id="P", vendor_id="V1", category="Bolts", quantity=10, unit_price=11.5)
    orders = [o | {"order_date": d("2024-03-31")}, o | {"order_date": d("2024-04-30"), "po_id": "Q"}, o | {"order_date": d("2024-05-01"), "po_id": "R", "quantity": None},
              o | {"order_date": d("2023-12-31")}, o | {"order_date": d("2024-05-01"), "category": "Nuts"}, o | {"order_date": d("2024-05-01"), "vendor_id": None}]
    with Release(spark, source) as release:
        release.write(frame(spark, "purchase_orders", orders), "purchase_orders.parquet")
        release.write(frame(spark, "contracts", [dict(contract_id=c, vendor_id="V1") for c in ("C1", "C2")]), "contracts.parquet")
        release.write(spark.createDataFrame(prices, CONTRACT_PRICES), "contract_prices.parquet")
    got = {r.po_id: (r.price_id, r.contracted_price, r.overpaid) for r in jobs.contract_price_audit(spark, source, out).collect()}
    assert got == {"Q": ("p3", 8.0, 35.0), "R": ("p2", 9.0, None)}  # exactly 15% above is allowed
    assert [tuple(r) for r in read_output(spark, out, "overpaid_by_vendor").collect()] == [("V1", 2, 35.0)]
