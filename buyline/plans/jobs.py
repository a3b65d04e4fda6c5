"""Batch jobs: the ETL run, the standard analysis outputs and the data
behind the printed procurement report."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyline.operators import cost, enrich, forecast, fulfilment, inventory, kpis, quality, spend, vendors
from buyline.plans.tables import Tables
from buyline.sources.workspace import fresh_folder
from buyline.sources.readers import read_table
from buyline.sources.releases import Release, read_output
from buyline.sources.schemas import TABLE_NAMES
from buyline.sources.writers import write_table

_log = logging.getLogger(__name__)


def enrich_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Orders gain calendar and price-tier columns, deliveries a bucket,
    inspections their vendor and quality tier; masters pass unchanged."""
    out = dict(tables)
    out["purchase_orders"] = enrich.add_price_tier(enrich.add_po_calendar(tables["purchase_orders"]))
    out["deliveries"] = enrich.add_delivery_bucket(tables["deliveries"])
    out["quality_inspections"] = enrich.add_quality_tier(
        enrich.attach_vendor(tables["quality_inspections"], tables["deliveries"])
    )
    return out


def etl_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, validate: bool = True) -> DataFrame:
    """Read, validate, enrich and write the six tables; return the run manifest.

    Validation never blocks writing.  Status is 'failed' when a table
    cannot be read, 'partial' when enrichment or writing fails, else
    'success'.  The six tables are replaced together, so after any other
    status the former output stands and rows_out is null.
    """
    target = out_dir or fresh_folder(spark, "etl-output")
    status = "success"
    tables: dict[str, DataFrame] = {}
    rows_in: dict[str, int | None] = {}
    for name in TABLE_NAMES:
        try:
            table = read_table(spark, data_dir, name)
            rows_in[name] = table.count()
            tables[name] = table
        except Exception as error:
            _log.warning("table %s cannot be read: %s", name, error)
            status, rows_in[name] = "failed", None
    issues: dict[str, int] = {}
    if validate and tables:
        counted = quality.dq_issues(tables).groupBy("table_name").count().collect()
        issues = {r["table_name"]: int(r["count"]) for r in counted}
    rows_out: dict[str, int | None] = {name: None for name in TABLE_NAMES}
    if status != "failed":
        try:
            enriched = enrich_tables(tables)
            with Release(spark, target) as release:
                written = {name: release.write(enriched[name], f"{name}.parquet") for name in TABLE_NAMES}
            rows_out = written
        except Exception as error:
            _log.warning("the enriched tables were not replaced: %s", error)
            status = "partial"
    manifest = [
        (name, rows_in.get(name), rows_out.get(name), issues.get(name, 0), status) for name in TABLE_NAMES
    ]
    return spark.createDataFrame(
        manifest, "table_name string, rows_in bigint, rows_out bigint, issue_count bigint, status string"
    )


def cleanse_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split each table into clean rows and rows that break a rule, write both and count them.

    ``out_dir`` gets a folder ``clean``, which ``load_dataset`` can read, and a folder
    ``quarantined``, whose rows carry ``broken_rules``.  Rows equal in every column
    collapse to one.  Running again replaces the output.
    """
    target = out_dir or fresh_folder(spark, "cleansed")
    tables, counts = Tables(spark, data_dir).all(), []
    clean_tables, bad_tables = (Release(spark, os.path.join(target, part)) for part in ("clean", "quarantined"))
    for name, raw in tables.items():
        checked = fresh_folder(spark, f"checked-{name}")  # both outputs come from one pass over the rules
        quality.broken_rules(name, tables).write.parquet(checked)
        rows = spark.read.parquet(checked)
        clean = rows.where(F.size("broken_rules") == 0).drop("broken_rules")
        n_clean = clean_tables.write(clean, f"{name}.parquet")
        n_bad = bad_tables.write(rows.where(F.size("broken_rules") > 0), f"{name}.parquet")
        n_in = raw.count()
        counts.append((name, n_in, n_in - n_bad - n_clean, n_bad, n_clean))
    bad_tables.commit()
    clean_tables.commit()
    return spark.createDataFrame(
        counts, "table_name string, rows_in bigint, copies_dropped bigint, rows_quarantined bigint, rows_clean bigint"
    )


def contract_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = 0.15
) -> DataFrame:
    """Orders under each contract against its volume and price.

    The overpriced order rows are written to ``out_dir``, each with its contract_id
    and contracted price; running again replaces them.
    """
    t = Tables(spark, data_dir)
    target = out_dir or fresh_folder(spark, "contract-performance")
    write_table(fulfilment.overpriced_orders(t.purchase_orders, t.contracts, threshold), os.path.join(target, "overpriced_orders"))
    return fulfilment.contract_performance(t.purchase_orders, t.contracts, read_output(spark, target, "overpriced_orders"))


def contract_price_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, threshold: float = 0.15
) -> DataFrame:
    """Order rows above the contracted price in force on their day, and the money to reclaim.

    Writes the rows as ``overpaid_orders`` and each vendor's total as ``overpaid_by_vendor``.
    """
    t, target = Tables(spark, data_dir), out_dir or fresh_folder(spark, "contract-price-audit")
    with Release(spark, target) as release:
        release.write(fulfilment.contract_price_audit(t.purchase_orders, t.contracts, t.contract_prices, threshold), "overpaid_orders")
        owed = release.read("overpaid_orders").groupBy("vendor_id").agg(
            F.count(F.lit(1)).alias("order_rows"), F.coalesce(F.sum("overpaid"), F.lit(0.0)).alias("overpaid")
        )
        release.write(owed, "overpaid_by_vendor")
    return read_output(spark, target, "overpaid_orders")


def forecast_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    measures: Sequence[tuple[str, str]] = (("order_date", "quantity"), ("requested_delivery_date", "total_amount")),
) -> DataFrame:
    """Forecast every category's weekly series of each (date column, quantity column).

    The forecast weeks with their bounds are written to ``out_dir``, a folder
    for each pair.  Returns a row for each series, those too short for a model
    included, with its length, mean, status and in-sample errors.
    """
    target, out = out_dir or fresh_folder(spark, "forecasts"), None
    po = Tables(spark, data_dir).purchase_orders
    for date_col, quantity_col in measures:
        fits = forecast.holt_winters(forecast.demand_series(po, "category", "W", date_col, quantity_col))
        output = f"{date_col}-{quantity_col}"
        write_table(fits, os.path.join(target, output))  # read back, so that each series is fitted once
        names = [F.lit(date_col).alias("date_col"), F.lit(quantity_col).alias("quantity_col")]
        status = forecast.forecast_status(read_output(spark, target, output)).select(*names, "*")
        out = status if out is None else out.unionByName(status)
    return out


def analysis_tables(t: Tables, include_forecast: bool = True) -> dict[str, DataFrame]:
    """The standard result tables with default parameters."""
    po = t.purchase_orders
    scorecard = vendors.vendor_scorecard(t.vendor_master, po, t.deliveries, t.quality_inspections)
    out = {
        "pareto_vendors": spend.spend_pareto(po, "vendor_id"),
        "pareto_categories": spend.spend_pareto(po, "category"),
        "vendor_scorecards": scorecard,
        "tier_performance": vendors.vendor_tier_summary(scorecard),
        "inventory_parameters": inventory.inventory_policy(po, t.products),
    }
    if include_forecast:
        out["demand_forecast_total"] = forecast.holt_winters(forecast.demand_weekly(po, None))
    out["kpi_scorecard"] = kpis.kpi_scorecard(po, t.deliveries, t.quality_inspections, t.products, t.contracts)
    out["consolidation_opportunities"] = cost.consolidation_opportunities(po)
    return out


def analysis_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fmt: str = "parquet",
    include_forecast: bool = True,
) -> DataFrame:
    """Write the standard result tables and return (output_name, row_count).

    Any failing analysis fails the job and leaves the former outputs; else all are replaced
    together.  With Parquet output the tier summary and the KPI scorecard read the
    scorecard and inventory tables just written, so those are computed once.
    """
    target, written = out_dir or fresh_folder(spark, "analysis-output"), []
    t = Tables(spark, data_dir)
    with Release(spark, target) as release:
        for name, df in analysis_tables(t, include_forecast).items():
            if name == "tier_performance" and fmt == "parquet":
                df = vendors.vendor_tier_summary(release.read("vendor_scorecards"))
            if name == "kpi_scorecard" and fmt == "parquet":
                policy = release.read("inventory_parameters")
                df = kpis.kpi_scorecard(t.purchase_orders, t.deliveries, t.quality_inspections, t.products, t.contracts, policy=policy)
            written.append((name, release.write(df, name, fmt)))
    return spark.createDataFrame(written, "output_name string, row_count bigint")


def executive_report_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures behind the printed procurement report, as long rows
    (section, item, metric, value, label)."""
    t = Tables(spark, data_dir)
    po = t.purchase_orders
    score = kpis.kpi_scorecard(po, t.deliveries, t.quality_inspections, t.products, t.contracts)
    scorecard = vendors.vendor_scorecard(t.vendor_master, po, t.deliveries, t.quality_inspections)
    policy = inventory.inventory_policy(po, t.products)

    def long(df: DataFrame, section: str, item, metrics: list[str], label=None) -> DataFrame:
        arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        lab = label if label is not None else F.lit(None).cast("string")
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"), lab.alias("label"), F.explode(arr).alias("m")).select(
            "section", "item", "m.metric", "m.value", "label"
        )

    parts = [
        long(score, "kpi_scorecard", F.col("kpi"), ["value", "target", "achievement_pct", "vs_target"], F.col("status")),
        long(spend.spend_pareto(po, "vendor_id").where(F.col("rank") <= 10), "top_vendors_by_spend", F.col("vendor_id"),
             ["rank", "total_spend", "cumulative_pct"], F.col("pareto_class")),
        long(spend.spend_summary(po, t.contracts), "spend_summary", F.lit("all"),
             ["total_spend_usd", "total_po_count", "active_vendors", "avg_po_value_usd", "maverick_spend_usd",
              "maverick_spend_pct", "spend_hhi"]),
        long(vendors.vendor_tier_summary(scorecard), "tier_summary", F.col("tier"),
             ["count", "avg_composite", "avg_delivery", "avg_quality", "avg_cost", "pct_grade_a", "pct_grade_f"]),
        long(inventory.inventory_summary(policy), "inventory_summary", F.lit("all"),
             ["total_skus", "abc_a_count", "abc_b_count", "abc_c_count", "avg_eoq", "avg_safety_stock",
              "avg_days_of_supply", "total_annual_inv_cost_usd", "avg_inventory_turnover", "service_level_target"]),
        long(inventory.inventory_abc_summary(policy), "inventory_abc_summary", F.col("abc_class"),
             ["product_count", "avg_eoq", "total_cost", "cost_share_pct"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
