"""Data-quality rules over the six tables.

Every rule reports one issue row (severity, table_name, column_name, rule,
message, affected_rows) only when it finds something.  All row-level
rules of a table are evaluated in a single aggregate over that table; the
foreign-key checks are anti joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyline.sources.schemas import ALLOWED_VALUES, PRIMARY_KEYS, REQUIRED_COLUMNS, VALUE_RANGES

ISSUE_SCHEMA = (
    "severity string, table_name string, column_name string, rule string, message string, affected_rows bigint"
)
RULES = (
    "empty_table", "missing_columns", "null_values", "duplicate_pk", "out_of_range", "invalid_category",
    "fk_violation", "amount_mismatch", "delivery_before_order", "defects_exceed_qty",
)
FOREIGN_KEYS = (
    ("purchase_orders", "vendor_id", "vendor_master", "vendor_id"),
    ("deliveries", "po_id", "purchase_orders", "po_id"),
)
NULL_ERROR_SHARE = 0.05
AMOUNT_TOLERANCE = 0.02


def _issue(severity, table: str, column: str, rule: str, message, affected) -> Column:
    sev = severity if isinstance(severity, Column) else F.lit(severity)
    msg = message if isinstance(message, Column) else F.lit(message)
    return F.struct(
        sev.alias("severity"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"), msg.alias("message"), affected.cast("long").alias("affected_rows"),
    )


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], ISSUE_SCHEMA)


def table_issues(name: str, df: DataFrame, rules: Sequence[str] = RULES) -> DataFrame:
    """Issues of the single-table rules for one table, from one aggregate.

    An empty table yields only its empty_table warning; a table missing
    required columns reports them and still runs the rules it can.
    """
    rules = set(rules)
    cols = set(df.columns)
    n = F.col("_rows")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    scalars: dict[str, Column] = {}
    checks: list[tuple[str, Column]] = []  # (rule, struct over the aggregate row)

    required = REQUIRED_COLUMNS.get(name, ())
    missing = [c for c in required if c not in cols]
    if "missing_columns" in rules and missing:
        checks.append(("missing_columns", _issue("ERROR", name, "", "missing_columns", f"missing required columns: {', '.join(missing)}", F.lit(0))))

    if "null_values" in rules:
        for c in required:
            if c in cols:
                a = f"_null_{c}"
                aggs.append(F.count_if(F.col(c).isNull()).alias(a))
                sev = F.when(F.col(a) / n > NULL_ERROR_SHARE, "ERROR").otherwise("WARNING")
                msg = F.format_string(f"{c}: %d null values (%.2f%%)", F.col(a), F.col(a) * 100.0 / n)
                checks.append((a, _issue(sev, name, c, "null_values", msg, F.col(a))))

    pk = PRIMARY_KEYS.get(name)
    if "duplicate_pk" in rules and pk in cols:
        # On its own: beside a distinct count, every other counter would be shuffled once per key.
        repeats = df.groupBy(pk).agg((F.count(F.lit(1)) - 1).alias("_more")).agg(F.coalesce(F.sum("_more"), F.lit(0)))
        scalars["_dup"] = repeats.scalar()
        msg = F.format_string(f"{pk}: %d rows repeat an earlier key", F.col("_dup"))
        checks.append(("_dup", _issue("ERROR", name, pk, "duplicate_pk", msg, F.col("_dup"))))

    if "out_of_range" in rules:
        for c, (lo, hi) in VALUE_RANGES.items():
            if c in cols:
                a = f"_range_{c}"
                v = F.col(c).try_cast("double")
                aggs.append(F.count_if(v.isNotNull() & ~F.isnan(v) & ~v.between(lo, hi)).alias(a))
                msg = F.format_string(f"{c}: %d values outside [{lo:g}, {hi:g}]", F.col(a))
                checks.append((a, _issue("WARNING", name, c, "out_of_range", msg, F.col(a))))

    if "invalid_category" in rules:
        for (t, c), allowed in ALLOWED_VALUES.items():
            if t == name and c in cols:
                a = f"_codes_{c}"
                aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed))).alias(a))
                msg = F.format_string(f"{c}: %d values not in {list(allowed)}", F.col(a))
                checks.append((a, _issue("ERROR", name, c, "invalid_category", msg, F.col(a))))

    if name == "purchase_orders":
        q, p, t = F.col("quantity"), F.col("unit_price"), F.col("total_amount")
        if "amount_mismatch" in rules and {"quantity", "unit_price", "total_amount"} <= cols:
            e = q * p
            d = F.when(e == 0, F.lit(1.0)).otherwise(e)
            bad = q.isNotNull() & p.isNotNull() & t.isNotNull() & (F.abs(t - e) / d > AMOUNT_TOLERANCE)
            aggs.append(F.count_if(bad).alias("_amount"))
            msg = F.format_string("total_amount: %d rows differ from quantity x unit_price by more than 2%%", F.col("_amount"))
            checks.append(("_amount", _issue("WARNING", name, "total_amount", "amount_mismatch", msg, F.col("_amount"))))
        if "delivery_before_order" in rules and {"requested_delivery_date", "order_date"} <= cols:
            aggs.append(F.count_if(F.col("requested_delivery_date") < F.col("order_date")).alias("_dates"))
            msg = F.format_string("requested_delivery_date: %d rows precede the order date", F.col("_dates"))
            checks.append(("_dates", _issue("ERROR", name, "requested_delivery_date", "delivery_before_order", msg, F.col("_dates"))))

    if name == "quality_inspections" and "defects_exceed_qty" in rules and {"defects_found", "quantity_inspected"} <= cols:
        aggs.append(F.count_if(F.col("defects_found") > F.col("quantity_inspected")).alias("_defects"))
        msg = F.format_string("defects_found: %d rows exceed quantity_inspected", F.col("_defects"))
        checks.append(("_defects", _issue("ERROR", name, "defects_found", "defects_exceed_qty", msg, F.col("_defects"))))

    empty = _issue("WARNING", name, "", "empty_table", "table has no rows", F.lit(0))
    found = [
        F.when(n == 0, F.lit(None)).otherwise(F.when(F.lit(True) if key == "missing_columns" else F.col(key) > 0, s))
        for key, s in checks
    ]
    if "empty_table" in rules:
        found.append(F.when(n == 0, empty))
    if not found:
        return _empty(df.sparkSession)
    row = df.agg(*aggs).withColumns(scalars)
    return (
        row.select(F.explode(F.array(*found)).alias("i"))
        .where(F.col("i").isNotNull())
        .select("i.*")
    )


def foreign_key_issues(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose reference matches no parent row.

    A null child value matches a null parent value, so a null reference is
    an orphan only when the parent has no null.
    """
    spark = next(iter(tables.values())).sparkSession
    out = _empty(spark)
    for child, fk, parent, pk in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        c, p = tables[child], tables[parent]
        if fk not in c.columns or pk not in p.columns:
            continue
        keys = p.select(F.col(pk).alias("_pk")).distinct()
        orphans = c.select(F.col(fk).alias("_fk")).join(keys, F.col("_fk") == F.col("_pk"), "left_anti")
        # A plain equality lets stored buckets meet as they are; null references are settled here.
        matched = F.when(p.agg(F.max(F.col(pk).isNull())).scalar(), F.count_if(F.col("_fk").isNull())).otherwise(0)
        row = orphans.agg((F.count(F.lit(1)) - matched).alias("_n")).where(F.col("_n") > 0)
        msg = F.format_string(f"{fk}: %d rows reference no {parent}.{pk}", F.col("_n"))
        out = out.unionByName(row.select(_issue("ERROR", child, fk, "fk_violation", msg, F.col("_n")).alias("i")).select("i.*"))
    return out


def dq_issues(tables: Mapping[str, DataFrame], rules: Sequence[str] = RULES) -> DataFrame:
    """Issue rows of the chosen rules over all given tables."""
    spark = next(iter(tables.values())).sparkSession
    out = _empty(spark)
    for name, df in tables.items():
        single = [r for r in rules if r != "fk_violation"]
        if single:
            out = out.unionByName(table_issues(name, df, single))
    if "fk_violation" in rules:
        out = out.unionByName(foreign_key_issues(tables))
    return out


def dq_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every rule over every table, with the data set's pass verdict.

    dataset_passed is true when no issue is an ERROR.  The verdict is taken
    with a window over the issue rows, which number at most a few per
    column, so it never touches the tables again.
    """
    issues = dq_issues(tables)
    any_error = F.max((F.col("severity") == "ERROR").cast("int")).over(Window.partitionBy())
    return issues.withColumn("dataset_passed", F.coalesce(any_error, F.lit(0)) == 0)


def broken_rules(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct rows of one table with ``broken_rules``, the error rules that each breaks.

    Rules judge a row as in ``dq_issues``, but a null in a required column counts
    whatever its share, and every row that shares its primary key with a
    different row breaks duplicate_pk, as nothing marks the right version.
    """
    rows, pk = tables[name], PRIMARY_KEYS[name]
    # Dealt out by the key first: repeats and versions of a key then meet in one shuffle.
    df = rows.repartition(pk).distinct().withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(pk)))
    nulls = F.lit(False)
    for c in REQUIRED_COLUMNS[name]:
        nulls = nulls | F.col(c).isNull()
    codes = F.lit(False)
    for (table, c), allowed in ALLOWED_VALUES.items():
        if table == name:
            codes = codes | ~F.col(c).isin(list(allowed))
    broken = {"null_values": nulls, "duplicate_pk": F.col("_versions") > 1, "invalid_category": codes}
    for i, (child, fk, parent, parent_pk) in enumerate(FOREIGN_KEYS):
        if child == name:
            keys = tables[parent].select(F.col(parent_pk).alias(f"_key{i}")).distinct().withColumn(f"_known{i}", F.lit(True))
            df = df.join(keys, F.col(fk).eqNullSafe(F.col(f"_key{i}")), "left")
            broken["fk_violation"] = F.col(f"_known{i}").isNull()
    if name == "purchase_orders":
        broken["delivery_before_order"] = F.col("requested_delivery_date") < F.col("order_date")
    if name == "quality_inspections":
        broken["defects_exceed_qty"] = F.col("defects_found") > F.col("quantity_inspected")
    found = F.array_compact(F.array(*(F.when(test, rule) for rule, test in broken.items())))
    return df.select(*rows.columns, found.alias("broken_rules"))


# DuckDB SQL stating each result over the stored tables; the tests compare with it.


def _rule_sql(select: str) -> str:
    return f"SELECT * FROM ({select}) r WHERE affected_rows > 0"


# Stored tables always carry their declared columns, so only emptiness can show.
DQ_TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT 'WARNING' AS severity, '{t}' AS table_name, '' AS column_name, 'empty_table' AS rule, '' AS message, "
    f"CAST(0 AS BIGINT) AS affected_rows WHERE NOT EXISTS (SELECT 1 FROM {t})"
    for t in REQUIRED_COLUMNS
)

DQ_NULLS_SQL = " UNION ALL ".join(
    _rule_sql(
        f"SELECT CASE WHEN count(*) FILTER (WHERE {c} IS NULL) * 1e0 / count(*) > 0.05e0 THEN 'ERROR' ELSE 'WARNING' END "
        f"AS severity, '{t}' AS table_name, '{c}' AS column_name, 'null_values' AS rule, '' AS message, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS affected_rows FROM {t}"
    )
    for t, cols in REQUIRED_COLUMNS.items()
    for c in cols
)

DQ_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    _rule_sql(
        f"SELECT 'ERROR' AS severity, '{t}' AS table_name, '{k}' AS column_name, 'duplicate_pk' AS rule, '' AS message, "
        f"count(*) - count(DISTINCT {k}) - max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS affected_rows FROM {t}"
    )
    for t, k in PRIMARY_KEYS.items()
)

_RANGE_TABLES = {"products": ("unit_cost",), "purchase_orders": ("quantity", "unit_price", "total_amount"),
                 "quality_inspections": ("defect_rate",)}

DQ_NUMERIC_RANGES_SQL = " UNION ALL ".join(
    _rule_sql(
        f"SELECT 'WARNING' AS severity, '{t}' AS table_name, '{c}' AS column_name, 'out_of_range' AS rule, '' AS message, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c}) AND NOT ({c} BETWEEN {VALUE_RANGES[c][0]!r}e0 AND "
        f"{VALUE_RANGES[c][1]!r}e0)) AS affected_rows FROM {t}"
    )
    for t, cols in _RANGE_TABLES.items()
    for c in cols
)

DQ_ALLOWED_VALUES_SQL = " UNION ALL ".join(
    _rule_sql(
        f"SELECT 'ERROR' AS severity, '{t}' AS table_name, '{c}' AS column_name, 'invalid_category' AS rule, '' AS message, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in allowed)})) AS affected_rows "
        f"FROM {t}"
    )
    for (t, c), allowed in ALLOWED_VALUES.items()
)

DQ_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    _rule_sql(
        f"SELECT 'ERROR' AS severity, '{child}' AS table_name, '{fk}' AS column_name, 'fk_violation' AS rule, "
        f"'' AS message, count(*) AS affected_rows FROM {child} c "
        f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} IS NOT DISTINCT FROM c.{fk})"
    )
    for child, fk, parent, pk in FOREIGN_KEYS
)

DQ_AMOUNT_MISMATCH_SQL = _rule_sql(
    "SELECT 'WARNING' AS severity, 'purchase_orders' AS table_name, 'total_amount' AS column_name, "
    "'amount_mismatch' AS rule, '' AS message, count(*) FILTER (WHERE quantity IS NOT NULL AND unit_price IS NOT NULL "
    "AND total_amount IS NOT NULL AND abs(total_amount - quantity * unit_price) / "
    "(CASE WHEN quantity * unit_price = 0 THEN 1e0 ELSE quantity * unit_price END) > 0.02e0) AS affected_rows "
    "FROM purchase_orders"
)

DQ_DATE_ORDER_SQL = _rule_sql(
    "SELECT 'ERROR' AS severity, 'purchase_orders' AS table_name, 'requested_delivery_date' AS column_name, "
    "'delivery_before_order' AS rule, '' AS message, "
    "count(*) FILTER (WHERE requested_delivery_date < order_date) AS affected_rows FROM purchase_orders"
)

DQ_DEFECT_COUNTS_SQL = _rule_sql(
    "SELECT 'ERROR' AS severity, 'quality_inspections' AS table_name, 'defects_found' AS column_name, "
    "'defects_exceed_qty' AS rule, '' AS message, "
    "count(*) FILTER (WHERE defects_found > quantity_inspected) AS affected_rows FROM quality_inspections"
)

_ALL_RULES_SQL = " UNION ALL ".join(
    [DQ_NULLS_SQL, DQ_DUPLICATE_KEYS_SQL, DQ_NUMERIC_RANGES_SQL, DQ_ALLOWED_VALUES_SQL, DQ_FOREIGN_KEYS_SQL,
     DQ_AMOUNT_MISMATCH_SQL, DQ_DATE_ORDER_SQL, DQ_DEFECT_COUNTS_SQL]
)

DQ_REPORT_SQL = f"""
WITH i AS ({_ALL_RULES_SQL})
SELECT *, NOT EXISTS (SELECT 1 FROM i WHERE severity = 'ERROR') AS dataset_passed FROM i
"""


def _cleansed_sql(name: str) -> str:
    pk = PRIMARY_KEYS[name]
    tests = [f"count(*) OVER (PARTITION BY {pk}) > 1", *(f"{c} IS NULL" for c in REQUIRED_COLUMNS[name])]
    tests += [f"{c} NOT IN {allowed}" for (t, c), allowed in ALLOWED_VALUES.items() if t == name]
    tests += [
        f"NOT EXISTS (SELECT 1 FROM {parent} x WHERE x.{key} IS NOT DISTINCT FROM r.{fk})"
        for child, fk, parent, key in FOREIGN_KEYS if child == name
    ]
    tests += {"purchase_orders": ["requested_delivery_date < order_date"],
              "quality_inspections": ["defects_found > quantity_inspected"]}.get(name, [])
    bad = " OR ".join(f"coalesce({t}, false)" for t in tests)
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in, "
        f"(SELECT count(*) FROM {name}) - count(*) AS copies_dropped, count(*) FILTER (WHERE bad) AS rows_quarantined, "
        f"count(*) FILTER (WHERE NOT bad) AS rows_clean FROM (SELECT {bad} AS bad FROM (SELECT DISTINCT * FROM {name}) r) c"
    )


CLEANSE_DATASET_SQL = " UNION ALL ".join(map(_cleansed_sql, REQUIRED_COLUMNS))
