"""Compare a Spark result with a DuckDB result over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("vendor_master", "products", "contracts", "contract_prices", "purchase_orders", "deliveries", "quality_inspections")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10]
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, (int, float)) and not isinstance(v, bool) else (2, str(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def mismatches(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, ignore=("message", "description"),
               rel: float = 1e-9, abs_: float = 1e-6, limit: int = 5) -> list[str]:
    """Differences between two results compared as multisets of rows."""
    cols = [c for c in spark_pdf.columns if c not in ignore]
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return [f"columns missing from the SQL result: {missing}"]
    extra = [c for c in duck_pdf.columns if c not in spark_pdf.columns and c not in ignore]
    if extra:
        return [f"columns missing from the Spark result: {extra}"]
    a = sorted(_rows(spark_pdf, cols), key=_key)
    b = sorted(_rows(duck_pdf, cols), key=_key)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}"]
    problems = []
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            problems.append(f"spark {dict(zip(cols, ra))}\n   sql {dict(zip(cols, rb))}")
            if len(problems) >= limit:
                break
    return problems
