"""The distributed running sum and exact percentiles against brute force,
over many range partitions, with ties, nulls and one dominant group."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from buyline.functions import exact_percentiles, ordered_running_sum


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    n = 5000
    # One group holds about a third of the rows; values repeat; some are null.
    groups = np.where(rng.random(n) < 0.35, "hot", rng.choice(["a", "b", "c", "d"], n))
    vals = np.round(rng.gamma(2.0, 30.0, n), 0)
    vals[rng.random(n) < 0.05] = np.nan
    pdf = pd.DataFrame({"g": groups, "v": vals, "id": np.arange(n)})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(F.isnan("v"), None).otherwise(F.col("v"))).repartition(13)
    return pdf, df


def test_running_sum_matches_sequential_sum(spark, values):
    pdf, df = values
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        got = ordered_running_sum(df.fillna(0.0, ["v"]), [F.col("v").desc(), F.col("id").asc()], "v", "pos", "cum").toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    exp = pdf.fillna({"v": 0.0}).sort_values(["v", "id"], ascending=[False, True]).reset_index(drop=True)
    exp["pos"] = np.arange(1, len(exp) + 1)
    exp["cum"] = exp["v"].cumsum()
    got = got.sort_values("pos").reset_index(drop=True)
    assert list(got["id"]) == list(exp["id"])
    np.testing.assert_allclose(got["cum"], exp["cum"], rtol=1e-12)


def test_running_sum_keeps_other_columns(spark):
    n = 1_200_000
    df = spark.range(n).select("id", (F.col("id") * 7919 % 1000).alias("v"), F.repeat(F.lit("x"), F.col("id").cast("int") % 9).alias("text"))
    got = ordered_running_sum(df, [F.col("v").desc(), F.col("id")], "v", "pos", "cum")
    row = got.agg(F.count_distinct("pos"), F.min("pos"), F.max("pos"), F.max("cum"), F.sum("v"), F.count("text")).first()
    assert row[:3] == (n, 1, n) and row[3] == row[4] and row[5] == n


def test_exact_percentiles_match_numpy(spark, values):
    pdf, df = values
    got = exact_percentiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.75, 1.0], ["p0", "p25", "p50", "p75", "p100"]).toPandas()
    for _, row in got.iterrows():
        v = pdf.loc[pdf["g"] == row["g"], "v"].dropna().to_numpy()
        assert row["n"] == len(v)
        for name, q in (("p0", 0), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p100", 1.0)):
            assert row[name] == pytest.approx(np.quantile(v, q), rel=1e-12)


def test_exact_percentiles_without_groups(spark, values):
    pdf, df = values
    r = exact_percentiles(df, [], "v", [0.5]).first()
    assert r.p50 == pytest.approx(np.quantile(pdf["v"].dropna(), 0.5))


def test_results_do_not_depend_on_partitioning(spark, values):
    _, df = values
    a = exact_percentiles(df.repartition(1), ["g"], "v", [0.5]).orderBy("g").collect()
    b = exact_percentiles(df.repartition(29, "v"), ["g"], "v", [0.5]).orderBy("g").collect()
    assert a == b


def test_running_sum_without_exchange_reuse(spark, values):
    pdf, df = values
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = ordered_running_sum(df.fillna(0.0, ["v"]), [F.col("v").desc(), F.col("id").asc()], "v", "pos", "cum").toPandas()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    exp = pdf.fillna({"v": 0.0}).sort_values(["v", "id"], ascending=[False, True])["v"].cumsum().to_numpy()
    np.testing.assert_allclose(got.sort_values("pos")["cum"].to_numpy(), exp, rtol=1e-12)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["x", "y", "z"]), st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False))),
    min_size=1, max_size=60,
)


@settings(max_examples=12, deadline=None)
@given(rows_strategy, st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0]))
def test_exact_percentiles_property(spark, rows, p):
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    got = {r.g: (r.n, r.q) for r in exact_percentiles(df, ["g"], "v", [p], ["q"]).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(float(np.quantile(np.array(vals), p)), rel=1e-9, abs=1e-9)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=80))
def test_running_sum_property(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, v double").repartition(4)
    got = ordered_running_sum(df, [F.col("v").desc(), F.col("id").asc()], "v", "pos", "cum", "tot").orderBy("pos").collect()
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    assert [r.id for r in got] == order
    assert [r.cum for r in got] == list(np.cumsum([float(values[i]) for i in order]))
    assert {r.tot for r in got} == {float(sum(values))}


def test_percentiles_and_total_with_an_infinite_value(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, float("inf"))] + [("b", 3.0), ("b", 5.0)], "g string, v double")
    got = {r.g: tuple(r)[1:] for r in exact_percentiles(df, ["g"], "v", [0.5], ["median"], total_col="total").collect()}
    assert got == {"a": (3, float("inf"), 2.0), "b": (2, 8.0, 4.0)}
