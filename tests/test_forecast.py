"""Forecast fits on series with a known answer, and band invariants."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from buyline.operators import forecast
from buyline.plans.tables import Tables


def _weekly(spark, entity: str, y: np.ndarray, start=dt.date(2022, 1, 2)):
    rows = [(entity, start + dt.timedelta(days=7 * i), float(v)) for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "entity_id string, ds date, y double")


def test_holt_winters_recovers_noiseless_trend_and_season():
    m, n = 52, 156
    t = np.arange(n + 12)
    truth = 100 + 0.5 * t + 20 * np.sin(2 * np.pi * t / m)
    fitted, future, params = forecast.holt_winters_fit(truth[:n], m, 12)
    assert np.max(np.abs(future - truth[n:])) < 0.05 * truth[n:].mean()
    assert all(0 < p < 1 for p in params)


def test_holt_winters_bands_are_ordered_and_floored(spark):
    rng = np.random.default_rng(3)
    y = np.maximum(0, 50 + 10 * np.sin(np.arange(130) * 2 * np.pi / 52) + rng.normal(0, 5, 130))
    out = forecast.holt_winters(_weekly(spark, "e", y)).where("kind = 'forecast'").orderBy("step").collect()
    assert [r.step for r in out] == list(range(1, 13))
    widths = [r.yhat_upper - r.yhat_lower for r in out]
    assert all(0 <= r.yhat_lower <= r.yhat <= r.yhat_upper for r in out)
    assert widths == sorted(widths)


def test_short_series_keep_their_history(spark):
    weekly = _weekly(spark, "short", np.ones(60)).union(_weekly(spark, "long", 10 + np.arange(120.0)))
    fits = forecast.holt_winters(weekly)
    rows = fits.where("entity_id = 'short'").collect()
    assert {(r.kind, r.status, r.yhat, r.mae) for r in rows} == {("history", "too_short", None, None)} and len(rows) == 60
    status = {r.entity_id: r for r in forecast.forecast_status(fits).collect()}
    assert (status["short"].n_weeks, status["short"].forecast_weeks, status["short"].mape) == (60, 0, 0.0)
    assert (status["long"].n_weeks, status["long"].forecast_weeks, status["long"].status) == (120, 12, "fitted")
    assert status["long"].mae < 0.05 * status["long"].mean_y
    daily = spark.createDataFrame([("d", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0) for i in range(20)],
                                  "entity_id string, ds date, y double")
    assert {(r.kind, r.status) for r in forecast.trend_seasonal(daily).collect()} == {("history", "too_short")}


def test_fit_errors_match_the_accuracy_operator(spark):
    weekly = _weekly(spark, "e", np.random.default_rng(2).integers(0, 9, 130).astype(float))
    fits = forecast.holt_winters(weekly)
    want = forecast.forecast_accuracy(weekly, fits.where("kind = 'fitted'").select("entity_id", "ds", "yhat")).first()
    assert {(r.mae, r.mape) for r in fits.collect()} == {(want.mae, want.mape)}


def test_comparison_splits_at_the_last_actual_week(spark):
    days = 7 * 110 + 3  # ends on a Wednesday
    rows = [(dt.date(2023, 1, 2) + dt.timedelta(days=i), 7, "c", 2.0) for i in range(days)]
    po = spark.createDataFrame(rows, "order_date date, quantity int, category string, total_amount double")
    got = forecast.forecast_comparison(po).toPandas()
    last = dt.date(2023, 1, 2) + dt.timedelta(days=7 * 111 - 1)
    assert set(got["last_actual_ds"]) == {last}
    assert ((got["ds"] > last) == (got["kind"] == "forecast")).all()
    future = got[(got["kind"] == "forecast") & (got["method"] == "trend_seasonal")]
    assert len(future) >= 11 and (future["value"] - 49).abs().max() < 2.5  # whole weeks only
    assert got.groupby("method")["mape"].nunique().to_dict() == {"actual": 0, "holt_winters": 1, "trend_seasonal": 1}
    plan = spark._jvm.PythonSQLUtils.explainString(forecast.forecast_comparison(po)._jdf.queryExecution(), "simple")
    assert plan.count("FlatMapGroupsInPandas") == 2
    value = forecast.demand_series(po, None, "W", "order_date", "total_amount")
    assert value.agg({"y": "sum"}).first()[0] == 2.0 * days

def test_trend_seasonal_follows_a_linear_trend(spark):
    days = 400
    y = [10.0 + 0.1 * i for i in range(days)]
    daily = spark.createDataFrame([("lin", dt.date(2023, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(y)],
                                  "entity_id string, ds date, y double")
    fut = forecast.trend_seasonal(daily, horizon_days=30).where("kind = 'forecast'").orderBy("step").collect()
    assert len(fut) == 30
    assert fut[-1].yhat == pytest.approx(10.0 + 0.1 * (days + 29), rel=0.05)


def test_prediction_bands_widen_with_the_horizon(spark):
    future = spark.createDataFrame([("e", dt.date(2024, 1, 7 * 0 + 7), 1, 10.0), ("e", dt.date(2024, 1, 14), 2, 10.0)],
                                   "entity_id string, ds date, step int, raw double")
    fitted = spark.createDataFrame([("e", 10.0, 8.0), ("e", 12.0, 10.0), ("e", 9.0, 12.0)],
                                   "entity_id string, y double, fitted double")
    history = spark.createDataFrame([("e", dt.date(2023, 12, 3 + 7 * i), 1.0) for i in range(4)], "entity_id string, ds date, y double")
    rows = forecast.prediction_bands(future, fitted, history, ci=0.9).orderBy("step").collect()
    sigma = np.std([2.0, 2.0, -3.0], ddof=1)
    assert rows[0].yhat_upper == pytest.approx(10 + 1.645 * sigma * np.sqrt(1 + 1 / 4))
    assert rows[1].yhat_lower == pytest.approx(max(0.0, 10 - 1.645 * sigma * np.sqrt(1 + 2 / 4)))


def test_holt_winters_beats_naive_on_held_out_weeks(spark):
    rng = np.random.default_rng(11)
    n, hold = 160, 12
    t = np.arange(n)
    y = 200 + 0.8 * t + 40 * np.sin(2 * np.pi * t / 52) + rng.normal(0, 6, n)
    out = forecast.holt_winters(_weekly(spark, "e", y[: n - hold])).where("kind = 'forecast'").orderBy("step").collect()
    pred = np.array([r.yhat for r in out])
    actual = y[n - hold :]
    naive = np.full(hold, y[n - hold - 1])
    assert np.mean(np.abs(pred - actual)) < 0.5 * np.mean(np.abs(naive - actual))


def test_trend_seasonal_beats_naive_on_held_out_days(spark):
    rng = np.random.default_rng(5)
    n, hold = 730, 28
    t = np.arange(n)
    y = 50 + 0.05 * t + 15 * np.sin(2 * np.pi * t / 7) + 10 * np.sin(2 * np.pi * t / 365.25) + rng.normal(0, 2, n)
    start = dt.date(2022, 1, 3)
    daily = spark.createDataFrame([("e", start + dt.timedelta(days=int(i)), float(v)) for i, v in enumerate(y[: n - hold])],
                                  "entity_id string, ds date, y double")
    out = forecast.trend_seasonal(daily, horizon_days=hold).where("kind = 'forecast'").orderBy("step").collect()
    pred = np.array([r.yhat for r in out])
    actual = y[n - hold :]
    naive = np.full(hold, y[n - hold - 1])
    assert np.mean(np.abs(pred - actual)) < 0.5 * np.mean(np.abs(naive - actual))


def test_backtest_matches_forecasts_from_the_earlier_weeks(spark, small_dir):
    """The same errors from the forecast operators over a table cut off before the test weeks."""
    po = Tables(spark, small_dir).purchase_orders
    latest = po.agg(F.max("order_date")).first()[0]
    last = latest - dt.timedelta(days=(latest.weekday() + 1) % 7)
    got = {(r.entity_id, r.method): r for r in forecast.forecast_backtest(po).collect()}
    assert len(got) == 2 * po.where("category IS NOT NULL").select("category").distinct().count()
    weekly = forecast.demand_weekly(po).where(F.col("ds") <= last)
    ends = {r.entity_id: r.ds for r in weekly.groupBy("entity_id").agg(F.max("ds").alias("ds")).collect()}
    names = [e for e, end in ends.items() if end == last and got[e, "holt_winters"].status == "fitted"]
    assert names
    weekly = weekly.where(F.col("entity_id").isin(names))
    split = last - dt.timedelta(days=84)
    test = weekly.where(F.col("ds") > split)
    fits = forecast.holt_winters(weekly.where(F.col("ds") <= split), horizon_days=84).where("kind = 'forecast'")
    # An order of nothing on the last training day makes every daily series reach it.
    pad = spark.createDataFrame([(split, 0, n) for n in names], "order_date date, quantity long, category string")
    early = po.where((F.col("order_date") <= split) & F.col("category").isin(names)).select("order_date", "quantity", "category")
    by_day = forecast.trend_seasonal(forecast.demand_daily(early.union(pad)), horizon_days=84).where("kind = 'forecast'")
    by_week = by_day.groupBy("entity_id", forecast.week_ending("ds").alias("ds")).agg(F.sum("yhat").alias("yhat"))
    for method, predicted in (("holt_winters", fits), ("trend_seasonal", by_week)):
        for want in forecast.forecast_accuracy(test, predicted.select("entity_id", "ds", "yhat")).collect():
            row = got[want.entity_id, method]
            assert want.n_points == 12
            assert (row.mae, row.mape) == pytest.approx((want.mae, want.mape), abs=0.011)
    for n in names:
        pair = [got[n, "holt_winters"], got[n, "trend_seasonal"]]
        assert [r.best for r in pair] == [pair[0].mae <= pair[1].mae, pair[0].mae > pair[1].mae]


def test_backtest_of_short_series(spark):
    monday = dt.date(2024, 1, 1)
    rows = [(monday + dt.timedelta(days=7 * i), 5 + i, "few") for i in range(14)]  # 14 whole weeks: 2 to learn from
    rows += [(monday + dt.timedelta(days=7 * 14), 3, "new"), (None, 3, "undated"), (None, 1, None)]
    rows += [(monday + dt.timedelta(days=7 * i), None, "twelve") for i in range(12)]
    po = spark.createDataFrame(rows, "order_date date, quantity long, category string")
    got = {(r.entity_id, r.method): r for r in forecast.forecast_backtest(po).collect()}
    assert len(got) == 8 and not any(r.best for r in got.values())
    assert {(r.status, r.mae, r.mape) for r in got.values()} == {("too_short", None, None)}
    # The last known week has 6; the test weeks have 7 to 18.
    assert {(r.train_weeks, r.naive_mae) for k, r in got.items() if k[0] == "few"} == {(2, 6.5)}
    assert {(r.train_weeks, r.naive_mae) for k, r in got.items() if k[0] != "few"} == {(0, None)}
