"""Demand series and forecasts for many series at once.

Spark reduces the order facts to one short series per entity (a few
hundred weekly or a few thousand daily points) and fits each series in
its own group with ``applyInPandas``; nothing but the series travels to
Python.  The same call gives fit, forecast, bands and errors, so no series is
fitted twice.  A series too short for a model comes back with that status.

Series are long tables (entity_id, ds, y).  Without a group column the
single entity is 'total'.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buyline.functions.columns import round_half_even
from buyline.functions.ordering import top_keys

Z_SCORES = {0.80: 1.282, 0.90: 1.645, 0.95: 1.960, 0.99: 2.576}
DEFAULT_Z = 1.960

BACKTEST_SCHEMA = (
    "entity_id string, method string, train_weeks long, status string, mae double, mape double, naive_mae double, best boolean"
)
TREND_SCHEMA = (
    "entity_id string, ds date, kind string, step int, y double, yhat double, "
    "yhat_lower double, yhat_upper double, status string, mae double, mape double"
)
FORECAST_SCHEMA = TREND_SCHEMA + ", alpha double, beta double, gamma double"
#: Fewest days that the daily model is fitted to.
MIN_DAYS = 30


def _ship_by_value() -> None:
    """Pickle this module's fit functions by value, so Python workers run
    them without the package being installed on the executors."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def z_for(ci: float) -> float:
    """Two-sided normal multiplier for the listed confidence levels."""
    for level, z in Z_SCORES.items():
        if abs(ci - level) < 1e-9:
            return z
    return DEFAULT_Z


def week_ending(date_col) -> F.Column:
    """The Sunday closing the Monday-to-Sunday week that holds a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.next_day(F.date_sub(d, 1), "Sun")


def _entities(po: DataFrame, group_col: str | None) -> DataFrame:
    if group_col is None:
        return po.withColumn("entity_id", F.lit("total"))
    return po.where(F.col(group_col).isNotNull()).withColumn("entity_id", F.col(group_col).cast("string"))


def demand_series(
    po: DataFrame,
    group_col: str | None = "category",
    freq: str = "D",
    date_col: str = "order_date",
    quantity_col: str = "quantity",
) -> DataFrame:
    """Sum of ``quantity_col`` per entity and day ('D') or week ending Sunday ('W')
    of ``date_col``, zero-filled between each entity's first and last period.
    Rows without a date are left out."""
    step_days = 1 if freq.upper().startswith("D") else 7
    ds = F.col(date_col) if step_days == 1 else week_ending(date_col)
    sums = (
        _entities(po.where(F.col(date_col).isNotNull()), group_col)
        .groupBy("entity_id", ds.alias("ds"))
        .agg(F.coalesce(F.sum(quantity_col), F.lit(0)).cast("double").alias("y"))
    )
    span = sums.groupBy("entity_id").agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    grid = span.select(
        "entity_id", F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {step_days} DAYS"))).alias("ds")
    )
    return grid.join(sums, ["entity_id", "ds"], "left").select(
        "entity_id", "ds", F.coalesce(F.col("y"), F.lit(0.0)).alias("y")
    )


def demand_daily(po: DataFrame, group_col: str | None = "category") -> DataFrame:
    """Daily ordered quantity per entity, zero-filled between its first and last order day."""
    return demand_series(po, group_col, "D")


def demand_weekly(po: DataFrame, group_col: str | None = "category") -> DataFrame:
    """Weekly ordered quantity per entity (weeks ending Sunday), zero-filled."""
    return demand_series(po, group_col, "W")


def demand_seasonality(weekly: DataFrame) -> DataFrame:
    """Mean weekly quantity by calendar year and ISO week of the week's Sunday.

    Calendar year and ISO week are paired as they are, so the Sunday
    2023-01-01 falls in (2023, 52).
    """
    return weekly.groupBy(F.year("ds").alias("year"), F.weekofyear("ds").alias("week")).agg(
        F.avg("y").alias("avg_quantity")
    )


def forecast_accuracy(actual: DataFrame, predicted: DataFrame) -> DataFrame:
    """MAE and MAPE (percent, over non-zero actuals) on shared dates.

    ``actual`` has (entity_id, ds, y) and ``predicted`` (entity_id, ds, yhat).
    Both metrics are 0 when there is nothing to average.
    """
    j = actual.join(predicted, ["entity_id", "ds"], "inner").where(
        F.col("y").isNotNull() & F.col("yhat").isNotNull()
    )
    e = F.abs(F.col("y") - F.col("yhat"))
    return j.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        round_half_even(F.coalesce(F.avg(e), F.lit(0.0)), 2).alias("mae"),
        round_half_even(
            F.coalesce(100 * F.avg(F.when(F.col("y") != 0, e / F.abs(F.col("y")))), F.lit(0.0)), 2
        ).alias("mape"),
    )


def prediction_bands(
    future: DataFrame, fitted: DataFrame, history: DataFrame, ci: float = 0.95
) -> DataFrame:
    """Bands that widen with the horizon around raw point forecasts.

    ``future`` has (entity_id, ds, step, raw); ``fitted`` has in-sample
    (entity_id, y, fitted) rows; ``history`` the series (entity_id, ds, y).
    At step t the band is raw ± z·σ·√(1 + t/n), with σ the sample
    deviation of in-sample residuals (0 with one residual) and n the
    history length; point and bounds are floored at 0.
    """
    z = z_for(ci)
    sigma = fitted.where(F.col("fitted").isNotNull()).groupBy("entity_id").agg(
        F.coalesce(F.stddev_samp(F.col("y") - F.col("fitted")), F.lit(0.0)).alias("_sigma")
    )
    length = history.groupBy("entity_id").agg(F.count(F.lit(1)).alias("_n"))
    j = future.join(sigma, "entity_id", "left").join(length, "entity_id", "left")
    half = F.lit(z) * F.coalesce(F.col("_sigma"), F.lit(0.0)) * F.sqrt(1 + F.col("step") / F.col("_n"))
    zero = F.lit(0.0)
    return j.select(
        "entity_id", "ds", F.col("step").cast("int"),
        F.greatest(F.col("raw"), zero).alias("yhat"),
        F.greatest(F.col("raw") - half, zero).alias("yhat_lower"),
        F.greatest(F.col("raw") + half, zero).alias("yhat_upper"),
    )


# --- additive Holt-Winters, fitted per series --------------------------------

ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
BETAS = (0.01, 0.05, 0.1, 0.2, 0.3)
GAMMAS = (0.01, 0.05, 0.1, 0.2, 0.3, 0.5)


def holt_winters_fit(y: np.ndarray, m: int, horizon: int, alpha=None, beta=None, gamma=None):
    """Additive level, trend and season (Winters 1960) on one series.

    The initial state comes from the first two seasons.  Unless given,
    alpha, beta and gamma are chosen from a fixed grid by least squared
    one-step error; all grid points are run at once as vectors.  Returns
    (fitted, forecast, (alpha, beta, gamma)).
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    grid = np.array(
        [
            (a, b, g)
            for a in ((alpha,) if alpha is not None else ALPHAS)
            for b in ((beta,) if beta is not None else BETAS)
            for g in ((gamma,) if gamma is not None else GAMMAS)
        ]
    )
    A, B, G = grid[:, 0], grid[:, 1], grid[:, 2]
    k = len(grid)
    # Level and trend from the means of the first two seasons, taken at the
    # centre of the first season; the season is what remains around that line.
    mean1 = y[:m].mean()
    b0 = (y[m : 2 * m].mean() - mean1) / m
    centre = (m - 1) / 2
    level = np.full(k, mean1 - (centre + 1) * b0)
    trend = np.full(k, b0)
    season = np.tile(y[:m] - (mean1 + (np.arange(m) - centre) * b0), (k, 1))
    fitted = np.empty((k, n))
    sse = np.zeros(k)
    for t in range(n):
        s_prev = season[:, t % m].copy()
        f = level + trend + s_prev
        fitted[:, t] = f
        sse += (y[t] - f) ** 2
        new_level = A * (y[t] - s_prev) + (1 - A) * (level + trend)
        trend = B * (new_level - level) + (1 - B) * trend
        season[:, t % m] = G * (y[t] - new_level) + (1 - G) * s_prev
        level = new_level
    i = int(np.argmin(sse))
    h = np.arange(1, horizon + 1)
    future = level[i] + h * trend[i] + season[i, (n + h - 1) % m]
    return fitted[i], future, (float(A[i]), float(B[i]), float(G[i]))


def _series_rows(pdf: pd.DataFrame, step_days: int, z: float, fit=None, **extra: float) -> pd.DataFrame:
    """The rows of one series: its history, then the forecast with its bands.

    ``fit`` is (fitted, future), or None for a series without a model.
    """
    n, y = len(pdf), pdf["y"].to_numpy(dtype=float)
    fitted, future = fit if fit else (np.full(n, np.nan), np.empty(0))
    steps = np.arange(1, len(future) + 1)
    error = np.abs(y - fitted)
    sigma = float(np.std(y - fitted, ddof=1)) if n > 1 else 0.0
    half = z * sigma * np.sqrt(1 + steps / n)
    last = pd.Timestamp(pdf["ds"].iloc[-1])
    none = np.full(n, np.nan)
    out = pd.DataFrame({
        "ds": [*pdf["ds"], *((last + pd.Timedelta(days=int(step_days * s))).date() for s in steps)],
        "kind": ["fitted" if fit else "history"] * n + ["forecast"] * len(steps),
        "step": np.concatenate([np.zeros(n), steps]).astype("int32"),
        "y": np.concatenate([y, np.full(len(steps), np.nan)]),
        "yhat": np.concatenate([fitted, np.maximum(future, 0)]),
        "yhat_lower": np.concatenate([none, np.maximum(future - half, 0)]),
        "yhat_upper": np.concatenate([none, np.maximum(future + half, 0)]),
    })
    out.insert(0, "entity_id", pdf["entity_id"].iloc[0])
    out["status"] = "fitted" if fit else "too_short"
    out["mae"] = error.mean()
    out["mape"] = (100 * (error[y != 0] / np.abs(y[y != 0])).mean() if (y != 0).any() else 0.0) if fit else np.nan
    return out.assign(**extra)


def _rounded_errors(fits: DataFrame) -> DataFrame:
    return fits.withColumns({c: round_half_even(F.nanvl(c, F.lit(None).cast("double")), 2) for c in ("mae", "mape")})


def holt_winters(
    weekly: DataFrame, seasonal_periods: int = 52, horizon_days: int = 90, ci: float = 0.95
) -> DataFrame:
    """Fit each weekly series and forecast max(1, horizon_days // 7) weeks.

    History rows (kind 'fitted', step 0) carry the raw in-sample fit; future
    rows (kind 'forecast') the point forecast and bands as in
    ``prediction_bands``, floored at 0.  All rows carry the series' in-sample
    MAE and MAPE.  A series shorter than max(2 × seasonal_periods, 20) weeks
    has its history only (kind 'history', status 'too_short').
    """
    horizon, z = max(1, horizon_days // 7), z_for(ci)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        if len(pdf) < max(2 * seasonal_periods, 20):
            return _series_rows(pdf, 7, z, alpha=np.nan, beta=np.nan, gamma=np.nan)
        fitted, future, (a, b, g) = holt_winters_fit(pdf["y"].to_numpy(dtype=float), seasonal_periods, horizon)
        return _series_rows(pdf, 7, z, (fitted, future), alpha=a, beta=b, gamma=g)

    _ship_by_value()
    return _rounded_errors(weekly.groupBy("entity_id").applyInPandas(fit, FORECAST_SCHEMA))


# --- piecewise-linear trend with weekly and yearly seasonality -----------------


def _fourier(t_days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        w = 2 * np.pi * k * t_days / period
        cols += [np.sin(w), np.cos(w)]
    return np.column_stack(cols)


def trend_seasonal_fit(
    days: np.ndarray,
    y: np.ndarray,
    horizon: int,
    n_changepoints: int = 25,
    changepoint_range: float = 0.8,
    changepoint_prior_scale: float = 0.05,
    seasonality_prior_scale: float = 10.0,
):
    """Piecewise-linear trend plus weekly (order 3) and yearly (order 10)
    Fourier seasonality, after the model form of Taylor and Letham (2018).

    Fitted by ridge regression on the max-scaled series: the changepoint
    slopes and seasonal terms get Gaussian priors with the given scales,
    relative to the residual variance of an unpenalised fit.  Returns
    (fitted, forecast, residual sd) in the original units.
    """
    n = len(y)
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    all_days = np.concatenate([days, days[-1] + np.arange(1, horizon + 1)])
    span = float(days[-1] - days[0]) or 1.0
    t = (all_days - days[0]) / span
    n_cp = min(n_changepoints, max(0, int(changepoint_range * n) - 1))
    cps = np.linspace(0, changepoint_range, n_cp + 2)[1:-1] if n_cp > 0 else np.array([])
    trend_cols = [np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in cps]
    season = np.hstack([_fourier(all_days, 7.0, 3), _fourier(all_days, 365.25, 10)])
    X = np.column_stack(trend_cols + [season])
    Xh = X[:n]
    base_cols = 2
    n_trend = len(trend_cols)
    plain = np.linalg.lstsq(np.column_stack([Xh[:, :base_cols], Xh[:, n_trend:]]), ys, rcond=None)[0]
    resid = ys - np.column_stack([Xh[:, :base_cols], Xh[:, n_trend:]]) @ plain
    noise = max(float(np.var(resid)), 1e-6)
    penalty = np.zeros(X.shape[1])
    penalty[base_cols:n_trend] = noise / changepoint_prior_scale**2
    penalty[n_trend:] = noise / seasonality_prior_scale**2
    beta = np.linalg.solve(Xh.T @ Xh + np.diag(penalty), Xh.T @ ys)
    pred = X @ beta * scale
    fitted, future = pred[:n], pred[n:]
    sd = float(np.std(y - fitted, ddof=1)) if n > 1 else 0.0
    return fitted, future, sd


def trend_seasonal(daily: DataFrame, horizon_days: int = 90, ci: float = 0.95) -> DataFrame:
    """Fit trend and seasonality to each daily series and forecast
    ``horizon_days`` days.  Rows are as in ``holt_winters``; fits are floored
    at 0 too, and a series needs ``MIN_DAYS`` days."""
    z = z_for(ci)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        if len(pdf) < MIN_DAYS:
            return _series_rows(pdf, 1, z)
        days = (pd.to_datetime(pdf["ds"]) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(dtype=float)
        fitted, future, _ = trend_seasonal_fit(days, pdf["y"].to_numpy(dtype=float), horizon_days)
        return _series_rows(pdf, 1, z, (np.maximum(fitted, 0), future))

    _ship_by_value()
    return _rounded_errors(daily.groupBy("entity_id").applyInPandas(fit, TREND_SCHEMA))


def top_quantity_entities(po: DataFrame, group_col: str = "category", top_n: int = 10) -> DataFrame:
    """The ``top_n`` non-null groups by total ordered quantity, ties by name."""
    totals = po.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("_q")
    )
    return top_keys(totals, group_col, "_q", top_n)


def forecast_top_categories(
    po: DataFrame, top_n: int = 10, method: str = "holt_winters", horizon_days: int = 90, ci: float = 0.95
) -> DataFrame:
    """Forecast the ``top_n`` categories with the largest ordered quantity."""
    rows = po.join(top_quantity_entities(po, "category", top_n), "category", "left_semi")
    if method == "holt_winters":
        return holt_winters(demand_weekly(rows), horizon_days=horizon_days, ci=ci)
    if method == "trend_seasonal":
        return trend_seasonal(demand_daily(rows), horizon_days=horizon_days, ci=ci)
    raise ValueError(f"unknown method {method!r}")


def forecast_comparison(po: DataFrame, group_col: str | None = "category", horizon_days: int = 90) -> DataFrame:
    """Actual, fitted and future weekly values of both methods per series,
    with each method's in-sample MAPE on the weekly actuals.

    Daily trend-seasonal point forecasts are summed to weeks ending Sunday
    before they are compared with the weekly history.
    """
    weekly = demand_weekly(po, group_col)
    last = weekly.groupBy("entity_id").agg(F.max("ds").alias("last_actual_ds"))
    by_week = holt_winters(weekly, horizon_days=horizon_days).where("status = 'fitted'").select(
        "entity_id", "ds", F.lit("holt_winters").alias("method"), F.col("yhat").alias("value")
    )
    by_day = trend_seasonal(demand_daily(po, group_col), horizon_days=horizon_days).where("status = 'fitted'")
    # A week of the history sums its fitted days; a future week counts only if it is whole.
    summed = (
        by_day.withColumn("_week", week_ending("ds"))
        .join(last, "entity_id")
        .where((F.col("_week") > F.col("last_actual_ds")) | (F.col("kind") == "fitted"))
        .groupBy("entity_id", F.col("_week").alias("ds"), "last_actual_ds")
        .agg(F.sum("yhat").alias("value"), F.count(F.lit(1)).alias("_days"))
        .where((F.col("ds") <= F.col("last_actual_ds")) | (F.col("_days") == 7))
        .select("entity_id", "ds", F.lit("trend_seasonal").alias("method"), "value")
    )
    error = F.abs(F.col("value") - F.col("y")) / F.abs(F.nullif("y", F.lit(0.0)))
    mean_error = F.avg(error).over(Window.partitionBy("entity_id", "method"))
    fits = by_week.unionByName(summed).join(weekly, ["entity_id", "ds"], "left").withColumn(
        "mape", round_half_even(F.coalesce(100 * mean_error, F.lit(0.0)), 2)
    )
    actual = weekly.select(
        "entity_id", "ds", F.lit("actual").alias("method"), F.col("y").alias("value"), F.lit(None).cast("double").alias("mape")
    )
    kind = F.when(F.col("method") == "actual", "actual").when(F.col("ds") > F.col("last_actual_ds"), "forecast").otherwise("fitted")
    return (
        actual.unionByName(fits.drop("y"))
        .join(last, "entity_id")
        .select("entity_id", "ds", "method", kind.alias("kind"), "value", "mape", "last_actual_ds")
    )


def _errors(actual: np.ndarray, predicted: np.ndarray) -> tuple[float, float]:
    """MAE and MAPE as in ``forecast_accuracy``."""
    error, some = np.abs(actual - predicted), actual != 0
    mape = 100 * (error[some] / np.abs(actual[some])).mean() if some.any() else 0.0
    return float(np.rint(error.mean() * 100) / 100), float(np.rint(mape * 100) / 100)


def backtest_series(days: pd.Series, latest: pd.Timestamp, test_weeks: int, seasonal_periods: int = 52) -> pd.DataFrame:
    """Both methods' errors on the last whole weeks of one series, which neither has seen.

    ``days`` holds the ordered quantity by order day.  Weeks that end after ``latest`` are
    not whole and left out.
    """
    out = pd.DataFrame({"method": ["holt_winters", "trend_seasonal"], "train_weeks": 0, "status": "too_short",
                        "mae": np.nan, "mape": np.nan, "naive_mae": np.nan, "best": False})
    last_sunday = latest - pd.Timedelta(days=(latest.weekday() + 1) % 7)
    if days.empty or days.index.min() > last_sunday:
        return out
    own_sunday = days.index.max() + pd.Timedelta(days=6 - days.index.max().weekday())
    daily = days.reindex(pd.date_range(days.index.min(), min(own_sunday, last_sunday)), fill_value=0.0)
    weekly = daily.groupby(daily.index.to_period("W-SUN")).sum().to_numpy()
    train, test = weekly[:-test_weeks], weekly[-test_weeks:]
    if not len(train):
        return out
    out["train_weeks"] = len(train)
    out["naive_mae"] = _errors(test, np.full(len(test), train[-1]))[0]
    if len(train) >= max(2 * seasonal_periods, 20):
        _, future, _ = holt_winters_fit(train, seasonal_periods, test_weeks)
        out.loc[0, ["mae", "mape"]] = _errors(test, np.maximum(future, 0))
    daily = daily[: -7 * test_weeks]
    if len(daily) >= MIN_DAYS:
        number = (daily.index - pd.Timestamp("1970-01-01")).days.to_numpy(dtype=float)
        _, future, _ = trend_seasonal_fit(number, daily.to_numpy(), 7 * test_weeks)
        out.loc[1, ["mae", "mape"]] = _errors(test, np.maximum(future, 0).reshape(-1, 7).sum(axis=1))
    out.loc[out["mae"].notna(), "status"] = "fitted"
    if out["mae"].notna().any():
        out.loc[out["mae"].idxmin(), "best"] = True
    return out


def forecast_backtest(po: DataFrame, group_col: str = "category", test_weeks: int = 12) -> DataFrame:
    """How well both methods forecast each series' last ``test_weeks`` weeks from the weeks before.

    Two rows per entity: errors of the method, of repeating the last known week
    (naive_mae), and whether it is the better one; a tie goes to Holt-Winters.
    A method without enough weeks or days to learn from has status 'too_short'.
    """
    days = _entities(po, group_col).groupBy("entity_id", F.col("order_date").alias("ds")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("y")
    )
    latest = po.agg(F.max("order_date")).scalar()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        known = pdf[pdf["ds"].notna()]
        series = pd.Series(known["y"].to_numpy(), pd.to_datetime(known["ds"]))
        out = backtest_series(series, pd.Timestamp(pdf["latest"].iloc[0]), test_weeks)
        out.insert(0, "entity_id", pdf["entity_id"].iloc[0])
        return out

    _ship_by_value()
    return days.withColumn("latest", latest).groupBy("entity_id").applyInPandas(fit, BACKTEST_SCHEMA)


def forecast_status(fits: DataFrame) -> DataFrame:
    """One row per series from the rows of ``holt_winters``: length, mean, status, weeks forecast and errors."""
    past = F.col("step") == 0
    return fits.groupBy("entity_id").agg(
        F.count_if(past).alias("n_weeks"),
        F.avg("y").alias("mean_y"),
        F.max("status").alias("status"),
        F.count_if(~past).alias("forecast_weeks"),
        F.coalesce(F.max("mae"), F.lit(0.0)).alias("mae"),
        F.coalesce(F.max("mape"), F.lit(0.0)).alias("mape"),
    )


# DuckDB SQL stating each result over the stored tables; the tests compare with it.


def demand_series_sql(entity: str, where: str, weekly: bool) -> str:
    """DuckDB SQL for a zero-filled daily or weekly demand series."""
    ds = "order_date + CAST((7 - isodow(order_date)) % 7 AS INTEGER)" if weekly else "order_date"
    step = "7 DAY" if weekly else "1 DAY"
    return f"""
WITH s AS (SELECT {entity} AS entity_id, {ds} AS ds, CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS y
           FROM purchase_orders WHERE {where} GROUP BY ALL),
span AS (SELECT entity_id, min(ds) AS lo, max(ds) AS hi FROM s GROUP BY ALL),
g AS (SELECT entity_id, CAST(unnest(generate_series(lo, hi, INTERVAL {step})) AS DATE) AS ds FROM span)
SELECT g.entity_id, g.ds, coalesce(s.y, 0e0) AS y FROM g LEFT JOIN s ON s.entity_id = g.entity_id AND s.ds = g.ds
"""


DEMAND_DAILY_SQL = demand_series_sql("category", "category IS NOT NULL", weekly=False)
DEMAND_WEEKLY_SQL = demand_series_sql("category", "category IS NOT NULL", weekly=True)
TOTAL_WEEKLY_SQL = demand_series_sql("'total'", "TRUE", weekly=True)

DEMAND_SEASONALITY_SQL = f"""
SELECT CAST(year(ds) AS INTEGER) AS year, CAST(weekofyear(ds) AS INTEGER) AS week, avg(y) AS avg_quantity
FROM ({TOTAL_WEEKLY_SQL}) w GROUP BY ALL
"""
