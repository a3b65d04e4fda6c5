"""Demand series and forecast plans over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyline.operators import forecast
from buyline.plans.tables import Tables


def demand_daily(spark: SparkSession, data_dir: str, group_col: str | None = "category") -> DataFrame:
    """Zero-filled daily demand per category."""
    return forecast.demand_daily(Tables(spark, data_dir).purchase_orders, group_col)


def demand_weekly(spark: SparkSession, data_dir: str, group_col: str | None = "category") -> DataFrame:
    """Zero-filled weekly demand per category."""
    return forecast.demand_weekly(Tables(spark, data_dir).purchase_orders, group_col)


def demand_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly demand by calendar year and ISO week."""
    return forecast.demand_seasonality(forecast.demand_weekly(Tables(spark, data_dir).purchase_orders, None))


def forecast_holt_winters(spark: SparkSession, data_dir: str, group_col: str | None = "category") -> DataFrame:
    """Holt-Winters forecasts per weekly category series."""
    return forecast.holt_winters(forecast.demand_weekly(Tables(spark, data_dir).purchase_orders, group_col))


def forecast_trend_seasonal(spark: SparkSession, data_dir: str, group_col: str | None = "category") -> DataFrame:
    """Trend-and-seasonality forecasts per daily category series."""
    return forecast.trend_seasonal(forecast.demand_daily(Tables(spark, data_dir).purchase_orders, group_col))


def forecast_top_categories(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Holt-Winters forecasts for the categories with the largest ordered quantity."""
    return forecast.forecast_top_categories(Tables(spark, data_dir).purchase_orders, top_n)


def forecast_comparison(spark: SparkSession, data_dir: str, group_col: str | None = "category") -> DataFrame:
    """Both methods' fitted and future weekly values per category, with their errors."""
    return forecast.forecast_comparison(Tables(spark, data_dir).purchase_orders, group_col)


def forecast_backtest(spark: SparkSession, data_dir: str, test_weeks: int = 12) -> DataFrame:
    """Errors of both methods on each category's latest weeks, held back from them."""
    return forecast.forecast_backtest(Tables(spark, data_dir).purchase_orders, test_weeks=test_weeks)
