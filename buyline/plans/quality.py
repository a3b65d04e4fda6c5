"""Data-quality plans over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyline.operators import quality
from buyline.plans.tables import Tables


def _rules(spark: SparkSession, data_dir: str, *rules: str) -> DataFrame:
    return quality.dq_issues(Tables(spark, data_dir).all(), rules)


def dq_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty tables and missing required columns."""
    return _rules(spark, data_dir, "empty_table", "missing_columns")


def dq_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in required columns."""
    return _rules(spark, data_dir, "null_values")


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier primary key."""
    return _rules(spark, data_dir, "duplicate_pk")


def dq_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric values outside their plausible ranges."""
    return _rules(spark, data_dir, "out_of_range")


def dq_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded values outside their allowed lists."""
    return _rules(spark, data_dir, "invalid_category")


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows without a parent row."""
    return _rules(spark, data_dir, "fk_violation")


def dq_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total differs from quantity × price by more than 2%."""
    return _rules(spark, data_dir, "amount_mismatch")


def dq_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders requested for delivery before they were placed."""
    return _rules(spark, data_dir, "delivery_before_order")


def dq_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections with more defects than units."""
    return _rules(spark, data_dir, "defects_exceed_qty")


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule over every table, with the pass verdict."""
    return quality.dq_report(Tables(spark, data_dir).all())
