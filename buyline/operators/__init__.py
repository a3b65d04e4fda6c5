"""Analyses as functions from DataFrames to DataFrames.

Modules: enrich (row labels and filters), quality (validation rules),
spend, vendors (scorecards), inventory, cost, forecast, kpis, reports.
"""
