"""Lazy access to the six stored tables of a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from buyline.sources.conform import conform_types
from buyline.sources.readers import read_table
from buyline.sources.releases import current_outputs, read_output
from buyline.sources.schemas import CONTRACT_PRICES, TABLE_NAMES
from buyline.sources.writers import DELIVERY_KEY_COLUMNS, DELIVERY_KEYS


class Tables:
    """The purchasing tables stored in ``folder``, each read on first use
    and conformed to its declared schema."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark, self.folder, self.fmt = spark, folder, fmt

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, self.fmt)

    @cached_property
    def vendor_master(self) -> DataFrame:
        return self._read("vendor_master")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def contracts(self) -> DataFrame:
        return self._read("contracts")

    @cached_property
    def purchase_orders(self) -> DataFrame:
        return self._read("purchase_orders")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self._read("deliveries")

    @cached_property
    def quality_inspections(self) -> DataFrame:
        return self._read("quality_inspections")

    @cached_property
    def delivery_keys(self) -> DataFrame:
        """The ids of deliveries with their order and vendor; stored by delivery_id in a bucketed folder."""
        if DELIVERY_KEYS in current_outputs(self.spark, self.folder):
            return read_output(self.spark, self.folder, DELIVERY_KEYS)
        return self.deliveries.select(*DELIVERY_KEY_COLUMNS)

    @cached_property
    def contract_prices(self) -> DataFrame:
        """Prices of the contracts over time, a table beside the six."""
        return conform_types(read_output(self.spark, self.folder, "contract_prices.parquet"), CONTRACT_PRICES)

    def all(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}
