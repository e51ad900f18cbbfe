"""Readers for the input tables in a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.schema import (
    CUSTOMER,
    FACT_TABLE,
    FEED_SCHEMA,
    LINES_SCHEMA,
    PLANT,
    PRODUCT,
    RAW_SCHEMA,
    STAR_SCHEMAS,
    SUPPLY_SCHEMAS,
    VENDOR,
)
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.warehouse import Warehouse

RAW_TABLE = "stg_erp_raw"
FEED_TABLE = "stg_erp_delta"
LINES_TABLE = "erp_export_lines"


def physical_table_name(table: str) -> str:
    """Return the name under which a star schema table is stored in a data folder."""
    return f"dw_{table}"


class Tables:
    """A folder with one Parquet file or directory per table, read with explicit schemas.

    If a load has published a warehouse in the folder, star schema tables are read from it instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def raw(self) -> DataFrame:
        """The full order export, with values as unparsed strings."""
        return self._read(RAW_TABLE, RAW_SCHEMA)

    @property
    def feed(self) -> DataFrame:
        """The change feed: the full order row after each change, delivered at least once."""
        return self._read(FEED_TABLE, FEED_SCHEMA)

    @property
    def export_lines(self) -> DataFrame:
        """Landed CSV exports, one row per line."""
        return self._read(LINES_TABLE, LINES_SCHEMA)

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT_TABLE)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMER.table)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCT.table)

    @property
    def vendors(self) -> DataFrame:
        return self.table(VENDOR.table)

    @property
    def plants(self) -> DataFrame:
        return self.table(PLANT.table)

    @property
    def promises(self) -> DataFrame:
        return self._supply_table("scm_order_promises")

    @property
    def deliveries(self) -> DataFrame:
        return self._supply_table("scm_deliveries")

    @property
    def purchases(self) -> DataFrame:
        return self._supply_table("scm_purchase_orders")

    @property
    def stock(self) -> DataFrame:
        return self._supply_table("scm_stock")

    def table(self, name: str) -> DataFrame:
        """Read a star schema table, such as ``fact_sales``."""
        if name in self._published:
            return self._published.table(name)
        return self._read(physical_table_name(name), STAR_SCHEMAS[name])

    def star(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_SCHEMAS}

    def branch(self, target: str | None = None) -> Warehouse:
        """Open the warehouse at ``target``. If new, shallow-clone this folder's star schema."""
        warehouse = Warehouse(self.spark, target or new_scratch_path(self.spark))
        if FACT_TABLE not in warehouse:
            if FACT_TABLE in self._published:
                warehouse.adopt_all(self._published)
            else:
                warehouse.adopt_star(
                    {
                        name: self.path(physical_table_name(name))
                        for name in STAR_SCHEMAS
                    }
                )
            warehouse.publish()
        return warehouse

    @cached_property
    def _published(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    def _supply_table(self, name: str) -> DataFrame:
        return self._read(name, SUPPLY_SCHEMAS[name])

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))
