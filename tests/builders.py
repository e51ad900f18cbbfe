"""Builders for small test tables. All companies, orders and prices are fictional."""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.schema import (
    FACT_TABLE,
    FEED_SCHEMA,
    LINES_SCHEMA,
    RAW_SCHEMA,
    STAR_SCHEMAS,
    SUPPLY_SCHEMAS,
)
from ordermart.sources.tables import (
    FEED_TABLE,
    LINES_TABLE,
    RAW_TABLE,
    physical_table_name,
)

SCHEMAS = {
    RAW_TABLE: RAW_SCHEMA,
    FEED_TABLE: FEED_SCHEMA,
    LINES_TABLE: LINES_SCHEMA,
    **{physical_table_name(name): schema for name, schema in STAR_SCHEMAS.items()},
    **SUPPLY_SCHEMAS,
}

VALID_ORDER = {
    "order_id": "O1",
    "document_date": "2023-01-10",
    "ship_date": "2023-01-12",
    "customer_id": "C1",
    "customer_name": "Acme",
    "region": "EMEA",
    "country": "DE",
    "sales_segment": "Retail",
    "material_code": "M1",
    "material_desc": "Bolt",
    "category": "Parts",
    "vendor_id": "V1",
    "plant_code": "P1",
    "profit_center": "PC1",
    "fulfillment_status": "Delivered",
    "currency": "USD",
    "quantity": "2",
    "unit_price_usd": "10.00",
    "discount_pct": "0",
    "sap_batch_id": "B1",
}

VALID_SALE = {
    "order_date_key": 20220110,
    "customer_key": 1,
    "product_key": 1,
    "vendor_key": 1,
    "plant_key": 1,
    "profit_center": "PC1",
    "fulfillment_status": "Delivered",
    "currency": "USD",
    "quantity": 1,
    "unit_price_usd": 10.0,
    "discount_pct": 0.0,
    "days_to_ship": 0,
    "sap_batch_id": "B1",
}

ONE_MEMBER_DIMENSIONS = {
    "dw_dim_customer": [{"customer_key": 1, "customer_id": "C1", "region": "EMEA"}],
    "dw_dim_product": [{"product_key": 1, "material_code": "M1", "category": "Parts"}],
    "dw_dim_vendor": [{"vendor_key": 1, "vendor_id": "V1"}],
    "dw_dim_plant": [{"plant_key": 1, "plant_code": "P1"}],
}


def orders(*overrides: dict) -> list[dict]:
    """Build export rows, numbered from 1, by applying each override to a valid order."""
    return [
        {**VALID_ORDER, "row_no": n, "order_id": f"O{n}", **row}
        for n, row in enumerate(overrides, start=1)
    ]


def make_sales(*overrides: dict) -> list[dict]:
    """Build fact rows whose ship date defaults to the order date."""
    rows = [
        {**VALID_SALE, "order_id": f"S{n}", **row}
        for n, row in enumerate(overrides, start=1)
    ]
    return [{"ship_date_key": row["order_date_key"], **row} for row in rows]


def change(
    number: int, order_id: str | None, day: int, exported: int = 0, **overrides
) -> dict:
    """Build a change record dated ``day`` of January 2023, exported that morning by default."""
    return {
        **VALID_ORDER,
        "change_no": number,
        "changed_at": datetime(2023, 1, day),
        "exported_at": datetime(2023, 1, exported or day, 6),
        "order_id": order_id,
        **overrides,
    }


def make_df(spark: SparkSession, rows: Sequence[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def export(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(spark, orders(*overrides), RAW_SCHEMA)


def fact(spark: SparkSession, *overrides: dict) -> DataFrame:
    return make_df(spark, make_sales(*overrides), STAR_SCHEMAS[FACT_TABLE])


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def write_parquet(path: Path, rows: Sequence[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_data_folder(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def write_csv(
    path: Path, rows: Sequence[dict], columns: Sequence[str] = RAW_SCHEMA.names
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or as scalars if one column is given, sorted with nulls last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
