"""Schemas for the order export, the change feed and the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DAY = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The columns of an order export, in their usual order. All arrive as strings.
EXPORT_COLUMNS = (
    "order_id",
    "document_date",
    "ship_date",
    "customer_id",
    "customer_name",
    "region",
    "country",
    "sales_segment",
    "material_code",
    "material_desc",
    "category",
    "vendor_id",
    "plant_code",
    "profit_center",
    "fulfillment_status",
    "currency",
    "quantity",
    "unit_price_usd",
    "discount_pct",
    "sap_batch_id",
)

# A landed file is rejected if any of these columns is missing.
REQUIRED_COLUMNS = (
    "order_id",
    "document_date",
    "ship_date",
    "customer_id",
    "material_code",
    "quantity",
    "unit_price_usd",
    "fulfillment_status",
)

DATE_COLUMNS = ("document_date", "ship_date")
NUMERIC_COLUMNS = ("quantity", "unit_price_usd", "discount_pct")

# Sort key for changes to the same order; the highest value is the latest version.
VERSION_COLUMNS = ("changed_at", "change_no")

_EXPORT_COLUMN_TYPES = dict.fromkeys(EXPORT_COLUMNS, _TEXT)

RAW_SCHEMA = _build_schema(row_no=_LONG, **_EXPORT_COLUMN_TYPES)
FEED_SCHEMA = _build_schema(
    change_no=_LONG, changed_at=_TIME, exported_at=_TIME, **_EXPORT_COLUMN_TYPES
)
LINES_SCHEMA = _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)
STAGING_SCHEMA = _build_schema(file_name=_TEXT, line_no=_LONG, **_EXPORT_COLUMN_TYPES)


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension table in the star schema.

    ``attributes`` are copied from a member's source order; ``derived`` pairs each derived
    column with the SQL expression that computes it.
    """

    name: str
    natural_id: str
    attributes: tuple[str, ...] = ()
    derived: tuple[tuple[str, str], ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"


CUSTOMER = Dimension(
    "customer", "customer_id", ("customer_name", "region", "country", "sales_segment")
)
PRODUCT = Dimension(
    "product",
    "material_code",
    ("material_desc", "category"),
    derived=(("product_line", "category"), ("is_active", "1")),
)
VENDOR = Dimension(
    "vendor",
    "vendor_id",
    derived=(("vendor_name", "'Vendor ' || coalesce(vendor_id, 'nan')"),),
)
PLANT = Dimension(
    "plant",
    "plant_code",
    derived=(("plant_name", "'Plant ' || coalesce(plant_code, 'nan')"),),
)
DIMENSIONS = (CUSTOMER, PRODUCT, VENDOR, PLANT)

FACT_TABLE = "fact_sales"

# The warehouse tables in load order: dimensions first, then the fact table.
STAR_SCHEMAS = {
    CUSTOMER.table: _build_schema(
        customer_key=_LONG,
        customer_id=_TEXT,
        customer_name=_TEXT,
        region=_TEXT,
        country=_TEXT,
        sales_segment=_TEXT,
    ),
    PRODUCT.table: _build_schema(
        product_key=_LONG,
        material_code=_TEXT,
        material_desc=_TEXT,
        category=_TEXT,
        product_line=_TEXT,
        is_active=_INT,
    ),
    VENDOR.table: _build_schema(vendor_key=_LONG, vendor_id=_TEXT, vendor_name=_TEXT),
    PLANT.table: _build_schema(plant_key=_LONG, plant_code=_TEXT, plant_name=_TEXT),
    FACT_TABLE: _build_schema(
        order_id=_TEXT,
        order_date_key=_INT,
        ship_date_key=_INT,
        customer_key=_LONG,
        product_key=_LONG,
        vendor_key=_LONG,
        plant_key=_LONG,
        profit_center=_TEXT,
        fulfillment_status=_TEXT,
        currency=_TEXT,
        quantity=_LONG,
        unit_price_usd=_DOUBLE,
        discount_pct=_DOUBLE,
        days_to_ship=_INT,
        sap_batch_id=_TEXT,
    ),
}

FACT_COLUMNS = tuple(STAR_SCHEMAS[FACT_TABLE].names)

# Supply chain tables. They reference warehouse keys, but no load job writes them.
SUPPLY_SCHEMAS = {
    "scm_order_promises": _build_schema(order_id=_TEXT, promised_date=_DAY),
    "scm_deliveries": _build_schema(
        delivery_no=_LONG, order_id=_TEXT, delivered_date=_DAY, quantity=_LONG
    ),
    "scm_purchase_orders": _build_schema(
        purchase_no=_LONG,
        product_key=_LONG,
        plant_key=_LONG,
        vendor_key=_LONG,
        ordered_date=_DAY,
        due_date=_DAY,
        received_date=_DAY,
        quantity=_LONG,
        unit_cost_usd=_DOUBLE,
    ),
    "scm_stock": _build_schema(
        bin_no=_LONG, product_key=_LONG, plant_key=_LONG, on_hand=_LONG
    ),
}
