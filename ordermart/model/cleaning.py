"""Clean the raw export into one typed, repaired row per order.

The steps run in a fixed order because each depends on the previous one: deduplicate to each
order's first row, parse it, quarantine invalid rows, then repair the rest. Throughout,
``missing`` specifies the tokens treated as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from ordermart.errors import DataRejected
from ordermart.functions import repairs
from ordermart.functions.dates import whole_days_between
from ordermart.functions.text import (
    MISSING_TOKENS,
    MissingTokens,
    evaluate_once,
    is_present,
    null_if_missing,
    to_number,
    to_timestamp,
)
from ordermart.operators.dedup import deduplicate_by_key
from ordermart.operators.quantiles import median
from ordermart.schema import DATE_COLUMNS, EXPORT_COLUMNS, NUMERIC_COLUMNS
from ordermart.sources.scratch import materialize


def nullify_missing(export: DataFrame) -> DataFrame:
    """Replace missing-value tokens in the export with null, leaving other values unchanged."""
    return export.withColumns({name: null_if_missing(name) for name in EXPORT_COLUMNS})


def with_defect(
    export: DataFrame,
    required: Sequence[str] = (),
    missing: MissingTokens = MISSING_TOKENS,
) -> DataFrame:
    """Add a ``typed`` struct of parsed dates and numbers and a ``defect`` column to the export.

    A row is invalid if a ``required`` value is missing, a date fails to parse, or a number is
    present but fails to parse. ``defect`` names the first failing column, or is null if valid.
    """
    parsed_values = struct(
        *(to_timestamp(name).alias(name) for name in DATE_COLUMNS),
        *(to_number(name).alias(name) for name in NUMERIC_COLUMNS),
    )
    violations = [
        *(when(~is_present(name, missing), name) for name in required),
        *(when(isnull(f"typed.{name}"), name) for name in DATE_COLUMNS),
        *(
            when(isnull(f"typed.{c}") & is_present(c, missing), c)
            for c in NUMERIC_COLUMNS
        ),
    ]
    typed = export.withColumn("typed", evaluate_once(parsed_values))
    return typed.withColumn("defect", coalesce(*violations))


def parse_rows(
    export: DataFrame,
    required: Sequence[str] = (),
    missing: MissingTokens = MISSING_TOKENS,
) -> DataFrame:
    """Parse the export's dates and numbers, and convert missing values to null.

    Rows with a ``defect`` keep their raw values in the ``source`` struct.
    """
    columns = {
        **{name: null_if_missing(name, missing) for name in EXPORT_COLUMNS},
        **{name: expr(f"typed.{name}") for name in (*DATE_COLUMNS, *NUMERIC_COLUMNS)},
        "source": expr(
            f"if(defect IS NULL, NULL, struct({', '.join(EXPORT_COLUMNS)}))"
        ),
    }
    return with_defect(export, required, missing).withColumns(columns).drop("typed")


def first_rows(raw: DataFrame, missing: MissingTokens = MISSING_TOKENS) -> DataFrame:
    """Return the parsed first row of each order, valid or not. Missing ids count as one order."""
    keyed = raw.withColumn("_order", null_if_missing("order_id", missing))
    return parse_rows(
        deduplicate_by_key(keyed, ["_order"], ["row_no"]).drop("_order"),
        missing=missing,
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("defect IS NULL").drop("defect", "source")


def get_quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and the failing column as ``reason``."""
    metadata_columns = [
        c for c in parsed.columns if c not in (*EXPORT_COLUMNS, "defect", "source")
    ]
    return parsed.filter("defect IS NOT NULL").selectExpr(
        *metadata_columns, "source.*", "defect AS reason"
    )


def require_empty_quarantine(quarantine: DataFrame) -> None:
    """Raise ``DataRejected`` listing the failing columns if any rows were quarantined."""
    counts = dict(quarantine.groupBy("reason").count().collect())
    if counts:
        summary = ", ".join(
            f"{name} ({row_count} rows)" for name, row_count in sorted(counts.items())
        )
        raise DataRejected(f"Unreadable values in {summary}", sum(counts.values()))


def median_price(orders: DataFrame) -> float | None:
    """Compute the exact median absolute price of valid orders before repair."""
    return median(orders.selectExpr("abs(unit_price_usd) AS price"), "price")


def approximate_median_price(
    orders: DataFrame, rank_error: float = 2.5e-4
) -> float | None:
    """Approximate the median price to a relative ``rank_error`` in one pass with bounded memory."""
    prices = orders.selectExpr("abs(unit_price_usd) AS price")
    return next(iter(prices.approxQuantile("price", [0.5], rank_error)), None)


def repair_orders(
    orders: DataFrame, fill_price: float | None, label_materials: bool = False
) -> DataFrame:
    """Repair valid orders and derive their revenue and days to ship.

    Missing prices are imputed with ``fill_price``. Missing descriptions stay null unless
    ``label_materials`` is set. Text columns that the caller has dropped are skipped.
    """
    repair_exprs = {
        "fulfillment_status": repairs.standardize_status(col("fulfillment_status")),
        "ship_date": repairs.repair_ship_date(col("ship_date"), col("document_date")),
        "unit_price_usd": repairs.repair_price(col("unit_price_usd"), fill_price),
        "quantity": repairs.default_quantity(col("quantity")),
        "customer_name": repairs.default_customer_name(col("customer_name")),
        "material_desc": repairs.default_material_desc(
            col("material_desc"), label_materials
        ),
    }
    repaired = orders.withColumns(
        {name: repair_exprs[name] for name in orders.columns if name in repair_exprs}
    )
    gross = repairs.gross_revenue(col("quantity"), col("unit_price_usd"))
    return repaired.withColumns(
        {
            "gross_revenue_usd": gross,
            "net_revenue_usd": repairs.net_revenue(gross, col("discount_pct")),
            "days_to_ship": whole_days_between("document_date", "ship_date"),
        }
    )


def get_valid_orders(
    raw: DataFrame,
    columns: Sequence[str] = EXPORT_COLUMNS,
    missing: MissingTokens = MISSING_TOKENS,
) -> DataFrame:
    """Return the export's valid orders before repair, materialized for reuse across passes.

    Text columns not in ``columns`` are pruned, so they are neither read nor shuffled.
    """
    unused_columns = set(EXPORT_COLUMNS) - {*columns, *DATE_COLUMNS, *NUMERIC_COLUMNS}
    return materialize(get_valid_rows(first_rows(raw, missing)).drop(*unused_columns))


def clean_orders(
    raw: DataFrame,
    columns: Sequence[str] = EXPORT_COLUMNS,
    strict: bool = False,
    missing: MissingTokens = MISSING_TOKENS,
) -> DataFrame:
    """Return one cleaned row per valid order, with its dates, numbers and the text ``columns``.

    If ``strict`` is set, invalid orders raise an error instead of being dropped.
    """
    if strict:
        require_empty_quarantine(get_quarantined_rows(first_rows(raw, missing)))
    orders = get_valid_orders(raw, columns, missing)
    return repair_orders(orders, median_price(orders))


def clean_orders_without_price_fill(raw: DataFrame) -> DataFrame:
    """Like :func:`clean_orders`, but leave missing prices null, which avoids materialization."""
    return repair_orders(get_valid_rows(first_rows(raw)), fill_price=None)
