"""Persistent views over the warehouse, available to any session that shares the catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ordermart.functions.text import quoted
from ordermart.session import map_concurrently

# Computed from the fact table at query time, so they always stay in sync with it.
DERIVED_VIEWS = {
    "dim_date": """
        SELECT year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS date_key,
               full_date, year(full_date) AS year, quarter(full_date) AS quarter,
               'Q' || quarter(full_date) AS quarter_name,
               month(full_date) AS month, day(full_date) AS day
        FROM (SELECT explode(sequence(make_date(first, 1, 1), make_date(last, 12, 31))) AS full_date
              FROM (SELECT int(min(least(order_date_key, ship_date_key)) DIV 10000) AS first,
                           int(max(greatest(order_date_key, ship_date_key)) DIV 10000) AS last
                    FROM {fact}))""",
    "yoy_revenue_analysis": """
        SELECT year, quarter_name, net_revenue,
               if(round(base, 8) != 0, round(100 * (net_revenue - base) / base, 1), NULL)
                   AS yoy_growth_pct
        FROM (SELECT *, max(net_revenue) OVER (PARTITION BY quarter_name ORDER BY year
                                               RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS base
              FROM (SELECT int(order_date_key DIV 10000) AS year,
                           'Q' || (order_date_key DIV 100 % 100 + 2) DIV 3 AS quarter_name,
                           sum(quantity * coalesce(unit_price_usd, 0)
                               * (1 - coalesce(discount_pct, 0))) AS net_revenue
                    FROM {fact} GROUP BY 1, 2))""",
}


def create_views(
    spark: SparkSession, namespace: str, location: str, table_queries: Mapping[str, str]
) -> None:
    """Create or replace a view for each entry in ``table_queries`` and ``DERIVED_VIEWS``."""
    prefix = quoted(namespace)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {prefix} LOCATION :at", args={"at": location}
    )
    derived_queries = {
        name: sql.format(fact=f"{prefix}.fact_sales")
        for name, sql in DERIVED_VIEWS.items()
    }
    for queries in (table_queries, derived_queries):
        statements = (
            f"CREATE OR REPLACE VIEW {prefix}.{n} AS {sql}"
            for n, sql in queries.items()
        )
        map_concurrently(spark, statements, spark.sql)


def parquet_sql(root: str, folders: Sequence[str], schema: StructType) -> str:
    """Build SQL to read Parquet ``folders``, combining those under ``root`` into a single glob."""
    relative_paths = [
        f.removeprefix(f"{root}/") for f in folders if f.startswith(f"{root}/")
    ]
    paths = [f for f in folders if not f.startswith(f"{root}/")]
    paths += [f"{root}/{{{','.join(relative_paths)}}}"] if relative_paths else []
    if not paths:
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    columns = ", ".join(schema.names)
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{quoted(p)}" for p in paths
    )
