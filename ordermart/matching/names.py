"""Exact and fuzzy matching of customer ids by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.functions.text import normalize_company_name, null_if_missing
from ordermart.operators.components import group_by_shared_values
from ordermart.operators.edit_distance import find_pairs_one_edit_apart
from ordermart.operators.joins import lookup
from ordermart.sources.scratch import materialize


def get_distinct_customer_names(raw: DataFrame) -> DataFrame:
    """Return distinct combinations of customer id, ``country`` and normalized name (``form``)."""
    customer_names = raw.select(
        null_if_missing("customer_id").alias("customer_id"),
        null_if_missing("country").alias("country"),
        normalize_company_name("customer_name").alias("form"),
    )
    return customer_names.filter("customer_id IS NOT NULL").distinct()


def find_similar_names(raw: DataFrame) -> DataFrame:
    """Find normalized names one edit apart within a country, with the customer count of each."""
    name_counts = (
        get_distinct_customer_names(raw).dropna().groupBy("country", "form").count()
    )
    return find_pairs_one_edit_apart(
        name_counts, "form", within=["country"]
    ).selectExpr(
        "a.country AS country",
        "a.form AS form_a",
        "b.form AS form_b",
        "a.count AS customers_a",
        "b.count AS customers_b",
    )


def find_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Group the ids that share a name within a country, transitively across renames."""
    names = materialize(get_distinct_customer_names(raw))
    members = materialize(
        group_by_shared_values(names, "customer_id", ["country", "form"])
    )
    group_sizes = members.groupBy("group").count()
    return lookup(members, group_sizes, ["group"], spread_by="customer_id").toDF(
        "customer_id", "group_id", "group_size"
    )
