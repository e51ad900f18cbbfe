"""Resolve customer ids into firms and build one master record per firm.

Ids that differ only in padding or case are first normalized to one account. Account pairs whose
names match exactly or are one edit apart are then scored: common names score lower, and location,
segment, discount and materials each raise or lower the score. Each mismatch penalty is scaled by
how often high-confidence matches in the data agree on that field. Pairs that reach the merge
threshold are clustered into firms by connected components.

Blocking avoids comparing all accounts with the same name. A blocking key is a name alone, or a name
plus one purchased material, and is used only if its block is small enough for a pair to reach the
threshold. That limit is derived from the scoring weights, so it loses no matches, and results do
not depend on id order. A pair's shared materials are counted over all of its purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    log2,
    regexp_replace,
    trim,
    upper,
    when,
    xxhash64,
)

from ordermart.functions.text import normalize_company_name, to_number
from ordermart.model.cleaning import nullify_missing
from ordermart.operators.components import connected_components
from ordermart.operators.edit_distance import find_pairs_one_edit_apart
from ordermart.operators.joins import (
    is_broadcastable,
    join_null_safe,
    lookup,
    lookup_all,
    split_by_keys,
)
from ordermart.session import run_concurrently
from ordermart.sources.scratch import materialize

# Maximum name scores. They halve when HALVING_HOLDERS other accounts share the name, more than one
# firm is likely to have. Beyond CROWD, chance matches grow, so each doubling costs one more point.
SAME_NAME, MISSPELT_NAME = 4.25, 1.5
HALVING_HOLDERS, CROWD = 8, 32
# (match, mismatch) weights. Missing values do not affect the score.
LOCATION_WEIGHTS = (1.0, -1.5)
SEGMENT_WEIGHTS = (0.5, -0.75)
DISCOUNT_WEIGHTS = (0.5, -0.75)
REGION_ONLY_WEIGHT = 0.25
# Weight per shared material, divided by the number of other same-name accounts that also buy it.
SHARED_MATERIAL_WEIGHT = 3.0
# Penalty for no shared material. Half applies if both bought TELLING_MATERIALS distinct materials.
NO_SHARED_MATERIAL, TELLING_MATERIALS = -1.5, 5
MERGE_SCORE_THRESHOLD = 4.0

# Agreement rates are smoothed with a prior of this many pairs that agree on every field.
PRIOR_PAIRS = 20

DISCOUNT_TOLERANCE = 0.02

_ATTRIBUTES = ("customer_name", "region", "country", "sales_segment")


def merge_customers(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per customer id in the export or stored dimension, with its master record.

    ``master_id`` is the firm's id with the most export rows, preferring trimmed uppercase ids,
    and ``is_master`` flags that id's row. Name, location and segment each take the firm's most
    frequent value, with ties broken by recency.
    """
    records = _union_customer_records(raw, customers)
    variants, purchases = run_concurrently(
        raw.sparkSession,
        lambda: materialize(_aggregate_variants(records)),
        lambda: materialize(_get_distinct_purchases(records)),
    )
    profiles = materialize(_build_account_profiles(variants, purchases))
    pairs = _with_match_score(
        _generate_candidate_pairs(variants, profiles, purchases), profiles, purchases
    )
    matches = pairs.filter(col("points") >= MERGE_SCORE_THRESHOLD)
    firms = connected_components(matches.select("a", "b")).toDF("account", "firm")
    firm_variants = _with_firms(variants, materialize(firms))

    ids = firm_variants.groupBy("firm", "customer_id").agg(
        expr("sum(export_rows) AS export_rows")
    )
    is_unnormalized = "customer_id != upper(trim(customer_id))"
    masters = ids.groupBy("firm").agg(
        expr(
            f"min_by(customer_id, struct({is_unnormalized}, -export_rows, customer_id)) AS master_id"
        ),
        expr("count(*) AS firm_ids"),
        expr("sum(export_rows) AS firm_export_rows"),
    )
    master_records = materialize(
        masters.join(_select_surviving_attributes(firm_variants), "firm")
    )
    return lookup(ids, master_records, ["firm"], spread_by="customer_id").selectExpr(
        "customer_id",
        "master_id",
        "customer_id = master_id AS is_master",
        *_ATTRIBUTES,
        "firm_ids",
        "firm_export_rows",
    )


def _union_customer_records(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Union export and stored customer records. Stored rows have no ``row_no``, so rank as oldest."""
    combined = nullify_missing(raw.unionByName(customers, allowMissingColumns=True))
    return combined.filter("customer_id IS NOT NULL")


def _normalized_account_id() -> Column:
    return upper(trim("customer_id"))


def _aggregate_variants(records: DataFrame) -> DataFrame:
    """Aggregate row counts and discounts per combination of customer id and attributes."""
    with_discount = records.withColumn("discount", to_number("discount_pct"))
    variants = with_discount.groupBy("customer_id", *_ATTRIBUTES).agg(
        expr("count(row_no) AS export_rows"),
        expr("max(row_no) AS last_row_no"),
        expr("sum(discount) FILTER (WHERE discount BETWEEN 0 AND 1) AS discount_sum"),
        expr("count_if(discount BETWEEN 0 AND 1) AS discounts"),
    )
    clean_name = regexp_replace(trim("customer_name"), " +", " ")
    keyed = variants.withColumns(
        {
            "account": _normalized_account_id(),
            "form": normalize_company_name("customer_name"),
        }
    )
    return keyed.withColumn("customer_name", when(isnotnull("form"), clean_name))


def _get_distinct_purchases(records: DataFrame) -> DataFrame:
    return (
        records.select(_normalized_account_id(), "material_code")
        .toDF("account", "material")
        .dropna()
        .distinct()
    )


def _build_account_profiles(variants: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return each account's latest location and segment, mean discount and material count."""
    latest_attributes = (
        expr(f"max(struct({name} IS NOT NULL, last_row_no, {name})).{name} AS {name}")
        for name in ("region", "country", "sales_segment")
    )
    profiles = variants.groupBy("account").agg(
        *latest_attributes,
        expr("try_divide(sum(discount_sum), sum(discounts)) AS discount"),
    )
    material_counts = purchases.groupBy("account").agg(expr("count(*) AS bought"))
    return profiles.join(material_counts, "account", "left").fillna({"bought": 0})


def _prefilter_by_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop most rows not in ``accounts`` to reduce the shuffle, unless it can be broadcast."""
    return (
        df
        if is_broadcastable(accounts)
        else split_by_keys(df, accounts, ["account"])[0]
    )


def _with_firms(variants: DataFrame, firms: DataFrame) -> DataFrame:
    """Add ``firm`` to ``variants``. Most accounts are their own firm and skip the join."""
    candidates, unmatched = split_by_keys(variants, firms, ["account"])
    joined = materialize(
        lookup(candidates, firms, ["account"], spread_by="last_row_no")
    )
    combined = joined.unionByName(unmatched, allowMissingColumns=True)
    return combined.withColumn("firm", coalesce("firm", "account"))


def _name_score(base_score: float | Column, name_frequency: Column) -> Column:
    return base_score / (1 + ((name_frequency - 1) / HALVING_HOLDERS) ** 3) - log2(
        1 + name_frequency / CROWD
    )


def _material_score(shared_count: Column, block_size: Column) -> Column:
    return coalesce(SHARED_MATERIAL_WEIGHT * shared_count / (block_size - 1), lit(0))


def _can_reach_merge_threshold(
    name_score: Column, material_count: Column, block_size: Column
) -> Column:
    """Check whether a pair in a block of ``block_size`` would merge if all other fields matched.

    A pair's shared materials are bounded by the ``material_count`` of either account.
    """
    max_gain = (
        LOCATION_WEIGHTS[0]
        + SEGMENT_WEIGHTS[0]
        + DISCOUNT_WEIGHTS[0]
        + _material_score(material_count, block_size)
    )
    return name_score + max_gain >= MERGE_SCORE_THRESHOLD


def _build_name_blocking_keys(variants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each account's name blocking keys, and the pairs of names one edit apart."""
    account_forms = materialize(variants.select("account", "form").dropna().distinct())
    # Name forms unique to one account all score the same. Collapse them into one blocking key
    # so that the account's purchases are not duplicated for each typo.
    name_key = expr(
        "if(count(*) = 1, 'account ' || min(account), 'form ' || form) AS name"
    )
    forms = materialize(
        account_forms.groupBy("form").agg(expr("count(*) AS holders"), name_key)
    )
    one_edit_pairs = find_pairs_one_edit_apart(forms, "form").selectExpr(
        "a.name AS x_name", "b.name AS y_name"
    )
    similar_names = materialize(one_edit_pairs.filter("x_name != y_name").distinct())
    paired_names = similar_names.selectExpr("explode(array(x_name, y_name)) AS name")
    candidate_forms = forms.join(
        paired_names.union(forms.filter("holders > 1").select("name")), "name", "semi"
    )
    names = lookup(account_forms, candidate_forms, ["form"], spread_by="account")
    return names.drop("form").dropna().distinct(), similar_names


def _generate_candidate_pairs(
    variants: DataFrame, profiles: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return all pairs that could merge, with ``name_points`` and smallest block size (``sharers``).

    Pairs are ordered so that account ``a`` has bought no more materials than ``b``.
    """
    names, similar_names = _build_name_blocking_keys(variants)
    names = materialize(names.join(profiles.select("account", "bought"), "account"))
    candidate_purchases = _prefilter_by_accounts(purchases, names)
    with_material = lookup(
        candidate_purchases, names, ["account"], spread_by="material"
    ).dropna()
    # A null material marks a name-only blocking key.
    keyed = materialize(with_material.unionByName(names, allowMissingColumns=True))
    block_sizes = materialize(keyed.groupBy("name", "material").count())
    min_block_size = expr("if(material IS NULL, NULL, greatest(count, 2))")
    max_name_score = _name_score(SAME_NAME, col("holders"))
    members = lookup(keyed, block_sizes, ["name", "material"], spread_by="account")
    members = materialize(
        members.filter(
            _can_reach_merge_threshold(max_name_score, col("bought"), min_block_size)
        )
    )
    x, y = (
        members.selectExpr(f"name AS {s}_name", "material", f"struct(*) AS {s}")
        for s in "xy"
    )

    exact_pairs = join_null_safe(x, y.toDF(*x.columns[:2], "y"), x.columns[:2], "inner")
    exact_pairs = exact_pairs.filter("x.account < y.account").selectExpr(
        "x", "y", f"{SAME_NAME}D AS base", "x.holders", "x.count"
    )
    # A fuzzy name match cannot reach the threshold without a shared material.
    with_similar_name = lookup(x, similar_names, ["x_name"], spread_by="material")
    fuzzy_pairs = with_similar_name.join(y, ["y_name", "material"]).selectExpr(
        "x", "y", f"{MISSPELT_NAME}D", "x.holders + y.holders", "x.count + y.count"
    )
    sort_keys = "struct(x.bought, x.account), struct(y.bought, y.account)"
    pairs = (
        exact_pairs.union(fuzzy_pairs.filter("x.account != y.account"))
        .groupBy(
            expr(f"least({sort_keys}).account AS a"),
            expr(f"greatest({sort_keys}).account AS b"),
            expr("least(x.bought, y.bought) AS bought"),
            _name_score(col("base"), col("holders")).alias("name_points"),
        )
        .agg(expr("min(count) FILTER (WHERE x.material IS NOT NULL) AS sharers"))
    )
    return materialize(
        pairs.filter(
            _can_reach_merge_threshold(*map(col, ("name_points", "bought", "sharers")))
        )
    )


def _count_shared_materials(pairs: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count the materials bought by both accounts, omitting pairs that share none."""
    distinct_pairs = pairs.select("a", "b").distinct()
    a_purchases = lookup(
        purchases.toDF("a", "material"), distinct_pairs, ["a"], spread_by="material"
    )
    shared_purchases = a_purchases.join(
        purchases.toDF("b", "material"), ["b", "material"]
    )
    return shared_purchases.groupBy("a", "b").agg(expr("count(*) AS shared"))


def _compare_pairs(
    pairs: DataFrame, profiles: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Add a match flag per field to each pair; the flag is null if either value is missing."""
    paired_accounts = pairs.selectExpr("explode(array(a, b)) AS account")
    shared_counts = _count_shared_materials(
        pairs, _prefilter_by_accounts(purchases, paired_accounts)
    )
    pairs = materialize(
        pairs.join(shared_counts, ["a", "b"], "left").fillna({"shared": 0})
    )
    profile_lookups = [
        (
            profiles.selectExpr(f"account AS {join_key}", f"struct(*) AS {alias}"),
            [join_key],
        )
        for join_key, alias in (("a", "x"), ("b", "y"))
    ]
    enriched = lookup_all(
        pairs.withColumn("pair", xxhash64("a", "b")), profile_lookups, spread_by="pair"
    )
    return enriched.selectExpr(
        *pairs.columns,
        "x.country = y.country AS country",
        "x.region = y.region AS region",
        "x.sales_segment = y.sales_segment AS segment",
        f"round(abs(x.discount - y.discount), 6) <= {DISCOUNT_TOLERANCE} AS discount",
    ).withColumn("materials", expr("if(bought > 0, shared > 0, NULL)"))


def _with_match_score(
    pairs: DataFrame, profiles: DataFrame, purchases: DataFrame
) -> DataFrame:
    comparisons = materialize(_compare_pairs(pairs, profiles, purchases))
    confident_matches = comparisons.filter(
        f"country AND name_points + {LOCATION_WEIGHTS[0]} >= {MERGE_SCORE_THRESHOLD}"
    )
    rate_exprs = (
        f"(count_if({name}) + {PRIOR_PAIRS}) / (count({name}) + {PRIOR_PAIRS}) AS {name}"
        for name in ("country", "segment", "discount", "materials")
    )
    agreement_rates = confident_matches.selectExpr(*rate_exprs).first()

    def score_field(
        name: str, match_weight: float, mismatch_weight: float | Column
    ) -> Column:
        penalty = when(~col(name), mismatch_weight * agreement_rates[name]).otherwise(0)
        return when(col(name), match_weight).otherwise(penalty)

    region_only_match = expr("region AND country IS NOT TRUE")
    material_count = col("bought")
    score = (
        col("name_points")
        + when(region_only_match, REGION_ONLY_WEIGHT).otherwise(
            score_field("country", *LOCATION_WEIGHTS)
        )
        + score_field("segment", *SEGMENT_WEIGHTS)
        + score_field("discount", *DISCOUNT_WEIGHTS)
        + score_field(
            "materials",
            0,
            NO_SHARED_MATERIAL * material_count / (material_count + TELLING_MATERIALS),
        )
        + _material_score(col("shared"), col("sharers"))
    )
    return comparisons.withColumn("points", score)


def _select_surviving_attributes(firm_variants: DataFrame) -> DataFrame:
    """Select each firm's most frequent name, segment and location (region and country as a pair)."""
    value_counts = (
        firm_variants.selectExpr(
            "firm",
            "export_rows",
            "last_row_no",
            """stack(3, 'name', customer_name, NULL, 'segment', sales_segment, NULL,
                        'place', country, region) AS (attribute, value, region)""",
        )
        .groupBy("firm", "attribute", "value", "region")
        .agg(expr("sum(export_rows) AS votes"), expr("max(last_row_no) AS last_row_no"))
    )
    priority = "struct(value IS NOT NULL, region IS NOT NULL, votes, last_row_no, value, region)"
    column_sources = {
        "customer_name": ("name", "value"),
        "region": ("place", "region"),
        "country": ("place", "value"),
        "sales_segment": ("segment", "value"),
    }
    return value_counts.groupBy("firm").agg(
        *(
            expr(
                f"max_by({field}, {priority}) FILTER (WHERE attribute = '{attribute}') AS {name}"
            )
            for name, (attribute, field) in column_sources.items()
        )
    )
