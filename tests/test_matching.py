"""Tests for customer entity resolution and master records, using synthetic companies."""

import hashlib

import pytest
from pyspark.sql.functions import md5, trim, upper

from ordermart.matching.master_records import merge_customers
from ordermart.schema import STAR_SCHEMAS
from tests.builders import export, make_df, values

DUPLICATE_CUSTOMER_PAIRS = {7: 5, 11: 0}


def make_customer_orders(customer_id, name, materials, **attributes):
    return [
        {
            "customer_id": customer_id,
            "customer_name": name,
            "material_code": material,
            **attributes,
        }
        for material in materials
    ]


@pytest.fixture(scope="module")
def tables(spark):
    raw_df = export(
        spark,
        *make_customer_orders("A1", "Alder Works Ltd", "abc"),
        *make_customer_orders("A1", "Aldre Works Ltd", "a"),
        *make_customer_orders(" a1", None, "a", country="N/A"),
        *make_customer_orders("A2", "ALDER WORKS, LTD.", "x", sales_segment="Web Shop"),
        *make_customer_orders("A2", "Birch Rail", "y"),
        *make_customer_orders("A3", "Birch  Rail", "z"),
        *make_customer_orders("T1", "Tamarind Foods", "mno"),
        *make_customer_orders("T2", "Tamarind Fods", "mno"),
        *make_customer_orders("T3", "Tamarind Woods", "pq"),
        *make_customer_orders("E1", "Elm Marine", "r"),
        *make_customer_orders("E2", "Elm Marine", "s", country="FR"),
        *make_customer_orders(
            "E3", "Elm Marine", "t", country="JP", region="APAC", discount_pct="0.2"
        ),
        *(
            row
            for n in range(12)
            for row in make_customer_orders(f"W{n}", "Cash Sale", [f"w{n}"])
        ),
        *(
            row
            for n in range(10)
            for row in make_customer_orders(f"X{n}", "Counter Sale", [f"x{n}"])
        ),
        *(
            row
            for n in range(11)
            for row in make_customer_orders(f"Y{n}", "Walk In", [f"y{n}"])
        ),
        *(
            row
            for n in range(12)
            for row in make_customer_orders(
                f"Z{n}", "Sundry", [f"z{DUPLICATE_CUSTOMER_PAIRS.get(n, n)}"]
            )
        ),
        *make_customer_orders("D1", "Dover Tools", "def"),
        *make_customer_orders(
            "D2", "Dover Tools", "ghi", sales_segment="Web Shop", discount_pct="0.2"
        ),
        *make_customer_orders("U1", "Unknown", "u"),
        *make_customer_orders("U2", "Unknown", "u"),
        *make_customer_orders(None, "Alder Works Ltd", "a"),
    )
    existing_customers = [
        {
            "customer_key": 1,
            "customer_id": "A0",
            "customer_name": "Birch Rail",
            "country": "DE",
        }
    ]
    return raw_df, make_df(spark, existing_customers, STAR_SCHEMAS["dim_customer"])


@pytest.fixture(scope="module")
def records(tables):
    merged_rows = merge_customers(*tables).collect()
    assert len({row.customer_id for row in merged_rows}) == len(merged_rows)
    return {row.customer_id: row for row in merged_rows}


def get_matched_customer_ids(records, customer_id):
    return {
        key
        for key, row in records.items()
        if row.master_id == records[customer_id].master_id
    }


def test_ids_match_transitively_across_spellings_renames_and_existing_dimension(
    records,
):
    assert get_matched_customer_ids(records, "A1") == {"A0", "A1", " a1", "A2", "A3"}


def test_misspelled_name_matches_only_with_shared_materials(records):
    assert get_matched_customer_ids(records, "T1") == {"T1", "T2"}


def test_cross_country_name_match_requires_additional_evidence(records):
    assert get_matched_customer_ids(records, "E1") == {"E1", "E2"}


def test_common_and_placeholder_names_do_not_match(records):
    assert all(
        get_matched_customer_ids(records, key) == {key}
        for key in records
        if key[0] in "UWXY"
    )


def test_duplicates_with_a_common_name_match_on_shared_materials(records):
    clusters = {
        frozenset(get_matched_customer_ids(records, f"Z{n}")) for n in range(12)
    }
    assert {cluster for cluster in clusters if len(cluster) > 1} == {
        frozenset(["Z5", "Z7"]),
        frozenset(["Z0", "Z11"]),
    }


def test_different_purchase_patterns_prevent_rare_name_match(records):
    assert get_matched_customer_ids(records, "D1") == {"D1"}


def test_hashing_customer_ids_does_not_change_clusters(tables, records):
    def hash_id(customer_id):
        return hashlib.md5(customer_id.strip().upper().encode()).hexdigest()

    hashed_dfs = (
        df.withColumn("customer_id", md5(upper(trim("customer_id")))) for df in tables
    )
    hashed_records = {
        row.customer_id: row for row in merge_customers(*hashed_dfs).collect()
    }
    for key in records:
        assert get_matched_customer_ids(hashed_records, hash_id(key)) == set(
            map(hash_id, get_matched_customer_ids(records, key))
        )


def test_master_record_uses_id_with_most_orders_and_most_frequent_values(records):
    assert records["A3"][1:] == (
        "A1",
        False,
        "Alder Works Ltd",
        "EMEA",
        "DE",
        "Retail",
        5,
        8,
    )
    master_ids = [row.master_id for row in records.values() if row.is_master]
    assert sorted(master_ids) == sorted({row.master_id for row in records.values()})


def test_mismatches_common_among_duplicates_have_low_weight(spark, tables):
    mismatched_attributes = {"sales_segment": "Web Shop", "discount_pct": "0.2"}
    rows = []
    for n in range(200):
        name = hashlib.md5(bytes([n])).hexdigest()
        rows += make_customer_orders(f"A{n}", name, "a") + make_customer_orders(
            f"B{n}", name, "b", **mismatched_attributes
        )
    merged_df = merge_customers(export(spark, *rows), tables[1].limit(0))
    assert values(merged_df, "firm_ids") == [2] * 400


def test_small_duplicate_accounts_match_account_with_thousands_of_materials(
    spark, tables, as_if_large
):
    mismatched_attributes = {"sales_segment": "Web Shop", "discount_pct": "0.2"}
    # The typos are synthetic test data.
    raw_df = export(
        spark,
        *make_customer_orders("BIG", "Juniper Steel", [f"m{n}" for n in range(3000)]),
        *make_customer_orders("MISSPELT", "Juniper Stel", ["m1234"]),
        *make_customer_orders(
            "EQUAL", "Juniper Steel", ["m2345"], **mismatched_attributes
        ),
        *make_customer_orders("STRANGER", "Juniper Steed", ["other"]),
    )
    assert values(
        merge_customers(raw_df, tables[1].limit(0)), "customer_id", "master_id"
    ) == [
        ("BIG", "BIG"),
        ("EQUAL", "BIG"),
        ("MISSPELT", "BIG"),
        ("STRANGER", "STRANGER"),
    ]


def test_match_evidence_accumulates_across_many_common_materials(spark, tables):
    # Each material has 22 buyers with the same name, so a match needs dozens of shared materials.
    materials = [f"m{n}" for n in range(60)]
    rows = make_customer_orders("A", "Cash Sale", materials) + make_customer_orders(
        "B", "Cash Sale", materials
    )
    for n in range(120):
        rows += make_customer_orders(f"W{n}", "Cash Sale", materials[n % 6 :: 6])
    merged_df = merge_customers(export(spark, *rows), tables[1].limit(0))
    assert values(merged_df.filter("firm_ids > 1"), "customer_id") == ["A", "B"]
