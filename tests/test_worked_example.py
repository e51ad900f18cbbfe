"""Test the pipeline against hand-calculated results for a synthetic seven-row export."""

import csv
import io

import pytest

from ordermart.errors import DataRejected
from ordermart.functions import measures
from ordermart.model import audits, cleaning
from ordermart.plans.staged_load import build_star
from ordermart.quality import catalog, profiles, rules
from tests.builders import export, values

EXPORT_CSV = """\
order_id,document_date,ship_date,customer_id,customer_name,material_code,material_desc,\
vendor_id,plant_code,fulfillment_status,quantity,unit_price_usd,discount_pct
O1,2023-01-10,2023-01-12,C9,Acme,M2,Bolt,V1,P1,Delivered,2,10.00,0.10
O2,2024-02-27,2024-02-20,C1,,M1,,V2,P1,delivered,3,-30.00,0
O1,2023-01-11,2023-01-13,C7,Ghost,M7,Ghost,V7,P7,Pending,9,999.00,0
O3,2024-03-01,2024-03-01,C1,Beta,M1,Nut,,P2,PENDING,,20.00,0.50
O4,2024-04-01,2024-04-05,C9,Acme Ltd,,Washer,V1,P2,N/A,4,,0
O5,2023-12-30,2024-01-02,C3,Core,M2,Bolt,,P1,in transit,2.75,50.00,
O6,2024-05-01,2024-05-02,C3,Core,M2,Bolt,V2,P1,DELIVERED,1,NULL,1.50
"""


@pytest.fixture(scope="module")
def raw(spark):
    return export(spark, *csv.DictReader(io.StringIO(EXPORT_CSV))).repartition(3)


@pytest.fixture(scope="module")
def star(raw):
    return build_star(raw)


def test_profile_reports_row_and_column_counts(raw):
    assert values(profiles.profile_extract(raw)) == [(7, 20)]


def test_quality_report(raw):
    report = rules.report(raw, catalog.export_rules())
    assert values(report) == [
        ("NULL customer_id", "Critical", 7, 0, 100.0, "PASS", ""),
        ("NULL material_code", "High", 6, 1, 85.71, "FAIL", ""),
        ("NULL order_id", "Critical", 7, 0, 100.0, "PASS", ""),
        ("NULL quantity", "High", 6, 1, 85.71, "FAIL", ""),
        ("NULL unit_price_usd", "High", 5, 2, 71.43, "FAIL", ""),
        ("ORDER_ID unique", "Critical", 6, 1, 85.71, "FAIL", "1 duplicates found"),
        ("Valid date formats", "High", 7, 0, 100.0, "PASS", ""),
        ("Valid fulfillment_status", "High", 5, 2, 71.43, "FAIL", ""),
        ("unit_price_usd >= 0", "High", 4, 1, 80.0, "FAIL", ""),
    ]
    assert values(rules.summary(report)) == [(3, 0, 1, "FAIL")]


def test_only_duplicate_order_fails_quality_gate(raw):
    with pytest.raises(DataRejected, match="ORDER_ID unique"):
        rules.gate(rules.report(raw, catalog.export_rules()))
    rules.gate(rules.report(raw.filter("row_no != 3"), catalog.export_rules()))


def test_cleaned_orders(raw):
    columns = "order_id", "fulfillment_status", "quantity", "unit_price_usd"
    derived_columns = "gross_revenue_usd", "net_revenue_usd", "days_to_ship"
    assert values(cleaning.clean_orders(raw), *columns, *derived_columns) == [
        ("O1", "Delivered", 2, 10.0, 20.0, 18.0, 2),
        ("O2", "Delivered", 3, 30.0, 90.0, 90.0, 3),
        ("O3", "Pending", 1, 20.0, 20.0, 10.0, 0),
        ("O4", None, 4, 25.0, 100.0, 100.0, 4),
        ("O5", "In Transit", 2, 50.0, 100.0, None, 3),
        ("O6", "DELIVERED", 1, 25.0, 25.0, -12.5, 1),
    ]


def test_cleaning_audit(raw):
    assert values(audits.cleaning_audit(raw)) == [(7, 1, 0, 6, 3, 1, 1, 2, 1, 1, 25.0)]


def test_dimension_attributes_come_from_first_order(star):
    assert values(
        star["dim_customer"], "customer_key", "customer_id", "customer_name"
    ) == [
        (1, "C9", "Acme"),
        (2, "C1", "Unknown"),
        (3, "C3", "Core"),
    ]
    assert values(star["dim_product"]) == [
        (1, "M2", "Bolt", "Parts", "Parts", 1),
        (2, "M1", None, "Parts", "Parts", 1),
        (3, None, "Washer", "Parts", "Parts", 1),
    ]
    assert values(star["dim_vendor"], "vendor_key", "vendor_name") == [
        (1, "Vendor V1"),
        (2, "Vendor V2"),
        (3, "Vendor nan"),
    ]


def test_fact_keys(star):
    keys = "ship_date_key", "customer_key", "product_key", "vendor_key", "plant_key"
    assert values(star["fact_sales"], "order_id", *keys) == [
        ("O1", 20230112, 1, 1, 1, 1),
        ("O2", 20240301, 2, 2, 2, 1),
        ("O3", 20240301, 2, 2, 3, 2),
        ("O4", 20240405, 1, 3, 1, 2),
        ("O5", 20240102, 3, 1, 3, 1),
        ("O6", 20240502, 3, 1, 2, 1),
    ]


def test_measures(star):
    totals = star["fact_sales"].agg(
        measures.total_net_revenue(), measures.fulfillment_rate()
    )
    assert values(totals) == [(305.5, 2 / 6)]


def test_missing_dimension_row_fails_referential_integrity(star):
    filtered_customers_df = star["dim_customer"].filter("customer_key != 3")
    report = catalog.integrity_report(
        star["fact_sales"], filtered_customers_df, star["dim_product"]
    )
    assert values(report, "check", "failed") == [
        ("customer_key resolves", 2),
        ("product_key resolves", 0),
    ]
