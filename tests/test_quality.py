from datetime import datetime

import pytest
from pyspark.sql.functions import col

from ordermart.errors import DataRejected
from ordermart.model import cleaning
from ordermart.model import queries as model_queries
from ordermart.quality import catalog, profiles, queries, rules
from ordermart.schema import FEED_SCHEMA, RAW_SCHEMA
from ordermart.sources.store import TableStore
from ordermart.sources.tables import Tables
from tests.builders import change, export, make_df, orders, values, write_data_folder


def run_checks_by_name(spark, *rows):
    report_df = rules.report(export(spark, *rows), catalog.export_rules())
    return {row["check"]: row for row in report_df.collect()}


def test_uniqueness_check_treats_missing_order_ids_as_duplicates(spark):
    report = run_checks_by_name(spark, {"order_id": None}, {"order_id": "N/A"}, {})
    assert report["NULL order_id"].failed == 2
    assert report["ORDER_ID unique"].failed == 1


def test_non_numeric_price_passes_null_check_and_skips_range_check(spark):
    report = run_checks_by_name(spark, {"unit_price_usd": "on request"})
    assert report["NULL unit_price_usd"].status == "PASS"
    assert report["unit_price_usd >= 0"][2:6] == (0, 0, 0.0, "PASS")


def test_medium_severity_rule_warns_without_failing_quality_gate(spark):
    custom_rule = rules.RowRule(
        "billed in euros", rules.MEDIUM, col("currency") == "EUR"
    )
    report_df = rules.report(
        export(spark, {}, {"currency": "EUR"}, {"currency": None}), [custom_rule]
    )
    assert values(report_df, "passed", "failed", "status") == [(1, 1, "WARN")]
    assert values(rules.summary(report_df)) == [(0, 1, 0, "PASS")]
    rules.gate(report_df)


def test_all_checks_share_one_scan_with_column_pruning(spark, small_data, capsys):
    rules.report(Tables(spark, small_data).raw, catalog.export_rules()).explain(
        "formatted"
    )
    (scan,) = [
        line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line
    ]
    assert scan.count(":string") == 8


def test_strict_mode_writes_report_before_raising(spark, tmp_path, target):
    data = write_data_folder(
        tmp_path, stg_erp_raw=orders({}, {"order_id": "O1", "customer_id": ""})
    )
    with pytest.raises(
        DataRejected, match="NULL customer_id.*ORDER_ID unique"
    ) as exc_info:
        queries.quality_report(spark, data, target, strict=True)
    assert exc_info.value.problems == 2
    assert values(TableStore(spark, target).read("quality_summary")) == [
        (7, 0, 2, "FAIL")
    ]


def test_quality_gate_checks_batches_independently_and_routes_rows_unchanged(
    spark, tmp_path, target
):
    rows = orders(
        {"order_id": "A", "quantity": "NULL"},
        {"order_id": "A", "sap_batch_id": "B2"},
        {"order_id": "B", "sap_batch_id": None},
        {"order_id": "B", "sap_batch_id": "n/a"},
    )
    data = write_data_folder(tmp_path, stg_erp_raw=rows)
    gate_results_df = queries.quality_gate_by_batch(spark, data, target)
    assert values(gate_results_df, "sap_batch_id", "failed_checks", "gate") == [
        ("B1", "NULL quantity", "PASS"),
        ("B2", "", "PASS"),
        (None, "ORDER_ID unique", "FAIL"),
    ]
    store = TableStore(spark, target)
    expected_rows = [tuple(row[name] for name in RAW_SCHEMA.names) for row in rows]
    assert values(store.read("passing_rows")) == expected_rows[:2]
    assert values(store.read("failing_rows")) == expected_rows[2:]


def test_unparseable_first_rows_are_quarantined_with_raw_values(
    spark, tmp_path, target
):
    rows = orders({"quantity": "5 EA", "region": "NA"}, {"order_id": "O1"}, {})
    data = write_data_folder(tmp_path, stg_erp_raw=rows)
    assert values(model_queries.clean_orders(spark, data, target), "order_id") == ["O3"]
    quarantine_df = TableStore(spark, target).read("quarantine")
    assert values(quarantine_df, "row_no", "quantity", "region", "reason") == [
        (1, "5 EA", "NA", "quantity")
    ]


def test_strict_cleaning_error_lists_each_invalid_column(spark):
    raw_df = export(spark, {"ship_date": "2024-02-30"}, {"unit_price_usd": "abc"}, {})
    with pytest.raises(DataRejected, match="ship_date.*unit_price_usd"):
        cleaning.clean_orders(raw_df, strict=True)


def test_id_variants_map_to_most_frequent_spelling(spark):
    plant_codes = ["0150", "0150", "150", "1500", "NA", "NA", "na"]
    rows = [{"plant_code": code} for code in plant_codes] + [
        {"customer_id": " c1", "plant_code": None}
    ]
    variants_df = profiles.id_variants(export(spark, *rows))
    assert values(
        variants_df,
        "dimension",
        "natural_id",
        "row_count",
        "usual_id",
        "usual_row_count",
    ) == [
        ("customer", " c1", 1, "C1", 7),
        ("plant", "150", 1, "0150", 2),
    ]


def test_feed_health_reports_duplicates_late_changes_and_lag(spark):
    feed = [
        change(1, "A", day=1),
        *[change(2, "B", day=3)] * 3,
        change(3, "A", day=1, exported=3),
    ]
    assert values(profiles.feed_health(make_df(spark, feed, FEED_SCHEMA))) == [
        (datetime(2023, 1, 1, 6), 1, 0, 0, 6.0, 6.0),
        (datetime(2023, 1, 3, 6), 2, 2, 1, 30.0, 54.0),
    ]


def test_status_transitions_report_counts_and_durations(spark, tmp_path):
    events = [
        ("A", 1, "PENDING"),
        ("A", 2, "Pending"),
        ("A", 3, "In Transit"),
        ("A", 8, "Pending"),
    ]
    events += [("B", 4, "in transit"), ("B", 1, "Pending"), ("C", 1, "Delivered")]
    feed = [
        change(n, o, day, 9, fulfillment_status=s)
        for n, (o, day, s) in enumerate(events)
    ]
    data = write_data_folder(tmp_path, stg_erp_delta=feed + feed[:3])
    assert values(model_queries.order_status_transitions(spark, data)) == [
        ("In Transit", "Pending", 1, 120.0, 120.0, False),
        ("Pending", "In Transit", 2, 48.0, 72.0, True),
    ]


def test_missing_token_audit_applies_per_column_overrides(spark):
    na_fields = {"region": "NA", "category": "NA"}
    raw_df = export(
        spark,
        na_fields,
        {**na_fields, "order_id": "O1"},
        {**na_fields, "ship_date": "?"},
    )
    assert values(
        profiles.missing_token_audit(raw_df, {"region": [], "ship_date": ["?"]})
    ) == [
        ("category", "NA", 3, True, 0),
        ("region", "NA", 3, False, 1),
        ("ship_date", "?", 1, True, 0),
    ]
