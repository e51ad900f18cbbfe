"""Tests for incremental loads into an existing warehouse."""

from datetime import date, datetime
from pathlib import Path

import pytest

from ordermart.model.star import build_calendar_for_fact
from ordermart.plans import backfill, incremental, queries, summaries
from ordermart.reports.queries import yoy_revenue_by_quarter
from ordermart.schema import FACT_TABLE, FEED_SCHEMA
from ordermart.sources import warehouse as warehouse_module
from ordermart.sources.tables import Tables
from ordermart.sources.warehouse import RECENT_CHANGES_TABLE, Warehouse
from ordermart.streaming.loads import upsert_star
from ordermart.streaming.runner import read_feed_stream
from tests.builders import (
    ONE_MEMBER_DIMENSIONS,
    change,
    export,
    fact,
    make_df,
    make_sales,
    values,
    write_data_folder,
)

# S2 has an orphaned foreign key: its customer is missing from the dimension.
STORED_SALES = make_sales(
    {}, {"order_date_key": 20220210, "customer_key": 7}, {"order_date_key": 20220310}
)

FEED = [
    change(1, "S1", day=5, quantity="5"),
    change(2, "N1", day=5, customer_id="C2", unit_price_usd="1000"),
    change(3, "S1", day=4, exported=6, quantity="4"),
    change(4, None, day=6),
    change(4, None, day=6),
    change(5, "N1", day=7, customer_id="C3", unit_price_usd=None),
]


@pytest.fixture
def data(tmp_path):
    tables = {
        "dw_fact_sales": STORED_SALES,
        "stg_erp_delta": FEED,
        **ONE_MEMBER_DIMENSIONS,
    }
    return write_data_folder(tmp_path / "data", **tables)


def get_written_partitions(target):
    return {
        partition_dir.name
        for partition_dir in Path(target).glob(f"{FACT_TABLE}/*/part=*")
    }


def test_exports_load_exactly_once_across_restarts_and_ignore_stale_changes(
    spark, data, target, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLD_AT_SHARE", float("inf"))
    tables = Tables(spark, data)
    tables.branch(target)
    incremental.load_new_exports(tables.feed, target, through=datetime(2023, 1, 5, 6))

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(Warehouse, "publish", lambda self: 1 / 0)
        incremental.load_new_exports(tables.feed, target)
    version = incremental.load_new_exports(tables.feed, target).version
    warehouse = incremental.load_new_exports(tables.feed, target)

    assert warehouse.version == version
    assert [
        row[1:] for row in values(warehouse.read(incremental.EXPORT_AUDIT_TABLE))
    ] == [
        (2, 0, 1, 1, 0, 4),
        (3, 1, 0, 0, 1, 4),
        (1, 0, 0, 1, 0, 4),
    ]
    quarantine_df = warehouse.read(incremental.QUARANTINE)
    assert values(quarantine_df, "change_no", "reason") == [(4, "order_id")]
    assert values(warehouse.table("dim_customer"), "customer_key", "customer_id") == [
        (1, "C1"),
        (8, "C2"),
        (9, "C3"),
    ]
    merged_df = warehouse.table(FACT_TABLE)
    assert values(
        merged_df, "order_id", "customer_key", "quantity", "unit_price_usd"
    ) == [
        ("N1", 9, 2, 10.0),
        ("S1", 1, 5, 10.0),
        ("S2", 7, 1, 10.0),
        ("S3", 1, 1, 10.0),
    ]


def test_fold_changes_rewrites_only_affected_month_partitions(spark, data, monkeypatch):
    monkeypatch.setattr(warehouse_module, "FOLD_AT_SHARE", float("inf"))
    warehouse = Tables(spark, data).branch()
    warehouse.compact()
    original_dirs = warehouse.folders(FACT_TABLE)
    updates_df = fact(spark, {"order_id": "S1", "order_date_key": 20220215}).selectExpr(
        "*", "TIMESTAMP_NTZ '2023-01-01' AS changed_at", "1L AS change_no"
    )

    warehouse.merge_orders(updates_df)
    assert warehouse.folders(FACT_TABLE) == original_dirs
    merged_rows = values(warehouse.table(FACT_TABLE))
    warehouse.fold_changes()

    assert RECENT_CHANGES_TABLE not in warehouse
    assert values(warehouse.table(FACT_TABLE)) == merged_rows
    assert [row[:2] for row in merged_rows] == [
        ("S1", 20220215),
        ("S2", 20220210),
        ("S3", 20220310),
    ]
    assert set(warehouse.folders(FACT_TABLE)) & set(original_dirs) == set(
        warehouse.folders(FACT_TABLE, [202203])
    )


@pytest.mark.parametrize(
    "merge", [queries.upsert_dim_customer, queries.upsert_fact_sales]
)
def test_upsert_is_idempotent(spark, data, target, merge):
    def collect_star_tables():
        return {
            name: values(df) for name, df in Warehouse(spark, target).star().items()
        }

    merged_rows = values(merge(spark, data, target).drop("action"))
    first_run_tables = collect_star_tables()
    merge(spark, data, target)
    assert merged_rows in first_run_tables.values()
    assert collect_star_tables() == first_run_tables


def test_backfill_preserves_other_partitions_and_surrogate_keys(spark, data, target):
    original_dirs = Tables(spark, data).branch(target).folders(FACT_TABLE)
    raw_df = export(
        spark,
        {"document_date": "2022-02-01", "customer_id": "C2"},
        {},
        {"quantity": "?"},
    )

    report = values(backfill.replace_export_months(raw_df, target))
    first_run_rows = values(Tables(spark, target).fact)
    backfill.replace_export_months(raw_df, target)

    assert report == [
        (date(2022, 1, 1), "kept", 1, 1, 10.0),
        (date(2022, 2, 1), "replaced", 1, 1, 20.0),
        (date(2022, 3, 1), "kept", 1, 1, 10.0),
        (date(2023, 1, 1), "added", 0, 1, 20.0),
    ]
    warehouse = Warehouse(spark, target)
    assert warehouse.folders(FACT_TABLE, [202201, 202203]) == original_dirs
    assert get_written_partitions(target) == {"part=202202", "part=202301"}
    assert values(warehouse.read(backfill.QUARANTINE_TABLE), "order_id", "reason") == [
        ("O3", "quantity")
    ]
    assert values(warehouse.table(FACT_TABLE)) == first_run_rows
    customers = values(warehouse.table("dim_customer"), "customer_key", "customer_id")
    assert customers == [(1, "C1"), (8, "C2")]


def test_monthly_kpis_count_each_change_once_regardless_of_arrival_order(
    spark, data, target
):
    fact_df = Tables(spark, data).fact
    for batch in (FEED[2:], FEED[:2], FEED):
        summary_df = summaries.maintain_monthly_kpis(
            fact_df, make_df(spark, batch, FEED_SCHEMA), target
        )
    assert values(summary_df, "order_month", "orders", "net_revenue") == [
        (date(2022, 2, 1), 1, 10.0),
        (date(2022, 3, 1), 1, 10.0),
        (date(2023, 1, 1), 2, 70.0),
    ]


def test_monthly_kpis_preserve_precision_and_parse_only_new_exports(
    spark, data, target, monkeypatch
):
    fact_df = Tables(spark, data).fact
    parsed_counts = []
    original_parse = summaries.changes.parse_changes
    monkeypatch.setattr(
        summaries.changes,
        "parse_changes",
        lambda df: original_parse(parsed_counts.append(df.count()) or df),
    )
    feed = [
        change(1, "N1", day=5, quantity="999999999", unit_price_usd="999999999"),
        change(2, "N1", day=6, quantity="1", unit_price_usd="0.123456789012"),
    ]
    for size in (1, 2, 2):
        feed_df = make_df(spark, feed[:size], FEED_SCHEMA)
        summary_df = summaries.maintain_monthly_kpis(fact_df, feed_df, target)
    assert values(summary_df)[-1][-1] == 0.123456789012
    assert parsed_counts == [1, 1, 0]


def test_backfill_with_pending_changes_rewrites_only_replaced_partitions(
    spark, data, target, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "FOLD_AT_SHARE", float("inf"))
    february = {"document_date": "2022-02-05"}
    march = {"document_date": "2022-03-05"}
    feed = [change(1, "S1", day=5, **february), change(2, "S2", day=5, **march)]
    Tables(spark, data).branch(target)
    incremental.load_new_exports(make_df(spark, feed, FEED_SCHEMA), target)

    raw_df = export(spark, february, {"order_id": "S2", **february})
    backfill.replace_export_months(raw_df, target, namespace="backfilled")

    expected = [("O1", 20220205), ("S2", 20220205), ("S2", 20220305), ("S3", 20220310)]
    warehouse = Warehouse(spark, target)
    columns = ("order_id", "order_date_key")
    assert get_written_partitions(target) == {"part=202202"}
    assert values(warehouse.table(FACT_TABLE), *columns) == expected
    assert values(spark.table("backfilled.fact_sales"), *columns) == expected
    warehouse.compact()
    assert values(warehouse.table(FACT_TABLE), *columns) == expected


@pytest.mark.parametrize("fold_at", [0, float("inf")])
def test_sql_views_reflect_every_load_and_ignore_stale_changes(
    spark, data, target, monkeypatch, fold_at
):
    monkeypatch.setattr(warehouse_module, "FOLD_AT_SHARE", fold_at)
    tables = Tables(spark, data)
    reader_session = spark.newSession()
    tables.branch(target)
    change_df = make_df(spark, [change(9, "N9", day=1)], FEED_SCHEMA)
    incremental.load_new_exports(change_df, target, namespace="followed")
    assert (
        reader_session.sql("SELECT count(*) FROM followed.fact_sales").first()[0] == 4
    )

    upsert_star(read_feed_stream(spark, tables.path("stg_erp_delta")), target)
    warehouse = incremental.load_new_exports(
        tables.feed.filter("change_no = 3"), target
    )

    assert ("S1", 5) in values(
        reader_session.table("followed.fact_sales"), "order_id", "quantity"
    )
    expected = {
        **warehouse.star(),
        "dim_date": build_calendar_for_fact(warehouse.table(FACT_TABLE)),
        "yoy_revenue_analysis": yoy_revenue_by_quarter(spark, target),
    }
    for name, expected_df in expected.items():
        view_df = reader_session.table(f"followed.{name}")
        assert (view_df.dtypes, values(view_df)) == (
            expected_df.dtypes,
            values(expected_df),
        )
    assert not Tables(spark, target).branch().marks["namespace"]


def test_key_repair_records_old_values_and_is_idempotent(spark, tmp_path, target):
    duplicate_customers = [
        {"customer_key": key, "customer_id": "C1", "region": f"R{key}"}
        for key in (3, 2)
    ]
    rows = make_sales(
        {"customer_key": 3}, {"customer_key": 7, "plant_key": None}, {"customer_key": 2}
    )
    tables = {
        **ONE_MEMBER_DIMENSIONS,
        "dw_dim_customer": duplicate_customers,
        "dw_fact_sales": rows,
    }
    data = write_data_folder(tmp_path / "data", **tables)

    repaired_df = queries.repair_warehouse_keys(spark, data, target)
    assert values(repaired_df) == [
        ("S1", 2, 1, 1, 1, 1),
        ("S2", 8, 1, 1, 2, 2),
        ("S3", 2, 1, 1, 1, 0),
    ]
    rerun_df = queries.repair_warehouse_keys(spark, data, target)
    assert values(rerun_df) == [(*row[:-1], 0) for row in values(repaired_df)]

    warehouse = Warehouse(spark, target)
    customers_df = warehouse.table("dim_customer")
    assert values(customers_df, "customer_key", "region") == [(2, "R2"), (8, None)]
    assert values(warehouse.read("key_repairs")) == [
        ("S1", "customer_key", 3, 2),
        ("S2", "customer_key", 7, 8),
        ("S2", "plant_key", None, 2),
    ]
