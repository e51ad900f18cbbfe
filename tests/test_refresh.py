"""Tests for full loads: the daily refresh job and the staged transform and load steps."""

from dataclasses import dataclass

import pytest

from ordermart.definitions import SqlDefinitions
from ordermart.errors import TargetBusy
from ordermart.functions.text import missing_tokens_excluding
from ordermart.plans import staged_load
from ordermart.plans.refresh import DailyRefresh, RefreshFailed, step_report
from ordermart.schema import DIMENSIONS, EXPORT_COLUMNS, FACT_TABLE, STAR_SCHEMAS
from ordermart.sources import csv_files
from ordermart.sources.lock import exclusive_run
from ordermart.sources.tables import Tables
from ordermart.sources.warehouse import Warehouse
from tests.builders import (
    ONE_MEMBER_DIMENSIONS,
    orders,
    make_sales,
    values,
    write_csv,
    write_data_folder,
)
from tests.comparison import assert_matches_sql

TWO_ORDERS = orders({}, {"customer_id": "C2"})


@dataclass
class FlakyWriter(DailyRefresh):
    """Refresh job that fails the first `failures` fact writes and counts dimension writes."""

    retry_delay_seconds: float = 0
    failures: int = 0
    dimension_writes: int = 0

    def write_dimensions(self, warehouse, orders):
        self.dimension_writes += 1
        return super().write_dimensions(warehouse, orders)

    def write_fact(self, warehouse, orders):
        if self.failures:
            self.failures -= 1
            raise OSError("storage is away")
        super().write_fact(warehouse, orders)


@pytest.fixture
def standing(spark, tmp_path, target):
    """Return the path of an existing warehouse that contains a single order, S1."""
    data_dir = write_data_folder(
        tmp_path / "old", dw_fact_sales=make_sales({}), **ONE_MEMBER_DIMENSIONS
    )
    Tables(spark, data_dir).branch(target)
    return target


def read_published_ids(spark, target):
    tables = Tables(spark, target)
    return values(tables.fact, "order_id"), values(tables.customers, "customer_id")


@pytest.mark.usefixtures("as_if_large")
def test_refresh_from_multiple_files_matches_sql_definitions(
    spark, awkward_data, tmp_path, target
):
    export_path = str(tmp_path / "export")
    csv_files.write_csv(Tables(spark, awkward_data).raw.repartition(5), export_path)

    run_record = DailyRefresh(
        spark, export_path, target, gate="report", retries=0
    ).run()

    star = Warehouse(spark, target).star()
    sql = SqlDefinitions().sql
    assert_matches_sql(star[FACT_TABLE], sql("transform_to_star"), awkward_data)
    for dimension in DIMENSIONS:
        assert_matches_sql(
            star[dimension.table], sql(f"build_{dimension.table}"), awkward_data
        )
    assert_matches_sql(
        run_record.read("quality_report"), sql("quality_report"), awkward_data
    )
    dropped_sql = sql("dropped_export_rows")
    quarantine_sql = (
        f"SELECT row_no, reason FROM ({dropped_sql}) WHERE row_no = first_row_no"
    )
    quarantine_df = run_record.read("quarantine").select("row_no", "reason")
    assert_matches_sql(quarantine_df, quarantine_sql, awkward_data)
    row_counts = {name: df.count() for name, df in star.items()}
    assert values(run_record.read("load_counts")) == sorted(
        (name, count, count, sum(row_counts.values()))
        for name, count in row_counts.items()
    )


@pytest.mark.parametrize(
    ("rows", "step", "problems"),
    [
        ([], "extract", 1),
        (orders({"customer_id": ""}, {"order_id": "O1"}), "quality", 2),
        (
            orders({"ship_date": "open"}, {"quantity": "?"}, {"quantity": "?"}),
            "transform",
            3,
        ),
    ],
)
def test_invalid_export_leaves_warehouse_unchanged(
    spark, tmp_path, standing, rows, step, problems
):
    job = DailyRefresh(spark, write_csv(tmp_path / "export.csv", rows), standing)
    with pytest.raises(RefreshFailed, match=step) as exc_info:
        job.run()

    steps = values(step_report(Warehouse(spark, standing), exc_info.value))
    failed_idx = [row[1] for row in steps].index(step)
    assert [row[2:] for row in steps] == (
        [("success", 0, 1)] * failed_idx
        + [("failed", problems, 1)]
        + [("skipped", None, 1)] * (4 - failed_idx)
    )
    assert ("quality_report" in exc_info.value.record) == (step != "extract")
    assert Warehouse(spark, standing).version == 1


def test_missing_export_fails_extract_step(spark, tmp_path, target):
    with pytest.raises(RefreshFailed, match="extract"):
        DailyRefresh(spark, str(tmp_path / "nothing.csv"), target, retries=0).run()


def test_out_of_bounds_row_counts_block_publish(spark, tmp_path, standing):
    bounds = {FACT_TABLE: (3, 9), "dim_plant": (2, 9), "dim_customer": (2, 2)}
    export_path = write_csv(tmp_path / "export.csv", TWO_ORDERS)
    with pytest.raises(
        RefreshFailed, match="validate.*plant has 1.*fact_sales has 2"
    ) as exc_info:
        DailyRefresh(spark, export_path, standing, bounds=bounds).run()
    assert exc_info.value.problems == 2
    assert read_published_ids(spark, standing) == (["S1"], ["C1"])


def test_export_is_parsed_once_with_custom_missing_tokens(
    spark, tmp_path, target, monkeypatch
):
    read_calls = []
    monkeypatch.setattr(
        "ordermart.plans.refresh.read_export",
        lambda *args: read_calls.append(args) or csv_files.read_export(*args),
    )
    rows = orders(
        {"customer_id": "NA", "region": "NA", "country": "NA", "quantity": "?"}
    )
    missing_tokens = {
        **missing_tokens_excluding(customer_id=["NA"], region=["NA"]),
        "quantity": ["?"],
    }
    export_path = write_csv(tmp_path / "export.csv", rows, EXPORT_COLUMNS)
    DailyRefresh(
        spark, export_path, target, namespace="spared", missing=missing_tokens
    ).run()
    customers_df = spark.table("spared.dim_customer")
    assert values(customers_df, "customer_id", "region", "country") == [
        ("NA", "NA", None)
    ]
    assert values(spark.table("spared.fact_sales"), "quantity") == [1]
    assert (
        len(read_calls) == 1
        and Warehouse(spark, target).missing_tokens == missing_tokens
    )


def test_restart_resumes_and_publishes_atomically(spark, tmp_path, standing):
    job = FlakyWriter(
        spark, write_csv(tmp_path / "export.csv", TWO_ORDERS), standing, failures=5
    )

    with pytest.raises(RefreshFailed, match="load"):
        job.run()
    assert job.failures == 2
    assert read_published_ids(spark, standing) == (["S1"], ["C1"])

    job.run()
    job.run()
    assert job.dimension_writes == 1
    assert Warehouse(spark, standing).version == 2
    assert read_published_ids(spark, standing) == (["O1", "O2"], ["C1", "C2"])

    write_csv(tmp_path / "export.csv", orders({"order_id": "next day"}))
    job.run()
    assert read_published_ids(spark, standing) == (["next day"], ["C1"])


def test_row_count_mismatch_blocks_publish(spark, tmp_path, standing):
    class RowDroppingRefresh(DailyRefresh):
        def write_fact(self, warehouse, orders):
            super().write_fact(warehouse, orders.filter("row_no = 1"))

    with pytest.raises(RefreshFailed, match="differ from rows built"):
        RowDroppingRefresh(
            spark, write_csv(tmp_path / "export.csv", TWO_ORDERS), standing, retries=0
        ).run()
    assert read_published_ids(spark, standing) == (["S1"], ["C1"])


def test_concurrent_run_is_rejected(spark, tmp_path, target):
    job = DailyRefresh(spark, write_csv(tmp_path / "export.csv", TWO_ORDERS), target)
    with exclusive_run(spark, target), pytest.raises(TargetBusy):
        job.run()


def test_staged_load_overwrites_existing_tables(
    spark, small_data, empty_data, tmp_path, target
):
    staging_dir = str(tmp_path / "staging")
    for data_dir in (small_data, empty_data):
        star = Tables(spark, data_dir).star()
        assert (
            staged_load.stage_star(star, staging_dir).marks["fact_rows"]
            == star[FACT_TABLE].count()
        )
        warehouse = staged_load.load_staged(
            spark, staging_dir, target, namespace="staged_test"
        )
        assert values(spark.table("staged_test.fact_sales")) == values(star[FACT_TABLE])
        for name, rows_loaded in values(
            warehouse.read("load_audit"), "table_name", "rows_loaded"
        ):
            assert rows_loaded == star[name].count()
            assert spark.table(f"staged_test.{name}").dtypes == star[name].dtypes


def test_plain_csv_tables_load_by_column_name(spark, tmp_path, target):
    rows_by_table = {
        "dim_plant": [
            {"plant_key": 7, "plant_code": "0150", "plant_name": "N/A", "x": "?"}
        ]
    }
    for name, schema in STAR_SCHEMAS.items():
        write_csv(
            tmp_path / f"{name}.csv",
            rows_by_table.get(name, []),
            ["x", *reversed(schema.names)],
        )
    warehouse = staged_load.load_staged(spark, str(tmp_path), target)
    assert values(warehouse.table("dim_plant")) == [(7, "0150", None)]
    assert ("dim_plant", 1, 1, 4, 1) in values(warehouse.read("load_audit"))
