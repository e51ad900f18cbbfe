import pytest

from ordermart.cli import main
from ordermart.schema import FEED_SCHEMA
from ordermart.sources.store import TableStore
from ordermart.sources.tables import Tables
from tests.builders import change, orders, values, write_csv, write_parquet

pytestmark = pytest.mark.usefixtures("spark")


def test_end_to_end_from_export_and_changes_to_saved_report(spark, tmp_path, target):
    export_path = write_csv(
        tmp_path / "export.csv", orders({"document_date": "2022-01-10"}, {})
    )
    write_parquet(
        tmp_path / "feed" / "1.parquet",
        [change(1, "O2", 12, quantity="3")],
        FEED_SCHEMA,
    )
    report_path = str(tmp_path / "report")

    assert main(["refresh", export_path, target, "--expect", "fact_sales=2:2"]) == 0
    assert main(["load-changes", str(tmp_path / "feed"), target]) == 0
    assert main(["compact", target]) == 0
    assert main(["query", "yoy_revenue_by_quarter", target, "--save", report_path]) == 0

    growth_rows = values(spark.read.parquet(report_path))
    assert growth_rows == [(2022, "Q1", 20.0, None), (2023, "Q1", 30.0, 50.0)]
    assert values(Tables(spark, target).branch().table("fact_sales"), "quantity") == [
        2,
        3,
    ]


def test_rejected_export_exits_with_code_1_and_reports_failed_step(
    tmp_path, target, capsys
):
    export_path = write_csv(tmp_path / "export.csv", orders({}, {"order_id": "O1"}))
    assert main(["refresh", export_path, target]) == 1
    assert "Step 'quality' failed" in capsys.readouterr().err


def test_null_token_overrides_and_streamed_changes_are_visible_in_sql(
    spark, tmp_path, target
):
    customer_attrs = {"region": "NA", "country": "NA", "sales_segment": "?"}
    export_path = write_csv(tmp_path / "export.csv", orders(customer_attrs))
    changes = [change(1, "O2", 12, customer_id="C2", **customer_attrs)]
    write_parquet(tmp_path / "feed" / "1.parquet", changes, FEED_SCHEMA)
    null_token_args = ["--spare", "region=NA", "--missing", "sales_segment=?"]

    assert (
        main(
            [
                "refresh",
                export_path,
                target,
                "--namespace",
                "from_cli",
                *null_token_args,
            ]
        )
        == 0
    )
    assert main(["stream", "upsert", str(tmp_path / "feed"), target]) == 0

    assert (
        values(spark.table("from_cli.dim_customer"), *customer_attrs)
        == [("NA", None, None)] * 2
    )


def test_compacts_target_without_star_schema(spark, target):
    store = TableStore(spark, target)
    for ids in (spark.range(2, 4), spark.range(2)):
        store.append("log", ids, cluster_by="id")
    store.publish()
    assert main(["compact", target]) == 0
    compacted = TableStore(spark, target)
    assert len(compacted.folders("log")) == 1
    assert [row.id for row in compacted.read("log").collect()] == [0, 1, 2, 3]
