"""The streams give the same results whatever the arrival order, repeats and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordermart.definitions import SqlDefinitions
from ordermart.errors import DataRejected
from ordermart.model.star import with_dimension_attributes
from ordermart.plans.ingest import ingest_report
from ordermart.plans.queries import maintain_monthly_kpis
from ordermart.schema import DIMENSIONS, EXPORT_COLUMNS, FACT_TABLE, FEED_SCHEMA
from ordermart.sources.store import TableStore
from ordermart.sources.tables import Tables
from ordermart.streaming import loads, monitors, queries
from ordermart.streaming.runner import read_feed_stream
from tests.awkward import make_edge_case_tables
from tests.builders import SCHEMAS, change, orders, values, write_csv, write_parquet
from tests.comparison import assert_matches_sql


@pytest.fixture
def arrivals(tmp_path):
    """A data folder, and a generator that lands its feed there in shuffled waves."""
    tables = make_edge_case_tables(seed=2)
    feed = tables.pop("stg_erp_delta")
    random.Random(0).shuffle(feed)
    for name, rows in tables.items():
        write_parquet(tmp_path / f"{name}.parquet", rows, SCHEMAS[name])

    def waves():
        for number, wave in enumerate([feed[:150], feed[150:], feed[100:200]]):
            write_parquet(
                tmp_path / f"stg_erp_delta.parquet/{number}.parquet", wave, FEED_SCHEMA
            )
            yield number

    return str(tmp_path), waves()


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_dedup_changes,
        queries.stream_quality_monitor,
        queries.stream_region_kpis,
        queries.stream_overdue_orders,
        queries.stream_plant_shipments,
    ],
)
def test_waves_and_restarts_do_not_change_the_result(spark, arrivals, target, query):
    data, waves = arrivals
    for _ in waves:
        result = query(spark, data, target)
    assert_matches_sql(result, SqlDefinitions().sql(query.__name__), data)


def test_streamed_star_holds_each_orders_latest_version(spark, arrivals, target):
    data, waves = arrivals
    tables = Tables(spark, data)
    tables.branch(target)
    for _ in waves:
        warehouse = loads.upsert_star(
            read_feed_stream(spark, tables.path("stg_erp_delta")), target
        )

    columns = [
        "order_id",
        "change_no",
        "unit_price_usd",
        *(d.natural_id for d in DIMENSIONS),
    ]
    dimensions = (warehouse.read(d.table) for d in DIMENSIONS)
    named = with_dimension_attributes(warehouse.versioned_fact(), *dimensions)
    latest = f"SELECT {', '.join(columns)} FROM ({SqlDefinitions().sql('latest_order_changes')})"
    assert_matches_sql(
        named.filter("change_no IS NOT NULL").select(columns), latest, data
    )
    others = f"FROM dw_fact_sales ANTI JOIN ({latest}) USING (order_id)"
    assert_matches_sql(
        named.filter("change_no IS NULL").select(tables.fact.columns), others, data
    )
    assert warehouse.table(FACT_TABLE).count() == named.count()
    quarantined = values(warehouse.read("change_quarantine"), "change_no")
    assert quarantined and len(quarantined) == len(set(quarantined))


@pytest.mark.parametrize("published", [False, True])
def test_a_crash_around_publishing_neither_loses_nor_repeats_files(
    spark, tmp_path, target, monkeypatch, published
):
    landing = tmp_path / "landing"
    write_csv(landing / "a.csv", orders({}, {"order_id": "O1"}), EXPORT_COLUMNS)
    publish = TableStore.publish

    def crash(store):
        if published:
            publish(store)
        raise OSError("the application died")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(TableStore, "publish", crash)
        loads.ingest_files(spark, str(landing), target)
    write_csv(landing / "b.csv", [], EXPORT_COLUMNS)
    store = loads.ingest_files(spark, str(landing), target)

    assert values(ingest_report(store)) == [
        ("a.csv", "ok", 2, 0, 1),
        ("b.csv", "empty", 0, 0, 0),
    ]


def test_a_replayed_batch_keeps_the_monitors_state(spark, tmp_path, target):
    landing = tmp_path / "landing"
    write_parquet(landing / "1.parquet", [change(1, "A", day=1)], FEED_SCHEMA)
    monitors.monitor_quality(read_feed_stream(spark, str(landing)), target)
    for commit in (Path(target) / "_checkpoints" / "quality" / "commits").iterdir():
        commit.unlink()
    write_parquet(
        landing / "2.parquet", [change(2, "B", day=1, exported=9)], FEED_SCHEMA
    )
    store = monitors.monitor_quality(read_feed_stream(spark, str(landing)), target)
    assert values(store.read(monitors.DAILY_QUALITY_TABLE), "passed") == [2] * 8


def test_late_changes_withdraw_alerts(spark, tmp_path, target):
    landing = tmp_path / "landing"

    def alerts_after(*changes):
        write_parquet(
            landing / f"{changes[0]['change_no']}.parquet", changes, FEED_SCHEMA
        )
        store = monitors.alert_overdue_orders(
            read_feed_stream(spark, str(landing)), target
        )
        return values(monitors.overdue_alerts(store), "order_id", "waited_hours")

    pending = {"fulfillment_status": "PENDING"}
    assert alerts_after(
        change(1, "A", day=1, **pending),
        change(2, "B", day=2),
        change(3, "B", day=3, **pending),
        change(4, "exactly a week", day=13, **pending),
        change(5, "newest", day=20),
    ) == [("A", 456.0), ("B", 408.0)]
    assert alerts_after(change(6, "A", day=8), change(7, "B", day=1, **pending)) == []


def test_a_branch_of_a_streamed_store_does_not_skip_its_own_first_batches(
    spark, tmp_path, target
):
    write_parquet(tmp_path / "old" / "1.parquet", [change(1, "A", day=1)], FEED_SCHEMA)
    write_parquet(tmp_path / "new" / "2.parquet", [change(2, "B", day=2)], FEED_SCHEMA)
    branch = TableStore(spark, str(tmp_path / "branch"))
    branch.adopt_all(
        loads.log_changes(read_feed_stream(spark, str(tmp_path / "old")), target)
    )
    branch.publish()
    store = loads.log_changes(
        read_feed_stream(spark, str(tmp_path / "new")), branch.root
    )
    assert values(store.read(loads.CHANGE_LOG_TABLE), "change_no") == [1, 2]


def test_a_watching_stream_takes_files_as_they_come(spark, tmp_path, target):
    landing = tmp_path / "landing"
    landing.mkdir()
    feed = read_feed_stream(spark, str(landing))
    with ThreadPoolExecutor(1) as pool:
        watching = pool.submit(loads.log_changes, feed, target, "200 milliseconds")
        try:
            for number in (1, 2):
                write_parquet(
                    tmp_path / "next", [change(number, "A", day=1)], FEED_SCHEMA
                )
                (tmp_path / "next").rename(landing / f"{number}.parquet")
                deadline = time.monotonic() + 60
                while TableStore(spark, target).version < number:
                    assert time.monotonic() < deadline and not watching.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(
        TableStore(spark, target).read(loads.CHANGE_LOG_TABLE), "change_no"
    ) == [1, 2]


def backdate_one_month(path):
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


def test_old_hidden_and_empty_files_are_not_lost(spark, tmp_path, target):
    landing = tmp_path / "landing"
    write_csv(landing / "a.csv", orders({}), EXPORT_COLUMNS)
    loads.ingest_files(spark, str(landing), target)
    backdate_one_month(
        write_csv(landing / "escaped-_old.csv.txt", orders({}, {}), EXPORT_COLUMNS)
    )
    (landing / "zero.csv").touch()
    loads.ingest_files(spark, str(landing), target)
    write_csv(landing / ".hidden.csv", orders({}), EXPORT_COLUMNS)
    store = loads.ingest_files(spark, str(landing), target)
    assert values(ingest_report(store), "file_name", "verdict", "staged_rows") == [
        (".hidden.csv", "hidden_name", 0),
        ("_old.csv", "ok", 2),
        ("a.csv", "ok", 1),
        ("zero.csv", "missing_columns", 0),
    ]


def test_the_feed_takes_old_files_and_refuses_hidden_ones(spark, tmp_path, target):
    landing = tmp_path / "landing"
    write_parquet(landing / "1.parquet", [change(1, "A", day=1)], FEED_SCHEMA)
    loads.log_changes(read_feed_stream(spark, str(landing)), target)
    write_parquet(landing / "2.parquet", [change(2, "B", day=1)], FEED_SCHEMA)
    backdate_one_month(landing / "2.parquet")
    store = loads.log_changes(read_feed_stream(spark, str(landing)), target)
    assert values(store.read(loads.CHANGE_LOG_TABLE), "change_no") == [1, 2]

    write_parquet(landing / "_3.parquet", [change(3, "C", day=1)], FEED_SCHEMA)
    with pytest.raises(DataRejected, match="_3.parquet"):
        read_feed_stream(spark, str(landing))


def corrupt_parquet_pages(path):
    """Deliberately corrupt all of a Parquet file but its footer, so that only skipping it works."""
    content = path.read_bytes()
    footer = pq.read_metadata(path).serialized_size + 8
    path.write_bytes(
        content[:4] + b"\xff" * (len(content) - footer - 4) + content[-footer:]
    )
    path.with_name(f".{path.name}.crc").unlink()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("query", "history"),
    [
        (queries.stream_region_kpis, "applied_versions"),
        (queries.stream_overdue_orders, "status_events"),
        (maintain_monthly_kpis, "applied_versions"),
    ],
)
def test_a_small_batch_neither_reads_nor_rewrites_the_whole_history(
    spark, tmp_path, target, query, history
):
    data = tmp_path / "data"
    pending = {"fulfillment_status": "Pending"}
    for name in SCHEMAS.keys() - {"stg_erp_delta"}:
        write_parquet(data / f"{name}.parquet", [], SCHEMAS[name])
    feed = [change(n, f"O{n:03}", day=2 + n // 16, **pending) for n in range(400)]
    write_parquet(data / "stg_erp_delta.parquet/1.parquet", feed, FEED_SCHEMA)
    query(spark, str(data), target)

    def stored(table):
        return set(Path(target).glob(f"{table}/**/*.parquet"))

    before = stored(history) | stored(monitors.ORDER_WAITS_TABLE)
    far = [
        f
        for f in before
        if min(pq.read_table(f)["order_id"].to_pylist(), default="") > "O150"
    ]
    intact = {path: path.read_bytes() for path in far}
    assert far
    for path in far:
        corrupt_parquet_pages(path)
    late = [
        change(500, "O003", day=3, exported=28),
        change(501, "O004", 1, exported=28, **pending),
    ]
    write_parquet(data / "stg_erp_delta.parquet/2.parquet", late, FEED_SCHEMA)
    query(spark, str(data), target)

    written = (stored(history) | stored(monitors.ORDER_WAITS_TABLE)) - before
    assert 0 < sum(pq.read_metadata(path).num_rows for path in written) < 100
    for path, content in intact.items():
        path.write_bytes(content)
    result = query(spark, str(data), target)
    if query is maintain_monthly_kpis:
        assert values(result, "orders", "delivered") == [(400, 1)]
    else:
        assert_matches_sql(result, SqlDefinitions().sql(query.__name__), str(data))
