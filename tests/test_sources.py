import time
from contextlib import nullcontext
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from ordermart.errors import DataRejected, TargetBusy
from ordermart.plans import ingest
from ordermart.schema import EXPORT_COLUMNS, LINES_SCHEMA, RAW_SCHEMA, REQUIRED_COLUMNS
from ordermart.sources import csv_files, landed_files, scratch, split_csv
from ordermart.sources.files import FileSystem
from ordermart.sources.lock import exclusive_run
from ordermart.sources.store import TableStore, publish_tables
from tests.builders import make_df, orders, table, values, write_csv

# Synthetic strings that exercise CSV parsing edge cases.
CSV_EDGE_CASES = [
    "".join(chars) for n in range(1, 5) for chars in product('a ,"\\\n\r\0#', repeat=n)
]
CSV_EDGE_CASES += ["007", "é😀", "\ufeffa", "\t", "long " * 30_000]


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_csv_round_trip_preserves_values(spark, target):
    rows = [
        (text, 0.1 + n * 1e-17, 2**62 + n, text)
        for n, text in enumerate(CSV_EDGE_CASES)
    ]
    df = table(spark, "a string, x double, n long, b string", [*rows, (None,) * 4])
    csv_files.write_csv(df, target)
    assert values(csv_files.read_columns(spark, target, df.schema)) == values(df)


def test_read_export_resolves_columns_by_name(spark, tmp_path):
    rows = orders({"material_desc": 'two\nlines, "quoted"', "plant_code": "0150"})
    path = write_csv(
        tmp_path / "export.csv", rows, ["extra", *reversed(RAW_SCHEMA.names)]
    )
    assert values(csv_files.read_export(spark, path)) == values(
        make_df(spark, rows, RAW_SCHEMA)
    )


@pytest.mark.usefixtures("small_blocks")
def test_export_without_row_numbers_is_numbered_in_file_order(spark, tmp_path):
    rows = orders(*[{"document_date": "31.01.2024 23:15"}] * 60)
    write_csv(tmp_path / "b.csv", rows[25:], EXPORT_COLUMNS)
    write_csv(tmp_path / "a.csv", rows[:25], EXPORT_COLUMNS)
    raw_df = csv_files.read_export(
        spark, str(tmp_path), "dd.MM.yyyy HH:mm", multiLine=False
    )
    expected = [(n, f"O{n}", "2024-01-31 23:15:00", "2023-01-12") for n in range(1, 61)]
    assert (
        values(raw_df, "row_no", "order_id", "document_date", "ship_date") == expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_read_in_parallel(
    spark, tmp_path, monkeypatch, request, line_end
):
    texts = [text for text in CSV_EDGE_CASES if "\r" not in text and "\0" not in text][
        ::9
    ]
    texts += ['ends with,"\n', '\n",\n"', "over many blocks\n" * 200, 'BARE 5" pipe']
    rows = orders(
        *({"material_desc": text, "sap_batch_id": text[:9]} for text in texts)
    )
    for name, file_rows in {"a.csv": rows[:40], "b.csv": rows[40:]}.items():
        text = Path(write_csv(tmp_path / name, file_rows, EXPORT_COLUMNS)).read_text(
            "utf-8"
        )
        text = text.replace('"BARE 5"" pipe"', 'BARE 5" pipe').replace(
            "\nO7,", "\n\nO7,"
        )
        (tmp_path / name).write_text("\ufeff" + text, "utf-8", newline=line_end)
    unsplit_rows = values(csv_files.read_export(spark, str(tmp_path)))
    assert unsplit_rows == values(make_df(spark, rows, RAW_SCHEMA))

    request.getfixturevalue("small_blocks")
    original_block_states = split_csv._block_states
    states = []
    monkeypatch.setattr(
        split_csv,
        "_block_states",
        lambda df: states.append(original_block_states(df)) or states[0],
    )
    assert values(csv_files.read_export(spark, str(tmp_path))) == unsplit_rows
    begins_inside_quotes = list(states[0][0].values())
    assert len(begins_inside_quotes) > 20 and set(begins_inside_quotes) == {False, True}


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(
    ("damage", "message"),
    [('"open', "ends inside"), ("too,short", "MALFORMED"), (None, "differ")],
)
def test_split_read_rejects_malformed_files(spark, tmp_path, damage, message):
    path = Path(write_csv(tmp_path / "a.csv", orders(*[{}] * 60)))
    path.write_bytes(path.read_bytes() + (damage or "").encode())
    if not damage:
        write_csv(tmp_path / "b.csv", orders({}), RAW_SCHEMA.names[::-1])
    with pytest.raises(Exception, match=message):
        csv_files.read_export(spark, str(tmp_path)).collect()


def test_read_export_reports_all_missing_columns(spark, tmp_path):
    columns = [
        "ORDER_ID",
        *(c for c in EXPORT_COLUMNS if c not in ("order_id", "quantity")),
    ]
    with pytest.raises(DataRejected, match="order_id, quantity"):
        csv_files.read_export(spark, write_csv(tmp_path / "export.csv", [], columns))


def test_read_csv_rejects_rows_with_wrong_field_count(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        csv_files.read_csv(spark, str(tmp_path)).select("a").collect()


@pytest.mark.usefixtures("small_blocks")
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a b+c%41.csv": [f"line {n}" * (n % 3) for n in range(500)],
        "z.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n", newline="")
    expected = [
        (name, n, text) for name in files for n, text in enumerate(files[name], start=1)
    ]
    assert values(landed_files.read_lines(spark, str(tmp_path))) == expected


def test_every_data_line_is_staged_or_quarantined(spark, tmp_path, target):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    header = ",".join([*REQUIRED_COLUMNS, "order_id"])
    lines = [
        "\ufeff" + header,
        '" A,1",,NA,007,M,1,2,x,again',
        "",
        "B",
        '"C"x',
        "D" + "," * 9,
    ]
    (landing_dir / "good.csv").write_text("\n".join(lines), encoding="utf-8")
    (landing_dir / "bad.csv").write_text("order_id\nE\n")

    store = ingest.ingest_files(spark, str(landing_dir), target)

    assert values(
        store.read("staging"), "line_no", "order_id", "ship_date", "customer_id"
    ) == [
        (2, " A,1", None, "007"),
        (4, "B", None, None),
    ]
    assert values(store.read("quarantine")) == [
        ("good.csv", n, lines[n - 1]) for n in (5, 6)
    ]
    assert values(ingest.ingest_report(store)) == [
        ("bad.csv", "missing_columns", 0, 0, 0),
        ("good.csv", "ok", 2, 2, 2),
    ]


def test_ingest_reports_status_of_every_landed_file(spark, tmp_path, target):
    landing_dir = tmp_path / "landing"
    for name in ("a.csv", "escaped-_b.csv.txt", ".c.csv"):
        write_csv(landing_dir / name, orders({}), EXPORT_COLUMNS)
    for name in ("zero.csv", "_SUCCESS"):
        (landing_dir / name).touch()
    store = ingest.ingest_files(spark, str(landing_dir), target)
    assert values(
        ingest.ingest_report(store), "file_name", "verdict", "staged_rows"
    ) == [
        (".c.csv", "hidden_name", 0),
        ("_b.csv", "ok", 1),
        ("a.csv", "ok", 1),
        ("zero.csv", "missing_columns", 0),
    ]
    with pytest.raises(DataRejected, match="2 files refused.*1 have hidden names"):
        ingest.ingest_files(spark, str(landing_dir), target, strict=True)


def test_strict_validation_reports_all_missing_columns(spark):
    headers = {
        "a": REQUIRED_COLUMNS[1:],
        "b": REQUIRED_COLUMNS[:-1],
        "c": EXPORT_COLUMNS,
    }
    rows = [
        {"file_name": f, "line_no": 1, "line_text": ",".join(h)}
        for f, h in headers.items()
    ]
    with pytest.raises(
        DataRejected, match="order_id.*fulfillment_status.*1 have no rows"
    ):
        ingest.validate_files(make_df(spark, rows, LINES_SCHEMA), strict=True)


def test_publish_is_atomic_for_readers(spark, target):
    publish_tables(spark, target, a=spark.range(1), b=spark.range(1))
    writer = TableStore(spark, target)
    writer.replace("a", spark.range(5))
    writer.append("b", spark.range(2))
    writer.marks["done"] = True
    old_snapshot = TableStore(spark, target)
    writer.publish()

    def read_state(store):
        return store.read("a").count(), store.read("b").count(), store.marks

    assert read_state(old_snapshot) == (1, 1, {})
    assert read_state(TableStore(spark, target)) == (5, 3, {"done": True})


def test_stale_writer_cannot_publish(spark, target):
    stale_writer = TableStore(spark, target)
    publish_tables(spark, target, a=spark.range(1))
    with pytest.raises(TargetBusy):
        stale_writer.publish()


def test_compaction_preserves_rows_and_lists_superseded_folders(spark, target):
    store = TableStore(spark, target)
    store.append("log", spark.range(2))
    store.append("log", spark.range(2, 4))
    store.replace_partitions("parted", spark.range(4), col("id") % 2)
    replaced_folders = store.folders("log") + store.folders("parted", [1])
    store.replace_partitions("parted", spark.range(5, 6), col("id") % 2, only=[1])
    store.compact()
    assert values(store.read("log"), "id") == [0, 1, 2, 3]
    assert values(store.read("parted"), "id") == [0, 2, 5]
    assert sorted(store.superseded_folders()) == sorted(replaced_folders)


def test_small_appends_are_compacted_without_rewriting_large_folder(
    spark, target, monkeypatch
):
    monkeypatch.setattr("ordermart.sources.store.MAX_APPENDED_FOLDERS", 3)
    store = TableStore(spark, target)
    store.append("log", spark.range(-50_000, 0))
    (large_folder,) = store.folders("log")
    for n in range(7):
        assert values(store.append("log", spark.range(n, n + 1)), "id") == [n]
    assert len(store.folders("log")) <= 3 and store.folders("log")[0] == large_folder
    assert values(store.read("log"), "id") == list(range(-50_000, 7))


def test_active_run_holds_lock_beyond_initial_lease(spark, target):
    with exclusive_run(spark, target, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(TargetBusy), exclusive_run(spark, target, lease_seconds=2):
            pass
    with exclusive_run(spark, target):
        pass


@pytest.mark.parametrize("failures", [1, 99])
def test_run_tolerates_renewal_failures_until_lease_expires(
    spark, target, monkeypatch, failures
):
    original_write_text = FileSystem.write_text
    remaining_failures = iter(range(1, failures + 1))

    def flaky_write_text(fs, path, text):
        if "_claims" in path and next(remaining_failures, 0):
            raise OSError("storage is away")
        original_write_text(fs, path, text)

    with exclusive_run(spark, target, lease_seconds=2):
        monkeypatch.setattr(FileSystem, "write_text", flaky_write_text)
        time.sleep(2.5)
        with (
            pytest.raises(TargetBusy, match="lapsed") if failures > 1 else nullcontext()
        ):
            TableStore(spark, target).publish()


def test_stale_lock_from_killed_run_expires(spark, target):
    lock_dir = Path(target) / "_claims"
    lock_dir.mkdir(parents=True)
    (lock_dir / "left-behind").touch()
    time.sleep(1.1)
    with exclusive_run(spark, target, lease_seconds=0.5):
        pass


def test_cluster_requires_shared_folder_config():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=spark_context)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_CONFIG_KEY):
        scratch.get_shared_folder(cluster_session)
