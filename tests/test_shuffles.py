"""Tests for how often large jobs sort and shuffle wide rows. All order data is synthetic."""

from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from ordermart.matching.master_records import merge_customers
from ordermart.model import cleaning, star
from ordermart.model.history import customer_history
from ordermart.model.queries import clean_orders
from ordermart.model.star import with_dimension_attributes
from ordermart.operators import blocks, dedup
from ordermart.operators.edit_distance import find_pairs_one_edit_apart
from ordermart.operators.joins import lookup_all
from ordermart.plans.backfill import replace_export_months
from ordermart.plans.refresh import DailyRefresh
from ordermart.plans.staged_load import build_star, stage_star
from ordermart.quality.queries import missing_token_audit
from ordermart.schema import DIMENSIONS, FACT_TABLE
from ordermart.sources.tables import Tables
from ordermart.sources.warehouse import Warehouse
from tests import builders
from tests.builders import orders, table, values, write_csv
from tests.plans import explain_plan, count_shuffles

pytestmark = pytest.mark.usefixtures("as_if_large")

# These 204 rows deduplicate to 202 orders: two share the ID O1 and two have a missing ID.
ORDERS_WITH_FEW_DUPLICATES = orders(
    *({"customer_id": f"C{n % 7}"} for n in range(200)),
    {"order_id": "O1", "region": "NA"},
    {"order_id": None},
    {"order_id": "N/A"},
    {"region": "NA"},
)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every Parquet write, keyed by output path."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        plans[path] = explain_plan(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.fixture
def ranked_rows(monkeypatch):
    """Capture the number of rows ranked each time an export is deduplicated."""
    row_counts = []
    original_top_per_key = dedup.top_per_key

    def spy_top_per_key(df, keys, *args):
        if keys == ["_order"]:
            row_counts.append(df.count())
        return original_top_per_key(df, keys, *args)

    monkeypatch.setattr(dedup, "top_per_key", spy_top_per_key)
    return row_counts


def get_fact_shuffles(plans):
    return [
        count_shuffles(plan, "currency")
        for path, plan in plans.items()
        if f"/{FACT_TABLE}/" in path
    ]


@pytest.mark.parametrize("cluster", [None, "nullif(n DIV 250, 1)"])
def test_lookup_in_blocks_matches_lookup_all_without_skew(spark, monkeypatch, cluster):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    skewed_df = spark.range(600).selectExpr(
        "id AS n", "if(id < 480, 1, id) a", "nullif(id % 9, 0) b"
    )
    lookup_a_df = spark.range(550).selectExpr("int(id) AS a", "-id AS x")
    lookup_b_df = table(
        spark, "b long, y string", [(None, "none"), (2, "two"), (2, "again")]
    )
    lookups = [(lookup_a_df, ["a"]), (lookup_b_df, ["b"])]
    joined_df = blocks.lookup_in_blocks(
        skewed_df, lookups, "n", cluster and expr(cluster)
    )
    assert count_shuffles(explain_plan(joined_df), "n") == 1
    assert values(joined_df) == values(lookup_all(skewed_df, lookups, "n"))
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 6 and partition_sizes[-1] < 150


def test_full_load_shuffles_fact_table_once(spark, tmp_path, target, written_plans):
    export_path = write_csv(tmp_path / "export.csv", ORDERS_WITH_FEW_DUPLICATES)
    DailyRefresh(
        spark, export_path, target, "report", namespace="shuffled_once", retries=0
    ).run()
    assert get_fact_shuffles(written_plans) == [1]
    assert spark.table("shuffled_once.fact_sales").count() == 202
    assert Warehouse(spark, target).table("dim_customer").count() == 7
    metadata = pq.read_metadata(next(Path(target, FACT_TABLE).rglob("*.parquet")))
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_joining_multiple_large_dimensions_shuffles_fact_table_once(spark):
    fact_df = builders.fact(spark, {}, {"customer_key": 9}, {"product_key": None})
    customers_df = table(
        spark, "customer_key long, customer_name string", [(1, "Acme")]
    )
    products_df = table(spark, "product_key long, category string", [(1, "Parts")])
    joined_df = with_dimension_attributes(fact_df, customers_df, products_df)
    assert count_shuffles(explain_plan(joined_df), "currency") == 1
    assert values(joined_df, "order_id", "customer_name", "category") == [
        ("S1", "Acme", "Parts"),
        ("S2", None, "Parts"),
        ("S3", "Acme", None),
    ]


def test_restarted_load_ranks_only_duplicate_orders(
    spark, tmp_path, target, ranked_rows
):
    class InterruptedRefresh(DailyRefresh):
        def write_fact(self, warehouse, orders):
            raise SystemExit

    export_path = write_csv(tmp_path / "export.csv", ORDERS_WITH_FEW_DUPLICATES)
    with pytest.raises(SystemExit):
        InterruptedRefresh(spark, export_path, target, "report", retries=0).run()
    DailyRefresh(spark, export_path, target, "report", retries=0).run()
    assert ranked_rows == [4]
    assert Warehouse(spark, target).table(FACT_TABLE).count() == 202


def test_customer_matching_scans_export_twice(spark, tmp_path, written_plans):
    rows = orders(
        {}, {"customer_id": "C2"}, {"customer_id": "C3", "customer_name": "Birch"}
    )
    data_dir = builders.write_data_folder(tmp_path, stg_erp_raw=rows)
    table_names = "stg_erp_raw", "dw_dim_customer"
    merged_df = merge_customers(
        *(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in table_names)
    )
    assert values(merged_df, "master_id") == ["C1", "C1", "C3"]
    assert sum("stg_erp_raw" in plan for plan in written_plans.values()) == 2


def test_one_edit_pairs_exclude_transpositions(spark):
    words_df = table(spark, "word string", [("ab",), ("ba",), ("a",), ("",)])
    pairs_df = find_pairs_one_edit_apart(words_df, "word")
    assert values(pairs_df, "a.word", "b.word") == [("", "a"), ("a", "ab"), ("a", "ba")]


def test_staged_fact_resolves_surrogate_keys_in_one_shuffle(spark):
    fact_df = build_star(
        builders.export(spark, {}, {"customer_id": None}, {"vendor_id": "V2"})
    )[FACT_TABLE]
    assert count_shuffles(explain_plan(fact_df), "currency") == 1
    keys = values(fact_df, "order_id", "customer_key", "vendor_key")
    assert keys == [("O1", 1, 1), ("O2", 2, 1), ("O3", 1, 2)]


def test_backfill_shuffles_fact_table_once(spark, tmp_path, target, written_plans):
    existing_tables = {
        "dw_fact_sales": builders.make_sales({}),
        **builders.ONE_MEMBER_DIMENSIONS,
    }
    Tables(
        spark, builders.write_data_folder(tmp_path / "old", **existing_tables)
    ).branch(target)
    raw_df = builders.export(
        spark, {}, {"customer_id": "C2"}, {"document_date": "2022-12-30"}
    )
    months_df = replace_export_months(raw_df, target)
    assert get_fact_shuffles(written_plans) == [1]
    assert values(months_df, "action", "rows_after") == [
        ("added", 1),
        ("added", 2),
        ("kept", 1),
    ]


def test_cleaning_ranks_only_duplicate_orders(spark, tmp_path, ranked_rows):
    cleaned_df = clean_orders(
        spark,
        builders.write_data_folder(tmp_path, stg_erp_raw=ORDERS_WITH_FEW_DUPLICATES),
    )
    assert values(cleaned_df, "row_no") == [*range(1, 201), 202, 204]
    assert ranked_rows == [4]


@pytest.mark.parametrize("words", [1, 2**20])
def test_deduplication_is_exact_despite_bitmap_collisions(spark, monkeypatch, words):
    monkeypatch.setattr("ordermart.operators.joins.BITMAP_WORDS", words)
    df = spark.range(540).selectExpr("nullif(id % 500, 3) AS k", "id AS n")
    deduplicated_df = dedup.deduplicate_by_key(
        df.union(df.filter("n = 77")), ["k"], ["n"]
    )
    assert values(deduplicated_df) == values(df.filter("n < 500"))


def test_missing_token_audit_ranks_only_duplicate_orders(spark, tmp_path, ranked_rows):
    audit_df = missing_token_audit(
        spark,
        builders.write_data_folder(tmp_path, stg_erp_raw=ORDERS_WITH_FEW_DUPLICATES),
    )
    assert values(audit_df) == [
        ("order_id", "N/A", 1, True, 0),
        ("region", "NA", 2, False, 1),
    ]
    assert ranked_rows == [4]


def test_customer_history_partition_count_scales_with_rows(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    orders_df = spark.range(1000).selectExpr(
        "id AS row_no",
        "'C1' AS customer_id",
        "TIMESTAMP_NTZ '2023-01-10' AS document_date",
        "string(id DIV 2) AS region",
        "'DE' AS country",
        "'Retail' AS sales_segment",
    )
    versions = (
        customer_history(orders_df).withColumn("task", spark_partition_id()).collect()
    )
    assert sorted((row.version, row.orders) for row in versions) == [
        (n + 1, 2) for n in range(500)
    ]
    assert len({row.task for row in versions}) == 10


def test_load_ranks_one_order_per_dimension_member(
    spark, tmp_path, target, monkeypatch
):
    row_counts = {}
    original_top_per_key = dedup.top_per_key

    def spy_top_per_key(df, keys, *args):
        row_counts[keys[0]] = df.count()
        return original_top_per_key(df, keys, *args)

    monkeypatch.setattr(dedup, "top_per_key", spy_top_per_key)
    export_path = write_csv(tmp_path / "export.csv", ORDERS_WITH_FEW_DUPLICATES)
    DailyRefresh(spark, export_path, target, "report", retries=0).run()
    assert (row_counts["customer_id"], row_counts["material_code"]) == (7, 1)


@pytest.mark.parametrize("words", [1, 2**20])
def test_earliest_per_key_handles_null_keys_and_sort_values(spark, monkeypatch, words):
    monkeypatch.setattr("ordermart.operators.joins.BITMAP_WORDS", words)
    df = spark.range(300).selectExpr(
        "nullif(id % 50, 3) k", "nullif(id - 9, 98) n", "id"
    )
    earliest_df = dedup.earliest_per_key(df.union(df.filter("id = 5")), ["k"], "n")
    assert values(earliest_df, "id") == [*range(7), *range(8, 50), 107]


@pytest.mark.parametrize("by_month", [False, True])
def test_consecutive_orders_are_shuffled_to_same_partition(
    spark, monkeypatch, by_month
):
    monkeypatch.setattr(star, "ROWS_PER_RUN", 10)
    cleaned_df = cleaning.clean_orders(builders.export(spark, *[{}] * 199))
    dimensions = {dim: star.surrogate_keys(cleaned_df, dim) for dim in DIMENSIONS}
    fact_df = star.build_fact(cleaned_df, dimensions, ["row_no"], by_month)
    run_partitions = set(
        values(
            fact_df.selectExpr("row_no DIV 10 AS run", "spark_partition_id() AS task")
        )
    )
    assert (
        len(run_partitions) == 20
        and len({partition for _, partition in run_partitions}) > 1
    )


def test_build_star_compresses_orders_and_writes_each_dimension_once(
    spark, written_plans
):
    build_star(builders.export(spark, {}, {"customer_id": "C2"}))
    orders_path, *dimension_paths = written_plans
    fragments = pq.ParquetDataset(orders_path.removeprefix("file:")).fragments
    row_groups = [
        group.metadata for fragment in fragments for group in fragment.row_groups
    ]
    assert {group.column(0).compression for group in row_groups} == {"ZSTD"}
    assert len(dimension_paths) == len(DIMENSIONS)


def test_staged_csv_round_trips_with_minimal_quoting(spark, target):
    # Synthetic text: every short combination of characters that CSV readers treat specially.
    alphabet = 'a ,"\\\n\r\t#\0\ufeff'
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    rows = [
        ("plain", 1, None),
        (None, None, None),
        *((text, 2, text) for text in texts),
    ]
    fact_df = table(spark, "order_id string, quantity long, currency string", rows)
    staging_store = stage_star({FACT_TABLE: fact_df}, target)
    assert values(staging_store.read(FACT_TABLE)) == values(fact_df)
    assert any(
        b"\nplain,1,\n" in part_file.read_bytes()
        for part_file in Path(target).rglob("*.csv")
    )


def test_find_duplicate_keys_scales_partitions_and_isolates_hot_key(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 1000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    df = spark.range(10_000).selectExpr("if(id < 6000, id % 5000, NULL) AS k")
    partitions = dedup.find_duplicate_keys(df, ["k"]).rdd.glom().collect()
    keys_by_partition = [[row.k for row in partition] for partition in partitions]
    assert sorted(sum(keys_by_partition, []), key=str) == sorted(
        [*range(1000), None], key=str
    )
    assert all(
        0 < len(keys) < 150 and None not in keys for keys in keys_by_partition[:10]
    )
