import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest

from ordermart.llm import queries
from ordermart.llm.sharding import (
    assign_shards,
    shard_bounds,
    with_hilbert_index,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, sample_rows


def group_by_shard(sharded_df):
    """Group rows by shard, asserting that shards follow Hilbert order with contiguous slots."""
    rows = sharded_df.orderBy("shard", "slot").collect()
    shards = defaultdict(list)
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = [f"axis_{n}" for n in range(dimensions)]
    cells = spark.createDataFrame(
        list(product(range(1 << bits), repeat=dimensions)), axes
    )
    indexed_rows = with_hilbert_index(
        cells.selectExpr("*", "array(*) AS cell"), axes, bits
    ).collect()
    path = [row.cell for row in sorted(indexed_rows, key=lambda row: row.curve_index)]
    assert sorted(row.curve_index for row in indexed_rows) == list(
        range(1 << bits * dimensions)
    )
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in pairwise(path))


def test_sample_data_is_sharded_evenly(spark, small_data):
    sharded_df = queries.document_shards(spark, small_data)
    shards = group_by_shard(sharded_df)
    assert sorted(shards) == list(range(24)) and {
        len(rows) for rows in shards.values()
    } == {8, 9}
    contents = {row[0]: row[1].encode() for row in sample_rows(small_data)}
    assert set(
        row_multiset(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == {
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in contents.items()
    }


def test_filter_on_either_dimension_prunes_most_shards(spark, as_if_large, target):
    grid = spark.range(1024).selectExpr(
        "id",
        "format_string('host%02d', id div 32) AS host",
        "pow(2, id % 32) AS skewed",
    )
    sharded_df = assign_shards(grid, ["host", "skewed"], 16, ["id"])
    write_shards(sharded_df, target)
    bounds = shard_bounds(spark.read.parquet(target), ["host", "skewed"]).collect()
    assert [row.n_rows for row in bounds] == [64] * 16
    assert sum(row.host.min <= "host13" <= row.host.max for row in bounds) == 4
    assert sum(row.skewed.min <= 512 <= row.skewed.max for row in bounds) == 4
    assert row_multiset(
        assign_shards(grid.repartition(5), ["host", "skewed"], 16, ["id"])
    ) == row_multiset(sharded_df)


def test_shard_weights_are_balanced_under_data_skew(spark, as_if_large):
    weight_expr = "if(id = 7, NULL, id * id % 50) AS bytes"
    skewed_df = spark.range(900).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS source", weight_expr
    )
    shards = group_by_shard(
        assign_shards(skewed_df, ["source"], 7, ["id"], weight="bytes")
    )
    weights = [sum(row.bytes or 0 for row in rows) for rows in shards.values()]
    assert len(weights) == 7 and all(
        abs(weight - sum(weights) / 7) <= 49 for weight in weights
    )


def test_edge_case_rows(odd_docs, no_docs):
    dimensions = ["lang", "source", "n_chars", "dotted.name"]
    expected_df = odd_docs.drop("shard")
    sharded_df = assign_shards(odd_docs, dimensions, 24, ["doc_id"], bits=3)
    assert [len(rows) for rows in group_by_shard(sharded_df).values()] == [1] * len(
        EDGE_CASE_ROWS
    )
    assert row_multiset(
        sharded_df.drop("curve_index", "shard", "slot")
    ) == row_multiset(expected_df)
    assert assign_shards(no_docs, ["source"], 24, ["doc_id"]).count() == 0
