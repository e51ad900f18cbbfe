"""Test generic operators against plain Python on skewed data (one key has a third of the rows)."""

import random
import statistics
from itertools import combinations

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr, spark_partition_id

from ordermart.operators import windows
from ordermart.operators.components import connected_components, group_by_shared_values
from ordermart.operators.dedup import first_per_key
from ordermart.operators.edit_distance import find_pairs_one_edit_apart
from ordermart.operators.joins import lookup, semi_join
from ordermart.operators.key_ranges import prune_by_key_ranges
from ordermart.operators.merge import compute_signed_changes, upsert
from ordermart.operators.quantiles import median, medians
from tests.builders import table, values

pytestmark = pytest.mark.usefixtures("as_if_large")

HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def make_skewed_rows(num_rows=300):
    rng = random.Random(0)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(num_rows)]
    return [
        (key, n, rng.choice([None, rng.randrange(-9, 9)])) for n, key in enumerate(keys)
    ]


def largest_partition_share(df):
    sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return sizes[-1] / sum(sizes)


def test_first_per_key_keeps_whole_rows_and_treats_null_as_a_key(spark):
    rows = make_skewed_rows()
    expected = {row[0]: row for row in reversed(rows)}
    df = table(spark, "k string, n int, v int", rows).repartition(5)
    assert set(values(first_per_key(df, ["k"], ["n"]))) == set(expected.values())


def test_first_per_key_applies_window_group_limit_before_shuffle(spark, capsys):
    first_per_key(
        spark.range(9).withColumn("k", expr("id % 2")), ["k"], ["id"]
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_lookup_keeps_every_row_once_and_matches_null_keys(spark):
    rows = make_skewed_rows()
    labels = {"hot": "H", None: "N", "k1": "one", "unused": "U"}
    joined_df = lookup(
        table(spark, "k string, n int, v int", rows),
        table(spark, "k string, label string", labels.items()),
        ["k"],
        spread_by="n",
    )
    assert values(joined_df, "n", "label") == [
        (n, labels.get(key)) for key, n, _ in rows
    ]


def test_lookup_mitigates_skew_when_join_key_types_differ(spark):
    skewed_df = spark.range(4000).selectExpr("id", "if(id % 10 < 8, 1, id) AS k")
    labels_df = spark.range(4000).selectExpr("int(id) AS k", "-id AS label")
    joined_df = lookup(skewed_df, labels_df, ["k"], spread_by="id")
    assert joined_df.filter("label = -k").count() == 4000
    assert largest_partition_share(joined_df) < 0.55


@pytest.mark.parametrize("broadcast_limit", ["-1", "24", "2400", "10MB"])
def test_semi_join_is_exact_despite_bitmap_collisions(spark, broadcast_limit):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = spark.range(5000).selectExpr("nullif(id, 0) AS k")
    keys_df = spark.range(2000).selectExpr("int(nullif(id % 1000 * 7, 0)) AS k")
    assert values(semi_join(df, keys_df, ["k"]), "k") == [*range(7, 5000, 7), None]


@pytest.mark.parametrize("keys", [[], [7, 4000], [3, *range(4000, 4500)]])
def test_key_range_pruning_retains_all_requested_keys(spark, keys):
    keys_df = table(spark, "id long", [(None,), *zip(keys)])
    retained_keys = values(prune_by_key_ranges(spark.range(9000), keys_df, "id"), "id")
    assert set(keys) <= set(retained_keys) <= set(range(3, 4500))
    assert retained_keys == keys or len(keys) > 64


@pytest.mark.parametrize("groups", [["k"], []])
@pytest.mark.parametrize("one_slice", [False, True])
def test_split_window_matches_native_window(spark, groups, one_slice):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", one_slice)
    df = table(spark, "k string, n int, v int", make_skewed_rows())
    partition_clause = "PARTITION BY k" if groups else ""
    expected_df = df.selectExpr(
        "*",
        f"sum(v) OVER ({partition_clause} ORDER BY n)",
        f"row_number() OVER ({partition_clause} ORDER BY n)",
        f"sum(coalesce(v, 0)) OVER ({partition_clause})",
        f"lag(v) OVER ({partition_clause} ORDER BY n)",
        f"lead(v) OVER ({partition_clause} ORDER BY n)",
        f"last(if(v > 7, v, NULL), true) OVER ({partition_clause} ORDER BY n)",
    )
    actual_df = windows.apply_split_window(
        df,
        groups,
        ["n"],
        running=windows.running_sum("v"),
        position=windows.row_number(),
        total=windows.group_sum("v"),
        before=windows.lag_value("v"),
        after=windows.lead_value("v"),
        latest=windows.forward_fill("if(v > 7, v, NULL)"),
    )
    assert values(actual_df) == values(expected_df)


def test_split_window_handles_null_group_keys_across_partitions(spark):
    hot_keys = [(None, None), ("m", None), ("m", 7)]
    rows = [(*hot_keys[n % 3], n) for n in range(240)]
    rows += [
        (letter, n, 240 + n) for letter in (None, "a", "m", "z") for n in range(10, 20)
    ]
    df = table(spark, "k string, j int, n int", rows)
    expected_df = df.selectExpr("*", "sum(n) OVER (PARTITION BY k, j ORDER BY n)")
    actual_df = windows.apply_split_window(
        df, ["k", "j"], ["n"], running=windows.running_sum("n")
    )
    assert values(actual_df) == values(expected_df)


def test_global_row_number_has_no_gaps(spark):
    numbered_df = windows.add_global_row_number(
        spark.range(300).repartition(3), [desc("id")], "place"
    )
    assert values(numbered_df) == [(n, 300 - n) for n in range(300)]


def test_grouped_medians_are_exact(spark):
    rows = [row for row in make_skewed_rows() if row[2] is not None]
    expected = {
        key: statistics.median(v for k, _, v in rows if k == key) for key, _, _ in rows
    }
    medians_df = medians(
        table(spark, "k string, n int, v int", make_skewed_rows()), ["k"], "v"
    )
    assert dict(values(medians_df, "k", "median")) == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(st.floats(-1e300, 1e300), max_size=30))
@example([])
@example([10.0, 20.0, 30.0, 50.0])
@example([-0.0, 0.0, 5e-324, 1e-323])
@example([1.0, 1.001, *(1 + n * 2**-52 for n in range(1, 20))])
def test_median_of_a_column_is_exact(spark, numbers):
    df = table(spark, "x double", [(x,) for x in [*numbers, None]])
    assert median(df, "x") == (statistics.median(numbers) if numbers else None)


def test_upsert_keeps_latest_version_and_is_idempotent(spark):
    ddl = "k string, version int, v string"
    target_rows = [
        ("a", 1, "old"),
        ("b", 5, "newer"),
        ("c", None, "old"),
        (None, 1, "old"),
    ]
    target_rows += [("e", 1, "e")]
    updates = [
        ("a", 1, "new"),
        ("b", 4, "late"),
        ("c", 1, "x"),
        ("c", 2, "new"),
        (None, 2, "new"),
    ]
    updates = table(spark, ddl, [*updates, ("d", 1, "new")])
    merged_df = upsert(table(spark, ddl, target_rows), updates, ["k"], ["version"])
    expected = {"a": "new", "b": "newer", "c": "new", "d": "new", "e": "e", None: "new"}
    assert values(merged_df, "k", "v") == list(expected.items())
    actions = ["updated", "kept", "updated", "inserted", "kept", "updated"]
    assert values(merged_df, "k", "action") == list(zip(expected, actions))
    merged_df = merged_df.drop("action")
    assert values(
        upsert(merged_df, updates, ["k"], ["version"]).drop("action")
    ) == values(merged_df)


def test_upsert_scans_its_target_once(spark, target, capsys):
    spark.range(9).write.parquet(target)
    merged_df = upsert(spark.read.parquet(target), spark.range(8, 10), ["id"])
    merged_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert values(merged_df)[-3:] == [(7, "kept"), (8, "updated"), (9, "inserted")]


def test_signed_changes_retract_only_superseded_versions(spark):
    history = [("newer", 1), ("newer", 2), ("same", 1), ("late", 3), ("untouched", 1)]
    candidates = [("newer", 3), ("same", 1), ("late", 2), ("first", 1)]
    ddl = "k string, version int"
    changes_df = compute_signed_changes(
        table(spark, ddl, history), table(spark, ddl, candidates), "k", ["version"]
    )
    assert values(changes_df) == [("first", 1, 1), ("newer", 2, -1), ("newer", 3, 1)]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(2000, n) for n in range(1000, 1200)]
    duplicate_and_self_edges = [(5000, 5001), (5001, 5000), (7000, 7000)]
    edges_df = table(
        spark, "a long, b long", chain_edges + star_edges + duplicate_and_self_edges
    )
    expected = {n: 0 for n in range(301)} | {
        n: 1000 for n in [*range(1000, 1200), 2000]
    }
    assert values(connected_components(edges_df)) == [
        *expected.items(),
        (5000, 5000),
        (5001, 5000),
    ]


def test_group_by_shared_values_does_not_match_on_nulls(spark):
    rows = [("b", "x"), ("c", "x"), ("c", "y"), ("a", "y"), ("d", None), ("e", None)]
    groups_df = group_by_shared_values(
        table(spark, "member string, name string", rows), "member", ["name"]
    )
    assert values(groups_df) == [
        ("a", "a"),
        ("b", "a"),
        ("c", "a"),
        ("d", "d"),
        ("e", "e"),
    ]


def test_pairs_one_edit_apart_match_brute_force(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    rng = random.Random(0)
    words = {"".join(rng.choices("ab😀", k=rng.randrange(6))) for _ in range(150)}
    words |= {"x" * 3000 + "a", "x" * 3000 + "b"}
    rows = [("here", word) for word in words] + [("elsewhere", "ab")]
    pairs_df = find_pairs_one_edit_apart(
        table(spark, "place string, word string", rows), "word", ["place"]
    )
    expected = [
        pair for pair in combinations(sorted(words), 2) if is_one_edit_apart(*pair)
    ]
    assert values(pairs_df, "a.word", "b.word") == expected
