"""Test supply reports against hand-calculated results for synthetic orders, purchases and stock."""

import math
import random
from collections import Counter
from datetime import date
from itertools import zip_longest

import pytest

from ordermart.operators.queues import match_fifo
from ordermart.supply import queries
from tests.builders import (
    ONE_MEMBER_DIMENSIONS,
    make_sales,
    table,
    values,
    write_data_folder,
)
from tests.comparison import assert_same_rows

PRODUCT_PLANT_KEYS = {"product_key": 1, "plant_key": 1}
PENDING = {"fulfillment_status": "Pending"}


def december_date(day):
    return date(2022, 12, day)


def make_keyed_rows(key_column, *rows):
    return [
        {key_column: index, **PRODUCT_PLANT_KEYS, **row}
        for index, row in enumerate(rows)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_fifo_matches_per_unit_reference_with_skewed_keys(spark):
    rng = random.Random(0)
    demand, supply = (
        [(rng.choice([1, 1, 1, 2, 3, None]), n, rng.randint(1, 5)) for n in range(size)]
        for size in (150, 140)
    )
    expected = Counter()
    for key in (1, 2, 3, None):
        demand_ids, supply_ids = (
            [n for k, n, units in rows if k == key for _ in range(units)]
            for rows in (demand, supply)
        )
        expected.update(
            zip_longest(demand_ids, supply_ids[: len(demand_ids) if key else 0])
        )
    input_dfs = (
        table(spark, "k int, n int, quantity long", rows) for rows in (demand, supply)
    )
    matched_df = match_fifo(*input_dfs, ["k"], ["n"]).selectExpr(
        "demand.n", "supply.n", "units"
    )
    assert Counter(values(matched_df)) == Counter(
        (*pair, units) for pair, units in expected.items()
    )


def test_on_time_in_full(spark, tmp_path):
    delivery_events = [("S1", 10, 2), ("S2", 9, 1), ("S2", 11, 1)]
    delivery_events += [("S3", 9, 2), ("S3", 12, -1), ("S4", 9, 1)]
    deliveries = make_keyed_rows(
        "delivery_no",
        *(
            {"order_id": o, "delivered_date": december_date(d), "quantity": q}
            for o, d, q in delivery_events
        ),
    )
    data_dir = write_data_folder(
        tmp_path,
        dw_fact_sales=make_sales(
            *[{"quantity": 2}] * 5, {"fulfillment_status": "Cancelled"}
        ),
        scm_order_promises=[
            {"order_id": f"S{n}", "promised_date": december_date(10)} for n in range(9)
        ],
        scm_deliveries=deliveries + deliveries[-1:],
    )
    assert values(queries.on_time_in_full(spark, data_dir)) == [
        ("plant", 1, None, 5, 4, 2, 1, 0.2),
        ("plant_vendor", 1, 1, 5, 4, 2, 1, 0.2),
        ("vendor", None, 1, 5, 4, 2, 1, 0.2),
    ]


def test_pending_orders_are_allocated_stock_before_purchase_orders(spark, tmp_path):
    open_purchases = [{"due_date": date(2023, 1, day), "quantity": 2} for day in (9, 5)]
    data_dir = write_data_folder(
        tmp_path,
        dw_fact_sales=make_sales(
            *({**PENDING, "quantity": units} for units in (2, 4, 3))
        ),
        scm_stock=make_keyed_rows("bin_no", {"on_hand": 4}, {"on_hand": -1}),
        scm_purchase_orders=make_keyed_rows(
            "purchase_no", *open_purchases, {"quantity": 50}
        ),
    )
    assert [
        row[4:] for row in values(queries.allocate_pending_orders(spark, data_dir))
    ] == [
        (2, 0, 0, december_date(31)),
        (1, 3, 0, date(2023, 1, 9)),
        (0, 1, 2, None),
    ]


@pytest.fixture
def trade(tmp_path):
    """Write sales of 3 and 2 units over 4 days and two 2-unit purchases (2- and 6-day lead times)."""
    base_purchase = {"ordered_date": december_date(1), "quantity": 2}
    receipts = (
        {**base_purchase, "received_date": december_date(day), "unit_cost_usd": cost}
        for day, cost in ((7, 5.0), (3, 3.0))
    )
    return write_data_folder(
        tmp_path,
        dw_fact_sales=make_sales(
            {"quantity": 3}, {"quantity": 2, "order_date_key": 20220113}
        ),
        scm_purchase_orders=make_keyed_rows("purchase_no", *receipts),
        scm_stock=make_keyed_rows(
            "bin_no", {"on_hand": 10}, {"product_key": 2, "on_hand": 7}
        ),
        **ONE_MEMBER_DIMENSIONS,
    )


def test_gross_margin_uses_fifo_costing(spark, trade):
    assert values(queries.order_gross_margin(spark, trade)) == [
        ("S1", 3, 0, 11.0, 30.0, 19.0),
        ("S2", 1, 1, 5.0, 20.0, None),
    ]


def test_turnover_values_stock_at_mean_cost(spark, trade):
    assert values(queries.inventory_turnover(spark, trade)) == [
        (1, "Parts", 10, 0, 40.0, 20.0, 0.0, 0.5),
        (1, None, 7, 7, 0.0, 0.0, 0.0, None),
    ]


def test_reorder_points_include_zero_demand_days(spark, trade):
    # Daily demand (3, 0, 0, 2): mean 1.25, variance 1.6875. Lead time: mean 4, variance 4.
    safety_stock = 1.65 * math.sqrt(4 * 1.6875 + 1.25**2 * 4)
    expected = [(1, 1, 1.25, 4.0, safety_stock, 5 + safety_stock, 10, 0, 0, True)]
    assert_same_rows(values(queries.reorder_points(spark, trade)), expected)
