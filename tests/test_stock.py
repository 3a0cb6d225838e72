"""Test stock and sales operators against manually calculated or simulated results."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from shelfledger.models.demand import smoothed_demand
from shelfledger.operators import replenishment, sales, stock
from tests.support import day, collect_sorted_rows, table

DEFAULT_PRODUCT_STORE = {"prod_key": 1, "store_key": 1}


def january_date(day_number):
    return day("2023-12-31") + timedelta(days=day_number)


def test_transfer_plan_matches_greedy_simulation(awkward):
    cover_df = replenishment.week_end_cover(
        awkward.sales, awkward.inventory, awkward.calendar
    )
    rows_by_date_product = defaultdict(list)
    for row in cover_df.collect():
        rows_by_date_product[row.cal_dt, row.prod_key].append(row)

    def build_queue(quantities):
        entries = [[quantity, store] for quantity, store in quantities if quantity > 0]
        return sorted(entries, key=lambda entry: (-entry[0], entry[1]))

    expected = []
    for group_key, rows in rows_by_date_product.items():
        surpluses = build_queue(
            (row.stock - 2 * row.weekly_demand, row.store_key) for row in rows
        )
        shortages = build_queue(
            (row.weekly_demand - row.stock, row.store_key) for row in rows
        )
        while surpluses and shortages:
            transfer_qty = min(surpluses[0][0], shortages[0][0])
            expected.append(
                (*group_key, surpluses[0][1], shortages[0][1], transfer_qty)
            )
            for queue in (surpluses, shortages):
                queue[0][0] -= transfer_qty
                if queue[0][0] == 0:
                    queue.pop(0)

    assert expected
    assert collect_sorted_rows(replenishment.stock_transfer_plan(cover_df)) == sorted(
        expected
    )


def test_missing_inventory_day_ends_stockout_episode_without_recovery(spark):
    flags = [(1, 1), (2, 0), (2, 1), (4, 1), (5, None), (6, 1)]
    inventory_rows = [(january_date(day_number), flag) for day_number, flag in flags]
    inventory_df = table(
        spark,
        "inventory",
        "cal_dt out_of_stock_flg",
        *inventory_rows,
        **DEFAULT_PRODUCT_STORE
    )
    assert collect_sorted_rows(
        stock.stockout_episodes(inventory_df), "start_dt", "out_days", "recovered"
    ) == [
        (january_date(1), 2, False),
        (january_date(4), 1, True),
        (january_date(6), 1, False),
    ]


def test_lost_sales_use_28_day_lookback_and_round_half_up(spark):
    daily_rows = [
        (1, 0, "500.00"),
        (2, 0, "10.00"),
        (29, 0, "10.01"),
        (30, 1, "4.00"),
        (90, 1, "1.00"),
    ]
    inventory_rows = [
        (january_date(day_number), flag) for day_number, flag, _ in daily_rows
    ]
    sales_rows = [
        (january_date(day_number), amount) for day_number, _, amount in daily_rows
    ]
    lost_sales_df = stock.estimate_lost_sales(
        table(
            spark,
            "sales_txn",
            "trans_dt sales_amt",
            *sales_rows,
            **DEFAULT_PRODUCT_STORE
        ),
        table(
            spark,
            "inventory",
            "cal_dt out_of_stock_flg",
            *inventory_rows,
            *inventory_rows,
            **DEFAULT_PRODUCT_STORE
        ),
    )
    assert collect_sorted_rows(
        lost_sales_df, "cal_dt", "baseline_days", "expected_amt", "lost_amt"
    ) == [
        (january_date(30), 2, Decimal("10.01"), Decimal("6.01")),
        (january_date(90), 0, None, None),
    ]


def test_phantom_stock_flags_week_without_sales_but_not_single_day(spark):
    no_sales_days = {10, *range(30, 37)}
    inventory_rows = [(january_date(day_number), 12) for day_number in range(1, 61)]
    sales_rows = [
        (january_date(day_number), 2)
        for day_number in range(1, 61)
        if day_number not in no_sales_days
    ]
    phantom_stock_df = stock.detect_phantom_stock(
        table(
            spark,
            "sales_txn",
            "trans_dt sales_qty",
            *sales_rows,
            **DEFAULT_PRODUCT_STORE
        ),
        table(
            spark,
            "inventory",
            "cal_dt inventory_on_hand_qty",
            *inventory_rows,
            **DEFAULT_PRODUCT_STORE
        ),
    )
    expected_probability = pytest.approx((8 / 60) ** 7)
    assert collect_sorted_rows(phantom_stock_df) == [
        (1, 1, january_date(30), january_date(36), 7, 12, expected_probability)
    ]


def test_stockout_week_can_raise_but_not_lower_demand_level(spark):
    weekly_df = spark.sql("""SELECT *, 1L AS prod_key, 1L AS store_key
           FROM VALUES (1, 10D, false), (2, 0D, true), (5, 20D, true), (6, -4D, false)
           AS weeks(yr_wk_num, units, had_stockout)""")
    levels = [
        level
        for _, level in collect_sorted_rows(
            smoothed_demand(weekly_df), "yr_wk_num", "demand_level"
        )
    ]
    assert levels == pytest.approx([10, 10, 13, 9.1])


def test_abc_class_thresholds_are_exact(spark):
    sales_rows = [
        (1, "0.70"),
        (2, "0.10"),
        (3, "0.10"),
        (4, "0.05"),
        (5, "0.05"),
        (6, "-1.00"),
    ]
    classes_df = sales.product_abc_classes(
        table(spark, "sales_txn", "prod_key sales_amt", *sales_rows)
    )
    assert (
        "".join(
            row[1] for row in collect_sorted_rows(classes_df, "prod_key", "abc_class")
        )
        == "AABBC"
    )
