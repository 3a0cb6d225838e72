"""Large tables are aggregated in partitions of bounded size. All test data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from shelfledger.operators import grouping
from shelfledger.operators.ledger import day_ledger
from shelfledger.operators.profiling import duplicate_keys
from shelfledger.operators.valuation import stock_ageing
from shelfledger.queries import audits, profiling, stock
from shelfledger.schemas import DAY_KEY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def session_has_one_shuffle_task(configure):
    configure({"spark.sql.shuffle.partitions": "1"})


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 100)


def counts(spark, num_rows, days):
    """Build daily inventory from 1 January for ``num_rows / days`` products, five units each."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        f"date_add(DATE '2024-01-01', int(id % {days})) AS cal_dt",
        f"id div {days} AS prod_key",
        "1L AS store_key",
        "5D AS inventory_on_hand_qty",
        "0D AS inventory_on_order_qty",
        "0 AS out_of_stock_flg",
        "0D AS waste_qty",
        "false AS promotion_flg",
        "date(NULL) AS next_delivery_dt",
    )


def count_rows_per_partition(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_stock_ageing_bounds_partition_size(spark, empty):
    ageing_df = stock_ageing(empty.sales, counts(spark, 1_200_000, days=30))
    partition_sizes = count_rows_per_partition(
        ageing_df.filter("fresh_qty = 5 AND mean_age_days = 29")
    )
    assert sum(partition_sizes) == 40_000
    assert max(partition_sizes) * 30 <= 500_000


def test_skewed_key_is_partially_aggregated_before_shuffle(spark, empty):
    skewed_key = F.expr("if(prod_key % 3 = 0, NULL, prod_key)")
    inventory_df = counts(spark, 2_700_000, days=30).withColumn("prod_key", skewed_key)
    duplicates_df = (
        day_ledger(empty.sales, inventory_df)
        .filter("counts > 1")
        .select("prod_key", "counts")
    )
    assert collect_sorted_rows(duplicates_df) == [(None, 30_000)] * 30
    pre_shuffle_plan = get_physical_plan(duplicates_df).partition(
        "Exchange hashpartitioning(cal_dt"
    )[2]
    assert "partial_count" in pre_shuffle_plan.splitlines()[1]


def test_stock_ageing_is_independent_of_partition_size(spark, awkward, tiny_tasks):
    ageing_df = stock.stock_ageing(spark, awkward.folder)
    assert_matches_sql(ageing_df, stock.STOCK_AGEING_SQL, awkward.folder)


def test_duplicate_line_detection_bounds_partition_size(spark, awkward, tiny_tasks):
    duplicates_df = profiling.repeated_receipt_lines(spark, awkward.folder)
    assert_matches_sql(
        duplicates_df, profiling.REPEATED_RECEIPT_LINES_SQL, awkward.folder
    )
    assert max(count_rows_per_partition(duplicates_df)) <= 50


def test_source_audit_weekly_aggregation_reuses_ledger_partitioning(
    spark, awkward, tiny_tasks
):
    report_df = audits.source_audit_report(spark, awkward.folder)
    assert_matches_sql(report_df, audits.SOURCE_AUDIT_REPORT_SQL, awkward.folder)
    plan = get_physical_plan(report_df)
    (num_partitions,) = set(
        re.findall(r"hashpartitioning\(prod_key#\w+, store_key#\w+, (\d+)\)", plan)
    )
    assert (
        int(num_partitions) * 100 >= awkward.sales.count() + awkward.inventory.count()
    )
    assert not re.search(r"hashpartitioning\(yr_wk_num#\d+, prod_key", plan)


def test_duplicate_key_detection_bounds_partition_size(spark, awkward, tiny_tasks):
    conflicts_df = profiling.duplicate_daily_keys(spark, awkward.folder)
    assert_matches_sql(conflicts_df, profiling.DUPLICATE_DAILY_KEYS_SQL, awkward.folder)
    duplicates_df = duplicate_keys(awkward.inventory, DAY_KEY)
    assert_same_rows(duplicates_df, conflicts_df.drop("stock_values"))
    assert (
        max(
            count_rows_per_partition(conflicts_df)
            + count_rows_per_partition(duplicates_df)
        )
        <= 50
    )
