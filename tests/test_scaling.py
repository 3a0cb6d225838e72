"""Test the query plan properties needed to scale to a large cluster."""

import re
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfledger.functions.dates import date_in
from shelfledger.operators.fact import (
    daily_position,
    daily_sales,
    distinct_positions,
    weekly_fact,
)
from shelfledger.operators.joins import repartition_for_fanout
from shelfledger.operators.ledger import day_ledger
from shelfledger.operators.ranking import running_totals
from shelfledger.queries import audits, dashboard, landing, profiling, sales, stock
from shelfledger.sources.workspace import (
    drop_materialized,
    materialize,
    get_shared_root,
)
from tests.support import day, get_physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def no_table_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        }
    )


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_fact_prunes_columns_and_broadcasts_only_calendar(realistic):
    plan = get_physical_plan(
        weekly_fact(realistic.sales, realistic.inventory, realistic.calendar)
    )
    assert plan.count("FileScan") == 3
    assert plan.count("BroadcastExchange") == 1
    assert not re.search("trans_id|load_dt|waste_qty|promotion_flg|Python", plan)


def test_ledger_uses_one_shuffle_and_prunes_unused_measures(realistic):
    plan = get_physical_plan(
        day_ledger(realistic.sales, realistic.inventory).select("units", "is_out")
    )
    assert count_shuffles(plan) == 1
    assert not re.search("Join|sales_amt|inventory_on_hand_qty", plan)


def test_duplicate_inventory_rows_collapse_to_one_weighted_row_before_join(example):
    saturday_df = example.inventory.filter("cal_dt = '2024-01-27' AND prod_key = 10")
    duplicates_df = saturday_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(100_000)))
    )
    assert (
        distinct_positions(example.sales, duplicates_df, example.calendar).count() == 1
    )
    fact_df = weekly_fact(example.sales, duplicates_df, example.calendar)
    assert collect_sorted_rows(fact_df, "total_sales_amt", "eow_stock_level") == [
        (3_600_000, 4)
    ]


def test_date_filters_are_pushed_down_as_ranges(realistic):
    dates = [day("2024-03-01"), day("2024-03-02"), day("2024-03-03"), None]
    plan = get_physical_plan(realistic.sales.filter(date_in("trans_dt", dates)))
    pushed_filters = plan.partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(trans_dt,2024-03-01),LessThanOrEqual(trans_dt,2024-03-03)"
        in pushed_filters
    )


def test_skewed_daily_key_is_split_across_tasks(spark, example, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    inventory_df = spark.range(150_000, numPartitions=8).selectExpr(
        "DATE '2024-01-22' AS cal_dt",
        "if(id % 3 = 0, 10, id + 100) AS prod_key",
        "1L AS store_key",
        "double(hash(id)) AS inventory_on_hand_qty",
        "0D AS inventory_on_order_qty",
        "0 AS out_of_stock_flg",
        "0D AS waste_qty",
    )
    position_df = daily_position(
        daily_sales(example.sales), inventory_df, example.calendar
    )
    partition_stats_df = position_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(sales_qty = 8) AS hot_rows"), F.sum("low_stock_flg")
    )
    hot_row_counts = [row.hot_rows for row in partition_stats_df.collect()]
    assert sum(hot_row_counts) == 50_000
    assert max(hot_row_counts) <= 50_000 / 4


@pytest.mark.parametrize(
    "stock_level", ["double(hash(id))", "3D"], ids=["recounts", "repeats"]
)
def test_fact_uses_skew_join_when_one_key_has_a_third_of_inventory_rows(
    spark, example, configure, stock_level
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "5k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
            "spark.sql.shuffle.partitions": "500",
        }
    )
    inventory_df = spark.range(150_000, numPartitions=8).selectExpr(
        "DATE '2024-01-22' AS cal_dt",
        "if(id % 3 = 0, 10, id + 100) AS prod_key",
        "1L AS store_key",
        f"{stock_level} AS inventory_on_hand_qty",
        "0D AS inventory_on_order_qty",
        "0 AS out_of_stock_flg",
    )
    materialized_df = materialize(inventory_df, "counts")
    fact_df = weekly_fact(example.sales, materialized_df, example.calendar).filter(
        "total_sales_qty > 0"
    )
    assert count_shuffles(get_physical_plan(fact_df)) == 4
    assert [row.total_sales_qty for row in fact_df.collect()] == [8 * 50_000]
    assert "skew=true" in get_physical_plan(fact_df)


@pytest.mark.parametrize(
    "report", [sales.top_products_per_store, stock.low_stock_hotspots]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, realistic, report):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_physical_plan(report(spark, realistic.folder)),
    )


def test_preview_avoids_global_sort(spark, realistic):
    plan = get_physical_plan(profiling.sales_preview(spark, realistic.folder))
    assert "TakeOrderedAndProject" in plan
    assert count_shuffles(plan) == 0


@pytest.mark.parametrize(
    "report",
    [
        audits.source_audit_report,
        audits.grid_coverage,
        dashboard.state_sales_summary,
        landing.batch_completeness_gate,
        sales.sales_by_category_as_sold,
        stock.stock_transfer_plan,
    ],
)
def test_reports_avoid_cartesian_and_nested_loop_joins(spark, realistic, report):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(report(spark, realistic.folder))
    )


def test_small_table_is_not_broadcast_after_fanout(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    exploded_df = repartition_for_fanout(spark.range(10), "id").selectExpr(
        "explode(sequence(1L, 1000000L)) AS place"
    )
    assert "Broadcast" not in get_physical_plan(
        exploded_df.join(spark.range(10**9).toDF("place"), "place")
    )


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_totals_accumulate_across_partitions(spark, configure, group):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scores_df = spark.range(600).selectExpr(
        "id", "if(id % 4 = 0, NULL, 1) AS team", "id % 3 AS score"
    )
    totals_df = running_totals(
        scores_df, group, [F.desc("score"), "id"], {"points": F.col("score")}
    )

    expected = []
    for team in (None, 1) if group else ("all",):
        team_rows = [row for row in scores_df.collect() if team in (row.team, "all")]
        team_rows.sort(key=lambda row: (-row.score, row.id))
        running_sums = list(accumulate(row.score for row in team_rows))
        expected += [
            (row.id, running_sum, running_sums[-1])
            for row, running_sum in zip(team_rows, running_sums, strict=True)
        ]
    assert collect_sorted_rows(
        totals_df, "id", "running_points", "total_points"
    ) == sorted(expected)


def test_materialize_writes_under_shared_root(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_root(spark).removeprefix("file:") in path for path in files
    )


def test_drop_materialized_deletes_only_materialized_tables(spark, example):
    materialized_df = materialize(spark.range(3), "numbers")
    source_df = example.sales
    files = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (materialized_df, source_df)
    ]
    drop_materialized(materialized_df)
    drop_materialized(source_df)
    assert [path.exists() for path in files] == [False, True]


def test_reconciliation_scans_sales_once(spark, realistic):
    report_df = audits.sales_inventory_reconciliation(spark, realistic.folder)
    report_df.collect()
    final_plan = get_physical_plan(report_df).partition("== Initial Plan")[0]
    assert len(re.findall("FileScan.*sales_txn", final_plan)) == 1
    assert count_shuffles(re.sub("ReusedExchange.*", "", final_plan)) == 4


def test_shared_root_does_not_fall_back_to_local_folder_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
