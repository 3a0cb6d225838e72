"""Streaming jobs match the batch results across restarts and replayed micro-batches."""

from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfledger.operators.fact import weekly_fact
from shelfledger.operators.landing import batch_files
from shelfledger.plans.stored_fact import WeeklyFactTable
from shelfledger.schemas import DAY_KEY, FEEDS
from shelfledger.sources import partitioned_table
from shelfledger.streaming.batch_ready import BatchReadyStream
from shelfledger.streaming.current_stock import CurrentStockStream
from shelfledger.streaming.job import await_queries
from shelfledger.streaming.rolling_revenue import RollingRevenueStream
from shelfledger.streaming.sales_lines import SalesLineStream
from shelfledger.streaming.stockout_alerts import StockoutAlertStream
from shelfledger.streaming.weekly_fact import WeeklyFactStream
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    get_physical_plan,
    collect_sorted_rows,
    table,
)
from tests.worked_example import EXPECTED_FACT_ROWS

IN_ORDER_BATCH_FILTERS = [
    "load_dt < '2023-07-01'",
    "load_dt >= '2023-07-01' AND load_dt < '2024-06-15'",
    "load_dt >= '2024-06-15' AND load_dt < '2024-06-18'",
    "load_dt >= '2024-06-18'",
]
OUT_OF_ORDER_BATCH_FILTERS = [
    f"pmod(hash(load_dt), 3) = {bucket}" for bucket in range(3)
]


@pytest.fixture(autouse=True)
def appends_are_merged_early(monkeypatch):
    monkeypatch.setattr(partitioned_table, "MAX_FOLDERS", 2)


def write_input_batch(tables, input_dir, table_name, condition):
    tables.read(table_name).filter(condition).write.mode("append").parquet(
        f"{input_dir}/{table_name}"
    )


def crash_before_checkpoint_commit(job, input_dir):
    """Fail the job after it writes its next micro-batch but before Spark commits the checkpoint."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "apply", apply_then_fail)
        await_queries(job.watch(input_dir))


def run_with_crash_recovery(job, tables, batch_filters):
    input_dir = job.path("inbox")
    for batch_index, condition in enumerate(batch_filters):
        write_input_batch(tables, input_dir, job.inputs[0], condition)
        if batch_index == 1:
            crash_before_checkpoint_commit(job, input_dir)
        await_queries(job.watch(input_dir))
    return job.read()


def test_weekly_fact_matches_batch_regardless_of_feed_order(spark, awkward, tmp_path):
    job = WeeklyFactStream(spark, str(tmp_path), awkward.calendar)
    input_dir = str(tmp_path / "inbox")
    recent_filter = "load_dt >= '2024-12-15'"
    old_filter = "load_dt < '2024-12-15'"
    write_input_batch(awkward, input_dir, "sales_txn", old_filter)
    write_input_batch(awkward, input_dir, "inventory", recent_filter)
    crash_before_checkpoint_commit(job, input_dir)
    write_input_batch(awkward, input_dir, "sales_txn", recent_filter)
    write_input_batch(awkward, input_dir, "inventory", old_filter)
    await_queries(job.watch(input_dir))
    assert_same_rows(
        job.read(), weekly_fact(awkward.sales, awkward.inventory, awkward.calendar)
    )


def test_weekly_fact_scans_each_batch_at_most_twice(spark, awkward, tmp_path):
    job = WeeklyFactStream(spark, str(tmp_path), awkward.calendar)
    input_dir = str(tmp_path / "inbox")
    # Cover new weeks only, new weeks with late rows, an empty batch, and duplicates in existing weeks.
    old_filter = "load_dt < '2024-12-15'"
    resent_filter = "prod_key IS NULL OR prod_key % 2 = 0"
    for condition in (old_filter, f"NOT {old_filter}", "false", resent_filter):
        for name in job.inputs:
            write_input_batch(awkward, input_dir, name, condition)
        (query,) = job.watch(input_dir)
        await_queries([query])
        input_count = sum(
            awkward.read(name).filter(condition).count() for name in job.inputs
        )
        assert (
            sum(progress.numInputRows for progress in query.recentProgress)
            <= 2 * input_count
        )

    feed_dfs = [
        df.union(df.filter(resent_filter)) for df in (awkward.sales, awkward.inventory)
    ]
    assert_same_rows(job.read(), weekly_fact(*feed_dfs, awkward.calendar))


def test_new_weeks_are_built_without_a_semi_join(spark, example, tmp_path, monkeypatch):
    job = WeeklyFactStream(spark, str(tmp_path), example.calendar)
    input_dir = str(tmp_path / "inbox")
    plans = []
    original_replace = partitioned_table.PartitionedTable.replace_partitions

    def record_plan(target_table, df, weeks):
        plans.append(get_physical_plan(df))
        original_replace(target_table, df, weeks)

    monkeypatch.setattr(
        partitioned_table.PartitionedTable, "replace_partitions", record_plan
    )
    for name in job.inputs:
        write_input_batch(example, input_dir, name, "true")
    await_queries(job.watch(input_dir))

    assert len(plans) == 1 and "LeftSemi" not in plans[0]
    assert collect_sorted_rows(job.read()) == EXPECTED_FACT_ROWS


def test_new_weeks_recover_from_crash_between_history_and_fact_writes(
    spark, example, tmp_path
):
    job = WeeklyFactStream(spark, str(tmp_path), example.calendar)
    input_dir = str(tmp_path / "inbox")
    for name in job.inputs:
        write_input_batch(example, input_dir, name, "true")

    def simulate_crash(*_):
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(WeeklyFactTable, "recompute", simulate_crash)
        await_queries(job.watch(input_dir))
    await_queries(job.watch(input_dir))

    assert collect_sorted_rows(job.read()) == EXPECTED_FACT_ROWS


def test_sales_lines_are_deduplicated(spark, awkward, tmp_path):
    result_df = run_with_crash_recovery(
        SalesLineStream(spark, str(tmp_path)), awkward, OUT_OF_ORDER_BATCH_FILTERS
    )
    assert_same_rows(result_df, awkward.sales.drop("load_dt").distinct())


def test_running_job_picks_up_new_files(spark, example, tmp_path):
    job = SalesLineStream(spark, str(tmp_path), "200 milliseconds")
    input_dir = str(tmp_path / "inbox")
    write_input_batch(example, input_dir, "sales_txn", "prod_key = 10")
    (query,) = job.watch(input_dir)
    try:
        query.processAllAvailable()
        write_input_batch(example, input_dir, "sales_txn", "true")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), example.sales.drop("load_dt"))


def test_late_inventory_count_does_not_overwrite_newer_count(spark, awkward, tmp_path):
    records_by_key = defaultdict(list)
    for row in awkward.inventory.dropna(
        subset=[*DAY_KEY, "inventory_on_hand_qty"]
    ).collect():
        records_by_key[row.prod_key, row.store_key].append(
            (row.cal_dt, row.load_dt, row.inventory_on_hand_qty)
        )
    result_df = run_with_crash_recovery(
        CurrentStockStream(spark, str(tmp_path)), awkward, OUT_OF_ORDER_BATCH_FILTERS
    )
    expected = [
        (*key, *max(records), len(records)) for key, records in records_by_key.items()
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_stockout_alerts_track_flag_changes_and_ignore_stale_counts(
    spark, awkward, tmp_path
):
    inventory_rows = (
        awkward.inventory.dropna(subset=DAY_KEY)
        .filter("out_of_stock_flg IN (0, 1)")
        .collect()
    )
    latest_dates = {}
    stockout_starts = {}
    expected = []
    for row in sorted(
        inventory_rows, key=lambda row: (row.load_dt, row.cal_dt, -row.out_of_stock_flg)
    ):
        key = (row.prod_key, row.store_key)
        if key in latest_dates and row.cal_dt <= latest_dates[key]:
            continue
        latest_dates[key] = row.cal_dt
        if row.out_of_stock_flg and key not in stockout_starts:
            stockout_starts[key] = row.cal_dt
            expected.append((*key, row.cal_dt, "out", row.load_dt, None))
        elif not row.out_of_stock_flg and key in stockout_starts:
            stockout_days = (row.cal_dt - stockout_starts.pop(key)).days
            expected.append((*key, row.cal_dt, "back", row.load_dt, stockout_days))

    result_df = run_with_crash_recovery(
        StockoutAlertStream(spark, str(tmp_path)), awkward, IN_ORDER_BATCH_FILTERS
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_each_sales_line_is_in_seven_windows_or_quarantined(
    spark, awkward, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    valid_df = awkward.sales.filter(
        "store_key > 0 AND datediff(load_dt, trans_dt) BETWEEN 0 AND 7"
    )
    line_counts, revenue = Counter(), Counter()
    for row in valid_df.collect():
        for offset in range(7):
            window = (row.store_key, row.trans_dt + timedelta(days=offset))
            line_counts[window] += 1
            revenue[window] += row.sales_amt or 0

    job = RollingRevenueStream(spark, str(tmp_path))
    result_df = run_with_crash_recovery(job, awkward, IN_ORDER_BATCH_FILTERS)

    assert collect_sorted_rows(result_df) == sorted(
        (*window, line_counts[window], revenue[window]) for window in line_counts
    )
    assert_same_rows(job.read_set_aside().union(valid_df), awkward.sales)


def test_each_complete_batch_emits_one_ready_event(spark, awkward, tmp_path):
    arrivals_by_batch = defaultdict(dict)
    for row in batch_files(awkward.landing_files).orderBy("modified_at").collect():
        arrivals_by_batch[row.batch_date].setdefault(row.table_name, row.modified_at)
    expected = [
        (
            batch_date,
            max(arrival_times.values()),
            max(sorted(arrival_times), key=arrival_times.get),
        )
        for batch_date, arrival_times in sorted(arrivals_by_batch.items())
        if len(arrival_times) == len(FEEDS)
    ]
    batch_filters = [
        "modified_at < '2023-01-20 05:00'",
        "modified_at >= '2023-01-20 05:00' AND modified_at < '2023-02-10 09:30'",
        "modified_at >= '2023-02-10 09:30'",
    ]
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    result_df = run_with_crash_recovery(
        BatchReadyStream(spark, str(tmp_path)), awkward, batch_filters
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
    assert (
        collect_sorted_rows(result_df, "batch_date", "ready_at", "last_table")
        == expected
    )
    for row in result_df.collect():
        assert row.on_time == (row.ready_at.isoformat() <= f"{row.batch_date}T09:00:00")


def test_rolling_revenue_includes_pre_epoch_and_out_of_order_sales(spark, tmp_path):
    job = RollingRevenueStream(spark, str(tmp_path))
    input_dir = str(tmp_path / "inbox")
    for sale_date in ("2024-06-01", "2024-01-01", "1969-07-20"):
        sale_df = table(
            spark,
            "sales_txn",
            "trans_dt load_dt",
            (sale_date, sale_date),
            store_key=1,
            sales_amt=2,
        )
        sale_df.write.mode("append").parquet(f"{input_dir}/sales_txn")
        await_queries(job.watch(input_dir))
    assert collect_sorted_rows(job.read(), "line_count", "sales_amt") == [(1, 2)] * 21
    assert job.read_set_aside().isEmpty()


def test_late_sale_reads_only_the_affected_history_partition(spark, example, tmp_path):
    job = WeeklyFactStream(spark, str(tmp_path), example.calendar)
    input_dir = str(tmp_path / "inbox")
    write_input_batch(example, input_dir, "sales_txn", "sales_qty <> 5")
    write_input_batch(example, input_dir, "inventory", "true")
    await_queries(job.watch(input_dir))
    for path in get_parquet_mtimes(job.path("history")):
        if path.parent.name != "part=202403":
            path.write_text("damage made up for the test")

    write_input_batch(example, input_dir, "sales_txn", "sales_qty = 5")
    await_queries(job.watch(input_dir))

    assert collect_sorted_rows(job.read()) == EXPECTED_FACT_ROWS


@pytest.mark.parametrize("stream", [CurrentStockStream, StockoutAlertStream])
def test_batch_writes_only_affected_product_store_keys(
    spark, example, tmp_path, stream
):
    job = stream(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    write_input_batch(example, input_dir, "inventory", "store_key <> 3")
    await_queries(job.watch(input_dir))
    mtimes_before = get_parquet_mtimes(job.root)

    write_input_batch(example, input_dir, "inventory", "store_key = 3")
    await_queries(job.watch(input_dir))

    mtimes_after = get_parquet_mtimes(job.root)
    assert mtimes_before.items() < mtimes_after.items()
    for path in mtimes_after.keys() - mtimes_before.keys():
        assert pq.read_table(path)["store_key"].to_pylist() == [3]
