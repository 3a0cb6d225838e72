"""Test that updates to stored tables are idempotent and rewrite only the affected data."""

import math
from contextlib import contextmanager
from pathlib import Path

import pytest

from shelfledger.operators.fact import weekly_fact
from shelfledger.plans.loads import quarantine_counts
from shelfledger.plans.product_dimension import ProductDimensionTable
from shelfledger.plans.recounts import StockCountTable
from shelfledger.plans.sales_history import SalesHistory
from shelfledger.plans.stored_fact import WeeklyFactTable
from shelfledger.queries.maintenance import MONTHS_OF_SALES_SQL, compact_sales_history
from shelfledger.schemas import FACT_KEY
from shelfledger.sources import partitioned_table
from shelfledger.sources.commits import Commit, CommitLog
from shelfledger.sources.partitioned_table import PartitionedTable
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    get_parquet_mtimes,
    collect_sorted_rows,
)
from tests.worked_example import EXPECTED_FACT_ROWS


@pytest.fixture
def stored_fact(example, tmp_path):
    return WeeklyFactTable(str(tmp_path / "fact"), example.calendar)


def get_rewritten_partitions(mtimes_before, mtimes_after):
    return {
        path.parent.name.removeprefix("part=")
        for path, _ in mtimes_before.items() ^ mtimes_after.items()
    }


def get_current_file_mtimes(table):
    paths = [Path(uri.removeprefix("file://")) for uri in table.read().inputFiles()]
    return {path: path.stat().st_mtime_ns for path in paths}


@contextmanager
def stop_before_commit():
    """Simulate a job crashing after it writes its data files but before it commits."""

    def fail_commit(*_):
        raise RuntimeError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up"
    ):
        patch.setattr(CommitLog, "append", fail_commit)
        yield


def test_late_arriving_sale_rewrites_only_its_week_partition(
    example, stored_fact, tmp_path
):
    is_late = "sales_qty = 5"
    stored_fact.build(example.sales.filter(f"NOT {is_late}"), example.inventory)
    assert collect_sorted_rows(stored_fact.read()) != EXPECTED_FACT_ROWS
    mtimes_before = get_parquet_mtimes(tmp_path)

    for _ in range(2):
        empty_inventory_df = example.inventory.limit(0)
        stored_fact.merge(
            example.sales.filter(is_late),
            empty_inventory_df,
            example.sales,
            example.inventory,
        )
        assert collect_sorted_rows(stored_fact.read()) == EXPECTED_FACT_ROWS

    assert get_rewritten_partitions(mtimes_before, get_parquet_mtimes(tmp_path)) == {
        "202403"
    }


def test_incremental_merges_match_full_build(awkward, tmp_path):
    fact_table = WeeklyFactTable(str(tmp_path / "fact"), awkward.calendar)
    fact_table.merge_loads(
        awkward.sales, awkward.inventory, day("2000-01-01"), day("2024-12-10")
    )
    fact_table.merge_loads(awkward.sales, awkward.inventory, day("2024-12-10"))
    assert_same_rows(
        fact_table.read(),
        weekly_fact(awkward.sales, awkward.inventory, awkward.calendar),
    )


def test_backfill_rebuilds_range_and_clears_weeks_without_inventory(
    example, stored_fact, tmp_path
):
    stored_fact.build(example.sales.limit(0), example.inventory)
    mtimes_before = get_current_file_mtimes(stored_fact)

    stored_fact.backfill(
        example.sales, example.inventory.filter("store_key <> 2"), 202403, 202410
    )

    assert collect_sorted_rows(stored_fact.read(), *FACT_KEY, "total_sales_amt") == [
        (202403, 10, 1, 140),
        (202403, 20, 1, 0),
        (202452, 20, 3, 0),
        (None, 10, 1, 0),
    ]
    assert get_rewritten_partitions(
        mtimes_before, get_current_file_mtimes(stored_fact)
    ) == {"202403", "202404"}


def test_stock_count_upserts_are_independent_of_batching_order_and_replays(
    spark, awkward, tmp_path
):
    bulk_table, incremental_table = (
        StockCountTable(spark, str(tmp_path / name)) for name in ("a", "b")
    )
    bulk_table.upsert(awkward.inventory, "all")
    for bucket in (2, 0, 2, 1, 0):
        batch_df = awkward.inventory.filter(
            f"pmod(hash(load_dt, waste_qty), 3) = {bucket}"
        )
        incremental_table.upsert(batch_df, f"piece {bucket}")
    assert_same_rows(incremental_table.read(), bulk_table.read())


def test_stale_or_replayed_product_snapshots_are_no_ops(spark, awkward, tmp_path):
    bulk_table, incremental_table = (
        ProductDimensionTable(spark, str(tmp_path / name)) for name in ("a", "b")
    )
    bulk_table.create(awkward.product)
    bulk_table.apply(awkward.product_snapshots)
    incremental_table.create(awkward.product)
    for year in (2024, 2023, 2024):
        incremental_table.apply(
            awkward.product_snapshots.filter(f"year(snapshot_dt) = {year}")
        )

    assert_same_rows(incremental_table.read(), bulk_table.read())
    untracked_columns = ["prod_key", "brand_name", "subcategory_name", "prod_desc"]
    assert set(collect_sorted_rows(awkward.product, *untracked_columns)) < set(
        collect_sorted_rows(bulk_table.read(), *untracked_columns)
    )


def test_each_inventory_row_is_either_clean_or_quarantined(awkward, tmp_path):
    outputs = quarantine_counts(awkward.inventory, str(tmp_path))
    assert not outputs["clean"].isEmpty()
    combined_df = outputs["clean"].unionByName(
        outputs["quarantine"].drop("broken_rules")
    )
    assert_same_rows(combined_df, awkward.inventory)


def test_merge_recomputes_only_keys_in_incremental_batch(example, stored_fact):
    """The history also contains a change to another key in the same week, which the merge must ignore."""
    stored_fact.build(example.sales.filter("sales_qty <> 5"), example.inventory)
    late_sales_df = example.sales.filter("sales_qty = 5")
    empty_inventory_df = example.inventory.limit(0)
    modified_inventory_df = example.inventory.replace(
        12.0, 99.0, "inventory_on_hand_qty"
    )
    stored_fact.merge(
        late_sales_df, empty_inventory_df, example.sales, modified_inventory_df
    )
    assert collect_sorted_rows(stored_fact.read()) == EXPECTED_FACT_ROWS


def test_interrupted_upserts_preserve_existing_rows_and_can_be_retried(
    spark, awkward, tmp_path
):
    stock_count_table = StockCountTable(spark, f"{tmp_path}/a")
    product_table = ProductDimensionTable(spark, f"{tmp_path}/b")
    stock_count_table.upsert(awkward.inventory, "first")
    product_table.create(awkward.product)
    for table, update in [
        (
            stock_count_table,
            lambda: stock_count_table.upsert(awkward.inventory, "second"),
        ),
        (product_table, lambda: product_table.apply(awkward.product_snapshots)),
    ]:
        rows_before = collect_sorted_rows(table.read())
        with stop_before_commit():
            update()
        assert collect_sorted_rows(table.read()) == rows_before
        update()
        rows_after = collect_sorted_rows(table.read())
        assert rows_after != rows_before and {row[0] for row in rows_before} <= {
            row[0] for row in rows_after
        }


def test_commit_log_returns_latest_commit_and_rejects_conflicting_write(
    spark, tmp_path
):
    log = CommitLog(spark, str(tmp_path))
    for version in range(1, 12):
        log.append(log.current().next({"rows": [f"folder {version}"]}))
        assert log.current() == Commit(version, {"rows": [f"folder {version}"]})
    with pytest.raises(FileExistsError):
        log.append(Commit(11))


def test_small_appends_are_compacted_without_rewriting_large_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned_table, "MAX_FOLDERS", 3)
    table = PartitionedTable(
        spark, str(tmp_path), {"id": "bigint", "week": "int"}, "week"
    )
    table.append(spark.range(50_000).selectExpr("id", "1 AS week"), batch_no=0)
    large_file_mtimes = get_current_file_mtimes(table)
    for batch_no in (1, 2, 2, 3):
        table.append(spark.range(1).selectExpr("id", "1 AS week"), batch_no)
        table.merge_appends()
    assert table.read().count() == 50_003
    assert (
        len(get_current_file_mtimes(table)) == 2
        and large_file_mtimes.items() < get_current_file_mtimes(table).items()
    )


@pytest.mark.parametrize("tables", ["example", "awkward", "empty"])
def test_compaction_leaves_one_file_per_small_month_partition(spark, request, tables):
    folder = request.getfixturevalue(tables).folder
    report_df = compact_sales_history(spark, folder)
    assert_matches_sql(
        report_df.select(report_df.columns[:4]), MONTHS_OF_SALES_SQL, folder
    )
    for month_stats in report_df.collect():
        assert (
            month_stats.files_before >= month_stats.load_count
            and month_stats.files_after == 1
        )
        assert month_stats.bytes_after > 0


def test_compaction_is_crash_safe_meets_target_size_and_is_idempotent(
    spark, realistic, tmp_path
):
    sales_df = realistic.sales.filter("trans_dt BETWEEN '2024-02-28' AND '2024-03-31'")
    history = SalesHistory(spark, str(tmp_path))
    target_bytes = 16_000
    history.store(sales_df)
    with stop_before_commit():
        history.compact(target_bytes)
    assert_same_rows(history.read(), sales_df)

    for month_stats in history.compact(target_bytes).collect():
        min_files, max_files = (
            math.ceil(month_stats.bytes_after / size)
            for size in (2 * target_bytes, target_bytes / 2)
        )
        assert (
            min_files <= month_stats.files_after <= max_files < month_stats.files_before
        )
    assert_same_rows(history.read(), sales_df)

    compacted_mtimes = get_current_file_mtimes(history)
    history.compact(target_bytes)
    assert get_current_file_mtimes(history) == compacted_mtimes
