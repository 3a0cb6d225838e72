"""Tests for the daily refresh, batch completeness check and catalog. Bad records are synthetic."""

from pathlib import Path

import pytest

from shelfledger.operators.landing import batch_status
from shelfledger.plans.refresh import (
    PUBLISHED_TABLES,
    QUARANTINE_TABLE,
    publish_dimensions,
    refresh_from_latest_batch,
    refresh_warehouse,
)
from shelfledger.plans.status import feed_status
from shelfledger.schemas import DIMENSIONS, FACT_COLUMNS, FEEDS
from shelfledger.sources import filesystem
from shelfledger.sources.catalog import Warehouse
from shelfledger.sources.commits import CommitLog
from tests.support import (
    assert_same_rows,
    day,
    get_parquet_mtimes,
    write_landing_file,
    collect_sorted_rows,
)
from tests.worked_example import EXPECTED_FACT_ROWS

YESTERDAY = day("2025-02-28")
TODAY = day("2025-03-01")
TOMORROW = day("2025-03-02")


class SimulatedInterruption(Exception):
    pass


def stop_after_dimensions(table):
    if table == DIMENSIONS[-1]:
        raise SimulatedInterruption


@pytest.mark.parametrize("infer_types", [False, True])
def test_refresh_replaces_all_tables_with_run_date_batch(
    example, awkward, landing, warehouse, infer_types
):
    landing.stage(awkward.feeds(), YESTERDAY)
    landing.stage(example.feeds(), TODAY)
    refresh_warehouse(landing, warehouse, YESTERDAY)

    result = refresh_warehouse(landing, warehouse, TODAY, infer_types=infer_types)

    assert (result.published, result.missing) == (PUBLISHED_TABLES, ())
    assert collect_sorted_rows(warehouse.table("fact")) == EXPECTED_FACT_ROWS
    for name, df in example.feeds(DIMENSIONS).items():
        assert collect_sorted_rows(warehouse.table(name)) == collect_sorted_rows(df)


def test_incomplete_batch_leaves_warehouse_unchanged(example, landing, warehouse):
    landing.stage(example.feeds(), YESTERDAY)
    refresh_warehouse(landing, warehouse, YESTERDAY)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    landing.stage(example.feeds(("calendar", "inventory", "product")), TODAY)
    # A snapshot that is still being written has no _SUCCESS marker.
    write_landing_file(landing.root, "sales_2025-03-01.csv/part-0.csv", "trans_id\n1\n")

    result = refresh_warehouse(landing, warehouse, TODAY)

    assert (result.published, result.missing) == ((), ("sales", "store"))
    assert get_parquet_mtimes(warehouse.root) == mtimes_before
    assert collect_sorted_rows(warehouse.table("fact")) == EXPECTED_FACT_ROWS
    status_df = feed_status(warehouse, result).filter("NOT present")
    assert collect_sorted_rows(status_df, "table_name", "published_rows") == [
        ("sales", 5),
        ("store", 3),
    ]
    missing_df = batch_status(landing.listing(), TODAY).filter("NOT present")
    assert collect_sorted_rows(missing_df, "table_name", "batch_complete") == [
        ("sales", False),
        ("store", False),
    ]


def test_skipped_batch_leaves_only_compressed_landing_files(
    spark, awkward, landing, warehouse
):
    landing.stage(awkward.feeds(FEEDS[:-1]), TODAY)

    assert refresh_warehouse(landing, warehouse, TODAY).missing == ("store",)

    assert not Path(warehouse.root).exists()
    lines_df = spark.read.text(landing.root, recursiveFileLookup=True)
    uncompressed_bytes = lines_df.selectExpr("sum(octet_length(value))").first()[0]
    assert filesystem.get_folder_size(spark, landing.root)[1] < uncompressed_bytes / 2


def test_missing_landing_directory_publishes_nothing(spark, landing, warehouse):
    assert refresh_warehouse(landing, warehouse, TODAY).missing == FEEDS
    assert refresh_from_latest_batch(landing, warehouse).published == ()
    assert not Path(warehouse.root).exists()
    assert not spark.catalog.databaseExists(warehouse.database)


def test_interrupted_refresh_registers_no_tables_and_can_be_restarted(
    example, landing, warehouse
):
    landing.stage(example.feeds(), TODAY)
    with pytest.raises(SimulatedInterruption):
        refresh_warehouse(landing, warehouse, TODAY, on_written=stop_after_dimensions)
    assert not any(warehouse.has_table(name) for name in PUBLISHED_TABLES)
    (orphaned_run_dir,) = Path(warehouse.root).glob("run-*")
    (orphaned_run_dir / "fact").mkdir()
    (orphaned_run_dir / "fact" / "part-0.parquet").write_text("half a file")

    refresh_warehouse(landing, warehouse, TODAY)

    assert collect_sorted_rows(warehouse.table("fact")) == EXPECTED_FACT_ROWS


def test_malformed_feed_leaves_published_fact_readable(example, landing, warehouse):
    landing.stage(example.feeds(), YESTERDAY)
    refresh_warehouse(landing, warehouse, YESTERDAY)
    landing.stage(example.feeds((*DIMENSIONS, "inventory")), TODAY)
    header = "trans_dt,prod_key,store_key,sales_qty,sales_amt,sales_cost"
    write_landing_file(
        landing.root, "sales_2025-03-01.csv", f"{header}\n2024-01-22,10,1,n/a,1,1\n"
    )

    with pytest.raises(Exception, match="Not a value of sales_qty double: n/a"):
        refresh_warehouse(landing, warehouse, TODAY)

    assert collect_sorted_rows(warehouse.table("fact")) == EXPECTED_FACT_ROWS


def published_rows(warehouse):
    return {
        name: collect_sorted_rows(warehouse.table(name)) for name in PUBLISHED_TABLES
    }


def assert_warehouse_readable(warehouse, expected):
    """Check the published rows via the catalog and after re-registering as a new application would."""
    assert published_rows(warehouse) == expected
    reopened = Warehouse(warehouse.spark, warehouse.root, f"{warehouse.database}_again")
    reopened.register(PUBLISHED_TABLES)
    assert published_rows(reopened) == expected


def test_invalid_dimension_value_leaves_all_published_tables_unchanged(
    example, landing, warehouse
):
    landing.stage(example.feeds(), YESTERDAY)
    refresh_warehouse(landing, warehouse, YESTERDAY)
    rows_before = published_rows(warehouse)
    landing.stage(
        {name: df.limit(1) for name, df in example.feeds(FEEDS[:-1]).items()}, TODAY
    )
    write_landing_file(
        landing.root, "store_2025-03-01.csv", "store_key,store_name\n1,A\nn/a,B\n"
    )

    with pytest.raises(Exception, match="Not a value of store_key"):
        refresh_warehouse(landing, warehouse, TODAY)
    with pytest.raises(Exception, match="Not a value of store_key"):
        publish_dimensions(landing.manifest(TODAY), warehouse)

    assert_warehouse_readable(warehouse, rows_before)


def test_interruption_preserves_published_tables_and_restart_matches_clean_run(
    example, landing, warehouse
):
    landing.stage(
        {name: df.limit(2) for name, df in example.feeds().items()}, YESTERDAY
    )
    landing.stage(example.feeds(), TODAY)
    refresh_warehouse(landing, warehouse, YESTERDAY)
    rows_before = published_rows(warehouse)
    old_paths = set(warehouse.paths().values())

    with pytest.raises(SimulatedInterruption):
        refresh_warehouse(landing, warehouse, TODAY, on_written=stop_after_dimensions)
    assert_warehouse_readable(warehouse, rows_before)

    refresh_warehouse(landing, warehouse, TODAY)
    dimension_rows = {
        name: collect_sorted_rows(df) for name, df in example.feeds(DIMENSIONS).items()
    }
    assert published_rows(warehouse) == {**dimension_rows, "fact": EXPECTED_FACT_ROWS}
    unused_paths = CommitLog(warehouse.spark, warehouse.root).unused_folders()
    unused_paths = {path.removeprefix("file:") for path in unused_paths}
    assert len(unused_paths) == 7 and old_paths < unused_paths
    assert unused_paths.isdisjoint(warehouse.paths().values())


def test_completeness_check_stops_at_latest_complete_batch(landing, monkeypatch):
    for day_of_month in range(1, 21):
        for feed in FEEDS:
            file_name = (
                "_SUCCESS" if (day_of_month, feed) != (20, "sales") else "part-0.csv"
            )
            write_landing_file(
                landing.root, f"{feed}_2025-03-{day_of_month:02}.csv/{file_name}", ""
            )
    calls = []
    original_is_complete = filesystem.is_complete
    monkeypatch.setattr(
        filesystem,
        "is_complete",
        lambda *args: calls.append(args) or original_is_complete(*args),
    )
    assert landing.newest_complete_date() == day("2025-03-19")
    assert len(calls) == 2 * len(FEEDS)


def test_restaging_overwrites_only_the_given_date(spark, example, landing):
    for run_date in (YESTERDAY, TODAY):
        landing.stage({"store": example.store}, run_date)
    landing.stage({"store": example.store.filter("store_key = 1")}, TODAY)
    row_counts = {
        run_date: spark.read.csv(path, header=True).count()
        for run_date, path in landing.snapshots("store").items()
    }
    assert row_counts == {YESTERDAY: 3, TODAY: 1}


def test_publishes_latest_complete_batch_and_quarantines_invalid_records(
    spark, example, landing, warehouse
):
    landing.stage(example.feeds(), YESTERDAY)
    landing.stage(example.feeds(("calendar", "inventory", "product", "sales")), TODAY)
    write_landing_file(
        landing.root,
        "late/store_2025-03-01.csv",
        "REGION,STORE_KEY\neast,1\nwest,two\n",
    )
    landing.stage(example.feeds(DIMENSIONS), TOMORROW)

    assert refresh_from_latest_batch(landing, warehouse).run_date == TODAY

    assert collect_sorted_rows(warehouse.table("fact")) == EXPECTED_FACT_ROWS
    assert collect_sorted_rows(warehouse.table("store"), "store_key", "region") == [
        (1, "east")
    ]
    quarantine_df = spark.read.parquet(warehouse.path(QUARANTINE_TABLE))
    assert collect_sorted_rows(quarantine_df, "file_name", "line_text", "reason") == [
        ("store_2025-03-01.csv", "west,two", "invalid")
    ]


def test_reregistering_picks_up_schema_changes_without_writing_data(example, warehouse):
    warehouse.publish({"store": example.store.drop("postal_cd")})
    warehouse.table("store").collect()
    warehouse.replace({"store": example.store.drop("store_name")})
    mtimes_before = get_parquet_mtimes(warehouse.root)

    warehouse.register(["store"])

    assert_same_rows(warehouse.table("store"), example.store.drop("store_name"))
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_fact_can_switch_to_and_from_weekly_partitions(
    example, empty, landing, warehouse
):
    landing.stage(empty.feeds(), YESTERDAY)
    landing.stage(example.feeds(), TODAY)
    refresh_warehouse(landing, warehouse, YESTERDAY, by_week=True)
    assert warehouse.table("fact").isEmpty()
    for by_week in (False, True, False):
        refresh_warehouse(landing, warehouse, TODAY, by_week=by_week)
        assert Path(warehouse.path("fact"), "yr_wk_num=202404").exists() == by_week
        assert (
            collect_sorted_rows(warehouse.table("fact"), *FACT_COLUMNS)
            == EXPECTED_FACT_ROWS
        )


def test_publish_preserves_catalog_entry_when_schema_is_unchanged(
    spark, example, warehouse
):
    warehouse.publish({"store": example.store})
    warehouse.table("store").collect()
    spark.sql(f"COMMENT ON TABLE {warehouse.qualified('store')} IS 'All stores'")
    warehouse.publish({"store": example.store.limit(1)})
    assert warehouse.table("store").count() == 1
    assert (
        spark.catalog.getTable(warehouse.qualified("store")).description == "All stores"
    )


def test_publish_refuses_to_replace_managed_table(example, warehouse):
    warehouse.create_database()
    example.product.write.saveAsTable(warehouse.qualified("store"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.publish({"store": example.store})
    assert_same_rows(warehouse.table("store"), example.product)


def test_sql_resolves_unqualified_names_and_restores_session_state(
    spark, example, warehouse
):
    warehouse.publish({"store": example.store})
    query = "SELECT count(*) FROM store JOIN sold USING (store_key)"
    assert collect_sorted_rows(warehouse.sql(query, sold=example.sales)) == [(7,)]
    assert spark.catalog.currentDatabase() == "default"
    assert not spark.catalog.tableExists("sold")
