"""Tests for how often a refresh scans its feeds. All files, even malformed ones, are synthetic."""

import pytest

from shelfledger.operators.fact import weekly_fact
from shelfledger.plans import refresh
from shelfledger.plans.refresh import PUBLISHED_TABLES, refresh_warehouse
from shelfledger.schemas import DIMENSIONS, FEED_COLUMNS
from shelfledger.sources.commits import CommitLog
from tests.support import (
    assert_same_rows,
    day,
    write_landing_file,
    collect_sorted_rows,
    count_rows_read,
)

RUN_DATE = day("2025-03-01")
SALES_HEADER = (
    "trans_dt,prod_key,store_key,sales_qty,sales_amt,sales_cost,line_no,trans_id"
)
SALES_LINE_PREFIX = "2024-01-22,10,1,1,5,3,1,"


def write_landing_batch(landing, *sales_parts):
    csv_by_feed = {
        "calendar": "cal_dt,day_of_wk_num,yr_wk_num\n2024-01-22,1,202403\n",
        "product": "prod_key\n10\n",
        "store": "store_key\n1\n",
        "inventory": ",".join(FEED_COLUMNS["inventory"])
        + "\n2024-01-22,10,1,4,0,0,0,false,\n",
    }
    for feed, csv_text in csv_by_feed.items():
        write_landing_file(landing.root, f"{feed}_{RUN_DATE}.csv", csv_text)
    for part_index, csv_text in enumerate(sales_parts):
        write_landing_file(
            landing.root, f"sales_{RUN_DATE}.csv/part-{part_index}.csv", csv_text
        )
    write_landing_file(landing.root, f"sales_{RUN_DATE}.csv/_SUCCESS", "")


def make_sales_csv(row_count):
    return f"{SALES_HEADER}\n" + f"{SALES_LINE_PREFIX}7\n" * row_count


def test_interrupted_run_reads_no_sales_and_restart_reads_them_once(
    spark, landing, warehouse
):
    write_landing_batch(landing, make_sales_csv(600), make_sales_csv(400).upper())

    def stop_after_dimensions(table):
        if table == DIMENSIONS[-1]:
            raise InterruptedError

    def run_interrupted_refresh():
        with pytest.raises(InterruptedError):
            refresh_warehouse(
                landing, warehouse, RUN_DATE, on_written=stop_after_dimensions
            )

    assert count_rows_read(spark, run_interrupted_refresh) < 50
    assert (
        1000
        < count_rows_read(
            spark, lambda: refresh_warehouse(landing, warehouse, RUN_DATE)
        )
        < 1050
    )
    assert collect_sorted_rows(warehouse.table("fact"), "total_sales_amt") == [(5000,)]


def test_refresh_reads_compressed_sales_and_inventory_once(
    spark, realistic, landing, warehouse
):
    landing.stage(realistic.feeds(), RUN_DATE)
    feed_row_count = realistic.sales.count() + realistic.inventory.count()
    rows_read = count_rows_read(
        spark, lambda: refresh_warehouse(landing, warehouse, RUN_DATE)
    )
    assert feed_row_count < rows_read < 1.1 * feed_row_count


@pytest.mark.parametrize("name", ["awkward", "empty"])
def test_refresh_matches_weekly_fact_with_nulls_duplicates_and_empty_feeds(
    request, landing, warehouse, name
):
    tables = request.getfixturevalue(name)
    landing.stage(tables.feeds(), RUN_DATE)
    refresh_warehouse(landing, warehouse, RUN_DATE)
    expected_df = weekly_fact(tables.sales, tables.inventory, tables.calendar)
    assert_same_rows(warehouse.table("fact"), expected_df)


EXTRA_SALE_CSV_VARIANTS = {
    "swapped keys": SALES_HEADER.replace("prod_key,store_key", "store_key,prod_key")
    + "\n2024-01-22,1,10,1,5,3,1,7\n",
    "quoted values": f'{SALES_HEADER}\n"2024-01-22","10",1,1,"5","",1,7\n',
    "a record inside quotes": f'{SALES_HEADER}\n{SALES_LINE_PREFIX}"7\n{SALES_LINE_PREFIX}"\n',
    "blank lines and mixed line ends": f"{SALES_HEADER}\r\n\n  \n{SALES_LINE_PREFIX}7\r,,,,,,,\n",
    "a text column in the largest part": f'{SALES_HEADER},note\n{SALES_LINE_PREFIX}7,"{"x" * 500}\ny"\n',
    "no cost in the largest part": SALES_HEADER.replace("sales_cost,", "")
    + f"\n2024-01-22,10,1,1,5,1,{7:0500}\n",
}


@pytest.mark.parametrize(
    "part", EXTRA_SALE_CSV_VARIANTS.values(), ids=EXTRA_SALE_CSV_VARIANTS
)
def test_irregular_part_file_is_parsed_with_its_own_layout(
    spark, landing, warehouse, part
):
    write_landing_batch(landing, make_sales_csv(9), part, "")
    written_tables = []

    refresh_warehouse(landing, warehouse, RUN_DATE, on_written=written_tables.append)

    assert collect_sorted_rows(
        warehouse.table("fact"), "total_sales_qty", "total_sales_amt"
    ) == [(10, 50)]
    assert tuple(written_tables) == PUBLISHED_TABLES
    assert CommitLog(spark, warehouse.root).unused_folders() == []


def test_part_file_with_different_header_is_not_skipped_as_corrupt(
    landing, warehouse, configure
):
    configure({"spark.sql.files.ignoreCorruptFiles": "true"})
    write_landing_batch(
        landing, make_sales_csv(9), EXTRA_SALE_CSV_VARIANTS["swapped keys"]
    )
    refresh_warehouse(landing, warehouse, RUN_DATE)
    assert collect_sorted_rows(warehouse.table("fact"), "total_sales_qty") == [(10,)]


@pytest.mark.parametrize(
    ("line", "error"),
    [
        (f"{SALES_LINE_PREFIX}7,8", "FAILED_READ_FILE"),
        ("2024-01-22,10,1,1,\x005\x00,3,1,7", "Not a value"),
    ],
    ids=["a field too many", "NUL around a value"],
)
def test_malformed_record_fails_refresh(landing, warehouse, line, error):
    write_landing_batch(landing, make_sales_csv(9), f"{SALES_HEADER}\n{line}\n")
    with pytest.raises(Exception, match=error):
        refresh_warehouse(landing, warehouse, RUN_DATE)
    assert warehouse.paths() == {}


def test_non_parsing_errors_are_not_retried(landing, warehouse, monkeypatch):
    write_landing_batch(landing, make_sales_csv(1))
    attempts = []

    def raise_disk_full(*feeds):
        attempts.append(feeds)
        raise OSError("made-up full disk")

    monkeypatch.setattr(refresh, "weekly_fact", raise_disk_full)
    with pytest.raises(OSError, match="full disk"):
        refresh_warehouse(landing, warehouse, RUN_DATE)
    assert len(attempts) == 1
