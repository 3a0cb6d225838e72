"""Tests for the weekly fact table, its views and audits against a hand-calculated example."""

import pytest
from pyspark.sql import functions as F

from shelfledger.operators import audits, coverage, profiling, views
from shelfledger.operators.fact import daily_position, daily_sales, weekly_fact
from shelfledger.schemas import FACT_COLUMNS, FACT_KEY, JOIN_KEY_PAIRS, SALES_DAY_KEY
from tests.support import assert_same_rows, day, collect_sorted_rows
from tests.worked_example import EXPECTED_FACT_ROWS


@pytest.fixture
def fact(example):
    return weekly_fact(example.sales, example.inventory, example.calendar)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_fact_matches_expected_schema_and_rows(example, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    fact_df = weekly_fact(example.sales, example.inventory, example.calendar)
    assert fact_df.dtypes == list(FACT_COLUMNS.items())
    assert collect_sorted_rows(fact_df) == EXPECTED_FACT_ROWS


def test_duplicate_inventory_row_double_counts_sales_but_not_stock(example):
    duplicate_df = example.inventory.filter("cal_dt = '2024-01-27' AND prod_key = 10")
    fact_df = weekly_fact(
        example.sales, example.inventory.union(duplicate_df), example.calendar
    )
    week_df = fact_df.filter("yr_wk_num = 202403 AND prod_key = 10")
    assert collect_sorted_rows(
        week_df, "total_sales_qty", "total_sales_amt", "eow_stock_level"
    ) == [(18, 176, 4)]


def test_week_end_day_is_configurable(example):
    fact_df = weekly_fact(
        example.sales, example.inventory, example.calendar, week_end_day=1
    )
    eow_stock_df = fact_df.filter("eow_stock_level IS NOT NULL")
    assert collect_sorted_rows(eow_stock_df, "yr_wk_num", "eow_stock_level") == [
        (202403, 6),
        (202404, 10),
    ]


def test_geography_view_returns_null_code_for_unknown_states_and_stores(example, fact):
    codes = [
        row[-1]
        for row in collect_sorted_rows(views.fact_with_geography(fact, example.store))
    ]
    assert codes == ["US-NY", "US-NY", None, None, "US-NY"]


def test_month_view_is_sorted_and_averages_month_for_cross_month_weeks(example, fact):
    assert [
        tuple(row) for row in views.fact_with_month(fact, example.calendar).collect()
    ] == [
        (202403, 10, 1, 56, 140, 1, 1),
        (202403, 20, 1, 0, 0, 0, 1),
        (202404, 10, 2, 18, 60, 0, 10 / 7),
        (202452, 20, 3, 4, 5, 1, 40 / 7),
        (None, 10, 1, 4, 10, 1, None),
    ]


def test_expand_and_collapse_days_round_trip(example, fact):
    daily_df = views.expand_to_days(fact, example.calendar)
    assert daily_df.count() == 4 * 7 + 1
    collapsed_df = views.collapse_days(daily_df, FACT_KEY, ["total_sales_qty"])
    assert_same_rows(collapsed_df, fact.select(*FACT_KEY, "total_sales_qty"))


def test_reconciliation_keeps_unmatched_rows_from_both_sides(example):
    reconciled_df = audits.reconcile(daily_sales(example.sales), example.inventory)
    match_counts_df = reconciled_df.groupBy(
        F.isnotnull("trans_dt"), F.isnotnull("cal_dt")
    ).count()
    assert collect_sorted_rows(match_counts_df) == [
        (False, True, 2),
        (True, False, 1),
        (True, True, 6),
    ]


def test_audit_metrics(example, fact):
    position_df = daily_position(
        daily_sales(example.sales), example.inventory, example.calendar
    )
    dimensions = (example.calendar, example.product, example.store)
    assert collect_sorted_rows(
        audits.missing_sales_rate(example.sales, example.inventory)
    ) == [(2, 8, 2 / 8)]
    assert collect_sorted_rows(
        audits.check_missing_week_end_stock(position_df, fact)
    ) == [(5, 3, 2 / 5, 2 / 5)]
    assert collect_sorted_rows(coverage.grid_coverage(fact, *dimensions)) == [
        (5, 27, 5 / 27)
    ]
    duplicates_df = profiling.duplicate_keys(example.sales, SALES_DAY_KEY)
    assert collect_sorted_rows(duplicates_df) == [(day("2024-01-22"), 10, 1, 2)]


def test_revenue_tie_out_reconciles_fact_with_source(awkward):
    feeds = (awkward.sales, awkward.inventory, awkward.calendar)
    tie_out_df = audits.revenue_tie_out(*feeds)
    assert tie_out_df.filter(
        "fact_amt <> source_amt - dropped_amt + repeated_amt"
    ).isEmpty()
    assert collect_sorted_rows(
        tie_out_df.agg(F.sum("source_amt"), F.sum("fact_amt"))
    ) == [
        (
            awkward.sales.agg(F.sum("sales_amt")).first()[0],
            weekly_fact(*feeds).agg(F.sum("total_sales_amt")).first()[0],
        )
    ]


def test_nan_counts_as_missing_in_numeric_and_string_columns_with_special_names(spark):
    df = spark.sql(
        """FROM VALUES (1D, 'NY'), (double('NaN'), ' nAn '), (NULL, NULL), (0D, '')
           AS sample(`unit.price`, `state code`)"""
    )
    assert profiling.missing_counts(df).first().asDict() == {
        "unit.price": 2,
        "state code": 2,
    }
    assert collect_sorted_rows(profiling.missing_rates(df)) == [
        ("state code", 4, 2, 0.5),
        ("unit.price", 4, 2, 0.5),
    ]


def test_cells_and_column_descriptions(example):
    store_df = example.store.select("store_key", "prov_state_cd")
    assert collect_sorted_rows(profiling.cells(store_df), "row_key", "cell_value") == [
        ("1", "NY"),
        ("2", None),
        ("4", "CA"),
    ]
    assert collect_sorted_rows(profiling.describe_columns(store_df)) == [
        ("prov_state_cd", 2, "string", 2),
        ("store_key", 1, "bigint", 3),
    ]


def test_key_types_flags_type_mismatch_and_missing_column(example):
    feeds = example.feeds()
    feeds["store"] = feeds["store"].selectExpr("string(store_key) AS STORE_KEY")
    feeds["product"] = feeds["product"].drop("prod_key")
    mismatches_df = profiling.key_types(feeds, JOIN_KEY_PAIRS).filter("NOT types_agree")
    assert collect_sorted_rows(mismatches_df, "right_column", "right_type") == [
        ("product.prod_key", None),
        ("store.store_key", "string"),
    ]
