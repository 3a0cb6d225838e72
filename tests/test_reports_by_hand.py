"""Test reports on small synthetic inputs against manually calculated results.

These cases are independent of the reference SQL, which could share a bug with its report.
Each table is specified as space-separated column names followed by its rows.
"""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from shelfledger.queries import get_all_reports
from tests.awkward_tables import make_calendar_row
from tests.support import collect_sorted_rows, write_source_tables
from tests.worked_example import make_example_tables

NAN = math.nan
# Most cases cover one product-store pair. These defaults apply to columns that a case omits.
DEFAULT_ROW_VALUES = {
    "prod_key": 1,
    "store_key": 1,
    "trans_id": 1,
    "line_no": 1,
    "load_dt": "2025-01-05",
}
CALENDAR = [
    make_calendar_row(date(2023, 1, 1) + timedelta(days=offset))
    for offset in range(735)
]
JANUARY = "2024-01-01"
FEBRUARY = "2024-02-01"
MARCH = "2024-03-01"


def january_date(day_number):
    """Return the ISO date for a day number, where 1 is 2024-01-01. Days 6, 13, 20 and 27 are Saturdays."""
    return str(date(2023, 12, 31) + timedelta(days=day_number))


def plain(value):
    if isinstance(value, float | Decimal):
        return pytest.approx(float(value), nan_ok=True)
    return str(value) if isinstance(value, date) else value


def make_landing_lines(files):
    """Build the landing_lines table from a mapping of file name to header and data lines."""
    rows = [
        (file_name, header, line)
        for file_name, (header, *lines) in files.items()
        for line in lines
    ]
    numbered_rows = [(line_id, *row) for line_id, row in enumerate(rows)]
    return ["line_id file_name header_text line_text", *numbered_rows]


@pytest.fixture
def report(spark, tmp_path_factory):
    """Return a function that runs a report on the given tables, defaulting to the example tables."""

    def run_report(name, columns="*", where="true", **tables):
        input_tables = {
            table: [
                DEFAULT_ROW_VALUES | dict(zip(header.split(), row, strict=True))
                for row in rows
            ]
            for table, (header, *rows) in tables.items()
        }
        sources = (
            {"calendar_dim": CALENDAR} | input_tables
            if input_tables
            else make_example_tables()
        )
        result_df = get_all_reports()[name](
            spark, write_source_tables(tmp_path_factory.mktemp("case"), sources)
        )
        return [
            tuple(map(plain, row))
            for row in collect_sorted_rows(result_df.filter(where), *columns.split())
        ]

    return run_report


class TestLandedFiles:
    def test_discovery_assigns_batch_date_only_to_valid_names_under_data_folder(
        self, report
    ):
        names = [
            "sales_2025-02-01.csv",
            "sales_2025-02-30.csv",
            "x/Store_2025-02-01.csv",
            "x/",
        ]
        files = [
            "file_path",
            *[(f"data/{name}",) for name in names],
            ("sales_2025-02-02.csv",),
        ]
        actual = report(
            "discover_landing_files", "file_name batch_date", landing_files=files
        )
        assert actual == [
            ("Store_2025-02-01.csv", None),
            ("sales_2025-02-01.csv", "2025-02-01"),
            ("sales_2025-02-30.csv", None),
        ]

    def test_completeness_gate_lists_days_without_files_and_prefers_shortest_path(
        self, report
    ):
        feeds = ("calendar", "inventory", "product", "sales", "store", "a/store")
        paths = [f"data/{feed}_2025-02-01.csv" for feed in feeds] + [
            "data/b/store_2025-02-03.csv"
        ]
        files = ["file_path", *zip(paths)]
        actual = report(
            "batch_completeness_gate", where="table_name = 'store'", landing_files=files
        )
        assert actual == [
            ("2025-02-01", "store", True, "data/store_2025-02-01.csv", True),
            ("2025-02-02", "store", False, None, False),
            ("2025-02-03", "store", True, "data/b/store_2025-02-03.csv", False),
        ]

    def test_schema_inference_widens_types_and_ignores_malformed_lines(self, report):
        rows = ["007,1,1,2025-01-31,true,1,", '"2",3000000000,101.0,,false,n/a,', "x,x"]
        lines = make_landing_lines({"any.csv": ["A,B,C,D,E,F,G", *rows]})
        actual = report(
            "infer_csv_schemas", "column_name data_type", landing_lines=lines
        )
        assert actual == list(
            zip("abcdefg", "int bigint double date boolean string string".split())
        )

    def test_reject_report_identifies_first_invalid_column(self, report):
        rows = ["1.50,7", "", '"1,250",n/a', "1,101.0", '"1,2', "1"]
        lines = make_landing_lines(
            {"sales_2025-02-01.csv": ["SALES_AMT,prod_key", *rows]}
        )
        assert report(
            "csv_reject_report", "line_id reason bad_column", landing_lines=lines
        ) == [
            (2, "invalid", "sales_amt"),
            (3, "invalid", "prod_key"),
            (4, "malformed", None),
            (5, "malformed", None),
        ]

    def test_join_key_types_match_only_if_both_exist_and_are_equal(self, report):
        files = {
            "inventory_2025-02-01.csv": ["prod_key,store_key", "1,2"],
            "sales_2025-02-01.csv": ["PROD_KEY,store_key", "1,2.0"],
        }
        columns = "other_column other_type types_agree"
        predicate = "inventory_type = 'int'"
        assert report(
            "join_key_type_report",
            columns,
            predicate,
            landing_lines=make_landing_lines(files),
        ) == [
            ("product.prod_key", None, False),
            ("sales.prod_key", "int", True),
            ("sales.store_key", "double", False),
            ("store.store_key", None, False),
        ]

    def test_schema_drift_is_case_insensitive(self, report):
        files = {
            "store_2025-02-01.csv": ["a,b,c", ""],
            "store_2025-02-05.csv": ["A,c,d", ""],
        }
        assert report("csv_schema_drift", landing_lines=make_landing_lines(files)) == [
            ("store", "2025-02-05", "b", "removed", 2, None),
            ("store", "2025-02-05", "c", "moved", 3, 2),
            ("store", "2025-02-05", "d", "added", None, 3),
        ]

    def test_snapshot_changes_use_null_safe_key_matching(self, report):
        files = {
            "sales_2025-02-01.csv": ["prod_key,sales_amt", "1,5", "2,6", ",7"],
            "sales_2025-02-02.csv": ["sales_amt,prod_key", "2,1", "3,1", "8,3", "7,"],
        }
        columns = "prod_key change_type old_lines new_lines old_amt new_amt"
        assert report(
            "sales_snapshot_changes", columns, landing_lines=make_landing_lines(files)
        ) == [
            (1, "update", 1, 2, 5, 5),
            (2, "delete", 1, None, 6, None),
            (3, "insert", None, 1, None, 8),
        ]

    def test_staged_control_totals_count_code_points_and_treat_nan_as_null(
        self, report
    ):
        actual = report(
            "stage_daily_snapshot",
            "file_name row_count null_values text_chars",
            "table_name LIKE 's%'",
            store_dim=["store_name postal_cd", ('"é",\n🙂 ', "01")],
            sales_txn=["sales_qty sales_amt", (NAN, 1)],
        )
        assert actual == [
            ("sales_2025-03-01.csv", 1, 2, 0),
            ("store_2025-03-01.csv", 1, 0, 9),
        ]


class TestProfiles:
    def test_value_domains_sort_nulls_first_and_numbers_numerically(self, report):
        assert report(
            "value_domains",
            calendar_dim=[
                "cal_dt day_of_wk_num",
                (january_date(1), 10),
                (january_date(2), 9),
                (january_date(3), 9),
            ],
            store_dim=["store_key prov_state_cd", (1, "ny"), (2, "NY"), (3, None)],
        ) == [
            ("day_of_wk_num", 1, "9", 2),
            ("day_of_wk_num", 2, "10", 1),
            ("prov_state_cd", 1, None, 1),
            ("prov_state_cd", 2, "NY", 1),
            ("prov_state_cd", 3, "ny", 1),
        ]

    def test_weekday_labels_are_case_sensitive(self, report):
        weekdays = [(6, "Sat"), (6, "Sat"), (6, "SAT"), (0, None), (7, "Sun")]
        actual = report(
            "weekday_labels", calendar_dim=["day_of_wk_num day_of_wk_desc", *weekdays]
        )
        assert actual == [(0, None, 1), (6, "SAT", 1), (6, "Sat", 2)]

    def test_flag_domain_allows_only_zero_and_one(self, report):
        actual = report(
            "flag_domain_check", inventory=["out_of_stock_flg", *zip([1, 1, 9, None])]
        )
        assert actual == [(1, 2, True), (9, 1, False), (None, 1, False)]

    def test_date_ranges_keep_implausible_dates(self, report):
        sales = ["trans_dt", ("2035-01-01",), (january_date(1),), (None,)]
        assert report("date_ranges", sales_txn=sales) == [
            ("inventory", None, None, 0, 0),
            ("sales_txn", january_date(1), "2035-01-01", 3, 1),
        ]

    def test_missing_value_counts_on_example_tables(self, report):
        assert report("missing_value_counts", where="missing_rate NOT IN (0, 1)") == [
            ("inventory", "inventory_on_hand_qty", 8, 1, 1 / 8),
            ("store_dim", "prov_state_cd", 3, 1, 1 / 3),
        ]

    def test_duplicate_keys_count_null_and_nan_as_distinct_stock_values(self, report):
        inventory_rows = [
            (None, 1),
            (None, 1),
            (None, NAN),
            (None, None),
            (january_date(1), 1),
        ]
        actual = report(
            "duplicate_daily_keys",
            inventory=["cal_dt inventory_on_hand_qty", *inventory_rows],
        )
        assert actual == [(None, 1, 1, 4, 3)]

    def test_duplicate_receipt_lines_exclude_distinct_lines_with_same_number(
        self, report
    ):
        sales_rows = [
            (1, 4, january_date(1)),
            (1, 4, january_date(1)),
            (1, 4, january_date(9)),
            (2, 5, january_date(1)),
            (2, 6, january_date(1)),
        ]
        sales = ["line_no sales_amt load_dt", *sales_rows]
        actual = report(
            "repeated_receipt_lines", "line_no copies excess_amt", sales_txn=sales
        )
        assert actual == [(1, 3, 8)]

    def test_preview_sorts_nan_between_numbers_and_null(self, report):
        sales = ["sales_qty", (None,), (NAN,), (2,), (2,)]
        actual = report("sales_preview", "row_no sales_qty", sales_txn=sales)
        assert actual == [(1, 2), (2, 2), (3, NAN), (4, None)]


class TestAudits:
    def test_derived_missing_rates_on_example_tables(self, report):
        assert report("derived_missing_rates") == [
            ("daily", "eow_stock_level", 8, 5 / 8),
            ("daily", "eow_stock_on_order", 8, 5 / 8),
            ("fact", "avg_sales_price", 5, 2 / 5),
            ("fact", "eow_stock_level", 5, 2 / 5),
            ("fact", "eow_stock_on_order", 5, 2 / 5),
            ("fact", "weeks_on_hand_stock_can_supply", 5, 4 / 5),
        ]

    def test_each_zero_fill_stage_fills_only_its_target_columns(self, report):
        rows = report("zero_fill_audit")
        missing_by_stage = {stage: {} for stage, *_ in rows}
        for stage, column, _, missing_count, _ in filter(lambda row: row[3], rows):
            missing_by_stage[stage][column] = missing_count
        source_missing = {
            "inventory_on_hand_qty": 1,
            "waste_qty": 8,
            "day_of_wk_num": 1,
            "yr_wk_num": 1,
        }
        daily_missing = {
            "eow_stock_level": 5,
            "eow_stock_on_order": 5,
            "low_stock_flg": 1,
        }
        weekly_missing = {"yr_wk_num": 1, "eow_stock_level": 2, "eow_stock_on_order": 2}
        weekly_missing |= {"total_low_stock_impact": 1, "low_stock_instances": 1}
        weekly_missing |= {"weeks_on_hand_stock_can_supply": 4}
        assert len(rows) == 74
        assert missing_by_stage == {
            "joined": source_missing
            | {"sales_qty": 2, "sales_amt": 2, "sales_cost": 2},
            "filled": source_missing,
            "position": source_missing | daily_missing | {"low_stock_impact": 1},
            "fact_unfilled": weekly_missing | {"avg_sales_price": 2},
            "fact": weekly_missing,
        }

    def test_audit_summaries_on_example_tables(self, report):
        assert report("source_audit_report") == [
            (8, 8, 7, 2 / 8, 0, 5, 2 / 5, 27, 5 / 27)
        ]
        assert report("reconciliation_gaps") == [
            (2, 2, 2, 1, 1, 1, 2, 2, 2, 2, 1, 1, 9)
        ]
        grid = report("week_product_store_grid")
        assert len(grid) == 27
        assert [row[:3] for row in grid if row[3]] == [
            (202403, 10, 1),
            (202403, 20, 1),
            (202404, 10, 2),
        ]

    def test_orphan_keys_and_store_data_gaps_on_example_tables(self, report):
        assert report("orphan_keys", "table_name key_value row_count") == [
            ("inventory", "2024-06-01", 1),
            ("inventory", "3", 1),
            ("sales_txn", "2024-06-01", 1),
            ("sales_txn", "3", 1),
        ]
        expected_gaps = [(1, 6, 2, 1, 2, 0), (2, 1, 0, 0, 1, 1), (3, 1, 0, 0, 1, 0)]
        assert report("store_data_gaps") == expected_gaps

    def test_duplicates_on_both_join_sides_inflate_revenue(self, report):
        sales_rows = [
            (january_date(8), 10),
            (january_date(8), 10),
            (january_date(8), 3),
            (january_date(9), 7),
        ]
        tables = {
            "sales_txn": ["trans_dt sales_amt", *sales_rows],
            "inventory": ["cal_dt", (january_date(8),), (january_date(8),)],
        }
        assert report("revenue_tie_out", **tables) == [(202401, 30, 7, 23, 46)]
        assert report("fact_cleaning_impact", **tables) == [(202401, 46, 10, 23, 13)]

    def test_quarantine_lists_all_rule_violations_in_order(self, report):
        inventory_rows = [
            (january_date(1), 5, 0),
            (january_date(2), -1, 0),
            (january_date(3), 5, 1),
            (january_date(3), 0, 1),
            (None, NAN, 2),
        ]
        inventory = ["cal_dt inventory_on_hand_qty out_of_stock_flg", *inventory_rows]
        assert report(
            "inventory_quarantine", "cal_dt broken_rules", inventory=inventory
        ) == [
            (january_date(2), "negative_stock,flag_mismatch"),
            (january_date(3), "repeated_key"),
            (january_date(3), "repeated_key,flag_mismatch"),
            (None, "missing_key,missing_stock,bad_flag"),
        ]

    def test_late_arrival_percentile_excludes_one_outlier_in_100_rows(self, report):
        load_dates = [january_date(11)] * 97 + [
            january_date(9),
            january_date(12),
            january_date(50),
        ]
        sales = [
            "trans_dt load_dt",
            *[(january_date(10), load_date) for load_date in load_dates],
            (None, january_date(1)),
        ]
        actual = report("late_arrival_profile", sales_txn=sales)
        assert actual == [("sales_txn", 1, 100, 2, 1, 2, 40)]

    def test_restatements_use_following_sunday_as_publication_cutoff(self, report):
        sales = [
            "trans_dt sales_amt load_dt",
            (january_date(8), 5, january_date(14)),
            (january_date(8), 2, january_date(15)),
        ]
        inventory_rows = [
            (january_date(8), 1, january_date(9)),
            (january_date(8), 2, january_date(15)),
            (january_date(8), 3, january_date(14)),
        ]
        assert report(
            "fact_restatements",
            sales_txn=sales,
            inventory=["cal_dt prod_key load_dt", *inventory_rows],
        ) == [(202401, 1, 1, 5, 7, "restated"), (202401, 2, 1, None, 0, "added")]


class TestDashboard:
    def test_daily_reports_on_example_tables(self, report):
        assert report("daily_sales", where="sales_qty = 8") == [
            (january_date(22), 10, 1, 8, 80, 48)
        ]
        assert report("daily_stock_position", where="low_stock_flg = 1") == [
            (
                january_date(22),
                10,
                1,
                8,
                80,
                48,
                6,
                0,
                0,
                None,
                1,
                202403,
                None,
                None,
                1,
                1,
                2,
                0,
            ),
            (
                january_date(23),
                10,
                1,
                2,
                24,
                12,
                0,
                20,
                1,
                None,
                2,
                202403,
                None,
                None,
                1,
                2,
                2,
                24,
            ),
        ]
        closing_stock = report("saturday_positions", "cal_dt eow_stock_level")
        assert closing_stock == [
            (january_date(27), 4),
            (january_date(27), 12),
            ("2025-01-04", 0),
        ]
        daily_rows = report("fact_by_day", "cal_dt total_sales_amt", "store_key = 2")
        assert daily_rows == [
            (january_date(day_number), 60) for day_number in range(28, 35)
        ]

    def test_state_and_store_reports_on_example_tables(self, report):
        expected_states = [("US-NY", 1, 150, 2, 150 / 215), (None, 2, 65, 1, 65 / 215)]
        assert report("state_sales_summary") == expected_states
        assert report("warehouse_sql_query") == [
            (None, "NY", 3, 150, 34),
            (None, None, 2, 65, 5),
        ]
        assert report("store_scorecard") == [
            (1, "NY", 150, 0.4, 2 / 6, 1),
            (2, None, 60, 0.3, 0, 1),
            (4, "CA", 0, None, None, 1),
        ]

    def test_profit_change_is_null_when_previous_month_is_missing(self, report):
        sales_rows = [("2023-12-31", 9, 1), (january_date(1), 5, 2), (MARCH, 4, None)]
        assert report(
            "monthly_profit_trend",
            "month_start profit_change profit_year_to_date",
            sales_txn=["trans_dt sales_amt sales_cost", *sales_rows],
            inventory=["cal_dt", *[row[:1] for row in sales_rows]],
        ) == [("2023-12-01", None, 8), (JANUARY, -5, 3), (MARCH, None, 7)]

    def test_weeks_of_supply_uses_only_sales_from_stores_with_closing_stock(
        self, report
    ):
        sales = [
            "trans_dt store_key sales_qty sales_amt",
            (january_date(13), 1, 2, 6),
            (january_date(12), 2, 8, 14),
        ]
        inventory_rows = [(january_date(13), 1, 6, 0), (january_date(12), 2, 0, 1)]
        inventory = [
            "cal_dt store_key inventory_on_hand_qty out_of_stock_flg",
            *inventory_rows,
        ]
        actual = report("product_week_rollup", sales_txn=sales, inventory=inventory)
        assert actual == [(202401, 1, 10, 20, 2, 2, 1, 6, 3)]

    def test_cube_counts_distinct_receipts_at_each_grouping_level(self, report):
        assert report(
            "category_state_cube",
            "total_level category_name sales_amt receipts",
            "total_level IN (5, 7)",
            sales_txn=["trans_id prod_key sales_amt", (1, 1, 2), (1, 2, 3), (2, 2, 4)],
            product_dim=["category_name", ("Tea",)],
        ) == [(5, "Tea", 2, 1), (5, None, 7, 2), (7, None, 9, 2)]


class TestSales:
    def test_top_products_break_ties_by_key_and_report_share_of_monthly_total(
        self, report
    ):
        amounts = {6: 5, 5: 1, 4: 1, 3: 1, 2: 1, 1: 1}
        sales = [
            "prod_key sales_amt trans_dt",
            *[(*sale, january_date(5)) for sale in amounts.items()],
        ]
        actual = report(
            "top_products_per_store", "rank_no prod_key sales_share", sales_txn=sales
        )
        assert actual == [
            (1, 6, 0.5),
            (2, 1, 0.1),
            (3, 2, 0.1),
            (4, 3, 0.1),
            (5, 4, 0.1),
        ]

    def test_weekly_trend_handles_weeks_without_sales_and_53_week_years(self, report):
        sales = [
            "trans_dt sales_amt",
            ("2023-01-02", 1),
            (january_date(2), 2),
            (january_date(9), 4),
            (january_date(30), 8),
        ]
        assert report("weekly_sales_trend", sales_txn=sales) == [
            (202301, 1, 1, 1, None, None, 1),
            (202353, 1, 1, 2, 0, 1, 2),
            (202401, 1, 1, 4, 2, 0, 6),
            (202404, 1, 1, 8, 0, 0, 12),
        ]

    def test_like_for_like_growth_separates_continuing_new_and_dropped_products(
        self, report
    ):
        sales_rows = [
            ("2023-01-09", 1, 10),
            ("2023-01-09", 2, 3),
            (january_date(9), 1, 12),
            (january_date(9), 3, 5),
        ]
        sales = ["trans_dt prod_key sales_amt", *sales_rows, (MARCH, 1, 9)]
        assert report("like_for_like_growth", sales_txn=sales) == [
            (1, JANUARY, 12, 10, 5, 3, 0.2)
        ]

    def test_promotion_lift_excludes_stockouts_and_includes_days_without_sales(
        self, report
    ):
        inventory_rows = [
            (january_date(1), True, 0),
            (january_date(1), False, 0),
            (january_date(2), True, 1),
            (january_date(3), None, 0),
        ]
        assert report(
            "promotion_lift",
            sales_txn=[
                "trans_dt sales_qty",
                (january_date(1), 9),
                (january_date(2), 1),
                (january_date(3), 6),
            ],
            inventory=[
                "cal_dt promotion_flg out_of_stock_flg",
                *inventory_rows,
                (january_date(4), False, None),
            ],
        ) == [(1, 1, 2, 9, 3, 3)]

    def test_anomalies_differ_from_median_by_more_than_a_factor_of_three(self, report):
        sales_rows = [
            (january_date(1 + 7 * week), amount)
            for week, amount in enumerate([8, 10, 12, 90, 33, 3])
        ]
        actual = report(
            "store_sales_anomalies", sales_txn=["trans_dt sales_amt", *sales_rows]
        )
        assert actual == [(1, january_date(36), 3, 12, 5, "low")]

    def test_list_values_are_exact_for_extreme_quantities(self, report):
        sales_rows = [
            (january_date(1), 1),
            (january_date(2), 0.25),
            (january_date(3), NAN),
            (FEBRUARY, 0.0499999),
            (MARCH, 1e13),
        ]
        snapshots = [(january_date(2), "Old", "0.10"), (MARCH, "New", "2.00")]
        assert report(
            "sales_by_category_as_sold",
            "month_start category_name unmatched_lines list_value",
            sales_txn=["trans_dt sales_qty", *sales_rows],
            product_snapshots=["snapshot_dt category_name list_price", *snapshots],
        ) == [
            (JANUARY, "Old", 0, 0.03),
            (JANUARY, None, 1, 0),
            (FEBRUARY, "Old", 0, 0),
            (MARCH, "New", 0, 2e13),
        ]

    def test_list_value_overflow_raises_instead_of_counting_as_zero(self, report):
        with pytest.raises(Exception, match="Too large"):
            report(
                "sales_by_category_as_sold",
                sales_txn=["trans_dt sales_qty", (january_date(1), 1e40)],
                product_snapshots=["snapshot_dt list_price", (january_date(1), 1)],
            )

    def test_product_version_expires_when_missing_from_snapshot(self, report):
        snapshots = [
            (january_date(1), 1),
            (january_date(2), 1),
            (january_date(3), 2),
            (january_date(4), 1),
        ]
        assert report(
            "product_history",
            "prod_key version_no valid_from valid_to",
            product_snapshots=["snapshot_dt prod_key", *snapshots],
        ) == [
            (1, 1, january_date(1), january_date(3)),
            (1, 2, january_date(4), None),
            (2, 1, january_date(3), january_date(4)),
        ]


class TestStock:
    def test_stock_reports_on_example_tables(self, report):
        assert report("low_stock_hotspots") == [("NY", 1, 10, 1, 2, 4, 24 + 10)]
        turnover = report("inventory_turnover", where="prod_key = 10")
        assert turnover == [(10, JANUARY, 2, 14.75, 29, 29 / 14.75)]

    def test_closing_stock_subtracts_only_same_week_sales_after_last_count(
        self, report
    ):
        assert report(
            "week_closing_stock",
            sales_txn=[
                "trans_dt sales_qty",
                (january_date(10), 1),
                (january_date(12), 2),
                (january_date(14), 4),
            ],
            inventory=[
                "cal_dt inventory_on_hand_qty",
                (january_date(10), 9),
                (january_date(10), 7),
                (january_date(13), NAN),
            ],
        ) == [(202401, 1, 1, january_date(10), 7, 2, 5, True)]

    def test_reorder_alert_requires_demand_above_on_hand_plus_on_order(self, report):
        inventory_rows = [(january_date(27), 4, 5), (january_date(34), 1, 0)]
        assert report(
            "reorder_alerts",
            sales_txn=[
                "trans_dt sales_qty",
                (january_date(6), 36),
                (january_date(7), 4),
            ],
            inventory=[
                "cal_dt inventory_on_hand_qty inventory_on_order_qty",
                *inventory_rows,
            ],
        ) == [(january_date(27), 1, 1, 4, 5, 10, 1, 0.4)]

    def test_dead_stock_requires_56_days_without_sales_and_ignores_returns(
        self, report
    ):
        inventory_rows = [
            (january_date(57), 1, 3),
            (january_date(2), 2, 3),
            (january_date(57), 2, 3),
        ]
        assert report(
            "dead_stock",
            sales_txn=[
                "trans_dt sales_qty",
                (january_date(1), 1),
                (january_date(50), -1),
                (january_date(58), 1),
            ],
            inventory=["cal_dt prod_key inventory_on_hand_qty", *inventory_rows],
        ) == [(1, 1, january_date(57), 3, january_date(1), 56)]

    def test_waste_without_unit_cost_is_reported_separately(self, report):
        inventory_rows = [
            (january_date(1), 1, 2),
            (january_date(2), 2, 1),
            (january_date(3), 1, NAN),
        ]
        assert report(
            "waste_cost",
            sales_txn=["sales_qty sales_cost", (1, 4), (3, 6), (-1, -9)],
            inventory=["cal_dt prod_key waste_qty", *inventory_rows],
        ) == [(1, JANUARY, None, 3, 5, 1)]

    def test_shrinkage_reconciles_only_consecutive_days(self, report):
        inventory_rows = [
            (january_date(1), 10, 0),
            (january_date(2), 5, 1),
            (january_date(3), 20, None),
            (january_date(5), 0, 0),
        ]
        assert report(
            "stock_shrinkage",
            sales_txn=[
                "trans_dt sales_qty",
                (january_date(2), 2),
                (january_date(3), 3),
            ],
            inventory=["cal_dt inventory_on_hand_qty waste_qty", *inventory_rows],
        ) == [(1, 1, JANUARY, 2, 2, 18)]

    def test_order_open_on_due_date_is_one_day_late(self, report):
        count_and_due_days = [(4, 5), (9, 9), (18, 20), (23, 20)]
        orders = [
            (january_date(count_day), january_date(due_day), 6)
            for count_day, due_day in count_and_due_days
        ]
        inventory = ["cal_dt next_delivery_dt inventory_on_order_qty", *orders]
        assert report("delivery_reliability", inventory=inventory) == [
            (1, JANUARY, 3, 2, 2.5, 4)
        ]

    def test_reorder_points_fall_back_to_store_then_chain_lead_time(self, report):
        inventory_rows = [
            *[
                (january_date(day_number), 1, 1, 6, january_date(9), 0)
                for day_number in (1, 2)
            ],
            (january_date(1), 2, 1, 0, None, 0),
            *[
                (january_date(day_number), 1, 2, 6, january_date(9), 1)
                for day_number in (1, 4)
            ],
            (january_date(1), 1, 3, 0, None, 0),
        ]
        columns = "cal_dt prod_key store_key inventory_on_order_qty next_delivery_dt out_of_stock_flg"
        sales = ["trans_dt sales_qty", (january_date(1), 2), (january_date(2), 4)]
        safety_stock = 1.6448536 * math.sqrt(2)
        assert report(
            "reorder_points", sales_txn=sales, inventory=[columns, *inventory_rows]
        ) == [
            (1, 1, 3, "shelf", 2, safety_stock, 6 + safety_stock),
            (1, 2, None, "shelf", 4, None, None),
            (1, 3, 0, "chain", 3, 0, 0),
            (2, 1, 0, "store", 2, 0, 0),
        ]

    def test_stock_valuation_uses_latest_cost_as_of_month_end(self, report):
        inventory_rows = [
            (january_date(5), 9),
            (january_date(20), 4),
            (january_date(20), 6),
            (MARCH, 5),
            ("2024-04-02", -3),
        ]
        assert report(
            "month_end_stock_valuation",
            "month_start stock_qty stock_value unvalued_qty",
            sales_txn=[
                "trans_dt sales_qty sales_cost",
                (FEBRUARY, 4, 10),
                ("2024-04-01", 1, 9),
            ],
            inventory=["cal_dt inventory_on_hand_qty", *inventory_rows],
        ) == [(JANUARY, 4, 0, 4), (MARCH, 5, 12.5, 0), ("2024-04-01", 0, 0, 0)]

    def test_stock_ageing_uses_fifo(self, report):
        """Ten units arrive on day 1, five on day 32 and two on day 92; seven are sold or wasted."""
        inventory_rows = [
            (january_date(1), 10, None),
            (january_date(32), 11, 1),
            (january_date(92), 10, None),
        ]
        assert report(
            "stock_ageing",
            "counted_dt fresh_qty ageing_qty old_qty mean_age_days",
            sales_txn=[
                "trans_dt sales_qty",
                (january_date(1), 50),
                (january_date(15), 3),
                (january_date(92), 3),
            ],
            inventory=["cal_dt inventory_on_hand_qty waste_qty", *inventory_rows],
        ) == [
            (january_date(1), 10, 0, 0, 0),
            (january_date(32), 5, 6, 0, 6 * 31 / 11),
            (january_date(92), 2, 5, 3, (5 * 60 + 3 * 91) / 10),
        ]


class TestDemand:
    def test_demand_patterns_classify_every_product_store_pair_in_inventory(
        self, report
    ):
        units_by_product = [
            [5, 5, 5],
            [1, 1, 20],
            [5, 0, 5],
            [1, 0, 20],
            [0, 0, 0],
            [5, 5, 5],
        ]
        sales_rows = [
            (january_date(8 + 7 * week), prod_key, units)
            for prod_key, weekly_units in enumerate(units_by_product)
            for week, units in enumerate(weekly_units)
        ]
        inventory_rows = [
            (day, prod_key, int(prod_key == 5)) for day, prod_key, _ in sales_rows
        ]
        assert report(
            "demand_patterns",
            "prod_key pattern",
            sales_txn=["trans_dt prod_key sales_qty", *sales_rows],
            inventory=["cal_dt prod_key out_of_stock_flg", *inventory_rows],
        ) == list(enumerate("smooth erratic intermittent lumpy none unknown".split()))

    def test_new_best_seller_does_not_affect_seasonal_indices(self, report):
        sales_rows = [(JANUARY, 1, 10), (FEBRUARY, 1, 10), (FEBRUARY, 2, 20)]
        neutral_months = report(
            "seasonal_indices",
            "month_no",
            "abs(seasonal_index - 1) < 0.001",
            sales_txn=["trans_dt prod_key sales_qty", *sales_rows],
            inventory=["cal_dt prod_key", *[row[:2] for row in sales_rows]],
            product_dim=["prod_key category_name", (1, "Tea"), (2, "Tea")],
        )
        assert neutral_months == [(1,), (2,)]

    def test_price_elasticity_is_estimated_within_product_store_pairs(self, report):
        """Doubling the price cuts units by 75% for both products, though the higher-priced one sells more."""
        sales_rows = [
            (january_date(8), 1, 4, 4),
            (january_date(15), 1, 1, 2),
            (january_date(8), 2, 40, 400),
            (january_date(15), 2, 10, 200),
        ]
        sales = ["trans_dt prod_key sales_qty sales_amt", *sales_rows]
        assert report("price_elasticity", sales_txn=sales) == [(None, 4, 2, -2)]
