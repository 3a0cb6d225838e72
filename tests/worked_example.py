"""Sixteen synthetic feed rows, few enough to calculate every expected result by hand."""

from datetime import date, timedelta

from tests.awkward_tables import make_calendar_row

WEEK_START_DATES = {
    202403: date(2024, 1, 21),
    202404: date(2024, 1, 28),
    202452: date(2024, 12, 29),
}

SALES_COLUMNS = "trans_dt prod_key store_key sales_qty sales_amt sales_cost"
SALES_ROWS = [
    ("2024-01-22", 10, 1, 3, 30, 18),
    ("2024-01-22", 10, 1, 5, 50, 30),
    ("2024-01-23", 10, 1, 2, 24, 12),
    ("2024-01-24", 10, 1, 9, 90, 54),  # No inventory record for this date.
    ("2024-01-27", 10, 1, 4, 36, 24),
    ("2024-01-29", 10, 2, 6, 60, 42),
    ("2024-06-01", 10, 1, 1, 10, 6),  # A Saturday missing from calendar_dim.
    (
        "2025-01-04",
        20,
        3,
        0,
        5,
        1,
    ),  # Revenue with zero quantity; store missing from store_dim.
]

INVENTORY_COLUMNS = "cal_dt prod_key store_key inventory_on_hand_qty inventory_on_order_qty out_of_stock_flg"
INVENTORY_ROWS = [
    ("2024-01-22", 10, 1, 6, 0, 0),  # Low stock only when both sales lines are summed.
    ("2024-01-23", 10, 1, 0, 20, 1),  # Both low stock and out of stock.
    ("2024-01-25", 10, 1, 9, 10, 0),
    (
        "2024-01-27",
        10,
        1,
        4,
        7,
        0,
    ),  # On-hand quantity equal to units sold is not low stock.
    ("2024-01-27", 20, 1, 12, 3, 0),
    ("2024-01-29", 10, 2, 10, 0, 0),
    ("2024-06-01", 10, 1, None, 0, 1),
    ("2025-01-04", 20, 3, 0, 5, 1),
]

EXPECTED_FACT_ROWS = [
    (202403, 10, 1, 14, 140, 10, 4, 7, 84, 1 / 7, 3, 4, 24, 2, 1, 4 / 14),
    (202403, 20, 1, 0, 0, 0, 12, 3, 0, 0, 0, 0, 0, 0, 0, None),
    (202404, 10, 2, 6, 60, 10, None, None, 42, 0, 0, 0, 0, 0, 0, None),
    (202452, 20, 3, 0, 5, 0, 0, 5, 1, 1 / 7, 1, 0, 5, 0, 1, None),
    (None, 10, 1, 1, 10, 10, None, None, 6, 1 / 7, None, 0, 10, None, 1, None),
]


def make_example_tables() -> dict[str, list[dict]]:
    def make_records(columns: str, rows: list[tuple]) -> list[dict]:
        return [
            dict(zip(columns.split(), row, strict=True))
            | {"trans_id": index, "line_no": 1, "load_dt": "2025-01-05"}
            for index, row in enumerate(rows)
        ]

    return {
        "sales_txn": make_records(SALES_COLUMNS, SALES_ROWS),
        "inventory": make_records(INVENTORY_COLUMNS, INVENTORY_ROWS),
        "calendar_dim": [
            make_calendar_row(week_start + timedelta(days=offset)) | {"yr_wk_num": week}
            for week, week_start in WEEK_START_DATES.items()
            for offset in range(7)
        ],
        "product_dim": [{"prod_key": key} for key in (10, 20, 30)],
        "store_dim": [
            {"store_key": key, "prov_state_cd": state}
            for key, state in [(1, "NY"), (2, None), (4, "CA")]
        ],
    }
