"""Small source tables with far more data quality issues than real feeds.

All rows, including the malformed CSV lines, are synthetic and generated from a fixed seed.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from shelfledger.schemas import FEED_COLUMNS, FEEDS, MONEY_TYPE

NAN = float("nan")
FIRST_DAY = date(2023, 1, 1)
# Date ranges a year apart that cross a half-year boundary and run past the end of the calendar.
TRADING_DAYS = [
    start + timedelta(days=offset)
    for start in (
        date(2023, 6, 10),
        date(2023, 12, 20),
        date(2024, 5, 25),
        date(2024, 11, 28),
    )
    for offset in range(45)
]
PRODUCTS = [1, 2, 3, 4, 5, 6, -7, 2**40]
STORES = [10, 20, 30, 40, 50]
EDGE_CASE_STRINGS = [
    None,
    "",
    "NaN",
    " nan ",
    "plain",
    " padded ",
    "007",
    'say "hi", twice',
    '""',
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn\r\nand more",
    "#hash",
    "naïve 🥐",
]
INVALID_CSV_FIELDS = [
    "n/a",
    '"1,250"',
    "101.0",
    "2025-02-30",
    " 1",
    "+1",
    "1e3",
    "TRUE",
    "1.234",
    "9" * 20,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "sales_txn": _inject_duplicates(rng, _generate_sales(rng)),
        "inventory": _inject_duplicates(rng, _generate_inventory(rng)),
        "calendar_dim": _calendar(rng),
        "store_dim": _generate_stores(rng),
        "product_dim": _generate_products(rng),
        "product_snapshots": _generate_product_snapshots(rng),
        "landing_files": _generate_landing_files(rng),
        "landing_lines": _generate_landing_lines(rng),
    }


def _inject_nulls(
    rng: random.Random, row: dict, *non_null_cols: str, rate: float = 0.04
) -> dict:
    return {
        name: None if name not in non_null_cols and rng.random() < rate else value
        for name, value in row.items()
    }


def _generate_load_date(rng: random.Random, day: date) -> date:
    return day + timedelta(days=rng.choice([1] * 12 + [0, -2, 3, 7, 8, 40, 400]))


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    redelivered_rows = [
        {**row, "load_dt": row["load_dt"] + timedelta(days=rng.choice([0, 2, 200]))}
        for row in rng.sample(rows, len(rows) // 15)
    ]
    rows = rows + redelivered_rows + [rows[len(rows) // 2]] * 300
    rng.shuffle(rows)
    return rows


def _generate_sales(rng: random.Random) -> list[dict]:
    rows = []
    for trans_id in range(2500):
        day = rng.choice(TRADING_DAYS)
        store_key = rng.choice(STORES)
        items = rng.choices(PRODUCTS[:5], k=rng.randint(1, 4))
        if trans_id % 10 == 0:
            items = rng.choices(PRODUCTS[6:], k=2)
        if trans_id % 800 == 0:
            items = [*PRODUCTS[:5], *range(100, 150)]
        for line_no, prod_key in enumerate(items):
            row = {
                "trans_id": trans_id,
                "line_no": line_no,
                "trans_dt": day,
                "prod_key": prod_key,
                "store_key": store_key,
                "sales_qty": rng.choice([1, 1, 2, 3, 0.25, 1.5, 0, -0.0, -1, 40, NAN]),
                "sales_amt": Decimal(rng.choice([0, -250, 1, 199, 1001, 4550, 99999]))
                / 100,
                "sales_cost": Decimal(rng.randint(-100, 900)) / 100,
                "load_dt": _generate_load_date(rng, day),
            }
            rows.append(_inject_nulls(rng, row, "trans_id", "line_no", "load_dt"))
    return rows


def _generate_inventory(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(7000):
        day = rng.choice(TRADING_DAYS)
        row = {
            "cal_dt": day,
            "prod_key": rng.choice(PRODUCTS),
            "store_key": rng.choice(STORES),
            "inventory_on_hand_qty": rng.choice(
                [0, -0.0, 1, 2, 2.5, 9, 30, 80, -3, NAN]
            ),
            "inventory_on_order_qty": rng.choice([0, 0, 0, 6, 12, -1, NAN]),
            "out_of_stock_flg": rng.choice([0] * 7 + [1, 1, 1, 2, -1]),
            "waste_qty": rng.choice([0, 0, 0, 0.5, 2, -1, NAN]),
            "promotion_flg": rng.random() < 0.2,
            "next_delivery_dt": day + timedelta(days=rng.randint(-3, 6)),
            "load_dt": _generate_load_date(rng, day),
        }
        rows.append(_inject_nulls(rng, row, "load_dt"))
    return rows


def make_calendar_row(day: date) -> dict:
    weekday = day.isoweekday() % 7
    week_start = day - timedelta(days=weekday)
    return {
        "cal_dt": day,
        "day_of_wk_num": weekday,
        "day_of_wk_desc": day.strftime("%A"),
        "yr_wk_num": week_start.year * 100 + int(week_start.strftime("%U")),
        "mnth_num": day.month,
    }


def _calendar(rng: random.Random) -> list[dict]:
    days = [
        FIRST_DAY + timedelta(days=offset)
        for offset in range(735)
        if rng.random() > 0.02
    ]
    rows = [_inject_nulls(rng, make_calendar_row(day), "cal_dt") for day in days]
    for row in rng.sample(rows, 30):
        row["day_of_wk_num"] = rng.choice([6, 10, -1])
    return rows


def _generate_stores(rng: random.Random) -> list[dict]:
    states = {
        10: "NY",
        20: "NY",
        30: None,
        40: "",
        60: "ny ",
        70: "NY",
        80: "NY",
        90: "NaN",
    }
    return [
        {
            "store_key": store_key,
            "store_name": rng.choice(EDGE_CASE_STRINGS),
            "prov_state_cd": state,
            "postal_cd": rng.choice(EDGE_CASE_STRINGS),
        }
        for store_key, state in states.items()
    ]


def _generate_products(rng: random.Random) -> list[dict]:
    prod_keys = [*PRODUCTS[1:], *range(100, 100 + len(EDGE_CASE_STRINGS))]
    return [
        {
            "prod_key": prod_key,
            "prod_name": EDGE_CASE_STRINGS[index % len(EDGE_CASE_STRINGS)],
            "brand_name": rng.choice([None, "Acme", "acme"]),
            "category_name": [" Deli", "Dairy", "Dairy", None][index % 4],
            "subcategory_name": rng.choice(EDGE_CASE_STRINGS),
            "list_price": rng.choice([None, "0.05", "12.50"]),
            "prod_desc": rng.choice([*EDGE_CASE_STRINGS, 'long "text", ' * 3000]),
        }
        for index, prod_key in enumerate(prod_keys)
    ]


def _generate_product_snapshots(rng: random.Random) -> list[dict]:
    snapshot_dates = [FIRST_DAY + timedelta(days=170 + 23 * step) for step in range(24)]
    rows = [
        {
            "prod_key": prod_key,
            "snapshot_dt": day,
            "prod_name": rng.choice(["same"] * 8 + [None]),
            "category_name": rng.choice([None] * 5 + ["Dairy", "dairy"]),
            "list_price": rng.choice(["0.10"] * 6 + ["1.99", None]),
        }
        for prod_key in [*PRODUCTS[:6], 999]
        for day in snapshot_dates
        if rng.random() > 0.2
    ]
    return rows + rng.sample(rows, 20)


def _generate_landing_files(rng: random.Random) -> list[dict]:
    templates = [
        "data/a/{}.csv",
        "data/b/{}.csv",
        "data/{}.CSV",
        "old/data/{}.csv",
        "data/x{}.csv",
    ]
    templates += ["data/{}.csv/", "data/{}.csv\n", "data/{}.csv.gz"]
    arrival_dates = {
        "data/": FIRST_DAY,
        "data/sales_2023-02-30.csv": FIRST_DAY,
        "notes": FIRST_DAY,
    }
    for day in [
        FIRST_DAY + timedelta(days=offset) for offset in range(60) if offset % 17
    ]:
        for feed in FEEDS:
            for template in ["data/{}.csv"] * (rng.random() < 0.85) + rng.sample(
                templates, 2
            ):
                arrival_dates[template.format(f"{feed}_{day}")] = day
    return [
        {
            "file_path": path,
            "size_bytes": rng.choice([0, 512]),
            "modified_at": datetime.combine(day, time())
            + timedelta(hours=rng.choice([3, 3, 3, 9, 9, 10, 200])),
        }
        for path, day in arrival_dates.items()
    ]


def _generate_csv_field(rng: random.Random, name: str, sql_type: str) -> str:
    if rng.random() < 0.05:
        return rng.choice(["", '""'])
    valid_values = {
        "int": (
            ["0", "1", '"1"', "6", "06"]
            if name != "yr_wk_num"
            else ["202502", "202503"]
        ),
        "bigint": ["1", "2", "-3", "3000000000" if name == "trans_id" else "02"],
        "double": ["1", "2.5", "-0.25", '"4"'],
        MONEY_TYPE: ["1", "2.5", "-10.99"],
        "date": ["2025-01-17", '"2025-01-18"', "2025-01-19"],
        "boolean": ["true", "false"],
        "string": [
            "plain",
            '"a,b"',
            '"say ""hi"""',
            " x\\",
            '"' + 'long "" text,' * 2000 + '"',
        ],
    }
    return rng.choice(valid_values[sql_type])


def _generate_malformed_line(rng: random.Random, fields: list[str], header: str) -> str:
    line = ",".join(fields)
    for _ in range(2):
        fields[rng.randrange(len(fields))] = rng.choice(INVALID_CSV_FIELDS)
    invalid_value_lines = [",".join(fields)] * 6
    malformed_lines = [
        f'"{line}',
        f'x"{line}',
        f'"a"b{line}',
        f"{line},",
        line.rpartition(",")[0],
    ]
    return rng.choice([*invalid_value_lines, *malformed_lines, "", " ", header])


def _generate_landing_lines(rng: random.Random) -> list[dict]:
    files = [
        (f"{feed}_2025-02-0{day}.csv", feed) for day in (1, 2, 4) for feed in FEEDS
    ]
    files += [(f"{feed}_2025-02-05.csv", feed) for feed in ("sales", "inventory")]
    files += [
        (name, "sales") for name in ("sales_2025-02-30.csv", "Sales_2025-02-01.csv")
    ]
    lines = [("sales_2025-02-03.csv", "trans_id,line_no", "")]
    for file_name, feed in files:
        columns = list(FEED_COLUMNS[feed].items())
        if "02-02" in file_name:
            columns.pop(1)
        if "02-01" not in file_name:
            columns += [(columns[0][0], "string"), ('"note, `x`.y"', "string")]
        malformed_rate = 0 if "02-01" in file_name else 0.2
        # Some files change their header halfway through.
        for _ in range(2 if "02-04" in file_name else 1):
            rng.shuffle(columns)
            header = ",".join(rng.choice([name, name.upper()]) for name, _ in columns)
            for _ in range(5 if feed == "calendar" else 60):
                fields = [
                    _generate_csv_field(rng, name, sql_type)
                    for name, sql_type in columns
                ]
                is_malformed = rng.random() < malformed_rate
                text = (
                    _generate_malformed_line(rng, fields, header)
                    if is_malformed
                    else ",".join(fields)
                )
                lines.append((file_name, header, text))
    return [
        {
            "line_id": 3 * index,
            "file_name": name,
            "header_text": header,
            "line_text": text,
        }
        for index, (name, header, text) in enumerate(lines)
    ]
