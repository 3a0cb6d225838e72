"""Schemas and key columns for the retail feeds."""

from collections.abc import Mapping

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

PRODUCT_STORE_KEY = ["prod_key", "store_key"]
SALES_DAY_KEY = ["trans_dt", *PRODUCT_STORE_KEY]
DAY_KEY = ["cal_dt", *PRODUCT_STORE_KEY]
FACT_KEY = ["yr_wk_num", *PRODUCT_STORE_KEY]
SALES_MEASURES = ["sales_qty", "sales_amt", "sales_cost"]
STOCK_QUANTITIES = ["inventory_on_hand_qty", "inventory_on_order_qty", "waste_qty"]

# The calendar numbers weekdays from 0 (Sunday); weeks end on Saturday.
WEEK_END_DAY = 6
DAYS_PER_WEEK = 7

# Known columns of the five feeds in a daily batch. Files may contain additional columns.
FEED_COLUMNS = {
    "calendar": {
        "cal_dt": "date",
        "day_of_wk_num": "int",
        "day_of_wk_desc": "string",
        "yr_wk_num": "int",
        "mnth_num": "int",
    },
    "inventory": {
        "cal_dt": "date",
        "prod_key": "bigint",
        "store_key": "bigint",
        "inventory_on_hand_qty": "double",
        "inventory_on_order_qty": "double",
        "out_of_stock_flg": "int",
        "waste_qty": "double",
        "promotion_flg": "boolean",
        "next_delivery_dt": "date",
    },
    "product": {
        "prod_key": "bigint",
        "prod_name": "string",
        "brand_name": "string",
        "category_name": "string",
        "subcategory_name": "string",
        "list_price": MONEY_TYPE,
        "prod_desc": "string",
    },
    "sales": {
        "trans_id": "bigint",
        "line_no": "int",
        "trans_dt": "date",
        "prod_key": "bigint",
        "store_key": "bigint",
        "sales_qty": "double",
        "sales_amt": MONEY_TYPE,
        "sales_cost": MONEY_TYPE,
    },
    "store": {
        "store_key": "bigint",
        "store_name": "string",
        "prov_state_cd": "string",
        "postal_cd": "string",
    },
}
FEEDS = tuple(FEED_COLUMNS)
DIMENSIONS = ("calendar", "product", "store")

# Join keys between inventory and the other tables in a batch.
JOIN_KEY_PAIRS = (
    ("inventory.cal_dt", "sales.trans_dt"),
    ("inventory.cal_dt", "calendar.cal_dt"),
    ("inventory.prod_key", "sales.prod_key"),
    ("inventory.prod_key", "product.prod_key"),
    ("inventory.store_key", "sales.store_key"),
    ("inventory.store_key", "store.store_key"),
)

# Schemas of the report source tables. ``load_dt`` is the date of the batch that loaded the row.
TABLE_COLUMNS = {
    "sales_txn": {**FEED_COLUMNS["sales"], "load_dt": "date"},
    "inventory": {**FEED_COLUMNS["inventory"], "load_dt": "date"},
    "calendar_dim": FEED_COLUMNS["calendar"],
    "store_dim": FEED_COLUMNS["store"],
    "product_dim": FEED_COLUMNS["product"],
    "product_snapshots": {
        "prod_key": "bigint",
        "snapshot_dt": "date",
        "prod_name": "string",
        "category_name": "string",
        "list_price": MONEY_TYPE,
    },
    "landing_files": {
        "file_path": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
    },
    "landing_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "header_text": "string",
        "line_text": "string",
    },
}
FEED_TO_TABLE = {
    "calendar": "calendar_dim",
    "inventory": "inventory",
    "product": "product_dim",
    "sales": "sales_txn",
    "store": "store_dim",
}

# Schema of the published weekly fact table: key columns and thirteen measures.
FACT_COLUMNS = {
    "yr_wk_num": "int",
    "prod_key": "bigint",
    "store_key": "bigint",
    "total_sales_qty": "double",
    "total_sales_amt": MONEY_TOTAL_TYPE,
    "avg_sales_price": "double",
    "eow_stock_level": "double",
    "eow_stock_on_order": "double",
    "total_sales_cost": MONEY_TOTAL_TYPE,
    "percentage_store_out_of_stock": "double",
    "total_low_stock_impact": "bigint",
    "potential_low_stock_impact": "double",
    "no_stock_impact": MONEY_TOTAL_TYPE,
    "low_stock_instances": "bigint",
    "no_stock_instances": "bigint",
    "weeks_on_hand_stock_can_supply": "double",
}


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Return the DDL schema string for a mapping of column names to SQL types."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())
