"""Common table expressions (CTEs) shared by the reports' reference queries.

NaN is always tested with ``isnan``, because DuckDB evaluates comparisons with NaN using Parquet
statistics, which exclude NaN.
"""

from shelfledger.schemas import FEED_COLUMNS, MONEY_TYPE

DAILY_SALES_CTE = """
day_totals AS (
  SELECT trans_dt, prod_key, store_key,
         sum(sales_qty) AS sales_qty, sum(sales_amt) AS sales_amt, sum(sales_cost) AS sales_cost
  FROM sales_txn GROUP BY ALL
)"""

STOCK_POSITIONS_CTES = f"""{DAILY_SALES_CTE},
counts_with_sales AS (
  SELECT i.cal_dt, i.prod_key, i.store_key,
         coalesce(if(isnan(d.sales_qty), NULL, d.sales_qty), 0) AS sales_qty,
         coalesce(d.sales_amt, 0) AS sales_amt, coalesce(d.sales_cost, 0) AS sales_cost,
         inventory_on_hand_qty, inventory_on_order_qty, out_of_stock_flg, waste_qty,
         day_of_wk_num, yr_wk_num
  FROM inventory i
  LEFT JOIN day_totals d
    ON d.trans_dt = i.cal_dt AND d.prod_key = i.prod_key AND d.store_key = i.store_key
  LEFT JOIN calendar_dim c ON c.cal_dt = i.cal_dt
),
positions AS (
  SELECT *,
         if(day_of_wk_num = 6, inventory_on_hand_qty, NULL) AS eow_stock_level,
         if(day_of_wk_num = 6, inventory_on_order_qty, NULL) AS eow_stock_on_order,
         (inventory_on_hand_qty < sales_qty)::INT AS low_stock_flg,
         low_stock_flg + out_of_stock_flg AS low_stock_impact,
         if(low_stock_flg = 1, sales_qty - inventory_on_hand_qty, 0) AS potential_low_stock_impact,
         if(out_of_stock_flg = 1, sales_amt, 0) AS no_stock_impact
  FROM counts_with_sales
)"""

WEEKLY_FACT_CTES = f"""{STOCK_POSITIONS_CTES},
fact AS (
  SELECT yr_wk_num, prod_key, store_key,
         sum(sales_qty) AS total_sales_qty,
         sum(sales_amt) AS total_sales_amt,
         coalesce(sum(sales_amt)::DOUBLE / nullif(sum(sales_qty), 0), 0) AS avg_sales_price,
         avg(eow_stock_level) AS eow_stock_level,
         avg(eow_stock_on_order) AS eow_stock_on_order,
         sum(sales_cost) AS total_sales_cost,
         sum(out_of_stock_flg) / 7 AS percentage_store_out_of_stock,
         sum(low_stock_impact)::BIGINT AS total_low_stock_impact,
         sum(potential_low_stock_impact) AS potential_low_stock_impact,
         sum(no_stock_impact) AS no_stock_impact,
         sum(low_stock_flg)::BIGINT AS low_stock_instances,
         sum(out_of_stock_flg)::BIGINT AS no_stock_instances,
         avg(eow_stock_level) / nullif(sum(sales_qty), 0) AS weeks_on_hand_stock_can_supply
  FROM positions GROUP BY yr_wk_num, prod_key, store_key
)"""

# Sales and inventory with non-null keys and NaN mapped to null, plus one row per counted date,
# product and store.
DAILY_INVENTORY_CTES = """
lines AS (
  SELECT * REPLACE (if(isnan(sales_qty), NULL, sales_qty) AS sales_qty), trans_dt AS cal_dt
  FROM sales_txn WHERE trans_dt IS NOT NULL AND prod_key IS NOT NULL AND store_key IS NOT NULL
),
counts AS (
  SELECT *, if(isnan(inventory_on_hand_qty), NULL, inventory_on_hand_qty) AS on_hand FROM inventory
  WHERE cal_dt IS NOT NULL AND prod_key IS NOT NULL AND store_key IS NOT NULL
),
counted_days AS (
  SELECT c.*, coalesce(units, 0) AS units, coalesce(gross_units, 0) AS gross_units,
         coalesce(revenue, 0) AS revenue
  FROM (
    SELECT cal_dt, prod_key, store_key, min(on_hand) AS stock,
           coalesce(max(if(isnan(inventory_on_order_qty), NULL, inventory_on_order_qty)), 0)
             AS on_order,
           coalesce(max(if(isnan(waste_qty), NULL, waste_qty)), 0) AS waste,
           coalesce(bool_or(out_of_stock_flg = 1), false) AS is_out,
           coalesce(bool_or(promotion_flg), false) AS promoted
    FROM counts GROUP BY ALL
  ) c
  LEFT JOIN (
    SELECT cal_dt, prod_key, store_key, sum(sales_qty) AS units, sum(sales_amt) AS revenue,
           sum(sales_qty) FILTER (sales_qty > 0) AS gross_units
    FROM lines GROUP BY ALL
  ) USING (cal_dt, prod_key, store_key)
)"""

_BATCH_FILE_PATTERN = (
    r"^(calendar|inventory|product|sales|store)_(\d{4}-\d{2}-\d{2})\.csv$"
)
_BATCH_METADATA_EXPRS = f"""
  try_cast(regexp_extract(file_name, '{_BATCH_FILE_PATTERN}', 2) AS DATE) AS batch_date,
  if(batch_date IS NULL, NULL, regexp_extract(file_name, '{_BATCH_FILE_PATTERN}', 1)) AS table_name"""

LANDED_FILES_CTE = f"""
landed_files AS (
  SELECT *, split_part(file_path, '/', -1) AS file_name, {_BATCH_METADATA_EXPRS}
  FROM landing_files WHERE starts_with(file_path, 'data/') AND NOT ends_with(file_path, '/')
)"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
    MONEY_TYPE: "-?[0-9]+([.][0-9][0-9]?)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "true|false",
    "string": "(?s).*",
}


def _split_fields_sql(text: str) -> str:
    return f"""if(regexp_full_match({text}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'),
      [if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
       FOR f IN regexp_extract_all({text} || ',', '{_CSV_FIELD_PATTERN},', 1)], NULL)"""


SPLIT_LINES_CTE = f"""
split_lines AS (
  SELECT *, {_BATCH_METADATA_EXPRS},
         {_split_fields_sql("lower(header_text)")} AS names, {_split_fields_sql("line_text")} AS fields
  FROM landing_lines
)"""


def cast_field_sql(text: str, sql_type: str) -> str:
    """Build SQL that casts a CSV field to ``sql_type``, returning null if it is malformed."""
    is_well_formed = f"regexp_full_match({text}, '{_TYPE_PATTERNS[sql_type]}')"
    return f"if({is_well_formed}, try_cast({text} AS {sql_type}), NULL)"


def valid_lines_sql(feed: str) -> str:
    """Build a query on ``SPLIT_LINES_CTE`` for a feed's valid, typed rows and their batch date."""
    columns = []
    checks = [f"table_name = '{feed}'", "line_text <> ''", "len(fields) = len(names)"]
    for name, sql_type in FEED_COLUMNS[feed].items():
        field = f"nullif(fields[list_position(names, '{name}')], '')"
        columns.append(f"{cast_field_sql(field, sql_type)} AS {name}")
        checks.append(f"({field} IS NULL OR {name} IS NOT NULL)")
    return f"SELECT batch_date, {', '.join(columns)} FROM split_lines WHERE {' AND '.join(checks)}"
