"""Data profiling queries for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators import profiling
from shelfledger.operators.audits import find_duplicate_sales_lines
from shelfledger.schemas import DAY_KEY, DAYS_PER_WEEK, TABLE_COLUMNS, FEED_TO_TABLE
from shelfledger.sources.tables import RetailTables


def sales_preview(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the first receipt lines, ordered deterministically by date, product and store."""
    sales = RetailTables(spark, data_dir).sales
    key_columns = ["trans_dt", "prod_key", "store_key"]
    order_by = key_columns + [name for name in sales.columns if name not in key_columns]
    return profiling.preview(sales, order_by, count)


SALES_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY trans_dt, prod_key, store_key, trans_id, line_no,
                                   sales_qty, sales_amt, sales_cost, load_dt)::INT AS row_no, *
FROM sales_txn QUALIFY row_no <= 100
"""


def value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct weekday numbers and store state codes with sort order and row counts."""
    tables = RetailTables(spark, data_dir)
    tables_by_column = {
        "day_of_wk_num": tables.read("calendar_dim"),
        "prov_state_cd": tables.store,
    }
    domains = {
        name: profiling.value_domain(df, name) for name, df in tables_by_column.items()
    }
    return profiling.union_reports("column_name", domains)


VALUE_DOMAINS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
               row_number() OVER (ORDER BY {name} NULLS FIRST)::INT AS sort_no,
               {name}::VARCHAR AS domain_value, count(*) AS row_count
        FROM {table} GROUP BY {name}"""
    for table, name in [
        ("calendar_dim", "day_of_wk_num"),
        ("store_dim", "prov_state_cd"),
    ]
)


def weekday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the calendar's labels for each weekday number, to confirm that 6 is Saturday."""
    calendar = RetailTables(spark, data_dir).read("calendar_dim")
    weekdays = range(DAYS_PER_WEEK)
    labels = profiling.code_labels(
        calendar, "day_of_wk_num", "day_of_wk_desc", weekdays
    )
    return labels.withColumnRenamed("row_count", "day_count")


WEEKDAY_LABELS_SQL = """
SELECT day_of_wk_num, day_of_wk_desc, count(*) AS day_count
FROM calendar_dim WHERE day_of_wk_num BETWEEN 0 AND 6 GROUP BY ALL
"""


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last business dates of the sales and inventory feeds."""
    tables = RetailTables(spark, data_dir)
    ranges = {
        "sales_txn": profiling.date_range(tables.sales, "trans_dt"),
        "inventory": profiling.date_range(tables.inventory, "cal_dt"),
    }
    return profiling.union_reports("table_name", ranges)


DATE_RANGES_SQL = """
SELECT 'sales_txn' AS table_name, min(trans_dt) AS first_dt, max(trans_dt) AS last_dt,
       count(*) AS row_count, count(*) - count(trans_dt) AS undated_rows
FROM sales_txn
UNION ALL
SELECT 'inventory', min(cal_dt), max(cal_dt), count(*), count(*) - count(cal_dt) FROM inventory
"""


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of missing values in every column of the five feeds."""
    tables = RetailTables(spark, data_dir)
    reports = {
        name: profiling.missing_rates(tables.read(name))
        for name in FEED_TO_TABLE.values()
    }
    return profiling.union_reports("table_name", reports)


MISSING_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({name} IS NULL OR lower(trim({name}::VARCHAR, ' ')) = 'nan')
                 AS missing_count,
               missing_count / nullif(row_count, 0) AS missing_rate
        FROM {table}"""
    for table in FEED_TO_TABLE.values()
    for name in TABLE_COLUMNS[table]
)


def duplicate_daily_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate daily inventory keys and count their distinct on-hand quantities.

    Duplicate keys cause the fact table to double-count that day's sales.
    """
    inventory = RetailTables(spark, data_dir).inventory
    duplicates = profiling.conflicting_keys(inventory, DAY_KEY, "inventory_on_hand_qty")
    return duplicates.withColumnRenamed("distinct_values", "stock_values")


DUPLICATE_DAILY_KEYS_SQL = """
SELECT cal_dt, prod_key, store_key, count(*) AS unique_entries,
       count(DISTINCT inventory_on_hand_qty) + bool_or(inventory_on_hand_qty IS NULL)::INT
         AS stock_values
FROM inventory GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def repeated_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate receipt lines, which inflate revenue."""
    return find_duplicate_sales_lines(RetailTables(spark, data_dir).sales)


REPEATED_RECEIPT_LINES_SQL = """
SELECT * EXCLUDE (load_dt), count(*) AS copies,
       coalesce(sum(sales_amt) - max(sales_amt), 0) AS excess_amt
FROM sales_txn GROUP BY ALL HAVING count(*) > 1
"""


def flag_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each out-of-stock flag value is 0 or 1, since the fact table sums the flag."""
    inventory = RetailTables(spark, data_dir).inventory
    return profiling.check_domain(inventory, "out_of_stock_flg", allowed=[0, 1])


FLAG_DOMAIN_CHECK_SQL = """
SELECT out_of_stock_flg, count(*) AS row_count,
       coalesce(out_of_stock_flg IN (0, 1), false) AS allowed
FROM inventory GROUP BY 1
"""
