"""Data quality audits for the fact table: missing data, duplicates, orphan keys and late rows."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators import audits, coverage, fact
from shelfledger.operators.calendar import attach_calendar
from shelfledger.operators.profiling import missing_counts, union_reports
from shelfledger.plans.loads import quarantine_counts
from shelfledger.queries.common_sql import (
    DAILY_INVENTORY_CTES,
    DAILY_SALES_CTE,
    WEEKLY_FACT_CTES,
)
from shelfledger.queries.fact import POSITION_COLUMNS
from shelfledger.schemas import DAY_KEY, FACT_COLUMNS, FACT_KEY
from shelfledger.sources.tables import RetailTables
from shelfledger.sources.workspace import resolve_output_path

_RECONCILIATION_CTE = """
reconciled AS (
  SELECT trans_dt, d.prod_key, d.store_key,
         cal_dt, i.prod_key AS inventory_prod_key, i.store_key AS inventory_store_key,
         sales_qty, sales_amt, sales_cost,
         inventory_on_hand_qty, inventory_on_order_qty, out_of_stock_flg, waste_qty
  FROM day_totals d FULL JOIN inventory i
    ON trans_dt = cal_dt AND d.prod_key = i.prod_key AND d.store_key = i.store_key
)"""

_AUDIT_METRICS_CTES = f"""{WEEKLY_FACT_CTES}, {_RECONCILIATION_CTE},
figures AS (
  SELECT (SELECT count(*) FROM sales_txn) AS sales_rows,
         (SELECT count(*) FROM inventory) AS inventory_rows,
         (SELECT count(*) FROM day_totals) AS daily_sales_rows,
         (SELECT count(*) FROM reconciled WHERE sales_qty IS NULL OR isnan(sales_qty))
           AS rows_without_sales,
         (SELECT count(*) FROM (
            SELECT 1 FROM inventory GROUP BY cal_dt, prod_key, store_key HAVING count(*) > 1
         )) AS repeated_keys,
         (SELECT count(*) FROM fact) AS fact_rows,
         (SELECT count(*) FROM fact WHERE eow_stock_level IS NULL) AS open_rows,
         (SELECT count(*) FROM positions WHERE day_of_wk_num = 6) AS saturday_rows,
         (SELECT count(*) FROM (SELECT DISTINCT yr_wk_num FROM calendar_dim))
           * (SELECT count(*) FROM product_dim) * (SELECT count(*) FROM store_dim) AS grid_rows
)"""


def source_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing sales, duplicate keys, missing Saturdays and grid coverage in one row."""
    tables = RetailTables(spark, data_dir)
    return audits.audit_sources(
        tables.sales, tables.inventory, tables.calendar, tables.product, tables.store
    )


SOURCE_AUDIT_REPORT_SQL = f"""
WITH {_AUDIT_METRICS_CTES}
SELECT sales_rows, inventory_rows, daily_sales_rows,
       rows_without_sales / nullif(inventory_rows, 0) AS missing_sales_rate,
       repeated_keys, fact_rows, 1 - saturday_rows / nullif(fact_rows, 0) AS missing_saturday_rate,
       grid_rows, fact_rows / nullif(grid_rows, 0) AS grid_coverage
FROM figures
"""


def sales_inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join daily sales and inventory to show what the fact table zero-fills or drops."""
    tables = RetailTables(spark, data_dir)
    return audits.reconcile(fact.daily_sales(tables.sales), tables.inventory)


SALES_INVENTORY_RECONCILIATION_SQL = (
    f"WITH {DAILY_SALES_CTE}, {_RECONCILIATION_CTE} SELECT * FROM reconciled"
)


def reconciliation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per reconciliation column, to show which side of the join has gaps."""
    return missing_counts(sales_inventory_reconciliation(spark, data_dir))


RECONCILIATION_GAPS_SQL = f"""
WITH {DAILY_SALES_CTE}, {_RECONCILIATION_CTE}
SELECT count(*) - count(nullif(ltrim(COLUMNS(*)::VARCHAR, '-'), 'nan')) FROM reconciled
"""


def missing_sales_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of inventory rows for which the fact table assumes zero sales."""
    tables = RetailTables(spark, data_dir)
    return audits.missing_sales_rate(tables.sales, tables.inventory)


MISSING_SALES_RATE_SQL = f"""
WITH {_AUDIT_METRICS_CTES}
SELECT rows_without_sales, inventory_rows,
       rows_without_sales / nullif(inventory_rows, 0) AS missing_sales_rate
FROM figures
"""


def missing_saturday_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether missing Saturday counts explain the fact rows with no end-of-week stock."""
    tables = RetailTables(spark, data_dir)
    fact_df = fact.weekly_fact(tables.sales, tables.inventory, tables.calendar)
    return audits.check_missing_week_end_stock(
        attach_calendar(tables.inventory, tables.calendar), fact_df
    )


MISSING_SATURDAY_CHECK_SQL = f"""
WITH {_AUDIT_METRICS_CTES}
SELECT fact_rows, saturday_rows, 1 - saturday_rows / nullif(fact_rows, 0) AS expected_rate,
       open_rows / nullif(fact_rows, 0) AS observed_rate
FROM figures
"""


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of all week, product and store combinations that have a fact row."""
    tables = RetailTables(spark, data_dir)
    fact_keys = (
        attach_calendar(tables.inventory, tables.calendar).select(FACT_KEY).distinct()
    )
    return coverage.grid_coverage(
        fact_keys, tables.calendar, tables.product, tables.store
    )


GRID_COVERAGE_SQL = f"""
WITH {_AUDIT_METRICS_CTES}
SELECT fact_rows, grid_rows, fact_rows / nullif(grid_rows, 0) AS grid_coverage FROM figures
"""


def week_product_store_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every week, product and store combination, flagging those that have a fact row."""
    tables = RetailTables(spark, data_dir)
    return coverage.key_grid(
        tables.calendar, tables.product, tables.store, tables.inventory
    )


WEEK_PRODUCT_STORE_GRID_SQL = """
WITH weeks AS (SELECT DISTINCT yr_wk_num FROM calendar_dim),
week_stores AS (
  SELECT *, unnest((SELECT list(store_key) FROM store_dim)) AS store_key FROM weeks
),
grid AS (
  SELECT *, unnest((SELECT list(prod_key) FROM product_dim)) AS prod_key FROM week_stores
),
counted AS (
  SELECT DISTINCT yr_wk_num, prod_key, store_key, true AS found
  FROM inventory JOIN calendar_dim USING (cal_dt)
)
SELECT yr_wk_num, prod_key, store_key, coalesce(found, false) AS has_fact
FROM grid LEFT JOIN counted USING (yr_wk_num, prod_key, store_key)
"""


def derived_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing rates for derived measures, to tell expected gaps from calculation errors."""
    tables = RetailTables(spark, data_dir)
    positions = fact.distinct_positions(tables.sales, tables.inventory, tables.calendar)
    return audits.derived_missing_rates(positions)


DERIVED_MISSING_RATES_SQL = f"WITH {WEEKLY_FACT_CTES} " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS row_count,
               avg((if(isnan({value}), NULL, {value}) IS NULL)::INT) AS missing_rate
        FROM {"positions" if stage == "daily" else "fact"}"""
    for stage, name, value in [
        ("daily", "eow_stock_level", "eow_stock_level"),
        ("daily", "eow_stock_on_order", "eow_stock_on_order"),
        ("fact", "eow_stock_level", "eow_stock_level"),
        ("fact", "eow_stock_on_order", "eow_stock_on_order"),
        ("fact", "avg_sales_price", "nullif(total_sales_qty, 0)"),
        ("fact", "weeks_on_hand_stock_can_supply", "weeks_on_hand_stock_can_supply"),
    ]
)


def zero_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per daily position and fact column, before and after each zero fill."""
    tables = RetailTables(spark, data_dir)
    return audits.zero_fill_audit(
        fact.daily_sales(tables.sales), tables.inventory, tables.calendar
    )


_FILL_STAGES = {
    "joined": ("joined", POSITION_COLUMNS[:12]),
    "filled": ("counts_with_sales", POSITION_COLUMNS[:12]),
    "position": ("positions", POSITION_COLUMNS),
    "fact_unfilled": ("fact_unfilled", FACT_COLUMNS),
    "fact": ("fact", FACT_COLUMNS),
}

ZERO_FILL_AUDIT_SQL = f"""
WITH {WEEKLY_FACT_CTES},
joined AS (
  FROM inventory LEFT JOIN (SELECT trans_dt AS cal_dt, * FROM day_totals)
    USING (cal_dt, prod_key, store_key)
  LEFT JOIN calendar_dim USING (cal_dt)
),
fact_unfilled AS (
  SELECT * REPLACE (if(total_sales_qty = 0, NULL, avg_sales_price) AS avg_sales_price) FROM fact
)
""" + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({name} IS NULL OR {name}::VARCHAR LIKE '%nan') AS missing_count,
               missing_count / nullif(row_count, 0) AS missing_rate
        FROM {table}"""
    for stage, (table, names) in _FILL_STAGES.items()
    for name in names
)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date, product and store keys in the feeds that have no matching dimension row."""
    tables = RetailTables(spark, data_dir)
    dates = tables.calendar.select("cal_dt")
    dimension_keys = {
        "prod_key": tables.product.select("prod_key"),
        "store_key": tables.store.select("store_key"),
    }
    reports = {
        "sales_txn": audits.orphan_keys(
            tables.sales, {"trans_dt": dates, **dimension_keys}
        ),
        "inventory": audits.orphan_keys(
            tables.inventory, {"cal_dt": dates, **dimension_keys}
        ),
    }
    return union_reports("table_name", reports)


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, t.{name}::VARCHAR AS key_value,
               count(*) AS row_count, min(load_dt) AS first_load_dt
        FROM {table} t ANTI JOIN {dimension} d ON t.{name} = d.{key} GROUP BY t.{name}"""
    for table, date_col in [("sales_txn", "trans_dt"), ("inventory", "cal_dt")]
    for name, dimension, key in [
        (date_col, "calendar_dim", "cal_dt"),
        ("prod_key", "product_dim", "prod_key"),
        ("store_key", "store_dim", "store_key"),
    ]
)


def revenue_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile weekly fact revenue with source sales, showing dropped and duplicated amounts."""
    tables = RetailTables(spark, data_dir)
    return audits.revenue_tie_out(tables.sales, tables.inventory, tables.calendar)


REVENUE_TIE_OUT_SQL = """
WITH matched AS (
  SELECT yr_wk_num, coalesce(sales_amt, 0)::DECIMAL(28, 2) AS amt,
         (SELECT count(*) FROM inventory i WHERE i.cal_dt = s.trans_dt
            AND i.prod_key = s.prod_key AND i.store_key = s.store_key)::INT AS n
  FROM sales_txn s LEFT JOIN calendar_dim ON cal_dt = trans_dt
)
SELECT yr_wk_num, sum(amt) AS source_amt, sum(if(n = 0, amt, 0)) AS dropped_amt,
       sum(if(n > 1, amt * (n - 1), 0)) AS repeated_amt, sum(amt * n) AS fact_amt
FROM matched GROUP BY 1
"""


def store_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fact table gaps per store due to missing inventory counts, especially on Saturdays."""
    tables = RetailTables(spark, data_dir)
    return audits.store_data_gaps(tables.sales, tables.inventory, tables.calendar)


STORE_DATA_GAPS_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
days AS (
  SELECT store_key, count(counted) AS counted_days, count(*) - count(sold) AS days_without_sales,
         count(*) - count(counted) AS days_without_count
  FROM (SELECT DISTINCT cal_dt, prod_key, store_key, true AS counted FROM counts)
  FULL JOIN (SELECT DISTINCT cal_dt, prod_key, store_key, true AS sold FROM lines)
    USING (cal_dt, prod_key, store_key)
  GROUP BY 1
),
weeks AS (
  SELECT store_key, yr_wk_num, prod_key, count(*) FILTER (day_of_wk_num = 6) = 0 AS skipped
  FROM counts JOIN calendar_dim USING (cal_dt) WHERE yr_wk_num IS NOT NULL GROUP BY 1, 2, 3
)
SELECT days.*, count(skipped) AS fact_rows, avg(skipped::INT) AS missing_saturday_rate
FROM days LEFT JOIN weeks USING (store_key) GROUP BY ALL
"""


def inventory_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split inventory into clean and quarantine tables, and return the quarantined rows."""
    inventory = RetailTables(spark, data_dir).inventory
    written = quarantine_counts(inventory, resolve_output_path(spark, output, "counts"))
    return written["quarantine"].select(
        *DAY_KEY, "inventory_on_hand_qty", "out_of_stock_flg", "load_dt", "broken_rules"
    )


INVENTORY_QUARANTINE_SQL = """
WITH counts AS (
  SELECT *, if(isnan(inventory_on_hand_qty), NULL, inventory_on_hand_qty) AS stock,
         out_of_stock_flg AS flag,
         cal_dt IS NULL OR prod_key IS NULL OR store_key IS NULL AS keyless,
         count(*) OVER (PARTITION BY cal_dt, prod_key, store_key) AS copies
  FROM inventory
)
SELECT cal_dt, prod_key, store_key, inventory_on_hand_qty, out_of_stock_flg, load_dt,
       concat_ws(',',
         if(keyless, 'missing_key', NULL),
         if(NOT keyless AND copies > 1, 'repeated_key', NULL),
         if(stock IS NULL, 'missing_stock', NULL),
         if(stock < 0, 'negative_stock', NULL),
         if(flag IN (0, 1), NULL, 'bad_flag'),
         if(flag = 1 AND stock > 0 OR flag = 0 AND stock <= 0, 'flag_mismatch', NULL)
       ) AS broken_rules
FROM counts WHERE broken_rules <> ''
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per store, to size the lookback window of a refresh."""
    tables = RetailTables(spark, data_dir)
    reports = {
        "sales_txn": audits.arrival_delays(tables.sales, "trans_dt"),
        "inventory": audits.arrival_delays(tables.inventory, "cal_dt"),
    }
    return union_reports("table_name", reports)


LATE_ARRIVAL_PROFILE_SQL = """
WITH delays AS (
  SELECT 'sales_txn' AS table_name, store_key, (load_dt - trans_dt)::INT AS delay FROM sales_txn
  UNION ALL
  SELECT 'inventory', store_key, (load_dt - cal_dt)::INT FROM inventory
)
SELECT table_name, store_key, count(*) AS row_count, count(*) FILTER (delay > 1) AS late_rows,
       count(*) FILTER (delay < 0) AS future_rows,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_days,
       max(delay) AS max_delay_days
FROM delays WHERE delay IS NOT NULL GROUP BY 1, 2
"""


def fact_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that changed after their week was first published."""
    tables = RetailTables(spark, data_dir)
    return audits.fact_restatements(tables.sales, tables.inventory, tables.calendar)


FACT_RESTATEMENTS_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
weeks AS (SELECT yr_wk_num, max(cal_dt) + 1 AS published FROM calendar_dim GROUP BY 1)
SELECT yr_wk_num, prod_key, store_key,
       sum(if(l.load_dt <= published, coalesce(sales_amt, 0), 0)) FILTER (c.load_dt <= published)
         AS first_amt,
       coalesce(sum(sales_amt), 0) AS final_amt,
       if(first_amt IS NULL, 'added', 'restated') AS change_type
FROM counts c JOIN calendar_dim USING (cal_dt) JOIN weeks USING (yr_wk_num)
LEFT JOIN lines l USING (cal_dt, prod_key, store_key)
GROUP BY 1, 2, 3 HAVING first_amt IS DISTINCT FROM final_amt
"""


def fact_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much weekly fact revenue is due to duplicate sales lines and inventory counts."""
    tables = RetailTables(spark, data_dir)
    return audits.cleaning_impact(tables.sales, tables.inventory, tables.calendar)


FACT_CLEANING_IMPACT_SQL = f"""
WITH {WEEKLY_FACT_CTES},
clean_totals AS (
  SELECT trans_dt AS cal_dt, prod_key, store_key, sum(sales_amt) AS clean
  FROM (SELECT DISTINCT * EXCLUDE (load_dt) FROM sales_txn) GROUP BY ALL
),
days AS (
  SELECT yr_wk_num, sum(sales_amt) AS published, max(sales_amt) AS once,
         coalesce(max(clean), 0) AS clean
  FROM positions LEFT JOIN clean_totals USING (cal_dt, prod_key, store_key)
  GROUP BY yr_wk_num, cal_dt, prod_key, store_key
)
SELECT yr_wk_num, sum(published) AS published_amt, sum(once - clean) AS resent_lines_amt,
       sum(published - once) AS repeated_counts_amt, sum(clean) AS clean_amt
FROM days GROUP BY 1
"""
