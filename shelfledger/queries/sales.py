"""Queries for sales rankings, trends and anomalies by product and store."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators import sales
from shelfledger.queries.common_sql import DAILY_INVENTORY_CTES
from shelfledger.sources.tables import RetailTables

_MONTHLY_SALES_CTE = """
monthly AS (
  SELECT store_key, date_trunc('month', trans_dt)::DATE AS month_start, prod_key,
         coalesce(sum(sales_amt), 0) AS sales_amt
  FROM sales_txn WHERE trans_dt IS NOT NULL AND prod_key IS NOT NULL AND store_key IS NOT NULL
  GROUP BY ALL
)"""


def top_products_per_store(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top products by revenue for each store and month."""
    tables = RetailTables(spark, data_dir)
    return sales.top_products_per_store(tables.sales, tables.product, count)


TOP_PRODUCTS_PER_STORE_SQL = f"""
WITH {_MONTHLY_SALES_CTE}
SELECT store_key, month_start,
       row_number() OVER (store_month ORDER BY sales_amt DESC, prod_key)::INT AS rank_no,
       prod_key, prod_name, sales_amt,
       sales_amt::DOUBLE / nullif(sum(sales_amt) OVER store_month, 0) AS sales_share
FROM monthly LEFT JOIN product_dim USING (prod_key)
WINDOW store_month AS (PARTITION BY store_key, month_start) QUALIFY rank_no <= 5
"""


def weekly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, prior-week, year-ago and rolling four-week revenue per product and store."""
    tables = RetailTables(spark, data_dir)
    return sales.weekly_sales_trend(tables.sales, tables.calendar)


WEEKLY_SALES_TREND_SQL = """
WITH days AS (
  SELECT cal_dt, yr_wk_num, dense_rank() OVER (ORDER BY yr_wk_num) AS n
  FROM calendar_dim WHERE yr_wk_num IS NOT NULL
),
weekly AS (
  SELECT yr_wk_num, n, prod_key, store_key, coalesce(sum(sales_amt), 0) AS amt
  FROM sales_txn JOIN days ON cal_dt = trans_dt GROUP BY ALL
)
SELECT w.yr_wk_num, prod_key, store_key, w.amt AS sales_amt,
       if(w.n > 1, sum(if(o.n = w.n - 1, o.amt, 0)), NULL) AS prev_week_amt,
       if(w.n > 52, sum(if(o.n = w.n - 52, o.amt, 0)), NULL) AS year_ago_amt,
       sum(if(o.n BETWEEN w.n - 3 AND w.n, o.amt, 0)) AS four_week_amt
FROM weekly w JOIN weekly o USING (prod_key, store_key) GROUP BY 1, 2, 3, 4, w.n
"""


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly store revenue year over year, by continuing, new and dropped products."""
    return sales.like_for_like_growth(RetailTables(spark, data_dir).sales)


LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH {_MONTHLY_SALES_CTE},
prior AS (
  SELECT store_key, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, prod_key,
         sales_amt AS prior_amt
  FROM monthly
)
SELECT store_key, month_start,
       coalesce(sum(sales_amt) FILTER (prior_amt IS NOT NULL), 0) AS continuing_amt,
       coalesce(sum(prior_amt) FILTER (sales_amt IS NOT NULL), 0) AS continuing_prior_amt,
       coalesce(sum(sales_amt) FILTER (prior_amt IS NULL), 0) AS new_amt,
       coalesce(sum(prior_amt) FILTER (sales_amt IS NULL), 0) AS dropped_amt,
       if(continuing_prior_amt > 0,
          (continuing_amt - continuing_prior_amt)::DOUBLE / continuing_prior_amt, NULL)
         AS growth_rate
FROM monthly FULL JOIN prior USING (store_key, month_start, prod_key)
GROUP BY 1, 2 HAVING count(sales_amt) > 0 AND count(prior_amt) > 0
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue, to set stock priorities."""
    return sales.product_abc_classes(RetailTables(spark, data_dir).sales)


PRODUCT_ABC_CLASSES_SQL = """
WITH ranked AS (
  SELECT prod_key, sum(sales_amt) AS amt, row_number() OVER best_first AS rank_no,
         sum(sum(sales_amt)) OVER best_first AS so_far, sum(sum(sales_amt)) OVER () AS total
  FROM sales_txn WHERE prod_key IS NOT NULL GROUP BY 1 HAVING sum(sales_amt) > 0
  WINDOW best_first AS (ORDER BY sum(sales_amt) DESC, prod_key)
)
SELECT prod_key, amt AS sales_amt, rank_no, so_far::DOUBLE / total AS cumulative_share,
       CASE WHEN (so_far - amt) * 100 < total * 80 THEN 'A'
            WHEN (so_far - amt) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's average daily units on promotion days and regular days."""
    tables = RetailTables(spark, data_dir)
    return sales.promotion_lift(tables.sales, tables.inventory)


PROMOTION_LIFT_SQL = f"""
WITH {DAILY_INVENTORY_CTES}
SELECT prod_key, count(*) FILTER (promoted) AS promo_days,
       count(*) FILTER (NOT promoted) AS regular_days,
       avg(units) FILTER (promoted) AS promo_units_per_day,
       avg(units) FILTER (NOT promoted) AS regular_units_per_day,
       if(regular_units_per_day > 0, promo_units_per_day / regular_units_per_day, NULL) AS lift
FROM counted_days WHERE NOT is_out GROUP BY 1 HAVING promo_days > 0 AND regular_days > 0
"""


def store_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in daily store revenue against the recent median for the same weekday.

    Outliers may indicate feed errors or demand shocks.
    """
    return sales.store_sales_anomalies(RetailTables(spark, data_dir).sales)


STORE_SALES_ANOMALIES_SQL = """
WITH days AS (
  SELECT store_key, trans_dt, coalesce(sum(sales_amt), 0) AS amt FROM sales_txn GROUP BY ALL
),
judged AS (
  SELECT store_key, d.trans_dt, d.amt, count(*)::INT AS n, median(h.amt::DECIMAL(30, 3)) AS usual
  FROM days d JOIN days h USING (store_key)
  WHERE d.trans_dt - h.trans_dt IN (7, 14, 21, 28, 35, 42, 49, 56) GROUP BY ALL
)
SELECT store_key, trans_dt, amt AS sales_amt, usual::DOUBLE AS usual_amt, n AS history_days,
       if(amt > usual, 'high', 'low') AS direction
FROM judged WHERE n >= 4 AND usual > 0 AND (amt > 3 * usual OR 3 * amt < usual)
"""


def sales_by_category_as_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue using product category and list price as of the sale date."""
    tables = RetailTables(spark, data_dir)
    return sales.sales_by_category_as_sold(tables.sales, tables.product_snapshots)


SALES_BY_CATEGORY_AS_SOLD_SQL = """
SELECT date_trunc('month', trans_dt)::DATE AS month_start, category_name, count(*) AS line_count,
       count(*) - count(snapshot_dt) AS unmatched_lines, coalesce(sum(sales_amt), 0) AS sales_amt,
       coalesce(sum(round(try_cast(sales_qty AS DECIMAL(19, 6)) * list_price, 2)), 0) AS list_value
FROM sales_txn s
ASOF LEFT JOIN product_snapshots p ON s.prod_key = p.prod_key AND trans_dt >= snapshot_dt
WHERE trans_dt IS NOT NULL GROUP BY 1, 2
"""
