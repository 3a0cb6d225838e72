"""Queries that fit demand, seasonality, stockout risk and assortment models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.models import assortment, demand, seasons
from shelfledger.models.stockout_risk import backtest_stockout_risk
from shelfledger.queries.common_sql import DAILY_INVENTORY_CTES
from shelfledger.sources.tables import RetailTables

_WEEKLY_DEMAND_CTES = f"""{DAILY_INVENTORY_CTES},
counted_weeks AS (
  SELECT yr_wk_num, prod_key, store_key, bool_or(is_out) AS had_stockout
  FROM counted_days JOIN calendar_dim USING (cal_dt) WHERE yr_wk_num IS NOT NULL GROUP BY ALL
),
sold AS (
  SELECT yr_wk_num, prod_key, store_key, sum(sales_qty) AS qty
  FROM lines JOIN calendar_dim USING (cal_dt) GROUP BY ALL
),
weeks AS MATERIALIZED (
  SELECT yr_wk_num, prod_key, store_key, greatest(coalesce(qty, 0), 0) AS units, had_stockout,
         row_number() OVER (PARTITION BY prod_key, store_key ORDER BY yr_wk_num) AS n
  FROM counted_weeks LEFT JOIN sold USING (yr_wk_num, prod_key, store_key)
)"""


def smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth weekly demand per product and store; stockout weeks never lower it."""
    tables = RetailTables(spark, data_dir)
    weekly_demand = demand.weekly_demand(
        tables.sales, tables.inventory, tables.calendar
    )
    return demand.smoothed_demand(weekly_demand)


SMOOTHED_DEMAND_SQL = f"""
WITH RECURSIVE {_WEEKLY_DEMAND_CTES},
levels AS (
  SELECT *, units AS demand_level FROM weeks WHERE n = 1
  UNION ALL
  SELECT w.*, if(w.had_stockout AND w.units < demand_level,
                 demand_level, 0.7 * demand_level + 0.3 * w.units)
  FROM levels l JOIN weeks w USING (prod_key, store_key) WHERE w.n = l.n + 1
)
SELECT * EXCLUDE (n) FROM levels
"""


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify demand per product and store as smooth, erratic, intermittent or lumpy."""
    tables = RetailTables(spark, data_dir)
    weekly_demand = demand.weekly_demand(
        tables.sales, tables.inventory, tables.calendar
    )
    return demand.demand_patterns(weekly_demand)


DEMAND_PATTERNS_SQL = f"""
WITH {_WEEKLY_DEMAND_CTES}
SELECT prod_key, store_key, count(*) AS weeks,
       count(*) / nullif(count(*) FILTER (units > 0), 0) AS weeks_per_sale,
       var_pop(nullif(units, 0)) / avg(nullif(units, 0)) ^ 2 AS size_variation,
       coalesce(['smooth', 'erratic', 'intermittent', 'lumpy']
         [1 + (size_variation >= 0.49)::INT + 2 * (weeks_per_sale >= 1.32)::INT], 'none') AS pattern
FROM weeks WHERE NOT had_stockout GROUP BY 1, 2
UNION ALL
SELECT prod_key, store_key, 0, NULL, NULL, 'unknown' FROM weeks GROUP BY 1, 2
HAVING bool_and(had_stockout)
"""


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly seasonal indices per category, controlling for assortment changes."""
    tables = RetailTables(spark, data_dir)
    return seasons.seasonal_indices(tables.sales, tables.inventory, tables.product)


_SEASONAL_FIT_CTES = ",".join(f"""
rates_{step} AS MATERIALIZED (
  SELECT prod_key, coalesce(sum(units) / nullif(sum(days * idx), 0), 0) AS rate
  FROM cells JOIN indices_{step - 1} USING (category_name, month_no) GROUP BY 1
),
indices_{step} AS MATERIALIZED (
  SELECT category_name, month_no, sum(days)::BIGINT AS day_count,
         coalesce(sum(units) / nullif(sum(days * rate), 0), 0) AS idx
  FROM cells JOIN rates_{step} USING (prod_key) GROUP BY 1, 2
)""" for step in range(1, 11))

SEASONAL_INDICES_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
cells AS MATERIALIZED (
  SELECT category_name, prod_key, month(cal_dt)::INT AS month_no, count(*) AS days,
         sum(gross_units) AS units
  FROM counted_days JOIN product_dim USING (prod_key) WHERE category_name IS NOT NULL GROUP BY ALL
),
indices_0 AS (SELECT DISTINCT category_name, month_no, 1::DOUBLE AS idx FROM cells), {_SEASONAL_FIT_CTES}
SELECT category_name, month_no, day_count,
       idx / nullif(avg(idx) OVER (PARTITION BY category_name), 0) AS seasonal_index
FROM indices_10
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly unit sales per category."""
    tables = RetailTables(spark, data_dir)
    return demand.price_elasticity(tables.sales, tables.calendar, tables.product)


PRICE_ELASTICITY_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
weeks AS (
  SELECT yr_wk_num, prod_key, store_key, ln(sum(sales_qty)) AS y,
         ln(sum(sales_amt)::DOUBLE / sum(sales_qty)) AS x
  FROM lines JOIN calendar_dim USING (cal_dt)
  WHERE yr_wk_num IS NOT NULL AND sales_qty > 0 AND sales_amt > 0 GROUP BY ALL
),
centred AS (
  SELECT prod_key, store_key, x - avg(x) OVER pair AS x, y - avg(y) OVER pair AS y
  FROM weeks WINDOW pair AS (PARTITION BY prod_key, store_key)
)
SELECT category_name, count(*) AS observations, count(DISTINCT (prod_key, store_key)) AS pair_count,
       if(sum(x * x) >= 0.000001, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred LEFT JOIN product_dim USING (prod_key) GROUP BY 1
"""


def weekly_demand_forecast(
    spark: SparkSession, data_dir: str, first_test_week: int = 202427
) -> DataFrame:
    """Train a one-week-ahead demand forecast per product and store; backtest on later weeks."""
    tables = RetailTables(spark, data_dir)
    weekly_demand = demand.weekly_demand(
        tables.sales, tables.inventory, tables.calendar
    )
    return demand.backtest_forecast(weekly_demand, tables.calendar, first_test_week)


def stockout_risk(
    spark: SparkSession, data_dir: str, first_test_day: date = date(2024, 7, 1)
) -> DataFrame:
    """Train a three-day stockout risk model for in-stock products and score the test period."""
    tables = RetailTables(spark, data_dir)
    return backtest_stockout_risk(tables.sales, tables.inventory, first_test_day)


def product_season_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 6
) -> DataFrame:
    """Cluster products by seasonal sales profile so that each cluster can share a stocking plan."""
    return seasons.product_season_clusters(
        RetailTables(spark, data_dir).sales, num_clusters
    )


def assortment_recommendations(
    spark: SparkSession, data_dir: str, count: int = 10, num_peer_groups: int = 5
) -> DataFrame:
    """Recommend products that each store does not carry but that sell well in similar stores."""
    tables = RetailTables(spark, data_dir)
    return assortment.recommend_assortment(
        tables.sales,
        tables.inventory,
        tables.product,
        tables.store,
        count,
        num_peer_groups,
    )
