"""Stockout, inventory level, loss and replenishment queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators import replenishment, stock, valuation
from shelfledger.queries.common_sql import DAILY_INVENTORY_CTES, STOCK_POSITIONS_CTES
from shelfledger.sources.tables import RetailTables


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive out-of-stock days into episodes with a start, end and duration."""
    return stock.stockout_episodes(RetailTables(spark, data_dir).inventory)


STOCKOUT_EPISODES_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
out_days AS (
  SELECT *,
         cal_dt - row_number() OVER (PARTITION BY prod_key, store_key ORDER BY cal_dt)::INT AS run
  FROM counted_days WHERE is_out
),
episodes AS (
  SELECT prod_key, store_key, min(cal_dt) AS start_dt, max(cal_dt) AS end_dt,
         count(*)::INT AS out_days
  FROM out_days GROUP BY prod_key, store_key, run
)
SELECT e.*, d.cal_dt IS NOT NULL AS recovered
FROM episodes e LEFT JOIN counted_days d
  ON d.prod_key = e.prod_key AND d.store_key = e.store_key AND d.cal_dt = e.end_dt + 1
"""


def low_stock_hotspots(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` product-store pairs per state by potential low-stock impact."""
    tables = RetailTables(spark, data_dir)
    return stock.low_stock_hotspots(tables.sales, tables.inventory, tables.store, count)


LOW_STOCK_HOTSPOTS_SQL = f"""
WITH {STOCK_POSITIONS_CTES},
pairs AS (
  SELECT prod_key, store_key, sum(low_stock_flg)::BIGINT AS low_stock_instances,
         sum(potential_low_stock_impact) AS potential_low_stock_impact,
         sum(no_stock_impact) AS no_stock_impact
  FROM positions WHERE cal_dt IS NOT NULL AND prod_key IS NOT NULL AND store_key IS NOT NULL
  GROUP BY 1, 2 HAVING low_stock_instances > 0
)
SELECT prov_state_cd,
       row_number() OVER (PARTITION BY prov_state_cd
         ORDER BY potential_low_stock_impact DESC, prod_key, store_key)::INT AS rank_no,
       pairs.*
FROM pairs LEFT JOIN store_dim USING (store_key) QUALIFY rank_no <= 10
"""


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost sales on each stockout day as expected revenue in excess of booked revenue."""
    tables = RetailTables(spark, data_dir)
    return stock.estimate_lost_sales(tables.sales, tables.inventory)


LOST_SALES_ESTIMATE_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
baselines AS (
  SELECT d.cal_dt, d.prod_key, d.store_key, d.revenue, count(b.cal_dt) AS n,
         (sum(b.revenue) * 100)::HUGEINT AS cents
  FROM counted_days d LEFT JOIN counted_days b
    ON b.prod_key = d.prod_key AND b.store_key = d.store_key
   AND d.cal_dt - b.cal_dt BETWEEN 1 AND 28 AND NOT b.is_out
  WHERE d.is_out GROUP BY ALL
)
SELECT cal_dt, prod_key, store_key, revenue AS booked_amt, n::INT AS baseline_days,
       ((sign(cents) * ((2 * abs(cents) + n) // (2 * nullif(n, 0))))::DECIMAL(30, 0) * 0.01)
         ::DECIMAL(38, 2) AS expected_amt,
       if(n > 0, greatest(expected_amt - revenue, 0), NULL) AS lost_amt
FROM baselines
"""


def week_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing stock for each week with a stock count, estimated if Saturday is missing."""
    tables = RetailTables(spark, data_dir)
    return stock.week_closing_stock(tables.sales, tables.inventory, tables.calendar)


WEEK_CLOSING_STOCK_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
last_counts AS (
  FROM counted_days JOIN calendar_dim USING (cal_dt)
  WHERE stock IS NOT NULL AND yr_wk_num IS NOT NULL
  QUALIFY cal_dt = max(cal_dt) OVER (PARTITION BY yr_wk_num, prod_key, store_key)
)
SELECT yr_wk_num, prod_key, store_key, c.cal_dt AS counted_dt, stock AS counted_stock,
       coalesce(sum(sales_qty) FILTER (l.cal_dt > c.cal_dt), 0) AS later_sales_qty,
       greatest(stock - later_sales_qty, 0) AS closing_stock,
       c.day_of_wk_num IS DISTINCT FROM 6 AS is_estimate
FROM last_counts c
LEFT JOIN (FROM lines JOIN calendar_dim USING (cal_dt)) l USING (yr_wk_num, prod_key, store_key)
GROUP BY 1, 2, 3, 4, 5, c.day_of_wk_num
"""


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose week-end stock plus open orders cover less than a week of demand."""
    tables = RetailTables(spark, data_dir)
    cover_df = replenishment.week_end_cover(
        tables.sales, tables.inventory, tables.calendar
    )
    return replenishment.reorder_alerts(cover_df)


_STOCK_COVER_CTES = f"""{DAILY_INVENTORY_CTES},
cover AS (
  SELECT d.cal_dt, d.prod_key, d.store_key, stock, on_order,
         greatest(coalesce(sum(sales_qty), 0), 0) / 4 AS weekly_demand
  FROM counted_days d JOIN calendar_dim USING (cal_dt)
  LEFT JOIN lines l ON l.prod_key = d.prod_key AND l.store_key = d.store_key
   AND d.cal_dt - l.cal_dt BETWEEN 0 AND 27
  WHERE day_of_wk_num = 6 AND stock IS NOT NULL GROUP BY ALL
)"""

REORDER_ALERTS_SQL = f"""
WITH {_STOCK_COVER_CTES}
SELECT *, weekly_demand - stock - on_order AS shortfall_qty,
       stock / weekly_demand AS weeks_of_supply
FROM cover WHERE weekly_demand > 0 AND weekly_demand > stock + on_order
"""


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan week-end transfers of each product from overstocked to understocked stores."""
    tables = RetailTables(spark, data_dir)
    cover_df = replenishment.week_end_cover(
        tables.sales, tables.inventory, tables.calendar
    )
    return replenishment.stock_transfer_plan(cover_df)


STOCK_TRANSFER_PLAN_SQL = f"""
WITH {_STOCK_COVER_CTES},
sides AS (
  SELECT *, true AS gives, stock - 2 * weekly_demand AS qty FROM cover
  UNION ALL
  SELECT *, false, weekly_demand - stock FROM cover
),
queues AS (
  SELECT *,
         sum(qty) OVER (PARTITION BY cal_dt, prod_key, gives ORDER BY qty DESC, store_key) AS upto
  FROM sides WHERE qty > 0
)
SELECT cal_dt, prod_key, g.store_key AS from_store_key, r.store_key AS to_store_key,
       least(g.upto, r.upto) - greatest(g.upto - g.qty, r.upto - r.qty) AS transfer_qty
FROM queues g JOIN queues r USING (cal_dt, prod_key)
WHERE g.gives AND NOT r.gives AND transfer_qty > 0
"""


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory turnover by product and quarter."""
    tables = RetailTables(spark, data_dir)
    return stock.inventory_turnover(tables.sales, tables.inventory)


INVENTORY_TURNOVER_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
held AS (
  SELECT prod_key, store_key, date_trunc('quarter', cal_dt)::DATE AS quarter_start,
         avg(greatest(stock, 0)) AS stock
  FROM counted_days WHERE stock IS NOT NULL GROUP BY ALL
),
sold AS (
  SELECT prod_key, store_key, date_trunc('quarter', cal_dt)::DATE AS quarter_start,
         sum(sales_qty) AS units
  FROM lines GROUP BY ALL
)
SELECT prod_key, quarter_start, count(*) AS store_count, sum(stock) AS avg_stock,
       coalesce(sum(units), 0) AS units_sold, units_sold / nullif(avg_stock, 0) AS turns
FROM held LEFT JOIN sold USING (prod_key, store_key, quarter_start) GROUP BY 1, 2
"""


def dead_stock(
    spark: SparkSession, data_dir: str, min_idle_days: int = 56
) -> DataFrame:
    """Return on-hand stock with no sales for at least ``min_idle_days`` days."""
    tables = RetailTables(spark, data_dir)
    return stock.dead_stock(tables.sales, tables.inventory, min_idle_days)


DEAD_STOCK_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
shelves AS (
  SELECT prod_key, store_key, min(cal_dt) AS first_dt, max(cal_dt) AS counted_dt,
         arg_max(stock, cal_dt) AS stock
  FROM counted_days WHERE stock IS NOT NULL GROUP BY 1, 2
)
SELECT prod_key, store_key, counted_dt, stock,
       max(trans_dt) FILTER (sales_qty > 0 AND trans_dt <= counted_dt) AS last_sale_dt,
       (counted_dt - coalesce(last_sale_dt, first_dt))::INT AS idle_days
FROM shelves LEFT JOIN lines USING (prod_key, store_key)
GROUP BY 1, 2, 3, 4, first_dt HAVING stock > 0 AND idle_days >= 56
"""


def waste_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of wasted stock by store, month and category."""
    tables = RetailTables(spark, data_dir)
    return stock.waste_cost(tables.sales, tables.inventory, tables.product)


WASTE_COST_SQL = """
WITH costs AS (
  SELECT prod_key, sum(sales_cost)::DOUBLE / sum(sales_qty) AS unit_cost
  FROM sales_txn WHERE sales_cost > 0 AND if(isnan(sales_qty), NULL, sales_qty) > 0 GROUP BY 1
)
SELECT store_key, date_trunc('month', cal_dt)::DATE AS month_start, category_name,
       sum(waste_qty) AS waste_qty, coalesce(sum(waste_qty * unit_cost), 0) AS waste_cost,
       coalesce(sum(waste_qty) FILTER (unit_cost IS NULL), 0) AS unvalued_qty
FROM inventory LEFT JOIN costs USING (prod_key) LEFT JOIN product_dim USING (prod_key)
WHERE cal_dt IS NOT NULL AND if(isnan(waste_qty), NULL, waste_qty) > 0 GROUP BY 1, 2, 3
"""


def stock_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily stock changes against sales and waste to measure shrinkage."""
    tables = RetailTables(spark, data_dir)
    return stock.stock_shrinkage(tables.sales, tables.inventory)


STOCK_SHRINKAGE_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
balances AS (
  SELECT prod_key, store_key, d.cal_dt, d.stock - p.stock + d.units + d.waste AS balance
  FROM counted_days d JOIN counted_days p USING (prod_key, store_key) WHERE d.cal_dt = p.cal_dt + 1
)
SELECT prod_key, store_key, date_trunc('month', cal_dt)::DATE AS month_start,
       count(*) AS balanced_days, sum(greatest(-balance, 0)) AS shrink_qty,
       sum(greatest(balance, 0)) AS received_qty
FROM balances WHERE balance IS NOT NULL GROUP BY ALL
"""


def delivery_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deliveries still outstanding on their due date, by store and month."""
    return replenishment.delivery_reliability(RetailTables(spark, data_dir).inventory)


DELIVERY_RELIABILITY_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
promised AS (
  SELECT prod_key, store_key, next_delivery_dt AS due, max(cal_dt) AS last_open
  FROM counts
  WHERE inventory_on_order_qty > 0 AND NOT isnan(inventory_on_order_qty)
    AND next_delivery_dt IS NOT NULL
  GROUP BY ALL
)
SELECT store_key, date_trunc('month', due)::DATE AS month_start, count(*) AS deliveries,
       count(*) FILTER (last_open >= due) AS late_deliveries,
       avg(last_open - due + 1) FILTER (last_open >= due) AS mean_delay_days,
       (max(last_open - due + 1) FILTER (last_open >= due))::INT AS max_delay_days
FROM promised GROUP BY 1, 2
"""


def reorder_points(
    spark: SparkSession, data_dir: str, service_level_pct: int = 95
) -> DataFrame:
    """Compute safety stock and reorder points per product and store from demand and lead times."""
    tables = RetailTables(spark, data_dir)
    return replenishment.reorder_points(
        tables.sales, tables.inventory, service_level_pct
    )


REORDER_POINTS_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
orders AS (
  SELECT prod_key, store_key, next_delivery_dt, max(cal_dt) - min(cal_dt) + 1 AS days
  FROM counts
  WHERE inventory_on_order_qty > 0 AND NOT isnan(inventory_on_order_qty)
    AND next_delivery_dt IS NOT NULL
  GROUP BY ALL
),
shelves AS (
  SELECT prod_key, store_key, avg(gross_units) FILTER (NOT is_out) AS daily_units,
         var_pop(gross_units) FILTER (NOT is_out) AS units_var
  FROM counted_days GROUP BY ALL
),
leads AS (
  SELECT prod_key, store_key, avg(days) AS lead_days, var_pop(days) AS lead_var,
         ['shelf', 'store', NULL, 'chain'][1 + grouping(store_key, prod_key)] AS lead_source
  FROM orders GROUP BY ROLLUP (store_key, prod_key) HAVING count(*) > 0
)
SELECT s.prod_key, s.store_key, daily_units, lead_source, lead_days,
       1.644853626951 * sqrt(lead_days * units_var + daily_units ^ 2 * lead_var) AS safety_stock,
       daily_units * lead_days + safety_stock AS reorder_point
FROM shelves s LEFT JOIN leads l
  ON coalesce(l.store_key = s.store_key, true) AND coalesce(l.prod_key = s.prod_key, true)
QUALIFY row_number() OVER (
  PARTITION BY s.prod_key, s.store_key ORDER BY l.prod_key, l.store_key) = 1
"""


def phantom_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely phantom stock: improbably long periods with recorded stock but no sales."""
    tables = RetailTables(spark, data_dir)
    return stock.detect_phantom_stock(tables.sales, tables.inventory)


PHANTOM_STOCK_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
stocked AS (
  SELECT *, avg((gross_units = 0)::INT) OVER (PARTITION BY prod_key, store_key) AS quiet_share
  FROM counted_days WHERE stock > 0 AND NOT is_out
)
SELECT d.prod_key, d.store_key, min(d.cal_dt) AS start_dt, max(d.cal_dt) AS end_dt,
       count(*) AS quiet_days, min(d.stock) AS least_stock, product(d.quiet_share) AS chance
FROM stocked d ASOF LEFT JOIN (FROM stocked WHERE gross_units > 0) sale
  ON sale.prod_key = d.prod_key AND sale.store_key = d.store_key AND d.cal_dt > sale.cal_dt
WHERE d.gross_units = 0 GROUP BY 1, 2, sale.cal_dt HAVING chance < 0.0005
"""


def month_end_stock_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value month-end stock at the latest unit cost as of that month, by store and category."""
    tables = RetailTables(spark, data_dir)
    return valuation.month_end_valuation(tables.sales, tables.inventory, tables.product)


MONTH_END_STOCK_VALUATION_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
closing AS (
  SELECT date_trunc('month', cal_dt)::DATE AS month_start, prod_key, store_key,
         greatest(stock, 0) AS closing_stock
  FROM counted_days WHERE stock IS NOT NULL
  QUALIFY cal_dt = max(cal_dt) OVER (PARTITION BY month_start, prod_key, store_key)
),
costs AS (
  SELECT prod_key, date_trunc('month', trans_dt)::DATE AS month_start,
         sum(sales_cost)::DOUBLE / sum(sales_qty) AS unit_cost
  FROM sales_txn
  WHERE sales_qty > 0 AND NOT isnan(sales_qty) AND sales_cost > 0 AND trans_dt IS NOT NULL
  GROUP BY ALL
)
SELECT month_start, store_key, category_name, count(*) AS product_count,
       sum(closing_stock) AS stock_qty, coalesce(sum(closing_stock * unit_cost), 0) AS stock_value,
       coalesce(sum(closing_stock) FILTER (unit_cost IS NULL), 0) AS unvalued_qty
FROM closing ASOF LEFT JOIN costs USING (prod_key, month_start)
LEFT JOIN product_dim USING (prod_key)
GROUP BY ALL
"""


def stock_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's closing stock into age buckets, assuming FIFO."""
    tables = RetailTables(spark, data_dir)
    return valuation.stock_ageing(tables.sales, tables.inventory)


STOCK_AGEING_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
stocks AS (
  SELECT prod_key, store_key, cal_dt, greatest(stock, 0) AS held, greatest(waste, 0) AS wasted,
         lag(cal_dt) OVER shelf AS previous_dt, lag(held) OVER shelf AS held_before
  FROM counted_days WHERE stock IS NOT NULL
  WINDOW shelf AS (PARTITION BY prod_key, store_key ORDER BY cal_dt)
),
sold AS (
  SELECT s.prod_key, s.store_key, s.cal_dt, greatest(sum(sales_qty), 0) AS units
  FROM lines l ASOF JOIN stocks s
    ON l.prod_key = s.prod_key AND l.store_key = s.store_key AND l.cal_dt <= s.cal_dt
  GROUP BY ALL
),
receipts AS (
  SELECT *, if(previous_dt IS NULL, held,
               greatest(held - held_before + coalesce(units, 0) + wasted, 0)) AS received,
         sum(received) OVER (PARTITION BY prod_key, store_key ORDER BY cal_dt) AS so_far
  FROM stocks LEFT JOIN sold USING (prod_key, store_key, cal_dt)
),
closings AS (
  FROM receipts
  QUALIFY held > 0
    AND cal_dt = max(cal_dt) OVER (PARTITION BY prod_key, store_key, last_day(cal_dt))
),
layers AS (
  SELECT prod_key, store_key, c.cal_dt AS counted_dt, c.held AS stock, c.cal_dt - r.cal_dt AS age,
         least(r.received, greatest(c.held - (c.so_far - r.so_far), 0)) AS qty
  FROM closings c JOIN receipts r USING (prod_key, store_key) WHERE r.cal_dt <= c.cal_dt
)
SELECT prod_key, store_key, counted_dt, stock, sum(if(age <= 30, qty, 0)) AS fresh_qty,
       sum(if(age BETWEEN 31 AND 90, qty, 0)) AS ageing_qty, sum(if(age > 90, qty, 0)) AS old_qty,
       sum(qty * age) / stock AS mean_age_days
FROM layers GROUP BY 1, 2, 3, 4
"""
