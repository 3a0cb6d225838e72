"""Market basket analysis: products that are bought together."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators import baskets
from shelfledger.sources.tables import RetailTables

_BASKET_ITEMS_CTES = """
contents AS (SELECT DISTINCT trans_id, prod_key FROM sales_txn WHERE prod_key IS NOT NULL),
products AS (SELECT prod_key, count(*) AS baskets FROM contents GROUP BY 1)"""


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 20
) -> DataFrame:
    """Find frequent itemsets: two or more products that share at least ``min_baskets`` baskets."""
    return baskets.frequent_product_sets(
        RetailTables(spark, data_dir).sales, min_baskets
    )


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {_BASKET_ITEMS_CTES},
total AS (SELECT count(DISTINCT trans_id) FROM contents),
shares AS (
  SELECT *, baskets / (FROM total) AS share FROM contents JOIN products USING (prod_key)
),
held(trans_id, prod_keys, expected) AS (
  SELECT trans_id, [prod_key], share FROM shares
  UNION ALL
  SELECT trans_id, list_append(prod_keys, prod_key), expected * share
  FROM held JOIN shares USING (trans_id) WHERE prod_key > prod_keys[-1]
  QUALIFY count(*) OVER (PARTITION BY prod_keys, prod_key) >= 20
)
SELECT prod_keys, len(prod_keys)::INT AS set_size, count(*) AS basket_count,
       count(*) / (FROM total) / any_value(expected) AS lift
FROM held WHERE len(prod_keys) > 1 GROUP BY 1
"""


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of co-purchased products, to be stocked and promoted together."""
    return baskets.product_affinity_groups(RetailTables(spark, data_dir).sales)


PRODUCT_AFFINITY_GROUPS_SQL = f"""
WITH RECURSIVE {_BASKET_ITEMS_CTES},
held AS (FROM contents JOIN products USING (prod_key)),
links AS (
  SELECT a.prod_key, b.prod_key AS other
  FROM held a JOIN held b USING (trans_id) WHERE a.prod_key <> b.prod_key
  GROUP BY 1, 2 HAVING count(*) >= 5 AND count(*) * 20 >= max(greatest(a.baskets, b.baskets))
),
reached(start, prod_key) AS (
  SELECT prod_key, prod_key FROM products
  UNION
  SELECT start, other FROM reached JOIN links USING (prod_key)
)
SELECT start AS prod_key, min(prod_key) AS group_key, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.prod_key = start) AS link_count
FROM reached GROUP BY start
"""
