"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.values import filled, nan_to_null
from shelfledger.operators.calendar import filter_to_calendar_weeks
from shelfledger.operators.joins import with_attributes
from shelfledger.schemas import PRODUCT_STORE_KEY, quoted

# 2^14 registers: at most 8 KB per sketch and a standard error below 1 percent.
DISTINCT_PRECISION = 14
# A frequent-items sketch tracking n items has a count error below SKETCH_ERROR * row count / n.
SKETCH_ERROR = 2.625


def store_week_summaries(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the line count and HLL sketches of receipts and products per store and week."""
    return (
        filter_to_calendar_weeks(
            sales.filter(filled("store_key")), calendar, "trans_dt"
        )
        .groupBy("store_key", "yr_wk_num")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("trans_id", DISTINCT_PRECISION).alias("receipts"),
            F.hll_sketch_agg("prod_key", DISTINCT_PRECISION).alias("products"),
        )
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate distinct receipts and products at the store-week, store, week and overall levels."""
    level = "get(array('store_week', 'store', 'week', 'all'), int(grouping_id())) AS rollup_level"
    metric_columns = ["line_count", "approx_receipts", "approx_products"]
    return (
        summaries.cube("store_key", "yr_wk_num")
        .agg(
            F.expr(level),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("receipts")).alias("approx_receipts"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
        )
        .select("rollup_level", "store_key", "yr_wk_num", *metric_columns)
    )


def supply_quantiles(
    fact: DataFrame, product: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p10, p50 and p90 weeks of supply per category, within ``1 / accuracy`` in rank."""
    supply = fact.select(
        "prod_key", nan_to_null("weeks_on_hand_stock_can_supply").alias("weeks")
    )
    return (
        with_attributes(
            supply.filter(filled("weeks")), product, "prod_key", "category_name"
        )
        .groupBy("category_name")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("weeks", [0.1, 0.5, 0.9], accuracy).alias("points"),
        )
        .selectExpr("*", "points[0] AS p10", "points[1] AS p50", "points[2] AS p90")
        .drop("points")
    )


def column_profile(
    df: DataFrame, columns: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Profile numeric columns: exact count and range; approximate cardinality, median and p99."""
    profiles = []
    for name in columns:
        value = F.expr(f"nanvl(double({quoted(name)}), NULL)")
        percentiles = F.percentile_approx(value, [0.5, 0.99], accuracy)
        value_hash = F.when(value.isNotNull(), F.xxhash64(value))
        hll_sketch = F.hll_sketch_agg(value_hash, DISTINCT_PRECISION)
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("value_count"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                F.hll_sketch_estimate(hll_sketch).alias("approx_distinct"),
                percentiles[0].alias("p50"),
                percentiles[1].alias("p99"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def best_sellers(sales: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return products whose estimated line count is at least ``min_share`` of a store's lines.

    The sketch is sized to keep the error below a quarter of ``min_share``. With the default,
    every product at 2 percent is therefore reported, and none below 1 percent.
    """
    max_items_tracked = math.ceil(4 * SKETCH_ERROR / min_share)
    top_k_sql = (
        f"approx_top_k(prod_key, {int(2 / min_share)}, {max_items_tracked}) AS leaders"
    )
    return (
        sales.filter(filled(*PRODUCT_STORE_KEY))
        .groupBy("store_key")
        .agg(F.count("*").alias("store_lines"), F.expr(top_k_sql))
        .selectExpr(
            "store_key", "store_lines", "inline(leaders) AS (prod_key, approx_lines)"
        )
        .filter(F.col("approx_lines") >= F.col("store_lines") * min_share)
        .select("store_key", "prod_key", "store_lines", "approx_lines")
    )
