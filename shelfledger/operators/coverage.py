"""Coverage of the full week, product and store grid by the sparse fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.values import filled, safe_divide
from shelfledger.operators.calendar import filter_to_calendar_weeks
from shelfledger.operators.joins import repartition_for_fanout, shuffle_partition_count
from shelfledger.schemas import FACT_KEY, PRODUCT_STORE_KEY


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery for use in other queries."""
    return df.agg(F.count("*")).scalar()


def grid_size(calendar: DataFrame, product: DataFrame, store: DataFrame) -> Column:
    """Count week, product and store combinations without building the cross join."""
    return (
        row_count(calendar.select("yr_wk_num").distinct())
        * row_count(product.select("prod_key").distinct())
        * row_count(store.select("store_key").distinct())
    )


def grid_coverage(
    fact: DataFrame, calendar: DataFrame, product: DataFrame, store: DataFrame
) -> DataFrame:
    """Return one row with the fact row count, the full grid size and the coverage ratio."""
    return (
        fact.agg(F.count("*").alias("fact_rows"))
        .withColumn("grid_rows", grid_size(calendar, product, store))
        .withColumn("grid_coverage", safe_divide("fact_rows", "grid_rows"))
    )


def key_grid(
    calendar: DataFrame, product: DataFrame, store: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return all week, product and store combinations; ``has_fact`` flags those with stock counts.

    The result is the Cartesian product of three dimensions, each with one row per key, so prefer
    ``grid_coverage`` if only the ratio is needed. Products are hashed into buckets and stores are
    replicated to every bucket to parallelize the join. Weeks are exploded last, so the full grid
    is never shuffled.
    """
    num_buckets = shuffle_partition_count(product)
    bucketed_products = product.selectExpr(
        "prod_key", f"pmod(hash(prod_key), {num_buckets}) AS lane"
    )
    replicated_stores = store.selectExpr(
        "store_key", f"explode(sequence(0, {num_buckets - 1})) AS lane"
    )
    product_store_pairs = repartition_for_fanout(bucketed_products, "lane").join(
        replicated_stores, "lane"
    )
    counted_weeks = (
        filter_to_calendar_weeks(inventory.filter(filled(*PRODUCT_STORE_KEY)), calendar)
        .select(FACT_KEY)
        .distinct()
        .groupBy(PRODUCT_STORE_KEY)
        .agg(F.collect_list("yr_wk_num").alias("counted_weeks"))
    )
    all_weeks = calendar.agg(F.collect_set(F.struct("yr_wk_num"))).scalar()
    return (
        repartition_for_fanout(product_store_pairs, *PRODUCT_STORE_KEY)
        .join(counted_weeks, PRODUCT_STORE_KEY, "left")
        .withColumn("weeks", all_weeks)
        .select(F.inline("weeks"), *PRODUCT_STORE_KEY, "counted_weeks")
        .selectExpr(
            *FACT_KEY, "array_contains(counted_weeks, yr_wk_num) <=> true AS has_fact"
        )
    )
