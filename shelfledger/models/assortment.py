"""Recommend products that a store does not carry but that sell well in similar stores.

Stores are clustered into peer groups by category mix. Within each group, weekly revenue is
modelled as a store scale factor (``level``) times the product's baseline revenue (``appeal``).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.values import filled
from shelfledger.models.fitting import assign_clusters, sparse_vector
from shelfledger.operators.joins import (
    lookup_join,
    repartition_for_fanout,
    with_attributes,
)
from shelfledger.operators.ledger import union_feeds
from shelfledger.operators.ranking import running_totals, top_per_group
from shelfledger.schemas import PRODUCT_STORE_KEY
from shelfledger.sources.workspace import materialize

# Shrink baseline revenue by adding this many zero-sales weeks, so that a single outlier week
# does not put a product at the top of the ranking.
SHRINKAGE_WEEKS = 4
# Sales in a single store may only reflect local preferences.
MIN_PEER_STORES = 2

_PEER_PRODUCT_KEY = ["peer_group", "prod_key"]


def recommend_assortment(
    sales: DataFrame,
    inventory: DataFrame,
    product: DataFrame,
    store: DataFrame,
    count: int = 10,
    peer_groups: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Recommend each store's top ``count`` products that it has never sold or inventoried.

    Only products and stores in the dimension tables are considered. ``expected_weekly_amt`` is the
    predicted revenue per week carried, and ``peer_stores`` is the number of similar stores behind
    that estimate. Stores without revenue have no peer group and get no recommendations.

    ``peer_groups`` is the number of store clusters, each of which should contain several stores.
    It is reduced only if there are fewer distinct store profiles.
    """
    totals = materialize(
        _store_product_totals(sales, inventory, product, store), "shelves"
    )
    totals = totals.join(_assign_peer_groups(totals, peer_groups, seed), "store_key")

    baselines = _baseline_weekly_revenue(totals.withColumn("level", F.lit(1.0)))
    store_levels = (
        lookup_join(totals, baselines, _PEER_PRODUCT_KEY, "inner")
        .groupBy("peer_group", "store_key")
        .agg(
            F.expr("sum(revenue) / sum(weeks * plain_appeal) AS level"),
            F.count("*").alias("carried"),
        )
    )
    store_levels = materialize(store_levels, "store-levels")
    baselines = _baseline_weekly_revenue(
        totals.join(store_levels.drop("peer_group"), "store_key")
    )
    ranked_products = running_totals(
        baselines.filter(f"appeal > 0 AND peer_stores >= {MIN_PEER_STORES}"),
        group=["peer_group"],
        order=[F.desc("appeal"), "prod_key"],
        values={"place": F.lit(1)},
    )

    # Stores in a peer group share one product ranking. If a store carries n products, its best new
    # ones are within the top n + count ranks, so the join can skip the remaining products.
    candidates = (
        repartition_for_fanout(store_levels, "store_key")
        .selectExpr("*", f"explode(sequence(1L, carried + {count})) AS running_place")
        .join(ranked_products, ["peer_group", "running_place"])
        .join(totals.select(PRODUCT_STORE_KEY), PRODUCT_STORE_KEY, "left_anti")
    )
    top_products = top_per_group(candidates, ["store_key"], ["running_place"], count)
    return with_attributes(
        top_products, product, "prod_key", "prod_name", "category_name"
    ).selectExpr(
        "store_key",
        "rank_no",
        "prod_key",
        "prod_name",
        "category_name",
        "level * appeal AS expected_weekly_amt",
        "peer_group",
        "peer_stores",
    )


def _store_product_totals(
    sales: DataFrame, inventory: DataFrame, product: DataFrame, store: DataFrame
) -> DataFrame:
    """Aggregate net revenue and weeks with sales or inventory data per known product and store."""
    return (
        union_feeds(sales, inventory)
        .filter(filled(*PRODUCT_STORE_KEY))
        .groupBy(*PRODUCT_STORE_KEY, F.trunc("cal_dt", "week"))
        .agg(F.sum("sales_amt").alias("revenue"))
        .groupBy(PRODUCT_STORE_KEY)
        .agg(
            F.expr("double(greatest(sum(revenue), 0)) AS revenue"),
            F.count("*").alias("weeks"),
        )
        .join(product.select("prod_key", "category_name"), "prod_key")
        .join(store, "store_key", "left_semi")
    )


def category_profiles(totals: DataFrame) -> DataFrame:
    """Build a sparse ``profile`` of square-rooted category shares for each store with revenue.

    Each category has its own dimension. Distances between profiles are Hellinger distances.
    """
    revenues = (
        totals.filter("revenue > 0")
        .groupBy("store_key", F.struct("category_name").alias("category"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    categories = revenues.select("category").distinct()
    category_indices = running_totals(categories, [], ["category"], {"place": F.lit(1)})
    share = F.col("revenue") / F.sum("revenue").over(Window.partitionBy("store_key"))
    entry = F.struct(F.expr("running_place - 1 AS index"), F.sqrt(share).alias("value"))
    return (
        revenues.join(category_indices, "category")
        .select("store_key", entry.alias("entry"))
        .groupBy("store_key")
        .agg(
            sparse_vector(category_indices.count(), F.collect_list("entry")).alias(
                "profile"
            )
        )
    )


def _assign_peer_groups(totals: DataFrame, num_groups: int, seed: int) -> DataFrame:
    profiles = materialize(category_profiles(totals), "store-profiles")
    clustered = assign_clusters(profiles, F.col("profile"), num_groups, seed)
    return clustered.selectExpr("store_key", "cluster_no AS peer_group")


def _baseline_weekly_revenue(totals: DataFrame) -> DataFrame:
    """Estimate weekly revenue per peer group and product, normalized to a store ``level`` of 1."""
    return totals.groupBy(_PEER_PRODUCT_KEY).agg(
        F.expr("sum(revenue) / sum(weeks * level) AS plain_appeal"),
        F.expr(f"sum(revenue) / (sum(weeks * level) + {SHRINKAGE_WEEKS}) AS appeal"),
        F.count("*").alias("peer_stores"),
    )
