"""Market basket analysis with exact co-occurrence counts for baskets of any size.

Narrow baskets are small enough to enumerate their pairs directly. A wide basket, such as a store's
entire day on one receipt, is never collected into a single task. It is only probed for candidate
pairs that can still reach minimum support, found by prefix filtering (Chaudhuri, Ganti and Kaushik,
ICDE 2006). The cost is quadratic only when many wide baskets contain the same products.

Intermediate tables hold *members*: ``item`` occurs in ``basket`` along with the itemset prefix
``stem``. ``width`` is an upper bound on the basket's members with that prefix, ``copies`` is the
number of receipts the basket represents, and ``needed`` is the item's minimum pair support.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.values import filled
from shelfledger.operators.graph import symmetrize_edges, connected_components
from shelfledger.operators.joins import lookup_join, repartition_for_fanout
from shelfledger.operators.ranking import top_per_group
from shelfledger.sources.workspace import drop_materialized, materialize

NARROW_WIDTH = 32
ITEMS_PER_LANE = 256

_BASKET_COLUMNS = ["basket", "width", "copies"]
_PAIR_KEY = ["stem", "low", "high"]
_MEMBER_KEY = ["basket", "stem", "item"]


def basket_contents(sales: DataFrame, narrow_width: int = NARROW_WIDTH) -> DataFrame:
    """Materialize one row per basket and product, merging short receipts with identical items."""
    items = sales.filter(filled("prod_key")).selectExpr(
        "trans_id AS basket", "prod_key AS item"
    )
    long_receipt_sizes = (
        items.groupBy("basket").count().filter(F.col("count") > narrow_width)
    )
    long_receipts = materialize(long_receipt_sizes.select("basket"), "long-receipts")
    short_receipt_items = (
        items.join(long_receipts, "basket", "left_anti")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .groupBy("items")
        .agg(F.min("basket").alias("basket"), F.count("*").alias("copies"))
        .selectExpr(
            "basket", "size(items) AS width", "copies", "explode(items) AS item"
        )
    )
    long_receipt_items = _with_width(
        items.join(long_receipts, "basket", "left_semi").distinct(), ["basket"]
    )
    return materialize(
        short_receipt_items.unionByName(
            long_receipt_items.withColumn("copies", F.lit(1))
        ),
        "baskets",
    )


def filter_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Keep items with support (``baskets``) of at least ``min_baskets``, as frequent pairs require."""
    frequent_items = _baskets_per_item(basket_items).filter(
        F.col("baskets") >= min_baskets
    )
    return lookup_join(basket_items, frequent_items, ["item"], "inner")


def frequent_product_sets(
    sales: DataFrame, min_baskets: int = 20, narrow_width: int = NARROW_WIDTH
) -> DataFrame:
    """Return itemsets of two or more products in at least ``min_baskets`` baskets, with their lift.

    Itemsets are extended one product at a time, and only where a basket contains two frequent
    itemsets that differ in their last product. ``narrow_width`` selects the pair generation
    strategy and does not affect the result.
    """
    basket_items = basket_contents(sales, narrow_width)
    members = filter_frequent_items(basket_items, min_baskets)
    members = members.selectExpr(
        *_BASKET_COLUMNS, "cast(array() AS array<bigint>) AS stem", "item"
    )
    levels, checkpoint = [], None
    while not levels or not levels[-1].isEmpty():
        previous_checkpoint = checkpoint
        checkpoint = materialize(members, "basket-members")
        if previous_checkpoint is not None:
            drop_materialized(previous_checkpoint)
        members = checkpoint.withColumn("needed", F.lit(min_baskets))
        pairs = generate_basket_pairs(members, min_baskets, narrow_width)
        levels.append(materialize(_count_pairs(pairs, min_baskets), "frequent-sets"))
        members = pairs.join(levels[-1], _PAIR_KEY, "left_semi").selectExpr(
            *_BASKET_COLUMNS, "array_append(stem, low) AS stem", "high AS item"
        )
    itemsets = reduce(DataFrame.unionByName, levels).selectExpr(
        "concat(stem, array(low, high)) AS prod_keys", "shared AS basket_count"
    )
    return _with_lift(itemsets, basket_items)


def product_affinity_groups(
    sales: DataFrame,
    min_baskets: int = 5,
    min_percent: int = 5,
    narrow_width: int = NARROW_WIDTH,
) -> DataFrame:
    """Group products into connected components of the co-purchase graph.

    Two products are linked if they co-occur in at least ``min_baskets`` baskets and in at least
    ``min_percent`` percent of each product's baskets. This stops very common items, such as
    carrier bags, from connecting every product.
    """
    basket_items = basket_contents(sales, narrow_width)
    min_support_expr = (
        f"greatest({min_baskets}, (baskets * {min_percent} + 99) DIV 100) AS needed"
    )
    item_thresholds = _baskets_per_item(basket_items).selectExpr(
        "item", min_support_expr
    )
    members = filter_frequent_items(basket_items, min_baskets)
    members = members.selectExpr(
        *_BASKET_COLUMNS, "0 AS stem", "item", min_support_expr
    )
    pairs = generate_basket_pairs(members, min_baskets, narrow_width)
    edges = _count_pairs(pairs, min_baskets)
    for side in ("low", "high"):
        edges = lookup_join(
            edges, item_thresholds.toDF(side, "needed"), [side], "inner"
        )
        edges = edges.filter("shared >= needed").drop("needed")
    edges = materialize(edges.select("low", "high"), "product-links")

    degrees = (
        symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("link_count"))
    )
    product_components = (
        item_thresholds.selectExpr("item AS node")
        .join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node AS prod_key",
            "coalesce(component, node) AS component",
            "coalesce(link_count, 0) AS link_count",
        )
    )
    product_components = materialize(product_components, "product-groups")
    groups = product_components.groupBy("component").agg(
        F.min("prod_key").alias("group_key"), F.count("*").alias("group_size")
    )
    return lookup_join(product_components, groups, ["component"]).select(
        "prod_key", "group_key", "group_size", "link_count"
    )


def _with_width(members: DataFrame, group_cols: list[str]) -> DataFrame:
    widths = members.groupBy(group_cols).agg(F.count("*").alias("width"))
    return lookup_join(members, widths, group_cols, "inner")


def _recompute_basket_widths(members: DataFrame, narrow_width: int) -> DataFrame:
    """Recompute the width of wide baskets per prefix after infrequent items are pruned."""
    is_wide = F.col("width") > narrow_width
    recomputed_df = _with_width(
        members.filter(is_wide).drop("width"), ["basket", "stem"]
    )
    return members.filter(~is_wide).unionByName(
        materialize(recomputed_df, "narrowed-baskets")
    )


def _count_wide_baskets(basket_items: DataFrame, narrow_width: int) -> int:
    return (
        basket_items.filter(F.col("width") > narrow_width)
        .select("basket")
        .distinct()
        .count()
    )


def _baskets_per_item(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("item").agg(F.sum("copies").alias("baskets"))


def _count_pairs(pairs: DataFrame, min_baskets: int) -> DataFrame:
    pair_counts = pairs.groupBy(_PAIR_KEY).agg(F.sum("copies").alias("shared"))
    return pair_counts.filter(F.col("shared") >= min_baskets)


def generate_basket_pairs(
    members: DataFrame, min_baskets: int, narrow_width: int
) -> DataFrame:
    """Return one row per item pair and basket; pairs below minimum support may be incomplete.

    The rows are aggregated as they are generated and are never materialized.
    """
    wide_count = _count_wide_baskets(members, narrow_width)
    if wide_count:
        members = _recompute_basket_widths(members, narrow_width)
        wide_count = _count_wide_baskets(members, narrow_width)
    narrow_pairs = (
        members.filter(F.col("width").between(2, narrow_width))
        .groupBy(*_BASKET_COLUMNS, "stem")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr("*", "posexplode(items) AS (place, low)")
        .selectExpr("*", "explode(slice(items, place + 2, size(items))) AS high")
        .select(*_BASKET_COLUMNS, *_PAIR_KEY)
    )
    if wide_count == 0:
        return narrow_pairs

    wide_members = materialize(
        members.filter(F.col("width") > narrow_width), "wide-members"
    )
    wide_support = wide_members.groupBy("stem", "item", "needed").agg(
        F.count("*").alias("reach")
    )
    candidates = narrow_pairs.select(*_PAIR_KEY, "copies")
    if wide_count >= min_baskets:
        wide_candidates = _wide_only_pairs(wide_members, wide_support, min_baskets)
        candidates = candidates.unionByName(
            wide_candidates.withColumn("copies", F.lit(0))
        )
    return narrow_pairs.unionByName(
        _find_in_wide_baskets(_count_pairs(candidates, 0), wide_members, wide_support)
    )


def _find_in_wide_baskets(
    candidates: DataFrame, wide_members: DataFrame, wide_support: DataFrame
) -> DataFrame:
    """Probe wide baskets for candidate pairs that can still reach minimum support.

    ``wide_support`` holds the number of wide baskets containing each item.
    """
    for side in ("low", "high"):
        side_support = wide_support.toDF(
            "stem", side, f"{side}_needed", f"{side}_reach"
        )
        candidates = candidates.join(side_support, ["stem", side])
    # Join on the less frequent item first, then probe its baskets for the other item.
    probes = candidates.filter(
        "shared + least(low_reach, high_reach) >= greatest(low_needed, high_needed)"
    ).selectExpr(*_PAIR_KEY, "if(low_reach <= high_reach, low, high) AS item")
    return (
        probes.join(wide_members, ["stem", "item"])
        .withColumn("item", F.expr("if(item = low, high, low)"))
        .join(wide_members.select(_MEMBER_KEY), _MEMBER_KEY, "left_semi")
        .select(*_BASKET_COLUMNS, *_PAIR_KEY)
    )


def _wide_only_pairs(
    wide_members: DataFrame, wide_support: DataFrame, min_baskets: int
) -> DataFrame:
    """Generate candidate pairs that could reach minimum support from wide baskets alone.

    Two items that share ``min_baskets`` baskets still share one after dropping each item's
    ``min_baskets - 1`` widest baskets, so the widest baskets generate no candidates. The remaining
    items of each basket are hashed into buckets (``lane``) that run as separate tasks.
    """
    eligible_members = wide_members.join(
        wide_support.filter("reach >= needed"), ["stem", "item"], "left_semi"
    )
    widest_members = top_per_group(
        eligible_members, ["stem", "item"], [F.desc("width"), "basket"], min_baskets - 1
    )
    remaining_members = eligible_members.join(
        widest_members.select(_MEMBER_KEY), _MEMBER_KEY, "left_anti"
    )
    max_bucket_expr = f"width DIV {ITEMS_PER_LANE}"
    low_items = remaining_members.selectExpr(
        "basket",
        "stem",
        "item AS low",
        f"pmod(xxhash64(item), {max_bucket_expr} + 1) AS lane",
    )
    high_items = remaining_members.selectExpr(
        "basket",
        "stem",
        "item AS high",
        f"explode(sequence(0L, {max_bucket_expr})) AS lane",
    )
    join_keys = ["basket", "stem", "lane"]
    return (
        repartition_for_fanout(low_items, *join_keys)
        .join(repartition_for_fanout(high_items, *join_keys), join_keys)
        .filter("low < high")
        .select(_PAIR_KEY)
    )


def _with_lift(itemsets: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Add ``set_size`` and ``lift``, working in log space to avoid underflow and overflow."""
    total_baskets = (
        basket_items.select(_BASKET_COLUMNS).distinct().agg(F.sum("copies")).scalar()
    )
    items = itemsets.withColumn("item", F.explode("prod_keys"))
    return (
        lookup_join(items, _baskets_per_item(basket_items), ["item"], "inner")
        .groupBy("prod_keys", "basket_count")
        .agg(F.expr("sum(ln(baskets)) AS log_baskets"))
        .withColumn("all_baskets", total_baskets)
        .selectExpr(
            "prod_keys",
            "size(prod_keys) AS set_size",
            "basket_count",
            "basket_count * exp((size(prod_keys) - 1) * ln(all_baskets) - log_baskets) AS lift",
        )
    )
