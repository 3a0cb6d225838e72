"""Test basket mining and connected components against brute-force implementations."""

import random
from collections import defaultdict
from functools import partial
from itertools import combinations

import pytest

from shelfledger.operators.baskets import (
    basket_contents,
    filter_frequent_items,
    frequent_product_sets,
    product_affinity_groups,
    generate_basket_pairs,
)
from shelfledger.operators.graph import connected_components
from shelfledger.sources.workspace import run_concurrently, create_small_df
from tests.support import collect_sorted_rows, table

# These thresholds classify nearly all, some and none of the baskets as wide, respectively.
NARROW_WIDTHS = [1, 4, 32]


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    random_baskets = [rng.sample(range(14), rng.randint(1, 7)) for _ in range(90)]
    # Products 20 and 21 co-occur only in wide baskets; 22 and 23 miss minimum support by one.
    wide_baskets = [
        [20, 21, *range(start, start + 6)] for start in range(100, 700, 100)
    ]
    for basket in wide_baskets[1:]:
        basket += [22, 23]
    return [*random_baskets, *wide_baskets, [22], [23], [None], [3, 3, None]]


def make_sales_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return table(spark, "sales_txn", "trans_id prod_key", *rows)


def group_baskets_by_product(baskets):
    baskets_by_product = defaultdict(set)
    for basket_id, items in enumerate(baskets):
        for item in set(items) - {None}:
            baskets_by_product[item].add(basket_id)
    return baskets_by_product


def find_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for low, high in edges:
        merged = components[low] | components[high]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_frequent_itemsets_are_exact_for_any_width_threshold(spark, baskets):
    basket_ids = {
        item: ids
        for item, ids in group_baskets_by_product(baskets).items()
        if len(ids) >= 6
    }
    expected = [
        (list(items), support)
        for size in range(2, 8)
        for items in combinations(sorted(basket_ids), size)
        if (support := len(set.intersection(*map(basket_ids.get, items)))) >= 6
    ]
    assert ([20, 21], 6) in expected
    mine_itemsets = partial(frequent_product_sets, make_sales_df(spark, baskets), 6)
    for width, itemsets_df in run_concurrently(
        spark, mine_itemsets, NARROW_WIDTHS
    ).items():
        assert collect_sorted_rows(itemsets_df, "prod_keys", "basket_count") == sorted(
            expected
        ), width


def test_affinity_groups_are_exact_for_any_width_threshold(spark, baskets):
    basket_ids = group_baskets_by_product(baskets)
    edges = [
        (low, high)
        for low, high in combinations(basket_ids, 2)
        if len(basket_ids[low] & basket_ids[high]) * 100
        >= max(600, 35 * len(basket_ids[low]), 35 * len(basket_ids[high]))
    ]
    expected = [
        (item, min(group), len(group), sum(item in edge for edge in edges))
        for item, group in find_reference_components(basket_ids, edges).items()
    ]
    mine_groups = partial(product_affinity_groups, make_sales_df(spark, baskets), 6, 35)
    for width, groups_df in run_concurrently(spark, mine_groups, NARROW_WIDTHS).items():
        assert collect_sorted_rows(groups_df) == sorted(expected), width


def test_wide_baskets_are_counted_without_pair_explosion(spark):
    """Three baskets of 50,000 products contain 3.7 billion pairs; only one pair is frequent."""
    wide_df = spark.range(150_000).selectExpr(
        "-1 - id % 3 AS trans_id", "id DIV 3 AS prod_key"
    )
    single_item_df = spark.range(100_000).selectExpr(
        "id + 10 AS trans_id", "id DIV 2 AS prod_key"
    )
    sales_df = wide_df.union(single_item_df).union(
        make_sales_df(spark, [[7, 8]] * 2).select(wide_df.columns)
    )
    assert collect_sorted_rows(
        frequent_product_sets(sales_df, 5), "prod_keys", "basket_count"
    ) == [([7, 8], 5)]


def test_infrequent_products_generate_no_pairs(spark):
    baskets = [[1, 2, *range(start, start + 25)] for start in range(100, 700, 100)]
    frequent_items_df = filter_frequent_items(
        basket_contents(make_sales_df(spark, baskets)), 5
    )
    pairs_df = generate_basket_pairs(
        frequent_items_df.selectExpr("*", "0 AS stem", "5 AS needed"), 5, 32
    )
    assert collect_sorted_rows(pairs_df, "low", "high") == [(1, 2)] * 6


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(9)
    edges = [(node, node + 1) for node in range(150)]
    edges += [(1000, node) for node in range(1001, 1300)]
    edges += [tuple(sorted(rng.sample(range(2000, 2200), 2))) for _ in range(110)]
    labels_df = connected_components(
        create_small_df(spark, edges, {"low": "bigint", "high": "bigint"})
    )

    actual = defaultdict(set)
    for node, component in labels_df.collect():
        actual[component].add(node)
    expected = find_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {frozenset(group) for group in actual.values()} == set(
        map(frozenset, expected.values())
    )
