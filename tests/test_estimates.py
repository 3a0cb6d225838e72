"""Approximate results stay within their stated error bounds, and sampling is unbiased."""

import math
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from shelfledger.operators.sampling import sample_pairs
from shelfledger.operators.sketches import (
    best_sellers,
    column_profile,
    roll_up_summaries,
    store_week_summaries,
)
from shelfledger.queries import estimates
from shelfledger.queries.common_sql import WEEKLY_FACT_CTES
from shelfledger.schemas import PRODUCT_STORE_KEY
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb


def assert_approx_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_approx_quantile(value, sorted_values, quantile, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    rank_tolerance = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - rank_tolerance
        <= quantile * len(sorted_values)
        <= max_rank + rank_tolerance
    )


def test_distinct_rollup(spark, any_tables):
    exact = connect_duckdb(any_tables.folder).sql(
        """SELECT store_key, yr_wk_num, count(*), count(DISTINCT trans_id), count(DISTINCT prod_key)
           FROM sales_txn JOIN calendar_dim ON cal_dt = trans_dt
           WHERE store_key IS NOT NULL AND yr_wk_num IS NOT NULL
           GROUP BY CUBE (store_key, yr_wk_num) HAVING count(*) > 0"""
    )
    exact = {row[:2]: row[2:] for row in exact.fetchall()}
    rows = estimates.approx_distinct_rollup(spark, any_tables.folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        line_count, receipt_count, product_count = exact[row.store_key, row.yr_wk_num]
        group_dims = ["store"] * (row.store_key is not None) + ["week"] * (
            row.yr_wk_num is not None
        )
        assert (row.rollup_level, row.line_count) == (
            "_".join(group_dims) or "all",
            line_count,
        )
        assert_approx_count(row.approx_receipts, receipt_count)
        assert_approx_count(row.approx_products, product_count)


def test_sketch_size_is_bounded_for_large_store_week(spark, example):
    sales_df = spark.range(600_000).selectExpr(
        "id AS trans_id",
        "id % 70000 AS prod_key",
        "1L AS store_key",
        "DATE '2024-01-22' AS trans_dt",
    )
    sketches_df = store_week_summaries(sales_df, example.calendar)
    assert len(sketches_df.first().receipts) < 17_000
    grand_total = roll_up_summaries(sketches_df).filter("rollup_level = 'all'").first()
    assert_approx_count(grand_total.approx_receipts, 600_000)
    assert_approx_count(grand_total.approx_products, 70_000)


def test_supply_quantiles(spark, any_tables):
    exact = connect_duckdb(any_tables.folder).sql(
        f"""WITH {WEEKLY_FACT_CTES} SELECT category_name, list_sort(list(weeks_on_hand_stock_can_supply))
            FROM fact LEFT JOIN product_dim USING (prod_key)
            WHERE NOT isnan(weeks_on_hand_stock_can_supply) GROUP BY 1"""
    )
    exact = dict(exact.fetchall())
    rows = estimates.approx_supply_quantiles(spark, any_tables.folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        assert row.value_count == len(exact[row.category_name])
        for value, quantile in [(row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)]:
            assert_approx_quantile(value, exact[row.category_name], quantile, 0.01)


def assert_profile_matches(row, sorted_values):
    assert row.value_count == len(sorted_values)
    assert_approx_count(row.approx_distinct, len(set(sorted_values)))
    if not sorted_values:
        assert (row.approx_distinct, row.min_value, row.p50, row.p99) == (
            0,
            None,
            None,
            None,
        )
        return
    assert (row.min_value, row.max_value) == (sorted_values[0], sorted_values[-1])
    assert_approx_quantile(row.p50, sorted_values, 0.5, 0.001)
    assert_approx_quantile(row.p99, sorted_values, 0.99, 0.001)


def test_column_profile(spark, any_tables):
    rows = estimates.approx_column_profile(spark, any_tables.folder).collect()
    assert len(rows) == 6
    for row in rows:
        exact = connect_duckdb(any_tables.folder).sql(
            f"SELECT {row.column_name}::DOUBLE AS v FROM {row.table_name} WHERE NOT isnan(v)"
        )
        assert_profile_matches(row, sorted(value for (value,) in exact.fetchall()))


def test_column_profile_handles_high_cardinality(spark):
    squares_df = spark.range(200_000, numPartitions=8).selectExpr("id * id AS square")
    profile = column_profile(squares_df, ["square"]).first()
    assert_profile_matches(profile, [i * i for i in range(200_000)])


def test_best_sellers(spark, any_tables):
    exact = connect_duckdb(any_tables.folder).sql(
        """SELECT store_key, prod_key, count(*), sum(count(*)) OVER (PARTITION BY store_key)
           FROM sales_txn WHERE store_key IS NOT NULL AND prod_key IS NOT NULL GROUP BY 1, 2"""
    )
    rows = estimates.approx_best_sellers(spark, any_tables.folder).collect()
    rows_by_key = {(row.store_key, row.prod_key): row for row in rows}
    for store, product, line_count, store_line_count in exact.fetchall():
        row = rows_by_key.pop((store, product), None)
        if row is None:
            assert line_count < 0.02 * store_line_count
        else:
            assert row.store_lines == store_line_count
            assert (
                abs(row.approx_lines - line_count)
                <= 0.01 * store_line_count
                <= line_count
            )
    assert not rows_by_key


def test_best_sellers_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    prod_key_expr = "CASE WHEN id % 50 = 0 THEN -1 WHEN id >= 198100 THEN -2 ELSE id END AS prod_key"
    sales_df = spark.range(200_000, numPartitions=8).selectExpr(
        "1L AS store_key", prod_key_expr
    )
    (row,) = best_sellers(sales_df).collect()
    assert row.prod_key == -1
    assert abs(row.approx_lines - 4000) <= 2000


def test_sketch_capacity_grows_as_min_share_decreases(spark):
    prod_key_expr = "if(id % 400 = 0, -1, id) AS prod_key"
    sales_df = spark.range(200_000, numPartitions=8).selectExpr(
        "1L AS store_key", prod_key_expr
    )
    (row,) = best_sellers(sales_df, min_share=0.002).collect()
    assert row.prod_key == -1
    assert abs(row.approx_lines - 500) <= 100


def test_extract_contains_all_rows_for_ten_percent_of_pairs_per_store(
    spark, any_tables, tmp_path
):
    pairs_df = estimates.consistent_pair_sample(spark, any_tables.folder, str(tmp_path))
    all_pairs_sql = """
        SELECT prod_key, store_key, count(trans_id) AS sales_rows,
               count(*) - sales_rows AS inventory_rows
        FROM (FROM sales_txn UNION ALL BY NAME FROM inventory)
        WHERE prod_key IS NOT NULL AND store_key IS NOT NULL GROUP BY 1, 2"""
    assert_matches_sql(pairs_df.drop("sampled"), all_pairs_sql, any_tables.folder)
    store_counts_df = pairs_df.groupBy("store_key").agg(
        F.count("*"), F.count_if("sampled")
    )
    for _, pair_count, sampled_count in store_counts_df.collect():
        assert sampled_count == math.ceil(pair_count / 10)
    sampled_keys_df = pairs_df.filter("sampled").select(PRODUCT_STORE_KEY)
    for name, df in [("sales", any_tables.sales), ("inventory", any_tables.inventory)]:
        extract_df = spark.read.parquet(str(tmp_path / "extract" / name))
        assert_same_rows(
            extract_df, df.join(sampled_keys_df, PRODUCT_STORE_KEY).select(df.columns)
        )


def test_sample_depends_on_seed_not_row_order_or_key_range(spark, empty):
    sales_df = spark.range(20_000).selectExpr("id AS prod_key", "id % 2 AS store_key")

    def sample_product_keys(df, seed):
        sampled_df = sample_pairs(df, empty.inventory, seed).filter("sampled")
        return {row.prod_key for row in sampled_df.collect()}

    baseline_keys = sample_product_keys(sales_df, seed=1)
    assert (
        sample_product_keys(sales_df.orderBy(F.desc("prod_key")).repartition(3), seed=1)
        == baseline_keys
    )
    assert 140 < len(baseline_keys & sample_product_keys(sales_df, seed=2)) < 260
    assert 900 < sum(key < 10_000 for key in baseline_keys) < 1100
