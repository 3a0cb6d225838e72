"""Models are accurate on held-out data, avoid data leakage, and handle dirty or empty input."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfledger.models.assortment import category_profiles, recommend_assortment
from shelfledger.models.demand import backtest_forecast, weekly_demand
from shelfledger.models.fitting import fit_linear
from shelfledger.models.seasons import product_season_clusters
from shelfledger.models.stockout_risk import backtest_stockout_risk
from shelfledger.queries import models
from shelfledger.queries.common_sql import DAILY_INVENTORY_CTES
from shelfledger.schemas import PRODUCT_STORE_KEY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    day,
    collect_sorted_rows,
    table,
)

FORECAST_CELLS_SQL = f"""
WITH {DAILY_INVENTORY_CTES},
days AS (
  SELECT cal_dt, yr_wk_num, dense_rank() OVER (ORDER BY yr_wk_num) AS n
  FROM calendar_dim WHERE yr_wk_num IS NOT NULL
),
cells AS (
  SELECT c.yr_wk_num, n, prod_key, store_key, coalesce(sum(sales_qty), 0) AS units
  FROM (SELECT DISTINCT yr_wk_num, n, prod_key, store_key FROM counts JOIN days USING (cal_dt)) c
  LEFT JOIN (FROM lines JOIN days USING (cal_dt)) USING (n, prod_key, store_key) GROUP BY ALL
)
SELECT c.yr_wk_num, prod_key, store_key, c.units AS actual_units, p.units AS naive_units
FROM cells c JOIN cells p USING (prod_key, store_key) WHERE p.n = c.n - 1 AND c.yr_wk_num >= 202427
"""

RISK_OUTCOMES_SQL = f"""
WITH {DAILY_INVENTORY_CTES}
SELECT d.cal_dt, prod_key, store_key, bool_or(later.is_out) AS went_out
FROM counted_days d JOIN counted_days later USING (prod_key, store_key)
WHERE later.cal_dt - d.cal_dt BETWEEN 1 AND 3 AND NOT d.is_out AND d.cal_dt >= DATE '2024-07-01'
GROUP BY ALL
"""


def test_forecast_is_finite_and_non_negative_for_every_product_store_week(
    spark, any_tables
):
    forecast_df = models.weekly_demand_forecast(spark, any_tables.folder)
    assert_matches_sql(
        forecast_df.drop("forecast_units"), FORECAST_CELLS_SQL, any_tables.folder
    )
    assert all(0 <= row.forecast_units < math.inf for row in forecast_df.collect())


def test_forecast_beats_naive_baseline(spark, realistic):
    forecast_df = models.weekly_demand_forecast(spark, realistic.folder)
    model_error, naive_error = forecast_df.selectExpr(
        "sum(abs(forecast_units - actual_units))",
        "sum(abs(naive_units - actual_units))",
    ).first()
    assert model_error <= 0.95 * naive_error


def test_forecast_has_no_leakage_from_target_or_future_weeks(realistic):
    def forecast_through_week_40(sales_df, inventory_df):
        demand_df = weekly_demand(sales_df, inventory_df, realistic.calendar)
        forecast_df = backtest_forecast(demand_df, realistic.calendar, 202427)
        return forecast_df.where("yr_wk_num <= 202440").drop("actual_units")

    week_40_start = "DATE '2024-10-06'"
    sales_df = realistic.sales.where(f"trans_dt < {week_40_start}")
    perturbed_flag = F.expr(f"if(cal_dt < {week_40_start}, out_of_stock_flg, 1)")
    assert_same_rows(
        forecast_through_week_40(
            sales_df, realistic.inventory.withColumn("out_of_stock_flg", perturbed_flag)
        ),
        forecast_through_week_40(realistic.sales, realistic.inventory),
    )


def test_risk_scores_every_in_stock_day_with_a_probability(spark, any_tables):
    scored_df = models.stockout_risk(spark, any_tables.folder)
    assert_matches_sql(scored_df.drop("risk"), RISK_OUTCOMES_SQL, any_tables.folder)
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_risk_meets_minimum_roc_auc(spark, realistic):
    scored_pdf = models.stockout_risk(spark, realistic.folder).toArrow().to_pandas()
    positives = scored_pdf.went_out.sum()
    negatives = (~scored_pdf.went_out).sum()
    roc_auc = (
        scored_pdf.risk.rank()[scored_pdf.went_out].mean() - (positives + 1) / 2
    ) / negatives
    assert roc_auc >= 0.8


def test_risk_has_no_leakage_from_future_days(realistic):
    def score_first_test_day(sales_df, inventory_df):
        scored_df = backtest_stockout_risk(sales_df, inventory_df, day("2024-07-01"))
        return scored_df.where("cal_dt = '2024-07-01'").drop("went_out")

    sales_df = realistic.sales.where("trans_dt <= '2024-07-01'")
    perturbed_flag = F.expr("if(cal_dt <= '2024-07-01', out_of_stock_flg, 1)")
    assert_same_rows(
        score_first_test_day(
            sales_df, realistic.inventory.withColumn("out_of_stock_flg", perturbed_flag)
        ),
        score_first_test_day(realistic.sales, realistic.inventory),
    )


def test_models_fall_back_without_training_data(spark, awkward):
    forecast_rows = models.weekly_demand_forecast(
        spark, awkward.folder, first_test_week=0
    ).collect()
    assert forecast_rows and all(
        0 <= row.forecast_units < math.inf for row in forecast_rows
    )
    risk_df = models.stockout_risk(
        spark, awkward.folder, first_test_day=day("2000-01-01")
    )
    assert set(collect_sorted_rows(risk_df, "risk")) == {(0.5,)}


def season_profiles(data_dir):
    amounts = connect_duckdb(data_dir).sql(
        """SELECT prod_key, month(trans_dt), sum(sales_amt) FROM sales_txn
           WHERE sales_amt > 0 AND prod_key IS NOT NULL AND trans_dt IS NOT NULL GROUP BY ALL"""
    )
    monthly_revenue = {}
    for product, month, amount in amounts.fetchall():
        monthly_revenue.setdefault(product, np.zeros(12))[month - 1] = amount
    return {
        product: amounts / amounts.sum() for product, amounts in monthly_revenue.items()
    }


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
def test_season_clusters_are_compact_and_report_distance_to_centroid(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables).folder
    profile_by_product = season_profiles(data_dir)
    result_pdf = models.product_season_clusters(spark, data_dir).toArrow().to_pandas()
    assert sorted(result_pdf.prod_key) == sorted(profile_by_product)
    assert set(result_pdf.cluster_no) <= set(range(6))

    profiles = np.array(
        [profile_by_product[product] for product in result_pdf.prod_key]
    )
    clusters, labels = np.unique(result_pdf.cluster_no, return_inverse=True)
    centroids = np.array(
        [
            profiles[result_pdf.cluster_no == cluster].mean(axis=0)
            for cluster in clusters
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(result_pdf.peak_month) == list(profiles.argmax(axis=1) + 1)
    np.testing.assert_allclose(
        result_pdf.distance, distances[np.arange(len(labels)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (result_pdf.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_products_with_same_seasonal_profile_share_a_cluster(spark, empty):
    sales_rows = [
        (1, "2024-01-05", "0.10"),
        (1, "2024-06-05", "0.20"),
        (3, "2024-12-05", 1),
    ]
    sales_rows += [(2, "2023-01-05", "33.33"), (2, "2024-06-05", "66.66"), (4, None, 1)]
    sales_df = table(spark, "sales_txn", "prod_key trans_dt sales_amt", *sales_rows)
    cluster_by_product = dict(
        collect_sorted_rows(product_season_clusters(sales_df), "prod_key", "cluster_no")
    )
    assert cluster_by_product[1] == cluster_by_product[2] != cluster_by_product[3]
    assert product_season_clusters(empty.sales).isEmpty()


def test_recommends_only_known_products_not_carried_by_store(spark, any_tables):
    recs_df = models.assortment_recommendations(spark, any_tables.folder)
    carried_df = any_tables.sales.select(PRODUCT_STORE_KEY).union(
        any_tables.inventory.select(PRODUCT_STORE_KEY)
    )
    assert recs_df.join(carried_df, PRODUCT_STORE_KEY, "left_semi").isEmpty()
    assert recs_df.join(any_tables.product, "prod_key", "left_anti").isEmpty()
    assert recs_df.join(any_tables.store, "store_key", "left_anti").isEmpty()
    for _, store_recs_pdf in (
        recs_df.toArrow().to_pandas().sort_values("rank_no").groupby("store_key")
    ):
        assert list(store_recs_pdf.rank_no) == list(
            range(1, min(len(store_recs_pdf), 10) + 1)
        )
        assert store_recs_pdf.expected_weekly_amt.is_monotonic_decreasing
        assert (store_recs_pdf.expected_weekly_amt > 0).all()


def test_recommends_held_out_product_matching_store_segment(spark, empty):
    """Sales are high when store and product parity match; each store holds out one of each parity."""
    rng = random.Random(2)
    sales_rows, held_out = [], {}
    for store in range(24):
        store_scale = rng.uniform(0.5, 3)
        first_held_out = 2 * (store // 2 % 6)
        for product in range(12):
            weekly_revenue = (
                store_scale
                * (50 + 5 * product)
                * (1 if product % 2 == store % 2 else 0.2)
            )
            if product not in (first_held_out, first_held_out + 1):
                for week in range(20):
                    amount = f"{weekly_revenue * rng.uniform(0.8, 1.2):.2f}"
                    sale_date = day("2024-01-01") + timedelta(weeks=week)
                    sales_rows.append((store, product, sale_date, amount))
            elif product % 2 == store % 2:
                held_out[store] = (product, pytest.approx(weekly_revenue, rel=0.15))

    categories = [(product, str(product % 2)) for product in range(12)]
    recs_df = recommend_assortment(
        table(spark, "sales_txn", "store_key prod_key trans_dt sales_amt", *sales_rows),
        empty.inventory,
        table(spark, "product_dim", "prod_key category_name", *categories),
        spark.range(24).toDF("store_key"),
        count=1,
        peer_groups=2,
    )
    actual = {
        row.store_key: (row.prod_key, row.expected_weekly_amt)
        for row in recs_df.collect()
    }
    assert actual == held_out


def test_ten_stores_in_two_segments_form_two_peer_groups(spark, empty):
    sales_rows = [
        (store, product, 90 if product % 2 == store % 2 else 10)
        for store in range(10)
        for product in range(10)
        if product != store
    ]
    recs_df = recommend_assortment(
        table(
            spark,
            "sales_txn",
            "store_key prod_key sales_amt",
            *sales_rows,
            trans_dt="2024-01-01",
        ),
        empty.inventory,
        table(spark, "product_dim", "prod_key category_name", *enumerate("ab" * 5)),
        spark.range(10).toDF("store_key"),
        peer_groups=2,
    )
    segment_group_pairs = {
        (row.store_key % 2, row.peer_group) for row in recs_df.collect()
    }
    assert segment_group_pairs in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})


def test_each_category_has_unique_feature_index(spark):
    revenue_df = spark.range(300).selectExpr(
        "id AS store_key", "nullif(string(id), '0') AS category_name", "1D AS revenue"
    )
    profiles = [row.profile for row in category_profiles(revenue_df).collect()]
    assert sorted(index for profile in profiles for index in profile.indices) == list(
        range(300)
    )


def test_linear_regression_fits_large_feature_and_label_values(spark):
    train_df = spark.range(1000).selectExpr("id AS units", "3 * id + 200 AS revenue")
    prediction = fit_linear(train_df, "revenue", ["units"], weight="1D")
    assert train_df.agg(F.max(F.abs(prediction - F.col("revenue")))).first()[0] < 0.01


def test_recommendations_beat_popularity_baseline_on_held_out_revenue(realistic):
    is_held_out = F.expr("pmod(hash(prod_key, store_key), 5) = 0")
    sales_df = realistic.sales.where(~is_held_out)
    inventory_df = realistic.inventory.where(~is_held_out)
    held_out_df = (
        realistic.sales.where(is_held_out)
        .groupBy(PRODUCT_STORE_KEY)
        .agg(F.sum("sales_amt"))
    )
    revenue_by_pair = {
        (product, store): amount or 0
        for product, store, amount in held_out_df.collect()
    }

    carried_pairs = set(
        collect_sorted_rows(
            sales_df.dropna(subset=PRODUCT_STORE_KEY), *PRODUCT_STORE_KEY
        )
    )
    popular_products = [
        product
        for product, _ in Counter(
            pair[0] for pair in sorted(carried_pairs)
        ).most_common()
    ]
    baseline_pairs = [
        pair
        for (store,) in collect_sorted_rows(realistic.store, "store_key")
        for pair in [
            (product, store)
            for product in popular_products
            if (product, store) not in carried_pairs
        ][:10]
    ]
    recs_df = recommend_assortment(
        sales_df, inventory_df, realistic.product, realistic.store
    )

    def sum_held_out_revenue(pairs):
        return sum(revenue_by_pair.get(pair, 0) for pair in pairs)

    assert sum_held_out_revenue(
        collect_sorted_rows(recs_df, *PRODUCT_STORE_KEY)
    ) > sum_held_out_revenue(baseline_pairs)
