"""Monthly sales seasonality by category and by product."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.values import filled, safe_divide
from shelfledger.models.fitting import assign_clusters
from shelfledger.operators.joins import lookup_join
from shelfledger.operators.ledger import counted_days
from shelfledger.sources.workspace import materialize

MONTHS = range(1, 13)


def _monthly_array_sql(template: str) -> str:
    """Build a SQL array with one expression per month, replacing ``{m}`` with the month number."""
    return f"array({', '.join(template.format(m=month) for month in MONTHS)})"


def _monthly_sum_sql(template: str) -> str:
    return " + ".join(template.format(m=month) for month in MONTHS)


def seasonal_indices(
    sales: DataFrame, inventory: DataFrame, product: DataFrame, iterations: int = 10
) -> DataFrame:
    """Compute each category's monthly demand index, adjusted for assortment changes.

    Units per day with an inventory count are modelled as product rate times month index, and the
    two are fitted alternately. The feeds are pre-aggregated to one row per product with twelve day
    counts, so each iteration needs one scan of that table and one small aggregation.
    """
    product_months = (
        counted_days(sales, inventory)
        .groupBy("prod_key")
        .agg(
            F.expr(_monthly_array_sql("count_if(month(cal_dt) = {m})")).alias("days"),
            F.expr(
                _monthly_array_sql("sum(if(month(cal_dt) = {m}, gross_units, 0))")
            ).alias("units"),
            F.sum("gross_units").alias("total_units"),
        )
        .join(product.select("prod_key", "category_name"), "prod_key")
        .filter(filled("category_name"))
    )
    product_months = materialize(product_months, "product-months")

    exposure_sql = _monthly_sum_sql("element_at(days, {m}) * element_at(indices, {m})")
    rate_sql = f"coalesce(try_divide(total_units, {exposure_sql}), 0) AS rate"
    indices_sql = _monthly_array_sql(
        "coalesce(try_divide(sum(element_at(units, {m})), sum(element_at(days, {m}) * rate)), 0)"
    )
    with_indices = product_months.selectExpr(
        "*", f"{_monthly_array_sql('1D')} AS indices"
    )
    for _ in range(iterations):
        categories = (
            with_indices.selectExpr("*", rate_sql)
            .groupBy("category_name")
            .agg(
                F.expr(indices_sql).alias("indices"),
                F.expr(_monthly_array_sql("sum(element_at(days, {m}))")).alias(
                    "day_counts"
                ),
            )
        )
        with_indices = lookup_join(
            product_months, categories.drop("day_counts"), ["category_name"], "inner"
        )

    mean_index = F.avg("index").over(Window.partitionBy("category_name"))
    return (
        categories.selectExpr("*", "posexplode(indices) AS (position, index)")
        .selectExpr(
            "*", "position + 1 AS month_no", "day_counts[position] AS day_count"
        )
        .filter("day_count > 0")
        .withColumn("seasonal_index", safe_divide("index", mean_index))
        .select("category_name", "month_no", "day_count", "seasonal_index")
    )


def product_season_clusters(
    sales: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster products by their share of revenue in each month of the year.

    ``distance`` is the Euclidean distance from the product's profile to its cluster centroid.
    """
    cents_sql = _monthly_array_sql("double(100 * sum(if(month_no = {m}, amount, 0)))")
    profiles = (
        sales.filter(filled("trans_dt", "prod_key") & F.expr("sales_amt > 0"))
        .groupBy("prod_key", F.month("trans_dt").alias("month_no"))
        .agg(F.sum("sales_amt").alias("amount"))
        .groupBy("prod_key")
        .agg(
            F.expr(cents_sql).alias("cents"),
            F.expr("double(100 * sum(amount)) AS total_cents"),
        )
        .selectExpr(
            "prod_key",
            "int(array_position(cents, array_max(cents))) AS peak_month",
            # Divide whole cents so products with equal monthly shares get bit-identical profiles.
            f"{_monthly_array_sql('element_at(cents, {m}) / total_cents')} AS profile",
        )
    )
    profiles = materialize(profiles, "season-profiles")
    clustered = assign_clusters(
        profiles, array_to_vector("profile"), num_clusters, seed
    )
    centroids = clustered.groupBy("cluster_no").agg(
        F.expr(_monthly_array_sql("avg(element_at(profile, {m}))")).alias("centre")
    )
    sum_squares_sql = _monthly_sum_sql(
        "pow(element_at(profile, {m}) - element_at(centre, {m}), 2)"
    )
    # Safe to broadcast: there are at most ``num_clusters`` centroids.
    return clustered.join(F.broadcast(centroids), "cluster_no").selectExpr(
        "prod_key", "peak_month", "cluster_no", f"sqrt({sum_squares_sql}) AS distance"
    )
