"""Maintain the slowly changing product dimension from full snapshots of the product file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.operators.calendar import periods

TRACKED_COLUMNS = ["prod_name", "category_name", "list_price"]


def init_product_dimension(product: DataFrame) -> DataFrame:
    """Create the initial dimension from a product list, before any snapshot is merged."""
    return product.selectExpr("*", "date(NULL) AS last_seen_dt", "false AS is_active")


def merge_snapshots(dimension: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upsert each product's latest snapshot, overwriting ``TRACKED_COLUMNS`` (SCD Type 1).

    Other columns are preserved. Products missing from the latest snapshot are marked inactive,
    never deleted. An older snapshot never overwrites a newer one, so the merge is idempotent and
    order-independent.
    """
    latest = snapshots.groupBy("prod_key").agg(
        F.max(
            F.struct(F.col("snapshot_dt").alias("last_seen_dt"), *TRACKED_COLUMNS)
        ).alias("latest")
    )
    latest_date = F.greatest(
        dimension.agg(F.max("last_seen_dt")).scalar(),
        snapshots.agg(F.max("snapshot_dt")).scalar(),
    )
    is_newer = "latest.last_seen_dt >= coalesce(last_seen_dt, latest.last_seen_dt)"
    update_columns = [*TRACKED_COLUMNS, "last_seen_dt"]
    updates = {
        name: F.expr(f"if({is_newer}, latest.{name}, {name})")
        for name in update_columns
    }
    return (
        dimension.join(latest, "prod_key", "full")
        .withColumns(updates)
        .withColumn(
            "is_active", F.coalesce(F.col("last_seen_dt") == latest_date, F.lit(False))
        )
        .drop("latest")
    )


def product_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, with one row per product version; ``valid_to`` is exclusive.

    Absence from a snapshot closes a version even if the product later reappears unchanged.
    """
    next_dates = periods(snapshots, "snapshot_dt").selectExpr(
        "snapshot_dt", "next AS next_dt"
    )
    window = Window.partitionBy("prod_key").orderBy("snapshot_dt")
    expected_state = F.lag(
        F.struct(F.col("next_dt").alias("snapshot_dt"), *TRACKED_COLUMNS)
    ).over(window)
    is_new_version = ~F.struct("snapshot_dt", *TRACKED_COLUMNS).eqNullSafe(
        expected_state
    )
    return (
        snapshots.select("prod_key", "snapshot_dt", *TRACKED_COLUMNS)
        .distinct()
        .join(next_dates, "snapshot_dt")
        .withColumn("opens_version", is_new_version)
        .withColumn("version_no", F.count_if("opens_version").over(window).cast("int"))
        .groupBy("prod_key", "version_no", *TRACKED_COLUMNS)
        .agg(
            F.min("snapshot_dt").alias("valid_from"),
            F.max_by("next_dt", "snapshot_dt").alias("valid_to"),
        )
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )
