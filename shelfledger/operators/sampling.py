"""Stratified sampling of product-store pairs that keeps sales and inventory consistent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.values import filled
from shelfledger.operators.ledger import union_feeds
from shelfledger.operators.ranking import running_totals
from shelfledger.schemas import PRODUCT_STORE_KEY


def sample_pairs(
    sales: DataFrame, inventory: DataFrame, seed: int, one_in_n: int = 10
) -> DataFrame:
    """Return all pairs, flagging ``1 / one_in_n`` of them per store (rounded up) as ``sampled``.

    Pairs are selected in seeded hash order, so the sample is deterministic regardless of row
    order, partitioning or task retries.
    """
    pairs = (
        union_feeds(sales, inventory)
        .filter(filled(*PRODUCT_STORE_KEY))
        .groupBy(PRODUCT_STORE_KEY)
        .agg(
            F.expr("count_if(NOT is_count) AS sales_rows"),
            F.expr("count_if(is_count) AS inventory_rows"),
        )
    )
    ranked = running_totals(
        pairs.withColumn("lot", F.xxhash64(F.lit(seed), *PRODUCT_STORE_KEY)),
        group=["store_key"],
        order=["lot", "prod_key"],
        values={"pairs": F.lit(1)},
    )
    return ranked.selectExpr(
        *pairs.columns, f"(running_pairs - 1) * {one_in_n} < total_pairs AS sampled"
    )


def filter_to_sample(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter ``df`` to the sampled product-store pairs."""
    return df.join(pairs.filter("sampled"), PRODUCT_STORE_KEY, "left_semi").select(
        df.columns
    )
