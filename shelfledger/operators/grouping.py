"""High-cardinality aggregations with bounded partition sizes.

Spark sizes partitions by compressed bytes, but narrow rows use many times that in a hash table.
This module derives the partition count from the row count instead.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
SAMPLED_ROWS_PER_TASK = 100


def summarize_by(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``agg_fn(rows)`` for an aggregation whose grouping columns include ``keys``.

    Large inputs are repartitioned by ``keys`` to about ``ROWS_PER_TASK`` rows per partition, and
    downstream steps on those keys reuse the partitioning. Hot keys, which would fill a partition
    on their own, are aggregated before repartitioning. Keys are sampled eagerly; the sample
    affects only the partitioning, not the result.
    """
    if rows.isStreaming:
        return agg_fn(rows)
    key_hash = F.xxhash64(*keys)
    num_partitions, hot_hashes = _tasks_and_hot_keys(rows, key_hash)
    if num_partitions <= 1:
        return agg_fn(rows)
    num_partitions = max(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    if not hot_hashes:
        return agg_fn(rows.repartition(num_partitions, *keys))
    is_hot = key_hash.isin(hot_hashes)
    non_hot_agg = agg_fn(rows.filter(~is_hot).repartition(num_partitions, *keys))
    return non_hot_agg.unionByName(
        agg_fn(rows.filter(is_hot)).repartition(num_partitions, *keys)
    )


def _tasks_and_hot_keys(rows: DataFrame, key_hash: Column) -> tuple[int, list[int]]:
    """Estimate the partition count and the hot key hashes from a sample.

    A hot key fills at least one partition, so hot keys never outnumber partitions.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK)
    partitions_per_key = F.count("*") / (fraction * ROWS_PER_TASK)
    num_partitions, hot_hashes = (
        rows.sample(fraction=fraction, seed=0)
        .groupBy(key_hash.alias("key_hash"))
        .agg(partitions_per_key.alias("tasks"))
        .selectExpr("sum(tasks)", "collect_list(key_hash) FILTER (WHERE tasks >= 1)")
        .first()
    )
    return ceil(num_partitions or 0), hot_hashes
