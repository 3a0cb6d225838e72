"""Rankings and running totals that avoid shuffling an entire group to one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.sources.workspace import materialize

Ordering = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Ordering, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``rank_no``.

    Spark also pushes the limit (up to 1,000 by default) below the shuffle, so each task shuffles
    at most ``count`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= count)


def running_totals(
    df: DataFrame, group: Sequence[str], order: Ordering, values: Mapping[str, Column]
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each non-null value, in groups of any size.

    Rows are evenly range-partitioned. Each partition computes a local cumulative sum, offset by
    the total of the preceding partitions. ``order`` must be a total ordering within a group, and
    an empty ``group`` means the whole table. The partitions are materialized because their
    boundaries are sampled and must not change between the two passes.
    """
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn(
            "_slice_no", F.spark_partition_id()
        ),
        "sorted-slices",
    ).withColumn("_slice", F.struct(*group, "_slice_no"))

    group_window = Window.partitionBy(*[f"_slice.{name}" for name in group])
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_slice")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .select(
            "_slice",
            *[
                F.sum(name).over(preceding_window).alias(f"running_{name}")
                for name in values
            ],
            *[F.sum(name).over(group_window).alias(f"total_{name}") for name in values],
        )
    )
    local_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
        + F.sum(value).over(local_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, "_slice")
        .withColumns(running_sums)
        .drop("_slice", "_slice_no")
    )
