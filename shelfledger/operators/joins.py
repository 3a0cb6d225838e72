"""Join helpers that handle skewed keys.

Operators never force a broadcast of their inputs. Spark broadcasts a side whose measured size is
below its threshold and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.values import filled
from shelfledger.schemas import quoted


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that was aggregated by the same ``keys``.

    Adaptive execution splits a skewed key only if both sides of the join read directly from a
    shuffle. The lookup is already partitioned by its keys, so a plain join would send every row of
    a skewed key to one task. Adding the key hash as a join key forces a shuffle of the lookup and
    gives the sort-merge join a nearly unique sort prefix.
    """
    dtypes = dict(lookup.dtypes)
    key_hash = F.xxhash64(
        *[F.expr(f"try_cast({quoted(key)} AS {dtypes[key]})") for key in keys]
    )
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def with_attributes(
    df: DataFrame, dimension: DataFrame, key: str, *columns: str
) -> DataFrame:
    """Left join a dimension's ``columns`` to ``df``; they are null for unmatched keys."""
    return df.join(dimension.select(key, *columns), key, "left")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose ``keys`` are in ``other``. Matching is null-safe and NaN equals NaN."""
    return _filter_by_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose ``keys`` are not in ``other``. Matching is null-safe and NaN equals NaN."""
    return _filter_by_keys(df, other, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {quoted(key): f"_other_{index}" for index, key in enumerate(keys)}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(other.select(*aliases).toDF(*aliases.values()), join_condition, how)


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, version_date_col: str
) -> DataFrame:
    """Left join each row to the latest version of its key on or before its date.

    Versions with the same key and date must be exact duplicates; they never cause fan-out. The
    match is resolved once per distinct key and date, so a window holds at most two rows per day.
    """
    version = F.struct(*[name for name in versions.columns if name != key]).alias(
        "_version"
    )
    valid_versions = versions.filter(filled(key, version_date_col)).distinct()
    timeline = valid_versions.select(
        key, F.col(version_date_col).alias(date_col), version
    ).unionByName(df.select(key, date_col).distinct(), allowMissingColumns=True)
    as_of_window = Window.partitionBy(key).orderBy(date_col)
    resolved = (
        timeline.withColumn(
            "_latest", F.last("_version", ignorenulls=True).over(as_of_window)
        )
        .filter("_version IS NULL")
        .select(key, date_col, "_latest.*")
    )
    return df.join(resolved, [key, date_col], "left")


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out step, such as an explode before a join.

    Spark plans by input size, so it would process a small table's large output in one task and
    might broadcast it. Repartitioning spreads the work, and the hint forces a sort-merge join.
    """
    return df.repartition(shuffle_partition_count(df), *keys).hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Count ``df`` and mark it for broadcast if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df
