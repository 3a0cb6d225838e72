"""Read and write plain Parquet tables, for results that can be rebuilt from their source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfledger.schemas import to_ddl, quoted
from shelfledger.sources import filesystem
from shelfledger.sources.workspace import run_concurrently

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table."""
    spark = df.sparkSession
    if partition_by is None:
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    # Rebalance to write one file per small partition and split large partitions across tasks.
    writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    if not filesystem.has_partitions(spark, path):
        # No rows were written, so write an empty file to preserve the schema.
        empty_df = create_empty_df(spark, dict(df.dtypes)).drop(partition_by)
        empty_df.write.parquet(
            filesystem.join(path, f"{partition_by}={NULL_PARTITION}")
        )
    return read_or_empty(spark, path, dict(df.dtypes))


def write_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Overwrite multiple tables concurrently, each at ``<root>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        lambda name: write_table(tables[name], filesystem.join(root, name)),
        tables,
    )


def read_or_empty(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of a table, or return an empty DataFrame if it does not exist."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, columns)
    return (
        spark.read.schema(to_ddl(columns)).parquet(path).select(*map(quoted, columns))
    )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    exprs = [
        f"CAST(NULL AS {sql_type}) AS {quoted(name)}"
        for name, sql_type in columns.items()
    ]
    return spark.range(1).selectExpr(*exprs).limit(0)
