"""Materialize intermediate results to survive executor loss, and run Spark jobs concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfledger.schemas import to_ddl
from shelfledger.sources import filesystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfledger-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    scratch_dir = filesystem.join(get_shared_root(spark), f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = filesystem.resolve(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``<output_dir>/<name>``, using a new scratch directory if ``output_dir`` is unset."""
    return filesystem.join(output_dir or create_scratch_dir(spark, "output"), name)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a shared scratch table and return a DataFrame that reads it.

    This truncates lineage, freezes partitioning-dependent values, and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    path = filesystem.join(scratch_dir, "rows")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = scratch_dir
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete the files of a ``materialize`` result no longer in use. No-op for other DataFrames."""
    if scratch_dir := _materialized_paths.pop(df, None):
        fs, hadoop_path = filesystem.resolve(df.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame with known size statistics from metadata, such as a directory listing."""
    column_data = {
        name: [row[index] for row in rows] for index, name in enumerate(columns)
    }
    return spark.createDataFrame(pa.table(column_data), to_ddl(columns))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for each item concurrently, so small tables do not underutilize the cluster.

    Waits for all jobs before raising the first failure, so no writes continue in the background.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
