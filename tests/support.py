"""Helpers for building small test tables and comparing Spark results with DuckDB."""

import os
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfledger.schemas import MONEY_TYPE, TABLE_COLUMNS
from shelfledger.session import create_spark_session

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
}


def create_local_session(warehouse_dir: Path) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.warehouse.dir": str(warehouse_dir),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.retainedExecutions": "20",
        # The tables are tiny, so reusing a small heap is faster than letting it grow.
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -XX:MetaspaceSize=400m",
    }
    return create_spark_session("shelfledger-tests", settings)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a source table from dicts. Dates and money may be strings; omitted columns are null."""
    rows = list(rows)
    converters = {
        "date": lambda value: day(str(value)),
        MONEY_TYPE: lambda value: Decimal(str(value)),
    }
    columns = {}
    for column, sql_type in TABLE_COLUMNS[name].items():
        values = [row.get(column) for row in rows]
        if sql_type in converters:
            values = [
                None if value is None else converters[sql_type](value)
                for value in values
            ]
        columns[column] = pa.array(values, ARROW_TYPES[sql_type])
    return pa.table(columns)


def table(
    spark: SparkSession, name: str, columns: str, *rows: tuple, **constants
) -> DataFrame:
    """Build a source DataFrame from tuples of the space-separated ``columns``, plus ``constants``."""
    records = [
        {**constants, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]
    schema = ", ".join(
        f"{column} {sql_type}" for column, sql_type in TABLE_COLUMNS[name].items()
    )
    return spark.createDataFrame(make_arrow_table(name, records), schema)


def write_source_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all source tables to ``data_dir``. Any not in ``tables`` are written empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    assert_same_table(
        df.toArrow(), connect_duckdb(data_dir).sql(query).to_arrow_table()
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use a tolerance."""
    actual = _sort_arrow_table(actual)
    expected = _sort_arrow_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            mismatch = next(
                pair for pair in row_pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: found {mismatch[0]}, expected {mismatch[1]}"
            )


def _sort_arrow_table(rows: pa.Table) -> pa.Table:
    float_columns = [
        field.name for field in rows.schema if pa.types.is_floating(field.type)
    ]
    exact_keys = [
        f'"{name}"' for name in rows.schema.names if name not in float_columns
    ]
    rounded_keys = [f'round("{name}", 6)' for name in float_columns]
    return (
        duckdb.connect()
        .from_arrow(rows)
        .order(", ".join(exact_keys + rounded_keys))
        .to_arrow_table()
    )


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def write_landing_file(landing_root: str, relative_path: str, text: str) -> str:
    """Write ``text`` to a file under the landing area's data directory."""
    path = Path(landing_root) / "data" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def count_rows_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run ``job`` and return the number of rows that its tasks read from files."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return int(str(context.dagScheduler().nextStageId()))

    first_stage_id = get_next_stage_id()
    job()
    context.listenerBus().waitUntilEmpty()
    stages = map(
        context.statusStore().lastStageAttempt,
        range(first_stage_id, get_next_stage_id()),
    )
    return sum(stage.inputRecords() for stage in stages)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()
