"""Combine all landed batches into one typed table per feed, with schema evolution."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shelfledger.functions.csv_text import VALUE_PATTERNS
from shelfledger.functions.file_names import parse_batch_file_name
from shelfledger.operators.csv_lines import accepted_records
from shelfledger.operators.csv_schemas import with_inferred_types
from shelfledger.schemas import FEED_COLUMNS, FEEDS, quoted
from shelfledger.sources.catalog import Warehouse
from shelfledger.sources.csv_files import get_column_names, find_layouts, read_validated
from shelfledger.sources.landing_area import LandingArea
from shelfledger.sources.parquet_tables import create_empty_df
from shelfledger.sources.workspace import run_concurrently, create_small_df

# The underscore prefix avoids a collision with a source column named ``batch_date``.
BATCH_DATE = "_batch_date"
BATCHES_TABLE = "landed_batches"

_BATCH_COLUMNS = {"table_name": "string", BATCH_DATE: "date"}
_REPORT_COLUMNS = {
    "table_name": "string",
    "batch_date": "date",
    "column_name": "string",
    "data_type": "string",
    "declared": "boolean",
    "row_count": "bigint",
    "filled_rows": "bigint",
    "value_sum": "double",
}


def publish_feeds(landing: LandingArea, warehouse: Warehouse) -> None:
    """Publish the valid records of all batches with their ``_batch_date``, plus the batches table.

    Each table has the union of its files' columns. Declared columns keep their type; the rest are
    inferred as the narrowest type that fits all batches. A new batch can widen that type, so the
    tables are fully overwritten, which also makes publishing idempotent.
    """
    spark = landing.spark
    snapshots = run_concurrently(spark, landing.snapshots, FEEDS)

    def read_typed_feed(feed: str) -> DataFrame | None:
        layouts = find_layouts(spark, snapshots[feed].values())
        declared = FEED_COLUMNS[feed]
        columns = {
            name: declared.get(name, "string") for name in get_column_names(layouts)
        }
        if not columns:
            return None
        parsed = read_validated(spark, layouts, columns)
        accepted = accepted_records(
            parsed.withColumn(BATCH_DATE, parse_batch_file_name()["batch_date"]),
            BATCH_DATE,
        )
        undeclared = [name for name in columns if name not in declared]
        return with_inferred_types(accepted, undeclared, VALUE_PATTERNS)

    tables = run_concurrently(spark, read_typed_feed, FEEDS)
    batches = [
        (feed, day)
        for feed, feed_snapshots in snapshots.items()
        for day in feed_snapshots
    ]
    tables[BATCHES_TABLE] = create_small_df(spark, batches, _BATCH_COLUMNS)
    warehouse.publish({name: df for name, df in tables.items() if df is not None})


def feed_columns_report(warehouse: Warehouse) -> DataFrame:
    """Report each column's type, row count, non-null count and sum for every published batch."""
    reports = [
        _columns_report(warehouse, feed) for feed in FEEDS if warehouse.has_table(feed)
    ]
    return reduce(
        DataFrame.unionByName,
        reports,
        create_empty_df(warehouse.spark, _REPORT_COLUMNS),
    )


def _columns_report(warehouse: Warehouse, feed: str) -> DataFrame:
    df = warehouse.table(feed)
    column_stats = []
    for field in df.drop(BATCH_DATE).schema:
        value = F.col(f"record.{quoted(field.name)}")
        numeric_value = (
            value if isinstance(field.dataType, NumericType) else F.lit(None)
        )
        column_stats.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.name in FEED_COLUMNS[feed]).alias("declared"),
                F.count("record").alias("row_count"),
                F.count(value).alias("filled_rows"),
                F.sum(numeric_value.cast("double")).alias("value_sum"),
            )
        )
    # Union with the batches table so that batches with no valid records are still reported.
    batches = (
        warehouse.table(BATCHES_TABLE)
        .filter(F.col("table_name") == feed)
        .select(BATCH_DATE)
    )
    return (
        df.select(BATCH_DATE, F.struct("*").alias("record"))
        .unionByName(batches, allowMissingColumns=True)
        .groupBy(F.col(BATCH_DATE).alias("batch_date"))
        .agg(F.array(*column_stats).alias("figures"))
        .select(F.lit(feed).alias("table_name"), "batch_date", F.inline("figures"))
    )
