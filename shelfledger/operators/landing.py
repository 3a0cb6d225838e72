"""Detect which daily batches have arrived, using only file names in the landing area listing."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.file_names import DATA_FOLDER, parse_batch_file_name
from shelfledger.functions.values import filled
from shelfledger.schemas import FEEDS


def classify_files(listing: DataFrame) -> DataFrame:
    """Parse the table and batch date of each file under the data folder; null if unrecognised."""
    path = F.col("file_path")
    return (
        listing.filter(path.startswith(f"{DATA_FOLDER}/") & ~path.endswith("/"))
        .withColumn("file_name", F.substring_index(path, "/", -1))
        .withColumns(parse_batch_file_name("file_name"))
    )


def batch_files(listing: DataFrame) -> DataFrame:
    """Return the files that belong to a daily batch."""
    return classify_files(listing).filter(filled("batch_date"))


def deduplicate_batch_files(listing: DataFrame) -> DataFrame:
    """Return one ``file_path`` per batch date and table, keeping the shortest among duplicates."""
    shortest_path = F.expr(
        "min(struct(length(file_path), file_path)).file_path AS file_path"
    )
    return batch_files(listing).groupBy("batch_date", "table_name").agg(shortest_path)


def batch_status(listing: DataFrame, run_date: date | None = None) -> DataFrame:
    """Report file presence, file path and batch completeness per day and required table.

    Covers ``run_date`` if given, otherwise every day from the first batch to the last. A missing
    file never falls back to one from another date.
    """
    if run_date is None:
        date_range = batch_files(listing).selectExpr(
            "sequence(min(batch_date), max(batch_date)) AS days"
        )
        days = date_range.select(F.explode("days").alias("batch_date"))
    else:
        days = listing.sparkSession.sql(
            "SELECT :day AS batch_date", args={"day": run_date}
        )
    return (
        days.select("batch_date", F.explode(F.lit(list(FEEDS))).alias("table_name"))
        .join(deduplicate_batch_files(listing), ["batch_date", "table_name"], "left")
        .selectExpr(
            "batch_date", "table_name", "file_path IS NOT NULL AS present", "file_path"
        )
        .withColumn(
            "batch_complete",
            F.bool_and("present").over(Window.partitionBy("batch_date")),
        )
    )


def complete_batches(listing: DataFrame) -> DataFrame:
    """Return the batch dates for which every required table has a file."""
    table_counts = deduplicate_batch_files(listing).groupBy("batch_date").count()
    return table_counts.filter(F.col("count") == len(FEEDS)).select("batch_date")
