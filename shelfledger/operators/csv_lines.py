"""Parse and validate raw CSV lines, each against its own header.

The input has ``file_name``, ``header_text`` and ``line_text``. Parsing requires no shuffle, so a
single large file is processed in parallel with one task per input split.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.functions.csv_text import split_record, parse_value
from shelfledger.functions.file_names import parse_batch_file_name
from shelfledger.functions.values import filled, money_sum
from shelfledger.operators.calendar import periods
from shelfledger.schemas import FEED_COLUMNS, SALES_DAY_KEY


def filter_feed_lines(lines: DataFrame, table: str) -> DataFrame:
    """Keep lines from the given table's batch files and add their ``batch_date``."""
    return (
        lines.filter(F.col("file_name").startswith(f"{table}_"))
        .withColumn("batch_date", parse_batch_file_name("file_name")["batch_date"])
        .filter(filled("batch_date"))
    )


def parse_lines(
    lines: DataFrame,
    column_types: Mapping[str, str],
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Parse each non-empty line into a typed ``record``, with a rejection reason if it fails.

    ``column_types`` maps lowercase names to SQL types. Header matching ignores case and order and
    uses the first occurrence of a duplicate name. Missing columns and empty fields are null.
    ``reason`` is ``malformed`` for bad quoting or a wrong field count, ``invalid`` for a field that
    cannot be parsed as its type, and null for a valid line. ``bad_column`` is the leftmost invalid
    field.

    If all lines share one ``header``, pass its lowercase names to make column positions constant.
    """
    if header is None:
        header_names = split_record("lower(header_text)")
    else:
        header_names = F.lit(list(header)).cast("array<string>")
    # Name temporary columns by index, because header names may contain any character.
    indices = range(len(column_types))
    position_exprs = {
        f"at_{i}": F.array_position("names", name)
        for i, name in enumerate(column_types)
    }
    text_exprs = [
        f"nullif(get(fields, int(at_{i}) - 1), '') AS text_{i}" for i in indices
    ]
    value_exprs = {
        f"value_{i}": parse_value(f"text_{i}", sql_type)
        for i, sql_type in enumerate(column_types.values())
    }
    invalid_positions = ", ".join(
        f"if(text_{i} IS NOT NULL AND value_{i} IS NULL, at_{i}, NULL)" for i in indices
    )
    parsed_df = (
        lines.filter("line_text <> ''")
        .withColumn("names", header_names)
        .withColumn("fields", split_record("line_text"))
        .withColumns(position_exprs)
        .selectExpr("*", *text_exprs)
        .withColumns(value_exprs)
        .selectExpr(
            "*",
            "(array_size(fields) = array_size(names)) <=> true AS well_formed",
            f"get(names, int(least(NULL, {invalid_positions})) - 1) AS first_invalid",
        )
    )
    # Emit the validation result from a single-row generator to block predicate pushdown. A filter
    # pushed below the projections would split the line again for every field.
    validation_expr = """inline(array(struct(
        CASE WHEN NOT well_formed THEN 'malformed'
             WHEN first_invalid IS NOT NULL THEN 'invalid' END AS reason,
        if(well_formed, first_invalid, NULL) AS bad_column)))"""
    record = F.struct(
        *[F.col(f"value_{i}").alias(name) for i, name in enumerate(column_types)]
    )
    return parsed_df.select(
        *lines.columns, record.alias("record"), F.expr(validation_expr)
    )


def accepted_records(parsed_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Return the typed columns of valid lines, preceded by any ``leading_cols``."""
    return parsed_df.filter("reason IS NULL").select(*leading_cols, "record.*")


def rejected_lines(parsed_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Return rejected lines verbatim, with the context needed to fix and resubmit them."""
    return parsed_df.filter(filled("reason")).select(
        *leading_cols, "file_name", "header_text", "line_text", "reason", "bad_column"
    )


def reject_report(lines: DataFrame) -> DataFrame:
    """Return the rejected lines of all five feeds, with their ``line_id``."""
    reports = []
    for table, column_types in FEED_COLUMNS.items():
        non_string_types = {
            name: sql_type
            for name, sql_type in column_types.items()
            if sql_type != "string"
        }
        reports.append(
            rejected_lines(
                parse_lines(filter_feed_lines(lines, table), non_string_types),
                "line_id",
            )
        )
    return reduce(DataFrame.unionByName, reports)


def sales_snapshot_changes(lines: DataFrame) -> DataFrame:
    """Return the daily totals inserted, deleted or updated between consecutive sales snapshots.

    Each total is emitted for both its own batch and the next, so files are parsed once and null
    keys are matched without a join. A file with no valid lines still counts as a snapshot.
    """
    sales_lines = filter_feed_lines(lines, "sales")
    daily_totals = (
        accepted_records(parse_lines(sales_lines, FEED_COLUMNS["sales"]), "batch_date")
        .groupBy("batch_date", *SALES_DAY_KEY)
        .agg(F.count("*").alias("lines"), money_sum("sales_amt").alias("amount"))
    )
    stacked_totals = daily_totals.join(
        periods(sales_lines, "batch_date"), "batch_date"
    ).selectExpr(
        *SALES_DAY_KEY,
        "lines",
        "amount",
        "stack(2, if(period_no > 1, batch_date, NULL), true, next, false) AS (batch_date, is_new)",
    )
    return (
        stacked_totals.filter(filled("batch_date"))
        .groupBy("batch_date", *SALES_DAY_KEY)
        .agg(
            F.expr(
                """CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert'
                   ELSE 'delete' END AS change_type"""
            ),
            F.expr("max(lines) FILTER (WHERE NOT is_new) AS old_lines"),
            F.expr("max(lines) FILTER (WHERE is_new) AS new_lines"),
            F.expr("max(amount) FILTER (WHERE NOT is_new) AS old_amt"),
            F.expr("max(amount) FILTER (WHERE is_new) AS new_amt"),
        )
        .filter("NOT (old_lines <=> new_lines AND old_amt <=> new_amt)")
    )
