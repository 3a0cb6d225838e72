"""Schema inference and drift detection for landed files, based on their raw lines.

The input has ``line_id``, ``file_name``, ``header_text`` and ``line_text``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.csv_text import (
    WRITER_PATTERNS,
    Patterns,
    common_type,
    header_names,
    narrowest_type_index,
    split_record,
)
from shelfledger.functions.file_names import parse_batch_file_name
from shelfledger.functions.values import filled
from shelfledger.schemas import JOIN_KEY_PAIRS, quoted


def file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's lowercase column ``names``, taken from the header of its first line."""
    return (
        lines.groupBy("file_name", "header_text")
        .agg(F.min("line_id").alias("first_line"))
        .groupBy("file_name")
        .agg(F.min_by("header_text", "first_line").alias("header_text"))
        .select("file_name", header_names("header_text").alias("names"))
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column.

    Uses every well-formed line, without sampling.
    """
    return _infer_column_types(lines).filter(filled("column_no"))


def with_inferred_types(
    df: DataFrame, columns: Sequence[str], patterns: Patterns = WRITER_PATTERNS
) -> DataFrame:
    """Cast the given string ``columns`` to the types that ``infer_schemas`` would infer.

    Triggers one scan of those columns, unless ``columns`` is empty.
    """
    if not columns:
        return df
    type_index_exprs = {
        f"code_{i}": narrowest_type_index(quoted(name), patterns)
        for i, name in enumerate(columns)
    }
    type_index_df = df.select(
        *[expr.alias(alias) for alias, expr in type_index_exprs.items()]
    )
    inferred_types = zip(
        columns,
        type_index_df.agg(*map(common_type, type_index_exprs)).first(),
        strict=True,
    )
    return df.withColumns(
        {name: F.col(quoted(name)).cast(sql_type) for name, sql_type in inferred_types}
    )


def join_key_types(lines: DataFrame) -> DataFrame:
    """Compare the inferred types of ``JOIN_KEY_PAIRS`` in each batch with an inventory file."""
    key_cols = sorted({name for pair in JOIN_KEY_PAIRS for name in pair})
    type_exprs = {
        name: f"""min_by(data_type, column_no)
                  FILTER (WHERE concat(table_name, '.', column_name) = '{name}')"""
        for name in key_cols
    }
    comparisons = [
        F.expr(
            f"""struct('{other_key}' AS other_column, '{inventory_key.partition(".")[2]}' AS inventory_column,
                       {type_exprs[inventory_key]} AS inventory_type, {type_exprs[other_key]} AS other_type)"""
        )
        for inventory_key, other_key in JOIN_KEY_PAIRS
    ]
    return (
        _infer_column_types(lines)
        .withColumns(parse_batch_file_name("file_name"))
        .groupBy("batch_date")
        .agg(
            F.array(*comparisons).alias("comparisons"),
            F.expr("bool_or(table_name = 'inventory') AS has_inventory"),
        )
        .filter("has_inventory")
        .select("batch_date", F.inline("comparisons"))
        .selectExpr("*", "coalesce(inventory_type = other_type, false) AS types_agree")
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Return the columns that were added, removed or moved since each table's previous file."""
    batch_window = Window.partitionBy("table_name").orderBy("batch_date")
    return (
        file_headers(lines)
        .withColumns(
            {
                **parse_batch_file_name("file_name"),
                "names": F.expr("coalesce(names, array())"),
            }
        )
        .filter(filled("batch_date"))
        .withColumn("old_names", F.lag("names").over(batch_window))
        .withColumn("column_name", F.explode(F.array_union("old_names", "names")))
        .selectExpr(
            "*",
            "int(nullif(array_position(old_names, column_name), 0)) AS old_no",
            "int(nullif(array_position(names, column_name), 0)) AS new_no",
        )
        .filter("old_no IS DISTINCT FROM new_no")
        .selectExpr(
            "table_name",
            "batch_date",
            "column_name",
            """CASE WHEN old_no IS NULL THEN 'added' WHEN new_no IS NULL THEN 'removed'
               ELSE 'moved' END AS change_type""",
            "old_no",
            "new_no",
        )
    )


def _infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer types as in ``infer_schemas``, plus a null-column row per file with a malformed header.

    Types are aggregated per field count before being joined on the header's field count, so the
    raw lines are never joined or shuffled.
    """
    inferred_types = (
        lines.filter("line_text <> ''")
        .select("file_name", split_record("line_text").alias("fields"))
        .selectExpr("file_name", "array_size(fields) AS width", "fields")
        .selectExpr(
            "file_name", "width", "posexplode_outer(fields) AS (position, field)"
        )
        .withColumn("type_index", narrowest_type_index("field"))
        .groupBy("file_name", "width", "position")
        .agg(common_type("type_index").alias("data_type"))
    )
    header_columns = file_headers(lines).selectExpr(
        "file_name",
        "array_size(names) AS width",
        "posexplode_outer(names) AS (position, column_name)",
    )
    return header_columns.join(
        inferred_types, ["file_name", "width", "position"], "left"
    ).selectExpr(
        "file_name",
        "position + 1 AS column_no",
        "column_name",
        "coalesce(data_type, 'string') AS data_type",
    )
