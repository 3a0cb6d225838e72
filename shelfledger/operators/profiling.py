"""Data profiling for any table. Each profile runs in a single pass and returns a DataFrame.

Duplicate key checks scan the keys one extra time to size their partitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.functions.values import is_missing, safe_divide
from shelfledger.operators.grouping import summarize_by
from shelfledger.schemas import quoted
from shelfledger.sources.workspace import create_small_df


def union_reports(label_col: str, reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports with the same schema, prepending each report's name as ``label_col``."""
    labelled = [
        report.select(F.lit(name).alias(label_col), "*")
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def preview(df: DataFrame, order_by: Sequence[str], limit: int = 100) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, nulls last, with a 1-based ``row_no``.

    Each task keeps only its own top rows, which avoids a global sort.
    """
    sort_columns = [F.asc_nulls_last(name) for name in order_by]
    top_rows = df.orderBy(*sort_columns).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_columns)).alias("row_no"), "*"
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return a single row with the number of missing values in each column."""
    return df.agg(
        *[F.count_if(is_missing(field)).alias(field.name) for field in df.schema]
    )


def missing_rates(df: DataFrame) -> DataFrame:
    """Return one row per column with the total row count, missing count and missing rate."""
    counts = F.map_from_arrays(
        F.lit(df.columns),
        F.array(*[F.count_if(is_missing(field)) for field in df.schema]),
    )
    return (
        df.agg(F.count("*").alias("row_count"), counts.alias("counts"))
        .selectExpr("row_count", "explode(counts) AS (column_name, missing_count)")
        .select(
            "column_name",
            "row_count",
            "missing_count",
            safe_divide("missing_count", "row_count").alias("missing_rate"),
        )
    )


def cells(df: DataFrame) -> DataFrame:
    """Unpivot to one string value per row, keyed by the first column, to compare table copies.

    Empty strings become null because CSV does not distinguish the two.
    """
    key, *value_columns = map(quoted, df.columns)
    string_exprs = [f"nullif(string({name}), '') AS {name}" for name in value_columns]
    wide = df.selectExpr(f"string({key}) AS row_key", *string_exprs)
    return wide.unpivot("row_key", value_columns, "column_name", "cell_value")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, data type and non-null count."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(sql_type).alias("data_type"),
            F.count(quoted(name)).alias("filled_rows"),
        )
        for position, (name, sql_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def control_totals(df: DataFrame) -> DataFrame:
    """Return one row of reconciliation totals: rows, non-string nulls and string characters."""
    string_columns = [
        quoted(name) for name, sql_type in df.dtypes if sql_type == "string"
    ]
    other_columns = [
        quoted(name) for name, sql_type in df.dtypes if sql_type != "string"
    ]
    null_count = " + ".join(
        ["0L", *[f"count_if({name} IS NULL)" for name in other_columns]]
    )
    char_count = " + ".join(
        ["0L", *[f"coalesce(sum(length({name})), 0)" for name in string_columns]]
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"{null_count} AS null_values",
        f"{char_count} AS text_chars",
    )


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns``, including null, with their ``row_count``."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def value_domain(df: DataFrame, column: str) -> DataFrame:
    """List a low-cardinality column's values as strings, numbered in native order, null first."""
    return value_counts(df, column).select(
        F.row_number().over(Window.orderBy(column)).alias("sort_no"),
        F.col(column).cast("string").alias("domain_value"),
        "row_count",
    )


def check_domain(df: DataFrame, column: str, allowed: Iterable) -> DataFrame:
    """Flag whether each distinct value of a column is ``allowed``. Null is never allowed."""
    is_allowed = F.coalesce(F.col(column).isin(*allowed), F.lit(False))
    return value_counts(df, column).withColumn("allowed", is_allowed)


def code_labels(
    df: DataFrame, code_col: str, label_col: str, codes: Iterable | None = None
) -> DataFrame:
    """Count rows per code and label, optionally filtered to ``codes``."""
    if codes is not None:
        df = df.filter(F.col(code_col).isin(*codes))
    return value_counts(df, code_col, label_col)


def date_range(df: DataFrame, date_col: str) -> DataFrame:
    """Return a single row with the min and max date, the row count and the null date count."""
    return df.selectExpr(
        f"min({quoted(date_col)}) AS first_dt",
        f"max({quoted(date_col)}) AS last_dt",
        "count(*) AS row_count",
        f"count_if({quoted(date_col)} IS NULL) AS undated_rows",
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``unique_entries``."""
    row_count = F.count("*").alias("unique_entries")
    key_counts = summarize_by(
        df, keys, lambda subset: subset.groupBy(*keys).agg(row_count)
    )
    return key_counts.filter("unique_entries > 1")


def conflicting_keys(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``duplicate_keys`` with a ``distinct_values`` count of one column, including null."""
    aggregates = [
        F.sum("row_count").alias("unique_entries"),
        F.count("*").alias("distinct_values"),
    ]
    key_counts = summarize_by(
        df,
        keys,
        lambda subset: value_counts(subset, *keys, value_col)
        .groupBy(*keys)
        .agg(*aggregates),
    )
    return key_counts.filter("unique_entries > 1")


def key_types(
    tables: Mapping[str, DataFrame], key_pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Compare the data types of each pair of ``table.column`` join keys. Reads schemas only."""
    dtypes = {
        f"{table}.{name.lower()}": sql_type
        for table, df in tables.items()
        for name, sql_type in df.dtypes
    }
    report = create_small_df(
        next(iter(tables.values())).sparkSession,
        [
            (left, right, dtypes.get(left), dtypes.get(right))
            for left, right in key_pairs
        ],
        dict.fromkeys(
            ["left_column", "right_column", "left_type", "right_type"], "string"
        ),
    )
    return report.selectExpr(
        "*", "coalesce(left_type = right_type, false) AS types_agree"
    )
