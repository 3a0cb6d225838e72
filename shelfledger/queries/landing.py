"""Queries that stage, discover and validate files in the landing area."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.functions.csv_text import INFERRED_TYPES
from shelfledger.functions.file_names import batch_file_name
from shelfledger.operators import csv_lines, csv_schemas, landing
from shelfledger.operators.profiling import control_totals, union_reports
from shelfledger.queries.common_sql import (
    LANDED_FILES_CTE,
    SPLIT_LINES_CTE,
    valid_lines_sql,
    cast_field_sql,
)
from shelfledger.schemas import (
    FEED_COLUMNS,
    FEEDS,
    JOIN_KEY_PAIRS,
    TABLE_COLUMNS,
    FEED_TO_TABLE,
)
from shelfledger.sources.csv_files import load_tables
from shelfledger.sources.landing_area import LandingArea
from shelfledger.sources.parquet_tables import write_table
from shelfledger.sources.tables import RetailTables
from shelfledger.sources.workspace import resolve_output_path

DEFAULT_RUN_DATE = date(2025, 3, 1)


def stage_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Stage the five feeds as one day's CSV batch; return its manifest with control totals."""
    landing_area = LandingArea(spark, resolve_output_path(spark, output, "landing"))
    staged_tables = load_tables(
        spark, landing_area.stage(RetailTables(spark, data_dir).feeds(), run_date)
    )
    reports = {
        feed: control_totals(df).select(
            F.lit(run_date).alias("batch_date"),
            F.lit(batch_file_name(feed, run_date)).alias("file_name"),
            "*",
        )
        for feed, df in staged_tables.items()
    }
    return union_reports("table_name", reports)


def _control_totals_sql(feed: str) -> str:
    columns = TABLE_COLUMNS[FEED_TO_TABLE[feed]]
    null_count_exprs = [
        f"count(*) - count({name})" for name in columns if columns[name] != "string"
    ]
    char_count_exprs = [
        f"coalesce(sum(length({name})), 0)"
        for name in columns
        if columns[name] == "string"
    ]
    return f"""
      SELECT '{feed}' AS table_name, DATE '{DEFAULT_RUN_DATE}' AS batch_date,
             '{feed}_{DEFAULT_RUN_DATE}.csv' AS file_name, count(*) AS row_count,
             {" + ".join(null_count_exprs)} AS null_values, ({" + ".join(char_count_exprs) or 0})::BIGINT AS text_chars
      FROM {FEED_TO_TABLE[feed]}"""


STAGE_DAILY_SNAPSHOT_SQL = " UNION ALL ".join(map(_control_totals_sql, FEEDS))


def discover_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landed files with their table and batch date; both are null for unrecognised files."""
    files = landing.classify_files(RetailTables(spark, data_dir).landing_files)
    return files.select(
        "file_path", "file_name", "table_name", "batch_date", "size_bytes"
    )


DISCOVER_LANDING_FILES_SQL = f"""
WITH {LANDED_FILES_CTE}
SELECT file_path, file_name, table_name, batch_date, size_bytes FROM landed_files
"""


def batch_completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the five required files landed each day and whether the batch is complete."""
    return landing.batch_status(RetailTables(spark, data_dir).landing_files)


BATCH_COMPLETENESS_GATE_SQL = f"""
WITH {LANDED_FILES_CTE},
days AS (
  SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS day
  FROM landed_files
),
required AS (SELECT day AS batch_date, unnest({list(FEEDS)}) AS table_name FROM days)
SELECT batch_date, table_name, count(file_path) > 0 AS present,
       first(file_path ORDER BY length(file_path), file_path) AS file_path,
       bool_and(count(file_path) > 0) OVER (PARTITION BY batch_date) AS batch_complete
FROM required LEFT JOIN landed_files USING (batch_date, table_name) GROUP BY 1, 2
"""


def csv_reject_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each CSV line against its header and column types, and quarantine invalid lines."""
    rejected_df = csv_lines.reject_report(RetailTables(spark, data_dir).landing_lines)
    stored_df = write_table(
        rejected_df, resolve_output_path(spark, output, "rejected_lines")
    )
    return stored_df.select("line_id", "file_name", "reason", "bad_column")


_INVALID_FIELDS = " UNION ALL ".join(
    f"""SELECT line_id, '{name}' AS name, list_position(names, '{name}') AS place FROM split_lines
        WHERE table_name = '{feed}' AND fields[place] <> ''
          AND {cast_field_sql("fields[place]", sql_type)} IS NULL"""
    for feed, columns in FEED_COLUMNS.items()
    for name, sql_type in columns.items()
)

CSV_REJECT_REPORT_SQL = f"""
WITH {SPLIT_LINES_CTE},
invalid AS (SELECT line_id, arg_min(name, place) AS name FROM ({_INVALID_FIELDS}) GROUP BY 1)
SELECT line_id, file_name, if(len(fields) = len(names), 'invalid', 'malformed') AS reason,
       if(reason = 'invalid', name, NULL) AS bad_column
FROM split_lines LEFT JOIN invalid USING (line_id)
WHERE table_name IS NOT NULL AND line_text <> '' AND (reason = 'malformed' OR name IS NOT NULL)
"""


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file from all of its values."""
    return csv_schemas.infer_schemas(RetailTables(spark, data_dir).landing_lines)


_HEADER_COLUMNS_CTES = f"""{SPLIT_LINES_CTE},
headers AS (
  SELECT DISTINCT ON (file_name) file_name, table_name, batch_date, names
  FROM split_lines ORDER BY line_id
),
header_columns AS (
  SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
  FROM headers
)"""

_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({cast_field_sql('field', sql_type)}) = count(field) THEN '{sql_type}'"
    for sql_type in INFERRED_TYPES
)

_COLUMN_TYPES_CTES = f"""{_HEADER_COLUMNS_CTES},
column_fields AS (
  SELECT h.* EXCLUDE (names), nullif(l.fields[column_no], '') AS field
  FROM header_columns h
  LEFT JOIN split_lines l ON l.file_name = h.file_name AND len(l.fields) = len(h.names)
),
column_types AS (
  SELECT file_name, table_name, batch_date, column_no, column_name,
         CASE WHEN count(field) = 0 THEN 'string' {_TYPE_INFERENCE_CASES} END AS data_type
  FROM column_fields GROUP BY ALL
)"""

INFER_CSV_SCHEMAS_SQL = f"""
WITH {_COLUMN_TYPES_CTES} SELECT file_name, column_no, column_name, data_type FROM column_types
"""


def join_key_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the inferred join key types match across the tables of each batch."""
    return csv_schemas.join_key_types(RetailTables(spark, data_dir).landing_lines)


JOIN_KEY_TYPE_REPORT_SQL = f"""
WITH {_COLUMN_TYPES_CTES},
types AS (
  SELECT batch_date, table_name || '.' || column_name AS name, arg_min(data_type, column_no) AS type
  FROM column_types GROUP BY ALL
),
links AS (
  SELECT batch_date, unnest({[list(key_pair) for key_pair in JOIN_KEY_PAIRS]}) AS link
  FROM headers WHERE table_name = 'inventory'
)
SELECT l.batch_date, link[2] AS other_column, split_part(link[1], '.', 2) AS inventory_column,
       own.type AS inventory_type, other.type AS other_type,
       coalesce(own.type = other.type, false) AS types_agree
FROM links l
LEFT JOIN types own ON own.batch_date = l.batch_date AND own.name = link[1]
LEFT JOIN types other ON other.batch_date = l.batch_date AND other.name = link[2]
"""


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed or moved between a table's consecutive snapshots."""
    return csv_schemas.schema_drift(RetailTables(spark, data_dir).landing_lines)


CSV_SCHEMA_DRIFT_SQL = f"""
WITH {_HEADER_COLUMNS_CTES},
compared AS (
  SELECT new.table_name, new.batch_date, old.names AS old_names, new.names AS new_names,
         unnest(list_distinct(list_concat(old.names, new.names))) AS column_name
  FROM headers new
  ASOF JOIN headers old ON old.table_name = new.table_name AND new.batch_date > old.batch_date
),
placed AS (
  SELECT *, list_position(old_names, column_name) AS old_no,
         list_position(new_names, column_name) AS new_no
  FROM compared
)
SELECT table_name, batch_date, column_name,
       if(old_no IS NULL, 'added', if(new_no IS NULL, 'removed', 'moved')) AS change_type,
       old_no, new_no
FROM placed WHERE old_no IS DISTINCT FROM new_no
"""


def sales_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of daily totals by diffing consecutive full sales snapshots."""
    return csv_lines.sales_snapshot_changes(RetailTables(spark, data_dir).landing_lines)


SALES_SNAPSHOT_CHANGES_SQL = f"""
WITH {SPLIT_LINES_CTE},
totals AS (
  SELECT batch_date AS file_date, trans_dt, prod_key, store_key,
         count(*) AS n, coalesce(sum(sales_amt), 0) AS amt
  FROM ({valid_lines_sql("sales")}) GROUP BY ALL
),
files AS (
  SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS earlier
  FROM split_lines WHERE table_name = 'sales' GROUP BY 1 QUALIFY earlier IS NOT NULL
),
old AS (FROM files JOIN totals ON file_date = earlier),
new AS (FROM files JOIN totals ON file_date = batch_date)
SELECT coalesce(new.batch_date, old.batch_date) AS batch_date,
       coalesce(new.trans_dt, old.trans_dt) AS trans_dt,
       coalesce(new.prod_key, old.prod_key) AS prod_key,
       coalesce(new.store_key, old.store_key) AS store_key,
       if(old.n IS NULL, 'insert', if(new.n IS NULL, 'delete', 'update')) AS change_type,
       old.n AS old_lines, new.n AS new_lines, old.amt AS old_amt, new.amt AS new_amt
FROM old FULL JOIN new ON old.batch_date = new.batch_date
  AND old.trans_dt IS NOT DISTINCT FROM new.trans_dt
  AND old.prod_key IS NOT DISTINCT FROM new.prod_key
  AND old.store_key IS NOT DISTINCT FROM new.store_key
WHERE old.n IS DISTINCT FROM new.n OR old.amt IS DISTINCT FROM new.amt
"""
