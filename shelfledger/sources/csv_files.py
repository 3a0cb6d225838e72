"""Read and write CSV snapshots: a single file or a directory of files, each with a header.

Headers may differ within a snapshot. One Spark job pre-scans the files as plain text and groups
them by layout; each group is then read with its own column names. Callers that can retry may
skip the pre-scan for large feeds by assuming the layout from a single header.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfledger.functions.csv_text import (
    WRITER_PATTERNS,
    header_names,
    parse_value_or_fail,
)
from shelfledger.operators.csv_lines import parse_lines
from shelfledger.operators.csv_schemas import with_inferred_types
from shelfledger.schemas import (
    DIMENSIONS,
    FEED_COLUMNS,
    TABLE_COLUMNS,
    FEED_TO_TABLE,
    to_ddl,
    quoted,
)
from shelfledger.sources import filesystem
from shelfledger.sources.parquet_tables import create_empty_df
from shelfledger.sources.workspace import materialize

# Embedded quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip is not splittable, so keep the part files small.
_COMPRESSED = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 125_000,
}

_FILE_ID = "xxhash64(_metadata.file_path)"

# Spark error conditions for an invalid header or record, and for an invalid value.
_READ_ERRORS = ("FAILED_READ_FILE", "USER_RAISED_EXCEPTION")


@dataclass(frozen=True)
class CsvLayout:
    """A layout shared by files in a ``snapshot``; ``file_ids`` is None if all files share it.

    ``names`` holds the lowercase column names, and is empty if the header has malformed quoting.
    ``has_line_breaks`` is true if a quoted field spans multiple lines.
    ``is_presumed`` is true if only one header was sampled, so the rest must be validated on read.
    """

    snapshot: str
    header_text: str
    names: tuple[str, ...]
    has_line_breaks: bool
    file_ids: tuple[int, ...] | None
    is_presumed: bool = False

    def own_rows(self, df: DataFrame) -> DataFrame:
        """Filter a snapshot scan to this layout's files. Spark prunes the other files."""
        if self.file_ids is None:
            return df
        return df.filter(
            f"{_FILE_ID} IN ({', '.join(f'{file_id}L' for file_id in self.file_ids)})"
        )


def write_csv(rows: DataFrame, path: str, compress: bool = False) -> None:
    """Overwrite the snapshot at ``path``, writing a success marker on completion."""
    writer = rows.write.mode("overwrite").options(**DIALECT, emptyValue="")
    if compress:
        writer = writer.options(**_COMPRESSED)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).csv(path)


def find_layouts(
    spark: SparkSession, snapshots: Iterable[str], presumed: Collection[str] = ()
) -> list[CsvLayout]:
    """Group each snapshot's non-empty files by layout. Only one row per file is shuffled.

    For snapshots in ``presumed``, only the first line is read.
    """
    snapshots = list(dict.fromkeys(snapshots))
    if not snapshots:
        return []
    scans = []
    for index, path in enumerate(snapshots):
        lines_df = _text(spark, path).selectExpr(
            f"{index} AS snapshot_no",
            f"{_FILE_ID} AS file_id",
            "value",
            "if(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place",
            """contains(value, '"') AND regexp_count(value, '"') % 2 = 1 AS ends_in_quotes""",
        )
        scans.append(lines_df.coalesce(1).limit(1) if path in presumed else lines_df)
    # collect_set makes Spark use hash-based aggregation; otherwise it would sort the lines.
    files_df = (
        reduce(DataFrame.union, scans)
        .filter("place IS NOT NULL OR ends_in_quotes")
        .groupBy("snapshot_no", "file_id")
        .agg(
            F.min_by("value", "place").alias("header_text"),
            F.array_max(F.collect_set("ends_in_quotes")).alias("has_line_breaks"),
        )
    )
    groups_df = (
        files_df.groupBy("snapshot_no", "header_text", "has_line_breaks")
        .agg(F.collect_list("file_id").alias("file_ids"))
        .withColumn("names", header_names("header_text"))
    )
    groups_by_snapshot = defaultdict(list)
    for group in sorted(groups_df.collect()):
        groups_by_snapshot[snapshots[group.snapshot_no]].append(group)
    return [
        CsvLayout(
            snapshot,
            group.header_text,
            tuple(group.names or ()),
            group.has_line_breaks,
            tuple(group.file_ids) if len(snapshot_groups) > 1 else None,
            snapshot in presumed,
        )
        for snapshot, snapshot_groups in groups_by_snapshot.items()
        for group in snapshot_groups
    ]


def get_column_names(layouts: Iterable[CsvLayout]) -> list[str]:
    """Return the distinct non-empty column names in order of first occurrence."""
    return list(
        dict.fromkeys(name for layout in layouts for name in layout.names if name)
    )


def read_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a snapshot, matching columns by case-insensitive name and keeping the first duplicate.

    ``columns`` maps lowercase names to SQL types. The read fails on a value that is invalid for
    its type or a record with the wrong field count. Other columns are inferred as the narrowest
    type that fits their values, which requires an extra pass and drops leading zeros.
    """
    df = _read_with_schema(spark, path, find_layouts(spark, [path]), columns or {})
    return with_inferred_types(
        df, [name for name in df.columns if name not in (columns or {})]
    )


def load_tables(
    spark: SparkSession,
    manifest: Mapping[str, str],
    infer_types: bool = False,
    presume: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Read each snapshot in ``manifest`` (feed name to path) using the same rules as ``read_csv``.

    Undeclared sales and inventory columns are not published, so they remain strings to avoid an
    inference pass. With ``infer_types``, declared types are ignored and all types are inferred.

    Feeds in ``presume`` skip the pre-scan if their first header is complete and has no quotes or
    string columns. The read then also fails on any mismatched header or quote character, so retry
    without ``presume`` after an error that matches ``is_read_error``.
    """
    layouts = _find_feed_layouts(spark, manifest, presume)
    tables = {}
    for feed, path in manifest.items():
        columns = {} if infer_types else TABLE_COLUMNS[FEED_TO_TABLE[feed]]
        df = _read_with_schema(spark, path, layouts, columns)
        if infer_types or feed in DIMENSIONS:
            df = with_inferred_types(
                df, [name for name in df.columns if name not in columns]
            )
        tables[feed] = df
    return tables


def is_read_error(error: Exception) -> bool:
    """Return whether a job failed because of its input files rather than, for example, an OOM."""
    return any(condition in str(error) for condition in _READ_ERRORS)


def read_validated(
    spark: SparkSession, layouts: Sequence[CsvLayout], columns: Mapping[str, str]
) -> DataFrame:
    """Read files with one record per line and validate each line with ``parse_lines``.

    Column positions are resolved once per distinct header, and data lines are not shuffled. Lines
    are parsed once into a scratch table that holds both valid and rejected records. Raw text is
    retained only for rejected records.
    """
    # Reading a snapshot lists all its files, so reuse one listing across its layouts.
    text_dfs = {
        path: _text(spark, path) for path in {layout.snapshot for layout in layouts}
    }
    scans = defaultdict(list)
    for layout in layouts:
        scans[layout.names].append(
            layout.own_rows(text_dfs[layout.snapshot]).select(
                F.expr(f"{_FILE_ID} AS file_id"),
                F.lit(filesystem.base_name(layout.snapshot)).alias("file_name"),
                F.lit(layout.header_text).alias("header_text"),
                F.col("value").alias("line_text"),
            )
        )
    if not scans:
        string_columns = dict.fromkeys(
            ["file_name", "header_text", "line_text"], "string"
        )
        scans[()].append(
            create_empty_df(spark, {"file_id": "bigint", **string_columns})
        )
    parts = [
        parse_lines(reduce(DataFrame.union, dfs), columns, key)
        for key, dfs in scans.items()
    ]
    parsed_df = reduce(DataFrame.union, parts).selectExpr(
        "file_name",
        "if(line_text = header_text, file_id, NULL) AS header_of",
        *[
            f"if(reason IS NULL, NULL, {name}) AS {name}"
            for name in ("header_text", "line_text")
        ],
        "record",
        "reason",
        "bad_column",
    )
    return _drop_header_lines(materialize(parsed_df, "parsed-lines"))


def _text(spark: SparkSession, snapshot: str) -> DataFrame:
    return spark.read.text(snapshot, recursiveFileLookup=True)


def _find_feed_layouts(
    spark: SparkSession, manifest: Mapping[str, str], presume: Collection[str]
) -> list[CsvLayout]:
    """Find all feed layouts, falling back to a full pre-scan if a first header is nonstandard."""
    feed_by_path = {manifest[feed]: feed for feed in presume}
    layouts = [
        layout
        for layout in find_layouts(spark, manifest.values(), presumed=feed_by_path)
        if not layout.is_presumed
        or _has_standard_header(layout, feed_by_path[layout.snapshot])
    ]
    resolved = {layout.snapshot for layout in layouts}
    return layouts + find_layouts(
        spark, [path for path in feed_by_path if path not in resolved]
    )


def _has_standard_header(layout: CsvLayout, feed: str) -> bool:
    """Return whether the header lists each feed column once, with no quotes or string columns."""
    schema = TABLE_COLUMNS[FEED_TO_TABLE[feed]]
    non_string_columns = {
        name for name in layout.names if schema.get(name, "string") != "string"
    }
    return (
        non_string_columns.issuperset(FEED_COLUMNS[feed])
        and len(non_string_columns) == len(layout.names)
        and '"' not in layout.header_text
    )


def _read_with_schema(
    spark: SparkSession,
    path: str,
    layouts: Iterable[CsvLayout],
    columns: Mapping[str, str],
) -> DataFrame:
    """Read a snapshot, casting ``columns`` to their declared types and leaving others as strings."""
    path_layouts = [layout for layout in layouts if layout.snapshot == path]
    if not path_layouts or not all(any(layout.names) for layout in path_layouts):
        raise ValueError(
            f"{path} has a file without a usable header, or no file at all."
        )
    names = get_column_names(path_layouts)
    df = reduce(
        DataFrame.union, [_read_fields(spark, layout, names) for layout in path_layouts]
    )
    return df.select(
        *[
            parse_value_or_fail(name, columns.get(name, "string"), WRITER_PATTERNS)
            for name in names
        ]
    )


def _read_fields(
    spark: SparkSession, layout: CsvLayout, names: Sequence[str]
) -> DataFrame:
    """Read the named columns as strings. Files with multiline fields are not splittable."""
    if layout.is_presumed:
        return _read_with_assumed_header(spark, layout)
    raw_df = spark.read.options(**DIALECT, columnPruning=False).csv(
        layout.snapshot,
        schema=", ".join(
            f"field_{position} string" for position in range(len(layout.names))
        ),
        mode="FAILFAST",
        multiLine=layout.has_line_breaks,
        recursiveFileLookup=True,
    )
    fields = {name: f"field_{layout.names.index(name)}" for name in layout.names}
    return layout.own_rows(raw_df).selectExpr(
        *[f"{fields.get(name, 'string(NULL)')} AS {quoted(name)}" for name in names]
    )


def _read_with_assumed_header(spark: SparkSession, layout: CsvLayout) -> DataFrame:
    """Read all columns as strings, failing on any mismatched header or quote character."""
    # Override the session's ignoreCorruptFiles so files with a mismatched header are not skipped.
    raw_df = spark.read.options(
        **DIALECT, columnPruning=False, ignoreCorruptFiles=False
    ).csv(
        layout.snapshot,
        schema=to_ddl(dict.fromkeys(layout.header_text.split(","), "string")),
        mode="FAILFAST",
        enforceSchema=False,
        # Disable quoting with a character no line can contain. An empty string would mean NUL.
        quote="\r",
        recursiveFileLookup=True,
    )
    has_quote = F.expr(
        " OR ".join(f"""contains({quoted(name)}, '"')""" for name in layout.names)
    )
    quote_error = F.raise_error(F.lit(f"Unexpected quote in {layout.snapshot}"))
    return raw_df.toDF(*layout.names).filter(
        F.when(has_quote, quote_error).otherwise(True)
    )


def _drop_header_lines(parsed_df: DataFrame) -> DataFrame:
    """Drop one header line per file. Repeated headers are treated as data lines."""
    row_number = F.row_number().over(
        Window.partitionBy("header_of").orderBy("file_name")
    )
    headers_df = parsed_df.filter("header_of IS NOT NULL").withColumn(
        "copy_no", row_number
    )
    return (
        parsed_df.filter("header_of IS NULL")
        .unionByName(headers_df.filter("copy_no > 1").drop("copy_no"))
        .drop("header_of")
    )
