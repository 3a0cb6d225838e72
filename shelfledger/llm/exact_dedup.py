"""Sort-based exact deduplication of full texts, using only DataFrame functions.

The normalised bytes are range-partitioned on sampled bounds, Spark's external sort makes equal texts
adjacent, and each text is compared in full with the previous one. Hashes only balance the
partitions; they never determine equality. The texts are shuffled once.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.llm.corpus import filter_and_deduplicate, row_key, text_or_empty
from shelfledger.operators.joins import shuffle_partition_count
from shelfledger.sources.workspace import materialize

Normaliser = Callable[[Column], Column]

SAMPLES_PER_RANGE = 100
MAX_SAMPLES = 1_000_000

# The range partition key (``place``) is three 16-digit hex numbers: the text's leading bytes, a
# hash of the full text and a hash of the id. The first two form a prefix shared by equal texts. The
# hashes limit skew by letting a bound split texts with the same leading bytes, or a large group of
# duplicates.
_STEM_DIGITS = 32


def fold_case_and_space(text: Column) -> Column:
    """Normalise text by lowercasing it and collapsing and trimming whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser | None = None,
    keep: str = "smallest",
    ranges: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among rows whose texts are equal after ``normalise``, the one with the ``"smallest"`` or
    ``"largest"`` id is kept. ``ranges`` is the number of sort tasks and defaults to the session's
    shuffle partition count. Sampling the range bounds affects only partition balance.

    Null text is treated as empty. Exactly one row per group is kept, even among identical rows. A
    row with a null id is kept only if its group has no non-null id. Empty input returns no rows.
    """
    return _group_duplicates(docs, normalise, keep, ranges).drop("key")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser | None = None, keep: str = "smallest"
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns and the original text."""
    return filter_and_deduplicate(docs, _group_duplicates(docs, normalise, keep, None))


def _group_duplicates(
    docs: DataFrame, normalise: Normaliser | None, keep: str, ranges: int | None
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'.")
    id_agg, id_order = (
        (F.min, F.asc_nulls_last) if keep == "smallest" else (F.max, F.desc)
    )
    text = normalise(text_or_empty()) if normalise else text_or_empty()
    rows = docs.select(row_key(), "doc_id", text.cast("binary").alias("content"))
    rows = rows.withColumn("place", _place())

    bounds = _sample_range_bounds(rows, ranges or shuffle_partition_count(docs))
    partitioned = _assign_ranges(rows, bounds).repartitionById(
        len(bounds) + 1, "range_no"
    )
    runs = materialize(
        _number_duplicate_runs(partitioned, id_order("doc_id")), "sorted-runs"
    )

    kept_expr = "is_first AND doc_id <=> keep_id AS kept"
    columns = ["key", "doc_id", "keep_id", "group_size", kept_expr, "text_sha256"]
    boundary_rows = runs.filter("at_splitter").drop("keep_id", "group_size")
    merged = boundary_rows.join(
        _merge_boundary_runs(runs, id_agg), ["range_no", "run_no"]
    )
    return (
        runs.filter("NOT at_splitter")
        .selectExpr(columns)
        .union(merged.selectExpr(columns))
    )


def _place() -> Column:
    hashes = [
        F.lpad(F.hex(F.xxhash64(name)), 16, "0") for name in ("content", "doc_id")
    ]
    return F.concat(F.rpad(F.hex(F.substring("content", 1, 8)), 16, "0"), *hashes)


def _sample_range_bounds(rows: DataFrame, ranges: int) -> list[str]:
    """Sample up to ``ranges - 1`` bounds that split the rows into roughly equal partitions."""
    stride = rows.count() // min(SAMPLES_PER_RANGE * ranges, MAX_SAMPLES) + 1
    sampled = rows.filter(F.pmod(F.hash("doc_id"), F.lit(stride)) == 0).limit(
        2 * MAX_SAMPLES
    )
    keys = sorted(sampled.select("place").toArrow()["place"].to_pylist())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges) if keys})


def _assign_ranges(rows: DataFrame, bounds: list[str]) -> DataFrame:
    """Assign ranges by binary search and flag rows whose duplicates may be in other ranges."""
    bounds_array = F.split(F.lit(" ".join(bounds)), " ")
    steps = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]
    prefix = F.substring("place", 1, _STEM_DIGITS)

    def advance_index(index: Column, step: Column) -> Column:
        exceeds_bound = F.get(bounds_array, index + step - 1) < F.col("place")
        return F.when(exceeds_bound, index + step).otherwise(index)

    adjacent_indices = F.array(F.col("range_no") - 1, "range_no")
    shares_prefix = F.exists(
        adjacent_indices, lambda i: F.get(bounds_array, i).startswith(prefix)
    )
    return (
        rows.withColumn("range_no", F.aggregate(F.lit(steps), F.lit(0), advance_index))
        .withColumn("at_splitter", F.coalesce(shares_prefix, F.lit(False)))
        .drop("place")
    )


def _number_duplicate_runs(partitioned: DataFrame, id_order: Column) -> DataFrame:
    """Sort each range and number its runs of equal texts. All windows share one partitioning."""
    sort_window = Window.partitionBy("range_no").orderBy("content", id_order, "key")
    flagged = partitioned.withColumns(
        {
            "position": F.row_number().over(sort_window),
            "is_first": ~F.lag("content")
            .over(sort_window)
            .eqNullSafe(F.col("content")),
        }
    )
    pruned = flagged.withColumns(
        {
            "text_sha256": F.sha2("content", 256),
            "content": F.expr("IF(is_first AND at_splitter, content, NULL)"),
        }
    )
    cumulative_window = Window.partitionBy("range_no").orderBy("position")
    run_window = Window.partitionBy("range_no", "run_no")
    return pruned.withColumn(
        "run_no", F.count_if("is_first").over(cumulative_window)
    ).withColumns(
        {
            "keep_id": F.max(F.expr("IF(is_first, doc_id, NULL)")).over(run_window),
            "group_size": F.count("*").over(run_window),
        }
    )


def _merge_boundary_runs(runs: DataFrame, id_agg: Callable[[str], Column]) -> DataFrame:
    """Merge duplicate groups split across ranges, using one text per run (about two per range)."""
    return (
        runs.filter("is_first AND at_splitter")
        .groupBy("content")
        .agg(
            id_agg("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.collect_list(F.struct("range_no", "run_no")).alias("runs"),
        )
        .select("keep_id", "group_size", F.inline("runs"))
    )
