"""Helpers for reading corpus tables and joining per-document decisions back to their rows.

Decisions are computed on narrow tables with a composite join ``key``: document id and text hash.
Rows with null or duplicate ids therefore still get the decision computed for their own text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.operators.joins import broadcast_if_small
from shelfledger.sources import filesystem
from shelfledger.sources.workspace import materialize

# About 40 MB of keys. Larger tables use a shuffle join.
MAX_BROADCAST_KEYS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(filesystem.join(folder, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def row_key() -> Column:
    """Build the join ``key``. It is a struct, so it matches even when ``doc_id`` is null."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Wrap each document in ``key`` and ``row`` structs to avoid column name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join ``to_keyed_rows(docs)`` to ``decisions`` on ``key``.

    A small decisions table is broadcast to avoid shuffling the texts.
    """
    materialized = materialize(decisions, "decisions")
    return to_keyed_rows(docs).join(
        broadcast_if_small(materialized, MAX_BROADCAST_KEYS), "key", how
    )


def filter_and_deduplicate(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows marked ``kept`` in the per-row ``decisions``, deduplicated by ``key``."""
    key_stats = decisions.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter("NOT kept OR rows > 1"), "duplicates")
    unique_rows = join_decisions(docs, affected_keys.select("key"), "left_anti")
    duplicate_rows = join_decisions(
        docs, affected_keys.filter("kept").select("key"), "left_semi"
    )
    return unique_rows.union(duplicate_rows.dropDuplicates(["key"])).select("row.*")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``max_rows`` labels, sampled by a hash of the id.

    Labels with a null ``doc_id`` or ``label`` are dropped. Labels are sampled before the join and
    broadcast, so no text is shuffled.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sampled_labels), "doc_id").select("text", "label")
