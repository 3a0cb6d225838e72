"""Test that sort-based deduplication matches an in-memory reference for any range boundaries."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelfledger.llm import exact_dedup, queries
from shelfledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    fold_case_and_space,
)
from tests.llm.support import EDGE_CASE_ROWS, assert_selected, documents, sort_rows
from tests.support import (
    assert_same_table,
    connect_duckdb,
    get_test_data_dir,
    collect_sorted_rows,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (doc_id, "copy" if doc_id % 3 else f"text {doc_id % 70}")
        for doc_id in range(100, 700)
    ],
    (None, "copy"),
    (700, "copy "),
    (701, "Copy"),
]


def brute_force_dedup(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = sha256(text.encode()).hexdigest()
        keep_index = ids.index(keep_id)
        expected += [
            (doc_id, keep_id, len(ids), i == keep_index, digest)
            for i, doc_id in enumerate(ids)
        ]
    return sort_rows(expected)


@pytest.mark.parametrize(
    ("keep", "best", "ranges"), [("smallest", min, 1), ("largest", max, 23)]
)
def test_groups_exact_duplicates_and_keeps_one_row(spark, keep, best, ranges):
    groups_df = find_exact_duplicates(documents(spark, ROWS), keep=keep, ranges=ranges)
    assert collect_sorted_rows(groups_df) == brute_force_dedup(ROWS, best)


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    colliding_sort_key = F.concat(F.lit("0" * 32), F.md5(F.concat_ws("", "doc_id")))
    monkeypatch.setattr(exact_dedup, "_place", lambda: colliding_sort_key)
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, ROWS), ranges=5)
    ) == brute_force_dedup(ROWS, min)


def test_skewed_duplicate_group_is_split_across_range_partitions(spark, monkeypatch):
    captured_dfs = []
    materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda *args: captured_dfs.append(materialize(*args)) or captured_dfs[0],
    )
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', hex(id)) AS text"
    )
    groups_df = find_exact_duplicates(docs_df, ranges=16)
    assert collect_sorted_rows(
        groups_df.filter("kept AND group_size > 1"), "doc_id", "group_size"
    ) == [(0, 10_000)]
    assert (
        max(size for _, size in captured_dfs[0].groupBy("range_no").count().collect())
        < 3000
    )


def test_normalises_text_before_grouping(spark):
    docs_df = documents(spark, [(1, " A\u00a0 b\n"), (2, "a B"), (3, "ab")])
    groups_df = find_exact_duplicates(docs_df, fold_case_and_space)
    assert collect_sorted_rows(groups_df, "doc_id", "keep_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_drops_duplicates_and_preserves_original_text(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (7, "TWICE the same row.")])
    blank_rows = {(2, ""), (3, " \t\r\n "), (None, None)}
    assert_selected(
        drop_exact_duplicates(docs_df, fold_case_and_space),
        set(EDGE_CASE_ROWS) - blank_rows,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark):
    data_dir = get_test_data_dir("sf0.01")
    conn = connect_duckdb(data_dir)
    conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.EXACT_COPIES_SQL).to_arrow_table()
    assert_same_table(
        queries.exact_duplicate_groups(spark, data_dir).toArrow(), expected
    )
