"""Test that spaced seeds find exactly the same overlaps as a brute-force window comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from shelfledger.llm import queries
from shelfledger.llm.corpus import read_table
from shelfledger.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_selected,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import get_test_data_dir, get_physical_plan, collect_sorted_rows

BENCHMARK_WORDS = generate_text(100, 13).split()


def make_benchmark_df(spark, *texts):
    return documents(spark, enumerate(texts)).withColumnRenamed("doc_id", "item_id")


def get_contamination_flags(spark, texts, benchmark_df, **rule_options):
    docs_df = documents(spark, enumerate(texts))
    flagged_df = flag_contaminated(docs_df, benchmark_df, OverlapRule(**rule_options))
    return [
        contaminated
        for _, contaminated in collect_sorted_rows(flagged_df, "doc_id", "contaminated")
    ]


def test_matches_with_at_most_two_substitutions(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            [
                "so",
                *[
                    "x" if i in positions else word
                    for i, word in enumerate(BENCHMARK_WORDS)
                ],
                "end",
            ]
        )
        for positions in substitutions
    ]
    actual = get_contamination_flags(
        spark, texts, make_benchmark_df(spark, " ".join(BENCHMARK_WORDS))
    )
    assert actual == [len(positions) <= 2 for positions in substitutions]


@pytest.mark.parametrize("filter_bits", [1, 20])
def test_verification_discards_false_positive_candidates(spark, filter_bits):
    rng = random.Random(4)
    items = [rng.choices("abc", k=25) for _ in range(8)]
    texts = [rng.choices("abc", k=rng.randint(11, 60)) for _ in range(150)]

    def has_overlap(text, item):
        matches = np.equal.outer(text, item)
        diagonals = (
            matches.diagonal(offset) for offset in range(1 - len(text), len(item))
        )
        return any(
            np.convolve(diagonal, np.ones(13)).max() >= 11 for diagonal in diagonals
        )

    expected = [any(has_overlap(text, item) for item in items) for text in texts]
    benchmark_df = make_benchmark_df(spark, *map(" ".join, items))
    assert (
        get_contamination_flags(
            spark, map(" ".join, texts), benchmark_df, filter_bits=filter_bits
        )
        == expected
    )
    assert 20 < sum(expected) < 130


def test_finds_overlap_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    docs_df = documents(
        spark,
        [(1, f"{generate_text(1, 50_000)}\n" + " | ".join(BENCHMARK_WORDS).upper())],
    )
    flagged_df = flag_contaminated(
        docs_df,
        make_benchmark_df(
            spark, None, "", ", ".join(BENCHMARK_WORDS), ". ".join(BENCHMARK_WORDS)
        ),
    )
    assert collect_sorted_rows(flagged_df) == [(1, True, 1, 2, 50_000, 50_012)]


def test_short_items_require_exact_match_and_very_short_items_are_ignored(spark):
    benchmark_df = make_benchmark_df(
        spark, "one two three four five six seven eight", "yes or no"
    )
    texts = [
        "so one two three four five six seven eight",
        "one two three four five x seven eight",
    ]
    assert get_contamination_flags(spark, [*texts, "yes or no"], benchmark_df) == [
        True,
        False,
        False,
    ]


def test_flags_edge_case_rows_independently(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    leaked_texts = {generate_text(5, 40), generate_text(7, 40)}
    benchmark_df = make_benchmark_df(spark, *leaked_texts).selectExpr(
        "nullif(item_id, 0) AS item_id", "text"
    )
    actual = collect_sorted_rows(
        flag_contaminated(docs_df, benchmark_df), "doc_id", "contaminated"
    )
    assert actual == sort_rows(
        (doc_id, text in leaked_texts) for doc_id, text in EDGE_CASE_ROWS
    )
    clean_rows = [row for row in EDGE_CASE_ROWS if row[1] not in leaked_texts]
    assert_selected(drop_contaminated(docs_df, benchmark_df), clean_rows)


def test_empty_tables(spark):
    assert (
        get_contamination_flags(
            spark, [], make_benchmark_df(spark, " ".join(BENCHMARK_WORDS))
        )
        == []
    )
    assert get_contamination_flags(
        spark, [" ".join(BENCHMARK_WORDS)], make_benchmark_df(spark)
    ) == [False]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(masks=("111111",))


def test_query_finds_all_leaked_items_without_python_udfs(spark):
    data_dir = get_test_data_dir("sf0.01")
    items = [row.text for row in read_table(spark, data_dir, "benchmark").collect()]
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    flagged_df = queries.benchmark_contamination(spark, data_dir)
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in rows]
    assert collect_sorted_rows(flagged_df, "doc_id", "contaminated") == expected
    assert "Python" not in get_physical_plan(flagged_df)
