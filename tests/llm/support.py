"""Small synthetic corpora and helpers for the LLM tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.sources.workspace import create_small_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row label content place position seed words word worst score fingerprint component "
    "leader copies copy rate slot weights n_tokens notices shard host rule verdict part turns a.b"
).split()


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words. Texts from different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


# Null and duplicate IDs, duplicate rows, and null, empty, blank, single-word and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "Twice the same row."),
    (4, "Twice the same row."),
    (5, generate_text(5, 40)),
    (5, generate_text(6, 40)),
    (None, generate_text(7, 40)),
    (None, None),
    (-8, "Été ΟΔΟΣ İ e\u0301 你好 🙂\u00a0\x00 <|endoftext|> </s> it's 1,250.5"),
    (2**62, "z" * 20_000),
    (9, generate_text(9, 30_000)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and all conflicting columns."""
    df = create_small_df(spark, list(rows), {"doc_id": "bigint", "text": "string"})
    return with_conflicting_columns(df).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_selected(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that exactly the expected rows remain, with all ``documents`` columns unchanged."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    passthrough = tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
    assert sort_rows(map(tuple, result_df.collect())) == sort_rows(
        row + passthrough for row in expected
    )
