"""Token counts match the reference tokenizers on full texts, regardless of splitting and batching."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from shelfledger.llm import queries
from shelfledger.llm.batches import WordCache, balanced_slices, rebatch_by_bytes
from shelfledger.llm.corpus import read_table
from shelfledger.llm.token_counts import count_tokens
from shelfledger.llm.tokenizer import (
    TokenizersEncoder,
    broadcast_tokenizer,
    tokenizer_path,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import get_test_data_dir, get_physical_plan, collect_sorted_rows

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
PIECES = [
    *"abs     \n\t\r'.,1²é\u0301Σİ你▁\u00a0\x1c\x85",
    "the",
    "'ll",
    "<|endoftext|>",
    "</s>",
]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    encode = load_reference_encoder(name)
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS),
        tokenizer_path(name),
        limit=5,
        part_chars=16,
        batch_bytes=500,
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            count := len(encode(text or "")),
            count > 5,
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(counts_df) == sort_rows(expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_split_and_column_encoding_preserve_token_ids(spark, name):
    rng = random.Random(1)
    encode = load_reference_encoder(name)
    encoder = broadcast_tokenizer(spark, f"file://{tokenizer_path(name)}").value
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(2000)]
    expected = list(map(encode, texts))
    assert len(list(encoder.split("one two three", 1))) == 3
    encoded_parts = [
        encoder.encode_batch(list(encoder.split(text, 1))) for text in texts
    ]
    assert [sum(parts, []) for parts in encoded_parts] == expected
    assert encoder.encode_column(pa.array(texts)[3:]).to_pylist() == expected[3:]


@pytest.mark.parametrize(
    "alphabet", ["你好世界的一是。", "0123456789, \n", "abcXYZ019+/=", PIECES]
)
def test_long_text_without_word_boundaries_is_counted_in_chunks(
    spark, monkeypatch, alphabet
):
    text = "".join(random.Random(2).choices(alphabet, k=200_000))
    encoder = broadcast_tokenizer(spark, tokenizer_path(TOKENIZER_FILES[0])).value
    chunk_sizes = []
    encode_batch = encoder.encode_batch

    def encode_batch_spy(texts):
        chunk_sizes.extend(map(len, texts))
        return encode_batch(texts)

    monkeypatch.setattr(encoder, "encode_batch", encode_batch_spy)
    texts = [text, "", "a short one"]
    assert encoder.count_batch(texts) == list(
        map(len, load_reference_encoder(TOKENIZER_FILES[0])(texts))
    )
    assert max(chunk_sizes) < 10_000


def test_multiword_tokens_disable_text_splitting():
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    tokenizer.add_tokens(["ice cream"])
    encoder = TokenizersEncoder(tokenizer.to_str().encode())
    assert list(encoder.split("an ice cream", 1)) == ["an ice cream"]
    assert len(encoder.encode_column(pa.array(["an ice cream"]))[0]) == 2


def test_batches_are_balanced_by_bytes_and_preserve_all_rows():
    sizes = np.array([10] * 30 + [1000] + [10] * 30)
    slices = list(balanced_slices(sizes, 200))
    assert (
        np.concatenate([sizes[batch_slice] for batch_slice in slices]).tolist()
        == sizes.tolist()
    )
    assert all(sizes[batch_slice][:-1].sum() <= 200 for batch_slice in slices)

    texts = ["x" * size for size in sizes]
    batches = [
        pa.record_batch({"text": texts[start : start + 7]}) for start in range(0, 61, 7)
    ]
    rebatched = [batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, 180)]
    assert sum(rebatched, []) == texts
    assert list(map(len, rebatched)) == [10, 10, 10, 1, 10, 10, 10]


def test_word_cache_returns_correct_values_after_eviction():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words) or pa.array(map(len, words), pa.int64()), 4
    )
    for words in (["a", "bb", "a"], ["bb", "ccc", "dddd", "eeeee"], [], ["a", "eeeee"]):
        assert cache(pa.array(words, pa.string())).to_pylist() == list(map(len, words))
    assert misses == ["a", "bb", "ccc", "dddd", "eeeee", "eeeee"]


def test_handles_empty_input_and_invalid_utf8(spark):
    path = tokenizer_path(TOKENIZER_FILES[0])
    assert count_tokens(documents(spark, []), path).collect() == []
    invalid_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.expr("string(X'61FF') AS text")
    )
    assert count_tokens(invalid_df, path).first().n_tokens == len(
        load_reference_encoder(TOKENIZER_FILES[0])("a\ufffd")
    )


def test_token_counts_query_counts_all_documents_without_shuffle(spark):
    data_dir = get_test_data_dir("sf0.001")
    encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    counts_df = queries.token_counts(spark, data_dir)
    texts = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, count := len(encode(text)), count > 4096) for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(counts_df, "doc_id", "n_tokens", "over_limit") == expected
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert get_physical_plan(counts_df).count("token_count(") == 1
