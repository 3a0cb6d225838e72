"""Stored token IDs round-trip exactly, and index lookups match a linear scan."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shelfledger.llm import queries
from shelfledger.llm.corpus import read_table
from shelfledger.llm.token_store import TokenStore
from shelfledger.llm.tokenizer import tokenizer_path
from shelfledger.llm.wavelet import WaveletMatrix
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.llm.test_token_counts import load_reference_encoder
from tests.support import get_test_data_dir, collect_sorted_rows

TOKENIZER = queries.TRAINING_TOKENIZER
ROWS = [*EDGE_CASE_ROWS, *[(100 - i, generate_text(i, 30)) for i in range(40)]]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = TokenStore(spark, str(tmp_path_factory.mktemp("store") / "tokens"))
    store.write(
        documents(spark, ROWS), tokenizer_path(TOKENIZER), end_id=1, shard_bytes=1000
    )
    return store


@pytest.fixture(scope="module")
def stored(store):
    return sorted(
        store.with_start(store.documents()).collect(), key=lambda row: row.start
    )


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("length", [1, 63, 512, 1024, 5000])
@pytest.mark.parametrize("vocabulary", [1, 2, 7, 49_408, 2**32])
def test_wavelet_access_rank_and_select_match_raw_ids(length, vocabulary):
    rng = np.random.default_rng(length)
    ids = rng.choice(rng.integers(vocabulary, size=20), length)
    matrix = WaveletMatrix.build(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in {0, 5, vocabulary, *ids.tolist()}:
        assert (
            matrix.positions(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )
        assert (
            matrix.count(token_id, length // 3)
            == (ids[length // 3 :] == token_id).sum()
        )


def test_documents_round_trip_in_doc_id_order(stored):
    encode = load_reference_encoder(TOKENIZER)
    expected = [(doc_id, [*encode(text or ""), 1]) for doc_id, text in ROWS]
    assert sort_rows(
        (row.doc_id, unpack_token_ids(row)) for row in stored
    ) == sort_rows(expected)
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    end_offsets = np.cumsum([row.n_tokens for row in stored]).tolist()
    assert [row.start for row in stored] == [0, *end_offsets[:-1]]


def test_each_shard_is_one_compressed_file(store, stored):
    footers = [pq.read_metadata(path) for path in Path(store.path).glob("*.parquet")]
    assert len(footers) == len({row.shard for row in stored}) > 5
    assert {
        (footer.num_rows, footer.row_group(0).column(4).compression)
        for footer in footers
    } == {(1, "ZSTD")}


def test_count_occurrence_and_range_lookups_match_decoded_ids(store, stored):
    longest_doc = max(stored, key=lambda row: row.n_tokens)
    token_id = unpack_token_ids(longest_doc)[7]
    expected = [
        (row.doc_id, position, row.start + position)
        for row in stored
        for position, stored_id in enumerate(unpack_token_ids(row))
        if stored_id == token_id
    ]
    occurrences_df = store.with_start(store.occurrences(token_id))
    assert collect_sorted_rows(
        occurrences_df, "doc_id", "position", "start"
    ) == sort_rows(expected)
    assert collect_sorted_rows(store.count(token_id, 10**6)) == [
        (token_id, len(expected)),
        (10**6, 0),
    ]
    range_df = store.tokens(
        longest_doc.shard, longest_doc.offset + 5, longest_doc.offset + 25
    )
    assert [
        stored_id
        for _, stored_id in collect_sorted_rows(range_df, "offset", "token_id")
    ] == unpack_token_ids(longest_doc)[5:25]


def test_write_accepts_empty_input_and_rejects_existing_path(spark, store):
    assert queries.store_tokens(documents(spark, [])).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(documents(spark, []), tokenizer_path(TOKENIZER), end_id=1)


def test_token_shards_query_returns_offsets_and_checksums_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = get_test_data_dir("sf0.001")
    encode = load_reference_encoder(TOKENIZER)
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array([*encode(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert collect_sorted_rows(queries.token_shards(spark, data_dir)) == expected
