"""Test SimHash fingerprints and clusters against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfledger.llm import queries
from shelfledger.llm.corpus import read_table
from shelfledger.llm.simhash import SimHash
from shelfledger.sources.workspace import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_selected,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import get_test_data_dir, collect_sorted_rows

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Each text adds one word to the previous one, so the endpoints are only connected transitively.
NEAR_DUPLICATE_CHAIN = [
    (100 - step, f"{generate_text(1, 300)} {generate_text(2, step)}")
    for step in range(60)
]
ROWS = [
    *EDGE_CASE_ROWS,
    *NEAR_DUPLICATE_CHAIN,
    (200, "TWO\x0bwords"),
    (201, "two words"),
    (None, "Two  Words"),
]


def compute_reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(TO_LOWER))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_near_pairs(fingerprints, radius):
    values = np.array(list(fingerprints), np.uint64)
    pair_indices = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    return values[pair_indices].tolist()


def brute_force_clusters(rows):
    hashed_rows = [(doc_id, compute_reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in hashed_rows}
    clusters = components(fingerprints, brute_force_near_pairs(fingerprints, 3))
    cluster_ids = {
        clusters[value]: doc_id for doc_id, value in reversed(sort_rows(hashed_rows))
    }
    return sort_rows(
        (doc_id, f"{value:016x}", cluster_ids[clusters[value]])
        for doc_id, value in hashed_rows
    )


def test_clusters_transitive_matches_and_edge_case_rows(spark):
    actual = collect_sorted_rows(
        SimHash(tile_rows=4, lane_rows=8).groups(documents(spark, ROWS))
    )
    assert actual == brute_force_clusters(ROWS)
    chain = [int(value, 16) for _, value, component in actual if component == 41]
    assert max((value ^ chain[0]).bit_count() for value in chain) > 3


@pytest.mark.parametrize(
    ("radius", "tile_rows", "lane_rows"),
    [(3, 2048, 32_768), (3, 16, 1), (6, 50, 200), (0, 50, 200), (9, 16, 1)],
)
def test_tiling_and_bucketing_preserve_connected_components(
    spark, radius, tile_rows, lane_rows
):
    rng = random.Random(radius)
    fingerprints = {0, 2**64 - 1, 1 << 63}
    for centre in [0, *[rng.getrandbits(64) for _ in range(300)]]:
        for _ in range(3):
            flipped_bits = rng.sample(range(64), rng.randint(0, 4))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    signed_rows = (
        np.array(list(fingerprints), np.uint64).view(np.int64)[:, None].tolist()
    )
    fingerprints_df = create_small_df(spark, signed_rows, {"fingerprint": "bigint"})
    edges = SimHash(3, radius, tile_rows, lane_rows).links(fingerprints_df).collect()
    actual = components(
        fingerprints, [(src % 2**64, dst % 2**64) for src, dst in edges]
    )
    assert actual == components(
        fingerprints, brute_force_near_pairs(fingerprints, radius)
    )


@pytest.mark.parametrize("count", [10**6, 10**9, 10**10, 10**11, 10**12])
def test_masks_bound_bucket_size_with_full_recall_at_any_scale(count):
    simhash = SimHash()
    masks = simhash.lane_masks(count)
    assert len(masks) <= 10
    assert max(count >> mask.bit_count() for mask in masks) <= 2 * simhash.lane_rows
    for bits in combinations([1 << bit for bit in range(64)], simhash.radius):
        assert any(not mask & sum(bits) for mask in masks)


def test_two_block_masks_match_at_radius_but_not_beyond(spark):
    simhash = SimHash(radius=9, tile_rows=16, lane_rows=1)
    rng = random.Random(9)
    fingerprints = set()
    for distance in [9, 10] * 300:
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre,
            centre ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
        }
    assert len(simhash.lane_masks(len(fingerprints))) == 55
    signed_rows = (
        np.array(list(fingerprints), np.uint64).view(np.int64)[:, None].tolist()
    )
    edges = simhash.links(
        create_small_df(spark, signed_rows, {"fingerprint": "bigint"})
    ).collect()
    assert [((src ^ dst) % 2**64).bit_count() for src, dst in edges] == [9] * 300


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    cluster = {(1 << i) | (1 << j) for i in range(60) for j in range(60)}
    fingerprints_df = create_small_df(
        spark, [(value,) for value in cluster], {"fingerprint": "bigint"}
    )
    edges = SimHash().links(fingerprints_df).collect()
    assert len(set(components(cluster, edges).values())) == 1
    assert len(edges) < 3 * len(cluster) < len(brute_force_near_pairs(cluster, 3)) / 30


def test_drop_duplicates_keeps_one_row_per_cluster(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(1, 900)),
        (10, generate_text(1, 901)),
        (None, generate_text(1, 900)),
    ]
    duplicates = {
        (2, ""),
        (3, " \t\r\n "),
        (None, None),
        (20, generate_text(1, 900)),
        (None, generate_text(1, 900)),
    }
    assert_selected(
        SimHash().drop_duplicates(documents(spark, rows)), set(rows) - duplicates
    )


def test_empty_input_returns_no_rows(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    data_dir = get_test_data_dir("sf0.01")
    rows = collect_sorted_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, data_dir)
    ) == brute_force_clusters(rows)
