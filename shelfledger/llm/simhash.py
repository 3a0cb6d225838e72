"""Near-duplicate detection with SimHash (Charikar, 2002) and exact, tiled Hamming comparison.

Distinct fingerprints are grouped into tiles by popcount. Two tiles are compared using XOR and bit
counts, unless their popcounts already differ by more than the radius.

This pruning only halves the work, so tiles are built within buckets (the ``lane`` column).
Fingerprints that differ in at most ``radius`` bits match in k of ``radius + k`` blocks (Manku, Jain
and Das Sarma, 2007), and a bucket holds those that match in one combination of k blocks. No pair is
missed. Larger corpora use wider blocks and then a larger k to keep bucket sizes roughly constant.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfledger.llm.corpus import filter_and_deduplicate, row_key, text_or_empty
from shelfledger.llm.shipping import ship_library
from shelfledger.operators.graph import connected_components
from shelfledger.operators.joins import lookup_join, shuffle_partition_count
from shelfledger.sources.workspace import materialize

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_ROW_BATCH_SIZE = 32


@dataclass(frozen=True)
class SimHash:
    """Detect near-duplicate texts, whose fingerprints differ in at most ``radius`` bits.

    ``tile_rows`` and ``lane_rows`` are the target number of fingerprints per tile and per bucket.
    They affect performance only, never the result.
    """

    shingle_words: int = 3
    radius: int = 3
    tile_rows: int = 2048
    lane_rows: int = 32_768

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius < 64:
            raise ValueError(
                "A shingle needs a word, and the radius must be from 0 to 63."
            )

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key`` and ``fingerprint`` (bits set in over half its shingle hashes).

        Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few
        words forms a single shingle, and a text with no words has a fingerprint of zero.
        """
        ship_library(docs.sparkSession)

        @F.arrow_udf("bigint")
        def simhash(texts: pa.Array) -> pa.Array:
            hashes = [_fingerprint(text.as_py(), self.shingle_words) for text in texts]
            return pa.array(hashes, pa.int64())

        return docs.select(
            row_key(), simhash(text_or_empty().cast("binary")).alias("fingerprint")
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``.

        The component id is the smallest ``doc_id`` in the connected component; it is null only if
        all those ids are. Null text is treated as empty, and empty texts are matched like any
        other. Duplicate rows are preserved, and empty input returns an empty result.
        """
        return self._with_leaders(docs).select(
            "key.doc_id",
            F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
            F.col("leader.doc_id").alias("component_id"),
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each of the ``groups``, with all its columns.

        Ties on id are broken by a hash of the text, and identical rows are kept only once.
        """
        return filter_and_deduplicate(
            docs, self._with_leaders(docs).selectExpr("key", "key = leader AS kept")
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return (``low``, ``high``) edges connecting all distinct fingerprints within the radius.

        Each tile pair emits a spanning forest of its matches, so the edge count grows linearly with
        the size of a near-duplicate cluster. ``fingerprints`` is read more than once.
        """
        ship_library(fingerprints.sparkSession)
        tiles = self._tiles(fingerprints)
        popcount_range = F.sequence(F.col("ones"), F.col("ones") + self.radius)
        left_tiles = tiles.select(
            "lane", F.explode(popcount_range).alias("ones"), F.col("tile").alias("left")
        )
        tile_pairs = (
            left_tiles.join(
                tiles.withColumnRenamed("tile", "right").hint("merge"), ["lane", "ones"]
            )
            .filter("left.name <= right.name")
            .repartition(shuffle_partition_count(tiles), "left.name", "right.name")
            .selectExpr("left.members AS left", "right.members AS right")
        )
        compare_tiles = partial(_link_tiles, radius=self.radius)
        return tile_pairs.mapInArrow(
            compare_tiles, "low bigint, high bigint"
        ).distinct()

    def lane_masks(self, num_fingerprints: int) -> list[int]:
        """Return bit masks that partition the fingerprints into buckets of about ``lane_rows``.

        Any two fingerprints within the radius are equal under at least one mask. Each mask adds a
        copy of every fingerprint, so more masks are used only if smaller buckets offset that cost.
        """
        target_bits = (num_fingerprints // self.lane_rows).bit_length()
        if not target_bits:
            return [0]

        def get_block_width(num_key_blocks: int) -> int:
            return min(
                64 // (self.radius + num_key_blocks),
                math.ceil(target_bits / num_key_blocks),
            )

        def estimate_comparisons(num_key_blocks: int) -> int:
            bucket_size = max(
                self.lane_rows,
                num_fingerprints >> (num_key_blocks * get_block_width(num_key_blocks)),
            )
            return math.comb(self.radius + num_key_blocks, num_key_blocks) * bucket_size

        num_key_blocks = min(range(1, 65 - self.radius), key=estimate_comparisons)
        width = get_block_width(num_key_blocks)
        block_masks = [
            ((1 << width) - 1) << (width * i)
            for i in range(self.radius + num_key_blocks)
        ]
        return [
            sum(key_masks) for key_masks in combinations(block_masks, num_key_blocks)
        ]

    def _with_leaders(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``key``, ``fingerprint`` and component's canonical key (``leader``)."""
        fingerprints = materialize(self.fingerprints(docs), "fingerprints")
        edges = materialize(
            self.links(fingerprints.select("fingerprint").distinct()), "links"
        )
        components = connected_components(edges).toDF("fingerprint", "component")
        labelled = lookup_join(fingerprints, components, ["fingerprint"]).withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        labelled = materialize(labelled, "components")
        min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
        canonical_keys = labelled.groupBy("component").agg(min_key.alias("leader"))
        return lookup_join(labelled, canonical_keys, ["component"], "inner")

    def _tiles(self, fingerprints: DataFrame) -> DataFrame:
        """Group fingerprints by bucket and popcount into tiles of about ``tile_rows``."""
        signed_masks = np.array(self.lane_masks(fingerprints.count()), np.uint64).view(
            np.int64
        )
        masks = F.lit(signed_masks.tolist()).cast("array<bigint>")
        bucketed = fingerprints.select(
            "fingerprint", F.explode(masks).alias("mask")
        ).selectExpr(
            "fingerprint",
            "bit_count(fingerprint) AS ones",
            "struct(mask, mask & fingerprint AS bits) AS lane",
        )
        num_tiles = F.ceil(F.count("*") / self.tile_rows).alias("slots")
        tile_index = F.pmod(F.xxhash64("fingerprint"), F.col("slots")).alias("slot")
        tile = F.struct(
            F.struct("lane", "ones", "slot").alias("name"),
            F.sort_array(F.collect_list("fingerprint")).alias("members"),
        )
        with_tile_counts = lookup_join(
            bucketed, bucketed.groupBy("lane", "ones").agg(num_tiles), ["lane", "ones"]
        )
        return (
            with_tile_counts.select("*", tile_index)
            .groupBy("lane", "ones", "slot")
            .agg(tile.alias("tile"))
        )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[start:] for start in range(width)]))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"], strict=True):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            left_indexes, right_indexes = _find_pairs_within_radius(
                left.view(np.uint64), right.view(np.uint64), radius
            )
            nodes, node_ids = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            roots = _label_components(
                len(nodes), node_ids[left_indexes], node_ids[len(left) + right_indexes]
            )
            has_parent = roots != np.arange(len(nodes))
            if has_parent.any():
                yield pa.record_batch(
                    {"low": nodes[roots[has_parent]], "high": nodes[has_parent]}
                )


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of all pairs within the radius, using batches that fit the CPU cache."""
    matches = []
    for start in range(0, len(left), _ROW_BATCH_SIZE):
        distances = np.bitwise_count(
            left[start : start + _ROW_BATCH_SIZE, None] ^ right
        )
        matches.append(np.flatnonzero(distances <= radius) + start * len(right))
    return np.divmod(np.concatenate(matches), len(right))


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's smallest node, by union-find with path compression."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        src, dst = roots[src], roots[dst]
    return roots
