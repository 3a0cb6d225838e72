"""Token ids stored as wavelet matrices, so the same files serve as training data and its index.

A store is a directory of shards. Each shard is one Zstandard-compressed Parquet file with a single
row: the bit planes of its ids, and the ``doc_ids`` and ``doc_ends`` of its documents. Spark writes
and commits these files, so a lost executor leaves no partial shard and any file system works.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.llm.batches import rebatch_by_bytes
from shelfledger.llm.corpus import valid_utf8_text
from shelfledger.llm.tokenizer import broadcast_tokenizer
from shelfledger.llm.wavelet import BitPlane, WaveletMatrix
from shelfledger.operators.ranking import running_totals

SHARD_SCHEMA = (
    "shard bigint, shard_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>, "
    "planes array<binary>"
)
_FILE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#planes.list.element": "false",
}


@dataclass(frozen=True)
class Shard:
    """A range of consecutive documents. Shards are ordered by ascending ``number``."""

    number: int
    doc_ids: pa.Array
    doc_ends: np.ndarray
    matrix: WaveletMatrix

    @property
    def doc_starts(self) -> np.ndarray:
        return np.concatenate([[0], self.doc_ends[:-1]])

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "Shard":
        num_tokens = row["shard_tokens"].as_py()
        matrix = WaveletMatrix(
            [BitPlane(plane.as_py(), num_tokens) for plane in row["planes"]]
        )
        doc_ends = row["doc_ends"].values.to_numpy()
        return cls(row["shard"].as_py(), row["doc_ids"].values, doc_ends, matrix)

    def to_batch(self) -> pa.RecordBatch:
        offsets = [0, len(self.doc_ends)]
        return pa.record_batch(
            {
                "shard": [self.number],
                "shard_tokens": [len(self.matrix)],
                "doc_ids": pa.ListArray.from_arrays(offsets, self.doc_ids),
                "doc_ends": pa.ListArray.from_arrays(offsets, self.doc_ends),
                "planes": [[plane.data for plane in self.matrix.planes]],
            }
        )


@dataclass(frozen=True)
class TokenStore:
    """Token shards stored under ``path``. A token's address is its ``shard`` and ``offset``."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_bytes: int = 8 << 20,
    ) -> None:
        """Tokenize and write documents in ascending ``doc_id`` order, appending ``end_id`` to each.

        The directory must not already exist. Each shard holds about ``shard_bytes`` of text;
        documents never span shards, so a very long one produces a larger shard.

        Null or empty text is stored as just ``end_id``. Null ids sort first, ties on id are broken
        by a hash of the text, and duplicate rows are preserved. Empty input creates an empty store.
        """
        if not 0 <= end_id < 1 << 32:
            raise ValueError("end_id must be an unsigned 32-bit integer.")
        encoder = broadcast_tokenizer(self.spark, tokenizer_file)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_shard_id = TaskContext.get().partitionId() << 32
            for shard_id, batch in enumerate(
                rebatch_by_bytes(batches, shard_bytes), first_shard_id
            ):
                encoded = encoder.value.encode_column(batch["text"])
                lengths = encoded.value_lengths().to_numpy()
                token_ids = np.insert(
                    encoded.flatten().to_numpy(), lengths.cumsum(), end_id
                )
                matrix = WaveletMatrix.build(token_ids)
                yield Shard(
                    shard_id, batch["doc_id"], (lengths + 1).cumsum(), matrix
                ).to_batch()

        texts = docs.select(
            F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
        )
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = sorted_texts.mapInArrow(build_shards, SHARD_SCHEMA)
        shards.write.options(**_FILE_OPTIONS).parquet(self.path)

    def documents(self) -> DataFrame:
        """Return each document's address, ``n_tokens`` and ``ids`` (as little-endian uint32)."""

        def decode_documents(shard: Shard) -> dict:
            data = pa.py_buffer(shard.matrix.decode().astype("<u4"))
            offsets = pa.array(
                np.concatenate([[0], 4 * shard.doc_ends]), pa.int32()
            ).buffers()[1]
            return {
                "offset": shard.doc_starts,
                "doc_id": shard.doc_ids,
                "n_tokens": shard.doc_ends - shard.doc_starts,
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(shard.doc_ids), [None, offsets, data]
                ),
            }

        schema = "offset bigint, doc_id bigint, n_tokens bigint, ids binary"
        return _map_shards(self._shards(), decode_documents, schema)

    def count(self, *token_ids: int) -> DataFrame:
        """Count ``occurrences`` per ``token_id`` by rank queries. An empty store yields no rows."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_in_shard(shard: Shard) -> dict:
            counts = [shard.matrix.count(token_id) for token_id in unique_ids.tolist()]
            return {"token_id": unique_ids, "occurrences": np.array(counts, np.int64)}

        counts = _map_shards(
            self._shards(), count_in_shard, "token_id bigint, occurrences bigint"
        )
        return counts.groupBy("token_id").agg(F.sum("occurrences").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the address, ``doc_id`` and in-document ``position`` of a token's occurrences."""

        def find_in_shard(shard: Shard) -> dict:
            offsets = shard.matrix.positions(token_id)
            doc_indexes = np.searchsorted(shard.doc_ends, offsets, side="right")
            positions = offsets - shard.doc_starts[doc_indexes]
            return {
                "offset": offsets,
                "doc_id": shard.doc_ids.take(doc_indexes),
                "position": positions,
            }

        return _map_shards(
            self._shards(),
            find_in_shard,
            "offset bigint, doc_id bigint, position bigint",
        )

    def tokens(self, shard_id: int, start: int, stop: int) -> DataFrame:
        """Return the ``token_id`` at each ``offset`` in a range without decoding the full shard."""

        def read_range(shard: Shard) -> dict:
            offsets = np.arange(max(start, 0), min(stop, len(shard.matrix)))
            return {"offset": offsets, "token_id": shard.matrix.access(offsets)}

        shard_df = self._shards().filter(F.col("shard") == shard_id)
        return _map_shards(shard_df, read_range, "offset bigint, token_id bigint")

    def with_start(self, df: DataFrame) -> DataFrame:
        """Add ``start``, the global token offset of each row's ``shard`` and ``offset``."""
        shard_sizes = self._shards().select("shard", "shard_tokens")
        totals = running_totals(
            shard_sizes, [], ["shard"], {"tokens": F.col("shard_tokens")}
        )
        shard_starts = totals.selectExpr(
            "shard", "running_tokens - shard_tokens AS start"
        )
        return df.join(shard_starts, "shard").withColumn(
            "start", F.col("start") + F.col("offset")
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(self.path)


def _map_shards(
    shards: DataFrame, read_shard: Callable[[Shard], dict], schema: str
) -> DataFrame:
    """Apply ``read_shard`` to each shard and prepend a ``shard`` column to its output."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in map(Shard.from_row, batch.to_struct_array()):
                rows = pa.record_batch(read_shard(shard))
                yield rows.add_column(0, "shard", pa.repeat(shard.number, len(rows)))

    return shards.mapInArrow(read_batches, f"shard bigint, {schema}")
