"""Exact token counts. Only the counts are returned to Spark, not the token ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.llm.batches import balanced_slices
from shelfledger.llm.corpus import valid_utf8_text, text_or_empty
from shelfledger.llm.tokenizer import TextEncoder, broadcast_tokenizer


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 4096,
    part_chars: int = 2048,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_tokens`` and token ``over_limit`` flag.

    Texts are split into chunks of about ``part_chars`` at boundaries that no token crosses, and the
    chunks are encoded in batches of about ``batch_bytes``. Neither setting affects the counts; they
    bound the tokenizer's memory, except for a span with no such boundary. No shuffle is required.

    Null text is treated as empty and has no tokens. Rows are counted independently, so null ids and
    duplicate rows are preserved, and empty input returns an empty result.
    """
    encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = balanced_slices(
                pc.binary_length(texts).to_numpy(), 8 * batch_bytes
            )
            counts = [
                _count_batch_tokens(encoder.value, texts[rows], part_chars, batch_bytes)
                for rows in slices
            ]
            yield pa.array(np.concatenate(counts))

    return docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        token_count(valid_utf8_text()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def _count_batch_tokens(
    encoder: TextEncoder, texts: pa.Array, part_chars: int, batch_bytes: int
) -> np.ndarray:
    row_indexes, chunks = [], []
    for row_index, text in enumerate(texts.to_pylist()):
        for chunk in encoder.split(text, part_chars):
            row_indexes.append(row_index)
            chunks.append(chunk)
    counts = np.zeros(len(texts), np.int64)
    chunk_bytes = np.array([len(chunk.encode()) for chunk in chunks])
    for batch in balanced_slices(chunk_bytes, batch_bytes):
        np.add.at(counts, row_indexes[batch], encoder.count_batch(chunks[batch]))
    return counts
