"""Pretrained tokenizers, broadcast to the executors and loaded once per Python worker."""

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from shelfledger.llm.batches import WordCache
from shelfledger.llm.shipping import ship_library
from shelfledger.sources import filesystem

MAX_FILE_BYTES = 128 << 20
TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

# A single space between two letters: no merge, normalisation or special token spans it.
_WORD_GAP = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
_WORDS_PER_CALL = 256
_CHUNK_CHARS = 8192
# An optimisation is enabled only if it leaves the tokenizer's output for this text unchanged.
_PROBE_TEXT = (
    " One of the  best, in a\tway\n\nisn't it ΟΔΟΣ été 12 345 in New York 你好 世界 \r\n "
    "cafe\u0301 \U00013000\U00013001 end "
)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast["TextEncoder"]:
    """Broadcast a tokenizers ``.json`` or sentencepiece ``.model`` file of at most 128 MiB.

    ``path`` is a local path or any URI that Spark can read.
    """
    content = (
        filesystem.read_file(spark, path) if "://" in path else Path(path).read_bytes()
    )
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer.")
    encoder_classes = {".json": TokenizersEncoder, ".model": SentencePieceEncoder}
    if (suffix := Path(path).suffix) not in encoder_classes:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
    ship_library(spark)
    return spark.sparkContext.broadcast(encoder_classes[suffix](content))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return filesystem.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(ABC):
    """A tokenizer that adds no special tokens and neither truncates nor pads."""

    def __init__(self, content: bytes):
        self._content = content

    @abstractmethod
    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, using a single call to the tokenizer library."""

    def count_batch(self, texts: list[str]) -> list[int]:
        """Return the number of tokens in each text."""
        return [len(ids) for ids in self.encode_batch(texts)]

    def split(self, text: str, chunk_chars: int) -> Iterator[str]:
        """Split a text into chunks whose concatenated tokens match those of the full text.

        A chunk ends at the first safe boundary after ``chunk_chars``, or at the end of the text.
        """
        start = 0
        if self._gap_skip is not None:
            while boundary := _WORD_GAP.search(text, start + chunk_chars):
                yield text[start : boundary.start()]
                start = boundary.start() + self._gap_skip
        yield text[start:]

    def encode_column(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text in a column, which must not contain nulls."""
        chunk_ids = (
            self.encode_batch(list(self.split(text, 4096)))
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.fromiter(chain.from_iterable(ids), np.uint32) for ids in chunk_ids],
            TOKEN_IDS_TYPE,
        )

    @cached_property
    def _gap_skip(self) -> int | None:
        """1 if the tokenizer adds a prefix space, 0 if not, or None if splitting is unsafe."""
        expected_ids = self.encode_batch([_PROBE_TEXT])[0]
        first, *rest = _WORD_GAP.split(_PROBE_TEXT)
        for skip, prefix in enumerate((" ", "")):
            chunk_ids = self.encode_batch([first, *[prefix + chunk for chunk in rest]])
            if (
                list(chain.from_iterable(chunk_ids)) == expected_ids
                and not self._has_phrase_tokens()
            ):
                return skip
        return None

    @abstractmethod
    def _has_phrase_tokens(self) -> bool:
        """Return whether any token can span two words."""


class SentencePieceEncoder(TextEncoder):
    """Encoder backed by a SentencePiece ``.model`` file."""

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def count_batch(self, texts: list[str]) -> list[int]:
        """Count tokens, chunking even long texts without word boundaries (Chinese, number lists)."""
        if (
            all(len(text) <= _CHUNK_CHARS for text in texts)
            or not self._stretches_add_up
        ):
            return super().count_batch(texts)
        short_texts = [text if len(text) <= _CHUNK_CHARS else "" for text in texts]
        counts = super().count_batch(short_texts)
        for index, text in enumerate(texts):
            if len(text) > _CHUNK_CHARS:
                counts[index] = self._count_in_stretches(text, _CHUNK_CHARS)
        return counts

    def _count_in_stretches(self, text: str, chunk_chars: int) -> int:
        """Count tokens in chunks, splitting between characters that are not adjacent in any piece.

        Each chunk overlaps the previous one by one character. That character absorbs the prefix
        space added by the model, and its tokens are subtracted from the total.
        """
        total, start, end = 0, 0, chunk_chars
        while end < len(text):
            if text[end - 1 : end + 1].replace(" ", "▁") in self._joined_pairs:
                end += 1
                continue
            chunk_ids, overlap_ids = self.encode_batch([text[start:end], text[end - 1]])
            total += len(chunk_ids) - len(overlap_ids)
            start, end = end - 1, end + chunk_chars
        return total + len(self.encode_batch([text[start:]])[0])

    @cached_property
    def _stretches_add_up(self) -> bool:
        """Whether chunked counts are exact; false if spaces, accents or unknown characters merge."""
        prefixes = [_PROBE_TEXT[:end] for end in range(1, len(_PROBE_TEXT) + 1)]
        expected_counts = [len(ids) for ids in self.encode_batch(prefixes)]
        return [
            self._count_in_stretches(text, 1) for text in prefixes
        ] == expected_counts

    @cached_property
    def _joined_pairs(self) -> set[str]:
        return {
            first + second
            for piece in self._pieces()
            for first, second in pairwise(piece)
        }

    def _has_phrase_tokens(self) -> bool:
        return any("▁" in piece.lstrip("▁") for piece in self._pieces())

    def _pieces(self) -> Iterator[str]:
        return map(self._model.id_to_piece, range(len(self._model)))


class TokenizersEncoder(TextEncoder):
    """Encoder backed by a Hugging Face tokenizers ``.json`` file."""

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        # A task has one core; the library would otherwise start a thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        return model

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def count_batch(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self._model.encode_batch_fast(texts, add_special_tokens=False))
        )

    def encode_column(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode a column, caching ids per distinct word if the tokenizer drops whitespace."""
        if self._memo is None:
            return super().encode_column(texts)
        words = pc.ascii_split_whitespace(texts)
        ids = self._memo(words.flatten())
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(words.offsets), ids.values
        )

    def _has_phrase_tokens(self) -> bool:
        return any(
            re.search(r"[A-Za-z][ ▁Ġ]", token) for token in self._model.get_vocab()
        )

    @cached_property
    def _memo(self) -> WordCache | None:
        expected_ids, *ids_per_word = self.encode_batch(
            [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        if (
            expected_ids != list(chain.from_iterable(ids_per_word))
            or self._has_phrase_tokens()
        ):
            return None
        return WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        """Encode each word batch as one text to halve the cost, then split the ids by offset."""
        encoded = [pa.array([], TOKEN_IDS_TYPE)]
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._model.encode(" ".join(batch), add_special_tokens=False)
            word_starts = np.cumsum([0, *[len(word) + 1 for word in batch]])
            token_offsets = np.searchsorted(
                [start for start, _ in encoding.offsets], word_starts
            )
            ids = np.array(encoding.ids, np.uint32)
            encoded.append(pa.LargeListArray.from_arrays(token_offsets, ids))
        return pa.concat_arrays(encoded)
