"""Detect license notices using conditional compression.

A text block that contains a template compresses much better when Zstandard uses that template as a
raw dictionary. Blocks around license keywords (cues) are compressed with each template, the
templates are ranked by bytes saved, and the top candidates are diffed against the block word by
word. The diff distinguishes version 2 from version 3, which differ by a single byte.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import Match, SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfledger.llm.corpus import valid_utf8_text
from shelfledger.llm.license_templates import (
    LICENSE_KEYWORDS,
    DISTINGUISHING_WORDS,
    NEGATIONS,
    TEMPLATES,
    TERMS,
    LicenseTemplate,
)
from shelfledger.llm.shipping import ship_library

NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "terms": pa.string(),
            "wording": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "saved_bytes": pa.int32(),
            "missing": pa.list_(pa.string()),
            "added": pa.list_(pa.string()),
        }
    )
)

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
_LIST_NUMBER = re.compile(r"(?m)^\W{0,8}\d\d?[.)] ")
_NEGATION_WINDOW = 3
# Greedy matching with a small minimum match length finds even short names in the dictionary.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 4,
}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_saving: float = 0.4,
    max_changes: float = 0.2,
) -> DataFrame:
    """Return each row's ``doc_id``, confirmed ``licenses``, strictest ``terms`` and ``notices``.

    A template is a candidate if it saves at least ``min_saving`` times the bytes it saves on its
    own text. Each notice has its span in code points and its ``missing`` and ``added`` words, each
    limited to ``max_changes`` times the template's word count. Its ``wording`` is ``exact``, a
    harmless ``variant``, or ``altered`` by a version, name or negation. Altered notices do not count
    towards ``licenses`` or ``terms``. Case, punctuation, line breaks and list numbers are ignored.

    Full texts are scanned without a shuffle. Null and empty texts have no notices and null
    ``terms``. Null ids and duplicate rows are preserved. Empty input returns no rows.
    """
    for template in templates:
        has_cue = any(word.startswith(tuple(cues)) for word in _words(template.text)[0])
        if not has_cue or template.terms not in TERMS:
            raise ValueError(
                f"A template of {template.license} lacks a cue word or known terms."
            )
    ship_library(docs.sparkSession)

    @F.arrow_udf(from_arrow_type(NOTICES_TYPE))
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(templates, tuple(cues), min_saving, max_changes)
        cue_pattern = f"(?:^|[^a-z0-9])(?:{'|'.join(map(re.escape, cues))})"
        for texts in batches:
            cue_mask = pc.match_substring_regex(texts, cue_pattern, ignore_case=True)
            notices = [[] for _ in range(len(texts))]
            for row_index in pc.indices_nonzero(cue_mask).to_pylist():
                notices[row_index].extend(scanner.scan(texts[row_index].as_py()))
            yield pa.array(notices, NOTICES_TYPE)

    confirmed = F.filter("notices", lambda notice: notice["wording"] != "altered")
    terms = F.array_intersect(F.lit(list(reversed(TERMS))), confirmed["terms"])
    return docs.select(
        "doc_id", find_notices(valid_utf8_text()).alias("notices")
    ).select(
        "doc_id",
        F.array_sort(F.array_distinct(confirmed["license"])).alias("licenses"),
        F.get(terms, 0).alias("terms"),
        "notices",
    )


def _words(text: str) -> tuple[tuple[str, ...], list[tuple[int, int]]]:
    """Split text into normalised words and return them with their character spans."""
    unnumbered = _LIST_NUMBER.sub(lambda match: " " * len(match[0]), text)
    spans = [match.span() for match in _WORD.finditer(unnumbered)]
    return (
        tuple(
            text[start:end].lower().replace("licenc", "licens") for start, end in spans
        ),
        spans,
    )


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(dictionary: Sequence[str] = ()) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    if not dictionary:
        return zstandard.ZstdCompressor(compression_params=params)
    raw_dict = zstandard.ZstdCompressionDict(
        _encode_words(dictionary), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _compressed_size(compressor: zstandard.ZstdCompressor, words: Sequence[str]) -> int:
    # Zstandard does not look for matches in the last bytes of its input, and entropy coding starts
    # abruptly on short inputs. An incompressible suffix keeps both from distorting the bytes saved.
    return len(compressor.compress(_encode_words(words) + bytes(range(256))))


@dataclass(frozen=True)
class _TemplateMatch:
    """A template aligned to the word range ``[first, stop)`` of a text."""

    template: LicenseTemplate
    saved_bytes: int
    first: int
    stop: int
    missing: list[str]
    added: list[str]

    @property
    def alters_meaning(self) -> bool:
        changed_words = self.missing + self.added
        return any(
            word in DISTINGUISHING_WORDS or not word.isalpha() for word in changed_words
        )

    @property
    def merit(self) -> tuple[bool, int]:
        n_matched = self.stop - self.first - len(self.added)
        return not self.alters_meaning, n_matched - len(self.missing) - len(self.added)


class _LicenseScanner:
    """Per-task license scanner that holds one compressor for each template."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: tuple[str, ...],
        min_saving: float,
        max_changes: float,
    ):
        self._cues = cues
        self._max_changes = max_changes
        baseline_compressor = _build_compressor()
        self._plain_size = lru_cache(64)(
            lambda block: _compressed_size(baseline_compressor, block)
        )
        self._wordings = {template: _words(template.text)[0] for template in templates}
        self._compressors = {
            key: _build_compressor(words) for key, words in self._wordings.items()
        }
        self._least_saving = {
            key: min_saving * self._saving(key, words)
            for key, words in self._wordings.items()
        }

    def scan(self, text: str) -> Iterator[dict]:
        """Yield the non-overlapping license notices in ``text``, in order."""
        words, spans = _words(text)
        search_start = 0
        for cue_index, word in enumerate(words):
            if cue_index < search_start or not word.startswith(self._cues):
                continue
            best = max(
                self._winners(words, cue_index, search_start),
                key=lambda m: m.merit,
                default=None,
            )
            if best is None:
                continue
            preceding_words = words[
                max(search_start, best.first - _NEGATION_WINDOW) : best.first
            ]
            match_type = "variant" if best.missing or best.added else "exact"
            is_mid_sentence = text[spans[best.first][0]].islower()
            if best.alters_meaning or (
                is_mid_sentence and not NEGATIONS.isdisjoint(preceding_words)
            ):
                match_type = "altered"
            search_start = best.stop
            yield {
                "license": best.template.license,
                "terms": best.template.terms,
                "wording": match_type,
                "start": spans[best.first][0],
                "end": spans[best.stop - 1][1],
                "saved_bytes": best.saved_bytes,
                "missing": best.missing,
                "added": best.added,
            }

    def _saving(self, template: LicenseTemplate, block: tuple[str, ...]) -> int:
        return self._plain_size(block) - _compressed_size(
            self._compressors[template], block
        )

    def _winners(
        self, words: tuple[str, ...], cue_index: int, search_start: int
    ) -> Iterator[_TemplateMatch]:
        """Yield the template matches that cover a cue, in descending order of bytes saved."""
        candidates = []
        for template, template_words in self._wordings.items():
            radius = len(template_words) + int(self._max_changes * len(template_words))
            block = range(
                max(search_start, cue_index - radius),
                min(len(words), cue_index + radius + 1),
            )
            saved_bytes = self._saving(template, words[block.start : block.stop])
            if saved_bytes >= self._least_saving[template]:
                candidates.append((saved_bytes, template, block))

        for saved_bytes, template, block in sorted(
            candidates, key=lambda entry: -entry[0]
        ):
            template_words = self._wordings[template]
            first, stop, missing, added = _diff_words(
                template_words, words[block.start : block.stop]
            )
            within_limit = max(len(missing), len(added)) <= self._max_changes * len(
                template_words
            )
            first = block.start + first
            stop = block.start + stop
            if within_limit and first <= cue_index < stop:
                yield _TemplateMatch(template, saved_bytes, first, stop, missing, added)


def _diff_words(
    template_words: Sequence[str], block: Sequence[str]
) -> tuple[int, int, list[str], list[str]]:
    """Align a template to a block; return its start and stop indices, and missing and added words."""
    runs = SequenceMatcher(
        None, template_words, block, autojunk=False
    ).get_matching_blocks()[:-1]

    def count_net_insertions(left: Match, right: Match) -> int:
        return (right.b - left.b) - (right.a - left.a)

    # Trim spurious matches on common words that happen to appear near the notice.
    while len(runs) > 1 and count_net_insertions(runs[0], runs[1]) > 2 * runs[0].size:
        del runs[0]
    while (
        len(runs) > 1 and count_net_insertions(runs[-2], runs[-1]) > 2 * runs[-1].size
    ):
        del runs[-1]
    if not runs:
        return 0, 0, list(template_words), []

    first = runs[0].b
    stop = runs[-1].b + runs[-1].size
    matched_in_template = {run.a + offset for run in runs for offset in range(run.size)}
    matched_in_block = {run.b + offset for run in runs for offset in range(run.size)}
    missing = [
        word for i, word in enumerate(template_words) if i not in matched_in_template
    ]
    added = [block[i] for i in range(first, stop) if i not in matched_in_block]
    return first, stop, missing, added
