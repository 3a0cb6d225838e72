"""Detect benchmark contamination in training text with spaced seeds, using only DataFrame functions.

A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Ma, Tromp and
Li, 2002). A seed shared by a document and a benchmark item is a hit, which is verified by comparing
the surrounding words. The masks form a lossless family (Kucherov, Noé and Roytberg, 2005): for any
placement of the allowed substitutions, at least one mask still matches.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfledger.llm.corpus import join_decisions, row_key, text_or_empty

WORD = r"[\p{L}\p{N}\p{M}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if ``window`` aligned words differ in at most ``substitutions`` positions.

    Words are lowercased runs of letters and digits. A position past the end of a text counts as a
    substitution. ``filter_bits`` sizes the Bloom filter that drops most seeds before the shuffle.
    The filter has at most ``2 ** filter_bits`` rows and works well for ten times that many
    benchmark seeds. More seeds only raise its false positive rate.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")
    filter_bits: int = 20

    def __post_init__(self):
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("Masks must begin and end with 1 and fit into the window.")
        if self.lead + self.window > 63:
            raise ValueError("The window is too long.")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(positions) for placement in placements):
                raise ValueError(
                    f"The masks miss substitutions at the places {positions}."
                )

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per overlapping pair of document ``key`` and benchmark ``item_id``.

    ``matched_words`` counts the matching words in the best window. ``first_word`` and ``last_word``
    are the zero-based bounds of the document's verified seeds. A passage shared by several items is
    attributed to the smallest ``item_id``, so boilerplate does not fan out the join.

    An item too short to fill the window must match exactly. An item shorter than every mask,
    including a null or empty text, matches nothing.
    """
    min_matches = F.least(F.col("n_words"), F.lit(rule.window - rule.substitutions))
    item_seeds = _generate_seeds(benchmark, F.col("item_id"), rule, padding=1)
    seed_index = item_seeds.groupBy(
        "seed", _seed_context(rule).alias("item_context"), min_matches.alias("needed")
    ).agg(F.min("item_id").alias("item_id"))

    cell, bits = _bloom_filter_entry(rule)
    bloom_filter = item_seeds.groupBy(cell.alias("cell")).agg(
        F.bit_or(bits).alias("set_bits")
    )
    might_contain = (cell == F.col("cell")) & (
        F.col("set_bits").bitwiseAND(bits) == bits
    )
    candidates = (
        _generate_seeds(docs, row_key(), rule, padding=0)
        .join(F.broadcast(bloom_filter), might_contain)
        .select(
            "key", "seed", "position", "mask_no", _seed_context(rule).alias("context")
        )
    )

    # Force a sort-merge join. Spark would otherwise estimate the exploded benchmark from its file
    # size and broadcast it.
    hits = candidates.join(seed_index.hint("merge"), "seed")
    mask_length = F.lit([len(mask) for mask in rule.masks])[F.col("mask_no")]
    return (
        hits.withColumn("matched_words", _max_window_matches(rule))
        .filter("matched_words >= needed")
        .groupBy("key", "item_id")
        .agg(
            F.max("matched_words").alias("matched_words"),
            F.min("position").alias("first_word"),
            F.max(F.col("position") + mask_length - 1).alias("last_word"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matching item count (``n_items``).

    ``first_item`` is the smallest matching item id, and ``first_word`` and ``last_word`` span all
    overlaps; all three are null for a clean row. Null and empty texts are clean, as is every row if
    the benchmark is empty. Null ids and duplicate rows are preserved, each checked on its own text.
    """
    by_document = find_overlaps(docs, benchmark, rule).groupBy("key")
    overlaps = by_document.agg(
        F.count("*").alias("n_items"),
        F.min("item_id").alias("first_item"),
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
    )
    joined = docs.select(row_key()).join(overlaps, "key", "left")
    return joined.selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "first_item",
        "first_word",
        "last_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` reports as clean, with all their columns."""
    contaminated_keys = find_overlaps(docs, benchmark, rule).select("key").distinct()
    return join_decisions(docs, contaminated_keys, "left_anti").select("row.*")


def _generate_seeds(
    texts: DataFrame, id_col: Column, rule: OverlapRule, padding: int
) -> DataFrame:
    """Generate a ``seed`` per word ``position`` and ``mask_no``, along with the text's word hashes.

    The hash array is padded so that every seed has a full context. Spark's generated code shares
    the array across a text's seeds, so it is copied only for seeds that pass filtering.
    """
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD), 0)
    hashed = texts.select(
        id_col, F.transform(words, lambda word: F.xxhash64(word)).alias("words")
    )
    pad_value = F.lit(padding).cast("bigint")
    pad_arrays = [
        F.array_repeat(pad_value, count) for count in (rule.lead, rule.window)
    ]
    padded = hashed.withColumns(
        {
            "n_words": F.size("words"),
            "words": F.concat(pad_arrays[0], "words", pad_arrays[1]),
        }
    )
    position = F.col("position")

    def build_seed(mask_no: int, mask: str) -> Column:
        hashes = [
            F.get("words", position + (rule.lead + offset))
            for offset in _mask_offsets(mask)
        ]
        return F.when(
            position + len(mask) <= F.col("n_words"),
            F.xxhash64(F.lit(mask_no), *hashes),
        )

    seeds = F.array(
        *[build_seed(mask_no, mask) for mask_no, mask in enumerate(rule.masks)]
    )
    return (
        padded.withColumn("position", F.explode(F.sequence(F.lit(0), "n_words")))
        .select("*", F.posexplode(seeds).alias("mask_no", "seed"))
        .filter("seed IS NOT NULL")
    )


def _seed_context(rule: OverlapRule) -> Column:
    return F.slice("words", F.col("position") + 1, rule.lead + rule.window)


def _bloom_filter_entry(rule: OverlapRule) -> tuple[Column, Column]:
    """Return a seed's Bloom filter cell index and a bitmask of the three bits it sets."""
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    return F.shiftrightunsigned("seed", 64 - rule.filter_bits), F.expr(bits)


def _max_window_matches(rule: OverlapRule) -> Column:
    """Return the maximum number of matching words in any window of a hit's two contexts."""
    match_bitmap = reduce(
        operator.add,
        [
            F.expr(
                f"IF(context[{offset}] = item_context[{offset}], {1 << offset}L, 0L)"
            )
            for offset in range(rule.lead + rule.window)
        ],
    )
    windows = [((1 << rule.window) - 1) << shift for shift in range(rule.lead + 1)]
    return F.transform(
        F.array(match_bitmap),
        lambda bitmap: F.array_max(
            F.array(*[F.bit_count(bitmap.bitwiseAND(w)) for w in windows])
        ),
    )[0]
