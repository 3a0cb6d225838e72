"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

A label only indicates whether a text contains an insult somewhere, so each text is treated as a
bag of words, as in multiple-instance learning (Andrews, Tsochantaridis and Hofmann, 2002): every
word in a clean text is negative, and a toxic text has at least one positive word. The SVM is
trained on words, and a text's score is its maximum word score, regardless of length.

The kernel tolerates inserted letters. Letters separated by punctuation or spaces, as in
``w.o.r.d`` and ``w o r d``, are also scored as a single word.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfledger.llm.batches import WordCache, balanced_slices, rebatch_by_bytes
from shelfledger.llm.corpus import valid_utf8_text
from shelfledger.llm.shipping import ship_library
from shelfledger.llm.string_kernel import Landmarks, StringMachine, SubsequenceKernel
from shelfledger.sources.workspace import drop_materialized, materialize

BATCH_BYTES = 8 << 20
# Scores are sigmoid(SCORE_SLOPE * margin), so margins of -1 and 1 map to 0.02 and 0.98.
SCORE_SLOPE = 4.0

# Longer letter sequences are scored in chunks to bound the kernel's memory usage.
_MAX_LETTERS = 64
_LETTERS = re.compile(rf"[^\W\d_]{{1,{_MAX_LETTERS}}}")
_MIN_SPACED_LETTERS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The counts limit the data collected and the model size.

    A word is a toxic candidate if it occurs in at least two distinct toxic texts and at least
    ``min_toxic_share`` of its texts are toxic. The SVM is trained on up to ``witnesses`` toxic
    words, selected from the top ``suspects`` candidates, and up to ``clean_words`` clean words:
    the most frequent ones and those most similar to the toxic words.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    min_toxic_share: float = 0.9
    suspects: int = 20_000
    witnesses: int = 512
    clean_words: int = 20_000
    clean_landmarks: int = 192
    cost: float = 100.0


class ToxicityModel:
    """Word-level toxicity classifier. Without an SVM (no usable labels), all texts score clean."""

    def __init__(self, classifier: StringMachine | None):
        self.machine = classifier

    @classmethod
    def train(
        cls, labelled_df: DataFrame, config: TrainingConfig | None = None
    ) -> "ToxicityModel":
        """Train on a bounded word sample from ``text`` and ``label`` (1: toxic), ignoring nulls."""
        config = config or TrainingConfig()
        ship_library(labelled_df.sparkSession)
        word_stats = materialize(
            _word_statistics(labelled_df, config.min_toxic_share), "labelled-words"
        )
        toxic_words = _select_toxic_words(word_stats, config)
        if not toxic_words:
            return cls(None)
        clean_words = _select_clean_words(
            word_stats, Landmarks(config.kernel, tuple(toxic_words)), config
        )
        drop_materialized(word_stats)
        return cls(_fit_classifier(toxic_words, clean_words, config))

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and the ``trigger`` word per row.

        ``predicted`` is 1 at or above ``threshold``; otherwise it is 0 and ``trigger`` is null.
        Scoring uses only the text, without truncation, and needs no shuffle. Null and empty texts
        get the minimum score. Null ids and duplicate rows are preserved; empty input gives no rows.
        """
        is_toxic = F.col("worst.score") >= threshold
        return self._with_worst_word(docs.select("doc_id", "text")).select(
            "row.doc_id",
            "worst.score",
            is_toxic.cast("int").alias("predicted"),
            F.when(is_toxic, F.col("worst.word")).alias("trigger"),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all input columns."""
        return (
            self._with_worst_word(docs)
            .filter(F.col("worst.score") < threshold)
            .select("row.*")
        )

    def _with_worst_word(self, docs: DataFrame) -> DataFrame:
        ship_library(docs.sparkSession)
        # Broadcast the model so its word cache persists for the lifetime of each Python worker.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            ToxicityModel(self.machine)
        )

        @F.arrow_udf("score double, word string")
        def score_texts(texts: pa.Array) -> pa.Array:
            chunks = balanced_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
            return pa.concat_arrays(
                [broadcast_model.value.worst_words(texts[chunk]) for chunk in chunks]
            )

        return docs.select(
            F.struct("*").alias("row"), score_texts(valid_utf8_text()).alias("worst")
        )

    def worst_words(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` and its highest-scoring ``word``."""
        words, text_indices = _split_words(texts)
        margins = self._memo(words).to_numpy()
        max_margins = np.full(len(texts), -1, np.float32)
        np.maximum.at(max_margins, text_indices, margins)
        word_indices = np.full(len(texts), -1)
        max_indices = np.flatnonzero(margins == max_margins[text_indices])
        word_indices[text_indices[max_indices]] = max_indices
        scores = 1 / (1 + np.exp(-SCORE_SLOPE * max_margins.astype(float)))
        top_words = words.take(pa.array(word_indices, mask=word_indices < 0))
        return pa.StructArray.from_arrays(
            [pa.array(scores), top_words], ["score", "word"]
        )

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._word_margins)

    def _word_margins(self, words: list[str]) -> pa.Array:
        margins = np.full(len(words), -1, np.float32)
        pairs = [
            (i, variant)
            for i, word in enumerate(words)
            for variant in _word_variants(word)
        ]
        if pairs and self.machine is not None:
            word_indices, variants = zip(*pairs, strict=True)
            np.maximum.at(
                margins, np.array(word_indices), self.machine.margins(variants)
            )
        return pa.array(margins)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return lowercase words with outer punctuation stripped, and each word's source text index.

    Runs of at least ``_MIN_SPACED_LETTERS`` single characters are joined and added as extra words.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = pc.ascii_trim(tokens.flatten(), string.punctuation)
    text_indices = tokens.value_parent_indices().to_numpy()

    is_single_char = pc.utf8_length(words).to_numpy() == 1
    joins_next = (
        is_single_char[:-1]
        & is_single_char[1:]
        & (text_indices[:-1] == text_indices[1:])
    )
    bounds = np.flatnonzero(np.diff(joins_next, prepend=False, append=False)).reshape(
        -1, 2
    )
    runs = bounds[bounds[:, 1] - bounds[:, 0] + 1 >= _MIN_SPACED_LETTERS]
    joined_words = [
        "".join(words[first : last + 1].to_pylist()) for first, last in runs
    ]
    all_words = pa.concat_arrays([words, pa.array(joined_words, words.type)])
    return all_words, np.concatenate([text_indices, text_indices[runs[:, 0]]])


def _word_variants(word: str) -> list[str]:
    """Return the word's letter runs, plus their concatenation if there are several."""
    runs = _LETTERS.findall(word)
    return runs + _LETTERS.findall("".join(runs)) if len(runs) > 1 else runs


def _word_statistics(labelled_df: DataFrame, min_toxic_share: float) -> DataFrame:
    """Count ``clean`` and ``toxic`` texts per ``word``, keeping bag ids for toxic candidates."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            words, text_indices = _split_words(batch["text"])
            is_short = pc.less_equal(pc.utf8_length(words), _MAX_LETTERS)
            postings = pa.table({"word": words, "owner": text_indices})
            postings = postings.filter(pc.and_(pc.utf8_is_alpha(words), is_short))
            postings = postings.group_by(
                ["word", "owner"], use_threads=False
            ).aggregate([])
            postings = postings.append_column(
                "bag", batch["bag"].take(postings["owner"])
            )
            by_bag = postings.group_by(["word", "bag"], use_threads=False)
            counts = by_bag.aggregate([("owner", "count")])
            yield from counts.select(["word", "bag", "owner_count"]).to_batches()

    # Each distinct toxic text is a bag. Clean texts share the null bag and are aggregated map-side.
    texts = labelled_df.filter("label IS NOT NULL").select(
        valid_utf8_text().alias("text"), "label"
    )
    bags = texts.select(
        "text", F.when(F.col("label") == 1, F.xxhash64("text")).alias("bag")
    )
    word_stats = (
        bags.mapInArrow(count_words, "word string, bag bigint, owner_count bigint")
        .repartition("word")
        .groupBy("word")
        .agg(
            F.expr("sum(IF(bag IS NULL, owner_count, 0)) AS clean"),
            F.collect_set("bag").alias("bags"),
        )
        .withColumn("toxic", F.size("bags"))
    )
    is_candidate = (F.col("toxic") >= 2) & F.expr(
        f"toxic >= {min_toxic_share} * (toxic + clean)"
    )
    return word_stats.withColumn("bags", F.when(is_candidate, F.col("bags")))


def _select_toxic_words(word_stats: DataFrame, config: TrainingConfig) -> list[str]:
    """Select the candidate words that explain the toxic labels, highest coverage gain first.

    Rare words often become candidates by chance, especially in near-duplicate toxic texts. Greedy
    set cover selects only the words needed to cover the texts. Other candidates are added if their
    support is too high to be chance, counting texts with the same cover words only once.
    """
    candidates = word_stats.filter("bags IS NOT NULL").orderBy(F.desc("toxic"), "word")
    bags_by_word = {
        row.word: set(row.bags) for row in candidates.limit(config.suspects).collect()
    }
    if not bags_by_word:
        return []
    cover = _greedy_cover(bags_by_word, config.witnesses)

    vocab_size, n_toxic, n_clean = word_stats.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    min_support = math.log(10 * vocab_size) / math.log(
        (n_toxic + n_clean + 1) / n_toxic
    )
    cover_by_bag = _words_by_bag({word: bags_by_word[word] for word in cover})
    support = {
        word: len({tuple(cover_by_bag[bag]) for bag in bags})
        for word, bags in bags_by_word.items()
    }
    significant_words = [word for word in bags_by_word if support[word] >= min_support]
    return list(dict.fromkeys(cover + significant_words))[: config.witnesses]


def _words_by_bag(bags_by_word: Mapping[str, set[int]]) -> dict[int, list[str]]:
    words_by_bag = defaultdict(list)
    for word, bags in bags_by_word.items():
        for bag in bags:
            words_by_bag[bag].append(word)
    return words_by_bag


def _greedy_cover(bags_by_word: Mapping[str, set[int]], limit: int) -> list[str]:
    """Select up to ``limit`` words by greedy set cover, each covering at least two new texts."""
    words_by_bag = _words_by_bag(bags_by_word)
    gains = Counter({word: len(bags) for word, bags in bags_by_word.items()})
    cover = []
    while len(cover) < limit and (best := gains.most_common(1)[0])[1] >= 2:
        cover.append(best[0])
        for bag in bags_by_word[best[0]]:
            gains.subtract(words_by_bag.pop(bag, ()))
    return cover


def _select_clean_words(
    word_stats: DataFrame, toxic_landmarks: Landmarks, config: TrainingConfig
) -> list[str]:
    """Select clean words: first those most similar to the toxic words, then the most frequent."""
    scorer = StringMachine(
        toxic_landmarks, np.ones(len(toxic_landmarks.strings), np.float32), 0.0
    )

    @F.arrow_udf("float")
    def score_similarity(words: pa.Array) -> pa.Array:
        return pa.array(scorer.margins(words.to_pylist()))

    clean_words = word_stats.filter("clean > 0 AND bags IS NULL").select(
        "word", "clean"
    )
    clean_words = clean_words.withColumn(
        "likeness", F.round(score_similarity("word"), 5)
    )
    subsets = [
        clean_words.orderBy(F.desc(metric), "word").limit(config.clean_words // 2)
        for metric in ("likeness", "clean")
    ]
    return list(
        dict.fromkeys(row.word for df in subsets for row in df.select("word").collect())
    )


def _fit_classifier(
    toxic_words: list[str], clean_words: list[str], config: TrainingConfig
) -> StringMachine:
    """Fit the SVM, then refit with the hard negatives (top-scoring clean words) as extra landmarks.

    The training set is augmented with toxic words that have one letter doubled or inserted, at a
    tenth of the cost. This widens each word's decision region as far as similar clean words allow.
    """
    augmented_words = {
        word[:i] + letter + word[i:]
        for word in toxic_words
        for i in range(1, len(word))
        for letter in (word[i], "x")
    }
    augmented_words = sorted(augmented_words.difference(clean_words, toxic_words))
    sizes = [len(toxic_words), len(augmented_words), len(clean_words)]
    labels = np.repeat([1, 1, -1], sizes)
    costs = config.cost * np.repeat([1, 0.1, 1], sizes)

    def fit(landmarks: list[str]) -> StringMachine:
        basis = Landmarks(config.kernel, tuple(landmarks))
        return StringMachine.fit(
            basis, toxic_words + augmented_words + clean_words, labels, costs
        )

    hard_negatives = np.argsort(-fit(toxic_words).margins(clean_words), kind="stable")[
        : config.clean_landmarks
    ]
    return fit(toxic_words + [clean_words[i] for i in hard_negatives])
