"""Rule-based URL classification, with character language models as a fallback.

URLs allowed and blocked by the rules each train a variable-order Markov model with Witten-Bell
smoothing. A URL's score is its mean log-likelihood ratio per character, and Platt scaling on
held-out URLs converts that to a block probability. The models are n-gram count tables over the
full input; scoring joins against them and never collects them to the driver.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfledger.operators.joins import broadcast_if_small, lookup_join
from shelfledger.sources.workspace import materialize

VERDICTS = ("allow", "block")
CALIBRATION_FOLDS = 5
MAX_BROADCAST_GRAMS = 500_000

# Uniform prior probability of a character, shared by both models.
_BASE_PROBABILITY = 1 / 256
_BEGIN, _END = "\x02", "\x03"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"A rule's verdict must be one of {VERDICTS}.")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], order: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and scores for each ``url``.

    The longest matching rule takes precedence, with ties going to the block rule. If none matches,
    ``rule`` is null and the URL is blocked if its ``block_probability`` exceeds ``threshold``.

    Null URLs are treated as empty. URLs without ``://`` get an empty host and path and fall back
    to the models. Null ids and duplicate rows are preserved; empty input gives no rows.
    """
    page_urls = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    examples = _apply_rules(page_urls.select("url").distinct(), rules).select(
        "url", "verdict"
    )
    scores = score_urls(examples, order)
    model_verdict = F.when(F.col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    return lookup_join(_apply_rules(page_urls, rules), scores, ["url"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", model_verdict).alias("verdict"),
        "log_ratio",
        "block_probability",
    )


def score_urls(examples: DataFrame, order: int = 4) -> DataFrame:
    """Train on each distinct ``url`` that has a ``verdict``, then score all URLs.

    ``log_ratio`` is positive when the block model gives the higher likelihood, using contexts of
    up to ``order`` characters. A fifth of the labelled URLs is held out to calibrate
    ``block_probability``. Without labelled URLs, the ratio is 0 and the probability is 0.5.
    """
    is_held_out = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) == 0
    urls = examples.withColumns(
        {"held_out": is_held_out, "digest": F.unhex(F.md5("url"))}
    )
    urls = materialize(urls.repartition("digest"), "urls")

    padded_url = F.concat(F.lit(_BEGIN * order), "url", F.lit(_END))
    ngram_array = F.regexp_extract_all(
        padded_url, F.lit(f"(?s)(?=(.{{{order + 1}}}))."), 1
    )
    ngrams = urls.withColumn("gram", F.explode(ngram_array))
    weights = materialize(_gram_log_ratios(ngrams, order), "gram-weights")
    # Spark estimates the exploded URLs' size from their file and might otherwise broadcast them.
    weighted = ngrams.hint("merge").join(
        broadcast_if_small(weights, MAX_BROADCAST_GRAMS), "gram"
    )
    log_ratios = weighted.groupBy("digest").agg(F.avg("log_ratio").alias("log_ratio"))
    scored = materialize(urls.join(log_ratios, "digest"), "url-scores")

    slope, intercept = _fit_platt_scaling(
        scored.filter("held_out AND verdict IS NOT NULL")
    )
    probability = 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
    return scored.select("url", "log_ratio", probability.alias("block_probability"))


def _apply_rules(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path = (F.regexp_extract("url", _HOST_AND_PATH, group) for group in (1, 2))
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    match = F.when(F.lit(False), F.array().cast("array<string>"))
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
    ):
        is_match = rule.fits(F.col("host"), F.col("path"))
        match = match.when(is_match, F.lit([rule.name, rule.verdict]))
    parsed = df.withColumns({"host": host, "path": path})
    return parsed.withColumns({"rule": match[0], "verdict": match[1]})


def _gram_log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the block/allow log-likelihood ratio for the last character of each ``gram``.

    N-grams seen only outside the training set are kept with zero counts, so all get a ratio.
    """
    train_filters = {
        verdict: ~F.col("held_out") & (F.col("verdict") == verdict)
        for verdict in VERDICTS
    }
    counts = ngrams.groupBy("gram").agg(
        *[F.count_if(train_filters[name]).alias(name) for name in VERDICTS]
    )
    suffixes = (
        materialize(counts, "gram-counts")
        .withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
        .withColumn("suffix", F.right("gram", F.col("depth") + 1))
    )
    levels = (
        suffixes.groupBy("suffix", "depth")
        .agg(*[F.sum(verdict).alias(verdict) for verdict in VERDICTS])
        .select(
            "suffix", F.struct("depth", *map(_witten_bell, VERDICTS)).alias("level")
        )
    )
    backoff_chains = (
        lookup_join(
            suffixes.select("gram", "suffix"), levels.hint("merge"), ["suffix"], "inner"
        )
        .groupBy("gram")
        .agg(F.array_sort(F.collect_list("level")).alias("levels"))
    )

    def interpolate_probability(verdict: str) -> Column:
        return F.aggregate(
            "levels",
            F.lit(_BASE_PROBABILITY),
            lambda acc, level: level[verdict]["own"] + level[verdict]["escape"] * acc,
        )

    log_ratio = F.log(
        interpolate_probability("block") / interpolate_probability("allow")
    )
    return backoff_chains.select("gram", log_ratio.alias("log_ratio"))


def _witten_bell(verdict: str) -> Column:
    """Return a character's discounted probability (``own``) and the backoff weight (``escape``).

    The backoff weight grows with the number of distinct characters seen after the context, and is
    1 for an unseen context. Each window partition has at most one row per character.
    """
    context_window = Window.partitionBy(F.left("suffix", F.col("depth")))
    distinct_chars = F.count_if(F.col(verdict) > 0).over(context_window)
    denominator = F.sum(verdict).over(context_window) + distinct_chars
    return F.struct(
        F.coalesce(F.try_divide(verdict, denominator), F.lit(0.0)).alias("own"),
        F.coalesce(F.try_divide(distinct_chars, denominator), F.lit(1.0)).alias(
            "escape"
        ),
    ).alias(verdict)


def _fit_platt_scaling(
    holdout_df: DataFrame, l2_penalty: float = 0.1
) -> tuple[float, float]:
    """Fit a logistic slope and intercept, lightly regularized towards 1 and 0 respectively.

    All rows contribute through a histogram of scores rounded to two decimals. The number of bins
    is bounded because each score is a mean of log count ratios.
    """
    bins = holdout_df.groupBy(F.round("log_ratio", 2)).agg(
        F.count("*"), F.count_if(F.col("verdict") == "block")
    )
    scores, counts, block_counts = np.array(bins.collect(), float).reshape(-1, 3).T
    features = np.column_stack([scores, np.ones_like(scores)])
    prior, coefs = np.array([1.0, 0.0]), np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * probs - block_counts) + l2_penalty * (
            coefs - prior
        )
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient)
    return float(coefs[0]), float(coefs[1])
