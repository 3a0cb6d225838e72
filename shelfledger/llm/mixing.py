"""Resample a corpus to target domain weights by soft membership, using only DataFrame functions.

A document's source says little about its content, and one text may span several domains. A
classifier therefore assigns each document a posterior over the domains, and its tokens count
towards them proportionally. Projected gradient descent then fits one sampling rate per document so
that each domain's expected token count meets its target. Tokens are whitespace-delimited words.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfledger.llm.corpus import join_decisions, row_key, text_or_empty
from shelfledger.sources.workspace import drop_materialized, materialize

# Together these limit the broadcast weights to 64 MiB.
WORD_HASH_BUCKETS = 1 << 17
MAX_DOMAINS = 64

_STEPS_PER_TABLE = 10


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words. ``weights`` has one row per non-empty bucket."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame

    @classmethod
    def train(cls, labelled: DataFrame, smoothing: float = 0.1) -> "DomainClassifier":
        """Train on ``text`` and ``label``, skipping rows with a null label or no words."""
        words = labelled.filter("label IS NOT NULL").select(
            F.col("label").cast("string"), F.explode(_words()).alias("word")
        )
        counts = materialize(
            words.groupBy("label", _word_bucket()).count(), "word-counts"
        )
        totals = dict(
            counts.groupBy("label").sum("count").limit(MAX_DOMAINS + 1).collect()
        )
        if len(totals) > MAX_DOMAINS:
            raise ValueError(f"The labels name more than {MAX_DOMAINS} domains.")

        def log_likelihood(domain: str) -> Column:
            count = F.sum(F.when(F.col("label") == domain, F.col("count")).otherwise(0))
            return F.log(
                (count + smoothing) / (totals[domain] + smoothing * WORD_HASH_BUCKETS)
            )

        domains = tuple(sorted(totals))
        weights = counts.groupBy("slot").agg(
            _double_array(map(log_likelihood, domains)).alias("weights")
        )
        log_priors = tuple(
            math.log(totals[domain] / sum(totals.values())) for domain in domains
        )
        return cls(domains, log_priors, weights)

    def posteriors(self, docs: DataFrame, evidence_words: int = 8) -> DataFrame:
        """Return ``n_rows``, the per-row ``n_tokens`` and the ``posterior`` for each ``key``.

        Words are not independent, so a text's log-likelihood is scaled to at most
        ``evidence_words`` average words. This keeps the posterior of a mixed-domain text from
        saturating. A text with no known words gets the prior.
        """
        # Compute the key in a separate select; alongside the explode it would run once per word.
        texts = docs.select(row_key(), "text")
        words = texts.select(
            "key", F.posexplode_outer(_words()).alias("position", "word")
        )
        weighted = words.select("key.*", "position", _word_bucket()).join(
            F.broadcast(self.weights), "slot", "left"
        )
        domain_indices = range(len(self.domains))
        sums = weighted.groupBy("doc_id", "text_hash").agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_rows"),
            F.count("position").alias("words"),
            F.count("weights").alias("known_words"),
            _double_array(F.sum(F.col("weights")[i]) for i in domain_indices).alias(
                "sums"
            ),
        )
        damping = F.greatest(F.col("known_words") / evidence_words, F.col("n_rows"))
        logits = _double_array(
            F.coalesce(F.col("sums")[i] / damping, F.lit(0.0)) + self.log_priors[i]
            for i in domain_indices
        )
        exp_logits = F.transform(
            "logits", lambda logit: F.exp(logit - F.array_max("logits"))
        )
        exp_sum = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        return (
            sums.withColumn("logits", logits)
            .withColumn("odds", exp_logits)
            .select(
                F.struct("doc_id", "text_hash").alias("key"),
                "n_rows",
                F.expr("words DIV n_rows").alias("n_tokens"),
                F.transform("odds", lambda x: x / exp_sum).alias("posterior"),
            )
        )


@dataclass(frozen=True)
class Mixture:
    """Target token ``weights`` for the domains of a ``classifier``.

    Unlisted domains get zero weight, and domains unknown to the classifier are dropped before the
    weights are normalised. Sampling rates are capped at ``max_rate``; 1 disables upsampling.
    ``total_tokens`` defaults to the corpus size, limited by what the scarcest domain can support
    under ``max_rate``. If the targets cannot all be met, the least-squares solution is used.
    """

    classifier: DomainClassifier
    weights: Mapping[str, float]
    max_rate: float = 4.0
    total_tokens: int | None = None
    seed: int = 0
    tolerance: float = 1e-4
    max_steps: int = 200

    def __post_init__(self):
        if (
            min(self.weights.values(), default=0) < 0
            or not 0 < self.max_rate < math.inf
        ):
            raise ValueError(
                "Weights must not be negative, and max_rate must be positive."
            )

    def rates(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, domain ``posterior``, ``rate`` and ``copies``.

        ``copies`` is the rate stochastically rounded using a seeded hash of the row key, so it is
        unbiased and deterministic across retries. Duplicate rows, including those with a null id,
        round the same way. Null and empty texts have no tokens and get the rate of a text with no
        known words. If no target domain has tokens, every rate is 1. Empty input returns no rows.
        """
        posterior = F.map_from_arrays(F.lit(list(self.classifier.domains)), "posterior")
        return _repeat_rows(self._decide(docs), F.col("n_rows")).select(
            "key.doc_id",
            "n_tokens",
            posterior.cast("map<string, double>").alias("posterior"),
            "rate",
            "copies",
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row ``copies`` times (see ``rates``), with all its columns."""
        copy_counts = self._decide(docs).filter("copies <> 1").select("key", "copies")
        joined = join_decisions(docs, copy_counts, "left")
        return _repeat_rows(joined, F.coalesce("copies", F.lit(1))).select("row.*")

    def _decide(self, docs: DataFrame) -> DataFrame:
        posteriors = materialize(self.classifier.posteriors(docs), "posteriors")
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "key"), 11) / float(
            1 << 53
        )
        return self._fit(posteriors).withColumn(
            "copies", F.floor(F.col("rate") + uniform).cast("int")
        )

    def _fit(self, posteriors: DataFrame) -> DataFrame:
        """Add the ``rate`` minimising ``(expected - target) ** 2 / available`` summed over domains.

        A document's per-token gradient is the dot product of its posterior and the domains'
        relative errors, and a step size of 1 is safe. Each step therefore needs one aggregation,
        returning one value per domain. Nesterov momentum speeds up convergence when domains overlap.
        """
        rates = posteriors.withColumn("rate", F.lit(1.0))
        available = self._expected_tokens(rates)
        targets = self._targets(rates, available)
        if targets is None:
            return rates

        initial_rate = min(sum(targets) / sum(available), self.max_rate)
        rates = posteriors.withColumns(
            {"rate": F.lit(initial_rate), "last_rate": F.lit(initial_rate)}
        )
        expected = prev_expected = [initial_rate * tokens for tokens in available]
        checkpoint = posteriors
        for step in range(self.max_steps):
            momentum = step / (step + 3)
            errors = [
                (curr + momentum * (curr - prev) - target) / (tokens or 1)
                for curr, prev, target, tokens in zip(
                    expected, prev_expected, targets, available
                )
            ]
            lookahead = F.col("rate") + momentum * (F.col("rate") - F.col("last_rate"))
            gradient_terms = [
                F.col("posterior")[i] * error for i, error in enumerate(errors)
            ]
            updated = lookahead - reduce(operator.add, gradient_terms)
            projected = F.least(
                F.greatest(updated, F.lit(0.0)), F.lit(float(self.max_rate))
            )
            rates = rates.withColumns({"rate": projected, "last_rate": F.col("rate")})
            if (step + 1) % _STEPS_PER_TABLE == 0:
                rates = materialize(rates, "rates")
                drop_materialized(checkpoint)
                checkpoint = rates

            prev_expected, expected = expected, self._expected_tokens(rates)
            distance = min(
                math.dist(expected, targets), math.dist(expected, prev_expected)
            )
            if distance <= self.tolerance * sum(targets):
                break
        # Materialize to block predicate pushdown. Each step references the previous rate three
        # times, so a pushed-down filter expression would grow exponentially.
        fitted = materialize(rates.drop("last_rate"), "rates")
        drop_materialized(checkpoint)
        return fitted

    def _targets(
        self, rates: DataFrame, available: Sequence[float]
    ) -> list[float] | None:
        """Return each domain's target token count, zero if it has less than one token available."""
        weights = [
            self.weights.get(domain, 0.0) if tokens >= 1 else 0.0
            for domain, tokens in zip(self.classifier.domains, available, strict=True)
        ]
        if not any(weights):
            return None
        shares = [weight / sum(weights) for weight in weights]
        # A domain's small posterior mass in other documents cannot be sampled independently, so
        # square the posteriors to discount it.
        squared = F.transform("posterior", lambda prob: prob * prob)
        usable = self._expected_tokens(rates.withColumn("posterior", squared))
        limits = [
            self.max_rate * tokens / share
            for tokens, share in zip(usable, shares)
            if share
        ]
        total = (
            min(sum(available), *limits)
            if self.total_tokens is None
            else self.total_tokens
        )
        return [total * share for share in shares]

    def _expected_tokens(self, rates: DataFrame) -> list[float]:
        tokens = F.col("n_rows") * F.col("n_tokens") * F.col("rate")
        domain_indices = range(len(self.classifier.domains))
        sums = [F.sum(tokens * F.col("posterior")[i]) for i in domain_indices]
        return [total or 0.0 for total in rates.agg(*sums).first()] if sums else []


def _words() -> Column:
    return F.regexp_extract_all(text_or_empty(), F.lit(r"\S+"), 0)


def _word_bucket() -> Column:
    bucket = F.hash("word").bitwiseAND(WORD_HASH_BUCKETS - 1)
    return F.when(F.col("word").isNotNull(), bucket).alias("slot")


def _double_array(columns) -> Column:
    return F.array(*columns).cast("array<double>")


def _repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    return df.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), n_copies.cast("int")))
    )
