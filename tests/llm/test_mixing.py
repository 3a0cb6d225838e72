"""Test that sampling rates meet the target weights in expectation and samples follow the rates."""

import random

import numpy as np
import pytest

from shelfledger.llm import queries
from shelfledger.llm.corpus import read_table
from shelfledger.llm.mixing import DomainClassifier, Mixture
from shelfledger.sources.workspace import create_small_df
from tests.llm.support import EDGE_CASE_ROWS, assert_selected, documents, sort_rows
from tests.support import get_test_data_dir, get_physical_plan, collect_sorted_rows

WORDS_BY_DOMAIN = {
    "code": "def return class".split(),
    "law": "court clause".split(),
    "web": ["click"],
}


def make_labelled_df(spark, rows):
    return create_small_df(spark, rows, {"text": "string", "label": "string"})


def generate_domain_text(rng, **words):
    return " ".join(
        word
        for domain, k in words.items()
        for word in rng.choices(WORDS_BY_DOMAIN[domain], k=k)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (" ".join(words * (60 // len(words))), domain)
        for domain, words in WORDS_BY_DOMAIN.items()
    ]
    return DomainClassifier.train(
        make_labelled_df(spark, [*rows, (None, "law"), ("def", None)])
    )


def compute_expected_tokens(rates_df):
    rows = rates_df.collect()
    return {
        domain: sum(row.rate * row.n_tokens * row.posterior[domain] for row in rows)
        for domain in WORDS_BY_DOMAIN
    }


def test_mixed_documents_count_towards_each_of_their_domains(spark, classifier):
    texts = ["click " * 10] * 60 + ["def class " * 5] * 10 + ["court clause " * 5] * 10
    texts += ["def court " * 5] * 20
    mixture = Mixture(
        classifier, {"code": 5, "law": 3, "web": 2, "absent": 9}, max_rate=10
    )
    rates_df = mixture.rates(documents(spark, enumerate(texts)))
    assert compute_expected_tokens(rates_df) == pytest.approx(
        {"code": 500, "law": 300, "web": 200}, rel=2e-3
    )
    posterior = rates_df.filter("doc_id = 99").first().posterior
    assert 0.1 < posterior["code"] < 0.9 and posterior["code"] + posterior[
        "law"
    ] == pytest.approx(1)


def test_rate_filter_is_not_pushed_down_through_gradient_steps(spark, classifier):
    docs_df = documents(spark, [(1, "def court " * 50), (2, "court " * 100)])
    rates_df = Mixture(classifier, {"code": 1}, tolerance=0, max_steps=9).rates(docs_df)
    assert "greatest" not in get_physical_plan(rates_df.filter("copies <> 1"))


def test_infeasible_targets_get_optimal_rates_within_bounds(spark, classifier):
    """Code occurs only in a mixed code/law document, so law is sampled despite its zero weight."""
    docs_df = documents(
        spark, [(1, "def court " * 50), (2, "court " * 100), (3, "click " * 100)]
    )
    mixture = Mixture(
        classifier, {"code": 1, "web": 1}, total_tokens=200, tolerance=1e-6
    )
    mixed, law, web = sorted(mixture.rates(docs_df).collect())
    code_share = mixed.posterior["code"]
    rate_grid = np.linspace(0, 4, 4001)
    errors = (rate_grid * code_share - 1) ** 2 / code_share
    errors += (rate_grid * (1 - code_share)) ** 2 / (2 - code_share)
    assert (mixed.rate, law.rate, web.rate) == pytest.approx(
        (rate_grid[errors.argmin()], 0, 1), 0.01
    )


def test_sample_matches_weights_with_and_without_upsampling(spark, classifier):
    rng = random.Random(1)
    domains = ["web"] * 2000 + ["code"] * 500 + ["law"] * 500
    docs_df = documents(
        spark,
        [
            (i, generate_domain_text(rng, **{domain: 9}))
            for i, domain in enumerate(domains)
        ],
    )
    for max_rate, expected_size in [(4, 1000), (1, 500)]:
        mixture = Mixture(classifier, dict.fromkeys(WORDS_BY_DOMAIN, 1), max_rate)
        sampled_ids = [
            doc_id
            for (doc_id,) in collect_sorted_rows(mixture.sample(docs_df), "doc_id")
        ]
        sizes = [
            sum(domains[doc_id] == domain for doc_id in sampled_ids)
            for domain in WORDS_BY_DOMAIN
        ]
        assert sizes == pytest.approx([expected_size] * 3, rel=0.1)
        assert (len(set(sampled_ids)) == len(sampled_ids)) == (max_rate == 1)
    assert collect_sorted_rows(mixture.sample(docs_df.repartition(5)), "doc_id") == [
        (doc_id,) for doc_id in sampled_ids
    ]


def test_assigns_rate_to_every_edge_case_row(spark, classifier):
    rates_df = Mixture(classifier, dict.fromkeys(WORDS_BY_DOMAIN, 1)).rates(
        documents(spark, EDGE_CASE_ROWS)
    )
    token_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(rates_df, "doc_id", "n_tokens") == sort_rows(
        token_counts
    )
    for row in rates_df.collect():
        assert 0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1
        assert sum(row.posterior.values()) == pytest.approx(1)


def test_classifier_scales_to_text_with_millions_of_words(spark, classifier):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "repeat('def ', int(id) + 3000000) AS text"
    )
    (row,) = classifier.posteriors(docs_df).collect()
    assert (row.n_tokens, row.posterior[0]) == (3_000_000, pytest.approx(1))


def test_sampling_is_noop_with_no_labels_or_empty_input(spark, classifier):
    untrained = Mixture(
        DomainClassifier.train(make_labelled_df(spark, [])), {"code": 1}
    )
    assert_selected(untrained.sample(documents(spark, EDGE_CASE_ROWS)), EDGE_CASE_ROWS)
    assert {
        row.rate for row in untrained.rates(documents(spark, EDGE_CASE_ROWS)).collect()
    } == {1}
    assert_selected(Mixture(classifier, {"code": 1}).sample(documents(spark, [])), [])


def test_query_classifies_unlabelled_documents_and_meets_language_weights(spark):
    data_dir = get_test_data_dir("sf0.01")
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rows = (
        queries.mixing_rates(spark, data_dir)
        .join(docs_df, "doc_id")
        .join(labels_df, "doc_id", "left")
    )
    rows = rows.collect()
    held_out = [row for row in rows if row.quality != 1]
    assert (
        np.mean(
            [max(row.posterior, key=row.posterior.get) == row.lang for row in held_out]
        )
        > 0.95
    )
    total_tokens = sum(row.n_tokens for row in rows)
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        tokens = sum(row.rate * row.n_tokens * row.posterior[language] for row in rows)
        assert tokens == pytest.approx(weight * total_tokens, rel=2e-3)
