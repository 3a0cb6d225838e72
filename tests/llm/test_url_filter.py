"""Test URL rules on hand-written cases and the n-gram models against a reference implementation.

All URLs are synthetic.
"""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfledger.llm import queries
from shelfledger.llm.url_filter import (
    CALIBRATION_FOLDS,
    UrlRule,
    classify_urls,
    score_urls,
)
from shelfledger.sources.workspace import create_small_df
from tests.llm.support import sort_rows, generate_text, with_conflicting_columns
from tests.support import get_test_data_dir, collect_sorted_rows


def make_pages_df(spark, rows):
    pages_df = create_small_df(spark, list(rows), {"page_id": "long", "url": "string"})
    return with_conflicting_columns(pages_df)


def test_longest_matching_rule_applies_to_hosts_and_subdomains(spark):
    cases = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "ftp://É.com/fr/x://y.com/de/": (
            "É.com",
            "/fr/x://y.com/de/",
            "com/fr/",
            "allow",
        ),
        "://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "http://example.org": ("example.org", "", None),
        "http://example.org?/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "example.org/es/": ("", "", None),
        None: ("", "", None),
    }
    classified_rows = collect_sorted_rows(
        classify_urls(make_pages_df(spark, enumerate(cases)), queries.URL_RULES)
    )
    for row, expected in zip(classified_rows, cases.values(), strict=True):
        assert row[1 : 1 + len(expected)] == expected
        assert row[4] in ("allow", "block")


def test_scores_match_interpolated_ngram_models(spark):
    rng, order = random.Random(2), 3
    urls = {
        generate_text(seed, 2, "ab/🙂"): rng.choice(["allow", "block", None])
        for seed in range(60)
    }
    urls[""] = None
    examples_df = create_small_df(
        spark, list(urls.items()), {"url": "string", "verdict": "string"}
    )
    training_rows = examples_df.where(
        F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS)) != 0
    ).collect()

    def extract_ngrams(url):
        padded = "^" * order + url + "$"
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    ngram_counts = defaultdict(Counter)
    for url, verdict in training_rows:
        for context, character in extract_ngrams(url):
            for start in range(order + 1):
                ngram_counts[verdict, context[start:]][character] += 1

    def likelihood(verdict, context, character):
        lower_order_prob = (
            likelihood(verdict, context[1:], character) if context else 1 / 256
        )
        counts = ngram_counts[verdict, context]
        if not counts:
            return lower_order_prob
        return (counts[character] + len(counts) * lower_order_prob) / (
            counts.total() + len(counts)
        )

    scores = score_urls(examples_df, order).collect()
    assert len(scores) == len(urls)
    for url, log_ratio, _ in scores:
        ratios = [
            likelihood("block", *ngram) / likelihood("allow", *ngram)
            for ngram in extract_ngrams(url)
        ]
        assert log_ratio == pytest.approx(sum(map(math.log, ratios)) / len(ratios))


def test_unmatched_urls_are_classified_by_similarity_to_matched_urls(spark):
    paths = {"allow": "library/article", "block": "win-cash-4-free"}
    rules = [UrlRule("allow", "good.test"), UrlRule("block", "junk.test")]
    urls = [
        f"http://{rule.host}/{paths[rule.verdict]}/{i}"
        for rule in rules
        for i in range(99)
    ]
    urls += [f"http://new.example/{path}" for path in paths.values()]
    unmatched_df = classify_urls(make_pages_df(spark, enumerate(urls)), rules).where(
        "rule IS NULL"
    )
    assert [row.verdict for row in sorted(unmatched_df.collect())] == list(paths)


def test_edge_case_rows_are_allowed_without_training_data(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a://b"),
        (3, "a://b"),
        (None, "a://b/" + "c" * 200_000),
    ]
    classified_df = classify_urls(make_pages_df(spark, rows), [])
    expected = sort_rows((page_id, "allow", 0.5) for page_id, _ in rows)
    assert (
        collect_sorted_rows(classified_df, "page_id", "verdict", "block_probability")
        == expected
    )
    assert classify_urls(make_pages_df(spark, []), queries.URL_RULES).collect() == []


def test_block_rule_takes_precedence_on_tie(spark):
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "a://b")]),
        [UrlRule("allow", "b"), UrlRule("block", "b")],
    )
    assert classified_df.first().verdict == "block"


def test_url_verdicts_query_is_calibrated_on_rule_matched_pages(spark):
    matched_pdf = (
        queries.url_verdicts(spark, get_test_data_dir("sf0.1"))
        .where("rule IS NOT NULL")
        .toPandas()
    )
    is_blocked = matched_pdf.verdict == "block"
    assert ((matched_pdf.block_probability > 0.5) == is_blocked).mean() > 0.9
    assert matched_pdf.block_probability.mean() == pytest.approx(
        is_blocked.mean(), abs=0.04
    )
