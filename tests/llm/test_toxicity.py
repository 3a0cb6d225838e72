"""Test the string kernel against its definition and the toxicity model on held-out text.

The insults here are nonsense words, made up for the tests.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfledger.llm import queries
from shelfledger.llm.corpus import sample_labelled_docs, read_table
from shelfledger.llm.string_kernel import Landmarks, SubsequenceKernel
from shelfledger.llm.toxicity import ToxicityModel
from shelfledger.sources.workspace import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_selected,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import get_test_data_dir, get_physical_plan, collect_sorted_rows

INSULTS = ["wurstwit", "squoyster", "trusvyx"]
WORDS = [
    "a",
    "ab",
    "banana",
    "bananas",
    "ananas",
    "abcabcabc",
    "été",
    "你好吗",
    "z" * 300,
]


def train(spark, rows):
    return ToxicityModel.train(
        create_small_df(spark, rows, {"text": "string", "label": "int"})
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    vocabulary = [*generate_text(1, 300).split(), "trusvy"]
    sentences = [" ".join(rng.choices(vocabulary, k=9)) for _ in range(500)]
    toxic_rows = [
        (f"{text}, {INSULTS[i % 3]}!", 1) for i, text in enumerate(sentences[:60])
    ]
    near_duplicates = [
        (f"{INSULTS[0]} {generate_text(2, 20)} {i}", 1) for i in range(100)
    ]
    edge_cases = [(None, 1), ("", 0), (INSULTS[0], None)]
    return train(
        spark,
        [
            *toxic_rows,
            *near_duplicates,
            *[(text, 0) for text in sentences[60:]],
            *edge_cases,
        ],
    )


def predict_by_text(spark, model, texts):
    scores_df = model.score(documents(spark, enumerate(texts)))
    return dict(
        zip(
            texts,
            (
                predicted
                for _, predicted in collect_sorted_rows(
                    scores_df, "doc_id", "predicted"
                )
            ),
        )
    )


def test_kernel_counts_gapped_subsequences():
    kernel = SubsequenceKernel(decay=0.6, max_gaps=3, power=2)

    def vectorize(word):
        padded, weights = f"^{word}$", Counter()
        for first in range(len(padded)):
            for middle, last in combinations(
                range(first + 1, min(first + 6, len(padded))), 2
            ):
                weights[padded[first] + padded[middle] + padded[last]] += 0.6 ** (
                    last - first - 2
                )
        norm = math.hypot(*weights.values())
        return Counter({key: weight / norm for key, weight in weights.items()})

    vectors = list(map(vectorize, WORDS))
    expected = [
        [sum(a[key] * b[key] for key in a) ** 2 for b in vectors[:5]] for a in vectors
    ]
    landmarks = Landmarks(kernel, tuple(WORDS[:5]))
    np.testing.assert_allclose(landmarks.similarities(WORDS), expected, atol=1e-5)

    features = landmarks.similarities(WORDS) @ landmarks.whitening
    np.testing.assert_allclose(features @ features[:5].T, expected, atol=1e-4)


def test_detects_obfuscated_insults(spark, model):
    texts = [
        "You WURSTWIT.",
        "w.u.r.s.t.w.i.t",
        "the s q u o y s t e r again",
        "squo*yster",
        "wurrstwit",
        "squoyqster",
        "wurstwits",
        "abc/trusvyx",
        f"{generate_text(3, 50_000)} trusvyx",
        f"{'ab' * 250_000}/trusvyx",
    ]
    assert predict_by_text(spark, model, texts) == dict.fromkeys(texts, 1)


def test_does_not_flag_lookalikes_or_benign_words_from_near_duplicates(spark, model):
    texts = ["trusvy", "wurst wit", generate_text(2, 20)]
    assert predict_by_text(spark, model, texts) == dict.fromkeys(texts, 0)


def test_scores_edge_cases_and_drops_only_toxic_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (5, "wurstwit"), (None, "a (Squoyster)")]
    scores_df = model.score(documents(spark, rows))
    expected = [
        *[(doc_id, None) for doc_id, _ in EDGE_CASE_ROWS],
        (5, "wurstwit"),
        (None, "squoyster"),
    ]
    assert collect_sorted_rows(scores_df, "doc_id", "trigger") == sort_rows(expected)
    for row in scores_df.collect():
        assert 0 < row.score <= 1 and row.predicted == (row.score >= 0.3)
    assert_selected(model.drop_toxic(documents(spark, rows)), EDGE_CASE_ROWS)
    assert get_physical_plan(scores_df).count("worst_word(") == 1
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], [("calm words", 0)] * 3, [("one wurstwit", 1)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, rows):
    assert predict_by_text(spark, train(spark, rows), ["wurstwit"]) == {"wurstwit": 0}


def test_trains_with_only_toxic_examples(spark):
    model = train(spark, [("wurstwit!", 1), ("Wurstwit", 1)])
    assert predict_by_text(spark, model, ["wurstwit", "calm"]) == {
        "wurstwit": 1,
        "calm": 0,
    }


def test_training_sample_size_is_bounded(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in range(50)])
    assert (
        sample_labelled_docs(docs_df, docs_df.select("doc_id", "label"), 20).count()
        == 20
    )


def test_toxicity_scores_query_is_accurate_without_label_leakage(spark, tmp_path):
    """The held-out labels are flipped on disk, so a model trained on them would fail."""
    data_dir = get_test_data_dir("sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")

    scores_df = queries.toxicity_scores(spark, str(tmp_path)).filter("held_out")
    confusion = Counter(
        collect_sorted_rows(scores_df.join(labels_df, "doc_id"), "toxic", "predicted")
    )
    f1_score = (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
    )
    assert f1_score > 0.88
