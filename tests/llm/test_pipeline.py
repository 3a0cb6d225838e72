"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfledger.llm.corpus import read_table
from shelfledger.llm.mixing import Mixture
from shelfledger.llm.queries import LANGUAGE_WEIGHTS, train_language_classifier
from shelfledger.llm.token_store import TokenStore
from shelfledger.sources.workspace import materialize
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import get_test_data_dir, collect_sorted_rows


def run_stages_individually(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir), name)
    return results


def test_each_stage_removes_expected_documents(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    docs_df = read_table(spark, data_dir, "documents")
    *stage_dfs, manifest_df = run_stages_individually(spark, docs_df, data_dir).values()
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    raw, non_toxic, deduped, decontaminated, sampled = (
        set(df.collect()) for df in (docs_df, *stage_dfs)
    )
    assert raw > non_toxic > deduped > decontaminated > sampled and len(
        decontaminated
    ) > 0.75 * len(raw)

    toxic_by_id = dict(
        collect_sorted_rows(read_table(spark, data_dir, "labels"), "doc_id", "toxic")
    )
    dropped_labels = [
        toxic_by_id[row.doc_id] for row in raw - non_toxic if row.doc_id in toxic_by_id
    ]
    assert sum(dropped_labels) > 0.9 * len(dropped_labels) and sum(
        dropped_labels
    ) > 0.75 * sum(toxic_by_id.values())

    assert len({row.text for row in deduped}) == len(deduped)

    items = [row.text for row in read_table(spark, data_dir, "benchmark").collect()]
    assert decontaminated == {
        row for row in deduped if not any(item in row.text for item in items)
    }

    # Check the rates, since a sample of a few hundred texts can be several percentage points off.
    mixture = Mixture(
        train_language_classifier(spark, data_dir), LANGUAGE_WEIGHTS, max_rate=1
    )
    rates = mixture.rates(stage_dfs[2]).collect()
    tokens = Counter()
    for row in rates:
        tokens.update(
            {
                lang: row.rate * row.n_tokens * prob
                for lang, prob in row.posterior.items()
            }
        )
    shares = {lang: count / tokens.total() for lang, count in tokens.items()}
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.001)
    assert {row.doc_id for row in sampled} == {
        row.doc_id for row in rates if row.copies
    }

    assert collect_sorted_rows(manifest_df, "doc_id") == sorted(
        (row.doc_id,) for row in sampled
    )

    corpus_pipeline.main(["--data", data_dir, "--output", str(tmp_path)])
    stored_df = TokenStore(spark, str(tmp_path / "tokens")).documents()
    assert collect_sorted_rows(stored_df, "doc_id", "n_tokens") == collect_sorted_rows(
        manifest_df, "doc_id", "n_tokens"
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, rows):
    docs_df = documents(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    *filter_stages, encode = (stage for _, stage in corpus_pipeline.STAGES)
    for stage in filter_stages:
        result = stage(spark, docs_df, get_test_data_dir("sf0.001"))
        assert result.dtypes == docs_df.dtypes
        result = set(collect_sorted_rows(result, "doc_id", "text"))
        assert result <= set(rows) and bool(result) == bool(rows)
    assert encode(spark, docs_df, get_test_data_dir("sf0.001")).count() == len(rows)
