"""Convert raw documents into token shards for training.

Each stage takes a Spark session, the output of the previous stage, and the directory of the corpus
tables, which contains the labels and the benchmark. Every stage except the last preserves its input
schema. Null texts are treated as empty; see the individual operators for other edge cases.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfledger.llm import queries
from shelfledger.llm.corpus import read_table
from shelfledger.llm.decontamination import drop_contaminated
from shelfledger.llm.mixing import Mixture
from shelfledger.session import create_spark_session
from shelfledger.sources.workspace import drop_materialized, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Empty texts are kept, and nothing is dropped if there are no labels."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest id. Empty texts form one group."""
    return queries.NEAR_DUPLICATE_SIMHASH.drop_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark passage. Empty texts and duplicate rows are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample without replacement that matches the target language weights."""
    classifier = queries.train_language_classifier(spark, sf_dir)
    return Mixture(classifier, queries.LANGUAGE_WEIGHTS, max_rate=1).sample(docs)


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row as token ids and return a listing. Empty text yields only the end token."""
    return queries.store_tokens(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_languages),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result as Parquet.

    Shards are written to ``<output>/tokens``, or to a temporary directory that is removed when the
    application exits.
    """
    *filter_stages, (_, encode) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in filter_stages:
        filtered_docs = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(docs)
        docs = filtered_docs
    listing = encode(spark, docs, sf_dir, output)
    drop_materialized(docs)
    return listing


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder in which to make tokens/"
    )
    args = parser.parse_args(argv)
    listing = run(create_spark_session("corpus pipeline"), args.data, args.output)
    listing.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
