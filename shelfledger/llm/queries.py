"""Predefined corpus jobs. Each takes a SparkSession and the directory of the corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfledger.llm.corpus import sample_labelled_docs, read_table
from shelfledger.llm.decontamination import flag_contaminated
from shelfledger.llm.exact_dedup import find_exact_duplicates
from shelfledger.llm.licenses import scan_licenses
from shelfledger.llm.mixing import DomainClassifier, Mixture
from shelfledger.llm.simhash import SimHash
from shelfledger.llm.token_counts import count_tokens
from shelfledger.llm.token_store import TokenStore
from shelfledger.llm.tokenizer import tokenizer_path
from shelfledger.llm.toxicity import ToxicityModel
from shelfledger.llm.url_filter import UrlRule, classify_urls
from shelfledger.sources.workspace import resolve_output_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.3
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, radius=3)
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}

# Maximum number of labelled documents used to train each classifier.
TOXICITY_TRAINING_ROWS = 20_000
DOMAIN_TRAINING_ROWS = 10_000


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page URL by longest matching rule, else by similarity to matched URLs."""
    return classify_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 4,096-token context."""
    tokenizer_file = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_file, limit=4096
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license notices and their most restrictive terms."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with byte-identical text, marking the largest id in each group as kept."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"), keep="largest")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    scores = train_toxicity_model(spark, sf_dir).score(docs, TOXICITY_THRESHOLD)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "trigger"
    )


def train_toxicity_model(
    spark: SparkSession, sf_dir: str, max_rows: int = TOXICITY_TRAINING_ROWS
) -> ToxicityModel:
    """Train on up to ``max_rows`` labels. A quarter of all ids is held out for evaluation."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    training_labels = labels.filter(~_is_held_out()).selectExpr(
        "doc_id", "toxic AS label"
    )
    return ToxicityModel.train(sample_labelled_docs(docs, training_labels, max_rows))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document sampling rates that meet the language weights at the same corpus size."""
    mixture = Mixture(train_language_classifier(spark, sf_dir), LANGUAGE_WEIGHTS)
    return mixture.rates(read_table(spark, sf_dir, "documents"))


def train_language_classifier(
    spark: SparkSession, sf_dir: str, max_rows: int = DOMAIN_TRAINING_ROWS
) -> DomainClassifier:
    """Train a ``lang`` classifier on up to ``max_rows`` documents labelled as high quality."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    languages = docs.selectExpr("doc_id", "lang AS label")
    training_labels = languages.join(
        labels.filter("quality = 1").select("doc_id"), "doc_id", "left_semi"
    )
    return DomainClassifier.train(sample_labelled_docs(docs, training_labels, max_rows))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return NEAR_DUPLICATE_SIMHASH.groups(read_table(spark, sf_dir, "documents"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, even with a few words changed."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def token_shards(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token shards and return a manifest of the stored documents."""
    return store_tokens(read_table(spark, sf_dir, "documents"), output)


def store_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``<output>/tokens``, then read back each document's start, length and checksum."""
    store = TokenStore(
        docs.sparkSession, resolve_output_path(docs.sparkSession, output, "tokens")
    )
    store.write(
        docs, tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksums = store.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return store.with_start(checksums).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
