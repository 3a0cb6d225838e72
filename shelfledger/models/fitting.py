"""Thin wrappers around MLlib. Fitted regressions are returned as plain column expressions.

Labels, features and weights are SQL expression strings. Null features are treated as 0. Values
are not otherwise sanitized, so callers must convert non-finite values to null.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfledger.functions.values import as_column

# A small L2 penalty keeps the fit well-defined when features are constant or collinear.
RIDGE = 1e-4


def fit_linear(
    train_df: DataFrame, label: str, features: Sequence[str], weight: str
) -> Column:
    """Fit weighted least squares in one pass over non-empty input and return the prediction."""
    estimator = LinearRegression(solver="normal", regParam=RIDGE, weightCol="weight")
    examples = _with_label_and_features(train_df, label, features).withColumn(
        "weight", as_column(weight)
    )
    return _linear_score(estimator.fit(examples), features)


def fit_probability(train_df: DataFrame, label: str, features: Sequence[str]) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label`` is true.

    Falls back to the Laplace-smoothed base rate if either class is missing from the training data.
    """
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(label)).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    estimator = LogisticRegression(regParam=RIDGE, maxIter=30, tol=1e-4)
    model = estimator.fit(_with_label_and_features(train_df, label, features))
    return 1 / (1 + F.exp(-_linear_score(model, features)))


def sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse MLlib vector in the JVM from an array of ``index`` and ``value`` structs."""
    entries = F.sort_array(entries)
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["index"].alias("indices"),
        entries["value"].alias("values"),
    )
    # Only Spark's readers can deserialize this struct to a VectorUDT, so round-trip through JSON.
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def assign_clusters(
    df: DataFrame, vector: Column, num_clusters: int, seed: int
) -> DataFrame:
    """Add ``cluster_no`` by running k-means on ``vector``. ``df`` is scanned multiple times."""
    points = df.withColumn("features", vector)
    # MLlib fails when k exceeds the number of distinct points.
    num_clusters = points.select("features").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return df.withColumn("cluster_no", F.lit(0))
    estimator = KMeans(
        k=num_clusters, seed=seed, maxIter=40, tol=1e-3, predictionCol="cluster_no"
    )
    return estimator.fit(points).transform(points).drop("features")


def _double_or_zero(expression: str) -> Column:
    return as_column(f"coalesce(double({expression}), 0)")


def _with_label_and_features(
    df: DataFrame, label: str, features: Sequence[str]
) -> DataFrame:
    vector = array_to_vector(F.array(*map(_double_or_zero, features)))
    return df.withColumns({"label": _double_or_zero(label), "features": vector})


def _linear_score(model, features: Sequence[str]) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = [
        _double_or_zero(feature) * weight
        for feature, weight in zip(features, weights, strict=True)
    ]
    return sum(terms, F.lit(model.intercept))
