"""Helpers for fitting, saving and applying Spark ML models.

Examples with identical features are aggregated into one weighted row. With low-cardinality
features, this bounds the size of the training set regardless of how much history there is.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.functions.vocabulary import PLAN_NAMES
from revspine.sinks.tables import VersionedFolder
from revspine.workspace import materialize

_PRIOR_WEIGHT = 0.01
_REGULARIZATION = 1e-4


def feature_array(features: Sequence[Column]) -> Column:
    """Build the ``features`` column as an array of doubles, replacing nulls with 0."""
    zero = F.lit(0.0)
    return F.array(
        *(F.coalesce(feature.cast("double"), zero) for feature in features)
    ).alias("features")


def tier_number() -> Column:
    """Return the plan's 1-based tier index, or 0 for an unrecognized plan name."""
    return F.array_position(F.lit(list(PLAN_NAMES)), F.col("plan_name"))


def fit_classifier(
    df: DataFrame, features: Sequence[Column], label: str, folder: str
) -> Model:
    """Fit and save a logistic regression model."""
    weighted_df = df.groupBy(
        feature_array(features), F.col(label).cast("double").alias("label")
    ).count()
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION, maxIter=50
    )
    return fit_and_save(
        estimator, _with_prior_examples(weighted_df, len(features)), folder
    )


def fit_regression(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    weight: Column,
    folder: str,
) -> Model:
    """Fit and save a weighted least-squares regression model."""
    weighted_df = df.groupBy(feature_array(features)).agg(
        (F.sum(label * weight) / F.sum(weight)).alias("label"),
        F.sum(weight).alias("count"),
    )
    estimator = LinearRegression(
        weightCol="count", regParam=_REGULARIZATION, solver="normal"
    )
    return fit_and_save(
        estimator, _with_prior_examples(weighted_df, len(features)), folder
    )


def fit_and_save(estimator: Estimator, train_df: DataFrame, folder: str) -> Model:
    """Fit and save a model, then return the reloaded copy. ``train_df`` must have a ``features`` array column."""
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.col("features")))
    )
    store = VersionedFolder(train_df.sparkSession, folder)
    store.save(model.save)
    return type(model).load(store.latest().path)


def predict(model: Model, df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Return ``df`` with the model's output columns appended."""
    return model.transform(
        df.withColumn("features", array_to_vector(feature_array(features)))
    ).drop("features")


def positive_probability() -> Column:
    """Extract the positive-class probability from a classifier's output."""
    return vector_to_array(F.col("probability"))[1]


def _with_prior_examples(weighted_df: DataFrame, num_features: int) -> DataFrame:
    """Materialize the examples and add two low-weight rows with all-zero features, so fitting works on empty input."""
    prior_df = weighted_df.sparkSession.range(0, 2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), num_features),
        F.col("id").cast("double"),
        F.lit(_PRIOR_WEIGHT),
    )
    return materialize(weighted_df, "examples").union(prior_df)
