"""Logistic regression helpers shared by the binary classification models."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PROBABILITY = 0.5


def train_classifier(
    examples: DataFrame, label_col: str
) -> LogisticRegressionModel | None:
    """Fit a model that predicts boolean `label_col` from `features`. Return None on empty input."""
    if examples.isEmpty():
        return None
    labelled = examples.select(
        "features", F.col(label_col).cast("double").alias("label")
    )
    return LogisticRegression(
        regParam=0.001, tol=1e-4, maxIter=50, family="binomial"
    ).fit(labelled)


def with_probability(df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add the positive-class `probability`, using `DEFAULT_PROBABILITY` if there is no model."""
    if model is None:
        return df.withColumn("probability", F.lit(DEFAULT_PROBABILITY))
    return model.transform(df).withColumn(
        "probability", vector_to_array("probability")[1]
    )
