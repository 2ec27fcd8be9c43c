"""Logistic regression shared by the page type and conversion models."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from pagetide.sources import scratch

DEFAULT_PROBABILITY = 0.5


def with_probability(df: DataFrame, train_df: DataFrame, penalty: float) -> DataFrame:
    """Fit on the `features` and `label` of `train_df`, and add the predicted `probability` of label 1 to `df`.

    `penalty` is the precision of a normal prior on the weights, so regularisation weakens as the training set grows.
    If the training set does not contain both classes, no model is fitted and every probability is 0.5.
    """
    num_rows, num_classes = train_df.agg(count("*"), count_distinct("label")).first()
    if num_classes < 2:
        return df.withColumn("probability", lit(DEFAULT_PROBABILITY))
    fitted = LogisticRegression(
        regParam=penalty / num_rows, standardization=False, maxIter=30, tol=1e-4
    ).fit(train_df)
    # Save and reload: a newly fitted model references the session, which isn't serialisable after observing a metric.
    path = scratch.new_path(df.sparkSession, "model")
    fitted.save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias("probability")
    )
