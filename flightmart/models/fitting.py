"""Fit MLlib estimators in a SparkSession shared with ETL jobs."""

from pyspark.ml.wrapper import JavaEstimator, JavaModel
from pyspark.sql import DataFrame


def fit(estimator: JavaEstimator, training_df: DataFrame) -> JavaModel:
    """Fit a model and discard its training summary.

    The summary references the session, which Spark 4.1 cannot serialize once any query has used
    an ``Observation``. Keeping it would prevent the model from being sent to the executors.
    """
    model = estimator.fit(training_df)
    model._java_obj.setSummary(training_df.sparkSession._jvm.scala.Option.empty())
    return model
