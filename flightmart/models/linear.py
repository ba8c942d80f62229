"""Regularized linear models over hashed features.

Feature hashing keeps the model size fixed regardless of category cardinality and needs no
vocabulary: null features are skipped and unseen values have no learned coefficient.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.models.fitting import fit
from flightmart.runtime import checkpoint_with_metrics

NUM_HASHED_FEATURES = 1 << 14

# L2 regularization strength, as an equivalent number of rows. It only matters for rare values.
PRIOR_STRENGTH = 5.0

_SOLVER_PARAMS = {"maxIter": 30, "tol": 1e-4, "standardization": False}


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
) -> DataFrame:
    """Add the positive-class ``probability`` to ``scoring_df``; 0.5 without training rows."""
    predictions = _fit_and_apply(
        LogisticRegression(**_SOLVER_PARAMS),
        training_df,
        scoring_df,
        features,
        label_col,
    )
    if predictions is None:
        return scoring_df.withColumn("probability", F.lit(0.5))
    positive_probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(
        *scoring_df.columns, positive_probability.alias("probability")
    )


def predict_value(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
) -> DataFrame:
    """Add a linear regression ``prediction`` to ``scoring_df``; 0 without training rows."""
    estimator = LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS)
    predictions = _fit_and_apply(
        estimator, training_df, scoring_df, features, label_col
    )
    if predictions is None:
        return scoring_df.withColumn("prediction", F.lit(0.0))
    return predictions.select(*scoring_df.columns, "prediction")


def _fit_and_apply(
    estimator: LogisticRegression | LinearRegression,
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Mapping[str, Column],
    label_col: str,
) -> DataFrame | None:
    """Fit on ``training_df`` and score ``scoring_df``. Return None without labeled training rows.

    String features are treated as categorical and numeric ones as continuous. Identical examples
    are aggregated into one weighted row, so the solver does not scan the full training set on
    every iteration. Features should therefore have low cardinality.
    """
    feature_cols = {f"feature_{name}": value for name, value in features.items()}
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    # Classification must also group by label, whereas least squares only needs the mean label.
    group_cols = (
        [*feature_cols, label_col]
        if isinstance(estimator, LogisticRegression)
        else feature_cols
    )
    grouped = (
        training_df.dropna(subset=label_col)
        .withColumns(feature_cols)
        .groupBy(*group_cols)
    )
    examples, metrics = checkpoint_with_metrics(
        grouped.agg(F.avg(label_col).alias("target"), F.count("*").alias("weight")),
        rows=F.sum("weight"),
    )
    if not metrics["rows"]:
        return None
    estimator.setRegParam(PRIOR_STRENGTH / metrics["rows"])
    model = fit(
        estimator.setLabelCol("target").setWeightCol("weight"),
        hasher.transform(examples),
    )
    return model.transform(hasher.transform(scoring_df.withColumns(feature_cols)))
