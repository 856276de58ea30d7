"""Tabular classifiers (MLlib) and their scoring.

Fits read the features once per iteration from executors; callers should pass
a materialised (checkpointed or cached) training table, since iterative fits
rescan it many times.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def logistic_regression(max_iter: int = 10, features: str = "features", label: str = "label") -> LogisticRegression:
    """Unregularised logistic regression with standardised features and a fitted intercept."""
    return LogisticRegression(
        featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.0, elasticNetParam=0.0,
        standardization=True, fitIntercept=True, tol=1e-6,
    )


def decision_tree(seed: int = 42, max_depth: int = 5, features: str = "features", label: str = "label") -> DecisionTreeClassifier:
    """One Gini tree; nominal features (indexes, bins) split as categories."""
    return DecisionTreeClassifier(
        featuresCol=features, labelCol=label, maxDepth=max_depth, maxBins=32, impurity="gini", seed=seed
    )


def random_forest(num_trees: int = 50, seed: int = 42, max_depth: int = 5, features: str = "features",
                  label: str = "label") -> RandomForestClassifier:
    """Bootstrap forest of Gini trees."""
    return RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=num_trees, maxDepth=max_depth, maxBins=32,
        impurity="gini", bootstrap=True, seed=seed,
    )


def fit_side_by_side(estimators: Mapping[str, Estimator], train: DataFrame) -> dict[str, Model]:
    """Fit several estimators on one table at the same time, so that each fills the gaps between the others' small jobs."""
    with ThreadPoolExecutor(max(1, len(estimators))) as pool:
        fits = {name: pool.submit(inheritable_thread_target(train.sparkSession)(e.fit), train) for name, e in estimators.items()}
        return {name: fit.result() for name, fit in fits.items()}


def predict_tabular(model, df: DataFrame, positive: int = 1) -> DataFrame:
    """Adds ``prediction`` and ``probability`` (of class ``positive``) as plain doubles."""
    scored = model.transform(df)
    return scored.withColumn(
        "probability", vector_to_array(F.col("probability"))[positive].cast("double")
    ).drop("rawPrediction")
