"""Model training and scoring with a time-based train/test split."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from cartlake.scratch import materialize_with_metrics

Learner = Callable[[DataFrame, DataFrame], DataFrame]


def is_before(timestamp_col: str, cutoff: date) -> Column:
    """Return whether a timestamp falls before the ``cutoff`` date, or null if the timestamp is null."""
    return expr(f"date({timestamp_col}) < DATE '{cutoff.isoformat()}'")


def fit_and_score(
    examples: DataFrame, label_sql: str, is_train: Column, fit_predict: Learner
) -> DataFrame:
    """Use ``fit_predict`` to train on the ``is_train`` rows and return the test rows with a ``score`` column.

    Training rows are labeled by the Spark SQL expression ``label_sql``. The examples are materialized first because
    training reads them many times. If the training labels are constant, the score is that label, or 0 if there are none.
    """
    labeled = examples.withColumn("is_past", is_train).selectExpr(
        "*", f"IF(is_past, double({label_sql}), NULL) AS label"
    )
    materialized, label_range = materialize_with_metrics(
        labeled, lowest="min(label)", highest="max(label)"
    )
    train_df = materialized.where("is_past")
    test_df = materialized.where("NOT is_past")
    if label_range.lowest == label_range.highest:
        return test_df.withColumn("score", lit(label_range.lowest or 0.0))
    return fit_predict(train_df, test_df)
