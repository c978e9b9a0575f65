"""Text classifier that predicts low review scores from review messages."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from cartlake.models import TRAINING_CUTOFF
from cartlake.models.learning import is_before, fit_and_score
from cartlake.reports.orders import LOW_SCORE
from cartlake.sources.tables import open_tables

WORD_BUCKETS = 2**18
# Keep this small: most hash buckets are empty, and each one still adds this much to a class's token count.
SMOOTHING = 0.01

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"


def _fit_predict(past: DataFrame, future: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(hashing_tf.transform(past))
    return model.transform(hashing_tf.transform(future)).withColumn(
        "score", vector_to_array("probability")[1]
    )


def predict_low_scores(reviews: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Predict ``low_probability`` for reviews from ``cutoff`` on, using Naive Bayes on all word and emoji tokens.

    Feature hashing avoids collecting a vocabulary, so training is a single aggregation.
    """
    examples = reviews.where(
        "review_comment_message != '' AND review_score BETWEEN 1 AND 5"
    ).selectExpr(
        "review_id",
        "order_id",
        "review_creation_date",
        f"review_score <= {LOW_SCORE} AS is_low",
        f"regexp_extract_all(upper(review_comment_message), r'{_TOKEN_PATTERN}', 0) AS words",
    )
    scored = fit_and_score(
        examples, "is_low", is_before("review_creation_date", cutoff), _fit_predict
    )
    return scored.selectExpr(
        "review_id", "order_id", "is_low", "score AS low_probability"
    )


def review_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical reviews and predict which new messages have a review score of 2 or less."""
    return predict_low_scores(open_tables(spark, data_dir).cleaned("reviews"))
