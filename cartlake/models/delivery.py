"""Predict, at purchase time, how long a delivery will take and whether it will be late."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr

from cartlake.functions.times import SECONDS_PER_DAY, elapsed_seconds_sql
from cartlake.models import TRAINING_CUTOFF
from cartlake.models.learning import is_before, fit_and_score
from cartlake.operators.dedup import first_non_null
from cartlake.operators.frames import drop_null_keys
from cartlake.plans import star
from cartlake.reports.orders import with_product
from cartlake.reports.places import ROUTE_INPUTS, with_route
from cartlake.schemas import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT
from cartlake.sources.tables import Tables, open_tables

REGULARIZATION = 1e-4

# Cap on log values, so that an outlier weight or date can't make a prediction infinite.
_MAX_LOG = 20

# Only features known at purchase time. Order status, approval, carrier handover and delivery are excluded.
_NUMERIC_FEATURES = (
    f"{elapsed_seconds_sql(PURCHASED_AT, ESTIMATED_AT)} / {SECONDS_PER_DAY}",
    "distance_km",
    "units",
    "weight_g",
    "freight",
)
_BOOLEAN_FEATURES = (
    *[f"{feature} IS NULL" for feature in _NUMERIC_FEATURES],
    "customer_state = seller_state",
    f"weekday(date({PURCHASED_AT})) >= 4",
    f"month(date({PURCHASED_AT})) >= 11",
)


def build_shipments(tables: Tables) -> DataFrame:
    """Return delivered orders with their parcel attributes and shipping distance."""
    items = drop_null_keys(tables.cleaned_by("order_items", "order_id"), "order_id")
    parcels = (
        with_product(items, tables, "product_weight_g")
        .groupBy("order_id")
        .agg(
            first_non_null("seller_id"),
            count("*").alias("units"),
            expr("sum(double(product_weight_g)) AS weight_g"),
            avg("freight_value").alias("freight"),
        )
    )
    return with_route(
        drop_null_keys(tables.entities("orders"), PURCHASED_AT, DELIVERED_AT),
        parcels,
        tables,
    )


def _clamp_log_sql(log_sql: str) -> str:
    return f"least(greatest({log_sql}, 0D), {_MAX_LOG}D)"


def _build_examples(orders: DataFrame, target: Column) -> DataFrame:
    features = [
        "zeroifnull(distance_km) / 1000",
        *[_clamp_log_sql(f"log1p({feature})") for feature in _NUMERIC_FEATURES],
        *[f"IF({flag}, 1D, 0D)" for flag in _BOOLEAN_FEATURES],
    ]
    return orders.select(
        "order_id",
        PURCHASED_AT,
        target,
        expr(f"array({', '.join(features)}) AS inputs"),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("inputs"))


def _linear_predictor_sql(
    model: LinearRegressionModel | LogisticRegressionModel,
) -> str:
    """Render a linear model as a Spark SQL expression, which keeps scoring within whole-stage codegen."""
    terms = [
        f"{weight!r}D * inputs[{index}]"
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    return " + ".join([f"{model.intercept!r}D", *terms])


def predict_lateness(orders: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Fit a logistic regression and return ``late_probability`` and ``is_late`` for orders on or after ``cutoff``."""

    def fit_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(
            _with_features(train_df)
        )
        return test_df.selectExpr(
            "*", f"1 / (1 + exp(-({_linear_predictor_sql(model)}))) AS score"
        )

    examples = _build_examples(
        drop_null_keys(orders, ESTIMATED_AT), star.is_late().alias("is_late")
    )
    scored = fit_and_score(
        examples, "is_late", is_before(PURCHASED_AT, cutoff), fit_predict
    )
    return scored.selectExpr("order_id", "is_late", "score AS late_probability")


def predict_days(orders: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Fit a linear regression and return ``predicted_days`` and ``delivery_days`` for orders on or after ``cutoff``.

    The target is log-transformed so that the long tail of slow deliveries doesn't inflate predictions.
    """

    def fit_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        model = LinearRegression(regParam=REGULARIZATION, solver="normal").fit(
            _with_features(train_df)
        )
        return test_df.selectExpr("*", f"{_linear_predictor_sql(model)} AS score")

    examples = _build_examples(
        orders.where(star.delivery_days() >= 0),
        star.delivery_days().alias("delivery_days"),
    )
    scored = fit_and_score(
        examples, "log1p(delivery_days)", is_before(PURCHASED_AT, cutoff), fit_predict
    )
    return scored.selectExpr(
        "order_id",
        "delivery_days",
        f"expm1({_clamp_log_sql('score')}) AS predicted_days",
    )


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical orders and predict which new orders will miss their estimated delivery date."""
    return predict_lateness(
        build_shipments(open_tables(spark, data_dir, *ROUTE_INPUTS, "products"))
    )


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical orders and predict the delivery time of new orders in days."""
    return predict_days(
        build_shipments(open_tables(spark, data_dir, *ROUTE_INPUTS, "products"))
    )
