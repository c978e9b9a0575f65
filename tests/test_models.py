"""Tests that the models beat simple baselines on holdout data, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, isnotnull, to_date, when

from cartlake.models import (
    TRAINING_CUTOFF,
    delivery,
    forecast,
    recommendations,
    review_text,
    segments,
)
from cartlake.models.learning import is_before
from cartlake.reports.orders import BUYER, with_buyer, with_customer
from cartlake.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
    HANDED_OVER_AT,
    PURCHASED_AT,
)
from cartlake.sources.tables import Export
from tests.support import assert_rows, assert_scalable_plan, collect_rows

pytestmark = pytest.mark.usefixtures("checked_writes")


def to_pandas(df) -> pd.DataFrame:
    assert_scalable_plan(df)
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def read_holdout_orders(spark, export_dir):
    return (
        Export(spark, export_dir)
        .entities("orders")
        .where(~is_before(PURCHASED_AT, TRAINING_CUTOFF))
    )


def test_late_delivery_model_meets_auc_threshold(spark, large_export):
    scored = to_pandas(delivery.late_delivery_model(spark, large_export))
    assert roc_auc(scored.is_late, scored.late_probability) >= 0.70


def test_delivery_days_model_beats_holdout_median_baseline(spark, large_export):
    scored = to_pandas(delivery.delivery_days_model(spark, large_export))
    days = scored.delivery_days
    assert (days - scored.predicted_days).abs().mean() <= 0.9 * (
        days - days.median()
    ).abs().mean()


def test_all_holdout_deliveries_are_scored(spark, any_export):
    delivered = read_holdout_orders(spark, any_export).where(isnotnull(DELIVERED_AT))
    late_df = delivery.late_delivery_model(spark, any_export).where(
        "late_probability BETWEEN 0 AND 1"
    )
    assert_rows(
        late_df.select("order_id"),
        collect_rows(delivered.where(isnotnull(ESTIMATED_AT)).select("order_id")),
    )
    days_df = delivery.delivery_days_model(spark, any_export).where(
        "predicted_days BETWEEN 0 AND 1e12"
    )
    valid_deliveries = delivered.where(f"{DELIVERED_AT} >= {PURCHASED_AT}")
    assert_rows(
        days_df.select("order_id"), collect_rows(valid_deliveries.select("order_id"))
    )


def test_post_purchase_timestamps_do_not_leak_into_predictions(spark, small_export):
    orders = delivery.build_shipments(Export(spark, small_export))
    is_holdout = ~is_before(PURCHASED_AT, TRAINING_CUTOFF)
    shifted_timestamps = {
        column: when(is_holdout, expr(f"{column} + INTERVAL 40 DAYS")).otherwise(
            col(column)
        )
        for column in (APPROVED_AT, HANDED_OVER_AT, DELIVERED_AT)
    }
    variants = (orders, orders.withColumns(shifted_timestamps))
    before, after = (
        dict(collect_rows(delivery.predict_lateness(df).drop("is_late")))
        for df in variants
    )
    assert after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize(
    "cutoff", [date(2000, 1, 1), date(2018, 4, 8)], ids=["no past", "few examples"]
)
def test_predictions_are_finite_with_little_or_no_training_data(
    spark, messy_export, cutoff
):
    export = Export(spark, messy_export)
    for predictions in (
        delivery.predict_lateness(delivery.build_shipments(export), cutoff),
        delivery.predict_days(delivery.build_shipments(export), cutoff),
        review_text.predict_low_scores(export.cleaned("reviews"), cutoff),
    ):
        scores = to_pandas(predictions).iloc[:, -1]
        assert len(scores) > 50 and np.isfinite(scores).all()


def test_review_text_model_meets_auc_threshold(spark, large_export):
    scored = to_pandas(review_text.review_text_model(spark, large_export))
    assert roc_auc(scored.is_low, scored.low_probability) >= 0.85


def test_review_prediction_uses_full_text_and_ignores_case_and_label(spark):
    # Synthetic reviews.
    train = [("good", 5), ("bad", 1), ("filler", 1), ("filler", 5)]
    holdout = [
        ("Good", 1),
        ("gOOD", 5),
        ("unheard of", 3),
        ("?!", 3),
        ("filler " * 5000 + "bad", 5),
    ]
    rows = [
        (str(n), "o", score, text, date(2018, 1, 1))
        for n, (text, score) in enumerate(train)
    ]
    rows += [
        (str(n), "o", score, text, date(2018, 7, 1))
        for n, (text, score) in enumerate(holdout)
    ]
    columns = [
        "review_id",
        "order_id",
        "review_score",
        "review_comment_message",
        "review_creation_date",
    ]
    scored = review_text.predict_low_scores(
        spark.createDataFrame(rows, columns)
    ).orderBy("review_id")
    good, good_mixed_case, unseen_tokens, no_tokens, trailing_bad = to_pandas(
        scored
    ).low_probability
    assert good == good_mixed_case < 0.1 and trailing_bad > 0.9
    assert [unseen_tokens, no_tokens] == pytest.approx([0.5, 0.5])


def test_segments_are_compact_and_buyers_are_assigned_to_nearest_centroid(
    spark, small_export
):
    buyers = to_pandas(segments.buyer_segments(spark, small_export))
    features = np.log1p(buyers[list(segments.MEASURES)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(buyers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[buyers.index, buyers.segment].sum()
        <= 0.45 * (features**2).to_numpy().sum()
    )


@pytest.mark.parametrize("buyers", [0, 1, 9])
def test_identical_buyers_share_a_segment(spark, buyers):
    profiles = spark.range(buyers).selectExpr(
        "id", "3 AS recency_days", "1 AS order_count", "-4.5 AS spend"
    )
    assert (
        collect_rows(segments.segment_buyers(profiles).select("segment"))
        == [(0,)] * buyers
    )


def read_orders_with_state(spark, export_dir):
    export = Export(spark, export_dir)
    return with_customer(export.entities("orders"), export, "customer_state")


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, large_export):
    daily_df = (
        read_orders_with_state(spark, large_export)
        .groupBy("customer_state", to_date(PURCHASED_AT))
        .count()
    )
    counts = {
        (state, (day - forecast.FORECAST_START).days): n
        for state, day, n in collect_rows(daily_df)
        if day
    }
    rows = collect_rows(forecast.daily_order_forecast(spark, large_export))
    baseline = [
        counts.get((state, (day - forecast.FORECAST_START).days % 7 - 7), 0)
        for state, day, _, _ in rows
    ]
    assert sum(abs(row[2] - row[3]) for row in rows) <= 0.9 * sum(
        abs(row[2] - n) for row, n in zip(rows, baseline)
    )


def test_forecast_covers_all_training_states_without_leakage(spark, any_export):
    orders = read_orders_with_state(spark, any_export)
    train_df = orders.where(is_before(PURCHASED_AT, forecast.FORECAST_START))
    actuals = Counter(
        collect_rows(orders.select("customer_state", to_date(PURCHASED_AT)))
    )
    train_only_forecast = collect_rows(forecast.forecast_orders(train_df))
    assert (
        len({row[:2] for row in train_only_forecast})
        == 28 * train_df.select("customer_state").distinct().count()
    )
    assert all(0 <= row[3] < float("inf") for row in train_only_forecast)
    assert_rows(
        forecast.forecast_orders(orders),
        [(*row[:2], actuals[row[:2]], row[3]) for row in train_only_forecast],
    )


def test_state_with_only_old_orders_gets_nonzero_forecast(spark):
    state_expr = "IF(id < 300, 'new', 'old') AS customer_state"
    orders = spark.range(1, 600).selectExpr(
        state_expr, f"DATE '2018-12-04' - int(id) AS {PURCHASED_AT}"
    )
    averages = dict(
        collect_rows(
            forecast.forecast_orders(orders)
            .groupBy("customer_state")
            .avg("forecast_orders")
        )
    )
    assert 0 < averages["old"] < averages["new"] and sum(
        averages.values()
    ) == pytest.approx(1)


def get_purchase_histories(spark, export_dir):
    """Return each buyer's products, split into training (before the cutoff) and holdout (on or after it) sets."""
    export = Export(spark, export_dir)
    items = with_buyer(export.entities("orders"), export).join(
        export.cleaned("order_items"), "order_id"
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    df = items.where("product_id IS NOT NULL").select(
        BUYER, "product_id", is_before(PURCHASED_AT, TRAINING_CUTOFF)
    )
    for buyer, product, is_train in collect_rows(df):
        (train if is_train else holdout)[buyer].add(product)
    return train, holdout


def get_recommendations_by_buyer(spark, export_dir):
    recs_df = recommendations.product_recommendations(spark, export_dir)
    assert_scalable_plan(recs_df)
    recs = defaultdict(list)
    for buyer, rank, product in sorted(collect_rows(recs_df)):
        recs[buyer].append(product)
        assert rank == len(recs[buyer])
    return recs


def test_recommends_ten_unpurchased_catalogue_products_per_buyer(spark, any_export):
    train, _ = get_purchase_histories(spark, any_export)
    catalogue = set().union(*train.values())
    recs = get_recommendations_by_buyer(spark, any_export)
    assert set(recs) <= set(train)
    for buyer, purchased in train.items():
        assert (
            len(recs[buyer])
            == len(set(recs[buyer]) & catalogue - purchased)
            == min(10, len(catalogue - purchased))
        )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_export):
    train, holdout = get_purchase_histories(spark, large_export)
    recs = get_recommendations_by_buyer(spark, large_export)
    popular = [
        product
        for product, _ in Counter(
            p for purchased in train.values() for p in purchased
        ).most_common()
    ]

    def recommend_popular(purchased):
        return [
            product
            for product in popular[: len(purchased) + 10]
            if product not in purchased
        ][:10]

    hits = sum(not holdout[buyer].isdisjoint(recs[buyer]) for buyer in train)
    assert hits > sum(
        not holdout[buyer].isdisjoint(recommend_popular(purchased))
        for buyer, purchased in train.items()
    )
