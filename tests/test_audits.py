"""Test the reports that reconcile or correct dashboard metrics against hand-calculated cases."""

import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cartlake.plans.indicators import monthly_revenue
from cartlake.quality.reconciliation import revenue_bridge
from cartlake.quality.spellings import city_spellings, find_canonical_spellings
from cartlake.reports.fulfilment import delivery_curve
from cartlake.sources.tables import Export
from tests.made_up import write_export
from tests.support import assert_rows, assert_scalable_plan


def test_revenue_bridge_reconciles_exported_payments_with_dashboard_revenue(
    spark, messy_export
):
    outcomes = {
        row.outcome: row for row in revenue_bridge(spark, messy_export).collect()
    }
    assert (
        sum(row.payment_count for row in outcomes.values())
        == Export(spark, messy_export).stored("payments").count()
    )
    (revenue,) = monthly_revenue(spark, messy_export).agg(F.sum("receita")).first()
    assert float(outcomes["in_revenue"].amount) == pytest.approx(revenue)


def test_delivery_curve_treats_open_orders_as_right_censored(spark, tmp_path):
    orders = [
        ("quick", "delivered", "2018-01-01", "2018-01-03"),
        ("slow", "delivered", "2018-01-01", "2018-01-06"),
        ("watched for 9 days", "shipped", "2018-01-01", None),
        ("watched for 3 days", None, "2018-01-07", None),
        ("latest", "created", "2018-01-10", None),
        ("never coming", "canceled", "2018-01-01", None),
        ("before its purchase", "delivered", "2018-01-05", "2018-01-04"),
        ("undated", "delivered", None, "2018-01-04"),
    ]
    rows = [
        (order_id, None, status, purchased, None, None, delivered, None)
        for order_id, status, purchased, delivered in orders
    ]
    curve_df = delivery_curve(spark, write_export(tmp_path, orders=rows))
    assert_rows(curve_df, [(None, 2, 4, 1, 1 / 4), (None, 5, 2, 1, 1 - 3 / 4 * 1 / 2)])


def test_canonical_spellings_ignore_case_accents_and_unicode_composition(
    spark, like_a_cluster
):
    # These place names are fictional.
    variants = [("xx", "são lugar"), ("XX", "SAO LUGAR"), ("XX", "sa\u0303o lugar")]
    distinct_places = [
        ("YY", "são lugar"),
        (None, "são lugar"),
        ("XX", "são lugares"),
        ("ZZ", "Vila"),
    ]
    rows = (
        [("XX", "são lugar")] * 2
        + variants
        + distinct_places
        + [("ZZ", "vila"), ("XX", ""), ("XX", None)]
    )
    assert_rows(
        find_canonical_spellings(
            spark.createDataFrame(rows, "state string, city string")
        ),
        [("XX", "são lugar", 2, "XX", "são lugar"), ("ZZ", "vila", 1, "ZZ", "Vila")]
        + [(*place, 1, "XX", "são lugar") for place in variants]
        + [(*place, 1, *place) for place in distinct_places],
    )


def test_every_city_maps_to_its_most_common_spelling(spark, any_export):
    def normalize(name):
        return (
            name
            and "".join(
                c
                for c in unicodedata.normalize("NFKD", name)
                if not unicodedata.combining(c)
            ).lower()
        )

    result_df = city_spellings(spark, any_export)
    assert_scalable_plan(result_df)
    spellings_by_city = defaultdict(list)
    for row in result_df.collect():
        spellings_by_city[normalize(row.state), normalize(row.city)].append(row)
    for spellings in spellings_by_city.values():
        canonical = min(
            spellings, key=lambda row: (-row.mentions, row.state or "", row.city)
        )
        assert {(row.standard_state, row.standard_city) for row in spellings} == {
            (canonical.state, canonical.city)
        }
