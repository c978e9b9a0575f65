"""Test that approximate results are within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from cartlake.functions.times import year_month
from cartlake.reports import estimates, places
from cartlake.reports.orders import BUYER, paid_orders, with_buyer, with_customer
from cartlake.schemas import PURCHASED_AT
from cartlake.sources.tables import Export
from tests.support import collect_rows

pytestmark = pytest.mark.parametrize(
    "any_export", ["large", "messy", "empty"], indirect=True
)


def test_approx_distinct_buyers_roll_up_across_months_and_states(spark, any_export):
    export = Export(spark, any_export)
    orders_df = with_buyer(export.entities("orders"), export, "customer_state")
    groups = defaultdict(list)
    for month, state, buyer in collect_rows(
        orders_df.select(year_month(PURCHASED_AT), "customer_state", BUYER)
    ):
        grains = (
            ("month_state", month, state),
            ("month", month, None),
            ("state", None, state),
            ("all", None, None),
        )
        for group in grains:
            groups[group].append(buyer)

    actual = collect_rows(estimates.approx_distinct_buyers(spark, any_export))
    assert Counter(row[:4] for row in actual) == Counter(
        (*group, len(buyers)) for group, buyers in groups.items()
    )
    for row in actual:
        exact_count = len(set(groups[row[:3]]))
        assert abs(row[4] - exact_count) <= max(0.05 * exact_count, 2)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, any_export):
    paid_orders_df = paid_orders(Export(spark, any_export)).where(
        "payment_value IS NOT NULL"
    )
    amounts = defaultdict(list)
    for month, amount in collect_rows(
        paid_orders_df.select(year_month(PURCHASED_AT), "payment_value")
    ):
        amounts[month].append(amount)

    actual = collect_rows(estimates.approx_ticket_percentiles(spark, any_export))
    assert Counter(row[:3] for row in actual) == Counter(
        (m, p, len(amounts[m])) for m in amounts for p in (50, 90, 99)
    )
    for month, percentile, count, estimate in actual:
        ranks = [
            rank
            for rank, amount in enumerate(sorted(amounts[month]), 1)
            if amount == estimate
        ]
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def test_approx_best_sellers_include_all_heavy_hitters_and_exclude_rare_values(
    spark, any_export
):
    items_df = Export(spark, any_export).cleaned("order_items")
    actual = estimates.approx_best_sellers(spark, any_export).collect()
    for key in ("product_id", "seller_id"):
        units = dict(
            collect_rows(items_df.where(f"{key} IS NOT NULL").groupBy(key).count())
        )
        total = sum(units.values())
        reported = [row for row in actual if row.key_name == key]
        assert {value for value in units if units[value] >= 0.002 * total} <= {
            row.key_value for row in reported
        }
        for row in reported:
            assert row.total_units == total and units[row.key_value] >= 0.001 * total
            assert abs(row.units_estimate - units[row.key_value]) <= 0.001 * total


def test_state_hub_minimizes_mean_distance_within_tolerance(spark, any_export):
    export = Export(spark, any_export)
    centroids = {
        row.zip_code_prefix: (row.lat, row.lng)
        for row in places.zip_centroids(spark, any_export).collect()
    }
    order_counts = defaultdict(Counter)
    columns = ("customer_state", "customer_zip_code_prefix")
    for state, prefix in collect_rows(
        with_customer(export.entities("orders"), export, *columns).select(*columns)
    ):
        if prefix in centroids:
            order_counts[state][centroids[prefix]] += 1

    hubs = places.delivery_hub_placement(spark, any_export).collect()
    assert Counter(hub[:2] for hub in hubs) == Counter(
        (state, counts.total()) for state, counts in order_counts.items()
    )
    offsets = (
        np.random.default_rng(1).normal(size=(300, 2))
        * np.logspace(-4, 1, 300)[:, None]
    )
    for hub in hubs:
        points, weights = map(np.array, zip(*order_counts[hub.customer_state].items()))
        hub_coords = np.array([[hub.hub_lat, hub.hub_lng]])
        candidates = np.vstack([hub_coords, hub_coords + offsets, points])
        mean_distances = np.average(
            np.linalg.norm(candidates[:, None] - points, axis=2),
            axis=1,
            weights=weights,
        )
        assert hub.mean_distance == pytest.approx(mean_distances[0])
        assert hub.mean_distance <= 1.001 * mean_distances.min() + 1e-9
