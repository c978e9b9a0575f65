"""Regression tests for performance-critical query plans: shuffle counts, column pruning and broadcast limits."""

import re

import pytest

from cartlake.plans import gold, indicators
from cartlake.reports import products, revenue
from cartlake.scratch import materialize
from cartlake.sources.lake import GOLD
from cartlake.sources.tables import Export
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning")


def get_scanned_columns(df) -> set[str]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return set(re.findall(r"(\w+)#", ",".join(scans)))


def test_fact_build_shuffles_each_input_table_once(spark, large_export):
    assert count_shuffles(gold.build_full_fact(Export(spark, large_export))) == len(
        gold.FACT_INPUTS
    )


def test_hot_order_is_partially_aggregated_before_shuffle(
    spark, small_export, monkeypatch
):
    export = Export(spark, small_export)
    monkeypatch.setattr(export, "hot_keys", lambda *_: ["a bulk order"])
    plan = get_physical_plan(gold.build_order_rollup(export, "order_items"))
    exchange_children = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert exchange_children and all(
        "partial_" in operator for operator in exchange_children
    )


def test_indicator_scans_only_required_columns(spark, small_export):
    required_columns = {
        "line_no",
        "order_id",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    }
    assert (
        get_scanned_columns(indicators.late_order_summary(spark, small_export))
        == required_columns
    )


def test_dashboard_filter_is_pushed_down_to_fact_table_scan(spark, small_export, lake):
    lake.replace(
        GOLD, "fato_pedidos", gold.build_full_fact(Export(spark, small_export))
    )
    scores = indicators.evaluate_stored(indicators.ORDERS_BY_SCORE, lake)
    assert "PushedFilters: [IsNotNull(review_score)]" in get_physical_plan(scores)
    assert get_scanned_columns(scores) == {"order_id", "review_score"}


def test_top_n_limit_is_applied_before_shuffle(spark, small_export):
    assert "TakeOrderedAndProject(limit=10" in get_physical_plan(
        indicators.top_categories(spark, small_export)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        products.top_products_per_category(spark, small_export)
    )


@pytest.mark.parametrize(
    "job",
    [indicators.category_revenue, revenue.revenue_cube, products.seller_scorecard],
)
def test_tables_above_threshold_are_not_broadcast(spark, small_export, job):
    assert "Broadcast" not in get_physical_plan(job(spark, small_export))


def test_unscalable_plan_is_detected_on_materialize(spark, checked_writes):
    with pytest.raises(AssertionError):
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other")))
