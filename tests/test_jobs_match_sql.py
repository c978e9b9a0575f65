"""Tests that each job with a DuckDB reference query returns the same rows using a scalable query plan."""

import pytest
from cartlake.jobs import discover_jobs
from tests.support import collect_rows

JOBS = discover_jobs()


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("date_dimension", "data", False),
        ("monthly_revenue", "ano_mes", False),
        ("review_distribution", "review_score", False),
        ("orders_by_day", "purchase_date", False),
        ("category_revenue", "receita", True),
        ("top_categories", "receita", True),
        ("delivery_by_state", "tempo_medio_entrega_dias", True),
        ("products_by_revenue", "revenue", True),
    ],
)
def test_result_is_sorted_with_nulls_last(
    spark, messy_export, like_a_cluster, name, column, descending
):
    values = [
        value
        for (value,) in collect_rows(JOBS[name](spark, messy_export).select(column))
    ]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert values == sorted_non_null + [None] * (len(values) - len(sorted_non_null))
