"""Tests that order update merges are idempotent, independent of batching and arrival order, and safe to retry."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import expr, lit, month
from cartlake.plans.incremental import CurrentFact
from cartlake.quality.gate import Rules
from cartlake.reports.changes import status_periods
from cartlake.sources import merge_table
from cartlake.sources.tables import Export
from tests.made_up import write_export
from tests.support import assert_rows, list_data_files, get_physical_plan

MONDAY = datetime(2019, 1, 7)
TUESDAY = datetime(2019, 1, 8)


def order(order_id, status, purchased_at):
    return order_id, "c1", status, purchased_at, None, None, None, None


@pytest.fixture
def export(spark, tmp_path):
    """Export whose updates move the only February order to March and add an undated order with an existing payment."""
    export_dir = write_export(
        tmp_path,
        orders=[order("jan", "new", "2018-01-05"), order("feb", "new", "2018-02-05")],
        order_updates=[
            (TUESDAY, *order("feb", "moved", "2018-03-05")),
            (MONDAY, *order("missed", "found", None)),
        ],
        payments=[("missed", 1, "card", 1, 9.0)],
    )
    return Export(spark, export_dir)


@pytest.fixture
def fact(lake, export):
    current_fact = CurrentFact(lake, export)
    current_fact.create()
    return current_fact


def assert_updated(fact):
    actual_df = fact.read().select("order_id", month("data_pedido"), "payment_value")
    assert_rows(actual_df, [("jan", 1, None), ("feb", 3, None), ("missed", None, 9)])


def test_merge_rewrites_only_affected_month_partitions(fact, export):
    january_files = list_data_files(f"{fact.table.path}/purchase_month=2018-01")
    assert set(fact.apply(export.standardized("order_updates"))) == {
        "2018-02",
        "2018-03",
        None,
    }
    assert_updated(fact)
    assert list_data_files(f"{fact.table.path}/purchase_month=2018-01") == january_files


def test_replayed_or_stale_batch_is_noop(fact, export):
    updates = export.standardized("order_updates")
    fact.apply(updates)
    files_before = list_data_files(fact.table.path)
    previous_day = expr("exported_at - INTERVAL 1 DAY")
    stale_updates = updates.withColumns(
        {"exported_at": previous_day, "order_status": lit("old")}
    )
    assert fact.apply(updates) == fact.apply(stale_updates) == []
    assert list_data_files(fact.table.path) == files_before


def test_retry_completes_merge_interrupted_between_partitions(
    fact, export, monkeypatch
):
    replace_partitions = merge_table.replace_partitions

    def fail_before_partition_delete(df, path, column, emptied):
        replace_partitions(df, path, column)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(merge_table, "replace_partitions", fail_before_partition_delete)
        fact.apply(export.standardized("order_updates"))
    fact.apply(export.standardized("order_updates"))
    assert_updated(fact)


def test_status_history_of_hot_order_is_numbered_without_window(spark, like_a_cluster):
    exported_at = f"TIMESTAMP_NTZ '{MONDAY}' + id * INTERVAL 1 SECOND AS exported_at"
    status = "IF(id DIV 3 % 2 = 0, NULL, 'open') AS order_status"
    updates = spark.range(6000).selectExpr(
        "'hot' AS order_id", status, "id AS line_no", exported_at
    )
    start_times = [MONDAY + timedelta(seconds=3 * i) for i in range(2000)]
    periods = zip(
        range(1, 2001), [None, "open"] * 1000, start_times, [*start_times[1:], None]
    )
    history = status_periods(updates.limit(0), updates)
    assert "Window" not in get_physical_plan(history)
    assert_rows(history, [("hot", *period, period[-1] is None) for period in periods])
