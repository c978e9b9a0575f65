"""Tests that releasing a large export and its updates shuffles only duplicate or changed rows."""

from datetime import datetime

from pyspark.sql.functions import expr, lit

from cartlake.plans import gold
from cartlake.plans.releases import release_export, release_updates
from cartlake.sources.lake import SILVER
from cartlake.sources.releases import Releases
from tests.support import assert_rows, shuffles_of_writes
from tests.wide_tables import ROWS, WIDE_BYTES, WIDTH, make_wide_table


def test_unique_unchanged_orders_are_written_to_silver_without_shuffle(
    spark, tmp_path, like_a_cluster
):
    releases = Releases(spark, str(tmp_path))
    now = datetime(2019, 1, 1)
    orders = make_wide_table(spark, "orders").withColumn("note", lit("x" * WIDTH))
    tables = {
        table: make_wide_table(spark, table, rows=3) for table in gold.STAR_INPUTS
    } | {"orders": orders}
    updated_columns = {
        "order_status": lit("changed"),
        "exported_at": expr(f"TIMESTAMP_NTZ '{now}'"),
    }
    with shuffles_of_writes() as shuffle_bytes:
        release_export(releases, tables, now)
        release_updates(
            releases, orders.where("order_id = '5'").withColumns(updated_columns), now
        )
    current_orders = releases.open().read(SILVER, "orders")
    assert current_orders.count() == ROWS
    assert_rows(
        current_orders.where("order_status = 'changed'").select("order_id"), [("5",)]
    )
    assert 0 < max(shuffle_bytes) < WIDE_BYTES / 4
