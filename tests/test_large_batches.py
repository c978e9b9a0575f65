"""Tests that a batch too large to broadcast shuffles only the affected rows of the target table."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from cartlake.operators.cleaning import standardize
from cartlake.plans import gold
from cartlake.plans.incremental import CurrentFact
from cartlake.plans.late_rows import LateRowLoader
from cartlake.schemas import ORDER_TIMES
from cartlake.sources.lake import SILVER
from cartlake.sources.merge_table import MergeTable
from cartlake.sources.tables import SilverTables
from tests.support import assert_rows, shuffles_of_writes
from tests.wide_tables import WIDE_BYTES, make_wide_table

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_batch_does_not_shuffle_rows_of_unaffected_orders(spark, lake):
    items = make_wide_table(spark, "order_items", "seller_id")
    lake.replace(
        SILVER,
        "orders",
        standardize(make_wide_table(spark, "orders", rows=3), ORDER_TIMES),
    )
    lake.replace_all(
        SILVER,
        {child: make_wide_table(spark, child).limit(0) for child in gold.ROLLUPS},
    )
    fact = CurrentFact(lake, SilverTables(lake))
    fact.create()
    LateRowLoader(lake).add({"order_items": items})

    existing = items.where("order_id = '1'").withColumn(
        "order_item_id", col("order_item_id").cast("int")
    )
    with shuffles_of_writes() as shuffle_bytes:
        (result,) = LateRowLoader(lake).add(
            {"order_items": existing.union(existing.withColumn("price", lit(4.0)))}
        )
    assert result.row_count == 1
    totals = fact.read().select("order_id", "qtd_itens", "valor_produtos")
    assert_rows(
        totals,
        [
            ("0", 1, Decimal("0.00")),
            ("1", 2, Decimal("5.00")),
            ("2", 1, Decimal("2.00")),
        ],
    )
    assert 0 < sum(shuffle_bytes) < WIDE_BYTES / 4


def test_amend_handles_null_values_and_emptied_partitions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path / "table"), "key", "part", lit(0))
    schema = "key int, value int, part string"
    table.create(
        spark.createDataFrame(
            [(1, 1, "a"), (2, 2, None), (None, 3, None), (4, 4, "d")], schema
        )
    )
    affected_partitions = table.amend(
        spark.createDataFrame([(1, 7, "b"), (2, None, None), (9, 9, "d")], schema)
    )
    assert set(affected_partitions) == {"a", "b", None}
    assert_rows(
        table.read(), [(1, 7, "b"), (2, None, None), (None, 3, None), (4, 4, "d")]
    )
