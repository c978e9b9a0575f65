"""Streaming results match batch results after each file delivery, across restarts and replayed micro-batches."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from cartlake.functions.money import sum_money
from cartlake.functions.times import year_month
from cartlake.operators.cleaning import clean
from cartlake.plans import star
from cartlake.plans.incremental import get_latest_updates
from cartlake.schemas import DELIVERED_AT, ESTIMATED_AT, ORDER_TIMES, PURCHASED_AT
from cartlake.sources.lake import GOLD, QUARANTINE, MissingTableError
from cartlake.sources.tables import Export
from cartlake.streaming import complaints, layers, order_state, totals
from cartlake.streaming.plumbing import (
    BATCH_ID_COLUMN,
    AVAILABLE_NOW_TRIGGER,
    BatchTable,
    MergeOnReadTable,
    read_raw_stream,
    deduplicate_stream,
    start_foreach_batch,
)
from cartlake.streaming.standing import BucketedCopy
from tests.made_up import write_export
from tests.support import assert_rows, collect_rows, settings

pytestmark = pytest.mark.usefixtures(
    "like_a_cluster", "foreign_session", "checked_writes"
)


@pytest.fixture
def export(spark, messy_export):
    return Export(spark, messy_export)


@pytest.fixture
def waves(spark, export, lake, tmp_path):
    """Stream tables in three random splits, yielding the first table's cumulative input after each.

    After each run, the last commit is deleted from the checkpoint to simulate a crash just before the
    commit, so the next run replays that micro-batch.
    """

    def stream_splits(tables, start_query):
        source_dirs = {table: str(tmp_path / table) for table in tables}
        for split in range(3):
            for seed, (table, path) in enumerate(source_dirs.items()):
                export.stored(table).randomSplit([1.0] * 3, seed)[split].repartition(
                    2
                ).write.parquet(path, "append")
            start_query(
                *[
                    read_raw_stream(spark, path, table)
                    for table, path in source_dirs.items()
                ]
            ).awaitTermination()
            yield spark.read.parquet(source_dirs[tables[0]])
            commit_files = list(Path(lake.root).glob(f"_progress/**/commits/*{split}*"))
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()

    return stream_splits


def test_items_are_ingested_exactly_once_with_lineage(lake, waves):
    for input_df in waves(
        ["order_items"],
        lambda items: layers.ingest_to_bronze(lake, "order_items", items),
    ):
        bronze_df = layers.read_ingested_rows(lake, "order_items")
        assert_rows(
            bronze_df.drop("_ingestion_ts"),
            collect_rows(input_df.select("*", "_metadata.file_name")),
        )
        assert all(
            re.fullmatch(r"\d{8}_\d{6}", ts)
            for (ts,) in collect_rows(bronze_df.select("_ingestion_ts"))
        )


def test_payments_are_cleaned_across_batches_and_negatives_quarantined(lake, waves):
    for input_df in waves(
        ["payments"], lambda payments: layers.clean_payments(lake, payments)
    ):
        cleaned = collect_rows(clean(input_df))
        assert_rows(
            layers.get_payments_table(lake).read(),
            [row for row in cleaned if (row[-1] or 0) >= 0],
        )
        assert_rows(
            layers.get_payments_table(lake, QUARANTINE).read(),
            [row for row in cleaned if (row[-1] or 0) < 0],
        )


def test_deduplicates_rows_across_batches(spark, lake, tmp_path):
    source_dir = str(tmp_path / "arrivals")
    batch_counts = []

    def record_batch(batch_df, _):
        batch_counts.append(Counter(row.n for row in batch_df.collect()))

    for values in ([1] * 5000 + [2, None], [1, None, 3, 3], [2, 3]):
        spark.createDataFrame(zip(values), "n int").write.parquet(source_dir, "append")
        deduplicated_df = deduplicate_stream(
            spark.readStream.schema("n int").parquet(source_dir)
        )
        start_foreach_batch(
            deduplicated_df, lake, GOLD, "numbers", AVAILABLE_NOW_TRIGGER, record_batch
        ).awaitTermination()
    assert batch_counts == [Counter([1, 2, None]), Counter([3]), Counter()]


def test_older_update_never_overwrites_newer_update(lake, waves):
    for input_df in waves(
        ["order_updates"], lambda updates: order_state.track_order_states(lake, updates)
    ):
        updates = clean(input_df, ORDER_TIMES)
        first_seen = updates.groupBy("order_id").agg(
            F.min("exported_at").alias("first")
        )
        expected = (
            get_latest_updates(updates)
            .join(first_seen, "order_id")
            .select(
                "order_id",
                "order_status",
                "exported_at",
                "first",
                star.is_late(),
                star.delivery_days(),
            )
        )
        assert_rows(
            order_state.get_order_state_table(lake).read(), collect_rows(expected)
        )


def test_monthly_revenue_is_current_after_each_run(lake, export, waves):
    orders = export.entities("orders")
    for input_df in waves(
        ["payments"],
        lambda payments: totals.track_monthly_revenue(lake, payments, lambda: orders),
    ):
        by_month = (
            clean(input_df).join(orders, "order_id").groupBy(year_month(PURCHASED_AT))
        )
        expected = by_month.agg(sum_money("payment_value").cast("double"), count("*"))
        assert_rows(
            totals.live_monthly_revenue(lake, lambda: orders), collect_rows(expected)
        )


def test_late_arriving_orders_are_counted_by_event_time(lake, export, waves):
    customers = export.entities("customers")
    for input_df in waves(
        ["orders"],
        lambda orders: totals.track_hourly_orders(lake, orders, lambda: customers),
    ):
        purchases = (
            clean(input_df, ORDER_TIMES)
            .select("order_id", "customer_id", PURCHASED_AT)
            .distinct()
        )
        enriched_df = purchases.dropna(subset=["order_id", PURCHASED_AT]).join(
            customers, "customer_id", "left"
        )
        hour = expr(
            f"CAST(left(string({PURCHASED_AT}), 13) || ':00:00' AS timestamp_ntz)"
        )
        expected = enriched_df.groupBy(hour, "customer_state").count()
        assert_rows(
            totals.live_hourly_orders(lake, lambda: customers), collect_rows(expected)
        )


def test_complaints_join_matches_once_regardless_of_arrival_order(lake, export, waves):
    list(
        waves(
            ["orders", "reviews"],
            lambda orders, reviews: complaints.start_complaints_stream(
                lake, orders, reviews
            ),
        )
    )
    joined_df = (
        export.cleaned("orders")
        .where(star.is_late())
        .join(export.cleaned("reviews"), "order_id")
    )
    in_window = f"review_creation_date BETWEEN {ESTIMATED_AT} AND {DELIVERED_AT} + INTERVAL 30 DAYS"
    columns = (
        "order_id",
        DELIVERED_AT,
        ESTIMATED_AT,
        "review_id",
        "review_score",
        "review_creation_date",
    )
    expected = collect_rows(
        joined_df.where(f"review_score <= 2 AND {in_window}")
        .select(*columns)
        .distinct()
    )
    assert expected
    assert_rows(lake.read(GOLD, complaints.COMPLAINTS_TABLE), expected)


def test_merge_on_read_table_compacts_and_skips_uncommitted_batch(spark, lake):
    agg_exprs = ("sum(n) AS n", f"max({BATCH_ID_COLUMN}) AS {BATCH_ID_COLUMN}")
    table = MergeOnReadTable(
        lake, GOLD, "sum", lambda df: df.selectExpr(*agg_exprs), compact_every=2
    )
    with pytest.raises(MissingTableError):
        table.read()
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.store(spark.sql(f"SELECT {10**batch_id}L AS n"), batch_id)
    Path(lake.path(GOLD, "sum"), "changes=5").mkdir()
    assert collect_rows(table.read()) == [(11111,)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "through=0",
        "changes=0",
    }


def test_batch_table_compacts_and_reuses_directories(spark, lake):
    table = BatchTable(lake, GOLD, "numbers", compact_every=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6, 6):
        table.store(spark.range(batch_id, batch_id + 1), batch_id)
        assert_rows(table.read(), zip(range(batch_id + 1)))
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"through=1", "through=2", "through=3", "changes=2"}
    assert len(list(Path(lake.path(GOLD, "numbers")).glob("changes=*"))) == 4


def test_running_stream_counts_payments_for_late_arriving_orders(spark, lake, tmp_path):
    def load_orders(*order_ids):
        orders = spark.createDataFrame(zip(order_ids), "order_id string")
        lake.replace(
            GOLD, star.FACT, orders.selectExpr("*", "DATE '2018-01-05' AS data_pedido")
        )

    def process_payments(**amounts):
        payments = spark.createDataFrame(
            amounts.items(), "order_id string, payment_value double"
        )
        payments.coalesce(1).write.parquet(str(tmp_path / "payments"), "append")
        query.processAllAvailable()

    (tmp_path / "payments").mkdir()
    load_orders("a")
    payments_stream = read_raw_stream(spark, str(tmp_path / "payments"), "payments")
    query = totals.track_monthly_revenue(
        lake, payments_stream, trigger={"processingTime": "0 seconds"}
    )
    try:
        process_payments(a=10.0, b=5.0, never_loaded=100.0)
        assert_rows(totals.live_monthly_revenue(lake), [("2018-01", 10.0, 1)])
        load_orders("a", "b", "c")
        assert_rows(totals.live_monthly_revenue(lake), [("2018-01", 15.0, 2)])
        process_payments(c=1.0)
        assert_rows(totals.live_monthly_revenue(lake), [("2018-01", 16.0, 3)])
        assert not any(
            star.FACT in path for path in totals.live_monthly_revenue(lake).inputFiles()
        )
    finally:
        query.stop()


def test_batch_lookup_prunes_buckets_even_during_source_reload(spark, lake, tmp_path):
    write_result = lake.replace(GOLD, "numbers", spark.range(5000))
    bucketed_copy = BucketedCopy(
        lambda: lake.read(GOLD, "numbers"), "id", str(tmp_path / "copy")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        version = bucketed_copy.refresh()
    Path(write_result.path, "_SUCCESS").unlink()
    assert bucketed_copy.refresh() == version
    scanned_ids = {
        row.id for row in bucketed_copy.rows_for(spark.range(7, 9)).collect()
    }
    assert {7, 8} <= scanned_ids and len(scanned_ids) < 1500


def test_complaints_join_spreads_skewed_key_across_partitions(spark, tmp_path):
    order = ("hot", "c1", "delivered", None, None, None, "2018-01-09", "2018-01-05")
    reviews = [(f"r{i}", "hot", 1, None, None, "2018-01-10", None) for i in range(400)]
    export = Export(spark, write_export(tmp_path, orders=[order], reviews=reviews))
    complaints_df = complaints.find_late_delivery_complaints(
        export.stored("orders"), export.stored("reviews")
    )
    partition_sizes = Counter(collect_rows(complaints_df.select(spark_partition_id())))
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) < 200
