"""Task sizes stay bounded as tables grow, however few shuffle partitions the session is configured with."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from cartlake.operators import sifting
from cartlake.operators.cleaning import clean
from cartlake.operators.dedup import first_per_key
from cartlake.quality import gate
from cartlake.scratch import materialize
from tests.support import assert_rows, get_physical_plan, collect_rows

KEYS, ROWS_PER_TASK = 1000, 100


@pytest.fixture
def sent_twice(spark, like_a_cluster, monkeypatch):
    """Return a table with two rows per key, including a -0.0/0.0 pair and a NaN/null pair with a null key."""
    monkeypatch.setattr(sifting, "_ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    edge_cases = [("zero", -0.0), ("zero", 0.0), (None, float("nan")), (None, None)]
    values = [(str(i), float(i)) for i in range(KEYS - 2)] * 2 + edge_cases
    rows = [(line_no, *value) for line_no, value in enumerate(values)]
    return materialize(
        spark.createDataFrame(rows, "line_no bigint, key string, `net.amount` double")
    )


def min_shuffle_partitions(df):
    """Return the smallest partition count of any hash-partitioned shuffle in the physical plan."""
    return min(
        map(
            int,
            re.findall(
                r"(?s)Exchange hashpartitioning.*?(\d+)\), \w+, \[plan_id",
                get_physical_plan(df),
            ),
        )
    )


@pytest.mark.parametrize("grouped_by", [None, "key"])
def test_clean_scales_partitions_with_duplicate_rows(sent_twice, tmp_path, grouped_by):
    cleaned_df = clean(sent_twice, (), grouped_by, str(tmp_path))
    assert min_shuffle_partitions(cleaned_df) >= KEYS / ROWS_PER_TASK
    assert_rows(cleaned_df, collect_rows(clean(sent_twice)))


def test_first_per_key_scales_partitions_with_duplicate_keys(sent_twice, tmp_path):
    first_rows_df = first_per_key(sent_twice, "key", folder=str(tmp_path))
    assert min_shuffle_partitions(first_rows_df) >= KEYS / ROWS_PER_TASK
    assert sorted(row.line_no for row in first_rows_df.collect()) == [
        *range(KEYS - 2),
        2 * KEYS - 4,
        2 * KEYS - 2,
    ]


def test_unique_key_check_scales_partitions_with_duplicate_keys(
    spark, sent_twice, tmp_path
):
    checks = [gate.Check(gate.UNIQUE_KEY, "events", "key")]
    results_df = gate.run_checks(spark, {"events": sent_twice}, checks, str(tmp_path))
    assert min_shuffle_partitions(results_df) >= KEYS / ROWS_PER_TASK
    assert_rows(results_df.select("observed", "passed"), [(KEYS, False)])


def test_hot_key_duplicates_are_not_shuffled_to_one_partition(
    spark, sent_twice, tmp_path
):
    duplicates_df = spark.range(10_000, 30_000).selectExpr(
        "id", "IF(id < 10500, 'frequent', 'hot')", "1D"
    )
    df = materialize(sent_twice.union(duplicates_df))
    _, (partitioned_df, skewed_df) = sifting.split_duplicate_candidates(
        df, ["key"], str(tmp_path)
    )
    assert (
        max(
            size
            for _, size in partitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 2 * ROWS_PER_TASK
    )
    assert_rows(skewed_df.groupBy("key").count(), [("frequent", 500), ("hot", 19_500)])
    assert_rows(clean(df, folder=str(tmp_path)), collect_rows(clean(df)))


def test_partition_count_accounts_for_bloom_filter_false_positives(
    spark, sent_twice, tmp_path, monkeypatch
):
    monkeypatch.setattr(sifting, "_MOST_BLOCKS", 1)
    df = materialize(
        sent_twice.union(
            spark.range(10_000, 10_000 + 3 * KEYS).selectExpr("id", "string(id)", "1D")
        )
    )
    cleaned_df = clean(df, folder=str(tmp_path))
    assert min_shuffle_partitions(cleaned_df) >= 4 * KEYS / ROWS_PER_TASK
    assert cleaned_df.count() == 4 * KEYS
