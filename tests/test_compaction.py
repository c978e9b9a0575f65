"""Test that compaction rewrites a table's files without changing its rows."""

from collections import Counter
from pathlib import Path

import pytest

from cartlake.cli import main
from cartlake.sources.compaction import DATA_FILE, CompactableTable
from tests.support import assert_rows, list_data_files, collect_rows


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with four appends to three month partitions (one null, one large) and one to a fourth."""
    path = str(tmp_path / "table [1]")
    month_expr = "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN '2018-01' ELSE '2018-02' END AS month"
    for _ in range(4):
        df = spark.range(20_000, numPartitions=2).selectExpr(
            "md5(string(id)) AS value", month_expr
        )
        df.write.partitionBy("month").parquet(path, "append")
    spark.sql("SELECT 'a' AS value, '2018-03' AS month").write.partitionBy(
        "month"
    ).parquet(path, "append")
    return CompactableTable(spark, path, "month")


def count_files_per_month(table):
    return Counter(
        month
        for month, _ in collect_rows(table.read().select("month", DATA_FILE).distinct())
    )


def test_compacts_fragmented_partitions_to_one_file_and_skips_others(table):
    rows = collect_rows(table.read().drop(DATA_FILE))
    march_files = list_data_files(f"{table.path}/month=2018-03")
    result = table.compact()
    assert (set(result.partitions), result.files_before, result.files_after) == (
        {None, "2018-01", "2018-02"},
        25,
        4,
    )
    assert_rows(table.read().drop(DATA_FILE), rows)
    compacted_files = list_data_files(table.path)
    assert len(compacted_files) == 4 and march_files < compacted_files
    assert main(["compact", table.path, "--by", "month"]) == 0
    assert list_data_files(table.path) == compacted_files


def test_large_partition_is_split_by_target_file_size(table):
    partition_bytes = sum(
        path.stat().st_size for path in list_data_files(f"{table.path}/month=2018-02")
    )
    table.compact(target_bytes=int(partition_bytes / 2.5))
    assert count_files_per_month(table) == {
        None: 1,
        "2018-01": 1,
        "2018-02": 3,
        "2018-03": 1,
    }


def test_interrupted_partition_overwrite_loses_no_rows(table, monkeypatch):
    def delete_january_and_fail(*_):
        for path in Path(table.path, "month=2018-01").iterdir():
            path.unlink()
        raise OSError("stopped")

    rows = collect_rows(table.read().drop(DATA_FILE))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(CompactableTable, "_publish", delete_january_and_fail)
        table.compact()
    assert_rows(table.read().drop(DATA_FILE), rows)
    table.compact()
    assert_rows(table.read().drop(DATA_FILE), rows)
    assert set(count_files_per_month(table).values()) == {1}
