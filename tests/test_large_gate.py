"""Tests that the quality gate counts duplicate keys in a large table exactly, without shuffling unique keys."""

from cartlake.quality import gate
from cartlake.sources.lake import SILVER
from tests.support import (
    assert_rows,
    collect_rows,
    measure_shuffle_bytes,
    shuffles_of_writes,
)
from tests.wide_tables import ROWS, WIDE_BYTES, make_wide_table


def test_shuffles_only_candidate_duplicate_keys(spark, lake, tmp_path, like_a_cluster):
    order_ids = make_wide_table(spark, "orders", "order_id").select("order_id")
    lake.replace(
        SILVER, "orders", order_ids.union(spark.range(3).selectExpr("string(NULL)"))
    )
    checks = gate.Rules(
        ["orders"], unique_keys=[("orders", "order_id"), ("orders", "absent")]
    ).checks()
    with shuffles_of_writes() as shuffle_bytes:
        report = gate.report(lake, checks, str(tmp_path / "scratch"))
    assert 0 < sum(shuffle_bytes + measure_shuffle_bytes(report)) < WIDE_BYTES / 4
    assert [row.observed for row in sorted(report.collect())] == [
        1,
        ROWS + 4,
        1,
        3,
        0,
        None,
    ]
    assert_rows(report, collect_rows(gate.report(lake, checks)))
