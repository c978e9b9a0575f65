"""Tests that reading a large CSV file and building a large dimension avoid a full shuffle."""

import pytest

from cartlake.operators.cleaning import standardize
from cartlake.plans import gold, star
from cartlake.schemas import ORDER_TIMES
from cartlake.sources.csv_files import read_csv_table
from cartlake.sources.lake import BRONZE, GOLD, SILVER
from tests.support import assert_rows, settings, shuffles_of_writes
from tests.wide_tables import ROWS, WIDE_BYTES, WIDTH, make_wide_table

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_multiline_field_resembling_a_record_does_not_trigger_full_shuffle(
    spark, lake, tmp_path
):
    lines = [
        "name,note",
        'odd,"first\nlooks,whole\nlast"',
        *[f"n{i},{'x' * WIDTH}" for i in range(ROWS)],
    ]
    (tmp_path / "notes.csv").write_text("\n".join(lines))
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4m"}
    ), shuffles_of_writes() as shuffle_bytes:
        notes = lake.store(
            BRONZE, "notes", read_csv_table(spark, str(tmp_path / "notes.csv"))
        )
    assert notes.count() == ROWS + 1
    assert_rows(
        notes.where("name = 'odd'").select("note"), [("first\nlooks,whole\nlast",)]
    )
    assert 0 < sum(shuffle_bytes) < WIDE_BYTES / 4


def test_gold_shuffles_only_candidate_duplicate_customers(spark, lake):
    tables = {
        table: standardize(make_wide_table(spark, table, rows=3), ORDER_TIMES)
        for table in gold.STAR_INPUTS
    }
    lake.replace_all(
        SILVER,
        tables | {"customers": make_wide_table(spark, "customers", "customer_city")},
    )
    with shuffles_of_writes() as shuffle_bytes:
        gold.replace_gold(lake)
    assert lake.read(GOLD, star.CUSTOMERS).count() == ROWS
    assert 0 < sum(shuffle_bytes) < WIDE_BYTES / 4
