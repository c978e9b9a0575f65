"""The large-table path produces the same Silver rows as the small-table path while shuffling few of them."""

import gzip

import pyarrow.parquet as pq
import pytest

from cartlake.operators import sifting
from cartlake.operators.cleaning import clean
from cartlake.operators.dedup import first_per_key
from cartlake.scratch import materialize
from cartlake.sources.csv_files import read_csv_table
from cartlake.sources.lake import SILVER
from tests.support import assert_rows, list_data_files, get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def odd_rows(spark):
    """Return edge cases: duplicates across files, padded and null keys, signed zeros, NaN vs. null, and a hot row."""
    edge_cases = [
        ("a", 0.0),
        (" a", 0.0),
        ("b", float("nan")),
        (None, None),
        ("c", -0.0),
        (None, 1.0),
    ]
    duplicate_key_rows = [
        ("a", -0.0),
        ("b", None),
        (None, None),
        ("7", 7.0),
        ("8", 9.0),
    ]
    values = (
        edge_cases
        + [(str(i), float(i)) for i in range(600)]
        + [("hot", 1.0)] * 900
        + duplicate_key_rows
    )
    rows = [(line_no, *value) for line_no, value in enumerate(values)]
    return materialize(
        spark.createDataFrame(rows, "line_no bigint, key string, `net.amount` double")
    )


def printed(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("grouped_by", [None, "key"])
def test_hash_based_clean_matches_default(odd_rows, tmp_path, grouped_by):
    assert printed(clean(odd_rows, (), grouped_by, str(tmp_path))) == printed(
        clean(odd_rows)
    )


def test_hash_based_first_per_key_matches_default(odd_rows, tmp_path):
    assert printed(first_per_key(odd_rows, "key", folder=str(tmp_path))) == printed(
        first_per_key(odd_rows, "key")
    )


def test_saturated_bloom_filter_has_no_false_negatives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sifting, "_MOST_BLOCKS", 2)
    bloom_filter = sifting.KeyBloomFilter(spark.range(150), "id", str(tmp_path))
    absent_df, candidates_df = bloom_filter.split(spark.range(1000), "id")
    assert bloom_filter.words.count() == 2
    assert absent_df.where("id < 150").isEmpty()
    assert_rows(absent_df.union(candidates_df), zip(range(1000)))


def test_input_columns_do_not_collide_with_bloom_filter_columns(odd_rows, tmp_path):
    df = odd_rows.toDF("_hash", "_block", "_word0")
    assert printed(clean(df, folder=str(tmp_path))) == printed(clean(df))


def test_lake_files_are_well_compressed(spark, lake):
    lake.replace(SILVER, "numbers", spark.range(100_000, numPartitions=1))
    (path,) = list_data_files(lake.root)
    assert path.stat().st_size < 10_000
    assert pq.read_table(path)["id"].to_pylist() == list(range(100_000))


def test_compressed_csv_is_never_treated_as_small_file(spark, tmp_path):
    (tmp_path / "1.csv.gz").write_bytes(
        gzip.compress(b'name,note\na,"two\nlines"\nb,plain\n')
    )
    assert "FileScan csv" not in get_physical_plan(read_csv_table(spark, str(tmp_path)))
    (tmp_path / "2.csv").write_text("name,note\nc,last\n")
    records = read_csv_table(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(row.name, row.note) for row in records] == [
        ("a", "two\nlines"),
        ("b", "plain"),
        ("c", "last"),
    ]
