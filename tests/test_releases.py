"""Tests for releases: atomic publishing, time travel, zero-copy rollback and schema evolution."""

from datetime import datetime
from pathlib import Path

import pytest
from cartlake.plans.releases import release_load, versioned_lake_tables
from cartlake.sources.holiday_feed import read_saved_response
from cartlake.sources.lake import SILVER, MissingTableError
from cartlake.sources.releases import Releases
from tests.five_orders import write_files
from tests.support import assert_rows


@pytest.fixture
def releases(spark, tmp_path):
    release_store = Releases(spark, str(tmp_path))
    draft = release_store.open()
    draft.replace(SILVER, "stock", spark.sql("SELECT 'a' AS sku, 1 AS units"))
    assert release_store.publish(draft) == 1
    return release_store


def test_writes_are_not_visible_until_publish_completes(spark, releases):
    draft = releases.open()
    draft.replace(SILVER, "stock", spark.sql("SELECT 'b' AS sku, 2 AS units"))
    Path(releases.root, "releases/release=2").mkdir()
    assert_rows(releases.open().read(SILVER, "stock"), [("a", 1)])
    with pytest.raises(MissingTableError):
        releases.open(2)

    assert releases.publish(draft) == 3
    assert_rows(releases.open().read(SILVER, "stock"), [("b", 2)])


def test_publish_rejects_stale_draft(releases):
    first_draft = releases.open()
    stale_draft = releases.open()
    releases.publish(first_draft)
    with pytest.raises(RuntimeError, match="Release 2 was published"):
        releases.publish(stale_draft)


def test_old_release_can_be_read_with_current_schema(spark, releases):
    draft = releases.open()
    draft.replace(
        SILVER, "stock", spark.sql("SELECT 'b' AS sku, 'A1' AS shelf, 2.5D AS units")
    )
    releases.publish(draft)
    old_df = releases.read_as_current(SILVER, "stock", 1)
    assert old_df.dtypes == [
        ("sku", "string"),
        ("shelf", "string"),
        ("units", "double"),
    ]
    assert_rows(old_df, [("a", None, 1.0)])


def test_release_retains_holiday_years_from_previous_releases(spark, tmp_path):
    releases = Releases(spark, str(tmp_path / "lake"))
    folder = write_files(tmp_path / "in")
    for year in (2018, 2017):
        (folder / "holidays.json").write_text(
            f'[{{"date": "{year}-01-01", "region": "north"}}]'
        )
        release_load(
            releases,
            str(folder),
            read_saved_response(spark, f"{folder}/holidays.json", year, datetime.now()),
        )
    feed = (
        releases.open()
        .read_feed("holidays")
        .selectExpr("feed_year", "other_fields.region")
    )
    assert_rows(feed, [(2017, "north"), (2018, "north")])
    assert_rows(
        releases.open().read(SILVER, "dim_feriados").select("date"),
        [(datetime(2018, 1, 1),)],
    )
    assert list(releases.open(1).feed_years("holidays")) == [2018]
