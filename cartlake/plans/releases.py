"""Loads that publish their tables atomically as a release of a versioned lake."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators.cleaning import clean
from cartlake.operators.dedup import first_per_key
from cartlake.operators.frames import drop_null_keys
from cartlake.plans import bronze, gold, star
from cartlake.plans.incremental import NEWEST_FIRST
from cartlake.plans.refresh import run_stages
from cartlake.plans.settings import LoadSettings
from cartlake.schemas import EXPORT_SCHEMAS, ORDER_TIMES, TIME_COLUMNS
from cartlake.scratch import temporary_folder
from cartlake.session import map_concurrently
from cartlake.sources.lake import BRONZE, GOLD, SILVER
from cartlake.sources.releases import Releases
from cartlake.sources.tables import HOLIDAYS, Export, SilverTables


def release_load(
    releases: Releases,
    input_folder: str,
    holiday_responses: DataFrame | None,
    run_time: datetime | None = None,
    settings: LoadSettings = LoadSettings(),
) -> int:
    """Stage a full load, then publish it. If the quality gate or any step fails, readers stay on the last release."""
    release = releases.open()
    run_stages(release, input_folder, holiday_responses, run_time, settings)
    release.enlist_feed(HOLIDAYS)
    return releases.publish(release)


def release_export(
    releases: Releases, raw_tables: Mapping[str, DataFrame], run_time: datetime
) -> int:
    """Publish a full Parquet export to Bronze, Silver and Gold, skipping the quality gate."""
    release = releases.open()

    def load_table(table: str) -> None:
        bronze_df = release.store(
            BRONZE, table, bronze.with_lineage(raw_tables[table], table, run_time)
        )
        with temporary_folder(releases.spark) as folder:
            release.replace(
                SILVER,
                table,
                clean(bronze_df, TIME_COLUMNS.get(table, ()), folder=folder),
            )

    map_concurrently(releases.spark, load_table, raw_tables)
    gold.replace_gold(release)
    return releases.publish(release)


def release_updates(
    releases: Releases, raw_updates: DataFrame, run_time: datetime
) -> int:
    """Upsert orders and publish. Adds ``exported_at`` to Silver orders and rebuilds only their downstream tables."""
    release = releases.open()
    bronze_df = release.store(
        BRONZE,
        "order_updates",
        bronze.with_lineage(raw_updates, "order_updates", run_time),
    )
    updates = drop_null_keys(clean(bronze_df, ORDER_TIMES), "order_id")
    order_versions = release.read(SILVER, "orders").unionByName(
        updates, allowMissingColumns=True
    )
    with temporary_folder(releases.spark) as folder:
        orders = release.store(
            SILVER,
            "orders",
            first_per_key(order_versions, "order_id", NEWEST_FIRST, folder),
        )
    fact = gold.build_full_fact(SilverTables(release, gold.FACT_INPUTS))
    release.replace_all(GOLD, {star.FACT: fact, star.DATES: star.build_dates(orders)})
    return releases.publish(release)


def versioned_lake_tables(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Run a recovery drill: publish an export, publish its updates, roll back and return the release history."""
    releases = Releases(spark, lake_root)
    now = datetime.now(timezone.utc)
    export = Export(spark, data_dir, [*EXPORT_SCHEMAS, "order_updates"])
    initial_release = release_export(
        releases, {table: export.stored(table) for table in EXPORT_SCHEMAS}, now
    )
    release_updates(releases, export.stored("order_updates"), now)
    releases.roll_back(initial_release)
    return releases.history()
