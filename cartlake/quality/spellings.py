"""Canonicalize city spelling variants that reports would otherwise count as different cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collate, count, desc, first

from cartlake.operators.frames import union_all
from cartlake.sources.tables import open_tables

# Maps each table that has address columns to their prefix.
ADDRESS_TABLES = {
    "customers": "customer",
    "sellers": "seller",
    "geolocation": "geolocation",
}

# Unicode collation that compares base letters only, ignoring case, accents and normalization form.
CITY_COLLATION = "UNICODE_CI_AI"


def find_canonical_spellings(addresses: DataFrame) -> DataFrame:
    """Return each ``state`` and ``city`` spelling with its count and its canonical (most frequent) variant.

    Ties are broken by code point order. Addresses are pre-aggregated by spelling, so even the largest
    city has only a few rows in its window partition.
    """
    spellings = (
        addresses.where(col("city") != "")
        .groupBy("state", "city")
        .agg(count("*").alias("mentions"))
    )
    city_window = Window.partitionBy(
        collate("state", CITY_COLLATION), collate("city", CITY_COLLATION)
    )
    frequency_window = city_window.orderBy(desc("mentions"), "state", "city")
    return spellings.withColumns(
        {
            f"standard_{name}": first(name).over(frequency_window)
            for name in ("state", "city")
        }
    )


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table that maps every city spelling in the address tables to its canonical spelling."""
    tables = open_tables(spark, data_dir, *ADDRESS_TABLES)
    addresses = [
        tables.cleaned(table)
        .select(f"{prefix}_state", f"{prefix}_city")
        .toDF("state", "city")
        for table, prefix in ADDRESS_TABLES.items()
    ]
    return find_canonical_spellings(union_all(addresses))
