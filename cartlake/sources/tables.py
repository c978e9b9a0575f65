"""Read the marketplace tables in a directory as stored, standardized or fully cleaned."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.text import trim_whitespace
from cartlake.operators.cleaning import clean, standardize
from cartlake.operators.dedup import first_per_key
from cartlake.operators.frames import drop_null_keys
from cartlake.operators.joins import lookup
from cartlake.operators.sifting import KeyBloomFilter
from cartlake.operators.sizing import hot_keys, is_broadcastable
from cartlake.schemas import STORAGE_KEYS, TABLE_KEYS, TIME_COLUMNS
from cartlake.session import map_concurrently
from cartlake.sources import files, holiday_feed
from cartlake.sources.lake import GOLD, SILVER, Lake, WriteResult
from cartlake.sources.releases import Release, open_lake

HOLIDAYS = "holidays"


class Tables(ABC):
    """Source tables for reports and models. Each table's files are listed once, on first access."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}
        self._hot: dict[tuple[str, str], list] = {}

    def stored(self, table: str) -> DataFrame:
        """Return a table as stored, with no transformations."""
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def open_all(self, tables: Iterable[str]) -> None:
        """Open several tables concurrently, failing fast if one is missing."""
        map_concurrently(self.spark, self.stored, tables)

    def hot_keys(self, table: str, key: str) -> list:
        """Return the skewed values of a standardized column: those with too many rows for one task."""
        if (table, key) not in self._hot:
            self._hot[table, key] = (
                []
                if is_broadcastable(self.stored(table))
                else hot_keys(self.standardized(table), key)
            )
        return self._hot[table, key]

    def entities(self, table: str) -> DataFrame:
        """Return the first row for each non-null order, customer, product or seller id."""
        (key,) = TABLE_KEYS[table]
        return first_per_key(drop_null_keys(self.standardized(table), key), key)

    def cleaned_by(self, table: str, key: str) -> DataFrame:
        """Return the same rows as ``cleaned``, for a job that then groups them by ``key``."""
        return self.cleaned(table)

    def cleaned_among(self, table: str, ids: DataFrame, salt_column: str) -> DataFrame:
        """Return the cleaned rows whose key is in ``ids``, a single-column DataFrame of distinct keys."""
        (key,) = ids.columns
        return lookup(self.cleaned(table), ids, key, salt_column, "inner")

    def cleaned_around(
        self, salt_columns: Mapping[str, str], ids: DataFrame, folder: str
    ) -> dict[str, DataFrame]:
        """Apply ``cleaned_among`` to each table in ``salt_columns``. Results may also include all rows of some other ids."""
        return {
            table: self.cleaned_among(table, ids, column)
            for table, column in salt_columns.items()
        }

    @abstractmethod
    def has(self, table: str) -> bool:
        """Return whether a table exists."""

    @abstractmethod
    def cleaned(self, table: str) -> DataFrame:
        """Return rows cleaned as in Silver: duplicates dropped, strings trimmed and timestamps parsed."""

    @abstractmethod
    def standardized(self, table: str) -> DataFrame:
        """Return cleaned rows that may contain duplicates, saving a shuffle for jobs that are unaffected by them."""

    @abstractmethod
    def holidays(self) -> DataFrame:
        """Return the raw records of each year's latest valid holiday response."""

    @abstractmethod
    def _open(self, table: str) -> DataFrame: ...


class Export(Tables):
    """A raw export stored as ``raw_<table>.parquet`` and cleaned on read."""

    _OTHER_FILES = {
        HOLIDAYS: "holiday_responses.parquet",
        "shop_files": "csv_exports.parquet",
    }

    def __init__(self, spark: SparkSession, folder: str, tables: Iterable[str] = ()):
        super().__init__(spark)
        self.folder = folder
        self.open_all(tables)

    @classmethod
    def file_name(cls, table: str) -> str:
        return cls._OTHER_FILES.get(table, f"raw_{table}.parquet")

    def holiday_responses(self) -> DataFrame:
        return self.stored(HOLIDAYS)

    def shop_files(self) -> DataFrame:
        """Return the archive of files delivered by shops, one row per file with its full text."""
        return self.stored("shop_files")

    def has(self, table: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{self.file_name(table)}")

    def cleaned(self, table: str) -> DataFrame:
        return clean(self.stored(table), TIME_COLUMNS.get(table, ()))

    def cleaned_by(self, table: str, key: str) -> DataFrame:
        """Share one shuffle between deduplication and grouping, unless ``key`` is too skewed to partition by."""
        if self.hot_keys(table, key):
            return self.cleaned(table)
        return clean(self.stored(table), TIME_COLUMNS.get(table, ()), grouped_by=key)

    def cleaned_among(self, table: str, ids: DataFrame, salt_column: str) -> DataFrame:
        """Filter by ``ids`` before cleaning, so that only matching rows are shuffled for deduplication."""
        (key,) = ids.columns
        matched = lookup(
            self.stored(table).withColumn("_id", trim_whitespace(key)),
            ids.toDF("_id"),
            "_id",
            salt_column,
            "inner",
        )
        return clean(matched.drop("_id"), TIME_COLUMNS.get(table, ()))

    def standardized(self, table: str) -> DataFrame:
        return standardize(self.stored(table), TIME_COLUMNS.get(table, ()))

    def holidays(self) -> DataFrame:
        return holiday_feed.explode_feed_records(
            holiday_feed.get_latest_response_per_year(self.holiday_responses())
        )

    def _open(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            files.literal(f"{self.folder}/{self.file_name(table)}")
        )


class SilverTables(Tables):
    """The stored Silver layer of a lake."""

    def __init__(self, lake: Lake, tables: Iterable[str] = ()):
        super().__init__(lake.spark)
        self.lake = lake
        self.open_all(tables)

    def has(self, table: str) -> bool:
        return files.exists(self.spark, self.lake.path(SILVER, table))

    def cleaned(self, table: str) -> DataFrame:
        return self.stored(table)

    def cleaned_around(
        self, salt_columns: Mapping[str, str], ids: DataFrame, folder: str
    ) -> dict[str, DataFrame]:
        """Use a Bloom filter when ``ids`` is too large to broadcast, so that filtering still avoids a shuffle."""
        if is_broadcastable(ids) or any(
            ids.dtypes[0] not in self.cleaned(table).dtypes for table in salt_columns
        ):
            return super().cleaned_around(salt_columns, ids, folder)
        (key,) = ids.columns
        bloom_filter = KeyBloomFilter(ids, key, folder)
        return {
            table: bloom_filter.split(self.cleaned(table), key)[1]
            for table in salt_columns
        }

    def standardized(self, table: str) -> DataFrame:
        return self.stored(table)

    def holidays(self) -> DataFrame:
        return self.stored(HOLIDAYS)

    def _open(self, table: str) -> DataFrame:
        return (
            self.lake.read_feed(table)
            if table == HOLIDAYS
            else self.lake.read(SILVER, table)
        )


def find_lake(spark: SparkSession, folder: str) -> Lake | None:
    """Open the lake rooted at ``folder``, or return ``None`` if it is not a lake root."""
    lake = open_lake(spark, folder)
    has_layer = any(
        files.exists(spark, f"{folder}/{layer}") for layer in (SILVER, GOLD)
    )
    return lake if isinstance(lake, Release) or has_layer else None


def open_tables(spark: SparkSession, folder: str, *tables: str) -> Tables:
    """Open ``tables`` from the Silver layer if ``folder`` is a lake root, otherwise from the raw export in it."""
    lake = find_lake(spark, folder)
    return SilverTables(lake, tables) if lake else Export(spark, folder, tables)


def write_silver_tables(
    lake: Lake, export: Export, tables: Iterable[str]
) -> list[WriteResult]:
    """Clean export tables and write them directly to Silver, for jobs that start from that layer."""

    def clean_and_write(table: str) -> WriteResult:
        df = (
            export.cleaned_by(table, STORAGE_KEYS[table])
            if table in STORAGE_KEYS
            else export.cleaned(table)
        )
        return lake.replace(SILVER, table, df)

    return map_concurrently(lake.spark, clean_and_write, tables)
