"""Stream-static lookups against a table that batch loads periodically overwrite."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from cartlake.operators.sizing import input_bytes
from cartlake.session import get_conf_bytes
from cartlake.sources import files
from cartlake.sources.lake import IncompleteTableError, MissingTableError
from cartlake.sources.partitioned import write_partitioned

# Loads the current version of a static table.
StaticTableLoader = Callable[[], DataFrame]

_BUCKET_COLUMN = "key_bucket"
_MAX_BUCKETS = 2**14
# Minimum estimated size per value, so that a highly compressed table still gets small buckets.
_VALUE_BYTES = 8


def get_table_fingerprint(table: DataFrame) -> str:
    """Hash the table's file paths. The digest changes on rewrite because Spark uses new file names for each write."""
    return hashlib.sha256("\n".join(sorted(table.inputFiles())).encode()).hexdigest()


class BucketedCopy:
    """A copy of a table partitioned by key hash bucket, so that looking up a few keys needs only a few small reads."""

    def __init__(self, table: StaticTableLoader, key: str, path: str):
        self.table, self.key, self.path = table, key, path
        self._version: str | None = None

    def refresh(self) -> str:
        """Rebuild the copy if the source changed and return its version. Keep the old copy during a source overwrite."""
        try:
            table = self.table()
        except (IncompleteTableError, MissingTableError):
            if self._version is None:
                raise
            return self._version
        if (version := get_table_fingerprint(table)) != self._version:
            spark = table.sparkSession
            estimated_bytes = max(
                input_bytes(table), table.count() * len(table.columns) * _VALUE_BYTES
            )
            num_splits = estimated_bytes // get_conf_bytes(
                spark, "spark.sql.files.maxPartitionBytes"
            )
            self._buckets = min(num_splits + 1, _MAX_BUCKETS)
            write_partitioned(
                table.withColumn(_BUCKET_COLUMN, self._bucket()),
                self.path,
                _BUCKET_COLUMN,
            )
            self._rows = spark.read.schema(
                f"{table.schema.toDDL()}, {_BUCKET_COLUMN} int"
            ).parquet(files.literal(self.path))
            self._version = version
        return version

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys in ``keys_df`` hash to."""
        bucket_ids = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        return self._rows.where(col(_BUCKET_COLUMN).isin(bucket_ids)).drop(
            _BUCKET_COLUMN
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(self.key), lit(self._buckets))
