"""Helpers for reading corpus tables and managing scratch space for intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from cartlake.scratch import temporary_folder
from cartlake.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.literal(f"{data_dir}/{name}.parquet"))


def is_held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the fold held out from training. Documents with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the shared scratch directory, and remove it on exit.

    Every step in this context materializes its output, so its shuffle files are never reread and Spark can delete them
    immediately. Peak disk usage is then that of the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_folder(spark) as scratch_dir:
            yield scratch_dir
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
