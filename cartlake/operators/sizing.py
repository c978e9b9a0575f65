"""Table size estimation and hot key detection. These affect only the choice of plan, never the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, grouping, isnull, lit

from cartlake.session import get_shuffle_partitions, get_conf_bytes

SAMPLE_FRACTION = 0.01


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the sources of ``df``. Spark reports an unknown size as the maximum value."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the input size of ``df`` is within the session's broadcast threshold.

    Input size bounds any DataFrame with no more rows than it reads, without relying on filter or join estimates.
    """
    return input_bytes(df) <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, that each have more rows than an average shuffle partition.

    There are always fewer hot keys than partitions. A small sample of the key column is enough to detect them,
    so this is cheap if ``df`` is read directly from files. Broadcastable tables are treated as having no hot keys.
    """
    if is_broadcastable(df):
        return []
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_df = df.selectExpr(f"{key} AS value").sample(SAMPLE_FRACTION, seed=0)
    counts_df = sample_df.rollup("value").agg(
        count("*").alias("hits"), grouping("value").alias("is_total")
    )
    top_counts = counts_df.orderBy(desc("hits"), desc("is_total")).take(num_partitions)
    return [
        row.value
        for row in top_counts[1:]
        if row.hits * num_partitions > top_counts[0].hits
    ]


def null_safe_isin(key: str, values: list) -> Column:
    """Build a null-safe condition that checks whether column ``key`` is in ``values``, which may include ``None``."""
    non_null_values = [value for value in values if value is not None]
    is_match = (
        coalesce(col(key).isin(non_null_values), lit(False))
        if non_null_values
        else lit(False)
    )
    return is_match | isnull(key) if None in values else is_match


def repartition_if_small(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` if it is too small to give every core an input split. Use before expensive per-row work."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    has_enough_splits = input_bytes(df) >= num_cores * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return df if has_enough_splits else df.repartition(num_cores, partition_key)
