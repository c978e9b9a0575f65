"""Hash-based prefiltering that separates rows that need a shuffle from rows that can skip it.

A Bloom filter has false positives but no false negatives, so downstream steps still compare the actual values.
Its size is capped: exceeding its key capacity only raises the false positive rate.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    least,
    lit,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from cartlake.functions.text import quoted
from cartlake.operators.frames import literal_rows
from cartlake.operators.sizing import hot_keys, null_safe_isin
from cartlake.scratch import materialize
from cartlake.session import get_shuffle_partitions

# Each key sets one bit in every 64-bit word of its block. A filter holds at most 16 MiB of words.
_WORDS = 4
_KEYS_PER_BLOCK = 16
_MOST_BLOCKS = 2**19
_HASHES_PER_TASK = 2**19
# Target number of distinct rows that one task compares in full.
_ROWS_PER_TASK = 2**17
# Hash bits kept beyond the bit length of the row count, so that fewer than 1 in 256 rows collide by chance.
_SPARE_BITS = 8
# Spark can't hash these types, or may produce different hashes for equal values.
_UNHASHED_TYPES = ("map<", "variant", " collate ")


def row_hash(rows: DataFrame, columns: Collection[str]) -> Column:
    """Return a hash that is identical for all rows with equal values in ``columns``."""
    return xxhash64(lit(0), *_hashable_columns(rows, columns))


def _hashable_columns(rows: DataFrame, columns: Collection[str]) -> list[str]:
    dtypes = dict(rows.dtypes)
    return [
        quoted(name)
        for name in columns
        if not any(pattern in dtypes[name] for pattern in _UNHASHED_TYPES)
    ]


class KeyBloomFilter:
    """A Bloom filter over the ``key`` values in ``rows``, materialized in ``folder``. Scans ``rows`` twice."""

    def __init__(self, rows: DataFrame, key: Column | str, folder: str | None = None):
        self.key_count = rows.count()
        self.blocks = min(self.key_count // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
        word_aggs = [
            expr(f"bit_or(shiftleft(1L, {_bit_index_sql(word)})) AS _word{word}")
            for word in range(_WORDS)
        ]
        self.words = materialize(
            self._placed(rows, key).groupBy("_block").agg(*word_aggs), folder
        )

    def split(self, rows: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into definite non-matches and possible matches. ``key`` must have the filter's key type."""
        all_bits_set = " AND ".join(
            f"getbit(_word{word}, {_bit_index_sql(word)}) = 1" for word in range(_WORDS)
        )
        probed_df = self._placed(rows, key).join(
            broadcast(self.words), "_block", "left"
        )

        def filter_rows(condition: str) -> DataFrame:
            return (
                probed_df.where(condition)
                .select(_positional_aliases(rows))
                .toDF(*rows.columns)
            )

        return filter_rows(f"({all_bits_set}) IS NOT TRUE"), filter_rows(all_bits_set)

    def stray_share(self) -> float:
        """Estimate the filter's false positive rate."""
        return (1 - math.exp(-self.key_count / (64 * self.blocks))) ** _WORDS

    def _placed(self, rows: DataFrame, key: Column | str) -> DataFrame:
        block = expr(f"pmod(shiftright(_hash, {6 * _WORDS}), {self.blocks})")
        return (
            rows.select("*", xxhash64(key))
            .toDF(*_positional_aliases(rows), "_hash")
            .withColumn("_block", block)
        )


def _positional_aliases(rows: DataFrame) -> list[str]:
    """Return aliases for the input columns that can't collide with the filter's internal columns."""
    return [f"column{index}" for index in range(len(rows.columns))]


def _bit_index_sql(word: int) -> str:
    return f"int(shiftright(_hash, {6 * word}) & 63)"


def split_duplicate_candidates(
    rows: DataFrame,
    columns: Collection[str],
    folder: str,
    group_key: Column | None = None,
) -> tuple[DataFrame, list[DataFrame]]:
    """Split ``rows`` into unshuffled rows known to be unique on ``columns`` and disjoint sets of duplicate candidates.

    Equal rows end up in the same DataFrame. Per-task memory for grouping candidates by ``columns`` stays bounded as
    the table grows: the hashes, and candidates too large for the session's shuffle partitions, are repartitioned to fit.

    If ``group_key`` is given, it must have no hot keys. Each group then stays within one partition of one output.
    ``rows`` is scanned several times, so it should be read directly from files.
    """
    spark, row_count = rows.sparkSession, rows.count()
    num_tasks = max(
        spark.sparkContext.defaultParallelism, row_count // _HASHES_PER_TASK + 1
    )
    hash_col = row_hash(rows, columns)
    key = (hash_col if group_key is None else xxhash64(group_key)).bitwiseAND(
        2 ** (row_count.bit_length() + _SPARE_BITS) - 1
    )
    if group_key is None:
        keys_df = rows.select(key.alias("key"))
        hot_hashes = hot_keys(keys_df, "key")
        counts_df = (
            keys_df.where(~null_safe_isin("key", hot_hashes))
            .repartition(num_tasks, "key")
            .groupBy("key")
            .count()
        )
        hot_keys_df = literal_rows(spark, zip(hot_hashes), {"key": "bigint"})
        candidate_keys_df = counts_df.where("count > 1").unionByName(
            hot_keys_df, allowMissingColumns=True
        )
    else:
        keys_df = rows.select(
            key.alias("key"),
            hash_col.bitwiseAND(0xFFFF).alias("own"),
            spark_partition_id().alias("task"),
        )
        is_candidate = expr(
            "count(DISTINCT own) < count(*) OR min(task) < max(task) AS is_doubtful"
        )
        counts_df = (
            keys_df.repartition(num_tasks, "key")
            .groupBy("key")
            .agg(is_candidate, count("*").alias("count"))
        )
        candidate_keys_df = counts_df.where("is_doubtful").select("key", "count")
    candidate_keys_df = materialize(candidate_keys_df, folder)
    bloom_filter = KeyBloomFilter(candidate_keys_df, "key", folder)
    unique_df, candidates_df = bloom_filter.split(rows, key)

    # Exact duplicates need no extra memory, and more than two distinct rows rarely share a hash.
    (estimated_distinct,) = candidate_keys_df.agg(
        zeroifnull(F.sum(least("count", lit(2)) if group_key is None else "count"))
    ).first()
    required_partitions = (
        int(estimated_distinct + row_count * bloom_filter.stray_share())
        // _ROWS_PER_TASK
        + 1
    )
    fits_default = required_partitions <= get_shuffle_partitions(spark)
    if group_key is not None:
        return unique_df, [
            (
                candidates_df.repartition(group_key)
                if fits_default
                else candidates_df.repartition(required_partitions, group_key)
            )
        ]
    if fits_default:
        return unique_df, [candidates_df]

    # Don't repartition heavily duplicated rows, so that map-side aggregation reduces them before the shuffle.
    hot_hashes += [
        row.key
        for row in candidate_keys_df.where(col("count") > _ROWS_PER_TASK).collect()
    ]
    non_skewed_df, *skewed_dfs = (
        [candidates_df.where(~key.isin(hot_hashes)), rows.where(key.isin(hot_hashes))]
        if hot_hashes
        else [candidates_df]
    )
    return unique_df, [
        non_skewed_df.repartition(
            required_partitions, *_hashable_columns(rows, columns)
        ),
        *skewed_dfs,
    ]
