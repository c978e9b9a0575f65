"""Many-to-one joins that handle skewed join keys.

Adaptive query execution only splits a skewed join if both sides come directly from a shuffle. Most lookup
tables here are aggregates or first-row windows, which it doesn't optimize, so hot keys are salted instead.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence, when

from cartlake.operators.sizing import hot_keys, null_safe_isin, is_broadcastable
from cartlake.session import get_shuffle_partitions

JoinKind = Literal["left", "inner"]

# Use several salts per partition, so that the load stays even when some hash to the same task.
_SALTS_PER_PARTITION = 4


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: JoinKind = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per ``key``. Null keys never match.

    The lookup table is broadcast if it passes the size check. Otherwise hot keys are salted by hashing
    ``spread_by``, a column of ``df`` that varies within a key. If ``df`` is the output of a shuffle, pass
    the stored table that its keys come from as ``origin``, and hot keys are detected there instead.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    skewed_keys = hot_keys(df if origin is None else origin, key)
    return (
        salted_join(df, lookup_df, key, spread_by, skewed_keys, how)
        if skewed_keys
        else df.join(lookup_df, key, how)
    )


def null_safe_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Perform a left ``lookup`` on a string key, treating null keys as equal."""

    def with_join_key(side: DataFrame) -> DataFrame:
        return side.selectExpr("*", f"coalesce('=' || string({key}), 'null') AS _key")

    keyed_origin = None if origin is None else with_join_key(origin)
    return lookup(
        with_join_key(df),
        with_join_key(lookup_df).drop(key),
        "_key",
        spread_by,
        origin=keyed_origin,
    ).drop("_key")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    skewed_keys: list,
    how: JoinKind = "left",
) -> DataFrame:
    """Perform a shuffle join that salts ``skewed_keys`` and replicates only their rows of ``lookup_df``."""
    num_salts = when(
        null_safe_isin(key, skewed_keys),
        _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
    ).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
