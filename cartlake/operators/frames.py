"""Helpers for selecting and renaming columns, and for filtering, unioning and creating DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from cartlake.functions.text import normalize_name, quoted


class MissingColumnError(ValueError):
    """Raised when a DataFrame is missing a required column."""


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnError`` listing all missing columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"Required columns {missing} are not among {df.columns}"
        )
    return df


def select_required(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the listed columns, all of which must exist."""
    return require_columns(df, names).selectExpr(*map(quoted, names))


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the listed columns in the given order, skipping any that are missing."""
    return df.selectExpr(*[quoted(name) for name in names if name in df.columns])


def replace_columns(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace the named columns with Spark SQL expressions, preserving the other columns and the column order."""
    if not replacements:
        return df
    return df.selectExpr(
        *[
            f"{replacements.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        ]
    )


def normalize_names(df: DataFrame) -> DataFrame:
    """Normalize all column names. On a collision, the leftmost keeps the name and the others get a numeric suffix."""
    normalized_names = [normalize_name(name) for name in df.columns]
    unique_names: list[str] = []
    for name in normalized_names:
        suffixed = (f"{name}_{suffix}" for suffix in count(2))
        unused = (
            candidate
            for candidate in suffixed
            if candidate not in normalized_names + unique_names
        )
        unique_names.append(next(unused) if name in unique_names else name)
    return df if unique_names == df.columns else df.toDF(*unique_names)


def drop_null_keys(df: DataFrame, *names: str) -> DataFrame:
    """Drop rows with a null in any named column. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def union_all(dfs: Iterable[DataFrame], fill_columns: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_columns``, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_columns), dfs)


def align_to_schema(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    """Conform ``df`` to the schema of ``reference_df``, dropping extra columns and filling missing ones with null."""
    return (
        reference_df.limit(0)
        .unionByName(df, allowMissingColumns=True)
        .to(reference_df.schema)
    )


def literal_rows(
    spark: SparkSession,
    rows: Iterable[Sequence[object]],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Create a small DataFrame with the given column types. Unlike ``createDataFrame``, this needs no Python worker."""
    rows_json = json.dumps([dict(zip(column_types, row)) for row in rows], default=str)
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema_ddl}>>"))
    )
