"""Cleaning rules that turn any raw table into a Silver table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from cartlake.functions.text import quoted, trim_whitespace, trim_whitespace_sql
from cartlake.functions.times import (
    parse_timestamp_sql,
    parse_timestamp_with_format_sql,
)
from cartlake.operators.dedup import drop_repeats, split_for_dedup
from cartlake.operators.frames import normalize_names, replace_columns, union_all
from cartlake.operators.sizing import is_broadcastable

# Columns to parse as timestamps. A mapping gives each a Spark datetime pattern, or None for the default formats.
TimeColumns = Collection[str] | Mapping[str, str | None]

_GROUP_KEY = "_group_key"


def _nan_to_null_exprs(df: DataFrame) -> dict[str, str]:
    return {
        name: f"nanvl({quoted(name)}, NULL)"
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }


def _timestamp_exprs(df: DataFrame, time_columns: TimeColumns) -> dict[str, str]:
    patterns = (
        time_columns
        if isinstance(time_columns, Mapping)
        else dict.fromkeys(time_columns)
    )

    def build_parse_sql(name: str) -> str:
        string_sql = f"string({quoted(name)})"
        return (
            parse_timestamp_with_format_sql(string_sql, patterns[name])
            if patterns[name]
            else parse_timestamp_sql(string_sql)
        )

    return {
        name: build_parse_sql(name)
        for name, dtype in df.dtypes
        if name in patterns and dtype != "timestamp_ntz"
    }


def _trim_exprs(df: DataFrame) -> dict[str, str]:
    return {
        name: trim_whitespace_sql(quoted(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    }


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, because Spark propagates NaN through sums and sorts it above all other numbers."""
    return replace_columns(df, _nan_to_null_exprs(df))


def parse_timestamps(df: DataFrame, time_columns: TimeColumns) -> DataFrame:
    """Parse the listed columns as timestamps. Invalid values become null, and missing columns are skipped."""
    return replace_columns(df, _timestamp_exprs(df, time_columns))


def trim_text(df: DataFrame) -> DataFrame:
    """Trim every string column. Case is preserved, and blank values become empty strings rather than null."""
    return replace_columns(df, _trim_exprs(df))


def standardize(df: DataFrame, time_columns: TimeColumns = ()) -> DataFrame:
    """Apply the row-level cleaning steps, which need no shuffle."""
    renamed = normalize_names(df)
    return replace_columns(
        renamed,
        _nan_to_null_exprs(renamed)
        | _trim_exprs(renamed)
        | _timestamp_exprs(renamed, time_columns),
    )


def clean(
    df: DataFrame,
    time_columns: TimeColumns = (),
    grouped_by: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Normalize column names, deduplicate rows, parse timestamps and trim strings.

    Deduplication compares values before trimming and parsing. Rows that differ only in padding are both kept,
    so the quality gate can detect that the source sent conflicting records.

    With ``grouped_by``, a string column with no hot keys, the deduplication shuffle also partitions by that
    column, so a later aggregation or join on it needs no second shuffle.

    Pass a scratch ``folder`` when reading from one stored table and writing to another. For a large table, this
    limits the shuffle to duplicate candidates and rows whose group isn't already co-located.
    """
    renamed = normalize_names(df)
    normalized = nan_as_null(renamed)
    cleaning_exprs = _trim_exprs(renamed) | _timestamp_exprs(renamed, time_columns)
    group_key = None if grouped_by is None else trim_whitespace(grouped_by)

    def with_group_key(subset: DataFrame) -> DataFrame:
        return subset if group_key is None else subset.withColumn(_GROUP_KEY, group_key)

    def dedup_and_clean(subset: DataFrame) -> DataFrame:
        if group_key is None:
            return replace_columns(drop_repeats(subset), cleaning_exprs)
        return replace_columns(
            drop_repeats(subset), cleaning_exprs | {grouped_by: _GROUP_KEY}
        ).drop(_GROUP_KEY)

    if folder and not is_broadcastable(df):
        unique_df, candidate_dfs = split_for_dedup(normalized, folder, group_key)
        return union_all(
            [
                replace_columns(unique_df, cleaning_exprs),
                *(dedup_and_clean(with_group_key(subset)) for subset in candidate_dfs),
            ]
        )
    return dedup_and_clean(
        normalized
        if group_key is None
        else with_group_key(normalized).repartition(_GROUP_KEY)
    )
