"""Deduplication by row and by key.

Spark doesn't preserve row order, so "first" always means the lowest value of an explicit column. Every operator
here does a map-side reduction before the shuffle, so a hot key contributes only a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cartlake.functions.text import quoted
from cartlake.operators.frames import replace_columns, union_all
from cartlake.operators.sifting import split_duplicate_candidates
from cartlake.operators.sizing import is_broadcastable
from cartlake.schemas import LINE_NO


def drop_repeats(rows: DataFrame, position: str = LINE_NO) -> DataFrame:
    """Deduplicate on all columns except ``position``, keeping the row with the lowest position."""
    dedup_cols = [quoted(name) for name in rows.columns if name != position]
    if position not in rows.columns or not dedup_cols:
        return rows.distinct()
    deduplicated = rows.groupBy(*dedup_cols).agg(F.min(position).alias(position))
    return deduplicated.selectExpr(*map(quoted, rows.columns))


def split_for_dedup(
    rows: DataFrame, folder: str, group_key: Column | None = None
) -> tuple[DataFrame, list[DataFrame]]:
    """Split ``rows`` with ``split_duplicate_candidates`` in preparation for ``drop_repeats``.

    Grouping normalizes -0.0 to 0.0, so the unique rows get the same normalization for consistency.
    """
    unique_df, candidate_dfs = split_duplicate_candidates(
        rows, [name for name in rows.columns if name != LINE_NO], folder, group_key
    )
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("double", "float")]
    normalize_zero_exprs = {
        name: "IF({0} = 0, abs({0}), {0})".format(quoted(name)) for name in float_cols
    }
    return replace_columns(unique_df, normalize_zero_exprs), candidate_dfs


def top_per_key(
    rows: DataFrame, key: str, order_by: str, k: int, rank_col: str = "rank_no"
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1. Null keys form one group.

    ``key`` and ``order_by`` are comma-separated Spark SQL expressions.
    """
    ranked = rows.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS {rank_col}"
    )
    return ranked.where(f"{rank_col} <= {k}")


def first_per_key(
    rows: DataFrame, key: str, order_by: str = LINE_NO, folder: str | None = None
) -> DataFrame:
    """Return the first row per key, without filling its nulls from later rows. Null keys form one group.

    With a scratch ``folder``, ``key`` must be a single column, and a large table shuffles only duplicate candidates.
    """
    if folder and not is_broadcastable(rows):
        unique_df, candidate_dfs = split_duplicate_candidates(rows, [key], folder)
        return union_all(
            [
                unique_df,
                *(first_per_key(subset, key, order_by) for subset in candidate_dfs),
            ]
        )
    return top_per_key(rows, key, order_by, 1, "_rank").drop("_rank")


def first_non_null(name: str, position: str = LINE_NO) -> Column:
    """Return an aggregate for the column's first non-null value by ``position``, aliased to the column's name."""
    return expr(f"min_by({name}, IF({name} IS NULL, NULL, {position})) AS {name}")
