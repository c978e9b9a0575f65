"""Running totals and exact order statistics that avoid sorting a skewed group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cartlake.operators.sizing import null_safe_isin
from cartlake.scratch import materialize

# Maps a Spark SQL expression for a group's size to an expression for a 1-based position in the group.
Position = Callable[[str], str]

# Small enough for a slice of distinct integers to fit in any task, while a day's seconds need only two slices.
_NUMBERS_PER_SLICE = 2**16


class Slicing(Enum):
    """Strategy for splitting a group into slices when no slicing expression is available."""

    RANGES = auto()
    """Use range partitioning, which suits any data. It is materialized so that all reads see the same boundaries."""

    NONE = auto()
    """Don't split. For groups that have been checked not to be skewed."""


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, str],
    group_cols: Sequence[str] = (),
    slice_by: Slicing | str = Slicing.RANGES,
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its group total as ``<name>_total``.

    The ordered rows are split into contiguous slices that are summed in parallel. Only the slice subtotals are
    combined, to compute each slice's starting offset. If a Spark SQL expression increases with the sort order
    and bounds the slice size, such as the year of a daily table, pass it as ``slice_by``.

    ``order_by`` must be unique within a group. Measures are Spark SQL expressions and must not be null.
    """
    sums = {name: F.expr(f"sum({expr})") for name, expr in measures.items()}

    def build_running_sums(keys: Sequence[str]) -> dict[str, Column]:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: total.over(window) for name, total in sums.items()}

    if slice_by is Slicing.NONE:
        totals = {
            f"{name}_total": total.over(Window.partitionBy(*group_cols))
            for name, total in sums.items()
        }
        return df.withColumns(build_running_sums(group_cols) | totals)
    if slice_by is Slicing.RANGES:
        partitioned = df.repartitionByRange(*group_cols, *order_by)
        sliced = materialize(
            partitioned.selectExpr("*", "spark_partition_id() AS _slice")
        )
    else:
        sliced = df.selectExpr("*", f"{slice_by} AS _slice")

    slice_keys = [*group_cols, "_slice"]
    window_sql = (
        f"PARTITION BY {', '.join(group_cols)} " if group_cols else ""
    ) + "ORDER BY _slice ROWS"
    subtotals = sliced.groupBy(*slice_keys).agg(
        *[total.alias(name) for name, total in sums.items()]
    )
    offsets = subtotals.selectExpr(
        *[f"{key} AS _of_{key}" for key in slice_keys],
        *[
            f"sum({name}) OVER ({window_sql} UNBOUNDED PRECEDING) - {name} AS _start_{name}"
            for name in sums
        ],
        *[
            f"sum({name}) OVER ({window_sql} BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {name}_total"
            for name in sums
        ],
    )
    with_offsets = sliced.join(
        offsets, F.expr(" AND ".join(f"{key} <=> _of_{key}" for key in slice_keys))
    )
    return with_offsets.withColumns(build_running_sums(slice_keys)).selectExpr(
        *df.columns,
        *[f"_start_{name} + {name} AS {name}" for name in sums],
        *[f"{name}_total" for name in sums],
    )


def integer_slice_sql(value_sql: str) -> str:
    """Return a ``slice_by`` expression that bounds the slice size of any table with one row per integer value."""
    return f"{value_sql} DIV {_NUMBERS_PER_SLICE}"


def quantile_position(numerator: int, denominator: int) -> Position:
    """Return a ``Position`` that computes ``ceil(size * numerator / denominator)``."""
    return (
        lambda size: f"(({size}) * {numerator} + {denominator - 1}) DIV {denominator}"
    )


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
    slice_by: Slicing | str = Slicing.RANGES,
) -> DataFrame:
    """Return each group's ``value_count``, ``null_count`` and the values at the named positions in ascending order.

    Positions are 1-based functions of the non-null count. Spark's ``percentile`` holds all values of a group
    in one task's memory, so this uses a running total over the value counts instead.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(
        count(value_col).alias("_values"), count("*").alias("_rows")
    )
    cumulative_counts = running_totals(
        value_counts, [value_col], {"_through": "_values"}, group_cols, slice_by
    )

    def value_at(name: str, position: Position) -> Column:
        target_rank = position("_through_total")
        return F.expr(
            f"min(IF({target_rank} > _through - _values AND {target_rank} <= _through, {value_col}, NULL)) AS {name}"
        )

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("_values").alias("value_count"),
        F.expr("sum(_rows - _values) AS null_count"),
        *[value_at(name, position) for name, position in positions.items()],
    )


def medians(
    df: DataFrame, key: str, value_cols: Sequence[str], skewed_keys: list
) -> DataFrame:
    """Return the ``row_count`` and each value column's exact median per key.

    For an even count, the median is the mean of the two middle values. Rows with ``skewed_keys`` are
    range-partitioned. All others need a single shuffle by key.
    """
    median_position = quantile_position(1, 2)
    middle_positions = {
        "_lower": median_position,
        "_upper": lambda size: median_position(f"{size} + 1"),
    }
    stack_args = ", ".join(f"{index}, {name}" for index, name in enumerate(value_cols))

    def compute_medians(subset: DataFrame, slicing: Slicing) -> DataFrame:
        unpivoted = subset.selectExpr(
            key, f"stack({len(value_cols)}, {stack_args}) AS (_column, _value)"
        )
        return (
            order_statistics(
                unpivoted, [key, "_column"], "_value", middle_positions, slicing
            )
            .groupBy(key)
            .agg(
                F.expr("max(value_count + null_count) AS row_count"),
                *[
                    F.expr(
                        f"max(IF(_column = {index}, (_lower + _upper) / 2, NULL)) AS {name}"
                    )
                    for index, name in enumerate(value_cols)
                ],
            )
        )

    is_skewed = null_safe_isin(key, skewed_keys)
    unskewed_medians = compute_medians(
        df.where(~is_skewed).repartition(key), Slicing.NONE
    )
    return (
        unskewed_medians.unionByName(
            compute_medians(df.where(is_skewed), Slicing.RANGES)
        )
        if skewed_keys
        else unskewed_medians
    )
