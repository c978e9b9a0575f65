"""Data profiling reports for Silver that go beyond the quality gate and do not block a load."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from cartlake.functions.text import quoted, text_sql
from cartlake.operators.frames import literal_rows, union_all
from cartlake.schemas import (
    EXPORT_SCHEMAS,
    INGESTION_TS,
    LINE_NO,
    SOURCE_FILE,
    TABLE_KEYS,
)
from cartlake.session import map_concurrently
from cartlake.sources.tables import Tables, open_tables


class ForeignKey(NamedTuple):
    """A child table column and the parent table column it references."""

    child: str
    pointer: str
    parent: str
    key: str


FOREIGN_KEYS = (
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("payments", "order_id", "orders", "order_id"),
    ForeignKey("reviews", "order_id", "orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey(
        "products",
        "product_category_name",
        "category_translation",
        "product_category_name",
    ),
    ForeignKey(
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
)

MEASURES = {
    "order_items": ("price", "freight_value"),
    "payments": ("payment_value", "payment_installments"),
    "reviews": ("review_score",),
    "products": (
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
}


def _profile_tables(
    spark: SparkSession, profile_fn: Callable[[str], DataFrame], tables: Iterable[str]
) -> DataFrame:
    def profile_with_table_name(table: str) -> DataFrame:
        return profile_fn(table).selectExpr(f"{text_sql(table)} AS table_name", "*")

    return union_all(map_concurrently(spark, profile_with_table_name, tables))


def _aggregate_per_column(
    df: DataFrame, aggs_by_column: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute named aggregates in a single pass and return one row per column."""

    def build_struct_sql(name: str, aggs: Mapping[str, str]) -> str:
        fields = ", ".join(f"{expr} AS {alias}" for alias, expr in aggs.items())
        return (
            f"struct({text_sql(name)} AS column_name, count(*) AS row_count, {fields})"
        )

    structs_sql = ", ".join(
        build_struct_sql(name, aggs) for name, aggs in aggs_by_column.items()
    )
    return df.selectExpr(f"array({structs_sql}) AS summary").selectExpr(
        "inline(summary)"
    )


def column_profile(
    spark: SparkSession, tables: Mapping[str, DataFrame], *statistics: str
) -> DataFrame:
    """Return one row per table and source column with its row count, null count and any requested ``statistics``.

    Supports ``distinct_count``, ``text_chars``, and the lineage values ``source_file`` and ``ingestion_ts``.
    """

    def build_aggs(column: str, dtype: str) -> dict[str, str]:
        supported_aggs = {
            "null_count": f"count_if({column} IS NULL)",
            "distinct_count": f"count(DISTINCT {column})",
            "text_chars": (
                f"zeroifnull(sum(length({column})))"
                if dtype == "string"
                else "bigint(NULL)"
            ),
            "source_file": f"max({SOURCE_FILE})",
            "ingestion_ts": f"max({INGESTION_TS})",
        }
        return {
            statistic: supported_aggs[statistic]
            for statistic in ("null_count", *statistics)
        }

    def profile_table(table: str) -> DataFrame:
        fields = [
            field
            for field in tables[table].dtypes
            if field[0] not in (LINE_NO, SOURCE_FILE, INGESTION_TS)
        ]
        return _aggregate_per_column(
            tables[table],
            {name: build_aggs(quoted(name), dtype) for name, dtype in fields},
        )

    return _profile_tables(spark, profile_table, tables)


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness metrics for ``keys``. Nulls in key columns compare as equal."""
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("copies"))
        .selectExpr(
            "zeroifnull(sum(copies)) AS row_count",
            "zeroifnull(sum(copies - 1)) AS surplus_rows",
            "count_if(copies > 1) AS repeated_keys",
            f"zeroifnull(sum(copies) FILTER (WHERE {has_null})) AS null_key_rows",
            "count_if(copies > 1) = 0 AS passed",
        )
    )


def orphan_profile(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return one row per foreign key with counts of orphaned child rows.

    All child and parent key columns are unpivoted and counted per value. This takes one shuffle in total, whereas
    joins would need three per foreign key. Partial aggregation reduces a hot key to one row per task beforehand.
    """
    stack_args: dict[tuple[str, bool], list[str]] = defaultdict(list)
    for fk_index, fk in enumerate(foreign_keys):
        stack_args[fk.child, True].append(f"{fk_index}, string({fk.pointer})")
        stack_args[fk.parent, False].append(f"{fk_index}, string({fk.key})")

    def unpivot_keys(table_role: tuple[str, bool]) -> DataFrame:
        table, is_child = table_role
        df = tables.cleaned(table) if is_child else tables.standardized(table)
        stack_sql = f"stack({len(stack_args[table_role])}, {', '.join(stack_args[table_role])}) AS (link, value)"
        return df.selectExpr(stack_sql, f"{is_child} AS is_child")

    value_counts = (
        union_all(map_concurrently(tables.spark, unpivot_keys, stack_args))
        .groupBy("link", "value")
        .agg(
            count_if("is_child").alias("children"),
            F.expr("value IS NOT NULL AND every(is_child) AS is_orphan"),
        )
    )
    fk_counts = value_counts.groupBy("link").agg(
        F.sum("children").alias("child_rows"),
        F.expr("sum(children) FILTER (WHERE value IS NULL) AS null_rows"),
        F.expr("sum(children) FILTER (WHERE is_orphan) AS orphan_rows"),
        count_if("is_orphan").alias("orphan_keys"),
    )
    fk_rows = [
        (fk_index, fk.child, fk.pointer) for fk_index, fk in enumerate(foreign_keys)
    ]
    fk_df = literal_rows(
        tables.spark,
        fk_rows,
        {"link": "int", "table_name": "string", "column_name": "string"},
    )
    return fk_df.join(fk_counts, "link", "left").drop("link").fillna(0)


def range_profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per measure with its min, max, mean and counts of null, zero and negative values."""

    def build_aggs(column: str) -> dict[str, str]:
        return {
            "null_count": f"count_if({column} IS NULL)",
            "zero_count": f"count_if({column} = 0)",
            "negative_count": f"count_if({column} < 0)",
            "min_value": f"min({column})",
            "max_value": f"max({column})",
            "mean_value": f"avg({column})",
            "passed": f"count_if({column} < 0) = 0",
        }

    return _aggregate_per_column(
        df, {name: build_aggs(f"double({quoted(name)})") for name in measures}
    )


def key_uniqueness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report excess rows, duplicate keys and null keys for every table with a single-column or composite key."""
    tables = open_tables(spark, data_dir)

    def profile_table(table: str) -> DataFrame:
        return key_profile(
            tables.cleaned_by(table, TABLE_KEYS[table][0]), TABLE_KEYS[table]
        )

    return _profile_tables(spark, profile_table, TABLE_KEYS)


def referential_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys, which would silently produce nulls in the star schema joins."""
    return orphan_profile(open_tables(spark, data_dir, *EXPORT_SCHEMAS), FOREIGN_KEYS)


def numeric_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range of each star schema measure and whether all its values are non-negative."""
    tables = open_tables(spark, data_dir)
    return _profile_tables(
        spark,
        lambda table: range_profile(tables.cleaned(table), MEASURES[table]),
        MEASURES,
    )
