"""Build the star schema from Silver and overwrite the Gold tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from cartlake.operators.frames import union_all
from cartlake.plans import star
from cartlake.quality import gate
from cartlake.scratch import temporary_folder
from cartlake.session import map_concurrently
from cartlake.sources import files
from cartlake.sources.lake import GOLD, SILVER, Lake, WriteResult
from cartlake.sources.tables import (
    Export,
    SilverTables,
    Tables,
    open_tables,
    write_silver_tables,
)

TRANSLATION = "category_translation"

# Maps each child table to the function that aggregates it to one row per order.
ROLLUPS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "order_items": star.items_per_order,
    "payments": star.payments_per_order,
    "reviews": star.reviews_per_order,
}
FACT_INPUTS = ("orders", *ROLLUPS)
STAR_INPUTS = (*FACT_INPUTS, "customers", "products")

# Maps each Gold table to its key and the matching foreign key in the fact table.
STAR_KEYS = {
    star.FACT: ("order_id", "order_id"),
    star.CUSTOMERS: ("customer_id", "customer_id"),
    star.PRODUCTS: ("product_id", "product_id"),
    star.DATES: ("data", "data_pedido"),
}

# Marker file in each Silver table that passed the quality gate and reached Gold. Overwriting the table removes it.
_SERVED = "_SERVED"


def build_order_rollup(tables: Tables, child_table: str) -> DataFrame:
    """Aggregate items, payments or reviews to one row per order."""
    return ROLLUPS[child_table](tables.cleaned_by(child_table, "order_id"))


def build_order_rollups(tables: Tables) -> list[DataFrame]:
    return map_concurrently(
        tables.spark,
        lambda child_table: build_order_rollup(tables, child_table),
        ROLLUPS,
    )


def build_full_fact(tables: Tables) -> DataFrame:
    """Build the order fact table with all of its columns."""
    return star.build_fact(tables.standardized("orders"), *build_order_rollups(tables))


def build_translated_products(tables: Tables) -> DataFrame:
    """Build the product dimension, without English names if the optional translation table is missing."""
    translation_df = tables.cleaned(TRANSLATION) if tables.has(TRANSLATION) else None
    return star.build_products(tables.standardized("products"), translation_df)


def build_star(
    tables: Tables, scratch_folder: str | None = None
) -> dict[str, DataFrame]:
    """Build the four Gold tables, keyed by name. ``scratch_folder``, if given, must exist while they are read."""
    return {
        star.FACT: build_full_fact(tables),
        star.CUSTOMERS: star.build_customers(
            tables.standardized("customers"), scratch_folder
        ),
        star.PRODUCTS: build_translated_products(tables),
        star.DATES: star.build_dates(tables.standardized("orders")),
    }


def replace_gold(lake: Lake) -> list[WriteResult]:
    """Rebuild Gold from the stored Silver tables.

    All four plans are analysed before the first write, so a missing table or column leaves Gold unchanged.
    """
    with temporary_folder(lake.spark) as scratch_folder:
        return lake.replace_all(
            GOLD, build_star(SilverTables(lake, STAR_INPUTS), scratch_folder)
        )


def promote_silver_to_gold(lake: Lake) -> list[WriteResult]:
    """Run ``replace_gold`` and mark Silver as promoted. Silver must have just passed the quality gate."""
    writes = replace_gold(lake)
    mark_silver_promoted(lake)
    return writes


def mark_silver_promoted(lake: Lake) -> None:
    for table in STAR_INPUTS:
        files.touch(lake.spark, f"{lake.path(SILVER, table)}/{_SERVED}")


def is_gold_current(lake: Lake) -> bool:
    """Return whether Gold is complete and up to date with Silver. False after a load fails the quality gate."""
    is_promoted = all(
        files.exists(lake.spark, f"{lake.path(SILVER, table)}/{_SERVED}")
        for table in STAR_INPUTS
    )
    return is_promoted and files.is_complete(lake.spark, lake.path(GOLD, star.FACT))


def open_star_inputs(spark: SparkSession, folder: str, *table_names: str) -> Tables:
    """Open the inputs of a job that writes Gold. For a lake, enforce the quality gate unless Gold is up to date."""
    tables = open_tables(spark, folder, *table_names)
    if isinstance(tables, SilverTables) and not is_gold_current(tables.lake):
        gate.enforce(tables.lake)
    return tables


def star_coverage(gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct key count and matched order count for each Gold table."""

    def compute_coverage(table: str, key: str, foreign_key: str) -> DataFrame:
        table_keys_df = gold_tables[table].selectExpr(f"{key} AS key", "true AS is_own")
        foreign_keys_df = gold_tables[star.FACT].selectExpr(
            f"{foreign_key} AS key", "false AS is_own"
        )
        key_counts_df = (
            table_keys_df.unionByName(foreign_keys_df)
            .groupBy("key")
            .agg(
                count_if("is_own").alias("own_rows"),
                expr("count_if(NOT is_own) AS orders"),
            )
        )
        is_table_key = "key IS NOT NULL AND own_rows > 0"
        return key_counts_df.selectExpr(
            f"'{table}' AS table_name",
            "zeroifnull(sum(own_rows)) AS row_count",
            f"count_if({is_table_key}) AS key_count",
            f"zeroifnull(sum(orders) FILTER (WHERE {is_table_key})) AS orders_matched",
        )

    return union_all(
        compute_coverage(table, *columns) for table, columns in STAR_KEYS.items()
    )


def gold_star_build(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write a cleaned export to Silver, build Gold without the quality gate, and return Gold's key coverage."""
    lake = Lake(spark, lake_root)
    export = Export(spark, data_dir)
    write_silver_tables(
        lake,
        export,
        [*STAR_INPUTS, TRANSLATION] if export.has(TRANSLATION) else STAR_INPUTS,
    )
    replace_gold(lake)
    return star_coverage(lake.read_all(GOLD, STAR_KEYS))


def order_fact(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite ``fato_pedidos``: one row per order with its item, payment, review and delivery measures."""
    return Lake(spark, lake_root).store(
        GOLD,
        star.FACT,
        build_full_fact(open_star_inputs(spark, data_dir, *FACT_INPUTS)),
    )


def customer_dimension(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite ``dim_cliente``: one row per customer account."""
    customers_df = star.build_customers(
        open_star_inputs(spark, data_dir).standardized("customers")
    )
    return Lake(spark, lake_root).store(GOLD, star.CUSTOMERS, customers_df)


def product_dimension(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite ``dim_produto``: products with their English category names."""
    return Lake(spark, lake_root).store(
        GOLD,
        star.PRODUCTS,
        build_translated_products(open_star_inputs(spark, data_dir)),
    )


def date_dimension(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite ``dim_tempo``: the distinct purchase dates, returned in ascending order."""
    dates_df = star.build_dates(
        open_star_inputs(spark, data_dir).standardized("orders")
    )
    return Lake(spark, lake_root).store(GOLD, star.DATES, dates_df).orderBy("data")


def seller_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension for the fact table's ``seller_id``, with one row per seller."""
    return star.build_sellers(
        open_star_inputs(spark, data_dir).cleaned_by("sellers", "seller_id")
    )
