"""Build a consolidated order fact table from each shop's latest export that passes the quality gate."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, max_by, struct

from cartlake.functions.csv_sql import parse_integer_sql, parse_number_sql
from cartlake.functions.money import MAX_AMOUNT
from cartlake.functions.text import text_sql
from cartlake.operators.cleaning import standardize
from cartlake.operators.dedup import drop_repeats
from cartlake.operators.frames import replace_columns, drop_null_keys
from cartlake.plans import gold, star
from cartlake.schemas import EXPORT_SCHEMAS, LINE_NO, TIME_COLUMNS
from cartlake.scratch import materialize, temporary_folder
from cartlake.session import run_concurrently
from cartlake.shops.archive import (
    explode_records,
    padded_values_sql,
    column_index_sql,
    parse_table_files,
)
from cartlake.shops.verdicts import EXPORT_KEYS, validate_exports
from cartlake.sources.lake import GOLD, QUARANTINE, Lake, WriteResult
from cartlake.sources.tables import Export

log = logging.getLogger(__name__)

SHOP_FACT = "fato_pedidos_lojas"
REJECTED_EXPORTS = "shop_exports"


def consolidate(lake: Lake, archive_df: DataFrame) -> list[WriteResult]:
    """Overwrite the Gold fact table for all shops, and list rejected exports and their reasons in quarantine."""
    with temporary_folder(lake.spark) as scratch_folder:
        input_files_df = archive_df.where(
            col("file_name").isin([f"{table}.csv" for table in gold.FACT_INPUTS])
        )
        latest_id_exprs = [
            expr(f"max(file_id) FILTER (WHERE table_name = '{name}') AS {name}")
            for name in gold.FACT_INPUTS
        ]
        file_ids_df = (
            parse_table_files(input_files_df)
            .groupBy(*EXPORT_KEYS)
            .agg(*latest_id_exprs)
        )
        exports_df = materialize(
            validate_exports(archive_df).join(file_ids_df, list(EXPORT_KEYS), "left"),
            scratch_folder,
        )

        # The quality gate doesn't require reviews, but the fact table does.
        is_missing_reviews = "verdict = 'passed' AND reviews IS NULL"
        verdicts_df = replace_columns(
            exports_df,
            {
                "verdict": f"IF({is_missing_reviews}, 'missing_table', verdict)",
                "table_name": f"IF({is_missing_reviews}, 'reviews', table_name)",
            },
        )
        rejected_df = verdicts_df.where("verdict != 'passed'").drop(*gold.FACT_INPUTS)
        latest_file_ids = max_by(array(*gold.FACT_INPUTS), "landed_at").alias(
            "file_ids"
        )
        latest_valid_df = (
            verdicts_df.where("verdict = 'passed'")
            .groupBy("folder")
            .agg(latest_file_ids)
        )
        files_df = archive_df.join(
            latest_valid_df.selectExpr("explode(file_ids) AS file_id"),
            "file_id",
            "left_semi",
        )
        write_results = run_concurrently(
            lake.spark,
            lambda: lake.replace(
                GOLD,
                SHOP_FACT,
                _build_order_fact(materialize(files_df, scratch_folder)),
            ),
            lambda: lake.replace(QUARANTINE, REJECTED_EXPORTS, rejected_df),
        )
    if write_results[-1].row_count:
        log.warning(
            "%d exports were rejected; see %s",
            write_results[-1].row_count,
            write_results[-1].path,
        )
    return write_results


def shop_consolidation(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite ``fato_pedidos_lojas`` with the orders from each shop's latest export that passes the quality gate."""
    lake = Lake(spark, lake_root)
    consolidate(lake, Export(spark, data_dir).shop_files())
    return lake.read(GOLD, SHOP_FACT)


def _build_order_fact(files_df: DataFrame) -> DataFrame:
    """Build the marketplace's order fact for all shops at once, using a composite key of export and order ID."""

    def with_composite_key(df: DataFrame) -> DataFrame:
        return df.withColumn("order_id", struct(*EXPORT_KEYS, "order_id"))

    rollups = [
        aggregate_by_order(
            with_composite_key(
                drop_null_keys(_read_cleaned_table(files_df, child_table), "order_id")
            )
        )
        for child_table, aggregate_by_order in gold.ROLLUPS.items()
    ]
    fact_df = star.build_fact(
        with_composite_key(_read_cleaned_table(files_df, "orders")), *rollups
    )
    return fact_df.select("order_id.*", *fact_df.drop("order_id").columns)


def _read_cleaned_table(files_df: DataFrame, table: str) -> DataFrame:
    """Deduplicate, trim and cast a table's records. Invalid values become null, so one shop can't fail the whole job."""
    column_types = EXPORT_SCHEMAS[table]
    positions_expr = f"array({', '.join(column_index_sql(text_sql(name)) for name in column_types)}) AS positions"
    table_files_df = parse_table_files(
        files_df.where(col("file_name") == f"{table}.csv")
    )
    records_df = explode_records(
        table_files_df, *EXPORT_KEYS, positions_expr, "size(header) AS width"
    ).where("record_no > 0")
    deduplicated_df = drop_repeats(
        records_df.selectExpr(
            *EXPORT_KEYS,
            "positions",
            f"{padded_values_sql('width')} AS record",
            f"record_no AS {LINE_NO}",
        )
    )
    field_exprs = [
        f"get(record, positions[{index}]) AS {name}"
        for index, name in enumerate(column_types)
    ]
    standardized_df = standardize(
        deduplicated_df.selectExpr(*EXPORT_KEYS, LINE_NO, *field_exprs),
        TIME_COLUMNS.get(table, ()),
    )
    integer_exprs = {
        name: parse_integer_sql(name)
        for name, dtype in column_types.items()
        if dtype == "bigint"
    }
    amount_exprs = {
        name: parse_number_sql(name)
        for name, dtype in column_types.items()
        if dtype == "double"
    }
    range_check_exprs = {
        name: f"IF(abs({name}) < {MAX_AMOUNT}, {name}, NULL)" for name in amount_exprs
    }
    return replace_columns(
        replace_columns(standardized_df, integer_exprs | amount_exprs),
        range_check_exprs,
    )
