"""Round-trip extracts: each writes part of an export to a new lake and reports on the stored data."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import bronze, gold, indicators, silver, star, views
from cartlake.schemas import EXPORT_SCHEMAS
from cartlake.sources.lake import GOLD, SILVER, Lake, build_write_audit
from cartlake.sources.tables import Export, SilverTables, write_silver_tables

ORDERS_BY_QUARTER_AND_STATE_SQL = """
    SELECT ano, trimestre, customer_state, sum(orders) AS order_count
    FROM (SELECT data_pedido, customer_id, count(*) AS orders FROM fato_pedidos GROUP BY ALL)
    LEFT JOIN dim_tempo ON data_pedido = data
    LEFT JOIN dim_cliente USING (customer_id)
    GROUP BY ALL
"""


def stored_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned ``payments`` table to Silver and read it back by name."""
    lake = Lake(spark)
    lake.replace(SILVER, "payments", Export(spark, data_dir).cleaned("payments"))
    return lake.read(SILVER, "payments")


def untranslated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from a Silver layer that has products but no translation table."""
    lake = Lake(spark)
    write_silver_tables(lake, Export(spark, data_dir), ["products"])
    return gold.build_translated_products(SilverTables(lake))


def silver_write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all cleaned tables to Silver and return the row count reported by each write."""
    return build_write_audit(
        spark, write_silver_tables(Lake(spark), Export(spark, data_dir), EXPORT_SCHEMAS)
    ).drop("path")


def promotion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count in Bronze and after promotion to Silver."""
    lake = Lake(spark)
    bronze_writes = bronze.ingest_export(
        lake, Export(spark, data_dir), datetime.now(timezone.utc)
    )
    return build_write_audit(spark, bronze_writes + silver.promote_tables(lake)).drop(
        "path"
    )


def monthly_revenue_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table to Gold and query monthly revenue directly from its files."""
    lake = Lake(spark)
    lake.replace(
        GOLD, star.FACT, gold.build_full_fact(Export(spark, data_dir, gold.FACT_INPUTS))
    )
    return indicators.evaluate_stored(indicators.REVENUE_BY_MONTH, lake)


def quarterly_orders_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by quarter and state with an ad hoc join of the published table views."""
    views.publish_star(Lake(spark), data_dir)
    return spark.sql(ORDERS_BY_QUARTER_AND_STATE_SQL)


def category_revenue_from_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read revenue by category from the published dashboard view."""
    views.publish_star(Lake(spark), data_dir)
    return spark.table("vw_top_categorias")
