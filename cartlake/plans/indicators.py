"""Business indicators (KPIs) for the dashboard.

Each is defined once, as Spark SQL over the Gold tables, and runs against DataFrames, file paths or views.
The fact table has one row per order, so counting its IDs counts distinct orders. It is pre-aggregated by join
key before each dimension join, so a best-selling product or a high-volume account can't skew the join.
Both sides of these joins grow with the data, so they use a sort-merge join rather than a broadcast.
No indicator filters on status: payments for cancelled orders count as revenue.

Given a lake, a job reads only its Gold tables, so it never exposes a load that failed the quality gate. Given a raw
export, it builds only the parts of the star schema that it needs.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.money import rounded_ratio_sql
from cartlake.functions.text import quoted
from cartlake.operators.frames import select_existing
from cartlake.plans import gold, star
from cartlake.sources import files
from cartlake.sources.lake import GOLD, SILVER, Lake
from cartlake.sources.tables import Export, SilverTables, Tables, find_lake

ENGLISH_CATEGORY = "product_category_name_english"
TOP_CATEGORIES = 10
CATEGORY_INPUTS = ("orders", "order_items", "payments", "products")

# Maps each placeholder in an indicator query to its Gold table.
TABLE_ALIASES = {
    "fact": star.FACT,
    "customers": star.CUSTOMERS,
    "products": star.PRODUCTS,
}

REVENUE_BY_MONTH = f"""
    WITH months AS (
        SELECT trunc(data_pedido, 'month') AS month_start, sum(payment_value) AS amount, count(order_id) AS orders
        FROM {{fact}}
        GROUP BY month_start
    )
    SELECT date_format(month_start, 'yyyy-MM') AS ano_mes,
           double(amount) AS receita,
           orders AS total_pedidos,
           {rounded_ratio_sql("amount", "orders")} AS ticket_medio
    FROM months
    ORDER BY ano_mes NULLS LAST
"""

DELIVERY_BY_STATE = f"""
    WITH accounts AS (
        SELECT customer_id, sum(tempo_entrega_dias) AS days, count(*) AS deliveries, count(order_id) AS orders
        FROM {{fact}}
        WHERE tempo_entrega_dias IS NOT NULL
        GROUP BY customer_id
    )
    SELECT /*+ MERGE(accounts) */ customer_state AS estado,
           {rounded_ratio_sql("sum(days)", "sum(deliveries)")} AS tempo_medio_entrega_dias,
           sum(orders) AS total_pedidos
    FROM accounts LEFT JOIN {{customers}} USING (customer_id)
    GROUP BY customer_state
    ORDER BY tempo_medio_entrega_dias DESC, estado NULLS LAST
"""

LATE_ORDERS = f"""
    WITH counts AS (SELECT count(*) AS orders, sum(int(entregue_com_atraso)) AS late FROM {{fact}})
    SELECT {rounded_ratio_sql("100 * late", "orders")} AS percentual_pedidos_atrasados,
           orders AS total_pedidos,
           late AS pedidos_atrasados
    FROM counts
"""

ORDERS_BY_SCORE = """
    SELECT review_score, count(order_id) AS total_pedidos
    FROM {fact}
    WHERE review_score IS NOT NULL
    GROUP BY review_score
    ORDER BY review_score
"""


def category_label_sql(product_columns: Collection[str]) -> str:
    """Build SQL for the English category name, falling back to the original. Missing columns are skipped."""
    label_exprs = [
        f"string({name})"
        for name in (ENGLISH_CATEGORY, star.CATEGORY)
        if name in product_columns
    ]
    return f"coalesce({', '.join([*label_exprs, 'string(NULL)'])})"


def revenue_by_category_sql(product_columns: Collection[str]) -> str:
    """Build SQL attributing each order's full amount to its first product's category, once per matching product row."""
    return f"""
        WITH sales AS (
            SELECT product_id, sum(payment_value) AS amount, count(order_id) AS orders
            FROM {{fact}}
            GROUP BY product_id
        ), labels AS (
            SELECT product_id, {category_label_sql(product_columns)} AS categoria, count(*) AS copies
            FROM {{products}}
            GROUP BY product_id, categoria
        )
        SELECT /*+ MERGE(sales) */ categoria, double(sum(amount * coalesce(copies, 1))) AS receita,
               sum(orders) AS total_pedidos
        FROM sales LEFT JOIN labels USING (product_id)
        GROUP BY categoria
        ORDER BY receita DESC NULLS LAST, categoria NULLS LAST
    """


def evaluate(query: str, fact_df: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Run an indicator query against DataFrames."""
    return fact_df.sparkSession.sql(query, fact=fact_df, **dimensions)


def gold_path_sql(lake: Lake, table: str) -> str:
    """Return the SQL identifier for querying a Gold table by its Parquet path."""
    return f"parquet.{quoted(files.literal(lake.path(GOLD, table)))}"


def evaluate_stored(query: str, lake: Lake) -> DataFrame:
    """Run an indicator query directly against a lake's Gold files, with no view or catalog entry."""
    required_tables = {
        alias: table
        for alias, table in TABLE_ALIASES.items()
        if f"{{{alias}}}" in query
    }
    for table in required_tables.values():
        lake.require(GOLD, table)
    return lake.spark.sql(
        query.format(
            **{
                alias: gold_path_sql(lake, table)
                for alias, table in required_tables.items()
            }
        )
    )


def category_fact(tables: Tables) -> DataFrame:
    """Build the fact table with only first products and payments. Duplicate items can't change the first product."""
    first_products_df = star.items_per_order(tables.standardized("order_items")).select(
        "order_id", "product_id"
    )
    return star.build_fact(
        tables.standardized("orders"),
        first_products_df,
        gold.build_order_rollup(tables, "payments"),
    )


def revenue_by_category(tables: Tables, products_df: DataFrame) -> DataFrame:
    """Return revenue and order count per category in ``products_df``, building only the required fact columns."""
    return evaluate(
        revenue_by_category_sql(products_df.columns),
        category_fact(tables),
        products=products_df,
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count (including unpaid) and average order value per purchase month, oldest first."""
    if lake := find_lake(spark, data_dir):
        return evaluate_stored(REVENUE_BY_MONTH, lake)
    tables = Export(spark, data_dir, ["orders", "payments"])
    fact_df = star.build_fact(
        tables.standardized("orders"), gold.build_order_rollup(tables, "payments")
    )
    return evaluate(REVENUE_BY_MONTH, fact_df)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per product category, highest revenue first."""
    if lake := find_lake(spark, data_dir):
        return evaluate_stored(
            revenue_by_category_sql(lake.read(GOLD, star.PRODUCTS).columns), lake
        )
    tables = Export(spark, data_dir, CATEGORY_INPUTS)
    return revenue_by_category(tables, gold.build_translated_products(tables))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue, breaking ties by name."""
    return category_revenue(spark, data_dir).limit(TOP_CATEGORIES)


def category_revenue_untranslated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per original category name, as for a Silver layer that has no translation table."""
    if lake := find_lake(spark, data_dir):
        products_df = select_existing(
            lake.read(GOLD, star.PRODUCTS), ["product_id", star.CATEGORY]
        ).distinct()
        return evaluate(
            revenue_by_category_sql(products_df.columns),
            lake.read(GOLD, star.FACT),
            products=products_df,
        )
    tables = Export(spark, data_dir, CATEGORY_INPUTS)
    lake = Lake(spark)
    lake.replace(SILVER, "products", tables.cleaned("products"))
    return revenue_by_category(
        tables, gold.build_translated_products(SilverTables(lake))
    )


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delivery days and delivered order count per customer state, slowest first."""
    if lake := find_lake(spark, data_dir):
        return evaluate_stored(DELIVERY_BY_STATE, lake)
    tables = Export(spark, data_dir, ["orders", "customers"])
    customers_df = star.build_customers(tables.standardized("customers"))
    return evaluate(
        DELIVERY_BY_STATE,
        star.build_fact(tables.standardized("orders")),
        customers=customers_df,
    )


def late_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-order percentage with the total and late order counts. The total includes undelivered orders."""
    if lake := find_lake(spark, data_dir):
        return evaluate_stored(LATE_ORDERS, lake)
    return evaluate(
        LATE_ORDERS, star.build_fact(Export(spark, data_dir).standardized("orders"))
    )


def late_order_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the late-order percentage, querying the stored fact table by path."""
    if not (lake := find_lake(spark, data_dir)):
        lake = Lake(spark)
        lake.replace(
            GOLD,
            star.FACT,
            star.build_fact(Export(spark, data_dir).standardized("orders")),
        )
    return evaluate_stored(LATE_ORDERS, lake).select("percentual_pedidos_atrasados")


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count per mean review score, lowest first. Fractional scores such as 4.5 get their own row."""
    if lake := find_lake(spark, data_dir):
        return evaluate_stored(ORDERS_BY_SCORE, lake)
    tables = Export(spark, data_dir, ["orders", "reviews"])
    fact_df = star.build_fact(
        tables.standardized("orders"), gold.build_order_rollup(tables, "reviews")
    )
    return evaluate(ORDERS_BY_SCORE, fact_df)
