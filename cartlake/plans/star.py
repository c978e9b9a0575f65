"""Silver-to-Gold transformations that build the order fact table and its dimensions.

Gold table and column names are in Portuguese because dashboards query them by those names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, to_date

from cartlake.functions.money import sum_rounded_amounts
from cartlake.functions.text import concat_distinct_labels
from cartlake.functions.times import elapsed_days, is_after, weekday_name, year_month
from cartlake.operators.dedup import first_non_null, first_per_key
from cartlake.operators.frames import (
    require_columns,
    select_existing,
    select_required,
    drop_null_keys,
)
from cartlake.operators.joins import null_safe_lookup
from cartlake.schemas import (
    DELIVERED_AT,
    ESTIMATED_AT,
    EXPORT_SCHEMAS,
    LINE_NO,
    PURCHASED_AT,
)

FACT = "fato_pedidos"
CUSTOMERS = "dim_cliente"
PRODUCTS = "dim_produto"
DATES = "dim_tempo"

CATEGORY = "product_category_name"
CUSTOMER_COLUMNS = tuple(EXPORT_SCHEMAS["customers"])
PRODUCT_COLUMNS = tuple(EXPORT_SCHEMAS["products"])

# Order fact columns aggregated from items, payments and reviews.
ROLLUP_COLUMNS = (
    "product_id",
    "seller_id",
    "qtd_itens",
    "valor_produtos",
    "valor_frete",
    "payment_value",
    "payment_installments",
    "payment_types",
    "review_score",
)

# Order fact columns, in the order that dashboards expect.
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "seller_id",
    "data_pedido",
    "order_status",
    "qtd_itens",
    "valor_produtos",
    "valor_frete",
    "payment_value",
    "payment_installments",
    "payment_types",
    "review_score",
    "entregue_com_atraso",
    "tempo_entrega_dias",
)


def is_late() -> Column:
    """Return whether an order was delivered strictly after its estimate. Undelivered orders are not late."""
    return is_after(DELIVERED_AT, ESTIMATED_AT)


def delivery_days() -> Column:
    """Count whole 24-hour periods from purchase to delivery. Bad timestamps can make the result negative."""
    return elapsed_days(PURCHASED_AT, DELIVERED_AT)


def items_per_order(items: DataFrame) -> DataFrame:
    """Aggregate items per order: first non-null product and seller (chosen independently), item count and totals."""
    return (
        drop_null_keys(items, "order_id")
        .groupBy("order_id")
        .agg(
            first_non_null("product_id"),
            first_non_null("seller_id"),
            count("order_item_id").alias("qtd_itens"),
            sum_rounded_amounts("price").alias("valor_produtos"),
            sum_rounded_amounts("freight_value").alias("valor_frete"),
        )
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order: total paid, maximum number of installments and distinct payment methods."""
    return (
        drop_null_keys(payments, "order_id")
        .groupBy("order_id")
        .agg(
            sum_rounded_amounts("payment_value").alias("payment_value"),
            F.max("payment_installments").alias("payment_installments"),
            concat_distinct_labels("payment_type").alias("payment_types"),
        )
    )


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Compute the mean review score per order."""
    return (
        drop_null_keys(reviews, "order_id")
        .groupBy("order_id")
        .agg(avg("review_score").alias("review_score"))
    )


def join_rollups(orders: DataFrame, *rollups: DataFrame) -> DataFrame:
    """Left join per-order rollups to deduplicated orders. Orders without child rows get nulls, not zeros.

    All inputs are unique on ``order_id`` and already partitioned by it, so the sort-merge joins add no shuffle
    and cannot fan out across items, payments and reviews, even for a hot key. Rollups grow with the number
    of orders, so they are never broadcast.
    """
    for rollup in rollups:
        orders = orders.join(rollup.hint("merge"), "order_id", "left")
    return orders


def with_order_measures(orders: DataFrame) -> DataFrame:
    """Add the purchase date, late delivery flag and delivery time in days."""
    purchase_date = to_date(PURCHASED_AT)
    return orders.withColumns(
        {
            "data_pedido": purchase_date,
            "entregue_com_atraso": is_late(),
            "tempo_entrega_dias": delivery_days(),
        }
    )


def build_fact(orders: DataFrame, *rollups: DataFrame) -> DataFrame:
    """Build the fact table with one row per order of any status, omitting columns whose rollup is not supplied."""
    orders_with_measures = with_order_measures(first_per_key(orders, "order_id"))
    return select_existing(join_rollups(orders_with_measures, *rollups), FACT_COLUMNS)


def build_customers(customers: DataFrame, folder: str | None = None) -> DataFrame:
    """Keep the first row per ``customer_id``. With a scratch ``folder``, only duplicate keys are shuffled."""
    selected_df = select_required(customers, [*CUSTOMER_COLUMNS, LINE_NO])
    return first_per_key(selected_df, "customer_id", folder=folder).drop(LINE_NO)


def build_products(
    products: DataFrame, translation: DataFrame | None = None
) -> DataFrame:
    """Keep the first row per product with any optional columns present, and join category translations if available.

    The join is null-safe, and a category with two translations yields two rows per product.
    """
    deduped_df = select_existing(
        first_per_key(require_columns(products, ["product_id"]), "product_id"),
        PRODUCT_COLUMNS,
    )
    if translation is None or CATEGORY not in deduped_df.columns:
        return deduped_df
    return null_safe_lookup(
        deduped_df,
        translation.drop(LINE_NO),
        CATEGORY,
        spread_by="product_id",
        origin=products,
    )


def purchase_dates(orders: DataFrame) -> DataFrame:
    """Return distinct purchase dates. Nulls are dropped after aggregation so each timestamp is evaluated once."""
    dates = orders.groupBy(to_date(PURCHASED_AT).alias("data")).agg(
        count(PURCHASED_AT).alias("purchases")
    )
    return dates.where("purchases > 0").drop("purchases")


def date_attributes(date_col: str) -> dict[str, Column]:
    """Return expressions for the year, month, day of month, year-month, weekday and quarter of a date column."""
    return {
        "ano": expr(f"bigint(year({date_col}))"),
        "mes": expr(f"bigint(month({date_col}))"),
        "dia": expr(f"bigint(day({date_col}))"),
        "ano_mes": year_month(date_col),
        "dia_semana": weekday_name(date_col),
        "trimestre": expr(f"bigint(quarter({date_col}))"),
    }


def build_dates(orders: DataFrame) -> DataFrame:
    """Build the date dimension from distinct purchase dates in ascending order. Gaps are not filled."""
    return purchase_dates(orders).withColumns(date_attributes("data")).orderBy("data")


def build_sellers(sellers: DataFrame) -> DataFrame:
    """Keep the entire first row per seller and count the conflicting rows dropped."""
    deduped_df = sellers.groupBy("seller_id").agg(
        expr(
            f"min_by(struct(seller_zip_code_prefix, seller_city, seller_state), {LINE_NO}) AS place"
        ),
        expr("count(*) - 1 AS rows_dropped"),
    )
    return deduped_df.select("seller_id", "place.*", "rows_dropped")
