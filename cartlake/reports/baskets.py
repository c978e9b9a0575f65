"""Market basket analysis. A basket is the set of distinct products or categories in one order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    sort_array,
    try_divide,
)

from cartlake.functions.text import LABEL_SEPARATOR
from cartlake.operators.components import connected_components
from cartlake.operators.cooccurrence import (
    count_baskets,
    basket_members,
    find_frequent_pairs,
)
from cartlake.operators.frames import drop_null_keys
from cartlake.operators.joins import lookup
from cartlake.plans import star
from cartlake.reports.orders import with_product
from cartlake.scratch import materialize_with_metrics
from cartlake.sources.tables import open_tables

MIN_LINK_OVERLAP = Fraction(5, 100)
MIN_SET_BASKETS = 5
MIN_SET_SUPPORT = Fraction(2, 1000)


def product_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their ``lift`` over independent purchases."""
    basket_items = basket_members(items, "order_id", "product_id")
    basket_count = count_baskets(basket_items).scalar().cast("double")
    pairs = find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b"
    )
    return pairs.withColumn(
        "lift", col("orders_both") * basket_count / expr("double(orders_a) * orders_b")
    )


def product_families(
    items: DataFrame, min_jaccard: Fraction = MIN_LINK_OVERLAP
) -> DataFrame:
    """Return each product's family, identified by its first product ID, and the family size.

    A family is a connected component of the co-purchase graph. Two products share an edge if they co-occur in
    at least two baskets and the Jaccard similarity of their basket sets is at least ``min_jaccard``.
    """
    basket_items = basket_members(items, "order_id", "product_id")
    union_size = expr("baskets_a + baskets_b - shared")
    edges = find_frequent_pairs(basket_items).where(
        col("shared") * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )
    components = connected_components(edges, "item_a", "item_b").toDF(
        "product_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    products = (
        basket_items.selectExpr("item AS product_id")
        .distinct()
        .join(components, "product_id", "left")
    )
    product_groups = products.withColumn("group_id", coalesce("group_id", "product_id"))
    joined_df = lookup(
        product_groups,
        group_sizes,
        "group_id",
        spread_by="product_id",
        origin=components,
    )
    return joined_df.select(
        "product_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def category_sets(
    items: DataFrame,
    min_baskets: int = MIN_SET_BASKETS,
    min_support: Fraction = MIN_SET_SUPPORT,
) -> DataFrame:
    """Mine frequent category itemsets of any size that meet both ``min_baskets`` and ``min_support``.

    Categories are deduplicated per order, so baskets stay small regardless of the number of line items.
    """
    items_by_order = drop_null_keys(items, "order_id", star.CATEGORY).groupBy(
        "order_id"
    )
    order_categories = items_by_order.agg(
        collect_set(star.CATEGORY).alias("items")
    ).select("items")
    baskets, (basket_count,) = materialize_with_metrics(
        order_categories, total="count(*)"
    )
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    # FPGrowth converts minSupport back to a count by rounding up; subtract 0.5 so it cannot exceed min_count.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count))
    return (
        fp_growth.fit(baskets)
        .freqItemsets.where(col("freq") >= min_count)
        .select(
            array_join(sort_array("items"), LABEL_SEPARATOR).alias("categories"),
            size("items").alias("set_size"),
            col("freq").alias("order_count"),
            try_divide("freq", lit(basket_count)).alias("support"),
        )
    )


def copurchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product pairs that are repeatedly bought in the same order, with their lift."""
    return product_pairs(open_tables(spark, data_dir).standardized("order_items"))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report families of products linked directly or transitively by co-purchases."""
    return product_families(open_tables(spark, data_dir).standardized("order_items"))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category combinations that frequently occur in the same order."""
    tables = open_tables(spark, data_dir, "order_items", "products")
    return category_sets(
        with_product(tables.standardized("order_items"), tables, star.CATEGORY)
    )
