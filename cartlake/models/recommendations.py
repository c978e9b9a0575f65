"""Product recommendations based on co-purchases.

A product's score for a buyer is its popularity (share of all buyers) plus the confidence of every association
rule from one of the buyer's purchases to that product. There is no cross join of buyers with the catalogue:
a product with no matching rule can only be recommended if it is among the most popular ones they haven't bought.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr

from cartlake.models import TRAINING_CUTOFF
from cartlake.models.learning import is_before
from cartlake.operators.cooccurrence import basket_members, find_frequent_pairs
from cartlake.operators.dedup import top_per_key
from cartlake.operators.frames import drop_null_keys
from cartlake.operators.joins import lookup
from cartlake.operators.running import running_totals
from cartlake.reports.orders import BUYER, with_buyer
from cartlake.schemas import PURCHASED_AT
from cartlake.scratch import materialize
from cartlake.session import run_concurrently
from cartlake.sources.tables import open_tables

MIN_CONFIDENCE = 0.05
# Added to the confidence denominator to penalize low support, so that 2 of 2 scores lower than 20 of 20.
SHRINKAGE = 5

_RANKS_PER_ROW = 10_000


def _rank_by_popularity(buyer_products: DataFrame) -> DataFrame:
    """Return each product (``offered``) with its rank by buyer count (``place``) and buyer share (``popularity``)."""
    buyer_count = buyer_products.agg(count_distinct(BUYER)).scalar()
    ranked = running_totals(
        buyer_products.groupBy("product_id").count(),
        [desc("count"), "product_id"],
        {"place": "1"},
    )
    popularity = (col("count") / buyer_count).alias("popularity")
    return materialize(
        ranked.select(col("product_id").alias("offered"), "place", popularity)
    )


def association_rules(purchases: DataFrame) -> DataFrame:
    """Mine ``product_id`` -> ``offered`` rules from frequent pairs, with smoothed confidence as ``score``."""
    pairs = find_frequent_pairs(basket_members(purchases, "order_id", "product_id"))
    directed_pairs = pairs.selectExpr(
        "shared",
        "stack(2, item_a, item_b, baskets_a, item_b, item_a, baskets_b) AS (product_id, offered, baskets)",
    )
    rules = directed_pairs.selectExpr(
        "product_id", "offered", f"shared / (baskets + {SHRINKAGE}) AS score"
    )
    return materialize(rules.where(f"score >= {MIN_CONFIDENCE}"))


def _popular_candidates(
    buyer_products: DataFrame, ranking: DataFrame, k: int
) -> DataFrame:
    """Return the n + ``k`` most popular products for a buyer of n products, covering their top ``k`` unpurchased."""
    depths = buyer_products.groupBy(BUYER).agg(expr(f"count(*) + {k} AS depth"))
    rank_chunks = depths.selectExpr(
        BUYER, "depth", f"explode(sequence(1, depth, {_RANKS_PER_ROW}L)) AS start"
    )
    ranks = rank_chunks.repartition(BUYER, "start").selectExpr(
        BUYER,
        f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, depth))) AS place",
    )
    return lookup(ranks, ranking, "place", spread_by=BUYER, how="inner")


def recommend(
    orders: DataFrame, items: DataFrame, cutoff: date = TRAINING_CUTOFF, k: int = 10
) -> DataFrame:
    """Return each buyer's top ``k`` unpurchased products, trained on orders before ``cutoff``."""
    train_orders = orders.where(is_before(PURCHASED_AT, cutoff)).select(
        "order_id", BUYER
    )
    order_lines = drop_null_keys(
        items.select("order_id", "product_id"), "order_id", "product_id"
    )
    purchases = materialize(
        lookup(
            order_lines.distinct(),
            train_orders,
            "order_id",
            "product_id",
            "inner",
            origin=order_lines,
        )
    )
    buyer_products = materialize(purchases.select(BUYER, "product_id").distinct())
    ranking, rules = run_concurrently(
        orders.sparkSession,
        lambda: _rank_by_popularity(buyer_products),
        lambda: association_rules(purchases),
    )

    ranked_rules = lookup(
        rules, ranking, "offered", spread_by="product_id", how="inner"
    )
    rule_candidates = lookup(
        buyer_products, ranked_rules, "product_id", spread_by=BUYER, how="inner"
    ).drop("product_id")
    candidates = rule_candidates.unionByName(
        _popular_candidates(buyer_products, ranking, k), allowMissingColumns=True
    ).unionByName(
        buyer_products.selectExpr(BUYER, "product_id AS offered", "true AS is_owned"),
        allowMissingColumns=True,
    )
    scored = candidates.groupBy(BUYER, "offered").agg(
        # Sum as scaled integers so that ties don't depend on floating-point summation order.
        expr("zeroifnull(sum(bigint(score * 1e7))) / 1e7 + max(popularity) AS score"),
        F.max("place").alias("place"),
        expr("count(is_owned) > 0 AS is_owned"),
    )
    top_k = top_per_key(scored.where("NOT is_owned"), BUYER, "score DESC, place", k)
    return top_k.selectExpr(BUYER, "rank_no", "offered AS product_id")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ranked product recommendations for each buyer."""
    tables = open_tables(spark, data_dir, "orders", "customers", "order_items")
    return recommend(
        with_buyer(tables.entities("orders"), tables),
        tables.standardized("order_items"),
    )
