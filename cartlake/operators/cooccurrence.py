"""Exact co-occurrence counts for item pairs that share at least two baskets.

Generating all pairs in a basket is quadratic, which is costly for bulk orders where nearly all pairs occur only
once. This module uses a set-overlap join with a prefix filter instead (Chaudhuri, Ganti and Kaushik, 2006).
Each item is excluded from its largest basket. Two items that share two baskets still co-occur in the smaller
one, so no pair is lost, and a lookup recovers the one shared basket that the filter may have excluded.

The largest basket therefore yields no candidates, and any other only yields pairs of items that also appear in
larger ones. The remaining items of a basket are split into tiles to bound the work per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
)

from cartlake.operators.frames import drop_null_keys
from cartlake.operators.joins import lookup, salted_join
from cartlake.operators.sizing import hot_keys
from cartlake.scratch import materialize

TILE_SIZE = 1024


def basket_members(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return the distinct non-null (``basket``, ``item``) pairs with the basket's ``size``, materialized for reuse."""
    non_null_df = (
        drop_null_keys(df, basket_col, item_col)
        .select(basket_col, item_col)
        .toDF("basket", "item")
    )
    skewed_keys = hot_keys(non_null_df, "basket")
    if not skewed_keys:
        partitioned = non_null_df.repartition("basket").distinct()
        return materialize(
            partitioned.withColumn(
                "size", count("*").over(Window.partitionBy("basket"))
            )
        )
    members = non_null_df.distinct()
    sizes = members.groupBy("basket").agg(count("*").alias("size"))
    return materialize(
        salted_join(members, sizes, "basket", "item", skewed_keys, "inner")
    )


def count_baskets(members: DataFrame) -> DataFrame:
    """Count the baskets in ``basket_members`` output, using their sizes to avoid a shuffle on basket id."""
    return members.groupBy("size").count().selectExpr("sum(count DIV size)")


def find_frequent_pairs(members: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Find the item pairs that share two or more baskets in ``basket_members`` output.

    Returns ``item_a`` < ``item_b``, their ``shared`` basket count, and each item's own basket count as
    ``baskets_a`` and ``baskets_b``.

    A shared basket missed by the prefix filter must be one item's largest. It can only be the smaller of the
    two items' largest baskets, and it counts as shared if it also contains the other item.
    """
    pairs = _count_cooccurrences(_apply_prefix_filter(members), tile_size)
    probe_item = when(col("a_sat_out"), col("item_b")).otherwise(col("item_a"))
    joined = pairs.withColumn("item", probe_item).join(
        members, ["basket", "item"], "left"
    )
    shared_count = expr("meetings + int(size IS NOT NULL) AS shared")
    return joined.select(
        "item_a", "item_b", shared_count, "baskets_a", "baskets_b"
    ).where("shared >= 2")


def _apply_prefix_filter(members: DataFrame) -> DataFrame:
    """Drop single-item baskets, exclude each item from its ``largest`` basket and add its ``baskets`` count."""
    item_stats = members.groupBy("item").agg(
        count("*").alias("baskets"), F.max(struct("size", "basket")).alias("largest")
    )
    recurring = lookup(
        members.where("size > 1"),
        item_stats.where("baskets > 1"),
        "item",
        spread_by="basket",
        how="inner",
    )
    return recurring.where("basket != largest.basket")


def _build_tiles(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Hash each basket's items into bands of about ``tile_size``, and collect the ``members`` of each band pair."""
    banded = prefixes.selectExpr(
        "*",
        f"(size - 1) DIV {tile_size} AS last_band",
        "pmod(xxhash64(item), last_band + 1) AS band",
    )
    replicated = banded.selectExpr("*", "explode(sequence(0, last_band)) AS other_band")
    low_band = least("band", "other_band")
    high_band = greatest("band", "other_band")
    tiles = replicated.groupBy(
        "basket", low_band.alias("low_band"), high_band.alias("high_band")
    )
    return tiles.agg(
        collect_list(struct("item", "band", "baskets", "largest")).alias("members")
    )


def _count_cooccurrences(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Count co-occurrences per pair, with the possibly missed ``basket`` and whether it excluded ``item_a``."""
    exploded = _build_tiles(prefixes, tile_size).withColumn("a", explode("members"))
    pairs = exploded.withColumn("b", explode("members")).where(
        "a.item < b.item AND (low_band = high_band OR a.band != b.band)"
    )
    candidates = pairs.selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        "a.largest < b.largest AS a_sat_out",
        "IF(a_sat_out, a.largest.basket, b.largest.basket) AS basket",
    )
    return candidates.groupBy(*candidates.columns).agg(count("*").alias("meetings"))
