"""Exact co-occurrence counts for item pairs that meet a minimum support threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    size,
    when,
)

from stratamart.operators.skew import lookup
from stratamart.storage.scratch import materialize_if_large

# Larger baskets are split into chunks of about this many items, and a task pairs two chunks at a time.
CHUNK_ITEMS = 256


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, chunk_items: int = CHUNK_ITEMS
) -> DataFrame:
    """Find the item pairs that occur in at least `min_baskets` baskets, given distinct `(basket, item)` rows.

    Returns pairs with `item_a` < `item_b`, along with the basket counts for the pair and for each item.

    Two pruning steps limit pair generation. Infrequent items are dropped, and up to `min_baskets - 1` of the largest
    baskets are deferred: a frequent pair must also occur in another basket, so their counts can be added afterwards.
    The remaining work is distributed across tasks in chunks and partially aggregated before the shuffle.

    `basket_items` is read several times, so it should be materialized.
    """
    chunk_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / chunk_items).alias("chunks")
    )
    large_baskets = materialize_if_large(
        chunk_counts.filter("chunks > 1"), "large-baskets"
    )
    deferred_baskets = [
        row.basket
        for row in large_baskets.orderBy(desc("chunks"), "basket").take(min_baskets - 1)
    ]
    is_deferred = col("basket").isin(deferred_baskets)
    item_counts = basket_items.groupBy("item").agg(
        count("*").alias("baskets"),
        collect_list(when(is_deferred, col("basket"))).alias("giants"),
    )
    frequent_items = materialize_if_large(
        item_counts.filter(col("baskets") >= min_baskets), "frequent-items"
    )

    candidates = lookup(
        basket_items.filter(~is_deferred), frequent_items, ["item"], "semi"
    )
    with_chunk_counts = lookup(
        candidates, large_baskets, ["basket"], skewed_like=basket_items
    )
    pairs = _count_pairs(_build_pair_blocks(with_chunk_counts))
    return (
        pairs.join(frequent_items.toDF("item_a", "a_count", "a_giants"), "item_a")
        .join(frequent_items.toDF("item_b", "b_count", "b_giants"), "item_b")
        .withColumn(
            "both_count", col("count") + size(array_intersect("a_giants", "b_giants"))
        )
        .filter(col("both_count") >= min_baskets)
        .select("item_a", "item_b", "both_count", "a_count", "b_count")
    )


def _build_pair_blocks(basket_items: DataFrame) -> DataFrame:
    """Split baskets into bounded-size blocks. `sides` holds one item list to self-join or two to cross-join.

    `chunks` is the basket's chunk count, or null if the basket fits in a single block.
    """
    unsplit_blocks = (
        basket_items.filter("chunks IS NULL")
        .groupBy("basket")
        .agg(array(collect_list("item")).alias("sides"))
    )
    chunked_blocks = (
        basket_items.filter("chunks IS NOT NULL")
        .groupBy("basket", "chunks", expr("pmod(xxhash64(item), chunks) AS chunk"))
        .agg(collect_list("item").alias("items"))
        .selectExpr("*", "explode(sequence(0, chunks - 1)) AS other")
        .groupBy("basket", least("chunk", "other"), greatest("chunk", "other"))
        .agg(collect_list("items").alias("sides"))
    )
    return unsplit_blocks.select("sides").union(chunked_blocks.select("sides"))


def _count_pairs(blocks: DataFrame) -> DataFrame:
    return (
        blocks.selectExpr(
            "size(sides) = 2 AS across",
            "element_at(sides, -1) AS others",
            "explode(sides[0]) AS one",
        )
        .selectExpr("across", "one", "explode(others) AS other")
        .filter("across OR one < other")
        .groupBy(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
        .count()
    )
