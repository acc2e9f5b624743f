"""Top-N recommendations of items that a customer hasn't ordered yet.

Customers tend to buy again from the same categories, such as lamps or rugs. An item's score is the customer's affinity
for its category times its share of that category's sales. Affinity comes from the customer's own purchases, smoothed
with a global popularity prior.

The item ranking is the same for all customers within a category, and also across the categories they never ordered
from. A customer's top items are therefore among the highest-ranked unpurchased items in a few rankings (the `shelf`
column): one per category they ordered from, plus a global one. Generating candidates from these rankings gives the
exact top N without scoring every customer-item pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr, lit, row_number

from stratamart.functions.text import last_word
from stratamart.functions.times import timestamp_literal
from stratamart.operators.frames import union_all
from stratamart.operators.ranking import select_ranks
from stratamart.operators.skew import lookup
from stratamart.sources.extracts import read_input
from stratamart.storage.scratch import materialize, materialize_if_large

TRAINING_END = date(2024, 3, 18)

# The global popularity prior carries the same weight as this many of the customer's own purchased items.
POPULARITY_PRIOR_WEIGHT = 3

_ALL_ITEMS = "*"


def recommend(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top `count` items that only other customers have ordered, with a 1-based `item_rank`."""
    order_items = orders.select(
        "customer_id", "item_id", last_word("item_name").alias("kind")
    ).dropna()
    purchases = materialize(
        order_items.groupBy("customer_id", "item_id").agg(F.max("kind").alias("kind")),
        "purchases",
    )
    rankings = materialize(_rank_items_by_category(purchases), "shelves")
    purchased_ranks = lookup(
        purchases.drop("kind"),
        rankings.select("item_id", "shelf", "place"),
        ["item_id"],
        "inner",
    )
    candidate_ranks = _find_candidate_ranks(
        materialize(purchased_ranks.drop("item_id"), "owned"), count
    )
    # The top ranks are candidates for nearly every customer, which makes them hot join keys.
    candidates = lookup(candidate_ranks, rankings, ["shelf", "place"], "inner")

    # Scores from the global ranking omit the customer's category affinity, so an item's true score is the maximum.
    score = F.max(
        expr(
            f"if(shelf = '{_ALL_ITEMS}', 0, owned * kind_share) + {POPULARITY_PRIOR_WEIGHT} * overall_share"
        )
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "item_id")
    return (
        candidates.groupBy("customer_id", "item_id")
        .agg(score.alias("score"))
        .select(
            "customer_id", row_number().over(rank_window).alias("item_rank"), "item_id"
        )
        .filter(col("item_rank") <= count)
    )


def _rank_items_by_category(purchases: DataFrame) -> DataFrame:
    """Rank items by buyer count, both in their most frequent category and globally, and add their purchase shares."""
    buyer_counts = (
        purchases.groupBy("item_id", "kind")
        .count()
        .groupBy("item_id")
        .agg(
            F.sum("count").alias("buyers"),
            expr("max(struct(count, kind)).kind AS kind"),
        )
    )
    items = materialize_if_large(buyer_counts, "items")
    category_totals = items.groupBy("kind").agg(F.sum("buyers").alias("kind_buyers"))
    item_shares = lookup(items, category_totals, ["kind"], "inner").select(
        "item_id",
        "buyers",
        expr("buyers / kind_buyers AS kind_share"),
        (col("buyers") / purchases.agg(F.count("*")).scalar()).alias("overall_share"),
        explode(array("kind", lit(_ALL_ITEMS))).alias("shelf"),
    )
    # Salt with a hash to split up the long tail of items tied on a low buyer count.
    bucket = expr("struct(-buyers AS rarity, pmod(hash(item_id), 64) AS part)")
    ranked = select_ranks(
        item_shares,
        ["shelf"],
        ["item_id"],
        bucket,
        wanted=lambda first, last, size: lit(True),
    )
    return ranked.selectExpr(
        "shelf", "first_rank AS place", "item_id", "kind_share", "overall_share"
    )


def _find_candidate_ranks(purchased_ranks: DataFrame, count: int) -> DataFrame:
    """Return ranks of unpurchased items, including the top `count` in each ranking the customer has purchased from.

    Each of those is at most `count` positions after the start of the ranking or after a purchased rank, and its rank
    is at most `count` plus the number of items purchased.
    """
    keys = ["customer_id", "shelf"]
    purchase_counts = purchased_ranks.groupBy(*keys).agg(F.count("*").alias("owned"))
    in_range = lookup(purchased_ranks, purchase_counts, keys, "inner").filter(
        col("place") <= col("owned") + count
    )
    return (
        union_all([in_range, purchase_counts.withColumn("place", lit(0))])
        .selectExpr(
            *keys,
            "owned",
            f"posexplode(sequence(place, least(place, owned) + {count})) AS (distance, place)",
        )
        .groupBy(*keys, "owned", "place")
        .agg(F.min("distance").alias("distance"))
        .filter("distance > 0")
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Recommend to each customer ten items that they haven't ordered yet.

    Only orders placed before `training_end` are used for training.
    """
    orders = read_input(spark, data_dir, "order_feed")
    return recommend(
        orders.filter(col("datetime_order_placed") < timestamp_literal(training_end))
    )
