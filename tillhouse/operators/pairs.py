"""Exact co-occurrence counts for item pairs that appear in more than one basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize

# Approximate items per block in the self-join, so no task processes an entire large basket.
BLOCK_ITEMS = 256


def find_frequent_pairs(
    basket_items: DataFrame, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs `item_a < item_b` found in two or more baskets, with their `baskets` count.

    Generating all pairs of a huge basket is quadratic, and almost all of them occur nowhere else.
    Each item is therefore excluded from the largest basket that contains it (the `home` column).
    A pair is then generated from all its baskets except at most one, the smaller of its two `home`
    baskets, which is checked with a lookup join. This finds every repeated pair while only pairing
    the items that a basket shares with larger ones.

    `basket_items` must hold distinct `(basket, item)` rows. It is read several times and should be
    materialized.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    ranked = lookup_join(basket_items, sizes, "basket").withColumn(
        "rank", struct("size", "basket")
    )
    largest_baskets = ranked.groupBy("item").agg(F.max("rank").alias("home"))
    shared_items = materialize(
        lookup_join(ranked, largest_baskets, "item")
        .filter("rank < home")
        .selectExpr(
            "basket", "item", "home", f"int(ceil(size / {block_size:d})) AS blocks"
        )
    )

    item_block = "pmod(hash(item), blocks)"
    all_blocks = "explode(sequence(0, blocks - 1))"
    left = shared_items.selectExpr(
        "basket",
        "item AS item_a",
        "home AS home_a",
        f"{item_block} AS a",
        f"{all_blocks} AS b",
    )
    right = shared_items.selectExpr(
        "basket",
        "item AS item_b",
        "home AS home_b",
        f"{all_blocks} AS a",
        f"{item_block} AS b",
    )
    pair_counts = (
        left.join(right, ["basket", "a", "b"])
        .filter("item_a < item_b")
        .groupBy(
            "item_a",
            "item_b",
            expr("least(home_a, home_b).basket AS basket"),
            expr("IF(home_a < home_b, item_b, item_a) AS item"),
        )
        .agg(count("*").alias("listed"))
    )
    return (
        lookup_join(
            pair_counts,
            basket_items.selectExpr("*", "1 AS at_home"),
            ["basket", "item"],
            "left",
        )
        .selectExpr("item_a", "item_b", "listed + zeroifnull(at_home) AS baskets")
        .filter("baskets >= 2")
    )
