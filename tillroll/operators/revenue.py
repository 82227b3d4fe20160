"""Itemsets by what they earn.

Revenue can rise as a set grows, so a set that earns little may still lead to one that
earns enough. What its transactions earn with all items that may still join it is a
bound that never rises, and that is what prunes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.growth import LEAST_COUNT, SENT_ITEMSETS
from tillroll.session import shared_dir


def earning_itemsets(earned: DataFrame, txn_col: str, item_col: str, revenue_col: str, least: int) -> DataFrame:
    """Sets of items whose joint transactions bring in at least ``least``: ``(k, items, revenue, support)``.

    ``earned`` has one row for each item of a transaction with its revenue there,
    negative for refunds. Rows without an item are left out. A set needs two
    transactions and a revenue above 0. ``items`` are in byte order.
    """
    shared_dir(earned.sparkSession)
    least = max(least, 1)
    rows = earned.select(F.col(txn_col).alias("txn"), F.col(item_col).alias("item"), F.col(revenue_col).cast("long").alias("revenue")).where("item is not null")

    def above_zero(revenue: Column) -> Column:
        return F.greatest(revenue, F.lit(0).cast("long"))

    def among(found: DataFrame) -> DataFrame:
        # Sent to every task unless long, so that the many rows of transactions stay where they are.
        return F.broadcast(found) if found.count() <= SENT_ITEMSETS else found

    # An item whose transactions together, whatever they sold, earn too little is in no result.
    whole = rows.groupBy("txn").agg(F.sum(above_zero(F.col("revenue"))).alias("whole"), F.collect_list("item").alias("sold"))
    promising = whole.select("whole", F.explode("sold").alias("item")).groupBy("item").agg(F.sum("whole").alias("bound"), F.count("*").alias("n")).where((F.col("bound") >= least) & (F.col("n") >= LEAST_COUNT))
    baskets = rows.join(among(promising.select("item").checkpoint()), "item", "left_semi").groupBy("txn").agg(F.array_sort(F.collect_list(F.struct("item", "revenue"))).alias("rest"))

    at = baskets.select(F.array().cast("array<string>").alias("items"), F.lit(0).cast("long").alias("revenue"), "rest").checkpoint()
    levels = []
    while True:
        # Each set grows by items after its last one only, so it comes up once in a transaction.
        spread = at.select("items", "revenue", "rest", F.posexplode("rest").alias("place", "new"))
        at = spread.select(F.concat("items", F.array("new.item")).alias("items"), (F.col("revenue") + F.col("new.revenue")).alias("revenue"),
                           F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"))
        more = F.aggregate("rest", F.lit(0).cast("long"), lambda total, x: total + above_zero(x["revenue"]))
        sets = at.groupBy("items").agg(F.sum("revenue").alias("revenue"), F.sum(above_zero(F.col("revenue") + more)).alias("bound"), F.count("*").alias("support"))
        sets = sets.where((F.col("support") >= LEAST_COUNT) & (F.col("bound") >= least)).checkpoint()
        levels.append(sets.where(F.col("revenue") >= least))
        if sets.isEmpty():
            break
        at = at.where(F.size("rest") > 0).join(among(sets.select("items")), "items", "left_semi").checkpoint()
    return reduce(DataFrame.union, levels).select(F.size("items").alias("k"), "items", "revenue", "support")
