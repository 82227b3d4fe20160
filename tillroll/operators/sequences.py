"""What owners buy on one visit and then on later ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def frequent_sequences(visits: DataFrame, owner_col: str, visit_col: str, item_col: str, min_count: int) -> DataFrame:
    """Item sequences that at least ``min_count`` owners bought in order: ``(k, items, support)``.

    ``visits`` has one row for each item of a visit; visits of one owner are ordered
    by ``visit_col`` (any comparable type, a struct too), and each item of a sequence
    was bought on a later visit than the one before. The same item may come again.
    Rows with a null owner, visit or item are left out.

    For each owner and sequence only the earliest visit that completes it is kept: if
    the sequence can go on at all, it can from there. So an owner with many visits
    adds one row for each sequence, whatever the number of ways to buy it. A level is
    checkpointed before the next grows from it.
    """
    shared_dir(visits.sparkSession)
    bought = visits.select(F.col(owner_col).alias("owner"), F.col(visit_col).alias("visit"), F.col(item_col).alias("item")).dropna().distinct()

    def frequent(at: DataFrame) -> DataFrame:
        return at.groupBy("items").agg(F.count("*").alias("support")).where(F.col("support") >= min_count).checkpoint()

    at = bought.groupBy("owner", "item").agg(F.min("visit").alias("at")).select("owner", F.array("item").alias("items"), "at")
    levels = [frequent(at)]
    # A sequence holds frequent items only.
    bought = bought.join(levels[0].select(F.col("items")[0].alias("item")), "item", "left_semi").checkpoint()
    while not levels[-1].isEmpty():
        grown = at.join(levels[-1].select("items"), "items", "left_semi").join(bought, "owner").where("visit > at")
        at = grown.groupBy("owner", F.concat("items", F.array("item")).alias("items")).agg(F.min("visit").alias("at")).checkpoint()
        levels.append(frequent(at))
    return reduce(DataFrame.union, levels).select(F.size("items").alias("k"), "items", "support")
