"""Length histogram, feasible itemset sizes and the size bound.

All three work on the weighted patterns, which are far fewer than the
transactions, and the results have at most m rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def length_histogram(patterns: DataFrame) -> DataFrame:
    """``(n_items, n_txn)``: transactions by number of distinct frequent items."""
    return (patterns.groupBy(F.size("positions").cast("int").alias("n_items"))
            .agg(F.sum("n_txn").cast("bigint").alias("n_txn")))


def feasible_lengths(histogram: DataFrame, threshold: DataFrame) -> DataFrame:
    """``(k, n_txn)`` for every size k >= 2 held by at least ``min_count`` transactions.

    n_txn counts transactions with at least k distinct frequent items, so sizes
    that no transaction has exactly still appear. Length 1 never does.
    """
    long_enough = histogram.where(F.col("n_items") >= 2)
    at_least = (long_enough.select(F.explode(F.sequence(F.lit(2), F.col("n_items"))).alias("k"),
                                   "n_txn")
                .groupBy(F.col("k").cast("int").alias("k"))
                .agg(F.sum("n_txn").cast("bigint").alias("n_txn")))
    bound = F.broadcast(threshold.select("min_count"))
    return (at_least.crossJoin(bound).where(F.col("n_txn") >= F.col("min_count"))
            .select("k", "n_txn"))


def max_itemset_length(feasible: DataFrame) -> DataFrame:
    """One row ``max_k``: the greatest feasible size, null when there is none."""
    return feasible.agg(F.max("k").cast("int").alias("max_k"))
