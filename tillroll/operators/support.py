"""Transaction counts, support thresholds and item support.

The threshold is a one-row DataFrame ``(n_txn, min_count)``; operators attach
it with a broadcast cross join, which is safe because a global aggregate
always has exactly one row. That keeps the whole computation in one lazy plan.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import min_count_from_support


class InvalidSupport(ValueError):
    """Raised for a relative support that is missing, negative or not finite."""


def validate_support(min_support) -> float:
    """Return the support as a float, or raise ``InvalidSupport``.

    Supports above 1 are allowed (occurrence counts can exceed the number of
    transactions); negative, NaN, infinite or missing values are not.
    """
    if min_support is None or isinstance(min_support, bool):
        raise InvalidSupport("min_support is required")
    try:
        value = float(min_support)
    except (TypeError, ValueError) as exc:
        raise InvalidSupport(f"min_support {min_support!r} is not a number") from exc
    if math.isnan(value) or math.isinf(value):
        raise InvalidSupport(f"min_support {min_support!r} is not finite")
    if value < 0:
        raise InvalidSupport(f"min_support {min_support!r} is negative")
    return value


def transaction_count(tx: DataFrame) -> DataFrame:
    """One row ``n_txn``: the number of transactions, empty ones included."""
    return tx.agg(F.count(F.lit(1)).cast("bigint").alias("n_txn"))


def support_threshold(tx: DataFrame, min_support, rounding: str = "floor") -> DataFrame:
    """One row ``(n_txn, min_count)`` for a relative support.

    ``rounding="floor"`` truncates after rounding the count to a 32-bit float
    (see ``min_count_from_support``). ``rounding="ceil"`` gives the textbook
    threshold, ``ceil(n_txn * min_support)`` in exact decimal arithmetic, with
    the support read as the decimal it prints as.
    """
    support = validate_support(min_support)
    counted = transaction_count(tx)
    if rounding == "floor":
        min_count = min_count_from_support("n_txn", support)
    elif rounding == "ceil":
        exact = F.lit(Decimal(repr(support)))
        min_count = F.ceil(F.col("n_txn").cast("decimal(20,0)") * exact).cast("bigint")
    else:
        raise ValueError(f"unknown rounding {rounding!r}")
    return counted.select("n_txn", min_count.alias("min_count"))


def item_counts(tx: DataFrame, distinct: bool = False) -> DataFrame:
    """``(item, support)`` for every item that occurs.

    By default support counts occurrences, so an item repeated inside a
    transaction adds once per occurrence. With ``distinct=True`` it counts the
    transactions holding the item (textbook support). Null items are ignored.
    Spark aggregates partially before the shuffle, so a very common item costs
    one partial row per task.
    """
    items = F.array_distinct("items") if distinct else F.col("items")
    exploded = tx.select(F.explode(items).alias("item")).where(F.col("item").isNotNull())
    return exploded.groupBy("item").agg(F.count(F.lit(1)).cast("bigint").alias("support"))


def item_counts_with_total(tx: DataFrame, distinct: bool = False) -> DataFrame:
    """Item counts and the transaction count from one pass over the transactions.

    Every transaction adds one null marker next to its items, so the group of
    the null item counts the transactions. Use ``split_counts`` to separate
    the two.
    """
    items = F.array_distinct("items") if distinct else F.col("items")
    # A null basket is an empty one, and counts.
    present = F.coalesce(F.filter(items, lambda x: x.isNotNull()), F.array().cast("array<string>"))
    marked = F.concat(present, F.array(F.lit(None).cast("string")))
    exploded = tx.select(F.explode(marked).alias("item"))
    return exploded.groupBy("item").agg(F.count(F.lit(1)).cast("bigint").alias("support"))


def split_counts(counts_with_total: DataFrame, min_support) -> tuple[DataFrame, DataFrame]:
    """``(item_counts, threshold)`` from the output of ``item_counts_with_total``."""
    support = validate_support(min_support)
    marker = counts_with_total.where(F.col("item").isNull())
    n_txn = F.coalesce(F.sum("support"), F.lit(0)).cast("bigint")
    threshold = marker.agg(n_txn.alias("n_txn")).select(
        "n_txn", min_count_from_support("n_txn", support).alias("min_count"))
    return counts_with_total.where(F.col("item").isNotNull()), threshold


def frequent_items(counts: DataFrame, threshold: DataFrame) -> DataFrame:
    """Items whose support reaches the threshold, inclusive: the set F1."""
    bound = F.broadcast(threshold.select("min_count"))
    return (counts.crossJoin(bound)
            .where(F.col("support") >= F.col("min_count"))
            .select("item", "support"))


def frequent_items_of(tx: DataFrame, min_support) -> DataFrame:
    """F1 of a transactions table in one pass: counts and threshold from one aggregate."""
    counts, threshold = split_counts(item_counts_with_total(tx), min_support)
    return frequent_items(counts, threshold)


def long_counts_with_total(items: DataFrame, txn_cols: list[str], item_col: str) -> DataFrame:
    """``item_counts_with_total`` for transactions in long form (one row per item occurrence).

    ``items`` has the transaction key columns and ``item_col``; a transaction
    whose rows all have a null item still counts (it has no items). The null
    row of the result holds the number of distinct transactions.
    """
    counts = (items.where(F.col(item_col).isNotNull())
              .groupBy(F.col(item_col).alias("item"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("support")))
    n_txn = items.select(*txn_cols).distinct().agg(F.count(F.lit(1)).cast("bigint").alias("support"))
    return counts.unionByName(n_txn.select(F.lit(None).cast("string").alias("item"), "support"))


def frequent_items_of_long(items: DataFrame, txn_cols: list[str], item_col: str,
                           min_support) -> DataFrame:
    """F1 of transactions in long form."""
    counts, threshold = split_counts(long_counts_with_total(items, txn_cols, item_col), min_support)
    return frequent_items(counts, threshold)


def grouped_frequent_items_long(items: DataFrame, txns: DataFrame, group_cols: list[str],
                                item_col: str, min_support) -> DataFrame:
    """Frequent items computed separately inside each group of transactions in long form.

    ``items`` has a row per item occurrence and ``txns`` one per transaction,
    both with their group columns: the thresholds need no second look at the
    items. Each group has its own transaction count and threshold. Returns
    ``group_cols + (item, support, n_txn, min_count)``. No transaction is
    gathered into one task, however many rows it has.
    """
    thresholds = grouped_thresholds(txns.select(*group_cols), group_cols, min_support)
    counts = (items.where(F.col(item_col).isNotNull())
              .groupBy(*group_cols, F.col(item_col).alias("item"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("support")))
    joined = counts.join(thresholds, list(group_cols))
    return (joined.where(F.col("support") >= F.col("min_count"))
            .select(*group_cols, "item", "support", "n_txn", "min_count"))


def grouped_thresholds(groups: DataFrame, group_cols: list[str], min_support) -> DataFrame:
    """Per group ``(n_txn, min_count)`` with the truncating threshold rule.

    ``groups`` has one row per transaction carrying its group columns.
    """
    support = validate_support(min_support)
    counted = groups.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("bigint").alias("n_txn"))
    return counted.withColumn("min_count", min_count_from_support("n_txn", support))
