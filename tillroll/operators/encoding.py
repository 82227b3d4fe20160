"""Bitmap encoding of transactions and candidates, and weighted patterns.

Internally a transaction's set of frequent items is ``positions``: the sorted
distinct bit positions. Grouping, histograms and support counting work on
that compact form; the ``m``-character bitmap string is rendered only where a
result shows it, and for patterns only once per distinct pattern.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import bitmap_from_positions
from tillroll.operators.dictionary import ItemDictionary


def with_positions(pruned: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Add ``positions``: sorted distinct dictionary positions of the items.

    Items outside the dictionary are ignored, so unpruned transactions work
    too (their positions may be empty).
    """
    if dictionary.broadcastable:
        vocab = F.broadcast(dictionary.vocab)
        pos = F.transform(F.array_distinct("items"),
                          lambda x: (F.array_position(F.col("vocab"), x) - 1).cast("int"))
        encoded = pruned.crossJoin(vocab).withColumn(
            "positions", F.array_sort(F.filter(pos, lambda p: p >= 0)))
        return encoded.drop("vocab")
    others = [c for c in pruned.columns if c != "items"]
    exploded = pruned.withColumn("_row", F.monotonically_increasing_id()).select("_row", *others, F.posexplode_outer("items").alias("_at", "item"))
    grouped = exploded.join(dictionary.entries, "item", "left").groupBy("_row").agg(
        *(F.first(c).alias(c) for c in others), F.array_sort(F.collect_set("pos")).alias("positions"),
        F.array_sort(F.collect_list(F.when(F.col("_at").isNotNull(), F.struct("_at", "item")))).alias("_all"))
    return grouped.withColumn("items", F.col("_all.item")).select(*pruned.columns, "positions")


def encode_transactions(pruned: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Add ``positions`` and ``bitmap`` (m characters, position 0 first).

    A repeated item sets its bit once.
    """
    encoded = with_positions(pruned, dictionary)
    return encoded.withColumn("bitmap", bitmap_from_positions("positions", dictionary.size))


def pattern_counts(encoded: DataFrame, width: int) -> DataFrame:
    """Collapse transactions with the same item set into weighted patterns.

    Returns ``(positions, bitmap, n_txn)``, one row per distinct set; the
    bitmap is rendered after the aggregation, once per pattern.
    """
    patterns = encoded.groupBy("positions").agg(F.count(F.lit(1)).cast("bigint").alias("n_txn"))
    return patterns.select("positions", bitmap_from_positions("positions", width).alias("bitmap"),
                           "n_txn")


def pattern_counts_long(items: DataFrame, txn_cols: Sequence[str], item_col: str,
                        dictionary: ItemDictionary) -> DataFrame:
    """``pattern_counts`` for transactions in long form (one row per item occurrence).

    Each row is looked up in the dictionary, and each transaction's set of
    positions is collected with ``collect_set``, whose partial aggregation
    de-duplicates inside every task: a transaction sends at most m positions
    per task through the shuffle and ends with at most m, however many rows it
    has.
    """
    txn_cols = list(txn_cols)
    entries = dictionary.entries.select(F.col("item").alias(item_col), "pos")
    lookup = F.broadcast(entries) if dictionary.broadcastable else entries
    located = items.select(*txn_cols, item_col).join(lookup, item_col)
    sets = located.groupBy(*txn_cols).agg(F.array_sort(F.collect_set("pos")).alias("positions"))
    return pattern_counts(sets, dictionary.size)


def encode_candidates(candidates: DataFrame, width: int) -> DataFrame:
    """Add the ``bitmap`` of each candidate, with the transactions' positions."""
    return candidates.withColumn("bitmap", bitmap_from_positions("positions", width))
