"""Support counting of itemsets over weighted patterns, and Apriori.

Support is counted from the patterns (distinct sets of frequent-item
positions with their transaction counts), never by joining candidates with
transactions. Each pattern enumerates its own subsets level by level: a
subset is extended only by positions after its last one, so every subset of a
pattern is produced exactly once, and the weights are summed per subset with
Spark's partial aggregation. The work is proportional to the containment
pairs that actually exist, and no candidate-by-transaction product is formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.candidates import candidate_pairs
from tillroll.operators.dictionary import ItemDictionary, build_dictionary
from tillroll.operators.encoding import pattern_counts_long, with_positions
from tillroll.operators.support import (
    frequent_items,
    item_counts,
    long_counts_with_total,
    split_counts,
)
from tillroll.session import shared_dir


def _first_level(patterns: DataFrame) -> DataFrame:
    return _next_level(patterns.select(F.col("positions").alias("rest"), "n_txn",
                                       F.array().cast("array<int>").alias("sub")))


def _next_level(rows: DataFrame) -> DataFrame:
    """Every subset with one more position; ``rest`` keeps only the positions after it."""
    spread = rows.select("rest", "n_txn", "sub", F.posexplode("rest").alias("_at", "_p"))
    return spread.select(F.slice("rest", F.col("_at") + 2, F.size("rest")).alias("rest"), "n_txn",
                         F.concat("sub", F.array("_p")).alias("sub"))


def pattern_subset_counts(patterns: DataFrame, min_k: int, max_k: int) -> DataFrame:
    """``(sub, support)``: summed weight of every subset of size min_k..max_k.

    ``sub`` is the sorted positions of the subset.
    """
    if max_k < min_k or max_k < 1:
        return patterns.sparkSession.createDataFrame([], "sub array<int>, support bigint")
    rows = _first_level(patterns)
    levels = []
    for size in range(1, max_k + 1):
        if size > 1:
            rows = _next_level(rows)
        if size >= min_k:
            levels.append(rows.select("sub", "n_txn"))
    stacked = levels[0]
    for nxt in levels[1:]:
        stacked = stacked.unionByName(nxt)
    return stacked.groupBy("sub").agg(F.sum("n_txn").cast("bigint").alias("support"))


def candidate_support_counts(candidates: DataFrame, patterns: DataFrame, max_k: int) -> DataFrame:
    """Add ``support`` to each candidate: transactions holding all its items.

    Candidates carry ``positions``; repeats in a transaction do not add, and a
    candidate that no transaction holds gets 0.
    """
    counts = pattern_subset_counts(patterns, 2, max_k)
    keyed = candidates.withColumn("_sub", F.array_sort("positions"))
    joined = keyed.join(counts, keyed["_sub"] == counts["sub"], "left")
    return joined.withColumn("support", F.coalesce("support", F.lit(0)).cast("bigint")).drop(
        "_sub", "sub")


def frequent_pairs(patterns: DataFrame, cdict: DataFrame, dictionary: ItemDictionary,
                   min_count: int) -> DataFrame:
    """``(k, items, support)`` for pairs of frequent items held together often enough.

    The pair is written key-smaller item first, as the candidate pairs are.
    With ``min_count`` 0 every pair is frequent, also one that never occurs.
    """
    if min_count <= 0:
        pairs = candidate_pairs(cdict, dictionary)
        return candidate_support_counts(pairs, patterns, 2).select("k", "items", "support")
    counts = pattern_subset_counts(patterns, 2, 2).where(F.col("support") >= F.lit(min_count))
    lookup = F.broadcast(cdict) if dictionary.broadcastable else cdict
    a = lookup.select(F.col("pos").alias("a_pos"), F.col("item").alias("a_item"),
                      F.col("key_rank").alias("a_rank"))
    b = lookup.select(F.col("pos").alias("b_pos"), F.col("item").alias("b_item"),
                      F.col("key_rank").alias("b_rank"))
    pairs = (counts.select(F.col("sub")[0].alias("a_pos"), F.col("sub")[1].alias("b_pos"), "support")
             .join(a, "a_pos").join(b, "b_pos"))
    items = F.when(F.col("a_rank") < F.col("b_rank"), F.array("a_item", "b_item")).otherwise(
        F.array("b_item", "a_item"))
    return pairs.select(F.lit(2).alias("k"), items.alias("items"), "support")


def positions_to_items(df: DataFrame, dictionary: ItemDictionary, column: str = "sub") -> DataFrame:
    """Add ``items``: the items at the positions in ``column``, in position order."""
    if dictionary.broadcastable:
        vocab = F.broadcast(dictionary.vocab)
        return df.crossJoin(vocab).withColumn(
            "items", F.transform(column, lambda p: F.element_at(F.col("vocab"), p + 1))).drop("vocab")
    exploded = df.select(column, F.posexplode(column).alias("_at", "pos"))
    named = exploded.join(dictionary.entries, "pos")
    grouped = named.groupBy(column).agg(
        F.array_sort(F.collect_list(F.struct("_at", "item"))).alias("_named"))
    grouped = grouped.select(column, F.transform("_named", lambda s: s["item"]).alias("items"))
    return df.join(grouped, column)


def frequent_itemsets(tx: DataFrame, threshold: DataFrame,
                      vocab_limit: int | None = None, max_size: int | None = None) -> DataFrame:
    """All itemsets whose support (transactions holding every item) reaches the threshold.

    Classic Apriori, level by level: size-1 sets from presence counts, then
    each frequent set is extended inside the patterns that hold it, the new
    sets are counted, and only frequent ones are extended again. Stops at the
    first size with no frequent set (or at ``max_size``). Each level is
    checkpointed to the shared folder, which cuts the lineage and lets a lost
    executor resume from the last level. Returns ``(k, items, support)`` with
    items in byte order.
    """
    shared_dir(tx.sparkSession)
    threshold = threshold.checkpoint(eager=True)
    singles = frequent_items(item_counts(tx, distinct=True), threshold).checkpoint(eager=True)
    kwargs = {} if vocab_limit is None else {"vocab_limit": vocab_limit}
    dictionary = build_dictionary(singles, materialize=False, **kwargs)
    encoded = with_positions(tx, dictionary).where(F.size("positions") > 0)
    patterns = encoded.groupBy("positions").agg(F.count(F.lit(1)).cast("bigint").alias("n_txn"))
    return _apriori(patterns, dictionary, singles, threshold.first()["min_count"], max_size)


def frequent_itemsets_long(items: DataFrame, txn_cols: Sequence[str], item_col: str, min_support,
                           vocab_limit: int | None = None,
                           max_size: int | None = None) -> DataFrame:
    """``frequent_itemsets`` for transactions in long form (one row per item occurrence).

    Presence counts come from the distinct (transaction, item) rows and the
    patterns from per-transaction position sets (``pattern_counts_long``), so
    no transaction is gathered into one task. The threshold is the truncating
    one on the number of transactions.
    """
    shared_dir(items.sparkSession)
    txn_cols = list(txn_cols)
    present = items.select(*txn_cols, item_col).distinct()
    counts, threshold = split_counts(long_counts_with_total(present, txn_cols, item_col),
                                     min_support)
    threshold = threshold.checkpoint(eager=True)
    singles = frequent_items(counts, threshold).checkpoint(eager=True)
    kwargs = {} if vocab_limit is None else {"vocab_limit": vocab_limit}
    dictionary = build_dictionary(singles, materialize=False, **kwargs)
    patterns = pattern_counts_long(items, txn_cols, item_col, dictionary).select("positions", "n_txn")
    return _apriori(patterns, dictionary, singles, threshold.first()["min_count"], max_size)


def frequent_itemsets_of_patterns(patterns: DataFrame, min_support) -> DataFrame:
    """``frequent_itemsets`` for transactions that are already counted by what they hold.

    ``patterns`` has each different set of ``items`` once, with its number of
    transactions ``n_txn``; the empty set stands for transactions without items.
    """
    shared_dir(patterns.sparkSession)
    each = patterns.select(F.col("items").alias("held"), "n_txn", F.explode("items").alias("item"))
    total = patterns.agg(F.coalesce(F.sum("n_txn"), F.lit(0)).alias("support")).select(F.lit(None).cast("string").alias("item"), "support")
    counts, threshold = split_counts(each.groupBy("item").agg(F.sum("n_txn").alias("support")).union(total), min_support)
    singles = frequent_items(counts, threshold).checkpoint(eager=True)
    dictionary = build_dictionary(singles, materialize=False)
    # Sets that differ in rare items only become one.
    sets = each.join(dictionary.entries, "item").groupBy("held", "n_txn").agg(F.array_sort(F.collect_list("pos")).alias("positions"))
    merged = sets.groupBy("positions").agg(F.sum("n_txn").cast("bigint").alias("n_txn"))
    return _apriori(merged, dictionary, singles, threshold.first()["min_count"], None)


def _apriori(patterns: DataFrame, dictionary: ItemDictionary, singles: DataFrame, min_count: int,
             max_size: int | None) -> DataFrame:
    patterns = patterns.checkpoint(eager=True)
    found = [singles.select(F.lit(1).alias("k"), F.array("item").alias("items"), "support")]
    rows = _first_level(patterns)
    size = 1
    while max_size is None or size < max_size:
        size += 1
        extended = _next_level(rows)
        counted = (extended.groupBy("sub").agg(F.sum("n_txn").cast("bigint").alias("support"))
                   .where(F.col("support") >= F.lit(min_count)))
        counted = counted.checkpoint(eager=True)
        if counted.isEmpty():
            break
        named = positions_to_items(counted, dictionary).select(
            F.lit(size).alias("k"), "items", "support")
        found.append(named)
        growing = extended.where(F.size("rest") > 0)
        rows = growing.join(counted.select("sub"), "sub", "left_semi").checkpoint(eager=True)
    result = found[0]
    for nxt in found[1:]:
        result = result.unionByName(nxt)
    return result.select(F.col("k").cast("int").alias("k"), "items", "support")
