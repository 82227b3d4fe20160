"""Frequent itemsets at low support, and where they occur.

Few transactions can have long sets in common at a low threshold. Spark's FPGrowth finds
them without a pass for each size: it deals the items into groups and sends each group
only the parts of transactions it needs. Its trees grow with the transactions, though, so
many transactions are counted level by level instead. Both give the same sets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.levels import itemsets_by_level
from tillroll.operators.support import long_counts_with_total, split_counts
from tillroll.session import shared_dir

#: Fewest transactions that make an itemset frequent: one alone would make all its subsets frequent.
LEAST_COUNT = 2
#: Transactions for each group of items that is mined by itself, about; a group's tree of transactions lies in one task's memory.
TRANSACTIONS_PER_GROUP = 1_000
#: Most transactions that are put into trees.
TREE_TRANSACTIONS = 100_000
#: Parts that rows are dealt into for each core, so that slow parts even out.
TASKS_PER_CORE = 4
#: Itemsets that are few enough to send to every task.
SENT_ITEMSETS = 100_000

ITEMSETS = "k int, items array<string>, support bigint"


def spread_out(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deals rows by key into parts enough for all cores, also where they are few but much work follows."""
    spark = rows.sparkSession
    return rows.repartition(max(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def counts_at_support(present: DataFrame, txn_cols: Sequence[str], item_col: str, min_support) -> tuple[DataFrame, int, int]:
    """Support of each item, the number of transactions, and the threshold (2 at least).

    ``present`` has one row for each item of a transaction, and a null item at least
    for a transaction without any.
    """
    shared_dir(present.sparkSession)
    counts, threshold = split_counts(long_counts_with_total(present, list(txn_cols), item_col).checkpoint(), min_support)
    found = threshold.first()
    return counts, found["n_txn"], max(LEAST_COUNT, found["min_count"])


def grow_itemsets(present: DataFrame, txn_cols: Sequence[str], item_col: str, counts: DataFrame, min_count: int) -> DataFrame:
    """Every set of items that at least ``min_count`` transactions hold: ``(k, items, support)``.

    ``present`` has one row for each item of a transaction, without repeats;
    ``counts`` is the support of single items. Only frequent items are put together
    into baskets. ``items`` are in byte order. The result is checkpointed, since
    mining runs again for each use otherwise.
    """
    spark = present.sparkSession
    shared_dir(spark)
    # Items are numbered in byte order. Few can be frequent, however many transactions there are.
    kept = counts.where(F.col("support") >= min_count)
    numbered = kept.agg(F.array_sort(F.collect_list("item")).alias("all")).select(F.posexplode("all").alias("number", item_col)).checkpoint()
    n_items = numbered.count()
    baskets = spread_out(present.join(F.broadcast(numbered), item_col).select(*txn_cols, "number"), txn_cols).groupBy(*txn_cols).agg(
        F.array_sort(F.collect_set("number")).alias("items")).select("items").checkpoint()
    n = baskets.count()
    if n < min_count:
        return spark.createDataFrame([], ITEMSETS)
    if n > TREE_TRANSACTIONS:
        one = numbered.join(kept.select(F.col("item").alias(item_col), "support"), item_col).select(F.array("number").alias("items"), "support")
        found = one.union(itemsets_by_level(baskets, n_items, min_count))
    else:
        # Many transactions need many groups, so that no tree grows with all of them; there are no more groups than items.
        groups = max(spark.sparkContext.defaultParallelism, min(n_items, n // TRANSACTIONS_PER_GROUP))
        # FPGrowth rounds support times n up: half a transaction less gives exactly min_count.
        model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, numPartitions=groups).fit(baskets)
        found = model.freqItemsets.select("items", F.col("freq").cast("bigint").alias("support"))
    named = found.withColumn("number", F.explode("items")).join(F.broadcast(numbered), "number").groupBy("items", "support").agg(F.array_sort(F.collect_list(item_col)).alias("named"))
    return named.select(F.size("named").alias("k"), F.col("named").alias("items"), "support").checkpoint()


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """The itemsets that no larger one matches in support; the others follow from them.

    ``itemsets`` must be complete down to its threshold: a larger set of equal support
    is then there too, and one of them has a single item more.
    """
    position = F.explode(F.sequence(F.lit(1), F.col("k"))).alias("left_out")
    parts = itemsets.where("k > 1").select("items", "k", "support", position).select(
        F.expr("filter(items, (x, i) -> i + 1 != left_out)").alias("items"), "support")
    covered = parts.groupBy("items").agg(F.max("support").alias("support"))
    return itemsets.join(covered, ["items", "support"], "left_anti").select("k", "items", "support")


def contained_itemsets(owned: DataFrame, owner_cols: Sequence[str], item_col: str, itemsets: DataFrame) -> DataFrame:
    """``itemsets_within`` for owners whose items stand in rows of their own, without repeats."""
    return itemsets_within(spread_out(owned, owner_cols).groupBy(*owner_cols).agg(F.array_sort(F.collect_list(item_col)).alias("_held")), "_held", itemsets)


def itemsets_within(owners: DataFrame, held_col: str, itemsets: DataFrame) -> DataFrame:
    """Which itemsets lie wholly within each owner's items: the other columns of ``owners``, and ``items``.

    ``owners`` has each owner's items in ``held_col``, in byte order without repeats.
    ``itemsets`` has ``items`` in byte order and every set's beginnings too, as complete
    frequent itemsets do. Sets grow inside the owner's row by its own later items, so
    rows only meet the list of itemsets, which is sent to every task unless it is long.
    """
    kept = [c for c in owners.columns if c != held_col]
    sizes = itemsets.agg(F.max(F.size("items")).alias("longest"), F.count("*").alias("n")).first()
    at = owners.select(*kept, F.array().cast("array<string>").alias("items"), F.col(held_col).alias("rest"))
    found = []
    for size in range(1, (sizes["longest"] or 0) + 1):
        wanted = itemsets.where(F.size("items") == size).select("items")
        spread = at.where(F.size("rest") > 0).select(*kept, "items", "rest", F.posexplode("rest").alias("_at", "_new"))
        grown = spread.select(*kept, F.concat("items", F.array("_new")).alias("items"), F.slice("rest", F.col("_at") + 2, F.size("rest")).alias("rest"))
        at = grown.join(F.broadcast(wanted) if sizes["n"] <= SENT_ITEMSETS else wanted, "items", "left_semi").select(*kept, "items", "rest").checkpoint()
        found.append(at.select(*kept, "items"))
    return reduce(DataFrame.union, found) if found else at.select(*kept, "items").limit(0)
