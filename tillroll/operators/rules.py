"""Association rules between the two parts of every frequent itemset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir


def association_rules(itemsets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every rule X -> Y whose items together are one of the itemsets.

    ``itemsets`` is ``(k, items, support)``, complete (each subset of a set is
    there too) and with items in byte order; ``transactions`` is one row
    ``n_txn``. ``support`` counts the transactions with all items, ``confidence``
    is its share of those with X, and ``lift`` compares that with the share of Y
    in all transactions. Itemsets that never occur give no rule. A set of k items
    is split in its 2^k - 2 ways by the bits of a number; the supports of the two
    parts come from two joins on the items.
    """
    shared_dir(itemsets.sparkSession)
    known = itemsets.select("items", "support").checkpoint()
    whole = known.where((F.size("items") > 1) & (F.col("support") > 0)).select(
        "items", "support", F.explode(F.expr("sequence(1L, shiftleft(1L, size(items)) - 2)")).alias("part"))

    def chosen(bit: int) -> Column:
        return F.expr(f"filter(items, (x, i) -> shiftright(part, i) % 2 = {bit})")

    split = whole.select(chosen(1).alias("antecedent"), chosen(0).alias("consequent"), "support")
    x = known.select(F.col("items").alias("antecedent"), F.col("support").alias("x"))
    y = known.select(F.col("items").alias("consequent"), F.col("support").alias("y"))
    return (split.join(x, "antecedent").join(y, "consequent").crossJoin(F.broadcast(transactions))
            .select("antecedent", "consequent", "support", (F.col("support") / F.col("x")).alias("confidence"),
                    (F.col("support") / F.col("x") * F.col("n_txn") / F.col("y")).alias("lift")))
