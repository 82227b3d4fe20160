"""Pruning transactions to the frequent items, and ordering them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import char_length_key, joined_items
from tillroll.operators.dictionary import ItemDictionary
from tillroll.operators.ordering import with_global_row_number


def prune_transactions(tx: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Keep only frequent items, in their order and with repeats; drop empty rows.

    With a broadcast dictionary this is a per-row filter against the sorted
    vocabulary, a semi-join that needs no shuffle. Otherwise the items are
    exploded, semi-joined with the dictionary and put together again by row, so
    transactions with equal or missing keys stay apart.
    """
    if dictionary.broadcastable:
        vocab = F.broadcast(dictionary.vocab)
        pruned = tx.crossJoin(vocab).withColumn(
            "items", F.filter("items", lambda x: F.array_contains(F.col("vocab"), x)))
        return pruned.drop("vocab").where(F.size("items") > 0)
    others = [c for c in tx.columns if c != "items"]
    exploded = tx.withColumn("_row", F.monotonically_increasing_id()).select("_row", *others, F.posexplode("items").alias("_at", "item"))
    kept = exploded.join(dictionary.entries.select("item"), "item", "left_semi")
    regrouped = kept.groupBy("_row").agg(*(F.first(c).alias(c) for c in others),
                                         F.array_sort(F.collect_list(F.struct("_at", "item"))).alias("_kept"))
    return regrouped.withColumn("items", F.col("_kept.item")).select(*tx.columns)


def with_length_key(pruned: DataFrame) -> DataFrame:
    """Add ``length_key``: the item character count as decimal text."""
    return pruned.withColumn("length_key", char_length_key("items"))


def order_by_length(pruned: DataFrame, tie_keys: Sequence[str] = ()) -> DataFrame:
    """Order as the pruned output is written: by character length compared as text.

    Adds ``length_key`` and ``row_order`` (1-based, no gaps). Ties break on the
    items joined by a space (bytes), then on ``tie_keys``.
    """
    keyed = with_length_key(pruned).withColumn("_joined", joined_items("items"))
    order = [F.col("length_key"), F.col("_joined")] + [F.col(k) for k in tie_keys]
    return with_global_row_number(keyed, order, "row_order").drop("_joined")


def order_by_item_count(pruned: DataFrame, tie_keys: Sequence[str] = ()) -> DataFrame:
    """Order numerically by the number of items (repeats counted).

    Adds ``n_items`` and ``row_order``; ties as in ``order_by_length``.
    """
    keyed = pruned.withColumn("n_items", F.size("items")).withColumn(
        "_joined", joined_items("items"))
    order = [F.col("n_items"), F.col("_joined")] + [F.col(k) for k in tie_keys]
    return with_global_row_number(keyed, order, "row_order").drop("_joined")
