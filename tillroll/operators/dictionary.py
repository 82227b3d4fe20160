"""The item dictionary: bit positions of the frequent items.

Positions follow the UTF-8 byte order of the item text ('1' < '10' < '2').
When the frequent set is small enough (``vocab_limit`` items, checked by a
count before anything is broadcast) the dictionary is also held as one sorted
array, ``vocab``, that is broadcast to every task: pruning and encoding then
need no shuffle at all. Above the limit every operator switches to joins on
the exploded items, which Spark plans and spreads like any other join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import with_global_row_number
from tillroll.session import shared_dir

DEFAULT_VOCAB_LIMIT = 4096


@dataclass
class ItemDictionary:
    """Frequent items with their positions.

    ``entries`` has ``(item, pos)``; ``size`` is m, the number of items;
    ``vocab`` is a one-row DataFrame with the sorted ``vocab`` array, or None
    when m is above the broadcast limit.
    """

    entries: DataFrame
    size: int
    vocab: DataFrame | None

    @property
    def broadcastable(self) -> bool:
        return self.vocab is not None


def build_dictionary(frequent: DataFrame, vocab_limit: int = DEFAULT_VOCAB_LIMIT,
                     materialize: bool = True) -> ItemDictionary:
    """Number the frequent items in byte order of their text.

    With ``materialize`` the frequent set is checkpointed once to the shared
    folder, so later stages read it instead of recomputing the item counts.
    """
    items = frequent.select(F.col("item").cast("string").alias("item"))
    if materialize:
        shared_dir(frequent.sparkSession)
        items = items.checkpoint(eager=True)
    m = items.count()
    if m <= vocab_limit:
        vocab = items.agg(F.array_sort(F.collect_list("item")).alias("vocab"))
        if materialize:
            vocab = vocab.checkpoint(eager=True)
        entries = vocab.select(F.posexplode("vocab").alias("pos", "item")).select(
            "item", F.col("pos").cast("int").alias("pos"))
        return ItemDictionary(entries, m, vocab)
    ranked = with_global_row_number(items, [F.col("item")], "rank")
    entries = ranked.select("item", (F.col("rank") - 1).cast("int").alias("pos"))
    return ItemDictionary(entries, m, None)


def ranked_small(df: DataFrame, order: list, name: str) -> DataFrame:
    """Zero-based rank over a DataFrame known to be small (one partition)."""
    return df.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
