"""Frequent itemsets of many transactions, counted level by level.

A tree of all transactions grows with their number. Here a task looks at a few thousand
transactions at a time, and keeps no more than the sets it counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs that a task gathers before it counts them.
PAIRS_AT_ONCE = 4_000_000
#: Sets that one pass over the transactions counts; they are sent to every task.
SETS_PER_PASS = 500_000
#: Cells of the table of items and transactions that a task fills at once, a byte each.
CELLS = 1 << 25

SETS = "items array<int>, support bigint"


def itemsets_by_level(baskets: DataFrame, n_items: int, min_count: int) -> DataFrame:
    """Every set of two or more items that at least ``min_count`` baskets hold: ``(items, support)``.

    ``baskets`` has ``items``, numbers below ``n_items`` that ascend without repeats. It
    is read once for each size of sets, so it should be checkpointed.
    """

    def frequent(counted: DataFrame) -> DataFrame:
        summed = counted.groupBy("items").agg(F.sum("support").cast("bigint").alias("support"))
        return summed.where(F.col("support") >= min_count).checkpoint()

    found = [frequent(baskets.mapInArrow(_count_pairs, SETS))]
    ends = found[0].select(F.col("items")[0].alias("x"), F.col("items")[1].alias("y"))
    while (n := found[-1].count()) > 1:
        # Two sets that differ in their last item alone give one that is larger, if those two items are a frequent pair.
        parts = found[-1].select(F.expr("slice(items, 1, size(items) - 1)").alias("start"), F.element_at("items", -1).alias("end"))
        grown = parts.withColumnRenamed("end", "x").join(parts.withColumnRenamed("end", "y"), "start").where("x < y").join(ends, ["x", "y"], "left_semi")
        wanted = grown.select(F.concat("start", F.array("x", "y")).alias("items")).checkpoint()
        passes = -(-wanted.count() // SETS_PER_PASS)
        if not passes:
            break
        dealt = [wanted.where(F.pmod(F.xxhash64("items"), F.lit(passes)) == k) for k in range(passes)]
        found.append(frequent(reduce(DataFrame.union, (baskets.mapInArrow(_counter(sets, len(found) + 2, n_items), SETS) for sets in dealt))))
    return reduce(DataFrame.union, found)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The items of all baskets in a row, and the number of each one's basket."""
    lists = batch.column(0)
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))


def _counted(sets: np.ndarray, support: np.ndarray) -> pa.RecordBatch:
    size = sets.shape[1]
    offsets = np.arange(0, sets.size + 1, size, dtype=np.int32)
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, sets.astype(np.int32).ravel()), pa.array(support, pa.int64())], ["items", "support"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the pairs of items in baskets; a pair may come out several times, with a part of its count."""
    pairs: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        codes, support = np.unique(np.concatenate(pairs), return_counts=True)
        pairs.clear()
        return _counted(np.stack([codes >> 32, codes & 0xFFFFFFFF], axis=1), support)

    for batch in batches:
        items, basket = _flat(batch)
        items = items.astype(np.int64)
        first, apart = np.arange(len(items)), 1
        while len(first := first[first < len(items) - apart]):
            first = first[basket[first] == basket[first + apart]]
            pairs.append(items[first] << 32 | items[first + apart])
            apart += 1
            if sum(map(len, pairs)) > PAIRS_AT_ONCE:
                yield counted()
    if pairs:
        yield counted()


def _counter(wanted: DataFrame, size: int, n_items: int):
    """Counts the baskets that hold each of the wanted sets of ``size`` items."""
    sets = pc.list_flatten(wanted.toArrow()["items"]).to_numpy().reshape(-1, size)
    width = max(64, CELLS // n_items // 64 * 64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        support = np.zeros(len(sets), np.int64)
        for batch in batches:
            items, basket = _flat(batch)
            for start in range(0, len(batch), width):
                a, b = np.searchsorted(basket, [start, start + width])
                held = np.zeros((n_items, -(-min(width, len(batch) - start) // 64) * 64), bool)
                held[items[a:b], basket[a:b] - start] = True
                bits = np.packbits(held, axis=1).view(np.uint64)
                for k in range(0, len(sets), 2048):
                    own = sets[k : k + 2048]
                    support[k : k + 2048] += np.bitwise_count(reduce(np.bitwise_and, (bits[x] for x in own.T))).sum(axis=1, dtype=np.int64)
        seen = support > 0
        if seen.any():
            yield _counted(sets[seen], support[seen])

    return count
