"""Candidate itemsets: pairs, extension by one item, and all sizes up to a bound.

Item order inside a candidate: its smallest item by ``item_order_key``
(integers by value first, then other text by bytes), then the remaining
items in byte order. Every k-subset of the frequent items appears once.

Generation never pairs rows inside a group. Each candidate is grown by
exploding the range of dictionary positions after its last item and looking
the new item up in the broadcast dictionary (m rows, size checked). A level is
dealt out over as many tasks as its growth needs before it is exploded, and
saved before the next one is built from it.
The total is computed with ``math.comb`` first and refused above a limit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import binomial, item_order_key
from tillroll.operators.dictionary import ItemDictionary, ranked_small
from tillroll.operators.ordering import with_global_row_number
from tillroll.session import shared_dir

DEFAULT_MAX_CANDIDATES = 20_000_000
# Candidates that one task makes, about.
CANDIDATES_PER_TASK = 20_000

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("k", T.IntegerType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
    T.StructField("first_rank", T.IntegerType()),
    T.StructField("last_pos", T.IntegerType()),
])


class CandidateLimitExceeded(RuntimeError):
    """Raised before generation when the candidate total is above the limit."""


def candidate_total(m: int, top: int | None) -> int:
    """Number of candidates of sizes 2..top over m items: the sum of C(m, k)."""
    if top is None or top < 2:
        return 0
    return sum(math.comb(m, k) for k in range(2, min(top, m) + 1))


def effective_max_len(bound: int | None, max_len: int | None) -> int | None:
    """The largest size to generate: the bound when ``max_len`` is 0, else ``max_len``.

    A given maximum replaces the bound (it does not cap it); 1 or a negative
    value means no candidates.
    """
    if max_len is None or max_len == 0:
        return bound
    return max_len


def candidate_dictionary(dictionary: ItemDictionary) -> DataFrame:
    """``(item, pos, key_rank)``: byte position and rank by the item order key."""
    keyed = dictionary.entries.withColumn("_key", item_order_key("item"))
    if dictionary.broadcastable:
        ranked = ranked_small(keyed, [F.col("_key")], "key_rank")
    else:
        ranked = with_global_row_number(keyed, [F.col("_key")], "key_rank").withColumn(
            "key_rank", (F.col("key_rank") - 1).cast("int"))
    return ranked.select("item", "pos", "key_rank")


def _lookup(cdict: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    return F.broadcast(cdict) if dictionary.broadcastable else cdict


def _dealt(rows: DataFrame, made: int) -> DataFrame:
    """Rows spread over enough tasks to make ``made`` candidates; an explicit number keeps Spark from merging them again."""
    return rows.repartition(max(1, -(-made // CANDIDATES_PER_TASK)))


def candidate_pairs(cdict: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """All m(m-1)/2 pairs, the key-smaller item first (candidates of size 2)."""
    m = dictionary.size
    if m < 2:
        return cdict.sparkSession.createDataFrame([], CANDIDATE_SCHEMA)
    firsts = _dealt(cdict.where(F.col("key_rank") < m - 1), math.comb(m, 2)).select(
        F.col("item").alias("a_item"), F.col("pos").alias("a_pos"),
        F.col("key_rank").alias("a_rank"),
        F.explode(F.sequence(F.col("key_rank") + 1, F.lit(m - 1))).alias("b_rank"))
    seconds = _lookup(cdict, dictionary).select(
        F.col("item").alias("b_item"), F.col("pos").alias("b_pos"),
        F.col("key_rank").alias("b_rank"))
    pairs = firsts.join(seconds, "b_rank")
    return pairs.select(
        F.lit(2).alias("k"),
        F.array("a_item", "b_item").alias("items"),
        F.array("a_pos", "b_pos").alias("positions"),
        F.col("a_rank").alias("first_rank"),
        F.col("b_pos").alias("last_pos"))


def grow_candidates(level: DataFrame, cdict: DataFrame, dictionary: ItemDictionary,
                    size: int) -> DataFrame:
    """Candidates of ``size`` from those one item shorter.

    Appends every item after the last one (bytes) and above the first (key).
    """
    m = dictionary.size
    spread = _dealt(level.where(F.col("last_pos") < m - 1), math.comb(m, size)).select(
        "k", "items", "positions", "first_rank",
        F.explode(F.sequence(F.col("last_pos") + 1, F.lit(m - 1))).alias("x_pos"))
    extra = _lookup(cdict, dictionary).select(
        F.col("pos").alias("x_pos"), F.col("item").alias("x_item"),
        F.col("key_rank").alias("x_rank"))
    grown = spread.join(extra, "x_pos").where(F.col("x_rank") > F.col("first_rank"))
    return grown.select(
        (F.col("k") + 1).cast("int").alias("k"),
        F.concat("items", F.array("x_item")).alias("items"),
        F.concat("positions", F.array("x_pos")).alias("positions"),
        "first_rank",
        F.col("x_pos").alias("last_pos"))


def generate_candidates(dictionary: ItemDictionary, bound: int | None, max_len: int | None = 0,
                        max_candidates: int = DEFAULT_MAX_CANDIDATES,
                        spark: SparkSession | None = None) -> DataFrame:
    """Every k-subset of the frequent items for k = 2..top, as one DataFrame.

    ``top`` is ``bound`` (the greatest feasible length) when ``max_len`` is 0,
    otherwise ``max_len``; it stops at m since larger sets do not exist.
    Candidates are not filtered between sizes. Columns: ``k, items,
    positions, first_rank, last_pos``.
    """
    spark = spark or dictionary.entries.sparkSession
    top = effective_max_len(bound, max_len)
    total = candidate_total(dictionary.size, top)
    if total > max_candidates:
        raise CandidateLimitExceeded(
            f"{total} candidates of sizes 2..{top} over {dictionary.size} items "
            f"exceed the limit of {max_candidates}")
    if total == 0:
        return spark.createDataFrame([], CANDIDATE_SCHEMA)
    cdict = candidate_dictionary(dictionary)
    levels = [candidate_pairs(cdict, dictionary)]
    shared_dir(spark)
    for size in range(3, min(top, dictionary.size) + 1):
        levels[-1] = levels[-1].checkpoint(eager=True)
        levels.append(grow_candidates(levels[-1], cdict, dictionary, size))
    result = levels[0]
    for nxt in levels[1:]:
        result = result.unionByName(nxt)
    return result


def extend_candidates(itemsets: DataFrame) -> DataFrame:
    """Join itemsets of one size that share all but their last item.

    Two rows with equal prefix give one itemset a size larger: the prefix,
    then both last items in byte order. A prefix with one member gives
    nothing. Works on any table of ``(k, items)`` of size k >= 2, for example
    the frequent itemsets of one level. The join is an equi-join on the
    prefix; adaptive execution splits a prefix that holds many rows.
    """
    parts = itemsets.select(
        F.slice("items", 1, F.size("items") - 1).alias("prefix"),
        F.element_at("items", -1).alias("last"))
    a, b = parts.alias("a"), parts.alias("b")
    joined = a.join(b, (F.col("a.prefix") == F.col("b.prefix")) & (F.col("a.last") < F.col("b.last")))
    items = F.concat(F.col("a.prefix"), F.array(F.col("a.last"), F.col("b.last")))
    return joined.select(F.size(items).cast("int").alias("k"), items.alias("items"))


def candidate_count_estimate(m_and_bound: DataFrame) -> DataFrame:
    """``(k, n_candidates)`` for k = 2..K from a one-row ``(m, max_k)`` table.

    n_candidates is the exact binomial C(m, k); no rows when K is null or < 2.
    """
    sized = m_and_bound.where(F.col("max_k") >= 2)
    rows = sized.select("m", F.explode(F.sequence(F.lit(2), F.col("max_k"))).alias("k"))
    return rows.select(F.col("k").cast("int").alias("k"),
                       binomial(F.col("m"), F.col("k")).alias("n_candidates"))
