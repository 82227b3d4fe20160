"""Shape of the physical plans: no row-at-a-time Python, pruned scans, no single-task windows."""

from __future__ import annotations

import pytest

from tillroll.plans import basket_text
from tillroll.plans.miner import BasketMiner
from tillroll.sources.baskets import BASKET_TEXT_KEYS, basket_text_transactions
from tillroll.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prune_and_encode_do_not_shuffle_transactions(spark, data_dir):
    tx = basket_text_transactions(read_table(spark, f"{data_dir}/sf0.001", "basket_text"))
    miner = BasketMiner(tx, BASKET_TEXT_KEYS, 0.05)
    plan = plan_of(miner.encoded)
    # At most the de-duplication of re-delivered lines shuffles; the dictionary is broadcast.
    import re
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert all(re.fullmatch(r"file_name#\d+, line_no#\d+L, line#\d+, \d+", k) for k in keys)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastExchange" in plan


def test_global_row_number_is_spread_and_consecutive(spark):
    from pyspark.sql import functions as F

    from tillroll.operators.ordering import with_global_row_number
    # A third of the rows share one sort value; the full key still spreads them.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("v"),
        F.col("id"))
    numbered = with_global_row_number(df, [F.col("v"), F.col("id")], "n", num_partitions=6)
    assert numbered.rdd.getNumPartitions() >= 6
    got = [(r["v"], r["id"]) for r in numbered.orderBy("n").collect()]
    assert got == sorted(((r["v"], r["id"]) for r in df.collect()), key=lambda t: (t[0].encode(), t[1]))
    assert sorted(r["n"] for r in numbered.collect()) == list(range(1, 3001))
