"""Sequences, recommendations and telling itemsets against SQL and brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, rows
from tillroll.operators import growth, levels
from tillroll.operators.growth import closed_itemsets, contained_itemsets, counts_at_support, grow_itemsets, itemsets_within
from tillroll.operators.revenue import earning_itemsets
from tillroll.operators.sequences import frequent_sequences
from tillroll.operators.typical import chance_of_as_many
from tillroll.plans import receipt_patterns
from tillroll.plans.duckdb_sql import grown_itemsets_sql

JOBS = [name[:-4].lower() for name in dir(receipt_patterns) if name.endswith("_SQL") and not name.startswith("_")]


# The statement for closed itemsets takes minutes on the odd tables.
@pytest.mark.parametrize("scale,name", [(s, n) for s in ("sf0.001", "odd") for n in JOBS if (s, n) != ("odd", "closed_receipt_itemsets")])
def test_job_matches_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    expected = duck(root).execute(getattr(receipt_patterns, f"{name.upper()}_SQL")).fetchall()
    assert rows(getattr(receipt_patterns, name)(spark, root).collect()) == rows(expected)


def baskets(n=60, seed=4, items="abcdefg"):
    rng = random.Random(seed)
    return {k: {x for x in items if rng.random() < 0.4} for k in range(n)}


def all_itemsets(held, least):
    counts = Counter(c for s in held.values() for k in range(1, len(s) + 1) for c in combinations(sorted(s), k))
    return {c: n for c, n in counts.items() if n >= least}


def test_grown_closed_and_contained_itemsets_equal_a_plain_count(spark):
    held = baskets()
    present = spark.createDataFrame([(k, x) for k, s in held.items() for x in s or {None}], "txn long, item string")
    counts, n, least = counts_at_support(present, ["txn"], "item", 0.1)
    assert (n, least) == (60, 6)
    found = grow_itemsets(present.where("item is not null"), ["txn"], "item", counts, least)
    expected = all_itemsets(held, 6)
    assert {tuple(r.items): r.support for r in found.select(F.col("items").alias("items"), "support").toPandas().itertuples()} == expected
    closed = {c: n for c, n in expected.items() if not any(set(c) < set(d) and n == m for d, m in expected.items())}
    assert {tuple(r["items"]): r["support"] for r in closed_itemsets(found).collect()} == closed
    within = Counter(tuple(r["items"]) for r in contained_itemsets(present.where("item is not null"), ["txn"], "item", found).collect())
    assert within == expected


@pytest.mark.parametrize("cells,sets_per_pass,pairs", [(1 << 25, 500_000, 4_000_000), (1, 3, 5)])
def test_many_transactions_are_counted_level_by_level_with_equal_results(spark, monkeypatch, cells, sets_per_pass, pairs):
    monkeypatch.setattr(growth, "TREE_TRANSACTIONS", 0)
    monkeypatch.setattr(growth, "FPGrowth", None)
    monkeypatch.setattr(levels, "CELLS", cells)
    monkeypatch.setattr(levels, "SETS_PER_PASS", sets_per_pass)
    monkeypatch.setattr(levels, "PAIRS_AT_ONCE", pairs)
    held = baskets(n=300, seed=6, items=["é", "z", "Z", "10", "9", "a b", "", "\U0001f35e"])
    present = spark.createDataFrame([(k, x) for k, s in held.items() for x in s or {None}], "txn long, item string")
    counts, _, least = counts_at_support(present, ["txn"], "item", 0.02)
    found = grow_itemsets(present.where("item is not null"), ["txn"], "item", counts, least).collect()
    assert {tuple(r["items"]): (r.k, r.support) for r in found} == {c: (len(c), n) for c, n in all_itemsets(held, least).items()}
    assert max(r.k for r in found) > 3


def test_recommendations_from_many_receipts_need_no_tree_of_them(spark, monkeypatch):
    present = spark.createDataFrame([(k, x) for k, s in baskets().items() for x in s], "receipt_id long, item string")
    bought = spark.createDataFrame([(f"card {k}", x) for k, s in baskets(n=9, seed=2).items() for x in s], "loyalty_card string, item string")
    expected = rows(receipt_patterns.recommend(present, bought).collect())
    monkeypatch.setattr(growth, "TREE_TRANSACTIONS", 0)
    monkeypatch.setattr(growth, "FPGrowth", None)
    assert rows(receipt_patterns.recommend(present, bought).collect()) == expected
    assert expected


def test_many_transactions_are_mined_in_many_groups_of_items(spark, monkeypatch):
    asked = []
    mine = growth.FPGrowth
    monkeypatch.setattr(growth, "FPGrowth", lambda **k: asked.append(k["numPartitions"]) or mine(**k))
    monkeypatch.setattr(growth, "TRANSACTIONS_PER_GROUP", 2)
    n_items = spark.sparkContext.defaultParallelism + 5
    present = spark.range(4 * n_items).select(F.col("id").alias("txn"), (F.col("id") % n_items).cast("string").alias("item"))
    counts, _, least = counts_at_support(present, ["txn"], "item", 0)
    assert grow_itemsets(present, ["txn"], "item", counts, least).count() == n_items
    assert asked == [n_items]


@pytest.mark.parametrize("sent", [0, 100_000])
def test_equal_baskets_are_looked_at_once(spark, monkeypatch, sent):
    monkeypatch.setattr(growth, "SENT_ITEMSETS", sent)
    alike = Counter(tuple(sorted(s)) for s in baskets().values())
    expected = all_itemsets(baskets(), 6)
    sets = spark.createDataFrame([(list(c),) for c in expected], "items array<string>")
    owners = spark.createDataFrame([(list(c), n) for c, n in alike.items()], "held array<string>, n long")
    found = itemsets_within(owners, "held", sets).groupBy("items").agg(F.sum("n").alias("n")).collect()
    assert {tuple(r["items"]): r["n"] for r in found} == expected


def test_no_baskets_and_single_baskets_have_no_itemsets(spark):
    for data in ([], [(1, "a"), (1, "b")], [(1, None)]):
        present = spark.createDataFrame(data, "txn long, item string")
        counts, _, least = counts_at_support(present, ["txn"], "item", 0.5)
        found = grow_itemsets(present.where("item is not null"), ["txn"], "item", counts, least)
        assert found.collect() == [] and closed_itemsets(found).collect() == []
        assert contained_itemsets(present, ["txn"], "item", found).collect() == []


def test_sequences_equal_a_plain_search(spark):
    rng = random.Random(9)
    visits = {(f"c{k}", v): rng.sample("abcd", rng.randint(1, 3)) for k in range(14) for v in range(rng.randint(1, 5))}
    visits |= {("busy", v): ["a", "b"] for v in range(300)}
    supporters = defaultdict(set)

    def follow(card, sequence, after):
        for v in range(after, 6):
            for item in visits.get((card, v), []):
                supporters[(*sequence, item)].add(card)
                follow(card, (*sequence, item), v + 1)

    for card in {c for c, _ in visits}:
        follow(card, (), 0)
    expected = {s: len(c) for s, c in supporters.items() if len(c) >= 4}
    data = [(card, v, item) for (card, v), items in visits.items() for item in items * 2] + [(None, 1, "a"), ("c1", None, "a"), ("c1", 9, None)]
    found = frequent_sequences(spark.createDataFrame(data, "card string, visit int, item string"), "card", "visit", "item", 4).collect()
    assert {tuple(r["items"]): r["support"] for r in found} == expected
    assert all(r["k"] == len(r["items"]) for r in found) and len(found) == len(expected)


def test_revenue_counts_refunds_and_finds_sets_whose_parts_earn_too_little(spark):
    rng = random.Random(1)
    earned = {(k, x): rng.choice([-30, 0, 5, 10, 40]) for k, s in baskets(seed=8).items() for x in sorted(s)}
    held = defaultdict(set)
    for k, x in earned:
        held[k].add(x)
    expected = {}
    for items, n in all_itemsets(held, 2).items():
        total = sum(earned[k, x] for k, s in held.items() if set(items) <= s for x in items)
        if total >= 250:
            expected[items] = (total, n)
    assert any(c[:-1] not in expected for c in expected if len(c) > 1)
    data = [(*key, value) for key, value in earned.items()] + [(1, None, 9999)]
    found = earning_itemsets(spark.createDataFrame(data, "txn long, item string, cents long"), "txn", "item", "cents", 250).collect()
    assert {tuple(r["items"]): (r["revenue"], r["support"]) for r in found} == expected


def exact_chance(n_all, n_with, n_drawn, at_least):
    ways = sum(math.comb(n_with, k) * math.comb(n_all - n_with, n_drawn - k) for k in range(max(at_least, 0), min(n_with, n_drawn) + 1))
    return float(Fraction(ways, math.comb(n_all, n_drawn)))


def test_chances_are_exact_far_out_too():
    rng = random.Random(2)
    cases = [(n, rng.randint(0, n), rng.randint(0, n)) for n in [1, 5, 40, 900, 5000] for _ in range(12)]
    for n, k, d in cases:
        for least in {0, 1, k * d // n, k * d // n + 3, min(k, d), min(k, d) + 1, (k * d // n + min(k, d)) // 2}:
            expected = exact_chance(n, k, d, least)
            assert chance_of_as_many(n, k, d, least) == pytest.approx(expected, rel=1e-9, abs=1e-290), (n, k, d, least)


def test_typical_sets_of_regions_equal_a_plain_count(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    con = duck(root)
    sets = con.execute(grown_itemsets_sql(receipt_patterns._TX, receipt_patterns.REGION_SUPPORT) + " SELECT items, support FROM fis").fetchall()
    held = con.execute("""SELECT coalesce(lower(trim(s.region)), 'unknown'), list(DISTINCT l.item_code) FILTER (WHERE l.item_code IS NOT NULL)
                          FROM receipt_lines l LEFT JOIN receipts r USING (receipt_id) LEFT JOIN shops s USING (shop_id) GROUP BY l.receipt_id, s.region""").fetchall()
    regions = defaultdict(list)
    for region, items in held:
        regions[region].append(frozenset(items or ()))
    found = {(r["region"], tuple(r["items"])): r for r in receipt_patterns.region_typical_itemsets(spark, root).collect()}
    assert len(found) == len(sets) * len(regions)
    for region, own in regions.items():
        for items, support in sets:
            r, here = found[region, tuple(items)], sum(set(items) <= s for s in own)
            chance = exact_chance(len(held), support, len(own), here)
            assert (r["support"], r["n_txn"], r["other_support"], r["other_n_txn"]) == (here, len(own), support - here, len(held) - len(own))
            assert r["p_value"] == pytest.approx(chance, rel=1e-9) and r["typical"] == (r["p_value"] * len(found) <= 0.05)


def test_revenue_search_leaves_transactions_where_they_are(spark, monkeypatch):
    plans = []
    data = spark.createDataFrame([(k, x, 10) for k, s in baskets().items() for x in sorted(s)], "txn long, item string, cents long")
    save = type(data).checkpoint
    monkeypatch.setattr(type(data), "checkpoint", lambda df, *a, **k: plans.append(df._jdf.queryExecution().executedPlan().toString()) or save(df, *a, **k))
    for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
        spark.conf.set(name, "-1")
    try:
        assert earning_itemsets(data, "txn", "item", "cents", 100).count() > 7
    finally:
        for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(name)
    assert any("BroadcastHashJoin" in p for p in plans) and not any("SortMergeJoin" in p for p in plans)
