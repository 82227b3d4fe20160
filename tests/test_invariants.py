"""Invariants on random baskets, checked against brute force in plain Python.

The baskets are generated by the test (seeded) and include odd rows: empty
baskets, repeated items, numeric-looking and non-numeric codes.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators import counting, support
from tillroll.plans.miner import BasketMiner

CODES = ["1", "2", "3", "10", "11", "007", "7", "PLU-5", "b", "-4", "+4", "99"]


def random_baskets(seed: int, n: int = 300):
    rng = random.Random(seed)
    weights = [30, 25, 20, 15, 12, 10, 8, 6, 5, 4, 3, 2]
    out = []
    for _ in range(n):
        size = rng.choice([0, 1, 1, 2, 3, 3, 4, 5, 6, 8])
        out.append(rng.choices(CODES, weights, k=size))
    return out


def frame(spark, baskets, partitions=3):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(baskets)], "txn long, items array<string>")
    return df.repartition(partitions)


def brute_threshold(n, s):
    import numpy as np
    return math.floor(float(np.float32(n)) * s)


@pytest.fixture(scope="module", params=[1, 2])
def case(request, spark):
    baskets = random_baskets(request.param)
    return baskets, frame(spark, baskets)


def test_counts_and_threshold(spark, case):
    baskets, tx = case
    m = BasketMiner(tx, ["txn"], 0.1)
    n, min_count = m.threshold_values
    assert n == len(baskets) and min_count == brute_threshold(n, 0.1)
    occ = Counter(x for b in baskets for x in b)
    assert {r["item"]: r["support"] for r in m.item_counts.collect()} == dict(occ)
    assert {r["item"] for r in m.frequent.collect()} == {i for i, c in occ.items() if c >= min_count}
    assert sum(occ.values()) == sum(r["support"] for r in m.item_counts.collect())


def test_weights_and_widths(spark, case):
    _, tx = case
    m = BasketMiner(tx, ["txn"], 0.1)
    n_pruned = m.pruned.count()
    assert m.patterns.agg(F.sum("n_txn")).first()[0] == n_pruned
    assert m.histogram.agg(F.sum("n_txn")).first()[0] == n_pruned
    assert {len(r["bitmap"]) for r in m.patterns.collect()} == {m.m}
    assert all("1" in r["bitmap"] for r in m.patterns.collect())
    feasible = sorted((r["k"], r["n_txn"]) for r in m.feasible.collect())
    assert [k for k, _ in feasible] == list(range(2, 2 + len(feasible)))
    assert all(a[1] >= b[1] for a, b in zip(feasible, feasible[1:]))


def test_prune_idempotent_and_partitioning_free(spark, case):
    baskets, tx = case
    m = BasketMiner(tx, ["txn"], 0.1)
    once = sorted((r["txn"], tuple(r["items"])) for r in m.pruned.collect())
    twice = BasketMiner(m.pruned, ["txn"], 0.1)
    again = support.frequent_items(support.item_counts(m.pruned), m.threshold)
    from tillroll.operators.dictionary import build_dictionary
    from tillroll.operators.transactions import prune_transactions
    pruned_again = prune_transactions(m.pruned, build_dictionary(again))
    assert sorted((r["txn"], tuple(r["items"])) for r in pruned_again.collect()) == once
    other = BasketMiner(frame(spark, baskets, 7), ["txn"], 0.1, vocab_limit=0)
    assert sorted((r["txn"], tuple(r["items"])) for r in other.pruned.collect()) == once
    assert sorted(map(tuple, (r for r in other.patterns.select("bitmap", "n_txn").collect()))) == \
        sorted(map(tuple, (r for r in m.patterns.select("bitmap", "n_txn").collect())))
    assert twice.m == m.m


def key(item):
    import re
    if re.fullmatch(r"[+-]?[0-9]+", item) and -2**63 <= int(item) < 2**63:
        return (0, int(item), item.encode())
    return (1, 0, item.encode())


def test_candidates_are_all_subsets(spark, case):
    _, tx = case
    m = BasketMiner(tx, ["txn"], 0.05, max_len=4)
    f1 = sorted(r["item"] for r in m.frequent.collect())
    got = [tuple(r["items"]) for r in m.candidates.collect()]
    assert len(got) == len(set(got)) == sum(math.comb(len(f1), k) for k in range(2, 5))
    for items in got:
        first, rest = items[0], items[1:]
        assert all(key(first) < key(x) for x in rest)
        assert list(rest) == sorted(rest, key=lambda x: x.encode())
    bitmaps = m.encoded_candidates().collect()
    assert all(r["bitmap"].count("1") == r["k"] for r in bitmaps)


def test_support_counts_match_brute_force(spark, case):
    baskets, tx = case
    m = BasketMiner(tx, ["txn"], 0.05, max_len=3)
    sets = [set(b) for b in baskets]
    for r in m.candidate_supports().collect():
        assert r["support"] == sum(1 for s in sets if set(r["items"]) <= s)


def test_apriori_matches_brute_force(spark, case):
    baskets, tx = case
    threshold = support.support_threshold(tx, 0.05)
    min_count = threshold.first()["min_count"]
    got = {tuple(r["items"]): r["support"]
           for r in counting.frequent_itemsets(tx, threshold).collect()}
    sets = [set(b) for b in baskets]
    items = sorted({x for b in baskets for x in b}, key=lambda x: x.encode())
    expected = {}
    for k in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, k):
            sup = sum(1 for s in sets if set(combo) <= s)
            if sup >= min_count:
                expected[combo] = sup
                found = True
        if not found:
            break
    assert got == expected
    for itemset, sup in got.items():
        for sub in itertools.combinations(itemset, len(itemset) - 1):
            if sub:
                assert got[sub] >= sup


def test_large_dictionary_apriori_agrees(spark, case):
    _, tx = case
    threshold = support.support_threshold(tx, 0.05)
    small = counting.frequent_itemsets(tx, threshold)
    large = counting.frequent_itemsets(tx, threshold, vocab_limit=0)
    as_set = lambda df: sorted((r["k"], tuple(r["items"]), r["support"]) for r in df.collect())
    assert as_set(small) == as_set(large)


def test_frequent_itemsets_are_candidates(spark, case):
    baskets, tx = case
    m = BasketMiner(tx, ["txn"], 0.1)
    cands = {frozenset(r["items"]) for r in m.candidates.collect()}
    sets = [set(b) for b in baskets]
    _, min_count = m.threshold_values
    f1 = [r["item"] for r in m.frequent.collect()]
    for k in range(2, len(f1) + 1):
        for combo in itertools.combinations(f1, k):
            if sum(1 for s in sets if set(combo) <= s) >= max(min_count, 1):
                assert frozenset(combo) in cands


def test_long_form_apriori_agrees(spark, case):
    _, tx = case
    threshold = support.support_threshold(tx, 0.05)
    basket_form = counting.frequent_itemsets(tx, threshold)
    long_items = tx.select("txn", F.explode_outer("items").alias("item"))
    long_form = counting.frequent_itemsets_long(long_items, ["txn"], "item", 0.05)
    as_set = lambda df: sorted((r["k"], tuple(r["items"]), r["support"]) for r in df.collect())
    assert as_set(long_form) == as_set(basket_form)


def test_extend_candidates_on_byte_ordered_itemsets(spark):
    from tillroll.operators.candidates import extend_candidates
    items = sorted(CODES, key=lambda x: x.encode())
    pairs = [list(p) for p in itertools.combinations(items, 2)]
    level = spark.createDataFrame([(2, p) for p in pairs], "k int, items array<string>").repartition(4)
    got = sorted(tuple(r["items"]) for r in extend_candidates(level).collect())
    assert got == sorted(itertools.combinations(items, 3))
    frequent_only = spark.createDataFrame([(2, ["1", "10"]), (2, ["1", "2"]), (2, ["10", "2"]),
                                           (2, ["2", "3"])], "k int, items array<string>")
    assert sorted(tuple(r["items"]) for r in extend_candidates(frequent_only).collect()) == [
        ("1", "10", "2")]


def test_rows_with_equal_or_missing_keys_stay_apart_for_any_dictionary_size(spark):
    from tillroll.operators.dictionary import build_dictionary
    from tillroll.operators.encoding import with_positions
    from tillroll.operators.transactions import prune_transactions
    tx = spark.createDataFrame([(1, "x", ["b", "a", "b"]), (1, "y", ["a", "z"]), (None, None, ["c"]), (None, "x", ["z"]), (2, "x", [])], "txn int, note string, items array<string>")
    frequent = spark.createDataFrame([("a",), ("b",), ("c",)], "item string")
    results = []
    for limit in (10, 0):
        dictionary = build_dictionary(frequent, limit)
        results.append((sorted(map(repr, prune_transactions(tx, dictionary).collect())), sorted(map(repr, with_positions(tx, dictionary).collect()))))
    assert results[0] == results[1] and [len(r) for r in results[0]] == [3, 5]
