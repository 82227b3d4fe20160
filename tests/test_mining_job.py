"""The written mining job: layout, restart after a stop, refusals."""

from __future__ import annotations

import os

import pytest


def lines(df):
    return sorted((r["result"], r["k"], r["line"]) for r in df.collect())


class Stop(Exception):
    pass


def test_written_results_equal_the_standalone_queries(spark, data_dir):
    from tillroll.plans import basket_text
    root = f"{data_dir}/sf0.001"
    got = lines(basket_text.basket_mining_run(spark, root))
    by = {}
    for result, k, line in got:
        by.setdefault(result, []).append((k, line))
    tab = lambda df, a, b: sorted((None, f"{r[a]}\t{r[b]}") for r in df.collect())
    assert sorted(by["frequent_items"]) == tab(basket_text.frequent_items(spark, root), "item", "support")
    assert sorted(by["patterns"]) == tab(basket_text.pattern_counts(spark, root), "bitmap", "n_txn")
    assert sorted(by["histogram"]) == tab(basket_text.length_histogram(spark, root), "n_items", "n_txn")
    assert sorted(by["feasible"]) == tab(basket_text.feasible_lengths(spark, root), "k", "n_txn")
    pruned = basket_text.prune_transactions(spark, root).collect()
    assert sorted(by["pruned"]) == sorted((None, " ".join(r["items"])) for r in pruned)
    cands = basket_text.encode_candidates(spark, root).collect()
    assert sorted(by["candidates"]) == sorted((r["k"], " ".join(r["items"])) for r in cands)
    assert sorted(by["candidate_bitmaps"]) == sorted((r["k"], r["bitmap"]) for r in cands)
