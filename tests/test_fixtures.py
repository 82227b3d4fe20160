"""Hand-worked golden cases, derived by reading the mining algorithm's rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.functions import tokenize
from tillroll.operators import candidates as cand
from tillroll.operators import support
from tillroll.operators.support import InvalidSupport
from tillroll.plans.miner import BasketMiner
from tillroll.sources.baskets import read_basket_files

FIXTURE_A = ["1 2 3 10", "10 3 2 1", "1 2 3 10 7", "1 2", "2 2 10", "3  1", "8 9", "", "2 7", "1 2"]


def basket_frame(spark, lines):
    raw = spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)],
                                "line_no long, line string")
    return raw.select("line_no", tokenize("line").alias("items"))


def miner(spark, lines, min_support, max_len=0, **kw):
    return BasketMiner(basket_frame(spark, lines), ["line_no"], min_support, max_len, **kw)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


@pytest.mark.parametrize("vocab_limit", [4096, 0])
def test_fixture_a_whole_flow(spark, vocab_limit):
    m = miner(spark, FIXTURE_A, 0.3, vocab_limit=vocab_limit)
    assert m.threshold_values == (10, 3)
    assert as_dict(m.item_counts, "item", "support") == {
        "1": 6, "2": 8, "3": 4, "10": 4, "7": 2, "8": 1, "9": 1}
    assert as_dict(m.frequent, "item", "support") == {"1": 6, "10": 4, "2": 8, "3": 4}
    assert as_dict(m.dictionary.entries, "item", "pos") == {"1": 0, "10": 1, "2": 2, "3": 3}
    pruned = sorted((r.line_no, tuple(r.items)) for r in m.pruned.collect())
    assert pruned == [(1, ("1", "2", "3", "10")), (2, ("10", "3", "2", "1")),
                      (3, ("1", "2", "3", "10")), (4, ("1", "2")), (5, ("2", "2", "10")),
                      (6, ("3", "1")), (9, ("2",)), (10, ("1", "2"))]
    assert as_dict(m.patterns, "bitmap", "n_txn") == {
        "0010": 1, "0110": 1, "1001": 1, "1010": 2, "1111": 3}
    assert as_dict(m.histogram, "n_items", "n_txn") == {1: 1, 2: 4, 4: 3}
    assert as_dict(m.feasible, "k", "n_txn") == {2: 7, 3: 3, 4: 3}
    assert m.bound == 4
    encoded = {" ".join(r["items"]): r["bitmap"] for r in m.encoded_candidates().collect()}
    assert encoded == {
        "1 2": "1010", "1 3": "1001", "1 10": "1100", "2 3": "0011", "2 10": "0110",
        "3 10": "0101", "1 10 2": "1110", "1 10 3": "1101", "1 2 3": "1011", "2 10 3": "0111",
        "1 10 2 3": "1111"}


@pytest.mark.parametrize("max_len,expected", [(1, 0), (2, 6), (3, 10), (9, 11), (-1, 0)])
def test_fixture_a_max_len_replaces_bound(spark, max_len, expected):
    assert miner(spark, FIXTURE_A, 0.3, max_len).candidates.count() == expected


def test_fixture_a_order_by_length(spark):
    from tillroll.operators.transactions import order_by_length
    ordered = order_by_length(miner(spark, FIXTURE_A, 0.3).pruned, ["line_no"])
    got = [(" ".join(r["items"]), r["length_key"]) for r in ordered.orderBy("row_order").collect()]
    assert got == [("2", "1"), ("1 2", "2"), ("1 2", "2"), ("3 1", "2"), ("2 2 10", "4"),
                   ("1 2 3 10", "5"), ("1 2 3 10", "5"), ("10 3 2 1", "5")]
    assert [r["row_order"] for r in ordered.collect()] and sorted(
        r["row_order"] for r in ordered.collect()) == list(range(1, 9))


def test_case_b_repeats(spark):
    m = miner(spark, ["5 5 5", "1 2", "1 2", "1 2"], 0.75)
    assert m.threshold_values[1] == 3
    assert as_dict(m.frequent, "item", "support") == {"1": 3, "2": 3, "5": 3}
    assert as_dict(m.patterns, "bitmap", "n_txn") == {"001": 1, "110": 3}
    assert m.bound == 2
    assert sorted(" ".join(r["items"]) for r in m.candidates.collect()) == ["1 2", "1 5", "2 5"]


def test_case_c_no_feasible_length(spark):
    m = miner(spark, ["1", "1", "2", "2"], 0.5)
    assert sorted(as_dict(m.frequent, "item", "support")) == ["1", "2"]
    assert as_dict(m.histogram, "n_items", "n_txn") == {1: 4}
    assert m.bound is None
    assert m.candidates.count() == 0


def test_case_d_nothing_frequent(spark):
    m = miner(spark, ["1 2", "3 4", "5 6"], 1.0)
    assert m.threshold_values[1] == 3
    for df in (m.frequent, m.pruned, m.patterns, m.histogram, m.feasible, m.candidates):
        assert df.count() == 0
    assert m.bound is None


def test_case_e_truncation_keeps_items(spark):
    m = miner(spark, ["1 2", "2 3", "1 3"], 0.7)
    assert m.threshold_values[1] == 2
    assert m.frequent.count() == 3
    assert m.bound == 2
    tx = basket_frame(spark, ["1 2", "2 3", "1 3"])
    ceil = support.support_threshold(tx, 0.7, rounding="ceil")
    assert support.frequent_items(support.item_counts(tx), ceil).count() == 0


@pytest.mark.parametrize("n,s,expected", [(100, 0.29, 28), (10, 0.3, 3), (16_777_217, 1.0, 16_777_216)])
def test_case_f_threshold_arithmetic(spark, n, s, expected):
    tx = spark.range(n).select(F.array().cast("array<string>").alias("items"))
    row = support.support_threshold(tx, s).first()
    assert (row["n_txn"], row["min_count"]) == (n, expected)


def test_case_f_ceil_is_exact(spark):
    tx = spark.range(100).select(F.array().cast("array<string>").alias("items"))
    assert support.support_threshold(tx, 0.29, rounding="ceil").first()["min_count"] == 29


@pytest.mark.parametrize("bad", [-0.05, float("nan"), float("inf"), None])
def test_support_rejected(spark, bad):
    tx = basket_frame(spark, ["1 2"])
    with pytest.raises(InvalidSupport):
        support.support_threshold(tx, bad)


def test_support_above_one_allowed(spark):
    assert support.support_threshold(basket_frame(spark, ["1 2"]), 1.5).first()["min_count"] == 1


def test_case_g_text_ordering(spark):
    from tillroll.operators.transactions import order_by_length
    m = miner(spark, ["1 2", "12345 67890", "3"], 0.0)
    ordered = order_by_length(m.pruned, ["line_no"]).orderBy("row_order").collect()
    assert [(" ".join(r["items"]), r["length_key"]) for r in ordered] == [
        ("3", "1"), ("12345 67890", "10"), ("1 2", "2")]


def test_case_h_override(spark):
    m = miner(spark, ["5 5 5", "1 2", "1 2", "1 2"], 0.75, max_len=3)
    assert sorted(" ".join(r["items"]) for r in m.candidates.collect()) == [
        "1 2", "1 2 5", "1 5", "2 5"]


def test_case_i_any_string(spark):
    m = miner(spark, ["a 007 7 10"], 1.0)
    pairs = sorted(" ".join(r["items"]) for r in m.candidates.where("k = 2").collect())
    assert pairs == sorted(["007 7", "007 10", "007 a", "7 10", "7 a", "10 a"])
    assert m.candidates.count() == 11


def test_case_j_tokenizing(spark, tmp_path):
    path = tmp_path / "baskets.txt"
    # Made-up export text for the test, with a tab, stray spaces and mixed line ends.
    path.write_bytes(b"1 2\r\n 3\t4 \r\r\n5")
    got = [r["items"] for r in read_basket_files(spark, str(path)).orderBy("line_no").collect()]
    assert got == [["1", "2"], ["3\t4"], [], ["5"]]


def test_candidate_guard_refuses_before_generating(spark):
    m = miner(spark, FIXTURE_A, 0.3, max_candidates=10)
    with pytest.raises(cand.CandidateLimitExceeded):
        m.candidates


def test_item_order_key_puts_integers_first(spark):
    # Made-up codes for the test, including a code with a trailing tab.
    m = miner(spark, ["PLU-5 10 7 +3 -2 007 99999999999999999999 5\t"], 0.0, max_len=2)
    firsts = {}
    for r in m.candidates.collect():
        firsts[tuple(sorted(r["items"]))] = r["items"][0]
    assert firsts[("10", "7")] == "7"
    assert firsts[("10", "PLU-5")] == "10"
    assert firsts[("+3", "-2")] == "-2"
    assert firsts[("007", "7")] == "007"
    assert firsts[("99999999999999999999", "PLU-5")] == "99999999999999999999"
    assert firsts[("5\t", "7")] == "7"
