"""Association rules, line keys of text files, null baskets, and restarts at awkward moments."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import candidates, rules, support
from tillroll.operators.dictionary import build_dictionary
from tillroll.plans.miner import BasketMiner
from tillroll.sources.baskets import read_basket_files


def test_rules_of_a_hand_worked_case(spark):
    itemsets = spark.createDataFrame([(1, ["a"], 4), (1, ["b"], 5), (2, ["a", "b"], 2), (1, ["c"], 0), (2, ["a", "c"], 0)], "k int, items array<string>, support bigint")
    found = {(*r.antecedent, *r.consequent): r for r in rules.association_rules(itemsets, spark.createDataFrame([(10,)], "n_txn bigint")).collect()}
    assert set(found) == {("a", "b"), ("b", "a")}
    assert (found["a", "b"].support, found["a", "b"].confidence, found["a", "b"].lift) == (2, 0.5, 1.0)
    assert (found["b", "a"].confidence, found["b", "a"].lift) == (pytest.approx(0.4), pytest.approx(1.0))


def test_line_numbers_do_not_depend_on_how_files_are_split(spark, tmp_path):
    lines = [f"{n} x{n}" if n % 7 else "" for n in range(1, 3001)]
    (tmp_path / "one.txt").write_text("\n".join(lines) + "\n")
    (tmp_path / "two.txt").write_bytes(b"a b\r\nc\rd\n\ne")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "2k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = {(r.file_name.rsplit("/", 1)[1], r.line_no): r["items"] for r in read_basket_files(spark, str(tmp_path)).collect()}
            assert found == {**{("one.txt", n): line.split() for n, line in enumerate(lines, 1)},
                             **{("two.txt", n): x for n, x in enumerate([["a", "b"], ["c"], ["d"], [], ["e"]], 1)}}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_pairs_that_never_occur_are_frequent_at_min_count_0(spark):
    tx = spark.createDataFrame([(1, ["a", "b"]), (2, ["c"])], "txn int, items array<string>")
    miner = BasketMiner(tx, ["txn"], 0.1)
    assert {tuple(r["items"]): r.support for r in miner.frequent_pairs().collect()} == {("a", "b"): 1, ("a", "c"): 0, ("b", "c"): 0}


def test_large_levels_are_made_by_many_tasks(spark):
    frequent = spark.createDataFrame([(f"i{k:03d}", 1) for k in range(90)], "item string, support bigint")
    found = candidates.generate_candidates(build_dictionary(frequent), 3)
    sizes = [r["count"] for r in found.where("k = 3").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 117_480 and len(sizes) >= 5 and max(sizes) < 0.5 * sum(sizes)
