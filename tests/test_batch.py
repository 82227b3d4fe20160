"""The batch of requested runs: validation, per-run figures, isolation of failures."""

from __future__ import annotations

import math

from tillroll.operators import candidates as cand
from tillroll.operators import support
from tillroll.plans import batch
from tillroll.plans.miner import BasketMiner
from tillroll.session import new_work_dir
from tillroll.sources import baskets as bk
from tillroll.sources.schemas import BASKET_TEXT
from tillroll.sources.tables import read_table


def test_batch_figures_match_independent_miners(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    out = new_work_dir(spark, "test_batch")
    got = {r["run_id"]: r for r in batch.run_requests(spark, root, out).collect()}
    requests = read_table(spark, root, "mining_runs").collect()
    assert set(got) == {r["run_id"] for r in requests}
    for req in requests:
        row = got[req["run_id"]]
        s = req["min_support"]
        valid = (req["source"] in ("basket_text", "receipts") and s is not None
                 and not math.isnan(s) and not math.isinf(s) and s >= 0 and req["max_len"] is not None)
        if not valid:
            assert row["status"] == "rejected" and row["n_txn"] is None
            continue
        assert row["status"] == "done"
        if req["source"] == "basket_text":
            tx, keys = bk.basket_text_transactions(read_table(spark, root, "basket_text")), bk.BASKET_TEXT_KEYS
        else:
            tx, keys = bk.receipt_baskets(read_table(spark, root, "receipt_lines")), bk.RECEIPT_KEYS
        m = BasketMiner(tx, keys, s, req["max_len"])
        assert (row["n_txn"], row["min_count"]) == m.threshold_values
        assert row["n_frequent"] == m.m
        assert row["max_k"] == m.bound
        assert row["n_candidates"] == cand.candidate_total(m.m, m.top)


def test_failed_runs_report_all_figures_and_huge_totals_are_null(spark):
    root = new_work_dir(spark, "test_batch_tables")
    many = " ".join(f"i{k}" for k in range(66))
    spark.createDataFrame([("f", k, many) for k in range(3)] + [("f", 9, "a\tb a\tb c"), ("f", 10, "a\tb c")], BASKET_TEXT).write.parquet(f"{root}/basket_text.parquet")
    runs = [(1, "basket_text", 0.6, 0), (2, "basket_text", 0.4, 2), (3, "basket_text", 0.9, 0), (4, "other", 0.5, 0)]
    spark.createDataFrame(runs, "run_id int, source string, min_support double, max_len int").write.parquet(f"{root}/mining_runs.parquet")
    got = {r["run_id"]: tuple(r)[1:] for r in batch.run_requests(spark, root, new_work_dir(spark, "test_batch_out")).collect()}
    assert got == {
        1: ("failed", 5, 3, 67, 66, None),  # i0 ... i65 and the item with a tab: 2 ** 67 candidates
        2: ("failed", 5, 2, 68, 66, math.comb(68, 2)),
        3: ("done", 5, 4, 0, None, 0),
        4: ("rejected", None, None, None, None, None),
    }


def test_items_of_a_source_are_counted_once_for_all_its_runs(spark, tmp_path, monkeypatch):
    runs = [(1, "basket_text", 0.5, 0), (2, "basket_text", 0.2, 0), (3, "receipts", 0.5, 0), (4, "receipts", 0.1, 2)]
    tables = {
        "mining_runs": (runs, "run_id int, source string, min_support double, max_len int"),
        "basket_text": ([("f", k, "a b" if k % 2 else "b c") for k in range(10)], "file_name string, line_no int, line string"),
        "receipt_lines": ([(k, n, x) for k in range(10) for n, x in enumerate("xyz"[: k % 3 + 1])], "receipt_id long, line_no int, item_code string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    passes = []
    for name in ("item_counts_with_total", "long_counts_with_total"):
        count = getattr(support, name)
        monkeypatch.setattr(support, name, lambda *args, name=name, count=count: passes.append(name) or count(*args))
    found = batch.run_requests(spark, str(tmp_path), new_work_dir(spark, "test_counted_once")).collect()
    assert {r["run_id"]: (r["status"], r["n_txn"], r["min_count"], r["n_frequent"]) for r in found} == {
        1: ("done", 10, 5, 3), 2: ("done", 10, 2, 3), 3: ("done", 10, 5, 2), 4: ("done", 10, 1, 3)}
    assert sorted(passes) == ["item_counts_with_total", "long_counts_with_total"]
