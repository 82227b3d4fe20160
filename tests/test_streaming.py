"""Streaming jobs fed with small batches built by the tests, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tests.conftest import rows
from tillroll.operators.changes import CurrentBasketTable, merge_changes
from tillroll.session import new_work_dir
from tillroll.sources.schemas import BASKET_TEXT, RECEIPT_CHANGES
from tillroll.streaming.daily_counts import read_daily_counts, start_daily_counts_stream
from tillroll.streaming.item_counts import (
    compact_item_counts,
    read_item_counts,
    start_item_count_stream,
)
from tillroll.streaming.itemsets import basket_table, read_itemsets, start_itemset_stream
from tillroll.streaming.receipt_merge import read_current_baskets, start_receipt_merge_stream


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_item_counts_survive_restart_and_redelivery(spark):
    work = new_work_dir(spark, "test_stream_counts")
    landing, table, ckpt = f"{work}/in", f"{work}/table", f"{work}/ckpt"
    # Made-up export lines for the test (one holds a tab, one is blank).
    waves = [
        [("f", 1, "a b a"), ("f", 2, ""), ("f", 3, "c\tx  b")],
        [("f", 4, "a"), ("f", 1, "a b a")],          # line 1 delivered again
        [("g", 1, "a b"), ("f", 4, "a"), ("f", 5, "   ")],
    ]
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, BASKET_TEXT).write.mode("append").parquet(landing)
        _finish(start_item_count_stream(spark, landing, table, ckpt))
        if i == 1:
            compact_item_counts(spark, table)
    # Starting again with nothing new changes nothing.
    _finish(start_item_count_stream(spark, landing, table, ckpt))
    got = {r["item"]: r["support"] for r in read_item_counts(spark, table).collect()}
    assert got == {"a": 4, "b": 3, "c\tx": 1}


def _change(cid, rid, op, version, items, event_day, arrived_day):
    base = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    return (cid, rid, op, version, 7, items, base + dt.timedelta(days=event_day),
            base + dt.timedelta(days=arrived_day))


def test_receipt_merge_late_versions(spark):
    work = new_work_dir(spark, "test_stream_merge")
    landing, table, ckpt = f"{work}/in", f"{work}/table", f"{work}/ckpt"
    waves = [
        [_change(1, 10, "upsert", 1, ["a"], 0, 0), _change(2, 11, "upsert", 1, ["b", None], 0, 0)],
        [_change(4, 10, "upsert", 3, ["c"], 2, 2), _change(5, 11, "delete", 2, None, 2, 2)],
        [_change(3, 10, "upsert", 2, ["old"], 1, 5), _change(4, 10, "upsert", 3, ["c"], 2, 2),
         _change(6, 12, "upsert", 1, [], 5, 5), _change(7, 11, "upsert", 1, ["b"], 0, 6)],
    ]
    everything = []
    for wave in waves:
        everything += wave
        spark.createDataFrame(wave, RECEIPT_CHANGES).write.mode("append").parquet(landing)
        _finish(start_receipt_merge_stream(spark, landing, table, ckpt))
    got = rows(read_current_baskets(spark, table).collect())
    expected = rows(merge_changes(spark.createDataFrame(everything, RECEIPT_CHANGES)).collect())
    assert got == expected
    assert {(r[0], r[4]) for r in got} == {(10, ("c",)), (12, ())}


def test_current_basket_table_is_idempotent_and_compacts(spark):
    table = CurrentBasketTable(spark, new_work_dir(spark, "test_table"))
    batch = spark.createDataFrame([_change(1, 1, "upsert", 1, ["a"], 0, 0)], RECEIPT_CHANGES)
    assert table.apply(batch, 0) is True
    assert table.apply(batch, 0) is False
    table.apply(spark.createDataFrame([_change(2, 1, "upsert", 2, ["b"], 1, 1)], RECEIPT_CHANGES), 1)
    before = rows(table.read().collect())
    table.compact()
    table.apply(spark.createDataFrame([_change(3, 2, "upsert", 1, ["z"], 1, 1)], RECEIPT_CHANGES), 2)
    after = rows(table.read().collect())
    assert [r[4] for r in before] == [("b",)]
    assert sorted(r[4] for r in after) == [("b",), ("z",)]


def test_daily_counts_close_days_and_drop_late_changes(spark):
    work = new_work_dir(spark, "test_stream_daily")
    landing, sink, ckpt = f"{work}/in", f"{work}/sink", f"{work}/ckpt"
    waves = [
        [_change(1, 1, "upsert", 1, ["a", "b"], 0, 0), _change(1, 1, "upsert", 1, ["a", "b"], 0, 0)],
        [_change(2, 2, "upsert", 1, ["a"], 3, 3), _change(3, 3, "delete", 2, None, 3, 3)],
        [_change(4, 4, "upsert", 1, ["late"], 0, 4), _change(5, 5, "upsert", 1, ["a"], 6, 6)],
    ]
    for wave in waves:
        spark.createDataFrame(wave, RECEIPT_CHANGES).write.mode("append").parquet(landing)
        _finish(start_daily_counts_stream(spark, landing, sink, ckpt))
    got = sorted((str(r["day"]), r["item"], r["n_items"]) for r in read_daily_counts(spark, sink).collect())
    # Day 0 closes once the watermark passes it; the late change for day 0 is dropped,
    # the copy of change 1 counts once, and day 6 is still open.
    assert ("2026-03-01", "a", 1) in got and ("2026-03-01", "b", 1) in got
    assert ("2026-03-04", "a", 1) in got
    assert all(item != "late" for _, item, _ in got)
    assert all(day != "2026-03-07" for day, _, _ in got)


def test_itemsets_are_current_after_late_and_repeated_lines(spark):
    work = new_work_dir(spark, "itemset_stream")
    lines = [("a", k, text) for k, text in enumerate(["1 2", "1", "", "1 3 3", "2 3", "3 2", "2 3 1", " 3  2 ", "9"])]
    waves = [lines[:4], lines[2:7], lines[4:]]
    seen = {}
    for n, wave in enumerate(waves):
        spark.createDataFrame(wave, BASKET_TEXT).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        _finish(start_itemset_stream(spark, f"{work}/landing", f"{work}/table", f"{work}/checkpoint", 0.4))
        seen |= {k: set(text.split()) for _, k, text in wave}
        least = math.floor(len(seen) * 0.4)
        counts = Counter(c for s in seen.values() for k in range(1, 4) for c in combinations(sorted(s), k))
        found = {tuple(r["items"]): r["support"] for r in read_itemsets(spark, f"{work}/table").collect()}
        assert found == {c: m for c, m in counts.items() if m >= least}
        if n == 0:
            basket_table(spark, f"{work}/table").compact()
