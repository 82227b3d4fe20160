"""Receipt baskets, change overlay, validation and the approximate summaries."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tillroll.operators import approx, changes, validation
from tillroll.plans import receipts
from tillroll.sources.baskets import receipt_baskets
from tillroll.sources.schemas import RECEIPT_LINES


def test_receipt_baskets_small(spark):
    import datetime as dt
    t = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([
        (1, 2, "b", 1, 10, t), (1, 1, "a", 1, 10, t), (1, 1, "a", 1, 10, t),
        (1, 3, None, 1, 10, t), (1, 4, "a", 1, 10, t), (2, 1, None, 1, 1, t),
        (3, 1, "x ", -1, None, t)], RECEIPT_LINES)
    got = {r["receipt_id"]: r["items"] for r in receipt_baskets(lines).collect()}
    assert got == {1: ["a", "b", "a"], 2: [], 3: ["x "]}


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def true_counts(spark, root):
    tx = receipts.baskets_of(spark, root)
    counts = Counter()
    n = 0
    for r in tx.collect():
        n += 1
        counts.update(r["items"])
    return counts, n


def test_approx_frequent_items_bounds(spark, sf):
    counts, n = true_counts(spark, sf)
    total = sum(counts.values())
    min_count = int(np.floor(float(np.float32(n)) * receipts.MIN_SUPPORT))
    e = receipts.APPROX_RELATIVE_ERROR * total
    got = {r["item"]: r["est_support"] for r in receipts.approx_frequent_items(spark, sf).collect()}
    for item, c in counts.items():
        if c >= min_count:
            assert item in got
        if c < min_count - e:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= e


def test_misra_gries_error_with_few_counters(spark):
    rng = np.random.default_rng(3)
    baskets = [[str(x) for x in rng.zipf(1.5, size=rng.integers(0, 12)) % 500] for _ in range(3000)]
    tx = spark.createDataFrame([(b,) for b in baskets], "items array<string>").repartition(5)
    exact = Counter(x for b in baskets for x in b)
    total = sum(exact.values())
    got = {r["item"]: r["est_support"] for r in approx.approx_frequent_items(tx, 0.02, 0.01).collect()}
    for item, est in got.items():
        assert exact[item] - 0.01 * total <= est <= exact[item]
    min_count = int(np.floor(float(np.float32(len(baskets))) * 0.02))
    assert all(item in got for item, c in exact.items() if c >= min_count)


def test_approx_distinct_within_two_percent(spark, sf):
    lines = spark.read.parquet(f"{sf}/receipt_lines.parquet")
    exact = lines.where(F.col("item_code").isNotNull()).select("item_code").distinct().count()
    est = receipts.approx_distinct_items(spark, sf).first()["n_items"]
    assert abs(est - exact) <= 0.02 * exact


def test_quantile_rank_error(spark, sf):
    sizes = sorted(len(r["items"]) for r in receipts.baskets_of(spark, sf).collect())
    n = len(sizes)
    for r in receipts.approx_basket_length_quantiles(spark, sf).collect():
        q, v = r["q"], r["n_items"]
        shorter = sum(1 for s in sizes if s < v)
        at_most = sum(1 for s in sizes if s <= v)
        assert shorter <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_overlay_replaces_deletes_and_adds(spark):
    baskets = spark.createDataFrame([(1, ["a"]), (2, ["b"]), (3, ["c"])], "receipt_id long, items array<string>")
    feed = spark.createDataFrame(
        [(1, "upsert", 2, 9, 1, None, None, ["z", None]), (2, "delete", 1, 8, 1, None, None, None),
         (4, "upsert", 1, 7, 1, None, None, None)],
        "receipt_id long, op string, version int, change_id long, shop_id int, "
        "event_time timestamp, arrived timestamp, items array<string>")
    current = changes.overlay_baskets(baskets, changes.winning_changes(feed))
    assert rows(current.collect()) == [(1, ("z",)), (3, ("c",)), (4, ())]


def test_basket_text_profile_flags(spark):
    # Made-up export lines for the test: a tab, a CR, a repeat, an accent, a copy.
    raw = spark.createDataFrame(
        [("f", 1, "a\tb c"), ("f", 2, "x x\r"), ("f", 3, "café"), ("f", 3, "café"), ("f", 4, "  ")],
        "file_name string, line_no long, line string")
    got = {r["line_no"]: r for r in validation.basket_text_profile(raw).collect()}
    assert got[1]["has_tab"] and got[1]["quarantined"] and got[1]["n_items"] == 2
    assert got[2]["has_cr"] and got[2]["has_repeat"] is False and got[2]["quarantined"]
    assert got[3]["copies"] == 2 and got[3]["has_non_ascii"] and not got[3]["quarantined"]
    assert got[4]["is_blank"] and got[4]["n_items"] == 0
    assert sorted(r["line_no"] for r in validation.basket_text_quarantine(raw).collect()) == [1, 2]


def test_months_do_not_depend_on_session_time_zone(spark, sf):
    from tests.conftest import duck
    expected = rows(duck(sf).execute(receipts.FREQUENT_ITEMS_BY_MONTH_SQL).fetchall())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        got = rows(receipts.frequent_items_by_month(spark, sf).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected


def test_long_form_counts_equal_basket_counts_with_a_hot_receipt(spark):
    import datetime as dt

    from tillroll.operators import support
    from tillroll.sources.baskets import receipt_line_items
    t = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rng = np.random.default_rng(7)
    rows_ = []
    for line in range(1, 1501):  # one receipt with a third of all lines
        rows_.append((1, line, str(rng.integers(0, 8)), 1, 1, t))
    for rid in range(2, 602):
        for line in range(1, int(rng.integers(1, 6)) + 1):
            code = None if rng.random() < 0.05 else str(rng.integers(0, 8))
            rows_.append((rid, line, code, 1, 1, t))
    rows_ += rows_[:40]  # re-delivered copies
    lines = spark.createDataFrame(rows_, RECEIPT_LINES).repartition(6)
    by_baskets = support.frequent_items_of(receipt_baskets(lines), 0.3)
    by_lines = support.frequent_items_of_long(receipt_line_items(lines), ["receipt_id"], "item_code", 0.3)
    assert rows(by_lines.collect()) == rows(by_baskets.collect())
    plan = by_lines._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "collect_set" not in plan
