"""Batch entry point: run every requested mining run of the ``mining_runs`` table.

All requests are validated first, in one Spark pass over the request table.
A request is rejected when its source is not ``basket_text`` or
``receipts``, its support is missing, NaN, infinite or negative, or its
maximum length is missing. Each accepted run writes the full mining results
under ``<output>/run_id=<id>``; a run that fails is logged, reported as
``failed`` with the figures it got to, and does not stop the others. The transactions of each source (and, for
receipts, the de-duplicated lines the counting reads) are checkpointed and their
items counted once, shared by all runs that read them.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import candidates as cand
from tillroll.plans.mining_job import MiningJob, count_items
from tillroll.session import new_work_dir, shared_dir
from tillroll.sources import baskets as bk
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)

SOURCES = ("basket_text", "receipts")
DONE, REJECTED, FAILED = "done", "rejected", "failed"

SUMMARY_SCHEMA = T.StructType([
    T.StructField("run_id", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_txn", T.LongType()),
    T.StructField("min_count", T.LongType()),
    T.StructField("n_frequent", T.LongType()),
    T.StructField("max_k", T.IntegerType()),
    T.StructField("n_candidates", T.LongType()),
])


def validate_requests(runs: DataFrame) -> DataFrame:
    """Add ``valid``: whether each request can be run."""
    support = F.col("min_support")
    ok = (F.col("source").isin(*SOURCES) & support.isNotNull() & ~F.isnan(support)
          & (support != F.lit(math.inf)) & (support >= 0) & F.col("max_len").isNotNull())
    return runs.withColumn("valid", F.coalesce(ok, F.lit(False)))


def _transactions(spark: SparkSession, root: str, source: str):
    """``(baskets, keys, long form or None)`` of one source."""
    if source == "basket_text":
        tx = bk.basket_text_transactions(read_table(spark, root, "basket_text"))
        return tx, bk.BASKET_TEXT_KEYS, None
    lines = read_table(spark, root, "receipt_lines")
    long_items = bk.receipt_line_items(lines).withColumnRenamed("item_code", "item")
    return bk.receipt_baskets(lines), bk.RECEIPT_KEYS, long_items


def run_requests(spark: SparkSession, root: str, output_root: str) -> DataFrame:
    """Validate and run every request; one summary row per request."""
    shared_dir(spark)
    checked = validate_requests(read_table(spark, root, "mining_runs")).select(
        "run_id", "source", "min_support", "max_len", "valid").collect()
    wanted = {r["source"] for r in checked if r["valid"]}
    inputs = {}
    for source in sorted(wanted):
        tx, keys, long_items = _transactions(spark, root, source)
        if long_items is not None:
            long_items = long_items.checkpoint(eager=True)
        tx = tx.checkpoint(eager=True)
        inputs[source] = (tx, keys, long_items, count_items(tx, keys, long_items))

    summaries = []
    for request in checked:
        run_id = request["run_id"]
        if not request["valid"]:
            summaries.append((run_id, REJECTED, None, None, None, None, None))
            continue
        tx, keys, long_items, counted = inputs[request["source"]]
        out = f"{output_root.rstrip('/')}/run_id={run_id}"
        job = MiningJob(tx, keys, out, request["min_support"], request["max_len"],
                        long_items=long_items, counted=counted)
        status = DONE
        try:
            job.run()
        except Exception:
            log.exception("mining run %s failed", run_id)
            status = FAILED
            _try_figures(job, run_id)
        summaries.append((run_id, status, *_figures(job)))
    return spark.createDataFrame(summaries, SUMMARY_SCHEMA)


def _try_figures(job: MiningJob, run_id: int) -> None:
    """Completes the figures of a failed run, whose items may only have been impossible to write."""
    try:
        job.save_figures()
    except Exception:
        log.exception("figures of mining run %s are incomplete", run_id)


def _figures(job: MiningJob) -> tuple:
    """``(n_txn, min_count, n_frequent, max_k, n_candidates)``, null where the run did not get that far.

    A number of candidates beyond 64 bits is null too.
    """
    if not job.has_state("threshold"):
        return (None,) * 5
    threshold = job.read_state("threshold").first()
    n_txn, min_count = int(threshold["n_txn"]), int(threshold["min_count"])
    if not job.has_state("frequent"):
        return n_txn, min_count, None, None, None
    m = job.read_state("frequent").count()
    if not job.has_state("feasible"):
        return n_txn, min_count, m, None, None
    max_k = job.read_state("feasible").agg(F.max("k")).first()[0]
    total = cand.candidate_total(m, cand.effective_max_len(max_k, job.max_len))
    return n_txn, min_count, m, max_k, total if total < 1 << 63 else None


def mining_runs_batch(spark: SparkSession, root: str) -> DataFrame:
    """Run the requests of ``mining_runs`` into a fresh output folder."""
    return run_requests(spark, root, new_work_dir(spark, "mining_runs_batch"))


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results over the same tables

MINING_RUNS_BATCH_SQL = """WITH RECURSIVE
bt AS (
    SELECT 'basket_text' AS source, file_name || chr(31) || line_no::VARCHAR AS tid,
           list_filter(string_split(any_value(line), ' '), lambda x: x <> '') AS items
    FROM basket_text GROUP BY file_name, line_no),
rb AS (
    SELECT 'receipts' AS source, receipt_id::VARCHAR AS tid,
           coalesce(list(item_code ORDER BY line_no, item_code) FILTER (WHERE item_code IS NOT NULL),
                    []::VARCHAR[]) AS items
    FROM (SELECT DISTINCT receipt_id, line_no, item_code FROM receipt_lines)
    GROUP BY receipt_id),
tx AS (SELECT * FROM bt UNION ALL SELECT * FROM rb),
runs AS (
    SELECT run_id, source, min_support, max_len,
           coalesce(source IN ('basket_text', 'receipts') AND min_support IS NOT NULL
                    AND NOT isnan(min_support) AND NOT isinf(min_support) AND min_support >= 0
                    AND max_len IS NOT NULL, false) AS valid
    FROM mining_runs),
n AS (SELECT source, count(*)::BIGINT AS n_txn FROM tx GROUP BY source),
th AS (
    SELECT r.run_id, r.source, r.max_len, n.n_txn,
           floor(n.n_txn::REAL::DOUBLE * r.min_support)::BIGINT AS min_count
    FROM runs r JOIN n ON n.source = r.source WHERE r.valid),
occ AS (SELECT source, item, count(*) AS c
        FROM (SELECT source, unnest(items) AS item FROM tx) GROUP BY source, item),
f1 AS (SELECT t.run_id, o.item FROM th t JOIN occ o ON o.source = t.source AND o.c >= t.min_count),
m AS (SELECT t.run_id, count(f1.item)::BIGINT AS m FROM th t LEFT JOIN f1 ON f1.run_id = t.run_id
      GROUP BY t.run_id),
ti AS (SELECT source, tid, unnest(list_distinct(items)) AS item FROM tx),
cnt AS (
    SELECT f1.run_id, ti.tid, count(*) AS n
    FROM f1 JOIN th ON th.run_id = f1.run_id
         JOIN ti ON ti.source = th.source AND ti.item = f1.item
    GROUP BY f1.run_id, ti.tid),
hist AS (SELECT run_id, n, count(*) AS c FROM cnt GROUP BY run_id, n),
feas AS (
    SELECT run_id, k, sum(c) AS c
    FROM (SELECT run_id, c, unnest(generate_series(2, n)) AS k FROM hist WHERE n >= 2)
    GROUP BY run_id, k),
maxk AS (
    SELECT t.run_id, max(f.k) FILTER (WHERE f.c >= t.min_count)::INT AS max_k
    FROM th t LEFT JOIN feas f ON f.run_id = t.run_id GROUP BY t.run_id),
tops AS (
    SELECT t.run_id, m.m, x.max_k,
           least(CASE WHEN t.max_len = 0 THEN x.max_k ELSE t.max_len END, m.m) AS top
    FROM th t JOIN m ON m.run_id = t.run_id JOIN maxk x ON x.run_id = t.run_id),
binom(run_id, k, v) AS (
    SELECT run_id, 0, 1::HUGEINT FROM tops
    UNION ALL
    SELECT b.run_id, b.k + 1, b.v * (t.m - b.k) // (b.k + 1)
    FROM binom b JOIN tops t ON t.run_id = b.run_id WHERE b.k + 1 <= t.top),
totals AS (
    SELECT t.run_id, coalesce(sum(b.v) FILTER (WHERE b.k >= 2), 0)::BIGINT AS n_candidates
    FROM tops t LEFT JOIN binom b ON b.run_id = t.run_id GROUP BY t.run_id)
SELECT r.run_id,
       CASE WHEN r.valid THEN 'done' ELSE 'rejected' END AS status,
       t.n_txn, t.min_count, tp.m AS n_frequent, tp.max_k, c.n_candidates
FROM runs r
LEFT JOIN th t ON t.run_id = r.run_id
LEFT JOIN tops tp ON tp.run_id = r.run_id
LEFT JOIN totals c ON c.run_id = r.run_id"""
