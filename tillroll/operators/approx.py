"""Approximate summaries with stated error bounds, in one pass and bounded memory.

- ``approx_frequent_items``: Misra-Gries summaries. Each task keeps at most
  ``k`` counters over its Arrow batches (merging a batch's value counts and
  cutting back by the (k+1)-th largest count, the mergeable-summary rule), so
  its memory is bounded whatever the data. An item's estimate falls short of
  its true count by at most T_task / (k + 1); summed over tasks the error is at
  most T / (k + 1). The task summaries are then added up by an ordinary
  aggregation over at most ``k`` rows per task (each task also reports its
  number of occurrences, under a null item).
- ``approx_distinct``: a HyperLogLog sketch (``hll_sketch_agg``, one compact
  binary buffer per task, merged on the way up). With 2^16 buckets the
  relative standard error is about 0.4%.
- ``approx_quantiles``: Greenwald-Khanna (``percentile_approx``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import min_count_from_support
from tillroll.operators.support import validate_support

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("count", T.LongType()),
])


def _misra_gries(k: int):
    def summarize(batches):
        import pandas as pd
        import pyarrow as pa
        import pyarrow.compute as pc

        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            column = batch.column(0)
            if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
                column = pc.list_flatten(column)
            flat = pc.drop_null(column)
            total += len(flat)
            if len(flat) == 0:
                continue
            counted = pc.value_counts(flat)
            fresh = pd.Series(counted.field("counts").to_numpy(zero_copy_only=False).astype("int64"),
                              index=counted.field("values").to_pandas())
            counters = counters.add(fresh, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        items = [str(i) for i in counters.index] + [None]
        counts = counters.to_numpy().astype("int64").tolist() + [total]
        yield pa.RecordBatch.from_pydict(
            {"item": pa.array(items, pa.string()), "count": pa.array(counts, pa.int64())},
            schema=pa.schema([("item", pa.string()), ("count", pa.int64())]))
    return summarize


def _approx_frequent(values: DataFrame, n_txn: DataFrame, support: float,
                     relative_error: float) -> DataFrame:
    if not 0 < relative_error < 1:
        raise ValueError("relative_error must lie between 0 and 1")
    k = math.ceil(1.0 / relative_error)
    summaries = values.mapInArrow(_misra_gries(k), _SUMMARY_SCHEMA)
    added = summaries.groupBy("item").agg(F.sum("count").alias("est")).checkpoint(eager=True)
    total = added.where(F.col("item").isNull()).select(F.col("est").alias("total"))
    stats = total.crossJoin(n_txn).select(
        min_count_from_support("n_txn", support).alias("min_count"),
        (F.col("total").cast("double") * F.lit(relative_error)).alias("error"))
    counts = added.where(F.col("item").isNotNull())
    kept = counts.crossJoin(F.broadcast(stats)).where(
        F.col("est") >= F.col("min_count") - F.col("error"))
    return kept.select("item", F.col("est").cast("bigint").alias("est_support"))


def approx_frequent_items(tx: DataFrame, min_support, relative_error: float = 0.001) -> DataFrame:
    """Frequent items by occurrence count with a counting error of at most e.

    e = ``relative_error`` x T, T the total item occurrences. Every item whose
    true count reaches ``min_count`` (the truncating threshold on the number
    of transactions) is returned, no item below ``min_count - e`` is, and
    ``est_support`` is within e of the true count (it never overstates it).
    Returns ``(item, est_support)``.
    """
    support = validate_support(min_support)
    n_txn = tx.agg(F.count(F.lit(1)).cast("bigint").alias("n_txn"))
    return _approx_frequent(tx.select("items"), n_txn, support, relative_error)


def approx_frequent_items_long(items: DataFrame, txn_cols: list[str], item_col: str, min_support,
                               relative_error: float = 0.001) -> DataFrame:
    """``approx_frequent_items`` for transactions in long form (one row per item)."""
    support = validate_support(min_support)
    n_txn = items.select(*txn_cols).distinct().agg(F.count(F.lit(1)).cast("bigint").alias("n_txn"))
    return _approx_frequent(items.select(item_col), n_txn, support, relative_error)


def approx_distinct(df: DataFrame, column: str, lg_buckets: int = 16) -> DataFrame:
    """One row ``n_items``: estimated distinct non-null values of ``column``."""
    sketch = F.hll_sketch_agg(F.col(column), lg_buckets)
    return df.agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("n_items"))


def approx_quantiles(values: DataFrame, column: str, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """``(q, value)`` rows; the rank error is at most N / ``accuracy``."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    found = values.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    pairs = found.select(F.arrays_zip(qs.alias("q"), F.col("_v").alias("v")).alias("_p"))
    return pairs.select(F.explode("_p").alias("_r")).select(
        F.col("_r.q").alias("q"), F.col("_r.v").alias(column))
