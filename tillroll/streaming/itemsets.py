"""Frequent itemsets kept current while basket text keeps arriving.

An itemset that is rare today may be frequent tomorrow, and the threshold moves with
every line. So the state is not the frequent sets but the baskets themselves, counted
by what they hold: every set can be counted from the first line on at any time. After
each micro-batch the itemsets are mined from that state and published as a new version
of the itemset table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import tokenize
from tillroll.operators.counting import frequent_itemsets_of_patterns
from tillroll.sources.files import Storage
from tillroll.sources.text_sink import publish
from tillroll.streaming.count_table import CountTable
from tillroll.streaming.item_counts import new_lines

ITEMSET_SCHEMA = "k int, items array<string>, support bigint"


def basket_table(spark: SparkSession, table_dir: str) -> CountTable:
    """The state: each different set of items with its number of baskets. ``compact`` it from time to time."""
    return CountTable(spark, f"{table_dir.rstrip('/')}/baskets", "items array<string>, n_txn bigint", "items", "n_txn")


def start_itemset_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, min_support: float,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``source_dir`` into the itemset table at ``table_dir``.

    A line counts once, also when it is delivered again later. A stopped stream goes on
    from its checkpoint; a batch that runs again changes nothing it had published.
    """
    baskets = basket_table(spark, table_dir)
    storage, table_dir = Storage(spark), table_dir.rstrip("/")

    def update(batch: DataFrame, batch_id: int) -> None:
        baskets.add(batch, batch_id)
        version = f"{table_dir}/itemsets/batch={int(batch_id):012d}"
        if not storage.exists(version):
            publish(frequent_itemsets_of_patterns(baskets.read(), min_support), version, "parquet", storage, f"{table_dir}/_staging")

    held = new_lines(spark, source_dir, max_files_per_trigger).select(F.array_sort(F.array_distinct(tokenize("line"))).alias("items"))
    writer = held.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_itemsets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The itemsets as of the last batch: ``(k, items, support)``."""
    folder = f"{table_dir.rstrip('/')}/itemsets"
    versions = [name for name in Storage(spark).list_names(folder) if name.startswith("batch=")]
    if not versions:
        return spark.createDataFrame([], ITEMSET_SCHEMA)
    return spark.read.schema(ITEMSET_SCHEMA).parquet(f"{folder}/{max(versions)}")
