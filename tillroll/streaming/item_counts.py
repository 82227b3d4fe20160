"""Streaming item occurrence counts over arriving basket text.

New basket_text rows land as Parquet files in a source folder. The stream
drops re-deliveries of a line (same ``file_name`` and ``line_no``) with
exact, checkpointed deduplication state, splits the lines into items and,
per micro-batch, appends that batch's item counts to a count table as one
immutable folder per batch id. A replayed batch finds its folder already
published and writes nothing, so stopping and restarting from the checkpoint
neither loses nor double counts rows. Reading the table sums the batches;
``compact_item_counts`` folds them into a snapshot so reads stay short.

State holds every line key seen, partitioned by key across the cluster; on
a cluster use the RocksDB state store so it lives off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import tokenize
from tillroll.sources.schemas import BASKET_TEXT
from tillroll.streaming.count_table import CountTable

COUNT_SCHEMA = "item string, support bigint"


def _table(spark: SparkSession, table_dir: str) -> CountTable:
    return CountTable(spark, table_dir, COUNT_SCHEMA, "item", "support")


def new_lines(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of basket_text rows landing in a folder, each line once however often it is delivered."""
    reader = spark.readStream.schema(BASKET_TEXT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).dropDuplicates(["file_name", "line_no"])


def start_item_count_stream(spark: SparkSession, source_dir: str, table_dir: str,
                            checkpoint_dir: str, available_now: bool = True,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from ``source_dir`` into the count table at ``table_dir``."""
    items = new_lines(spark, source_dir, max_files_per_trigger).select(F.explode(tokenize("line")).alias("item"))
    writer = items.writeStream.foreachBatch(_table(spark, table_dir).add).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_item_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current totals of the count table: ``(item, support)``."""
    return _table(spark, table_dir).read()


def compact_item_counts(spark: SparkSession, table_dir: str) -> str | None:
    """Fold the applied batches into one snapshot of totals; returns its path."""
    return _table(spark, table_dir).compact()
