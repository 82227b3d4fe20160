"""Streaming merge of the receipt change feed into a current-basket table.

Changes land as Parquet files in arrival order. Each micro-batch is merged
into a ``CurrentBasketTable`` under its batch id: the batch's winning change
per receipt is published as one immutable folder, and reads resolve the
winner over all batches by (version, change_id). Because that resolution is
order-independent and idempotent, a late change with a higher version still
wins, an older change arriving after a newer one never overwrites it, and a
batch replayed after a restart from the checkpoint is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.changes import CurrentBasketTable
from tillroll.sources.schemas import RECEIPT_CHANGES


def start_receipt_merge_stream(spark: SparkSession, source_dir: str, table_dir: str,
                               checkpoint_dir: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start merging the change files in ``source_dir`` into ``table_dir``."""
    reader = spark.readStream.schema(RECEIPT_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(source_dir)
    table = CurrentBasketTable(spark, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch, batch_id)

    writer = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_baskets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Live rows of the table: ``(receipt_id, version, shop_id, event_time, items)``."""
    return CurrentBasketTable(spark, table_dir).read()
