"""Item counts of incoming receipt changes per event-time day, closed by a watermark.

Changes are deduplicated by ``change_id`` within the watermark, upserts are
split into their items, and items are counted per UTC day of ``event_time``
(one-day tumbling windows). In append mode a day is emitted once, when the
watermark (the latest event time seen minus the allowed lateness) passes its
end; changes whose event time is already behind the watermark when they
arrive are dropped. State is bounded: closed days and old change ids are
evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import utc_date
from tillroll.operators.changes import DELETE
from tillroll.sources.schemas import RECEIPT_CHANGES

DEFAULT_LATENESS = "1 day"
RESULT_SCHEMA = "day date, item string, n_items bigint"


def daily_item_counts(changes: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming ``(day, item, n_items)`` from a streaming changes DataFrame."""
    watermarked = changes.withWatermark("event_time", lateness)
    unique = watermarked.dropDuplicatesWithinWatermark(["change_id"])
    upserts = unique.where(F.col("op") != DELETE)
    items = upserts.select("event_time", F.explode("items").alias("item")).where(
        F.col("item").isNotNull())
    counted = items.groupBy(F.window("event_time", "1 day").alias("day"), "item").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_items"))
    return counted.select(utc_date(F.col("day.start")).alias("day"), "item", "n_items")


def start_daily_counts_stream(spark: SparkSession, source_dir: str, sink_dir: str,
                              checkpoint_dir: str, lateness: str = DEFAULT_LATENESS,
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run ``daily_item_counts`` over change files into a Parquet sink (append mode)."""
    reader = spark.readStream.schema(RECEIPT_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = daily_item_counts(reader.parquet(source_dir), lateness)
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Closed days written so far by the sink."""
    return spark.read.schema(RESULT_SCHEMA).parquet(sink_dir)
