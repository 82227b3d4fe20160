"""A table of counts that micro-batches add to, each exactly once.

Every batch is one immutable folder under its id, so a replayed batch finds its folder
and writes nothing. Reading adds the batches up; ``compact`` folds them into a
snapshot so that reads stay short. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.files import Storage
from tillroll.sources.text_sink import publish


class CountTable:
    """Counts by ``key`` in the folder ``path``; ``schema`` names the key and the bigint count."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, count: str):
        self.spark, self.path, self.schema, self.key, self.count = spark, path.rstrip("/"), schema, key, count
        self.storage = Storage(spark)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Adds one row of ``key`` for each count, unless the batch is there already."""
        target = f"{self.path}/batches/batch={int(batch_id):012d}"
        if not self.storage.exists(target):
            counts = rows.groupBy(self.key).agg(F.count(F.lit(1)).cast("bigint").alias(self.count))
            publish(counts, target, "parquet", self.storage, f"{self.path}/_staging")

    def _parts(self, folder: str) -> dict[str, str]:
        names = sorted(self.storage.list_names(f"{self.path}/{folder}"))
        return {name.rsplit("=", 1)[1]: f"{self.path}/{folder}/{name}" for name in names if "=" in name}

    def _totals(self, upto: str | None = None) -> DataFrame:
        """Totals of the newest snapshot and the batches after it."""
        batches, snapshots = self._parts("batches"), self._parts("snapshots")
        latest = max(snapshots, default="")
        parts = [snapshots[latest]] if snapshots else []
        parts += [path for name, path in batches.items() if name > latest and (upto is None or name <= upto)]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*parts).groupBy(self.key).agg(F.sum(self.count).cast("bigint").alias(self.count))

    def read(self) -> DataFrame:
        """Current totals."""
        return self._totals()

    def compact(self) -> str | None:
        """Folds the applied batches into one snapshot of totals; returns its path.

        Safe while the stream runs: a batch published meanwhile is newer than the
        snapshot and is still added on read.
        """
        upto = max(self._parts("batches"), default=None)
        if upto is None:
            return None
        target = f"{self.path}/snapshots/upto={upto}"
        if not self.storage.exists(target):
            publish(self._totals(upto), target, "parquet", self.storage, f"{self.path}/_staging")
        return target
