"""Applying a receipt change feed: upserts and deletes keyed by receipt.

The winning change of a receipt has the highest ``version``, ties broken by
the highest ``change_id``. Picking it is an associative, commutative and
idempotent reduction (``max_by``), so arrival order does not matter, a late
change with a higher version still wins, a repeated change changes nothing,
and Spark can reduce partially before the shuffle: a receipt with a huge
number of changes costs one partial row per task.

``CurrentBasketTable`` stores the winners of each applied batch, tombstones
included, as an immutable Parquet folder per batch (merge on read). Applying
a batch again with the same id is a no-op, so a replayed streaming batch is
harmless. ``compact`` folds the batches into one snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.files import Storage
from tillroll.sources.text_sink import publish

DELETE = "delete"
_FIELDS = ("op", "version", "change_id", "shop_id", "event_time", "items")


def winning_changes(changes: DataFrame) -> DataFrame:
    """One row per receipt: its winning change, deletes included.

    Columns ``receipt_id, op, version, change_id, shop_id, event_time, items``.
    """
    record = F.struct(*[F.col(c) for c in _FIELDS])
    order = F.struct(F.col("version"), F.col("change_id"))
    won = changes.groupBy("receipt_id").agg(F.max_by(record, order).alias("_won"))
    return won.select("receipt_id", *[F.col("_won")[c].alias(c) for c in _FIELDS])


def clean_items(items) -> F.Column:
    """Items with null elements removed; a null list becomes empty."""
    col = F.col(items) if isinstance(items, str) else items
    return F.coalesce(F.filter(col, lambda x: x.isNotNull()), F.array().cast("array<string>"))


def live_baskets(winners: DataFrame) -> DataFrame:
    """Receipts whose winning change is not a delete, in the current-basket form."""
    live = winners.where(F.col("op").isNull() | (F.col("op") != DELETE))
    return live.select("receipt_id", "version", "shop_id", "event_time",
                       clean_items("items").alias("items"))


def merge_changes(changes: DataFrame) -> DataFrame:
    """Current basket of every receipt the feed touches (deleted ones absent)."""
    return live_baskets(winning_changes(changes))


def overlay_baskets(baskets: DataFrame, winners: DataFrame) -> DataFrame:
    """Till baskets overlaid with the change feed's winners.

    A receipt with a winning upsert takes its items; a winning delete removes
    it; receipts only known to the feed are added; the rest keep their basket.
    Returns ``(receipt_id, items)``.
    """
    w = winners.select("receipt_id", F.col("op").alias("_op"), F.lit(True).alias("_changed"),
                       clean_items("items").alias("_items"))
    joined = baskets.select("receipt_id", "items").join(w, "receipt_id", "full_outer")
    kept = joined.where(F.col("_op").isNull() | (F.col("_op") != DELETE))
    items = F.when(F.col("_changed"), F.col("_items")).otherwise(F.col("items"))
    return kept.select("receipt_id", items.alias("items"))


def overlay_line_items(line_items: DataFrame, winners: DataFrame) -> DataFrame:
    """``overlay_baskets`` in long form: ``(receipt_id, line_no, item_code)`` rows.

    Lines of receipts the feed touches are dropped (an anti-join on the
    receipt); each winning upsert adds one row per item, or a single row with
    a null item when its basket is empty, so it still counts as a basket.
    """
    kept = line_items.join(winners.select("receipt_id"), "receipt_id", "left_anti")
    upserts = winners.where(F.col("op").isNull() | (F.col("op") != DELETE))
    added = upserts.select("receipt_id", F.posexplode_outer(clean_items("items")).alias(
        "line_no", "item_code"))
    return kept.select("receipt_id", "line_no", "item_code").unionByName(
        added.select("receipt_id", F.col("line_no").cast("int"), "item_code"))


class CurrentBasketTable:
    """A current-basket table keyed by ``receipt_id``, stored as per-batch winners."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.storage = Storage(spark)

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batches/batch={int(batch_id):012d}"

    def apply(self, changes: DataFrame, batch_id: int) -> bool:
        """Merge a batch of changes; returns False if that batch was already applied."""
        target = self._batch_path(batch_id)
        if self.storage.exists(target):
            return False
        publish(winning_changes(changes), target, "parquet", self.storage,
                f"{self.path}/_staging")
        return True

    def _parts(self) -> list[str]:
        names = []
        for folder in ("snapshots", "batches"):
            names += [f"{self.path}/{folder}/{n}" for n in self.storage.list_names(
                f"{self.path}/{folder}") if "=" in n]
        return names

    def winners(self) -> DataFrame:
        """Winning change per receipt over everything applied, tombstones included."""
        latest = self._latest_snapshot()
        parts = [p for p in self._parts() if "/batches/" in p and
                 (latest is None or p.rsplit("=", 1)[1] > latest.rsplit("=", 1)[1])]
        if latest is not None:
            parts.append(latest)
        if not parts:
            return self.spark.createDataFrame(
                [], "receipt_id bigint, op string, version int, change_id bigint, shop_id int, "
                    "event_time timestamp, items array<string>")
        return winning_changes(self.spark.read.parquet(*parts))

    def read(self) -> DataFrame:
        """The live rows: ``(receipt_id, version, shop_id, event_time, items)``."""
        return live_baskets(self.winners())

    def _latest_snapshot(self) -> str | None:
        snaps = [p for p in self._parts() if "/snapshots/" in p]
        return max(snaps) if snaps else None

    def compact(self) -> str:
        """Fold every applied batch into a new snapshot and return its path.

        Batches stay in place (nothing is deleted); reads then start from the
        newest snapshot and only merge the batches applied after it.
        """
        names = [p for p in self._parts() if "/batches/" in p]
        if not names:
            raise ValueError("nothing to compact")
        upto = max(names).rsplit("=", 1)[1]
        target = f"{self.path}/snapshots/upto={upto}"
        if not self.storage.exists(target):
            publish(self.winners(), target, "parquet", self.storage,
                    f"{self.path}/_staging-{uuid.uuid4().hex[:6]}")
        return target
