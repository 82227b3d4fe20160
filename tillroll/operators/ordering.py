"""Distributed total ordering with consecutive row numbers.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task. Here the rows are range-partitioned on the full sort key (so even
a value shared by a third of the rows spreads over many tasks), sorted
inside each partition and numbered there; a tiny table of partition sizes
then gives each partition its starting offset. The numbered rows are
checkpointed so both uses see the same partitions, and lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shared_dir

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def with_global_row_number(df: DataFrame, order: list[Column], name: str = "row_order",
                           num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    The order must be total (end with a unique key) for the numbering to be
    deterministic. Partitions come out in order, so writing the result keeps
    the row order across part files.
    """
    shared_dir(df.sparkSession)
    if num_partitions:
        ranged = df.repartitionByRange(num_partitions, *order)
    else:
        ranged = df.repartitionByRange(*order)
    numbered = ranged.sortWithinPartitions(*order).withColumn(
        "_rid", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_rid"), _INDEX_BITS)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a size that is bounded by the partition count.
    joined = numbered.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_INDEX_MASK)) + F.lit(1)
    return (joined.withColumn(name, position.cast("bigint"))
            .drop("_rid", "_part", "_offset"))
