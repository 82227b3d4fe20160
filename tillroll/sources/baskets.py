"""Builders that turn source tables into transactions: one row per basket.

A transactions DataFrame has an ``items`` column (``array<string>``, in basket
order, repeats kept) plus key columns that identify the basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import tokenize

BASKET_TEXT_KEYS = ("file_name", "line_no")
RECEIPT_KEYS = ("receipt_id",)
ORDER_KEYS = ("l_orderkey",)


def basket_text_transactions(basket_text: DataFrame) -> DataFrame:
    """One transaction per distinct ``(file_name, line_no)`` of exported text.

    Rows repeated whole are re-deliveries of one line and count once. The line
    is split on the space character only (see ``tokenize``); a blank line is
    still a transaction, with no items. Copies are identical rows, so the
    de-duplication is a plain ``distinct`` (a hash aggregate that combines
    copies before the shuffle).
    """
    lines = basket_text.select(*BASKET_TEXT_KEYS, "line").distinct()
    return lines.select(*BASKET_TEXT_KEYS, tokenize("line").alias("items"))


def read_basket_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw basket text files, one transaction per line: ``(file_name, line_no, items)``.

    Lines end at LF, CR LF or CR. Order, repeated lines and blank lines are
    kept (a blank line is an empty basket). ``file_name`` is the address of the
    source file and ``line_no`` the line's place in it, from 1; together they
    are the transaction's key. Large files are read in blocks by many tasks:
    lines are numbered inside their block, and blocks are offset by the lines
    before them, so the numbers don't depend on how a file was split.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), "value")
    blocks = raw.groupBy("file_name", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", (
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name", (F.col("_id") + F.col("_offset")).alias("line_no"), tokenize("value").alias("items"))


def receipt_baskets(receipt_lines: DataFrame, with_first_scan: bool = False) -> DataFrame:
    """One basket per receipt that has scanned lines.

    Copies of a line (equal ``receipt_id`` and ``line_no``) count once. Items
    are the item codes exactly as scanned, ordered by ``line_no`` then code,
    with null codes left out; a receipt whose codes are all null has an empty
    basket. One shuffle on ``receipt_id``: the distinct set of
    ``(line_no, item_code)`` pairs drops the copies during the partial
    aggregation. With ``with_first_scan`` the earliest scan time of any of the
    receipt's lines is added as ``first_scan``.
    """
    aggs = [F.array_sort(F.collect_set(F.struct("line_no", "item_code"))).alias("_lines")]
    if with_first_scan:
        aggs.append(F.min("scanned_at").alias("first_scan"))
    grouped = receipt_lines.groupBy("receipt_id").agg(*aggs)
    items = F.transform(F.filter("_lines", lambda s: s["item_code"].isNotNull()),
                        lambda s: s["item_code"])
    cols = ["receipt_id", items.alias("items")]
    if with_first_scan:
        cols.append("first_scan")
    return grouped.select(*cols)


def receipt_line_items(receipt_lines: DataFrame) -> DataFrame:
    """The distinct scanned lines in long form: ``(receipt_id, line_no, item_code)``.

    The same transactions as ``receipt_baskets`` without assembling any array:
    counting queries group these rows by item or by receipt, so no receipt,
    however many lines it has, is gathered into one task. Copies of a line are
    identical rows and collapse in the partial aggregation of ``distinct``.
    """
    return receipt_lines.select("receipt_id", "line_no", "item_code").distinct()


def part_size_baskets(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One basket per order in ``lineitem``; items are the sizes of the parts.

    Each line contributes ``cast(p_size as string)`` of its part, ordered by
    ``(l_linenumber, item)`` with repeats kept (null line numbers last). Lines
    whose part or size is unknown add no item, but their order is still a
    basket. The part table grows with the data, so the join is left to the
    planner (adaptive execution broadcasts it only when it is small).
    """
    lines = lineitem.select("l_orderkey", "l_partkey", "l_linenumber")
    sizes = part.select(F.col("p_partkey"), F.col("p_size").cast("string").alias("item"))
    joined = lines.join(sizes, lines["l_partkey"] == sizes["p_partkey"], "left")
    grouped = joined.groupBy("l_orderkey").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("l_linenumber").isNull().alias("no_line"),
            F.col("l_linenumber").alias("line"),
            F.col("item")))).alias("_lines"))
    items = F.transform(F.filter("_lines", lambda s: s["item"].isNotNull()),
                        lambda s: s["item"])
    return grouped.select("l_orderkey", items.alias("items"))


def part_size_line_items(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Order lines in long form: ``(l_orderkey, l_linenumber, item)``, item the part size as text.

    One row per ``lineitem`` row (repeated rows stay, as repeats in the
    basket); the item is null when the part or its size is unknown, and the
    order still counts as a basket. Counting from these rows needs no basket
    arrays at all.
    """
    lines = lineitem.select("l_orderkey", "l_partkey", "l_linenumber")
    sizes = part.select(F.col("p_partkey"), F.col("p_size").cast("string").alias("item"))
    joined = lines.join(sizes, lines["l_partkey"] == sizes["p_partkey"], "left")
    return joined.select("l_orderkey", "l_linenumber", "item")
