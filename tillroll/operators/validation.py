"""Data-quality profiles of the raw inputs, with quarantine selection.

Quarantine never changes mining: the profiles only report and set lines
aside; the miners read the inputs as they are defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import tokenize

NON_ASCII = r"[^\x00-\x7F]"


def basket_text_flags(basket_text: DataFrame) -> DataFrame:
    """Raw basket_text rows with ``has_tab`` and ``has_cr`` added."""
    return basket_text.withColumn("has_tab", F.instr("line", "\t") > 0).withColumn(
        "has_cr", F.instr("line", "\r") > 0)


def basket_text_profile(basket_text: DataFrame) -> DataFrame:
    """One row per distinct ``(file_name, line_no)`` with its problems.

    ``copies`` counts the delivered rows of the line; the flags describe the
    text the tokenizer keeps (tabs, carriage returns, repeated items,
    non-ASCII characters, blank lines). ``quarantined`` marks tab or CR lines.
    Rows are profiled before copies are merged, so no text is shuffled.
    """
    items = tokenize("line")
    flags = {
        "n_items": F.size(items).cast("int"),
        "is_blank": F.size(items) == 0,
        "has_tab": F.instr("line", "\t") > 0,
        "has_cr": F.instr("line", "\r") > 0,
        "has_repeat": F.size(F.array_distinct(items)) < F.size(items),
        "has_non_ascii": F.col("line").rlike(NON_ASCII),
    }
    rows = basket_text.select("file_name", "line_no", *(flag.alias(name) for name, flag in flags.items()))
    profiled = rows.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).cast("int").alias("copies"), *(F.any_value(name).alias(name) for name in flags))
    return profiled.withColumn("quarantined", F.col("has_tab") | F.col("has_cr"))


def basket_text_quarantine(basket_text: DataFrame) -> DataFrame:
    """Raw rows whose line holds a tab or a carriage return."""
    flagged = basket_text_flags(basket_text)
    return flagged.where(F.col("has_tab") | F.col("has_cr")).drop("has_tab", "has_cr")


def receipt_line_problems(receipt_lines: DataFrame, receipts: DataFrame,
                          products: DataFrame) -> DataFrame:
    """One row per distinct scanned line that has at least one problem.

    Problems: delivered more than once, no receipt header (orphan), null item
    code, item code not in the catalog (exact match), quantity null or not
    positive. Both lookups are left joins on unique keys; the planner
    broadcasts the fixed-size catalog and adaptive execution splits skewed
    receipts.
    """
    lines = receipt_lines.groupBy("receipt_id", "line_no").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.any_value("item_code").alias("item_code"), F.any_value("qty").alias("qty"))
    headers = receipts.select("receipt_id", F.lit(True).alias("_header"))
    catalog = products.select(F.col("item_code"), F.lit(True).alias("_listed"))
    joined = lines.join(headers, "receipt_id", "left").join(catalog, "item_code", "left")
    flagged = joined.select(
        "receipt_id", "line_no", "copies",
        F.col("_header").isNull().alias("orphan"),
        F.col("item_code").isNull().alias("null_item"),
        (F.col("item_code").isNotNull() & F.col("_listed").isNull()).alias("unknown_item"),
        (F.col("qty").isNull() | (F.col("qty") <= 0)).alias("bad_qty"))
    problem = ((F.col("copies") > 1) | F.col("orphan") | F.col("null_item")
               | F.col("unknown_item") | F.col("bad_qty"))
    return flagged.where(problem)


def quarantined_lines(receipt_lines: DataFrame, problems: DataFrame) -> DataFrame:
    """The raw scanned lines behind each problem row, with the problem flags."""
    return receipt_lines.join(problems, ["receipt_id", "line_no"], "inner")
