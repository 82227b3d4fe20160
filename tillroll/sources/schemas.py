"""Declared schemas of the tables tillroll reads.

Reading with a declared schema skips inference, fails fast on a table that
does not match, and lets the Parquet scan prune columns it does not need.
"""

from __future__ import annotations

from pyspark.sql import types as T

BASKET_TEXT = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RECEIPT_LINES = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("item_code", T.StringType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("unit_price_cents", T.LongType()),
    T.StructField("scanned_at", T.TimestampType()),
])

RECEIPTS = T.StructType([
    T.StructField("receipt_id", T.LongType()),
    T.StructField("shop_id", T.IntegerType()),
    T.StructField("till_no", T.IntegerType()),
    T.StructField("loyalty_card", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("closed_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

RECEIPT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("receipt_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("shop_id", T.IntegerType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("item_code", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("dept", T.StringType()),
    T.StructField("list_price_cents", T.LongType()),
    T.StructField("listed_on", T.DateType()),
])

SHOPS = T.StructType([
    T.StructField("shop_id", T.IntegerType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

MINING_RUNS = T.StructType([
    T.StructField("run_id", T.IntegerType()),
    T.StructField("source", T.StringType()),
    T.StructField("min_support", T.DoubleType()),
    T.StructField("max_len", T.IntegerType()),
    T.StructField("note", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_linenumber", T.IntegerType()),
    T.StructField("l_quantity", T.DoubleType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_tax", T.DoubleType()),
    T.StructField("l_returnflag", T.StringType()),
    T.StructField("l_linestatus", T.StringType()),
    T.StructField("l_shipdate", T.TimestampType()),
])

PART = T.StructType([
    T.StructField("p_partkey", T.LongType()),
    T.StructField("p_name", T.StringType()),
    T.StructField("p_brand", T.StringType()),
    T.StructField("p_type", T.StringType()),
    T.StructField("p_size", T.IntegerType()),
    T.StructField("p_retailprice", T.DoubleType()),
])

SCHEMAS = {
    "basket_text": BASKET_TEXT,
    "receipt_lines": RECEIPT_LINES,
    "receipts": RECEIPTS,
    "receipt_changes": RECEIPT_CHANGES,
    "products": PRODUCTS,
    "shops": SHOPS,
    "mining_runs": MINING_RUNS,
    "lineitem": LINEITEM,
    "part": PART,
}
