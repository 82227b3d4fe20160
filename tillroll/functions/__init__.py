"""Column expressions shared by the mining operators.

All of them are built-in Spark SQL expressions, so they stay in the JVM and
inside whole-stage code generation (array lambdas are interpreted, but run
per row without any Python).
"""

from tillroll.functions.expressions import (
    NUMERIC_ITEM_PATTERN,
    binomial,
    bitmap_from_positions,
    char_length_key,
    item_order_key,
    joined_items,
    min_count_from_support,
    tokenize,
    utc_date,
)

__all__ = [
    "NUMERIC_ITEM_PATTERN",
    "binomial",
    "bitmap_from_positions",
    "char_length_key",
    "item_order_key",
    "joined_items",
    "min_count_from_support",
    "tokenize",
    "utc_date",
]
