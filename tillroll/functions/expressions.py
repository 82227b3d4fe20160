"""Scalar column expressions used throughout tillroll."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An item counts as a number when it is an optional sign followed by ASCII
# digits and nothing else (``\z`` so that a trailing line break does not match).
NUMERIC_ITEM_PATTERN = r"^[+-]?[0-9]+\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(line: str | Column) -> Column:
    """Split a basket line on the space character only.

    Runs of spaces, and leading or trailing spaces, make no empty items. Every
    other character (tab, carriage return, accents, leading zeros) stays inside
    its item. A blank or all-space line gives an empty array.
    """
    return F.array_remove(F.split(_col(line), " "), "")


def min_count_from_support(n_txn: str | Column, min_support: float) -> Column:
    """Absolute support threshold with truncating arithmetic.

    The count is rounded to the nearest 32-bit float, widened to a double,
    multiplied by the double support and truncated: 100 transactions at 0.29
    give 28, and 16,777,217 at 1.0 give 16,777,216.
    """
    # Through double first: Catalyst would drop a float step taken straight
    # from a long (it treats long -> float -> double as one widening cast).
    # long -> double is exact below 2**53, and double -> float is kept.
    widened = _col(n_txn).cast("double").cast("float").cast("double")
    return F.floor(widened * F.lit(float(min_support)).cast("double")).cast("bigint")


def item_order_key(item: str | Column) -> Column:
    """Sort key that puts integer items first by value, then the rest by bytes.

    An item that is an optional sign and decimal digits fitting a signed
    64-bit integer sorts by its value (ties by text); every other item sorts
    after all of those, by its UTF-8 bytes. So '7' < '10' < 'PLU-5'.
    """
    c = _col(item)
    n = F.when(c.rlike(NUMERIC_ITEM_PATTERN), c.try_cast("bigint"))
    return F.struct(n.isNull().alias("non_numeric"), n.alias("value"), c.alias("text"))


def bitmap_from_positions(positions: str | Column, width: int) -> Column:
    """Render a set of bit positions as a string of ``width`` '0'/'1' characters.

    Position 0 is the first character.
    """
    if width <= 0:
        return F.lit("")
    pos = _col(positions)
    return F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                    lambda p: F.when(F.array_contains(pos, p), F.lit("1")).otherwise(F.lit("0"))),
        "")


def char_length_key(items: str | Column) -> Column:
    """Total number of characters (code points) of the items, as decimal text.

    Separators are not counted. Compared as text, '10' sorts before '2'.
    """
    total = F.aggregate(_col(items), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.char_length(x).cast("bigint"))
    return total.cast("string")


def joined_items(items: str | Column) -> Column:
    """Items joined by one space, the text form of a transaction or itemset."""
    return F.array_join(_col(items), " ")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def binomial(n: str | Column, k: str | Column) -> Column:
    """Exact binomial coefficient C(n, k) as a 64-bit integer.

    Multiplies out C(n-k+i, i) for i = 1..k; every partial result is an integer
    no larger than the final one, and the products are taken in 38-digit
    decimals so they cannot overflow before the division.
    """
    n_c, k_c = _col(n).cast("bigint"), _col(k).cast("bigint")
    zero = F.lit(1).cast("decimal(38,0)")
    steps = F.sequence(F.lit(1).cast("bigint"), k_c)
    value = F.aggregate(
        steps, zero,
        lambda acc, i: ((acc * (n_c - k_c + i).cast("decimal(38,0)")) / i.cast("decimal(38,0)"))
        .cast("decimal(38,0)"))
    return (F.when(k_c < 0, F.lit(0)).when(k_c > n_c, F.lit(0))
            .when(k_c == 0, F.lit(1)).otherwise(value).cast("bigint"))
