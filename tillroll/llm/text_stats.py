"""Counts that describe a text's form, taken over whole Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.llm.packed import IS_SPACE, PLAIN, Texts, mix, pieces, windows

WINDOW = 5

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes", "n_upper", "n_marks", "n_lines")
STATS_TYPE = StructType([StructField(name, LongType()) for name in STATS])

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_MARK = np.isin(np.arange(256), list(b"!?.,;:"))
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
#: Everything but a line feed belongs to a line.
_LINE = mix(np.arange(1, 257, dtype=np.uint64))
_LINE[ord("\n")] = 0


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    in_order = np.sort(keys)
    twice = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[place] == keys


def _in_text(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal things in the same text."""
    return mix(hashes + mix(rows.astype(np.uint64) + np.uint64(1)))


def repeated_words(texts: Texts, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each text, the words that lie in a five-word run occurring twice or more in it."""
    runs, run_rows = windows(words, rows, WINDOW)
    covered = np.zeros(len(words), bool)
    if len(runs):
        begins = np.flatnonzero(rows[: len(words) - WINDOW + 1] == rows[WINDOW - 1 :])
        begins = begins[_repeated(_in_text(runs, run_rows))]
        for k in range(WINDOW):
            covered[begins + k] = True
    return np.bincount(rows[covered], minlength=len(texts))


def echoes(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which words equal the one before them in the same text."""
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    return same


def duplicate_lines(texts: Texts) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    lines, rows, starts = texts.spans(_LINE)
    if not len(lines):
        return np.zeros(len(texts), np.int64)
    # A run of bytes ends before the next begins; the line feeds between them are white space.
    filled = np.add.reduceat(~IS_SPACE[texts.data], starts, dtype=np.int64) > 0
    keys, rows = _in_text(lines, rows)[filled], rows[filled]
    _, first = np.unique(keys, return_index=True)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(rows[first], minlength=len(texts))


def describe(texts: Texts) -> dict[str, np.ndarray]:
    words, rows, _ = texts.spans(PLAIN)
    data = texts.data
    return {
        "n_words": np.bincount(rows, minlength=len(texts)),
        "word_chars": texts.sums(~IS_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.sums(_SYMBOL[data]),
        "n_dup_lines": duplicate_lines(texts),
        "n_repeat_words": repeated_words(texts, words, rows),
        "n_echoes": np.bincount(rows[echoes(words, rows)], minlength=len(texts)),
        "n_upper": texts.sums(_UPPER[data]),
        "n_marks": texts.sums(_MARK[data]),
        "n_lines": texts.sums(data == ord("\n")) + 1,
    }


@F.arrow_udf(STATS_TYPE)
def text_stats(text: pa.Array) -> pa.Array:
    """The counts named in ``STATS`` for every text; a null text counts as empty.

    ``n_words`` words; ``word_chars`` code points in them; ``n_symbols``
    characters ``#*$%&|<>``; ``n_dup_lines`` lines with a word that equal an
    earlier one; ``n_repeat_words`` words in five-word runs found twice or more;
    ``n_echoes`` words equal to the word before; ``n_upper`` letters A to Z; ``n_marks`` characters ``!?.,;:``; ``n_lines``
    lines.
    """
    found = [describe(texts) for _, texts in pieces(text)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([x[name] for x in found] or [np.zeros(0)]).astype(np.int64)) for name in STATS], list(STATS))


@F.arrow_udf(LongType())
def count_words(text: pa.Array) -> pa.Array:
    """Number of words in every text; 0 for null."""
    words = [np.bincount(texts.spans(PLAIN)[1], minlength=len(texts)) for _, texts in pieces(text)]
    return pa.array(np.concatenate(words or [np.zeros(0)]).astype(np.int64))
