"""Benchmark items inside documents, by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity to it, so the
search is for containment: the share of the item's five-word shingles that the
document holds. Items are partitioned by size. An item's sketch is its lowest
shingle hashes, as many as its partition's largest item needs so that a document
holding enough of the item must hold one of them: no match is missed. Documents
that hold a sketched shingle are then checked against the item's whole set. An
item of fewer than five words is a single shingle of all its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tillroll.llm.packed import Texts, byte_values, per_text, pieces, windows

WIDTH = 5
#: Words are compared without case and punctuation.
WORDS = byte_values(fold_case=True, as_space=b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
#: Signs and spaces beyond ASCII, which separate words as well.
SIGNS = r"[^\x00-\x7F\PP]|[^\x00-\x7F\PS]|[^\x00-\x7F\PZ]"
#: Characters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\x{30FC}]"
#: Text of benchmark items that one broadcast holds at most; a larger benchmark is searched in several.
BLOCK_BYTES = 8 << 20

MATCHES = ArrayType(StructType([StructField("item_id", LongType()), StructField("containment", DoubleType())]))


def spaced(texts: pa.Array) -> pa.Array:
    """The texts with spaces wherever a word ends."""
    data = texts.buffers()[2]
    if data is None or not len(texts) or np.frombuffer(data, np.uint8).max(initial=0) < 0x80:
        return texts
    return pc.replace_substring_regex(pc.replace_substring_regex(texts, SIGNS, " "), UNSPACED, r" \0 ")


@dataclass
class ItemIndex:
    """Shingle sets of some items, all of shingles of ``width`` words, and the sketched hashes that lead to them."""

    width: int
    item_ids: list[int]
    sets: list[np.ndarray]
    sketch: np.ndarray  # sorted
    items: np.ndarray  # number of the item behind each sketched hash
    threshold: float

    def add_matches(self, words: np.ndarray, rows: np.ndarray, found: list[list[dict]]) -> None:
        """Adds to ``found``, for each text, the items of which it holds at least the threshold's share."""
        runs, run_rows = windows(words, rows, self.width)
        if not len(self.sketch) or not len(runs):
            return
        begin = np.searchsorted(self.sketch, runs)
        hits = np.flatnonzero(self.sketch[np.minimum(begin, len(self.sketch) - 1)] == runs)
        begin, size = begin[hits], np.searchsorted(self.sketch, runs[hits], side="right") - begin[hits]
        items = self.items[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]
        pairs = np.unique(np.stack([np.repeat(run_rows[hits], size), items]), axis=1)
        if not pairs.size:
            return
        own, held = per_text(runs, run_rows, len(found)), -1
        for row, item in pairs.T.tolist():
            if row != held:
                held, inside = row, np.unique(own[row])
            share = float(np.isin(self.sets[item], inside, assume_unique=True).mean())
            if share >= self.threshold:
                found[row].append({"item_id": self.item_ids[item], "containment": share})


def matches(indexes: list[ItemIndex], texts: Texts) -> list[list[dict]]:
    """For each text, the indexed items that it holds."""
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    words, rows, _ = texts.spans(WORDS)
    for index in indexes:
        index.add_matches(words, rows, found)
    return found


def index_items(item_ids: list[int], texts: pa.ChunkedArray, threshold: float) -> list[ItemIndex]:
    """Indexes items by the width of their shingles: five words, or all words of an item that has fewer."""
    sets: dict[int, list[tuple[int, np.ndarray]]] = {}
    for begin, piece in pieces(pa.chunked_array([spaced(chunk) for chunk in texts.chunks], texts.type)):
        words, rows, _ = piece.spans(WORDS)
        n_words = np.bincount(rows, minlength=len(piece))
        for width in np.unique(np.minimum(n_words[n_words > 0], WIDTH)).tolist():
            own = per_text(*windows(words, rows, width), len(piece))
            sets.setdefault(width, []).extend((item_ids[begin + k], np.unique(own[k])) for k in np.flatnonzero(np.minimum(n_words, WIDTH) == width).tolist())
    return [_index(width, *map(list, zip(*own)), threshold) for width, own in sorted(sets.items())]


def _index(width: int, item_ids: list[int], sets: list[np.ndarray], threshold: float) -> ItemIndex:
    largest = [1 << len(own).bit_length() for own in sets]
    sketches = [own[: int((1 - threshold) * most + 1e-9) + 1] for own, most in zip(sets, largest)]
    hashes = np.concatenate([*sketches, np.zeros(0, np.uint64)]).astype(np.uint64)
    items = np.repeat(np.arange(len(sets)), [len(x) for x in sketches])
    order = np.argsort(hashes, kind="stable")
    return ItemIndex(width, item_ids, sets, hashes[order], items[order], threshold)


def _search(column: str, indexes: Broadcast[list[ItemIndex]]) -> Column:
    @F.arrow_udf(MATCHES)
    def search(text: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))
        return pa.array([x for _, texts in pieces(spaced(text)) for x in matches(indexes.value, texts)], kind)

    return search(column)


def with_benchmark_matches(documents: DataFrame, benchmark: DataFrame, *, threshold: float = 0.75, column: str = "matches") -> DataFrame:
    """All columns of ``documents`` and the benchmark items each one holds: a list of (item_id, containment).

    ``benchmark`` has item_id and text; it is sent to the executors in blocks of at
    most ``BLOCK_BYTES`` of text, and every whole document is searched for every
    item; one of fewer than five words must occur as a whole. Null and empty texts
    hold nothing and null items are in nothing; items with equal texts match alike,
    repeated rows once; an existing column of the name is replaced.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Half-full blocks on average, so that an uneven deal stays within the bound.
    blocks = max(1, -(-2 * size // BLOCK_BYTES)) if size > BLOCK_BYTES else 1
    found = []
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").toArrow()
        shared = spark.sparkContext.broadcast(index_items(own["item_id"].to_pylist(), own["text"], threshold))
        found.append(_search("text", shared))
    return documents.withColumn(column, F.concat(*found) if len(found) > 1 else found[0])
