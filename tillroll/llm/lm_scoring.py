"""Language-model scores of documents from the collection's own n-gram counts.

Stupid backoff: a word's score after its context is the n-gram's count over the
context's count if the n-gram is frequent enough, else a constant times its score
after a context one word shorter. The counts are a relation partitioned by n-gram
hash. Slices of documents explode into their different n-grams, which meet the
counts in their partitions; the totals return to the slices, where they are summed
for each document. A frequent n-gram travels once for each slice, not for each
occurrence, so no partition outgrows the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.packed import FOLDED, buckets, from_planes, pieces, to_planes, windows
from tillroll.llm.text_stats import count_words

#: Bytes of text in a slice of documents; a partition of the counts gets the n-grams of about as much.
SLICE_BYTES = 12 << 20
#: What a shorter context costs.
BACKOFF = 0.4


def _shrunk(values: np.ndarray) -> bytes:
    """An array's bytes by planes, with an entropy code: the shuffle's own compression only finds repeats."""
    planes = to_planes(values)
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _restored(raw: pa.Scalar, dtype: str) -> np.ndarray:
    raw = raw.as_py()
    return from_planes(pa.scalar(pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), "zstd", asbytes=True)), dtype)


def _words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and the number of the text each is in."""
    found = [(words, rows + begin) for begin, piece in pieces(texts) for words, rows, _ in [piece.spans(FOLDED)]]
    return tuple(np.concatenate([np.zeros(0, kind), *own]) for kind, own in zip((np.uint64, np.int64), zip(*found) if found else ((), ())))


def _grams(words: np.ndarray, rows: np.ndarray, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of the n-grams of every length up to ``order``, and where in ``words`` those of each length begin."""
    begins = [np.flatnonzero(rows[: max(0, len(rows) - n + 1)] == rows[n - 1 :]) for n in range(1, order + 1)]
    return np.concatenate([windows(words, rows, n)[0] for n in range(1, order + 1)]), begins


def word_scores(counts: list[np.ndarray], begins: list[np.ndarray], total: int, least: int) -> np.ndarray:
    """Natural log of every word's stupid-backoff score. ``counts`` has those of the n-grams at ``begins``, by length."""
    score = np.log(counts[0] / max(1, total))
    for n in range(2, len(counts) + 1):
        context = np.zeros(len(score))
        context[begins[n - 2]] = counts[n - 2]
        own, last = counts[n - 1], begins[n - 1] + n - 1
        score[last] = np.where(own >= least, np.log(own / np.maximum(context[begins[n - 1]], 1)), np.log(BACKOFF) + score[last])
    return score


def score_documents(documents: DataFrame, *, order: int = 2, least: int = 2) -> DataFrame:
    """Scores every document by the n-grams of all documents.

    Returns ``doc_id``, ``n_words``, ``log_score`` (sum over the words of the natural
    log of their scores) and ``mean_log_score`` (null without words). N-grams of two
    words or more that occur fewer than ``least`` times in the collection are not in
    the model, so a document's own passing words don't vouch for themselves. Letters
    A to Z count as lower case. Null and blank texts have no words and a sum of 0;
    repeated rows count and score as often as they occur; an empty table gives an
    empty result.
    """
    sizes = documents.agg(F.sum(F.octet_length("text")), F.sum(count_words("text"))).first()
    n, total = max(1, -(-(sizes[0] or 0) // SLICE_BYTES)), sizes[1] or 0
    sliced = documents.select((F.pmod(F.xxhash64("doc_id"), F.lit(n))).cast("int").alias("slice"), F.col("doc_id").cast("long"), "text")

    def explode(key: tuple, rows: pa.Table) -> pa.Table:
        grams, counts = np.unique(_grams(*_words(rows["text"]), order)[0], return_counts=True)
        cuts = np.searchsorted(buckets(grams, n), np.arange(n + 1))
        full = [k for k in range(n) if cuts[k] < cuts[k + 1]]
        return pa.table({"part": pa.array(full, pa.int32()), "slice": pa.array([key[0].as_py()] * len(full), pa.int32()),
                         "grams": pa.array([_shrunk(np.diff(grams[cuts[k] : cuts[k + 1]], prepend=np.uint64(0))) for k in full], pa.binary()),
                         "counts": pa.array([_shrunk(counts[cuts[k] : cuts[k + 1]].astype("u4")) for k in full], pa.binary())})

    def total_up(rows: pa.Table) -> pa.Table:
        own = [np.cumsum(_restored(x, "u8"), dtype=np.uint64) for x in rows["grams"]]
        _, which = np.unique(np.concatenate(own), return_inverse=True)
        totals = np.bincount(which, np.concatenate([_restored(x, "u4") for x in rows["counts"]]))[which].astype("u8")
        back = np.split(totals, np.cumsum([len(x) for x in own])[:-1])
        return pa.table({"slice": rows["slice"], "part": rows["part"], "totals": pa.array(map(_shrunk, back), pa.binary())})

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        words, rows = _words(texts["text"])
        grams, begins = _grams(words, rows, order)
        # Partitions are ranges of hashes, so their totals follow the sorted n-grams.
        totals = np.concatenate([np.zeros(0, "u8"), *(_restored(x, "u8") for x in found.sort_by("part")["totals"])]).astype(float)
        counts = totals[np.unique(grams, return_inverse=True)[1]]
        scores = word_scores(np.split(counts, np.cumsum([len(b) for b in begins])[:-1]), begins, total, least) if len(words) else np.zeros(0)
        return pa.table({"doc_id": texts["doc_id"], "n_words": np.bincount(rows, minlength=len(texts)),
                         "log_score": np.bincount(rows, scores, minlength=len(texts)).astype(float)})

    counted = sliced.groupBy("slice").applyInArrow(explode, "part int, slice int, grams binary, counts binary")
    totals = counted.groupBy("part").applyInArrow(total_up, "slice int, part int, totals binary")
    scored = sliced.groupBy("slice").cogroup(totals.groupBy("slice")).applyInArrow(score, "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
