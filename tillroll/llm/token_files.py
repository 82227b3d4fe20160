"""Documents as files of packed token ids.

A token file is Parquet, so Spark's own committer writes it and a lost executor
costs only its tasks. Each row is a segment: the ids of consecutive documents in
packed blocks, with the documents' ids and lengths beside them. Segments and
files follow ascending doc_id.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.packed import FOLDED, PLAIN, give_back, pieces
from tillroll.llm.token_blocks import pack, unpack

#: Ids after which a segment is closed.
SEGMENT_IDS = 1 << 20
#: Different words whose ids a task remembers; about 200 bytes each.
KNOWN_WORDS = 1_000_000
#: Bytes of text that one partition of the sorted documents should hold.
PARTITION_BYTES = 32 << 20

SEGMENT = "part int, start long, doc_ids array<long>, lengths array<int>, ids binary"


class WordEncoder:
    """Token ids of whole texts, encoding each different word once.

    Words are remembered by 64-bit hash; among a million, two share one with a
    chance of about one in 30 million. Encoding by words gives the tokenizer's own
    ids only if white space does no more than separate them, and a word of letters
    can go straight to the tokenizer's model only if its other steps leave it
    whole. A probe checks either; where one fails, the slower way is taken.
    """

    _PROBE = ("Ab, c'd 12.5 x", "ÉTÉ (naïve)\tz\n中文!", "a  b", "x.\r\n.y")
    _LETTERS = ("a", "the", "unhappiness", "été", "中文", "straße", "ΟΔΟΣ", "ΛΟΓΟΣ", "İZMİR")
    _SIGNS = b".,!?;:&*%$#"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[int, bytes] = {}
        self.signs: dict[bytes, bytes] = {}
        self.by_word = all(self._encode(text) == b"".join(map(self._encode, text.split())) for text in self._PROBE)
        self.folds = all(self._encode(text) == self._encode(text.lower()) for text in self._PROBE)
        self.normal = self.tokenizer.normalizer
        self.by_letters = self.folds and self.normal is not None and all(
            self._letters(self._folded(w)) + self._encode(end) == self._encode(w + end) for w in self._LETTERS if self._folded(w).isalpha() for end in ("", "!,"))

    def _encode(self, text: str) -> bytes:
        return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _folded(self, word: str) -> str:
        # Python's lower() looks at a letter's neighbours (a sigma at a word's end), tokenizers don't.
        return word.lower() if word.isascii() else self.normal.normalize_str(word)

    def _letters(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_byte_letters())
        return _bytes([x.id for x in self.model.tokenize(word)])

    def _word(self, text: bytes) -> bytes:
        if self.by_letters:
            body = text.rstrip(self._SIGNS)
            word = self._folded(body.decode())
            if word.isalpha():
                signs = text[len(body) :]
                if signs not in self.signs:
                    self.signs[signs] = self._encode(signs.decode())
                return self._letters(word) + self.signs[signs]
        return self._encode(text.decode())

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        if not self.by_word:
            yield from (np.frombuffer(self._encode(text or ""), "<u4") for text in texts.to_pylist())
            return
        for _, piece in pieces(texts):
            # Special tokens are told by case, so capitals count where one may stand.
            fold = self.folds and bytes(piece.data).find(b"<|") < 0
            hashes, rows, starts = piece.spans(FOLDED if fold else PLAIN)
            different, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.known) > KNOWN_WORDS:
                self.known = {}
            keys = different.tolist()
            found = list(map(self.known.get, keys))
            data, ends = memoryview(piece.data), np.append(starts, len(piece.data))
            for k in (k for k, ids in enumerate(found) if ids is None):
                word = bytes(data[starts[first[k]] : ends[first[k] + 1]]).rstrip()
                found[k] = self.known[keys[k]] = self._word(word)
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
            flat, begins = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes
            length = sizes[which]
            ends = np.cumsum(length)
            ids = flat[np.repeat(begins[which] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
            cuts = np.concatenate([[0], ends])[np.searchsorted(rows, np.arange(1, len(piece)))]
            yield from np.split(ids, cuts)


@cache
def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte of a character."""
    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    sample = map(chr, [*range(0x800), *range(0x800, 0xD800, 0x400), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x10000)])
    return {byte: letter for c in sample for byte, letter in zip(c.encode(), "".join(x for x, _ in spell(c)))}


def _bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, which keeps its known words between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of every whole text, each followed by ``end_id``, as token files under ``path``.

    ``tokenizer`` is a tokenizers JSON file that every executor can read. Null
    texts count as empty and give the end id alone; repeated rows are written as
    often as they occur; rows without a doc_id come first. An empty table gives
    readable, empty files.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    in_order = (documents.select(F.col("doc_id").cast("long"), "text")
                .repartitionByRange(max(1, -(-size // PARTITION_BYTES)), "doc_id").sortWithinPartitions("doc_id"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0

        def segment() -> pa.RecordBatch:
            columns = [[part], [start], [doc_ids], [[len(x) for x in ids]], [pack(np.concatenate(ids))]]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in SEGMENT.split(", ")])

        for batch in batches:
            for doc_id, own in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                doc_ids.append(doc_id)
                ids.append(np.append(own, np.uint32(end_id)))
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield segment()
                    start += held
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield segment()
        doc_ids, ids = [], []
        give_back()

    in_order.mapInArrow(segments, SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Segments with ``first_id``: the number of ids in all files before the segment."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    # One row for each partition that was written: few enough to order in one task and to broadcast.
    sizes = segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")).collect()
    before, total = {}, 0
    for part, n in sorted(sizes):
        before[part] = total
        total += n
    offsets = spark.createDataFrame(list(before.items()), "part int, before long")
    return segments.join(F.broadcast(offsets), "part").withColumn("first_id", F.col("before") + F.col("start")).drop("before")


def document_tokens(segments: DataFrame) -> DataFrame:
    """Decodes segments into one row per document: doc_id, start, n_tokens and the CRC-32 of its ids."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data = memoryview(unpack(batch["ids"][row].as_py()).astype("<u4").tobytes())
                lengths = batch["lengths"][row].values.to_numpy().astype(np.int64)
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(batch["first_id"][row].as_py() + ends - lengths), pa.array(lengths), pa.array(crc, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return segments.select("first_id", "doc_ids", "lengths", "ids").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
