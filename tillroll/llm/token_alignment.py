"""How two tokenizers cut the same texts: aligned groups of tokens, and which ids stand for each other.

Byte offsets where tokens of both end cut a text into groups. A stretch of a text
doesn't know what lies around it, so its alignment is a ``Fragment``: tokens up to
the first shared end, whole groups, and tokens after the last shared end. Joining
fragments is associative, so a very long document is cut into stretches that many
tasks align, and a tree of joins puts them together in any order of work.

Counts of linked ids cover the whole collection. Documents are packed into slices;
each slice asks once for every different pair it holds, so a pair that is in every
document moves once a slice and not once a document.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillroll.llm.packed import all_planes, give_back, to_planes
from tillroll.session import new_work_dir

#: Characters of one stretch; longer documents are aligned by several tasks.
STRETCH_CHARS = 1 << 16
#: Neighbouring fragments that one step of the tree joins.
FAN = 8
#: Token pairs after which a slice is closed.
SLICE_LINKS = 500_000
#: Rows of slices take megabytes each, and Parquet would hold a hundred before it looks at their size.
_SMALL_BLOCKS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 4, "parquet.page.size.row.check.min": 1}

#: A single space between other characters: no token of either kind reaches across its left side.
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: The words that byte-level tokenizers tell apart before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Merging by ranks takes time with the square of a word's length, so longest words go another way.
_LONG_RUN = re.compile(r"\S{1000}")

_FRAGMENT = "ok boolean, met boolean, head_a array<int>, head_b array<int>, groups string, n_groups long, n_a long, n_b long, links binary, tail_a array<int>, tail_b array<int>"
_SLICE = "doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, n_links array<long>, pairs array<long>, counts array<long>, which binary"
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


_NONE = np.zeros(0, np.int64)


@dataclass
class Fragment:
    """The alignment of a stretch of text. A token belongs to the stretch it ends in.

    ``head`` holds the ids (of A, of B) up to the first end that both share, or all
    if they share none (``met`` is false then); ``groups`` is the text of the whole
    groups after it, ``links`` their overlapping pairs as ``a << 32 | b``, and
    ``tail`` the ids after the last shared end. Where a tokenizer doesn't give the
    text back, nothing is ``ok``.
    """

    met: bool = False
    head: tuple[np.ndarray, np.ndarray] = (_NONE, _NONE)
    groups: str = ""
    n_groups: int = 0
    n_a: int = 0
    n_b: int = 0
    links: np.ndarray = field(default_factory=lambda: _NONE)
    tail: tuple[np.ndarray, np.ndarray] = (_NONE, _NONE)
    ok: bool = True


def _both(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([x[0], y[0]]), np.concatenate([x[1], y[1]])


def _links(a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """Pairs of tokens that overlap: one for each place where either ends."""
    ends = np.union1d(ends_a, ends_b)
    return a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]


class Aligner:
    """Aligns stretches of text under a byte-level tokenizer (A) and a piece model (B)."""

    def __init__(self, path_a: str, path_b: str):
        self.a, self.fast = Tokenizer.from_file(path_a), None
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        spelled = {letter: byte for byte, letter in _byte_letters().items()}
        names = [self.a.id_to_token(k) for k in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(map(spelled.get, name)) if spelled.keys() >= set(name) else name.encode() for name in names]
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.size_a, self.size_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        self.text = [f"{k}{end}" for n, ends in ((len(names), ",|"), (len(pieces), ",;")) for k in range(n) for end in ends]
        # Stretches can begin at words unless a piece reaches across a word's beginning.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        with open(path_a, encoding="utf-8") as file:
            self.fast = _same_by_ranks(json.load(file), self.bytes_a)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a space and the text under A and B; none if either doesn't give the bytes back."""
        spaced = " " + text
        if self.fast is None or _LONG_RUN.search(text):
            a = np.array(self.a.encode(spaced, add_special_tokens=False).ids, np.int64)
        else:
            a = self.fast.encode_to_numpy(spaced).astype(np.int64)
        b, raw = self.b.encode(text), spaced.encode()
        if b"".join(map(self.bytes_a.__getitem__, a.tolist())) != raw or b"".join(map(self.bytes_b.__getitem__, b)) != raw:
            return None
        return a, np.array(b, np.int64)

    def stretch(self, text: str) -> Fragment:
        """The fragment of a space and the text."""
        found = self.encode(text)
        return Fragment(ok=False) if found is None else self.fragment(*found)

    def fragment(self, a: np.ndarray, b: np.ndarray, start_a: int = 0, start_b: int = 0) -> Fragment:
        """The fragment of consecutive tokens; the first of A and of B may begin at different bytes."""
        ends_a, ends_b = start_a + np.cumsum(self.size_a[a]), start_b + np.cumsum(self.size_b[b])
        at = np.searchsorted(ends_b, ends_a)
        shared = np.flatnonzero(np.append(ends_b, -1)[at] == ends_a)
        if not len(shared):
            return Fragment(head=(a, b))
        # Numbers of tokens up to each shared end.
        cuts_a, cuts_b = shared + 1, at[shared] + 1
        (i, j), (k, m) = (cuts_a[0], cuts_b[0]), (cuts_a[-1], cuts_b[-1])
        links = _links(a[i:k], ends_a[i:k], b[j:m], ends_b[j:m])
        return Fragment(True, (a[:i], b[:j]), self._groups(a[i:k], b[j:m], np.diff(cuts_a), np.diff(cuts_b)), len(shared) - 1, int(k - i), int(m - j), links, (a[k:], b[m:]))

    def _groups(self, a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> str:
        """The text of whole groups with these numbers of tokens."""
        last_a, last_b = (np.zeros(len(x), np.int64) for x in (a, b))
        last_a[np.cumsum(sizes_a) - 1] = last_b[np.cumsum(sizes_b) - 1] = 1
        order = np.zeros(len(a) + len(b), np.int64)
        # Before a group's A tokens stand the B tokens of all earlier groups, before its B tokens its own A tokens too.
        order[np.arange(len(a)) + np.repeat(np.cumsum(sizes_b) - sizes_b, sizes_a)] = 2 * a + last_a
        order[np.arange(len(b)) + np.repeat(np.cumsum(sizes_a), sizes_b)] = 2 * (len(self.bytes_a) + b) + last_b
        return "".join(map(self.text.__getitem__, order.tolist()))[:-1]

    def group(self, ids: tuple[np.ndarray, np.ndarray]) -> Fragment:
        """One whole group, from a shared end to the next."""
        a, b = ids
        links = _links(a, np.cumsum(self.size_a[a]), b, np.cumsum(self.size_b[b]))
        return Fragment(True, groups=self._groups(a, b, np.array([len(a)]), np.array([len(b)])), n_groups=1, n_a=len(a), n_b=len(b), links=links)

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches."""
        if not (left.ok and right.ok):
            return Fragment(ok=False)
        if not left.met:
            return replace(right, head=_both(left.head, right.head))
        if not right.met:
            return replace(left, tail=_both(left.tail, right.head))
        parts = [x for x in (left, self.group(_both(left.tail, right.head)), right) if x.n_groups]
        return Fragment(True, left.head, ";".join(x.groups for x in parts), sum(x.n_groups for x in parts), sum(x.n_a for x in parts), sum(x.n_b for x in parts),
                        np.concatenate([x.links for x in parts]), right.tail)

    def whole(self, fragment: Fragment) -> Fragment:
        """A document's groups: it begins at a shared end, so what is open at its head is a group."""
        return self.join(Fragment(True), fragment)


def _same_by_ranks(file: dict, tokens: list[bytes]) -> tiktoken.Encoding | None:
    """The same byte-level tokenizer in a faster library, if its merges are in the order of their ids."""
    model, split = file["model"], file["pre_tokenizer"] or {}
    plain = file["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if not plain or [model["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
        return None
    ranks = {tokens[k]: k for k in model["vocab"].values() if k < 256 + len(merged)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte of UTF-8 text."""
    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    sample = map(chr, [*range(0x800), *range(0x800, 0xD800, 0x400), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x10000)])
    letters = {byte: letter for c in sample for byte, letter in zip(c.encode(), "".join(x for x, _ in spell(c)))}
    # Bytes that UTF-8 never has are written as the character of their number; vocabularies list them too.
    return {byte: letters.get(byte, chr(byte)) for byte in range(256)}


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(paths: tuple[str, str]) -> Aligner:
    """One aligner for each worker process, which loads the vocabularies once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if paths not in _aligners:
        _aligners[paths] = Aligner(*paths)
    return _aligners[paths]


def _packed(documents: Iterator[tuple[int | None, Fragment]]) -> Iterator[pa.RecordBatch]:
    """Aligned documents in slices, one row each."""
    rows, links, held = [], [], 0

    def packed() -> pa.RecordBatch:
        pairs, which, counts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
        columns = [*([list(c)] for c in zip(*rows)), [pairs], [counts], [to_planes(which.astype(np.uint32))]]
        longs = pa.list_(pa.int64())
        types = [longs] * 4 + [pa.list_(pa.string()), longs, longs, longs, pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _names(_SLICE))

    for doc_id, found in documents:
        whole = found.ok and found.n_groups and not len(found.tail[0]) and not len(found.tail[1])
        found = found if whole else Fragment()
        rows.append((doc_id, found.n_a, found.n_b, found.n_groups, sha256(found.groups.encode()).hexdigest() if whole else "", len(found.links)))
        links.append(found.links)
        held += len(found.links) + 1
        if held >= SLICE_LINKS:
            yield packed()
            rows, links, held = [], [], 0
    if rows:
        yield packed()
    give_back()


def _slices(documents: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Slices of documents (doc_id, text) that one stretch holds."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(paths)
        texts = ((doc_id, text.as_py()) for batch in batches for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]))
        yield from _packed((doc_id, aligner.whole(aligner.stretch(text)) if text else Fragment(ok=False)) for doc_id, text in texts)

    return documents.mapInArrow(work, _SLICE)


def _row(fragment: Fragment) -> dict:
    return {"ok": fragment.ok, "met": fragment.met, "head_a": fragment.head[0].tolist(), "head_b": fragment.head[1].tolist(), "groups": fragment.groups, "n_groups": fragment.n_groups,
            "n_a": fragment.n_a, "n_b": fragment.n_b, "links": fragment.links.tobytes(), "tail_a": fragment.tail[0].tolist(), "tail_b": fragment.tail[1].tolist()}


def _read(row: dict) -> Fragment:
    ids = {c: np.array(row[c], np.int64) for c in ("head_a", "head_b", "tail_a", "tail_b")}
    return Fragment(row["met"], (ids["head_a"], ids["head_b"]), row["groups"], row["n_groups"], row["n_a"], row["n_b"], np.frombuffer(row["links"], np.int64),
                    (ids["tail_a"], ids["tail_b"]), row["ok"])


_FRAGMENT_TYPES = pa.schema([("document", pa.int64()), ("part", pa.int64()), ("doc_id", pa.int64()), ("ok", pa.bool_()), ("met", pa.bool_()), ("head_a", pa.list_(pa.int32())),
                             ("head_b", pa.list_(pa.int32())), ("groups", pa.string()), ("n_groups", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                             ("links", pa.binary()), ("tail_a", pa.list_(pa.int32())), ("tail_b", pa.list_(pa.int32()))])


def _long_slices(documents: DataFrame, paths: tuple[str, str], stretch_chars: int) -> DataFrame:
    """Slices of documents (doc_id, text) longer than a stretch, joined from fragments."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word = _aligner(paths).by_word
        for batch in batches:
            for document, doc_id, text in zip(*(batch[c].to_pylist() for c in ("document", "doc_id", "text"))):
                begin = part = 0
                while begin is not None:
                    found = _CUT.search(text, begin + stretch_chars) if by_word else None
                    yield pa.RecordBatch.from_pydict({"document": [document], "part": [part], "doc_id": pa.array([doc_id], pa.int64()), "text": [text[begin : found and found.start()]]})
                    begin, part = found and found.end(), part + 1

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(paths)
        for batch in batches:
            for row in batch.to_pylist():
                fragment = aligner.stretch(row.pop("text"))
                yield pa.RecordBatch.from_pylist([row | _row(fragment)], _FRAGMENT_TYPES)
        give_back()

    def join(rows: pa.Table) -> pa.Table:
        aligner, parts = _aligner(paths), sorted(rows.to_pylist(), key=lambda r: r["part"])
        joined = reduce(aligner.join, map(_read, parts))
        first = parts[0]
        return pa.Table.from_pylist([{"document": first["document"], "part": first["part"] // FAN, "doc_id": first["doc_id"]} | _row(joined)], _FRAGMENT_TYPES)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(paths)
        rows = (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(len(batch)))
        yield from _packed((row["doc_id"], aligner.whole(_read(row))) for row in rows)

    schema = f"document long, part long, doc_id long, {_FRAGMENT}"
    # Saved, because the numbers given to documents must not change if a task runs again.
    numbered = documents.select(F.monotonically_increasing_id().alias("document"), "doc_id", "text")
    stretches = _saved(numbered.mapInArrow(cut, "document long, part long, doc_id long, text string"), "text-stretches")
    parts = (stretches.agg(F.max("part")).first()[0] or 0) + 1
    fragments = stretches.repartition("document", "part").mapInArrow(align, schema)
    while parts > 1:
        fragments = fragments.groupBy("document", F.floor(F.col("part") / FAN).alias("next")).applyInArrow(join, schema)
        parts = -(-parts // FAN)
    return fragments.mapInArrow(pack, _SLICE)


def _saved(table: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(table.sparkSession, name)
    table.write.options(compression="zstd", **_SMALL_BLOCKS).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def pair_counts(slices: DataFrame) -> DataFrame:
    """How many links of the collection hold each pair of ids, and the most that any pair with the same B id has."""
    counts = slices.select(F.explode(F.arrays_zip("pairs", "counts")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.counts").alias("n"))
    # At most one row for each id of A in a window.
    return counts.withColumn("most", F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))))


def align_tokens(documents: DataFrame, path_a: str, path_b: str, *, stretch_chars: int = STRETCH_CHARS) -> DataFrame:
    """Aligns the tokens of a byte-level tokenizer (A) and a piece model (B) in every document.

    ``documents`` has ``doc_id`` and ``text``; both tokenizers read a space and the
    text. Returns one row per row: ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (overlapping pairs), ``n_best`` (links to the A id that
    most often overlaps their B id in the collection, ties included), ``count_sum``
    (over links, how many links of the collection hold their pair) and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that either tokenizer doesn't give back byte for
    byte, has no tokens: zeros and an empty digest.
    """
    paths = (path_a, path_b)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    long = F.coalesce(F.length("text") > stretch_chars, F.lit(False))
    slices = _slices(texts.where(~long), paths).union(_long_slices(texts.where(long), paths, stretch_chars))
    slices = _saved(slices.withColumn("slice", F.monotonically_increasing_id()), "aligned-slices")
    asked = slices.select("slice", F.explode("pairs").alias("pair")).join(pair_counts(slices), "pair").select(F.col("slice").alias("asking"), "pair", "n", (F.col("n") == F.col("most")).alias("best"))

    def score(slice_rows: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy())
        n, best = counts["n"].to_numpy()[order], counts["best"].to_numpy()[order]
        which = all_planes(slice_rows["which"], "u4")
        own = {c: slice_rows[c].combine_chunks().flatten() for c in _names(_SLICE)[:6]}
        ends = np.concatenate([[0], np.cumsum(own["n_links"].to_numpy())])

        def sums(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values[which], dtype=np.int64)]) if len(which) else np.zeros(1, np.int64)
            return total[ends[1:]] - total[ends[:-1]]

        return pa.table(own | {"n_best": sums(best), "count_sum": sums(n)}).select(_names(_RESULT))

    packed = slices.select("slice", *_names(_SLICE)[:6], "which")
    return packed.groupBy("slice").cogroup(asked.groupBy("asking")).applyInArrow(score, _RESULT)
