"""Token alignment against a plain one, and fragments joined in any order."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.llm.token_alignment import Aligner, _saved, align_tokens

TEXTS = ["The quick brown fox doesn't jump", "", None, "a", " leading and  double   spaces ", "naïve Straße 中文字符 😀😀 été", "tabs\tand\nlines \n\n end", "12345 1.5 !!! ...",
         "a ▁ sign that stands for a space", "<|endoftext|> </s> <unk>", "no break 　wide", "x" * 3000, "repeat repeat repeat " * 40, "À Á la carte: où, õ, ÷, ý, þ, ÿ"]


@pytest.fixture(scope="module")
def paths():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def aligner(paths):
    return Aligner(*paths)


def plain(aligner, text):
    """Groups and links by walking over both token lists."""
    raw = (" " + (text or "")).encode()
    a, b = aligner.a.encode(raw.decode(), add_special_tokens=False).ids, aligner.b.encode(text or "")
    if not text or b"".join(aligner.bytes_a[k] for k in a) != raw or b"".join(aligner.bytes_b[k] for k in b) != raw:
        return 0, 0, [], []

    def spans(ids, texts):
        at = 0
        for k in ids:
            yield k, at, at + len(texts[k])
            at += len(texts[k])

    a, b = list(spans(a, aligner.bytes_a)), list(spans(b, aligner.bytes_b))
    ends = sorted({e for *_, e in a} & {e for *_, e in b})
    groups = [([k for k, _, e in a if lo < e <= hi], [k for k, _, e in b if lo < e <= hi]) for lo, hi in zip([0, *ends], ends)]
    return len(a), len(b), groups, [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]


@pytest.mark.parametrize("stretch_chars", [1 << 16, 9])
def test_every_document_equals_a_plain_alignment(spark, aligner, paths, stretch_chars):
    rows = [*enumerate(TEXTS), (3, "a"), (None, "The fox")]
    found = align_tokens(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_a int").repartition(3), *paths, stretch_chars=stretch_chars).collect()
    aligned = [(k, *plain(aligner, text)) for k, text in rows]
    counts = Counter(pair for *_, links in aligned for pair in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    expected = []
    for k, n_a, n_b, groups, links in aligned:
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        expected.append((k, n_a, n_b, len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                         sha256(text.encode()).hexdigest() if groups else ""))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_every_letter_of_western_europe_gets_the_ids_of_the_tokenizer(aligner):
    assert aligner.fast is not None
    for letter in map(chr, range(0xA1, 0x250)):
        text = f"a{letter}b {letter}"
        assert aligner.encode(text)[0].tolist() == aligner.a.encode(" " + text, add_special_tokens=False).ids, letter


def test_fragments_of_any_byte_ranges_join_in_any_order(aligner):
    rng = random.Random(5)
    text = "Unbelievable tokenizers disagree about antidisestablishmentarianism, naïvely: 中文字符 and 1234567 things"
    a, b = aligner.encode(text)
    whole = aligner.whole(aligner.fragment(a, b))
    ends_a, ends_b = np.cumsum(aligner.size_a[a]), np.cumsum(aligner.size_b[b])
    for _ in range(60):
        cuts = [0, *sorted(rng.sample(range(1, ends_a[-1]), rng.randint(1, 12))), ends_a[-1]]
        parts = []
        for lo, hi in zip(cuts, cuts[1:]):
            (i, k), (j, m) = (np.searchsorted(ends, [lo, hi], side="right") for ends in (ends_a, ends_b))
            parts.append(aligner.fragment(a[i:k], b[j:m], ends_a[i - 1] if i else 0, ends_b[j - 1] if j else 0))
        while len(parts) > 1:
            k = rng.randrange(len(parts) - 1)
            parts[k : k + 2] = [aligner.join(*parts[k : k + 2])]
        found = aligner.whole(parts[0])
        assert (found.groups, found.n_groups, found.n_a, found.n_b, found.links.tolist()) == (whole.groups, whole.n_groups, whole.n_a, whole.n_b, whole.links.tolist())


def test_an_empty_table_gives_no_rows(spark, paths):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *paths).collect() == []


def test_no_task_holds_many_large_rows_to_write_or_read_them(spark):
    letters = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(16_000)), lambda x: F.sha2(F.concat_ws("-", "id", x), 256)), "")
    (file,) = _saved(spark.range(0, 64, 1, 1).select("id", letters.alias("which")), "large-rows").inputFiles()
    found = pq.ParquetFile(file.removeprefix("file:")).metadata
    assert found.num_rows == 64
    assert max(found.row_group(k).num_rows for k in range(found.num_row_groups)) <= 40
