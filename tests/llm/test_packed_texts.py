"""Word hashing, text counts and token blocks against plain Python."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.packed import FOLDED, PLAIN, from_planes, pieces, to_planes
from tillroll.llm.text_stats import STATS, describe
from tillroll.llm.token_blocks import pack, unpack

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXT = st.text(st.sampled_from("ab AB\n\t\r\x1fé中😀|$."), max_size=60)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), max_size=8), st.integers(1, 40))
def test_words_have_equal_hashes_only_if_they_are_equal(texts, piece_bytes):
    found = []
    for row, piece in pieces(pa.array(texts, pa.string()), piece_bytes):
        hashes, rows, _ = piece.spans(PLAIN)
        found += zip((rows + row).tolist(), hashes.tolist())
    words = [(k, word) for k, text in enumerate(texts) for word in WORD.findall(text or "")]
    assert [k for k, _ in found] == [k for k, _ in words]
    assert len({h for _, h in found}) == len({w for _, w in words}) == len(set(zip((h for _, h in found), (w for _, w in words))))


def test_folded_words_ignore_the_case_of_ascii_letters_only():
    _, piece = next(pieces(pa.array(["The THE the é É"])))
    assert len(set(piece.spans(FOLDED)[0].tolist())) == 3


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_counts_match_a_plain_count(texts):
    _, piece = next(pieces(pa.array(texts), 1 << 20))
    found = describe(piece)
    for k, text in enumerate(texts):
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        plain = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
                 "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_echoes": sum(a == b for a, b in zip(words, words[1:])),
                 "n_upper": len(re.findall("[A-Z]", text)), "n_marks": len(re.findall("[!?.,;:]", text)), "n_lines": text.count("\n") + 1}
        assert {name: int(found[name][k]) for name in STATS} == plain


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2**32 - 1])
def test_blocks_give_their_values_back(n, top):
    rng = np.random.default_rng(n)
    values = rng.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
    values[::19] = rng.integers(0, 2**32 - 1, len(values[::19]))
    packed = pack(values)
    assert (unpack(packed) == values).all()
    assert (unpack(packed, 1, 2) == values[256:512]).all()


def test_outliers_dont_widen_a_block():
    values = np.arange(256, dtype=np.uint32) % 16
    narrow = len(pack(values))
    values[[3, 90]] = 4_000_000_000
    assert len(pack(values)) == narrow + 2 * 5


def test_byte_planes_give_their_values_back():
    values = np.array([0, 1, 2**63 + 5], np.uint64)
    assert (from_planes(pa.scalar(to_planes(values)), "u8") == values).all()
