"""Toxicity by a support vector machine over a gap-tolerant string kernel.

Two words are alike if they share subsequences of three characters; a
subsequence counts less the further it is spread, so an insult is still
recognised with characters inserted, replaced or left out. The kernel is reduced
to a few landmark words (Nyström), on which a linear machine is trained with the
words of labelled texts. As every step is linear in the subsequences, the trained
machine folds into one table of subsequence weights: scoring a word is a few
look-ups. A text is judged by its most toxic words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.llm.labelled import labelled_sample
from tillroll.llm.packed import FOLDED, IS_SPACE, Texts, pieces

#: Places of a subsequence's second and third character after its first, within a span of five.
_SPAN = 5
_SPREADS = [(a, b) for b in range(2, _SPAN) for a in range(1, b)]
#: What each character that a subsequence skips costs.
DECAY = 0.6
#: Characters of a word that are looked at; longer words are looked at in full by overlapping parts.
PART, STEP = 24, 20
_EDGE = 1
_CODE = (np.arange(256) & 127).astype(np.int32)
_CODE[ord("A") : ord("Z") + 1] += 32
CODES = 1 << 21
_TOP = 4


def _subsequences(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and weights of every subsequence of each row of characters (0 after a word's end)."""
    n, width = words.shape
    codes, weights = [], []
    for a, b in _SPREADS:
        x, y, z = words[:, : width - b], words[:, a : width - b + a], words[:, b:]
        codes.append(x << 14 | y << 7 | z)
        weights.append(np.where(z > 0, np.float32(DECAY ** (b - 2)), np.float32(0)))
    weights = np.concatenate(weights, axis=1)
    # Divided by its length, so that long words aren't alike to everything.
    return np.concatenate(codes, axis=1), weights / np.maximum(np.sqrt((weights**2).sum(axis=1, keepdims=True)), 1e-9)


@dataclass
class Words:
    """The different words of some texts: characters between edge marks, and which words each text has."""

    characters: np.ndarray
    texts: np.ndarray
    words: np.ndarray


def different_words(texts: Texts) -> Words:
    """Single characters in a row count as one word with gaps, so spelling an insult out doesn't hide it."""
    data = texts.data.copy()
    space = np.concatenate([[True], IS_SPACE[data], [True]])
    alone = np.concatenate([[False], ~space[1:-1] & space[:-2] & space[2:], [False]])
    data[space[1:-1] & alone[:-2] & alone[2:]] = ord("-")
    texts = Texts(data, texts.offsets)
    hashes, rows, starts = texts.spans(FOLDED)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    ends = np.minimum(np.append(starts[1:], len(data)), texts.offsets[1:][rows] if len(rows) else 0)
    begin, size = starts[first], (ends - starts)[first]
    # White space after a word isn't part of it; parts of a long word stand for the word together.
    parts = np.maximum(1, -(-(size - PART) // STEP) + 1)
    owner = np.repeat(np.arange(len(first)), parts)
    at = begin[owner] + STEP * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
    place = at[:, None] + np.arange(PART + 1)
    inside = place < (begin + size)[owner][:, None]
    own = np.where(inside, _CODE[data[np.minimum(place, max(0, len(data) - 1))]], 0)
    blank = np.where(inside, IS_SPACE[data[np.minimum(place, max(0, len(data) - 1))]], True)
    own = np.where(np.logical_or.accumulate(blank, axis=1), 0, own)
    characters = np.zeros((len(own), PART + 2), np.int32)
    characters[:, 0] = np.where(at == begin[owner], _EDGE, 0)
    characters[:, 1:] = own
    length = (own > 0).sum(axis=1)
    ended = np.flatnonzero(length <= PART)
    characters[ended, length[ended] + 1] = _EDGE
    pairs = np.unique(rows * np.int64(max(1, len(first))) + which)
    text, word = pairs // max(1, len(first)), pairs % max(1, len(first))
    # From words to their parts.
    many = parts[word]
    begins = (np.cumsum(parts) - parts)[word]
    return Words(characters, np.repeat(text, many), np.repeat(begins - np.cumsum(many) + many, many) + np.arange(many.sum()))


def _strongest(margins: np.ndarray, words: Words, n: int) -> np.ndarray:
    """For each text: its highest word margins, and the number of words above 0 (log)."""
    own = margins[words.words]
    order = np.lexsort((-own, words.texts))
    text, own = words.texts[order], own[order]
    rank = np.arange(len(text)) - np.searchsorted(text, text)
    found = np.full((n, _TOP), -1.5)
    kept = rank < _TOP
    found[text[kept], rank[kept]] = np.clip(own[kept], -1.5, 1.5)
    return np.column_stack([found, np.log1p(np.bincount(text[own > 0], minlength=n))])


@dataclass
class ToxicWords:
    """Subsequence weights and offset of the word machine, and how texts are judged by their strongest words."""

    weights: np.ndarray
    offset: float
    judge: np.ndarray

    def margins(self, characters: np.ndarray) -> np.ndarray:
        found = np.full(len(characters), self.offset)
        length = (characters > 0).sum(axis=1)
        # Words of a length together, so that short ones aren't padded to the longest.
        for rows in np.array_split(np.argsort(length, kind="stable"), len(length) // 8192 + 1):
            if len(rows):
                codes, weights = _subsequences(characters[rows, : max(_SPAN, length[rows[-1]])])
                found[rows] += np.einsum("nk,nk->n", self.weights[codes], weights)
        return found

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = []
        for _, piece in pieces(texts):
            words = different_words(piece)
            strongest = _strongest(self.margins(words.characters), words, len(piece))
            found.append(1 / (1 + np.exp(-np.column_stack([strongest, np.ones(len(piece))]) @ self.judge)))
        return np.concatenate(found or [np.zeros(0)])


def _disguised(characters: np.ndarray, rng: np.random.Generator, inserted: bool) -> np.ndarray:
    """Words with a sign or letter put after one of their characters, or in its place."""
    out = characters.copy()
    length = (characters > 0).sum(axis=1)
    for row, size in enumerate(length.tolist()):
        k = int(rng.integers(2, max(3, size - 1)))
        if inserted:
            out[row, k + 1 :] = characters[row, k:-1]
        out[row, k] = rng.choice(list(b"-*.x0"))
    return out


def _newton(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, hinge: bool) -> np.ndarray:
    """A linear machine (squared hinge loss) or a logistic regression, by Newton's method; y is -1 or 1."""
    x = np.column_stack([x, np.ones(len(x))])
    v = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    for _ in range(30):
        z = y * (x @ v)
        if hinge:
            slope, bend = -2 * y * np.maximum(1 - z, 0), 2.0 * (z < 1)
        else:
            p = 1 / (1 + np.exp(np.clip(z, -30, 30)))
            slope, bend = -y * p, p * (1 - p)
        step = np.linalg.solve(x.T @ (x * (bend * weight)[:, None]) + ridge, x.T @ (slope * weight) + ridge @ v)
        v -= step
        if np.abs(step).max() < 1e-6:
            break
    return v


def fit_words(texts: pa.Array, toxic: np.ndarray, *, share: float = 0.5, landmarks: int = 160, rounds: int = 3, seed: int = 5) -> ToxicWords:
    """Learns from labelled texts which words are toxic, and how many of them make a text so.

    Only texts are labelled, so the words to learn from are found in turns: first
    those that toxic texts have far more often, then those that the machine itself
    rates highest in each toxic text, against the highest-rated of the others.
    ``share`` is the share of toxic texts to expect. With one class only, every
    score is that share.
    """
    toxic = np.asarray(toxic) > 0
    if toxic.all() or not toxic.any():
        return ToxicWords(np.zeros(CODES, np.float32), 0.0, np.append(np.zeros(_TOP + 1), np.log(max(share, 1e-3) / max(1 - share, 1e-3))))
    rng = np.random.default_rng(seed)
    array = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    words = different_words(next(pieces(array, 1 << 40))[1])
    n = len(words.characters)
    bad = np.bincount(words.words[toxic[words.texts]], minlength=n)
    good = np.bincount(words.words[~toxic[words.texts]], minlength=n)
    odds = np.log((bad + 0.1) / toxic.sum()) - np.log((good + 0.1) / (~toxic).sum())
    telling = np.argsort(-odds * np.sqrt(bad), kind="stable")
    chosen = np.concatenate([telling[: landmarks // 2], rng.choice(n, min(n, landmarks // 2), replace=False)])
    codes, weights = _subsequences(words.characters[chosen])
    # Column 0 stands for all subsequences that no landmark has.
    used = np.unique(codes[weights > 0])
    column = np.zeros(CODES, np.int32)
    column[used] = np.arange(1, len(used) + 1)
    table = np.zeros((len(chosen), len(used) + 1))
    np.add.at(table, (np.arange(len(chosen))[:, None], column[codes]), weights)
    table[:, 0] = 0
    values, basis = np.linalg.eigh(table @ table.T)
    root = basis[:, values > 1e-4] / np.sqrt(values[values > 1e-4])
    latent = table.T @ root

    def placed(characters: np.ndarray) -> np.ndarray:
        codes, weights = _subsequences(characters)
        return np.stack([w @ latent[column[c]] for c, w in zip(codes, weights)])

    score = odds * np.sqrt(bad)
    model = None
    for _ in range(rounds):
        # The two strongest words of each text, and any words of texts that aren't toxic.
        own = score[words.words]
        order = np.lexsort((-own, words.texts))
        text, word = words.texts[order], words.words[order]
        top = np.arange(len(text)) - np.searchsorted(text, text) < 2
        positive = np.unique(word[top & toxic[text]])
        positive = positive[odds[positive] > 1]
        usual = np.setdiff1d(np.concatenate([word[top & ~toxic[text]], rng.choice(n, min(n, 4000), replace=False)]), positive)
        usual = usual[odds[usual] < 1]
        if not len(positive) or not len(usual):
            break
        # Toxic words are also learned with a character inserted or replaced.
        plain = words.characters[positive]
        toxic_words = np.concatenate([plain, *(_disguised(plain, rng, inserted) for inserted in (True, True, False))])
        y = np.repeat([1.0, -1.0], [len(toxic_words), len(usual)])
        v = _newton(placed(np.concatenate([toxic_words, words.characters[usual]])), y,
                    np.where(y > 0, len(y) / len(toxic_words), len(y) / len(usual)) / 2, 1.0, hinge=True)
        learned = np.zeros(CODES, np.float32)
        learned[used] = (latent @ v[:-1])[1:]
        model = ToxicWords(learned, float(v[-1]), np.zeros(_TOP + 2))
        score = np.concatenate([model.margins(words.characters[k : k + 50_000]) for k in range(0, n, 50_000)])
    if model is None:
        return fit_words(texts, np.zeros(len(toxic)), share=share)
    strongest = _strongest(score, words, len(toxic))
    weight = np.where(toxic, share / toxic.mean(), (1 - share) / (~toxic).mean())
    model.judge = _newton(strongest, np.where(toxic, 1.0, -1.0), weight, 0.1, hinge=False)
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, label: str = "toxic", per_class: int = 2000) -> ToxicWords:
    """Fits on at most ``per_class`` labelled documents of either class."""
    share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
    sample = labelled_sample(documents, labels, label, per_class).orderBy("doc_id").toArrow()
    return fit_words(sample["text"], sample["label"].to_numpy(), share=0.5 if share is None else share)


def score_toxicity(documents: DataFrame, model: ToxicWords, score: str = "toxicity") -> DataFrame:
    """All columns of ``documents`` and a score from 0 to 1, higher for likelier toxic.

    Whole texts are scored. Null and empty texts have no toxic word and score
    lowest; equal texts get equal scores; an existing column of the score's name is
    replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def judged(text: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(text), pa.float64())

    return documents.withColumn(score, judged("text"))
