"""Document quality by the votes of the nearest labelled documents.

A text is a bag of terms: pairs of neighbouring character kinds (a letter, an
upper-case letter, a digit, each sign by itself) and words that repeat the one
before or lie in repeated runs. Terms are weighted by TF-IDF, reduced to a few
latent dimensions by a singular value decomposition of the labelled sample, and
compared by cosine. The labelled vectors are bounded by a parameter, so they are
broadcast; every document is compared with all of them, exactly, a block of
documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillroll.llm.labelled import labelled_sample
from tillroll.llm.packed import IS_SPACE, PLAIN, Texts, give_back, pieces
from tillroll.llm.text_stats import echoes, repeated_words

#: Character kinds: white space, other letters, upper case, digits, bytes of non-ASCII characters, then each ASCII sign.
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_KIND = np.ones(256, np.int64)
_KIND[IS_SPACE] = 0
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[128:] = 4
_KIND[list(_SIGNS)] = 5 + np.arange(len(_SIGNS))
_KINDS = 5 + len(_SIGNS)
TERMS = _KINDS * _KINDS + 2

#: Documents compared with the labelled vectors at once.
BLOCK = 512


def term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A row of term counts for each text, and the number of terms it has in all."""
    n = len(texts)
    kinds = _KIND[texts.data]
    rows = np.repeat(np.arange(n), np.diff(texts.offsets))
    pairs = (rows * TERMS)[1:] + kinds[:-1] * _KINDS + kinds[1:]
    counts = np.bincount(pairs[rows[1:] == rows[:-1]], minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
    words, word_rows, _ = texts.spans(PLAIN)
    counts[:, -1] = np.bincount(word_rows[echoes(words, word_rows)], minlength=n)
    counts[:, -2] = repeated_words(texts, words, word_rows)
    return counts, np.diff(texts.offsets)


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """Term frequencies of the column's texts, a block of rows at a time."""
    for _, texts in pieces(column):
        for k in range(0, len(texts), BLOCK):
            offsets = texts.offsets[k : k + BLOCK + 1]
            counts, size = term_counts(Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]))
            yield np.log1p(1000 * counts / np.maximum(size, 1)[:, None])


@dataclass
class QualityVotes:
    """Latent vectors of labelled documents, and how to place other texts among them."""

    weights: np.ndarray  # terms x dimensions, with the terms' inverse document frequencies
    vectors: np.ndarray  # labelled documents x dimensions, each of length 1
    labels: np.ndarray
    neighbours: int
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Share of label 1 among each text's nearest labelled documents, weighted by similarity."""
        return np.concatenate([self._vote(_unit(block @ self.weights)) for block in _blocks(texts)] or [np.zeros(0)])

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        k = min(self.neighbours, len(self.labels))
        if not k:
            return np.full(len(vectors), self.prior)
        cosine = vectors @ self.vectors.T
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        # Similarities crowd near 1; a high power lets the closest neighbours speak loudest.
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(float) ** 8
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[near]).sum(axis=1) / np.where(total > 0, total, 1), self.prior)


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def fit_votes(texts: pa.Array, labels: np.ndarray, *, dimensions: int = 48, neighbours: int = 15) -> QualityVotes:
    """Places labelled texts in the latent space. Without any label every score is 0.5."""
    if not len(labels):
        return QualityVotes(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), labels, neighbours, 0.5)
    terms = np.concatenate(list(_blocks(texts)))
    terms *= (idf := np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1)
    values, basis = np.linalg.eigh((terms.T @ terms).astype(float))
    basis = basis[:, np.argsort(-values)[:dimensions]].astype(np.float32)
    return QualityVotes(idf[:, None] * basis, _unit(terms @ basis), labels, neighbours, float(labels.mean()))


def fit_quality_votes(documents: DataFrame, labels: DataFrame, *, label: str = "quality", per_class: int = 1500) -> QualityVotes:
    """Fits on at most ``per_class`` labelled documents of either class."""
    sample = labelled_sample(documents, labels, label, per_class).orderBy("doc_id").toArrow()
    return fit_votes(sample["text"].combine_chunks(), sample["label"].to_numpy())


def score_quality(documents: DataFrame, model: QualityVotes, score: str = "score") -> DataFrame:
    """All columns of ``documents`` and a score from 0 to 1, higher for likelier label 1.

    Whole texts are scored. A null text counts as empty, and an empty text takes
    the labelled documents' mean label; equal texts get equal scores; an existing
    column of the score's name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def votes(text: pa.Array) -> pa.Array:
        try:
            return pa.array(shared.value.scores(text), pa.float64())
        finally:
            give_back()

    return documents.withColumn(score, votes("text"))
