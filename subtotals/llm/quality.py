"""Text quality by nearest-neighbour voting in a latent-semantic space.

A text becomes a vector of TF-IDF weights of its terms, projected on the leading singular
vectors of the labelled texts' matrix. Its terms are its words, and the shapes of its tokens
and of neighbouring tokens ("Aa," or "AA!"), which tell prose from menus, shouting and debris
in any language. Words and shapes have a fixed share of a text's weight each, so many
different words can't drown the shapes. Each text is compared with every labelled vector (a bounded table that goes
to every task) by exact cosine, in blocks, and the most similar ones vote for their label
with their similarity. Of labelled texts that are equally near at the last place any may vote.

Null and empty texts have no terms; their score is the share of good labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtotals.llm import text_bytes
from subtotals.llm.sampling import bounded_sample

SHAPES = 2048
WORDS = 2048
TERMS = SHAPES + WORDS
#: Share of a text's squared weight that its words have; its shapes have the rest.
WORD_SHARE = 0.3
BLOCK = 512

_LETTERS = text_bytes.byte_table(lower_case=True)

_SHAPE = text_bytes.byte_table(lower_case=False, word="visible")
_SHAPE[97:123] = ord("a")
_SHAPE[0x80:] = ord("a")
_SHAPE[65:91] = ord("A")
_SHAPE[48:58] = ord("0")


def term_counts(texts: pa.Array):
    """Yield (first row, matrix [text, hashed term] of counts) for slices of the column.

    The first ``SHAPES`` terms are shapes, the others words.
    """
    for row, data, offsets in text_bytes.slices(texts):
        shape = _SHAPE[data]
        keep = np.ones(len(shape), bool)
        keep[1:] = shape[1:] != shape[:-1]  # a run of one class counts once
        keep[offsets[:-1][offsets[:-1] < len(shape)]] = True
        ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
        w = text_bytes.words(data[keep], ends, _SHAPE)
        pair = text_bytes.mix(w.hash[:-1] * np.uint64(3) + w.hash[1:])
        same = w.text[:-1] == w.text[1:]
        plain = text_bytes.words(data, offsets, _LETTERS)
        text = np.concatenate([w.text, w.text[:-1][same], plain.text])
        shapes = np.concatenate([w.hash, pair[same]]) % np.uint64(SHAPES)
        term = np.concatenate([shapes, plain.hash % np.uint64(WORDS) + np.uint64(SHAPES)]).astype(np.int64)
        n = len(offsets) - 1
        for at in range(0, n, BLOCK):
            inside = (text >= at) & (text < at + BLOCK) if n > BLOCK else slice(None)
            size = min(BLOCK, n - at)
            yield row + at, np.bincount((text[inside] - at) * TERMS + term[inside], minlength=size * TERMS).reshape(size, TERMS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def term_weights(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights [text, term]; shapes and words have their shares of each text."""
    weights = (np.log1p(counts) * idf).astype(np.float32)
    weights[:, :SHAPES] = _unit(weights[:, :SHAPES]) * np.float32((1 - WORD_SHARE) ** 0.5)
    weights[:, SHAPES:] = _unit(weights[:, SHAPES:]) * np.float32(WORD_SHARE**0.5)
    return weights


def leading_axes(rows: np.ndarray, dimensions: int, *, rounds: int = 12) -> np.ndarray:
    """The leading right singular vectors of ``rows`` as columns, by subspace iteration."""
    axes = np.random.default_rng(7).normal(size=(rows.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(rounds):
        axes, _ = np.linalg.qr(rows.T @ (rows @ axes))
    _, _, turn = np.linalg.svd(rows @ axes, full_matrices=False)
    return np.ascontiguousarray((axes @ turn.T)[:, :dimensions])


@dataclass(frozen=True)
class QualityModel:
    """``idf`` by term, ``axes`` [term, dimension], unit ``vectors`` of labelled texts and their ``labels``."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        return _unit(term_weights(counts, self.idf) @ self.axes)

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return out
        k = min(self.neighbours, len(self.labels))
        for row, counts in term_counts(texts):
            cosine = self.project(counts) @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 8
            votes = (weight * self.labels[near]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)
            voted = (counts.sum(axis=1) > 0) & (weight.sum(axis=1) > 1e-12)
            out[row : row + len(counts)][voted] = votes[voted]
        return np.clip(out, 0, 1)

    def quality(self, text: Column) -> Column:
        """Score from 0 to 1; higher means that the label 1 is likelier."""
        model = self

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(model.score(texts))

        return score(text)


def inverse_document_frequency(texts: DataFrame) -> np.ndarray:
    """log((n + 1) / (texts with the term + 1)) + 1 by hashed term, over all texts."""

    def per_task(batches):
        n, having = 0, np.zeros(TERMS, np.int64)
        for batch in batches:
            n += len(batch)
            for _, counts in term_counts(batch.column(0)):
                having += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(np.append(having, n))], ["term", "n"])

    total = np.zeros(TERMS + 1)
    for r in texts.select("text").mapInArrow(per_task, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[r.term] = r.n
    return np.log((total[-1] + 1) / (total[:-1] + 1)) + 1


def fit(documents: DataFrame, labelled: DataFrame, *, max_rows: int = 4_000, dimensions: int = 48, neighbours: int = 15) -> QualityModel:
    """Term frequencies come from all ``documents`` (text); about ``max_rows`` rows of
    ``labelled`` (doc_id, text, quality 0/1) become the labelled vectors."""
    idf = inverse_document_frequency(documents)

    def matrix(batches):
        for batch in batches:
            for row, counts in term_counts(batch.column("text")):
                text, term = np.nonzero(counts)
                ends = np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (term, counts[text, term])]
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(row, len(counts)), *lists], ["quality", "terms", "counts"])

    sample = bounded_sample(labelled.where("quality is not null"), "doc_id", max_rows)
    rows = sample.select("text", F.col("quality").cast("int").alias("quality")).mapInArrow(matrix, "quality int, terms array<int>, counts array<int>").toArrow()
    labels = rows.column("quality").to_numpy().astype(np.float32)
    terms, counts = (rows.column(x).combine_chunks() for x in ("terms", "counts"))
    dense = np.zeros((len(labels), TERMS), np.float32)
    text = np.repeat(np.arange(len(labels)), terms.value_lengths().to_numpy())
    dense[text, terms.flatten().to_numpy()] = counts.flatten().to_numpy()
    dense = term_weights(dense, idf)
    axes = leading_axes(dense, dimensions)
    vectors = _unit(dense @ axes)
    return QualityModel(idf, axes, vectors, labels, neighbours)
