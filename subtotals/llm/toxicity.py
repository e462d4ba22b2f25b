"""Severity of abusive language by cumulative-link ordinal regression.

P(grade > k) = sigmoid(w . x - t_k): one weight per word serves all ordered thresholds
t_0 < t_1 < ... A text's features are the selected words and beginnings of words it holds, each counted once, so a
few abusive sentences in a long text weigh as much as in a short one. The result is the
expected severity, the sum of P(grade > k).

Null and empty texts hold no words and get the severity of a text without signals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtotals.llm import text_bytes
from subtotals.llm.sampling import bounded_sample

_WORD = text_bytes.byte_table(lower_case=True)
BEGINNING = 6
#: Chi-squared of a word from which its share of toxic texts is no accident among many words.
SIGNIFICANT = 20.0


def _sigmoid(z):
    return 0.5 * (1 + np.tanh(z / 2))


@dataclass(frozen=True)
class SeverityModel:
    """``words``: sorted hashes; ``weights``: theirs; ``thresholds``: ascending, one fewer than grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) for each text (rows) and threshold k (columns)."""
        score = np.zeros(len(texts))
        for row, data, offsets in text_bytes.slices(texts):
            text, place = _selected(data, offsets, self.words)
            score[row : row + len(offsets) - 1] = np.bincount(text, self.weights[place], len(offsets) - 1)
        return _sigmoid(score[:, None] - self.thresholds)

    def severity(self, text: Column) -> Column:
        """Struct of ``expected`` (expected grade) and ``p_toxic`` (probability of a grade above 0)."""
        model = self

        @F.arrow_udf("struct<expected: double, p_toxic: double>")
        def score(texts: pa.Array) -> pa.Array:
            p = model.above(texts)
            return pa.StructArray.from_arrays([pa.array(p.sum(axis=1)), pa.array(p[:, 0])], ["expected", "p_toxic"])

        return score(text)


def _features(data, offsets) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of the words of a slice and of their beginnings, which other forms share."""
    whole = text_bytes.words(data, offsets, _WORD)
    begun = text_bytes.words(data, offsets, _WORD, BEGINNING)
    long = whole.end - whole.start > BEGINNING
    return np.concatenate([whole.text, whole.text[long]]), np.concatenate([whole.hash, ~begun.hash[long]])


def _selected(data, offsets, vocabulary):
    """(text, place in the vocabulary) of the distinct vocabulary words of each text."""
    text, word = _features(data, offsets)
    if not len(vocabulary) or not len(word):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = text_bytes.short(word)
    place = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
    found = vocabulary[place] == word
    pairs = np.unique(text[found] * len(vocabulary) + place[found])
    return pairs // len(vocabulary), pairs % len(vocabulary)


def _telling_words(labelled: DataFrame, max_words: int, min_texts: int) -> np.ndarray:
    """Hashes of the words whose texts differ most in toxicity from the rest (chi-squared)."""

    def per_text(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for row, data, offsets in text_bytes.slices(batch.column("text")):
                text, h, _ = text_bytes.counts_by_text(*_features(data, offsets))
                words, at = np.unique(h, return_inverse=True)
                n = np.bincount(at, minlength=len(words))
                hits = np.bincount(at, toxic[row + text], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(hits)], ["word", "n", "hits"])

    totals = labelled.agg(F.count("toxic"), F.sum("toxic")).first()
    rate = (totals[1] or 0) / max(totals[0], 1)
    if not 0 < rate < 1:
        return np.zeros(0, np.uint64)
    top = (
        labelled.select("text", "toxic")
        .mapInArrow(per_text, "word long, n long, hits long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
        .where(F.col("n") >= min_texts)
        .select("word", (F.pow(F.col("hits") - F.col("n") * rate, 2) / (F.col("n") * rate * (1 - rate))).alias("tells"))
        .where(F.col("tells") >= SIGNIFICANT)
        .orderBy(F.desc("tells"), "word")
        .limit(max_words)
        .collect()
    )
    return np.sort(np.array([r.word for r in top], np.int64).view(np.uint64))


def fit(labelled: DataFrame, *, max_rows: int = 20_000, max_words: int = 2_000, min_texts: int = 5) -> SeverityModel:
    """Fit on rows (doc_id, text, toxic 0/1) of which about ``max_rows`` are used.

    The labels have two values. Toxic texts are graded 1, 2 or 3 by how many different
    abusive words they hold (up to one, two or three, more); a word is abusive if at
    least nine in ten of its labelled texts are toxic.
    """
    sample = bounded_sample(labelled.where("toxic is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")), "doc_id", max_rows)
    vocabulary = _telling_words(sample, max_words, min_texts)

    def features(batches):
        for batch in batches:
            toxic = batch.column("toxic")
            for row, data, offsets in text_bytes.slices(batch.column("text")):
                text, place = _selected(data, offsets, vocabulary)
                n = len(offsets) - 1
                ends = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([toxic.slice(row, n), pa.ListArray.from_arrays(pa.array(ends), pa.array(place.astype(np.int32)))], ["toxic", "places"])

    rows = sample.select("text", "toxic").mapInArrow(features, "toxic int, places array<int>").toArrow()
    toxic = rows.column("toxic").to_numpy().astype(np.int64)
    lists = rows.column("places").combine_chunks()
    place = lists.flatten().to_numpy()
    text = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())
    share = np.bincount(place, toxic[text], len(vocabulary)) / np.maximum(np.bincount(place, minlength=len(vocabulary)), 1)
    abusive = np.bincount(text, share[place] >= 0.9, len(toxic))
    grade = np.where(toxic > 0, 1 + (abusive >= 2) + (abusive >= 4), 0)
    return _fit_ordinal(text, place, grade, vocabulary)


def _fit_ordinal(text, place, grade, vocabulary, *, steps: int = 400, penalty: float = 1e-4) -> SeverityModel:
    """Maximum likelihood with an L2 penalty, by Adam over all rows at once."""
    n, k = max(len(grade), 1), max(int(grade.max(initial=0)), 1)
    theta = np.concatenate([np.zeros(len(vocabulary)), [2.0], np.zeros(k - 1)])  # weights, first threshold, log gaps
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        w, gaps = theta[: len(vocabulary)], np.exp(theta[len(vocabulary) + 1 :])
        cuts = theta[len(vocabulary)] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(text, w[place], len(grade))
        above = np.column_stack([np.ones(len(grade)), _sigmoid(score[:, None] - cuts), np.zeros(len(grade))])
        rows = np.arange(len(grade))
        high, low = above[rows, grade], above[rows, grade + 1]
        p = np.maximum(high - low, 1e-12)
        slope_high, slope_low = high * (1 - high) / p, low * (1 - low) / p
        by_score = -(slope_high - slope_low) / n
        by_cut = np.bincount(grade, slope_high / n, k + 1)[1:] - np.bincount(grade + 1, slope_low / n, k + 2)[1 : k + 1]
        later = np.cumsum(by_cut[::-1])[::-1]
        grad = np.concatenate([np.bincount(place, by_score[text], len(w)) + penalty * w, [by_cut.sum()], later[1:] * gaps])
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        theta = theta - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(theta[len(vocabulary) + 1 :])
    return SeverityModel(vocabulary, theta[: len(vocabulary)], theta[len(vocabulary)] + np.concatenate([[0.0], np.cumsum(gaps)]))
