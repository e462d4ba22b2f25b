"""Log-probability of texts under an interpolated n-gram model of the corpus.

A word's probability mixes its maximum-likelihood estimates after the previous word, on its
own, and a uniform one. The weights depend on how often the previous word was seen. They
are learned by expectation-maximisation on a part of the training texts that is deleted from
the counts for this; the final counts are of all training texts.

No task holds the counts of the corpus. Documents are dealt out to units. A unit sends each
of its distinct n-grams once, with its own count, to the bucket that owns the n-gram's hash;
the bucket adds up and answers with the totals. So a frequent word costs one entry a unit.
A unit sends nothing to buckets that own none of its n-grams. Totals have 64 bits.

Words are runs of anything but ASCII white space, with A-Z in lower case; an end of text counts as a
word. Null texts are empty: they hold the end only. Pairs of words are told apart by 48 bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtotals.config import work_dir
from subtotals.llm import text_bytes

UNIT_BYTES = 8 << 20
#: One in so many training texts is deleted from the counts to learn the weights.
DELETED = 20
CLASSES = 24
STEPS = 8  # in which logarithms are rounded when weights are learned

_WORD = text_bytes.byte_table(lower_case=True, word="visible")
_END = np.uint64(0x5851F42D4C957F2D)
_ANSWERS = "unit long, bucket long, words binary, pairs binary, kept_words binary, kept_pairs binary, tokens long, vocabulary long"


@dataclass(frozen=True)
class Grams:
    """Words of a unit's texts in order: their text, hash, and hash with the word before."""

    text: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    before: np.ndarray


def _grams(texts: pa.ChunkedArray) -> Grams:
    rows, hashes = [], []
    for row, data, offsets in text_bytes.slices(texts):
        w = text_bytes.words(data, offsets, _WORD)
        ends = np.searchsorted(w.text, np.arange(len(offsets) - 1), "right")
        rows.append(np.insert(w.text, ends, np.arange(len(offsets) - 1)) + row)
        hashes.append(np.insert(w.hash, ends, _END))
    text, word = np.concatenate(rows), np.concatenate(hashes)
    before = np.concatenate([[_END], word[:-1]])  # a text begins after an end
    return Grams(text, word, text_bytes.mix(before * np.uint64(3) + word) >> np.uint64(16), before)


def _bucket(h: np.ndarray, bits: int, buckets: int) -> np.ndarray:
    """Ascending with the hash, so the answers of all buckets in turn are in the hashes' order."""
    return ((h >> np.uint64(bits - 32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """All first bytes before all second ones: most of the upper ones are zero."""
    return np.ascontiguousarray(numbers.astype(np.uint64)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _pack_ascending(numbers: np.ndarray) -> bytes:
    return _pack(np.diff(numbers, prepend=np.uint64(0)))


def _unpack_ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint64)


def _requests(unit: pa.Table, buckets: int) -> pa.Table:
    g = _grams(unit.column("text"))
    learned = unit.column("is_training").to_numpy()[g.text]
    grams = {name: np.unique(h, return_inverse=True) for name, h in (("words", g.word), ("pairs", g.pair))}
    owners = {name: _bucket(grams[name][0], bits, buckets) for name, bits in (("words", 64), ("pairs", 48))}
    used = np.union1d(*owners.values())
    columns = {"unit": np.full(len(used), unit.column("unit")[0].as_py()), "bucket": used}
    for name, (distinct, which) in grams.items():
        count = np.bincount(which, learned, len(distinct)).astype(np.uint32)
        parts = list(zip(*(np.searchsorted(owners[name], used, side) for side in ("left", "right")), strict=True))
        columns[name] = [_pack_ascending(distinct[a:b]) for a, b in parts]
        columns[f"{name}_n"] = [count[a:b].tobytes() for a, b in parts]
    return pa.table(columns, pa.schema([("unit", pa.int64()), ("bucket", pa.int64()), *[(x, pa.binary()) for x in ("words", "words_n", "pairs", "pairs_n")]]))


def _answers(bucket: pa.Table) -> pa.Table:
    """Totals of the bucket's n-grams for each unit; for units of deleted texts (negative)
    also those without deleted texts."""
    units = bucket.column("unit").to_numpy()
    out = {"unit": units, "bucket": bucket.column("bucket").to_numpy()}
    sums = np.zeros(0)
    for name in ("pairs", "words"):
        hashes = [_unpack_ascending(x) for x in bucket.column(name).to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in bucket.column(f"{name}_n").to_pylist()])
        sizes = np.array([len(x) for x in hashes])
        distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
        sums = np.bincount(which, counts, len(distinct))
        kept = np.bincount(which, counts * np.repeat(units >= 0, sizes), len(distinct))
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        parts = [which[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        out[name] = [_pack(sums[x]) for x in parts]
        out[f"kept_{name}"] = [_pack(kept[x]) if u < 0 else None for u, x in zip(units, parts, strict=True)]
    first = np.arange(len(units)) == 0
    out |= {"tokens": np.where(first, int(sums.sum()), 0), "vocabulary": np.where(first, int((sums > 0).sum()), 0)}
    return pa.table({x.split()[0]: pa.array(out[x.split()[0]], pa.binary() if "binary" in x else pa.int64()) for x in _ANSWERS.split(", ")})


def _totals(g: Grams, answers: pa.Table, kept: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Corpus counts of each word of a unit, of it after the word before, and of that one."""
    answers = answers.sort_by("bucket")
    found = {}
    for name, h in (("words", g.word), ("pairs", g.pair)):
        distinct, which = np.unique(h, return_inverse=True)
        counts = np.concatenate([_unpack(x) for x in answers.column(kept + name).to_pylist()])
        found[name] = counts[which].astype(np.float64)
        if name == "words":
            before = counts[np.searchsorted(distinct, g.before)].astype(np.float64)
    return found["words"], found["pairs"], before


def _estimates(alone, after, before, tokens: int):
    """(class of the word before, P after it, P alone)."""
    group = np.minimum(np.log2(before + 1).astype(np.int64), CLASSES - 1)
    return group, after / np.maximum(before, 1), alone / max(tokens, 1)


def learn_weights(group, pair, single, count, vocabulary: int, *, rounds: int = 60) -> np.ndarray:
    """Weights [class, (pair, single, uniform)] that make the deleted words likeliest."""
    p = np.column_stack([pair, single, np.full(len(pair), 1 / (vocabulary + 1))])
    weights = np.full((CLASSES, 3), 1 / 3)
    for _ in range(rounds):
        part = weights[group] * p
        part *= (count / part.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(group, part[:, i], CLASSES) for i in range(3)]) + [0.1, 0.1, 0.1]
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score(documents: DataFrame, is_training: Column) -> DataFrame:
    """For each of ``documents`` (doc_id, text): doc_id, n_tokens, n_known (words that training
    texts have), train_tokens, base_score (add-0.1 smoothed single words) and score, both
    log10 probabilities of the whole text."""
    spark = documents.sparkSession
    folder = work_dir(spark, "language-model")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    units = -(-size // UNIT_BYTES) or 1
    deleted_units = -(-units // DELETED)
    dealt = F.xxhash64(F.lit("unit"), "doc_id")
    deleted = is_training & (F.pmod(F.xxhash64(F.lit("deleted"), "doc_id"), F.lit(DELETED)) == 0)
    unit = F.when(deleted, -1 - F.pmod(dealt, F.lit(deleted_units))).otherwise(F.pmod(dealt, F.lit(units)))
    # The order within a unit doesn't matter: its n-grams are sorted.
    texts = documents.select(unit.alias("unit"), "doc_id", "text", is_training.cast("long").alias("is_training"))

    requests = texts.select("unit", "text", "is_training").groupBy("unit").applyInArrow(lambda t: _requests(t, units), "unit long, bucket long, words binary, words_n binary, pairs binary, pairs_n binary")
    requests.groupBy("bucket").applyInArrow(_answers, _ANSWERS).write.option("compression", "zstd").parquet(f"{folder}/counts")
    answers = spark.read.schema(_ANSWERS).parquet(f"{folder}/counts")
    total = answers.agg(F.sum("tokens").alias("tokens"), F.sum("vocabulary").alias("vocabulary")).first()
    tokens, vocabulary = total.tokens or 0, total.vocabulary or 0

    def deleted_words(unit: pa.Table, answers: pa.Table) -> pa.Table:
        g = _grams(unit.column("text"))
        group, pair, single = _estimates(*_totals(g, answers, "kept_"), tokens)
        codes = [np.where(p > 0, np.round(-STEPS * np.log2(np.maximum(p, 1e-300))), -1).astype(np.int64) for p in (pair, single)]
        cells, n = np.unique(np.column_stack([group, *codes]), axis=0, return_counts=True)
        return pa.table({"group": cells[:, 0], "pair": cells[:, 1], "single": cells[:, 2], "n": n})

    gone = texts.where("unit < 0").groupBy("unit").cogroup(answers.where("unit < 0").groupBy("unit"))
    cells = gone.applyInArrow(deleted_words, "group long, pair long, single long, n long").groupBy("group", "pair", "single").agg(F.sum("n").alias("n")).toArrow()
    group, pair, single, n = (cells.column(x).to_numpy() for x in ("group", "pair", "single", "n"))
    weights = learn_weights(group, *[np.where(x < 0, 0, np.exp2(-x / STEPS)) for x in (pair, single)], n, vocabulary)

    def scored(unit: pa.Table, answers: pa.Table) -> pa.Table:
        g = _grams(unit.column("text"))
        alone, after, before = _totals(g, answers)
        group, pair, single = _estimates(alone, after, before, tokens)
        w = weights[group]
        p = w[:, 0] * pair + w[:, 1] * single + w[:, 2] / (vocabulary + 1)
        base = (alone + 0.1) / (tokens + 0.1 * (vocabulary + 1))
        sums = [np.bincount(g.text, x, len(unit)) for x in (np.ones(len(p)), alone > 0, np.log10(base), np.log10(p))]
        return pa.table({"doc_id": unit.column("doc_id"), "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64), "base_score": sums[2], "score": sums[3]})

    found = texts.groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(scored, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
