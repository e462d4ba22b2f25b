"""Fingerprints of texts from the phrases that a Lempel-Ziv compressor finds in them.

A text is parsed as LZ78 does: each phrase is the longest one seen before and one more byte.
Texts that compress each other well share many phrases. The fingerprint is a minimum-hash
signature of the set of phrases: of each of ``DRAWS`` hash functions it keeps 8 bits of the
least hash. The share of equal places, less what chance makes equal, estimates how many of
all phrases two texts have in common.

The fingerprint depends on the text alone. An empty or null text has no phrases; it is like
other empty texts and unlike the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtotals.llm.sampling import bounded_sample

DRAWS = 128
#: Ranges of ids that the documents are dealt over have about so many rows, and no more than
#: MOST_RANGES are made.
RANGE_ROWS = 2_000
MOST_RANGES = 50_000

_FACTORS = np.random.default_rng(13).integers(0, 1 << 31, (DRAWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_NOTHING = np.full(DRAWS, 0xFFFFFFFF, np.uint32)
_PHRASES_AT_ONCE = 4096
_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

#: Where a phrase begins; phrases are multiples of 256, so that a byte can be added.
START = 1 << 8
_SPREAD = 0x9E3779B97F4A7C15
_BITS = (1 << 62) - 256


def parse(data: bytes, phrases: dict[int, int], phrase: int = START) -> int:
    """Parse on: add the new phrases of ``data`` to ``phrases`` and return the unfinished one.

    A phrase is a hash of its bytes. ``phrases`` leads from a phrase plus a byte to the longer
    phrase, in the order in which they were found.
    """
    known = phrases.get
    for byte in data:
        longer = phrase + byte
        phrase = known(longer)
        if phrase is None:
            phrases[longer] = longer * _SPREAD & _BITS
            phrase = START
    return phrase


def least_hashes(phrases: Iterable[int]) -> np.ndarray:
    """The least hash of the phrases under each hash function."""
    out = _NOTHING
    h = (np.fromiter(phrases, np.uint64) >> np.uint64(30)).astype(np.uint32)
    for i in range(0, len(h), _PHRASES_AT_ONCE):
        out = np.minimum(out, (h[i : i + _PHRASES_AT_ONCE] * _FACTORS).min(axis=1))
    return out


def text_signature(text: str) -> np.ndarray:
    """The signature of one text."""
    phrases: dict[int, int] = {}
    parse(text.encode(), phrases)
    return least_hashes(phrases.values())


def edited_signatures(text: str, kept: int, edited: str) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a text and of an edited one that has its first ``kept`` characters.

    These characters are parsed once for both.
    """
    phrases: dict[int, int] = {}
    unfinished = parse(text[:kept].encode(), phrases)
    other, common = phrases.copy(), len(phrases)
    both = least_hashes(phrases.values())
    parse(text[kept:].encode(), phrases, unfinished)
    parse(edited[kept:].encode(), other, unfinished)
    own, changed = (least_hashes(islice(x.values(), common, None)) for x in (phrases, other))
    return np.minimum(both, own), np.minimum(both, changed)


def fingerprint(signature: np.ndarray) -> str:
    return _places(signature).tobytes().hex()


def _places(signature: np.ndarray) -> np.ndarray:
    return (signature >> np.uint32(8)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases of two signatures, 0 to 1."""
    if bool((a == _NOTHING).all()) != bool((b == _NOTHING).all()):
        return 0.0
    equal = float((_places(a) == _places(b)).mean())
    return max(0.0, (equal - 1 / 256) / (1 - 1 / 256))


def _in_order(documents: DataFrame) -> DataFrame:
    """Rows (range, own, doc_id, text): ranges of ids, each in one task and in ascending order.

    Every range begins with a row that isn't its own: the last document before it, and for the
    first range the last of all. So each document follows its next one in descending order.
    """
    rows = documents.count()
    ranges = min(MOST_RANGES, -(-rows // RANGE_ROWS))
    ids = documents.select("doc_id")
    sample = np.sort(bounded_sample(ids, "doc_id", 20 * MOST_RANGES).toArrow().column(0).to_numpy()) if rows else np.zeros(0, np.int64)
    bounds = np.unique(sample[np.arange(1, ranges) * len(sample) // ranges]) if len(sample) else sample

    @F.pandas_udf("int")
    def place(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, doc_id.to_numpy(), "right").astype(np.int32))

    last = sorted(tuple(r) for r in ids.groupBy(place("doc_id").alias("range")).agg(F.max("doc_id")).collect())  # one for each range
    follows = [(last[i - 1][1], r) for i, (r, _) in enumerate(last)]
    before = F.broadcast(documents.sparkSession.createDataFrame(follows, "last long, next_range int"))
    borders = documents.join(before, F.col("doc_id") == F.col("last")).groupBy("next_range", "doc_id").agg(F.max("text").alias("text"))
    own = documents.select(place("doc_id").alias("range"), F.lit(1).alias("own"), "doc_id", "text")
    both = own.union(borders.select("next_range", F.lit(0), "doc_id", "text"))
    return both.repartition("range").sortWithinPartitions("range", "own", "doc_id", "text")


def compare(documents: DataFrame) -> DataFrame:
    """Fingerprints of ``documents`` (doc_id, text), and how they tell edited texts from others.

    A text is edited by putting the beginning of the next document, in descending order of
    doc_id, in place of its second half; the first document follows the last. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness to the edited
    text) and near_next (to the next document). Of rows with equal doc_id the smaller text comes
    first; rows without a doc_id are left out.
    """

    def rows(batches):
        following, signature = "", _NOTHING
        for batch in batches:
            found = []
            for own, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("own", "doc_id", "text")), strict=True):
                text = text or ""
                if not own:
                    following, signature = text, text_signature(text)
                    continue
                half = len(text) // 2
                edited = text[: len(text) - half] + following[:half]
                mine, other = edited_signatures(text, len(text) - half, edited)
                digest = hashlib.sha256(edited.encode()).hexdigest()
                found.append((doc_id, len(text), digest, fingerprint(mine), fingerprint(other), likeness(mine, other), likeness(mine, signature)))
                following, signature = text, mine
            yield _batch(found)

    named = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return _in_order(named).mapInArrow(rows, _RESULT)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in _RESULT.split(", ")])
