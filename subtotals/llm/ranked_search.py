"""Ranked search for words: term at a time, with a limited number of accumulators.

The index holds, for shards of some ten thousand documents, the postings of all words that the
queries use. Each shard ranks its documents for every query: the query's words are taken rarest
first, and each adds its part to the scores (accumulators) of the documents that hold it. Once
the words still to come can't lift a new document to the k-th score reached so far, no more
accumulators are made, and the existing ones are brought to their exact final scores. The
best of all shards are then ranked against each other. Results are exact.

Words are lower-case (A-Z only) runs of letters, digits and non-ASCII characters; null has none.
A word's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``, and a document in which it occurs
``tf`` times scores ``weight * (10^9 tf div (1000 tf + 8 m))``, where ``m`` grows from 10 with the
document's length, by 90 for one of average length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subtotals.config import work_dir
from subtotals.llm import text_bytes

#: A shard of the index is complete with so many documents or postings.
SHARD_DOCUMENTS = 1 << 15
SHARD_POSTINGS = 1 << 20
#: Words of queries that are sent to every task at once; more queries take further passes.
QUERY_WORDS = 1_000_000

_TABLE = text_bytes.byte_table(lower_case=True, word="alphanumeric")
_SHARDS = "n_documents long, n_words long, terms array<int>, frequencies array<int>, doc_ids binary, lengths binary, places binary, counts binary"
_NAMES = [x.split()[0] for x in _SHARDS.split(", ")]


class Query(NamedTuple):
    """``terms`` (rarest first) and their ``weights``."""

    terms: list[int]
    weights: list[int]


def _query_words(queries: DataFrame) -> DataFrame:
    """(query, word): the distinct words of each query, as hashes."""

    def hashed(batches):
        for batch in batches:
            for row, data, offsets in text_bytes.slices(batch.column("text")):
                found = text_bytes.words(data, offsets, _TABLE)
                query = batch.column("query").to_numpy()[row + found.text]
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found.hash.view(np.int64))], ["query", "word"])

    return queries.select("query", "text").mapInArrow(hashed, "query long, word long").distinct()


def _shard(doc_ids: list, lengths: list, postings: list) -> pa.RecordBatch:
    """``postings``: (term, document's place in the shard, count) in arrays."""
    term, place, count = (np.concatenate(x) for x in zip(*postings, strict=True))
    order = np.argsort(term, kind="stable")
    terms, frequencies = np.unique(term, return_counts=True)
    length = np.concatenate(lengths)
    binary = [np.concatenate(doc_ids).astype("<i8"), length.astype("<i8"), place[order].astype("<i4"), count[order].astype("<i4")]
    values = [[int((length > 0).sum())], [int(length.sum())], [terms.tolist()], [frequencies.tolist()], *([x.tobytes()] for x in binary)]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], _NAMES)


def _index(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Shards of the index of the words in ``vocabulary`` (sorted hashes); a term is a word's place there."""

    def shards(batches):
        doc_ids, lengths, postings, n_documents, n_postings = [], [], [], 0, 0
        for batch in batches:
            keys = batch.column("doc_id").to_numpy()
            for row, data, offsets in text_bytes.slices(batch.column("text")):
                found = text_bytes.words(data, offsets, _TABLE)
                n = len(offsets) - 1
                term = np.searchsorted(vocabulary, found.hash)
                known = vocabulary[np.minimum(term, len(vocabulary) - 1)] == found.hash
                pair, count = np.unique(found.text[known] << 32 | term[known], return_counts=True)
                doc_ids.append(keys[row : row + n])
                lengths.append(np.bincount(found.text, minlength=n))
                postings.append((pair & 0xFFFFFFFF, (pair >> 32) + n_documents, count))
                n_documents, n_postings = n_documents + n, n_postings + len(pair)
                if n_documents >= SHARD_DOCUMENTS or n_postings >= SHARD_POSTINGS:
                    yield _shard(doc_ids, lengths, postings)
                    doc_ids, lengths, postings, n_documents, n_postings = [], [], [], 0, 0
        if doc_ids:
            yield _shard(doc_ids, lengths, postings)

    return documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(shards, _SHARDS)


def best_in_shard(query: Query, postings: dict[int, tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(doc_ids, scores) of the ``k`` best documents, equal scores by ascending id.

    ``postings`` has for each term the documents that hold it, as places in ``doc_ids``, and
    what the term adds to their scores for each unit of its weight.
    """
    held = [(w, *postings[t]) for t, w in zip(query.terms, query.weights, strict=True) if w and t in postings]
    to_come = np.cumsum([0, *(w * int(parts.max()) for w, _, parts in reversed(held))])[::-1]
    scores = np.zeros(len(doc_ids), np.int64)
    reached, creating = 0, True
    for (weight, places, parts), most, after in zip(held, to_come, to_come[1:], strict=False):
        if creating and most < reached:
            creating = False
        if not creating:
            alive = scores[places] > 0
            places, parts = places[alive], parts[alive]
        scores[places] += weight * parts
        if creating and len(scores) >= k and after < scores.max():
            reached = int(np.partition(scores, -k)[-k])
    least = max(int(np.partition(scores, -k)[-k]), 1) if len(scores) > k else 1
    near = np.flatnonzero(scores >= least)
    near = near[np.lexsort((doc_ids[near], -scores[near]))[:k]]
    return doc_ids[near], scores[near]


def search(documents: DataFrame, queries: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` best of ``documents`` (doc_id, text) for each of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; only scores above 0, equal scores by
    ascending doc_id. Rows with equal item_id are one query with the words of all, a null id
    included. Documents without an id are left out; repeated rows are ranked one by one.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "ranked-search")
    keyed = queries.select("item_id", F.xxhash64("item_id").alias("query"), "text")
    _query_words(keyed).write.parquet(f"{folder}/words")
    asked = spark.read.schema("query long, word long").parquet(f"{folder}/words")
    passes = max(1, -(-asked.count() // QUERY_WORDS))
    found_schema = T.StructType([T.StructField(n, T.LongType()) for n in ("query", "doc_id", "score")])
    for number in range(passes):
        chosen = asked.where(F.pmod("query", F.lit(passes)) == number).toArrow()
        _search(documents, chosen, k, f"{folder}/{number}").write.parquet(f"{folder}/{number}/found")
    found = spark.read.schema(found_schema).parquet(*[f"{folder}/{n}/found" for n in range(passes)])
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    names = keyed.select("item_id", "query").distinct()
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def _search(documents: DataFrame, asked: pa.Table, k: int, folder: str) -> DataFrame:
    """(query, doc_id, score): the best of each shard for the queries whose words are ``asked``."""
    spark = documents.sparkSession
    words = asked.column("word").to_numpy().view(np.uint64)
    vocabulary = np.unique(words)
    if not len(vocabulary):
        return spark.createDataFrame([], "query long, doc_id long, score long")
    _index(documents, vocabulary).write.parquet(f"{folder}/index")
    index = spark.read.schema(_SHARDS).parquet(f"{folder}/index")

    total = index.agg(F.sum("n_documents").alias("documents"), F.sum("n_words").alias("words")).first()
    n_documents, n_words = total.documents or 0, max(total.words or 0, 1)
    pairs = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("x"))
    frequency = dict(pairs.groupBy("x.terms").agg(F.sum("x.frequencies")).toArrow().to_pandas().itertuples(index=False, name=None))  # one for each word asked
    weight = {t: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for t, df in frequency.items()}
    terms: dict[int, list[int]] = {}
    for query, term in zip(asked.column("query").to_pylist(), np.searchsorted(vocabulary, words).tolist(), strict=True):
        if term in frequency:
            terms.setdefault(query, []).append(term)
    ordered = {q: sorted(own, key=lambda t: (frequency[t], t)) for q, own in terms.items()}
    plans = {q: Query(own, [weight[t] for t in own]) for q, own in ordered.items()}

    def rank(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                doc_ids, lengths = (np.frombuffer(shard[c], "<i8") for c in ("doc_ids", "lengths"))
                places, counts = (np.frombuffer(shard[c], "<i4").astype(np.int64) for c in ("places", "counts"))
                norm = 10 + 90 * lengths * n_documents // n_words
                parts = 1_000_000_000 * counts // (1000 * counts + 8 * norm[places])
                ends = np.cumsum(shard["frequencies"], dtype=np.int64)
                postings = {t: (places[e - f : e], parts[e - f : e]) for t, f, e in zip(shard["terms"], shard["frequencies"], ends.tolist(), strict=True)}
                for query, plan in plans.items():
                    ids, scores = best_in_shard(plan, postings, doc_ids, k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return index.mapInArrow(rank, "query long, doc_id long, score long")
