"""Token ids of documents in compact binary files, in ascending document order.

Each row of the Parquet files is a shard: the ids of consecutive documents, packed with
Simple-8b. A retried task replaces its own files only, as with any Spark output.

A text's ids come from the ``tokenizers`` library. Byte-level BPE never merges across the
places where its split pattern always cuts, so a task encodes each distinct piece of text
once and puts the texts together from them. An added token, such as <|endoftext|>, stays in
one piece with the text around it, as it changes how white space is split. Null texts are empty; equal document ids
follow each other.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subtotals.llm import simple8b, text_bytes

SHARD_IDS = 1 << 18
#: Texts and new pieces encoded at once; they bound a task's memory.
SLICE_BYTES = 512 << 10
PIECES = 8192
SHARDS = "part int, start_in_part long, doc_ids array<long>, n_tokens array<int>, n_ids int, blocks array<int>, words binary, escaped binary"

_ALL = np.arange(256, dtype=np.uint8)
_ALL[0] = 0xFF  # never in UTF-8; every byte belongs to a piece
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_SOLID = _VISIBLE.copy()  # bytes that no white space begins with
_SOLID[0xC3:0xE1] = True
_SOLID[0xE4:] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK = _VISIBLE & ~_ALNUM
_MARK[[ord("'"), ord("|")]] = False  # contractions; special tokens such as <|name|>


def _piece_starts(data: np.ndarray) -> np.ndarray:
    """Positions in front of which the split pattern always cuts: a space or line break with
    visible text behind it, that text after a line break, and a mark after a letter or digit."""
    solid = _SOLID[data]
    cut = np.zeros(len(data), bool)
    cut[:-1] = ((data[:-1] == 32) | (data[:-1] == 10)) & solid[1:]
    cut[1:] |= (data[:-1] == 10) & solid[1:]
    cut[1:] |= _ALNUM[data[:-1]] & _MARK[data[1:]]
    return cut


class PieceEncoder:
    """Encodes texts by their pieces, which it remembers (up to ``most``) from batch to batch."""

    def __init__(self, tokenizer_json: str, most: int = 1_500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(x.content.encode()) for x in self.tokenizer.get_added_tokens_decoder().values() if x.content]
        self.added = re.compile(b"(?:" + b"|".join(sorted(added, key=len, reverse=True)) + rb")\s*") if added else None
        self.most = most
        self._forget()

    def _forget(self):
        self.known = np.zeros(0, np.uint64)  # sorted hashes; place, first and size of their ids
        self.place = np.zeros(0, np.int64)
        self.first, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        if len(self.known) + len(hashes) > self.most:
            self._forget()
        parts, lengths = [np.zeros(0, np.uint32)], []
        for at in range(0, len(pieces), PIECES):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces[at : at + PIECES], add_special_tokens=False)]
            lengths += map(len, found)
            parts.append(np.fromiter(chain.from_iterable(found), np.uint32))
        sizes, flat = np.array(lengths, np.int64), np.concatenate(parts)
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(sizes) - sizes])
        self.size = np.concatenate([self.size, sizes])
        self.ids = np.concatenate([self.ids, flat])
        known = np.concatenate([self.known, hashes])
        place = np.concatenate([self.place, np.arange(len(self.size) - len(sizes), len(self.size))])
        order = np.argsort(known, kind="stable")
        self.known, self.place = known[order], place[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids of each text) of the texts between ``offsets``."""
        n = len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(n, np.int64)
        raw = data.tobytes()
        cut = _piece_starts(data)
        ends = offsets[1:] - 1
        cut[ends[ends >= 0]] = False  # what follows a text's last byte is another text
        for token in self.added.finditer(raw) if self.added else ():
            cut[max(token.start() - 1, 0) : token.end() + 1] = False
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        bounds = np.append(np.flatnonzero(cut), len(data))
        pieces = text_bytes.words(data, bounds, _ALL)
        distinct, one, which = np.unique(pieces.hash, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if len(self.known) + new.sum() > self.most:
            self._forget()
            new[:] = True
        spans = zip(pieces.start[one[new]].tolist(), pieces.end[one[new]].tolist(), strict=True)
        self._learn(distinct[new], [raw[a:b].decode() for a, b in spans])
        place = self.place[np.searchsorted(self.known, distinct)][which]
        size = self.size[place]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(self.first[place] - (ends - size), size) + np.arange(ends[-1])]
        return ids, np.bincount(np.searchsorted(offsets, pieces.start, "right") - 1, size, n).astype(np.int64)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One per Python worker, so that its tasks share what it has learned."""
    return PieceEncoder(tokenizer_json)


def _shard(part, start, doc_ids, sizes, ids):
    words, blocks, escaped = simple8b.encode(ids)
    values = [[part], [start], [doc_ids], [sizes], [len(ids)], [blocks.tolist()], [words.astype("<u8").tobytes()], [escaped.astype("<u8").tobytes()]]
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    names = [x.split()[0] for x in SHARDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)


def write(documents: DataFrame, path: str, tokenizer_json: str, *, end_id: int = 2) -> None:
    """Write the ids of all ``documents`` (doc_id, text), each followed by ``end_id``.

    ``tokenizer_json`` is the content of a tokenizer file of the ``tokenizers`` library with
    byte-level BPE and the usual split pattern.
    """

    def shards(batches):
        encoder = _encoder(tokenizer_json)
        part, start, doc_ids, sizes, ids, waiting = 0, 0, [], [], [], 0
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            part = batch.column("part")[0].as_py() if len(batch) else part
            for row, data, offsets in text_bytes.slices(batch.column("text"), SLICE_BYTES):
                found, size = encoder.encode(data, offsets)
                with_end = np.insert(found, np.cumsum(size), end_id)
                doc_ids += keys[row : row + len(size)]
                sizes += (size + 1).tolist()
                ids.append(with_end)
                waiting += len(with_end)
                if waiting >= SHARD_IDS:
                    yield _shard(part, start, doc_ids, sizes, np.concatenate(ids))
                    start, doc_ids, sizes, ids, waiting = start + waiting, [], [], [], 0
        if doc_ids:
            yield _shard(part, start, doc_ids, sizes, np.concatenate(ids))

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(shards, SHARDS).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: doc_id, start (ids of all documents before it), n_tokens and
    ids, a binary of little-endian unsigned 32-bit integers."""

    def documents(batches):
        for batch in batches:
            for r in batch.to_pylist():
                words, escaped = (np.frombuffer(r[x], "<u8") for x in ("words", "escaped"))
                ids = simple8b.decode(words, np.array(r["blocks"], np.int64), escaped, r["n_ids"]).astype("<u4")
                ends = np.cumsum(r["n_tokens"])
                starts = ends - np.array(r["n_tokens"])
                binary = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(starts, ends[-1:]).astype(np.int32) * 4), pa.py_buffer(ids)])
                columns = [pa.array([r["part"]] * len(ends), pa.int32()), pa.array(r["doc_ids"], pa.int64()), pa.array(starts + r["start_in_part"]), pa.array(r["n_tokens"], pa.int32()), binary]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start_in_part", "n_tokens", "ids"])

    shards = spark.read.schema(SHARDS).parquet(path)
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    found = shards.mapInArrow(documents, "part int, doc_id long, start_in_part long, n_tokens int, ids binary")
    joined = found.join(F.broadcast(parts), "part")  # a row for each partition written
    return joined.select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")
