"""Near copies by consistent weighted sampling of TF-IDF weighted shingles.

A text is the weighted set of its runs of five words. Improved consistent weighted sampling
draws elements so that two texts draw the same one with a probability equal to their
weighted Jaccard similarity. Texts that agree on a band of three draws meet in a bucket. There
the texts most similar by their draws are paired up to a few spanning forests, and each pair
is verified by the weighted Jaccard similarity of the whole texts. Where a bucket doesn't hang
together then, the text with the most verified copies is compared with all others, and what is
still apart with the whole bucket, so classes are the same as if all pairs of a bucket were
verified. They are the connected components of the verified pairs.

Texts with the same words are one node from the start, so the number of exact copies doesn't
matter. The words are runs of letters and digits in any case. Texts without words are copies
only of identical texts, null texts of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtotals.config import work_dir
from subtotals.llm import text_bytes
from subtotals.llm.components import connected_components

SHINGLE = 5
BANDS, ROWS = 10, 3
DRAWS = BANDS * ROWS
#: Shingles are counted in so many bins.
BINS = 1 << 16
#: A bucket of more texts is split.
LARGE_BUCKET = 5_000
PIVOTS = 50
#: Draws only estimate a similarity, so a text is paired with several others.
FORESTS = 3
#: Texts that are still apart are compared in blocks of about so many by so many.
BLOCK = 256
BROADCAST_ROWS = 500_000

_WORD = text_bytes.byte_table(lower_case=True, word="alphanumeric")
_FACTORS = np.random.default_rng(5).integers(1 << 40, 1 << 62, DRAWS, dtype=np.uint64) | np.uint64(1)


def _gamma_quantiles(n: int = 1 << 16) -> np.ndarray:
    """Of the Gamma(2, 1) distribution, whose P(X <= x) is 1 - (1 + x) exp(-x)."""
    x = np.concatenate([np.geomspace(1e-4, 1, 20_000), np.linspace(1, 30, 60_000)[1:]])
    return np.interp((np.arange(n) + 0.5) / n, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_quantiles()


def weighted_shingles(data, offsets, idf) -> tuple[text_bytes.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a slice, and (text, shingle, weight) of the distinct shingles of its texts."""
    w = text_bytes.words(data, offsets, _WORD)
    text, shingle, count = text_bytes.counts_by_text(*text_bytes.shingles(w.text, w.hash, SHINGLE))
    frequency = 1 + 0.25 * np.log(count)  # a line repeated in one text hardly makes it another
    return w, text, shingle, (frequency * idf[shingle & np.uint64(BINS - 1)]).astype(np.float32)


def sample(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Matrix [text, draw] of consistent weighted samples, for texts with shingles in order."""
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    out = np.empty((len(starts), DRAWS), np.uint32)
    log_weight = np.log(weight)
    for k in range(DRAWS if len(starts) else 0):
        u = shingle * _FACTORS[k]
        u = (u ^ (u >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        r = _GAMMA[u >> np.uint64(48)]
        c = _GAMMA[(u >> np.uint64(32)) & np.uint64(0xFFFF)]
        beta = ((u >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
        t = np.floor(log_weight / r + beta)
        a = c * np.exp(-r * (t - beta) - r)
        drawn = (u + t.astype(np.int64).view(np.uint64)) & np.uint64(0xFFFFFFFF)
        out[:, k] = np.minimum.reduceat((a.view(np.uint32).astype(np.uint64) << np.uint64(32)) | drawn, starts) & np.uint64(0xFFFFFFFF)
    return out


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """Weight by bin, from 1 for a shingle in every text to 1.5 for a rare one. Edited copies
    of a frequent text thus stay similar, though what they share is frequent."""

    def per_task(batches):
        n, seen = 0, np.zeros(BINS, np.int64)
        for batch in batches:
            n += len(batch)
            for _, data, offsets in text_bytes.slices(batch.column(0)):
                w = text_bytes.words(data, offsets, _WORD)
                _, h = text_bytes.shingles(w.text, w.hash, SHINGLE)
                seen += np.bincount((text_bytes.short(h) & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS + 1)), pa.array(np.append(seen, n))], ["bin", "n"])

    total = np.zeros(BINS + 1)
    sums = texts.select("text").mapInArrow(per_task, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    total[sums.column("bin").to_numpy()] = sums.column("n").to_numpy()
    n = total[-1] + 2
    return (1 + 0.5 * np.log(n / np.minimum(total[:-1] + 1, n)) / np.log(n)).astype(np.float32)


def _spanning_forests(draws: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of rows that make ``FORESTS`` maximum spanning forests, one after the other, by
    the share of equal draws. A pair is in one of them only."""
    n = len(draws)
    used = np.eye(n, dtype=bool)
    pairs = []
    for _ in range(min(FORESTS, n - 1)):
        best, partner = np.full(n, -1.0), np.zeros(n, np.int64)
        outside = np.ones(n, bool)
        at = 0
        for _ in range(n - 1):
            outside[at] = False
            equal = np.where(used[at], -1, (draws == draws[at]).mean(axis=1))
            closer = outside & (equal > best)
            best[closer], partner[closer] = equal[closer], at
            at = int(np.where(outside, best, -2).argmax())
            if best[at] >= least:
                pairs.append((at, int(partner[at])))
                used[at, partner[at]] = used[partner[at], at] = True
    return pairs


def near_duplicates(documents: DataFrame, *, similarity: float = 0.8) -> DataFrame:
    """For each of ``documents`` (doc_id, text): doc_id, class_id (the smallest doc_id of its
    class) and class_size."""
    spark = documents.sparkSession
    folder = work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    idf = shingle_weights(documents)

    def signatures(batches):
        for batch in batches:
            for row, data, offsets in text_bytes.slices(batch.column("text")):
                w, text, shingle, weight = weighted_shingles(data, offsets, idf)
                n = len(offsets) - 1
                content = batch.column("raw").slice(row, n).to_numpy(zero_copy_only=False).astype(np.int64)
                has = np.unique(text)
                draws = sample(text, shingle, weight)
                nth = np.arange(len(w.text)) - np.searchsorted(w.text, w.text)
                order = text_bytes.mix(w.hash + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                sums = np.add.reduceat(order, np.flatnonzero(np.diff(w.text, prepend=-1))) if len(has) else order
                content[has] = sums.view(np.int64)
                binary = np.full(n, None, object)
                binary[has] = [x.tobytes() for x in draws]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, n), pa.array(content), pa.array(binary, pa.binary())], ["doc_id", "content", "draws"])

    raw = documents.select("doc_id", "text", F.xxhash64("text").alias("raw"))
    members = stored(raw.mapInArrow(signatures, "doc_id long, content long, draws binary"), "members")
    contents = stored(members.groupBy("content").agg(F.first("draws").alias("draws")).where("draws is not null"), "contents")

    band = [F.xxhash64(F.lit(i), F.substring("draws", i * 4 * ROWS + 1, 4 * ROWS)) for i in range(BANDS)]
    buckets, split = _split(contents.select("content", F.array(*band).alias("bands")), stored)
    pairs = _candidates(split, contents, similarity - 0.2).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = stored(_verified(stored(pairs, "pairs"), documents, members, idf, similarity), "links")
    roots = _completed(buckets.where("n > 2").select("bucket", "content"), links, documents, members, idf, similarity, stored)

    label = F.coalesce("root", "content")
    by_content = members.groupBy("content").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    named = by_content.join(roots, "content", "left").select("content", label.alias("root"), "least", "n")
    classes = named.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("n").alias("class_size"))
    by_content = stored(named.select("content", "root").join(classes, "root").drop("root"), "classes")
    return members.select("doc_id", "content").join(by_content, "content").drop("content")


def _split(bands: DataFrame, stored) -> tuple[DataFrame, DataFrame]:
    """(content, bucket, n) of buckets with two texts or more: whole ones, and the same with
    the large ones split. The split only finds most pairs sooner; pairs that it parts are
    compared when the whole buckets are completed.

    Texts of a large bucket meet again where they share another band too, as near copies
    almost surely do. If a bucket is still large then, its texts are much alike: it is cut
    into parts, and the same texts, about ``PIVOTS``, stand in each and hold the parts together.
    No task needs all texts of a bucket.
    """

    def sized(rows: DataFrame, name: str) -> DataFrame:
        sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        return stored(rows.join(stored(sizes, f"{name}-sizes"), "bucket").select("content", "bucket", "n"), name)

    is_large = F.col("n") > LARGE_BUCKET
    first = sized(bands.select("content", F.explode("bands").alias("bucket")), "buckets")
    if not first.where(is_large).limit(1).count():
        return first, first
    other = F.explode(F.array_remove("bands", F.col("bucket"))).alias("other")
    both = first.where(is_large).join(bands, "content").select("content", "bucket", other)
    second = sized(both.select("content", F.xxhash64(F.least("bucket", "other"), F.greatest("bucket", "other")).alias("bucket")).distinct(), "double-buckets")
    parts = F.ceil(F.col("n") / LARGE_BUCKET)
    alike = second.where(is_large)
    is_pivot = F.pmod(F.xxhash64(F.lit("pivot"), "content"), F.ceil(F.col("n") / PIVOTS)) == 0
    own = alike.where(~is_pivot).select("content", "bucket", F.pmod(F.xxhash64("content"), parts).alias("part"))
    pivots = alike.where(is_pivot).select("content", "bucket", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    third = sized(own.union(pivots).select("content", F.xxhash64("bucket", "part").alias("bucket")), "parts")
    return first, first.where(~is_large).union(second.where(~is_large)).union(third)


def _candidates(buckets: DataFrame, contents: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) to verify: the two texts of a small bucket, spanning forests of others."""
    two = buckets.where("n = 2").groupBy("bucket").agg(F.min("content").alias("a"), F.max("content").alias("b")).select("a", "b")

    def forest(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("content")
        content = bucket.column("content").to_numpy()
        draws = np.frombuffer(b"".join(bucket.column("draws").to_pylist()), np.uint32).reshape(len(content), -1)
        pairs = np.array(_spanning_forests(draws, least), np.int64).reshape(-1, 2)
        return pa.table({"a": content[pairs[:, 0]], "b": content[pairs[:, 1]]})

    more = buckets.where("n > 2").join(contents, "content").select("bucket", "content", "draws")
    return two.union(more.groupBy("bucket").applyInArrow(forest, "a long, b long"))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _completed(buckets: DataFrame, links: DataFrame, documents: DataFrame, members: DataFrame, idf: np.ndarray, similarity: float, stored) -> DataFrame:
    """(content, root) of all texts with a copy, given ``links`` between some of them.

    First the text with the most links in a bucket is compared with all texts outside its
    component, then all texts outside the largest component with the whole bucket. That
    leaves no pair of a bucket that could still join two components.
    """
    for step in ("hub", "rest"):
        roots = connected_components(links).select(F.col("node").alias("content"), "root")
        placed = buckets.join(roots, "content", "left").select("bucket", "content", F.coalesce("root", "content").alias("root"))
        parts = placed.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
        main = parts.groupBy("bucket").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
        main = stored(main.select("bucket", "main"), f"{step}-buckets")
        if not main.limit(1).count():
            return roots
        apart = stored(placed.join(_small(main), "bucket"), f"{step}-apart")
        if step == "hub":
            degree = links.select(F.col("a").alias("content")).union(links.select("b")).groupBy("content").agg(F.count(F.lit(1)).alias("degree"))
            ranked = apart.join(degree, "content", "left").groupBy("bucket")
            hub = ranked.agg(F.max_by(F.struct("content", "root"), F.struct(F.coalesce("degree", F.lit(0)), "content")).alias("hub"))
            few, many = hub.select("bucket", "hub.*"), apart.select("bucket", "content", "root")
        else:
            few, many = apart.where("root <> main").select("bucket", "content", "root"), apart.select("bucket", "content", "root")
        found = _across(stored(few, f"{step}-few"), many, documents, members, idf, similarity)
        links = links.union(stored(found, f"{step}-links"))
    return connected_components(links).select(F.col("node").alias("content"), "root")


def _across(few: DataFrame, many: DataFrame, documents: DataFrame, members: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """Similar pairs (a, b) of a text of ``few`` and one of ``many``, both (bucket, content,
    root), that share a bucket and have different roots."""

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))

    size = _small(blocks(few, "rows").join(blocks(many, "columns"), "bucket"))
    own = F.xxhash64(F.lit("block"), "content")
    left = few.join(size, "bucket").withColumn("row", F.pmod(own, "rows")).withColumn("column", F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1)))
    right = many.join(size, "bucket").withColumn("column", F.pmod(own, "columns")).withColumn("row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)))
    columns = ["bucket", "row", "column", "content", "root"]
    cells = left.select(*columns, F.lit(True).alias("is_left")).union(right.select(*columns, F.lit(False)))
    texts = _texts(many.select("content").distinct(), documents, members)

    def compare(cell: pa.Table) -> pa.Table:
        content, root, is_left = (cell.column(x).to_numpy() for x in ("content", "root", "is_left"))
        sets = _sets(cell.column("text"), idf)
        one, others = np.flatnonzero(is_left), np.flatnonzero(~is_left)
        pairs = [np.zeros((0, 2), np.int64)]
        if len(one) and len(others):
            weights = np.concatenate([sets[i][1] for i in others])
            known, place = np.unique(np.concatenate([sets[i][0] for i in others]), return_inverse=True)
            starts = np.cumsum([0, *(len(sets[i][0]) for i in others[:-1])])
            total = np.add.reduceat(weights, starts, dtype=np.float64)
            for i in one[[bool((root[others] != root[i]).any()) for i in one]]:
                shingle, weight = sets[i]
                at = np.minimum(np.searchsorted(known, shingle), len(known) - 1)
                is_known = known[at] == shingle
                own_weights = np.zeros(len(known), np.float32)
                own_weights[at[is_known]] = weight[is_known]
                shared = np.add.reduceat(np.minimum(own_weights[place], weights), starts, dtype=np.float64)
                alike = shared >= similarity * (total + weight.sum(dtype=np.float64) - shared)
                found = content[others[alike & (root[others] != root[i])]]
                pairs.append(np.stack([np.full(len(found), content[i]), found], axis=1))
        pairs = np.concatenate(pairs)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    found = cells.join(texts, "content").groupBy("bucket", "row", "column").applyInArrow(compare, "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _texts(nodes: DataFrame, documents: DataFrame, members: DataFrame) -> DataFrame:
    """(content, text) of the contents ``nodes``."""
    shown = members.join(nodes, "content").groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    return documents.select("doc_id", "text").join(_small(shown), "doc_id").select("content", "text")


def _verified(pairs: DataFrame, documents: DataFrame, members: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The pairs whose whole texts have the weighted Jaccard similarity."""
    texts = _texts(pairs.select(F.col("a").alias("content")).union(pairs.select("b")).distinct(), documents, members)
    with_texts = pairs.join(texts.select(F.col("content").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("content").alias("b"), F.col("text").alias("text_b")), "b")

    def compare(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sets = [_sets(part.column(x), idf) for x in ("text_a", "text_b")]
                alike = [_weighted_jaccard(a, b) >= similarity for a, b in zip(*sets, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return with_texts.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _sets(texts: pa.Array, idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for _, data, offsets in text_bytes.slices(texts):
        _, text, shingle, weight = weighted_shingles(data, offsets, idf)
        cuts = np.searchsorted(text, np.arange(len(offsets)))
        out += [(shingle[x:y], weight[x:y]) for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
    return out


def _weighted_jaccard(a, b) -> float:
    """Sum of the smaller over sum of the larger weights, over all shingles of both."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64)
    total = a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64) - shared
    return shared / total if total else 1.0
