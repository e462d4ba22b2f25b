"""Nearest vectors by inner product through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector goes to the leaf it reaches by always
taking the nearest centre. A query walks the tree best bin first: a priority queue holds the
branches seen so far, and the one whose centre has the largest inner product with the query is
opened next, until enough leaves are visited. How many that is follows from a calibration: for
some queries the true neighbours are found by comparing them with every vector, and the
number of leaves is widened until the wanted share of these neighbours would be reached.

Of equal vectors only the few that a query can return are compared, and large leaves are split
into blocks, so one task never holds a whole leaf. Equal scores rank by the smaller id. Vectors that are null, zero, of another
dimension than most or that hold null or non-finite components take no part.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from subtotals.config import work_dir
from subtotals.llm.sampling import bounded_sample

BLOCK = 4096
#: Results that a task holds at most before it passes them on.
TASK_RESULTS = 2_000_000


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass(frozen=True)
class Tree:
    """``children``: nodes below each node, none for a leaf; ``centres``: a row for each node."""

    children: list[list[int]]
    centres: np.ndarray

    @property
    def leaves(self) -> int:
        return sum(not c for c in self.children)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        leaf = np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            below = self.children[node]
            if not below or not len(rows):
                leaf[rows] = node
                continue
            nearest = _nearest(vectors[rows], self.centres[below])
            todo += [(child, rows[nearest == i]) for i, child in enumerate(below)]
        return leaf

    def visit(self, queries: np.ndarray, most: int) -> list[list[int]]:
        """The first ``most`` leaves that each query opens, best bin first."""
        out = []
        for nearness in (queries @ self.centres.T).tolist():
            queue, found = [(0.0, 0)], []
            while queue and len(found) < most:
                _, node = heapq.heappop(queue)
                below = self.children[node]
                if not below:
                    found.append(node)
                for child in below:
                    heapq.heappush(queue, (-nearness[child], child))
            out.append(found)
        return out


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def fit_tree(vectors: np.ndarray, *, branches: int = 12, depth: int = 2, leaf_size: int = 64, rounds: int = 8, seed: int = 7) -> Tree:
    """Split into ``branches`` at each of ``depth`` levels. The number of leaves doesn't grow
    with the vectors, so neither does the number of leaves that a query has to visit."""
    rng = np.random.default_rng(seed)
    children: list[list[int]] = [[]]
    centres = [vectors.mean(axis=0) if len(vectors) else np.zeros(vectors.shape[1])]
    todo = [(0, vectors, depth)]
    while todo:
        node, own, levels = todo.pop()
        if not levels or len(own) <= leaf_size:
            continue
        means = own[rng.choice(len(own), branches, replace=False)]
        for _ in range(rounds):
            nearest = _nearest(own, means)
            used = np.unique(nearest)
            means = np.array([own[nearest == i].mean(axis=0) for i in used])
        nearest = _nearest(own, means)
        parts = [own[nearest == i] for i in range(len(means))]
        if max(map(len, parts)) == len(own):
            continue  # all alike
        for mean, part in zip(means, parts, strict=True):
            children[node].append(len(children))
            todo.append((len(children), part, levels - 1))
            children.append([])
            centres.append(mean)
    return Tree(children, np.array(centres))


class Best:
    """The ``k`` largest scores of each query so far, ties to the smallest id."""

    def __init__(self, k: int):
        self.k = k
        self.query = np.zeros(0, np.int64)
        self.id, self.score = self.query, np.zeros(0)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        first = np.ones(len(query), bool)
        first[1:] = query[1:] != query[:-1]
        place = np.arange(len(query)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        kept = place < self.k
        self.query, self.id, self.score = query[kept], ids[kept], score[kept]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.query), pa.array(self.id), pa.array(self.score)], ["query_id", "vec_id", "score"])


def _top(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of ``queries``, id, score) of each query's ``k`` largest inner products and all
    that tie with the last of them.

    The last digits of a matrix product depend on a vector's place in the matrix, so the scores
    of the chosen ones are summed again. Equal vectors then have equal scores.
    """
    scores = queries @ vectors.T
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else np.full((len(queries), 1), -np.inf)
    row, column = np.nonzero(scores >= least - 1e-12 * np.abs(least))
    return row, ids[column], (queries[row] * vectors[column]).sum(axis=1)


def usable(embedding: Column) -> Column:
    """Whether a vector takes part in a search."""
    finite = F.forall(embedding, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def search(vectors: DataFrame, is_query: Column, *, k: int = 20, recall: float = 0.97, sample_rows: int = 60_000, sample_queries: int = 256) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, embedding) for each of them that is a query.

    Returns query_id, rank (from 1), vec_id and score (inner product in double precision). A
    query isn't its own neighbour. ``recall`` is the share of true neighbours aimed at.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", is_query.alias("is_query"))
    size = F.size("embedding")
    common = good.groupBy(size.alias("size")).count().orderBy(F.desc("count"), "size").first()
    good = good.where(size == (common["size"] if common else 0))

    # Of equal vectors the k + 1 with the smallest ids are all that any query can return.
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = good.select("vec_id", "embedding").withColumn("nth", nth).where(F.col("nth") <= k + 1).drop("nth")

    sample = _matrix(bounded_sample(candidates, "vec_id", sample_rows).select("embedding").toArrow().column(0)) if common else np.zeros((0, 1))
    tree = fit_tree(sample)

    def assign(batches):
        for batch in batches:
            leaf = tree.assign(_matrix(batch.column("embedding"))) if len(batch) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf.astype(np.int32))], [*batch.schema.names, "leaf"])

    folder = work_dir(spark, "vector-search")
    in_leaves = "vec_id bigint, embedding array<float>, leaf int"
    candidates.mapInArrow(assign, in_leaves).write.parquet(f"{folder}/leaves")
    leaves = spark.read.schema(in_leaves).parquet(f"{folder}/leaves")
    queries = good.where("is_query").select("vec_id", "embedding")
    n_queries = queries.count()
    visits = _calibrate(leaves, queries, tree, k, recall, sample_queries)

    # A leaf is compared in blocks of vectors and parts of queries, about BLOCK of each.
    blocks = {r.leaf: -(-r["count"] // BLOCK) for r in leaves.groupBy("leaf").count().collect()}  # one for each leaf
    parts = max(1, -(-n_queries * visits // (tree.leaves * BLOCK)))

    def walk(batches):
        """Queries by the leaves they visit: one row for each leaf, block and some queries."""
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = batch.slice(at, BLOCK)
                ids, vectors = some.column("vec_id").to_numpy(), _matrix(some.column("embedding"))
                found = tree.visit(vectors, visits)
                leaf = np.concatenate(found)
                query = np.repeat(np.arange(len(ids)), [len(x) for x in found])
                part = int(ids[0] % parts)
                rows = []
                for x in np.unique(leaf).tolist():
                    asked = query[leaf == x]
                    packed = (ids[asked].astype("<i8").tobytes(), vectors[asked].astype("<f4").tobytes())
                    rows += [(x, b, part, *packed) for b in range(blocks.get(x, 0))]
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["leaf", "block", "part", "queries", "vectors"])

    asked = queries.repartition(F.xxhash64("vec_id")).mapInArrow(walk, "leaf int, block int, part int, queries binary, vectors binary")
    n_blocks = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])[F.col("leaf")] if blocks else F.lit(1)
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    held = leaves.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")).withColumn("part", every_part)

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        best = Best(k + 1)
        if len(held):
            ids, vectors = held.column("vec_id").to_numpy(), _matrix(held.column("embedding"))
            for some, matrix in zip(asked.column("queries"), asked.column("vectors"), strict=True):
                query = np.frombuffer(some.as_py(), "<i8")
                row, near, score = _top(np.frombuffer(matrix.as_py(), "<f4").reshape(len(query), -1).astype(np.float64), vectors, ids, k + 1)
                best.add(query[row], near, score)
        return pa.Table.from_batches([best.batch()])

    def narrow(batches):
        """Only the best of a task's results leave it."""
        best = Best(k + 1)
        for batch in batches:
            best.add(*(batch.column(c).to_numpy() for c in ("query_id", "vec_id", "score")))
            if len(best.query) > TASK_RESULTS:
                yield best.batch()
                best = Best(k + 1)
        yield best.batch()

    result = "query_id bigint, vec_id bigint, score double"
    keys = ("leaf", "block", "part")
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, result).mapInArrow(narrow, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _calibrate(leaves: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float, sample_queries: int) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours of some queries is found."""
    rows = bounded_sample(queries, "vec_id", sample_queries).toArrow()
    if not len(rows):
        return 1
    asked = _matrix(rows.column("embedding"))

    def nearest(batches):
        """The best of a task's vectors for each sample query, by brute force."""
        best = np.full((len(asked), k), -np.inf)
        leaf = np.zeros((len(asked), k), np.int64)
        for batch in batches:
            if len(batch):
                scores = np.hstack([best, asked @ _matrix(batch.column("embedding")).T])
                owners = np.hstack([leaf, np.tile(batch.column("leaf").to_numpy(), (len(asked), 1))])
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                best, leaf = np.take_along_axis(scores, top, 1), np.take_along_axis(owners, top, 1)
        real = np.isfinite(best)
        yield pa.RecordBatch.from_arrays([pa.array(np.nonzero(real)[0]), pa.array(-best[real]), pa.array(leaf[real])], ["nth", "distance", "leaf"])

    found = leaves.select("embedding", "leaf").mapInArrow(nearest, "nth long, distance double, leaf long")
    place = F.row_number().over(Window.partitionBy("nth").orderBy("distance"))
    true = found.withColumn("place", place).where(F.col("place") <= k).select("nth", "leaf").collect()
    order = [{leaf: i for i, leaf in enumerate(x)} for x in tree.visit(asked, tree.leaves)]
    needed = np.sort([order[r.nth][r.leaf] for r in true])
    return int(needed[min(int(np.ceil(recall * len(needed))), len(needed)) - 1]) + 1
