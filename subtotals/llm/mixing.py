"""Mixing sources to target weights by Poisson replication.

A document of a source is to appear ``rate`` times in the mix on average, where rate is the
source's target rows over the rows it has. How often it does appear is drawn from a Poisson
distribution with that mean, by inverting the distribution at a uniform number hashed from
the seed and the document's id. So the mix is the same in every run and after every lost
task, and no task needs to know what others draw. The copies are then shuffled globally.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Larger means are drawn as sums of Poisson numbers with means of at most this.
MEAN = 16.0
#: Sources up to which their rates are sent to every task.
FEW_SOURCES = 10_000


def _uniform(*key: Column) -> Column:
    """A number in [0, 1) from 52 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*key), 12) / F.lit(float(1 << 52))


def _cumulative(mean: Column) -> Column:
    """P(X <= k) of the Poisson distribution for k = 0, 1, ... 80; the rest is under 1e-16."""
    factorials = F.array(*[F.lit(math.lgamma(k + 1)) for k in range(81)])
    each = F.transform(factorials, lambda f, k: F.exp(k * F.log(mean) - mean - f))
    sums = F.aggregate(
        each,
        F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("all")),
        lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.concat(a["all"], F.array(a["sum"] + x)).alias("all")),
        lambda a: a["all"],
    )
    return F.when(mean > 0, sums).otherwise(F.array(F.lit(1.0)))


def source_rates(documents: DataFrame, weights: dict[str | None, float] | None = None, *, smoothing: float = 0.7, rows: int | None = None) -> DataFrame:
    """(source, n, rate): rows of each source and how often each is to appear.

    ``weights`` are the sources' target shares, up to a factor; a source that is not named
    gets none. Without them a source weighs its row count to the power of ``smoothing``, which
    gives small sources more than their share. ``rows`` is the size of the mix; as many as
    there are documents unless given. A null source is a source of its own.
    """
    counts = documents.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if weights is None:
        weight = F.pow(F.col("n").cast("double"), F.lit(smoothing))
    else:
        weight = F.lit(0.0)
        for name, w in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(w))).otherwise(weight)
    weighted = counts.withColumn("weight", weight)
    total = weighted.agg(F.sum("weight").alias("weights"), F.sum("n").alias("rows")).first()
    size = rows if rows is not None else total.rows or 0
    return weighted.select("source", "n", (F.col("weight") / F.lit(float(total.weights or 1)) * F.lit(float(size)) / F.col("n")).alias("rate"))


def mix(documents: DataFrame, rates: DataFrame, *, seed: int = 0, copy_column: str | None = "copy_no") -> DataFrame:
    """All columns of ``documents`` and ``copy_column`` (from 1), in random order.

    Rows with equal ids and texts appear equally often. Documents whose source has no rate
    (a weight of 0) don't appear. A column of ``documents`` named ``copy_column`` is replaced;
    None leaves the copy number out. All other names are free.
    """
    parts = F.greatest(F.ceil(F.col("rate") / MEAN), F.lit(1))
    table = rates.select(F.col("source").alias("named"), parts.cast("int").alias("parts"), _cumulative(F.col("rate") / parts).alias("cumulative"))
    if rates.limit(FEW_SOURCES + 1).count() <= FEW_SOURCES:
        table = F.broadcast(table)
    rows = documents.select(F.struct("*").alias("document"))
    joined = rows.join(table, F.col("document.source").eqNullSafe(F.col("named")))
    seeded = F.lit(f"copies {seed}")

    def drawn(part: Column) -> Column:
        u = _uniform(seeded, F.col("document.doc_id"), part)
        return F.size(F.filter("cumulative", lambda p: p <= u))

    times = F.aggregate(F.sequence(F.lit(1), "parts"), F.lit(0), lambda a, part: a + drawn(part))
    copies = joined.withColumn("times", times).where("times > 0").select("document", F.explode(F.sequence(F.lit(1), "times")).alias("copy"))
    order = F.xxhash64(F.lit(f"order {seed}"), "document.doc_id", "copy")
    shuffled = copies.withColumn("order", order).repartition("order").sortWithinPartitions("order")
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c != copy_column]
    return shuffled.select(*kept, *([F.col("copy").alias(copy_column)] if copy_column else []))
