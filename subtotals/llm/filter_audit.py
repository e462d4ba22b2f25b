"""How filters of a corpus interact: what each removes, by its place in the order of filters.

A document is described by the set of filters it fails. From the number of documents with each
such set follows how many any coalition of filters removes: 32 numbers for five filters. What
a filter removes at its step is the difference of two coalitions, so no order is run.

A filter's Shapley value is its mean removal over all orders. It comes from a constrained least
squares fit: the additive model that is nearest to all coalitions' removals under the Shapley
kernel's weights and exact for all filters together. The normal equations are solved in
rational numbers, so the values times the number of orders are whole.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subtotals.config import work_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text, by letter: whether it fails. Null counts as empty.

    A: under 200 words. B: under half of the words differ. C: over 3% capitals. D: markup signs.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, _UPPER, ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals.cast("long") > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def shapley_solution(n: int) -> list[list[Fraction]]:
    """For each of ``n`` players the factors that turn the values of all coalitions (by bit mask)
    into its Shapley value.

    Minimises the sum of ``k(S) (v(S) - sum of x_i in S)^2`` with the Shapley kernel k, under the
    constraint that all x_i add up to v of all players; v of none is 0. The normal equations with
    the constraint's multiplier are solved for every coalition's value at once.
    """
    everyone = (1 << n) - 1
    rows = [[Fraction(0)] * (n + 1 + (1 << n)) for _ in range(n + 1)]
    for mask in range(1, everyone):
        size = mask.bit_count()
        kernel = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if mask >> i & 1]
        for i in members:
            rows[i][n + 1 + mask] += kernel
            for j in members:
                rows[i][j] += kernel
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][n + 1 + everyone] = Fraction(1)
    for at in range(n + 1):
        pivot = next(r for r in range(at, n + 1) if rows[r][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(n + 1):
            if r != at and rows[r][at]:
                factor = rows[r][at]
                rows[r] = [x - factor * y for x, y in zip(rows[r], rows[at], strict=True)]
    return [row[n + 1 :] for row in rows[:n]]


def failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic) of each of ``documents`` (doc_id, text, lang).

    ``failed`` is a bit mask over the filters A to E; E: the text equals that of a smaller doc_id.
    ``part`` is the language, empty if null. Documents without a label are neither good nor toxic.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "filter-audit")
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())), F.lit(0))
    described = documents.select(
        "doc_id",
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content"),
        F.coalesce("lang", F.lit("")).alias("part"),
        mask.alias("failed"),
    )
    described.write.parquet(f"{folder}/described")
    described = spark.read.schema(described.schema).parquet(f"{folder}/described")
    # The first document of each text is found by content and id together, so copies of one text spread.
    first = described.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = described.join(first, ["content", "doc_id"], "left").join(known, "doc_id", "left")
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    none = F.lit(False)
    return joined.select("part", (F.col("failed") + F.when(repeated, 16).otherwise(0)).alias("failed"), F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic"))


def audit(failed: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row for each part, order of the filters and step, from ``failures``' columns.

    Counts documents of the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (they
    fail its filter too, but went earlier), ``unique_fails`` (they fail no other filter),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``: what the filter removes,
    summed over all orders. No rows for an empty table.
    """
    n = len(filters)
    everyone = (1 << n) - 1
    counts = failed.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def removals(count: str) -> Column:
        """What each coalition removes, by its bit mask."""
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(count)).otherwise(0)) for s in range(everyone + 1)])

    tables = counts.groupBy("part").agg(F.sum("n").alias("documents"), *[removals(c).alias(c) for c in ("n", "good", "toxic")])
    orders = factorial(n)
    factors = [[int(x * orders) for x in row] for row in shapley_solution(n)]
    shapley = F.array(*[sum((F.col("n")[s] * f for s, f in enumerate(row) if f), F.lit(0)) for row in factors])
    per_part = tables.withColumn("shapley", shapley)

    steps = F.explode(F.array(*[F.lit("".join(p)) for p in permutations(filters)])).alias("filter_order")
    placed = per_part.select("*", steps).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    place = F.instr(F.lit(filters), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    before = sum((F.when(F.contains(earlier, F.lit(letter)), 1 << i).otherwise(0) for i, letter in enumerate(filters)), F.lit(0))
    found = placed.withColumn("own", place).withColumn("before", before)
    own = F.call_function("shiftleft", F.lit(1), F.col("own"))
    found = found.withColumn("after", F.col("before") + own).withColumn("alone", own)

    def lost(count: str) -> Column:
        return F.get(count, F.col("after")) - F.get(count, F.col("before"))

    removed = lost("n")
    return found.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.get("n", F.col("after"))).alias("kept"),
        removed.alias("removed"),
        (F.get("n", F.col("alone")) - removed).alias("redundant"),
        (F.get("n", F.lit(everyone)) - F.get("n", everyone - F.col("alone"))).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.get("shapley", F.col("own")).alias("shapley"),
    )
