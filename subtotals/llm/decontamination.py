"""Passages of a benchmark in documents, through a positional inverted index.

The index stores where documents have the words that the benchmark uses: a posting is a
word, a document and a position. Of every ``WINDOW`` consecutive words of a benchmark item
the words rarest in the documents are looked up first. Where their postings, moved by their
distance in the item, agree, the item may stand in the document; there the postings of all
its words are intersected. Runs of ``WINDOW`` words or more are exact matches.

An item most of whose words stand in a document in order is a near match; words may be
changed, inserted or left out between them. For these, as many more of the item's rarest
words are looked up as may be missing, so any near match has enough of them.

Words are lower-case (A-Z only) runs of letters, digits and non-ASCII characters. An item of
fewer words than a window matches whole. Null texts have no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subtotals.config import work_dir

WINDOW = 10
#: So many of a window's words are looked up first.
RAREST = 3
#: A table of at most so many narrow rows is sent to every task; a larger one is shuffled.
BROADCAST_ROWS = 500_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Array of a text's words, in order."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _in_order(candidates: DataFrame, item_words: DataFrame, index: DataFrame, near: float) -> DataFrame:
    """(document, item) of the ``candidates`` (document, passage, reach, shift as a band) that
    have ``near`` of the item's words in order, with shifts that differ by ``reach`` at most."""
    start = F.col("shift") * (F.col("reach") + 1)
    expected = candidates.withColumn("start", start).join(item_words.select("passage", "item", "size", "place", "word_id"), "passage")
    moved = F.col("position") - F.col("place") - F.col("start")
    found = expected.join(index, ["document", "word_id"]).where(moved.between(0, 2 * F.col("reach") + 1))
    pair = F.struct("place", (-F.col("position")).alias("back"), moved.alias("moved"))
    groups = found.groupBy("document", "item", "passage", "size", "reach", "start").agg(F.array_sort(F.collect_set(pair)).alias("pairs"), F.count_distinct("place").alias("places"))

    def extended(ends: Column, x: Column) -> Column:
        """``ends`` has the first position at which a run in order of each length can end."""
        position = (-x["back"]).cast("long")
        later = F.filter(ends, lambda e: e >= position)
        return F.concat(F.filter(ends, lambda e: e < position), F.array(position), F.slice(later, 2, F.greatest(F.size(later), F.lit(1))))

    def longest(first: Column) -> Column:
        inside = F.filter("pairs", lambda x: x["moved"].between(first, first + F.col("reach")))
        return F.size(F.aggregate(inside, F.array().cast("array<bigint>"), extended))

    enough = F.col("size") * near
    most = F.array_max(F.transform(F.sequence(F.lit(0).cast("long"), F.col("reach")), longest))
    return groups.where(F.col("places") >= enough).where(most >= enough).select("document", "item").distinct()


def find(documents: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, near: float = 0.8) -> DataFrame:
    """For each of ``documents`` (doc_id, text): doc_id, n_words, hit_words (those inside an
    exact match), items (ids of matched items, sorted as text) and near_items (ids of items
    with ``near`` of their words in order, moved against each other by no more words than may
    be missing; exact matches among them)."""
    folder = work_dir(documents.sparkSession, "decontamination")
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document"))

    item_words = _stored(
        benchmark.select(F.col("item_id").cast("string").alias("item"), F.xxhash64("item_id", "text").alias("passage"), words(F.col("text")).alias("_words"))
        .where("item is not null")
        .distinct()
        .select("item", "passage", F.size("_words").alias("size"), F.posexplode("_words").alias("place", "word"))
        .withColumn("word_id", F.xxhash64("word")),
        folder,
        "items",
    )
    vocabulary = item_words.select("word", "word_id").distinct()

    texts = keyed.select("document", F.posexplode(words(F.col("text"))).alias("position", "word"))
    index = _stored(texts.join(_small(vocabulary, item_words.count()), "word").select("word_id", "document", "position"), folder, "postings")

    frequency = index.groupBy("word_id").agg(F.count(F.lit(1)).alias("frequency"))
    terms = item_words.drop("word").join(frequency, "word_id", "left").withColumn("frequency", F.coalesce("frequency", F.lit(0)))
    from_here = Window.partitionBy("passage").orderBy("place").rowsBetween(0, window - 1)
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("frequency", "place", "word_id")).over(from_here)), 1, RAREST)
    first = terms.withColumn("rarest", rarest).where(F.col("place") <= F.greatest(F.col("size") - window, F.lit(0)))
    anchors = first.select("passage", F.least("size", F.lit(window), F.lit(RAREST)).alias("needed"), F.explode("rarest").alias("term"))
    anchors = anchors.where("term.frequency > 0").select("passage", "needed", "term.place", "term.word_id", F.lit(0).cast("long").alias("reach")).distinct()
    least = F.ceil(F.col("size") * near)
    ranked = terms.withColumn("reach", F.col("size") - least).withColumn("needed", F.least(least, F.lit(RAREST)).cast("int"))
    ranked = ranked.withColumn("nth", F.row_number().over(Window.partitionBy("passage").orderBy("frequency", "place")))
    near_anchors = ranked.where("reach > 0 and nth <= reach + needed and frequency > 0").select(*anchors.columns)

    # shifts of a near match differ by up to its reach, so they meet in one of two overlapping bands
    looked_up = index.join(_small(anchors.union(near_anchors), item_words.count()), "word_id").withColumn("shift", (F.col("position") - F.col("place")).cast("long"))
    band = F.floor(F.col("shift") / (F.col("reach") + 1))
    looked_up = looked_up.withColumn("shift", F.explode(F.when(F.col("reach") > 0, F.array(band - 1, band)).otherwise(F.array("shift"))))
    agreeing = looked_up.groupBy("document", "passage", "reach", "shift").agg(F.count_distinct("place").alias("found"), F.first("needed").alias("needed"))
    candidates = _stored(agreeing.where("found >= needed").select("document", "passage", "reach", "shift"), folder, "places")
    places = candidates.where("reach = 0").drop("reach")
    suspects = candidates.select("document").distinct()
    near_by = index.join(_small(suspects, suspects.count()), "document")
    expected = places.join(item_words.select("passage", "item", "size", "place", "word_id"), "passage").withColumn("position", F.col("shift") + F.col("place"))
    matched = expected.join(near_by, ["document", "position", "word_id"]).distinct()  # copies of a document have the same postings

    placed = Window.partitionBy("document", "item", "passage", "shift")
    runs = matched.withColumn("run", F.col("place") - F.row_number().over(placed.orderBy("place")))
    run = Window.partitionBy("document", "item", "passage", "shift", "run")
    judged = runs.withColumn("exact", F.count(F.lit(1)).over(run) >= F.least(F.col("size"), F.lit(window))).where("exact")
    similar = _in_order(candidates.where("reach > 0"), item_words, near_by, near)
    both = judged.select("document", "item", "position").union(similar.select("document", "item", F.lit(None).cast("int")))
    by_document = both.groupBy("document").agg(
        F.count_distinct("position").alias("hit_words"),
        F.array_sort(F.collect_set(F.when(F.col("position").isNotNull(), F.col("item")))).alias("items"),
        F.array_sort(F.collect_set("item")).alias("near_items"),
    )
    none = F.array().cast("array<string>")
    return (
        keyed.select("doc_id", "document", F.size(words(F.col("text"))).alias("n_words"))
        .join(by_document, "document", "left")
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("hit_words", F.lit(0)).cast("long").alias("hit_words"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
    )
