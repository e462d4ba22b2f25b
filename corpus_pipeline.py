"""Prepares a corpus for training, from the table ``documents`` to token files.

Each stage takes all that the one before kept. Its result is written to the shared folder
and read again, so a lost executor never costs more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subtotals.config import work_dir
from subtotals.llm import decontamination, jobs, mixing, near_duplicates

#: Ids up to which a list of documents to drop is sent to every task.
BROADCAST_ROWS = 500_000


def _without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id isn't among ``ids``."""
    ids = ids.select("doc_id").distinct()
    few = ids.count() <= BROADCAST_ROWS
    return documents.join(F.broadcast(ids) if few else ids, "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't likelier toxic than not, by a model fitted on the labelled ones."""
    toxic = jobs.toxicity_model(spark, documents, tables_dir).severity(F.col("text"))["p_toxic"] >= 0.5
    return documents.where(~toxic)


def keep_one_copy(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near copies: the one with the smallest id."""
    found = near_duplicates.near_duplicates(documents).where("class_size > 1")
    kept = _without(documents, found.where("doc_id <> class_id"))
    repeated = found.where("doc_id = class_id").groupBy("doc_id").count().where("count > 1")
    return kept.dropDuplicates(["doc_id"]) if repeated.limit(1).count() else kept


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return _without(documents, decontamination.find(documents, benchmark).where("hit_words > 0"))


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """A mix in which small sources weigh more than their share; documents may repeat."""
    return mixing.mix(documents, mixing.source_rates(documents), copy_column=None)


def write_tokens(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the documents: place, size and checksum of each in them."""
    return jobs.tokenized(spark, documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = work_dir(spark, "corpus")
    documents = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, documents, tables_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
