"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subtotals.config import work_dir
from subtotals.llm import (
    decontamination,
    filter_audit,
    language,
    language_model,
    mixing,
    near_duplicates,
    phrase_fingerprints,
    quality,
    ranked_search,
    secret_scan,
    token_files,
    toxicity,
    vector_search,
)
from subtotals.llm.sampling import bounded_sample, fold


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _labelled(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Documents (doc_id, text) that have this label: about ``max_rows`` of them at most, so
    the labels go to every task and the texts stay where they are."""
    known = bounded_sample(labels.where(F.col(label).isNotNull()).select("doc_id", label), "doc_id", max_rows)
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def toxicity_model(spark: SparkSession, documents: DataFrame, tables_dir: str) -> toxicity.SeverityModel:
    """The severity model fitted on the labelled ones of these documents."""
    return toxicity.fit(_labelled(documents, _table(spark, tables_dir, "labels"), "toxic", 20_000))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity (0 clean to 3) of every document, and whether it is toxic."""
    documents = _table(spark, tables_dir, "documents")
    found = toxicity_model(spark, documents, tables_dir).severity(F.col("text"))
    scored = documents.select("doc_id", found.alias("found"))
    return scored.select("doc_id", F.col("found.expected").alias("severity"), F.col("found.p_toxic").alias("p_toxic"), (F.col("found.p_toxic") >= 0.5).alias("toxic"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document. One in five documents is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    labelled = _labelled(documents, _table(spark, tables_dir, "labels").where(~held_out), "quality", 4_000)
    model = quality.fit(documents, labelled)
    scored = documents.select("doc_id", held_out.alias("held_out"), model.quality(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document. One in four documents is held out from learning."""
    documents = _table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit(documents.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.lang_pred", "found.score")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix as large as the documents, in which small sources weigh more than their share."""
    documents = _table(spark, tables_dir, "documents")
    return mixing.mix(documents, mixing.source_rates(documents))


def _tokenizer() -> str:
    """Content of the tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def tokenized(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write the documents' token files, read them back and give each document's place,
    size and checksum in them."""
    path = work_dir(spark, "token-files")
    token_files.write(documents, path, _tokenizer())
    return token_files.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents: place, size and checksum of each document in them."""
    return tokenized(spark, _table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, a digest of their spans, and all spans."""
    basic = ("assign", "access", "hex")
    found = secret_scan.find(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = found.select("doc_id", F.col("secret_spans").alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = secret_scan.listed(F.filter("spans", lambda s: s["kind"].isin(*basic)))
    return spans.select("doc_id", *map(count, basic), F.sha2(listed, 256).alias("base_sha256"), secret_scan.listed(F.col("spans")).alias("spans"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words inside them, items, and a digest of the items."""
    found = decontamination.find(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("hit_words").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("hit_words") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, out of all."""
    return vector_search.search(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 20 == 0)


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies of every document: its smallest doc_id, its size, and whether
    this document stands for it."""
    found = near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("is_representative", F.col("doc_id").eqNullSafe(F.col("class_id")))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document. One in ten documents is held out from learning."""
    scored = language_model.score(_table(spark, tables_dir, "documents"), fold("doc_id", 10) != 0)
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best, out of all."""
    return ranked_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, in every order of the filters."""
    return filter_audit.audit(filter_audit.failures(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase fingerprint of every document, compared with an edited text and with the next document."""
    return phrase_fingerprints.compare(_table(spark, tables_dir, "documents"))
