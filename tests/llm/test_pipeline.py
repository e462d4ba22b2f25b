"""The stages of the corpus pipeline on small tables with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from subtotals.llm import mixing

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copy_no int, parts string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables: documents 0 to 49 are clean, 50 to 99 made-up toxic ones, the rest odd."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(i, 40) for i in range(50)] + [f"{prose(i, 20)} you vile scum {prose(-i, 20)}" for i in range(50, 100)]
    passage = prose(1000, 12)
    texts += [texts[0], texts[1] + " more", f"{prose(1001, 30)} {passage} {prose(1002, 30)}", None, "", "é" * 3000, prose(1003, 20_000)]
    rows = [(i, t, None, "web" if i % 3 else None, None, i, "p") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("1", passage), ("2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(i >= 50)) for i in range(100) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _kept(spark, corpus, stage: str) -> set[int]:
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    found = STAGES[stage](spark, documents, corpus)
    assert found.columns == documents.columns
    assert found.exceptAll(documents).count() == 0 or stage == "mixing"
    return {r.doc_id for r in found.select("doc_id").collect()}


def test_toxic_documents_go(spark, corpus):
    assert _kept(spark, corpus, "toxicity") == set(range(107)) - set(range(50, 100))


def test_one_document_of_each_class_stays(spark, corpus):
    assert _kept(spark, corpus, "near duplicates") == set(range(107)) - {100, 101}


def test_documents_with_a_benchmark_passage_go(spark, corpus):
    assert _kept(spark, corpus, "decontamination") == set(range(107)) - {102}


def test_mixing_keeps_whole_rows(spark, corpus):
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    mixed = STAGES["mixing"](spark, documents, corpus)
    assert mixed.columns == documents.columns
    assert mixed.distinct().exceptAll(documents).count() == 0
    assert mixed.count() == pytest.approx(107, abs=40)


def test_copies_follow_the_inverted_distribution(spark, corpus):
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    rates = mixing.source_rates(documents, {"web": 1.0, None: 1.0}, rows=300)
    copies = {r.doc_id: r["count"] for r in mixing.mix(documents, rates).groupBy("doc_id").count().collect()}
    mean = {r.source: r.rate for r in rates.collect()}
    draw = mixing._uniform(F.lit("copies 0"), F.col("doc_id"), F.lit(1))
    for r in documents.select("doc_id", "source", draw.alias("u")).collect():
        times, term, total = 0, 2.718281828459045 ** -mean[r.source], 0.0
        while (total := total + term) <= r.u:
            times += 1
            term *= mean[r.source] / times
        assert copies.get(r.doc_id, 0) == times


def test_all_stages(spark, corpus):
    found = corpus_pipeline.run(spark, corpus).orderBy("start").collect()
    assert {r.doc_id for r in found} <= set(range(107)) - set(range(50, 103))
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]


def test_no_documents(spark, corpus, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
