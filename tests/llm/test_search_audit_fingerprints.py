"""Ranked search, filter interactions and phrase fingerprints against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from subtotals.llm import filter_audit, jobs, phrase_fingerprints, ranked_search

DOCUMENTS = "doc_id long, text string, lang string, source string, query string, content string, failed int"
ODD = ["", None, " \n\t ", "a", "é", "\x00 zero", "word " * 3000, "x" * 30_000, "Ünï ça 漢字 🙂 end", "  b  c", "#1 A|B", "THE END"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("ka lo mi ne pu ra so ti".split(), k=r.randint(1, 2))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    texts = [*ODD, *[prose(i, 5 + i * 3) for i in range(100)], *[prose(7, 26)] * 12, *ODD[4:8]]
    rows = [(i * 3, t, [None, "en", "de"][i % 3], "s", "q", "c", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


@pytest.fixture(scope="module")
def texts(documents):
    return {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}


def ranked_by_hand(texts: dict, items: dict, k: int) -> dict:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = {i: terms(t) for i, t in texts.items()}
    n_all, words = sum(bool(t) for t in held.values()), sum(map(len, held.values()))
    out = {}
    for item, text in items.items():
        scores = dict.fromkeys(held, 0)
        for term in set(terms(text)):
            df = sum(term in t for t in held.values())
            weight = math.floor(1000 * math.log((2 * n_all + 2) / (2 * df + 1)))
            for i, t in held.items():
                m = 100 - 90 + 90 * len(t) * n_all // words
                scores[i] += weight * (1_000_000_000 * t.count(term) // (1000 * t.count(term) + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("shard,words", [(1 << 15, 1_000_000), (16, 60)])
def test_ranked_search_equals_scoring_every_document(spark, documents, texts, monkeypatch, shard, words):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(ranked_search, "QUERY_WORDS", words)
    items = {1: prose(7, 12), 2: "Word x ZERO, 漢字", 3: "", 4: None, 5: "unknown", 6: prose(60, 40), None: "end ka"}
    queries = spark.createDataFrame([*items.items(), (6, items[6])], "item_id long, text string")
    found = ranked_search.search(documents, queries, k=7).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == ranked_by_hand(texts, items, 7)
    assert len(found) == len({(r.item_id, r["rank"]) for r in found})


def test_no_accumulators_are_made_once_none_can_win():
    query = ranked_search.Query([0, 1], [1000, 1])
    postings = {0: (np.array([0, 1]), np.array([500, 400])), 1: (np.arange(50), np.full(50, 300))}
    ids, scores = ranked_search.best_in_shard(query, postings, np.arange(50) * 2, 2)
    assert ids.tolist() == [0, 2] and scores.tolist() == [500_300, 400_300]


def test_shapley_values_from_least_squares():
    rng = random.Random(2)
    for n in (2, 3, 5):
        value = [0, *(rng.randrange(1000) for _ in range((1 << n) - 1))]
        mean = [0] * n
        for order in permutations(range(n)):
            before = 0
            for i in order:
                mean[i] += value[before | 1 << i] - value[before]
                before |= 1 << i
        solved = [sum(f * v for f, v in zip(row, value, strict=True)) for row in filter_audit.shapley_solution(n)]
        assert [x * math.factorial(n) for x in solved] == mean


def audited_by_hand(rows: list, good: set, toxic: set) -> dict:
    def fails(doc_id, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any(i < doc_id and (t or "") == text for i, t, _ in rows),
        }
        return {k for k, failed in checks.items() if failed}

    failed = {i: fails(i, t) for i, t, _ in rows}
    out, removed_by = {}, {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [i for i, _, lang in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in failed[i]}
                redundant = sum(letter in failed[i] for i in set(own) - left)
                left -= gone
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(gone)
                only = sum(failed[i] == {letter} for i in own)
                out[part, "".join(order), step] = (len(left), len(gone), redundant, only, len(gone & good), len(gone & toxic))
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_equals_running_every_order(spark, documents):
    rows = [tuple(r) for r in documents.select("doc_id", "text", "lang").collect()]
    labels = [(i, q, t) for (i, _, _), q, t in zip(sorted(rows), [1, 0, None] * 99, [0, 1] * 99, strict=False)]
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.failures(documents, table)).collect()
    assert len(found) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == audited_by_hand(rows, good, toxic)


def test_fingerprints_follow_the_order_of_ids(documents, texts, monkeypatch):
    monkeypatch.setattr(phrase_fingerprints, "RANGE_ROWS", 9)
    found = {r.doc_id: r for r in phrase_fingerprints.compare(documents).collect()}
    order = sorted(texts, reverse=True)
    prints = {}
    for doc_id, following in zip(order, [*order[1:], order[0]], strict=True):
        text, other, r = texts[doc_id] or "", texts[following] or "", found[doc_id]
        half = len(text) // 2
        edited = text[: len(text) - half] + other[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        alone, changed, behind = map(phrase_fingerprints.text_signature, (text, edited, other))
        assert (r.fingerprint, r.edited_fingerprint) == (phrase_fingerprints.fingerprint(alone), phrase_fingerprints.fingerprint(changed))
        assert r.near_edited == phrase_fingerprints.likeness(alone, changed) and r.near_next == phrase_fingerprints.likeness(alone, behind)
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
    assert len(found) == len(texts) and len(set(prints.values())) == len(prints)


def phrases_by_hand(text: str) -> set[str]:
    found, at = set(), 0
    while at < len(text):
        end = at + 1
        while text[at:end] in found and end < len(text):
            end += 1
        found.add(text[at:end])
        at = end
    return found


def test_likeness_estimates_the_share_of_common_phrases():
    for seed in range(6):
        a, b = prose(seed, 800), prose(seed, 400) + prose(seed + 50, 400)
        sets = [phrases_by_hand(t) for t in (a, b)]
        parsed: dict = {}
        phrase_fingerprints.parse(a.encode(), parsed)
        assert len(set(parsed.values())) == len(sets[0])
        true = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
        assert phrase_fingerprints.likeness(*map(phrase_fingerprints.text_signature, (a, b))) == pytest.approx(true, abs=0.16)


def test_empty_tables(spark, documents):
    none, queries = documents.limit(0), spark.createDataFrame([(1, "a")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    results = [
        ranked_search.search(none, queries),
        ranked_search.search(documents, queries.limit(0)),
        filter_audit.audit(filter_audit.failures(none, labels)),
        phrase_fingerprints.compare(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_jobs_return_a_row_for_every_document(spark, tables_small):
    n = spark.read.parquet(f"{tables_small}/documents.parquet").count()
    prints = jobs.document_fingerprints(spark, tables_small)
    assert prints.count() == n
    steps = jobs.filter_interactions(spark, tables_small)
    assert steps.where("step = 5").groupBy("part").agg(F.count_distinct("kept").alias("n")).where("n <> 1").count() == 0
    assert jobs.ranked_documents(spark, tables_small).groupBy("item_id").count().where("count > 10").count() == 0
