"""Secrets in texts, found through a trigram index.

From each rule's pattern follows which trigrams a text must hold for the pattern to match,
as a Boolean query. An inverted index lists the texts that hold each such trigram; the
postings of a text are intersected by the queries, and only the candidates are searched
with the pattern. A pattern without mandatory trigrams is searched for in every text.

Spans are code-point offsets, ends exclusive. A null text is empty and holds no secrets.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARSE = re._parser.parse  # the syntax tree that ``re`` compiles


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (leftmost, not overlapping) whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False
    hint: str | None = None  # matches whatever holds a match that counts; cheaper to search for


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24, hint="[0-9a-f]{24}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

_MANY = 64


def _strings(nodes) -> set[str] | None:
    """All strings that a part of a pattern matches, if they are few."""
    out = {""}
    for op, arg in nodes:
        name = str(op)
        if name == "LITERAL":
            more = {chr(arg)}
        elif name == "IN" and all(str(o) in ("LITERAL", "RANGE") for o, _ in arg):
            codes = [c for o, a in arg for c in ([a] if str(o) == "LITERAL" else range(a[0], a[1] + 1))]
            more = set(map(chr, codes)) if len(codes) <= 8 else None
        elif name == "BRANCH":
            parts = [_strings(x) for x in arg[1]]
            more = None if None in parts else set().union(*parts)
        elif name == "SUBPATTERN":
            more = _strings(arg[3])
        elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
            more = _strings(arg[2])
            more = more and more | {""}
        else:
            more = None
        if more is None or len(out) * len(more) > _MANY:
            return None
        out = {a + b for a, b in product(out, more)}
    return out


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Clauses that all hold for a text with a match. A clause is a set of alternatives, an
    alternative a set of trigrams that the lower-case text holds together."""
    clauses, run = [], []

    def close():
        texts = _strings(run)
        if run and texts and min(map(len, texts)) >= 3:
            alternatives = {frozenset(t.lower()[i : i + 3] for i in range(len(t) - 2)) for t in texts}
            clauses.append({a for a in alternatives if not any(b < a for b in alternatives)})
        run.clear()

    for node in _PARSE(pattern):
        if _strings([*run, node]) is None:
            close()
        if _strings([node]) is not None:
            run.append(node)
    close()
    return clauses


def trigram_postings(documents: DataFrame, key: str, trigrams: list[str]) -> DataFrame:
    """The inverted index (trigram, key) over whole texts, of the trigrams that queries name."""
    folded = documents.select(key, F.lower("text").alias("_folded"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("_folded"), t))
    return folded.select(F.explode(held).alias("trigram"), key)


def _spans(text: Column, rule: Rule) -> Column:
    """Array of (start, place, end, kind) of the rule's matches."""
    flags = "(?i)" if rule.any_case else ""
    # Each match is taken with the text since the last one, so that lengths add up to offsets.
    pattern = F.lit(rf"{flags}\G((?s:.*?))({rule.pattern})")
    gaps, found = (F.regexp_extract_all(text, pattern, F.lit(i)) for i in (1, 2))
    secrets = F.regexp_extract_all(text, pattern, F.lit(2 + rule.group))
    lengths = F.arrays_zip(
        F.transform(gaps, F.length).alias("gap"), F.transform(found, F.length).alias("size"), F.transform(secrets, F.length).alias("secret")
    )
    kind = F.lit(rule.kind)
    place = F.lit([r.kind for r in RULES].index(rule.kind) if rule in RULES else len(RULES))
    empty = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")

    def add(a, m):
        start = a["at"] + m["gap"]
        end = start + m["size"]
        span = F.array(F.struct(start.alias("start"), place.alias("place"), end.alias("end"), kind.alias("kind")))
        return F.struct(end.alias("at"), F.when(m["secret"] >= rule.least, F.concat(a["spans"], span)).otherwise(a["spans"]).alias("spans"))

    return F.aggregate(lengths, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda a: a["spans"])


def find(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``documents`` (doc_id, text, ...) and ``secret_spans``, an array of
    (start, place, end, kind) in order of start and rule."""
    key = "_document"
    keyed = documents.withColumn(key, F.xxhash64("doc_id", "text"))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for q in queries.values() for clause in q for all_of in clause for t in all_of})
    postings = trigram_postings(keyed, key, trigrams).groupBy(key).agg(F.collect_set("trigram").alias("_trigrams"))

    def holds(all_of: frozenset[str]) -> Column:
        return F.size(F.array_intersect("_trigrams", F.array(*map(F.lit, sorted(all_of))))) == len(all_of)

    def candidate(clauses) -> Column:
        out = F.lit(True)
        for clause in clauses:
            some = F.lit(False)
            for all_of in sorted(clause, key=sorted):
                some = some | holds(all_of)
            out = out & some
        return out

    indexed = [r for r in rules if queries[r.kind]]
    marks = F.array_compact(F.array(*[F.when(candidate(queries[r.kind]), F.lit(r.kind)) for r in indexed]))
    candidates = postings.select(F.col(key).alias("_candidate"), marks.alias("_rules")).where(F.size("_rules") > 0)
    joined = keyed.join(candidates, F.col(key) == F.col("_candidate"), "left")
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    found = []
    for r in rules:
        if r in indexed:
            worth = F.coalesce(F.array_contains("_rules", r.kind), F.lit(False))
        else:
            worth = text.rlike(("(?i)" if r.any_case else "") + (r.hint or r.pattern))
        found.append(F.when(worth, _spans(text, r)).otherwise(none))
    return joined.select(*[F.col(c) for c in documents.columns], F.array_sort(F.concat(*found)).alias("secret_spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
