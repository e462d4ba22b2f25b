"""Reading CSV files with Python's ``csv`` module, used to check the Spark parser.

``records`` finds the text of each record; ``csv`` splits it into fields and must find
the same records in the whole file. An empty field is null.
"""

from __future__ import annotations

import csv
import io
import re

INT_TEXT = re.compile(r"-?[0-9]+")
csv.field_size_limit(10**9)


def _rows(text: str) -> list[list[str | None]]:
    return [[f or None for f in r] for r in csv.reader(io.StringIO(text, newline="")) if r]


def records(body: str) -> list[str]:
    out, cur, state = [], "", "start of field"
    for ch in body:
        if state != "quoted" and ch in "\r\n":
            out.append(cur)
            cur, state = "", "start of field"
            continue
        cur += ch
        if state == "quoted":
            state = "closed" if ch == '"' else state
        elif ch == ",":
            state = "start of field"
        else:
            state = "quoted" if ch == '"' and state != "text" else "text"
    out = [r for r in [*out, cur] if r]
    assert [fields(r) for r in out] == _rows(body)
    return out


def fields(record: str) -> list[str | None]:
    return _rows(record)[0]


def is_int64(text: str | None) -> bool:
    if text is None:
        return True
    if not INT_TEXT.fullmatch(text):
        return False
    return -(2**63) <= int(text) < 2**63


def parse(body: str, columns, integer_columns, record_fields=None):
    """Yield (record_no, record, reason, values) for each data record of one file."""
    recs = records(body)
    if not recs:
        return
    header = fields(recs[0])
    pos = {c: (header.index(c) if c in header else None) for c in columns}
    for no, rec in enumerate(recs[1:], start=1):
        fs = fields(rec)

        def get(c):
            p = pos[c]
            return fs[p] if p is not None and p < len(fs) else None

        if len(fs) != (record_fields or len(header)):
            yield no, rec, "field_count", None
        elif not all(is_int64(get(c)) for c in integer_columns):
            yield no, rec, "bad_integer", None
        else:
            vals = {c: (int(get(c)) if c in integer_columns and get(c) is not None else get(c)) for c in columns}
            yield no, rec, None, vals
