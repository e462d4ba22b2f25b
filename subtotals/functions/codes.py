"""Expressions over code and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional '-' followed by decimal digits, nothing else (no '+', spaces, exponent or final
# line break, which `$` would let pass).
INTEGER_TEXT = r"\A-?[0-9]+\z"


def normal_code(code: Column) -> Column:
    """A code without any white-space character or '-', upper-cased.

    ``(?U)`` makes ``\\s`` match Unicode white space, not only ASCII. A null code
    gives the empty string, so the result is never null and a join on it infers
    no null filter that Catalyst would push below a pre-aggregation.
    """
    return F.coalesce(F.upper(F.regexp_replace(code, r"(?U)[\s-]", "")), F.lit(""))


def is_int64_text(text: Column) -> Column:
    """True when ``text`` is an optional '-' and digits within signed 64-bit range.

    The pattern rules out what a cast would forgive (spaces, '+', decimals); the
    ``try_cast`` then rejects values out of range. Null for null input.
    """
    return text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull()


def int64_or_bad(text: Column) -> Column:
    """True when ``text`` is null or valid 64-bit integer text."""
    return text.isNull() | F.coalesce(is_int64_text(text), F.lit(False))
