"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of the rows (all, if there are fewer), chosen by a hash of ``key``."""
    total = rows.count()
    if total <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_STEPS)) < int(max_rows / total * _STEPS))


def fold(key: str, folds: int) -> Column:
    """crc32 of the key as text, modulo ``folds``; a null key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))
