"""Grouping-set ids and the labels of rolled-up columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouping_id_of(grouping_set, dims) -> int:
    """The value Spark's ``grouping_id()`` takes for ``grouping_set`` over ``dims``.

    Bit ``len(dims) - 1 - i`` is set when ``dims[i]`` is rolled up.
    """
    n = len(dims)
    return sum(1 << (n - 1 - i) for i, d in enumerate(dims) if d not in grouping_set)


def validate_grouping_sets(grouping_sets, dims) -> None:
    """Reject unknown columns and repeated sets (a repeated set repeats its rows)."""
    seen = set()
    for s in grouping_sets:
        unknown = [c for c in s if c not in dims]
        if unknown:
            raise ValueError(f"grouping set {s} names columns outside {dims}: {unknown}")
        key = frozenset(s)
        if key in seen:
            raise ValueError(f"grouping set {s} is listed twice")
        seen.add(key)


def set_number(gid: Column, grouping_sets, dims) -> Column:
    """1-based position of the grouping set whose grouping id is ``gid``."""
    expr = None
    for pos, s in enumerate(grouping_sets, start=1):
        cond = gid == F.lit(grouping_id_of(s, dims))
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr.cast("int")


def total_label(value: Column, gid: Column, bit: int, label: str) -> Column:
    """``label`` where the column is rolled up, else the value as text.

    Driven by the grouping id rather than by ``coalesce``, so a real null in a
    grouped column stays null and is never mislabelled as a subtotal.
    """
    rolled = F.shiftright(gid, bit).bitwiseAND(F.lit(1)) == F.lit(1)
    return F.when(rolled, F.lit(label)).otherwise(value.cast("string"))
