"""Column expressions for the report measures.

A report measure is an aggregate over invoice rows plus the aggregate that merges
two partial results of it: the maximum rating merges by ``max``, the status sums by
``sum``. Keeping the pair together lets a report be pre-aggregated at a fine grain
and rolled up later (detail -> totals, batch -> stored table) with the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subtotals.schema import ACCR, ARAP


def status_value(status: str, value: str = "value", status_col: str = "status") -> Column:
    """``value`` when the status equals ``status`` exactly, otherwise 0.

    A null value with a matching status stays null; a null status gives 0.
    """
    return F.when(F.col(status_col) == F.lit(status), F.col(value)).otherwise(F.lit(0))


def status_sum(status: str, value: str = "value", status_col: str = "status") -> Column:
    """Sum of non-null ``value`` over rows whose status equals ``status`` exactly; 0 if none.

    Built on ``when`` without ``otherwise`` so Spark sums only matching rows; an empty
    sum is null and becomes 0. Under ANSI mode a 64-bit overflow raises instead of
    wrapping.
    """
    return F.coalesce(
        F.sum(F.when(F.col(status_col) == F.lit(status), F.col(value))), F.lit(0).cast("bigint")
    )


def max_rating(rating: str = "rating", floor: int | None = None) -> Column:
    """Largest non-null rating; with ``floor``, never below it (``floor`` if all are null)."""
    top = F.max(F.col(rating))
    if floor is None:
        return top
    return F.greatest(top, F.lit(floor).cast("bigint"))


def report_measures(rating_floor: int | None = None) -> list[Column]:
    """The three report measures over invoice rows, named as in the reports."""
    return [
        max_rating(floor=rating_floor).alias("max_rating"),
        status_sum(ARAP).alias("arap_value"),
        status_sum(ACCR).alias("accr_value"),
    ]


def merged_measures() -> list[Column]:
    """Roll already aggregated report rows up: maximum of maxima, sum of sums."""
    return [
        F.max("max_rating").alias("max_rating"),
        F.sum("arap_value").alias("arap_value"),
        F.sum("accr_value").alias("accr_value"),
    ]
