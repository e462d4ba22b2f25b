"""Labelled subtotals over explicit grouping sets.

All sets are computed in one pass: Spark expands each input row once per set
(``Expand``), aggregates partially, and shuffles once, instead of one scan and one
shuffle per set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtotals.functions.labels import set_number, total_label, validate_grouping_sets
from subtotals.functions.measures import merged_measures
from subtotals.schema import DIMENSIONS, MEASURES, REPORT_GROUPING_SETS, TOTAL_LABEL

GID = "_gid"


def grouping_sets_measures(
    report: DataFrame,
    grouping_sets=REPORT_GROUPING_SETS,
    dims=DIMENSIONS,
    measures=None,
    keep=(),
) -> DataFrame:
    """Measures per group of every set, with raw dimension values and ``grouping_set``.

    Rolled-up dimensions are null here and ``grouping_set`` is the 1-based position of
    the set in ``grouping_sets``. ``keep`` columns (a period, for example) are part of
    every set, so each set is computed within each of their values; they take the
    leading bits of the grouping id, which stay 0. The grouping id is computed inside
    the aggregation, where Spark allows it.
    """
    validate_grouping_sets(grouping_sets, dims)
    sets = [[*[F.col(c) for c in keep], *[F.col(c) for c in s]] for s in grouping_sets]
    agg = report.groupingSets(sets, *keep, *dims).agg(
        *(measures or merged_measures()), F.grouping_id().alias(GID)
    )
    return agg.withColumn("grouping_set", set_number(F.col(GID), grouping_sets, dims))


def label_totals(raw: DataFrame, dims=DIMENSIONS, label: str = TOTAL_LABEL) -> DataFrame:
    """Replace rolled-up dimensions by ``label`` and every dimension by its text."""
    n = len(dims)
    labelled = [
        total_label(F.col(d), F.col(GID), n - 1 - i, label).alias(d) for i, d in enumerate(dims)
    ]
    others = [c for c in raw.columns if c not in dims and c != GID]
    return raw.select(*labelled, *others)


def totals_report(
    detail: DataFrame,
    grouping_sets=REPORT_GROUPING_SETS,
    dims=DIMENSIONS,
    label: str = TOTAL_LABEL,
    with_set: bool = False,
    keep=(),
) -> DataFrame:
    """Labelled subtotals of a detail report.

    One row per group of each set; dimensions outside the set hold ``label`` and the
    tier becomes decimal text. ``max_rating`` is the largest detail maximum, the sums
    are sums of detail sums. A real value equal to ``label`` is not escaped; ask for
    ``with_set`` to keep the set number that tells them apart. ``keep`` columns of
    the detail (such as a month) lead every set and are never rolled up.
    """
    raw = grouping_sets_measures(detail, grouping_sets, dims, keep=keep)
    out = label_totals(raw, dims, label)
    cols = [*keep, *dims, *MEASURES] + (["grouping_set"] if with_set else [])
    return out.select(*cols)


def report_order_columns(dims=DIMENSIONS):
    """Sort key of report order: set number, then the raw dimension values ascending.

    Raw values sort before labelling, so text compares by code point and the tier by
    number; within a set the rolled-up columns are all null and do not reorder rows.
    """
    return [F.col("grouping_set").asc(), *[F.col(d).asc_nulls_first() for d in dims]]
