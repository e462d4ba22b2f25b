"""CSV text of a row, built from Spark string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that force a field into quotes.
NEEDS_QUOTES = r'[,"\r\n]'


def csv_field(value: Column) -> Column:
    """A value as one CSV field: empty for null, quoted with doubled quotes when needed.

    Numbers print in plain decimal (their string cast); text keeps its spaces.
    """
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike(NEEDS_QUOTES), quoted).otherwise(text)


def csv_line(*columns: Column) -> Column:
    """The fields of ``columns`` joined by commas, without a line terminator."""
    return F.concat_ws(",", *[csv_field(c) for c in columns])
