"""Exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part, whole) -> Column:
    """100 * part / whole rounded half up to two decimals, computed exactly.

    Integer arithmetic avoids the binary-double error that would turn 23/160
    (14.375) into 14.37. NULL when ``whole`` is 0 or NULL.
    """
    part = (F.col(part) if isinstance(part, str) else part).cast("bigint")
    whole = (F.col(whole) if isinstance(whole, str) else whole).cast("bigint")
    numerator = part * 20000 + whole
    denominator = whole * 2
    hundredths = (numerator - F.pmod(numerator, denominator)) / denominator
    return F.when(whole > 0, hundredths / F.lit(100.0))
