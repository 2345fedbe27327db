"""Measure expressions: fill, total activity, activity bands and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellpulse.schema import MEASURES

# Cut-offs of the activity bands: above 500 is high, above 100 is medium.
HIGH_ABOVE = 500.0
MEDIUM_ABOVE = 100.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def filled(c: str | Column) -> Column:
    """A measure with null read as zero.  NaN and every other value pass unchanged.

    ``fillna`` is not used because it also replaces NaN.
    """
    return F.coalesce(_col(c), F.lit(0.0))


def total_activity(measures=MEASURES, fill: bool = True) -> Column:
    """Unweighted sum of the measures in the given order; NaN anywhere gives NaN."""
    parts = [filled(m) if fill else F.col(m) for m in measures]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def band(
    value: str | Column,
    high_above: float = HIGH_ABOVE,
    medium_above: float | None = MEDIUM_ABOVE,
) -> Column:
    """Label a value ``high``, ``medium``, ``low`` or ``Unknown``.

    NaN (and null) is ``Unknown``; NaN is tested first because Spark orders NaN
    above every number.  With ``medium_above=None`` everything that is not high
    is ``medium`` (the legacy bands).
    """
    v = _col(value)
    out = F.when(v.isNull() | F.isnan(v), F.lit("Unknown")).when(
        v > F.lit(high_above), F.lit("high")
    )
    if medium_above is None:
        return out.otherwise(F.lit("medium"))
    return out.when(v > F.lit(medium_above), F.lit("medium")).otherwise(F.lit("low"))


def _flag(left: Column, right: Column, above: bool) -> Column:
    cmp = left > right if above else left < right
    return (
        F.when(left.isNull() | right.isNull(), F.lit(None).cast("int"))
        .when(F.isnan(left) | F.isnan(right), F.lit(0))
        .when(cmp, F.lit(1))
        .otherwise(F.lit(0))
    )


def flag_above(value: str | Column, count: str | Column, total: str | Column) -> Column:
    """1 when ``value`` is above the mean ``total / count``, tested as ``value * count > total``.

    Comparing the product avoids a division; equal gives 0 and NaN on either side gives 0.
    """
    return _flag(_col(value) * _col(count), _col(total), above=True)


def flag_below(value: str | Column, count: str | Column, total: str | Column) -> Column:
    """1 when ``value`` is below the mean ``total / count``; equal or NaN gives 0."""
    return _flag(_col(value) * _col(count), _col(total), above=False)
