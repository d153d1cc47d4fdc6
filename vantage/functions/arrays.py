"""Array and arithmetic column expressions used by the trending and image jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def share_percent(part: Column | str, whole: Column | str) -> Column:
    """``(part / whole) * 100`` as a double, unrounded; null when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def fold_change(first: Column | str, second: Column | str) -> Column:
    """``second / first`` as a double; null when ``first`` is 0."""
    return F.try_divide(_col(second).cast("double"), _col(first).cast("double"))


def clip_negative(vec: Column | str) -> Column:
    """Replace every element that is not ``>= 0`` with 0.0.

    NaN is replaced too: Spark orders NaN above every number, so ``NaN >= 0``
    alone would keep it.
    """
    return F.transform(_col(vec), lambda x: F.when((x >= 0) & ~F.isnan(x), x).otherwise(F.lit(0.0)))


def null_count(arr: Column | str) -> Column:
    """Number of null elements of an array."""
    return F.size(F.filter(_col(arr), lambda x: x.isNull()))


def first_null_index(arr: Column | str) -> Column:
    """0-based index of the first null element, or null when there is none."""
    pos = F.array_position(F.transform(_col(arr), lambda x: x.isNull()), True)
    return F.when(pos > 0, (pos - 1).cast("int"))
