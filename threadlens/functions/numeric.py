"""Null-safe numeric column helpers that stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str, digits: int) -> Column:
    """Scale, round half to even on the scaled double, scale back (the NumPy convention)."""
    scale = float(10 ** digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def clip(c: Column | str, lo: Column | float, hi: Column | float) -> Column:
    """Clip to [lo, hi]; a null value stays null (``least``/``greatest`` would skip it)."""
    x = col_of(c)
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(x < lo_c, lo_c).when(x > hi_c, hi_c).otherwise(x)


def nan_to_null(c: Column | str) -> Column:
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)
