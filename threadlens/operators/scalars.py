"""Attach one-row statistics to every row as literals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_scalars(stats: DataFrame) -> dict:
    """Evaluate a global aggregate (exactly one row) and return it as a dict."""
    row = stats.first()
    return {} if row is None else row.asDict()


def attach_scalars(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df`` as literals, typed
    as in ``stats``. The aggregate runs once as its own job; the result plan has no
    join and no second copy of the input."""
    values = collect_scalars(stats)
    cols = [F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in stats.schema.fields]
    return df.select("*", *cols)
