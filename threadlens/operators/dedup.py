"""Duplicate statistics, duplicate listing and keep-first deduplication.

Keep-first is an aggregation, not a window: ``min`` over a struct whose leading
fields are the delivery-order key picks each key's earliest row. The aggregate is
partial on the map side, so a url that holds a tenth of all rows is collapsed in
every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.numeric import round_even
from threadlens.operators.sizing import broadcast_if_small


def duplicate_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: total rows, rows after the first of each key group, and their share (%).
    Null keys form one group."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    out = per_key.agg(F.sum("n").cast("long").alias("total"),
                      F.sum(F.col("n") - 1).cast("long").alias("duplicates"))
    return out.select(
        F.coalesce("total", F.lit(0).cast("long")).alias("total"),
        F.coalesce("duplicates", F.lit(0).cast("long")).alias("duplicates"),
        round_even(F.try_divide(F.col("duplicates") * 100.0, F.col("total")), 2).alias("duplicate_pct"))


def duplicate_rows(df: DataFrame, keys: Sequence[str], count_col: str = "occurrences") -> DataFrame:
    """Every row whose key occurs at least twice, first occurrence included, with the
    size of its key group. Group sizes come from an aggregate joined back, so a hot
    key is counted map-side rather than buffered in one window partition."""
    renamed = {k: f"_tl_k{i}" for i, k in enumerate(keys)}
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
              .where(F.col(count_col) > 1)
              .select(*[F.col(k).alias(renamed[k]) for k in keys], count_col))
    counts = broadcast_if_small(counts)
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    return df.join(counts, cond, "inner").drop(*renamed.values())


def order_key(cols: Sequence[str]) -> list[Column]:
    """Struct fields that sort ascending with nulls last under ``min``."""
    out = []
    for c in cols:
        out.append(F.col(c).isNull().alias(f"_tl_null_{c}"))
        out.append(F.col(c).alias(f"_tl_val_{c}"))
    return out


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row of each key group in ``order`` (ascending, nulls last);
    rows with null keys form one group. Columns and types are unchanged."""
    payload = F.struct(*[F.col(c) for c in df.columns]).alias("_tl_row")
    best = F.min(F.struct(*order_key(order), payload)).alias("_tl_best")
    return df.groupBy(*keys).agg(best).select("_tl_best._tl_row.*")
