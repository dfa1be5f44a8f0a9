"""Exact and approximate quantiles.

Exact quantiles use ``percentile`` (linear interpolation at position q * (n - 1)).
Its buffer is a map of value counts merged across tasks, so memory grows with the
number of distinct values, not rows. Every caller first estimates each column's
distinct count; a column above ``DISTINCT_BUFFER_LIMIT`` is instead ranked across
the cluster from its value counts, and its mode is read from the same counts.
``approx_quantiles`` covers unbounded columns in one pass with a bounded sketch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from threadlens.operators.scalars import collect_scalars


def exact_quantile(c: str, q: float | Sequence[float]) -> Column:
    col = F.col(c).cast("double")
    if isinstance(q, (list, tuple)):
        return F.percentile(col, [float(x) for x in q])
    return F.percentile(col, float(q))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probabilities: Sequence[float],
                     eps: float = 0.01) -> DataFrame:
    """One row per (column, q): a value whose rank lies within eps * n of q * n."""
    accuracy = max(1, int(round(1.0 / eps)))
    probs = [float(p) for p in probabilities]
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"_tl_q{i}")
                    for i, c in enumerate(cols)])
    parts = []
    for i, c in enumerate(cols):
        for j, p in enumerate(probs):
            parts.append(F.struct(F.lit(c).alias("column"), F.lit(p).alias("q"),
                                  F.col(f"_tl_q{i}")[j].alias("value")))
    return wide.select(F.inline(F.array(*parts)))


# Above this many distinct values a column's quantiles are found by ranking value
# counts across the cluster instead of in one aggregation buffer.
DISTINCT_BUFFER_LIMIT = 1_000_000


def quantiles_by_rank(df: DataFrame, col: str, probabilities: Sequence[float]) -> list[float | None]:
    """Exact quantiles (linear interpolation at q * (n - 1)) without buffering values:
    rows collapse to value counts, a distributed running total places each value's
    order statistics, and only the two neighbours of every wanted position are read."""
    from threadlens.operators.sequence import prefix_sum
    x = F.col(col).cast("double")
    counts = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("t"))
    ranked = prefix_sum(counts, ["v"], "t", out="cum")
    n = ranked.agg(F.max("cum")).first()[0] or 0
    if n == 0:
        return [None for _ in probabilities]
    wanted = sorted({int(math.floor(p * (n - 1))) for p in probabilities} |
                    {int(math.ceil(p * (n - 1))) for p in probabilities})
    cond = None
    for k in wanted:
        c = (F.col("cum") - F.col("t") <= k) & (F.lit(k) < F.col("cum"))
        cond = c if cond is None else cond | c
    hits = ranked.where(cond).select("v", "t", "cum").collect()
    value_at = {}
    for k in wanted:
        for r in hits:
            if r["cum"] - r["t"] <= k < r["cum"]:
                value_at[k] = r["v"]
                break
    out = []
    for p in probabilities:
        pos = p * (n - 1)
        lo, hi = int(math.floor(pos)), int(math.ceil(pos))
        out.append(value_at[lo] + (value_at[hi] - value_at[lo]) * (pos - lo))
    return out


def exact_quantile_values(df: DataFrame, col: str, probabilities: Sequence[float]) -> list[float | None]:
    """Exact quantiles of one column: ``percentile`` when the estimated number of
    distinct values is small enough for its count buffer, else :func:`quantiles_by_rank`."""
    distinct = df.agg(F.approx_count_distinct(col, 0.05)).first()[0] or 0
    if distinct <= DISTINCT_BUFFER_LIMIT:
        row = df.agg(exact_quantile(col, list(probabilities)).alias("q")).first()
        return list(row["q"]) if row["q"] is not None else [None for _ in probabilities]
    return quantiles_by_rank(df, col, probabilities)


# Distinct-count estimates by (table plan, column). An estimate only decides which
# exact method computes a quantile or mode, never the value, so a reused estimate
# is always safe; several summaries of one table then share a single sketch pass.
_ESTIMATES: dict[tuple[int, str], int] = {}


def estimated_distinct(df: DataFrame, cols: Sequence[str]) -> list[int]:
    """Estimated distinct non-null values of each column. The first request for a
    table sketches all of its numeric columns in one aggregate."""
    if not cols:
        return []
    key = df.semanticHash()
    missing = [c for c in cols if (key, c) not in _ESTIMATES]
    if missing:
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
        todo = list(dict.fromkeys(missing + [c for c in numeric if (key, c) not in _ESTIMATES]))
        row = collect_scalars(df.agg(*[F.approx_count_distinct(F.col(c).cast("double"), 0.05).alias(f"_tl_d{i}")
                                       for i, c in enumerate(todo)]))
        for i, c in enumerate(todo):
            _ESTIMATES[(key, c)] = int(row.get(f"_tl_d{i}") or 0)
    return [_ESTIMATES[(key, c)] for c in cols]


def quantile_aggs(df: DataFrame, cols: Sequence[str], probabilities: Sequence[float],
                  distinct: Sequence[int] | None = None) -> list[Column]:
    """One array column per column of ``cols`` with its exact quantiles, ready to sit in
    a wide ``agg``: ``percentile`` where the distinct values fit its buffer, else the
    values found by :func:`quantiles_by_rank`, as a literal."""
    distinct = estimated_distinct(df, cols) if distinct is None else distinct
    out = []
    for c, d in zip(cols, distinct):
        if d <= DISTINCT_BUFFER_LIMIT:
            out.append(exact_quantile(c, list(probabilities)))
        else:
            values = quantiles_by_rank(df, c, probabilities)
            out.append(F.array(*[F.lit(v).cast("double") for v in values]))
    return out


def mode_by_counts(df: DataFrame, col: str) -> float | None:
    """The most frequent non-null value, the smallest on ties. Rows collapse to value
    counts (a partial aggregate), and a second aggregate keeps the best count."""
    x = F.col(col).cast("double")
    counts = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("t"))
    best = counts.agg(F.min(F.struct((-F.col("t")).alias("nt"), F.col("v").alias("v"))).alias("b"))
    return collect_scalars(best.select(F.col("b.v").alias("v"))).get("v")


def mode_aggs(df: DataFrame, cols: Sequence[str], distinct: Sequence[int] | None = None) -> list[Column]:
    """One column per column of ``cols`` with its mode (smallest on ties), ready to sit
    in a wide ``agg``: ``mode`` where the distinct values fit its buffer, else
    :func:`mode_by_counts` as a literal."""
    distinct = estimated_distinct(df, cols) if distinct is None else distinct
    out = []
    for c, d in zip(cols, distinct):
        if d <= DISTINCT_BUFFER_LIMIT:
            out.append(F.mode(F.col(c).cast("double"), True))
        else:
            out.append(F.lit(mode_by_counts(df, c)).cast("double"))
    return out


def grouped_quantiles_by_rank(df: DataFrame, value: str, group: str,
                              probabilities: Sequence[float]) -> DataFrame:
    """``group``, ``q``: exact quantiles of ``value`` per group (linear interpolation at
    q * (n - 1)) without buffering a group's values. Rows collapse to (group, value)
    counts, a distributed running total per group places each value's order
    statistics, and one grouped aggregate reads the two neighbours of each position."""
    from threadlens.operators.sequence import prefix_sum
    from threadlens.operators.sizing import broadcast_if_small
    x = F.col(value).cast("double")
    counts = (df.where(x.isNotNull() & F.col(group).isNotNull())
              .groupBy(group, x.alias("_tl_v")).agg(F.count(F.lit(1)).alias("_tl_t")))
    ranked = prefix_sum(counts, ["_tl_v"], "_tl_t", [group], "_tl_cum")
    totals = broadcast_if_small(counts.groupBy(F.col(group).alias("_tl_g")).agg(F.sum("_tl_t").alias("_tl_n")))
    ranked = ranked.join(totals, ranked[group] == totals["_tl_g"], "inner").drop("_tl_g")
    first = F.col("_tl_cum") - F.col("_tl_t")
    aggs = []
    for i, p in enumerate(probabilities):
        pos = F.lit(float(p)) * (F.col("_tl_n") - 1)
        for side, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (first <= k) & (k < F.col("_tl_cum"))
            aggs.append(F.max(F.when(hit, F.col("_tl_v"))).alias(f"_tl_{side}{i}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_tl_f{i}"))
    per = ranked.groupBy(group).agg(*aggs)
    q = F.array(*[F.col(f"_tl_lo{i}") + (F.col(f"_tl_hi{i}") - F.col(f"_tl_lo{i}")) * F.col(f"_tl_f{i}")
                  for i in range(len(probabilities))])
    return per.select(group, q.alias("q"))
