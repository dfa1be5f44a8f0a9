"""Distributed running totals, gap-free row numbers and mid-ranks.

A window ordered over a whole table runs in a single task. Instead the rows fall into
ranges of the sort key, each range computes its own running total, and what earlier
ranges hold is added back. The ends of the ranges are chosen once, from a bounded sample
that affects only their balance, and enter the plan as values: the range of a row is an
expression of that row, the same in every job and after any recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.operators.sizing import broadcast_if_small

_RANGE = "_tl_range"
#: Sampled keys per range; more of them even out the ranges.
SAMPLE_PER_RANGE = 32


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _shuffle_partitions(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else 200


def _comparable(cols: Sequence[Column]) -> Column:
    """A struct that compares like the columns in ascending order with nulls last."""
    fields = []
    for i, c in enumerate(cols):
        fields += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*fields)


def _literal(value, kind: T.DataType) -> Column:
    if isinstance(kind, T.StructType):
        return F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(value, kind.fields)])
    return F.lit(value).cast(kind)


def _literals(values: list, kind: T.DataType) -> Column:
    return F.array(*[_literal(v, kind) for v in values])


def range_splits(df: DataFrame, key: Column, ranges: int) -> tuple[list, T.DataType]:
    """At most ``ranges - 1`` ascending values of ``key`` that split the rows about evenly,
    taken from the rows with the smallest key hashes."""
    keys = df.select(key.alias("k"))
    sample = keys.orderBy(F.xxhash64("k"), "k").limit(SAMPLE_PER_RANGE * ranges)
    rows = [r[0] for r in sample.orderBy("k").collect()]
    splits = rows[SAMPLE_PER_RANGE::SAMPLE_PER_RANGE]
    return list(dict.fromkeys(splits)), keys.schema["k"].dataType


def range_of(key: Column, splits: list, kind: T.DataType) -> Column:
    """The number of splits at or below ``key``, found by binary search."""
    if not splits:
        return F.lit(0)
    table = _literals(splits, kind)
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(splits).bit_length()))])
    return F.aggregate(steps, F.lit(0),
                       lambda at, step: F.when(F.get(table, at + step - 1) <= key, at + step).otherwise(at))


def prefix_sum(df: DataFrame, order: Sequence[Column | str], weight: Column | str | None = None,
               partition_by: Sequence[str] = (), out: str = "running") -> DataFrame:
    """Add ``out``: the inclusive running sum of ``weight`` (1 per row by default) in
    ascending ``order`` (nulls last; negate a number to reverse it) within each
    ``partition_by`` group. Rows that tie on ``order`` get their sums in any order, so
    pass a total order where the result must repeat exactly.
    """
    w_col = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    return prefix_sums(df, order, {out: w_col}, partition_by)


def prefix_sums(df: DataFrame, order: Sequence[Column | str], weights: dict[str, Column | str],
                partition_by: Sequence[str] = ()) -> DataFrame:
    """Several inclusive running sums in one pass: ``{output name: weight}``.

    The driver sees a bounded sample of keys and two rows per range, whatever the number
    of groups: only the first group of a range can continue from an earlier range.
    ``df`` is read three times; store it first if it is costly to compute.
    """
    names = list(weights)
    groups = [F.col(p) for p in partition_by]
    keys = _comparable([*groups, *_as_cols(order)])
    splits, kind = range_splits(df, keys, _shuffle_partitions(df))
    staged = df.select("*", range_of(keys, splits, kind).alias(_RANGE),
                       *[(F.col(w) if isinstance(w, str) else w).alias(f"_tl_w{i}")
                         for i, w in enumerate(weights.values())])
    within = (Window.partitionBy(_RANGE, *partition_by)
              .orderBy(*[c.asc_nulls_last() for c in _as_cols(order)])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = [F.sum(f"_tl_w{i}").over(within) for i in range(len(names))]
    if splits:
        sums = [s + c for s, c in zip(sums, _carried(staged, groups, len(names)))]
    return staged.select(*[F.col(c) for c in df.columns], *[s.alias(n) for s, n in zip(sums, names)])


def _carried(staged: DataFrame, groups: list[Column], count: int) -> list[Column]:
    """For each weight, what earlier ranges hold of the row's group."""
    group = _comparable(groups) if groups else F.struct(F.lit(0).alias("all"))
    totals = staged.groupBy(_RANGE, group.alias("g")).agg(
        F.struct(*[F.coalesce(F.sum(f"_tl_w{i}"), F.lit(0)).alias(f"t{i}") for i in range(count)]).alias("t"))
    ends = totals.groupBy(_RANGE).agg(F.min_by(F.struct("g", "t"), "g").alias("first"),
                                      F.max_by(F.struct("g", "t"), "g").alias("last"))
    types = ends.schema["first"].dataType
    last, held, firsts, carried = None, (0,) * count, {}, {}
    for row in sorted(ends.collect(), key=lambda r: r[_RANGE]):
        before = held if row["first"]["g"] == last else (0,) * count
        firsts[row[_RANGE]], carried[row[_RANGE]] = row["first"]["g"], before
        total = tuple(row["last"]["t"])
        held = tuple(a + b for a, b in zip(before, total)) if row["first"]["g"] == row["last"]["g"] else total
        last = row["last"]["g"]
    if not firsts:
        return [F.lit(0)] * count
    at = range(max(firsts) + 1)
    fill = next(iter(firsts.values()))
    first = F.get(_literals([firsts.get(b, fill) for b in at], types["g"].dataType), F.col(_RANGE))
    return [F.when(first == group, F.get(_literals([carried.get(b, (0,) * count)[i] for b in at],
                                                   types["t"].dataType[i].dataType), F.col(_RANGE)))
            .otherwise(0) for i in range(count)]


def sequential_id(df: DataFrame, order: Sequence[Column | str], out: str = "id",
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Number rows 1, 2, ... without gaps in ascending ``order`` (a total order, nulls last), per group."""
    return prefix_sum(df, order, None, partition_by, out).withColumn(out, F.col(out).cast("long"))


def value_ranks(df: DataFrame, value: str, partition_by: Sequence[str] = (),
                weight: str | None = None) -> DataFrame:
    """Mid-ranks per distinct value: one row per (group, value) with its tie size ``t``,
    the count of smaller values ``below`` and ``rank = below + (t + 1) / 2``.

    Rows are first collapsed to value counts, so a value that holds a third of all
    rows is a single row here and cannot skew the ranking.
    """
    parts = list(partition_by)
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*parts, value).agg(agg.cast("long").alias("t")))
    ranked = prefix_sum(counts, [value], "t", parts, "_cum")
    return (ranked.withColumn("below", (F.col("_cum") - F.col("t")).cast("long"))
            .withColumn("rank", F.col("below").cast("double") + (F.col("t") + 1) / 2.0)
            .drop("_cum"))


def attach_ranks(df: DataFrame, value: str, out: str = "rank",
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the mid-rank of ``value`` among the non-null values of its group; nulls get null."""
    parts = list(partition_by)
    renamed = {p: f"_tl_r{i}" for i, p in enumerate(parts)}
    ranks = value_ranks(df, value, parts).select(
        *[F.col(p).alias(renamed[p]) for p in parts], F.col(value).alias("_tl_v"), F.col("rank").alias(out))
    ranks = broadcast_if_small(ranks)
    cond = [F.col(value) == F.col("_tl_v")] + [F.col(p).eqNullSafe(F.col(renamed[p])) for p in parts]
    return df.join(ranks, cond, "left").select(*[F.col(c) for c in df.columns], F.col(out))
