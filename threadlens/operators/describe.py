"""Descriptive statistics: summaries, shape, spread, frequencies, bins, box plots,
density curves and cross-tabulations. Each statistic set is one aggregate over the
table (partial aggregation on the map side); results are small long-form tables."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions.numeric import round_even
from threadlens.operators import quantiles as Q
from threadlens.operators.quantiles import estimated_distinct, exact_quantile_values, mode_aggs, quantile_aggs
from threadlens.operators.scalars import collect_scalars
from threadlens.operators.sequence import prefix_sum, sequential_id
from threadlens.operators.sizing import broadcast_measured
from threadlens.session import stored

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ("discussion_id",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def _stack(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.select(F.inline(F.array(*structs)))


def _moments(c: str, i: int) -> list[Column]:
    x = F.col(c).cast("double")
    return [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.var_pop(x).alias(f"m2_{i}"),
            F.skewness(x).alias(f"g1_{i}"), F.kurtosis(x).alias(f"g2_{i}")]


def _g1(i: int) -> Column:
    n = F.col(f"n{i}").cast("double")
    return F.when((n >= 3) & (F.col(f"m2_{i}") > 0),
                  F.col(f"g1_{i}") * F.sqrt(n * (n - 1)) / (n - 2))


def _g2(i: int) -> Column:
    n = F.col(f"n{i}").cast("double")
    return F.when((n >= 4) & (F.col(f"m2_{i}") > 0),
                  ((n + 1) * F.col(f"g2_{i}") + 6) * (n - 1) / ((n - 2) * (n - 3)))


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    quartiles = quantile_aggs(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"), quartiles[i].alias(f"q{i}")]
    wide = df.agg(*aggs)
    return _stack(wide, [F.struct(
        F.lit(c).alias("column"), F.col(f"n{i}").cast("long").alias("count"), F.col(f"mean{i}").alias("mean"),
        F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("std"), F.col(f"min{i}").alias("min"),
        F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"),
        F.col(f"max{i}").alias("max")) for i, c in enumerate(cols)])


def summary_stats(df: DataFrame, sections: dict[str, Sequence[str]]) -> DataFrame:
    """n, mean, median, mode (smallest on ties) and sample std per listed column that
    exists and has a value, 4 decimals, tagged with its section."""
    present = set(df.columns)
    items = [(s, c) for s, cs in sections.items() for c in cs if c in present]
    names = [c for _, c in items]
    distinct = estimated_distinct(df, names)
    medians = quantile_aggs(df, names, [0.5], distinct)
    modes = mode_aggs(df, names, distinct)
    aggs = []
    for i, (_, c) in enumerate(items):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), medians[i][0].alias(f"med{i}"),
                 modes[i].alias(f"mode{i}"), F.stddev_samp(x).alias(f"sd{i}")]
    if not items:
        return df.sparkSession.createDataFrame([], "section string, column string, n bigint, mean double, "
                                                   "median double, mode double, std double")
    wide = df.agg(*aggs)
    out = _stack(wide, [F.struct(
        F.lit(s).alias("section"), F.lit(c).alias("column"), F.col(f"n{i}").cast("long").alias("n"),
        round_even(F.col(f"mean{i}"), 4).alias("mean"), round_even(F.col(f"med{i}"), 4).alias("median"),
        round_even(F.col(f"mode{i}"), 4).alias("mode"),
        round_even(F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")), 4).alias("std"))
        for i, (s, c) in enumerate(items)])
    return out.where(F.col("n") > 0)


def classify_skew(s: Column) -> Column:
    return F.when(s > 0.5, "right-skewed").when(s < -0.5, "left-skewed").otherwise("symmetric")


def classify_kurtosis(k: Column) -> Column:
    return F.when(k > 0.5, "leptokurtic").when(k < -0.5, "platykurtic").otherwise("mesokurtic")


def shape_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis with shape classes, for columns with
    at least 4 values and non-zero variance."""
    cols = [c for c in cols if c in df.columns]
    wide = df.agg(*[a for i, c in enumerate(cols) for a in _moments(c, i)])
    out = _stack(wide, [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("long").alias("n"),
                                 F.col(f"m2_{i}").alias("_m2"), _g1(i).alias("skewness"), _g2(i).alias("kurtosis"))
                        for i, c in enumerate(cols)])
    return (out.where((F.col("n") >= 4) & (F.col("_m2") > 0))
            .select("column", "n", "skewness", "kurtosis",
                    classify_skew(F.col("skewness")).alias("skew_class"),
                    classify_kurtosis(F.col("kurtosis")).alias("kurtosis_class")))


def skewness_of(df: DataFrame, c: str) -> float | None:
    """Bias-corrected skewness of one column (null below 3 values or at zero variance)."""
    wide = df.agg(*_moments(c, 0)).select(_g1(0).alias("s"))
    return collect_scalars(wide).get("s")


def dispersion_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, min, max, range, mean, median, sample var and std, Q1, Q3, IQR and
    coefficient of variation, 3 decimals."""
    quartiles = quantile_aggs(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"),
                 F.avg(x).alias(f"mean{i}"), F.var_samp(x).alias(f"var{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 quartiles[i].alias(f"q{i}")]
    wide = df.agg(*aggs)

    def r(c: Column) -> Column:
        return round_even(c, 3)
    structs = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}")
        var = F.when(n >= 2, F.col(f"var{i}"))
        sd = F.when(n >= 2, F.col(f"sd{i}"))
        q1, q3 = F.col(f"q{i}")[0], F.col(f"q{i}")[2]
        structs.append(F.struct(
            F.lit(c).alias("column"), n.cast("long").alias("count"), r(F.col(f"min{i}")).alias("min"),
            r(F.col(f"max{i}")).alias("max"), r(F.col(f"max{i}") - F.col(f"min{i}")).alias("range"),
            r(F.col(f"mean{i}")).alias("mean"), r(F.col(f"q{i}")[1]).alias("median"), r(var).alias("var"),
            r(sd).alias("std"), r(q1).alias("q1"), r(q3).alias("q3"), r(q3 - q1).alias("iqr"),
            r(F.when(F.col(f"mean{i}") != 0, F.try_divide(sd, F.col(f"mean{i}")))).alias("cv")))
    return _stack(wide, structs)


def group_summary(df: DataFrame, value: str, by: str) -> DataFrame:
    """count, mean, median, sample std of ``value`` per non-null level of ``by``, 3 decimals."""
    x = F.col(value).cast("double")
    return (df.where(F.col(by).isNotNull())
            .groupBy(F.col(by).cast("string").alias("level"))
            .agg(F.count(x).cast("long").alias("count"), F.avg(x).alias("mean"), F.median(x).alias("median"),
                 F.stddev_samp(x).alias("std"))
            .select("level", "count", round_even("mean", 3).alias("mean"), round_even("median", 3).alias("median"),
                    round_even(F.when(F.col("count") >= 2, F.col("std")), 3).alias("std")))


def frequency_table(df: DataFrame, col: str) -> DataFrame:
    """Levels (null included) with count, percent and running totals; numeric columns
    in value order, others by descending count then value, null last."""
    numeric = isinstance(df.schema[col].dataType, _NUMERIC)
    counts = df.groupBy(F.col(col).alias("_tl_v")).agg(F.count(F.lit(1)).cast("long").alias("count"))
    if numeric:
        order = ["_tl_v"]
    else:
        order = [-F.col("count"), "_tl_v"]
    ranked = sequential_id(counts, order, out="rank")
    cum = prefix_sum(ranked, ["rank"], "count", out="cumulative_count")
    return _frequency_columns(cum, df)


def _frequency_columns(cum: DataFrame, source: DataFrame) -> DataFrame:
    rows = collect_scalars(source.agg(F.count(F.lit(1)).alias("n"))).get("n") or 0
    n = F.lit(float(rows))
    return cum.select(F.col("_tl_v").cast("string").alias("value"), "rank", "count",
                      round_even(F.col("count") * 100.0 / n, 2).alias("percent"),
                      F.col("cumulative_count").cast("long").alias("cumulative_count"),
                      round_even(F.col("cumulative_count") * 100.0 / n, 2).alias("cumulative_percent"))


def flag_prevalence(df: DataFrame, prefix: str) -> DataFrame:
    cols = [c for c in df.columns if c.startswith(prefix)]
    wide = df.agg(F.count(F.lit(1)).alias("_tl_n"), *[F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)])
    out = wide.select("_tl_n", F.inline(F.array(*[
        F.struct(F.lit(c[len(prefix):]).alias("name"), F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("long").alias("count"))
        for i, c in enumerate(cols)])))
    return (out.select("name", "count", round_even(F.col("count") * 100.0 / F.col("_tl_n"), 2).alias("percent"))
            .orderBy(F.col("count").desc(), "name"))


def _num_text(v: float) -> str:
    return str(int(v)) if float(v).is_integer() else repr(float(v))


def _bin_index(x: Column, edges: Sequence[float], close_last: bool) -> Column:
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = float(edges[i]), float(edges[i + 1])
        last = close_last and i == len(edges) - 2
        cond = (x >= lo) & ((x <= hi) if last else (x < hi))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def binned_frequency(df: DataFrame, col: str, edges: Sequence[float]) -> DataFrame:
    """Counts per half-open bin [a, b) with every bin present; nulls and values outside
    all bins form bin -1 (label null), present only when non-empty."""
    return binned_frequencies(df, {col: edges})


def binned_frequencies(df: DataFrame, specs: dict[str, Sequence[float]]) -> DataFrame:
    """:func:`binned_frequency` for several columns from one scan. Each row adds one
    (column, bin) cell per column and a single grouped aggregate counts them; since
    every row lands in exactly one bin of each column, the row total is the sum of a
    column's counts, and percentages need no second pass."""
    spark = df.sparkSession
    names = list(specs)
    cells = F.array(*[F.struct(F.lit(i).alias("_tl_col"),
                               F.coalesce(_bin_index(F.col(c).cast("double"), specs[c], False), F.lit(-1)).alias("bin"))
                      for i, c in enumerate(names)])
    counts = (df.select(F.inline(cells)).groupBy("_tl_col", "bin")
              .agg(F.count(F.lit(1)).cast("long").alias("_tl_c")))
    bins = []
    for i, c in enumerate(names):
        edges = specs[c]
        bins += [(i, c, j, f"[{_num_text(edges[j])}, {_num_text(edges[j + 1])})") for j in range(len(edges) - 1)]
        bins.append((i, c, -1, None))
    grid = F.broadcast(spark.createDataFrame(bins, "_tl_col int, column string, bin int, label string"))
    joined = grid.join(counts, ["_tl_col", "bin"], "left").select(
        "_tl_col", "column", "bin", "label", F.coalesce("_tl_c", F.lit(0)).cast("long").alias("count"))
    from pyspark.sql import Window
    rows = F.sum("count").over(Window.partitionBy("_tl_col"))
    joined = joined.withColumn("percent", round_even(F.try_divide(F.col("count") * 100.0, rows.cast("double")), 2))
    return (joined.where((F.col("bin") >= 0) | (F.col("count") > 0))
            .select("column", "bin", "label", "count", "percent"))


def histogram_bins(df: DataFrame, col: str, edges: Sequence[float]) -> DataFrame:
    spark = df.sparkSession
    x = F.col(col).cast("double")
    counts = (df.select(_bin_index(x, edges, True).alias("bin")).where(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count(F.lit(1)).cast("long").alias("_tl_c")))
    grid = F.broadcast(spark.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)], "bin int, lower double, upper double"))
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("_tl_c", F.lit(0)).cast("long").alias("count"))


def histogram_equal_width(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the maximum is in the last bin."""
    spark = df.sparkSession
    x = F.col(col).cast("double")
    s = collect_scalars(df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")))
    lo, hi = s.get("lo"), s.get("hi")
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if hi == lo:
        n = df.where(x.isNotNull()).count()
        return spark.createDataFrame([(0, lo, lo, n)], schema)
    width = (hi - lo) / bins
    raw = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    lower_of = F.lit(lo) + raw * F.lit(width)
    upper_of = F.lit(lo) + (raw + 1) * F.lit(width)
    b = (F.when(x < lower_of, raw - 1)
         .when((x >= upper_of) & (raw < bins - 1), raw + 1).otherwise(raw))
    counts = (df.where(x.isNotNull()).select(b.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).cast("long").alias("_tl_c")))
    grid = F.broadcast(spark.createDataFrame(
        [(i, lo + i * width, lo + (i + 1) * width) for i in range(bins)], "bin int, lower double, upper double"))
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("_tl_c", F.lit(0)).cast("long").alias("count"))


def kde_curve(df: DataFrame, col: str, lo: float | None = None, hi: float | None = None,
              points: int = 200, bin_width: float = 1.0) -> DataFrame:
    """Gaussian kernel density on an even grid with Scott-style bandwidth s * n^(-1/5).

    Rows collapse to value counts first; each distinct value then adds its weighted
    kernel to the fixed grid, and the grid sums are a partial aggregate."""
    spark = df.sparkSession
    x = F.col(col).cast("double")
    s = collect_scalars(df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("sd"),
                               F.min(x).alias("lo"), F.max(x).alias("hi")))
    schema = "i int, x double, density double, scaled double"
    n, sd = s.get("n") or 0, s.get("sd")
    if n < 2 or sd is None or sd == 0:
        return spark.createDataFrame([], schema)
    lo = s["lo"] if lo is None else lo
    hi = s["hi"] if hi is None else hi
    h = sd * n ** (-0.2)
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = F.array(*[F.lit(lo + i * step) for i in range(points)])
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    counts = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w"))
    contrib = counts.select(F.posexplode(grid).alias("i", "x"), "v", "w").select(
        "i", "x", (F.col("w") * F.exp(-0.5 * F.pow((F.col("x") - F.col("v")) / F.lit(h), 2))).alias("k"))
    dens = contrib.groupBy("i", "x").agg((F.sum("k") * F.lit(norm)).alias("density"))
    return dens.select(F.col("i").cast("int").alias("i"), "x", "density",
                       (F.col("density") * F.lit(n * bin_width)).alias("scaled"))


def quartile_fences(df: DataFrame, col: str, k: float = 1.5) -> tuple[float | None, float | None, float | None, float | None]:
    q1, q3 = exact_quantile_values(df, col, [0.25, 0.75])
    if q1 is None:
        return None, None, None, None
    return q1, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def iqr_outliers(df: DataFrame, col: str, key: str, k: float = 1.5) -> DataFrame:
    x = F.col(col).cast("double")
    _, _, lower, upper = quartile_fences(df, col, k)
    lo_c, hi_c = F.lit(lower).cast("double"), F.lit(upper).cast("double")
    flag = F.when(x.isNull(), F.lit(None).cast("boolean")).otherwise((x < lo_c) | (x > hi_c))
    flagged = df.select(key, flag.alias("is_outlier"))
    n_out = flagged.where(F.col("is_outlier")).count()
    return flagged.select(key, "is_outlier", F.lit(n_out).cast("long").alias("outlier_count"),
                          lo_c.alias("lower"), hi_c.alias("upper"))


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, mean, skewness, outliers and whiskers per column (two aggregates)."""
    quartiles = quantile_aggs(df, cols, [0.25, 0.5, 0.75])
    first = df.agg(*[a for i, c in enumerate(cols) for a in (_moments(c, i) + [quartiles[i].alias(f"q{i}")])])
    stats = collect_scalars(first.select("*", *[_g1(i).alias(f"skew{i}") for i in range(len(cols))]))
    aggs = []
    for i, c in enumerate(cols):
        q = stats.get(f"q{i}") or [None, None, None]
        x = F.col(c).cast("double")
        if q[0] is None:
            aggs += [F.lit(None).cast("long").alias(f"o{i}"), F.lit(None).cast("double").alias(f"wl{i}"),
                     F.lit(None).cast("double").alias(f"wh{i}")]
            continue
        lo, hi = q[0] - 1.5 * (q[2] - q[0]), q[2] + 1.5 * (q[2] - q[0])
        inside = (x >= lo) & (x <= hi)
        aggs += [F.count_if((x < lo) | (x > hi)).alias(f"o{i}"), F.min(F.when(inside, x)).alias(f"wl{i}"),
                 F.max(F.when(inside, x)).alias(f"wh{i}")]
    second = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        q = stats.get(f"q{i}") or [None, None, None]
        structs.append(F.struct(
            F.lit(c).alias("column"), F.lit(q[0]).cast("double").alias("q1"), F.lit(q[1]).cast("double").alias("median"),
            F.lit(q[2]).cast("double").alias("q3"), F.lit(stats.get(f"mean{i}")).cast("double").alias("mean"),
            F.lit(stats.get(f"skew{i}")).cast("double").alias("skewness"), F.col(f"o{i}").cast("long").alias("outliers"),
            F.col(f"wl{i}").alias("whisker_low"), F.col(f"wh{i}").alias("whisker_high")))
    return _stack(second, structs)


def grouped_box_stats(df: DataFrame, value: str, by: str) -> DataFrame:
    """Box statistics of ``value`` per non-null level of ``by`` with values; levels ranked
    by size (descending), then name. Group quartiles come from one grouped aggregate
    (or, for a value column with too many distinct values to buffer, from a ranking
    of value counts per group) that is joined back to count outliers and whiskers."""
    x = F.col(value).cast("double")
    base = df.where(F.col(by).isNotNull() & x.isNotNull()).select(F.col(by).cast("string").alias("level"), x.alias("v"))
    if estimated_distinct(df, [value])[0] <= Q.DISTINCT_BUFFER_LIMIT:
        per = base.groupBy("level").agg(F.count("v").cast("long").alias("n"), F.avg("v").alias("mean"),
                                        F.percentile("v", [0.25, 0.5, 0.75]).alias("q"))
    else:
        moments = base.groupBy("level").agg(F.count("v").cast("long").alias("n"), F.avg("v").alias("mean"))
        ranked = Q.grouped_quantiles_by_rank(base, "v", "level", [0.25, 0.5, 0.75])
        per = moments.join(ranked, "level", "inner")
    per = per.select("level", "n", "mean", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                     F.col("q")[2].alias("q3"))
    per = stored(per, "group-quartiles")
    fences = broadcast_measured(per.select(F.col("level").alias("_tl_level"),
                                           (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                                           (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi")))
    tagged = base.join(fences, base["level"] == fences["_tl_level"], "inner")
    inside = (F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))
    second = tagged.groupBy(F.col("level").alias("_tl_l2")).agg(
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).cast("long").alias("outliers"),
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"), F.max(F.when(inside, F.col("v"))).alias("whisker_high"))
    joined = per.join(second, per["level"] == second["_tl_l2"], "inner").drop("_tl_l2")
    ranked = sequential_id(joined, [-F.col("n"), "level"], out="order_rank")
    return ranked.select("level", F.col("order_rank").cast("int").alias("order_rank"), "n", "q1", "median", "q3",
                         "mean", "outliers", "whisker_low", "whisker_high")


def crosstab(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts for every pair of observed row and column levels (zero cells included)
    with row percentages. The result has a row per pair, so it grows with both level
    counts; the column levels enter the plan as one value."""
    from pyspark.sql import Window
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).select(
        F.col(row).cast("string").alias("row_level"), F.col(col).cast("string").alias("col_level"))
    counts = stored(kept.groupBy("row_level", "col_level").count(), "crosstab-counts")
    levels = json.dumps(sorted(r[0] for r in counts.select("col_level").distinct().collect()))
    grid = counts.select("row_level").distinct().select(
        "row_level", F.explode(F.from_json(F.lit(levels), "array<string>")).alias("col_level"))
    cells = (grid.join(counts, ["row_level", "col_level"], "left")
             .select("row_level", "col_level", F.coalesce("count", F.lit(0)).cast("long").alias("count")))
    total = F.sum("count").over(Window.partitionBy("row_level"))
    return cells.select("row_level", "col_level", "count",
                        round_even(F.col("count") * 100.0 / total, 2).alias("row_percent"))
