"""Hypothesis tests and effect sizes.

Each test reduces the table with one or two aggregates (conditional counts, moments,
value counts for rank statistics) and returns a one-row result. Test statistics are
finished from those few aggregated numbers; p-values are Spark columns over the
result row (see :mod:`threadlens.functions.distributions`).
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions import distributions as D
from threadlens.functions.numeric import round_even
from threadlens.operators.scalars import collect_scalars
from threadlens.operators.sequence import sequential_id, value_ranks
from threadlens.operators.sizing import broadcast_if_small, broadcast_measured
from threadlens.session import stored


def _row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return spark.createDataFrame([tuple(values.get(n) for n in names)], schema)


def measure(df: DataFrame, aggs: dict[str, Column]) -> dict:
    """Several named aggregates from one scan."""
    return collect_scalars(df.agg(*[c.alias(name) for name, c in aggs.items()]))


def moment_aggs(value: str) -> dict[str, Column]:
    x = F.col(value).cast("double")
    return {"n": F.count(x), "mean": F.avg(x), "m2": F.var_pop(x), "g1": F.skewness(x), "g2": F.kurtosis(x)}


def _g1g2(s: dict) -> tuple[float | None, float | None]:
    n, m2 = s.get("n") or 0, s.get("m2")
    skew = kurt = None
    if n >= 3 and m2 and m2 > 0 and s.get("g1") is not None:
        skew = s["g1"] * math.sqrt(n * (n - 1)) / (n - 2)
    if n >= 4 and m2 and m2 > 0 and s.get("g2") is not None:
        kurt = ((n + 1) * s["g2"] + 6) * (n - 1) / ((n - 2) * (n - 3))
    return skew, kurt


def positions(df: DataFrame, value: str, tiebreak: list[str]) -> DataFrame:
    """Non-null values numbered 1..n in ascending order; ties keep distinct positions,
    broken by ``tiebreak`` so that a hot value spreads over range partitions."""
    x = F.col(value).cast("double")
    base = df.where(x.isNotNull()).select(x.alias("v"), *tiebreak)
    return sequential_id(base, ["v", *tiebreak], out="i")


# Royston (1995) polynomial coefficients for the two extreme Shapiro-Wilk weights.
_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)


def _poly(c: tuple, x: float) -> float:
    return sum(coef * x ** k for k, coef in enumerate(c))


def _inv(q: float) -> float:
    return NormalDist().inv_cdf(q)


def shapiro_wilk(df: DataFrame, col: str, tiebreak: list[str], mom: dict | None = None) -> DataFrame:
    """W and p by Royston's approximation, with skewness and kurtosis; the weights are
    a column over the globally ordered values, so W is one distributed sum. ``mom``:
    values of :func:`moment_aggs`, measured here if not given."""
    spark = df.sparkSession
    mom = mom or measure(df, moment_aggs(col))
    n = int(mom.get("n") or 0)
    skew, kurt = _g1g2(mom)
    schema = "column string, n bigint, w double, p double, skewness double, kurtosis double"
    base = {"column": col, "n": n, "skewness": skew, "kurtosis": kurt}
    if n < 3 or not mom.get("m2"):
        return _row(spark, base, schema)
    pos = positions(df, col, tiebreak)
    mi = D.inverse_normal((F.col("i") - 0.375) / F.lit(n + 0.25))
    m_n, m_n1 = _inv((n - 0.375) / (n + 0.25)), _inv((n - 1 - 0.375) / (n + 0.25))
    pos = pos.select("i", "v", mi.alias("m"))
    mi = F.col("m")
    ssum = collect_scalars(pos.agg(F.sum(mi * mi).alias("s")))["s"]
    u = 1.0 / math.sqrt(n)
    if n == 3:
        a = F.when(F.col("i") == 1, -math.sqrt(0.5)).when(F.col("i") == 3, math.sqrt(0.5)).otherwise(0.0)
    else:
        a_n = m_n / math.sqrt(ssum) + _poly(_C1, u)
        if n > 5:
            a_n1 = m_n1 / math.sqrt(ssum) + _poly(_C2, u)
            phi = (ssum - 2 * m_n ** 2 - 2 * m_n1 ** 2) / (1 - 2 * a_n ** 2 - 2 * a_n1 ** 2)
            a = (F.when(F.col("i") == n, a_n).when(F.col("i") == n - 1, a_n1)
                 .when(F.col("i") == 1, -a_n).when(F.col("i") == 2, -a_n1).otherwise(mi / math.sqrt(phi)))
        else:
            phi = (ssum - 2 * m_n ** 2) / (1 - 2 * a_n ** 2)
            a = F.when(F.col("i") == n, a_n).when(F.col("i") == 1, -a_n).otherwise(mi / math.sqrt(phi))
    num = collect_scalars(pos.agg(F.sum(a * F.col("v")).alias("num")))["num"]
    w = min(1.0, num * num / (mom["m2"] * n))
    base["w"] = w
    if n == 3:
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        base["p"] = p
        return _row(spark, base, schema)
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        mu = 0.5440 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
        arg = gamma - math.log1p(-w) if w < 1 else None
        z = None if arg is None or arg <= 0 else (-math.log(arg) - mu) / sigma
    else:
        ln = math.log(n)
        mu = -1.5861 - 0.31082 * ln - 0.083751 * ln ** 2 + 0.0038915 * ln ** 3
        sigma = math.exp(-0.4803 - 0.082676 * ln + 0.0030302 * ln ** 2)
        z = (math.log1p(-w) - mu) / sigma if w < 1 else None
    out = _row(spark, base, "column string, n bigint, w double, skewness double, kurtosis double")
    if w >= 1:
        p = F.lit(1.0)
    elif z is None:
        p = F.lit(None).cast("double")
    else:
        p = D.normal_upper_tail(F.lit(z).cast("double"))
    return out.select("column", "n", "w", p.alias("p"), "skewness", "kurtosis")


def qq_points(df: DataFrame, col: str, tiebreak: list[str]) -> DataFrame:
    """Sorted values against normal quantiles at (i - 0.3175)/(n + 0.365) (the extremes
    at 0.5^(1/n) and its complement), with the least-squares line through them."""
    pos = positions(df, col, tiebreak)
    n = pos.count()
    if n == 0:
        return df.sparkSession.createDataFrame([], "i bigint, theoretical double, sample double, slope double, intercept double")
    last = 0.5 ** (1.0 / n)
    p_i = (F.when(F.col("i") == n, F.lit(last)).when(F.col("i") == 1, F.lit(1 - last))
           .otherwise((F.col("i") - 0.3175) / F.lit(n + 0.365)))
    pts = pos.select("i", D.inverse_normal(p_i).alias("theoretical"), F.col("v").alias("sample"))
    fit = collect_scalars(pts.agg(F.regr_slope("sample", "theoretical").alias("s"),
                                  F.regr_intercept("sample", "theoretical").alias("c")))
    return pts.select("i", "theoretical", "sample", F.lit(fit.get("s")).cast("double").alias("slope"),
                      F.lit(fit.get("c")).cast("double").alias("intercept"))


def level_aggs(col: str, levels: list[str]) -> dict[str, Column]:
    return {f"c{i}": F.count_if(F.col(col).cast("string") == F.lit(lv)) for i, lv in enumerate(levels)}


def chi2_gof(df: DataFrame, col: str, levels: list[str], counts: dict | None = None) -> DataFrame:
    """Chi-square against equal shares over ``levels`` (absent levels count 0), Cramer's V.
    ``counts``: values of :func:`level_aggs`, measured here if not given."""
    spark = df.sparkSession
    counts = counts or measure(df, level_aggs(col, levels))
    obs = [int(counts[f"c{i}"] or 0) for i in range(len(levels))]
    n, k = sum(obs), len(levels)
    vals = {"column": col, "n": n, "df": k - 1}
    if n > 0 and k > 1:
        e = n / k
        chi2 = sum((o - e) ** 2 / e for o in obs)
        vals.update(chi2=chi2, v=math.sqrt(chi2 / (n * (k - 1))))
    out = _row(spark, vals, "column string, n bigint, chi2 double, df int, v double")
    return out.select("column", "n", "chi2", "df",
                      D.chi2_upper_tail(F.col("chi2"), F.col("df").cast("double")).alias("p"), "v")


def chi2_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Chi-square of independence over the observed levels (Yates at 1 degree of
    freedom), Cramer's V with its strength class, and the smallest expected count.

    Only cells with rows are counted: an empty cell adds its expected count, and all
    expected counts together are the number of rows."""
    kept = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cells = stored(kept.groupBy(F.col(a).cast("string").alias("a"), F.col(b).cast("string").alias("b"))
                   .agg(F.count("*").alias("o")), "contingency-cells")
    rows = stored(cells.groupBy("a").agg(F.sum("o").alias("row")), "contingency-rows")
    cols = stored(cells.groupBy("b").agg(F.sum("o").alias("col")), "contingency-columns")
    r = collect_scalars(rows.agg(F.count("*").alias("k"), F.sum("row").alias("n"), F.min("row").alias("least")))
    c = collect_scalars(cols.agg(F.count("*").alias("k"), F.min("col").alias("least")))
    n, dof = int(r["n"] or 0), (int(r["k"]) - 1) * (int(c["k"]) - 1) if r["k"] else 0
    vals = {"a": a, "b": b, "n": n, "df": dof}
    if dof > 0:
        e = F.col("row").cast("double") * F.col("col") / n
        d = F.abs(F.col("o") - e)
        if dof == 1:
            d = d - F.least(F.lit(0.5), d)
        sums = collect_scalars(cells.join(broadcast_measured(rows), "a").join(broadcast_measured(cols), "b")
                               .agg(F.sum(d * d / e).alias("chi2"), F.sum(e).alias("e"), F.count("*").alias("k")))
        empty = n - sums["e"]
        if dof == 1 and sums["k"] < 4:
            empty = _empty_cells(cells.collect(), n)
        chi2 = sums["chi2"] + max(0.0, empty)
        v = math.sqrt(chi2 / (n * (min(int(r["k"]), int(c["k"])) - 1)))
        vals.update(chi2=chi2, v=v, min_expected=r["least"] * c["least"] / n,
                    strength="weak" if v < 0.2 else "moderate" if v < 0.4 else "strong")
    out = _row(df.sparkSession, vals, "a string, b string, n bigint, chi2 double, df int, v double, strength string, "
                                      "min_expected double")
    return out.select("a", "b", "n", "chi2", "df", D.chi2_upper_tail(F.col("chi2"), F.col("df").cast("double")).alias("p"),
                      "v", "strength", "min_expected")


def _empty_cells(cells: list, n: int) -> float:
    """What the empty cells of a two-by-two table add to a corrected chi-square."""
    counts = {(r["a"], r["b"]): r["o"] for r in cells}
    total = 0.0
    for a in {a for a, _ in counts}:
        for b in {b for _, b in counts}:
            if (a, b) not in counts:
                e = sum(o for k, o in counts.items() if k[0] == a) * sum(o for k, o in counts.items() if k[1] == b) / n
                total += (e - min(0.5, e)) ** 2 / e
    return total


def two_group_aggs(value: str, by: str, a: str, b: str) -> dict[str, Column]:
    x = F.col(value).cast("double")
    g = F.col(by).cast("string")
    xa, xb = F.when(g == F.lit(a), x), F.when(g == F.lit(b), x)
    return {"n_a": F.count(xa), "n_b": F.count(xb), "mean_a": F.avg(xa), "mean_b": F.avg(xb), "var_a": F.var_samp(xa),
            "var_b": F.var_samp(xb)}


def welch_t(df: DataFrame, value: str, by: str, a: str, b: str) -> DataFrame:
    return welch_from(df.sparkSession, measure(df, two_group_aggs(value, by, a, b)))


def welch_from(spark: SparkSession, s: dict) -> DataFrame:
    """Welch's test from the values of :func:`two_group_aggs`."""
    na, nb = int(s["n_a"] or 0), int(s["n_b"] or 0)
    vals = {"n_a": na, "n_b": nb, "mean_a": s["mean_a"], "mean_b": s["mean_b"]}
    if na >= 2 and nb >= 2 and ((s["var_a"] or 0) > 0 or (s["var_b"] or 0) > 0):
        qa, qb = s["var_a"] / na, s["var_b"] / nb
        vals["t"] = (s["mean_a"] - s["mean_b"]) / math.sqrt(qa + qb)
        vals["df"] = (qa + qb) ** 2 / (qa ** 2 / (na - 1) + qb ** 2 / (nb - 1))
    out = _row(spark, vals, "n_a bigint, n_b bigint, mean_a double, mean_b double, t double, df double")
    return out.select("*", D.t_two_sided(F.col("t"), F.col("df")).alias("p"))


def cohens_d_from(s: dict) -> float | None:
    """Mean difference of group a minus group b over the pooled sample deviation, from the
    values of :func:`two_group_aggs`."""
    na, nb = int(s["n_a"] or 0), int(s["n_b"] or 0)
    if na + nb >= 3 and na >= 1 and nb >= 1:
        va = s["var_a"] if na >= 2 else 0.0
        vb = s["var_b"] if nb >= 2 else 0.0
        pooled = math.sqrt(((na - 1) * va + (nb - 1) * vb) / (na + nb - 2))
        if pooled > 0:
            return (s["mean_a"] - s["mean_b"]) / pooled
    return None


def cohens_d(df: DataFrame, value: str, by: str, a: str, b: str) -> DataFrame:
    out = _row(df.sparkSession, {"d": cohens_d_from(measure(df, two_group_aggs(value, by, a, b)))}, "d double")
    return out.select(round_even("d", 3).alias("d"),
                      F.when(F.col("d").isNull(), None).when(F.abs("d") < 0.5, "small")
                      .when(F.abs("d") < 0.8, "medium").otherwise("large").alias("size"))


def mann_whitney(df: DataFrame, value: str, by: str, a: str, b: str) -> DataFrame:
    """U of the first group with the tie-corrected, continuity-corrected normal p.
    Ranks come from value counts of the pooled sample (one row per distinct value)."""
    spark = df.sparkSession
    x = F.col(value).cast("double")
    g = F.col(by).cast("string")
    pooled = df.where(x.isNotNull() & g.isin(a, b)).select(x.alias("v"), (g == F.lit(a)).cast("long").alias("in_a"))
    counts = pooled.groupBy("v").agg(F.count(F.lit(1)).cast("long").alias("t"), F.sum("in_a").alias("ta"))
    ranks = value_ranks(counts, "v", weight="t").select("v", "rank", F.col("t").alias("tt"))
    joined = counts.join(ranks, "v")
    tt = F.col("t").cast("double")
    s = collect_scalars(joined.agg(F.sum("t").alias("n"), F.sum("ta").alias("n_a"),
                                   F.sum(F.col("rank") * F.col("ta")).alias("r_a"),
                                   F.sum(tt * tt * tt - tt).alias("ties")))
    n, na = int(s.get("n") or 0), int(s.get("n_a") or 0)
    nb = n - na
    vals = {"n_a": na, "n_b": nb}
    z = None
    if na > 0 and nb > 0:
        u = s["r_a"] - na * (na + 1) / 2.0
        var = na * nb / 12.0 * ((n + 1) - s["ties"] / (n * (n - 1)))
        if var > 0:
            vals["u"] = u
            z = (abs(u - na * nb / 2.0) - 0.5) / math.sqrt(var)
    out = _row(spark, vals, "n_a bigint, n_b bigint, u double")
    p = F.least(F.lit(1.0), F.lit(2.0) * D.normal_upper_tail(F.lit(z).cast("double")))
    return out.select("n_a", "n_b", "u", F.when(F.col("u").isNotNull(), p).alias("p"))


def anova_parts(df: DataFrame, value: str, by: str) -> dict:
    """Number of groups and values, and the sums of squares between and within groups. The
    table is scanned once; the mean of all comes from the stored groups."""
    x = F.col(value).cast("double")
    kept = df.where(x.isNotNull() & F.col(by).isNotNull()).select(x.alias("x"), F.col(by).cast("string").alias("level"))
    per = stored(kept.groupBy("level").agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.var_pop("x").alias("m2")), "group-moments")
    grand = measure(per, {"mean": F.sum(F.col("n") * F.col("mean")) / F.sum("n")}).get("mean")
    if grand is None:
        return {"k": 0, "n": 0}
    apart = F.col("mean") - F.lit(grand)
    sums = measure(per, {"k": F.count("*"), "n": F.sum("n"), "ssb": F.sum(F.col("n") * apart * apart), "ssw": F.sum(F.col("n") * F.col("m2"))})
    return {"k": int(sums["k"]), "n": int(sums["n"]), "ssb": sums["ssb"], "ssw": sums["ssw"]}


def anova_oneway(df: DataFrame, value: str, by: str) -> DataFrame:
    return anova_from(df.sparkSession, anova_parts(df, value, by))


def anova_from(spark: SparkSession, parts: dict) -> DataFrame:
    """The F test from the values of :func:`anova_parts`."""
    s = dict(parts)
    k, n = s["k"], s["n"]
    if k >= 2 and n > k and s.get("ssw", 0) > 0:
        s["f"] = (s["ssb"] / (k - 1)) / (s["ssw"] / (n - k))
    out = _row(spark, s, "k int, n bigint, f double, ssb double, ssw double")
    p = D.f_upper_tail(F.col("f"), F.lit(float(k - 1)), F.lit(float(n - k)))
    return out.select("k", "n", "f", p.alias("p"), "ssb", "ssw")


def eta_squared_from(s: dict) -> float | None:
    """Between-group over total sum of squares, from the values of :func:`anova_parts`; 0
    when the total is 0."""
    if s["n"] > 0:
        sst = s["ssb"] + s["ssw"]
        return s["ssb"] / sst if sst > 0 else 0.0
    return None


def eta_squared(df: DataFrame, value: str, by: str) -> DataFrame:
    out = _row(df.sparkSession, {"eta2": eta_squared_from(anova_parts(df, value, by))}, "eta2 double")
    return out.select(round_even("eta2", 3).alias("eta2"),
                      F.when(F.col("eta2").isNull(), None).when(F.col("eta2") < 0.06, "small")
                      .when(F.col("eta2") < 0.14, "medium").otherwise("large").alias("size"))


def kruskal_wallis(df: DataFrame, value: str, by: str, min_group: int = 1) -> DataFrame:
    """H from rank sums per group over value counts, tie-corrected; chi-square p on k - 1."""
    x = F.col(value).cast("double")
    base = df.where(x.isNotNull() & F.col(by).isNotNull()).select(x.alias("v"), F.col(by).cast("string").alias("g"))
    if min_group > 1:
        sizes = base.groupBy(F.col("g").alias("_tl_g")).agg(F.count(F.lit(1)).alias("_tl_n")) \
                    .where(F.col("_tl_n") >= min_group)
        base = base.join(broadcast_if_small(sizes.select("_tl_g")), base["g"] == F.col("_tl_g"), "inner").drop("_tl_g")
    vg = base.groupBy("v", "g").agg(F.count(F.lit(1)).cast("long").alias("c"))
    ranks = value_ranks(vg, "v", weight="c").select(F.col("v").alias("_tl_v"), "rank", "t")
    joined = vg.join(ranks, vg["v"] == F.col("_tl_v"), "inner")
    per = joined.groupBy("g").agg(F.sum("c").alias("n"), F.sum(F.col("rank") * F.col("c")).alias("r"))
    sums = collect_scalars(per.agg(F.count("*").alias("k"), F.sum("n").alias("n"),
                                   F.sum(F.col("r") * F.col("r") / F.col("n")).alias("r2")))
    tt = F.col("t").cast("double")
    ties = collect_scalars(ranks.agg(F.sum(tt * tt * tt - tt).alias("s"))).get("s") or 0.0
    k, n = int(sums["k"] or 0), int(sums["n"] or 0)
    vals = {"k": k, "n": n}
    if k >= 2 and n > 1:
        h = 12.0 / (n * (n + 1)) * sums["r2"] - 3 * (n + 1)
        corr = 1 - ties / (n ** 3 - n)
        if corr > 0:
            vals["h"] = h / corr
    out = _row(df.sparkSession, vals, "k int, n bigint, h double")
    p = D.chi2_upper_tail(F.col("h"), F.lit(float(k - 1)))
    return out.select("k", "n", "h", p.alias("p")).withColumn("stars", D.stars(F.col("p")))


def fisher_z(r: float | None, n: int, alpha: float, spark: SparkSession) -> DataFrame:
    vals = {"n": n, "r": r, "critical": _inv(1 - alpha / 2)}
    if r is not None and n > 3 and abs(r) < 1:
        vals["z"] = math.atanh(r) * math.sqrt(n - 3)
        vals["reject"] = abs(vals["z"]) > vals["critical"]
    return _row(spark, vals, "n bigint, r double, z double, critical double, reject boolean")


def bonferroni(results: DataFrame) -> DataFrame:
    k = results.count()
    adj = F.col("alpha") / F.lit(float(max(k, 1)))
    return results.select("hypothesis_id", "p", adj.alias("alpha_adjusted"),
                          F.when(F.col("p").isNull(), None).otherwise(F.col("p") < adj).alias("reject_bonferroni"))


def evidence_ranking(results: DataFrame) -> DataFrame:
    evidence = F.when(F.col("p").isNull(), None).otherwise(-F.log10(F.greatest(F.col("p"), F.lit(1e-300))))
    scored = results.select("hypothesis_id", evidence.alias("evidence"))
    ranked = sequential_id(scored, [-F.col("evidence"), "hypothesis_id"], out="rank")
    return ranked.select("hypothesis_id", F.col("rank").cast("int").alias("rank"), "evidence",
                         F.when(F.col("evidence").isNotNull(), F.least(F.col("evidence"), F.lit(20.0))).alias("shown"))
