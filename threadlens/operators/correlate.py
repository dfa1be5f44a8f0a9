"""Pearson, Spearman and Kendall correlation, overall, per group or per column pair.

All three work on a long table ``(g, x, y)`` of complete pairs, where ``g`` is a
group key (null for the whole table) or a column-pair key. Rows are first collapsed
to weighted ``(g, x, y)`` cells, so heavy ties and hot values cost one row.

Kendall's tau-b avoids any pairing of rows: y gets a dense rank r, each cell is
sent to the partitions (b, r >> (b + 1)) for every bit b of r, and two cells with
different ranks meet in exactly one partition, the one of their highest differing
bit, where the one with bit b set has the larger y. Within a partition a running
total over x counts concordant and discordant pairs. Work is cells x log2(distinct y).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.distributions import normal_two_sided, t_two_sided
from threadlens.operators.concurrent import run_all
from threadlens.operators.moments import pairwise_moments
from threadlens.operators.scalars import collect_scalars
from threadlens.operators.sequence import prefix_sums, sequential_id, value_ranks
from threadlens.operators.sizing import broadcast_if_small

G, X, Y, W = "g", "x", "y", "w"


def pairs_long(df: DataFrame, x: str, y: str, by: str | None = None) -> DataFrame:
    """Complete (x, y) pairs with their group (the level of ``by``, or null overall)."""
    g = F.col(by).cast("string") if by else F.lit(None).cast("string")
    out = df.select(g.alias(G), F.col(x).cast("double").alias(X), F.col(y).cast("double").alias(Y))
    out = out.where(F.col(X).isNotNull() & F.col(Y).isNotNull())
    if by:
        out = out.where(F.col(G).isNotNull())
    return out


def with_overall(df: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """Complete pairs once with a null group (the whole table) and once more under their
    non-null level of ``by``."""
    base = df.select(F.col(by).cast("string").alias("_tl_lv"), F.col(x).cast("double").alias(X),
                     F.col(y).cast("double").alias(Y)).where(F.col(X).isNotNull() & F.col(Y).isNotNull())
    groups = F.when(F.col("_tl_lv").isNull(), F.array(F.lit(None).cast("string"))) \
              .otherwise(F.array(F.lit(None).cast("string"), F.col("_tl_lv")))
    return base.select(F.explode(groups).alias(G), X, Y)


def pearson_p(r: Column, n: Column) -> Column:
    """Two-sided p of r from t = r * sqrt((n - 2) / (1 - r^2)); 0 when |r| = 1."""
    df = n.cast("double") - 2
    t = r * F.sqrt(F.try_divide(df, 1 - r * r))
    return F.when(r.isNull(), F.lit(None).cast("double")).when(F.abs(r) >= 1, F.lit(0.0)).otherwise(t_two_sided(t, df))


def _clamp_r(r: Column) -> Column:
    return F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)


def pearson_grouped(long: DataFrame) -> DataFrame:
    """g, n, r, p from regression sums (numerically stable merges)."""
    agg = long.groupBy(G).agg(F.count(F.lit(1)).cast("long").alias("n"),
                              F.regr_sxy(Y, X).alias("sxy"), F.regr_sxx(Y, X).alias("sxx"),
                              F.regr_syy(Y, X).alias("syy"))
    r = F.when((F.col("n") >= 3) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               _clamp_r(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    return agg.select(G, "n", r.alias("r")).withColumn("p", pearson_p(F.col("r"), F.col("n")))


def cells(long: DataFrame) -> DataFrame:
    """Distinct pairs of each group with their weight; a table that has weights is returned."""
    if W in long.columns:
        return long
    return long.groupBy(G, X, Y).agg(F.count(F.lit(1)).cast("long").alias(W))


def _join_ranks(c: DataFrame, col: str, out: str) -> DataFrame:
    ranks = value_ranks(c, col, [G], weight=W).select(
        F.col(G).alias("_tl_rg"), F.col(col).alias("_tl_rv"), F.col("rank").alias(out))
    ranks = broadcast_if_small(ranks)
    cond = [F.col(G).eqNullSafe(F.col("_tl_rg")), F.col(col) == F.col("_tl_rv")]
    return c.join(ranks, cond, "inner").drop("_tl_rg", "_tl_rv")


def spearman_grouped(long: DataFrame) -> DataFrame:
    """g, n, rho, p: Pearson of mid-ranks among each group's complete pairs."""
    c = _join_ranks(_join_ranks(cells(long), X, "rx"), Y, "ry")
    w = F.col(W).cast("double")
    agg = c.groupBy(G).agg(F.sum(W).cast("long").alias("n"),
                           F.sum(w * F.col("rx")).alias("sx"), F.sum(w * F.col("ry")).alias("sy"),
                           F.sum(w * F.col("rx") * F.col("rx")).alias("sxx"),
                           F.sum(w * F.col("ry") * F.col("ry")).alias("syy"),
                           F.sum(w * F.col("rx") * F.col("ry")).alias("sxy"))
    n = F.col("n").cast("double")
    vxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    vxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    tol = F.lit(1e-9) * n * n * n
    rho = F.when((F.col("n") >= 3) & (vxx > tol) & (vyy > tol), _clamp_r(vxy / F.sqrt(vxx * vyy)))
    return agg.select(G, "n", rho.alias("rho")).withColumn("p", pearson_p(F.col("rho"), F.col("n")))


def _tie_sums(c: DataFrame, col: str, prefix: str) -> DataFrame:
    t = F.col("t").cast("double")
    per = c.groupBy(G, col).agg(F.sum(W).alias("t"))
    return per.groupBy(G).agg(
        F.sum(t * (t - 1) / 2).alias(f"T{prefix}"), F.sum(t * (t - 1) * (t - 2)).alias(f"U{prefix}"),
        F.sum(t * (t - 1) * (2 * t + 5)).alias(f"V{prefix}"))


def kendall_grouped(long: DataFrame) -> DataFrame:
    """g, n, tau (tau-b), p (normal approximation with the tie-corrected variance)."""
    c = long if W in long.columns else cells(long).checkpoint(eager=True)
    est = collect_scalars(c.agg(F.approx_count_distinct(X).alias("dx"), F.approx_count_distinct(Y).alias("dy")))
    if (est.get("dx") or 0) < (est.get("dy") or 0):
        c = c.select(G, F.col(Y).alias(X), F.col(X).alias(Y), W)
    distinct_y = c.select(G, Y).distinct()
    ranked_y = sequential_id(distinct_y, [Y], out="_tl_r", partition_by=[G])
    max_rank = collect_scalars(ranked_y.agg(F.max("_tl_r").alias("m"))).get("m") or 1
    bits = max(1, int(math.ceil(math.log2(max(2, int(max_rank))))))
    ranks = broadcast_if_small(ranked_y.select(F.col(G).alias("_tl_kg"), F.col(Y).alias("_tl_ky"),
                                               (F.col("_tl_r") - 1).alias("r")))
    rc = c.join(ranks, [F.col(G).eqNullSafe(F.col("_tl_kg")), F.col(Y) == F.col("_tl_ky")], "inner")
    exploded = rc.select(G, X, W, F.col("r"), F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("b"))
    keyed = exploded.select(
        G, X, F.col("b"), F.expr("shiftright(r, b + 1)").alias("p"),
        F.when(F.expr("shiftright(r, b) & 1") == 1, F.col(W)).otherwise(0).alias("w1"),
        F.when(F.expr("shiftright(r, b) & 1") == 0, F.col(W)).otherwise(0).alias("w0"))
    per_x = keyed.groupBy(G, "b", "p", X).agg(F.sum("w1").alias("w1"), F.sum("w0").alias("w0"))
    run = prefix_sums(per_x, [X], {"c0": "w0", "c1": "w1"}, [G, "b", "p"])
    cd = run.select(G, (F.col("w1").cast("double") * (F.col("c0") - F.col("w0"))).alias("conc"),
                    (F.col("w0").cast("double") * (F.col("c1") - F.col("w1"))).alias("disc"))
    # The per-group parts are stacked and folded by one aggregate instead of joined,
    # so the whole-table group (a null key) never turns into a keyless join.
    parts = [c.groupBy(G).agg(F.sum(W).cast("long").alias("n")),
             cd.groupBy(G).agg((F.sum("conc") - F.sum("disc")).alias("S")),
             _tie_sums(c, X, "x"), _tie_sums(c, Y, "y")]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    metrics = ["n", "S", "Tx", "Ux", "Vx", "Ty", "Uy", "Vy"]
    out = stacked.groupBy(G).agg(*[F.max(m).alias(m) for m in metrics]).where(F.col("n").isNotNull())
    nn = F.col("n").cast("double")
    n0 = nn * (nn - 1) / 2
    m = nn * (nn - 1)
    S = F.coalesce(F.col("S"), F.lit(0.0))
    defined = (F.col("n") >= 3) & (F.col("Tx") < n0) & (F.col("Ty") < n0)
    tau = F.when(defined, _clamp_r(S / F.sqrt((n0 - F.col("Tx")) * (n0 - F.col("Ty")))))
    var = ((m * (2 * nn + 5) - F.col("Vx") - F.col("Vy")) / 18 + 2 * F.col("Tx") * F.col("Ty") / m
           + F.col("Ux") * F.col("Uy") / (9 * m * (nn - 2)))
    z = F.try_divide(S, F.sqrt(var))
    return out.select(G, "n", tau.alias("tau"),
                      F.when(defined & (var > 0), normal_two_sided(z)).alias("p"))


def correlation_grouped(long: DataFrame, method: str) -> DataFrame:
    """g, n, value, p for one method."""
    if method == "pearson":
        return pearson_grouped(long).withColumnRenamed("r", "value")
    if method == "spearman":
        return spearman_grouped(long).withColumnRenamed("rho", "value")
    if method == "kendall":
        return kendall_grouped(long).withColumnRenamed("tau", "value")
    raise ValueError(f"unknown correlation method {method!r}")


def pairs_of_columns(df: DataFrame, cols: Sequence[str], diagonal: bool = True) -> tuple[DataFrame, list]:
    """Long table with g = 'i:j' for each unordered column pair (i <= j), complete rows only."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols)) if diagonal or i < j]
    structs = [F.struct(F.lit(f"{i}:{j}").alias(G), F.col(cols[i]).cast("double").alias(X),
                        F.col(cols[j]).cast("double").alias(Y)) for i, j in pairs]
    long = df.select(F.inline(F.array(*structs))).where(F.col(X).isNotNull() & F.col(Y).isNotNull())
    return long, pairs


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, str, int, float | None]]:
    """Pairwise-complete Pearson r for every unordered pair of ``cols`` (diagonal
    included), from one pass of per-task co-moment matrices (see
    :mod:`threadlens.operators.moments`)."""
    cols = list(cols)
    mo = pairwise_moments(df, cols)
    out = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            n = int(round(mo["n"][i][j]))
            r = None
            if n >= 3:
                sx, sy = mo["sx"][i][j], mo["sx"][j][i]
                sxx, syy = mo["sxx"][i][j], mo["sxx"][j][i]
                vxx = sxx - sx * sx / n
                vyy = syy - sy * sy / n
                vxy = mo["sxy"][i][j] - sx * sy / n
                if vxx > 1e-12 * max(sxx, 1e-300) and vyy > 1e-12 * max(syy, 1e-300):
                    r = 1.0 if i == j else max(-1.0, min(1.0, vxy / math.sqrt(vxx * vyy)))
            out.append((cols[i], cols[j], n, r))
    return out


def correlation_matrix(df: DataFrame, cols: Sequence[str], methods: Sequence[str]) -> DataFrame:
    """method, col_x, col_y, n, value for every ordered pair (symmetric, diagonal 1 when
    defined). Rank methods share one stored table of weighted pairs."""
    cols = list(cols)
    pearson = pearson_matrix(df, cols)
    found = {"pearson": pearson}
    ranked = [m for m in methods if m != "pearson"]
    if ranked:
        long, pairs = pairs_of_columns(df, cols, diagonal=False)
        counted = cells(long).checkpoint(eager=True)
        results = run_all([lambda m=m: correlation_grouped(counted, m).select(G, "n", "value").collect() for m in ranked])
        for method, rows in zip(ranked, results):
            by_pair = {r[G]: (r["n"], r["value"]) for r in rows}
            found[method] = [(c, c, n, r) for c, other, n, r in pearson if c == other]
            found[method] += [(cols[i], cols[j], *by_pair.get(f"{i}:{j}", (0, None))) for i, j in pairs]
    rows = [(m, x, y, n, v) for m in methods for a, b, n, v in found[m] for x, y in dict.fromkeys([(a, b), (b, a)])]
    return df.sparkSession.createDataFrame(rows, "method string, col_x string, col_y string, n bigint, value double")


def linear_fit(long: DataFrame) -> DataFrame:
    """g, n, slope, intercept, x range and the fitted values at its ends."""
    agg = long.groupBy(G).agg(F.count(F.lit(1)).cast("long").alias("n"), F.regr_sxx(Y, X).alias("_sxx"),
                              F.regr_slope(Y, X).alias("_slope"), F.regr_intercept(Y, X).alias("_icpt"),
                              F.min(X).alias("x_min"), F.max(X).alias("x_max"))
    ok = F.col("_sxx") > 0
    slope = F.when(ok, F.col("_slope"))
    icpt = F.when(ok, F.col("_icpt"))
    return agg.select(G, "n", slope.alias("slope"), icpt.alias("intercept"), "x_min", "x_max",
                      (icpt + slope * F.col("x_min")).alias("y_at_min"),
                      (icpt + slope * F.col("x_max")).alias("y_at_max"))
