"""Correlation and inference analyses of the cleaned table, and the declared
hypothesis-test suite with its corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.distributions import stars
from threadlens.functions.numeric import round_even
from threadlens.operators import correlate as C
from threadlens.operators import inference as I
from threadlens.operators.concurrent import run_all
from threadlens.operators.describe import numeric_columns
from threadlens.operators.scalars import collect_scalars
from threadlens.operators.sequence import sequential_id
from threadlens.operators.sizing import collect_bounded
from threadlens.operators.tables import sort_top_k
from threadlens.plans.clean import cleaned_table
from threadlens.plans.store import materialized
from threadlens.session import new_work_dir, stored
from threadlens.sources.sinks import write_parquet
from threadlens.sources.tables import read_table

KEY = ["discussion_id"]
MATRIX_COLUMNS = ["intensity_imputed", "engagement_score_v2", "num_theories", "num_themes", "num_canonical_themes",
                  "summary_length", "avg_plausibility_imputed", "sentiment_encoded", "crawl_lag_hours"]
ORDINAL_COLUMNS = ("num_theories", "num_themes", "num_canonical_themes", "sentiment_encoded")
# The engagement score is computed from intensity, so their correlation is by construction.
DERIVED_PAIRS = {frozenset(("intensity_imputed", "engagement_score_v2"))}
# Column pairs of the correlation report, in report order.
REPORT_PAIRS = [("intensity_imputed", "engagement_score_v2"), ("num_theories", "avg_plausibility_imputed"),
                ("num_themes", "num_canonical_themes"), ("summary_length", "engagement_score_v2"),
                ("intensity_imputed", "sentiment_encoded"), ("emotion_encoded_v2", "engagement_score_v2")]


def _group_label(c: str = C.G):
    return F.col(c).alias("group")


def correlation(df: DataFrame, x: str, y: str, method: str, by: str | None = None) -> DataFrame:
    res = C.correlation_grouped(C.pairs_long(df, x, y, by), method)
    return res.select(_group_label(), "n", "value", "p")


def pearson_corr(spark: SparkSession, root: str) -> DataFrame:
    return correlation(cleaned_table(spark, root), "intensity_imputed", "engagement_score_v2", "pearson") \
        .withColumnRenamed("value", "r")


def spearman_corr(spark: SparkSession, root: str) -> DataFrame:
    return correlation(cleaned_table(spark, root), "summary_length", "num_themes", "spearman") \
        .withColumnRenamed("value", "rho")


def kendall_tau(spark: SparkSession, root: str) -> DataFrame:
    return correlation(cleaned_table(spark, root), "intensity_imputed", "num_theories", "kendall") \
        .withColumnRenamed("value", "tau")


def corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    return C.correlation_matrix(cleaned_table(spark, root), MATRIX_COLUMNS, ("pearson", "spearman", "kendall"))


def conditional_corr_of(df: DataFrame, x: str, y: str, by: str) -> DataFrame:
    """All three coefficients overall (group ALL) and per level, 3 decimals."""
    long = C.with_overall(df, x, y, by).checkpoint(eager=True)
    methods = ("pearson", "spearman", "kendall")
    each = run_all([lambda m=m: stored(C.correlation_grouped(long, m).select(C.G, "n", F.col("value").alias(m)), f"grouped-{m}")
                    for m in methods])
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), each)
    joined = stacked.groupBy(C.G).agg(F.max("n").alias("n"), *[F.max(m).alias(m) for m in methods])
    out = joined.select(F.coalesce(C.G, F.lit("ALL")).alias("group"), F.col(C.G).isNull().alias("_all"), "n",
                        *[F.when(F.col("n") >= 3, round_even(m, 3)).alias(m) for m in methods])
    ranked = sequential_id(out, [~F.col("_all"), -F.col("n"), "group"], out="_r")
    return ranked.select("group", (F.col("_r") - 1).cast("int").alias("group_rank"), "n", "pearson", "spearman", "kendall")


def conditional_corr(spark: SparkSession, root: str) -> DataFrame:
    return conditional_corr_of(cleaned_table(spark, root), "intensity_imputed", "engagement_score_v2", "sentiment_clean")


def linear_trend_of(df: DataFrame, x: str, y: str, by: str | None = None) -> DataFrame:
    """Least-squares line overall (group null) and, with ``by``, per level with at least
    3 complete pairs. The overall and per-level fits come from one scan: each pair is
    counted once under the whole table and once under its level."""
    cols = ["n", "slope", "intercept", "x_min", "x_max", "y_at_min", "y_at_max"]
    if by is None:
        return C.linear_fit(C.pairs_long(df, x, y)).select(_group_label(), *cols)
    fit = C.linear_fit(C.with_overall(df, x, y, by))
    return fit.where(F.col(C.G).isNull() | (F.col("n") >= 3)).select(_group_label(), *cols)


def linear_trend(spark: SparkSession, root: str) -> DataFrame:
    return linear_trend_of(cleaned_table(spark, root), "intensity_imputed", "engagement_score_v2")


def residual_outliers_of(df: DataFrame, x: str, y: str, k: float = 2.0) -> DataFrame:
    fit = collect_scalars(C.linear_fit(C.pairs_long(df, x, y)).select("slope", "intercept"))
    slope, icpt = fit.get("slope"), fit.get("intercept")
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    res = (df.where(xs.isNotNull() & ys.isNotNull())
           .select(*KEY, (ys - (F.lit(icpt).cast("double") + F.lit(slope).cast("double") * xs)).alias("residual")))
    sd = collect_scalars(res.agg(F.stddev_pop("residual").alias("sd"))).get("sd")
    flagged = res.withColumn("is_outlier", F.abs("residual") > F.lit(k) * F.lit(sd).cast("double"))
    count = flagged.where(F.col("is_outlier")).count()
    return flagged.withColumn("outlier_count", F.lit(count).cast("long"))


def residual_outliers(spark: SparkSession, root: str) -> DataFrame:
    return residual_outliers_of(cleaned_table(spark, root), "intensity_imputed", "engagement_score_v2")


def corr_report_of(df: DataFrame, pairs: list[tuple[str, str]], ordinal: tuple[str, ...] = ORDINAL_COLUMNS) -> DataFrame:
    """Three coefficients and p-values per pair, stars and strength of the recommended
    method (Kendall below 100 rows, Spearman for ordinal columns, else Pearson), and a
    causality caution for strong Pearson correlations that are not derived pairs."""
    spark = df.sparkSession
    structs = [F.struct(F.lit(f"{i}").alias(C.G), F.col(a).cast("double").alias(C.X), F.col(b).cast("double").alias(C.Y))
               for i, (a, b) in enumerate(pairs)]
    long = df.select(F.inline(F.array(*structs))).where(F.col(C.X).isNotNull() & F.col(C.Y).isNotNull())
    long = long.checkpoint(eager=True)
    names = spark.createDataFrame([(f"{i}", a, b, a in ordinal or b in ordinal,
                                    frozenset((a, b)) in DERIVED_PAIRS) for i, (a, b) in enumerate(pairs)],
                                  "g string, col_x string, col_y string, ordinal boolean, derived boolean")
    methods = ("pearson", "spearman", "kendall")
    results = run_all([lambda m=m: C.correlation_grouped(long, m).collect() for m in methods])
    out = F.broadcast(names)
    for m, rows in zip(methods, results):
        res = spark.createDataFrame([(r[C.G], r["n"], r["value"], r["p"]) for r in rows],
                                    f"{C.G} string, n_{m} bigint, {m} double, {m}_p double")
        out = out.join(F.broadcast(res), C.G, "left")
    n = F.coalesce(F.col("n_pearson"), F.col("n_spearman"), F.col("n_kendall"), F.lit(0)).cast("long")
    rec = F.when(n < 100, "kendall").when(F.col("ordinal"), "spearman").otherwise("pearson")
    coef = F.when(rec == "kendall", F.col("kendall")).when(rec == "spearman", F.col("spearman")).otherwise(F.col("pearson"))
    pval = F.when(rec == "kendall", F.col("kendall_p")).when(rec == "spearman", F.col("spearman_p")).otherwise(F.col("pearson_p"))
    strength = (F.when(coef.isNull(), None).when(F.abs(coef) >= 0.7, "strong").when(F.abs(coef) >= 0.4, "moderate")
                .when(F.abs(coef) >= 0.2, "weak").otherwise("none"))
    caution = F.coalesce((F.abs(F.col("pearson")) >= 0.7) & ~F.col("derived"), F.lit(False))
    return out.select("col_x", "col_y", n.alias("n"), "pearson", "pearson_p", "spearman", "spearman_p", "kendall",
                      "kendall_p", rec.alias("recommended"), stars(pval).alias("stars"), strength.alias("strength"),
                      caution.alias("caution"))


def corr_report(spark: SparkSession, root: str) -> DataFrame:
    return corr_report_of(cleaned_table(spark, root), REPORT_PAIRS)


def high_corr_pairs_of(df: DataFrame, cols: list[str], threshold: float = 0.7, method: str = "pearson", k: int | None = None) -> DataFrame:
    """Column pairs correlated at least so strongly, strongest first; only the first ``k`` if given."""
    spark = df.sparkSession
    pos = {c: i for i, c in enumerate(cols)}
    if method == "pearson":
        rows = [(a, b, r) for a, b, _, r in C.pearson_matrix(df, cols) if a != b and r is not None]
        mat = spark.createDataFrame(rows, "col_x string, col_y string, r double")
    else:
        full = C.correlation_matrix(df, cols, (method,))
        mat = full.where((F.col("col_x") != F.col("col_y")) & F.col("value").isNotNull()) \
                  .select("col_x", "col_y", F.col("value").alias("r"))
        order = spark.createDataFrame(list(pos.items()), "c string, i int")
        mat = (mat.join(F.broadcast(order.withColumnRenamed("c", "col_x").withColumnRenamed("i", "ix")), "col_x")
               .join(F.broadcast(order.withColumnRenamed("c", "col_y").withColumnRenamed("i", "iy")), "col_y")
               .where(F.col("ix") < F.col("iy")).select("col_x", "col_y", "r"))
    strong = mat.where(F.abs("r") >= threshold).select("col_x", "col_y", "r", F.abs("r").alias("abs_r"))
    return sort_top_k(strong, [F.col("abs_r").desc(), F.col("col_x"), F.col("col_y")], k)


def high_corr_pairs(spark: SparkSession, root: str) -> DataFrame:
    df = cleaned_table(spark, root)
    return high_corr_pairs_of(df, numeric_columns(df), 0.7, "pearson")


# ---------------------------------------------------------------- inference queries

def shapiro_wilk(spark: SparkSession, root: str) -> DataFrame:
    return I.shapiro_wilk(cleaned_table(spark, root), "num_theories", KEY)


def qq_points(spark: SparkSession, root: str) -> DataFrame:
    return I.qq_points(cleaned_table(spark, root), "engagement_score_v2", KEY)


def chi2_gof(spark: SparkSession, root: str) -> DataFrame:
    return I.chi2_gof(cleaned_table(spark, root), "sentiment_clean", ["positive", "negative", "mixed"])


def chi2_independence(spark: SparkSession, root: str) -> DataFrame:
    return I.chi2_independence(cleaned_table(spark, root), "sentiment_clean", "emotion_group_v2")


def welch_t(spark: SparkSession, root: str) -> DataFrame:
    return I.welch_t(cleaned_table(spark, root), "engagement_score_v2", "sentiment_clean", "positive", "negative")


def cohens_d(spark: SparkSession, root: str) -> DataFrame:
    return I.cohens_d(cleaned_table(spark, root), "engagement_score_v2", "sentiment_clean", "positive", "negative")


def mann_whitney(spark: SparkSession, root: str) -> DataFrame:
    return I.mann_whitney(cleaned_table(spark, root), "engagement_score_v2", "sentiment_clean", "positive", "negative")


def anova_oneway(spark: SparkSession, root: str) -> DataFrame:
    return I.anova_oneway(cleaned_table(spark, root), "engagement_score_v2", "sentiment_clean")


def eta_squared(spark: SparkSession, root: str) -> DataFrame:
    return I.eta_squared(cleaned_table(spark, root), "engagement_score_v2", "sentiment_clean")


def kruskal_wallis(spark: SparkSession, root: str) -> DataFrame:
    return I.kruskal_wallis(cleaned_table(spark, root), "engagement_score_v2", "emotion_group_v2", 1)


def fisher_z_of(df: DataFrame, x: str, y: str, alpha: float = 0.05) -> DataFrame:
    r = collect_scalars(C.pearson_grouped(C.pairs_long(df, x, y)).select("n", "r"))
    return I.fisher_z(r.get("r"), int(r.get("n") or 0), alpha, df.sparkSession)


def fisher_z(spark: SparkSession, root: str) -> DataFrame:
    return fisher_z_of(cleaned_table(spark, root), "intensity_imputed", "engagement_score_v2")


# ---------------------------------------------------------------- declared suite

RESULT_SCHEMA = ("hypothesis_id string, test string, statistic_name string, statistic double, p double, "
                 "alpha double, reject boolean, effect_name string, effect double")


def _gof_levels(spec: dict) -> list[str]:
    return [lv for lv in (spec["level_a"], spec["level_b"]) if lv is not None] or ["positive", "negative", "mixed"]


def _shared_aggs(spec: dict, columns: list[str]) -> dict[str, Column]:
    """What a declared test needs of a plain aggregate of the table."""
    t, a, b = spec["test"], spec["column_a"], spec["column_b"]
    if any(c is not None and c not in columns for c in (a, b)):
        return {}
    if t == "shapiro_wilk":
        return I.moment_aggs(a)
    if t == "chi2_gof":
        return I.level_aggs(a, _gof_levels(spec))
    return I.two_group_aggs(a, b, spec["level_a"], spec["level_b"]) if t == "welch_t" else {}


def _one_test(df: DataFrame, spec: dict, measured: dict) -> DataFrame:
    """statistic_name, statistic, p, effect_name, effect for one declared test; ``measured``
    holds the values of its :func:`_shared_aggs`."""
    t, a, b, la, lb = spec["test"], spec["column_a"], spec["column_b"], spec["level_a"], spec["level_b"]
    cols = set(df.columns)
    needed = [c for c in (a, b) if c is not None]
    names = {"shapiro_wilk": ("w", None), "chi2_gof": ("chi2", "v"), "chi2_independence": ("chi2", "v"),
             "pearson": ("r", None), "spearman": ("rho", None), "kendall": ("tau", None),
             "welch_t": ("t", "cohens_d"), "mann_whitney": ("u", None), "anova_oneway": ("f", "eta2"),
             "kruskal_wallis": ("h", None)}
    stat_name, effect_name = names.get(t, (None, None))
    spark = df.sparkSession
    empty = spark.createDataFrame([(None, None, None)], "statistic double, p double, effect double")
    if stat_name is None or any(c not in cols for c in needed):
        res = empty
    elif t == "shapiro_wilk":
        res = I.shapiro_wilk(df, a, KEY, measured).select(F.col("w").alias("statistic"), "p", F.lit(None).cast("double").alias("effect"))
    elif t == "chi2_gof":
        res = I.chi2_gof(df, a, _gof_levels(spec), measured).select(F.col("chi2").alias("statistic"), "p", F.col("v").alias("effect"))
    elif t == "chi2_independence":
        res = I.chi2_independence(df, a, b).select(F.col("chi2").alias("statistic"), "p", F.col("v").alias("effect"))
    elif t in ("pearson", "spearman", "kendall"):
        res = correlation(df, a, b, t).select(F.col("value").alias("statistic"), "p", F.lit(None).cast("double").alias("effect"))
    elif t == "welch_t":
        res = I.welch_from(spark, measured).select(F.col("t").alias("statistic"), "p",
                                                   F.lit(I.cohens_d_from(measured)).cast("double").alias("effect"))
    elif t == "mann_whitney":
        res = I.mann_whitney(df, a, b, la, lb).select(F.col("u").alias("statistic"), "p", F.lit(None).cast("double").alias("effect"))
    elif t == "anova_oneway":
        parts = I.anova_parts(df, a, b)
        res = I.anova_from(spark, parts).select(F.col("f").alias("statistic"), "p",
                                                F.lit(I.eta_squared_from(parts)).cast("double").alias("effect"))
    else:
        res = I.kruskal_wallis(df, a, b, 1).select(F.col("h").alias("statistic"), "p", F.lit(None).cast("double").alias("effect"))
    alpha = float(spec["alpha"])
    return res.select(F.lit(spec["hypothesis_id"]).alias("hypothesis_id"), F.lit(t).alias("test"),
                      F.lit(stat_name).cast("string").alias("statistic_name"),
                      round_even(F.col("statistic"), 4).alias("statistic"), F.col("p").cast("double").alias("p"),
                      F.lit(alpha).alias("alpha"),
                      F.when(F.col("p").isNull(), None).otherwise(F.col("p") < F.lit(alpha)).alias("reject"),
                      F.lit(effect_name).cast("string").alias("effect_name"),
                      round_even(F.when(F.lit(effect_name).isNotNull(), F.col("effect")), 3).alias("effect"))


def run_suite(df: DataFrame, specs: DataFrame) -> DataFrame:
    """One result row per declared test; the collected results form a small local table.
    One aggregate collects the counts and moments that the tests need; only tests that rank
    or group the rows scan the table themselves."""
    declared = [s.asDict() for s in collect_bounded(specs.orderBy("hypothesis_id"), 10_000, "test_specs")]
    shared = {f"{i}:{name}": c for i, spec in enumerate(declared) for name, c in _shared_aggs(spec, df.columns).items()}
    values = I.measure(df, shared) if shared else {}
    measured = [{name.partition(":")[2]: v for name, v in values.items() if name.startswith(f"{i}:")} for i in range(len(declared))]
    results = run_all([lambda spec=spec, m=m: _one_test(df, spec, m).collect() for spec, m in zip(declared, measured)])
    rows = [row for part in results for row in part]
    return df.sparkSession.createDataFrame(rows, RESULT_SCHEMA)


def suite_results(spark: SparkSession, root: str) -> DataFrame:
    """Results of the declared tests, computed once per session and data folder."""
    return materialized(spark, root, "suite-results",
                        lambda: run_suite(cleaned_table(spark, root), read_table(spark, root, "test_specs")))


def hypothesis_suite(spark: SparkSession, root: str) -> DataFrame:
    """Runs the declared tests and writes the result table before returning it."""
    results = suite_results(spark, root)
    path = new_work_dir(spark, "hypothesis-results")
    write_parquet(results, path)
    return spark.read.schema(results.schema).parquet(path)


def bonferroni(spark: SparkSession, root: str) -> DataFrame:
    return I.bonferroni(suite_results(spark, root))


def evidence_ranking(spark: SparkSession, root: str) -> DataFrame:
    return I.evidence_ranking(suite_results(spark, root))
