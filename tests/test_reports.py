"""Reports, declared tests and file jobs against pandas, NumPy and hand-worked values."""

import math
import os
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from threadlens.functions.distributions import inverse_normal
from threadlens.plans import analyze as A
from threadlens.plans import clean as CL
from threadlens.plans import explore, features
from threadlens.plans import prepare as P

KEY = "discussion_id"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def cleaned(spark, root):
    return CL.cleaned_table(spark, root).toPandas()


def numbers(frame, *columns):
    return [c.to_numpy() for _, c in frame[list(columns)].astype(float).dropna().items()]


def skewness(x):
    n, d = len(x), x - x.mean()
    return math.sqrt(n * (n - 1)) / (n - 2) * (d**3).mean() / (d**2).mean() ** 1.5


def test_normal_quantiles(spark):
    probabilities = [1e-300, 1e-20, 1e-5, 0.02, 0.074, 0.0751, 0.3, 0.5, 0.6, 0.925, 0.93, 0.999, 1 - 1e-12]
    rows = spark.createDataFrame([(q,) for q in probabilities + [0.0, 1.0, -3.0, None]], "q double")
    got = [r[0] for r in rows.select(inverse_normal(F.col("q"))).collect()]
    assert got[len(probabilities):] == [None] * 4
    assert got[:-4] == pytest.approx([NormalDist().inv_cdf(q) for q in probabilities], abs=1e-9, rel=1e-12)
    assert "reflect" not in rows.select(inverse_normal(F.col("q")))._jdf.queryExecution().toString()


def test_storage_types(spark, root, cleaned):
    got = {r["column"]: r for r in CL.narrow_types_view(spark, root).collect()}
    types = dict(CL.cleaned_table(spark, root).dtypes)
    limits = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31, "bigint": 2**63}
    for name, row in got.items():
        column = cleaned[name]
        assert row["null_count"] == column.isna().sum()
        if types[name] in limits:
            low, high = int(column.min()), int(column.max())
            assert (row["min_value"], row["max_value"]) == (low, high)
            narrowest = next(t for t, m in limits.items() if -m <= low and high < m)
            assert row["storage_type"] == narrowest or column.isna().any()
        elif types[name] == "string":
            assert row["storage_type"] == ("category" if column.nunique() <= 64 else "string")


def test_cleaning_audit(spark, root, cleaned):
    got = CL.cleaning_audit_view(spark, root).first().asDict()
    engagement, = numbers(cleaned, "engagement_score_v2")
    q1, q3 = np.quantile(engagement, [0.25, 0.75])
    assert got["engagement_outliers"] == ((engagement < q1 - 1.5 * (q3 - q1)) | (engagement > q3 + 1.5 * (q3 - q1))).sum()
    assert got["other_before"] == (cleaned.emotion_group == "other").sum() and got["other_after"] == (cleaned.emotion_group_v2 == "other").sum()
    assert got["intensity_nulls_left"] == cleaned.intensity_imputed.isna().sum()
    assert got["intensity_imputed_rows"] == cleaned.intensity_was_imputed.sum()
    assert (got["p05"], got["p95"]) == pytest.approx(tuple(np.quantile(engagement, [0.05, 0.95])))


def test_flags_and_point_estimates(spark, root, cleaned):
    flags = explore.flag_prevalence(spark, root).toPandas().set_index("name")
    enriched = P.enrich_discussions(spark, root).toPandas()
    themes = [c for c in enriched if c.startswith("theme_")]
    assert len(flags) == len(themes)
    for c in themes:
        count = enriched[c].fillna(0).sum()
        assert flags["count"][c[6:]] == count and flags.percent[c[6:]] == pytest.approx(100 * count / len(enriched), abs=0.0051)
    got = {r.estimate: r.value for r in explore.point_estimates_view(spark, root).collect()}
    positive = cleaned[cleaned.sentiment_clean == "positive"]
    wanted = {"n": len(cleaned), "mean_intensity": cleaned.intensity_imputed.astype(float).mean(), "std_intensity": cleaned.intensity_imputed.astype(float).std(),
              "share_positive": len(positive) / len(cleaned), "mean_engagement_positive": positive.engagement_score_v2.astype(float).mean(),
              "r_intensity_engagement": np.corrcoef(*numbers(cleaned, "intensity_imputed", "engagement_score_v2"))[0, 1],
              "share_with_theory": (cleaned.num_theories > 0).mean(), "mean_themes": cleaned.num_themes.mean()}
    assert {k: got[k] for k in wanted} == pytest.approx(wanted, abs=6e-5)


def test_correlation_reports(spark, root, cleaned):
    report = A.corr_report(spark, root).toPandas().set_index(["col_x", "col_y"])
    assert list(report.index) == A.REPORT_PAIRS or set(report.index) == set(A.REPORT_PAIRS)
    for (a, b), row in report.iterrows():
        x, y = numbers(cleaned, a, b)
        assert row.n == len(x) and row.pearson == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
        assert row.recommended == ("spearman" if a in A.ORDINAL_COLUMNS or b in A.ORDINAL_COLUMNS else "pearson")
        size, p = abs(row[row.recommended]), row[f"{row.recommended}_p"]
        assert row.strength == ("strong" if size >= 0.7 else "moderate" if size >= 0.4 else "weak" if size >= 0.2 else "none")
        assert row.stars == ("***" if p < 0.001 else "**" if p < 0.01 else "*" if p < 0.05 else "ns")
        assert row.caution == (abs(row.pearson) >= 0.7 and frozenset((a, b)) not in A.DERIVED_PAIRS)
    table = CL.cleaned_table(spark, root)
    columns = [c for c, t in table.dtypes if t in ("tinyint", "smallint", "int", "float", "double", "bigint") and c != KEY]
    matrix = cleaned[columns].astype(float).corr(min_periods=3)
    wanted = {(a, b): matrix[a][b] for i, a in enumerate(columns) for b in columns[i + 1:] if abs(matrix[a][b]) >= 0.7}
    got = {(r.col_x, r.col_y): r.r for r in A.high_corr_pairs(spark, root).collect()}
    assert got == pytest.approx(wanted, abs=1e-6)


def test_normal_quantile_points_and_fisher_z(spark, root, cleaned):
    x = np.sort(numbers(cleaned, "engagement_score_v2")[0])
    n = len(x)
    at = [1 - 0.5 ** (1 / n), *[(i - 0.3175) / (n + 0.365) for i in range(2, n)], 0.5 ** (1 / n)]
    theoretical = np.array([NormalDist().inv_cdf(q) for q in at])
    got = A.qq_points(spark, root).toPandas().sort_values("i")
    assert got.i.tolist() == list(range(1, n + 1)) and np.allclose(got["sample"], x) and np.allclose(got.theoretical, theoretical, atol=1e-9)
    assert (got.slope.iloc[0], got.intercept.iloc[0]) == pytest.approx(np.polyfit(theoretical, x, 1))
    pair = numbers(cleaned, "intensity_imputed", "engagement_score_v2")
    r, z = np.corrcoef(*pair)[0, 1], A.fisher_z(spark, root).first()
    assert (z.n, z.r, z.z, z.critical) == pytest.approx((len(pair[0]), r, math.atanh(r) * math.sqrt(len(pair[0]) - 3), 1.959963985), abs=1e-8)
    assert z.reject == (abs(z.z) > z.critical)


def test_log_transform(spark, root, cleaned):
    got = features.log_transform(spark, root).toPandas().set_index(KEY).sort_index()
    counts = cleaned.set_index(KEY).num_theories.sort_index().astype(float)
    assert np.allclose(got.log_value, np.log1p(counts)) and set(got.column) == {"num_theories"}
    assert (got.skew_before.iloc[0], got.skew_after.iloc[0]) == pytest.approx((skewness(counts), skewness(np.log1p(counts))), abs=6e-4)


def shapiro(x):
    """W by Royston's weights."""
    x, n = np.sort(x), len(x)
    m = np.array([NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    u, s = n**-0.5, (m * m).sum()
    a = m.copy()
    last = m[-1] / s**0.5 + np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], u)
    second = m[-2] / s**0.5 + np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], u)
    a /= ((s - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * last**2 - 2 * second**2)) ** 0.5
    a[[-1, -2, 0, 1]] = last, second, -last, -second
    return (a * x).sum() ** 2 / ((x - x.mean()) ** 2).sum(), None


def chi2(counts):
    expected = counts.sum(1, keepdims=True) * counts.sum(0, keepdims=True) / counts.sum()
    apart = np.abs(counts - expected)
    if counts.shape == (2, 2):
        apart -= np.minimum(0.5, apart)
    statistic = (apart**2 / expected).sum()
    return statistic, math.sqrt(statistic / (counts.sum() * (min(counts.shape) - 1)))


def declared(frame, test, a, b, level_a, level_b):
    """Statistic and effect size of a declared test."""
    if test == "shapiro_wilk":
        return shapiro(numbers(frame, a)[0])
    if test == "chi2_gof":
        counts = np.array([(frame[a] == level).sum() for level in ("positive", "negative", "mixed")])
        statistic = ((counts - counts.mean()) ** 2 / counts.mean()).sum()
        return statistic, math.sqrt(statistic / (counts.sum() * 2))
    if test == "chi2_independence":
        return chi2(pd.crosstab(frame[a], frame[b]).to_numpy().astype(float))
    if test in ("pearson", "spearman"):
        pair = frame[[a, b]].astype(float).dropna()
        return (pair.rank() if test == "spearman" else pair).corr().iloc[0, 1], None
    if test == "kendall":
        x, y = numbers(frame, a, b)
        dx, dy = np.sign(x[:, None] - x), np.sign(y[:, None] - y)
        return (dx * dy).sum() / math.sqrt((dx * dx).sum() * (dy * dy).sum()), None
    groups = {str(g): part.astype(float).dropna() for g, part in frame.groupby(b)[a]}
    if test in ("welch_t", "mann_whitney"):
        x, y = groups[level_a], groups[level_b]
        if test == "mann_whitney":
            return pd.concat([x, y]).rank()[:len(x)].sum() - len(x) * (len(x) + 1) / 2, None
        pooled = math.sqrt(((len(x) - 1) * x.var() + (len(y) - 1) * y.var()) / (len(x) + len(y) - 2))
        return (x.mean() - y.mean()) / math.sqrt(x.var() / len(x) + y.var() / len(y)), (x.mean() - y.mean()) / pooled
    every, k = pd.concat(groups.values()), len(groups)
    n = len(every)
    if test == "anova_oneway":
        within = sum(((g - g.mean()) ** 2).sum() for g in groups.values())
        between = ((every - every.mean()) ** 2).sum() - within
        return between / (k - 1) / (within / (n - k)), between / (between + within)
    ranks, ends = every.rank().to_numpy(), np.cumsum([0, *map(len, groups.values())])
    h = 12 / (n * (n + 1)) * sum(ranks[i:j].sum() ** 2 / (j - i) for i, j in zip(ends, ends[1:])) - 3 * (n + 1)
    ties = every.value_counts()
    return h / (1 - (ties**3 - ties).sum() / (n**3 - n)), None


def test_every_declared_test(spark, root, cleaned):
    specs = pd.read_parquet(os.path.join(root, "test_specs.parquet")).set_index("hypothesis_id")
    suite = A.hypothesis_suite(spark, root).toPandas().set_index("hypothesis_id")
    assert len(specs) == 16 and set(suite.index) == set(specs.index)
    for name, spec in specs.iterrows():
        statistic, effect = declared(cleaned, spec.test, spec.column_a, spec.column_b, spec.level_a, spec.level_b)
        assert suite.statistic[name] == pytest.approx(statistic, abs=6e-5, rel=1e-9), (name, spec.test)
        assert pd.isna(suite.effect[name]) if effect is None else suite.effect[name] == pytest.approx(effect, abs=6e-4), name
    eta = A.eta_squared(spark, root).first()
    wanted = declared(cleaned, "anova_oneway", "engagement_score_v2", "sentiment_clean", None, None)[1]
    assert eta.eta2 == pytest.approx(wanted, abs=6e-4) and eta.size == ("small" if wanted < 0.06 else "medium" if wanted < 0.14 else "large")


def test_correlations_of_very_many_groups(spark):
    """Each group of five has a known line; none of the groups reaches the driver."""
    rows = spark.range(200_000).select((F.col("id") % 40_000).cast("string").alias("g"), F.floor(F.col("id") / 40_000).cast("double").alias("x"))
    got = A.conditional_corr_of(rows.withColumn("y", F.when(F.col("g") % 2 == 0, F.col("x")).otherwise(-F.col("x"))), "x", "y", "g")
    counts = {(r.pearson, r.spearman, r.kendall, r.n): r["count"] for r in got.groupBy("pearson", "spearman", "kendall", "n").count().collect()}
    assert counts[1.0, 1.0, 1.0, 5] == 20_000 and counts[-1.0, -1.0, -1.0, 5] == 20_000 and len(counts) == 3
