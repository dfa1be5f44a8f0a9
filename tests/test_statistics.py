"""Statistics against brute-force NumPy/pandas versions and published values."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from threadlens.operators import correlate as C
from threadlens.operators import describe as S
from threadlens.operators import inference as I
from threadlens.operators.sequence import attach_ranks, prefix_sum, sequential_id


def _frame(spark, data: dict, ddl: str):
    rows = list(zip(*data.values()))
    return spark.createDataFrame(rows, ddl)


@pytest.fixture(scope="module")
def sample(spark):
    rng = np.random.default_rng(7)
    n = 300
    x = rng.integers(0, 12, n).astype(float)
    y = np.round(x * 0.4 + rng.normal(0, 2, n), 1)
    g = rng.choice(["a", "b", "c"], n)
    x_with_nulls = [None if i % 37 == 0 else float(v) for i, v in enumerate(x)]
    pdf = pd.DataFrame({"id": np.arange(n), "x": x_with_nulls, "y": y, "g": g})
    rows = [(int(r.id), None if pd.isna(r.x) else float(r.x), float(r.y), r.g) for r in pdf.itertuples(index=False)]
    df = spark.createDataFrame(rows, "id bigint, x double, y double, g string")
    return df.repartition(5), pdf


def test_sequential_id_and_prefix_sum_survive_repartitioning(spark, sample):
    df, pdf = sample
    ids = sequential_id(df.repartition(3), ["y", "id"], out="n").toPandas()
    want = pdf.sort_values(["y", "id"]).reset_index(drop=True)
    got = ids.sort_values("n").reset_index(drop=True)
    assert list(got["id"]) == list(want["id"]) and list(got["n"]) == list(range(1, len(pdf) + 1))
    run = prefix_sum(df, ["id"], "y", ["g"], out="r").toPandas().set_index("id")["r"].sort_index()
    want_run = pdf.sort_values("id").assign(r=lambda d: d.groupby("g")["y"].cumsum()).set_index("id")["r"].sort_index()
    assert np.allclose(run.to_numpy(), want_run.to_numpy())


def test_mid_ranks_match_pandas(spark, sample):
    df, pdf = sample
    got = attach_ranks(df, "x", "rank").toPandas().set_index("id")["rank"].sort_index()
    want = pdf.set_index("id")["x"].rank(method="average").sort_index()
    assert np.allclose(got.fillna(-1).to_numpy(), want.fillna(-1).to_numpy())


def _brute_kendall(x, y):
    n = len(x)
    s = t_x = t_y = 0
    for i in range(n):
        for j in range(i + 1, n):
            dx, dy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
            s += dx * dy
    _, cx = np.unique(x, return_counts=True)
    _, cy = np.unique(y, return_counts=True)
    n0 = n * (n - 1) / 2
    t_x, t_y = (cx * (cx - 1) / 2).sum(), (cy * (cy - 1) / 2).sum()
    tau = s / math.sqrt((n0 - t_x) * (n0 - t_y))
    m = n * (n - 1.0)
    var = ((m * (2 * n + 5) - (cx * (cx - 1) * (2 * cx + 5)).sum() - (cy * (cy - 1) * (2 * cy + 5)).sum()) / 18
           + 2 * t_x * t_y / m + (cx * (cx - 1) * (cx - 2)).sum() * (cy * (cy - 1) * (cy - 2)).sum() / (9 * m * (n - 2)))
    z = s / math.sqrt(var)
    return tau, 2 * (1 - NormalDist().cdf(abs(z)))


def test_correlations_match_brute_force(spark, sample):
    df, pdf = sample
    comp = pdf.dropna(subset=["x"])
    long = C.pairs_long(df, "x", "y")
    p = C.pearson_grouped(long).first()
    assert p.n == len(comp) and abs(p.r - np.corrcoef(comp.x, comp.y)[0, 1]) < 1e-12
    sp = C.spearman_grouped(long).first()
    want_rho = np.corrcoef(comp.x.rank(), comp.y.rank())[0, 1]
    assert abs(sp.rho - want_rho) < 1e-12
    kt = C.kendall_grouped(long).first()
    tau, pval = _brute_kendall(comp.x.to_numpy(), comp.y.to_numpy())
    assert abs(kt.tau - tau) < 1e-12 and abs(kt.p - pval) < 1e-9
    per = {r.g: r.tau for r in C.kendall_grouped(C.pairs_long(df, "x", "y", "g")).collect()}
    for level, part in comp.groupby("g"):
        assert abs(per[level] - _brute_kendall(part.x.to_numpy(), part.y.to_numpy())[0]) < 1e-12


def test_pearson_matrix_pairwise_complete(spark, sample):
    df, pdf = sample
    got = {(a, b): r for a, b, _, r in C.pearson_matrix(df, ["x", "y", "id"])}
    want = pdf[["x", "y", "id"]].corr()
    for (a, b), r in got.items():
        assert abs(r - want.loc[a, b]) < 1e-9


def test_published_shapiro_and_goodness_of_fit(spark):
    counts = {0: 150, 1: 18, 2: 12, 3: 5, 4: 2}
    values = [v for v, c in counts.items() for _ in range(c)]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id bigint, v double")
    sw = I.shapiro_wilk(df, "v", ["id"]).first()
    assert abs(sw.w - 0.4975) < 5e-5 and abs(sw.p / 7.939334e-23 - 1) < 1e-3
    labels = ["positive"] * 92 + ["negative"] * 58 + ["mixed"] * 37
    sdf = spark.createDataFrame([(s,) for s in labels], "s string")
    gof = I.chi2_gof(sdf, "s", ["positive", "negative", "mixed"]).first()
    assert abs(gof.chi2 - 24.7166) < 1e-4 and abs(gof.p / 4.294013e-06 - 1) < 1e-4 and abs(gof.v - 0.257) < 5e-4
    freq = {r.value: r for r in S.frequency_table(sdf, "s").collect()}
    assert (freq["positive"].percent, freq["negative"].percent, freq["mixed"].percent) == (49.2, 31.02, 19.79)
    assert (freq["negative"].cumulative_percent, freq["mixed"].cumulative_percent) == (80.21, 100.0)


def test_published_moments(spark):
    counts = {4: 3, 5: 23, 6: 53, 7: 59, 8: 45, 9: 4}
    values = [float(v) for v, c in counts.items() for _ in range(c)]
    df = spark.createDataFrame([(v,) for v in values], "intensity_imputed double")
    row = S.summary_stats(df, {"sentiment": ["intensity_imputed", "absent"]}).first()
    assert (row.n, row.mean, row.std) == (187, 6.7059, 1.0797)
    shape = S.shape_stats(df, ["intensity_imputed"]).first()
    assert round(shape.skewness, 2) == -0.19 and round(shape.kurtosis, 2) == -0.57


def test_two_group_tests(spark, sample):
    df, pdf = sample
    a, b = pdf[pdf.g == "a"].y.to_numpy(), pdf[pdf.g == "b"].y.to_numpy()
    wt = I.welch_t(df, "y", "g", "a", "b").first()
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    assert abs(wt.t - (a.mean() - b.mean()) / math.sqrt(va + vb)) < 1e-9
    assert abs(wt.df - (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))) < 1e-6
    ua = I.mann_whitney(df, "y", "g", "a", "b").first()
    ub = I.mann_whitney(df, "y", "g", "b", "a").first()
    assert abs(ua.u + ub.u - len(a) * len(b)) < 1e-9 and abs(ua.p - ub.p) < 1e-12
    pooled = np.concatenate([a, b])
    ranks = pd.Series(pooled).rank().to_numpy()
    assert abs(ua.u - (ranks[:len(a)].sum() - len(a) * (len(a) + 1) / 2)) < 1e-9


def test_anova_and_kruskal(spark, sample):
    df, pdf = sample
    an = I.anova_oneway(df, "y", "g").first()
    grand = pdf.y.mean()
    sst = ((pdf.y - grand) ** 2).sum()
    assert abs(an.ssb + an.ssw - sst) < 1e-6
    kw = I.kruskal_wallis(df, "y", "g").first()
    r = pdf.y.rank()
    n = len(pdf)
    h = 12 / (n * (n + 1)) * sum(r[pdf.g == g].sum() ** 2 / (pdf.g == g).sum() for g in "abc") - 3 * (n + 1)
    t = pdf.y.value_counts().to_numpy()
    h /= 1 - (t ** 3 - t).sum() / (n ** 3 - n)
    assert abs(kw.h - h) < 1e-9 and kw.k == 3


def test_crosstab_zero_cells_and_case(spark):
    df = spark.createDataFrame([("x", "Neg"), ("x", "neg"), ("y", "pos"), (None, "pos")], "a string, b string")
    cells = {(r.row_level, r.col_level): (r["count"], r.row_percent) for r in S.crosstab(df, "a", "b").collect()}
    assert cells == {("x", "Neg"): (1, 50.0), ("x", "neg"): (1, 50.0), ("x", "pos"): (0, 0.0),
                     ("y", "Neg"): (0, 0.0), ("y", "neg"): (0, 0.0), ("y", "pos"): (1, 100.0)}


def test_running_sums_of_groups(spark, sample):
    from threadlens.operators import sequence
    df, pdf = sample
    run = sequence.prefix_sums(df, ["id"], {"r": "y", "c": F.lit(1)}, ["g"]).toPandas()
    run = run.set_index("id").sort_index()
    want = pdf.sort_values("id").assign(r=lambda d: d.groupby("g")["y"].cumsum(),
                                        c=lambda d: d.groupby("g").cumcount() + 1).set_index("id").sort_index()
    assert np.allclose(run["r"].to_numpy(), want["r"].to_numpy())
    assert (run["c"].to_numpy() == want["c"].to_numpy()).all()


def test_quantiles_by_rank_match_numpy(spark):
    from threadlens.operators.quantiles import exact_quantile_values, quantiles_by_rank
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.normal(0, 1, 500), np.full(300, 0.25), [None] * 5])
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double").repartition(4)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    want = np.percentile(np.array([v for v in values if v is not None], dtype=float), [p * 100 for p in probs])
    assert np.allclose(quantiles_by_rank(df, "v", probs), want)
    assert np.allclose(exact_quantile_values(df, "v", probs), want)


def test_wide_summaries_agree_when_columns_are_ranked_across_the_cluster(spark, sample, monkeypatch):
    from threadlens.operators import quantiles as Q
    df, _ = sample
    # odd rows: a column with ties at two modes, one all-null column, one column with a single value
    extra = df.select("id", "x", "y", F.when(F.col("id") % 2 == 0, F.lit(3.0)).otherwise(F.lit(1.0)).alias("tie"),
                      F.lit(None).cast("double").alias("empty"),
                      F.when(F.col("id") == 5, F.lit(9.5)).alias("single"))
    cols = ["x", "y", "tie", "single"]
    sections = {"a": ["x", "y"], "b": ["tie", "empty", "single", "absent"]}

    def run():
        return {
            "summary": sorted(S.summary_stats(extra, sections).collect()),
            "describe": sorted(S.describe_numeric(extra, cols).collect()),
            "dispersion": sorted(S.dispersion_summary(extra, cols).collect()),
            "box": sorted(S.box_stats(extra, cols).collect()),
        }
    in_buffer = run()
    monkeypatch.setattr(Q, "DISTINCT_BUFFER_LIMIT", 0)
    ranked = run()
    for name in in_buffer:
        assert len(in_buffer[name]) == len(ranked[name]) > 0, name
        for a, b in zip(in_buffer[name], ranked[name]):
            for u, v in zip(a, b):
                if isinstance(u, float) and isinstance(v, float):
                    assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9), (name, a, b)
                else:
                    assert u == v, (name, a, b)
    tie_mode = [r["mode"] for r in ranked["summary"] if r["column"] == "tie"]
    assert tie_mode == [1.0]


def test_grouped_box_stats_agree_when_groups_are_ranked_across_the_cluster(spark, sample, monkeypatch):
    from threadlens.operators import quantiles as Q
    df, pdf = sample
    # odd rows: a level with a single value and a level whose values are all null
    odd = spark.createDataFrame([(1000, 4.0, 1.0, "solo"), (1001, None, 2.0, "blank"), (1002, 7.0, 3.0, None)],
                                "id bigint, x double, y double, g string")
    data = df.unionByName(odd)
    in_buffer = sorted(S.grouped_box_stats(data, "x", "g").collect())
    monkeypatch.setattr(Q, "DISTINCT_BUFFER_LIMIT", 0)
    ranked = sorted(S.grouped_box_stats(data, "x", "g").collect())
    assert [r["level"] for r in ranked] == ["a", "b", "c", "solo"]
    for a, b in zip(in_buffer, ranked):
        for u, v in zip(a, b):
            assert (math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9) if isinstance(u, float) else u == v), (a, b)
    want = pdf.dropna(subset=["x"]).groupby("g")["x"].quantile([0.25, 0.5, 0.75]).unstack()
    for r in ranked:
        if r["level"] in want.index:
            assert np.allclose([r["q1"], r["median"], r["q3"]], want.loc[r["level"]].to_numpy())


def test_linear_trend_overall_and_per_group_match_numpy(spark, sample):
    from threadlens.plans.analyze import linear_trend_of
    df, pdf = sample
    # odd rows: a level with constant x, a level with two pairs, a null level and an incomplete pair
    odd = spark.createDataFrame([(900, 2.0, 1.0, "flat"), (901, 2.0, 3.0, "flat"), (902, 2.0, 5.0, "flat"),
                                 (903, 1.0, 1.0, "pair"), (904, 2.0, 2.0, "pair"), (905, 3.0, 9.0, None),
                                 (906, None, 4.0, "a")], "id bigint, x double, y double, g string")
    data = df.unionByName(odd)
    got = {r["group"]: r for r in linear_trend_of(data, "x", "y", "g").collect()}
    full = data.toPandas().dropna(subset=["x", "y"])
    assert set(got) == {None, "a", "b", "c", "flat"}
    for level, part in [(None, full)] + [(lv, full[full.g == lv]) for lv in ["a", "b", "c", "flat"]]:
        r = got[level]
        assert r["n"] == len(part)
        assert r["x_min"] == part.x.min() and r["x_max"] == part.x.max()
        if part.x.nunique() == 1:
            assert r["slope"] is None and r["intercept"] is None
            continue
        slope, icpt = np.polyfit(part.x, part.y, 1)
        assert math.isclose(r["slope"], slope, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["intercept"], icpt, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["y_at_max"], icpt + slope * part.x.max(), rel_tol=1e-9, abs_tol=1e-12)


def test_binned_frequencies_of_several_columns_match_brute_force(spark):
    # odd rows: nulls, values on and beyond the edges, and a bin nobody falls in
    rows = [(0.0, 1.0), (0.5, None), (1.0, 2.0), (2.0, 2.5), (None, 3.0), (-1.0, 2.0), (1.5, 2.9)]
    df = spark.createDataFrame(rows, "a double, b double")
    specs = {"a": [0, 1, 2, 3, 4], "b": [1, 2, 3]}
    got = {(r["column"], r["bin"]): (r["label"], r["count"], r["percent"])
           for r in S.binned_frequencies(df, specs).collect()}
    want = {}
    for i, (col, edges) in enumerate(specs.items()):
        values = [r[i] for r in rows]
        missing = 0
        for j in range(len(edges) - 1):
            n = sum(1 for v in values if v is not None and edges[j] <= v < edges[j + 1])
            want[(col, j)] = (f"[{edges[j]}, {edges[j + 1]})", n, round(n * 100.0 / len(rows), 2))
        missing = sum(1 for v in values if v is None or not (edges[0] <= v < edges[-1]))
        if missing:
            want[(col, -1)] = (None, missing, round(missing * 100.0 / len(rows), 2))
    assert got == want
    assert got[("a", 3)][1] == 0
    single = {(r["column"], r["bin"]): (r["label"], r["count"], r["percent"])
              for r in S.binned_frequency(df, "b", specs["b"]).collect()}
    assert single == {k: v for k, v in want.items() if k[0] == "b"}
