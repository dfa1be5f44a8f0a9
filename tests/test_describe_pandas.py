"""Cleaning and descriptive queries against pandas over the whole cleaned table."""

import os

import numpy as np
import pandas as pd
import pytest

from threadlens.plans import clean as CL
from threadlens.plans import explore as X
from threadlens.plans import prepare as P
from threadlens.plans import rules as R


def r(x, d):
    return None if x is None or (isinstance(x, float) and np.isnan(x)) else float(np.rint(x * 10 ** d) / 10 ** d)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def cleaned(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, CL.cleaned_table(spark, root).toPandas()


def test_imputation_rules(spark, cleaned):
    root, pdf = cleaned
    rules = R.load_rules(spark, root)
    for row in pdf.itertuples():
        if pd.isna(row.intensity_clean):
            want = rules.intensity_pairs.get((row.sentiment_clean, row.emotion_group),
                                             rules.intensity_by_sentiment.get(row.sentiment_clean, rules.intensity_default))
            assert row.intensity_imputed == want and row.intensity_was_imputed == 1
        else:
            assert row.intensity_imputed == row.intensity_clean and row.intensity_was_imputed == 0
        if row.emotion_group == "other" and isinstance(row.key_emotion_raw, str):
            hit = rules.exact_terms.get(row.key_emotion_raw.lower().strip())
            assert row.emotion_group_v2 == (hit[0] if hit else "other")
        else:
            assert row.emotion_group_v2 == row.emotion_group
    q05, q95 = np.percentile(pdf.engagement_score_v2, [5, 95])
    wins = pdf.engagement_score_v2.clip(q05, q95).map(lambda v: r(v, 2))
    assert np.allclose(wins.to_numpy(), pdf.engagement_score_winsorized.to_numpy())


def test_describe_numeric(spark, cleaned):
    root, pdf = cleaned
    got = {row.column: row for row in X.describe_numeric(spark, root).collect()}
    for c, row in got.items():
        s = pdf[c].dropna().astype(float)
        assert row["count"] == len(s)
        if len(s):
            q = np.percentile(s, [25, 50, 75])
            assert np.allclose([row.mean, row.min, row.q25, row.q50, row.q75, row.max],
                               [s.mean(), s.min(), *q, s.max()])
        if len(s) >= 2:
            assert abs(row.std - s.std(ddof=1)) < 1e-9


def test_summary_and_dispersion(spark, cleaned):
    root, pdf = cleaned
    for row in X.summary_stats(spark, root).collect():
        s = pdf[row.column].dropna().astype(float)
        mode = s.value_counts()
        mode = mode[mode == mode.max()].index.min()
        assert (row.n, row.mean, row.median, row["mode"]) == (len(s), r(s.mean(), 4), r(s.median(), 4), r(mode, 4))
    for row in X.dispersion_summary(spark, root).collect():
        s = pdf[row.column].dropna().astype(float)
        q1, q3 = np.percentile(s, [25, 75])
        assert (row.q1, row.q3, row.iqr, row.var) == (r(q1, 3), r(q3, 3), r(q3 - q1, 3), r(s.var(ddof=1), 3))


def test_frequency_bins_and_histograms(spark, cleaned):
    root, pdf = cleaned
    freq = X.frequency_table(spark, root).toPandas().sort_values("rank")
    counts = pdf.sentiment_clean.value_counts(dropna=False)
    assert freq["count"].sum() == len(pdf) and sorted(freq["count"]) == sorted(counts.to_list())
    assert freq.cumulative_percent.iloc[-1] == 100.0
    bins = X.binned_frequency(spark, root).toPandas()
    for col, edges in X.BIN_EDGES.items():
        part = bins[bins.column == col].sort_values("bin")
        cut = pd.cut(pdf[col], edges, right=False)
        assert part[part.bin >= 0]["count"].tolist() == cut.value_counts(sort=False).tolist()
        assert part["count"].sum() == len(pdf)
    hist = X.histogram_bins(spark, root).toPandas().sort_values("bin")
    want, _ = np.histogram(pdf.intensity_imputed.dropna(), bins=list(range(0, 11)))
    assert hist["count"].tolist() == want.tolist()
    eq = X.histogram_equal_width(spark, root).toPandas().sort_values("bin")
    want, _ = np.histogram(pdf.engagement_score_v2.dropna(), bins=10)
    assert eq["count"].tolist() == want.tolist()


def test_kde_and_boxes(spark, cleaned):
    root, pdf = cleaned
    s = pdf.intensity_imputed.dropna().to_numpy(float)
    kde = X.kde_curve(spark, root).toPandas().sort_values("i")
    h = s.std(ddof=1) * len(s) ** -0.2
    xs = kde.x.to_numpy()
    want = np.exp(-0.5 * ((xs[:, None] - s[None, :]) / h) ** 2).sum(1) / (len(s) * h * np.sqrt(2 * np.pi))
    assert np.allclose(kde.density.to_numpy(), want)
    for row in X.box_stats(spark, root).collect():
        v = pdf[row.column].dropna().astype(float)
        q1, q3 = np.percentile(v, [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = v[(v >= lo) & (v <= hi)]
        assert (row.outliers, row.whisker_low, row.whisker_high) == (int(((v < lo) | (v > hi)).sum()), inside.min(), inside.max())
    grouped = {row.level: row for row in X.grouped_box_stats(spark, root).collect()}
    for level, part in pdf.dropna(subset=["emotion_group_v2"]).groupby("emotion_group_v2"):
        v = part.engagement_score_v2.astype(float)
        q1, med, q3 = np.percentile(v, [25, 50, 75])
        assert grouped[level].n == len(v) and np.allclose([grouped[level].q1, grouped[level].median, grouped[level].q3], [q1, med, q3])


def test_crosstab_and_group_summary(spark, cleaned):
    root, pdf = cleaned
    ct = X.crosstab(spark, root).toPandas()
    kept = pdf.dropna(subset=["sentiment_clean", "emotion_group_v2"])
    want = pd.crosstab(kept.sentiment_clean, kept.emotion_group_v2)
    assert len(ct) == want.size
    for row in ct.itertuples():
        assert row.count == want.loc[row.row_level, row.col_level]
    gs = {row.level: row for row in X.group_summary(spark, root).collect()}
    for level, part in pdf.dropna(subset=["sentiment_clean"]).groupby("sentiment_clean"):
        assert gs[level]["count"] == part.engagement_score_v2.notna().sum()
        assert gs[level].mean == r(part.engagement_score_v2.mean(), 3)


def test_board_summary(spark, cleaned, data_dir):
    root, pdf = cleaned
    raw = spark.read.parquet(os.path.join(root, "discussions.parquet")).select("board", "url").toPandas()
    got = {row.board: row for row in X.board_summary(spark, root).collect()}
    assert sum(row.kept for row in got.values()) == len(pdf)
    for board, part in raw.groupby("board", dropna=False):
        sizes = part.groupby("url", dropna=False).size()
        assert got[board].records == len(part)
        assert got[board].repeat_share == r((sizes - 1).sum() / len(part), 4)


def test_approximate_answers_stay_within_bounds(spark, cleaned):
    root, pdf = cleaned
    flat = spark.read.parquet(os.path.join(root, "discussions.parquet")).select("url", "title").toPandas()
    rows = {row.label: row for row in X.approx_distinct_urls(spark, root).collect()}
    exact_urls, exact_titles = flat.url.nunique(), flat.title.nunique()
    assert rows["ALL"].rows == len(flat)
    assert abs(rows["ALL"].approx_urls - exact_urls) <= 0.05 * exact_urls
    assert abs(rows["ALL"].approx_titles - exact_titles) <= 0.05 * exact_titles
    labels = P.ingest(spark, root).select("label").toPandas()["label"]
    assert set(rows) == set(labels.unique()) | {"ALL"}
    assert sum(row.rows for key, row in rows.items() if key != "ALL") == rows["ALL"].rows
    for row in X.approx_quantiles(spark, root).collect():
        values = np.sort(pdf[row.column].dropna().to_numpy(float))
        n = len(values)
        lo = np.searchsorted(values, row.value, side="left")
        hi = np.searchsorted(values, row.value, side="right")
        target = row.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
