"""Correlations, tests, features and crawl analyses against pandas over whole tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from threadlens.operators import correlate as C
from threadlens.operators import inference as I
from threadlens.plans import analyze as A
from threadlens.plans import crawls, explore, features, scoring
from threadlens.plans import clean as CL
from threadlens.plans import prepare as P
from threadlens.session import stored

KEY = "discussion_id"


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def cleaned(spark, root):
    return CL.cleaned_table(spark, root).toPandas().astype({"discussion_id": int}).set_index(KEY)


def by_id(frame):
    return frame.toPandas().set_index(KEY).sort_index()


def kendall(x, y):
    """tau-b from all pairs."""
    dx, dy = np.sign(x[:, None] - x), np.sign(y[:, None] - y)
    return (dx * dy).sum() / np.sqrt((dx * dx).sum() * (dy * dy).sum())


def test_ids_have_no_gaps(cleaned, spark, data_dir):
    assert sorted(cleaned.index) == list(range(1, len(cleaned) + 1))
    larger = P.dedup_discussions(spark, os.path.join(data_dir, "sf0.1"))
    assert tuple(larger.agg(F.min(KEY), F.max(KEY), F.count_distinct(KEY), F.count_distinct("url") + F.max(
        F.col("url").isNull().cast("int"))).first()) == (1, *[larger.count()] * 3)


def test_correlation_matrix(spark, root, cleaned):
    rows = A.corr_matrix(spark, root).toPandas().set_index(["method", "col_x", "col_y"])
    columns = A.MATRIX_COLUMNS
    assert len(rows) == 3 * len(columns) ** 2
    for a in columns:
        for b in columns:
            pair = cleaned[[a, b]].astype(float).dropna() if a != b else cleaned[[a]].astype(float).dropna()
            x, y = pair[a].to_numpy(), pair[b].to_numpy()
            for method, want in (("pearson", np.corrcoef(x, y)[0, 1]), ("kendall", kendall(x, y)),
                                 ("spearman", np.corrcoef(pair[a].rank(), pair[b].rank())[0, 1])):
                assert rows.n[method, a, b] == len(pair)
                assert rows.value[method, a, b] == pytest.approx(want, abs=1e-9)


def test_rank_correlations_of_many_distinct_values_per_group(spark):
    rng = np.random.default_rng(5)
    frame = pd.DataFrame({"x": rng.normal(size=6000), "y": rng.normal(size=6000), "g": rng.choice(["a", "b"], 6000, p=[0.9, 0.1])})
    frame["y"] += frame.x * (frame.g == "b")
    table = spark.createDataFrame(frame).repartition(8)
    got = A.conditional_corr_of(table, "x", "y", "g").toPandas().set_index("group")
    assert list(got.sort_values("group_rank").index) == ["ALL", "a", "b"]
    for name, part in (("ALL", frame), ("a", frame[frame.g == "a"]), ("b", frame[frame.g == "b"])):
        assert got.n[name] == len(part)
        assert got.spearman[name] == pytest.approx(part.x.rank().corr(part.y.rank()), abs=6e-4)
        assert got.kendall[name] == pytest.approx(kendall(part.x.to_numpy(), part.y.to_numpy()), abs=6e-4)


def test_effects_and_independence(spark, root, cleaned):
    pairs = pd.crosstab(cleaned.sentiment_clean, cleaned.emotion_group_v2)
    expected = np.outer(pairs.sum(axis=1), pairs.sum()) / pairs.to_numpy().sum()
    got = A.chi2_independence(spark, root).first()
    assert got.chi2 == pytest.approx(((pairs - expected) ** 2 / expected).to_numpy().sum())
    assert got.min_expected == pytest.approx(expected.min()) and got.n == pairs.to_numpy().sum()
    value = cleaned[["engagement_score_v2", "sentiment_clean"]].dropna().astype({"engagement_score_v2": float})
    a, b = (value.engagement_score_v2[value.sentiment_clean == s] for s in ("positive", "negative"))
    pooled = np.sqrt(((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2))
    assert A.cohens_d(spark, root).first().d == pytest.approx((a.mean() - b.mean()) / pooled, abs=6e-4)


def test_corrected_two_by_two_with_an_empty_cell(spark):
    rows = [("a", "x")] * 6 + [("a", "y")] * 3 + [("b", "x")] * 4
    got = I.chi2_independence(spark.createDataFrame(rows, "p string, q string"), "p", "q").first()
    counts = np.array([[6, 3], [4, 0]])
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / 13
    apart = np.abs(counts - expected)
    assert got.chi2 == pytest.approx(((apart - np.minimum(0.5, apart)) ** 2 / expected).sum()) and got.df == 1


def test_undefined_tests_are_null(spark):
    frame = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (1.0, "b"), (None, "c")], "v double, g string")
    assert tuple(I.mann_whitney(frame, "v", "g", "a", "b").first()) == (2, 1, None, None)
    assert tuple(I.mann_whitney(frame, "v", "g", "a", "c").first()) == (2, 0, None, None)
    results = spark.createDataFrame([("h1", 1e-30), ("h2", None), ("h3", 0.1)], "hypothesis_id string, p double")
    got = {r.hypothesis_id: (r["rank"], r.evidence, r.shown) for r in I.evidence_ranking(results).collect()}
    assert got == {"h1": (1, pytest.approx(30), 20.0), "h3": (2, pytest.approx(1), pytest.approx(1)), "h2": (3, None, None)}


def test_declared_suite(spark, root):
    suite = A.hypothesis_suite(spark, root).toPandas().set_index("hypothesis_id")
    adjusted = A.bonferroni(spark, root).toPandas().set_index("hypothesis_id")
    assert len(suite) == len(adjusted) == 16 and np.allclose(adjusted.alpha_adjusted, suite.alpha[adjusted.index] / 16)
    defined = suite.p.dropna()
    assert ((defined >= 0) & (defined <= 1)).all() and (suite.reject[defined.index] == (defined < suite.alpha[defined.index])).all()
    assert suite.statistic["h02"] < 0.9, "theory counts are far from normal"


def test_outliers_and_shares(spark, root, cleaned):
    value = cleaned.engagement_score_v2.astype(float)
    q1, q3 = value.quantile([0.25, 0.75])
    outside = (value < q1 - 1.5 * (q3 - q1)) | (value > q3 + 1.5 * (q3 - q1))
    got = by_id(explore.iqr_outliers(spark, root))
    assert (got.is_outlier.dropna().astype(bool) == outside[got.is_outlier.dropna().index]).all()
    assert set(got.outlier_count) == {outside.sum()}
    pair = cleaned[["intensity_imputed", "engagement_score_v2"]].astype(float).dropna()
    slope, intercept = np.polyfit(pair.intensity_imputed, pair.engagement_score_v2, 1)
    residual = pair.engagement_score_v2 - intercept - slope * pair.intensity_imputed
    got = by_id(A.residual_outliers(spark, root))
    assert np.allclose(got.residual, residual.sort_index()) and set(got.outlier_count) == {(residual.abs() > 2 * residual.std(ddof=0)).sum()}
    shares = explore.sentiment_by_snapshot(spark, root).toPandas().set_index("label")
    means = (cleaned.sentiment_clean == "positive").groupby(cleaned._source_file.astype(object), dropna=False).mean()
    assert np.allclose(sorted(shares.share_positive), sorted(means), atol=6e-5)
    running = explore.cumulative_share(spark, root).toPandas().sort_values("rank")
    assert running.running_count.is_monotonic_increasing and running.running_percent.iloc[-1] == 100


def test_scaled_and_derived_features(spark, root, cleaned):
    length = cleaned.summary_length.astype(float).sort_index()
    scaled, ranged = by_id(features.standard_scale(spark, root)), by_id(features.minmax_scale(spark, root))
    assert np.allclose(scaled.summary_length_std, (length - length.mean()) / length.std(ddof=0))
    intensity = cleaned.intensity_imputed.astype(float).sort_index()
    assert np.allclose(ranged.intensity_imputed_mm, (intensity - intensity.min()) / (intensity.max() - intensity.min()))
    derived = by_id(features.derived_features(spark, root))
    assert np.allclose(derived.summary_length_wins, length.clip(*length.quantile([0.05, 0.95])))
    hour = cleaned.published_hour.astype(float).sort_index()
    assert np.allclose(derived.hour_sin, np.sin(2 * np.pi * hour / 24), equal_nan=True)
    levels = cleaned.emotion_group_v2.astype(object).sort_index()
    common = levels.value_counts()[lambda n: n >= 5].index
    grouped = by_id(features.group_rare(spark, root)).emotion_grouped
    assert (grouped.fillna("-") == levels.where(levels.isin(common) | levels.isna(), "rare").fillna("-")).all()
    scores = by_id(features.pca_project(spark, root))
    flags = cleaned[explore.THEME_FLAGS].astype(float).sort_index()
    values = np.sort(np.linalg.eigvalsh(np.cov(flags.T)))[::-1]
    assert np.allclose(scores[["pc1", "pc2", "pc3"]].var(), values[:3])


def test_model_table_has_only_kept_columns(spark, root):
    ready = features.ml_ready_table(spark, root)
    dropped = {r.dropped for r in features.prune_correlated(spark, root).collect()}
    dropped |= {r.column for r in features.prune_low_variance(spark, root).where("dropped").collect()}
    assert not (dropped | set(features.TEXT_COLUMNS)) & set(ready.columns) and {"theme_pc1", "theme_pc2", "theme_pc3"} <= set(ready.columns)
    audit = features.feature_audit(spark, root).toPandas()
    assert "mean" in audit.effect[audit.action == "standard_scale"].iloc[0] and (audit.steps_in_category > 0).all()


def test_threads_over_all_crawls(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(f"{root}/discussions.parquet").drop("analysis").toPandas()
    times = spark.read.parquet(f"{root}/crawl_snapshots.parquet").toPandas()[["snapshot_id", "crawled_at"]]
    rows = rows[rows.url.notna()].merge(times, on="snapshot_id").sort_values("pos").drop_duplicates(["url", "snapshot_id"])
    want = rows.sort_values(["crawled_at", "snapshot_id"]).groupby("url")
    got = crawls.thread_growth(spark, root).toPandas().set_index("url").sort_index()
    assert (got.crawls == want.size()).all() and len(got) == want.ngroups
    for name, column in (("upvotes", "upvotes"), ("comments", "comment_count")):
        assert np.allclose(got[f"{name}_first"], want[column].first(), equal_nan=True)
        assert np.allclose(got[f"{name}_last"], want[column].last(), equal_nan=True)
        gain = (want[column].last() - want[column].first()).where(want[column].count() > 1)
        assert np.allclose(got[f"{name}_gain"], gain, equal_nan=True)


def test_snapshot_claims_and_annotators(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    flat = P.with_sentiment(P.ingest(spark, root)).toPandas()
    records = flat.drop_duplicates(["snapshot_id", "pos"])
    got = crawls.snapshot_reconciliation(spark, root).toPandas().set_index("snapshot_id")
    assert (got.records == records.groupby("snapshot_id").size().reindex(got.index, fill_value=0)).all()
    assert got.redelivered.sum() == len(flat) - len(records)
    positive = (records.sentiment_clean == "positive").groupby(records.snapshot_id).sum()
    assert (got.positive == positive.reindex(got.index, fill_value=0)).all()
    labelled = records[records.sentiment_clean.isin(crawls.LABELS) & records.url.notna() & records.model.notna()]
    first = labelled.sort_values(list(P.DELIVERY_ORDER)).drop_duplicates(["url", "model"]).pivot(index="url", columns="model", values="sentiment_clean")
    for row in crawls.annotator_agreement(spark, root).collect():
        both = first[[row.model_a, row.model_b]].dropna()
        agreement = (both[row.model_a] == both[row.model_b]).mean()
        chance = sum((both[row.model_a] == s).mean() * (both[row.model_b] == s).mean() for s in crawls.LABELS)
        assert row.threads == len(both) and row.agreement == pytest.approx(agreement, abs=1e-6)
        assert row.kappa == pytest.approx((agreement - chance) / (1 - chance), abs=1e-6)


def test_theories_by_title(spark, data_dir):
    rows = crawls.theory_catalogue(spark, os.path.join(data_dir, "odd")).toPandas()
    assert rows.title.is_unique and (rows.title == rows.title.str.strip().str.lower()).all() and (rows.title != "").all()
    assert (rows.discussions <= rows.mentions).all() and (rows.scored <= rows.mentions).all()
    assert (rows.avg_plausibility.isna() == (rows.scored == 0)).all()


def test_moods_between_crawls(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = P.with_sentiment(P.ingest(spark, root)).select("url", "label", "sentiment_clean", *P.DELIVERY_ORDER).toPandas()
    rows = rows[rows.url.notna() & rows.sentiment_clean.isin(crawls.LABELS)].sort_values(list(P.DELIVERY_ORDER))
    moods = rows.drop_duplicates(["url", "label"]).dropna(subset="label").pivot(index="url", columns="label", values="sentiment_clean")
    got = {tuple(r)[:4]: (r.threads, r.share) for r in crawls.sentiment_transitions(spark, root).collect()}
    wanted = {}
    for a, b in crawls.TURNS:
        both = moods[[a, b]].dropna()
        for (x, y), n in both.value_counts().items():
            wanted[a, b, x, y] = (n, pytest.approx(n / (both[a] == x).sum(), abs=1e-6))
    assert got == wanted and len(got) > 3


def test_comment_concentration(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    counts = crawls.thread_growth(spark, root).toPandas().comments_last.dropna().astype(int).to_numpy()
    x = np.sort(counts[counts >= 0])[::-1]
    got = crawls.comment_concentration(spark, root).toPandas().set_index("percent")
    gini = np.abs(x[:, None] - x).sum() / (2 * len(x) ** 2 * x.mean())
    for percent, row in got.iterrows():
        k = math.ceil(len(x) * percent / 100)
        assert (row.threads, row.comments, row.share, row.gini) == pytest.approx((k, x[:k].sum(), x[:k].sum() / x.sum(), gini))
    assert list(got.index) == list(crawls.BUSIEST)


def test_weighted_pairs_are_not_counted_again(spark):
    long = spark.createDataFrame([(None, 1.0, 2.0), (None, 1.0, 2.0), (None, 2.0, 1.0), (None, 3.0, 5.0)], "g string, x double, y double")
    counted = C.cells(long)
    assert C.cells(counted) is counted
    for method in ("spearman", "kendall"):
        assert C.correlation_grouped(counted, method).first()["value"] == C.correlation_grouped(long, method).first()["value"]


def test_saved_parameters_score_new_rows(spark, root, cleaned):
    got = by_id(scoring.apply_fitted_features(spark, root))
    seen = cleaned[cleaned._source_file.isin(["day1", "day3"])]
    new = cleaned[cleaned._source_file == "week1"].sort_index()
    assert list(got.index) == list(new.index)
    score, fitted = new.engagement_score_v2.astype(float), seen.engagement_score_v2.astype(float)
    assert np.allclose(got.engagement_score_v2_std, (score - fitted.mean()) / fitted.std(ddof=0))
    assert np.allclose(got.engagement_score_v2_mm, (score - fitted.min()) / (fitted.max() - fitted.min()))
    bounds = seen.summary_length.astype(float).quantile([0.05, 0.95])
    assert np.allclose(got.summary_length_wins, new.summary_length.astype(float).clip(*bounds))
    common = seen.emotion_group_v2.astype(object).value_counts()[lambda n: n >= 5].index
    assert (got.emotion_grouped == new.emotion_group_v2.astype(object).where(lambda g: g.isin(common), "rare")).all()
    alone = scoring.fit_features(spark.createDataFrame(cleaned.head(0).reset_index()[[KEY]].astype(object), "discussion_id bigint").join(
        CL.cleaned_table(spark, root), KEY))
    assert scoring.apply_features(CL.cleaned_table(spark, root), alone).agg(F.count("summary_length_std")).first()[0] == 0


def test_cross_fitted_classifier_beats_group_shares(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    frame = CL.cleaned_table(spark, root).select(KEY, "intensity_clean").toPandas().set_index(KEY)
    got = scoring.positive_classifier(spark, root).toPandas().set_index(KEY).join(frame)
    assert len(got) == len(frame) and got.probability.between(0, 1).all() and (got.fold == got.index % 5).all()
    group, share = np.floor(got.intensity_clean.astype(float)).fillna(-99), pd.Series(0.0, got.index)
    for k in range(5):
        others = got.fold != k
        means = got.is_positive[others].groupby(group[others]).mean()
        share[~others] = group[~others].map(means).fillna(got.is_positive[others].mean())

    def loss(p):
        p = p.clip(0.001, 0.999)
        return -np.log(p.where(got.is_positive == 1, 1 - p)).mean()
    assert loss(got.probability) <= 1.005 * loss(share)
