"""Findings about the kept discussions against pandas, NumPy and plain Python."""

import json
import math
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from threadlens.plans import clean as CL
from threadlens.plans import insights as N
from threadlens.plans import prepare as P
from threadlens.plans import quarantine as Q
from threadlens.sources.schemas import DISCUSSIONS


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def kept(spark, root):
    return P.with_sentiment(P.deduped_table(spark, root)).select("title", "summary", "themes", "sentiment_clean").toPandas()


def themes_of(text):
    try:
        items = json.loads(text)
    except (TypeError, ValueError):
        return set()
    return {i.lower().strip() for i in items if isinstance(i, str)} - {""} if isinstance(items, list) else set()


def test_theme_pairs(spark, root, kept):
    raised = [(themes_of(t), s == "positive") for t, s in zip(kept.themes, kept.sentiment_clean)]
    each = Counter(t for themes, _ in raised for t in themes)
    pairs = Counter(p for themes, _ in raised for p in combinations(sorted(themes), 2))
    positive = Counter(p for themes, good in raised if good for p in combinations(sorted(themes), 2))
    total = sum(1 for themes, _ in raised if themes)
    got = {(r.theme_a, r.theme_b): tuple(r)[2:] for r in N.theme_pairs(spark, root).collect()}
    assert set(got) == set(pairs)
    for (a, b), n in pairs.items():
        assert got[a, b] == pytest.approx((n, each[a], each[b], n * total / (each[a] * each[b]), positive[a, b] / n))


def test_distinctive_words(spark, root, kept):
    counts, sizes = {"positive": Counter(), "negative": Counter()}, Counter()
    for title, summary, label in zip(kept.title, kept.summary, kept.sentiment_clean):
        if label in counts:
            sizes[label] += 1
            counts[label].update({w for text in (title, summary) if text for w in re.findall(r"[^\W\d_]+", text.lower())})
    got = {r.word: r for r in N.distinctive_words(spark, root).collect()}
    assert set(got) == set(counts["positive"]) | set(counts["negative"])
    for word, row in got.items():
        a, c = counts["positive"][word], counts["negative"][word]
        cells = a + 0.5, sizes["positive"] - a + 0.5, c + 0.5, sizes["negative"] - c + 0.5
        odds = math.log(cells[0] / cells[1]) - math.log(cells[2] / cells[3])
        assert (row.positive, row.negative) == (a, c)
        assert (row.log_odds, row.z) == pytest.approx((odds, odds / math.sqrt(sum(1 / x for x in cells))), abs=1e-6)


def test_intervals(spark, root):
    frame = CL.cleaned_table(spark, root).toPandas()
    got = {r.estimate: tuple(r)[1:] for r in N.interval_estimates(spark, root).collect()}
    x = frame.intensity_imputed.astype(float)
    half = 1.96 * x.std() / math.sqrt(len(x))
    assert got["mean_intensity"] == pytest.approx((len(x), x.mean(), x.mean() - half, x.mean() + half), abs=2e-3)
    p, n, z = frame.is_positive.mean(), len(frame), N.Z95
    ends = sorted(np.roots([1 + z * z / n, -2 * p - z * z / n, p * p]))  # where the share is z standard errors away
    assert got["share_positive"] == pytest.approx((n, p, *ends))
    assert set(got) == {"mean_intensity", "share_positive", "positive_minus_negative", "positive_minus_mixed", "r_intensity_engagement"}


def test_intervals_of_few_values(spark):
    """Student's t at 2 and 1 degrees of freedom is 4.3027 and 12.7062."""
    schema = "intensity_imputed double, engagement_score_v2 double, is_positive int, sentiment_clean string"
    rows = [(1.0, 1.0, 1, "positive"), (2.0, 3.0, 1, "positive"), (3.0, 2.0, 0, "negative"), (None, 2.0, None, "negative"), (None, 5.0, 0, "mixed")]
    got = {r.estimate: tuple(r)[1:] for r in N.interval_estimates_of(spark.createDataFrame(rows, schema)).collect()}
    half = 4.30265273 / math.sqrt(3)
    assert got["mean_intensity"] == pytest.approx((3, 2, 2 - half, 2 + half))
    assert got["positive_minus_negative"] == pytest.approx((4, 0, -12.7062047, 12.7062047))
    assert got["positive_minus_mixed"] == (3, -3, None, None) and got["r_intensity_engagement"] == (3, pytest.approx(0.5), None, None)
    empty = N.interval_estimates_of(spark.createDataFrame([], schema)).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, None, None, None)} and len(empty) == 5


def test_adjusted_effect_matches_dummy_regression(spark):
    rng = np.random.default_rng(8)
    n = 3000
    frame = pd.DataFrame({"board": rng.choice([f"b{i}" for i in range(40)], n, p=[0.4] + [0.6 / 39] * 39), "model": rng.choice(["m1", "m2", "m3"], n),
                          "hour": rng.integers(0, 24, n), "a": rng.integers(0, 2, n).astype(float), "b": rng.normal(size=n)})
    frame["same"] = (frame.model == "m1").astype(float)  # told apart from the model's own effect by nothing
    frame["y"] = frame.a + 0.5 * frame.b + frame.hour / 10 + (frame.board == "b0") * 2 + rng.normal(size=n)
    got = N.adjusted_effect(spark.createDataFrame(frame).repartition(5), "y", ["a", "b", "same"], "board", ["model", "hour"]).toPandas().set_index("term")
    dummies = pd.get_dummies(frame[["board", "model", "hour"]].astype(str)).to_numpy(float)
    x = np.column_stack([frame[["a", "b"]], dummies])
    fit, _, rank, _ = np.linalg.lstsq(x, frame.y, rcond=None)
    variance = ((frame.y - x @ fit) ** 2).sum() / (n - rank)
    errors = np.sqrt(variance * np.diag(np.linalg.pinv(x.T @ x)))
    crude = np.linalg.lstsq(np.column_stack([frame[["a", "b", "same"]], np.ones(n)]), frame.y, rcond=None)[0]
    assert got.adjusted[:2].tolist() == pytest.approx(fit[:2].tolist()) and got.std_error[:2].tolist() == pytest.approx(errors[:2].tolist())
    assert got.crude.tolist() == pytest.approx(crude[:3].tolist()) and set(got.n) == {n} and (got.p[:2] < 1e-6).all()
    assert got.loc["same", ["adjusted", "std_error", "p"]].isna().all()


def test_segments(spark, data_dir, tmp_root):
    df = CL.cleaned_table(spark, os.path.join(data_dir, "sf0.1"))
    got = N.segments_of(df, f"{tmp_root}/profile").toPandas().set_index("discussion_id").sort_index()
    frame = df.toPandas().set_index("discussion_id").sort_index()
    raw = np.column_stack([frame.intensity_imputed.astype(float), np.log1p(frame.num_theories), frame.num_canonical_themes, np.log1p(frame.summary_length)])
    x = np.nan_to_num((raw - np.nanmean(raw, 0)) / np.nanstd(raw, 0))
    sizes = got.segment.value_counts()
    assert len(got) == len(frame) and sizes[range(1, 9)].is_monotonic_decreasing and set(sizes.index) == set(range(1, 9))
    means = np.stack([x[got.segment == s].mean(0) for s in range(1, 9)])
    assert np.allclose(got.distance, np.linalg.norm(x - means[got.segment - 1], axis=1), atol=1e-6)
    assert pd.DataFrame(x).groupby([0, 1, 2, 3]).ngroup().groupby(got.segment.to_numpy()).unique().explode().is_unique
    octants = (x[:, :3] > 0) @ [1, 2, 4]
    baseline = sum(((x[octants == o] - x[octants == o].mean(0)) ** 2).sum() for o in set(octants))
    assert (got.distance**2).sum() <= 0.9 * baseline
    profile = spark.read.parquet(f"{tmp_root}/profile").toPandas().set_index("segment")
    assert profile["size"].to_dict() == sizes.to_dict() and "share_positive" in profile


def test_faults_of_records(spark, tmp_root):
    """Made-up records, one for each fault and some without."""
    def record(snapshot, pos, url="u", published="2026-01-02T03:04:05Z", label="positive", intensity=5.0, theory="[]", themes='["a"]'):
        return snapshot, pos, url, "b", "t", "s", published, None, 1, 1, ((label, intensity, None), theory, themes, "m")

    rows = [record(1, 0), record(1, 0), record(1, 1, url=None), record(2, 0), record(1, 2, published="yesterday"), record(1, 3, label="Positive"),
            record(1, 4, intensity=10.5), record(1, 5, intensity=float("nan")), record(1, 6, theory="{}", themes=None), record(1, 7, theory="3"),
            record(1, 8, theory="null", themes="null"), record(1, 9, theory="[", themes='"a"'), record(1, 10, url=None, intensity=-1.0)]
    records = spark.createDataFrame(rows, DISCUSSIONS)
    good, bad = Q.split_records(records, spark.createDataFrame([(1,)], "snapshot_id long"), tmp_root)
    got = {(r.snapshot_id, r.pos): r.faults for r in bad.collect()}
    assert got == {(1, 1): ["no_url"], (2, 0): ["unknown_snapshot"], (1, 2): ["bad_published"], (1, 3): ["no_sentiment"], (1, 4): ["bad_intensity"],
                   (1, 7): ["bad_theory"], (1, 9): ["bad_theory", "bad_themes"], (1, 10): ["no_url", "bad_intensity"]}
    assert {(r.snapshot_id, r.pos) for r in good.collect()} == {(1, 0), (1, 5), (1, 6), (1, 8)}
    assert good.columns == records.columns and bad.drop("faults").columns == records.columns
    assert bad.select(F.col("analysis.theory")).where("theory = '['").count() == 1, "values are unchanged"
