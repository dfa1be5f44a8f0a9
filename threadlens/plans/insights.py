"""Findings about the kept discussions: which themes come up together, which words set
praise apart from complaint, interval estimates, an effect adjusted for confounders, and
segments of similar discussions."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions import json_fields as J
from threadlens.functions import text as X
from threadlens.functions.distributions import t_two_sided
from threadlens.functions.numeric import round_even
from threadlens.operators import inference as I
from threadlens.operators.sizing import broadcast_measured, collect_bounded
from threadlens.operators.tables import complete_cases, drop_columns, filter_levels
from threadlens.plans import prepare as P
from threadlens.plans.clean import cleaned_table
from threadlens.session import new_work_dir, stored
from threadlens.sources.sinks import write_parquet
from threadlens.sources.tables import read_table

#: Two-sided 95% point of the normal distribution.
Z95 = 1.959963984540054
SEGMENTS = 8
SEGMENT_FEATURES = ("intensity", "theories", "themes", "length")


# ---------------------------------------------------------------- themes and words

def theme_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of themes that a discussion raises together: how often, how often each comes
    up, the lift over chance, and the share of positive discussions among the pair's."""
    texts = F.transform(J.json_array("themes"), lambda e: F.when(
        F.schema_of_variant(e) == "STRING", X.strip_ws(F.lower(F.try_variant_get(e, "$", "string")))))
    named = F.array_sort(F.array_distinct(F.filter(texts, lambda t: F.length(t) > 0)))
    raised = stored(P.with_sentiment(P.deduped_table(spark, root)).select(
        named.alias("themes"), (F.col("sentiment_clean") == "positive").cast("double").alias("positive")).where("size(themes) > 0"), "raised-themes")
    total = raised.count()
    each = stored(raised.select(F.explode("themes").alias("theme")).groupBy("theme").count(), "theme-counts")
    pairs = (raised.select(F.posexplode("themes").alias("i", "theme_a"), "themes", "positive")
             .select("theme_a", F.explode(F.slice("themes", F.col("i") + 2, F.size("themes"))).alias("theme_b"), "positive")
             .groupBy("theme_a", "theme_b").agg(F.count("*").alias("discussions"), F.avg("positive").alias("positive_share")))
    for side in "ab":
        pairs = pairs.join(broadcast_measured(each.select(F.col("theme").alias(f"theme_{side}"), F.col("count").alias(f"discussions_{side}"))),
                           f"theme_{side}")
    lift = F.col("discussions").cast("double") * total / (F.col("discussions_a").cast("double") * F.col("discussions_b"))
    return pairs.select("theme_a", "theme_b", "discussions", "discussions_a", "discussions_b", lift.alias("lift"), "positive_share")


def distinctive_words(spark: SparkSession, root: str) -> DataFrame:
    """Per word of title or summary, how many positive and negative discussions have it, and
    the log odds ratio with its z value; half a discussion is added to every count."""
    def words(text: str) -> F.Column:
        return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.array().cast("array<string>"))

    rows = (filter_levels(P.with_sentiment(P.deduped_table(spark, root)), "sentiment_clean", ["positive", "negative"])
            .select((F.col("sentiment_clean") == "positive").alias("positive"), "title", "summary"))
    sizes = I.measure(rows, {"p": F.count_if("positive"), "n": F.count_if(~F.col("positive"))})
    counts = (rows.select("positive", F.explode(F.array_union(words("title"), words("summary"))).alias("word"))
              .groupBy("word").agg(F.count_if("positive").alias("positive"), F.count_if(~F.col("positive")).alias("negative")))
    a, c = F.col("positive") + 0.5, F.col("negative") + 0.5
    b, d = sizes["p"] - F.col("positive") + 0.5, sizes["n"] - F.col("negative") + 0.5
    odds = F.ln(a / b) - F.ln(c / d)
    return counts.select("word", "positive", "negative", round_even(odds, 6).alias("log_odds"),
                         round_even(odds / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d), 6).alias("z"))


# ---------------------------------------------------------------- intervals

def _t95(spark: SparkSession, df: float) -> float:
    """Two-sided 95% point of Student's t."""
    return spark._jvm.org.apache.commons.math3.distribution.TDistribution(float(df)).inverseCumulativeProbability(0.975)


def _mean_interval(spark: SparkSession, n: int, mean: float | None, variance: float | None) -> tuple:
    if n < 2:
        return n, mean, None, None
    half = _t95(spark, n - 1) * math.sqrt(variance / n) if variance else 0.0
    return n, mean, mean - half, mean + half


def _share_interval(n: int, share: float | None) -> tuple:
    """Wilson's score interval."""
    if not n:
        return n, None, None, None
    scale = 1 + Z95**2 / n
    middle, half = (share + Z95**2 / (2 * n)) / scale, Z95 / scale * math.sqrt(share * (1 - share) / n + (Z95 / (2 * n)) ** 2)
    return n, share, middle - half, middle + half


def _difference_interval(spark: SparkSession, s: dict) -> tuple:
    """Welch's interval from the values of ``two_group_aggs``."""
    na, nb = s["n_a"], s["n_b"]
    if not na or not nb:
        return na + nb, None, None, None
    value = s["mean_a"] - s["mean_b"]
    if na < 2 or nb < 2:
        return na + nb, value, None, None
    qa, qb = s["var_a"] / na, s["var_b"] / nb
    half = _t95(spark, (qa + qb) ** 2 / (qa**2 / (na - 1) + qb**2 / (nb - 1))) * math.sqrt(qa + qb) if qa + qb else 0.0
    return na + nb, value, value - half, value + half


def _correlation_interval(n: int, sxx: float | None, syy: float | None, sxy: float | None) -> tuple:
    """Fisher's z interval."""
    if not sxx or not syy:
        return n, None, None, None
    r = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
    if n <= 3 or abs(r) > 1 - 1e-14:
        return n, r, None, None
    z, half = math.atanh(r), Z95 / math.sqrt(n - 3)
    return n, r, math.tanh(z - half), math.tanh(z + half)


def interval_estimates_of(df: DataFrame) -> DataFrame:
    """estimate, n, value, low, high: 95% intervals, all from one aggregate of ``df``."""
    spark = df.sparkSession
    x, y, flag = (F.col(c).cast("double") for c in ("intensity_imputed", "engagement_score_v2", "is_positive"))
    groups = {other: I.two_group_aggs("engagement_score_v2", "sentiment_clean", "positive", other) for other in ("negative", "mixed")}
    s = I.measure(df, {"n": F.count(x), "mean": F.avg(x), "var": F.var_samp(x), "flags": F.count(flag), "share": F.avg(flag),
                       "pairs": F.regr_count(y, x), "sxx": F.regr_sxx(y, x), "syy": F.regr_syy(y, x), "sxy": F.regr_sxy(y, x),
                       **{f"{other}:{k}": c for other, aggs in groups.items() for k, c in aggs.items()}})
    rows = [("mean_intensity", *_mean_interval(spark, s["n"], s["mean"], s["var"])), ("share_positive", *_share_interval(s["flags"], s["share"])),
            *[(f"positive_minus_{other}", *_difference_interval(spark, {k: s[f"{other}:{k}"] for k in aggs})) for other, aggs in groups.items()],
            ("r_intensity_engagement", *_correlation_interval(s["pairs"], s["sxx"], s["syy"], s["sxy"]))]
    return spark.createDataFrame(rows, "estimate string, n bigint, value double, low double, high double")


def interval_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Mean intensity, share of positive discussions, differences in engagement and a
    correlation, each with its 95% interval."""
    return interval_estimates_of(cleaned_table(spark, root))


# ---------------------------------------------------------------- adjusted effect

def _least_squares(products: np.ndarray, terms: int) -> tuple[list[float | None], np.ndarray, int, float]:
    """Coefficients of the first ``terms`` columns from centred cross products whose last
    row and column are the outcome's, None where they aren't determined; their variances
    before scaling; the rank; and the residual sum of squares."""
    a, v = products[:-1, :-1], products[:-1, -1]
    scale = np.sqrt(np.where(np.diag(a) > 1e-9, np.diag(a), 1))
    values, vectors = np.linalg.eigh(a / np.outer(scale, scale))
    kept = values > 1e-9
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T
    fitted = inverse @ (v / scale)
    loose = 1 - (vectors[:, kept] ** 2).sum(1)
    coefficients = [float(fitted[i] / scale[i]) if loose[i] < 1e-6 else None for i in range(terms)]
    rest = products[-1, -1] - fitted @ (v / scale)
    return coefficients, np.diag(inverse)[:terms] / scale[:terms] ** 2, int(kept.sum()), max(0.0, float(rest))


def _cross_products(rows: DataFrame, wide: int) -> np.ndarray:
    """The sum of x x' / size over all rows (x: ``wide`` numbers)."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((wide, wide))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_numpy())
                total += (x / batch["size"].to_numpy()[:, None]).T @ x
        yield pd.DataFrame({"cell": np.arange(wide * wide), "value": total.ravel()})

    cells = rows.select("x", "size").mapInPandas(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toPandas().sort_values("cell")["value"].to_numpy().reshape(wide, wide)


def adjusted_effect(df: DataFrame, outcome: str, terms: list[str], large: str, small: list[str]) -> DataFrame:
    """Least-squares effects of the ``terms`` (numbers without nulls) on ``outcome``: term, n,
    crude, adjusted for an effect of each level of ``large`` and of the ``small`` columns,
    std_error and p.

    The levels of ``large`` may be very many: they are eliminated by centring within each,
    so only products of the other columns reach the driver. Those of ``small`` are few."""
    spark = df.sparkSession
    numbers = [*terms, outcome]
    means = I.measure(df, {"n": F.count("*"), **{c: F.avg(c) for c in numbers}})
    n = means["n"]
    if not n:
        return spark.createDataFrame([(t, 0, None, None, None, None) for t in terms],
                                     "term string, n bigint, crude double, adjusted double, std_error double, p double")
    levels = [(c, r[0]) for c in small for r in collect_bounded(df.select(c).distinct().orderBy(c), 2000, f"levels of {c}")]
    columns = [*[F.col(t) - means[t] for t in terms], *[(F.col(c) == v).cast("double") for c, v in levels], F.col(outcome) - means[outcome]]
    wide = len(columns)
    groups = stored(df.groupBy(large).agg(F.count("*").cast("double").alias("size"), F.array(*map(F.sum, columns)).alias("x")), "level-sums")
    total = _cross_products(df.select(F.array(*columns).alias("x"), F.lit(1.0).alias("size")), wide)
    within = _cross_products(groups, wide)
    plain = [*range(len(terms)), wide - 1]
    crude = _least_squares(total[np.ix_(plain, plain)], len(terms))[0]
    adjusted, variances, rank, rest = _least_squares(total - within, len(terms))
    freedom = n - rank - groups.count()
    errors = [math.sqrt(rest / freedom * v) if freedom > 0 and a is not None else None for a, v in zip(adjusted, variances)]
    rows = spark.createDataFrame(list(zip(terms, [n] * len(terms), crude, adjusted, errors)),
                                 "term string, n bigint, crude double, adjusted double, std_error double")
    return rows.withColumn("p", t_two_sided(F.try_divide("adjusted", "std_error"), F.lit(float(max(freedom, 1)))))


def adjusted_sentiment_effect(spark: SparkSession, root: str) -> DataFrame:
    """Whether sentiment and intensity go with more comments, before and after accounting
    for board, posting hour and annotator version."""
    records = read_table(spark, root, "discussions").groupBy("snapshot_id", "pos").agg(
        F.first(F.struct("board", "comment_count", F.col("analysis.model").alias("model"))).alias("record"))
    kept = P.deduped_table(spark, root).select("discussion_id", "snapshot_id", "pos").join(records, ["snapshot_id", "pos"])
    rows = cleaned_table(spark, root).select("discussion_id", "published_hour", "sentiment_encoded", "sentiment_clean",
                                             F.col("intensity_imputed").cast("double").alias("intensity")).join(
        kept.select("discussion_id", "record.*"), "discussion_id")
    usable = (complete_cases(rows, ["model", "published_hour", "sentiment_encoded"])
              .where("comment_count >= 0 AND abs(intensity) < double('infinity')"))
    signs = [(F.col("sentiment_clean") == s).cast("double").alias(s) for s in ("positive", "negative")]
    table = stored(usable.select("board", "model", F.col("published_hour").cast("int").alias("published_hour"), *signs, "intensity",
                                 F.log1p(F.col("comment_count").cast("double")).alias("comments")), "effect-rows")
    return adjusted_effect(table, "comments", ["positive", "negative", "intensity"], "board", ["model", "published_hour"])


# ---------------------------------------------------------------- segments

def segments_of(df: DataFrame, profile_path: str, segments: int = SEGMENTS, seed: int = 1) -> DataFrame:
    """discussion_id, segment (1 for the largest) and distance to the segment's mean, by
    k-means over four scaled features; writes a profile of each segment to ``profile_path``."""
    raw = dict(zip(SEGMENT_FEATURES, (F.col("intensity_imputed").cast("double"), F.log1p(F.col("num_theories").cast("double")),
                                      F.col("num_canonical_themes").cast("double"), F.log1p(F.col("summary_length").cast("double")))))
    finite = stored(df.select("discussion_id", "sentiment_clean", *[
        F.when(F.abs(c) < float("inf"), c).alias(name) for name, c in raw.items()]), "segment-values")
    s = I.measure(finite, {f"{k}{name}": f(name) for name in SEGMENT_FEATURES for k, f in (("m", F.avg), ("s", F.stddev_pop))})
    scaled = [F.coalesce((F.col(name) - s[f"m{name}"]) / s[f"s{name}"], F.lit(0.0)) if s[f"s{name}"] else F.lit(0.0) for name in SEGMENT_FEATURES]
    rows = stored(finite.select("*", F.array(*scaled).alias("x")), "segment-features")
    if rows.isEmpty():
        return df.sparkSession.createDataFrame([], "discussion_id bigint, segment int, distance double")
    vectors = rows.withColumn("features", array_to_vector("x"))
    model = KMeans(k=segments, seed=seed, maxIter=60, tol=1e-5).fit(vectors) if rows.select("x").distinct().limit(2).count() > 1 else None
    found = stored((model.transform(vectors).drop("features") if model else rows.withColumn("prediction", F.lit(0))), "segmented")
    means = found.groupBy("prediction").agg(
        F.count("*").alias("size"), F.array(*[F.avg(F.col("x")[i]) for i in range(len(SEGMENT_FEATURES))]).alias("centre"),
        *[F.avg(name).alias(f"mean_{name}") for name in SEGMENT_FEATURES],
        *[F.avg((F.col("sentiment_clean") == label).cast("double")).alias(f"share_{label}") for label in ("positive", "mixed", "negative")])
    ordered = sorted(means.collect(), key=lambda r: (-r["size"], r["prediction"]))
    named = stored(means.join(F.broadcast(df.sparkSession.createDataFrame(
        [(r["prediction"], i) for i, r in enumerate(ordered, 1)], "prediction int, segment int")), "prediction"), "segment-means")
    write_parquet(drop_columns(named, ["prediction", "centre"]), profile_path)
    away = F.aggregate(F.zip_with("x", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda t, d: t + d)
    return found.join(F.broadcast(named.select("prediction", "segment", "centre")), "prediction").select(
        "discussion_id", "segment", F.sqrt(away).alias("distance"))


def discussion_segments(spark: SparkSession, root: str) -> DataFrame:
    """Eight segments of the cleaned discussions by intensity, theories, themes and length."""
    return segments_of(cleaned_table(spark, root), new_work_dir(spark, "segment-profile"))
