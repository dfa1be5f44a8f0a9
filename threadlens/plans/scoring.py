"""Scoring discussions that the fitting has not seen: features with saved parameters, and a
cross-fitted classifier of positive discussions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.concurrent import run_all
from threadlens.operators.quantiles import exact_quantile_values
from threadlens.operators.scalars import collect_scalars
from threadlens.plans import features
from threadlens.plans.clean import cleaned_table
from threadlens.session import stored

PARAMETERS = "name string, statistic string, value double, level string"
CLIPPED, GROUPED, LEAST_ROWS = "summary_length", "emotion_group_v2", 5
FOLDS = 5
NUMBERS = ["num_theories", "num_themes", "summary_length", "title_length", "upvotes", "comment_count"]
LEVELS = ["whole_intensity", "emotion_group_v2"]


def fit_features(df: DataFrame) -> DataFrame:
    """name, statistic, value, level: what scaling, clipping and grouping learn from ``df``."""
    df = features.with_logs(df)
    functions = {"mean": F.avg, "deviation": F.stddev_pop, "minimum": F.min, "maximum": F.max}
    columns = dict.fromkeys(features.STD_COLUMNS + features.MM_COLUMNS)
    found = collect_scalars(df.agg(*[f(F.col(c).cast("double")).alias(f"{c}|{name}") for c in columns for name, f in functions.items()]))
    rows = [(*key.split("|"), value, None) for key, value in found.items()]
    rows += [(CLIPPED, name, value, None) for name, value in zip(("low", "high"), exact_quantile_values(df, CLIPPED, [0.05, 0.95]))]
    levels = df.where(F.col(GROUPED).isNotNull()).groupBy(GROUPED).count().where(F.col("count") >= LEAST_ROWS)
    return df.sparkSession.createDataFrame(rows, PARAMETERS).unionByName(
        levels.select(F.lit(GROUPED).alias("name"), F.lit("level").alias("statistic"), F.lit(None).cast("double").alias("value"),
                      F.col(GROUPED).cast("string").alias("level")))


def apply_features(df: DataFrame, parameters: DataFrame) -> DataFrame:
    """Features of ``df`` by saved ``parameters`` alone; no row depends on another."""
    rows = parameters.collect()
    known = {(r["name"], r["statistic"]): r["value"] for r in rows if r["statistic"] != "level"}
    levels = [r["level"] for r in rows if r["statistic"] == "level"]
    df = features.with_logs(df)

    def scaled(name: str, start: str, width: float | None) -> F.Column:
        if known[name, start] is None:
            return F.lit(None).cast("double")
        value = F.col(name).cast("double")
        return (value - known[name, start]) / width if width else F.when(value.isNotNull(), 0.0)

    def span(name: str) -> float:
        return (known[name, "maximum"] or 0.0) - (known[name, "minimum"] or 0.0)

    low, high = known[CLIPPED, "low"], known[CLIPPED, "high"]
    length = F.col(CLIPPED).cast("double")
    clipped = F.when(length.isNotNull(), F.least(F.greatest(length, F.lit(low)), F.lit(high))) if low is not None else F.lit(None).cast("double")
    group = F.col(GROUPED).cast("string")
    return df.select(features.KEY, *[scaled(c, "mean", known[c, "deviation"]).alias(f"{c}_std") for c in features.STD_COLUMNS],
                     *[scaled(c, "minimum", span(c)).alias(f"{c}_mm") for c in features.MM_COLUMNS], clipped.alias("summary_length_wins"),
                     F.when(group.isNull() | group.isin(levels), group).otherwise("rare").alias("emotion_grouped"))


def apply_fitted_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of the week1 discussions by parameters of day1 and day3, saved and read back."""
    df = cleaned_table(spark, root)
    saved = stored(fit_features(df.where(F.col("_source_file").isin("day1", "day3"))), "feature-parameters")
    return apply_features(df.where(F.col("_source_file") == "week1"), saved)


def positive_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Per discussion its chance of being positive, from a logistic regression fitted on the
    other folds: levels, imputation and scaling included. Nothing made from the sentiment
    itself is a feature."""
    cleaned = cleaned_table(spark, root)
    numbers = [c for c in NUMBERS if c in cleaned.columns]
    df = stored(cleaned.select(
        features.KEY, (F.col(features.KEY) % FOLDS).cast("int").alias("fold"), F.col("is_positive").cast("int").alias("is_positive"),
        F.coalesce(F.floor("intensity_clean").cast("string"), F.lit("none")).alias("whole_intensity"),
        F.coalesce(F.col("emotion_group_v2").cast("string"), F.lit("none")).alias("emotion_group_v2"),
        *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in numbers]), "classifier-input")
    sums = {r["fold"]: r for r in df.groupBy("fold").agg(
        F.count("*").alias("n"), F.sum("is_positive").alias("positive"), *[F.count(c).alias(f"n_{c}") for c in numbers]).collect()}

    def score(fold: int) -> DataFrame:
        n = sum(r["n"] for f, r in sums.items() if f != fold)
        positive = sum(r["positive"] or 0 for f, r in sums.items() if f != fold)
        own = df.where(F.col("fold") == fold)
        if positive in (0, n):
            return own.select(features.KEY, "fold", "is_positive", F.lit(positive / n if n else 0.5).alias("probability"))
        others = df.where(F.col("fold") != fold)
        used = [c for c in numbers if any(r[f"n_{c}"] for f, r in sums.items() if f != fold)]
        stages = [StringIndexer(inputCols=LEVELS, outputCols=[f"{c}_ix" for c in LEVELS], handleInvalid="keep"),
                  OneHotEncoder(inputCols=[f"{c}_ix" for c in LEVELS], outputCols=[f"{c}_hot" for c in LEVELS], dropLast=False),
                  Imputer(inputCols=used, outputCols=[f"{c}_full" for c in used]),
                  VectorAssembler(inputCols=[f"{c}_hot" for c in LEVELS] + [f"{c}_full" for c in used], outputCol="raw_features"),
                  StandardScaler(inputCol="raw_features", outputCol="features"),
                  LogisticRegression(labelCol="is_positive", regParam=1e-3, maxIter=50)]
        scored = Pipeline(stages=stages).fit(others).transform(own)
        return scored.select(features.KEY, "fold", "is_positive", vector_to_array("probability")[1].alias("probability"))

    parts = run_all([lambda fold=fold: score(fold) for fold in sorted(sums)])
    out = df.select(features.KEY, "fold", "is_positive", F.lit(0.5).alias("probability")).limit(0)
    for part in parts:
        out = out.unionByName(part)
    return out
