"""Third job: the cleaned table to the model-ready feature table and its audit log.

transform (log, standard and min-max scaling) -> create (clipped length, ratios,
weekend, cyclical time, interaction) -> encode (rare levels, one-hot) -> select
(correlation and low-variance pruning, text columns dropped) -> reduce (three
principal components of the theme flags).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.operators import features as FE
from threadlens.operators.describe import numeric_columns, skewness_of
from threadlens.operators.scalars import collect_scalars
from threadlens.operators.tables import drop_columns, union_tagged
from threadlens.plans.clean import cleaned_table, weekend_flag, winsorize
from threadlens.plans.explore import THEME_FLAGS
from threadlens.plans.store import materialized
from threadlens.session import new_work_dir
from threadlens.sources.sinks import write_parquet

LOG_COLUMNS = ["num_theories"]
STD_COLUMNS = ["intensity_imputed", "summary_length", "engagement_score_v2", "log_num_theories"]
MM_COLUMNS = ["intensity_imputed", "engagement_score_v2"]
ONE_HOT_COLUMNS = ["sentiment_clean", "emotion_grouped", "_source_file"]
CREATED_COLUMNS = ["theory_density", "theme_diversity", "is_weekend", "hour_sin", "hour_cos", "dow_sin", "dow_cos",
                   "intensity_x_themes"]
TEXT_COLUMNS = ["title", "url", "summary", "published", "key_emotion_raw", "emotion_group", "emotion_group_v2",
                "sentiment_polarity"]
# Keep priority when pruning correlated pairs: the larger number is dropped first.
PRIORITY = {c: 1 for c in ["intensity_imputed", "engagement_score_v2", "num_canonical_themes",
                           "avg_plausibility_imputed", "max_plausibility_imputed", "log_num_theories"]}
PRIORITY.update({c: 2 for c in ["intensity_clean", "engagement_score", "num_themes", "avg_theory_plausibility",
                                "max_theory_plausibility", "num_theories"]})
PRIORITY["engagement_score_winsorized"] = 3
KEY = "discussion_id"


def with_logs(df: DataFrame, cols=LOG_COLUMNS) -> DataFrame:
    return df.select("*", *[FE.log1p_col(c).alias(f"log_{c}") for c in cols])


def with_created(df: DataFrame) -> DataFrame:
    df = winsorize(df, "summary_length", "summary_length_wins", 0.05, 0.95, digits=None)
    hour_sin, hour_cos = FE.cyclical("published_hour", 24)
    dow_sin, dow_cos = FE.cyclical("published_dayofweek", 7)
    return df.select(
        "*",
        (F.col("num_theories").cast("double") / F.greatest(F.col("summary_length"), F.lit(1)).cast("double"))
        .alias("theory_density"),
        (F.col("num_canonical_themes").cast("double") / F.lit(7.0)).alias("theme_diversity"),
        weekend_flag().alias("is_weekend"), hour_sin.alias("hour_sin"), hour_cos.alias("hour_cos"),
        dow_sin.alias("dow_sin"), dow_cos.alias("dow_cos"),
        (F.col("intensity_imputed") * F.col("num_canonical_themes")).alias("intensity_x_themes"))


def transformed_table(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned table plus the 17 transformed and created columns, checkpointed once."""
    def build():
        df = with_logs(cleaned_table(spark, root))
        df = FE.standard_scale(df, STD_COLUMNS)
        df = FE.minmax_scale(df, MM_COLUMNS)
        df = with_created(df)
        return FE.group_rare(df, "emotion_group_v2", "emotion_grouped", 5)
    return materialized(spark, root, "features-transformed", build)


def encoded_table(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    return FE.one_hot_wide(transformed_table(spark, root), ONE_HOT_COLUMNS)


def _numeric_candidates(df: DataFrame) -> list[str]:
    return numeric_columns(df, exclude=(KEY,))


def _boolean_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)]


def measured_effects(transformed: DataFrame) -> list[tuple]:
    """Audit rows of the scaling, creating and grouping steps, from one aggregate."""
    def stats(name: str, *functions) -> list:
        return [f(F.col(name).cast("double")).alias(f"{name}|{f.__name__}") for f in functions]

    clipped = F.col("summary_length") != F.col("summary_length_wins")
    rare = F.col("emotion_grouped") == "rare"
    m = collect_scalars(transformed.agg(
        *[e for c in STD_COLUMNS for e in stats(c, F.avg, F.stddev_pop)], *[e for c in MM_COLUMNS for e in stats(c, F.min, F.max)],
        *stats("summary_length_wins", F.min, F.max), *[e for c in CREATED_COLUMNS for e in stats(c, F.avg, F.count)],
        F.count_if(clipped).alias("clipped"), F.count_if(rare).alias("rare"),
        F.count_distinct(F.when(rare, F.col("emotion_group_v2"))).alias("rare_levels")))

    def shown(name: str, function) -> str:
        value = m.get(f"{name}|{function.__name__}")
        return "none" if value is None else f"{value:.4f}"

    return [*[("transform", "standard_scale", c, f"mean {shown(c, F.avg)}, deviation {shown(c, F.stddev_pop)}") for c in STD_COLUMNS],
            *[("transform", "minmax_scale", c, f"minimum {shown(c, F.min)}, maximum {shown(c, F.max)}") for c in MM_COLUMNS],
            ("create", "winsorize", "summary_length", f"{m['clipped']} values clipped to {shown('summary_length_wins', F.min)} - "
                                                      f"{shown('summary_length_wins', F.max)}"),
            *[("create", "derive", c, f"{m[f'{c}|count']} values, mean {shown(c, F.avg)}") for c in CREATED_COLUMNS],
            ("encode", "group_rare", "emotion_group_v2", f"{m['rare']} rows of {m['rare_levels']} levels became rare")]


def _pruned(encoded: DataFrame) -> tuple[list[tuple[str, str, float]], list[str]]:
    """Redundant columns with their partner and correlation, and columns of hardly any variance."""
    low = FE.low_variance(encoded, _numeric_candidates(encoded) + _boolean_columns(encoded))
    return FE.prune_correlated(encoded, _numeric_candidates(encoded), PRIORITY), [c for c, _, drop in low if drop]


def build_ml_ready(spark: SparkSession, root: str) -> tuple[DataFrame, list[tuple]]:
    """The model-ready table and its audit rows (category, action, target, effect)."""
    cleaned = cleaned_table(spark, root)
    log = []
    for c in LOG_COLUMNS:
        before = skewness_of(cleaned, c)
        after = skewness_of(with_logs(cleaned, [c]), f"log_{c}")
        log.append(("transform", "log1p", c, f"skew {before} -> {after}"))
    transformed = transformed_table(spark, root)
    log += measured_effects(transformed)
    encoded, hot = FE.one_hot_wide(transformed, ONE_HOT_COLUMNS)
    log.append(("encode", "one_hot", ", ".join(ONE_HOT_COLUMNS), f"{len(hot)} boolean columns"))
    dropped, low = _pruned(encoded)
    for d, k, r in dropped:
        log.append(("select", "drop_correlated", d, f"|r| = {r:.4f} with {k}"))
    for c in low:
        log.append(("select", "drop_low_variance", c, "share of one value beyond 99%"))
    to_drop = {d for d, _, _ in dropped} | set(low) | set(TEXT_COLUMNS)
    log.append(("select", "drop_text", ", ".join(TEXT_COLUMNS), "not model input"))
    means, vals, vecs = FE.pca_fit(cleaned, THEME_FLAGS)
    total = sum(vals)
    kept = sum(vals[:3]) / total if total > 0 else 0.0
    scores = FE.pca_scores(THEME_FLAGS, means, vecs, 3)
    log.append(("reduce", "pca", ", ".join(THEME_FLAGS), f"3 components keep {kept:.3f} of variance"))
    ready = drop_columns(encoded.select("*", *[s.alias(f"theme_pc{i}") for i, s in enumerate(scores, 1)]), to_drop)
    return ready, log


def ml_ready_table(spark: SparkSession, root: str) -> DataFrame:
    """Whole third job: writes the model-ready table and its audit log and returns the
    stored table."""
    ready, audit = selected_features(spark, root)
    out = new_work_dir(spark, "ml-ready")
    write_parquet(ready, f"{out}/table")
    write_parquet(audit, f"{out}/audit")
    return spark.read.schema(ready.schema).parquet(f"{out}/table")


def selected_features(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The model-ready table and its audit log, both built once per session."""
    built: list[DataFrame] = []

    def build() -> DataFrame:
        ready, log = build_ml_ready(spark, root)
        built.append(ready)
        return audit_frame(spark, log)

    audit = materialized(spark, root, "feature-audit", build)
    return materialized(spark, root, "ml-ready", lambda: built[0] if built else build_ml_ready(spark, root)[0]), audit


def column_fates(spark: SparkSession, root: str) -> list[tuple[str, str, str | None, int | None]]:
    """For each column before selection, in order: its name in the encoded table, its exact
    name (encoded levels as they are), why it is dropped, and the rows where an encoded
    level is true."""
    transformed = transformed_table(spark, root)
    encoded, hot = FE.one_hot_wide(transformed, ONE_HOT_COLUMNS)
    exact = dict(zip(hot, [f"{c}_{level}" for c, levels in FE.levels_of(transformed, ONE_HOT_COLUMNS).items() for level in levels]))
    true_rows = collect_scalars(encoded.agg(F.lit(0).alias("_"), *[F.count_if(c).alias(f"n{i}") for i, c in enumerate(hot)]))
    counts = {c: true_rows[f"n{i}"] for i, c in enumerate(hot)}
    redundant, low = _pruned(encoded)
    fates = dict.fromkeys(TEXT_COLUMNS, "text") | dict.fromkeys(low, "low_variance") | {d: "redundant" for d, _, _ in redundant}
    return ([(c, exact.get(c, c), fates.get(c), counts.get(c)) for c in encoded.columns]
            + [(f"theme_pc{i}", f"theme_pc{i}", None, None) for i in (1, 2, 3)])


def write_exact_names(ready: DataFrame, names: list[str], path: str) -> None:
    """Write the table under names that may differ only in case."""
    spark = ready.sparkSession
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        write_parquet(ready.toDF(*names), path)
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


def ml_ready_table_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each column that the model-ready table could have, with its place or why it is
    dropped; writes the table with exactly the kept columns."""
    fates = column_fates(spark, root)
    ready, _ = selected_features(spark, root)
    kept = [name for _, name, dropped, _ in fates if dropped is None]
    write_exact_names(ready.select(*[c for c, _, dropped, _ in fates if dropped is None]), kept, new_work_dir(spark, "ml-ready-exact"))
    places = {name: i for i, name in enumerate(kept, 1)}
    return spark.createDataFrame([(name, places.get(name), dropped, n) for _, name, dropped, n in fates],
                                 "column string, position int, dropped_for string, true_rows bigint")


def audit_frame(spark: SparkSession, log: list[tuple]) -> DataFrame:
    rows = [(i + 1, *entry) for i, entry in enumerate(log)]
    df = spark.createDataFrame(rows, "step int, category string, action string, target string, effect string")
    from pyspark.sql import Window
    return df.withColumn("steps_in_category", F.count(F.lit(1)).over(Window.partitionBy("category")).cast("long"))


def feature_audit(spark: SparkSession, root: str) -> DataFrame:
    return selected_features(spark, root)[1].orderBy("step")


# ---------------------------------------------------------------- single-step views

def log_transform(spark: SparkSession, root: str) -> DataFrame:
    df = cleaned_table(spark, root)
    parts = []
    for c in LOG_COLUMNS:
        logged = with_logs(df, [c])
        before, after = skewness_of(df, c), skewness_of(logged, f"log_{c}")
        parts.append((c, logged.select(KEY, F.col(f"log_{c}").alias("log_value"), F.lit(before).cast("double").alias("skew_before"),
                                       F.lit(after).cast("double").alias("skew_after"))))
    return union_tagged(parts, tag="column").select(KEY, "column", "log_value", "skew_before", "skew_after")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    df = FE.standard_scale(with_logs(cleaned_table(spark, root)), STD_COLUMNS)
    return df.select(KEY, *[f"{c}_std" for c in STD_COLUMNS])


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    df = FE.minmax_scale(cleaned_table(spark, root), MM_COLUMNS)
    return df.select(KEY, *[f"{c}_mm" for c in MM_COLUMNS])


def derived_features(spark: SparkSession, root: str) -> DataFrame:
    return with_created(cleaned_table(spark, root)).select(
        KEY, "summary_length_wins", "theory_density", "theme_diversity", "is_weekend", "hour_sin", "hour_cos",
        "dow_sin", "dow_cos", "intensity_x_themes")


def group_rare(spark: SparkSession, root: str) -> DataFrame:
    return FE.group_rare(cleaned_table(spark, root), "emotion_group_v2", "emotion_grouped", 5).select(
        KEY, "emotion_grouped")


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    df = FE.group_rare(cleaned_table(spark, root), "emotion_group_v2", "emotion_grouped", 5)
    return FE.one_hot_long(df, KEY, ONE_HOT_COLUMNS)


def prune_correlated(spark: SparkSession, root: str) -> DataFrame:
    encoded, _ = encoded_table(spark, root)
    rows = FE.prune_correlated(encoded, _numeric_candidates(encoded), PRIORITY)
    return spark.createDataFrame(rows, "dropped string, kept string, abs_r double")


def prune_low_variance(spark: SparkSession, root: str) -> DataFrame:
    encoded, _ = encoded_table(spark, root)
    rows = FE.low_variance(encoded, _numeric_candidates(encoded) + _boolean_columns(encoded))
    return spark.createDataFrame(rows, "column string, share double, dropped boolean")


def pca_variance(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    _, vals, _ = FE.pca_fit(cleaned_table(spark, root), THEME_FLAGS)
    total = sum(vals)
    rows, run = [], 0.0
    for i in range(min(k, len(vals))):
        ratio = vals[i] / total if total > 0 else 0.0
        run += ratio
        rows.append((i + 1, ratio, run))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    df = cleaned_table(spark, root)
    means, _, vecs = FE.pca_fit(df, THEME_FLAGS)
    return df.select(KEY, *FE.pca_scores(THEME_FLAGS, means, vecs, 3))
