"""Second job: the enriched table to the 43-column cleaned table.

Intensity is imputed from the sentiment and first-pass emotion group (before the
emotion remap), residual ``other`` emotions are remapped by exact term, missing
plausibility is filled by rule, engagement is recomputed from the imputed
intensity and clipped to its 5th-95th percentiles, and polarity indicators are
added. The stored table uses the narrowest types that hold its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.numeric import clip, round_even
from threadlens.functions.text import strip_ws
from threadlens.operators.profile import apply_storage_types, narrow_type_plan
from threadlens.operators.quantiles import exact_quantile, exact_quantile_values
from threadlens.operators.scalars import collect_scalars
from threadlens.plans import prepare as P
from threadlens.plans import rules as R
from threadlens.plans.store import materialized
from threadlens.session import new_work_dir
from threadlens.sources.sinks import archive_parquet, write_parquet

ADDED_COLUMNS = ["intensity_imputed", "intensity_was_imputed", "emotion_group_v2", "emotion_encoded_v2",
                 "avg_plausibility_imputed", "max_plausibility_imputed", "plausibility_was_imputed",
                 "engagement_score_v2", "engagement_score_winsorized", "sentiment_polarity",
                 "is_positive", "is_negative"]
CLEANED_COLUMNS = P.ENRICHED_COLUMNS + ADDED_COLUMNS
POLARITY = {1: "positive", 0: "mixed", -1: "negative"}
PLAUSIBILITY_FILL = 7.0


def impute_intensity(df: DataFrame, rules: R.RuleSet) -> DataFrame:
    rule = R.lookup_intensity(rules, "sentiment_clean", "emotion_group")
    return (df.withColumn("intensity_imputed", F.coalesce(F.col("intensity_clean"), rule))
              .withColumn("intensity_was_imputed", F.col("intensity_clean").isNull().cast("int")))


def remap_emotion(df: DataFrame, rules: R.RuleSet) -> DataFrame:
    """Only ``other`` rows are reclassified, by exact term match."""
    term = strip_ws(F.lower(F.col("key_emotion_raw")))
    group_expr, code_expr = None, None
    for t, (group, code) in rules.exact_terms.items():
        cond = term == F.lit(t)
        if group_expr is None:
            group_expr, code_expr = F.when(cond, F.lit(group)), F.when(cond, F.lit(code))
        else:
            group_expr, code_expr = group_expr.when(cond, F.lit(group)), code_expr.when(cond, F.lit(code))
    is_other = F.col("emotion_group") == F.lit(R.OTHER_GROUP)
    if group_expr is None:
        v2 = F.col("emotion_group")
    else:
        v2 = F.when(is_other, F.coalesce(group_expr, F.lit(R.OTHER_GROUP))).otherwise(F.col("emotion_group"))
    codes = dict(rules.group_codes)
    codes[R.OTHER_GROUP] = R.OTHER_CODE
    df = df.withColumn("emotion_group_v2", v2)
    code = None
    for g, c in codes.items():
        cond = F.col("emotion_group_v2") == F.lit(g)
        code = F.when(cond, F.lit(c)) if code is None else code.when(cond, F.lit(c))
    return df.withColumn("emotion_encoded_v2", code.cast("int"))


def impute_plausibility(df: DataFrame, fill_value: float = PLAUSIBILITY_FILL) -> DataFrame:
    def rule(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.when(F.col("num_theories") == 0, F.lit(0.0)).otherwise(F.lit(float(fill_value))))
    return (df.withColumn("avg_plausibility_imputed", rule("avg_theory_plausibility"))
              .withColumn("max_plausibility_imputed", rule("max_theory_plausibility"))
              .withColumn("plausibility_was_imputed",
                          (F.col("avg_theory_plausibility").isNull() & (F.col("num_theories") > 0)).cast("int")))


def engagement_v2(df: DataFrame) -> DataFrame:
    return df.withColumn("engagement_score_v2",
                         P.engagement(F.col("intensity_imputed"), F.col("num_theories"), F.col("num_themes")))


def winsorize(df: DataFrame, col: str, out: str, lo: float = 0.05, hi: float = 0.95,
              digits: int | None = 2, keep_bounds: bool = False) -> DataFrame:
    """Clip ``col`` to its interpolated lo and hi quantiles (one aggregate, attached as
    literals); nulls stay null."""
    q = exact_quantile_values(df, col, [lo, hi])
    p_lo, p_hi = F.lit(q[0]).cast("double"), F.lit(q[1]).cast("double")
    clipped = clip(F.col(col).cast("double"), p_lo, p_hi)
    if digits is not None:
        clipped = round_even(clipped, digits)
    df = df.withColumn(out, clipped)
    if keep_bounds:
        df = df.withColumn("p05", p_lo).withColumn("p95", p_hi)
    return df


def sentiment_indicators(df: DataFrame) -> DataFrame:
    polarity = None
    for k, v in POLARITY.items():
        cond = F.col("sentiment_encoded") == F.lit(k)
        polarity = F.when(cond, F.lit(v)) if polarity is None else polarity.when(cond, F.lit(v))
    return (df.withColumn("sentiment_polarity", polarity)
              .withColumn("is_positive", F.coalesce((F.col("sentiment_clean") == "positive").cast("int"), F.lit(0)))
              .withColumn("is_negative", F.coalesce((F.col("sentiment_clean") == "negative").cast("int"), F.lit(0))))


def weekend_flag(c: str = "published_dayofweek") -> F.Column:
    return F.coalesce((F.col(c) >= 5).cast("int"), F.lit(0))


def clean(enriched: DataFrame, rules: R.RuleSet) -> DataFrame:
    df = impute_intensity(enriched, rules)
    df = remap_emotion(df, rules)
    df = impute_plausibility(df)
    df = engagement_v2(df)
    df = winsorize(df, "engagement_score_v2", "engagement_score_winsorized")
    df = sentiment_indicators(df)
    return df.select(*CLEANED_COLUMNS)


def cleaned_table(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table at full precision, checkpointed once per session; the input of
    every analysis."""
    return materialized(spark, root, "cleaned",
                        lambda: clean(P.enriched_table(spark, root), R.load_rules(spark, root)))


def cleaning_audit(df: DataFrame) -> DataFrame:
    """One row: nulls left after imputation, other-group size before and after the
    remap, the clip bounds, IQR outliers of the recomputed score, imputed rows."""
    q = exact_quantile("engagement_score_v2", [0.05, 0.95, 0.25, 0.75])
    stats = df.agg(
        F.count_if(F.col("intensity_imputed").isNull()).cast("long").alias("intensity_nulls_left"),
        F.count_if(F.col("avg_plausibility_imputed").isNull()).cast("long").alias("avg_plausibility_nulls_left"),
        F.count_if(F.col("emotion_group") == R.OTHER_GROUP).cast("long").alias("other_before"),
        F.count_if(F.col("emotion_group_v2") == R.OTHER_GROUP).cast("long").alias("other_after"),
        q.alias("_tl_q"),
        F.sum("intensity_was_imputed").cast("long").alias("intensity_imputed_rows"))
    values = collect_scalars(stats)
    qs = values.pop("_tl_q") or [None] * 4
    p05, p95, q1, q3 = qs
    if q1 is not None:
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        outliers = df.where((F.col("engagement_score_v2") < lo) | (F.col("engagement_score_v2") > hi)).count()
    else:
        outliers = 0
    row = (values["intensity_nulls_left"], values["avg_plausibility_nulls_left"], values["other_before"],
           values["other_after"], p05, p95, int(outliers), values["intensity_imputed_rows"] or 0)
    schema = ("intensity_nulls_left bigint, avg_plausibility_nulls_left bigint, other_before bigint, "
              "other_after bigint, p05 double, p95 double, engagement_outliers bigint, intensity_imputed_rows bigint")
    return df.sparkSession.createDataFrame([row], schema)


# ---------------------------------------------------------------- per-step views

def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return P.enriched_table(spark, root)


def impute_intensity_view(spark: SparkSession, root: str) -> DataFrame:
    return impute_intensity(_enriched(spark, root), R.load_rules(spark, root)).select(
        "discussion_id", "intensity_imputed", "intensity_was_imputed")


def remap_emotion_view(spark: SparkSession, root: str) -> DataFrame:
    return remap_emotion(_enriched(spark, root), R.load_rules(spark, root)).select(
        "discussion_id", "emotion_group_v2", "emotion_encoded_v2")


def impute_plausibility_view(spark: SparkSession, root: str) -> DataFrame:
    return impute_plausibility(_enriched(spark, root)).select(
        "discussion_id", "avg_plausibility_imputed", "max_plausibility_imputed", "plausibility_was_imputed")


def winsorize_engagement_view(spark: SparkSession, root: str) -> DataFrame:
    df = engagement_v2(impute_intensity(_enriched(spark, root), R.load_rules(spark, root)))
    df = winsorize(df, "engagement_score_v2", "engagement_score_winsorized", keep_bounds=True)
    return df.select("discussion_id", "engagement_score_v2", "engagement_score_winsorized", "p05", "p95")


def sentiment_indicators_view(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_indicators(_enriched(spark, root)).withColumn("is_weekend", weekend_flag()).select(
        "discussion_id", "sentiment_polarity", "is_positive", "is_negative", "is_weekend")


def narrow_types_view(spark: SparkSession, root: str) -> DataFrame:
    return narrow_type_plan(cleaned_table(spark, root))


def cleaning_audit_view(spark: SparkSession, root: str) -> DataFrame:
    return cleaning_audit(cleaned_table(spark, root))


def clean_discussions(spark: SparkSession, root: str) -> DataFrame:
    """Whole second job: reads the stored enriched table with its declared schema,
    writes the cleaning audit, stores the cleaned table with narrowed types and
    returns it read back with the declared (wide) types."""
    out_dir = new_work_dir(spark, "clean")
    enriched_path = P.run_enrich(spark, root, f"{out_dir}/first_job")
    stored_enriched = spark.read.schema(P.ENRICHED_SCHEMA).parquet(enriched_path)
    cleaned = clean(stored_enriched, R.load_rules(spark, root))
    cleaned = archive_parquet(cleaned, f"{out_dir}/full")
    write_parquet(cleaning_audit(cleaned), f"{out_dir}/audit")
    plan = narrow_type_plan(cleaned, exclude=("discussion_id",))
    write_parquet(plan, f"{out_dir}/storage_types")
    narrow = apply_storage_types(cleaned, plan)
    write_parquet(narrow, f"{out_dir}/cleaned")
    back = spark.read.parquet(f"{out_dir}/cleaned")
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in cleaned.schema.fields])
