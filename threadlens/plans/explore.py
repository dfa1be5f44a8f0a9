"""Descriptive analyses of the cleaned table (and of the ingested records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.numeric import round_even
from threadlens.operators import describe as S
from threadlens.operators import profile as PR
from threadlens.operators.quantiles import approx_quantiles as _approx_quantiles
from threadlens.operators.sequence import attach_ranks, prefix_sum
from threadlens.operators.tables import select_columns
from threadlens.plans import prepare as P
from threadlens.plans.clean import cleaned_table

THEME_FLAGS = ["theme_character_development", "theme_nostalgia", "theme_plot_elements",
               "theme_relationships", "theme_theories", "theme_cinematography", "theme_music"]
SECTIONS = {
    "sentiment": ["intensity_imputed", "sentiment_encoded"],
    "theories": ["num_theories", "avg_plausibility_imputed"],
    "themes": ["num_themes", "num_canonical_themes", *THEME_FLAGS],
    "engagement": ["engagement_score_v2", "summary_length", "crawl_lag_hours"],
}
SECTION_COLUMNS = [c for cs in SECTIONS.values() for c in cs]
SPREAD_COLUMNS = ["intensity_imputed", "engagement_score_v2", "num_theories", "num_themes", "summary_length"]
BOX_COLUMNS = ["intensity_imputed", "engagement_score_v2", "summary_length", "num_themes"]
BIN_EDGES = {
    "engagement_score_v2": [0, 3, 4, 5, 6, 10],
    "intensity_imputed": [0, 5, 6, 7, 8, 11],
    "summary_length": [0, 20, 40, 60, 80, 500],
}


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return S.describe_numeric(cleaned_table(spark, root))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.summary_stats(cleaned_table(spark, root), SECTIONS)


def shape_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.shape_stats(cleaned_table(spark, root), SECTION_COLUMNS)


def dispersion_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.dispersion_summary(cleaned_table(spark, root), SPREAD_COLUMNS)


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.group_summary(cleaned_table(spark, root), "engagement_score_v2", "sentiment_clean")


def frequency_table(spark: SparkSession, root: str) -> DataFrame:
    return S.frequency_table(cleaned_table(spark, root), "sentiment_clean")


def flag_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return S.flag_prevalence(P.enriched_table(spark, root), "theme_")


def binned_frequency(spark: SparkSession, root: str) -> DataFrame:
    return S.binned_frequencies(cleaned_table(spark, root), BIN_EDGES)


def histogram_bins(spark: SparkSession, root: str) -> DataFrame:
    return S.histogram_bins(cleaned_table(spark, root), "intensity_imputed", list(range(0, 11)))


def histogram_equal_width(spark: SparkSession, root: str) -> DataFrame:
    return S.histogram_equal_width(cleaned_table(spark, root), "engagement_score_v2", 10)


def kde_curve(spark: SparkSession, root: str) -> DataFrame:
    return S.kde_curve(cleaned_table(spark, root), "intensity_imputed")


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return S.iqr_outliers(cleaned_table(spark, root), "engagement_score_v2", "discussion_id")


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.box_stats(cleaned_table(spark, root), BOX_COLUMNS)


def grouped_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.grouped_box_stats(cleaned_table(spark, root), "engagement_score_v2", "emotion_group_v2")


def crosstab(spark: SparkSession, root: str) -> DataFrame:
    return S.crosstab(cleaned_table(spark, root), "sentiment_clean", "emotion_group_v2")


def point_estimates(df: DataFrame) -> DataFrame:
    """Point estimates behind the declared hypotheses (no intervals), 4 decimals."""
    s = F.col("sentiment_clean")
    e = F.col("engagement_score_v2")
    i = F.col("intensity_imputed")
    r = F.try_divide(F.regr_sxy(e, i), F.sqrt(F.regr_sxx(e, i) * F.regr_syy(e, i)))
    wide = df.agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.avg(i).alias("mean_intensity"),
        F.stddev_samp(i).alias("std_intensity"),
        F.avg((s == "positive").cast("double")).alias("share_positive"),
        F.avg((s == "negative").cast("double")).alias("share_negative"),
        F.avg((s == "mixed").cast("double")).alias("share_mixed"),
        F.avg(e).alias("mean_engagement"),
        F.when(F.regr_count(e, i) >= 2, r).alias("r_intensity_engagement"),
        F.avg(F.when(s == "positive", e)).alias("mean_engagement_positive"),
        F.avg(F.when(s == "negative", e)).alias("mean_engagement_negative"),
        F.avg((F.col("num_theories") > 0).cast("double")).alias("share_with_theory"),
        F.avg("num_themes").alias("mean_themes"))
    names = ["n", "mean_intensity", "std_intensity", "share_positive", "share_negative", "share_mixed",
             "mean_engagement", "r_intensity_engagement", "mean_engagement_positive",
             "mean_engagement_negative", "share_with_theory", "mean_themes"]
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("estimate"), round_even(F.col(n).cast("double"), 4).alias("value")) for n in names])))


def point_estimates_view(spark: SparkSession, root: str) -> DataFrame:
    return point_estimates(cleaned_table(spark, root))


def cumulative_share(spark: SparkSession, root: str) -> DataFrame:
    freq = S.frequency_table(cleaned_table(spark, root), "emotion_group_v2")
    total = freq.agg(F.sum("count").alias("t")).first()["t"] or 0
    running = prefix_sum(freq, ["rank"], "count", out="running_count")
    return running.select("rank", "value", F.col("running_count").cast("long").alias("running_count"),
                          round_even(F.try_divide(F.col("running_count") * 100.0, F.lit(float(total))), 2)
                          .alias("running_percent"))


def mid_rank(spark: SparkSession, root: str) -> DataFrame:
    df = cleaned_table(spark, root).select("discussion_id", "engagement_score_v2")
    return attach_ranks(df, "engagement_score_v2", "rank").select("discussion_id", "rank")


def approx_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return _approx_quantiles(cleaned_table(spark, root), ["engagement_score_v2", "summary_length", "crawl_lag_hours"],
                             [0.05, 0.25, 0.5, 0.75, 0.95], 0.01)


def approx_distinct_urls(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimates of distinct urls and titles per label and overall (1% rsd).

    A rollup over the label computes the per-label rows and the overall row from one
    scan; the rollup's own total row (not a null label) becomes ALL."""
    df = P.ingest(spark, root)
    out = df.rollup("label").agg(F.grouping("label").alias("_tl_total"),
                                 F.count(F.lit(1)).cast("long").alias("rows"),
                                 F.approx_count_distinct("url", 0.01).cast("long").alias("approx_urls"),
                                 F.approx_count_distinct("title", 0.01).cast("long").alias("approx_titles"))
    label = F.when(F.col("_tl_total") == 1, F.lit("ALL")).otherwise(F.col("label"))
    return out.select(label.alias("label"), "rows", "approx_urls", "approx_titles")


def sentiment_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    df = cleaned_table(spark, root)
    s = F.col("sentiment_clean")
    out = df.groupBy(F.col("_source_file").alias("label")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg((s == "positive").cast("double")).alias("share_positive"),
        F.avg((s == "negative").cast("double")).alias("share_negative"),
        F.avg((s == "mixed").cast("double")).alias("share_mixed"),
        F.avg("intensity_imputed").alias("mean_intensity"),
        F.avg("engagement_score_v2").alias("mean_engagement"),
        F.avg("num_theories").alias("mean_theories"))
    return out.select("label", "n", *[round_even(c, 4).alias(c) for c in
                                      ["share_positive", "share_negative", "share_mixed", "mean_intensity",
                                       "mean_engagement", "mean_theories"]])


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.null_profile(P.dedup_discussions(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.column_profile(P.dedup_discussions(spark, root))


SELECTED_COLUMNS = P.ENRICHED_COLUMNS


def select_columns_view(spark: SparkSession, root: str) -> DataFrame:
    """The enriched table's 31 columns, in order, taken from the cleaned table."""
    return select_columns(cleaned_table(spark, root), SELECTED_COLUMNS)


def kept_with_board(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """Kept discussions with their forum board, crawl label, cleaned sentiment and
    recomputed engagement. The board comes from the raw records, joined on
    (snapshot_id, pos), which identifies a delivered record."""
    from threadlens.sources.tables import read_table
    if raw is None:
        raw = read_table(spark, root, "discussions")
    boards = raw.select("snapshot_id", "pos", "board").dropDuplicates(["snapshot_id", "pos"])
    return (P.deduped_table(spark, root).select("discussion_id", "snapshot_id", "pos")
            .join(boards, ["snapshot_id", "pos"], "left")
            .join(cleaned_table(spark, root).select("discussion_id", F.col("_source_file").alias("label"),
                                                    "sentiment_clean", "engagement_score_v2"),
                  "discussion_id", "inner"))


def board_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per forum board: delivered records, the share of them that repeat an earlier
    record's url, kept threads (boards of kept records), their sentiment shares and
    mean recomputed engagement, 4 decimals. Boards come from the raw records, joined
    to the kept ones on (snapshot_id, pos), which identifies a delivered record."""
    from threadlens.sources.tables import read_table
    raw = read_table(spark, root, "discussions").select("snapshot_id", "pos", "url", "board")
    delivered = (raw.groupBy("board", "url").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("board").agg(F.sum("n").cast("long").alias("records"),
                                       F.sum(F.col("n") - 1).cast("long").alias("repeats")))
    kept = kept_with_board(spark, root, raw)
    s = F.col("sentiment_clean")
    per = kept.groupBy(F.col("board").alias("_tl_board")).agg(
        F.count(F.lit(1)).cast("long").alias("kept"),
        F.avg((s == "positive").cast("double")).alias("share_positive"),
        F.avg((s == "negative").cast("double")).alias("share_negative"),
        F.avg((s == "mixed").cast("double")).alias("share_mixed"),
        F.avg("engagement_score_v2").alias("mean_engagement"))
    joined = delivered.join(per, delivered["board"].eqNullSafe(per["_tl_board"]), "left")
    return joined.select(
        "board", "records", round_even(F.try_divide(F.col("repeats") * 1.0, F.col("records")), 4).alias("repeat_share"),
        F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
        *[round_even(c, 4).alias(c) for c in ["share_positive", "share_negative", "share_mixed", "mean_engagement"]])


def sentiment_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per forum board, how the sentiment and engagement of kept discussions move from
    one crawl label to the next one the board has, in crawl order (day1, day3, week1).
    The change in positive share carries a pooled two-proportion z test, two-sided.

    Rows collapse to one aggregate per (board, label) first; the pairing of
    consecutive labels is a window over those few rows per board."""
    from pyspark.sql import Window

    from threadlens.functions.distributions import normal_two_sided
    from threadlens.plans.rules import LABEL_DAYS
    kept = kept_with_board(spark, root)
    day = F.try_element_at(F.create_map(*[F.lit(v) for kv in LABEL_DAYS.items() for v in kv]), F.col("label"))
    s = F.col("sentiment_clean")
    per = (kept.where(day.isNotNull())
           .groupBy("board", "label", day.alias("day"))
           .agg(F.count(F.lit(1)).cast("long").alias("n"),
                F.sum((s == "positive").cast("long")).alias("positive"),
                F.sum((s == "negative").cast("long")).alias("negative"),
                F.avg("engagement_score_v2").alias("engagement")))
    w = Window.partitionBy("board").orderBy("day")
    prev = {c: F.lag(c).over(w) for c in ["label", "n", "positive", "negative", "engagement"]}
    paired = per.select("board", prev["label"].alias("from_label"), F.col("label").alias("to_label"),
                        prev["n"].alias("n_from"), F.col("n").alias("n_to"),
                        prev["positive"].alias("pos_from"), F.col("positive").alias("pos_to"),
                        prev["negative"].alias("neg_from"), F.col("negative").alias("neg_to"),
                        prev["engagement"].alias("eng_from"), F.col("engagement").alias("eng_to"))
    paired = paired.where(F.col("from_label").isNotNull())
    n1, n2 = F.col("n_from").cast("double"), F.col("n_to").cast("double")
    p1, p2 = F.col("pos_from") / n1, F.col("pos_to") / n2
    pooled = (F.col("pos_from") + F.col("pos_to")) / (n1 + n2)
    se = F.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    z = F.when(se > 0, (p2 - p1) / se)
    return paired.select(
        "board", "from_label", "to_label", "n_from", "n_to",
        round_even(p1, 4).alias("share_positive_from"), round_even(p2, 4).alias("share_positive_to"),
        round_even(p2 - p1, 4).alias("delta_positive"),
        round_even(F.col("neg_to") / n2 - F.col("neg_from") / n1, 4).alias("delta_negative"),
        round_even(F.col("eng_to") - F.col("eng_from"), 4).alias("delta_engagement"),
        round_even(z, 4).alias("z"), normal_two_sided(z).alias("p"))
