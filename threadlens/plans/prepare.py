"""First job: crawl snapshots to the deduplicated, enriched discussion table.

ingest -> archive -> duplicate report -> keep-first per url -> gap-free ids ->
derived columns (sentiment, intensity, emotion group, theories, themes, engagement,
calendar) -> null profile -> enriched table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions import json_fields as J
from threadlens.functions import text as X
from threadlens.functions.numeric import nan_to_null, round_even
from threadlens.operators import dedup as D
from threadlens.operators.profile import null_profile
from threadlens.operators.scalars import attach_scalars
from threadlens.operators.sequence import sequential_id
from threadlens.operators.sizing import broadcast_if_small
from threadlens.plans import rules as R
from threadlens.plans.store import materialized
from threadlens.session import ensure_utc, new_work_dir, stored
from threadlens.sources.sinks import archive_parquet, write_parquet
from threadlens.sources.schemas import flat_schema
from threadlens.sources.tables import read_table

DELIVERY_ORDER = ("snapshot_rank", "snapshot_id", "pos")

INGEST_COLUMNS = ["snapshot_id", "pos", "label", "label_day", "snapshot_rank", "url", "title",
                  "summary", "published", "timestamp", "sentiment", "intensity", "raw", "theory",
                  "themes", "model"]
DEDUP_COLUMNS = ["discussion_id", "snapshot_id", "pos", "label", "label_day", "url", "title",
                 "summary", "published", "timestamp", "sentiment", "intensity", "raw", "theory",
                 "themes"]
ENRICHED_COLUMNS = [
    "discussion_id", "title", "url", "summary", "published", "_source_file", "sentiment_clean",
    "sentiment_encoded", "intensity_clean", "key_emotion_raw", "emotion_group", "emotion_encoded",
    "num_theories", "avg_theory_plausibility", "max_theory_plausibility", "num_themes",
    "num_canonical_themes", "theme_character_development", "theme_nostalgia", "theme_plot_elements",
    "theme_relationships", "theme_theories", "theme_cinematography", "theme_music",
    "engagement_score", "summary_length", "published_hour", "published_dayofweek",
    "published_month", "days_since_first_post", "crawl_lag_hours"]

ENRICHED_SCHEMA = flat_schema(
    "discussion_id bigint, title string, url string, summary string, published string, "
    "_source_file string, sentiment_clean string, sentiment_encoded int, intensity_clean double, "
    "key_emotion_raw string, emotion_group string, emotion_encoded int, num_theories int, "
    "avg_theory_plausibility double, max_theory_plausibility double, num_themes int, "
    "num_canonical_themes int, theme_character_development int, theme_nostalgia int, "
    "theme_plot_elements int, theme_relationships int, theme_theories int, "
    "theme_cinematography int, theme_music int, engagement_score double, summary_length int, "
    "published_hour int, published_dayofweek int, published_month int, "
    "days_since_first_post int, crawl_lag_hours double")


# ---------------------------------------------------------------- ingest

def label_days(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, label and label_day (1, 3, 7 or null)."""
    return snapshots.select("snapshot_id", "label", X.map_values("label", R.LABEL_DAYS, "int").alias("label_day"))


def rank_snapshots(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, label, label_day (1, 3, 7 or null) and snapshot_rank: snapshots
    numbered from 1 by label_day (nulls last), then snapshot_id."""
    return sequential_id(label_days(snapshots), ["label_day", "snapshot_id"],
                         out="snapshot_rank")


def flatten_leaves(df: DataFrame, column: str) -> list:
    """Columns for every leaf of a nested struct column, named by the leaf; doubles
    have NaN turned into null. A null parent gives nulls in its leaves."""
    def walk(dtype: T.DataType, path: str):
        out = []
        for f in dtype.fields:
            p = f"{path}.{f.name}"
            if isinstance(f.dataType, T.StructType):
                out.extend(walk(f.dataType, p))
            elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                out.append(nan_to_null(F.col(p)).alias(f.name))
            else:
                out.append(F.col(p).alias(f.name))
        return out
    return walk(df.schema[column].dataType, column)


def ingest(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per delivered record, exact copies included, tagged with its
    snapshot's label, label_day and snapshot_rank (null when the snapshot is unknown)."""
    ensure_utc(spark)
    records = read_table(spark, root, "discussions")
    ranked = rank_snapshots(read_table(spark, root, "crawl_snapshots"))
    ranked = broadcast_if_small(ranked.withColumnRenamed("snapshot_id", "_tl_sid"))
    joined = records.join(ranked, records["snapshot_id"] == ranked["_tl_sid"], "left")
    return joined.select(
        "snapshot_id", "pos", "label", "label_day", "snapshot_rank", "url", "title", "summary",
        "published", "timestamp", *flatten_leaves(records, "analysis"))


def ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Ingest and archive the flattened rows (compressed Parquet) before deduplication;
    returns the archived rows. A failed write fails the job."""
    return archive_parquet(ingest(spark, root), new_work_dir(spark, "ingest-archive"))


# ---------------------------------------------------------------- dedup

def deduplicate(ingested: DataFrame) -> DataFrame:
    """Earliest delivered row per url (null urls one group), numbered 1.. in delivery order."""
    kept = stored(D.keep_first(ingested, ["url"], DELIVERY_ORDER), "kept-discussions")
    order = ["snapshot_rank", "snapshot_id", "pos"]
    return sequential_id(kept, order, out="discussion_id")


def dedup_discussions(spark: SparkSession, root: str) -> DataFrame:
    return deduped_table(spark, root).select(*DEDUP_COLUMNS)


def duplicate_stats(spark: SparkSession, root: str) -> DataFrame:
    """Records repeating an earlier record's url, over all discussions rows."""
    return D.duplicate_stats(read_table(spark, root, "discussions"), ["url"])


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = D.duplicate_rows(ingest(spark, root), ["url"])
    return (rows.select("url", "occurrences", "snapshot_id", "pos", "label", "title", "snapshot_rank")
            .orderBy(F.col("url").asc_nulls_last(), F.col("snapshot_rank").asc_nulls_last(), "pos")
            .drop("snapshot_rank"))


# ---------------------------------------------------------------- derived columns

def with_timestamps(df: DataFrame) -> DataFrame:
    return (df.withColumn("published_ts", X.parse_iso_utc("published"))
              .withColumn("crawled_ts", X.parse_iso_utc("timestamp")))


def with_calendar(df: DataFrame) -> DataFrame:
    """Hour, weekday (Monday 0), month in UTC; whole 24-hour periods since the table's
    earliest post; signed crawl lag in hours to 1 decimal."""
    first = df.agg(F.min(F.unix_micros("published_ts")).alias("_tl_first_us"))
    pub_us = F.unix_micros("published_ts")
    out = attach_scalars(df, first)
    return (out.withColumn("published_hour", F.hour("published_ts"))
               .withColumn("published_dayofweek", F.weekday("published_ts"))
               .withColumn("published_month", F.month("published_ts"))
               .withColumn("days_since_first_post",
                           F.floor((pub_us - F.col("_tl_first_us")) / F.lit(86_400_000_000.0)).cast("int"))
               .withColumn("crawl_lag_hours",
                           round_even((F.unix_micros("crawled_ts") - pub_us) / F.lit(3_600_000_000.0), 1))
               .drop("_tl_first_us"))


def with_sentiment(df: DataFrame) -> DataFrame:
    return (df.withColumn("sentiment_clean",
                          X.label_with_fallback("sentiment", "raw", R.SENTIMENT_LABELS, R.UNKNOWN_SENTIMENT))
              .withColumn("sentiment_encoded", X.map_values("sentiment_clean", R.SENTIMENT_CODES, "int")))


def with_intensity(df: DataFrame) -> DataFrame:
    return (df.withColumn("intensity_clean", nan_to_null("intensity"))
              .withColumn("intensity_with_fallback",
                          F.coalesce(nan_to_null("intensity"), X.number_after_key("raw", "intensity"))))


def with_emotion(df: DataFrame, rules: R.RuleSet) -> DataFrame:
    df = df.withColumn("key_emotion_raw", X.text_after_key("raw", "key_emotion"))
    group, code = X.keyword_group("key_emotion_raw", rules.substring_terms, R.OTHER_GROUP, R.OTHER_CODE)
    return df.withColumn("emotion_group", group).withColumn("emotion_encoded", code.cast("int"))


def with_theories(df: DataFrame, inner: str | None = None) -> DataFrame:
    df = df.withColumn("_tl_theories", J.flagged_items("theory", "has_theory", "plausibility", inner=inner))
    n, mean, top = J.flagged_item_stats("_tl_theories")
    return (df.withColumn("num_theories", n)
              .withColumn("avg_theory_plausibility", mean)
              .withColumn("max_theory_plausibility", top).drop("_tl_theories"))


def with_themes(df: DataFrame, rules: R.RuleSet) -> DataFrame:
    df = df.withColumn("_tl_themes", J.tag_texts("themes"))
    count, flags = J.tag_flags("_tl_themes", rules.taxonomy)
    names = R.tag_names(rules)
    df = df.withColumn("num_themes", count)
    for name, flag in zip(names, flags):
        df = df.withColumn(name, flag)
    total = F.lit(0)
    for name in names:
        total = total + F.col(name)
    return df.withColumn("num_canonical_themes", total.cast("int")).drop("_tl_themes")


def engagement(intensity: F.Column, theories: F.Column, themes: F.Column) -> F.Column:
    """0.5 * intensity + 0.3 * min(theories, 5) + 0.2 * min(themes, 5), 2 decimals."""
    raw = (F.lit(0.5) * intensity + F.lit(0.3) * F.least(theories, F.lit(5))
           + F.lit(0.2) * F.least(themes, F.lit(5)))
    return round_even(raw, 2)


def with_engagement(df: DataFrame) -> DataFrame:
    return (df.withColumn("summary_length", X.word_count("summary"))
              .withColumn("title_length", X.word_count("title"))
              .withColumn("engagement_score",
                          engagement(F.coalesce(F.col("intensity_clean"), F.lit(0.0)),
                                     F.col("num_theories"), F.col("num_themes"))))


def with_title_frequency(df: DataFrame) -> DataFrame:
    """How many rows share this row's exact title; null title gives null."""
    counts = (df.where(F.col("title").isNotNull()).groupBy("title")
              .agg(F.count(F.lit(1)).alias("title_freq"))
              .withColumnRenamed("title", "_tl_title"))
    counts = broadcast_if_small(counts)
    return df.join(counts, df["title"] == counts["_tl_title"], "left").drop("_tl_title")


def derive(deduped: DataFrame, rules: R.RuleSet) -> DataFrame:
    """Every derived column of the enriched table (plus the variants other analyses use)."""
    df = with_timestamps(deduped)
    df = with_sentiment(df)
    df = with_intensity(df)
    df = with_emotion(df, rules)
    df = with_theories(df)
    df = with_themes(df, rules)
    df = with_engagement(df)
    df = with_calendar(df)
    return df.withColumn("_source_file", F.col("label"))


def deduped_table(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated table of ``root``, checkpointed once per session."""
    return materialized(spark, root, "deduped", lambda: deduplicate(ingest(spark, root)))


def derived_table(spark: SparkSession, root: str) -> DataFrame:
    """Every derived column over the deduplicated table, checkpointed once per session."""
    return materialized(spark, root, "derived",
                        lambda: derive(deduped_table(spark, root), R.load_rules(spark, root)))


def enriched_table(spark: SparkSession, root: str) -> DataFrame:
    """The 31-column enriched table, built lazily."""
    return derived_table(spark, root).select(*ENRICHED_COLUMNS)


def enrich_discussions(spark: SparkSession, root: str) -> DataFrame:
    """Whole first job (see :func:`run_enrich`); returns the stored enriched table."""
    path = run_enrich(spark, root, new_work_dir(spark, "enrich"))
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path)


def run_enrich(spark: SparkSession, root: str, out_dir: str) -> str:
    """Archive the flattened records, write the duplicate report and the null profile,
    then write the enriched table; returns its path. Any failed write fails the job."""
    archived = archive_parquet(ingest(spark, root), f"{out_dir}/archive")
    write_parquet(D.duplicate_stats(archived, ["url"]), f"{out_dir}/duplicate_report")
    deduped = archive_parquet(deduplicate(archived), f"{out_dir}/deduplicated")
    write_parquet(null_profile(deduped.select(*DEDUP_COLUMNS)), f"{out_dir}/null_profile")
    enriched = derive(deduped, R.load_rules(spark, root)).select(*ENRICHED_COLUMNS)
    write_parquet(enriched, f"{out_dir}/enriched")
    return f"{out_dir}/enriched"


# ---------------------------------------------------------------- single-step views

def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return with_timestamps(deduped_table(spark, root)).select("discussion_id", "published_ts", "crawled_ts")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    df = with_calendar(with_timestamps(deduped_table(spark, root)))
    return df.select("discussion_id", "published_hour", "published_dayofweek", "published_month",
                     "days_since_first_post", "crawl_lag_hours")


def sentiment_label(spark: SparkSession, root: str) -> DataFrame:
    return with_sentiment(deduped_table(spark, root)).select(
        "discussion_id", "sentiment_clean", "sentiment_encoded")


def intensity_value(spark: SparkSession, root: str) -> DataFrame:
    return with_intensity(deduped_table(spark, root)).select(
        "discussion_id", "intensity_clean", "intensity_with_fallback")


def emotion_group(spark: SparkSession, root: str) -> DataFrame:
    return with_emotion(deduped_table(spark, root), R.load_rules(spark, root)).select(
        "discussion_id", "key_emotion_raw", "emotion_group", "emotion_encoded")


def theory_stats(spark: SparkSession, root: str) -> DataFrame:
    return with_theories(deduped_table(spark, root)).select(
        "discussion_id", "num_theories", "avg_theory_plausibility", "max_theory_plausibility")


def theme_tags(spark: SparkSession, root: str) -> DataFrame:
    rules = R.load_rules(spark, root)
    return with_themes(deduped_table(spark, root), rules).select(
        "discussion_id", "num_themes", *R.tag_names(rules), "num_canonical_themes")


def engagement_score(spark: SparkSession, root: str) -> DataFrame:
    rules = R.load_rules(spark, root)
    df = with_engagement(with_themes(with_theories(with_intensity(deduped_table(spark, root))), rules))
    return df.select("discussion_id", "summary_length", "title_length", "engagement_score")


def title_frequency(spark: SparkSession, root: str) -> DataFrame:
    return with_title_frequency(deduped_table(spark, root)).select("discussion_id", "title", "title_freq")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement runs over the input tables registered as views under their names and
# states what the query of the same meaning returns; tests compare the two.

DUPLICATE_STATS_SQL = """
WITH g AS (SELECT url, count(*) AS n FROM discussions GROUP BY url)
SELECT CAST(sum(n) AS BIGINT) AS total, CAST(sum(n - 1) AS BIGINT) AS duplicates,
       round_even(100.0 * sum(n - 1) / sum(n) * 100, 0) / 100 AS duplicate_pct
FROM g
"""

FLAT_RECORDS_SQL = """
WITH days AS (
  SELECT snapshot_id, label,
         CAST(CASE label WHEN 'day1' THEN 1 WHEN 'day3' THEN 3 WHEN 'week1' THEN 7 END AS INTEGER) AS label_day
  FROM crawl_snapshots),
snap AS (
  SELECT *, row_number() OVER (ORDER BY label_day NULLS LAST, snapshot_id) AS snapshot_rank FROM days)
SELECT d.snapshot_id, d.pos, s.label, s.label_day, s.snapshot_rank, d.url, d.title, d.summary,
       d.published, d.timestamp, d.analysis.sentiment.sentiment AS sentiment,
       CASE WHEN isnan(d.analysis.sentiment.intensity) THEN NULL
            ELSE d.analysis.sentiment.intensity END AS intensity,
       d.analysis.sentiment.raw AS raw, d.analysis.theory AS theory, d.analysis.themes AS themes,
       d.analysis.model AS model
FROM discussions d LEFT JOIN snap s ON d.snapshot_id = s.snapshot_id
"""

INGEST_SNAPSHOTS_SQL = FLAT_RECORDS_SQL

DEDUP_DISCUSSIONS_SQL = f"""
WITH flat AS ({FLAT_RECORDS_SQL}),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY snapshot_rank NULLS LAST, snapshot_id, pos) AS k
  FROM flat)
SELECT row_number() OVER (ORDER BY snapshot_rank NULLS LAST, snapshot_id, pos) AS discussion_id,
       snapshot_id, pos, label, label_day, url, title, summary, published, timestamp, sentiment,
       intensity, raw, theory, themes
FROM kept WHERE k = 1
"""

TITLE_FREQUENCY_SQL = f"""
WITH dedup AS ({DEDUP_DISCUSSIONS_SQL})
SELECT discussion_id, title,
       CASE WHEN title IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY title) END AS title_freq
FROM dedup
"""

SENTIMENT_LABEL_SQL = f"""
WITH dedup AS ({DEDUP_DISCUSSIONS_SQL}),
lab AS (
  SELECT discussion_id,
         coalesce(sentiment, CASE WHEN contains(raw, 'positive') THEN 'positive'
                                  WHEN contains(raw, 'negative') THEN 'negative'
                                  WHEN contains(raw, 'mixed') THEN 'mixed'
                                  ELSE 'unknown' END) AS sentiment_clean
  FROM dedup)
SELECT discussion_id, sentiment_clean,
       CAST(CASE sentiment_clean WHEN 'positive' THEN 1 WHEN 'mixed' THEN 0 WHEN 'negative' THEN -1 END AS INTEGER)
         AS sentiment_encoded
FROM lab
"""

DUPLICATE_ROWS_SQL = f"""
WITH flat AS ({FLAT_RECORDS_SQL}),
counted AS (SELECT *, count(*) OVER (PARTITION BY url) AS occurrences FROM flat)
SELECT url, occurrences, snapshot_id, pos, label, title FROM counted WHERE occurrences >= 2
"""

_DEDUP_TYPES = [("discussion_id", "bigint"), ("snapshot_id", "bigint"), ("pos", "int"), ("label", "string"),
                ("label_day", "int"), ("url", "string"), ("title", "string"), ("summary", "string"),
                ("published", "string"), ("timestamp", "string"), ("sentiment", "string"),
                ("intensity", "double"), ("raw", "string"), ("theory", "string"), ("themes", "string")]

NULL_PROFILE_SQL = f"""
WITH dedup AS ({DEDUP_DISCUSSIONS_SQL}),
counts AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, count(*) AS n FROM dedup"
    for c, _ in _DEDUP_TYPES) + """
)
SELECT "column", CAST(null_count AS BIGINT) AS null_count,
       round_even(100.0 * null_count / n * 10000, 0) / 10000 AS null_pct
FROM counts WHERE null_count > 0
"""

COLUMN_PROFILE_SQL = f"""
WITH dedup AS ({DEDUP_DISCUSSIONS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", '{t}' AS data_type, CAST(count(\"{c}\") AS BIGINT) AS non_null, "
    f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_count FROM dedup"
    for c, t in _DEDUP_TYPES)
