"""Sorting delivered records into good ones and a quarantine that names each fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions import text as X
from threadlens.functions.numeric import nan_to_null
from threadlens.operators.sizing import broadcast_if_small
from threadlens.plans import rules as R
from threadlens.session import ensure_utc, new_work_dir, stored
from threadlens.sources.sinks import archive_parquet
from threadlens.sources.tables import read_table

LABELS = ("positive", "mixed", "negative")


class LostRecordsError(AssertionError):
    """The good records and the quarantine don't hold every record exactly once."""


def _misfits(text: str, *kinds: str) -> F.Column:
    """Whether JSON text is neither null nor of one of these kinds; JSON null is no fault."""
    kind = F.schema_of_variant(F.try_parse_json(text))
    fits = F.lit(False)
    for k in ("VOID", *kinds):
        fits = fits | kind.startswith(k)
    return F.col(text).isNotNull() & ~F.coalesce(fits, F.lit(False))


def with_faults(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``records`` (discussion records as delivered) with ``faults``, the names of what is
    wrong with each."""
    known = broadcast_if_small(snapshots.select(F.col("snapshot_id").alias("_known")).distinct())
    flat = records.select("*", F.col("analysis.theory").alias("_theory"), F.col("analysis.themes").alias("_themes"))
    label = X.label_with_fallback("analysis.sentiment.sentiment", "analysis.sentiment.raw", R.SENTIMENT_LABELS, R.UNKNOWN_SENTIMENT)
    intensity = nan_to_null("analysis.sentiment.intensity")
    faults = {
        "no_url": F.col("url").isNull(),
        "unknown_snapshot": F.col("_known").isNull(),
        "bad_published": F.col("published").isNotNull() & X.parse_iso_utc("published").isNull(),
        "bad_timestamp": F.col("timestamp").isNotNull() & X.parse_iso_utc("timestamp").isNull(),
        "no_sentiment": ~label.isin(*LABELS),
        "bad_intensity": F.coalesce((intensity < 0) | (intensity > 10), F.lit(False)),
        "bad_theory": _misfits("_theory", "ARRAY", "OBJECT"),
        "bad_themes": _misfits("_themes", "ARRAY"),
    }
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in faults.items()]))
    return flat.join(known, F.col("snapshot_id") == F.col("_known"), "left").select(*records.columns, found.alias("faults"))


def split_records(records: DataFrame, snapshots: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write good records and the quarantined ones with their faults below ``out_dir``, each
    with its values unchanged; exact copies count once. Fails if a record got lost."""
    single = stored(with_faults(records.dropDuplicates(["snapshot_id", "pos"]), snapshots), "judged-records")
    good = archive_parquet(single.where(F.size("faults") == 0).drop("faults"), f"{out_dir}/good")
    bad = archive_parquet(single.where(F.size("faults") > 0), f"{out_dir}/quarantine")
    places = good.select("snapshot_id", "pos").unionByName(bad.select("snapshot_id", "pos"))
    delivered = records.select("snapshot_id", "pos").distinct()
    twice = places.groupBy("snapshot_id", "pos").count().where("count > 1")
    if not twice.isEmpty() or delivered.count() != places.count():
        raise LostRecordsError(f"records below {out_dir} don't match those delivered")
    return good, bad


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered record and fault, after good and bad records were written."""
    ensure_utc(spark)
    _, bad = split_records(read_table(spark, root, "discussions"), read_table(spark, root, "crawl_snapshots"), new_work_dir(spark, "quarantine"))
    return bad.select("snapshot_id", "pos", F.explode("faults").alias("fault"))
