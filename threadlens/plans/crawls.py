"""Analyses of all crawled records, repeats included: how threads grow, whether snapshots
deliver what they claim, how far annotators agree, which theories come up, how moods turn
between crawls, and how few threads hold most comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions import json_fields as J
from threadlens.functions import text as X
from threadlens.functions.numeric import round_even
from threadlens.operators.dedup import keep_first
from threadlens.operators.scalars import collect_scalars
from threadlens.operators.sequence import prefix_sums, value_ranks
from threadlens.operators.sizing import broadcast_if_small
from threadlens.operators.tables import complete_cases, filter_levels
from threadlens.plans import prepare as P
from threadlens.session import ensure_utc, stored
from threadlens.sources.tables import read_table

LABELS = ("positive", "mixed", "negative")
#: Crawls whose moods are compared: each with the next one a thread was labelled in.
TURNS = (("day1", "day3"), ("day3", "week1"), ("day1", "week1"))
#: Busiest threads, of a hundred, whose part of the comments is reported.
BUSIEST = (1, 5, 10, 20, 50)


def thread_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per url the number of crawls, the earliest and latest, and the change of upvotes and
    comments between the first and last crawl that state them. A snapshot's lowest position
    of a url counts; records without url or of unknown snapshots are left out."""
    ensure_utc(spark)
    times = broadcast_if_small(read_table(spark, root, "crawl_snapshots").select("snapshot_id", "crawled_at"))
    crawls = (read_table(spark, root, "discussions").where("url IS NOT NULL").join(times, "snapshot_id")
              .groupBy("url", "snapshot_id", "crawled_at")
              .agg(F.min(F.struct("pos", "upvotes", "comment_count")).alias("record")))

    def ends(field: str) -> list:
        seen = F.when(F.col(f"record.{field}").isNotNull(), F.struct("crawled_at", "snapshot_id", f"record.{field}"))
        return [F.min(seen)[field].alias(f"{field}_first"), F.max(seen)[field].alias(f"{field}_last"),
                F.count(seen).alias(f"{field}_n")]

    def gain(field: str) -> F.Column:
        return F.when(F.col(f"{field}_n") > 1, F.col(f"{field}_last").cast("long") - F.col(f"{field}_first"))

    per = crawls.groupBy("url").agg(F.count("*").alias("crawls"), F.min("crawled_at").alias("first_crawled"),
                                    F.max("crawled_at").alias("last_crawled"), *ends("upvotes"), *ends("comment_count"))
    return per.select("url", "crawls", "first_crawled", "last_crawled", "upvotes_first", "upvotes_last",
                      gain("upvotes").alias("upvotes_gain"), F.col("comment_count_first").alias("comments_first"),
                      F.col("comment_count_last").alias("comments_last"), gain("comment_count").alias("comments_gain"))


def snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot of either table, its records against what it claims: sentiment counts,
    annotator and crawl date. Redelivered copies of a record count once."""
    ensure_utc(spark)
    snapshots = read_table(spark, root, "crawl_snapshots")
    claims = snapshots.select("snapshot_id", "model", "positive_count", "mixed_count", F.lit(True).alias("registered"),
                              (X.parse_iso_utc("crawl_date") == F.col("crawled_at")).alias("date_agrees"))
    rows = read_table(spark, root, "discussions").select(
        "snapshot_id", "pos", "url", F.col("analysis.model").alias("own_model"), F.col("analysis.sentiment.sentiment").alias("sentiment"),
        F.col("analysis.sentiment.raw").alias("raw"))
    label = X.label_with_fallback("sentiment", "raw", P.R.SENTIMENT_LABELS, P.R.UNKNOWN_SENTIMENT)
    records = (rows.groupBy("snapshot_id", "pos").agg(F.count("*").alias("copies"),
                                                      F.min(F.struct("url", "own_model", label.alias("label"))).alias("r"))
               .join(broadcast_if_small(snapshots.select("snapshot_id", "model")), "snapshot_id", "left"))
    found = records.groupBy("snapshot_id").agg(
        F.count("*").alias("records"), F.sum(F.col("copies") - 1).alias("redelivered"), F.count_distinct("r.url").alias("threads"),
        F.count_if(F.col("r.label") == "positive").alias("positive"), F.count_if(F.col("r.label") == "mixed").alias("mixed"),
        F.count_if(F.col("r.own_model") != F.col("model")).alias("others"))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("records", "redelivered", "threads", "positive", "mixed")}
    return claims.join(found, "snapshot_id", "full").select(
        "snapshot_id", F.coalesce("registered", F.lit(False)).alias("registered"), *[c.alias(n) for n, c in counts.items()],
        (counts["positive"] - F.col("positive_count")).alias("positive_gap"), (counts["mixed"] - F.col("mixed_count")).alias("mixed_gap"),
        F.when(F.col("model").isNotNull(), F.coalesce("others", F.lit(0))).alias("other_model"), "date_agrees")


def annotator_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of annotator versions that labelled the same threads, the share of equal
    labels and Cohen's kappa. A version's first label of a thread counts. The pairs made per
    thread are those of the annotator versions, not of its records."""
    labelled = complete_cases(filter_levels(P.with_sentiment(P.ingest(spark, root)), "sentiment_clean", LABELS), ["url", "model"])
    first = keep_first(labelled.select("url", "model", "sentiment_clean", *P.DELIVERY_ORDER), ["url", "model"], P.DELIVERY_ORDER)
    versions = first.groupBy("url").agg(F.array_sort(F.collect_list(F.struct("model", "sentiment_clean"))).alias("v"))
    pairs = (versions.where(F.size("v") > 1).select(F.posexplode("v").alias("i", "a"), "v")
             .select("a", F.explode(F.slice("v", F.col("i") + 2, F.size("v"))).alias("b")))
    shares = {f"{side}_{label}": F.avg((F.col(f"{side}.sentiment_clean") == label).cast("double")) for side in "ab" for label in LABELS}
    per = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count("*").alias("threads"), F.avg((F.col("a.sentiment_clean") == F.col("b.sentiment_clean")).cast("double")).alias("agreement"),
        *[s.alias(n) for n, s in shares.items()])
    chance = sum((F.col(f"a_{label}") * F.col(f"b_{label}") for label in LABELS), F.lit(0.0))
    kappa = F.when(chance < 1, (F.col("agreement") - chance) / (1 - chance))
    return per.select("model_a", "model_b", "threads", round_even("agreement", 6).alias("agreement"), round_even(kappa, 6).alias("kappa"))


def theory_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Named fan theories, by lower-cased and stripped title, with how often and in how many
    kept discussions they come up, their mean plausibility and the first label day."""
    def field(item: F.Column, name: str) -> F.Column:
        return F.try_variant_get(item, f"$.{name}", "variant")

    flagged = F.filter(J.json_array("theory"), lambda e: J.truthy(field(e, "has_theory")))
    items = P.deduped_table(spark, root).select("discussion_id", "label_day", F.explode(F.transform(flagged, lambda e: F.struct(
        F.when(F.schema_of_variant(field(e, "title")) == "STRING", X.strip_ws(F.lower(F.try_variant_get(e, "$.title", "string")))).alias("title"),
        J.json_number(field(e, "plausibility")).alias("score")))).alias("item"))
    return items.where("item.title != ''").groupBy(F.col("item.title").alias("title")).agg(
        F.count("*").alias("mentions"), F.count_distinct("discussion_id").alias("discussions"), F.count("item.score").alias("scored"),
        F.avg("item.score").alias("avg_plausibility"), F.min("label_day").alias("first_day"))


def sentiment_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How the mood of threads turned between crawls: per pair of crawl labels and pair of
    sentiments, the threads and their share of those that began with the first sentiment.
    A thread's earliest record under a label counts."""
    labelled = complete_cases(filter_levels(P.with_sentiment(P.ingest(spark, root)), "sentiment_clean", LABELS), ["url"])
    first = keep_first(labelled.select("url", "label", "sentiment_clean", *P.DELIVERY_ORDER), ["url", "label"], P.DELIVERY_ORDER)
    moods = first.groupBy("url").agg(*[F.max(F.when(F.col("label") == c, F.col("sentiment_clean"))).alias(c) for c in dict.fromkeys(sum(TURNS, ()))])
    turns = moods.select(F.inline(F.array(*[F.struct(F.lit(a).alias("from_label"), F.lit(b).alias("to_label"), F.col(a).alias("from_sentiment"),
                                                     F.col(b).alias("to_sentiment")) for a, b in TURNS])))
    counts = stored(turns.where("from_sentiment IS NOT NULL AND to_sentiment IS NOT NULL")
                    .groupBy("from_label", "to_label", "from_sentiment", "to_sentiment").agg(F.count("*").alias("threads")), "mood-turns")
    began = counts.groupBy("from_label", "to_label", "from_sentiment").agg(F.sum("threads").alias("began"))
    return counts.join(F.broadcast(began), ["from_label", "to_label", "from_sentiment"]).select(
        "from_label", "to_label", "from_sentiment", "to_sentiment", "threads", round_even(F.col("threads") / F.col("began"), 6).alias("share"))


def comment_concentration(spark: SparkSession, root: str) -> DataFrame:
    """What part of all comments the busiest threads hold, by the last count of each thread,
    and the Gini coefficient (0 if all have as many, near 1 if one has them all)."""
    threads = thread_growth(spark, root).where("comments_last >= 0").select(F.col("comments_last").cast("long").alias("v"))
    counts = stored(threads.groupBy("v").agg(F.count("*").alias("t")), "comment-counts")
    total = collect_scalars(counts.agg(F.sum("t").alias("n"), F.sum(F.col("v") * F.col("t")).alias("comments")))
    n, comments = total["n"] or 0, total["comments"] or 0
    if not comments:
        return spark.createDataFrame([], "percent int, threads bigint, comments bigint, share double, gini double")
    ranked = value_ranks(counts, "v", weight="t")
    spread = collect_scalars(ranked.agg(F.sum((2 * F.col("rank") - n - 1) * F.col("v") * F.col("t")).alias("s")))["s"]
    busiest = {p: -(-n * p // 100) for p in BUSIEST}
    running = prefix_sums(counts, [-F.col("v")], {"threads": "t", "held": F.col("v") * F.col("t")})
    # at the border, only as many of the equally busy threads count as are needed
    held = collect_scalars(running.agg(*[F.max(F.when((F.col("threads") >= k) & (F.col("threads") - F.col("t") < k),
                                                      F.col("held") - (F.col("threads") - k) * F.col("v"))).alias(f"p{p}") for p, k in busiest.items()]))
    return spark.createDataFrame([(p, k, held[f"p{p}"], held[f"p{p}"] / comments, spread / (n * comments)) for p, k in busiest.items()],
                                 "percent int, threads bigint, comments bigint, share double, gini double")
