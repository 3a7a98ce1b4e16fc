"""Page-popularity jobs over the behavior topic and the seed totals."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.behavior import encode
from streamtally.functions.windows import hour_end, tumbling, utc_date, utc_hour
from streamtally.operators import approx, popularity
from streamtally.operators.feeds import malformed_summary
from streamtally.operators.generate import synthetic_behavior
from streamtally.operators.behavior import (PARSED_COLUMNS, encode_behavior, repair_quarantine,
                                            score_behavior, split_behavior)
from streamtally.operators.spellings import merged_spellings, with_page
from streamtally.plans import inputs
from streamtally.session import new_job_dir
from streamtally.sources.topics import RECORD_ID, distinct_records, publish

CLEAN_TOPIC = "page-activity-clean"
AS_OF = dt.datetime(2026, 5, 4, 12, 0, 0, tzinfo=dt.timezone.utc)


def land_behavior(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """One pass over the behavior topic: valid rows and quarantined records into one table.

    The table at ``out`` is partitioned by status ('valid', 'quarantine'), so
    nothing is parsed twice and invalid records are kept, never dropped.  The
    table is read back with its schema, as either partition may be missing.
    """
    rows = split_behavior(inputs.behavior_records(spark, folder))
    rows.write.partitionBy("status").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def behavior_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every valid distinct message, landed in a table beside the quarantine."""
    landed = land_behavior(spark, folder, os.path.join(new_job_dir(spark, "behavior_parse"), "landed"))
    return landed.filter("status = 'valid'").select(*PARSED_COLUMNS)


def behavior_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record that does not parse, with its text and reason, landed in a table."""
    landed = land_behavior(spark, folder, os.path.join(new_job_dir(spark, "behavior_quarantine"), "landed"))
    return landed.filter("status = 'quarantine'").select("topic", "partition", "offset", "ts", "value", "reason")


def behavior_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages re-encoded in the canonical four-field form."""
    return encode_behavior(inputs.behavior(spark, folder))


def behavior_republish(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical valid messages published to the clean topic, read back as (topic, key, value).

    Publishes to Kafka when ``streamtally.kafka.servers`` is set, else to a
    recorded topic folder under the work folder.
    """
    servers = spark.conf.get("streamtally.kafka.servers", None)
    encoded = encode_behavior(inputs.behavior(spark, folder)).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if servers:
        publish(encoded, CLEAN_TOPIC, servers=servers)
        return encoded.select(F.lit(CLEAN_TOPIC).alias("topic"), "key", "value")
    topics = new_job_dir(spark, "behavior_republish")
    publish(encoded, CLEAN_TOPIC, folder=topics)
    return spark.read.parquet(os.path.join(topics, CLEAN_TOPIC)).select("topic", "key", "value")


def behavior_generate(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A synthetic message for every distinct behavior record id, as canonical wire text.

    Load-test input that grows with the topic: fields are drawn from the
    producer's ranges by hashing the seed with the record id, and encoded
    in the four-field format the parser reads back.
    """
    ids = distinct_records(inputs.behavior_records(spark, folder).select(*RECORD_ID)).select(
        F.concat_ws(":", *RECORD_ID).alias("record"))
    rows = synthetic_behavior(ids, "record", seed)
    return rows.select("id", "page_id", "clicks", "stay_minutes", "like_flag",
                       encode(F.col("page_id"), F.col("clicks").cast("float"),
                              F.col("stay_minutes").cast("float"), F.col("like_flag").cast("float"))
                       .alias("value"))


def popularity_score(spark: SparkSession, folder: str) -> DataFrame:
    """The popularity score of every distinct valid message."""
    return inputs.scored(spark, folder).select("topic", "partition", "offset", "page_id", "score")


def popularity_seeded_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final total of every page: seed plus all valid scores."""
    return popularity.seeded_totals(inputs.scored(spark, folder), inputs.seed_totals(spark, folder))


def popularity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All pages ranked by seeded total, ties by page id."""
    return popularity.ranking(popularity_seeded_totals(spark, folder))


def popularity_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The five most popular pages by seeded total: the flagship answer."""
    return popularity.top_pages(popularity_seeded_totals(spark, folder))


def page_score_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and score sum per 5-second batch and page, no carry-over."""
    return popularity.per_batch(inputs.scored(spark, folder))


def popularity_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running unseeded total after each batch in which a page has messages."""
    sums = popularity.per_batch(inputs.scored(spark, folder))
    return popularity.running_changelog(sums)


def popularity_seeded_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded running total after each batch in which a page has messages."""
    sums = popularity.per_batch(inputs.scored(spark, folder))
    return popularity.running_changelog(sums, inputs.seed_totals(spark, folder))


def page_popularity_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded top-five board at every 5-second tick."""
    sums = popularity.per_batch(inputs.scored(spark, folder))
    return popularity.leaderboard_per_tick(sums, inputs.seed_totals(spark, folder))


def leaderboard_as_of(spark: SparkSession, folder: str, at: dt.datetime = AS_OF) -> DataFrame:
    """The seeded top-five board from all messages stamped before ``at``."""
    return popularity.board_as_of(inputs.scored(spark, folder), at, inputs.seed_totals(spark, folder))


def leaderboard_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """The first board and every tick whose ordered top five changed."""
    return popularity.board_changes(page_popularity_leaderboard(spark, folder))


def page_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Totals table: seed plus every batch's page sums, with the last batch touching each page."""
    sums = popularity.per_batch(inputs.scored(spark, folder))
    return popularity.merged_totals(sums, inputs.seed_totals(spark, folder))


def page_sliding_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Score per page over 10-second windows sliding every 5 seconds."""
    return popularity.sliding_scores(inputs.scored(spark, folder))


def trending_pages_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """The five best pages of each 10-second sliding window."""
    return popularity.trending(popularity.sliding_scores(inputs.scored(spark, folder)))


def page_hourly_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The five best pages by the score earned within each clock hour."""
    hourly = popularity.per_hour(inputs.scored(spark, folder))
    return popularity.trending(hourly.select("window_end", "page_id", "score"))


def page_daily_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and score per page and UTC day."""
    return popularity.per_day(inputs.scored(spark, folder))


def page_activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-page engagement profile: counts, sums, likes, dislikes, score, first and last time."""
    return popularity.activity_stats(score_behavior(inputs.behavior(spark, folder)))


def distinct_pages_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct pages per hour: (hour, page) pairs first, then a count per hour."""
    pairs = inputs.behavior(spark, folder).select(hour_end(F.col("ts")).alias("window_end"),
                                                  "page_id").distinct()
    return pairs.groupBy("window_end").agg(F.count(F.lit(1)).alias("pages"))


def approx_distinct_pages_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct pages with valid messages per hour."""
    rows = inputs.behavior(spark, folder)
    return approx.approx_distinct(rows, hour_end(F.col("ts")), "page_id", "pages")


def approx_page_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact message count and approximate median and 90th percentile score per page."""
    return approx.score_quantiles(inputs.scored(spark, folder))


def new_pages_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with valid messages that the seed does not know, with when they were first seen."""
    pages = (inputs.behavior(spark, folder).groupBy("page_id")
             .agg(F.min("ts").alias("first_seen"), F.count(F.lit(1)).alias("messages")))
    fresh = pages.join(inputs.seed_totals(spark, folder).select("page_id"), "page_id", "left_anti")
    return fresh.select("page_id", "first_seen", hour_end(F.col("first_seen")).alias("window_end"),
                        "messages")


def malformed_message_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records per hour and reason, with their share of the hour's records."""
    return malformed_summary(inputs.classified(spark, folder))


def tumbling_window_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record, valid or not, with its 5-second batch window."""
    rows = distinct_records(inputs.behavior_records(spark, folder).select(*RECORD_ID, "timestamp"))
    w = tumbling(F.col("timestamp"))
    return rows.select(*RECORD_ID, w.start.alias("window_start"), w.end.alias("window_end"))


def behavior_hourly_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid rows written to a folder partitioned by UTC date and hour, replacing only those hours.

    Dynamic partition overwrite rewrites exactly the (date, hour) partitions
    present in this run's output, so a rerun over the same input leaves the
    same rows and other hours untouched.  Range partitioning on (date, hour,
    record id) gives each hour a few large files, and a hot hour is still
    split over several tasks.
    """
    out = out or os.path.join(new_job_dir(spark, "behavior_hourly_export"), "behavior")
    rows = inputs.behavior(spark, folder).withColumn("date", utc_date(F.col("ts"))).withColumn(
        "hour", utc_hour(F.col("ts")))
    (rows.repartitionByRange("date", "hour", *RECORD_ID).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date", "hour").parquet(out))
    back = spark.read.schema(rows.schema).parquet(out)
    return back.select(*[c for c in rows.columns if c not in ("date", "hour")],
                       F.col("date").cast("date"), F.col("hour").cast("int"))


def page_spelling_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of pages whose ids are spelled in different ways, from a stored map of all spellings."""
    totals = popularity_seeded_totals(spark, folder).withColumnRenamed("page_id", "spelling")
    stored = os.path.join(new_job_dir(spark, "page_spelling_merge"), "spellings")
    with_page(totals).write.parquet(stored)
    return merged_spellings(spark.read.parquet(stored))


def popularity_weight_trial(spark: SparkSession, folder: str, click_weight: float = 0.5, stay_weight: float = 1.0) -> DataFrame:
    """How other weights for clicks and stay time would change each page's total and rank.

    The trial totals are also written as a table (page_id, score) that a live board can start from.
    """
    base = new_job_dir(spark, "popularity_weight_trial")
    totals = popularity.weight_trial(inputs.behavior(spark, folder), inputs.seed_totals(spark, folder), click_weight, stay_weight)
    totals.write.parquet(os.path.join(base, "totals"))
    totals = spark.read.parquet(os.path.join(base, "totals"))
    totals.select("page_id", F.col("trial_score").alias("score")).write.parquet(os.path.join(base, "trial_seed"))
    return popularity.rank_changes(totals)


def behavior_quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records whose numbers could be repaired, with their score, and the rejected rest.

    Repaired records join the landed messages as a partition of their own, which
    a second run replaces; the rejected ones are kept beside them.
    """
    out = os.path.join(new_job_dir(spark, "behavior_quarantine_repair"), "landed")
    tried = repair_quarantine(land_behavior(spark, folder, out).filter("status = 'quarantine'"))
    tried.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("outcome").parquet(f"{out}-repairs")
    return spark.read.schema(tried.schema).parquet(f"{out}-repairs").select(tried.columns)
