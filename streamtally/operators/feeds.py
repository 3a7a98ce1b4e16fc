"""Topic and feed monitoring: partition progress, redeliveries, late records, throughput, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import has_cr, has_tab, is_blank
from streamtally.functions.windows import hour_end, minute_end
from streamtally.sources.topics import RECORD_ID, decoded_value, distinct_records

LONG_LINE = 1000
# Offsets of one partition are numbered in chunks of this size for prefix maxima;
# offsets are unique per partition, so a chunk never holds more rows than this.
OFFSET_CHUNK = 1 << 20


def partition_progress(records: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct offsets, copies, first/last/next offset, missing, last_ts."""
    per_record = records.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("rows"),
                                                 F.max("timestamp").alias("ts"))
    return (per_record.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("rows").alias("rows"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.max("ts").alias("last_ts"))
            .select("topic", "partition", "records",
                    (F.col("rows") - F.col("records")).alias("copies"),
                    "first_offset", "last_offset",
                    (F.col("last_offset") + 1).alias("next_offset"),
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
                    "last_ts"))


def redeliveries(records: DataFrame) -> DataFrame:
    """(topic, partition, offset, copies, timestamp) for records held by more than one row."""
    return (records.groupBy(*RECORD_ID)
            .agg(F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("timestamp"))
            .filter(F.col("copies") > 1))


def with_arrival(rows: DataFrame, time: str = "timestamp") -> DataFrame:
    """``rows`` plus ``arrival``: the latest ``time`` in their topic partition up to and including their offset.

    The running maximum is computed per chunk of offsets (bounded rows) and
    the maxima of earlier chunks are carried in from a small per-chunk table,
    so a hot partition is spread over many tasks instead of one.
    """
    rows = rows.withColumn("chunk", F.floor(F.col("offset") / F.lit(OFFSET_CHUNK)))
    in_chunk = Window.partitionBy("topic", "partition", "chunk").orderBy("offset")
    earlier = (Window.partitionBy("topic", "partition").orderBy("chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (rows.groupBy("topic", "partition", "chunk").agg(F.max(time).alias("latest"))
             .select("topic", "partition", "chunk", F.max("latest").over(earlier).alias("before")))
    return (rows.withColumn("here", F.max(time).over(in_chunk)).join(carry, ["topic", "partition", "chunk"])
            .withColumn("arrival", F.greatest("here", "before")).drop("chunk", "here", "before"))


def late_records(records: DataFrame) -> DataFrame:
    """Records stamped before the latest timestamp at a lower offset of the same partition."""
    lateness = F.unix_micros("arrival") - F.unix_micros("timestamp")
    return (with_arrival(distinct_records(records.select(*RECORD_ID, "timestamp"))).filter("timestamp < arrival")
            .select(*RECORD_ID, "timestamp", (lateness / 1000).cast("long").alias("lateness_ms")))


def throughput_per_minute(records: DataFrame) -> DataFrame:
    """(topic, window_end, records, bytes, null_values, keyed) per topic and minute."""
    rows = distinct_records(records.select(
        *RECORD_ID, "timestamp",
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("nbytes"),
        F.col("value").isNull().alias("is_null"), F.col("key").isNotNull().alias("is_keyed")))
    return (rows.groupBy("topic", minute_end(F.col("timestamp")).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("nbytes").cast("long").alias("bytes"),
                 F.count(F.when(F.col("is_null"), 1)).alias("null_values"),
                 F.count(F.when(F.col("is_keyed"), 1)).alias("keyed")))


def _line_flags(value, raw_valid) -> list:
    return [
        value.isNull().alias("is_null"), (value == "").alias("is_empty"),
        is_blank(value).alias("is_blank"), has_cr(value).alias("has_cr"),
        has_tab(value).alias("has_tab"), (F.char_length(value) > LONG_LINE).alias("is_long"),
        (~raw_valid).alias("is_bad"),
    ]


def text_quality(socket_lines: DataFrame, text_records: DataFrame) -> DataFrame:
    """Hourly line-quality profile of a socket feed and a text topic.

    Per source and hour: lines, null, empty, blank (spaces and tabs only),
    CR, tab, long (over 1,000 characters) and undecodable (invalid UTF-8)
    lines.  Flags are computed before the topic's dedup shuffle.
    """
    sock = socket_lines.select(F.lit("socket").alias("source"), F.col("timestamp"),
                               *_line_flags(F.col("value"), F.lit(True)))
    raw = F.col("value").cast("string")
    topic = distinct_records(text_records.select(
        *RECORD_ID, "timestamp",
        *_line_flags(decoded_value(F.col("value")), F.coalesce(F.is_valid_utf8(raw), F.lit(True)))))
    topic = topic.select(F.lit("topic").alias("source"), "timestamp", "is_null", "is_empty",
                         "is_blank", "has_cr", "has_tab", "is_long", "is_bad")

    def n(flag):
        return F.count(F.when(F.col(flag), 1))

    return (sock.unionByName(topic)
            .groupBy("source", hour_end(F.col("timestamp")).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("lines"), n("is_null").alias("null_values"),
                 n("is_empty").alias("empty"), n("is_blank").alias("blank"),
                 n("has_cr").alias("with_cr"), n("has_tab").alias("with_tab"),
                 n("is_long").alias("long"), n("is_bad").alias("undecodable")))


def malformed_summary(classified: DataFrame) -> DataFrame:
    """(window_end, reason, records, share) per hour and reason, share of the hour's records."""
    per = (classified.groupBy(hour_end(F.col("ts")).alias("window_end"), "reason")
           .agg(F.count(F.lit(1)).alias("records")))
    hour_total = F.sum("records").over(Window.partitionBy("window_end"))
    return (per.withColumn("share", F.col("records") / hour_total)
            .filter(F.col("reason").isNotNull())
            .select("window_end", "reason", "records", F.col("share").cast("double")))
