"""Topic monitoring jobs over both recorded topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import feeds
from streamtally.plans import inputs


def _both_topics(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    return (inputs.behavior_records(spark, folder).select(*cols)
            .unionByName(inputs.word_records(spark, folder).select(*cols)))


def topic_partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: distinct offsets, copies, offset range, gaps and the next offset to read."""
    return feeds.partition_progress(_both_topics(spark, folder).select(
        "topic", "partition", "offset", "timestamp"))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every record id delivered more than once, with its number of copies."""
    return feeds.redeliveries(_both_topics(spark, folder).select(
        "topic", "partition", "offset", "timestamp"))


def late_record_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Behavior records stamped before a record at a lower offset of the same partition, with the lag."""
    return feeds.late_records(inputs.behavior_records(spark, folder))


def topic_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records, bytes, null values and keyed records per topic and minute."""
    return feeds.throughput_per_minute(_both_topics(spark, folder))
