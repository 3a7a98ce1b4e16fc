"""Loading the job inputs from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.behavior import classify_behavior, parse_behavior, scored_messages
from streamtally.sources.catalog import read_table
from streamtally.sources.lines import as_lines
from streamtally.sources.topics import decode_records, distinct_records

BEHAVIOR = "behavior_records"
WORDS = "word_records"
SOCKET = "socket_lines"
SERIES = "series_points"
SEED = "initial_totals"


def behavior_records(spark: SparkSession, folder: str) -> DataFrame:
    """The behavior topic's recorded records."""
    return read_table(spark, folder, BEHAVIOR)


def word_records(spark: SparkSession, folder: str) -> DataFrame:
    """The text topic's recorded records."""
    return read_table(spark, folder, WORDS)


def seed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Page totals carried over from an earlier run, the seed of the running totals."""
    return read_table(spark, folder, SEED).select("page_id", F.col("score").cast("double"))


def behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid behavior messages as typed rows."""
    return parse_behavior(behavior_records(spark, folder))


def scored(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid behavior messages with their popularity score."""
    return scored_messages(behavior_records(spark, folder))


def classified(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct behavior record with its invalidity reason (null when valid)."""
    return classify_behavior(behavior_records(spark, folder))


def topic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct text-topic records as (topic, partition, offset, ts, value) decoded text."""
    return distinct_records(decode_records(word_records(spark, folder)))


def socket_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Socket lines as (ts, value); every row counts, repeated lines included."""
    return as_lines(read_table(spark, folder, SOCKET))
