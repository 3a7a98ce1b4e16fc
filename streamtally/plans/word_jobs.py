"""Word-count jobs over the text topic and the socket line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.windows import hour_end, sliding
from streamtally.operators import approx, words
from streamtally.operators.feeds import text_quality
from streamtally.plans import inputs
from streamtally.sources.catalog import read_table
from streamtally.sources.topics import RECORD_ID, distinct_records


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence of every distinct text-topic record, with its place."""
    texts = inputs.topic_texts(spark, folder)
    return words.tokenize(texts, RECORD_ID, with_pos=True).select(
        *RECORD_ID, F.col("pos").cast("int"), "word")


def kafka_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 5-second batch of the text topic."""
    return words.per_batch(inputs.topic_texts(spark, folder))


def socket_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 5-second batch of the socket lines; repeated lines count again."""
    return words.per_batch(inputs.socket_texts(spark, folder))


def kafka_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over 10-second windows sliding every 5 seconds on the text topic."""
    return words.per_sliding_window(inputs.topic_texts(spark, folder))


def socket_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over 10-second windows sliding every 5 seconds on the socket lines."""
    return words.per_sliding_window(inputs.socket_texts(spark, folder))


def kafka_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per word after each batch it occurs in."""
    return words.running_changelog(kafka_word_count(spark, folder))


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total count of every word of the text topic, the empty word included."""
    return words.totals(inputs.topic_texts(spark, folder))


def word_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every word ranked by total count, ties by word."""
    return words.ranking(word_totals(spark, folder))


def top_words_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of each 5-second batch."""
    return words.top_per_window(kafka_word_count(spark, folder))


def top_words_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words of each sliding window of the socket lines."""
    return words.top_per_window(socket_sliding_word_count(spark, folder))


def running_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words with the highest running count at every tick."""
    return words.running_board(kafka_word_count(spark, folder))


def new_words_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Each word with the first batch it appears in and its count there."""
    return words.first_batches(kafka_word_count(spark, folder))


def distinct_words_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, words and distinct words per 5-second batch of the socket lines."""
    return words.batch_profile(inputs.socket_texts(spark, folder))


def word_count_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per clock hour of the text topic."""
    return words.per_batch(inputs.topic_texts(spark, folder), "1 hour")


def console_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten rows of each batch's word counts (the most frequent ones)."""
    return words.top_per_window(kafka_word_count(spark, folder)).select("window_end", "word", "n")


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent words with bounded under-count, from mergeable summaries."""
    tokens = words.tokenize(inputs.topic_texts(spark, folder))
    return approx.heavy_hitters(tokens).select(F.col("rank").cast("int"), "word", "n")


def approx_distinct_words_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct words per hour."""
    tokens = words.tokenize(inputs.topic_texts(spark, folder), ["ts"])
    return approx.approx_distinct(tokens, hour_end(F.col("ts")), "word", "distinct_words")


def sliding_window_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct text-topic record in both 10-second windows that hold it."""
    rows = distinct_records(inputs.word_records(spark, folder).select(*RECORD_ID, "timestamp"))
    w = sliding(F.col("timestamp"))
    return rows.select(*RECORD_ID, w.alias("w")).select(
        *RECORD_ID, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))


def text_feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly line-quality profile of the socket feed and the text topic."""
    return text_quality(read_table(spark, folder, inputs.SOCKET), inputs.word_records(spark, folder))


def word_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word follows another in the text topic."""
    return words.pair_counts(inputs.topic_texts(spark, folder))
