"""Word counts: tokenizing, per-batch, sliding, hourly and running counts, totals and boards.

Counting is a grouped count with map-side partial aggregation, so the most
frequent word costs no more shuffle than a rare one.  Text inputs are
(ts, value) lines or decoded topic records; each whole value is one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import words
from streamtally.functions.windows import BATCH, interval_seconds, sliding, tumbling
from streamtally.operators.ranking import board_per_tick, global_rank, top_k_per_group
from streamtally.operators.running import running_steps
from streamtally.session import work_root

TOP_WORDS = 10


def count_order() -> list[Column]:
    """Most frequent first; ties by word in code-point order."""
    return [F.col("n").desc(), F.col("word").asc()]


def tokenize(texts: DataFrame, keep: list[str] | None = None, with_pos: bool = False) -> DataFrame:
    """One row per word occurrence of ``value``; null values give no rows."""
    keep = list(keep or [])
    if with_pos:
        return texts.select(*keep, F.posexplode(words(F.col("value"))).alias("pos", "word"))
    return texts.select(*keep, F.explode(words(F.col("value"))).alias("word"))


def pair_counts(texts: DataFrame) -> DataFrame:
    """(word, next_word, n): how often one word follows another within a text; pairs overlap."""
    listed = texts.select(words(F.col("value")).alias("w")).filter(F.size("w") > 1)
    pairs = F.zip_with(F.slice("w", F.lit(1), F.size("w") - 1), F.slice("w", F.lit(2), F.size("w") - 1),
                       lambda word, after: F.struct(word.alias("word"), after.alias("next_word")))
    return listed.select(F.inline(pairs)).groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n"))


def surging_words(hourly_counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """(window_end, rank, word, n, usual, surge): the k words of each hour that surge most over all hours before.

    ``hourly_counts`` are (window_end, word, n).  ``usual`` is the mean count of
    the word in the clock hours from the first one on; the first hour has no rows.
    """
    first = hourly_counts.agg(F.min("window_end").alias("first"))
    so_far = Window.partitionBy("word").orderBy("window_end").rowsBetween(Window.unboundedPreceding, -1)
    hours = (F.unix_seconds("window_end") - F.unix_seconds("first")) / 3600
    usual = F.coalesce(F.sum("n").over(so_far), F.lit(0)) / F.col("hours")
    surging = (hourly_counts.crossJoin(F.broadcast(first)).withColumn("hours", hours)  # one row
               .withColumn("usual", F.when(F.col("hours") > 0, usual))
               .withColumn("surge", F.round((F.col("n") - F.col("usual")) / F.sqrt(F.col("usual") + 1), 9))
               .filter("surge > 0"))
    return top_k_per_group(surging, ["window_end"], [F.col("surge").desc(), F.col("word").asc()], k).select(
        "window_end", "rank", "word", "n", "usual", "surge")


def per_batch(texts: DataFrame, interval: str = BATCH) -> DataFrame:
    """(window_end, word, n) per tumbling window; no rows for absent words or empty windows."""
    return (tokenize(texts, ["ts"]).groupBy(tumbling(F.col("ts"), interval).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.end").alias("window_end"), "word", "n"))


def per_sliding_window(texts: DataFrame, length: str = "10 seconds",
                       step: str = "5 seconds") -> DataFrame:
    """(window_end, word, n) per sliding window; tokenized once, then expanded into windows."""
    return (tokenize(texts, ["ts"]).groupBy(sliding(F.col("ts"), length, step).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.end").alias("window_end"), "word", "n"))


def totals(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, the empty word included."""
    return tokenize(texts).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def running_changelog(batch_counts: DataFrame) -> DataFrame:
    """(window_end, word, n): running count after each batch in which the word occurs.

    n never falls and the latest row per word is its total.  Work per task is
    bounded by one word-day of batches (see ``running_steps``).
    """
    steps = running_steps(batch_counts.select("window_end", "word", "n"), "word", "window_end", "n")
    return steps.select("window_end", "word", F.col("running").alias("n"))


def ranking(word_totals: DataFrame) -> DataFrame:
    """(rank, word, n) for every word; ranks 1..N by n descending, then word."""
    return global_rank(word_totals, count_order()).select("rank", "word", "n")


def top_per_window(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """(window_end, rank, word, n): top-k words of each window."""
    return top_k_per_group(counts, ["window_end"], count_order(), k).select(
        "window_end", F.col("rank").cast("int").alias("rank"), "word", "n")


def running_board(batch_counts: DataFrame, k: int = TOP_WORDS, interval: str = BATCH) -> DataFrame:
    """(window_end, rank, word, n): top-k words by running count at every tick.

    Ticks run every ``interval`` from the first to the last batch holding a
    word; idle ticks repeat the board.  Each word's running count is a step
    function with one interval per batch it occurs in; the batch counts are
    checkpointed once because the tick range and the intervals both read them.
    """
    spark = batch_counts.sparkSession
    work_root(spark)
    counts = batch_counts.select("window_end", "word", "n").checkpoint(eager=True)
    row = counts.agg(F.min(F.unix_seconds("window_end")), F.max(F.unix_seconds("window_end"))).first()
    if row is None or row[0] is None:
        return spark.createDataFrame([], "window_end timestamp, rank int, word string, n long")
    step = interval_seconds(interval)
    first_s = int(row[0])
    n_ticks = (int(row[1]) - first_s) // step + 1

    def tick_of(ts: Column) -> Column:
        return ((F.unix_seconds(ts) - F.lit(first_s)) / F.lit(step)).cast("long")

    steps = running_steps(counts, "word", "window_end", "n", materialize=False)
    intervals = steps.select("word", F.col("running").alias("n"), tick_of(F.col("window_end")).alias("lo"),
                             F.coalesce(tick_of(F.col("next_order")), F.lit(n_ticks).cast("long")).alias("hi"))
    board = board_per_tick(intervals, "word", "n", k, n_ticks)
    return board.select(
        F.timestamp_seconds(F.lit(first_s) + F.col("tick") * F.lit(step)).alias("window_end"),
        "rank", "word", "n")


def first_batches(batch_counts: DataFrame) -> DataFrame:
    """(word, window_end, n): the earliest batch of each word and its count there."""
    return (batch_counts.groupBy("word")
            .agg(F.min_by(F.struct("window_end", "n"), "window_end").alias("f"))
            .select("word", "f.window_end", "f.n"))


def batch_profile(lines: DataFrame, interval: str = BATCH) -> DataFrame:
    """(window_end, lines, words, distinct_words) per batch with at least one line.

    One scan: ``posexplode_outer`` gives every line at least one row, and the
    row at position 0 (or the single null row of a line without words) marks
    the line.  Counting per (batch, word) first and then per batch keeps both
    aggregations partial and exact, however frequent a word is.
    """
    rows = lines.select(tumbling(F.col("ts"), interval).end.alias("window_end"),
                        F.posexplode_outer(words(F.col("value"))).alias("pos", "word"))
    starts = F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1))
    per_word = rows.groupBy("window_end", "word").agg(F.count("word").alias("c"), starts.alias("starts"))
    return per_word.groupBy("window_end").agg(
        F.sum("starts").cast("long").alias("lines"), F.sum("c").cast("long").alias("words"),
        F.count("word").alias("distinct_words"))
