"""Checkpointed Structured Streaming jobs.

Every job takes a streaming DataFrame (a Kafka subscription, a socket, or a
recorded topic/line folder replayed as a stream), keeps its source progress
and state in ``checkpoint`` and writes its table under ``out``.  Restarting a
job with the same checkpoint resumes after the last committed micro-batch.
``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
``{"availableNow": True}`` for an incremental run, ``{"processingTime":
"5 seconds"}`` for a live one).
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.windows import BATCH, SLIDING_LENGTH, SLIDING_STEP, sliding, tumbling, utc_date
from streamtally.operators import popularity, words
from streamtally import paths
from streamtally.operators.behavior import parse_lines, routed, scored_lines, scored_or_invalid
from streamtally.operators.ledger import STATE as RANGES_STATE
from streamtally.operators.ledger import joined_ranges, new_records
from streamtally.session import rocksdb_state
from streamtally.sources.lines import as_lines
from streamtally.sources.topics import RECORD_ID, decode_records
from streamtally.streaming.parts import last_update, read_parts, save_parts
from streamtally.streaming.sinks import latest_per_key, preview, read_epochs, write_epoch

AVAILABLE_NOW = {"availableNow": True}
COUNTS = "window_end timestamp, word string, n long"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def distinct_topic_records(records: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Decoded records, each (topic, partition, offset) once across the whole stream.

    Without a horizon every record id stays in the state store (exact, state
    grows with the topic).  With a horizon such as '3 hours', ids are dropped
    from state once the event-time watermark passes them, bounding state;
    copies redelivered later than that would then count again.
    """
    decoded = decode_records(records)
    if redelivery_horizon:
        return (decoded.withWatermark("ts", redelivery_horizon)
                .dropDuplicatesWithinWatermark(RECORD_ID))
    return decoded.dropDuplicates(RECORD_ID)


def ingest_topic(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land topics as decoded lines (topic, partition, offset, ts, value), each record once.

    The offsets read are kept as ranges, so the state grows with the gaps in a
    topic and not with its records.  The file sink commits each micro-batch's
    files in its own log, so a restart adds no row twice and loses none.
    """
    rows = new_records(decode_records(records))
    with rocksdb_state(records.sparkSession):
        return _start(rows.writeStream.format("parquet").option("path", out).outputMode("append"),
                      checkpoint, trigger)


def first_positions(records: DataFrame, since: str) -> DataFrame:
    """Where a subscription made at ``since`` begins: ``topic``, ``partition``, ``start``.

    A partition is read from its least offset with that time or a later one, or
    from the end of ``records`` if it has none.
    """
    later = F.min(F.when(F.col("timestamp") >= F.lit(since).cast("timestamp"), F.col("offset")))
    return records.groupBy("topic", "partition").agg(F.coalesce(later, F.max("offset") + 1).alias("start"))


def ingest_since(records: DataFrame, recorded: DataFrame, since: str, out: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Land recorded topics from the moment ``since`` on, as a subscription made then would.

    The first start finds the position of every partition in ``recorded`` and
    keeps it beside the checkpoint; later starts go on from there, whatever time
    it is.  Partitions that appear later are read from their first offset.
    """
    spark, kept = records.sparkSession, os.path.join(checkpoint, "positions")
    if not paths.exists(spark, os.path.join(checkpoint, "query", "metadata")):
        first_positions(recorded, since).write.mode("overwrite").parquet(kept)
    positions = F.broadcast(spark.read.parquet(kept))  # one row for each partition of a topic
    wanted = (records.join(positions, ["topic", "partition"], "left")
              .filter(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).select(records.columns))
    return ingest_topic(wanted, out, os.path.join(checkpoint, "query"), trigger)


def ingest_lines(lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land a line stream as (ts, value), every line kept as received."""
    return _start(as_lines(lines).writeStream.format("parquet").option("path", out)
                  .outputMode("append"), checkpoint, trigger)


def _count_sink(out: str, preview_rows: int) -> Callable[[DataFrame, int], None]:
    counts_path = os.path.join(out, "counts")
    shown_path = os.path.join(out, "preview")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        write_epoch(batch, counts_path, epoch_id)
        if preview_rows:
            preview(batch, "window_end", words.count_order(), preview_rows, shown_path, epoch_id)
        batch.unpersist()
    return sink


def word_counts(texts: DataFrame, out: str, checkpoint: str, length: str = BATCH,
                step: str | None = None, preview_rows: int = 10,
                trigger: dict | None = None) -> StreamingQuery:
    """Count words per window of a (ts, value) text stream; counts live in the checkpoint state.

    Tumbling windows by default, sliding ones when ``step`` is given.  Late
    rows update their own window: the aggregation runs in update mode and
    each micro-batch writes the new counts of changed (window, word) keys to
    ``out/counts`` and prints up to ``preview_rows`` rows of each window.
    """
    window = sliding(F.col("ts"), length, step) if step else tumbling(F.col("ts"), length)
    counts = (words.tokenize(texts, ["ts"]).groupBy(window.alias("w"), "word")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.end").alias("window_end"), "word", "n"))
    return _start(counts.writeStream.outputMode("update").foreachBatch(_count_sink(out, preview_rows)),
                  checkpoint, trigger)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a derived result (a changelog, a board) as a table and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


CHANGELOG = "window_end timestamp, word string, n long, so_far long, ends_day boolean, day date"


def word_changelog(spark: SparkSession, out: str) -> DataFrame:
    """Running count after each batch a word occurs in, from the table ``out/changelog``.

    The table is kept by day and counts each word from the start of its day.  Only
    days with counts that changed since the last call are rewritten; what a word
    had before a day is added on reading, so late rows also correct later days.
    """
    changelog, counts = os.path.join(out, "changelog"), os.path.join(out, "counts")
    epochs = read_epochs(spark, counts, COUNTS)
    there, done = (epochs.agg(F.max("epoch")).first()[0], last_update(spark, changelog))
    if there is not None and there > done:
        new = epochs.filter(F.col("epoch") > done).withColumn("day", utc_date(F.col("window_end")))
        old = read_parts(spark, changelog, CHANGELOG).join(new.select("day").distinct(), "day", "left_semi")
        both = new.unionByName(old.select("window_end", "word", "n", F.lit(-1).alias("epoch"), "day"))
        in_day = Window.partitionBy("day", "word").orderBy("window_end")
        current = latest_per_key(both.repartitionByRange("day", "word"), ["day", "word", "window_end"])
        save_parts(current.select("window_end", "word", "n", F.sum("n").over(in_day).alias("so_far"),
                                  F.lead("n").over(in_day).isNull().alias("ends_day"), "day"), changelog, ["day"], there)
    days = read_parts(spark, changelog, CHANGELOG)
    earlier = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.filter("ends_day").select("day", "word", F.coalesce(F.sum("so_far").over(earlier), F.lit(0)).alias("before"))
    return days.join(before, ["day", "word"]).select("window_end", "word", (F.col("before") + F.col("so_far")).alias("n"))


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current (window_end, word, n) of a word-count job's table."""
    rows = read_epochs(spark, os.path.join(out, "counts"), COUNTS)
    return latest_per_key(rows, ["window_end", "word"])


def read_preview(spark: SparkSession, out: str) -> DataFrame:
    """Rows a word-count job printed: for each window, those of the last micro-batch that showed it."""
    rows = read_epochs(spark, os.path.join(out, "preview"), COUNTS)
    last = rows.groupBy("window_end").agg(F.max("epoch").alias("epoch"))
    return rows.join(last, ["window_end", "epoch"]).select("window_end", "word", "n")


def watermarked_sliding_counts(texts: DataFrame, out: str, checkpoint: str, delay: str = "1 minute",
                               length: str = SLIDING_LENGTH, step: str = SLIDING_STEP,
                               trigger: dict | None = None) -> StreamingQuery:
    """Sliding word counts finalised once the watermark passes each window.

    Append mode writes every window exactly once, when ``ts`` has advanced
    ``delay`` past its end; records arriving behind the watermark are dropped
    and window state is evicted, so the counts' state stays bounded for open
    vocabularies (de-duplicating ``texts`` keeps state of its own).
    """
    counts = (words.tokenize(texts.withWatermark("ts", delay), ["ts"])
              .groupBy(sliding(F.col("ts"), length, step).alias("w"), "word")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.end").alias("window_end"), "word", "n"))
    return _start(counts.writeStream.format("parquet").option("path", out).outputMode("append"),
                  checkpoint, trigger)


MESSAGES = ("topic string, partition int, offset long, ts timestamp, window_end timestamp, "
            "page_id string, score double, value string, reason string")
SEED = "page_id string, score double"


def land_messages(records: DataFrame, checkpoint: str, interval: str = BATCH, trigger: dict | None = None) -> StreamingQuery:
    """Parse each message once and land it under ``checkpoint``: scored, or with the reason why it is invalid.

    Returns when the landed table can be read: after the run, or for a live
    trigger once the first message is there.
    """
    spark, landed = records.sparkSession, os.path.join(checkpoint, "messages")
    messages = scored_or_invalid(parse_lines(new_records(decode_records(records))), interval)
    with rocksdb_state(spark):
        landing = _start(messages.writeStream.format("parquet").option("path", landed).outputMode("append"),
                         os.path.join(checkpoint, "landing"), trigger)
    if trigger in (None, AVAILABLE_NOW):
        landing.awaitTermination()
    while landing.isActive and not paths.exists(spark, landed):
        time.sleep(1)
    if not paths.exists(spark, landed):  # the run is over and there was no message
        spark.createDataFrame([], MESSAGES).write.parquet(landed)
    return landing


def read_messages(spark: SparkSession, checkpoint: str) -> DataFrame:
    """All messages that ``land_messages`` landed."""
    return spark.read.schema(MESSAGES).parquet(os.path.join(checkpoint, "messages"))


def _valid_stream(spark: SparkSession, checkpoint: str) -> DataFrame:
    return spark.readStream.schema(MESSAGES).parquet(os.path.join(checkpoint, "messages")).filter("reason is null")


def page_batch_sums(records: DataFrame, seed: DataFrame | None, checkpoint: str,
                    interval: str = BATCH, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the popularity per 5-second batch and page in a checkpoint, on top of seed totals.

    One query lands the messages (``land_messages``).  A second one sums up the landed scores per (window_end,
    page_id) in its state, which late messages correct.  The seed totals enter
    the same state as rows without a window, when the job first starts; a
    restart never applies them again.  All that a restart needs, and all that
    ``read_page_batch_sums``, ``read_seed`` and ``read_quarantine`` read, lies
    under ``checkpoint``.
    """
    spark = records.sparkSession
    seeds, totals = (os.path.join(checkpoint, d) for d in ("seed", "totals"))
    if not paths.exists(spark, os.path.join(totals, "metadata")):
        first = seed.select("page_id", F.col("score").cast("double")) if seed is not None else spark.createDataFrame([], SEED)
        first.write.mode("overwrite").parquet(seeds)
    landing = land_messages(records, checkpoint, interval, trigger)
    valid = _valid_stream(spark, checkpoint).select("window_end", "page_id", "score")
    start = spark.readStream.schema(SEED).parquet(seeds).select(F.lit(None).cast("timestamp").alias("window_end"), "page_id", "score")
    sums = valid.union(start).groupBy("window_end", "page_id").agg(F.count(F.lit(1)).alias("messages"), F.sum("score").alias("score"))
    return [landing, _start(sums.writeStream.format("noop").outputMode("update"), totals, trigger)]


def _page_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    totals = os.path.join(checkpoint, "totals")
    if not paths.exists(spark, os.path.join(totals, "state")):  # neither seed totals nor messages so far
        return spark.createDataFrame([], "window_end timestamp, page_id string, messages long, score double")
    return (spark.read.format("statestore").load(totals)
            .select("key.window_end", "key.page_id", F.col("value.count").alias("messages"), F.col("value.sum").alias("score")))


def read_page_batch_sums(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Current (window_end, page_id, messages, score) in the state of a ``page_batch_sums`` job."""
    return _page_state(spark, checkpoint).filter("window_end is not null")


def read_seed(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The seed totals (page_id, score) in the state of a ``page_batch_sums`` job."""
    return _page_state(spark, checkpoint).filter("window_end is null").select("page_id", "score")


def read_quarantine(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The invalid records that a ``page_batch_sums`` job set aside, with the reason."""
    return (read_messages(spark, checkpoint).filter("reason is not null")
            .select("topic", "partition", "offset", "ts", "value", "reason"))


def page_sessions(records: DataFrame, checkpoint: str, gap: str = "30 minutes", trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep sessions of activity per page in a checkpoint; a session ends after more than ``gap`` without a message.

    Late messages count at their own time, so one can join two sessions in the state.
    """
    landing = land_messages(records, checkpoint, trigger=trigger)
    sessions = (_valid_stream(records.sparkSession, checkpoint).groupBy("page_id", F.session_window("ts", gap))
                .agg(F.min("ts"), F.max("ts"), F.count(F.lit(1)), F.sum("score")))
    return [landing, _start(sessions.writeStream.format("noop").outputMode("complete"), os.path.join(checkpoint, "sessions"), trigger)]


def read_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(page_id, session_start, session_end, messages, score) in the state of a ``page_sessions`` job."""
    sessions = os.path.join(checkpoint, "sessions")
    if not paths.exists(spark, os.path.join(sessions, "state")):
        return spark.createDataFrame([], "page_id string, session_start timestamp, session_end timestamp, messages long, score double")
    return spark.read.format("statestore").load(sessions).select(
        "value.page_id", F.col("value.min").alias("session_start"), F.col("value.max").alias("session_end"),
        F.col("value.count").alias("messages"), F.col("value.sum").alias("score"))


def split_topics(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land the records of shared topics in one folder per route under ``out``, in one pass."""
    rows = routed(parse_lines(new_records(decode_records(records))))
    with rocksdb_state(records.sparkSession):
        return _start(rows.writeStream.format("parquet").option("path", out).partitionBy("route").outputMode("append"),
                      checkpoint, trigger)


def read_ledger(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The ranges of offsets that an ``ingest_topic`` job has read, from its state."""
    if not paths.exists(spark, os.path.join(checkpoint, "state")):
        return joined_ranges(spark.createDataFrame([], "topic string, partition int, first long, last long, copies long"))
    blocks = spark.read.format("statestore").option("stateVarName", RANGES_STATE).load(checkpoint)
    return joined_ranges(blocks.select("key.topic", "key.partition", F.inline(F.arrays_zip("value.first", "value.last", "value.copies"))))


TOTALS = "page_id string, score double, updated_at timestamp, bucket int"
#: Parts of a table of page totals.
BUCKETS = 64


def merge_page_totals(records: DataFrame, seed: DataFrame, out: str, checkpoint: str,
                      interval: str = BATCH, trigger: dict | None = None) -> StreamingQuery:
    """Maintain a page totals table (page_id, score, updated_at) by merging every micro-batch.

    The table starts as the seed and is kept in buckets of pages; a micro-batch
    rewrites those that it has messages for.  One that was merged before a
    restart is not merged again.
    """
    spark, totals = records.sparkSession, os.path.join(out, "totals")
    bucket = F.pmod(F.xxhash64("page_id"), F.lit(BUCKETS)).cast("int").alias("bucket")
    if last_update(spark, totals) < 0:
        start = seed.select("page_id", F.col("score").cast("double"), F.lit(None).cast("timestamp").alias("updated_at"), bucket)
        save_parts(start.repartition("bucket"), totals, ["bucket"], 0)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        if last_update(spark, totals) > epoch_id:
            batch.write.format("noop").mode("overwrite").save()  # the seen record ids must still reach the state
            return
        sums = (scored_lines(parse_lines(batch)).groupBy("page_id")
                .agg(F.sum("score").alias("score"), F.max(tumbling(F.col("ts"), interval).end).alias("updated_at"))
                .select("page_id", "score", "updated_at", bucket).persist())
        old = read_parts(spark, totals, TOTALS).join(sums.select("bucket").distinct(), "bucket", "left_semi")
        merged = (old.unionByName(sums).repartition("bucket").groupBy("bucket", "page_id")
                  .agg(F.sum("score").alias("score"), F.max("updated_at").alias("updated_at")))
        save_parts(merged, totals, ["bucket"], epoch_id + 1)
        sums.unpersist()

    return _start(distinct_topic_records(records).writeStream.foreachBatch(merge), checkpoint, trigger)


def read_page_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current rows of a ``merge_page_totals`` table."""
    return read_parts(spark, os.path.join(out, "totals"), TOTALS).drop("bucket")


def live_leaderboard(records: DataFrame, seed: DataFrame | None, out: str, checkpoint: str,
                     k: int = popularity.BOARD_SIZE, trigger: dict | None = None) -> StreamingQuery:
    """Print and keep the seeded top-k pages after every micro-batch, as a live board.

    Running totals per page live in the checkpoint state (complete mode: the
    state is re-emitted whole each micro-batch, one row per page); each
    micro-batch adds the seed, ranks, prints the k best and writes them with
    the batch id to ``out/boards``.  Totals can fall, so the full totals,
    not only the last board, are ranked each time.
    """
    parsed = parse_lines(distinct_topic_records(records))
    totals = scored_lines(parsed).groupBy("page_id").agg(F.sum("score").alias("score"))
    boards = os.path.join(out, "boards")

    def publish_board(batch: DataFrame, epoch_id: int) -> None:
        current = popularity.seeded_totals(batch, seed) if seed is not None else batch
        board = popularity.top_pages(current, k).persist()
        write_epoch(board, boards, epoch_id)
        board.orderBy("rank").show(k, truncate=False)
        board.unpersist()

    return _start(totals.writeStream.outputMode("complete").foreachBatch(publish_board),
                  checkpoint, trigger)


def page_leaderboard(spark: SparkSession, checkpoint: str, out: str, k: int = popularity.BOARD_SIZE) -> DataFrame:
    """The seeded top-k board at every tick from the state of a ``page_batch_sums`` job, written to ``out``."""
    board = popularity.leaderboard_per_tick(read_page_batch_sums(spark, checkpoint), read_seed(spark, checkpoint), k)
    return save_table(board, out)
