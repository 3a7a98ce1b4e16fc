"""Named jobs that run as Structured Streaming queries over recorded topics and line files.

Each job replays its input folder as a stream with an ``availableNow``
trigger, keeps progress and state in a checkpoint under the work folder,
writes its table there and returns the table read back.  Pointed at Kafka or
a socket instead (``streamtally.sources``), the same job runs live.
"""

from __future__ import annotations

import operator
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.operators import popularity, words
from streamtally.operators.state import keyed_state_fold as fold_by_key
from streamtally.operators.state import sum_fold, sum_groups
from streamtally.operators.behavior import parse_lines, scored_lines
from streamtally.plans import inputs
from streamtally.session import new_job_dir, rocksdb_state
from streamtally.sources.lines import as_lines, line_table_stream
from streamtally.sources.topics import kafka_subscribe, recorded_topic_stream
from streamtally.streaming import archive, jobs
from streamtally.streaming.sinks import read_epochs, write_epoch


# Tables are read with their schema, as a stream without rows writes no file.
RECORDS = "topic string, partition int, offset long, ts timestamp, value string"
LINES = "ts timestamp, value string"
COUNTS = "window_end timestamp, word string, n long"


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """Where a job keeps its table and its checkpoint.

    With ``streamtally.jobs.dir`` each job has a lasting folder there, so a
    second run goes on where the first one ended.  Else every run is a new one.
    """
    lasting = spark.conf.get("streamtally.jobs.dir", None)
    base = os.path.join(lasting, name) if lasting else new_job_dir(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


TOPICS = {inputs.BEHAVIOR: "page-activity", inputs.WORDS: "chat-lines"}


def _topic(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table's topic in Kafka when ``streamtally.kafka.source`` names its servers, else the recorded table.

    ``streamtally.kafka.startingOffsets`` says where a first start begins:
    ``latest`` unless set.  A run reads what has been written since the one
    before, which it only knows in a lasting folder (``streamtally.jobs.dir``).
    """
    servers = spark.conf.get("streamtally.kafka.source", None)
    if not servers:
        return recorded_topic_stream(spark, folder, table)
    starting = spark.conf.get("streamtally.kafka.startingOffsets", "latest")
    if starting == "latest" and not spark.conf.get("streamtally.jobs.dir", None):
        raise ValueError("a job that starts at the latest offsets needs streamtally.jobs.dir, or it never reads a record")
    return kafka_subscribe(spark, servers, TOPICS[table], starting)


def word_topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the text topic as decoded lines, each record once."""
    out, ckpt = _dirs(spark, "word_topic_ingest")
    _run(jobs.ingest_topic(_topic(spark, folder, inputs.WORDS), out, ckpt))
    return spark.read.schema(RECORDS).parquet(out)


def behavior_topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the behavior topic as decoded lines, each record once."""
    out, ckpt = _dirs(spark, "behavior_topic_ingest")
    _run(jobs.ingest_topic(_topic(spark, folder, inputs.BEHAVIOR), out, ckpt))
    return spark.read.schema(RECORDS).parquet(out)


#: When the live topics were first subscribed to, for replaying that subscription.
FIRST_SUBSCRIBED = "2026-05-04 12:00:00+00:00"


def latest_offset_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land both topics from the moment of the first subscription on; nothing written before is read."""
    out, ckpt = _dirs(spark, "latest_offset_ingest")
    both = _both_topics(spark, folder)
    if spark.conf.get("streamtally.kafka.source", None):
        _run(jobs.ingest_topic(both, out, ckpt))
    else:
        recorded = inputs.behavior_records(spark, folder).unionByName(inputs.word_records(spark, folder))
        _run(jobs.ingest_since(both, recorded, FIRST_SUBSCRIBED, out, ckpt))
    return spark.read.schema(RECORDS).parquet(out)


def _both_topics(spark: SparkSession, folder: str) -> DataFrame:
    return _topic(spark, folder, inputs.BEHAVIOR).unionByName(_topic(spark, folder, inputs.WORDS))


def shared_topic_split(spark: SparkSession, folder: str) -> DataFrame:
    """Behavior messages, text, malformed messages and tombstones of both topics, each landed in its own folder."""
    out, ckpt = _dirs(spark, "shared_topic_split")
    _run(jobs.split_topics(_both_topics(spark, folder), out, ckpt))
    return spark.read.schema(f"{RECORDS}, route string").parquet(out)


def topic_offset_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ranges of offsets read from each topic partition, with their copies and the gaps between them."""
    out, ckpt = _dirs(spark, "topic_offset_ledger")
    _run(jobs.ingest_topic(_both_topics(spark, folder), out, ckpt))
    return jobs.read_ledger(spark, ckpt)


def topic_archive_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of both topics, archived by hour and merged into few files, so that later jobs can replay them."""
    out, ckpt = _dirs(spark, "topic_archive_compaction")
    _run(archive.archive_records(_both_topics(spark, folder), out, ckpt))
    archive.compact_archive(spark, out)
    return archive.read_archive(spark, out)


def line_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the socket line stream as (ts, value), every line kept."""
    out, ckpt = _dirs(spark, "line_stream_ingest")
    _run(jobs.ingest_lines(line_table_stream(spark, folder, inputs.SOCKET), out, ckpt))
    return spark.read.schema(LINES).parquet(out)


def _topic_texts(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.distinct_topic_records(_topic(spark, folder, inputs.WORDS))


def _socket_texts(spark: SparkSession, folder: str) -> DataFrame:
    return as_lines(line_table_stream(spark, folder, inputs.SOCKET))


def _counts(spark: SparkSession, name: str, texts: DataFrame, step: str | None = None,
            length: str = "5 seconds", preview_rows: int = 10) -> str:
    out, ckpt = _dirs(spark, name)
    _run(jobs.word_counts(texts, out, ckpt, length=length, step=step, preview_rows=preview_rows))
    return out


def kafka_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 5-second batch of the text topic."""
    out = _counts(spark, "kafka_word_count", _topic_texts(spark, folder))
    return jobs.read_word_counts(spark, out)


def socket_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 5-second batch of the socket lines; repeated lines count again."""
    out = _counts(spark, "socket_word_count", _socket_texts(spark, folder))
    return jobs.read_word_counts(spark, out)


def kafka_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over 10-second windows sliding every 5 seconds on the text topic."""
    out = _counts(spark, "kafka_sliding_word_count", _topic_texts(spark, folder),
                  step="5 seconds", length="10 seconds")
    return jobs.read_word_counts(spark, out)


def socket_sliding_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over 10-second windows sliding every 5 seconds on the socket lines."""
    out = _counts(spark, "socket_sliding_word_count", _socket_texts(spark, folder),
                  step="5 seconds", length="10 seconds")
    return jobs.read_word_counts(spark, out)


def console_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The rows each batch printed to the console: at most ten per batch window."""
    out = _counts(spark, "console_preview", _topic_texts(spark, folder))
    return jobs.read_preview(spark, out)


def kafka_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per word after each batch it occurs in; batch counts live in the checkpoint."""
    out = _counts(spark, "kafka_running_word_count", _topic_texts(spark, folder), preview_rows=0)
    return jobs.word_changelog(spark, out)


def running_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words with the highest running count at every tick; batch counts live in the checkpoint."""
    out = _counts(spark, "running_top_words", _topic_texts(spark, folder), preview_rows=0)
    return words.running_board(jobs.read_word_counts(spark, out))


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words of each hour that surge most over all hours before; hourly counts live in the checkpoint."""
    out = _counts(spark, "trending_words", _topic_texts(spark, folder), length="1 hour", preview_rows=0)
    return words.surging_words(jobs.read_word_counts(spark, out))


def kafka_sliding_word_count_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding counts finalised once a one-minute watermark passes each window."""
    out, ckpt = _dirs(spark, "kafka_sliding_word_count_watermarked")
    _run(jobs.watermarked_sliding_counts(_topic_texts(spark, folder), out, ckpt))
    return spark.read.schema(COUNTS).parquet(out)


def _page_sums(spark: SparkSession, folder: str, name: str, seeded: bool = True) -> tuple[str, str]:
    out, ckpt = _dirs(spark, name)
    seed = inputs.seed_totals(spark, folder) if seeded else None
    _run(jobs.page_batch_sums(_topic(spark, folder, inputs.BEHAVIOR), seed, ckpt))
    return out, ckpt


def page_popularity_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded top-five board at every 5-second tick, from checkpointed per-batch page sums."""
    out, ckpt = _page_sums(spark, folder, "page_popularity_leaderboard")
    return jobs.page_leaderboard(spark, ckpt, out)


def late_score_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What each batch with late messages showed when it closed, and what they made of it."""
    _, ckpt = _dirs(spark, "late_score_corrections")
    _run(jobs.land_messages(_topic(spark, folder, inputs.BEHAVIOR), ckpt))
    return popularity.late_corrections(jobs.read_messages(spark, ckpt))


def page_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of activity per page, each ending after 30 minutes without a message."""
    _, ckpt = _dirs(spark, "page_activity_sessions")
    _run(jobs.page_sessions(_topic(spark, folder, inputs.BEHAVIOR), ckpt))
    return jobs.read_sessions(spark, ckpt)


def live_page_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded top five printed after every micro-batch, as (epoch, rank, page_id, score)."""
    out, ckpt = _dirs(spark, "live_page_leaderboard")
    _run(jobs.live_leaderboard(_topic(spark, folder, inputs.BEHAVIOR), inputs.seed_totals(spark, folder),
                               out, ckpt))
    return read_epochs(spark, os.path.join(out, "boards"), "rank int, page_id string, score double")


def popularity_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running unseeded total after each batch in which a page has messages."""
    _, ckpt = _page_sums(spark, folder, "popularity_running", seeded=False)
    return popularity.running_changelog(jobs.read_page_batch_sums(spark, ckpt))


def popularity_seeded_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded running total after each batch in which a page has messages."""
    _, ckpt = _page_sums(spark, folder, "popularity_seeded_changelog")
    return popularity.running_changelog(jobs.read_page_batch_sums(spark, ckpt), jobs.read_seed(spark, ckpt))


def page_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Totals table built from the seed and merged with every micro-batch's page sums."""
    out, ckpt = _dirs(spark, "page_totals_merge")
    _run(jobs.merge_page_totals(_topic(spark, folder, inputs.BEHAVIOR), inputs.seed_totals(spark, folder),
                                out, ckpt))
    return jobs.read_page_totals(spark, out)


def keyed_state_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded page totals folded per micro-batch by a user function, as (epoch, page_id, score).

    The fold here sums scores; the state starts from the seed totals and
    each micro-batch emits the new state of every page with messages in it.
    """
    out, ckpt = _dirs(spark, "keyed_state_fold")
    scored = scored_lines(parse_lines(jobs.distinct_topic_records(_topic(spark, folder, inputs.BEHAVIOR))))
    folded = fold_by_key(scored.select("page_id", "score"), "page_id", sum_fold("score"), "score",
                         T.DoubleType(), initial=inputs.seed_totals(spark, folder), merge=operator.add,
                         fold_groups=sum_groups("score"))
    path = os.path.join(out, "changelog")
    with rocksdb_state(spark):
        query = (folded.writeStream.outputMode("update")
                 .foreachBatch(lambda batch, epoch: write_epoch(batch, path, epoch))
                 .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    _run(query)
    return read_epochs(spark, path, "page_id string, score double").select(
        "epoch", "page_id", F.col("score").cast("double"))
