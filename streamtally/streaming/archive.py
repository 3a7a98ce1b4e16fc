"""An archive of raw topic records by topic, date and hour, kept in few large files.

Every micro-batch is appended as it comes, in many small files.  A compaction
merges what has been appended since the last one into the hours it belongs to,
without the copies of redelivered records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally import paths
from streamtally.functions.windows import utc_date, utc_hour
from streamtally.sources.topics import RECORD_ID
from streamtally.streaming.parts import last_update, read_parts, replaced_files, save_parts
from streamtally.streaming.sinks import write_epoch

HOURS = ["topic", "date", "hour"]
ARCHIVED = ("topic string, partition int, offset long, timestamp timestamp, timestampType int, "
            "key binary, value binary, date date, hour int")


def _folders(out: str) -> tuple[str, str, str]:
    return os.path.join(out, "received"), os.path.join(out, "received_log"), os.path.join(out, "hours")


def archive_records(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the records of a topic stream to the archive at ``out``, bytes unchanged.

    Positions in the topics live in ``checkpoint``.  A late record belongs to the
    hour of its own timestamp.
    """
    spark, (received, log, _) = records.sparkSession, _folders(out)
    dated = records.select(*RECORD_ID, "timestamp", "timestampType", "key", "value",
                           utc_date(F.col("timestamp")).alias("date"), utc_hour(F.col("timestamp")).alias("hour"))

    def append(batch: DataFrame, epoch_id: int) -> None:
        if (paths.last_commit(spark, log) or 0) <= epoch_id:  # else a restart repeats a batch that is there
            write_epoch(batch, received, epoch_id, HOURS)
            paths.log_commit(spark, log, epoch_id + 1)

    return (dated.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def compact_archive(spark: SparkSession, out: str) -> None:
    """Merge what was appended since the last compaction; only hours with new records are rewritten.

    It can run beside the stream.  The number of an update is the number of
    micro-batches merged so far, so a compaction that failed starts again from
    the same rows, and one without new records does nothing.
    """
    received, log, hours = _folders(out)
    there, merged = paths.last_commit(spark, log) or 0, max(last_update(spark, hours), 0)
    if there <= merged:
        return
    new = (spark.read.schema(f"{ARCHIVED}, epoch long").parquet(received)
           .filter((F.col("epoch") >= merged) & (F.col("epoch") < there)).drop("epoch"))
    old = read_parts(spark, hours, ARCHIVED).join(new.select(*HOURS).distinct(), HOURS, "left_semi")
    # Ranges keep an hour in few files and still spread a busy one over several tasks.
    place = [*HOURS, "partition", "offset"]
    save_parts(old.unionByName(new).repartitionByRange(*place).dropDuplicates(place), hours, HOURS, there)


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """The compacted records, each once, in the shape of topic records with ``date`` and ``hour``."""
    return read_parts(spark, _folders(out)[2], ARCHIVED)


def replaced_archive_files(spark: SparkSession, out: str) -> DataFrame:
    """(file): files of the archive that a compaction has merged into others and no new reader needs."""
    received, _, hours = _folders(out)
    replaced, merged = replaced_files(spark, hours, ARCHIVED), last_update(spark, hours)
    if merged < 1:
        return replaced
    small = spark.read.schema(f"{ARCHIVED}, epoch long").parquet(received).filter(F.col("epoch") < merged)
    return replaced.union(small.select("_metadata.file_path").distinct())
