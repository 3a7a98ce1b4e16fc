"""Topic records: Kafka subscription, recorded topic folders, decoding and dedup.

Every topic source yields the Kafka source's record shape.  A record is
identified by (topic, partition, offset); a consumer restart can redeliver a
block, so identical copies of a record may appear later in the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.sources.catalog import stream_path

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_ID = ["topic", "partition", "offset"]

# Options that the Kafka source manages itself and rejects when passed through.
_KAFKA_MANAGED = {"key.deserializer", "value.deserializer", "auto.offset.reset",
                  "enable.auto.commit", "group.id"}


def kafka_options(servers: str, topics: str | list[str], starting_offsets: str = "latest",
                  **options: str) -> dict[str, str]:
    """The Kafka source's options for a subscription."""
    for key in options:
        if key.removeprefix("kafka.") in _KAFKA_MANAGED:
            raise ValueError(f"option {key} is managed by the Kafka source")
    return {"kafka.bootstrap.servers": servers,
            "subscribe": topics if isinstance(topics, str) else ",".join(topics),
            "startingOffsets": starting_offsets, "failOnDataLoss": "true", **options}


def kafka_subscribe(spark: SparkSession, servers: str, topics: str | list[str],
                    starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to Kafka topics as a stream of records, from new ones on unless told otherwise.

    Offsets live in the query checkpoint, so a restart resumes where the last
    committed batch ended.  Needs the spark-sql-kafka package on the classpath.
    """
    reader = spark.readStream.format("kafka").options(**kafka_options(servers, topics, starting_offsets, **options))
    try:
        return reader.load()
    except Exception as err:
        if "kafka" in str(err).lower() and "data source" in str(err).lower():
            raise RuntimeError(KAFKA_MISSING) from err
        raise


KAFKA_MISSING = ("the Kafka connector is not on the classpath; start Spark with "
                 "--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>")


def recorded_topic_stream(spark: SparkSession, folder: str, table: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a folder of recorded topic records (Parquet) as a stream.

    Files are taken in modification-time order, each once; progress is kept in
    the query checkpoint, as Kafka offsets are.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(folder, table))


def decoded_value(value: Column) -> Column:
    """UTF-8 text of a record value; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_records(records: DataFrame, keep_key: bool = False) -> DataFrame:
    """Records as (topic, partition, offset, ts, value) with the value decoded to text."""
    cols = ["topic", "partition", "offset", F.col("timestamp").alias("ts"),
            decoded_value(F.col("value")).alias("value")]
    if keep_key:
        cols.append("key")
    return records.select(*cols)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows with the same record id are exact copies, so on a table the copies
    are removed by a hash aggregation over the projected columns (callers
    project first, keeping the shuffle narrow); hashing on whole rows spreads
    them evenly even when one topic partition is hot.  On a stream the
    record id is kept in the state store, so a copy arriving in a later
    micro-batch is dropped too.
    """
    if df.isStreaming:
        return df.dropDuplicates(RECORD_ID)
    return df.distinct()


def publish(records: DataFrame, topic: str, servers: str | None = None,
            folder: str | None = None) -> None:
    """Publish (key, value) records to a topic; any write error fails the job.

    With ``servers`` the records go to Kafka.  With ``folder`` they are
    appended as recorded topic records under ``folder/<topic>``, the form the
    recorded-topic source reads back.
    """
    out = records.select(F.lit(topic).alias("topic"), F.col("key").cast("binary"),
                         F.col("value").cast("binary"))
    if servers:
        try:
            (out.write.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("topic", topic).save())
        except Exception as err:
            if "kafka" in str(err).lower() and "data source" in str(err).lower():
                raise RuntimeError(KAFKA_MISSING) from err
            raise
    elif folder:
        out.write.mode("append").parquet(os.path.join(folder, topic))
    else:
        raise ValueError("publish needs Kafka servers or a topic folder")
