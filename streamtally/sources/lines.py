"""Line streams: a text socket or recorded line files, as (ts, value) lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.sources.catalog import stream_path

LINE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket, stamped with arrival time.

    The socket source lives on the driver and cannot replay after a failure;
    use it for demos, and recorded line files or a topic for real jobs.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", "true").load())


def line_table_stream(spark: SparkSession, folder: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay recorded lines (value STRING, timestamp TIMESTAMP) from Parquet files."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(folder, table))


def as_lines(df: DataFrame) -> DataFrame:
    """The fixed lines schema: ts TIMESTAMP, value STRING, the line unchanged."""
    return df.select(F.col("timestamp").cast("timestamp").alias("ts"), F.col("value").cast("string"))
