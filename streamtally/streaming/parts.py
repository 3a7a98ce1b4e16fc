"""Tables whose parts are rewritten one by one, for results that later input changes in places.

Some columns cut a table into parts: a day, a bucket of keys, an hour of a topic.
An update writes the parts that it changes into a folder of its own and then logs
them in one small file.  Readers take each part from the last logged update that
wrote it, so an update that fails half-way changes nothing, and its retry replaces
what it left behind.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamtally import paths


def last_update(spark: SparkSession, path: str) -> int:
    """The number of the last update of the table at ``path``; -1 before the first."""
    log = paths.read_if_present(spark, os.path.join(path, "log"))
    return -1 if log is None else log.agg(F.max("update")).first()[0]


def save_parts(rows: DataFrame, path: str, by: Sequence[str], update: int) -> None:
    """Replace the parts of the table at ``path`` that ``rows`` holds, each of them whole.

    ``by`` names the columns that cut the table.  Updates have rising numbers.
    """
    spark, folder = rows.sparkSession, os.path.join(path, "data", f"update={update}")
    rows.write.mode("overwrite").partitionBy(*by).parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder).select(*by).distinct()
    itself = spark.range(1).select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in by])
    # One file, so that all parts of an update count at once.
    (written.union(itself).withColumn("update", F.lit(update).cast("long"))
     .coalesce(1).write.mode("append").parquet(os.path.join(path, "log")))


def _data_and_newest(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame, list[str]] | None:
    last = last_update(spark, path)
    if last < 0:
        return None
    log = spark.read.parquet(os.path.join(path, "log"))
    by = [c for c in log.columns if c != "update"]
    data = spark.read.schema(f"{schema}, update long").parquet(os.path.join(path, "data"))
    # Files of an update that is not logged may vanish when it is retried.
    return data.filter(F.col("update") <= last), log.groupBy(*by).agg(F.max("update").alias("update")), [*by, "update"]


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current rows of the table at ``path``; empty before its first update."""
    table = _data_and_newest(spark, path, schema)
    if table is None:
        return spark.createDataFrame([], schema)
    data, newest, keys = table
    return data.join(newest, keys, "left_semi").select(StructType.fromDDL(schema).names)


def replaced_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """(file): files that later updates have replaced.

    Only readers that started before those updates still need them, so they can
    be deleted once these are done.
    """
    table = _data_and_newest(spark, path, schema)
    if table is None:
        return spark.createDataFrame([], "file string")
    data, newest, keys = table
    return data.select(*keys, F.col("_metadata.file_path").alias("file")).join(newest, keys, "left_anti").select("file").distinct()
