"""Intermediate tables in the session's shared folder, and small named columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.session import new_job_dir


#: Rows that a Python worker gets at once while a table is written; whole texts can be long.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str, folders: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Each value of the column ``folders`` gets a folder of its own, if one is named.

    Later steps then start from files that every executor sees, so a lost
    executor never causes the steps before to run again.
    """
    path = new_job_dir(df.sparkSession, name)
    before = df.sparkSession.conf.get(_BATCH_SETTING)
    df.sparkSession.conf.set(_BATCH_SETTING, BATCH_ROWS)
    try:
        df.write.parquet(path, partitionBy=folders)
    finally:
        df.sparkSession.conf.set(_BATCH_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_value(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast a value of bounded size; the returned function gives it to a task."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(packed.value)


def shared_arrays(spark: SparkSession, value: object) -> Callable[[], object]:
    """Broadcast arrays, or plain containers of them; tasks must not change them.

    A worker loads them once for all its tasks and keeps no packed copy, unlike with ``shared_value``.
    """
    sent = spark.sparkContext.broadcast(value)
    return lambda: sent.value


def text_or_empty(column: str) -> Column:
    """The text of a column, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
