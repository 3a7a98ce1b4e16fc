"""Table existence and small commit logs, through the DataFrame reader and writer only."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: What Spark says of a folder that does not exist, or that holds no data file yet.
NOTHING_THERE = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been committed there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in NOTHING_THERE:
            return None
        raise


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def log_commit(spark: SparkSession, log: str, version: int) -> None:
    """Record that ``version`` is complete; recording it twice is harmless."""
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(log)


def last_commit(spark: SparkSession, log: str) -> int | None:
    """The newest recorded version, or None."""
    table = read_if_present(spark, log)
    return None if table is None else table.agg(F.max("version")).first()[0]
