"""A folder of tables, one Parquet file or folder per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """A pattern for the files of table ``name``, or of tables it matches, for replaying them as a stream.

    A table may be one file or a folder of files; a stream takes either only through a pattern.
    """
    file = name if name.endswith(".parquet") else f"{name}.parquet"
    return os.path.join(folder, f"{{{file}}}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))

