"""Row-count window jobs over the integer series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators.series import row_windows as windows
from streamtally.sources.catalog import read_table

SERIES = "series_points"


def row_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive windows of two items stepping by two, per series in (pos, item) order."""
    return windows(read_table(spark, folder, SERIES), "series_id", ["pos", "item"], "item", 2, 2)


def row_windows_overlapping(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping windows of four items stepping by one, per series in (pos, item) order."""
    return windows(read_table(spark, folder, SERIES), "series_id", ["pos", "item"], "item", 4, 1)
