"""Micro-batch sinks that survive retries, and reading their tables back.

An epoch table gets one folder per micro-batch (``epoch=<id>``).  A retried
micro-batch overwrites its own folder, so a replay after a failure never
doubles rows; together with the query checkpoint this makes the sink
exactly-once.  Update-mode aggregations write the new value of each changed
key, so the table's current content is the latest epoch's row per key.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally import paths
from streamtally.operators.ranking import top_k_per_group


def write_epoch(batch: DataFrame, path: str, epoch_id: int, by: Sequence[str] = ()) -> None:
    """Write one micro-batch into its own epoch folder, replacing a partial earlier attempt.

    ``by`` names columns that get folders of their own within it.
    """
    batch.write.mode("overwrite").partitionBy(*by).parquet(os.path.join(path, f"epoch={epoch_id}"))


def read_epochs(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows of an epoch table, with their ``epoch`` column (empty when none was written)."""
    table = paths.read_if_present(spark, path)
    if table is None:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], f"{schema}, epoch long")
    return table


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest epoch for every key (the current value of an update-mode table)."""
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    return rows.groupBy(*keys).agg(*[F.max_by(c, "epoch").alias(c) for c in values])


def preview(batch: DataFrame, group: str, order: Sequence[Column], rows: int = 10,
            path: str | None = None, epoch_id: int | None = None) -> None:
    """Print up to ``rows`` rows of each group of a micro-batch, and optionally keep them.

    The per-group limit is planned as a partial limit before the shuffle.  The
    printed rows reach the driver one partition at a time, so a replayed backlog
    with thousands of windows is printed whole.
    """
    shown = top_k_per_group(batch, [group], order, rows, "_preview_rank").drop("_preview_rank").persist()
    if path is not None:
        write_epoch(shown, path, epoch_id)
    print(*shown.columns, sep=" | ")
    for row in shown.orderBy(group, *order).toLocalIterator():
        print(*row, sep=" | ")
    shown.unpersist()
