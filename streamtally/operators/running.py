"""Running totals per key over time, split into bounded chunks.

A key that is active in every batch would put its whole history into one
window task.  Here each key's history is cut into chunks (UTC days of the
order column): running sums and next-change times are computed within each
(key, chunk), and a per-(key, chunk) table carries in the totals of earlier
chunks and the first change of later ones.  That table has one row per key
and active day, so no task ever holds more than a day of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import work_root

CHUNK = "day"


def running_steps(rows: DataFrame, key: str, order: str, value: str,
                  start: DataFrame | None = None, chunk: Column | None = None,
                  materialize: bool = True) -> DataFrame:
    """``rows`` (key, order, value, ...) plus ``running`` and ``next_order``.

    ``running`` is the key's ``start`` value (0 if none) plus its values up
    to and including this row; ``next_order`` is the key's next ``order``
    value, null for its last row.  ``start`` holds (key, value) offsets.
    ``rows`` is read by two branches (within chunks and across them), so it
    is checkpointed once unless ``materialize`` is False because the caller
    already did; the rows are per-batch aggregates, far smaller than the
    records they come from.
    """
    if materialize:
        work_root(rows.sparkSession)
        rows = rows.checkpoint(eager=True)
    chunk = F.date_trunc(CHUNK, F.col(order)) if chunk is None else chunk
    with_chunk = rows.withColumn("_chunk", chunk)
    inside = Window.partitionBy(key, "_chunk").orderBy(order)
    local = (with_chunk
             .withColumn("_local", F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)))
             .withColumn("_next_local", F.lead(order).over(inside)))
    per_chunk = with_chunk.groupBy(key, "_chunk").agg(F.sum(value).alias("_total"),
                                                      F.min(order).alias("_first"))
    across = Window.partitionBy(key).orderBy("_chunk")
    carry = per_chunk.select(
        key, "_chunk",
        F.coalesce(F.sum("_total").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_carry"),
        F.lead("_first").over(across).alias("_next_chunk"))
    if start is not None:
        carry = (carry.join(start.select(key, F.col(value).alias("_start")), key, "left")
                 .withColumn("_carry", F.col("_carry") + F.coalesce("_start", F.lit(0)))
                 .drop("_start"))
    joined = local.join(carry, [key, "_chunk"])
    return (joined.withColumn("running", F.col("_carry") + F.col("_local"))
            .withColumn("next_order", F.coalesce("_next_local", "_next_chunk"))
            .drop("_chunk", "_local", "_next_local", "_carry", "_next_chunk"))
