"""Row-count windows over ordered series: fixed-size windows stepping by a fixed count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import work_root


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str = "i") -> DataFrame:
    """Number rows 0, 1, ... within each group, ascending by ``order``, without one task per group.

    Rows are range-partitioned on (group, order), so a hot group is split over
    several tasks; the numbered layout is materialised in the checkpoint
    folder, and each row adds the sizes of its group's rows in earlier
    partitions (a table of at most groups + partitions rows).
    """
    work_root(df.sparkSession)
    keys = [group, *order]
    ranged = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_row", F.monotonically_increasing_id())
              .withColumn("_part", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_size"),
                                                F.min("_row").alias("_start"))
    before = (Window.partitionBy(group).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", group, "_start",
                            F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(offsets, ["_part", group])
            .withColumn(name, F.col("_offset") + F.col("_row") - F.col("_start"))
            .drop("_row", "_part", "_start", "_offset"))


def row_windows(df: DataFrame, key: str, order: Sequence[str], item: str, size: int = 2,
                step: int = 2) -> DataFrame:
    """(key, window_no, items): per key, items in order grouped into windows of ``size`` every ``step``.

    Window w covers positions w*step .. w*step+size-1, cut at the series end.
    Window 0 is always kept; a later one only if it holds an item that no
    earlier window holds.  Each window gathers at most ``size`` items, and
    exact repeated rows are separate items.
    """
    if size < 1 or step < 1:
        raise ValueError("size and step must be positive")
    numbered = number_within(df.select(key, *dict.fromkeys([*order, item])), key, order)
    i = F.col("i")
    lo = F.greatest(F.lit(0).cast("long"), F.ceil((i - F.lit(size - 1)) / F.lit(step)).cast("long"))
    hi = F.floor(i / F.lit(step)).cast("long")
    exploded = numbered.select(key, item, "i", F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("window_no"))
    grouped = (exploded.groupBy(key, "window_no")
               .agg(F.sort_array(F.collect_list(F.struct("i", item))).alias("xs"),
                    F.max("i").alias("last")))
    kept = grouped.filter((F.col("window_no") == 0)
                          | (F.col("last") > (F.col("window_no") - 1) * step + size - 1))
    return kept.select(key, "window_no",
                       F.array_join(F.transform("xs", lambda x: x[item].cast("string")), ",")
                       .alias("items"))
