"""Rankings: top-k per group, a distributed global rank, and top-k boards per tick."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import work_root


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first k rows of each group by ``order``, numbered 1..k in ``rank_col``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most k rows per group even when one
    group is hot.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows overall, numbered 1..k.  Planned as a take-ordered, no full sort."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..N by ``order`` (a total order) without a single-partition window.

    Rows are range-partitioned on the order and sorted within partitions; the
    numbered result is materialised in the checkpoint folder so that the
    partition layout is fixed, then each row's rank is its place in its
    partition plus the sizes of all earlier partitions.  Only one row per
    partition reaches the offset table, which is broadcast by its size.
    """
    work_root(df.sparkSession)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_rank_row", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    ranged = (ranged.withColumn("_rank_part", F.shiftright(F.col("_rank_row"), 33))
              .withColumn("_rank_local", F.col("_rank_row").bitwiseAND((1 << 33) - 1)))
    sizes = ranged.groupBy("_rank_part").agg(F.count(F.lit(1)).alias("_rank_size"))
    offsets = sizes.select(
        "_rank_part",
        (F.sum("_rank_size").over(Window.orderBy("_rank_part")) - F.col("_rank_size"))
        .alias("_rank_offset"))
    return (ranged.join(F.broadcast(offsets), "_rank_part")
            .withColumn(rank_col, F.col("_rank_offset") + F.col("_rank_local") + 1)
            .drop("_rank_row", "_rank_part", "_rank_local", "_rank_offset"))


def _shl(x: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", x, bits)


def _shr(x: Column, bits: Column) -> Column:
    return F.call_function("shiftright", x, bits)


def _cover_nodes(intervals: DataFrame, keep: list[str]) -> DataFrame:
    """Canonical segment-tree nodes (lvl, node) that exactly cover tick indices [lo, hi).

    At level l the nodes fully inside the interval are a..b-1 with
    a = ceil(lo / 2^l) and b = floor(hi / 2^l); a node belongs to the cover
    when its parent is not inside, which happens only for an odd a or an
    even b-1.  A node of level l spans 2^l ticks, so only levels up to
    log2(hi - lo) can hold one; at most two nodes come from each level.
    """
    one = F.lit(1).cast("long")
    top = F.floor(F.log2(F.col("hi") - F.col("lo"))).cast("int")
    levels = intervals.select(*keep, "lo", "hi", F.explode(F.sequence(F.lit(0), top)).alias("lvl"))
    a = _shr(F.col("lo") + _shl(one, F.col("lvl")) - 1, F.col("lvl"))
    b = _shr(F.col("hi"), F.col("lvl"))
    sides = levels.select(*keep, "lvl", a.alias("a"), b.alias("b"))
    left = F.when((F.col("a") % 2 == 1) & (F.col("a") < F.col("b")), F.col("a"))
    right = F.when(((F.col("b") - 1) % 2 == 0) & (F.col("b") - 1 >= F.col("a")), F.col("b") - 1)
    return (sides.select(*keep, "lvl", F.explode(F.array(left, right)).alias("node"))
            .filter(F.col("node").isNotNull()))


def _drop_never_ranked(intervals: DataFrame, key: str, value: str, k: int, n_ticks: int) -> DataFrame:
    """Drop intervals whose value is below a floor that k keys hold at every tick.

    A key whose intervals cover all ticks never falls below its minimum
    value; if k such keys have minima of at least L, every tick's k-th best
    value is at least L, so an interval valued below L is never on a board.
    Only the k largest minima reach the driver.
    """
    always = (intervals.groupBy(key)
              .agg(F.sum(F.col("hi") - F.col("lo")).alias("_covered"), F.min(value).alias("_low"))
              .filter(F.col("_covered") == n_ticks))
    lows = [row["_low"] for row in always.orderBy(F.col("_low").desc()).limit(k).collect()]
    if len(lows) < k or lows[-1] is None:
        return intervals
    return intervals.filter(F.col(value) >= F.lit(lows[-1]))


def board_per_tick(intervals: DataFrame, key: str, value: str, k: int, n_ticks: int,
                   order_desc: bool = True) -> DataFrame:
    """Top-k keys by value at every tick index 0..n_ticks-1.

    ``intervals`` holds (key, value, lo, hi): the key has ``value`` at tick
    indices lo..hi-1, and a key's intervals do not overlap.  Each interval is
    assigned to the O(log T) segment-tree nodes that cover it; each node keeps
    only its own top k (a key is at most once per node).  The intervals that
    hold a tick are exactly those on the nodes containing it, so its board is
    the top k of at most k per level.  Work and shuffle grow with the number
    of intervals and ticks times log T, never with keys times ticks; for a
    descending board, intervals below a provable floor are dropped first.
    Output: (tick, rank, key, value).
    """
    ordering = [F.col(value).desc() if order_desc else F.col(value).asc(), F.col(key).asc()]
    work_root(intervals.sparkSession)
    # The floor and the board both read the intervals, so these are worked out once.
    live = intervals.filter(F.col("lo") < F.col("hi")).checkpoint(eager=True)
    if order_desc:
        live = _drop_never_ranked(live, key, value, k, n_ticks)
    nodes = _cover_nodes(live, [key, value])
    best = top_k_per_group(nodes, ["lvl", "node"], ordering, k, "_node_rank").drop("_node_rank")
    # Every tick under a node receives the node's k candidates.
    first = _shl(F.col("node"), F.col("lvl"))
    last = F.least(first + _shl(F.lit(1).cast("long"), F.col("lvl")), F.lit(n_ticks).cast("long")) - 1
    spread = best.select(key, value, F.explode(F.sequence(first, last)).alias("tick"))
    return top_k_per_group(spread, ["tick"], ordering, k).select(
        "tick", F.col("rank").cast("int").alias("rank"), key, value)
