"""Page popularity: totals, seeding, rankings, per-batch and running sums, leaderboards.

Inputs are scored messages (page_id, ts, score) and an optional seed table
(page_id, score) of totals carried over from an earlier run.  Sums use map-side
partial aggregation, so a page holding a large share of all messages costs no
more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.behavior import score
from streamtally.functions.windows import BATCH, interval_seconds, sliding, tumbling, utc_date
from streamtally.operators.feeds import with_arrival
from streamtally.operators.ranking import board_per_tick, global_rank, top_k, top_k_per_group
from streamtally.operators.running import running_steps
from streamtally.session import work_root
from streamtally.sources.topics import RECORD_ID

BOARD_SIZE = 5


def score_order() -> list[Column]:
    """Highest score first; ties by page id in code-point order."""
    return [F.col("score").desc(), F.col("page_id").asc()]


def seeded_totals(scored: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """(page_id, score): seed total (0 if absent) plus all of the page's scores.

    The seed rows join the messages in one aggregation, so a single shuffle
    serves both and seed-only pages keep their seed total.
    """
    parts = scored.select("page_id", "score")
    if seed is not None:
        parts = parts.unionByName(seed.select("page_id", F.col("score").cast("double")))
    return parts.groupBy("page_id").agg(F.sum("score").alias("score"))


def ranking(totals: DataFrame) -> DataFrame:
    """(rank, page_id, score) for every page; ranks 1..N, no gaps or repeats."""
    ranked = global_rank(totals, score_order())
    return ranked.select(F.col("rank").cast("int").alias("rank"), "page_id", "score")


def top_pages(totals: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """(rank, page_id, score) of the k best pages."""
    return top_k(totals, score_order(), k).select("rank", "page_id", "score")


def per_batch(scored: DataFrame, interval: str = BATCH) -> DataFrame:
    """(window_end, page_id, messages, score) for each batch window and page."""
    return (scored.groupBy(tumbling(F.col("ts"), interval).alias("w"), "page_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("score").alias("score"))
            .select(F.col("w.end").alias("window_end"), "page_id", "messages", "score"))


def per_hour(scored: DataFrame) -> DataFrame:
    """(window_end, page_id, messages, score) per clock hour and page."""
    return per_batch(scored, "1 hour")


def per_day(scored: DataFrame) -> DataFrame:
    """(day, page_id, messages, score) per UTC calendar day."""
    return (scored.groupBy(utc_date(F.col("ts")).alias("day"), "page_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("score").alias("score")))


def sliding_scores(scored: DataFrame, length: str = "10 seconds", step: str = "5 seconds") -> DataFrame:
    """(window_end, page_id, score) over sliding windows; each message is in length/step windows."""
    return (scored.groupBy(sliding(F.col("ts"), length, step).alias("w"), "page_id")
            .agg(F.sum("score").alias("score"))
            .select(F.col("w.end").alias("window_end"), "page_id", "score"))


def running_changelog(batch_sums: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """(window_end, page_id, score): running total after each batch with messages for the page.

    The seed total, if any, starts the page's running total.  Work per task is
    bounded by one page-day of batches (see ``running_steps``).
    """
    rows = batch_sums.select("window_end", "page_id", "score")
    steps = running_steps(rows, "page_id", "window_end", "score", seed)
    return steps.select("window_end", "page_id", F.col("running").alias("score"))


def tick_bounds(batch_sums: DataFrame) -> tuple | None:
    """First and last batch end holding a message, in epoch seconds, or None when there is none."""
    row = batch_sums.agg(F.min(F.unix_seconds("window_end")).alias("a"),
                         F.max(F.unix_seconds("window_end")).alias("b")).first()
    return None if row is None or row["a"] is None else (row["a"], row["b"])


def leaderboard_per_tick(batch_sums: DataFrame, seed: DataFrame | None = None,
                         k: int = BOARD_SIZE, interval: str = BATCH) -> DataFrame:
    """(window_end, rank, page_id, score): the seeded top-k board at every tick.

    Ticks run every ``interval`` from the first to the last batch with a
    message; a page's total at tick t covers the batches ending at or before
    t, so idle ticks repeat the board.  Each page's running total is a step
    function: one interval per change (the seed holds until the first),
    from ``running_steps``.  ``board_per_tick`` then ranks the intervals live
    at each tick.  The batch sums are checkpointed once because both the
    tick range and the intervals read them.
    """
    spark = batch_sums.sparkSession
    work_root(spark)
    sums = batch_sums.select("window_end", "page_id", "score").checkpoint(eager=True)
    bounds = tick_bounds(sums)
    if bounds is None:
        return spark.createDataFrame([], "window_end timestamp, rank int, page_id string, score double")
    step = interval_seconds(interval)
    first_s = int(bounds[0])
    n_ticks = (int(bounds[1]) - first_s) // step + 1
    steps = running_steps(sums, "page_id", "window_end", "score", seed, materialize=False)

    def tick_of(ts: Column) -> Column:
        return ((F.unix_seconds(ts) - F.lit(first_s)) / F.lit(step)).cast("long")

    intervals = steps.select("page_id", F.col("running").alias("score"), tick_of(F.col("window_end")).alias("lo"),
                             F.coalesce(tick_of(F.col("next_order")), F.lit(n_ticks).cast("long")).alias("hi"))
    if seed is not None:
        # The seed holds from before the first tick until the page's first change.
        first_change = sums.groupBy("page_id").agg(F.min("window_end").alias("first"))
        seed_rows = (seed.join(first_change, "page_id", "left")
                     .select("page_id", F.col("score").cast("double"), F.lit(0).cast("long").alias("lo"),
                             F.coalesce(tick_of(F.col("first")), F.lit(n_ticks).cast("long")).alias("hi")))
        intervals = intervals.unionByName(seed_rows)
    board = board_per_tick(intervals, "page_id", "score", k, n_ticks)
    return board.select(
        F.timestamp_seconds(F.lit(first_s) + F.col("tick") * F.lit(step)).alias("window_end"),
        "rank", "page_id", "score")


def board_as_of(scored: DataFrame, at, seed: DataFrame | None = None,
                k: int = BOARD_SIZE) -> DataFrame:
    """(rank, page_id, score): the seeded top-k board from all messages stamped before ``at``."""
    before = scored.filter(F.col("ts") < F.lit(at).cast("timestamp"))
    return top_pages(seeded_totals(before, seed), k)


def board_changes(boards: DataFrame, interval: str = BATCH) -> DataFrame:
    """(window_end, pages, entered) for the first tick and each tick whose ordered board changed.

    Every board row is emitted twice: under its own tick and, as the previous
    board, under the next tick.  One grouping per tick (at most 2k rows) then
    has both ordered page lists side by side, so the boards are read once and
    no join is needed.  Score changes alone make no event.
    """
    step = F.expr(f"INTERVAL {interval_seconds(interval)} SECONDS")
    roles = boards.select(F.explode(F.array(
        F.struct(F.col("window_end").alias("t"), F.lit(0).alias("role"), "rank", "page_id"),
        F.struct((F.col("window_end") + step).alias("t"), F.lit(1).alias("role"), "rank", "page_id"),
    )).alias("x")).select("x.*")
    grouped = roles.groupBy("t").agg(F.sort_array(F.collect_list(F.struct("role", "rank", "page_id"))).alias("b"))
    pages = F.transform(F.filter("b", lambda x: x["role"] == 0), lambda x: x["page_id"])
    prev = F.transform(F.filter("b", lambda x: x["role"] == 1), lambda x: x["page_id"])
    ticks = grouped.select(F.col("t").alias("window_end"), pages.alias("pages"), prev.alias("prev"))
    changed = ticks.filter((F.size("pages") > 0) & ((F.size("prev") == 0) | (F.col("pages") != F.col("prev"))))
    return changed.select("window_end", "pages",
                          F.filter("pages", lambda p: ~F.array_contains(F.col("prev"), p)).alias("entered"))


def trending(window_scores: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """(window_end, rank, page_id, score): top-k pages within each window."""
    return top_k_per_group(window_scores, ["window_end"], score_order(), k).select(
        "window_end", F.col("rank").cast("int").alias("rank"), "page_id", "score")


def activity_stats(scored_rows: DataFrame) -> DataFrame:
    """Per-page profile over typed, scored rows: counts, sums, likes, dislikes, time span."""
    return scored_rows.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("clicks").cast("double")).alias("clicks"),
        F.sum(F.col("stay_minutes").cast("double")).alias("stay_minutes"),
        F.count(F.when(F.col("like_flag") == 1, 1)).alias("likes"),
        F.count(F.when(F.col("like_flag") == -1, 1)).alias("dislikes"),
        F.sum("score").alias("score"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def merged_totals(batch_sums: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """(page_id, score, updated_at): seed plus every batch sum, with the last batch touching it."""
    parts = batch_sums.select("page_id", "score", F.col("window_end").alias("updated_at"))
    if seed is not None:
        parts = parts.unionByName(seed.select("page_id", F.col("score").cast("double"),
                                              F.lit(None).cast("timestamp").alias("updated_at")))
    return parts.groupBy("page_id").agg(F.sum("score").alias("score"),
                                        F.max("updated_at").alias("updated_at"))


def late_corrections(messages: DataFrame) -> DataFrame:
    """(window_end, page_id, late_messages, published, corrected) for each batch that late messages changed.

    ``messages`` are rows of ``scored_or_invalid``.  A batch closes in a topic
    partition when a record as late as the batch's end arrives there, valid or
    not; ``published`` is the page's score without the messages after that.
    """
    timed = with_arrival(messages.select(*RECORD_ID, "ts", "window_end", "page_id", "score", "reason"), "ts").filter("reason is null")
    late = F.col("arrival") >= F.col("window_end")
    return (timed.groupBy("window_end", "page_id")
            .agg(F.count(F.when(late, 1)).alias("late_messages"),
                 F.sum(F.when(late, 0.0).otherwise(F.col("score"))).alias("published"), F.sum("score").alias("corrected"))
            .filter("late_messages > 0"))


def weight_trial(behavior: DataFrame, seed: DataFrame, click_weight: float, stay_weight: float) -> DataFrame:
    """(page_id, score, trial_score): each page's total with the usual weights and with others.

    Seed totals enter both as they are, since their clicks and minutes are not known.
    """
    trial = score(F.col("clicks"), F.col("stay_minutes"), F.col("like_flag"), click_weight, stay_weight)
    parts = behavior.select("page_id", score(F.col("clicks"), F.col("stay_minutes"), F.col("like_flag")).alias("score"),
                            trial.alias("trial_score"))
    parts = parts.union(seed.select("page_id", F.col("score").cast("double"), (F.col("score") + 0.0).alias("trial_score")))
    return parts.groupBy("page_id").agg(F.sum("score").alias("score"), F.sum("trial_score").alias("trial_score"))


def rank_changes(totals: DataFrame) -> DataFrame:
    """``weight_trial`` totals with both ranks and how far each page would rise."""
    before = ranking(totals.select("page_id", "score"))
    after = ranking(totals.select("page_id", F.col("trial_score").alias("score"))).toDF("trial_rank", "page_id", "trial_score")
    return before.join(after, "page_id").select("page_id", "score", "rank", "trial_score", "trial_rank",
                                                (F.col("rank") - F.col("trial_rank")).alias("rank_change"))
