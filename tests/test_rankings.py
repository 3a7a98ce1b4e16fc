"""Distributed ranks, row windows and per-tick boards against brute force."""

import random

import pandas as pd
from pyspark.sql import functions as F

from streamtally.operators.ranking import board_per_tick, global_rank
from streamtally.operators.series import row_windows


def test_global_rank_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = [(f"k{i}", float(rng.choice([0, 1, 1, 2, 3.5, -1]))) for i in range(3000)]
    df = spark.createDataFrame(rows, "page_id string, score double").repartition(7)
    got = {r.page_id: r.rank for r in global_rank(df, [F.col("score").desc(), F.col("page_id").asc()]).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(want)}


def brute_windows(items, size, step):
    out, covered = [], -1
    w = 0
    while w * step < len(items):
        chunk = list(range(w * step, min(w * step + size, len(items))))
        if w == 0 or chunk[-1] > covered:
            out.append((w, ",".join(str(items[i]) for i in chunk)))
        covered = max(covered, chunk[-1])
        w += 1
    return out


def test_row_window_examples(spark):
    cases = [(list(range(1, 7)), 2, 2, ["1,2", "3,4", "5,6"]),
             (list(range(1, 9)), 4, 1, ["1,2,3,4", "2,3,4,5", "3,4,5,6", "4,5,6,7", "5,6,7,8"]),
             (list(range(1, 6)), 2, 2, ["1,2", "3,4", "5"]),
             ([1, 2], 4, 1, ["1,2"]),
             (list(range(1, 8)), 2, 3, ["1,2", "4,5", "7"])]
    for items, size, step, want in cases:
        df = spark.createDataFrame([(1, i, v) for i, v in enumerate(items)], "s long, pos long, item long")
        got = [r.items for r in row_windows(df, "s", ["pos", "item"], "item", size, step).orderBy("window_no").collect()]
        assert got == want, (items, size, step)


def test_row_windows_with_hot_series_ties_and_copies(spark):
    rng = random.Random(3)
    rows = []
    for s in range(6):
        n = 2000 if s == 0 else rng.randint(1, 30)
        rows += [(s, rng.randint(0, n // 3), rng.randint(-5, 5)) for _ in range(n)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "s long, pos long, item long").repartition(5)
    for size, step in [(2, 2), (4, 1), (3, 5)]:
        got = sorted((r.s, r.window_no, r.items) for r in row_windows(df, "s", ["pos", "item"], "item", size, step).collect())
        want = []
        for s in sorted({r[0] for r in rows}):
            items = [v for _, _, v in sorted((r for r in rows if r[0] == s), key=lambda r: (r[1], r[2]))]
            want += [(s, w, txt) for w, txt in brute_windows(items, size, step)]
        assert got == sorted(want)


def test_board_per_tick_matches_brute_force(spark):
    rng = random.Random(11)
    n_ticks = 137
    intervals = []
    for key in range(60):
        cuts = sorted(rng.sample(range(n_ticks + 1), rng.randint(2, 8)))
        for lo, hi in zip(cuts, cuts[1:]):
            intervals.append((f"k{key:02d}", float(rng.randint(-3, 9)), lo, hi))
    df = spark.createDataFrame(intervals, "key string, value double, lo long, hi long")
    got = sorted((r.tick, r.rank, r.key, r.value) for r in board_per_tick(df, "key", "value", 5, n_ticks).collect())
    want = []
    for t in range(n_ticks):
        live = sorted(((v, k) for k, v, lo, hi in intervals if lo <= t < hi), key=lambda x: (-x[0], x[1]))
        want += [(t, i + 1, k, v) for i, (v, k) in enumerate(live[:5])]
    assert got == sorted(want)


def test_leaderboard_per_tick_brute_force(spark):
    import datetime as dt
    from streamtally.operators.popularity import leaderboard_per_tick, per_batch
    rng = random.Random(5)
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    msgs = [(f"p{rng.randint(0, 12)}", base + dt.timedelta(seconds=rng.randint(0, 300)),
             float(rng.choice([-0.2, 1.6, 2.2, 5.0]))) for _ in range(200)]
    seed = [("p1", 0.0), ("p2", 10.0), ("p99", 3.0)]
    scored = spark.createDataFrame(msgs, "page_id string, ts timestamp, score double")
    seed_df = spark.createDataFrame(seed, "page_id string, score double")
    got = sorted((r.window_end.timestamp(), r.rank, r.page_id, round(r.score, 9))
                 for r in leaderboard_per_tick(per_batch(scored), seed_df).collect())
    pdf = pd.DataFrame(msgs, columns=["page_id", "ts", "score"])
    ends = ((pdf.ts.map(lambda t: t.timestamp()) // 5 + 1) * 5).astype(int)
    want = []
    for t in range(ends.min(), ends.max() + 1, 5):
        totals = {k: v for k, v in seed}
        for (p, _, s), e in zip(msgs, ends):
            if e <= t:
                totals[p] = totals.get(p, 0.0) + s
        board = sorted(totals.items(), key=lambda x: (-round(x[1], 9), x[0]))[:5]
        want += [(float(t), i + 1, p, round(s, 9)) for i, (p, s) in enumerate(board)]
    assert got == sorted(want)


def test_board_changes_brute_force(spark):
    import datetime as dt
    from streamtally.operators.popularity import board_changes
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    boards = {0: ["a", "b"], 5: ["a", "b"], 10: ["b", "a"], 15: ["b", "a", "c"], 20: ["b", "a", "c"], 25: ["d"]}
    rows = [(base + dt.timedelta(seconds=t), i + 1, p, float(10 - i)) for t, ps in boards.items()
            for i, p in enumerate(ps)]
    df = spark.createDataFrame(rows, "window_end timestamp, rank int, page_id string, score double")
    got = [(int(r.window_end.timestamp() - base.timestamp()), r.pages, r.entered)
           for r in board_changes(df).orderBy("window_end").collect()]
    assert got == [(0, ["a", "b"], ["a", "b"]), (10, ["b", "a"], []), (15, ["b", "a", "c"], ["c"]),
                   (25, ["d"], ["d"])]


def test_board_per_tick_with_full_cover_keys_matches_brute_force(spark):
    rng = random.Random(23)
    n_ticks = 90
    intervals = []
    for key in range(40):
        inner = rng.sample(range(1, n_ticks), rng.randint(0, 6))
        cuts = sorted(set([0, n_ticks] + inner)) if key % 2 == 0 else sorted(rng.sample(range(n_ticks + 1), 3))
        for lo, hi in zip(cuts, cuts[1:]):
            intervals.append((f"k{key:02d}", float(rng.randint(-3, 12)), lo, hi))
    df = spark.createDataFrame(intervals, "key string, value double, lo long, hi long")
    for k in (1, 3, 5):
        got = sorted((r.tick, r.rank, r.key, r.value) for r in board_per_tick(df, "key", "value", k, n_ticks).collect())
        want = []
        for t in range(n_ticks):
            live = sorted(((v, key) for key, v, lo, hi in intervals if lo <= t < hi), key=lambda x: (-x[0], x[1]))
            want += [(t, i + 1, key, v) for i, (v, key) in enumerate(live[:k])]
        assert got == sorted(want)
