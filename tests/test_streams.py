"""Streams equal their table forms; restarts neither lose nor repeat input; seeds apply once."""

import datetime as dt
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from streamtally.operators import words
from streamtally.plans import popularity_jobs, stream_jobs, word_jobs
from streamtally.sources.lines import LINE_SCHEMA, line_table_stream
from streamtally.sources.topics import RECORD_SCHEMA, recorded_topic_stream
from streamtally.streaming import jobs
from tests.compare import assert_same_rows

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _write_lines(spark, folder, name, rows):
    df = spark.createDataFrame([(v, BASE + dt.timedelta(seconds=s)) for s, v in rows], LINE_SCHEMA)
    df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.dir"))
    part = [f for f in os.listdir(os.path.join(folder, f"{name}.dir")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(folder, f"{name}.dir", part), os.path.join(folder, f"lines-{name}.parquet"))
    time.sleep(0.05)


def _counts(spark, out):
    return {(r.window_end.timestamp() - BASE.timestamp(), r.word): r.n
            for r in jobs.read_word_counts(spark, out).collect()}


def test_word_stream_batches_sliding_and_restart(spark):
    src = tempfile.mkdtemp(prefix="lines-src-")
    work = tempfile.mkdtemp(prefix="lines-work-")
    _write_lines(spark, src, "b0", [(1, "a b a")])
    _write_lines(spark, src, "b1", [(5, "b c")])
    _write_lines(spark, src, "b3", [(16, "a")])
    stream = line_table_stream(spark, src, "lines-*", max_files_per_trigger=1)
    from streamtally.sources.lines import as_lines
    out, ckpt = os.path.join(work, "tumbling"), os.path.join(work, "ckpt-t")
    jobs.word_counts(as_lines(stream), out, ckpt).awaitTermination()
    assert _counts(spark, out) == {(5, "a"): 2, (5, "b"): 1, (10, "b"): 1, (10, "c"): 1, (20, "a"): 1}
    running = {(r.window_end.timestamp() - BASE.timestamp(), r.word): r.n
               for r in words.running_changelog(jobs.read_word_counts(spark, out)).collect()}
    assert running == {(5, "a"): 2, (5, "b"): 1, (10, "b"): 2, (10, "c"): 1, (20, "a"): 3}
    slide_out = os.path.join(work, "sliding")
    jobs.word_counts(as_lines(line_table_stream(spark, src, "lines-*", 1)), slide_out,
                     os.path.join(work, "ckpt-s"), length="10 seconds", step="5 seconds").awaitTermination()
    assert _counts(spark, slide_out) == {(5, "a"): 2, (5, "b"): 1, (10, "a"): 2, (10, "b"): 2, (10, "c"): 1,
                                         (15, "b"): 1, (15, "c"): 1, (20, "a"): 1, (25, "a"): 1}
    # Restart from the checkpoint with one more line: only the new input is counted.
    _write_lines(spark, src, "b4", [(21, "c")])
    jobs.word_counts(as_lines(line_table_stream(spark, src, "lines-*", 1)), out, ckpt).awaitTermination()
    running = {}
    for r in words.running_changelog(jobs.read_word_counts(spark, out)).collect():
        running[r.word] = max(running.get(r.word, 0), r.n)
    assert running == {"a": 3, "b": 2, "c": 2}


def _write_records(spark, folder, name, messages, start_offset):
    rows = [(None, m.encode(), "page-activity", 0, start_offset + i, BASE + dt.timedelta(seconds=s), 0)
            for i, (s, m) in enumerate(messages)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1)
    tmp = os.path.join(folder, f"{name}.dir")
    df.write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(tmp, part), os.path.join(folder, f"topic-{name}.parquet"))
    time.sleep(0.05)


def test_popularity_stream_seed_once_and_resume(spark):
    src = tempfile.mkdtemp(prefix="topic-src-")
    work = tempfile.mkdtemp(prefix="topic-work-")
    _write_records(spark, src, "b0", [(1, "page2|1|0.5|1"), (2, "page3|5|2.5|-1")], 0)
    _write_records(spark, src, "b1", [(6, "page2|5|0|0"), (6, "page4|1|0|-1"), (7, "page5|2|0.5|1"),
                                      (8, "page10|2|0.5|1"), (9, "page6|1|1.5|0"), (9, "bad")], 2)
    seed = spark.createDataFrame([("page1", 0.0), ("page2", 10.0)], "page_id string, score double")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for q in jobs.page_batch_sums(recorded_topic_stream(spark, src, "topic-*", 1), seed, ckpt):
        q.awaitTermination()
    # Batch 3 arrives after a restart, with a redelivered copy of an earlier record.
    _write_records(spark, src, "b3", [(16, "page3|1|0|-1")], 8)
    _write_records(spark, src, "b3copy", [(9, "page6|1|1.5|0")], 6)
    for q in jobs.page_batch_sums(recorded_topic_stream(spark, src, "topic-*", 1), seed, ckpt):
        q.awaitTermination()
    boards = jobs.page_leaderboard(spark, ckpt, out)
    got = {}
    for r in boards.collect():
        got.setdefault(r.window_end.timestamp() - BASE.timestamp(), []).append((r.rank, r.page_id, round(r.score, 9)))
    assert got[5] == [(1, "page2", 12.2), (2, "page3", 5.0), (3, "page1", 0.0)]
    assert got[10] == [(1, "page2", 16.2), (2, "page3", 5.0), (3, "page10", 3.0), (4, "page5", 3.0),
                       (5, "page6", 2.0)]
    assert got[15] == got[10]
    assert got[20][:2] == [(1, "page2", 16.2), (2, "page3", 4.8)]
    bad = jobs.read_quarantine(spark, ckpt).collect()
    assert [(r.offset, r.reason) for r in bad] == [(7, "too_few_fields")]


@pytest.mark.parametrize("name", ["kafka_running_word_count", "popularity_seeded_changelog",
                                  "page_popularity_leaderboard", "page_totals_merge", "console_preview"])
def test_stream_job_equals_table_job(spark, small_dir, name):
    table_form = getattr(popularity_jobs, name, None) or getattr(word_jobs, name)
    got = getattr(stream_jobs, name)(spark, small_dir).toPandas()
    want = table_form(spark, small_dir).toPandas()
    assert_same_rows(got, want)


def test_keyed_fold_ends_at_seeded_totals(spark, small_dir):
    folded = stream_jobs.keyed_state_fold(spark, small_dir)
    latest = folded.groupBy("page_id").agg(F.max_by("score", "epoch").alias("score"))
    totals = popularity_jobs.popularity_seeded_totals(spark, small_dir)
    with_records = totals.join(popularity_jobs.popularity_score(spark, small_dir).select("page_id").distinct(),
                               "page_id")
    assert_same_rows(latest.toPandas(), with_records.toPandas())


def test_ingest_restart_adds_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="ingest-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for _ in range(2):
        jobs.ingest_topic(recorded_topic_stream(spark, small_dir, "word_records"), out, ckpt).awaitTermination()
    ingested = spark.read.parquet(out)
    assert ingested.count() == ingested.select("topic", "partition", "offset").distinct().count()
    assert ingested.count() == spark.read.parquet(os.path.join(small_dir, "word_records.parquet")).select(
        "topic", "partition", "offset").distinct().count()


def test_totals_survive_in_the_checkpoint_alone(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="arrival-restart-")
    halves = os.path.join(src, "later")
    os.mkdir(halves)
    _split_into_arrival_files(spark, os.path.join(odd_dir, "behavior_records.parquet"), "pages", 2, halves)
    out, ckpt = os.path.join(src, "out"), os.path.join(src, "ckpt")
    seed = spark.read.parquet(os.path.join(odd_dir, "initial_totals.parquet"))
    for half in range(2):
        shutil.copy(os.path.join(halves, f"pages-{half}.parquet"), os.path.join(src, f"pages-{half}.parquet"))
        # A second start is given another seed, which must not count.
        for q in jobs.page_batch_sums(recorded_topic_stream(spark, src, "pages-*.parquet"), seed.limit(1 + 9999 * (1 - half)), ckpt):
            q.awaitTermination()
        board = jobs.page_leaderboard(spark, ckpt, out).toPandas()
        shutil.rmtree(out)
    totals = jobs.read_page_batch_sums(spark, ckpt).select("page_id", "score").unionByName(jobs.read_seed(spark, ckpt))
    assert_same_rows(totals.groupBy("page_id").agg(F.sum("score").alias("score")).toPandas(),
                     popularity_jobs.popularity_seeded_totals(spark, odd_dir).toPandas())
    assert_same_rows(board, popularity_jobs.page_popularity_leaderboard(spark, odd_dir).toPandas())


def test_page_sums_of_a_topic_without_records(spark):
    work = tempfile.mkdtemp(prefix="silent-topic-")
    seed = spark.createDataFrame([("page1", 2.0)], "page_id string, score double")
    for start in (seed, None):
        ckpt = os.path.join(work, str(start is None))
        for q in jobs.page_batch_sums(recorded_topic_stream(spark, work, "topic-*"), start, ckpt):
            q.awaitTermination()
        assert jobs.read_page_batch_sums(spark, ckpt).count() == jobs.read_quarantine(spark, ckpt).count() == 0
        assert [tuple(r) for r in jobs.read_seed(spark, ckpt).collect()] == ([("page1", 2.0)] if start else [])


def test_totals_merge_replay_of_a_batch_changes_nothing(spark, small_dir):
    work = tempfile.mkdtemp(prefix="merge-replay-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    seed = spark.read.parquet(os.path.join(small_dir, "initial_totals.parquet"))
    jobs.merge_page_totals(recorded_topic_stream(spark, small_dir, "behavior_records"), seed, out,
                           ckpt).awaitTermination()
    first = jobs.read_page_totals(spark, out).toPandas()
    # Forget that the last micro-batch committed, as after a crash before its commit was
    # recorded; the restart replays it on top of the version it started from.
    last = max(int(n) for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit())
    os.remove(os.path.join(ckpt, "commits", str(last)))
    crc = os.path.join(ckpt, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    jobs.merge_page_totals(recorded_topic_stream(spark, small_dir, "behavior_records"), seed, out,
                           ckpt).awaitTermination()
    assert_same_rows(jobs.read_page_totals(spark, out).toPandas(), first)


def _split_into_arrival_files(spark, source, name, parts, folder):
    """Copy a table into ``parts`` files in file (arrival) order, oldest modification time first."""
    df = spark.read.parquet(source).withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    ordered = [r._i for r in df.select("_i").orderBy("_i").collect()]
    bounds = [ordered[(n * j) // parts] for j in range(parts)] + [ordered[-1] + 1]
    for j in range(parts):
        piece = df.filter((F.col("_i") >= bounds[j]) & (F.col("_i") < bounds[j + 1])).drop("_i")
        tmp = os.path.join(folder, f"piece{j}")
        piece.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(tmp, part), os.path.join(folder, f"{name}-{j}.parquet"))
        time.sleep(0.05)


def test_late_rows_in_later_micro_batches_update_their_windows(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="arrival-")
    _split_into_arrival_files(spark, os.path.join(odd_dir, "word_records.parquet"), "words", 3, src)
    out, ckpt = os.path.join(src, "out"), os.path.join(src, "ckpt")
    stream = jobs.distinct_topic_records(recorded_topic_stream(spark, src, "words-*.parquet", 1))
    query = jobs.word_counts(stream, out, ckpt)
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    assert_same_rows(jobs.read_word_counts(spark, out).toPandas(),
                     word_jobs.kafka_word_count(spark, odd_dir).toPandas())
    assert_same_rows(jobs.word_changelog(spark, out).toPandas(),
                     word_jobs.kafka_running_word_count(spark, odd_dir).toPandas())


def test_page_sums_over_arrival_batches_equal_the_table_form(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="arrival-pages-")
    _split_into_arrival_files(spark, os.path.join(odd_dir, "behavior_records.parquet"), "pages", 3, src)
    out, ckpt = os.path.join(src, "out"), os.path.join(src, "ckpt")
    seed = spark.read.parquet(os.path.join(odd_dir, "initial_totals.parquet"))
    for q in jobs.page_batch_sums(recorded_topic_stream(spark, src, "pages-*.parquet", 1), seed, ckpt):
        q.awaitTermination()
    from streamtally.operators import popularity
    changelog = popularity.running_changelog(jobs.read_page_batch_sums(spark, ckpt), jobs.read_seed(spark, ckpt))
    assert_same_rows(changelog.toPandas(), popularity_jobs.popularity_seeded_changelog(spark, odd_dir).toPandas())
    quarantined = jobs.read_quarantine(spark, ckpt).select("topic", "partition", "offset", "reason")
    want = popularity_jobs.behavior_quarantine(spark, odd_dir).select("topic", "partition", "offset", "reason")
    assert quarantined.count() == want.count() and quarantined.exceptAll(want).count() == 0


def test_live_board_after_each_micro_batch(spark, small_dir):
    src = tempfile.mkdtemp(prefix="arrival-live-")
    _split_into_arrival_files(spark, os.path.join(small_dir, "behavior_records.parquet"), "pages", 3, src)
    out, ckpt = os.path.join(src, "out"), os.path.join(src, "ckpt")
    seed = spark.read.parquet(os.path.join(small_dir, "initial_totals.parquet"))
    jobs.live_leaderboard(recorded_topic_stream(spark, src, "pages-*.parquet", 1), seed, out,
                          ckpt).awaitTermination()
    boards = spark.read.parquet(os.path.join(out, "boards"))
    assert sorted(r.epoch for r in boards.select("epoch").distinct().collect()) == [0, 1, 2]
    from streamtally.operators import popularity
    from streamtally.operators.behavior import scored_messages
    for epoch in range(3):
        files = [os.path.join(src, f"pages-{j}.parquet") for j in range(epoch + 1)]
        received = spark.read.parquet(*files)
        want = popularity.top_pages(popularity.seeded_totals(scored_messages(received), seed))
        assert_same_rows(boards.filter(F.col("epoch") == epoch).drop("epoch").toPandas(), want.toPandas())


def test_watermarked_windows_are_final_and_never_overcount(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="arrival-wm-")
    _split_into_arrival_files(spark, os.path.join(odd_dir, "word_records.parquet"), "words", 3, src)
    out, ckpt = os.path.join(src, "out"), os.path.join(src, "ckpt")
    texts = jobs.distinct_topic_records(recorded_topic_stream(spark, src, "words-*.parquet", 1))
    jobs.watermarked_sliding_counts(texts, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("window_end", "word").distinct().count()
    exact = word_jobs.kafka_sliding_word_count(spark, odd_dir).withColumnRenamed("n", "exact")
    joined = got.join(exact, ["window_end", "word"], "left")
    assert joined.filter(F.col("exact").isNull() | (F.col("n") > F.col("exact"))).count() == 0
    assert joined.filter(F.col("n") == F.col("exact")).count() > 0.9 * got.count()
