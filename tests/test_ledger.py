"""Offsets read are kept as ranges, which let each record through once."""

import datetime as dt
import os
import random
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamtally.operators.ledger import merged_ranges
from streamtally.plans import stream_jobs
from streamtally.sources.topics import RECORD_SCHEMA, recorded_topic_stream
from streamtally.streaming import jobs


def test_ranges_equal_a_set_of_offsets():
    draw = random.Random(1)
    held, copies, ranges = set(), 0, (np.empty(0, np.int64),) * 3
    for _ in range(60):
        offsets = np.array(draw.choices(range(120), k=draw.randint(1, 8)), np.int64)
        is_new, ranges = merged_ranges(*ranges, offsets)
        assert sorted(offsets[is_new]) == sorted(set(offsets.tolist()) - held)
        copies += len(offsets) - is_new.sum()
        held |= set(offsets.tolist())
        first, last, more = ranges
        assert [o for a, b in zip(first, last) for o in range(a, b + 1)] == sorted(held)
        assert (first[1:] > last[:-1] + 1).all() and more.sum() == copies


def _records(spark, folder, name, rows):
    """Write made-up records (partition, offset, hour) of one topic as one file."""
    at = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    table = [(None, f"{p}/{o}".encode(), "t", p, o, at + dt.timedelta(hours=h), 0) for p, o, h in rows]
    spark.createDataFrame(table, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))
    part = next(f for f in os.listdir(os.path.join(folder, name)) if f.endswith(".parquet"))
    shutil.copy(os.path.join(folder, name, part), os.path.join(folder, f"topic-{name}.parquet"))


def test_a_restart_goes_on_from_the_first_positions(spark):
    src = tempfile.mkdtemp(prefix="positions-")
    out, ckpt = os.path.join(src, "out"), os.path.join(src, "ckpt")
    # Partition 1 is late once after its start, partition 2 has nothing new yet, partition 3 appears later.
    _records(spark, src, "a", [(1, 5, 11), (1, 6, 12), (1, 7, 10), (1, 7, 10), (2, 1, 9), (2, 2, 11)])
    for since in ("2026-05-04 12:00:00+00:00", "2026-05-04 23:00:00+00:00"):
        recorded = spark.read.parquet(os.path.join(src, "topic-*.parquet"))
        jobs.ingest_since(recorded_topic_stream(spark, src, "topic-*"), recorded, since, out, ckpt).awaitTermination()
        if "12:" in since:
            assert sorted((r.partition, r.offset) for r in spark.read.parquet(out).collect()) == [(1, 6), (1, 7)]
            _records(spark, src, "b", [(1, 6, 12), (1, 8, 13), (2, 3, 10), (3, 0, 8)])
    got = spark.read.parquet(out)
    assert sorted((r.partition, r.offset) for r in got.collect()) == [(1, 6), (1, 7), (1, 8), (2, 3), (3, 0)]


def test_latest_offset_ingest_starts_each_partition_in_time(spark, odd_dir):
    got = {tuple(r) for r in stream_jobs.latest_offset_ingest(spark, odd_dir).select("topic", "partition", "offset").collect()}
    rows = [r for t in ("behavior_records", "word_records") for r in spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet"))
            .select("topic", "partition", "offset", (F.unix_seconds("timestamp") >= 1777896000).alias("later")).collect()]
    start = {}
    for r in rows:
        if r.later:
            start[r.topic, r.partition] = min(r.offset, start.get((r.topic, r.partition), r.offset))
    assert got == {(r.topic, r.partition, r.offset) for r in rows if r.offset >= start.get((r.topic, r.partition), float("inf"))}


def test_lasting_job_folder_continues(spark, small_dir):
    spark.conf.set("streamtally.jobs.dir", tempfile.mkdtemp(prefix="lasting-"))
    try:
        first = stream_jobs.word_topic_ingest(spark, small_dir).count()
        assert first == stream_jobs.word_topic_ingest(spark, small_dir).count() > 0
    finally:
        spark.conf.unset("streamtally.jobs.dir")


def test_latest_offsets_need_a_lasting_folder(spark, small_dir):
    spark.conf.set("streamtally.kafka.source", "nowhere:1")
    try:
        with pytest.raises(ValueError, match="streamtally.jobs.dir"):
            stream_jobs.word_topic_ingest(spark, small_dir)
    finally:
        spark.conf.unset("streamtally.kafka.source")
